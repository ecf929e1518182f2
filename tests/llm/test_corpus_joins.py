"""Similar documents, repeated passages, benchmark leaks and word scores against brute force."""

from __future__ import annotations

import collections
import itertools
import math
import re

import pyarrow as pa
import pytest

from revlens.llm import backoff_lm, decontaminate, ngram_join, repeated_passages


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("n,threshold", [(3, 0.9), (5, 0.8)])
def test_components_equal_all_pairs(spark, odd_documents, odd_texts, n, threshold):
    sets = [grams(t, n) for t in odd_texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= threshold * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = ngram_join.link_similar(odd_documents, n=n, threshold=threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    left = ngram_join.drop_similar(odd_documents.union(odd_documents), n=n, threshold=threshold)
    assert left.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i, x in enumerate(label) if i == x]


def test_texts_that_share_few_rare_words_are_not_compared(spark, monkeypatch):
    # Made-up texts: every word stands in three of them, and any two have 18 of 171 words in common.
    words = list(itertools.combinations(range(20), 3))
    texts = [(i, " ".join(f"w{a}x{b}x{c}" for a, b, c in words if i in (a, b, c))) for i in range(20)]
    compared = []
    similar_pairs = ngram_join.similar_pairs

    def counted(documents, classes, pairs, n, threshold):
        compared.append(pairs.count())
        return similar_pairs(documents, classes, pairs, n, threshold)

    monkeypatch.setattr(ngram_join, "similar_pairs", counted)
    found = ngram_join.link_similar(spark.createDataFrame(texts, "doc_id long, text string"), n=1).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found)
    with_hub, across = compared
    assert with_hub > 0 and across == 0


def test_a_shared_ngram_brings_no_pairs_together_that_it_cannot_link(spark):
    # Made-up sets of 100 n-grams: 95 must be shared, so a pair with its first common n-gram behind 6 others has no link.
    schema = "gram long, id long, size int, spot int, hub struct<spot int, id long, size int>, label long, hub_label long"

    def placed(spot):
        return spark.createDataFrame([(7, i, 100, spot if i else 0, (0, 0, 100), i if i >= 40 else 0, 0) for i in range(80)], schema)

    assert ngram_join.across_components(placed(6), 0.9).count() == 0
    found = {(r["a"], r["b"]) for r in ngram_join.across_components(placed(5), 0.9).collect()}
    assert found == {(a, b) for a, b in itertools.combinations(range(1, 80), 2) if b >= 40}


def test_frequent_ngrams_stand_out_among_many_rare_ones(spark):
    # Made-up texts: one word in all 60 of them, and 240,000 words that each stand in one.
    texts = [(" ".join(["common", *(f"t{i}n{j}" for j in range(4000))]),) for i in range(60)]
    counts = ngram_join.gram_frequencies(spark.createDataFrame(texts, "text string").repartition(3), "text", 1)
    common = ngram_join._sets(pa.array(["common"]), 1)[0]
    assert counts.sum() == 60 * 4001
    assert counts[ngram_join._cell(common)] >= 60 and (counts >= 10).sum() == 1


def test_ngrams_are_made_for_few_texts_at_once():
    sizes = []

    def lengths(texts):
        sizes.append(len(texts))
        return pa.array([len(t) for t in ngram_join._sets(texts, 2)], pa.int64())

    texts = pa.array(["a b c", None, "a", "a b a b"] * 400)
    assert ngram_join._piecewise(texts, lengths).to_pylist() == [2, 0, 1, 2] * 400
    assert max(sizes) <= 500
    assert ngram_join._piecewise(texts[:0], lengths).to_pylist() == []


def test_repeated_passages_equal_brute_force(spark, odd_documents, odd_texts):
    length = 400
    data = [(t or "").encode() for t in odd_texts]
    counts = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for row in repeated_passages.remove_repeats(odd_documents, length=length).collect():
        text = data[row["doc_id"]]
        gone = {j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)}
        runs = sum(i - 1 not in gone for i in gone)
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), len(gone), runs)


def test_reparameterised_questions_are_found_and_inconsistent_ones_are_not(spark):
    question = "a train leaves with Anna at 40 km and after 40 km the driver asks Anna for 12 more tickets to the coast"
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    texts = {
        0: None,
        1: "before " + question + " after",
        2: question.replace("40", "75").replace("Anna", "Boris"),
        3: question.replace("40 km and", "75 km and"),  # the same value replaced in one place only
        4: "something else entirely with 40 km and nothing more to say about trains",
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1, True), (2, 1, False)}
    assert sorted(r["doc_id"] for r in decontaminate.remove_leaks(documents, benchmark).collect()) == [0, 3, 4]
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_copies_are_found_beside_variants_and_with_repeated_windows_or_values(spark):
    questions = {
        1: "a shop sells 12 pens in a box and then 30 more pens out of the box",
        2: "add 3 and 4 and 5 and 6 and 7 and 8 and then give the sum",
        3: "of 20 guests some leave early and of the other 20 guests all stay for dinner",
    }
    texts = {
        1: questions[1] + " or " + questions[1].replace("12", "13").replace("30", "13"),
        2: "now " + questions[2],
        3: "about 12 % of all say so but " + questions[3],
    }
    benchmark = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1, True), (2, 2, True), (3, 3, True)}


def test_names_at_sentence_starts_can_be_replaced(spark):
    question = "Natalia sold 48 clips. Natalia sold 24 more. How many did Natalia sell?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [question.replace("Natalia", "Omar").replace("48", "50"), "so " + question.replace("How", "how"), "Omar sold 3 clips. Ida sold 4 more. How many did Eve sell?"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["verbatim"]) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(0, False), (1, True)}


def test_word_scores(spark, odd_documents, odd_texts):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in odd_texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 2 == 0 for w in t)
    total = sum(counts.values())
    rows = backoff_lm.score(odd_documents, "doc_id % 2 = 0").collect()
    assert len(rows) == len(odd_texts) and {r["train_tokens"] for r in rows} == {total}
    for row in rows:
        words = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(counts[w] > 0 for w in words)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_scores_use_every_ngram_and_probabilities_sum_to_one(spark, odd_documents, odd_texts):
    tokens = [["<", "<", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ">"] for t in odd_texts]
    counts = {k: collections.Counter(tuple(t[i - k + 1 : i + 1]) for t in tokens[::2] for i in range(2, len(t))) for k in (1, 2, 3)}
    follow = collections.defaultdict(list)
    for gram, n in [*counts[2].items(), *counts[3].items()]:
        follow[gram[:-1]].append(n)
    total = sum(counts[1].values())
    cut = min(sum(n == 1 for n in counts[1].values()) / len(counts[1]), 0.75)

    def chance(*gram):
        if len(gram) == 1:
            return (counts[1][gram] - cut if gram in counts[1] else cut * len(counts[1])) / total
        after, n = follow[gram[:-1]], counts[len(gram)][gram]
        return (max(n - 0.5, 0) + 0.5 * len(after) * chance(*gram[1:])) / sum(after) if after else chance(*gram[1:])

    for history in (("<", "<"), ("the", "of"), ("never", "seen")):
        assert sum(chance(*history, w) for (w,) in [*counts[1], ("a word never seen",)]) == pytest.approx(1)
    for row in backoff_lm.score(odd_documents, "doc_id % 2 = 0").collect():
        t = tokens[row["doc_id"]]
        assert row["score"] == pytest.approx(sum(math.log10(chance(*t[i - 2 : i + 1])) for i in range(2, len(t))))


def test_scores_do_not_depend_on_blocks_and_groups(spark, odd_documents, monkeypatch):
    whole = {r["doc_id"]: r["score"] for r in backoff_lm.score(odd_documents, "doc_id % 2 = 0").collect()}
    for name, value in (("BLOCK_BYTES", 1000), ("RUNS_PER_TASK", 500), ("FREQUENT", 0.02)):
        monkeypatch.setattr(backoff_lm, name, value)
    cut = {r["doc_id"]: r["score"] for r in backoff_lm.score(odd_documents, "doc_id % 2 = 0", keep=["doc_id"]).collect()}
    assert cut == pytest.approx(whole)
    assert {r["score"] for r in backoff_lm.score(odd_documents, "false").collect()} == {0.0}
    assert backoff_lm.score(odd_documents.limit(0), "true").count() == 0
