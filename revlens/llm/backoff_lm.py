"""Language-model scores from a weighted backoff automaton over word n-grams.

Training turns every run of three words into the automaton: a state for each two words seen in a
row, an arc for each word that followed them, and a failure arc to the state of the last word
alone, which fails to single words in turn. An arc weighs the discounted share of its word plus
what the discounts leave to the shorter state; a failure arc weighs just what they leave. Weights
are log10 probabilities, so a text's score is the sum along its one path, from left to right.

The automaton grows with the corpus and is never in one place. Texts are cut into blocks. Each block
asks for the states and arcs on its own path, spread over many tasks by state, and is then walked
with what it got back. Runs of words travel as packed arrays, each state once with all its arcs, and frequent words in them
as small numbers instead of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.llm.word_arrays import mix, word_hashes
from revlens.session import WorkTables
from revlens.sources.tables import read_table

BEGIN, END, AFTER = -1, -2, -3  # stand for both words before a text, its end, and what follows that
DISCOUNT = 0.5
BLOCK_BYTES = 4 << 20  # text walked at once, unless one text is longer
RUNS_PER_TASK = 3 << 18  # runs of three words whose states one group holds
FREQUENT = 2e-7  # share of all tokens from which on every task knows a word: five million words (120 MB) at most
SPLIT_SHARE = 64  # words that would fill this part of a group have their states spread over all groups
ADDED = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def _pack(*arrays: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes, those of equal weight side by side."""
    values = np.concatenate(arrays).astype(np.int64)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()


def _blocks(size: int):
    """Cut rows into blocks of whole texts: their rows, distinct words (frequent first) and texts as numbers of these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(texts)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                hashes, at = word_hashes(part.column(1))
                hashes = np.insert(hashes.view(np.int64), at[1:], END)
                words, numbers, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                learn = np.asarray(part.column(2).fill_null(False)).astype(bool)
                lengths = np.diff(at) + 1
                learned = np.bincount(numbers[np.repeat(learn, lengths)], minlength=len(words))
                yield pa.record_batch(
                    {
                        "documents": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0)),
                        "words": pa.array([words[order]], pa.list_(pa.int64())),
                        "learned": pa.array([learned[order]], pa.list_(pa.int64())),
                        "n": pa.array([len(hashes)], pa.int64()),
                        "path": pa.array([_pack(lengths, learn, place[numbers])], pa.binary()),
                    }
                )

    return cut


@dataclass
class Path:
    """The steps of all texts of a block, and the distinct states and arcs they pass.

    A step reads one word in the state of the two before it. One more step follows the end of each
    text, so that the last two words have a state as well.
    """

    words: np.ndarray
    lengths: np.ndarray  # steps of each text, the one after its end left out
    step_word: np.ndarray  # number of the word read
    step_state: np.ndarray
    step_arc: np.ndarray
    inner: np.ndarray  # steps up to the end of their text
    state_words: tuple[np.ndarray, np.ndarray]
    arc_state: np.ndarray
    arc_word: np.ndarray
    arc_learned: np.ndarray  # times that training texts of this block take the arc
    group: np.ndarray  # group of tasks that holds each state

    def by_group(self) -> tuple[np.ndarray, np.ndarray]:
        """States and arcs in the order in which groups hold them."""
        return np.argsort(self.group, kind="stable"), np.argsort(self.group[self.arc_state], kind="stable")


def _path(words: np.ndarray, path: bytes, documents: int, groups: int, common: np.ndarray) -> Path:
    """The path of a block. States lie together by their first word, those of ``common`` words by both."""
    words = np.append(words, [BEGIN, AFTER])
    n = len(words)
    values = _unpack(path)
    lengths, learn, numbers = values[:documents], values[documents : 2 * documents], values[2 * documents :]
    ends = np.cumsum(lengths)
    begins = ends - lengths
    read = np.insert(numbers, ends, n - 1)
    opens = begins + np.arange(documents)
    before = np.append(n - 2, read)[:-1]
    before[opens] = n - 2
    earlier = np.append(n - 2, before)[:-1]
    earlier[opens] = n - 2
    inner = np.ones(len(read), bool)
    inner[ends + np.arange(documents)] = False
    states, step_state = np.unique(earlier * n + before, return_inverse=True)
    arcs, step_arc = np.unique(step_state * n + read, return_inverse=True)
    learned = np.bincount(step_arc, np.repeat(learn, lengths + 1), len(arcs)).astype(np.int64)
    first, second = states // n, states % n
    hashes = mix(words.view(np.uint64))
    both = np.isin(words, common)[first]
    group = (mix(hashes[first] * np.uint64(3) + hashes[second] * both) % np.uint64(groups)).astype(np.int64)
    return Path(words, lengths, read, step_state, step_arc, inner, (first, second), arcs // n, arcs % n, learned, group)


def _requests(groups: int, names: np.ndarray, common: np.ndarray):
    """For each block and group: the states the block passes, their arcs and how often training takes them."""
    order = np.argsort(names)
    known = names[order]

    def short(words: np.ndarray) -> np.ndarray:
        if not len(known):
            return words
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        return np.where(known[place] == words, order[place], words)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents, words, path in zip(*(batch.column(i) for i in range(4))):
                p = _path(np.asarray(words.values), path.as_py(), documents.as_py(), groups, common)
                sent = short(p.words)
                states, arcs = p.by_group()
                fan = np.bincount(p.arc_state, minlength=len(p.group))
                present = np.unique(p.group)
                state_at = np.append(np.searchsorted(p.group[states], present), len(states))
                arc_at = np.append(np.searchsorted(p.group[p.arc_state[arcs]], present), len(arcs))
                rows = []
                for i in range(len(present)):
                    s, a = states[state_at[i] : state_at[i + 1]], arcs[arc_at[i] : arc_at[i + 1]]
                    rows.append(_pack(sent[p.state_words[0][s]], sent[p.state_words[1][s]], fan[s], sent[p.arc_word[a]], p.arc_learned[a]))
                yield pa.record_batch(
                    {
                        "block": pa.array([block.as_py()] * len(rows), pa.int64()),
                        "part": pa.array(present, pa.int64()),
                        "states": pa.array(np.diff(state_at), pa.int64()),
                        "asked": pa.array(rows, pa.binary()),
                    }
                )

    return ask


def _answers(names: np.ndarray):
    """Put the states of one group together and answer every block that asked.

    The answer holds for each state how often training passed it and its number of arcs, and for
    each arc how often training took it. One more row sums these up by first word.
    """

    def long(words: np.ndarray) -> np.ndarray:
        short = (words >= 0) & (words < len(names))
        return np.where(short, names[np.where(short, words, 0)], words) if len(names) else words

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked["states"].to_numpy()
        first, second, fan, after, learned = ([] for _ in range(5))
        for n, data in zip(sizes, asked["asked"]):
            values = _unpack(data.as_py())
            arcs = (len(values) - 3 * n) // 2
            for column, piece in zip((first, second, fan, after, learned), np.split(values, [n, 2 * n, 3 * n, 3 * n + arcs])):
                column.append(piece)
        arc_sizes = [len(x) for x in after]
        states, arcs = sum(sizes), sum(arc_sizes)
        words, number = np.unique(long(np.concatenate(first + second + after)), return_inverse=True)
        pairs, state = np.unique(number[:states] * len(words) + number[states : 2 * states], return_inverse=True)
        arc_state = np.repeat(state, np.concatenate(fan))
        distinct, arc = np.unique(arc_state * len(words) + number[2 * states :], return_inverse=True)
        taken = np.bincount(arc, np.concatenate(learned), len(distinct)).astype(np.int64)
        passed = np.bincount(distinct // len(words), taken, len(pairs)).astype(np.int64)
        kinds = np.bincount(distinct // len(words), taken > 0, len(pairs)).astype(np.int64)
        state_at, arc_at = np.cumsum([0, *sizes]), np.cumsum([0, *arc_sizes])
        given = []
        for i in range(len(sizes)):
            s = state[state_at[i] : state_at[i + 1]]
            given.append(_pack(passed[s], kinds[s], taken[arc[arc_at[i] : arc_at[i + 1]]]))
        read = words[pairs % len(words)] != BEGIN
        times = np.bincount(pairs // len(words), passed * read, len(words)).astype(np.int64)
        followers = np.bincount(pairs // len(words), (passed > 0) & read, len(words)).astype(np.int64)
        some = times > 0
        rows = len(given)
        return pa.table(
            {
                "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
                "part": pa.array([asked["part"][0].as_py()] * (rows + 1), pa.int64()),
                "given": pa.array([*given, None], pa.binary()),
                "words": pa.array([None] * rows + [words[some]], pa.list_(pa.int64())),
                "times": pa.array([None] * rows + [times[some]], pa.list_(pa.int64())),
                "followers": pa.array([None] * rows + [followers[some]], pa.list_(pa.int64())),
            }
        )

    return answer


def _rare(names: np.ndarray):
    """Words of each block, and the begin of a text, as far as they are not among ``names``."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch.column(0), batch.column(1)):
                rare = np.setdiff1d(np.append(np.asarray(words.values), BEGIN), names, assume_unique=True)
                yield pa.record_batch({"block": pa.array(np.full(len(rare), block.as_py()), pa.int64()), "word": pa.array(rare, pa.int64())})

    return pick


def _walk(groups: int, common: np.ndarray, frequent: pa.Table, tokens: int, distinct: int, once: int, texts: int):
    """Score the texts of one block with the states, arcs and words that it was given."""
    known, known_times, known_followers = (frequent[c].to_numpy() for c in ("word", "times", "followers"))
    cut = min(once / distinct, 0.75) if distinct else 0.0
    never = cut * distinct / max(tokens, 1) or 1.0  # all words never seen

    def weights(taken, passed, kinds, lower):
        """Log10 weight of reading a word in a state: its arc, or else the failure arc and what ``lower`` says."""
        left = np.where(passed > 0, DISCOUNT * kinds / np.maximum(passed, 1), 1.0)
        arc = np.maximum(taken - DISCOUNT, 0) / np.maximum(passed, 1) + left * 10**lower
        return np.where(taken > 0, np.log10(arc), np.log10(left) + lower)

    def walk(rows: pa.Table) -> pa.Table:
        kind = rows["part"].to_numpy()
        block = rows.slice(int(np.flatnonzero(kind == -2)[0]), 1)
        documents = block["documents"].combine_chunks().flatten()
        own = np.asarray(block["words"][0].values)
        p = _path(own, block["data"][0].as_py(), len(documents), groups, common)
        states, arcs = p.by_group()
        passed, kinds, taken = np.zeros(len(states), np.int64), np.zeros(len(states), np.int64), np.zeros(len(arcs), np.int64)
        state_at = arc_at = 0
        for i in np.argsort(kind, kind="stable"):
            if kind[i] < 0:
                continue
            values = _unpack(rows["data"][int(i)].as_py())
            n = int(np.count_nonzero(p.group == kind[i]))
            s, a = states[state_at : state_at + n], arcs[arc_at : arc_at + len(values) - 2 * n]
            passed[s], kinds[s], taken[a] = values[:n], values[n : 2 * n], values[2 * n :]
            state_at, arc_at = state_at + n, arc_at + len(a)
        times, followers = np.zeros(len(p.words), np.int64), np.zeros(len(p.words), np.int64)
        order = np.argsort(p.words)
        _, here, there = np.intersect1d(p.words, known, assume_unique=True, return_indices=True)
        times[here], followers[here] = known_times[there], known_followers[there]
        for i in np.flatnonzero(kind == -1):
            info = rows.slice(int(i), 1)
            place = order[np.searchsorted(p.words, np.asarray(info["words"][0].values), sorter=order)]
            times[place], followers[place] = (np.asarray(info[c][0].values) for c in ("times", "followers"))
        times[(p.words == BEGIN) | (p.words == END)] = texts

        word, inner = p.step_word[p.inner], np.flatnonzero(p.inner)
        last = p.state_words[1][p.step_state[inner]]
        single = np.log10(np.where(times[word] > 0, (times[word] - cut) / max(tokens, 1), never))
        pair = weights(passed[p.step_state[inner + 1]], times[last], followers[last], single)
        here = p.step_state[inner]
        score = weights(taken[p.step_arc[inner]], passed[here], kinds[here], pair)
        begins = np.cumsum(p.lengths) - p.lengths
        return pa.table(
            {
                "document": documents,
                "n_tokens": pa.array(p.lengths, pa.int64()),
                "n_known": pa.array(np.add.reduceat((times[word] > 0).astype(np.int64), begins), pa.int64()),
                "base_score": np.add.reduceat(np.log10((times[word] + 1) / (tokens + distinct + 1)), begins),
                "score": np.add.reduceat(score, begins),
            }
        )

    return walk


def score(documents: DataFrame, learn: Column | str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score every row.

    Returns the columns ``keep`` (all by default) with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``. ``score`` is the automaton's log10 probability of the text, its end
    included; words never seen in training share one probability. ``base_score`` is that of single
    words with one added to each count. A null text counts as empty: one token, its end. A null
    ``learn`` counts as false. Without any training row every score is 0. Repeated rows stay, and
    columns of the added names are replaced.
    """
    spark = documents.sparkSession
    work = WorkTables(spark)
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ADDED]
    learn = F.expr(learn) if isinstance(learn, str) else learn
    # A field of our own makes the struct valid when no column is kept.
    rows = F.struct(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"), F.lit(0).alias("own"))
    packed = documents.select(rows.alias("row"), F.col(text).cast("string").alias("text"), learn.alias("learn"))
    row_type = packed.schema["row"].dataType.simpleString()
    made = packed.mapInArrow(_blocks(BLOCK_BYTES), f"documents array<{row_type}>, words array<bigint>, learned array<bigint>, n bigint, path binary")
    blocks = work.write(made.withColumn("block", F.monotonically_increasing_id()), "text-blocks")

    sizes = blocks.agg(F.sum(F.col("n") + F.size("documents")), F.sum(F.element_at("learned", F.array_position("words", END).cast("int"))))
    steps, texts = (x or 0 for x in sizes.first())
    groups = steps // RUNS_PER_TASK + 1
    # Which words get short names changes no result, so single uses in a block need not be counted.
    words = blocks.select(F.explode(F.filter(F.arrays_zip("words", "learned"), lambda w: w.learned > 1)).alias("w"))
    words = words.groupBy("w.words").agg(F.sum("w.learned").alias("n")).where(F.col("n") >= FREQUENT * steps).toArrow()
    words = words.sort_by([("n", "descending"), ("words", "ascending")])
    names = words["words"].to_numpy()
    common = np.append(names[words["n"].to_numpy() > steps / groups / SPLIT_SHARE], BEGIN)

    asked = blocks.select("block", F.size("documents").cast("long").alias("size"), "words", "path").mapInArrow(
        _requests(groups, names, common), "block bigint, part bigint, states bigint, asked binary"
    )
    answered = work.write(
        asked.repartition(groups, "part")
        .groupBy("part")
        .applyInArrow(
            _answers(names), "block bigint, part bigint, given binary, words array<bigint>, times array<bigint>, followers array<bigint>"
        ),
        "answers",
    )
    sums = answered.where("block IS NULL").select(F.explode(F.arrays_zip("words", "times", "followers")).alias("w"))
    sums = sums.groupBy(F.col("w.words").alias("word")).agg(*[F.sum(f"w.{c}").alias(c) for c in ("times", "followers")])
    sums = work.write(sums, "words")
    inside = sums.where(F.col("word") != BEGIN)
    seen = inside.agg(F.sum("times"), F.count(F.lit(1)), F.count_if(F.col("times") == 1)).first()
    tokens, distinct, once = (seen[0] or 0) + texts, seen[1] + (texts > 0), seen[2] + (texts == 1)
    frequent = sums.where(F.col("times") >= FREQUENT * tokens).toArrow()

    rare = blocks.select("block", "words").mapInArrow(_rare(frequent["word"].to_numpy()), "block bigint, word bigint").join(sums, "word")
    own = rare.groupBy("block").agg(F.collect_list(F.struct("word", "times", "followers")).alias("w"))
    parts = [
        blocks.select("block", F.lit(-2).cast("long").alias("part"), F.col("path").alias("data"), "documents", "words"),
        answered.where("block IS NOT NULL").select("block", "part", F.col("given").alias("data")),
        own.select("block", F.lit(-1).cast("long").alias("part"), F.col("w.word").alias("words"), "w.times", "w.followers"),
    ]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    walked = (
        together.repartition(max(steps * 8 // BLOCK_BYTES, 1), "block")
        .groupBy("block")
        .applyInArrow(
            _walk(groups, common, frequent, tokens, distinct, once, texts),
            f"document {row_type}, n_tokens bigint, n_known bigint, base_score double, score double",
        )
        .withColumn("train_tokens", F.lit(tokens).cast("long"))
    )
    return walked.select(*[F.col(f"document.kept.`{c}`") for c in kept], *ADDED)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model trained on six sevenths of them, by a hash of their id."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    documents = documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return score(documents, ~F.col("held_out"), keep=["doc_id", "held_out"])
