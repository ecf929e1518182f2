"""Whole-corpus phrase jobs: which phrases drive each star rating across all reviews.

Every job reads the review table (``content``, ``score`` and whatever else it needs) and the
stop-word table from a folder of Parquet tables. Reviews count when their text is not NULL;
repeated rows and edits all count; a NULL rating is a group of its own.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from revlens.operators.counts import distinct_pairs, phrase_counts, top_k, top_k_per_group
from revlens.functions.text import is_valid_ngram
from revlens.operators.phrases import phrase_occurrences, with_phrases
from revlens.operators.time import utc_month
from revlens.operators.counts import ranking_order
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.operators.stopwords import stop_set
from revlens.plans.common import load_reviews, load_stop_set, occurrences
from revlens.plans.run_log import COMPUTE, LOAD, PLAN, StageTimes, default_run_log
from revlens.plans.sql import filtered_cte, grams_cte
from revlens.session import work_path
from revlens.sources.reports import read_report, write_report

log = logging.getLogger(__name__)


def bigram_counts_by_rating(spark: SparkSession, root: str, scope: str = "global") -> DataFrame:
    """Every (rating, bigram) with its number of occurrences, no cut-off."""
    return phrase_counts(occurrences(spark, root, scope), ["rating"], "bigram")


def top_bigrams(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The ``k`` most frequent (rating, bigram) pairs; ties by rating (NULL first), then bigram.

    A lazy DataFrame, for composing with other jobs; ``global_bigram_top1000`` is the logged job.
    """
    return top_k(bigram_counts_by_rating(spark, root), k, "bigram")


def global_bigram_top1000(
    spark: SparkSession, root: str, k: int = 1000, report: str | None = None, run_log: str | None = None
) -> DataFrame:
    """The whole-corpus job over the stored review table, run and logged.

    Reads only ``content`` and ``score``, counts every (rating, bigram) group (the number of
    groups is reported), writes the top ``k`` as one CSV report ordered by count, appends the
    stage timings to the run log, and returns the report as read back from its file.
    """
    stop_words = spark.read.parquet(f"{root.rstrip('/')}/stop_words.parquet")
    return run_global_job(spark, f"{root.rstrip('/')}/app_reviews.parquet", stop_words, report, run_log, k).top


def global_trigram_top1000(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The whole-corpus ranking with three-word phrases."""
    occ = occurrences(spark, root, "global", n=3, out="trigram")
    return top_k(phrase_counts(occ, ["rating"], "trigram"), k, "trigram")


def distinct_bigram_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (rating, bigram) pairs, distinct bigram strings and total occurrences."""
    return distinct_pairs(bigram_counts_by_rating(spark, root), "bigram")


def bigram_review_frequency(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The ``k`` (rating, bigram) groups mentioned by the most stored rows.

    Ties by occurrences descending, then rating (NULL first), then bigram.
    """
    counts = bigram_mentions(spark, root)
    return counts.orderBy(
        F.col("reviews").desc(), F.col("occurrences").desc(), F.col("rating").asc_nulls_first(), F.col("bigram").asc()
    ).limit(k)


def bigram_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per (rating, bigram): stored rows that mention it (``reviews``) and total occurrences.

    Each review's valid bigrams are sorted inside the row and every element is flagged when it
    differs from its predecessor, so "mentions" and "occurrences" come from one explode and one
    aggregation (O(L log L) per review, no per-row shuffle).
    """
    reviews = load_reviews(spark, root, "global")
    stop = load_stop_set(spark, root, "global")
    lists = with_phrases(reviews, stop, 2, out="_phrases").select(
        "rating", F.array_sort(F.filter("_phrases", lambda p: is_valid_ngram(p))).alias("_sorted")
    )
    flagged = lists.select(
        "rating",
        F.explode_outer(
            F.transform(
                "_sorted",
                lambda x, i: F.struct(
                    x.alias("bigram"),
                    F.when(i == 0, F.lit(1)).when(F.col("_sorted")[i - 1] != x, F.lit(1)).otherwise(F.lit(0)).alias("first"),
                ),
            )
        ).alias("o"),
    )
    return flagged.where(F.col("o").isNotNull()).groupBy("rating", F.col("o.bigram").alias("bigram")).agg(
        F.sum("o.first").cast("bigint").alias("reviews"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def polarized_bigrams(spark: SparkSession, root: str, min_total: int = 50, k: int = 100) -> DataFrame:
    """Bigrams leaning to 1-star or 5-star: the ``k`` highest and ``k`` lowest 1-star shares.

    Only bigrams with at least ``min_total`` occurrences under ratings 1 and 5 together qualify.
    When at least ``2k`` qualify the two lists are disjoint.
    """
    counts = bigram_counts_by_rating(spark, root).where(F.col("rating").isin(1, 5))
    per = counts.groupBy("bigram").agg(
        F.sum(F.when(F.col("rating") == 1, F.col("count")).otherwise(F.lit(0))).cast("bigint").alias("neg"),
        F.sum(F.when(F.col("rating") == 5, F.col("count")).otherwise(F.lit(0))).cast("bigint").alias("pos"),
    )
    total = F.col("neg") + F.col("pos")
    # Written once: counted here and read by both lists below.
    qualifying = per.where(total >= min_total).withColumn("neg_share", F.col("neg") / total).checkpoint(eager=True)
    negative = qualifying.orderBy(F.col("neg_share").desc(), total.desc(), F.col("bigram").asc()).limit(k)
    candidates = qualifying
    if qualifying.count() >= 2 * k:
        candidates = qualifying.join(F.broadcast(negative.select("bigram")), "bigram", "left_anti")
    positive = candidates.orderBy(F.col("neg_share").asc(), total.desc(), F.col("bigram").asc()).limit(k)
    cols = ["lean", "bigram", "neg", "pos", "neg_share"]
    return negative.withColumn("lean", F.lit("negative")).select(*cols).unionByName(
        positive.withColumn("lean", F.lit("positive")).select(*cols)
    )


def monthly_top_bigrams(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` bigrams per UTC calendar month of the review time and rating."""
    reviews = load_reviews(spark, root, "global", extra=["at"]).withColumn("month", utc_month("at"))
    occ = phrase_occurrences(reviews, load_stop_set(spark, root, "global"), keep=["month", "rating"])
    counts = phrase_counts(occ, ["month", "rating"], "bigram")
    ranked = top_k_per_group(counts, ["month", "rating"], k, "bigram")
    return ranked.select("month", "rating", "rank", "bigram", "count")


TOP_REPORT_SCHEMA = StructType(
    [StructField("rating", IntegerType()), StructField("bigram", StringType()), StructField("count", LongType())]
)


@dataclass
class GlobalRun:
    """Outcome of one logged run of the whole-corpus job."""

    top: DataFrame
    reviews: int | None
    groups: int
    seconds: dict = field(default_factory=dict)
    report: str = ""
    run_log: str = ""


def weighted_counts(reviews: DataFrame, stop, n: int = 2, phrase: str = "bigram", collapse_repeats: bool = False) -> DataFrame:
    """Per-rating phrase counts; with ``collapse_repeats`` identical (text, rating) rows are
    merged first (inside each task, before any shuffle) and counted with their multiplicity.

    Collapsing pays off on corpora made of many exact copies, such as a replicated dataset: the
    text pipeline then runs once per distinct text instead of once per copy.
    """
    if not collapse_repeats:
        return phrase_counts(phrase_occurrences(reviews, stop, n=n, out=phrase), ["rating"], phrase)
    distinct = reviews.groupBy("review_text", "rating").agg(F.count(F.lit(1)).alias("_copies"))
    occ = phrase_occurrences(distinct, stop, keep=["rating", "_copies"], n=n, out=phrase)
    return occ.groupBy("rating", phrase).agg(F.sum("_copies").cast("bigint").alias("count"))


def run_global_job(
    spark: SparkSession,
    dataset: str,
    stop_words: DataFrame,
    report: str | None = None,
    run_log: str | None = None,
    k: int = 1000,
    fmt: str = "parquet",
    nodes: int | None = None,
    collapse_repeats: bool = False,
    count_reviews: bool = False,
    own_words: Sequence[str] = (),
) -> GlobalRun:
    """The whole-corpus job as a logged run over a stored review dataset.

    Reads only ``content`` and ``score`` (load; with ``count_reviews`` it also counts the
    reviews with text, which costs one more scan), defines the text pipeline (plan), counts
    every (rating, bigram) group and reports how many there are (compute), writes the top ``k``
    as one CSV ordered by count, and appends one timing row per stage to the Parquet run log (by
    default the one in the work folder). ``own_words`` are stop words besides the table's.
    The group counts are kept (memory, spilling to disk) between the group total and the
    export and released afterwards, so the text pipeline runs once. (Spark's ``Observation``
    would fold the two into one job, but it leaves the session unserialisable for later ML
    closures.)
    """
    report = report or work_path(spark, "global-top")
    run_log = run_log or default_run_log(spark)
    times = StageTimes()
    with times.stage(LOAD):
        raw = spark.read.parquet(dataset).select("content", "score")
        reviews = drop_incomplete(to_reviews(raw, keep=[]), "global")
        n_reviews = reviews.count() if count_reviews else None
    with times.stage(PLAN):
        stop = stop_set(stop_words, "global").with_words(own_words)
        counts = weighted_counts(spread(reviews), stop, 2, "bigram", collapse_repeats)
    with times.stage(COMPUTE):
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        groups = counts.count()
        write_report(top_k(counts, k, "bigram"), report, ranking_order(["rating"], "bigram"))
        counts.unpersist()
    times.append_to(spark, run_log, "global", fmt, nodes)
    log.info("%d distinct (rating, bigram) groups; report at %s, timings at %s", groups, report, run_log)
    return GlobalRun(read_report(spark, report, TOP_REPORT_SCHEMA), n_reviews, groups, times.seconds, report, run_log)


def drops_global_bigram_top1000(
    spark: SparkSession,
    root: str,
    target_rows: int = 20_000_000,
    k: int = 1000,
    dataset: str | None = None,
) -> DataFrame:
    """End to end: ingest and replicate the delivered exports, store them as Parquet,
    then run the logged whole-corpus job on the stored dataset.

    The stored dataset holds every record many times over, so the job collapses identical
    rows before the text pipeline; the counts are the same as counting every copy.
    """
    from revlens.plans.ingest import prepare_review_dataset
    from revlens.sources.tables import read_table

    dataset = dataset or work_path(spark, "prepared")
    prepare_review_dataset(spark, root, dataset, target_rows)
    stop_words = read_table(spark, root, "stop_words")
    return run_global_job(spark, dataset, stop_words, k=k, collapse_repeats=True).top


def cluster_nodes(spark: SparkSession) -> int:
    """Machines that run the session's executors now, 1 when local."""
    if spark.sparkContext.master.startswith("local"):
        return 1
    hosts = [info.host() for info in spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()]
    driver = spark.sparkContext.getConf().get("spark.driver.host")
    if driver in hosts:
        hosts.remove(driver)  # the driver is listed among the executors
    return len(set(hosts))


def scaling_benchmark_runs(
    spark: SparkSession,
    root: str,
    target_rows: int = 20_000_000,
    run_log: str | None = None,
    nodes: int | None = None,
) -> DataFrame:
    """One logged whole-corpus run over the review table replicated past ``target_rows``.

    The replicated corpus is written as Parquet and the job reads it back, exactly as a
    benchmark run does; the stage timings are appended to ``run_log`` tagged with the cluster's
    node count. Running this on clusters of different sizes against one run log builds the
    table that ``scaling_report`` and ``stage_time_breakdown`` summarise. Returns this run's
    log rows.
    """
    from revlens.operators.replicate import replicate_to
    from revlens.sources.tables import read_table, write_dataset

    dataset = work_path(spark, "benchmark-corpus")
    reviews = read_table(spark, root, "app_reviews", ["content", "score"])
    write_dataset(replicate_to(reviews, target_rows, copy=None), dataset)
    run_log = run_log or work_path(spark, "benchmark-log")
    stop_words = read_table(spark, root, "stop_words", ["word", "list_name", "used_by"])
    run = run_global_job(spark, dataset, stop_words, run_log=run_log, nodes=nodes or cluster_nodes(spark))
    return spark.read.parquet(run.run_log)


# DuckDB statement of bigram_counts_by_rating.
BIGRAM_COUNTS_BY_RATING_SQL = f"""WITH {filtered_cte()},
{grams_cte(2)}
SELECT rating, phrase AS bigram, count(*) AS count FROM valid GROUP BY ALL"""

# DuckDB statement of global_bigram_top1000.
GLOBAL_BIGRAM_TOP1000_SQL = f"""WITH {filtered_cte()},
{grams_cte(2)}
SELECT rating, phrase AS bigram, count(*) AS count FROM valid GROUP BY ALL
ORDER BY count DESC, rating ASC NULLS FIRST, bigram ASC LIMIT 1000"""

# DuckDB statement of global_trigram_top1000.
GLOBAL_TRIGRAM_TOP1000_SQL = f"""WITH {filtered_cte()},
{grams_cte(3)}
SELECT rating, phrase AS trigram, count(*) AS count FROM valid GROUP BY ALL
ORDER BY count DESC, rating ASC NULLS FIRST, trigram ASC LIMIT 1000"""

# DuckDB statement of distinct_bigram_pairs.
DISTINCT_BIGRAM_PAIRS_SQL = f"""WITH {filtered_cte()},
{grams_cte(2)},
counts AS (SELECT rating, phrase AS bigram, count(*) AS count FROM valid GROUP BY ALL)
SELECT count(*) AS pairs, count(DISTINCT bigram) AS bigrams, coalesce(sum(count), 0)::BIGINT AS occurrences FROM counts"""

# DuckDB statement of bigram_review_frequency; each stored row is told apart by its row number.
BIGRAM_REVIEW_FREQUENCY_SQL = f"""WITH numbered AS (SELECT *, row_number() OVER () AS rn FROM app_reviews),
{filtered_cte('numbered', cols='rn, review_id, app_name')},
{grams_cte(2, 'rn, rating')}
SELECT rating, phrase AS bigram, count(DISTINCT rn) AS reviews, count(*) AS occurrences FROM valid GROUP BY ALL
ORDER BY reviews DESC, occurrences DESC, rating ASC NULLS FIRST, bigram ASC LIMIT 1000"""

# DuckDB statement of bigram_mentions.
BIGRAM_MENTIONS_SQL = BIGRAM_REVIEW_FREQUENCY_SQL.split("\nORDER BY")[0]

# DuckDB statement of monthly_top_bigrams.
_MONTH_COLS = "review_id, app_name, CAST(date_trunc('month', timezone('UTC', \"at\")) AS DATE) AS month"
MONTHLY_TOP_BIGRAMS_SQL = f"""WITH {filtered_cte(cols=_MONTH_COLS)},
{grams_cte(2, 'month, rating')},
counts AS (SELECT month, rating, phrase AS bigram, count(*) AS count FROM valid GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month, rating ORDER BY count DESC, bigram ASC) AS rank FROM counts)
SELECT month, rating, CAST(rank AS INTEGER) AS rank, bigram, count FROM ranked WHERE rank <= 20"""

# DuckDB statement of polarized_bigrams.
POLARIZED_BIGRAMS_SQL = f"""WITH {filtered_cte()},
{grams_cte(2)},
counts AS (SELECT rating, phrase AS bigram, count(*) AS count FROM valid GROUP BY ALL),
per AS (SELECT bigram, sum(CASE WHEN rating = 1 THEN count ELSE 0 END)::BIGINT AS neg,
               sum(CASE WHEN rating = 5 THEN count ELSE 0 END)::BIGINT AS pos
        FROM counts WHERE rating IN (1, 5) GROUP BY bigram),
q AS (SELECT *, neg / (neg + pos) AS neg_share FROM per WHERE neg + pos >= 50),
n AS (SELECT * FROM q ORDER BY neg_share DESC, neg + pos DESC, bigram ASC LIMIT 100),
p AS (SELECT * FROM q WHERE bigram NOT IN (SELECT bigram FROM n) OR (SELECT count(*) FROM q) < 200 ORDER BY neg_share ASC, neg + pos DESC, bigram ASC LIMIT 100)
SELECT 'negative' AS lean, bigram, neg, pos, neg_share FROM n
UNION ALL SELECT 'positive' AS lean, bigram, neg, pos, neg_share FROM p"""
