"""Per-app phrase jobs: the phrases behind each app's ratings.

The per-app jobs need both text and app, and use only the stop words marked ``used_by = 'all'``
so that brand words stay visible within an app. App names stay encoded and match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from revlens.operators.counts import phrase_counts, top_k_per_group
from revlens.operators.dedupe import latest_versions
from revlens.operators.ordering import number_rows
from revlens.operators.phrases import phrase_occurrences
from revlens.operators.reviews import drop_incomplete, spread, to_reviews
from revlens.operators.stopwords import StopSet, stop_set
from revlens.plans.common import REVIEWS, STOP_WORDS, load_reviews, load_stop_set, occurrences
from revlens.plans.quality import LATEST_ONLY_SQL
from revlens.plans.run_log import COMPUTE, LOAD, PLAN, StageTimes, default_run_log
from revlens.plans.sql import filtered_cte, grams_cte, rating_sql
from revlens.session import work_path
from revlens.sources.reports import read_report, write_report
from revlens.sources.tables import read_table, table_path

REPORT_COLUMNS = ["app_name", "rating", "rank", "bigram", "count"]
APP_REPORT_SCHEMA = StructType(
    [
        StructField("app_name", StringType()),
        StructField("rating", IntegerType()),
        StructField("rank", IntegerType()),
        StructField("bigram", StringType()),
        StructField("count", LongType()),
    ]
)


def report_order():
    """Export order of the per-app report: app, rating (NULL first), rank."""
    return [F.col("app_name").asc(), F.col("rating").asc_nulls_first(), F.col("rank").asc()]


def bigram_counts_by_app_rating(spark: SparkSession, root: str, app: str | None = None) -> DataFrame:
    """Every (app_name, rating, bigram) with its number of occurrences (of one app if given)."""
    where = None if app is None else F.col("app_name") == F.lit(app)
    occ = occurrences(spark, root, "app", keep=["app_name", "rating"], where=where)
    return phrase_counts(occ, ["app_name", "rating"], "bigram")


def rank_app_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_per_group(counts, ["app_name", "rating"], k, "bigram")
    return ranked.select(*REPORT_COLUMNS)


def app_top_bigrams(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ranks 1..k of each (app_name, rating) group by count, then bigram (a lazy DataFrame)."""
    return rank_app_bigrams(bigram_counts_by_app_rating(spark, root), k)


@dataclass
class AppRun:
    """Outcome of one logged run of the per-app job."""

    top: DataFrame
    seconds: dict
    report: str
    run_log: str


def run_app_job(
    spark: SparkSession,
    dataset: str,
    stop_words: DataFrame,
    report: str | None = None,
    run_log: str | None = None,
    k: int = 10,
    nodes: int | None = None,
    own_words: Sequence[str] = (),
) -> AppRun:
    """The per-app job as a logged run over a stored review dataset.

    Writes ranks 1..k of every (app_name, rating) group as one CSV report ordered by app, rating (NULL
    first) and rank, and appends the stage timings to the run log (by default the one in the work
    folder). ``own_words`` are stop words besides the table's.
    """
    report = report or work_path(spark, "app-report")
    run_log = run_log or default_run_log(spark)
    times = StageTimes()
    with times.stage(LOAD):
        stored = spread(spark.read.parquet(dataset).select("app_name", "content", "score"))
    with times.stage(PLAN):
        top = top_bigrams_of(stored, stop_set(stop_words, "app").with_words(own_words), k)
    with times.stage(COMPUTE):
        write_report(top, report, report_order())
    times.append_to(spark, run_log, "per_app", nodes=nodes)
    return AppRun(read_report(spark, report, APP_REPORT_SCHEMA), times.seconds, report, run_log)


def app_bigram_top10(spark: SparkSession, root: str, k: int = 10, report: str | None = None) -> DataFrame:
    """The per-app job over the stored reviews, logged, and returned as read back from its report."""
    return run_app_job(spark, table_path(root, REVIEWS), read_table(spark, root, STOP_WORDS), report, k=k).top


def latest_app_bigram_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The per-app ranking over current reviews only: the latest version of each review id."""
    return top_bigrams_of(latest_versions(read_table(spark, root, REVIEWS)), load_stop_set(spark, root, "app"), k)


def top_bigrams_of(stored: DataFrame, stop: StopSet, k: int = 10) -> DataFrame:
    """The per-app ranking of any rows with ``app_name``, ``content`` and ``score``."""
    reviews = drop_incomplete(to_reviews(stored, keep=["app_name"]), "app")
    occ = phrase_occurrences(reviews, stop, keep=["app_name", "rating"])
    return rank_app_bigrams(phrase_counts(occ, ["app_name", "rating"], "bigram"), k)


def order_app_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-app report numbered in export order."""
    numbered = number_rows(app_top_bigrams(spark, root), report_order(), "row_no")
    return numbered.select("row_no", *REPORT_COLUMNS)


def app_rating_slice(spark: SparkSession, root: str, app: str = "Pixel%20Farm%20Saga", rating: int | None = 1) -> DataFrame:
    """The per-app report rows of one encoded app and one rating (None selects NULL ratings).

    Only the app's rows are read: the app filter is applied at the Parquet scan.
    """
    report = rank_app_bigrams(bigram_counts_by_app_rating(spark, root, app))
    return report.where(F.col("rating").eqNullSafe(F.lit(rating).cast("int")))


def app_distinctive_bigrams(spark: SparkSession, root: str, k: int = 10, min_count: int = 5) -> DataFrame:
    """Bigrams that set an app apart: per (app_name, rating), the ``k`` bigrams with the highest
    lift, i.e. their share of the app's bigram occurrences at that rating divided by their
    share among all apps at that rating. Only bigrams the app uses at least ``min_count`` times
    rank; ties by count descending, then bigram.

    Built from the per-app counts with three aggregations (per group, per rating and bigram,
    per rating) joined on their keys: no step sees more than one group's totals at a time.
    """
    # Written once to the checkpoint folder: four branches below read it.
    counts = bigram_counts_by_app_rating(spark, root).checkpoint(eager=True)
    group_total = counts.groupBy("app_name", "rating").agg(F.sum("count").alias("_group"))
    phrase_total = counts.groupBy("rating", "bigram").agg(F.sum("count").alias("_phrase"))
    rating_total = counts.groupBy("rating").agg(F.sum("count").alias("_rating"))
    on_rating = F.col("c.rating").eqNullSafe(F.col("r.rating"))
    joined = (
        counts.where(F.col("count") >= min_count).alias("c")
        .join(group_total.alias("g"), (F.col("c.app_name") == F.col("g.app_name")) & F.col("c.rating").eqNullSafe(F.col("g.rating")))
        .join(phrase_total.alias("p"), F.col("c.rating").eqNullSafe(F.col("p.rating")) & (F.col("c.bigram") == F.col("p.bigram")))
        .join(rating_total.alias("r"), on_rating)
    )
    lift = (F.col("c.count") / F.col("_group")) / (F.col("_phrase") / F.col("_rating"))
    scored = joined.select(
        F.col("c.app_name").alias("app_name"),
        F.col("c.rating").alias("rating"),
        F.col("c.bigram").alias("bigram"),
        F.col("c.count").alias("count"),
        lift.alias("lift"),
    )
    w = Window.partitionBy("app_name", "rating").orderBy(F.col("lift").desc(), F.col("count").desc(), F.col("bigram").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("app_name", "rating", "rank", "bigram", "count", "lift")


def rating_distribution_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per (app_name, rating) and their share of the app's reviews."""
    reviews = load_reviews(spark, root, "app", keep=["app_name"])
    counts = reviews.groupBy("app_name", "rating").agg(F.count(F.lit(1)).alias("reviews"))
    per_app = Window.partitionBy("app_name")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_app))


_APP_COUNTS = f"""WITH {filtered_cte(scope='app')},
{grams_cte(2)},
counts AS (SELECT app_name, rating, phrase AS bigram, count(*) AS count FROM valid WHERE app_name IS NOT NULL GROUP BY ALL)"""

# DuckDB statement of bigram_counts_by_app_rating.
BIGRAM_COUNTS_BY_APP_RATING_SQL = f"""{_APP_COUNTS}
SELECT * FROM counts"""

# DuckDB statement of app_bigram_top10.
APP_BIGRAM_TOP10_SQL = f"""{_APP_COUNTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY app_name, rating ORDER BY count DESC, bigram ASC) AS rank FROM counts)
SELECT app_name, rating, CAST(rank AS INTEGER) AS rank, bigram, count FROM ranked WHERE rank <= 10"""

# DuckDB statement of order_app_report.
ORDER_APP_REPORT_SQL = f"""SELECT row_number() OVER (ORDER BY app_name, rating NULLS FIRST, rank) AS row_no, *
FROM ({APP_BIGRAM_TOP10_SQL})"""

# DuckDB statement of app_rating_slice with its default parameters.
APP_RATING_SLICE_SQL = f"""SELECT * FROM ({APP_BIGRAM_TOP10_SQL}) WHERE app_name = 'Pixel%20Farm%20Saga' AND rating = 1"""

# DuckDB statement of app_distinctive_bigrams with its default parameters.
APP_DISTINCTIVE_BIGRAMS_SQL = f"""{_APP_COUNTS},
g AS (SELECT app_name, rating, sum(count) AS gt FROM counts GROUP BY ALL),
p AS (SELECT rating, bigram, sum(count) AS pt FROM counts GROUP BY ALL),
r AS (SELECT rating, sum(count) AS rt FROM counts GROUP BY ALL),
s AS (
  SELECT c.app_name, c.rating, c.bigram, c.count, (c.count / g.gt) / (p.pt / r.rt) AS lift
  FROM counts c
  JOIN g ON c.app_name = g.app_name AND c.rating IS NOT DISTINCT FROM g.rating
  JOIN p ON c.rating IS NOT DISTINCT FROM p.rating AND c.bigram = p.bigram
  JOIN r ON c.rating IS NOT DISTINCT FROM r.rating
  WHERE c.count >= 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY app_name, rating ORDER BY lift DESC, count DESC, bigram ASC) AS rank FROM s)
SELECT app_name, rating, CAST(rank AS INTEGER) AS rank, bigram, count, lift FROM ranked WHERE rank <= 10"""

# DuckDB statement of rating_distribution_by_app.
RATING_DISTRIBUTION_BY_APP_SQL = f"""WITH r AS (
  SELECT app_name, {rating_sql('score')} AS rating FROM app_reviews WHERE content IS NOT NULL AND app_name IS NOT NULL),
c AS (SELECT app_name, rating, count(*) AS reviews FROM r GROUP BY ALL)
SELECT app_name, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY app_name) AS share FROM c"""

# DuckDB statement of latest_app_bigram_top10.
LATEST_APP_BIGRAM_TOP10_SQL = (
    f"WITH latest AS (SELECT * FROM app_reviews {LATEST_ONLY_SQL}),\n"
    + APP_BIGRAM_TOP10_SQL.replace("WITH ", "", 1).replace("FROM app_reviews, stop", "FROM latest, stop")
)
