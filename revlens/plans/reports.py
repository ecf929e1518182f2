"""Report tables behind the charts: rating slices, diverging drivers, app drill-downs, scaling.

The chart inputs are Spark jobs over the saved results. Reports that the original workflow
reloads from disk (the global top list, the per-app table) are written as one CSV file and
read back here, so the report path is exercised end to end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from revlens.functions.labels import polarity, signed_count, thousands_label
from revlens.functions.names import decode_name
from revlens.operators.counts import ranking_order
from revlens.plans.app_job import APP_REPORT_SCHEMA, app_top_bigrams, report_order
from revlens.plans.global_job import GLOBAL_BIGRAM_TOP1000_SQL, top_bigrams
from revlens.session import work_path
from revlens.sources.reports import read_report, write_report
from revlens.sources.tables import read_table

GLOBAL_REPORT_SCHEMA = StructType(
    [StructField("rating", IntegerType()), StructField("bigram", StringType()), StructField("count", LongType())]
)

# App name candidates for the drill-down charts, in the order they are tried.
DEFAULT_CANDIDATES = ("Chess Club", "Pixel Farm", "harbor", "Snap+Share", "Sleepy Owl", "Orbit Chat")


def global_order():
    return ranking_order(["rating"], "bigram")


def saved_global_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the global top list as one ordered CSV report and read it back."""
    path = path or work_path(spark, "global-report")
    write_report(top_bigrams(spark, root), path, global_order())
    return read_report(spark, path, GLOBAL_REPORT_SCHEMA)


def saved_app_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the per-app report as one ordered CSV report and read it back."""
    path = path or work_path(spark, "app-report")
    write_report(app_top_bigrams(spark, root), path, report_order())
    return read_report(spark, path, APP_REPORT_SCHEMA)


def report_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The global top list after a round trip through its CSV report."""
    return saved_global_report(spark, root)


def first_of_rating(top: DataFrame, rating: int, k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of one rating in the top list's order, numbered 1..k.

    ``top`` is bounded (a top-k list), so numbering it in one window is cheap.
    """
    rows = top.where(F.col("rating") == rating).orderBy(*global_order()).limit(k)
    w = Window.orderBy(*global_order())
    return rows.withColumn(position, F.row_number().over(w).cast("int"))


def top_bigrams_for_rating(spark: SparkSession, root: str, rating: int = 5, k: int = 10) -> DataFrame:
    """The first ``k`` bigrams of one rating taken from the global top list."""
    rows = first_of_rating(top_bigrams(spark, root), rating, k)
    return rows.select("position", "rating", "bigram", "count")


def signed_driver_counts(spark: SparkSession, root: str, negative: int = 1, positive: int = 5) -> DataFrame:
    """Top-list rows of the two extreme ratings with signed counts, polarity and a label."""
    top = top_bigrams(spark, root).where(F.col("rating").isin(negative, positive))
    signed = top.withColumn("signed_count", signed_count("rating", "count", negative))
    return signed.select(
        "rating", "bigram", "signed_count", polarity("signed_count").alias("polarity"), thousands_label("count").alias("label")
    )


def global_diverging_drivers(
    spark: SparkSession, root: str, negative: int = 1, positive: int = 5, k: int = 10, report_path: str | None = None
) -> DataFrame:
    """Top ``k`` negative drivers then top ``k`` positive ones, each reversed, in chart order.

    Both lists hold at most ``k`` rows, so the chart positions come from one small window.
    """
    top = saved_global_report(spark, root, report_path)
    neg = first_of_rating(top, negative, k, "_r").withColumn("_side", F.lit(0))
    pos = first_of_rating(top, positive, k, "_r").withColumn("_side", F.lit(1))
    both = neg.unionByName(pos)
    chart = Window.orderBy(F.col("_side").asc(), F.col("_r").desc())
    return both.select(
        F.row_number().over(chart).cast("int").alias("position"),
        "rating",
        "bigram",
        F.when(F.col("_side") == 0, -F.col("count")).otherwise(F.col("count")).alias("signed_count"),
        thousands_label("count").alias("label"),
    )


def resolve_candidates(apps: DataFrame, candidates: Sequence[str], limit: int = 4) -> DataFrame:
    """Match candidates to apps by case-insensitive substring of the decoded name.

    ``apps`` holds encoded ``app_name``. One aggregation pass finds, for every candidate, the
    matching app with the smallest encoded name; no join with the app list is needed. Returns
    ``position``, ``candidate``, ``app_name`` (decoded) and ``app_tag`` (encoded) for the
    first ``limit`` candidates that match.
    """
    named = apps.select(F.col("app_name").alias("tag"), decode_name("app_name").alias("display"))
    lowered = F.lower(F.col("display"))
    firsts = [
        F.min(F.when(lowered.contains(F.lit(c.lower())), F.struct(F.col("tag"), F.col("display")))).alias(f"_m{i}")
        for i, c in enumerate(candidates)
    ]
    found = named.agg(*firsts)
    entries = F.array(
        *[F.struct(F.lit(i).alias("i"), F.lit(c).alias("candidate"), F.col(f"_m{i}").alias("m")) for i, c in enumerate(candidates)]
    )
    listed = found.select(F.explode(entries).alias("e")).where(F.col("e.m").isNotNull())
    w = Window.orderBy("e.i")
    ranked = listed.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= limit)
    return ranked.select(
        "position",
        F.col("e.candidate").alias("candidate"),
        F.col("e.m.display").alias("app_name"),
        F.col("e.m.tag").alias("app_tag"),
    )


def resolve_report_apps(
    spark: SparkSession, root: str, candidates: Sequence[str] = DEFAULT_CANDIDATES, limit: int = 4
) -> DataFrame:
    """The first ``limit`` candidates found among the apps of the per-app report."""
    apps = app_top_bigrams(spark, root).select("app_name").distinct()
    return resolve_candidates(apps, candidates, limit).select("position", "candidate", "app_name")


def drilldown(report: DataFrame, resolved: DataFrame, rating: int, k: int = 5) -> DataFrame:
    """Ranks 1..k of ``rating`` for each resolved candidate, or one row of NULLs when it has none.

    ``resolved`` holds at most a handful of rows and the matching report rows are at most
    ``k`` per candidate, so both sides of the final join are bounded by construction.
    """
    wanted = report.where((F.col("rating") == rating) & (F.col("rank") <= k))
    matched = wanted.join(F.broadcast(resolved.select(F.col("app_tag").alias("app_name"), "candidate")), "app_name")
    rows = matched.select("candidate", "rank", "bigram", "count")
    return (
        resolved.select("position", "candidate", "app_name")
        .join(F.broadcast(rows), "candidate", "left")
        .select("candidate", "app_name", "rank", "bigram", "count")
    )


def app_pain_points_top5(
    spark: SparkSession, root: str, candidates: Sequence[str] = DEFAULT_CANDIDATES, rating: int = 1, k: int = 5, limit: int = 4
) -> DataFrame:
    """Top ``k`` 1-star bigrams of up to ``limit`` selected apps, from the saved per-app report."""
    report = saved_app_report(spark, root)
    resolved = resolve_candidates(report.select("app_name").distinct(), candidates, limit)
    return drilldown(report, resolved, rating, k)


def app_success_factors_top5(
    spark: SparkSession, root: str, candidates: Sequence[str] = DEFAULT_CANDIDATES, rating: int = 5, k: int = 5, limit: int = 4
) -> DataFrame:
    """Top ``k`` 5-star bigrams of up to ``limit`` selected apps, from the saved per-app report."""
    return app_pain_points_top5(spark, root, candidates, rating, k, limit)


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "run_metrics", ["run_id", "job", "stage", "seconds", "format", "nodes", "started_at"])
    return rows.where(F.col("nodes").isNotNull() & F.col("seconds").isNotNull()).distinct()


def scaling_report(spark: SparkSession, root: str, job: str = "global", stage: str = "Total_Execution") -> DataFrame:
    """Mean total time per node count, speedup over one node and parallel efficiency."""
    runs = _metrics(spark, root).where((F.col("job") == job) & (F.col("stage") == stage))
    per = runs.groupBy("nodes").agg(
        F.count_distinct("run_id").alias("runs"), F.avg("seconds").alias("mean_seconds")
    )
    one_node = per.where(F.col("nodes") == 1).select("mean_seconds").scalar()
    speedup = one_node / F.col("mean_seconds")
    return per.select(
        "nodes", "runs", "mean_seconds", speedup.alias("speedup"), (speedup / F.col("nodes")).alias("efficiency")
    )


def stage_time_breakdown(spark: SparkSession, root: str, total_stage: str = "Total_Execution") -> DataFrame:
    """Mean time of every stage per (job, node count) and its share of the mean total."""
    per = _metrics(spark, root).groupBy("job", "stage", "nodes").agg(
        F.count_distinct("run_id").alias("runs"), F.avg("seconds").alias("mean_seconds")
    )
    totals = per.where(F.col("stage") == total_stage).select("job", "nodes", F.col("mean_seconds").alias("_total"))
    return per.join(totals, ["job", "nodes"], "left").select(
        "job", "stage", "nodes", "runs", "mean_seconds", (F.col("mean_seconds") / F.col("_total")).alias("share")
    )


def scaling_forecast(spark: SparkSession, root: str, sizes: Sequence[int] = (12, 16, 24, 32), stage: str = "Total_Execution") -> DataFrame:
    """Run times on clusters of ``sizes`` nodes, and the share of each job that more nodes don't shorten.

    Per job, ``seconds = a + b / nodes`` is fitted to all logged runs by least squares, neither part
    below 0. Jobs logged on fewer than two cluster sizes are left out.
    """
    runs = _metrics(spark, root).where((F.col("stage") == stage) & (F.col("nodes") >= 1))
    y, x = F.col("seconds"), 1 / F.col("nodes")
    sums = runs.groupBy("job").agg(
        F.count_distinct("nodes").alias("sizes"), F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"),
        F.avg(y).alias("serial_only"), (F.sum(x * y) / F.sum(x * x)).alias("spread_only"),
    )
    # A part below 0 is set to 0, and the other one is fitted on its own.
    fitted = sums.where("sizes >= 2").select(
        "job",
        F.when(F.col("b") < 0, F.col("serial_only")).otherwise(F.greatest("a", F.lit(0.0))).alias("a"),
        F.when(F.col("b") < 0, 0.0).when(F.col("a") < 0, F.col("spread_only")).otherwise(F.col("b")).alias("b"),
        F.explode(F.array(*[F.lit(n) for n in sizes]).cast("array<int>")).alias("nodes"),
    )
    predicted = fitted.withColumn("predicted_seconds", F.col("a") + F.col("b") / F.col("nodes"))
    predicted = predicted.withColumn("predicted_speedup", F.try_divide(F.col("a") + F.col("b"), "predicted_seconds"))
    return predicted.select(
        "job", "nodes", F.try_divide("a", F.col("a") + F.col("b")).alias("serial_share"), "predicted_seconds", "predicted_speedup",
        F.try_divide("predicted_speedup", "nodes").alias("predicted_efficiency"),
    )


# DuckDB statement of scaling_forecast with its default sizes.
SCALING_FORECAST_SQL = """WITH r AS (SELECT DISTINCT * FROM run_metrics WHERE stage = 'Total_Execution' AND seconds IS NOT NULL AND nodes >= 1),
m AS (SELECT job, regr_intercept(seconds, 1 / nodes) AS a, regr_slope(seconds, 1 / nodes) AS b, avg(seconds) AS m, sum(seconds / nodes) / sum(1 / nodes / nodes) AS s
  FROM r GROUP BY job HAVING count(DISTINCT nodes) >= 2),
f AS (SELECT job, CASE WHEN b < 0 THEN m WHEN a < 0 THEN 0 ELSE a END AS a, CASE WHEN b < 0 THEN 0 WHEN a < 0 THEN s ELSE b END AS b FROM m),
p AS (SELECT *, a + b / nodes AS t FROM f, (SELECT unnest([12, 16, 24, 32]) AS nodes))
SELECT job, nodes, a / nullif(a + b, 0) AS serial_share, t AS predicted_seconds, (a + b) / nullif(t, 0) AS predicted_speedup, (a + b) / nullif(t, 0) / nodes AS predicted_efficiency FROM p"""

# DuckDB statement of scaling_report with its default job.
SCALING_REPORT_SQL = """WITH r AS (SELECT DISTINCT * FROM run_metrics
  WHERE job = 'global' AND stage = 'Total_Execution' AND nodes IS NOT NULL AND seconds IS NOT NULL),
p AS (SELECT nodes, count(DISTINCT run_id) AS runs, avg(seconds) AS mean_seconds FROM r GROUP BY nodes),
b AS (SELECT mean_seconds AS t1 FROM p WHERE nodes = 1)
SELECT nodes, runs, mean_seconds, t1 / mean_seconds AS speedup, t1 / mean_seconds / nodes AS efficiency
FROM p LEFT JOIN b ON true"""

# DuckDB statement of stage_time_breakdown.
STAGE_TIME_BREAKDOWN_SQL = """WITH r AS (SELECT DISTINCT * FROM run_metrics WHERE nodes IS NOT NULL AND seconds IS NOT NULL),
p AS (SELECT job, stage, nodes, count(DISTINCT run_id) AS runs, avg(seconds) AS mean_seconds FROM r GROUP BY ALL),
t AS (SELECT job, nodes, mean_seconds AS total FROM p WHERE stage = 'Total_Execution')
SELECT p.job, p.stage, p.nodes, p.runs, p.mean_seconds, p.mean_seconds / t.total AS share
FROM p LEFT JOIN t ON p.job = t.job AND p.nodes = t.nodes"""


_TOP = f"top AS ({GLOBAL_BIGRAM_TOP1000_SQL})"

# DuckDB statement of top_bigrams_for_rating with its default parameters.
TOP_BIGRAMS_FOR_RATING_SQL = f"""WITH {_TOP}
SELECT CAST(row_number() OVER (ORDER BY count DESC, bigram ASC) AS INTEGER) AS position, rating, bigram, count
FROM top WHERE rating = 5 QUALIFY position <= 10"""

# DuckDB statement of signed_driver_counts.
SIGNED_DRIVER_COUNTS_SQL = f"""WITH {_TOP}
SELECT rating, bigram, CASE WHEN rating = 1 THEN -count ELSE count END AS signed_count,
       CASE WHEN rating = 1 THEN 'negative' ELSE 'positive' END AS polarity, format('{{:,}}', count) AS label
FROM top WHERE rating IN (1, 5)"""

# DuckDB statement of global_diverging_drivers.
GLOBAL_DIVERGING_DRIVERS_SQL = f"""WITH {_TOP},
n AS (SELECT *, row_number() OVER (ORDER BY count DESC, bigram ASC) AS r FROM top WHERE rating = 1 QUALIFY r <= 10),
p AS (SELECT *, row_number() OVER (ORDER BY count DESC, bigram ASC) AS r FROM top WHERE rating = 5 QUALIFY r <= 10),
b AS (SELECT 0 AS side, * FROM n UNION ALL SELECT 1 AS side, * FROM p)
SELECT CAST(row_number() OVER (ORDER BY side, r DESC) AS INTEGER) AS position, rating, bigram,
       CASE WHEN side = 0 THEN -count ELSE count END AS signed_count, format('{{:,}}', count) AS label
FROM b"""
