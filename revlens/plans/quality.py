"""Corpus quality: exact repeats, review versions and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.dedupe import exact_copies, latest_versions
from revlens.operators.time import utc_month
from revlens.plans.common import REVIEWS
from revlens.sources.tables import read_table

# Rows arriving more than this long after they were written count as late.
LATE_AFTER_SECONDS = 172_800
MICROS_PER_HOUR = 3_600_000_000


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct full stored row, with how many copies of it are stored."""
    rows = read_table(spark, root, REVIEWS)
    return exact_copies(rows, ["review_id", "app_name", "at", "ingested_at"], "copies")


def latest_review_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each review id (latest ``at``, then latest ``ingested_at``).

    Versions that still tie are compared by all other columns in table order.
    """
    latest = latest_versions(read_table(spark, root, REVIEWS), versions="versions")
    return latest.select("review_id", "app_name", "content", "score", "at", "ingested_at", "versions")


def late_review_report(spark: SparkSession, root: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows, late rows and the largest arrival lag per (app_name, UTC month of ``at``)."""
    rows = read_table(spark, root, REVIEWS, ["app_name", "at", "ingested_at"])
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("at")
    return (
        rows.select("app_name", utc_month("at").alias("month"), lag_micros.alias("_lag"))
        .groupBy("app_name", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") > F.lit(late_after_seconds * 1_000_000), F.lit(1))).alias("late_rows"),
            (F.max("_lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
    )


# Keeps the rows of app_reviews that latest_review_versions keeps.
LATEST_ONLY_SQL = """QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY "at" DESC, ingested_at DESC,
  app_name DESC NULLS LAST, user_name DESC NULLS LAST, content DESC NULLS LAST, score DESC NULLS LAST,
  thumbs_up_count DESC NULLS LAST, review_created_version DESC NULLS LAST, reply_content DESC NULLS LAST,
  replied_at DESC NULLS LAST, app_version DESC NULLS LAST) = 1"""

_ALL_COLUMNS = (
    "review_id, app_name, user_name, content, score, thumbs_up_count, review_created_version, "
    '"at", reply_content, replied_at, app_version, ingested_at'
)

# DuckDB statement of dedupe_exact_rows.
DEDUPE_EXACT_ROWS_SQL = f"""SELECT review_id, app_name, "at", ingested_at, count(*) AS copies
FROM app_reviews GROUP BY {_ALL_COLUMNS}"""

# DuckDB statement of latest_review_versions.
LATEST_REVIEW_VERSIONS_SQL = f"""SELECT review_id, app_name, content, score, "at", ingested_at,
  count(DISTINCT "at") OVER (PARTITION BY review_id) AS versions
FROM app_reviews {LATEST_ONLY_SQL}"""

# DuckDB statement of late_review_report.
LATE_REVIEW_REPORT_SQL = """SELECT app_name, CAST(date_trunc('month', timezone('UTC', "at")) AS DATE) AS month,
  count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us("at") > 172800000000) AS late_rows,
  max(epoch_us(ingested_at) - epoch_us("at")) / 3600000000.0 AS max_lag_hours
FROM app_reviews GROUP BY ALL"""
