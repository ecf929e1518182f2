"""How reports change: with own stop words, with newly landed exports; and the reviews behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.rating import parse_rating
from revlens.functions.text import is_valid_ngram, ngrams, remove_stop_words
from revlens.operators.counts import ranking_order
from revlens.operators.dedupe import latest_versions
from revlens.operators.phrases import explode_phrases, with_phrases
from revlens.operators.reviews import drop_incomplete, to_reviews
from revlens.plans.app_job import APP_REPORT_SCHEMA, LATEST_APP_BIGRAM_TOP10_SQL, latest_app_bigram_top10, report_order, top_bigrams_of
from revlens.plans.common import REVIEWS, load_reviews, load_stop_set
from revlens.plans.global_job import GLOBAL_BIGRAM_TOP1000_SQL
from revlens.plans.ingest import merge_drops, quarantine_reason
from revlens.plans.quality import LATEST_ONLY_SQL
from revlens.plans.sql import filtered_cte, grams_cte, rating_sql
from revlens.session import ensure_checkpoint_dir, work_path
from revlens.sources.reports import read_report, write_report
from revlens.sources.tables import read_table

OWN_WORDS = ("Game", "best", "every")


def compare_rankings(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of either ranking with ``old_rank``, ``old_count``, ``new_rank`` and ``new_count``.

    NULL keys match each other; rank and count are NULL where a row is absent.
    """
    a = old.select(*keys, F.col("rank").alias("old_rank"), F.col("count").alias("old_count")).alias("a")
    b = new.select(*keys, F.col("rank").alias("new_rank"), F.col("count").alias("new_count")).alias("b")
    # The key columns as one struct: a full join needs an equality, and equal structs may hold NULLs.
    same = F.struct(*[F.col(f"a.{k}") for k in keys]) == F.struct(*[F.col(f"b.{k}") for k in keys])
    either = [F.when(F.col("a.old_rank").isNull(), F.col(f"b.{k}")).otherwise(F.col(f"a.{k}")).alias(k) for k in keys]
    return a.join(b, same, "full").select(*either, "old_rank", "old_count", "new_rank", "new_count")


def stop_list_impact(spark: SparkSession, root: str, own_words: Sequence[str] = OWN_WORDS, k: int = 1000) -> DataFrame:
    """The whole-corpus top ``k`` without and with ``own_words`` (ignoring case) as further stop words.

    Both rankings come from one pass: a review that holds no own word counts the same for both.
    """
    ensure_checkpoint_dir(spark)
    lists = with_phrases(load_reviews(spark, root), load_stop_set(spark, root), out="_old", keep_tokens=True)
    lists = lists.withColumn("_left", remove_stop_words("_filtered", {w.lower() for w in own_words}))
    lists = lists.withColumn("_new", ngrams("_left"))

    def tagged(phrases: str, old: int, new: int):
        return F.transform(phrases, lambda p: F.struct(p.alias("bigram"), F.lit(old).alias("old"), F.lit(new).alias("new")))

    same = F.size("_left") == F.size("_filtered")
    both = F.when(same, tagged("_old", 1, 1)).otherwise(F.concat(tagged("_old", 1, 0), tagged("_new", 0, 1)))
    found = explode_phrases(lists.withColumn("_tagged", both), ["rating"], "_tagged", "o").select("rating", "o.*").where(is_valid_ngram("bigram"))
    counts = found.groupBy("rating", "bigram").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()

    def ranked(count: str) -> DataFrame:
        order = ranking_order(["rating"], "bigram")
        top = counts.select("rating", "bigram", F.col(count).alias("count")).where("count > 0").orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))  # at most k rows

    return compare_rankings(ranked("old"), ranked("new"), ["rating", "bigram"])


def report_changes_after_drops(spark: SparkSession, root: str, store: str | None = None, report: str | None = None) -> DataFrame:
    """What entered, left or moved in the per-app report once the landed exports are merged.

    The whole records of all drops are merged into the stored table at ``store``; the new report is
    saved as one CSV at ``report``. Drops that were merged before change nothing.
    """
    merged = merge_drops(spark, root, store or work_path(spark, "reviews-merged"), quarantine_reason().isNull())
    report = report or work_path(spark, "report-after-drops")
    write_report(top_bigrams_of(merged, load_stop_set(spark, root, "app")), report, report_order())
    after = read_report(spark, report, APP_REPORT_SCHEMA)
    compared = compare_rankings(latest_app_bigram_top10(spark, root), after, ["app_name", "rating", "bigram"])
    change = (
        F.when(F.col("old_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left")
        .when(F.col("new_rank") < F.col("old_rank"), "up").when(F.col("new_rank") > F.col("old_rank"), "down")
    )
    return compared.withColumn("change", change.otherwise("same"))


def phrase_example_reviews(spark: SparkSession, root: str, places: int = 5) -> DataFrame:
    """For every phrase of the per-app report over current reviews, the most helpful reviews that hold it."""
    ensure_checkpoint_dir(spark)
    stop = load_stop_set(spark, root, "app")
    current = latest_versions(read_table(spark, root, REVIEWS)).select("review_id", "app_name", "content", "score", "thumbs_up_count", "at").checkpoint()
    phrases = top_bigrams_of(current, stop).drop("count")
    reviews = drop_incomplete(to_reviews(current, keep=["review_id", "app_name", "thumbs_up_count", "at"]), "app")
    lists = with_phrases(reviews, stop, out="_all").withColumn("_bigrams", F.array_distinct("_all"))
    held = explode_phrases(lists, ["app_name", "rating", "review_id", "thumbs_up_count", "at"], "_bigrams").alias("h")
    same = (F.col("h.app_name") == F.col("p.app_name")) & F.col("h.rating").eqNullSafe(F.col("p.rating")) & (F.col("h.bigram") == F.col("p.bigram"))
    found = held.join(phrases.alias("p"), same).select("p.*", "h.review_id", "h.thumbs_up_count", "h.at")
    helpful = Window.partitionBy("app_name", "rating", "bigram").orderBy(F.col("thumbs_up_count").desc_nulls_last(), F.col("at").desc(), F.col("review_id"))
    first = found.withColumn("place", F.row_number().over(helpful)).where(F.col("place") <= places)
    return first.join(current.select("review_id", "content"), "review_id").select(
        "app_name", "rating", "rank", "bigram", "place", "review_id", "thumbs_up_count", "at", "content"
    )


def reply_rating_change(spark: SparkSession, root: str) -> DataFrame:
    """How edits change a rating, by the rating before and whether the developer replied in between.

    An edit is a version of a review with the next later one. The reply counts if it came at or after
    the earlier version and before the later one.
    """
    reviews = read_table(spark, root, REVIEWS)
    rest = [c for c in reviews.columns if c not in ("review_id", "at", "ingested_at")]
    versions = reviews.groupBy("review_id", "at").agg(F.max(F.struct("ingested_at", *rest)).alias("v"))
    rated = versions.select("review_id", "at", parse_rating("v.score").alias("old_rating"), F.col("v.replied_at").alias("replied_at"))
    later = Window.partitionBy("review_id").orderBy("at")
    edits = rated.select("*", F.lead("at").over(later).alias("next_at"), F.lead("old_rating").over(later).alias("new_rating"))
    replied = F.coalesce((F.col("replied_at") >= F.col("at")) & (F.col("replied_at") < F.col("next_at")), F.lit(False))
    change = F.col("new_rating") - F.col("old_rating")
    return edits.where("old_rating IS NOT NULL AND new_rating IS NOT NULL").groupBy("old_rating", replied.alias("replied")).agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(change > 0).alias("raised"), F.count_if(change < 0).alias("lowered"), F.avg(change).alias("mean_change")
    )


_OWN = [w.lower() for w in OWN_WORDS]
_RANKED = "row_number() OVER (ORDER BY count DESC, rating ASC NULLS FIRST, bigram ASC)::INTEGER AS rank"
_WITHOUT_OWN = GLOBAL_BIGRAM_TOP1000_SQL.replace("NOT list_contains(stop.words, w)", f"NOT list_contains(list_concat(stop.words, {_OWN}), w)")

# DuckDB statement of stop_list_impact with its default words.
STOP_LIST_IMPACT_SQL = f"""WITH o AS (SELECT *, {_RANKED} FROM ({GLOBAL_BIGRAM_TOP1000_SQL})),
n AS (SELECT *, {_RANKED} FROM ({_WITHOUT_OWN}))
SELECT coalesce(o.rating, n.rating) AS rating, coalesce(o.bigram, n.bigram) AS bigram,
  o.rank AS old_rank, o.count AS old_count, n.rank AS new_rank, n.count AS new_count
FROM o FULL JOIN n ON o.bigram = n.bigram AND coalesce(o.rating, -99) = coalesce(n.rating, -99)"""

# DuckDB statement of phrase_example_reviews.
PHRASE_EXAMPLE_REVIEWS_SQL = f"""WITH p AS MATERIALIZED ({LATEST_APP_BIGRAM_TOP10_SQL}),
current AS (SELECT * FROM app_reviews {LATEST_ONLY_SQL}),
{filtered_cte('current', 'app')},
{grams_cte(2)},
held AS (SELECT DISTINCT review_id, app_name, rating, phrase FROM valid)
SELECT p.app_name, p.rating, p.rank, p.bigram,
  row_number() OVER (PARTITION BY p.app_name, p.rating, p.bigram ORDER BY c.thumbs_up_count DESC NULLS LAST, c."at" DESC, c.review_id)::INTEGER AS place,
  c.review_id, c.thumbs_up_count, c."at", c.content
FROM p JOIN held h ON h.app_name = p.app_name AND h.rating IS NOT DISTINCT FROM p.rating AND h.phrase = p.bigram
JOIN current c ON c.review_id = h.review_id QUALIFY place <= 5"""

# DuckDB statement of reply_rating_change.
REPLY_RATING_CHANGE_SQL = f"""WITH v AS (SELECT * FROM app_reviews {LATEST_ONLY_SQL.replace('PARTITION BY review_id', 'PARTITION BY review_id, "at"')}),
e AS (SELECT {rating_sql('score')} AS old_rating, lead({rating_sql('score')}) OVER w AS new_rating,
    coalesce(replied_at >= "at" AND replied_at < lead("at") OVER w, false) AS replied
  FROM v WINDOW w AS (PARTITION BY review_id ORDER BY "at"))
SELECT old_rating, replied, count(*) AS edits, count(*) FILTER (new_rating > old_rating) AS raised,
  count(*) FILTER (new_rating < old_rating) AS lowered, avg(new_rating - old_rating) AS mean_change
FROM e WHERE old_rating IS NOT NULL AND new_rating IS NOT NULL GROUP BY ALL"""
