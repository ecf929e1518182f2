"""What 1-star reviews complain about: across apps, by cause, and from release to release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.text import is_valid_ngram, words
from revlens.operators.cosine import cosine_pairs
from revlens.operators.counts import phrase_counts
from revlens.operators.phrases import explode_phrases, with_phrases
from revlens.plans.app_job import BIGRAM_COUNTS_BY_APP_RATING_SQL
from revlens.plans.common import load_reviews, load_stop_set, occurrences
from revlens.plans.sql import filtered_cte, grams_cte, rating_sql, tokens_sql
from revlens.session import ensure_checkpoint_dir

TECHNICAL = (
    "crash", "crashes", "crashed", "crashing", "bug", "bugs", "freeze", "freezes", "freezing",
    "lag", "laggy", "slow", "broken", "error", "errors", "battery", "stuck",
)
BUSINESS = (
    "ad", "ads", "money", "price", "pay", "paid", "expensive", "overpriced", "subscription",
    "scam", "refund", "charged", "design", "layout", "interface",
)
# The number that starts a version text; longer ones don't fit 64 bits.
RELEASE = r"^([0-9]{1,18})(?:\.|$)"


def app_complaint_similarity(spark: SparkSession, root: str, rating: int = 1) -> DataFrame:
    """How alike the complaints of every two apps are: shared bigrams and the cosine of their counts."""
    ensure_checkpoint_dir(spark)
    occ = occurrences(spark, root, "app", keep=["app_name", "rating"]).where(F.col("rating") == rating)
    counts = phrase_counts(occ, ["app_name"], "bigram").checkpoint()  # read several times below
    return cosine_pairs(counts, "app_name", "bigram", "count").select(
        F.col("a").alias("app_a"), F.col("b").alias("app_b"), F.col("shared").alias("shared_bigrams"), "similarity"
    )


def _complaints(spark: SparkSession, root: str, rating: int, extra: Sequence[str] = ()) -> DataFrame:
    return load_reviews(spark, root, "app", keep=["app_name"], extra=extra).where(F.col("rating") == rating)


def _names_any(tokens: Column, listed: Sequence[str]) -> Column:
    return F.arrays_overlap(tokens, F.array(*[F.lit(w.lower()) for w in listed]).cast("array<string>"))


def complaint_causes_by_app(
    spark: SparkSession, root: str, technical: Sequence[str] = TECHNICAL, business: Sequence[str] = BUSINESS, rating: int = 1
) -> DataFrame:
    """Reviews of each app by the cause that their words name, with the most frequent bigram of each.

    ``share`` is that of the app's reviews at this rating. A review that names words of both lists
    counts as ``both``, one that names none as ``neither``. Whole words match, ignoring case.
    """
    tokens = words("review_text")
    named = _complaints(spark, root, rating).withColumns({"_technical": _names_any(tokens, technical), "_business": _names_any(tokens, business)})
    cause = F.when(F.expr("_technical AND _business"), "both").when(F.col("_technical"), "technical").when(F.col("_business"), "business")
    tagged = with_phrases(named.withColumn("cause", cause.otherwise("neither")), load_stop_set(spark, root, "app"), out="_bigrams")
    # One row per bigram; the first row of a review, which is there without bigrams too, counts the review.
    rows = tagged.select("app_name", "cause", F.posexplode_outer("_bigrams").alias("_place", "_phrase"))
    rows = rows.select("app_name", "cause", F.when(is_valid_ngram("_phrase"), F.col("_phrase")).alias("bigram"), (F.coalesce("_place", F.lit(0)) == 0).alias("_first"))
    counts = rows.groupBy("app_name", "cause", "bigram").agg(F.count_if("_first").alias("reviews"), F.count(F.lit(1)).alias("count"))
    top = F.min(F.when(F.col("bigram").isNotNull(), F.struct((-F.col("count")).alias("minus"), "bigram")))
    groups = counts.groupBy("app_name", "cause").agg(F.sum("reviews").alias("reviews"), top.alias("_top"))
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("app_name"))
    return groups.select("app_name", "cause", "reviews", share.alias("share"), F.col("_top.bigram").alias("top_bigram"), (-F.col("_top.minus")).alias("top_count"))


def release_regressions(spark: SparkSession, root: str, rating: int = 1) -> DataFrame:
    """Bigrams that a larger share of an app's reviews mention than under its release before.

    A release is the number that starts a review's version text; reviews without one are left out.
    The release before is the next lower one with reviews at this rating.
    """
    release = F.regexp_extract("review_created_version", RELEASE, 1).try_cast("bigint")
    reviews = _complaints(spark, root, rating, ["review_created_version"]).withColumn("release", release).where(F.col("release").isNotNull())
    sizes = reviews.groupBy("app_name", "release").agg(F.count(F.lit(1)).alias("reviews"))
    sizes = sizes.withColumn("previous_release", F.lag("release").over(Window.partitionBy("app_name").orderBy("release")))

    lists = with_phrases(reviews, load_stop_set(spark, root, "app"), out="_all")
    distinct = lists.withColumn("_bigrams", F.array_distinct(F.filter("_all", lambda p: is_valid_ngram(p))))
    mentions = explode_phrases(distinct, ["app_name", "release"], "_bigrams").groupBy("app_name", "release", "bigram").agg(F.count(F.lit(1)).alias("mentions"))
    shares = mentions.join(sizes, ["app_name", "release"]).withColumn("share", F.col("mentions") / F.col("reviews"))
    earlier = Window.partitionBy("app_name", "bigram").orderBy("release")
    follows = F.lag("release").over(earlier) == F.col("previous_release")
    previous = F.when(follows, F.lag("share").over(earlier)).otherwise(0.0)
    return (
        shares.withColumn("previous_share", previous)
        .where("previous_release IS NOT NULL AND share > previous_share")
        .select("app_name", "release", "bigram", "previous_release", "mentions", "reviews", "share", "previous_share")
    )


# DuckDB statement of app_complaint_similarity.
APP_COMPLAINT_SIMILARITY_SQL = f"""WITH c AS MATERIALIZED (SELECT * FROM ({BIGRAM_COUNTS_BY_APP_RATING_SQL}) WHERE rating = 1),
n AS (SELECT app_name, sum(count * count)::DOUBLE AS s FROM c GROUP BY ALL),
d AS (SELECT a.app_name AS a, b.app_name AS b, count(*) AS shared, sum(a.count * b.count)::DOUBLE AS dot
  FROM c a JOIN c b ON a.bigram = b.bigram AND a.app_name < b.app_name GROUP BY ALL)
SELECT x.app_name AS app_a, y.app_name AS app_b, coalesce(shared, 0) AS shared_bigrams, coalesce(dot, 0) / sqrt(x.s * y.s) AS similarity
FROM n x JOIN n y ON x.app_name < y.app_name LEFT JOIN d ON d.a = x.app_name AND d.b = y.app_name"""

_NUMBERED = "numbered AS (SELECT *, row_number() OVER () AS rn FROM app_reviews WHERE app_name IS NOT NULL)"

# DuckDB statement of complaint_causes_by_app with its default words.
COMPLAINT_CAUSES_BY_APP_SQL = f"""WITH {_NUMBERED},
r AS (SELECT rn, app_name, list_has_any({tokens_sql('content')}, {list(TECHNICAL)}) AS t, list_has_any({tokens_sql('content')}, {list(BUSINESS)}) AS b
  FROM numbered WHERE content IS NOT NULL AND {rating_sql('score')} = 1),
c AS (SELECT rn, app_name, CASE WHEN t AND b THEN 'both' WHEN t THEN 'technical' WHEN b THEN 'business' ELSE 'neither' END AS cause FROM r),
s AS (SELECT app_name, cause, count(*) AS reviews FROM c GROUP BY ALL),
{filtered_cte('numbered', 'app', 'rn')},
{grams_cte(2, 'rn')},
g AS (SELECT app_name, cause, phrase, count(*) AS n FROM c JOIN valid USING (rn) GROUP BY app_name, cause, phrase
  QUALIFY row_number() OVER (PARTITION BY app_name, cause ORDER BY n DESC, phrase) = 1)
SELECT app_name, cause, reviews, reviews / sum(reviews) OVER (PARTITION BY app_name) AS share, phrase AS top_bigram, n AS top_count
FROM s LEFT JOIN g USING (app_name, cause)"""

# DuckDB statement of release_regressions.
RELEASE_REGRESSIONS_SQL = f"""WITH {_NUMBERED},
r AS (SELECT rn, app_name, TRY_CAST(nullif(regexp_extract(review_created_version, '^([0-9]{{1,18}})([.]|$)', 1), '') AS BIGINT) AS release
  FROM numbered WHERE content IS NOT NULL AND {rating_sql('score')} = 1),
s AS (SELECT app_name, release, count(*) AS reviews, lag(release) OVER (PARTITION BY app_name ORDER BY release) AS previous_release
  FROM r WHERE release IS NOT NULL GROUP BY app_name, release),
{filtered_cte('numbered', 'app', 'rn')},
{grams_cte(2, 'rn')},
m AS (SELECT app_name, release, phrase AS bigram, count(DISTINCT rn) AS mentions FROM r JOIN valid USING (rn) GROUP BY ALL),
h AS (SELECT *, mentions / reviews AS share FROM m JOIN s USING (app_name, release))
SELECT h.app_name, h.release, h.bigram, h.previous_release, h.mentions, h.reviews, h.share, coalesce(p.share, 0) AS previous_share
FROM h LEFT JOIN h p ON p.app_name = h.app_name AND p.bigram = h.bigram AND p.release = h.previous_release
WHERE h.previous_release IS NOT NULL AND h.share > coalesce(p.share, 0)"""
