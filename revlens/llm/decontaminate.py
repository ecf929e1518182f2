"""Benchmark questions inside a corpus, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders, punctuation goes and
letters are lower-cased. Windows of template words are joined by hash between benchmark and corpus.
Where a window matches only as a template, its slots are compared: a re-parameterised question
replaces every value in the same way throughout, while chance matches do not. Each place where the
item may stand is judged alone, since a document can hold a question several times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.tables import read_table

WINDOW = 5  # words; shorter benchmark items are matched as a whole
MIN_SHARE = 0.5  # of an item's windows found in one document
BROADCAST_ROWS = 2_000_000  # windows or candidates sent to every executor; more are joined by shuffle

# Private-use characters stand for a number, a name and a unit. Each replaces one word or part of one.
NUMBER_MARK, NAME_MARK, UNIT_MARK = "", "", ""
UNITS = "%|mm|cm|m|km|kg|mg|g|lbs?|oz|ml|l|s|min|h|hours?|days?|years?|miles?|feet|inches|dollars|euros"
# A capital at the start of a sentence can begin a name or any other word, so texts are compared both ways.
NAMES = [r"\p{Lu}(?<=[\p{L}\p{N},;]\x20.)\p{L}*", r"\p{Lu}(?<![^\s\"“(\[].)\p{L}*"]
PLACEHOLDERS = [
    (r"[0-9](?<![\p{L}\p{N}][0-9])[0-9]*(?:[.,][0-9]+)*", NUMBER_MARK),
    (None, NAME_MARK),  # one of NAMES
    (rf"{NUMBER_MARK}\x20(?:{UNITS})(?!\p{{L}})", f"{NUMBER_MARK} {UNIT_MARK}"),
]
PUNCTUATION = r"[^\p{L}\p{N}\s-]+"
SLOT = r"[-]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.regexp_replace(text, PUNCTUATION, "")), r"\s+"), "")


def template_words(text: Column, names: str = NAMES[0], values: bool = False) -> Column:
    """Words of a text with placeholders for numbers, names and units; none for a null text.

    ``names`` is the pattern of a name. With ``values`` the same words, each replaced value standing
    before its placeholder.
    """
    marked = F.coalesce(text, F.lit(""))
    for pattern, mark in PLACEHOLDERS:
        marked = F.regexp_replace(marked, F.lit(pattern or names), F.lit("$0" + mark[-1] if values else mark))
    return _words(marked)


def windows(words: Column, width: int) -> Column:
    """64-bit hashes of all windows of ``width`` words."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    )
    return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<bigint>"))


def _n_spots(places: Column) -> Column:
    """Number of distinct windows of an item over all ``places``."""
    return F.size(F.array_distinct(F.flatten(places["spots"]))).cast("long")


def _bounded(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item it contains.

    Columns: ``key``, ``item``, ``n_found`` (distinct windows of the item in the document),
    ``n_windows`` (of the item), ``verbatim`` (also found without a changed slot). A pair is reported
    when at least half of the item's windows are found in places whose slots are consistent. Null and empty texts match
    nothing; repeated documents or items are reported once. Other columns are ignored.
    """
    items = benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_text")).dropDuplicates()
    ways = [F.struct(F.lit(i).alias("way"), template_words(F.col("_text"), names).alias("words")) for i, names in enumerate(NAMES)]
    items = items.select("_item", "_text", F.inline(F.array(*ways))).where(F.size("words") > 0)
    items = items.withColumn("width", F.least(F.size("words"), F.lit(WINDOW))).checkpoint()
    docs = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    worded = [docs.select("_key", template_words(F.col("_text"), names).alias("words")) for names in NAMES]

    matches = []
    for way, width in sorted(tuple(r) for r in items.select("way", "width").distinct().collect()):
        asked = items.where((F.col("way") == way) & (F.col("width") == width))
        asked = asked.select("_item", (F.size("words") - width + 1).alias("n_windows"), F.posexplode(windows(F.col("words"), width)).alias("spot", "hash"))
        seen = worded[way].select("_key", F.posexplode(windows(F.col("words"), width)).alias("at", "hash"))
        matches.append(seen.join(_bounded(asked), "hash").select("_key", "_item", "n_windows", "spot", "at", F.lit(width).alias("width"), F.lit(way).alias("way")))
    if not matches:
        matches = [docs.where("false").crossJoin(items).selectExpr("_key", "_item", "0 n_windows", "0 spot", "0 at", "0 width", "0 way")]
    pair = ["_key", "_item", "n_windows", "width", "way"]
    places = reduce(DataFrame.union, matches).groupBy(*pair, (F.col("at") - F.col("spot")).alias("shift")).agg(F.collect_set("spot").alias("spots"))
    found = places.groupBy(*pair).agg(F.collect_list(F.struct("shift", "spots")).alias("places"))
    found = found.withColumn("n_found", _n_spots(F.col("places"))).where(F.col("n_found") >= MIN_SHARE * F.col("n_windows")).checkpoint()

    # Slot values of matched windows: in one place, every value of the item must always meet the same value.
    values = F.transform(template_words(F.col("_text"), NAMES[1], values=True), lambda w: F.regexp_replace(w, SLOT, ""))
    sides = _bounded(found).join(docs, "_key").select(*found.columns, values.alias("doc_values"))
    sides = sides.join(items.select("_item", "way", "words", values.alias("item_values")), ["_item", "way"])

    def judged(place: Column) -> Column:
        covered = F.array_distinct(F.flatten(F.transform(place["spots"], lambda s: F.sequence(s, s + F.col("width") - 1))))
        slots = F.transform(
            F.filter(covered, lambda i: F.rlike(F.get("words", i), F.lit(SLOT))),
            lambda i: F.struct(F.get("item_values", i).alias("asked"), F.get("doc_values", i + place["shift"]).alias("given")),
        )
        return F.struct(place["spots"].alias("spots"), F.array_distinct(slots).alias("slots"))

    def consistent(place: Column) -> Column:
        return F.size(F.array_distinct(place["slots"]["asked"])) == F.size(place["slots"])

    def unchanged(place: Column) -> Column:
        return F.forall(place["slots"], lambda w: w["asked"] == w["given"])

    least = MIN_SHARE * F.col("n_windows")
    leaks = sides.withColumn("places", F.filter(F.transform("places", judged), consistent)).where(_n_spots(F.col("places")) >= least)
    verbatim = _n_spots(F.filter("places", unchanged)) >= least
    return leaks.groupBy(F.col("_key").alias(key), F.col("_item").alias(item), "n_windows").agg(
        F.max("n_found").alias("n_found"), F.bool_or(verbatim).alias("verbatim")
    ).select(key, item, "n_found", "n_windows", "verbatim")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; columns unchanged, rows without a key kept."""
    leaks = find_leaks(documents, benchmark, key, text).select(F.col(key).alias("_leaked")).distinct()
    return documents.alias("d").join(leaks.checkpoint().alias("leaks"), F.col(f"d.`{key}`") == F.col("leaks._leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark question, verbatim or with other numbers, names or units."""
    return find_leaks(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
