"""Pattern matches with their positions, as Spark SQL expressions.

Spark returns the matched strings of a pattern but not where they are. ``find_spans`` recovers
the positions from the text between the matches: splitting at the same pattern gives the gaps,
and running sums over gap and match lengths give start and end. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512  # elements summed in one go; keeps running sums over long arrays near linear


def running_sum(values: Column) -> Column:
    """Inclusive running sums of an array<int>, in blocks so that long arrays stay cheap."""

    def sums(arr: Column) -> Column:
        return F.aggregate(
            arr,
            F.array().cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + x)),
        )

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: sums(F.slice(values, b * BLOCK + 1, BLOCK)))
    joined = F.aggregate(
        blocks,
        F.struct(F.array().cast("array<array<int>>").alias("done"), F.lit(0).alias("offset")),
        lambda acc, block: F.struct(
            F.concat(acc["done"], F.array(F.transform(block, lambda x: x + acc["offset"]))).alias("done"),
            (acc["offset"] + F.try_element_at(block, F.lit(-1))).alias("offset"),
        ),
        lambda acc: F.flatten(acc["done"]),
    )
    return F.when(F.size(values) > BLOCK, joined).when(F.size(values) > 0, sums(values)).otherwise(
        F.array().cast("array<int>")
    )


def find_spans(
    text: Column, pattern: str, kind: str, keep: Callable[[Column], Column], group: int = 0, holds: str = ""
) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text`` that pass ``keep``.

    ``keep`` receives the matched string (``group`` 0) or one of its groups. The result is an
    array of ``struct<kind, start, end, value>``, ``end`` exclusive. A match that fails is
    dropped and not retried. ``text`` must not be null. ``holds`` is a string that every match
    contains; texts without it skip the pattern.
    """
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    gaps = F.split(text, pattern, -1)

    def located(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        tested = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        ends = running_sum(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m)))
        spans = F.transform(
            F.arrays_zip(found.alias("m"), tested.alias("t"), ends.alias("e")),
            lambda s: F.struct(
                F.lit(kind).alias("kind"),
                (s["e"] - F.length(s["m"])).alias("start"),
                s["e"].alias("end"),
                s["t"].alias("value"),
            ),
        )
        return F.filter(spans, lambda s: keep(s["value"]))

    # The one-element array names the gaps, so the pattern runs once for texts without a match.
    spans = F.element_at(
        F.transform(F.array(gaps), lambda g: F.when(F.size(g) > 1, located(g)).otherwise(none)), 1
    )
    return F.when(F.contains(text, F.lit(holds)), spans).otherwise(none) if holds else spans


def apart_from(spans: Column, taken: Column) -> Column:
    """The ``spans`` that share no character with any of ``taken``."""
    return F.filter(
        spans, lambda s: ~F.exists(taken, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    )


def describe(spans: Column) -> Column:
    """``kind:start:end`` of every span in order, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Spans sorted by start, then by their kind's place in ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))
    )
    return F.transform(F.sort_array(keyed), lambda k: k["span"])


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind, as a long."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
