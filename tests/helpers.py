"""Comparison helpers for tests: multiset equality of Spark and DuckDB rows."""

from __future__ import annotations

import datetime


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def same_rows(df, con, sql) -> tuple[bool, list, list]:
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    return got == want, got, want


def fresh_path(spark, name: str) -> str:
    """A new path under the session's checkpoint folder."""
    import uuid

    return f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:10]}"
