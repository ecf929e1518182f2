"""CSV files with any header: names, separators, types and odd text. All files are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from revlens.sources.csv_tables import load_csv_tables, read_csv_tables
from tests.helpers import fresh_path, rows_of


def write(folder, **files):
    for name, text in files.items():
        (folder / name).mkdir()
        (folder / name / "part one.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_columns_are_matched_by_name(spark, tmp_path):
    path = write(
        tmp_path,
        a='id|Text|n\n1|"a ""b"" | c\r\nd"|7\n2||x\n3|" edge "\n',
        b="﻿n|extra|ID\r\n8|é|4\r\n",
        c="id|text|n|only header\n",
        d="",
    )
    rows = read_csv_tables(spark, path, "|", {"N": "int"})
    assert {c.lower(): t for c, t in rows.dtypes} == {"id": "string", "text": "string", "n": "int", "extra": "string", "only header": "string"}
    got = rows_of(rows.select("id", "text", "n", "extra", "only header").collect())
    assert got == rows_of([("1", 'a "b" | c\r\nd', 7, None, None), ("2", None, None, None, None), ("3", " edge ", None, None, None), ("4", None, 8, "é", None)])


def test_times_are_utc_unless_they_name_a_zone(spark, tmp_path):
    path = write(tmp_path, a="at\n2024-03-01 10:00:00.5\n2024-03-01T10:00:00+02:00\nsoon\n")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        times = [r[0] for r in read_csv_tables(spark, path, types={"at": "timestamp"}).selectExpr("unix_micros(at)").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    noon = int(datetime.datetime(2024, 3, 1, 10, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    assert sorted(times, key=str) == sorted([noon + 500_000, noon - 7_200_000_000, None], key=str)


def test_stored_result_replaces_the_earlier_one(spark, tmp_path):
    path, out = write(tmp_path, a="x,y\n1,2\n"), fresh_path(spark, "loaded")
    for _ in range(2):
        assert rows_of(load_csv_tables(spark, path, out).collect()) == [("1", "2")]


@pytest.mark.parametrize("text,types,message", [("a,A\n1,2\n", {}, "twice"), ("a,b\n1,2\n", {"c": "int"}, "no header names")])
def test_unclear_names_are_errors(spark, tmp_path, text, types, message):
    with pytest.raises(ValueError, match=message):
        read_csv_tables(spark, write(tmp_path, a=text), types=types)
