"""CSV export parsing: record splitting, header layouts, cut-off records, typing, quarantine."""

from __future__ import annotations

import csv
import io

import pyarrow as pa

from revlens.plans.ingest import split_quarantine
from revlens.sources.csv_exports import EXPORT_COLUMNS, parse_export, read_export_table, record_batches, split_records, split_rows, typed

CURRENT = ",".join(EXPORT_COLUMNS)
OLDER = "reviewId,userName,content,score,thumbsUpCount,reviewCreatedVersion,at,appVersion"


def test_split_records_handles_quotes_and_line_breaks():
    # Made-up export text for the test: quoted line breaks, doubled quotes, CRLF, no final break.
    text = 'h1,h2\r\na,"line one\r\nline two"\r\nb,"say ""hi"", ok"\r\n\r\nc,3'
    assert split_records(text) == ["h1,h2", 'a,"line one\r\nline two"', 'b,"say ""hi"", ok"', "c,3"]


def test_parse_export_maps_columns_by_header_name():
    text = OLDER + "\n" + 'rv-1,ann,"Great, really",5,3,1.0,2024-01-02 03:04:05,1.1\n'
    (row,) = list(parse_export(text))
    record_no, n_fields, header_fields, raw, *values = row
    got = dict(zip(EXPORT_COLUMNS, values))
    assert (record_no, n_fields, header_fields) == (1, 8, 8)
    assert raw == 'rv-1,ann,"Great, really",5,3,1.0,2024-01-02 03:04:05,1.1'
    assert got["content"] == "Great, really" and got["appVersion"] == "1.1"
    assert got["replyContent"] is None and got["repliedAt"] is None


def test_cut_off_record_gets_nulls():
    text = CURRENT + "\n" + "rv-1,bob,ok,4"
    (row,) = list(parse_export(text))
    assert row[1:3] == (4, 10)
    assert row[4:] == ("rv-1", "bob", "ok", "4", None, None, None, None, None, None)


def test_parse_matches_python_csv_on_generated_file():
    rows = [["rv-%d" % i, "u%d" % i, 'text "%d"\nmore, words' % i, str(i % 5), str(i), "", "2024-01-01 00:00:00", "", "", "1.0"] for i in range(50)]
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(EXPORT_COLUMNS)
    w.writerows(rows)
    parsed = list(parse_export(buf.getvalue()))
    assert [list(p[4:]) for p in parsed] == [[v if v else None for v in r] for r in rows]
    assert [p[0] for p in parsed] == list(range(1, 51))


def test_table_parse_typing_and_quarantine(spark):
    # Made-up deliveries for the test, including a cut-off record, a long record and bad values.
    text = (
        CURRENT + "\n"
        "rv-1,ann,good app,5,7,1.0,2024-01-02 03:04:05,thanks,2024-01-03 00:00:00,1.0\n"
        "rv-2,bob,meh,3,x,1.0,2024-13-02 03:04:05,,,1.0\n"
        ",cat,no id,1,0,1.0,2024-01-02 03:04:05,,,1.0\n"
        "rv-4,dan,too,many,1,2,3,4,5,6,7\n"
        "rv-5,eve,cut"
    )
    drops = spark.createDataFrame(
        [(1, "My App.csv", text)], "drop_id bigint, file_name string, csv_text string"
    ).selectExpr("drop_id", "file_name", "timestamp'2024-02-01 00:00:00' AS landed_at", "csv_text")
    parsed = read_export_table(drops)
    rows = {r["record_no"]: r for r in typed(parsed).collect()}
    assert rows[1]["app_name"] == "My%20App"
    assert rows[1]["thumbsUpCount"] == 7 and str(rows[1]["at"]) == "2024-01-02 03:04:05"
    assert rows[2]["thumbsUpCount"] is None and rows[2]["at"] is None
    _, bad = split_quarantine(parsed)
    reasons = {r["record_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "bad_time", 3: "no_id", 4: "long_record", 5: "short_record"}


from hypothesis import given, settings
from hypothesis import strategies as st

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té1')), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=10, max_size=10), max_size=6), st.sampled_from(["\n", "\r\n"]))
def test_parse_export_round_trips_python_csv(records, newline):
    # Made-up export rows for the test, written by Python's csv writer.
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=newline)
    writer.writerow(EXPORT_COLUMNS)
    writer.writerows(records)
    parsed = list(parse_export(buf.getvalue()))
    kept = [r for r in records if any(r) or len(r) > 1]
    assert [list(p[4:]) for p in parsed] == [[v if v else None for v in r] for r in kept]
    assert all(p[1] == 10 and p[2] == 10 for p in parsed)


def test_no_text_ends_the_parser():
    # Made-up exports with stray quotes, a lone carriage return and a very long field.
    header = "reviewId,content,score\n"
    long_field = "x" * 200_000
    text = header + f'a,5" screen,1\nb,"two\nlines ""q""",2\r\nc,lone\rreturn,3\nd,{long_field},4\ne,"never closed,5\n'
    rows = {fields[0]: fields[1:] for _, fields in split_rows(text)}
    assert rows == {
        "reviewId": ["content", "score"],
        "a": ['5" screen', "1"],
        "b": ['two\nlines "q"', "2"],
        "c": ["lone\rreturn", "3"],
        "d": [long_field, "4"],
        "e": ['"never closed', "5"],
    }


def test_records_are_handed_on_in_bounded_batches():
    # Made-up exports for the test: a long one between an empty and a short one.
    texts = ["", "reviewId,content\n" + "".join(f"rv-{i},{'x' * 90}\n" for i in range(1000)), "reviewId,content\nlast,ok\n"]
    names = ["drop_id", "record_no", "n_fields", "header_fields", "raw", *EXPORT_COLUMNS]
    exports = pa.record_batch({"drop_id": [7, 8, 9], "csv_text": texts})
    found = list(record_batches(iter([exports]), names, limit=5000))
    assert max(sum(map(len, batch["raw"].to_pylist())) for batch in found) < 5000 + 100
    rows = pa.Table.from_batches(found)
    assert rows["drop_id"].to_pylist() == [8] * 1000 + [9]
    assert rows["record_no"].to_pylist() == [*range(1, 1001), 1]
    assert rows["reviewId"].to_pylist() == [*[f"rv-{i}" for i in range(1000)], "last"]
