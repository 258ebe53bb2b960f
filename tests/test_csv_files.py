"""Tests for CSV parsing. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.sources import csv_files
from tests.support import assert_same_rows, frame, collect_rows, spark_settings


def _reference_split_line(line):
    """Split a CSV line into fields. Return None if text follows a closing quote, which the format leaves undefined."""
    fields, pos = [], 0
    while pos <= len(line):
        if line[pos : pos + 1] == '"':
            text, pos = "", pos + 1
            while pos < len(line) and line[pos] != '"':
                pos += line[pos : pos + 2] == '\\"'
                text, pos = text + line[pos], pos + 1
            pos += 1
            if line[pos : pos + 1] not in ("", ","):
                return None
        else:
            text = line[pos:].partition(",")[0]
            pos += len(text)
        fields.append(text or None)
        pos += 1
    return fields


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text('a ,,""\\#é', min_size=1, max_size=9),
        min_size=60,
        max_size=100,
        unique=True,
    )
)
def test_split_lines_matches_reference_parser(spark, lines):
    fields_by_line = {
        line: fields for line in lines if (fields := _reference_split_line(line))
    }
    parsed = csv_files.split_lines(
        frame(spark, [(line,) for line in fields_by_line], "line_text string"),
        ["a", "b", "c"],
    )
    expected = [
        (line, *(fields + [None] * 3)[:3], len(fields) == 3)
        for line, fields in fields_by_line.items()
    ]
    assert_same_rows(collect_rows(parsed), expected)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "int",
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", " 1", "1\n", "1e3", "-", "٥"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02", "2024-02-09 10:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2023-03-12 02:30:00.25": datetime(2023, 3, 12, 2, 30, 0, 250_000)},
            [
                "2023-03-12 24:00:00",
                "2023-03-12T02:30:00",
                "2023-03-12 02:30:00Z",
                "2023-03-12 02:30:00.1234567",
            ],
        ),
    ],
)
def test_cast_columns_requires_exact_format(spark, kind, good, bad):
    raw_values = frame(
        spark, [(text, text) for text in [*good, *bad]], "text string, value string"
    )
    assert dict(collect_rows(csv_files.cast_columns(raw_values, {"value": kind}))) == {
        **good,
        **dict.fromkeys(bad),
    }


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    for name, count in {"large": 3000, "small": 5}.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(f"{name} {line_no}" for line_no in range(1, count + 1))
        )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines = collect_rows(
            csv_files.read_lines(spark, str(tmp_path)),
            "file_id",
            "line_no",
            "line_text",
        )
    assert len(lines) == 3005
    assert all(
        path.endswith(f"/{text.removesuffix(f' {line_no}')}.csv")
        for path, line_no, text in lines
    )


def test_schema_is_applied_by_position_regardless_of_header(spark, tmp_path):
    (tmp_path / "scores.csv").write_text(
        "score,date,user_id\r\n1,2018-05-14,10\r\n\r\n2,soon\r\n3,2018-05-15,30,extra"
    )
    expected = [(1, date(2018, 5, 14), 10), (2, None, None), (3, date(2018, 5, 15), 30)]
    assert_same_rows(
        collect_rows(csv_files.read_scores(spark, str(tmp_path))), expected
    )


def test_read_untyped_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'dept,item,user id,event-time,kind,v1.2\nbooks,"Tales, complete",7,soon,,x,y\n'
    )
    (tmp_path / "b.csv").write_text(
        "dept,item,user id,event-time,note,kind\ntoys,,8,,new,view\ntoys\n"
    )
    records = csv_files.read_untyped(spark, str(tmp_path))
    assert records.columns == [
        "dept",
        "item",
        "user id",
        "event-time",
        "kind",
        "note",
        "v1.2",
    ]
    books = ("books", "Tales, complete", "7", "soon", None, None, "x")
    toys = ("toys", None, "8", None, "view", "new")
    assert_same_rows(
        collect_rows(records), [books, (*toys, None), ("toys", *[None] * 6)]
    )


@pytest.mark.parametrize("header", ["  ", "a,,c", "a,b,A"])
def test_read_untyped_rejects_blank_or_duplicate_column_names(spark, tmp_path, header):
    (tmp_path / "clicks.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(ValueError, match="clicks.csv"):
        csv_files.read_untyped(spark, str(tmp_path))


def test_csv_file_and_parquet_archive_yield_same_records(spark, tmp_path):
    lines = ["", "first,record", "\t", "  ", 'x,"', 'y,"a\\']
    archive_path = f"{tmp_path}/lines.parquet"
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    numbered_lines = [(1, *line) for line in enumerate(lines, 1)]
    frame(
        spark, numbered_lines, "file_id long, line_no long, line_text string"
    ).write.parquet(archive_path)
    for path in (f"{tmp_path}/lines.csv", archive_path):
        records = collect_rows(csv_files.read_fields(spark, path, ["a", "b"]))
        assert_same_rows(
            records, [("first", "record"), ("\t", None), ("x", None), ("y", "a\\")]
        )
