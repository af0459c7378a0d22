"""Tests for file readers and landing writers. The malformed lines and files are synthetic."""

import gzip
import json

from lakeladder.operators.json_fields import json_fields
from lakeladder.sources.files import (
    read_delimited,
    read_files,
    read_json_arrays,
    read_json_lines,
    read_plain_csv,
)
from lakeladder.sources.landing import land_named_lines, land_named_texts
from tests.support import assert_rows, make_df

LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"


def test_read_files_infers_schema_and_accepts_reader_options(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"id": 1, "price": 2.5},\n{"id": 2}\n]')
    df = read_files(spark, str(tmp_path), "json", multiLine="true")
    assert df.dtypes == [("id", "bigint"), ("price", "double")]
    assert_rows(df, [(1, 2.5), (2, None)])


def test_json_lines_preserves_all_fields_and_corrupt_records(spark, tmp_path):
    lines = [
        '{"id": 1, "ID": true, "a.b": {"x": [1]}, "": 0}',
        " ",
        '[{"id": 2}]',
        '{"corrupt_record": "no"}',
    ]
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    df = read_json_lines(spark, str(tmp_path), expected=["id", "never_sent"])
    assert df.columns == [
        "id",
        "never_sent",
        "_2",
        "ID_2",
        "a.b",
        "corrupt_record_2",
        "corrupt_record",
    ]
    assert_rows(
        df,
        [
            ("1", None, "0", "true", '{"x":[1]}', None, None),
            (None, None, None, None, None, None, '[{"id": 2}]'),
            (None, None, None, None, None, "no", None),
        ],
    )


def test_json_lines_reads_all_fields_of_wide_records(spark, tmp_path):
    fields = {f"field{n:03}": str(n) for n in range(600)}
    (tmp_path / "a.json").write_text(json.dumps(fields))
    [row] = read_json_lines(spark, str(tmp_path)).collect()
    assert row.asDict() == fields | {"corrupt_record": None}


def test_json_lines_preserves_number_format_and_flags_trailing_content(spark, tmp_path):
    line = '{"a": 1.50, "b":1e3, "c": 12345678.0, "d": "\\": 2.50", "e": [-0, {"f": 0.10}, true]}'
    (tmp_path / "a.json").write_text(f"{line}\n{line} 1.0")
    valid_row = ("1.50", "1e3", "12345678.0", '": 2.50', '[-0,{"f":0.10},true]', None)
    assert_rows(
        read_json_lines(spark, str(tmp_path)), [valid_row, (*[None] * 5, f"{line} 1.0")]
    )


def test_read_delimited_filters_files_by_glob(spark, tmp_path):
    (tmp_path / "export_1.csv").write_text(
        '\nname;price\n" a;\\"b\\"";1.5\nc\nd;1,5;extra\n'
    )
    for unmatched_file in ("draft_1.csv", "export_1.csv@2"):
        (tmp_path / unmatched_file).write_text("name;price\nstray;1\n")
    df = read_delimited(
        spark, str(tmp_path), "export_*.csv", "title string, price double"
    )
    assert_rows(df, [(' a;"b"', 1.5), ("c", None), ("d", None)])
    assert read_delimited(spark, str(tmp_path), "none*", "title string").count() == 0


def test_plain_csv_splits_on_commas_and_keeps_header_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;name,more\n1;x,y\n")
    assert_rows(
        read_plain_csv(spark, str(tmp_path)), [("id;name", "more"), ("1;x", "y")]
    )


def test_plain_csv_preserves_field_with_text_after_closing_quote(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"4,x";t\n')
    assert_rows(read_plain_csv(spark, str(tmp_path)), ['"4,x";t'])


def test_malformed_json_array_file_yields_one_corrupt_row(spark, tmp_path):
    files = {
        "a b.json": '[{"id": 1},\n{"id": "2"}]',
        "b.json": '[{"id": 3}, {"id',
        "c.json": "[]",
    }
    land_named_texts(
        make_df(spark, "file_name string, raw_text string", files.items()),
        str(tmp_path),
    )
    assert {path.read_text() for path in tmp_path.iterdir()} == set(files.values())
    df = read_json_arrays(spark, str(tmp_path), "id int")
    assert_rows(
        df,
        [("a%20b.json", 1, False), ("a%20b.json", None, False), ("b.json", None, True)],
    )


def test_landing_writes_ordered_lines_to_named_files(spark, tmp_path):
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        [(9, "a.csv", "ñ"), (5, "../b.csv", "only"), (-1, "a.csv", "first")],
    )
    folder = tmp_path / "with space"
    land_named_lines(lines_df, str(folder))
    file_contents = {path.name: path.read_text() for path in folder.iterdir()}
    assert file_contents == {"a.csv": "first\nñ\n", "%2E.%2Fb.csv": "only\n"}


def test_lines_sorted_across_partitions_land_in_one_file(spark, as_if_large, tmp_path):
    lines = [""] * 300 + ["n"] + [str(n) for n in range(1000)]
    land_named_lines(
        make_df(
            spark,
            LINES_SCHEMA,
            [(n - 500, "big.csv", line) for n, line in enumerate(lines)],
        ),
        str(tmp_path),
    )
    assert [path.read_text().splitlines() for path in tmp_path.iterdir()] == [lines]
    assert_rows(read_delimited(spark, str(tmp_path), "*", "n int"), range(1000))
    assert read_plain_csv(spark, str(tmp_path)).count() == 1001


def test_json_fields_handles_deep_nesting(spark):
    nested_json = '{"d":' * 50 + "1" + "}" * 50
    lines = [
        (
            2,
            '{"a1": -1.5e+3, "s": "x\\": 9", "\\u00f1": [[true], [], null], "a1": "again"}',
        ),
        (1, '{"a1": 7}'),
        (3, '{"a1": 80}'),
        (0, '{"cut": 1'),
        (4, nested_json),
    ]
    result = json_fields(make_df(spark, "n int, line string", lines), "line", "n")
    expected = [("a1", "number", 3, 1), ("a1", "string", 1, 2), ("s", "string", 1, 2)]
    expected += [
        ("ñ", "array", 1, 2),
        ("ñ[]", "array", 2, 2),
        ("ñ[]", "null", 1, 2),
        ("ñ[][]", "boolean", 1, 2),
    ]
    expected += [
        (".".join("d" * n), "object" if n < 50 else "number", 1, 4)
        for n in range(1, 51)
    ]
    assert_rows(result, expected)
