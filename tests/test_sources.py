"""Tests for file readers. All file contents, including the corrupt ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import io
from dataclasses import replace
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from starloom import Field, TableSpec
from starloom.plans import staging
from starloom.queries import arrivals, arrivals_sql, scans
from starloom.queries.revenue import monthly_revenue
from starloom.queries.staging import stage_templated_prefix
from starloom.schema import text
from starloom.session import settings
from starloom.sources import archive, delimited, json_records, labels
from starloom.sources.delimited import Dialect
from starloom.sources.files import (
    FileSet,
    read_lines,
    read_numbered_lines,
    read_whole_files,
)
from starloom.sources.json_records import JsonFeed
from starloom.sources.sas import read_sas
from tests.odd_rows import JSON_LITERALS, LABEL_TEXT
from tests.support import assert_matches_sql, to_multiset, get_final_plan, write_files

NOTES = TableSpec("notes", (text("title"), Field("size", "decimal(18,0)")))


def test_prefix_matches_file_keys_at_any_depth(spark, tmp_path):
    keys = [
        "logs/2025/02/01/a b+%41.json",
        "logs/2025/02/01-x",
        "logs/2025/02/02/a",
        "l[o]gs/a",
    ]
    files = write_files(tmp_path / "in {box}", dict.fromkeys(keys, "line"))

    def list_file_keys(file_set):
        return sorted(row.file_key for row in read_lines(spark, file_set).collect())

    daily_files = replace(files, prefix="logs/{year}/{month}/{day}")
    assert list_file_keys(daily_files.for_run(dt.date(2025, 2, 1))) == sorted(keys[:2])
    assert list_file_keys(daily_files.for_run(dt.date(1999, 1, 1))) == []
    assert list_file_keys(replace(files, prefix="l[o]")) == ["l[o]gs/a"]
    assert list_file_keys(replace(files, prefix="nothing/")) == []
    assert list_file_keys(FileSet(f"file://{files.root}/logs/2025/02/01-x")) == ["01-x"]


def test_missing_root_or_unknown_prefix_parameter_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, FileSet(str(tmp_path / "typo")))
    with pytest.raises(ValueError, match="region"):
        FileSet("x", "{region}/{ds}").for_run(dt.date(2025, 2, 1))
    resolved_files = FileSet("x", "{region}/{ds}/{hour}").for_run(
        dt.datetime(2025, 2, 1, 7), region="eu"
    )
    assert resolved_files.prefix == "eu/2025-02-01/07"


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    body = "".join(f"{line_no}\n" for line_no in range(1, 3001))
    files = write_files(tmp_path, {"long": body, "short": "1\n2\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_numbered_lines(spark, files).collect()
    assert len(rows) == 3002 and all(row.line == str(row.line_no) for row in rows)


def test_one_pass_and_two_pass_line_numbering_match(spark, tmp_path):
    bodies = ["", "\n", "\n\n", "a", "a\n", "é\r\n\r\nb\rc\r"]
    bodies += ["\ufeff", "\ufeff\n", "\ufeffa\n\ufeffb"]
    files = write_files(
        tmp_path, {str(index): body for index, body in enumerate(bodies)}
    )
    one_pass_df = read_numbered_lines(spark, files)
    assert "Exchange" not in get_final_plan(one_pass_df)
    assert to_multiset(one_pass_df.drop("line_no")) == to_multiset(
        read_lines(spark, files)
    )

    (tmp_path / "z.gz").write_bytes(gzip.compress(b"one\ntwo"))
    two_pass_df = read_numbered_lines(spark, files)
    assert "Exchange" in get_final_plan(two_pass_df)
    assert to_multiset(two_pass_df) == to_multiset(one_pass_df) + to_multiset(
        [("z.gz", 1, "one"), ("z.gz", 2, "two")]
    )


def test_restore_lines_splits_large_file_and_repeats_header(spark, tmp_path):
    rows = [("d/a.csv", n, "title" if n == 1 else f"é{n}") for n in range(25, 0, -1)]
    lines_df = spark.createDataFrame(
        rows, "file_key string, line_no bigint, line string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        files = archive.restore_lines(
            lines_df, str(tmp_path), header_lines=1, lines_per_piece=10
        )
    assert (
        tmp_path / "d/a.csv.piece-2"
    ).read_text() == "title\né21\né22\né23\né24\né25\n"
    assert len(list((tmp_path / "d").iterdir())) == 3
    fields_df = delimited.read_fields(spark, files, ["title"]).select(
        "file_key", "title"
    )
    assert to_multiset(fields_df) == to_multiset(
        (key, line) for key, line_no, line in rows if line_no > 1
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert to_multiset(read_numbered_lines(spark, files)) == to_multiset(rows)


def test_whole_files_round_trip(spark, tmp_path):
    keys = ["a/ü b.json", "c", "day=1/x#2?,~[*]{%}.json"]
    rows = [(key, "x\r\n\ty") for key in keys] + [(f"empty/{key}", "") for key in keys]
    contents_df = spark.createDataFrame(rows, ["file_key", "body"])
    files = archive.restore_files(contents_df, "body", str(tmp_path / "a folder"))
    assert to_multiset(read_whole_files(spark, files)) == to_multiset(contents_df)


def test_special_file_keys_round_trip_without_path_traversal(spark, tmp_path):
    keys = ["../outside", "a/_hidden", ".a/b", "10:00.json.gz", "a%5F", "b.piece-1"]
    lines_df = spark.createDataFrame(
        [(key, 1, "x") for key in keys], ["file_key", "line_no", "line"]
    )
    files = archive.restore_lines(lines_df, str(tmp_path / "in"))
    assert to_multiset(read_numbered_lines(spark, files)) == to_multiset(lines_df)
    assert to_multiset(read_lines(spark, replace(files, prefix="a/_"))) == {
        ("a/_hidden", "x"): 1
    }
    assert not (tmp_path / "outside").exists()


def test_restore_preserves_existing_files_and_rejects_absolute_keys(spark, tmp_path):
    def restore(key):
        contents_df = spark.createDataFrame([(key, "new")], ["file_key", "body"])
        archive.restore_files(
            contents_df, "body", write_files(tmp_path, {"mine": "old"}).root
        )

    restore("mine")
    assert (tmp_path / "mine").read_text() == "old"
    with pytest.raises(Exception, match="cannot restore"):
        restore(f"{tmp_path}/absolute")


@pytest.mark.parametrize("header_lines", [0, 1, 3])
def test_stage_delimited_respects_delimiter_and_header_lines(
    warehouse, tmp_path, header_lines
):
    preamble = ["whatever\r\n", "\r\n", "a|1\r\n"][:header_lines]
    body = "".join(preamble) + '"a|""b"|2.5\r\n\r\nshort\r\nc|many\r\n'
    files = write_files(tmp_path / "in", {"one.txt": body, "two.txt": body})
    table = warehouse.create(NOTES)
    for _ in range(2):
        staging.stage_delimited(table, files, Dialect("|", header_lines))
    assert to_multiset(table.read()) == {('a|"b', 3): 2}
    assert to_multiset(
        table.quarantine().select("line_no", "problem", "raw_record")
    ) == {
        (header_lines + 3, "field_count", "short"): 4,
        (header_lines + 4, "bad_value", "c|many"): 4,
    }


def test_single_value_in_any_file_widens_inferred_type(spark, tmp_path):
    header = "small,large,mixed,when,code.x,empty\n"
    contents = {
        "a.csv": header + "1,1,1,2024-01-01 01:00:00+02,007,\n" * 50,
        "b.csv": header + "2,3000000000,0.5,,2024-01-01 00:00:00,\n",
    }
    inferred_df = delimited.read_with_inferred_schema(
        spark, write_files(tmp_path, contents)
    )
    types = [type_name for _, type_name in inferred_df.dtypes]
    assert types == ["int", "bigint", "double", "timestamp_ntz", "string", "string"]
    assert (
        to_multiset(inferred_df)[
            (1, 1, 1.0, dt.datetime(2023, 12, 31, 23), "007", None)
        ]
        == 50
    )


def test_json_paths_resolve_nested_fields_and_are_case_sensitive(spark, tmp_path):
    record = '{"a.b": {"list": ["x", "y"]}, "N": 1, "n": "2", "doc": {"k": [1, null]}}'
    spec = TableSpec(
        "deep", (text("second"), Field("upper", "int"), text("lower"), text("doc"))
    )
    feed = JsonFeed(spec, ["$['a.b'].list[1]", '$["N"]', "$.n", "$.doc"])
    validated_df = json_records.read_records(
        spark, write_files(tmp_path, {"a": record}), feed
    )
    assert validated_df.select(*spec.columns, "problem").first() == (
        "y",
        1,
        "2",
        '{"k":[1,null]}',
        None,
    )


def test_json_validation_preserves_precision_and_flags_malformed_records(spark):
    cases = {
        '{"size": 999999999999999999.4}': (Decimal("999999999999999999"), None),
        '{"size": 999999999999999999.5}': (None, "bad_value"),
        '{"size": 0.49999999999999999999}': (0, None),
        '{"size": 1.5e12}': (1500000000000, None),
        '{"size": 1, "size": 2}': (2, None),
        '{"size": true}': (None, "bad_value"),
        '{"size": NaN}': (None, "malformed"),
        '{"size": 1,}': (None, "malformed"),
        '{"title": "x\\q, "size": 1}': (None, "malformed"),
    }
    lines_df = spark.createDataFrame(
        [(line, line) for line in cases], ["given", "line"]
    )
    validated_df = json_records.validate_records(lines_df, JsonFeed(NOTES))
    assert {
        row.given: (row.size, row.problem) for row in validated_df.collect()
    } == cases
    # Expect one parse for all records and a conditional one for ambiguous records.
    # Adding a filter must not duplicate either.
    plan = get_final_plan(validated_df.where("problem IS NULL AND size > 0"))
    assert (plan.count("from_json"), plan.count("THEN cast(from_json")) == (2, 1)


def test_non_string_json_values_are_kept_verbatim_in_text_columns(spark):
    cases = {literal: literal for literal in JSON_LITERALS} | {
        '"1.50 \\u00e9"': "1.50 é"
    }
    rows = [(literal, f'{{"title": {literal}, "size": 2.5}}') for literal in cases]
    lines_df = spark.createDataFrame(rows, ["given", "line"])
    validated_df = json_records.validate_records(lines_df, JsonFeed(NOTES)).where(
        "size = 3"
    )
    assert {row.given: row.title for row in validated_df.collect()} == cases


def test_quarantine_reports_source_locations_and_hidden_files(warehouse, tmp_path):
    contents = {
        "a.json": '{"title": "a"}\n\n{\n',
        "_b.json": "{}",
        "d/.e/f": "{}",
        "_SUCCESS": "",
    }
    table = warehouse.create(NOTES)
    staging.stage_json(table, write_files(tmp_path / "in", contents), JsonFeed(NOTES))
    assert to_multiset(table.read()) == {("a", None): 1}
    assert to_multiset(
        table.quarantine().select("file_key", "line_no", "problem")
    ) == to_multiset(
        [
            ("a.json", 3, "malformed"),
            *((key, None, "hidden_file") for key in ("_b.json", "d/.e")),
        ]
    )


def test_unmatched_prefix_truncates_table_only_with_allow_empty(warehouse, tmp_path):
    table = warehouse.create(NOTES)
    files = write_files(tmp_path / "in", {"logs/a": "{}"})
    staging.stage_json(table, files, JsonFeed(NOTES))
    with pytest.raises(FileNotFoundError, match="lgos/"):
        staging.stage_json(table, replace(files, prefix="lgos/"), JsonFeed(NOTES))
    assert table.read().count() == 1
    staging.stage_json(
        table, replace(files, prefix="lgos/"), JsonFeed(NOTES), allow_empty=True
    )
    assert table.read().count() == 0


def test_invalid_file_key_outside_prefix_is_ignored(spark, tmp_path):
    rows = [
        ("log_data/2025/02/01/a", 1, '{"ts": 1}'),
        ("log_data/" + "x" * 300, 1, "{}"),
    ]
    lines_df = spark.createDataFrame(rows, ["file_key", "line_no", "line"])
    lines_df.write.parquet(str(tmp_path / "event_lines.parquet"))
    assert [
        row.ts for row in stage_templated_prefix(spark, str(tmp_path)).collect()
    ] == [1]


def test_all_numeric_amounts_are_summed_without_precision_loss(spark, tmp_path):
    amounts = ["1234567890123456.78", "0.00499999999999999999"]
    header = "payment_id;customer_id;staff_id;rental_id;amount;payment_date"
    lines = [
        header,
        "\u3000",
        *(f"1;1;1;1;{amount};2024-03-01 10:00:00" for amount in amounts),
    ]
    rows = [("p.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    lines_df = spark.createDataFrame(rows, ["file_key", "line_no", "line"])
    lines_df.write.parquet(str(tmp_path / "payment_lines.parquet"))
    assert to_multiset(monthly_revenue(spark, str(tmp_path))) == {
        (3, 2, Decimal(amounts[0])): 1
    }


def test_json_path_lists_are_validated(spark, tmp_path):
    with pytest.raises(ValueError, match="2 columns, the path list has 1"):
        JsonFeed(NOTES, ["$.title"])
    with pytest.raises(ValueError, match="not a path"):
        JsonFeed(NOTES, ["$.title", "size"])
    write_files(tmp_path, {"paths.json": '["$.title", "$.size"]'})
    with pytest.raises(ValueError, match="jsonpaths"):
        json_records.read_path_file(spark, str(tmp_path / "paths.json"))


def test_strict_staging_preserves_existing_rows_and_reports_bad_file(
    warehouse, tmp_path
):
    table = warehouse.create(NOTES)
    feed = JsonFeed(NOTES)
    staging.stage_json(
        table, write_files(tmp_path / "old", {"a": '{"title": "old"}'}), feed
    )
    new_files = write_files(
        tmp_path / "new", {"good.json": '{"title": "new"}', "bad.json": "{"}
    )
    with pytest.raises(Exception, match="bad.json"):
        staging.stage_json(table, new_files, feed, strict=True)
    assert to_multiset(table.read()) == {("old", None): 1}


def test_profile_keys_uses_last_value_of_duplicate_key(spark):
    line = '{"title": 1, "title": "a", "x": {"y": 1, "y": 2}, "z": null, "": false}'
    profile_df = json_records.profile_keys(
        spark.createDataFrame([(line,)], ["line"]), JsonFeed(NOTES)
    )
    expected_types = {"title": "string", "x": "object", "z": "null", "": "boolean"}
    assert to_multiset(profile_df) == to_multiset(
        (key, json_type, 1, key == "title") for key, json_type in expected_types.items()
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_parses_label_blocks(spark):
    files_df = spark.createDataFrame([("f", LABEL_TEXT)], ["file_key", "body"])
    blocks_df = labels.extract_format_blocks(
        files_df, ["i94model", "i94prtl", "i94addrl", "i94.odel"]
    )
    assert to_multiset(
        labels.parse_block_labels(blocks_df).drop("file_key")
    ) == to_multiset(
        [
            ("i94model", "1", "Air"),
            ("i94model", "2", "Ship"),
            ("i94model", "9", "Not reported"),
            ("i94prtl", "ORD", "OHARE , IL"),
            ("i94prtl", "XXX", ""),
            ("i94prtl", "CUT", "one"),
        ]
    )
    errors = dict(blocks_df.select("format", "problem").dropna().collect())
    assert errors == {"i94addrl": "unclosed", "i94.odel": "absent"}


def _load_sas_files(data_dir) -> dict[str, bytes]:
    table = pq.read_table(f"{data_dir}/arrival_files.parquet")
    return dict(zip(table["file_key"].to_pylist(), table["content"].to_pylist()))


def _read_sas_with_pandas(files: dict[str, bytes]) -> pd.DataFrame:
    frames = {}
    for key, content in files.items():
        try:
            frames[key] = pd.read_sas(
                io.BytesIO(content), format="sas7bdat", encoding="utf-8"
            )
        except ValueError:
            continue
    return pd.concat(frames, names=["file_key"]).reset_index(level=0)


def _pandas_to_multiset(pdf: pd.DataFrame):
    return to_multiset(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_sas_scan_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = _pandas_to_multiset(_read_sas_with_pandas(_load_sas_files(data_dir)))
    assert to_multiset(scans.sas7bdat_scan(spark, data_dir)) == expected


@pytest.mark.parametrize("split_bytes", [1, 20_000, 10**9])
def test_read_sas_skips_corrupt_files_at_any_split_size(
    spark, data_dir, tmp_path, split_bytes
):
    valid_content = max(_load_sas_files(data_dir).values(), key=len)
    text_offset = valid_content.rindex(b"M       ")
    contents = {
        "whole 1.sas7bdat": valid_content,
        "cut_in_a_page": valid_content[:-100],
        "cut_between_pages": valid_content[:-8192],
        "bad_text": valid_content[:text_offset]
        + b"\xff"
        + valid_content[text_offset + 1 :],
        "message": b"try again later",
    }
    scan = read_sas(spark, write_files(tmp_path, contents), split_bytes)
    assert to_multiset(scan.rows) == _pandas_to_multiset(
        _read_sas_with_pandas({"whole 1.sas7bdat": valid_content})
    )
    assert {row.file_key for row in scan.unreadable.collect()} == set(
        list(contents)[1:]
    )


def test_read_sas_merges_schemas_across_files(spark, data_dir, tmp_path):
    original_content = max(_load_sas_files(data_dir).values(), key=len)
    renamed_content = original_content.replace(b"cicid", b"CICID").replace(
        b"fltno", b"route"
    )
    merged_df = read_sas(
        spark,
        write_files(tmp_path, {"usual": original_content, "renamed": renamed_content}),
    ).rows
    assert len(merged_df.columns) == 19
    assert to_multiset(
        merged_df.where("file_key = 'usual'").select("cicid", "fltno", "route")
    ) == to_multiset(
        merged_df.where("file_key = 'renamed'").select("cicid", "route", "fltno")
    )


def test_unreadable_sas_files_are_recorded_and_do_not_affect_schema(
    warehouse, data_dir, tmp_path
):
    valid_content = max(_load_sas_files(data_dir).values(), key=len)
    corrupt_files = {f"message {index}": b"timed out" for index in range(24)}
    corrupt_files |= {
        "empty": b"",
        "cut": valid_content.replace(b"fltno", b"route")[:-100],
    }
    corrupt_files["retyped and cut"] = _declare_first_column_as_text(valid_content)[
        :-100
    ]
    records_df = staging.read_sas_records(
        warehouse,
        write_files(tmp_path / "in", {"usual": valid_content, **corrupt_files}),
    )
    assert to_multiset(records_df) == _pandas_to_multiset(
        _read_sas_with_pandas({"usual": valid_content})
    )
    assert to_multiset(
        warehouse.sql("SELECT file_key FROM unreadable_files")
    ) == to_multiset(zip(corrupt_files))


def _declare_first_column_as_text(content: bytes) -> bytes:
    """Return the SAS file with its first column declared as one byte of text (always zero)."""
    entry_offset = content.index(b"\xfc" + b"\xff" * 7) + 16
    patched = bytearray(content)
    patched[entry_offset + 8], patched[entry_offset + 14] = 1, 2
    return bytes(patched)


def test_sas_file_conflicting_with_majority_types_is_reported(
    spark, data_dir, tmp_path
):
    valid_files = dict.fromkeys("ab", max(_load_sas_files(data_dir).values(), key=len))
    files = write_files(
        tmp_path, {**valid_files, "c": _declare_first_column_as_text(valid_files["a"])}
    )
    scan = read_sas(spark, files)
    assert to_multiset(scan.rows) == _pandas_to_multiset(
        _read_sas_with_pandas(valid_files)
    )
    assert to_multiset(scan.unreadable) == {
        ("c", "the column cicid has another type than it should"): 1
    }


def test_sas_records_are_unioned_with_stored_arrivals(spark, data_dir, tmp_path):
    new_arrivals_path = tmp_path / "newer.parquet"
    _read_sas_with_pandas(_load_sas_files(data_dir)).drop(
        columns="file_key"
    ).to_parquet(new_arrivals_path, index=False)
    union_clause = f"FROM (FROM arrivals UNION ALL FROM '{new_arrivals_path}')"
    statement = arrivals_sql.ARRIVALS_MONTHLY.replace("FROM arrivals", union_clause)
    assert_matches_sql(arrivals.arrivals_to_date(spark, data_dir), statement, data_dir)
