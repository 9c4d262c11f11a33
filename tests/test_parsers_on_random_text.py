"""Fuzz the parsers against Python's standard library using randomly mutated synthetic text."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starloom import Field, TableSpec
from starloom.functions.parsing import parse_time
from starloom.schema import text
from starloom.sources.delimited import read_fields, read_text_columns, split_lines
from starloom.sources.files import read_numbered_lines
from starloom.sources.json_records import JsonFeed, validate_records
from tests.support import to_multiset, write_files


def generate_mutations(original: str, alphabet: str, count: int) -> list[str]:
    """Return distinct variants of a string, each with up to three single-character edits."""
    rng, variants = random.Random(5), set()
    while len(variants) < count:
        variant = original
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(["", *alphabet])
                + variant[pos + rng.randint(0, 1) :]
            )
        variants.add(variant)
    return sorted(variants)


def _parse_record_strict(line: str) -> dict | None:
    try:
        record = json.loads(line, parse_float=Decimal)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def test_json_validation_matches_stdlib(spark):
    original = r'{"x":[1,{"t":"\n"}],"t":"a\"\u00e9","n":12,"u":1.50,"d":-2.5,"z":null}'
    lines = generate_mutations(original, "{}[]\",:\\ \t-.0'/", 20_000)
    spec = TableSpec(
        "t", (text("t"), text("u"), Field("n", "int"), Field("d", "decimal(18,0)"))
    )
    lines_df = spark.createDataFrame(
        [(line, line) for line in lines], ["given", "line"]
    )
    for row in validate_records(lines_df, JsonFeed(spec)).collect():
        record = _parse_record_strict(row.given)
        assert (row.problem == "malformed") == (record is None), row.given
        if row.problem is None:
            raw_values = json.loads(row.given, parse_float=str, parse_int=str)
            for key in ("t", "u"):
                if not isinstance(raw_values.get(key), list | dict):
                    assert row[key] == raw_values.get(key), row.given
            for key in ("n", "d"):
                value = None if record.get(key, "") == "" else Decimal(record[key])
                assert row[key] == (
                    value and value.quantize(1, ROUND_HALF_UP)
                ), row.given


def _parse_timestamp_strict(value: str) -> dt.datetime | None:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?([+-]\d\d(:[0-5]\d)?)?"
    if not re.fullmatch(pattern, value.strip(" ")):
        return None
    try:
        parsed = dt.datetime.fromisoformat(value.strip(" "))
    except ValueError:
        return None
    offset = parsed.utcoffset() or dt.timedelta()
    return (
        parsed.replace(tzinfo=None) - offset
        if abs(offset) <= dt.timedelta(hours=18)
        else None
    )


def test_timestamp_parsing_matches_stdlib(spark):
    originals = ["2024-02-29 23:59:59.123456-05:30", "2023-12-31 00:00:00+00"]
    timestamps = [
        ts
        for original in originals
        for ts in generate_mutations(original, "01239+-:. TZ", 5000)
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], ["written"])
    actual = dict(df.select("written", parse_time(F.col("written"))).collect())
    assert actual == {ts: _parse_timestamp_strict(ts) for ts in timestamps}


def test_quoted_fields_round_trip_through_all_csv_readers(spark, tmp_path):
    rng, columns = random.Random(6), ["a", "b", "c"]
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        ";",
        "é",
        "\U0001f3b5",
        "NA",
        "null",
    ]
    values = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(15_000)]
    rows = [values[start : start + 3] for start in range(0, len(values), 3)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([columns, *rows[::2]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(rows[1::2])
    files = write_files(tmp_path, {"random.csv": buffer.getvalue()})
    expected = to_multiset([value or None for value in row] for row in rows)
    assert to_multiset(read_text_columns(spark, files)) == expected
    lines_df = read_numbered_lines(spark, files)
    for fields_df in (
        read_fields(spark, files, columns),
        split_lines(lines_df, columns),
    ):
        assert (
            to_multiset(fields_df.filter("ragged_line IS NULL").select(*columns))
            == expected
        )
