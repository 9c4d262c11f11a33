"""Map JSON records to a table schema by field name or by an ordered list of JSON paths."""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Folder
from starloom.functions.columns import any_of, sql_string_literal, quoted
from starloom.functions.parsing import is_fractional_type, parse_as, parse_number
from starloom.functions.text import is_blank
from starloom.operators.conform import conform
from starloom.operators.frames import expand_struct_once
from starloom.schema import TableSpec
from starloom.scratch import materialize
from starloom.session import settings
from starloom.sources.files import (
    FileSet,
    read_lines,
    read_numbered_lines,
    read_whole_files,
    append_hidden_file_rejects,
)

# Captures a JSON path's top-level key ($.key, $['key'] or $["key"]) and the remaining subpath.
_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\.([^.\[\]]+)|\['([^']*)'\]|\["([^"]*)"\])([.\[].*)?"""
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Generated randomly at startup so that it does not collide with record content.
_SENTINEL = "s" + secrets.token_hex(8)

# In valid JSON, captures the text before the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)"""
)
# Matches a numeric field that may lose precision as a double (many digits or an exponent).
_LOSSY_NUMBER_PATTERN = r":\s*+-?(?:[0-9.]{17}|[0-9.]++[eE])"
# ASCII codes that can start the parser's text output for any other number, an array or an object.
_NON_STRING_START_CODES = tuple(map(ord, "-0123456789[{"))


def _split_path(path: str) -> tuple[str, str]:
    match = _JSON_PATH_PATTERN.fullmatch(path)
    if not match:
        raise ValueError(f"not a path into a JSON object: {path!r}")
    *key_groups, subpath = match.groups()
    return next(key for key in key_groups if key is not None), subpath or ""


@dataclass(frozen=True)
class JsonFeed:
    """Mapping from JSON records to table columns. Keys are case-sensitive.

    `paths` map to columns by position. Without paths, each column reads the top-level key of the
    same name. Each line is one record, or each (possibly multiline) file if `whole_files` is set.
    """

    spec: TableSpec
    paths: Sequence[str] | None = None
    whole_files: bool = False

    def __post_init__(self) -> None:
        if len(self.bindings) != len(self.spec.fields):
            raise ValueError(
                f"{self.spec.name} has {len(self.spec.fields)} columns, "
                f"the path list has {len(self.bindings)} entries"
            )

    @property
    def bindings(self) -> list[tuple[str, str]]:
        """The (top-level key, subpath) pair for each column."""
        if self.paths is None:
            return [(name, "") for name in self.spec.columns]
        return [_split_path(path) for path in self.paths]

    @property
    def text_column(self) -> str:
        return "body" if self.whole_files else "line"


def read_path_file(spark: SparkSession, location: str) -> tuple[str, ...]:
    """Read the paths from a JSONPaths file of the form {"jsonpaths": ["$.artist", ...]}."""
    document = json.loads(Folder(spark, location).read_text())
    paths = document.get("jsonpaths") if isinstance(document, dict) else None
    if not isinstance(paths, list) or not all(isinstance(path, str) for path in paths):
        raise ValueError(
            f'{location} must hold an object with a list of strings in "jsonpaths"'
        )
    return tuple(paths)


def write_path_file(folder: Folder, name: str, paths: Sequence[str]) -> str:
    """Write a JSONPaths file readable by `read_path_file` and return its URI."""
    folder.write_text(name, json.dumps({"jsonpaths": list(paths)}, indent=2))
    return folder.child(name)


def with_json_value(raw_df: DataFrame, text_column: str, value_type: str) -> DataFrame:
    """Drop blank records and add `value`, which is null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an envelope of two objects: the first has the text as its only value, and the second has a
    sentinel key. The sentinel is parsed in the expected position only if the text is balanced.
    """
    prefix = f'{{"{_SENTINEL}":[{{"":'
    suffix = f'}},{{"{_SENTINEL}":null}}]}}'
    envelope = F.concat(F.lit(prefix), text_column, F.lit(suffix))
    schema = f"{_SENTINEL} array<map<string, {value_type}>>, broken string"
    parsed_df = raw_df.filter(~is_blank(F.col(text_column))).select(
        "*",
        expand_struct_once(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)).alias(
            "_pair", "_broken"
        ),
    )
    is_well_formed = f"""_broken IS NULL AND size(_pair) = 2 AND size(get(_pair, 0)) = 1
        AND map_contains_key(get(_pair, 1), '{_SENTINEL}')"""
    value_expr = f"IF({is_well_formed}, get(map_values(get(_pair, 0)), 0), NULL)"
    return parsed_df.select(*raw_df.columns, F.expr(value_expr).alias("value"))


def _parse_value(text: Column, type_name: str) -> Column:
    if is_fractional_type(type_name):
        return parse_number(text, type_name, exponents=True)
    return parse_as(text, type_name)


def _text_struct(names: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{quoted(name)}: string" for name in names) + ">"


def _extract_text_columns(
    raw_df: DataFrame, feed: JsonFeed
) -> tuple[DataFrame, list[str]]:
    """Extract the feed's columns as strings, in schema order, followed by passthrough columns.

    Returns the DataFrame and the names of the passthrough columns.

    Spark parses fractional numbers as doubles, which turns 1.50 into 1.5. The few records that
    could be affected are reparsed with each number quoted and wrapped in sentinel markers.
    """
    key_aliases = {key: f"_key{i}" for i, key in enumerate(dict(feed.bindings))}
    record_schema = _text_struct(key_aliases)
    source_columns = [name for name in raw_df.columns if name != feed.text_column]
    records_df = with_json_value(raw_df, feed.text_column, record_schema).select(
        *source_columns,
        F.when(F.isnull("value"), "malformed").alias("problem"),
        F.col(feed.text_column).alias("raw_record"),
        expand_struct_once(F.col("value")).alias(*key_aliases.values()),
    )

    reparse_conditions = [F.col("raw_record").rlike(_LOSSY_NUMBER_PATTERN)]
    value_exprs = []
    for index, (field, (key, subpath)) in enumerate(
        zip(feed.spec.fields, feed.bindings)
    ):
        parsed_expr = key_aliases[key]
        exact_expr = f"_exact.{parsed_expr}"
        if subpath or field.type == "string":
            reparse_conditions.append(
                F.expr(f"ascii({parsed_expr}) IN {_NON_STRING_START_CODES}")
            )
        if subpath:
            path = sql_string_literal("$" + subpath.replace('"', "'"))
            parsed_expr = "NULL"
            exact_expr = f"get_json_object({exact_expr}, {path})"
        unmarked_expr = (
            f"""regexp_replace({exact_expr}, '"?<{_SENTINEL}|{_SENTINEL}>"?', '')"""
        )
        value_exprs.append(
            f"IF(_exact IS NULL, {parsed_expr}, {unmarked_expr}) AS _text{index}"
        )
    marked_json = F.regexp_replace(
        "raw_record", _NEXT_NUMBER_PATTERN, f'$1"<{_SENTINEL}$2{_SENTINEL}>"'
    )
    aliased_schema = _text_struct(key_aliases.values())
    reparsed = F.when(
        F.isnull("problem") & any_of(reparse_conditions),
        F.from_json(marked_json, record_schema),
    )
    passthrough_columns = [*source_columns, "problem", "raw_record"]
    reparsed_df = records_df.select(
        "*", F.explode(F.array(reparsed.cast(aliased_schema))).alias("_exact")
    )
    return (
        reparsed_df.selectExpr(*value_exprs, *map(quoted, passthrough_columns)),
        passthrough_columns,
    )


def validate_records(raw_df: DataFrame, feed: JsonFeed) -> DataFrame:
    """Parse lines or file bodies as JSON and validate them against the feed's table schema.

    Text that is not exactly one JSON object is flagged as 'malformed'. Missing keys become null,
    extra keys are ignored, and numbers may be quoted. A non-string value in a string column is
    stored as JSON text, with the original formatting of numbers preserved.
    """
    extracted_df, passthrough_columns = _extract_text_columns(raw_df, feed)
    return conform(
        extracted_df, feed.spec, keep=passthrough_columns, parse=_parse_value
    )


def coerce_records(raw_df: DataFrame, feed: JsonFeed) -> DataFrame:
    """Coerce records to the schema, truncating overlong strings and nulling other invalid values.

    `mended_columns` lists the changed columns. It is null if the text is not a single JSON object.
    """
    extracted_df, passthrough_columns = _extract_text_columns(raw_df, feed)
    values, changed_names = [], []
    for field, raw_value in zip(feed.spec.fields, map(F.col, extracted_df.columns)):
        if field.type == "string":
            value = (
                raw_value
                if field.max_length is None
                else F.left(raw_value, F.lit(field.max_length))
            )
            is_changed = value != raw_value
        else:
            value = _parse_value(raw_value, field.type)
            is_changed = value.isNull() & (raw_value != "")
        values.append(value.alias(field.name))
        changed_names.append(F.when(is_changed, field.name))
    changed_columns = F.when(
        F.isnull("problem"), F.concat_ws(",", *changed_names)
    ).alias("mended_columns")
    return extracted_df.select(*values, *passthrough_columns, changed_columns).drop(
        "problem", "raw_record"
    )


def read_records(
    spark: SparkSession, files: FileSet, feed: JsonFeed, *, streaming: bool = False
) -> DataFrame:
    """Read JSON files and validate their records against the feed's table schema.

    Each row includes `file_key` and, for batch reads, `line_no`.
    """
    if streaming and feed.whole_files:
        raise ValueError("only feeds with one record per line can be streamed")
    if streaming:
        return validate_records(read_lines(spark, files, streaming=True), feed)
    if feed.whole_files:
        raw_df = read_whole_files(spark, files, keep_empty=False).withColumn(
            "line_no", F.expr("1L")
        )
    else:
        raw_df = read_numbered_lines(spark, files)
    return append_hidden_file_rejects(validate_records(raw_df, feed), files)


def profile_keys(raw_df: DataFrame, feed: JsonFeed) -> DataFrame:
    """Count objects by top-level key and value type, and flag the keys the feed reads.

    If an object has duplicate keys, the last value is used. Spark supports this only through a
    session setting, so the counts are materialized while that setting is enabled.
    """
    parsed_df = with_json_value(
        raw_df.select(feed.text_column), feed.text_column, "variant"
    )
    members = F.col("value").try_cast("map<string,variant>")
    key_types_df = parsed_df.select(
        F.explode(members).alias("json_key", "member")
    ).select("json_key", F.substring(F.schema_of_variant("member"), 1, 3).alias("type"))
    value_kind = F.expr("""CASE coalesce(type, 'VOI')
               WHEN 'STR' THEN 'string' WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null'
               WHEN 'ARR' THEN 'array' WHEN 'OBJ' THEN 'object' ELSE 'number' END""")
    counts_df = key_types_df.groupBy("json_key", value_kind.alias("value_kind")).agg(
        F.count("*").alias("records")
    )
    with settings(
        raw_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        counts_df = materialize(counts_df)
    return counts_df.withColumn(
        "declared", F.col("json_key").isin([key for key, _ in feed.bindings])
    )
