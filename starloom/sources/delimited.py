"""Read delimited text as string columns, with inferred types, or validated against a schema.

Fields are mapped by position and never span lines. Blank lines are skipped, empty and missing
fields are null, and values are never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import column, to_ddl
from starloom.functions.parsing import parse_as
from starloom.functions.text import is_blank
from starloom.operators.conform import Parser, conform
from starloom.operators.frames import empty_frame, expand_struct_once
from starloom.operators.inference import with_inferred_types
from starloom.schema import TableSpec
from starloom.sources.files import FileSet, read_numbered_lines

# Corrupt record column: the raw line if it has too few or too many fields, otherwise null.
RAGGED_LINE_COLUMN = "ragged_line"


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Quotes are escaped by doubling; `quote=None` disables quoting."""

    delimiter: str = ","
    header_lines: int = 1
    quote: str | None = '"'

    @property
    def options(self) -> dict[str, str]:
        return {
            "sep": self.delimiter,
            "quote": self.quote or "",
            "escape": self.quote or "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "columnNameOfCorruptRecord": RAGGED_LINE_COLUMN,
        }


def read_text_columns(
    spark: SparkSession,
    files: FileSet,
    dialect: Dialect = Dialect(),
    expected: Sequence[str] = (),
) -> DataFrame:
    """Read all columns as strings, named by the header or _c0, _c1, ... Extra fields are ignored.

    With no input files, return an empty DataFrame of the `expected` columns, or raise if omitted.
    """
    if dialect.header_lines > 1:
        raise ValueError("several header lines name no columns; use read_fields")
    has_header = dialect.header_lines == 1
    try:
        columns = files.scan(spark, "csv", header=has_header, **dialect.options).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not expected:
            raise
        return empty_frame(spark, dict.fromkeys(expected, "string"))
    positional_cols = [f"_{i}" for i in range(len(columns))]
    return (
        read_fields(spark, files, positional_cols, dialect)
        .select(*positional_cols)
        .toDF(*columns)
    )


def read_with_inferred_schema(
    spark: SparkSession,
    files: FileSet,
    dialect: Dialect = Dialect(),
    expected: Sequence[str] = (),
) -> DataFrame:
    """Read files, inferring the narrowest type that fits each column. Costs one extra scan."""
    return with_inferred_types(read_text_columns(spark, files, dialect, expected))


def _text_schema(columns: Sequence[str]) -> str:
    return to_ddl(dict.fromkeys([*columns, RAGGED_LINE_COLUMN], "string"))


def split_lines(
    lines: DataFrame, columns: Sequence[str], dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse the data rows of (file_key, line_no, line) into string columns plus `ragged_line`."""
    data_lines = lines.filter(
        (F.col("line_no") > dialect.header_lines) & ~is_blank(F.col("line"))
    )
    fields = F.from_csv("line", _text_schema(columns), dialect.options)
    return data_lines.select("file_key", "line_no", expand_struct_once(fields))


def read_numbered_fields(
    spark: SparkSession,
    files: FileSet,
    columns: Sequence[str],
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Like `read_fields`, but include `line_no` so bad records can be traced to their source."""
    return split_lines(read_numbered_lines(spark, files), columns, dialect)


def read_fields(
    spark: SparkSession,
    files: FileSet,
    columns: Sequence[str],
    dialect: Dialect = Dialect(),
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read data lines as string columns, plus `file_key` and `ragged_line`.

    The content of the header lines is ignored.
    """
    if dialect.header_lines > 1:
        if streaming:
            raise ValueError("a stream can skip at most one header line")
        return read_numbered_fields(spark, files, columns, dialect)
    # Column pruning would prevent the parser from detecting a field count mismatch.
    options = {
        **dialect.options,
        "header": dialect.header_lines == 1,
        "columnPruning": False,
    }
    parsed_df = files.scan(
        spark, "csv", _text_schema(columns), streaming=streaming, **options
    )
    # Spark only skips ASCII blank lines. Others parse as corrupt records or as the only field.
    first_col = column(columns[0])
    line = (
        F.col(RAGGED_LINE_COLUMN)
        if len(columns) > 1
        else F.coalesce(RAGGED_LINE_COLUMN, first_col)
    )
    is_unicode_blank = (F.octet_length(line) > F.length(line)) & is_blank(
        F.concat_ws("", line, first_col)
    )
    return parsed_df.select(files.key(spark), "*").filter(
        ~F.coalesce(is_unicode_blank, F.lit(False))
    )


def validate_fields(
    df: DataFrame,
    spec: TableSpec,
    dialect: Dialect = Dialect(),
    parse: Parser = parse_as,
) -> DataFrame:
    """Parse and validate string columns against `spec`, passing other columns through.

    Rows with too few or too many fields are flagged with the problem 'field_count'.
    """
    data_cols = [column(name) for name in spec.columns]
    passthrough_cols = [
        name for name in df.columns if name not in (*spec.columns, RAGGED_LINE_COLUMN)
    ]
    serialized_record = F.to_csv(F.struct(*data_cols), dialect.options)
    flagged_df = df.select(
        *data_cols,
        *passthrough_cols,
        F.when(F.col(RAGGED_LINE_COLUMN).isNotNull(), "field_count").alias("problem"),
        F.coalesce(RAGGED_LINE_COLUMN, serialized_record).alias("raw_record"),
    )
    return conform(
        flagged_df, spec, keep=[*passthrough_cols, "problem", "raw_record"], parse=parse
    )
