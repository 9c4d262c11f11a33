"""Load source files into typed staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.conform import rejected
from starloom.operators.frames import union_all
from starloom.operators.joins import salted_join
from starloom.schema import Field, TableSpec
from starloom.scratch import materialize
from starloom.sources.delimited import Dialect, validate_fields, read_numbered_fields
from starloom.sources.files import FileSet, append_hidden_file_rejects
from starloom.sources.json_records import JsonFeed, validate_records, read_records
from starloom.sources.sas import read_sas
from starloom.warehouse import Mode, StoredTable, Warehouse

REJECTED_RECORDS = TableSpec(
    "rejected_records",
    (
        Field("feed", "string"),
        Field("file_key", "string"),
        Field("line_no", "bigint"),
        Field("reason", "string"),
        Field("column_name", "string"),
        Field("raw_text", "string"),
    ),
)

UNREADABLE_FILES = TableSpec.of_types(
    "unreadable_files", {"file_key": "string", "error": "string"}
)


def with_file_key(spec: TableSpec) -> TableSpec:
    """Return `spec` with a leading `file_key` column that records each row's source file."""
    return replace(spec, fields=(Field("file_key", "string"), *spec.fields))


def stage_json(
    table: StoredTable,
    files: FileSet,
    feed: JsonFeed,
    *,
    load_id: str | None = None,
    strict: bool = False,
    allow_empty: bool = False,
) -> None:
    """Overwrite a table with the records from JSON files.

    Invalid records are quarantined, or fail the load if `strict` is set. Existing rows are kept
    until every record has been validated and written. A prefix with no files raises an error
    unless `allow_empty` is set, in which case the table is truncated.
    """
    spark = table.warehouse.spark
    if not allow_empty:
        files.require_files(spark)
    table.store(
        read_records(spark, files, feed), Mode.REPLACE, load_id=load_id, strict=strict
    )


def stage_delimited(
    table: StoredTable,
    files: FileSet,
    dialect: Dialect = Dialect(),
    *,
    load_id: str | None = None,
    strict: bool = False,
    allow_empty: bool = False,
) -> None:
    """Like `stage_json`, but for delimited files. Fields map to columns by position."""
    spark = table.warehouse.spark
    if not allow_empty:
        files.require_files(spark)
    fields = read_numbered_fields(spark, files, table.spec.columns, dialect)
    validated = append_hidden_file_rejects(
        validate_fields(fields, table.spec, dialect), files
    )
    table.store(validated, Mode.REPLACE, load_id=load_id, strict=strict)


def read_sas_records(
    warehouse: Warehouse, files: FileSet, expected_schema: StructType = StructType()
) -> DataFrame:
    """Read sas7bdat records, and overwrite `unreadable_files` with the files that failed."""
    scan = read_sas(warehouse.spark, files, expected=expected_schema)
    warehouse.create(UNREADABLE_FILES).store(scan.unreadable, Mode.REPLACE)
    return scan.rows


def stage_valid_files(
    table: StoredTable,
    file_contents: DataFrame,
    feed: JsonFeed,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append the records in `file_contents`, skipping any file that contains an invalid record.

    The table must have a `file_key` column. Returns (file_key, records, bad_records, loaded,
    rows_stored). All files are validated in a single pass before any row is written.
    """
    validated = materialize(validate_records(file_contents, feed))
    invalid_files = materialize(rejected(validated).select("file_key").distinct())
    valid_file_rows = salted_join(validated, invalid_files, ["file_key"], "left_anti")
    table.store(valid_file_rows.unionByName(rejected(validated)), load_id=load_id)

    count_inputs = [
        file_contents.select("file_key"),
        validated.select("file_key", F.lit(True).alias("record"), "problem"),
        table.read().select("file_key", F.lit(True).alias("stored")),
    ]
    by_file = union_all(count_inputs).groupBy("file_key")
    return by_file.agg(
        F.count("record").alias("records"),
        F.count("problem").alias("bad_records"),
        (F.count("problem") == 0).alias("loaded"),
        F.count("stored").alias("rows_stored"),
    )


def record_rejects(warehouse: Warehouse, feeds: Mapping[str, DataFrame]) -> StoredTable:
    """Overwrite `rejected_records` with the rejected rows from the given validated feeds.

    Each DataFrame must have `file_key` and `line_no`, so producers can locate the source record.
    """
    detail_cols = ["file_key", "line_no", "problem", "problem_column", "raw_record"]
    rejects = [
        rejected(df).select(F.lit(feed), *detail_cols) for feed, df in feeds.items()
    ]
    table = warehouse.create(REJECTED_RECORDS)
    table.load(union_all(df.toDF(*table.spec.columns) for df in rejects), Mode.REPLACE)
    return table
