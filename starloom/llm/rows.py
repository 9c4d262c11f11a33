"""Helpers to key, pack and materialize rows with arbitrary schemas and unreliable ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from starloom.functions.columns import column
from starloom.operators.frames import expand_struct_once
from starloom.scratch import materialize
from starloom.session import default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_REPEAT_CHUNK_SIZE = 10_000


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch folder, then clean up the upstream shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null becomes an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def long_to_bytes(number: Column) -> Column:
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def to_sortable_bytes(number: Column) -> Column:
    """Encode an integer as nine order-preserving bytes, with nulls sorting last."""
    unsigned = F.coalesce(number.cast("bigint").bitwiseXOR(F.lit(-(2**63))), F.lit(0))
    return F.concat(
        F.when(number.isNull(), b"\1").otherwise(b"\0"), long_to_bytes(unsigned)
    )


def null_safe_key(value: Column) -> Column:
    """Encode a value as a non-null string join key, so that nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))


def row_key(rows: DataFrame) -> Column:
    """Return a 128-bit hash of all columns that identifies a row across scans, even with no id."""
    hash_inputs = []
    for field in rows.schema:
        value = column(field.name)
        if not isinstance(field.dataType, AtomicType) or isinstance(
            field.dataType, VariantType
        ):
            value = F.to_json(F.struct(value))
        hash_inputs += [value.isNull(), value]
    hashes = [long_to_bytes(F.xxhash64(F.lit(seed), *hash_inputs)) for seed in (1, 2)]
    return F.concat(*hashes).alias("row_key")


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, rows.columns)).alias("row")


def _remaining_columns(rows: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in rows.columns if name.lower() not in excluded_lower]


def unpack_row(rows: DataFrame, *excluded: str) -> list[Column]:
    """Return the columns packed by `pack_row(rows)`, except those in `excluded`."""
    return [
        F.col("row")[name].alias(name) for name in _remaining_columns(rows, excluded)
    ]


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and append its fields, replacing same-named columns."""
    field_names = rows.select(expand_struct_once(struct)).columns
    return rows.select(
        *map(column, _remaining_columns(rows, field_names)), expand_struct_once(struct)
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in `count_col`, adding a zero-based `copy` index.

    Rows are exploded in two stages so that a very large count never builds an array of that length.
    """
    last_index = F.col(count_col) - 1
    step = F.lit(_REPEAT_CHUNK_SIZE).cast("bigint")
    chunks = rows.filter(last_index >= 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_index, step))
    )
    chunk_end = F.least(F.col("copy") + step - 1, last_index)
    return chunks.withColumn("copy", F.explode(F.sequence("copy", chunk_end)))


def take_rows(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Deduplicate rows and repeat each according to `counts` (row_key, copies), in one shuffle."""
    deduplicated = rows.select(row_key(rows), pack_row(rows)).dropDuplicates(
        ["row_key"]
    )
    selected = deduplicated.join(counts.select("row_key", "copies"), "row_key")
    return repeat_rows(selected, "copies").select(*unpack_row(rows))
