"""Merge incoming rows into stored tables.

Each merge is a single aggregation over the stored and incoming rows, so partial aggregation reduces
hot keys before the shuffle. If the input is a validated DataFrame, each distinct rejected row is
quarantined.

For a partitioned table, only the partitions affected by the incoming rows are read or rewritten.
The key must therefore determine the partition column, as a play's id determines its date.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.conform import REJECT_DETAILS
from starloom.operators.frames import union_all
from starloom.operators.joins import get_broadcast_threshold, is_broadcastable
from starloom.operators.ranking import greatest_per_key, least_per_key
from starloom.warehouse import Mode, StoredTable

_HASH_BYTES = 8


def partition_row_counts(df: DataFrame, partition_by: str) -> dict[object, int]:
    """Return the row count of each partition. Collects only one row per partition to the driver."""
    return dict(df.groupBy(partition_by).count().collect())


def upsert(
    table: StoredTable,
    df: DataFrame,
    newest: Sequence[str] = (),
    *,
    load_id: str | None = None,
) -> None:
    """Upsert `df` into the table, keeping one row per key. Incoming rows replace stored ones.

    If `newest` is given, keep the row with the greatest values in those columns instead, whether
    stored or incoming, so that late or replayed data cannot overwrite newer data.
    """
    combined_df = _union_stored_and_new(_read_affected_partitions(table, df), df)
    latest_df = greatest_per_key(
        combined_df, [*_get_key_columns(table), "_reject"], newest or ["_new"]
    )
    _overwrite_partitions(table, latest_df, load_id)


def upsert_totals(
    table: StoredTable, df: DataFrame, *, load_id: str | None = None
) -> None:
    """Add the measures in unvalidated `df` to the stored totals per key. Null keys match."""
    key_cols = _get_key_columns(table)
    measure_types = {
        name: dtype for name, dtype in table.spec.types.items() if name not in key_cols
    }
    sums = [
        F.sum(name).cast(dtype).alias(name) for name, dtype in measure_types.items()
    ]
    _overwrite_partitions(
        table,
        _read_affected_partitions(table, df)
        .unionByName(df)
        .groupBy(*key_cols)
        .agg(*sums),
        load_id,
    )


def append_new_keys(
    table: StoredTable,
    df: DataFrame,
    order_by: Sequence[str],
    *,
    keys: DataFrame | None = None,
    load_id: str | None = None,
) -> None:
    """Append the first row, by ascending `order_by`, for each key not already in the table.

    Pass the key and partition columns of every row in `df` as `keys` if that is cheaper to compute.
    """
    key_cols = _get_key_columns(table)
    stored_keys_df = _read_candidate_keys(table, df if keys is None else keys, key_cols)
    deduplicated_df = least_per_key(
        _union_stored_and_new(stored_keys_df, df),
        [*key_cols, "_reject"],
        ["_new", *order_by],
    )
    table.store(deduplicated_df.filter("_new"), Mode.APPEND, load_id=load_id)


def append_new_rows(
    table: StoredTable, df: DataFrame, *, load_id: str | None = None
) -> None:
    """Append the distinct rows that are not already in the table, using null-safe equality."""
    columns = table.spec.columns
    detail_cols = [
        name for name in REJECT_DETAILS if name in df.columns and name not in columns
    ]
    grouped = _union_stored_and_new(
        _read_candidate_keys(table, df, columns), df
    ).groupBy(*columns, "_reject")
    deduplicated_df = grouped.agg(
        F.bool_and("_new").alias("_new"), *(F.min(c).alias(c) for c in detail_cols)
    )
    table.store(deduplicated_df.filter("_new"), Mode.APPEND, load_id=load_id)


def _get_key_columns(table: StoredTable) -> list[str]:
    if not table.spec.key:
        raise ValueError(f"{table.spec.name} declares no key to merge on")
    return list(table.spec.key)


def _union_stored_and_new(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both inputs with a `_new` flag. Also group by `_reject` to keep rejects separate."""
    reject_key = F.lit(None).cast("string")
    if "problem" in new_df.columns:
        details = F.struct(*(name for name in REJECT_DETAILS if name in new_df.columns))
        reject_key = F.when(F.col("problem").isNotNull(), F.to_json(details))
    flagged_df = new_df.withColumns({"_new": F.lit(True), "_reject": reject_key})
    return union_all([stored_df.withColumn("_new", F.lit(False)), flagged_df])


def _read_affected_partitions(table: StoredTable, df: DataFrame) -> DataFrame:
    partition_by = table.spec.partition_by
    return table.read(partition_row_counts(df, partition_by) if partition_by else None)


def _overwrite_partitions(
    table: StoredTable, df: DataFrame, load_id: str | None
) -> None:
    mode = Mode.REPLACE_PARTITIONS if table.spec.partition_by else Mode.REPLACE
    table.store(df, mode, load_id=load_id)


def _read_candidate_keys(
    table: StoredTable, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Read `key_cols` for a superset of the stored rows that match `df` on those columns.

    Late-arriving data adds a few rows to many partitions. To avoid shuffling those partitions in
    full, prefilter them with a broadcast semi join on as many incoming key hashes as fit within
    the broadcast threshold.
    """
    partition_by = table.spec.partition_by
    if not partition_by or not table.has_files():
        return table.read().select(*key_cols)
    row_counts = partition_row_counts(df, partition_by)
    affected_df = table.read(row_counts).select(*key_cols)
    sorted_partitions = sorted(
        (value for value in row_counts if value is not None), key=row_counts.get
    )
    max_hashes = get_broadcast_threshold(df.sparkSession) // _HASH_BYTES
    sparse_partitions = sorted_partitions[
        : sum(
            size <= max_hashes
            for size in accumulate(map(row_counts.get, sorted_partitions))
        )
    ]
    if not sparse_partitions or is_broadcastable(affected_df):
        return affected_df
    hashes_df = df.filter(F.col(partition_by).isin(sparse_partitions)).select(
        F.xxhash64(*key_cols).alias("_hash")
    )
    candidates_df = table.read(sparse_partitions).withColumn(
        "_hash", F.xxhash64(*key_cols)
    )
    candidates_df = candidates_df.join(F.broadcast(hashes_df), "_hash", "left_semi")
    return candidates_df.select(*key_cols).union(
        table.read(row_counts.keys() - set(sparse_partitions)).select(*key_cols)
    )


def describe_changes(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add an `action` to `after_df`: 'inserted', 'updated' or 'unchanged' since `before_df`."""
    row_struct = F.struct(*after_df.columns)
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(*key_cols, row_struct.alias("_before")), list(key_cols), "left"
    )
    return joined_df.select(*after_df.columns, action.alias("action"))
