from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm import queries
from starloom.llm.sharding import shard_documents
from starloom.session import settings
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan


def get_shard_sizes(rows) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in sorted(sizes)]


def test_shards_are_balanced_with_one_shuffle_and_multiple_tasks_per_shard(
    spark, data_dir
):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        sharded_df = shard_documents(queries.table(spark, data_dir, "documents"), 2)
    plan = get_final_plan(sharded_df.drop("text"))
    assert plan.count("Exchange") == 1 and sharded_df.rdd.getNumPartitions() == 4
    rows = sharded_df.drop("text").collect()
    min_size, max_size = sorted(get_shard_sizes(rows))
    assert max_size - min_size <= max(row["size"] for row in rows)


def test_balanced_shards_query_includes_every_document(spark, data_dir):
    rows = queries.balanced_shards(spark, data_dir).collect()
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts
    )
    assert len(get_shard_sizes(rows)) == 8


def test_skewed_key_is_split_across_shards_regardless_of_partitioning(spark):
    texts = [prose(i if i % 3 else "hot", 5) for i in range(3000)]
    docs_df = create_df(spark, enumerate(texts), "doc_id bigint, text string")
    rows = shard_documents(docs_df, 8, tolerance=0).collect()
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max(
        row["size"] for row in rows
    )
    assert to_multiset(
        shard_documents(docs_df.repartition(5), 8, tolerance=0)
    ) == to_multiset(rows)


def test_shards_are_ordered_by_custom_key_including_prefix_keys(spark):
    keys = [None, "a", "aa", "aaa", "ab", "b", "é", "😀"]
    docs_df = create_df(spark, [(0, "x", key, None) for key in reversed(keys)])
    sharded_df = shard_documents(docs_df, 4, key=F.col("lang"), tolerance=0).orderBy(
        "shard", "slot"
    )
    assert [(row.lang, row.shard) for row in sharded_df.collect()] == [
        (key, i // 2) for i, key in enumerate(keys)
    ]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        create_df(spark, make_edge_case_documents()), "key", "range", "Shard"
    )
    rows = shard_documents(docs_df, 16).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        make_edge_case_documents()
    )
    assert sum(get_shard_sizes(rows)) == sum(
        len((d[1] or "").encode()) + 1 for d in make_edge_case_documents()
    )
    assert {(row.key, row.range, row["a.b"]) for row in rows} == {("mine",) * 3}
    assert all(0 <= row.shard < 16 for row in rows)


def test_empty_input_returns_no_shards_and_zero_shard_count_raises(spark):
    assert shard_documents(create_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        shard_documents(create_df(spark, []), 0)
