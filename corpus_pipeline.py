"""Corpus pipeline: filter, deduplicate, decontaminate, mix and encode raw documents to token files.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.mixing import SourceMix
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import SOURCE_WEIGHTS, encode_and_read_back, table
from starloom.llm.rows import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the lowest ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their ID."""
    return SourceMix(docs, SOURCE_WEIGHTS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and read back (doc_id, start, n_tokens, ids_crc32)."""
    return encode_and_read_back(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
