"""Predefined queries that run the corpus operators on a data directory, given (spark, data_dir).

The directory contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`. Files
written by a query go to the shared scratch folder and persist for the lifetime of the application.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import find_contamination
from starloom.llm.html_text import extract_main_text
from starloom.llm.licenses import scan_licenses
from starloom.llm.mixing import SourceMix, round_robin_weights
from starloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from starloom.llm.quality import judge_quality
from starloom.llm.sharding import shard_documents
from starloom.llm.tasks import to_utf8_bytes
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.warc import assemble_captures, read_warc, write_warc
from starloom.llm.warc_records import PAGE_ID_FIELD
from starloom.scratch import create_scratch_folder

SHARDS = 8
SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight size-balanced shards, with its text checksum."""
    sharded = shard_documents(
        table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(to_utf8_bytes(F.col("text"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of their four-word shingles."""
    return near_duplicate_groups(
        table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def encode_and_read_back(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` as token files, read them back, and return each document's offset and checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    folder = create_scratch_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, folder, tokenizer_file, END_ID, by_word=True)
    encoded = read_token_files(spark, folder, as_bytes=True)
    return encoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the whole corpus and return each document's token offset and checksum."""
    return encode_and_read_back(table(spark, data_dir, "documents"))


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files and read back each page's payload metadata and record type."""

    def get_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0).fields[PAGE_ID_FIELD].cast("bigint")

    folder = create_scratch_folder(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), folder)
    return assemble_captures(read_warc(spark, folder, payloads=False)).select(
        get_page_id("metadata").alias("page_id"),
        F.coalesce("response.payload_bytes", "original.payload_bytes").alias(
            "payload_bytes"
        ),
        "response.payload_digest",
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 5, 2, 1."""
    copies = SourceMix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS).copies()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict under its language's certified thresholds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    verdicts = judge_quality(docs, table(spark, data_dir, "labels"))
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective license and all passages that match a license."""
    scanned = scan_licenses(table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "terms", "dice", "matches")
