"""CLI for the training data operators. Each command reads one dataset and writes a new one.

Commands never overwrite existing output, so a failed pipeline can be resumed from the last
completed step.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import escape_glob
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.html_text import extract_main_text
from starloom.llm.licenses import scan_licenses
from starloom.llm.mixing import SourceMix, named_weights
from starloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starloom.llm.quality import QualityPolicy, drop_low_quality, judge_quality
from starloom.llm.quotes import chat_records, thread_messages
from starloom.llm.sharding import shard_documents
from starloom.llm.token_files import write_token_files
from starloom.llm.warc import assemble_captures, read_warc, write_warc
from starloom.session import build_session

# A handler returns a DataFrame to write as Parquet, or None if it writes its own output.
CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(escape_glob(location))


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages (page_id, url, html) as WARC files."""
    write_warc(
        _read_parquet(spark, args.input),
        args.output,
        min_revisit_bytes=args.min_revisit_bytes,
    )


def _run_captures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a directory of WARC files and assemble one row per capture."""
    return assemble_captures(
        read_warc(spark, args.input, payloads=not args.no_payloads)
    )


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the main text of each page and drop the html column."""
    return extract_main_text(_read_parquet(spark, args.input)).drop("html")


def _run_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Filter documents using quality rules with thresholds validated on labeled data."""
    operator = judge_quality if args.report else drop_low_quality
    policy = QualityPolicy(stratum=args.stratum, min_words=args.min_words)
    return operator(
        _read_parquet(spark, args.input), _read_parquet(spark, args.labels), policy
    )


def _run_licenses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Annotate each document with the licenses detected in its text."""
    return scan_licenses(_read_parquet(spark, args.input))


def _run_dedup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove exact and near duplicates, keeping one document per group."""
    operator = near_duplicate_groups if args.report else drop_near_duplicates
    return operator(
        _read_parquet(spark, args.input),
        SimilarityConfig(args.shingle_words, args.threshold),
    )


def _run_decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    operator = find_contamination if args.report else drop_contaminated
    return operator(
        _read_parquet(spark, args.input), _read_parquet(spark, args.benchmark)
    )


def _run_chats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert messages (conv_id, turn, role, text) to reply-ordered chats, removing quoted text."""
    return chat_records(thread_messages(_read_parquet(spark, args.input)))


def _run_mix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsample or downsample documents to match the given source weights."""
    weights = named_weights(dict(args.weight))
    mix = SourceMix(
        _read_parquet(spark, args.input), weights, share=args.share, seed=args.seed
    )
    return mix.copies() if args.report else mix.documents()


def _run_shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents to `shard=N` partitions of roughly equal size in bytes."""
    sharded_df = shard_documents(_read_parquet(spark, args.input), args.shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


def _run_encode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize documents and write the token IDs to flat files."""
    docs = _read_parquet(spark, args.input)
    write_token_files(
        docs, args.output, args.tokenizer, args.end_id, by_word=args.by_word
    )


def _parse_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, has_report: bool = False
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a new folder")
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        if has_report:
            subparser.add_argument(
                "--report", action="store_true", help="write each row's verdict"
            )
        return subparser.add_argument

    add_command("archive", _run_archive)("--min-revisit-bytes", type=int, default=0)
    add_command("captures", _run_captures)("--no-payloads", action="store_true")
    add_command("extract", _run_extract)
    add_arg = add_command("quality", _run_quality, has_report=True)
    add_arg("--labels", required=True, help="a Parquet table of (doc_id, quality)")
    add_arg(
        "--stratum",
        default=QualityPolicy.stratum,
        help="the column whose values get own cutoffs",
    )
    add_arg("--min-words", type=int, default=QualityPolicy.min_words)
    add_command("licenses", _run_licenses)
    add_arg = add_command("dedup", _run_dedup, has_report=True)
    add_arg("--shingle-words", type=int, default=SimilarityConfig.shingle_words)
    add_arg("--threshold", type=float, default=SimilarityConfig.threshold)
    add_arg = add_command("decontaminate", _run_decontaminate, has_report=True)
    add_arg("--benchmark", required=True, help="a Parquet table of (item_id, text)")
    add_command("chats", _run_chats)
    add_arg = add_command("mix", _run_mix, has_report=True)
    add_arg(
        "--weight",
        type=_parse_weight,
        action="append",
        required=True,
        metavar="SOURCE=NUMBER",
    )
    add_arg(
        "--share",
        type=float,
        default=1.0,
        help="the mix's size as a multiple of the input's",
    )
    add_arg("--seed", type=int, default=0)
    add_command("shard", _run_shard)("--shards", type=int, required=True)
    add_arg = add_command("encode", _run_encode)
    add_arg("--tokenizer", required=True, help="a JSON file of the tokenizers library")
    add_arg(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add_arg(
        "--by-word",
        action="store_true",
        help="faster, for tokenizers that drop white space",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result_df = args.run(build_session(args.master), args)
    if result_df is not None:
        result_df.write.parquet(args.output)
