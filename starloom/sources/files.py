"""Select files by key prefix and read them line by line or as whole files."""

from __future__ import annotations

import datetime as dt
import logging
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.filesystem import Folder, to_scala_seq, escape_glob
from starloom.operators.frames import estimated_bytes, union_all

log = logging.getLogger(__name__)

# A large file may be stored as part files (`name`, `name.piece-1`, ...) sharing the key `name`.
PIECE_SUFFIX = ".piece-"
_SPECIAL_SUFFIX_PATTERN = r"\.(?=(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|piece-\d+)$)"
# Matches a hidden name's first character, the dot of a compression or part suffix, '%' and ':'.
_RESERVED_CHARS_PATTERN = re.compile(
    rf"(?<![^/])[._]|{_SPECIAL_SUFFIX_PATTERN}|[%:]", re.IGNORECASE
)

# Target input size per task and estimated cost of opening a file, both in bytes.
TARGET_TASK_BYTES = 64 << 20
_OPEN_COST_BYTES = 64 << 10
# Files up to this size are read as a single row and then split into lines.
_MAX_WHOLE_FILE_BYTES = 16 << 20
# Broadcast the line number offsets for up to this many splits, at 24 bytes per split.
_MAX_BROADCAST_SPLITS = 2_000_000

_STREAM_OPTIONS = {
    # By default, a stream silently skips files over a week older than the newest it has seen.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches so that a failure loses only one batch of work.
    "maxBytesPerTrigger": 512 << 30,
}


def estimate_task_count(spark: SparkSession, num_files: int, total_bytes: int) -> int:
    """Estimate the number of tasks needed to process a set of non-splittable files."""
    tasks_by_size = (total_bytes + num_files * _OPEN_COST_BYTES) // TARGET_TASK_BYTES
    return max(
        1, min(num_files, max(spark.sparkContext.defaultParallelism, tasks_by_size))
    )


def escape_file_key(key: str) -> str:
    """Percent-encode the characters in a file key that Spark or Hadoop treats specially."""
    return _RESERVED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", key)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def get_run_parameters(run_time: dt.date) -> dict[str, object]:
    """Return the key template parameters for a run date or datetime."""
    return {
        "run_time": run_time,
        "ds": f"{run_time:%Y-%m-%d}",
        "year": f"{run_time:%Y}",
        "month": f"{run_time:%m}",
        "day": f"{run_time:%d}",
        "hour": f"{run_time:%H}",
    }


@dataclass(frozen=True)
class FileSet:
    """The files at any depth under `root` whose key (relative path) starts with `prefix`.

    `root` is a path or any Hadoop URI, and may point to a single file. If `safe_names` is set,
    files are stored under keys encoded by `escape_file_key`. Each part file after the first
    starts with a copy of the original file's first `repeated_lines` lines.
    """

    root: str
    prefix: str = ""
    safe_names: bool = False
    repeated_lines: int = 0

    @property
    def _stored_prefix(self) -> str:
        return escape_file_key(self.prefix) if self.safe_names else self.prefix

    def for_run(self, run_time: dt.date, **parameters: object) -> FileSet:
        """Fill a prefix such as `log_data/{year}/{month}/` for one run."""
        values = {**get_run_parameters(run_time), **parameters}
        try:
            return replace(self, prefix=self.prefix.format_map(values))
        except KeyError as error:
            raise ValueError(
                f"{self.prefix!r} uses the unknown parameter {error}"
            ) from None

    def _entries(self, root: Folder) -> list[str]:
        if not root.exists():
            raise FileNotFoundError(f"{root.uri} does not exist")
        prefix = self._stored_prefix
        if prefix.endswith("/") or not prefix:
            return [prefix] if root.exists(prefix) else []
        return root.glob(escape_glob(prefix) + "*")

    def paths(self, spark: SparkSession) -> list[str]:
        """Return input paths for a reader, without listing directories outside the prefix."""
        root = Folder(spark, self.root)
        return [escape_glob(root.child(name)) for name in self._entries(root)]

    def require_files(self, spark: SparkSession) -> None:
        """Raise FileNotFoundError if no files match the prefix, e.g. because of a typo."""
        root = Folder(spark, self.root)
        if not any(root.usage(name)[0] for name in self._entries(root)):
            raise FileNotFoundError(
                f"no file in {root.uri} starts with {self.prefix!r}"
            )

    def hidden_keys(self, spark: SparkSession) -> list[str]:
        """List non-empty files and directories that Spark skips due to a leading `_` or `.`."""
        if self.safe_names:
            return []
        root, hidden = Folder(spark, self.root), []
        pattern = escape_glob(self.prefix) + "*"
        depth = self.prefix.count("/")
        while not root.is_file() and (keys := root.glob(pattern)):
            for key in keys:
                *folders, name = key.split("/")[depth:]
                if name[0] in "_." and not any(folder[0] in "_." for folder in folders):
                    hidden.append(key)
            pattern += "/*"
        return [key for key in hidden if root.usage(key)[1]]

    def key(self, spark: SparkSession, uri_col: str = "_metadata.file_path") -> Column:
        """Derive `file_key` from each row's file URI. Plain keys skip the regex and decoding."""
        root = Folder(spark, self.root)
        root_depth = root.child("").count("/") - root.is_file()
        path = F.col(uri_col)
        encoded = F.substr(path, F.length(F.substring_index(path, "/", root_depth)) + 2)
        base_key = F.regexp_replace(encoded, rf"\Q{PIECE_SUFFIX}\E[0-9]+$", "")
        decoded = _percent_decode(
            _percent_decode(base_key) if self.safe_names else base_key
        )
        is_plain = ~(encoded.contains("%") | encoded.contains(PIECE_SUFFIX))
        return F.when(is_plain, encoded).otherwise(decoded).alias("file_key")

    def scan(
        self,
        spark: SparkSession,
        file_format: str,
        schema: str | None = None,
        *,
        streaming: bool = False,
        **options: object,
    ) -> DataFrame:
        """Read the files with a Spark data source, in batch or streaming mode."""
        for key in self.hidden_keys(spark):
            log.warning("skipped %s in %s: rename it to have it read", key, self.root)
        options = {
            "format": file_format,
            "schema": schema,
            "recursiveFileLookup": True,
            **options,
        }
        if not streaming:
            return spark.read.load(self.paths(spark), **options)
        source_path = escape_glob(Folder(spark, self.root).child(self._stored_prefix))
        reader = spark.readStream.options(**_STREAM_OPTIONS)
        return reader.load(source_path + "*" if self.prefix else source_path, **options)


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_lines(
    spark: SparkSession, files: FileSet, *, streaming: bool = False
) -> DataFrame:
    """Read one (file_key, line) row per line. Large files are split across tasks.

    Lines end with LF or CRLF; a CR elsewhere is preserved. A byte order mark is dropped.
    """
    lines = files.scan(spark, "text", streaming=streaming, lineSep="\n")
    return lines.select(
        files.key(spark), _strip_trailing_cr(F.col("value")).alias("line")
    )


def read_numbered_lines(spark: SparkSession, files: FileSet) -> DataFrame:
    """Like `read_lines`, but return (file_key, line_no, line), numbered from 1 in each file.

    Small uncompressed files are read once, without a shuffle. If any file is large, compressed or
    multipart, all files are read twice so that no task has to hold a whole file in memory.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    whole_files = files.scan(spark, "text", wholetext=True)
    is_large = F.col("_metadata.file_size") > min(_MAX_WHOLE_FILE_BYTES, split_bytes)
    has_special_suffix = F.lower("_metadata.file_name").rlike(_SPECIAL_SUFFIX_PATTERN)
    # Metadata filters are pushed down to the file listing, so this check opens no files.
    if (
        whole_files.filter(is_large | has_special_suffix)
        ._jdf.queryExecution()
        .toRdd()
        .getNumPartitions()
    ):
        return _read_numbered_lines_by_split(spark, files, split_bytes)
    body = F.col("value")
    without_bom = F.when(body.startswith("\ufeff"), F.substr(body, F.lit(2))).otherwise(
        body
    )
    # Strip the trailing newline so that splitting does not produce an extra empty line.
    trimmed = F.when(
        body.endswith("\n"), F.left(without_bom, F.length(without_bom) - 1)
    )
    lines = F.split(F.coalesce(trimmed, F.nullif(without_bom, F.lit(""))), "\n")
    lines_df = whole_files.select(files.key(spark), lines.alias("lines"))
    lines_df = lines_df.select("file_key", F.posexplode("lines"))
    line_no = (F.col("pos").cast("bigint") + 1).alias("line_no")
    return lines_df.select(
        "file_key", line_no, _strip_trailing_cr(F.col("col")).alias("line")
    )


def _read_numbered_lines_by_split(
    spark: SparkSession, files: FileSet, split_bytes: int
) -> DataFrame:
    """Count lines per split, then number them consecutively across each file's splits and parts.

    Both passes scan the same splits in the same order, so the generated row ids match.
    """
    scan_df = files.scan(spark, "text", lineSep="\n")
    lines = scan_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    splits = lines.groupBy("uri", "offset")
    splits = splits.agg(F.max("row_id").alias("last_id"), F.count("*").alias("size"))
    # Sort by URI length first so that part files are in numeric order.
    file_window = Window.partitionBy("file_key").orderBy(
        F.length("uri"), "uri", "offset"
    )
    part_window = Window.partitionBy("file_key", "uri").orderBy("offset")
    offset_in_part = F.sum("size").over(part_window) - F.col("size")
    header_lines = F.when(
        F.col("uri") != F.first("uri").over(file_window), files.repeated_lines
    )
    repeated_count = F.least(
        F.greatest(header_lines - offset_in_part, F.lit(0)), F.col("size")
    )
    source_line_count = (
        F.col("size") - repeated_count if files.repeated_lines else F.col("size")
    )
    split_counts = splits.select("*", files.key(spark, "uri")).withColumn(
        "own", source_line_count
    )
    split_id = F.xxhash64("uri", "offset").alias("split")
    line_offsets = split_counts.select(
        split_id,
        (F.sum("own").over(file_window) - F.col("last_id")).alias("shift"),
        (F.col("last_id") - F.col("own")).alias("last_copy_id"),
    )
    if (
        len(scan_df._jdf.inputFiles()) + estimated_bytes(scan_df) / split_bytes
        <= _MAX_BROADCAST_SPLITS
    ):
        line_offsets = F.broadcast(line_offsets)
    source_lines = (
        lines.select("*", split_id)
        .join(line_offsets, "split")
        .filter("row_id > last_copy_id")
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    line = _strip_trailing_cr(F.col("value")).alias("line")
    return source_lines.select(files.key(spark, "uri"), line_no, line)


def read_binary_files(
    spark: SparkSession, files: FileSet, *, keep_empty: bool = True
) -> DataFrame:
    """Read one (file_key, uri, length, content) row per file.

    By default Spark assigns at most 32 files to a task, however small, and each task writes its
    own output files. Partitions are coalesced using a lower open cost to avoid small files.
    """
    scan_df = files.scan(spark, "binaryFile")
    input_files = scan_df._jdf.inputFiles()
    contents = scan_df.select(
        F.col("_metadata.file_path").alias("uri"), "length", "content"
    )
    result_df = contents.coalesce(
        estimate_task_count(spark, len(input_files), estimated_bytes(scan_df))
    )
    if keep_empty:
        # Spark lists empty files, but the scan returns no rows for them.
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        uris = spark._jsparkSession.createDataset(
            to_scala_seq(spark, input_files), string_encoder
        )
        normalized_uri = F.regexp_replace("value", "^([^:/]+):///", "$1:/").alias("uri")
        empty_files = (
            DataFrame(uris.toDF(), spark)
            .select(normalized_uri)
            .join(contents, "uri", "left_anti")
        )
        result_df = result_df.union(empty_files.select("uri", F.lit(0), F.lit(b"")))
    return result_df.select(files.key(spark, "uri"), "*")


def read_whole_files(
    spark: SparkSession, files: FileSet, *, keep_empty: bool = True
) -> DataFrame:
    """Read one (file_key, body) row per UTF-8 file, for multiline documents."""
    contents = read_binary_files(spark, files, keep_empty=keep_empty)
    return contents.select("file_key", F.col("content").cast("string").alias("body"))


def append_hidden_file_rejects(validated_df: DataFrame, files: FileSet) -> DataFrame:
    """Append a rejected row with the problem 'hidden_file' for each key in `files.hidden_keys`."""
    spark = validated_df.sparkSession
    rejects = [(key, "hidden_file") for key in files.hidden_keys(spark)]
    if not rejects:
        return validated_df
    return union_all(
        [
            validated_df,
            spark.createDataFrame(rejects, "file_key string, problem string"),
        ]
    )
