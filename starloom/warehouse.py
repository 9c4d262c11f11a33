"""Parquet tables with declared schemas, atomic loads and a quarantine for rejected rows.

Each load is a single standard Spark write to its own directory:

    <warehouse>/<table>/load=000002-replace-<load id>/verdict=accepted/[<partition>/]part-*.parquet
    <warehouse>/<table>/load=000002-replace-<load id>/verdict=rejected/...

A load is committed once Spark writes its `_SUCCESS` marker. As a result, a failed load has no
effect, a load can read the table it overwrites, and existing DataFrames keep their snapshot.
Only `reclaim` deletes data. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection
from enum import StrEnum
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.functions.columns import column, to_ddl, quoted
from starloom.operators.conform import (
    CHECK_COLUMNS,
    REJECT_DETAILS,
    conform,
    fail_on_problem,
)
from starloom.operators.frames import empty_frame, union_all
from starloom.schema import TableSpec
from starloom.session import LOAD_SETTINGS, default_settings, get_listing_settings

log = logging.getLogger(__name__)

_TABLE_SPEC_FILE = "_table.json"
# A compaction is a REPLACE load whose ID has this prefix. It also carries over the quarantine
# and records the compacted loads in a manifest, so earlier loads are no longer needed.
_COMPACTION_PREFIX = "compaction."
_COMPACTED_LOADS_FILE = "_absorbed.txt"
_STORED_REJECT_DETAILS = {**REJECT_DETAILS, "first_load": "string"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum number of paths that Spark lists without launching a job.
_PATH_COUNT_THRESHOLD = 32
_RESERVED_COLUMNS = {"load", "first_load", "verdict", *CHECK_COLUMNS}
# Types whose Python string representation matches Spark's partition directory names.
_PARTITION_TYPES = ("date", "int", "bigint", "string")


class Mode(StrEnum):
    """Write mode that determines how a load affects existing rows."""

    APPEND = "append"
    REPLACE = "replace"
    REPLACE_PARTITIONS = "replace_partitions"


class Load(NamedTuple):
    number: int
    mode: Mode
    load_id: str

    @property
    def folder(self) -> str:
        return f"load={self.number:06d}-{self.mode}-{self.load_id}"

    @property
    def is_compaction(self) -> bool:
        return self.load_id.startswith(_COMPACTION_PREFIX)

    @classmethod
    def of_folder(cls, name: str) -> Load:
        number, mode, load_id = name.removeprefix("load=").split("-", 2)
        return cls(int(number), Mode(mode), load_id)


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        # Load directories created by this instance. Only these are eligible for deletion.
        self.own_folders: set[str] = set()

    def create(self, spec: TableSpec) -> StoredTable:
        """Create a table if it is missing. An existing one keeps its rows and must match `spec`."""
        if not re.fullmatch(r"[A-Za-z]\w*", spec.name):
            raise ValueError(f"not a table name: {spec.name!r}")
        if reserved := _RESERVED_COLUMNS.intersection(map(str.lower, spec.columns)):
            raise ValueError(
                f"a stored table cannot have a column {', '.join(sorted(reserved))}"
            )
        if spec.partition_by and spec.types[spec.partition_by] not in _PARTITION_TYPES:
            raise ValueError(
                f"partition by a column of type {' or '.join(_PARTITION_TYPES)}"
            )
        table = StoredTable(self, spec)
        if not table.folder.exists(_TABLE_SPEC_FILE):
            table.folder.write_text(_TABLE_SPEC_FILE, spec.to_json())
        elif TableSpec.from_json(table.folder.read_text(_TABLE_SPEC_FILE)) != spec:
            raise ValueError(f"{table.folder.uri} was created with another declaration")
        return table

    def table(self, name: str) -> StoredTable:
        """Open an existing table."""
        spec_path = f"{name}/{_TABLE_SPEC_FILE}"
        if not self.folder.exists(spec_path):
            raise LookupError(f"no table {name} in {self.folder.uri}")
        return StoredTable(self, TableSpec.from_json(self.folder.read_text(spec_path)))

    def table_names(self) -> list[str]:
        return [
            path.split("/")[0] for path in self.folder.glob(f"*/{_TABLE_SPEC_FILE}")
        ]

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL query, registering the tables it references as temporary views."""
        tokens = set(re.findall(r"\w+", statement.lower()))
        for name in self.table_names():
            if name.lower() in tokens:
                self.table(name).read().createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def reclaim(self) -> list[str]:
        """Run `StoredTable.reclaim` on every table and return the remaining superseded paths."""
        return [
            path for name in self.table_names() for path in self.table(name).reclaim()
        ]


class StoredTable:
    """A warehouse table, obtained from `Warehouse.create` or `Warehouse.table`."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spec = spec
        self.folder = Folder(warehouse.spark, warehouse.folder.child(spec.name))

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition values."""
        return self._scan(self._current_folders(partitions), self.spec.types)

    def read_load(self, load_id: str) -> DataFrame:
        """Read one load's accepted rows. Raises LookupError if `reclaim` compacted them away."""
        loads = self._kept_loads(load_id)
        if loads and loads[-1].load_id != load_id:
            compacted = self._absorbed(loads)
            if all(load.load_id != load_id for load in compacted):
                loads = []
            elif compacted[-1][1:] != (Mode.REPLACE, load_id):
                raise LookupError(
                    f"{self.spec.name}: load {load_id} has been reclaimed"
                )
        return self._scan(self._folders(loads[-1:], "accepted"), self.spec.types)

    def read_all_files(self, verdict: str = "accepted") -> DataFrame:
        """Read accepted or rejected rows from all files, even outside the current snapshot."""
        return self._scan(self._folders(self._begun_loads(), verdict), self.spec.types)

    def quarantine(self, load_id: str | None = None) -> DataFrame:
        """Read rejected rows for one or all loads, with rejection reason, origin and `load`."""
        types = {**self.spec.types, **_STORED_REJECT_DETAILS, "load": "string"}
        df = self._scan(self._folders(self._kept_loads(load_id), "rejected"), types)
        df = df.withColumn("load", F.coalesce("first_load", "load")).drop("first_load")
        return (
            df if load_id is None else df.filter(F.split("load", "-", 3)[2] == load_id)
        )

    def loads(self, load_id: str | None = None) -> list[Load]:
        """List committed loads, including compacted ones, oldest first; optionally filter by ID."""
        retained = self._kept_loads(load_id)
        history = [
            *self._absorbed(retained),
            *(load for load in retained if not load.is_compaction),
        ]
        return [load for load in history if load_id in (None, load.load_id)]

    def has_load(self, load_id: str | None) -> bool:
        return load_id is not None and bool(self.loads(load_id))

    def has_files(self) -> bool:
        return bool(self._current_folders())

    def superseded_folders(self) -> list[str]:
        """List directories superseded by later loads or `reclaim`, for their owner to expire."""
        retained = self._kept_loads()
        replaced = set(self._folders(retained, "accepted")) - set(
            self._current_folders()
        )
        cutoff = retained[0].number if retained and retained[0].is_compaction else 0
        compacted = [
            load.folder for load in self._begun_loads() if load.number < cutoff
        ]
        return [self.folder.child(name) for name in [*compacted, *sorted(replaced)]]

    def reclaim(self) -> list[str]:
        """Compact the table and its quarantine into a single load and delete obsolete files.

        Rows, quarantined rows and committed load IDs are preserved. Nothing is deleted until the
        compaction commits, so an interruption loses no data. Existing DataFrames must be re-read.
        Only directories created by this Warehouse instance are deleted. Those from earlier runs
        are never read again and are returned for their owner to expire.
        """
        started = self._begun_loads()
        retained = self._kept_loads()
        if len(started) > 1 and not (
            retained == started[-1:] and retained[0].is_compaction
        ):
            load = self._begin(Mode.REPLACE, _COMPACTION_PREFIX + uuid.uuid4().hex[:12])
            manifest = "".join(f"{committed.folder}\n" for committed in self.loads())
            self.folder.make(load.folder)
            self.folder.write_text(f"{load.folder}/{_COMPACTED_LOADS_FILE}", manifest)
            rejected_df = self.quarantine().withColumnRenamed("load", "first_load")
            df = union_all([self.read(), rejected_df])
            self._write(df if self.spec.partition_by else df.hint("rebalance"), load)
            for old_load in started:
                if self.folder.child(old_load.folder) in self.warehouse.own_folders:
                    self.folder.remove(old_load.folder)
        return self.superseded_folders()

    def load(
        self,
        source: DataFrame | str,
        mode: Mode = Mode.APPEND,
        *,
        load_id: str | None = None,
        strict: bool = False,
    ) -> None:
        """Load a DataFrame or the result of a warehouse SQL query, matching columns by position.

        Invalid rows are quarantined, or fail the whole load if `strict` is set. A load whose
        `load_id` is already committed is skipped, which makes retries idempotent.
        """
        df = self.warehouse.sql(source) if isinstance(source, str) else source
        self.store(conform(df, self.spec), mode, load_id=load_id, strict=strict)

    def truncate(self) -> None:
        """Remove all rows. The table keeps its spec and remains readable."""
        self.store(empty_frame(self.warehouse.spark, self.spec.types), Mode.REPLACE)

    def store(
        self,
        validated_df: DataFrame,
        mode: Mode = Mode.APPEND,
        *,
        load_id: str | None = None,
        strict: bool = False,
        partitions: Collection[object] = (),
    ) -> None:
        """Write already validated or trusted data. Like `load`, but matches columns by name.

        `Mode.REPLACE_PARTITIONS` overwrites every partition that receives rows, plus those listed
        in `partitions`. A listed partition that receives no rows is left empty.
        """
        if mode == Mode.REPLACE_PARTITIONS and not self.spec.partition_by:
            raise ValueError(f"{self.spec.name} is not partitioned")
        if load_id is not None and not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id holds only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        if load_id is not None and load_id.startswith(_COMPACTION_PREFIX):
            raise ValueError(
                f"load ids that start with {_COMPACTION_PREFIX!r} are reserved"
            )
        if self.has_load(load_id):
            log.info("%s: load %s has already finished", self.spec.name, load_id)
            return
        load = self._begin(Mode(mode), load_id or uuid.uuid4().hex[:12])
        if partitions:
            for name in {
                folder.split("/", 1)[1] for folder in self._current_folders(partitions)
            }:
                self.folder.make(f"{load.folder}/{name}")
        if strict and "problem" in validated_df.columns:
            validated_df = fail_on_problem(validated_df)
        self._write(validated_df, load)
        log.info("%s: finished %s", self.spec.name, load.folder)

    def _begin(self, mode: Mode, load_id: str) -> Load:
        last_number = max((load.number for load in self._begun_loads()), default=0)
        load = Load(last_number + 1, mode, load_id)
        self.warehouse.own_folders.add(self.folder.child(load.folder))
        return load

    def _write(self, validated_df: DataFrame, load: Load) -> None:
        """Write accepted and rejected rows in one pass over the source."""
        input_columns = validated_df.columns
        partition_column = self.spec.partition_by
        is_valid = "problem IS NULL" if "problem" in input_columns else "true"
        exprs = {
            f.name: f"CAST({quoted(f.name)} AS {f.type})" for f in self.spec.fields
        }
        for name in _STORED_REJECT_DETAILS:
            if name in input_columns and name not in exprs:
                exprs[name] = f"IF({is_valid}, NULL, {name})"
        partition_exprs = {"verdict": f"IF({is_valid}, 'accepted', 'rejected')"}
        if partition_column:
            partition_exprs[partition_column] = (
                f"IF({is_valid}, {quoted(partition_column)}, NULL)"
            )
        df = validated_df.selectExpr(
            *(
                f"{expr} AS {quoted(name)}"
                for name, expr in {**exprs, **partition_exprs}.items()
            )
        )
        if partition_column:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", column(partition_column))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with default_settings(df.sparkSession, LOAD_SETTINGS):
            writer.mode("append").partitionBy(*partition_exprs).parquet(
                self.folder.child(load.folder)
            )

    def _begun_loads(self) -> list[Load]:
        return sorted(map(Load.of_folder, self.folder.glob("load=*")))

    def _inside(self, loads: list[Load], pattern: str) -> dict[Load, list[str]]:
        """Glob `pattern` in each load's directory using a single file system call."""
        matches: dict[str, list[str]] = {load.folder: [] for load in loads}
        if loads:
            load_glob = (
                "{" + ",".join(matches) + "}"
                if len(matches) <= _PATH_COUNT_THRESHOLD
                else "load=*"
            )
            for path in self.folder.glob(f"{load_glob}/{pattern}"):
                matches.get(path.partition("/")[0], []).append(path)
        return dict(zip(loads, matches.values()))

    def _finished_since(
        self, is_start: Callable[[Load], bool], load_id: str | None = None
    ) -> list[Load]:
        """Return the latest committed load matching `is_start`, if any, and all later commits.

        If an abandoned attempt eventually committed as well, only its retry is returned.
        """
        candidates = []
        for load in reversed(self._begun_loads()):
            reached_start = is_start(load) and self.folder.exists(
                f"{load.folder}/_SUCCESS"
            )
            if reached_start or load_id in (None, load.load_id):
                candidates.append(load)
            if reached_start:
                break
        markers = self._inside(candidates[::-1], "_SUCCESS")
        return sorted(
            {load.load_id: load for load, paths in markers.items() if paths}.values()
        )

    def _kept_loads(self, load_id: str | None = None) -> list[Load]:
        return self._finished_since(lambda load: load.is_compaction, load_id)

    def _absorbed(self, retained: list[Load]) -> list[Load]:
        if not retained or not retained[0].is_compaction:
            return []
        names = self.folder.read_text(
            f"{retained[0].folder}/{_COMPACTED_LOADS_FILE}"
        ).split()
        return list(map(Load.of_folder, names))

    def _leaves(self, loads: list[Load], verdict: str) -> dict[Load, list[str]]:
        return self._inside(
            loads, f"verdict={verdict}" + "/*=*" * bool(self.spec.partition_by)
        )

    def _folders(self, loads: list[Load], verdict: str) -> list[str]:
        return [
            folder
            for folders in self._leaves(loads, verdict).values()
            for folder in folders
        ]

    def _current_folders(
        self, partitions: Collection[object] | None = None
    ) -> list[str]:
        """List directories from the last full overwrite onward, skipping overwritten partitions."""
        current, replaced = {}, set()
        loads = self._finished_since(lambda load: load.mode == Mode.REPLACE)
        for load, folders in reversed(self._leaves(loads, "accepted").items()):
            written = {folder: unquote(folder.rpartition("=")[2]) for folder in folders}
            current |= {
                folder: value
                for folder, value in written.items()
                if value not in replaced
            }
            if load.mode == Mode.REPLACE_PARTITIONS:
                replaced.update(written.values())
        if partitions is None:
            return sorted(current)
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return sorted(folder for folder, value in current.items() if value in requested)

    def _scan(self, folders: list[str], types: dict[str, str]) -> DataFrame:
        spark = self.warehouse.spark
        if not folders:
            return empty_frame(spark, types)
        reader = spark.read.schema(to_ddl(types)).option("basePath", self.folder.uri)
        paths = [escape_glob(self.folder.child(folder)) for folder in folders]
        with default_settings(
            spark,
            get_listing_settings(spark) if len(paths) > _PATH_COUNT_THRESHOLD else {},
        ):
            return reader.parquet(*paths).selectExpr(*map(quoted, types))
