"""Utilities for running Python code inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starloom.filesystem import Folder

Built = TypeVar("Built")

MANIFEST = "manifest"


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to binary so that invalid UTF-8 cannot fail a task. Null becomes empty bytes."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def arrow_type(type_name: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(type_name))


def applied(func: Callable[..., Any], type_name: str, *args: Column) -> Column:
    """Apply `func` to `args` row by row, transferring data to and from Python in Arrow batches."""
    result_type = arrow_type(type_name)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(results, result_type)

    return F.arrow_udf(apply, type_name)(*args)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes `factory(*args)` once per Python worker.

    `args` are broadcast, so they must be plain values of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def create_dataset_folder(spark: SparkSession, location: str) -> Folder:
    """Create the task output folder. Files are committed only once its manifest lists them."""
    folder = Folder(spark, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(folder.child(MANIFEST))
    folder.make()
    return folder


def attempt_file_stem() -> str:
    """Return a file stem unique to this task attempt, so retries never overwrite earlier files."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
