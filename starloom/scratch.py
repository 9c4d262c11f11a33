"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from starloom.filesystem import Folder, escape_glob


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    return Folder(spark, get_checkpoint_root(spark)).temporary_child(
        f"starloom-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates lineage like a checkpoint. It also gives the planner accurate size statistics,
    so downstream joins broadcast the result only if it is actually small.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "step")
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_dir))
