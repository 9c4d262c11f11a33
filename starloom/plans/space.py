"""Storage report comparing each warehouse table's current rows with the rows on disk."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.warehouse import StoredTable


class TablePart(NamedTuple):
    """Either the accepted rows or the quarantined rows of a table."""

    table: StoredTable
    quarantined: bool = False

    def current(self) -> DataFrame:
        return self.table.quarantine() if self.quarantined else self.table.read()

    def on_disk(self) -> DataFrame:
        return self.table.read_all_files("rejected" if self.quarantined else "accepted")

    def count_files(self) -> int:
        return len(self.on_disk()._jdf.inputFiles())


def build_storage_report(
    parts: Mapping[str, TablePart], files_before: Mapping[str, int]
) -> DataFrame:
    """Return (table_name, row_count, rows_on_disk, files_before, files_after) for each part."""

    def summarize_part(name: str, part: TablePart) -> DataFrame:
        current = part.current().select(F.lit(True).alias("is_current"))
        return current.union(part.on_disk().select(F.lit(False))).agg(
            F.lit(name).alias("table_name"),
            F.count_if("is_current").alias("row_count"),
            F.count_if(~F.col("is_current")).alias("rows_on_disk"),
            F.lit(files_before[name]).cast("bigint").alias("files_before"),
            F.lit(part.count_files()).cast("bigint").alias("files_after"),
        )

    return union_all(summarize_part(name, part) for name, part in parts.items())
