"""Recover plays rejected during staging from the quarantine, without rereading the log files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.plans import star
from starloom.plans.star_tables import (
    EVENT_FEED,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from starloom.schema import TableSpec
from starloom.scratch import materialize
from starloom.sources.json_records import coerce_records
from starloom.warehouse import StoredTable, Warehouse

REPLAY_REPORT_TYPES = {
    "file_key": "string",
    "line_no": "bigint",
    "outcome": "string",
    "mended_columns": "string",
    "fact_rows": "bigint",
}
# One row per replayed record, with its repaired values.
REPLAYED_RECORDS = TableSpec.of_types(
    "replayed_records",
    REPLAY_REPORT_TYPES | STAGING_EVENTS.types,
    key=("file_key", "line_no"),
)


def replay_quarantine(warehouse: Warehouse) -> StoredTable:
    """Repair quarantined log records not yet replayed, and append their plays to `songplays`.

    Returns the REPLAYED_RECORDS table. A record's outcome is 'malformed', 'no_play', 'incomplete'
    (missing user, session or timestamp) or 'loaded'. No records are removed from the quarantine.
    Outcomes are written first, then the plays under the same load id, so each play is appended
    exactly once even if the replay is interrupted or rerun.
    """
    replayed = warehouse.create(REPLAYED_RECORDS)
    fact = warehouse.table(SONGPLAYS.name)
    catalog = warehouse.table(STAGING_SONGS.name).read()
    key_cols = list(REPLAYED_RECORDS.key)
    rejects = (
        warehouse.table(STAGING_EVENTS.name).quarantine().filter("line_no IS NOT NULL")
    )
    records = rejects.groupBy(*key_cols).agg(
        F.max_by("raw_record", "load").alias("line")
    )
    pending = materialize(records.join(replayed.read(), key_cols, "left_anti"))
    if not pending.isEmpty():
        outcomes = _with_outcomes(
            materialize(coerce_records(pending, EVENT_FEED)), catalog
        )
        replayed.store(outcomes, load_id=f"replay-{uuid.uuid4().hex[:12]}")
    fact_load_ids = {load.load_id for load in fact.loads()}
    for load in replayed.loads():
        if load.load_id not in fact_load_ids:
            plays = replayed.read_load(load.load_id).filter("outcome = 'loaded'")
            fact.load(star.songplay_rows(plays, catalog), load_id=load.load_id)
    return replayed


def _with_outcomes(repaired: DataFrame, catalog: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.isnull("mended_columns"), "malformed")
        .when(~F.coalesce(star.is_play(), F.lit(False)), "no_play")
        .when(
            F.isnull("userid") | F.isnull("sessionid") | star.start_time().isNull(),
            "incomplete",
        )
        .otherwise("loaded")
    )
    matched = lookup_join(
        repaired.withColumn("outcome", outcome),
        star.count_catalog_matches(catalog),
        star.TRACK,
    )
    return matched.withColumn(
        "fact_rows", F.expr("IF(outcome = 'loaded', nvl(matches, 1), 0)")
    )
