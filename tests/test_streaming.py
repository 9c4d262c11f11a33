"""Tests for streaming restarts, crash recovery and late data. All events are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom import StoredTable
from starloom.plans.star_tables import SONGPLAYS
from starloom.queries.datasets import SCHEMAS
from starloom.streaming import listening, payments
from tests.odd_rows import make_event, create_df, song
from tests.support import to_multiset, write_files


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds an event batch to a file source and returns a new stream."""
    source = write_files(tmp_path / "inbox", {})
    batch_ids = itertools.count()

    def add_batch(*events):
        if events:
            events_df = create_df(spark, "listen_events", list(events))
            events_df.coalesce(1).write.parquet(f"{source.root}/{next(batch_ids)}")
        return source.scan(spark, "parquet", SCHEMAS["listen_events"], streaming=True)

    return add_batch


def run_and_crash(job, monkeypatch, table_name: str) -> None:
    """Run `job` and fail it after it writes to `table_name`, before Spark commits the batch."""
    original_store = StoredTable.store

    def store_then_fail(table, *args, **kwargs):
        original_store(table, *args, **kwargs)
        if table.spec.name == table_name:
            raise RuntimeError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(StoredTable, "store", store_then_fail)
        job()


def test_hourly_plays_count_batch_exactly_once_after_crash(
    spark, warehouse, deliver, monkeypatch
):
    totals_table = warehouse.create(listening.HOURLY_PLAYS)
    catalog_df = create_df(spark, "song_catalog", [song(), song()])
    update = partial(listening.update_hourly_plays, totals_table, catalog=catalog_df)
    run_and_crash(
        lambda: update(deliver(make_event(), make_event(song="x"))),
        monkeypatch,
        "hourly_plays",
    )
    update(deliver(make_event(came="2025-06-01 00")))
    assert to_multiset(totals_table.read()) == {
        (dt.datetime(2024, 12, 30, 10), "free", 3, 2): 1
    }


def test_user_state_recovers_from_crash_and_keeps_latest_level_on_late_play(
    warehouse, deliver, monkeypatch
):
    state_table = warehouse.create(listening.USER_STATE)
    update = partial(listening.update_user_state, state_table)
    run_and_crash(
        lambda: update(deliver(make_event(level="free"))), monkeypatch, "user_state"
    )
    update(deliver(make_event("2020-01-01", level="paid")))
    state = state_table.read().first()
    assert (state.level, state.first_play, state.plays) == (
        "free",
        dt.datetime(2020, 1, 1),
        2,
    )


def test_late_play_merges_sessions_across_midnight(warehouse, deliver):
    sessions_table = warehouse.create(listening.LISTENING_SPELLS)
    update = partial(listening.update_listening_spells, sessions_table)
    update(deliver(make_event("2024-12-30 23:40"), make_event("2024-12-31 00:40")))
    assert sessions_table.read().count() == 2
    update(deliver(make_event("2024-12-31 00:10")))
    assert sessions_table.read().count() == 1
    # Both events fall well outside the session's date partition, and only the first is within
    # the session gap of its end.
    update(
        deliver(make_event("2024-12-31 01:10"), make_event("2024-12-31 01:40:00.001"))
    )
    assert to_multiset(
        sessions_table.read().selectExpr(
            "string(started_at)", "string(ended_at)", "plays"
        )
    ) == to_multiset(
        [
            ("2024-12-30 23:40:00", "2024-12-31 01:10:00", 4),
            ("2024-12-31 01:40:00.001", "2024-12-31 01:40:00.001", 1),
        ]
    )


def test_new_plays_extend_multi_day_session(warehouse, deliver):
    sessions_table = warehouse.create(listening.LISTENING_SPELLS)
    plays = [make_event(ts=step * listening.SESSION_GAP_MS) for step in range(200)]
    for batch in (plays[:60], plays[60:-1], plays[-1:]):
        listening.update_listening_spells(sessions_table, deliver(*batch))
    assert to_multiset(sessions_table.read().select("started_at", "plays")) == {
        (dt.datetime(1970, 1, 1), 200): 1
    }


@pytest.mark.parametrize(
    ("spec", "update"),
    [
        (listening.LISTENING_SPELLS, listening.update_listening_spells),
        (listening.USER_STATE, listening.update_user_state),
    ],
)
def test_very_late_play_does_not_trigger_full_scan_or_rewrite(
    warehouse, deliver, monkeypatch, spec, update
):
    table = warehouse.create(spec)
    update(
        table,
        deliver(*(make_event(f"2024-12-{day}", userid=day) for day in range(10, 30))),
    )
    files_before = set(table.read().inputFiles())
    original_read = table.read
    scanned_files = set()

    def read_spy(*partitions):
        scanned_files.update(original_read(*partitions).inputFiles())
        return original_read(*partitions)

    monkeypatch.setattr(table, "read", read_spy)
    update(table, deliver(make_event("1970-01-01", userid=10)))
    assert (
        len(files_before) > 10
        and len(scanned_files) <= 3
        and len(files_before - set(original_read().inputFiles())) <= 3
    )


def test_backlog_split_into_micro_batches_produces_same_state(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(
        "starloom.sources.files._STREAM_OPTIONS", {"maxFilesPerTrigger": 1}
    )
    checks_table = warehouse.create(listening.DELIVERY_CHECKS)
    deliver(make_event(), make_event(page="Home"))
    listening.update_delivery_checks(
        checks_table, deliver(make_event(None, userid=None))
    )
    assert len(checks_table.loads()) == 2
    assert to_multiset(checks_table.read()) == {
        (dt.datetime(2024, 12, 30, 11), 3, 2, 1, 0, 1, False): 1
    }


def test_deduplicates_events_regardless_of_lateness(warehouse, deliver):
    initial_stream = deliver(make_event(), make_event(), make_event(None))
    table = warehouse.create(listening.unique_events_spec(initial_stream))
    listening.store_unique_events(table, initial_stream)
    second_batch = [
        make_event(came="2030-01-01 00"),
        make_event(None, came="2030-01-01 00"),
        make_event(level=None),
    ]
    listening.store_unique_events(table, deliver(*second_batch))
    assert table.read().count() == 3


@pytest.mark.parametrize("last_write", ["streamed_events", "songplays"])
def test_log_files_are_loaded_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, last_write
):
    def make_log(user_id):
        return (
            json.dumps({"page": "NextSong", "userId": user_id, "sessionId": 1, "ts": 0})
            + "\n{\n"
        )

    fact_table = warehouse.create(SONGPLAYS)
    logs = write_files(tmp_path / "logs", {"01/a.json": make_log(1)})
    load_logs = partial(
        listening.load_new_logs, fact_table, logs, create_df(spark, "song_catalog", [])
    )
    run_and_crash(load_logs, monkeypatch, last_write)
    write_files(tmp_path / "logs", {"00/late.json": make_log(2)})
    load_logs()
    loads_before = fact_table.loads()
    load_logs()
    assert (
        to_multiset(fact_table.read().select("userid")) == to_multiset([(1,), (2,)])
        and fact_table.loads() == loads_before
    )
    quarantine_df = (
        warehouse.table("streamed_events").quarantine().select("file_key", "raw_record")
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [("01/a.json", "{"), ("00/late.json", "{")]
    )


def test_loads_late_files_of_any_age_only_under_prefix(warehouse, tmp_path):
    def make_payment_csv(amount):
        return f"header\n1;1;1;1;{amount};2024-01-01 00:00:00\n"

    totals_table = warehouse.create(payments.MONTHLY_REVENUE)
    files = replace(
        write_files(tmp_path / "in", {"pay/new.csv": make_payment_csv(1)}), prefix="pa"
    )
    payments.update_monthly_revenue(totals_table, files)
    write_files(
        tmp_path / "in",
        {"pay/old.csv": make_payment_csv(2), "other/new.csv": make_payment_csv(4)},
    )
    os.utime(tmp_path / "in/pay/old.csv", (10**9, 10**9))
    payments.update_monthly_revenue(totals_table, files)
    assert to_multiset(totals_table.read()) == {(2024, 1, 2, 3): 1}


def test_revenue_recovers_from_crash_between_ledger_and_totals_writes(
    warehouse, tmp_path, monkeypatch
):
    payment_csv = "header\n1;1;1;1;2.50;2024-01-31 23:00:00-05\n"
    totals_table = warehouse.create(payments.MONTHLY_REVENUE)
    files = write_files(tmp_path / "in", {"a.csv": payment_csv})
    update = partial(payments.update_monthly_revenue, totals_table, files)
    run_and_crash(update, monkeypatch, "monthly_revenue_ledger")
    write_files(
        tmp_path / "in",
        {"b.csv": payment_csv, "c.csv": payment_csv.replace("2.50", "2.5")},
    )
    update()
    assert to_multiset(totals_table.read()) == {(2024, 2, 2, 5): 1}
