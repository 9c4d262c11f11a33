from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom import Field, Mode, TableSpec, Warehouse
from starloom.operators import merge
from starloom.operators.conform import conform
from starloom.schema import text
from starloom.scratch import materialize, get_checkpoint_root
from starloom.session import default_settings, settings
from tests.support import to_multiset, get_final_plan

PETS = TableSpec(
    "pets", (Field("id", "int", required=True), text("name", max_length=4)), key=("id",)
)
PETS_BY_NAME = replace(PETS, partition_by="name")


@pytest.fixture
def pets(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, name string"
    ).coalesce(1)


def test_conform_maps_columns_by_position_and_reports_first_error(spark):
    rows = [(" 1", "Rex"), ("", "Rex"), ("x", "Fluffy"), ("2", "Rex  "), ("3", "")]
    conformed_df = conform(spark.createDataFrame(rows, "name string, id string"), PETS)
    assert to_multiset(conformed_df.drop("raw_record")) == to_multiset(
        [
            (1, "Rex", None, None),
            (None, "Rex", "required", "id"),
            (None, "Fluffy", "bad_value", "id"),
            (2, "Rex  ", "too_long", "name"),
            (3, "", None, None),
        ]
    )
    raw_record = conformed_df.filter("problem = 'bad_value'").first().raw_record
    assert json.loads(raw_record) == {"name": "x", "id": "Fluffy"}


def test_conform_casts_numeric_types(spark):
    source_df = spark.createDataFrame(
        [(2.5, 7), (-2.5, 7), (1e10, 7)], "a double, b int"
    )
    result_df = conform(source_df, PETS).select("id", "name", "problem")
    assert to_multiset(result_df) == to_multiset(
        [(3, "7", None), (-3, "7", None), (None, "7", "bad_value")]
    )


def test_conform_rejects_column_count_mismatch(pets):
    with pytest.raises(ValueError, match="has 2 columns, the source has 1"):
        conform(pets().drop("id"), PETS)


def test_strict_mode_raises_despite_column_pruning(pets):
    with pytest.raises(Exception, match="too_long"):
        conform(pets((1, "Fluffy")), PETS, strict=True).count()


@pytest.mark.parametrize(
    "changes", [{"key": ("age",)}, {"fields": (text("id"), text("ID"))}]
)
def test_invalid_table_spec_is_rejected(changes):
    with pytest.raises(ValueError):
        replace(PETS, **changes)


def test_create_existing_table_preserves_rows_and_validates_spec(warehouse, pets):
    warehouse.create(PETS).load(pets((1, "Rex")))
    reopened = Warehouse(warehouse.spark, warehouse.folder.uri)
    assert to_multiset(reopened.create(PETS).read()) == to_multiset([(1, "Rex")])
    assert reopened.table("pets").spec == PETS
    with pytest.raises(ValueError, match="another declaration"):
        reopened.create(PETS_BY_NAME)
    with pytest.raises(LookupError):
        reopened.table("plants")


def test_append_replace_and_truncate(warehouse, pets):
    table = warehouse.create(PETS)
    assert table.read().dtypes == pets().dtypes and table.read().count() == 0
    for _ in range(2):
        table.load(pets((1, "Rex"), (None, "Tom")))
    snapshot_df = table.read()
    table.load("SELECT DISTINCT id + 1, name FROM pets", Mode.REPLACE)
    assert to_multiset(table.read()) == to_multiset([(2, "Rex")])
    table.truncate()
    assert table.read().dtypes == pets().dtypes and table.read().count() == 0
    assert to_multiset(snapshot_df) == {(1, "Rex"): 2}
    assert to_multiset(table.quarantine().select("name", "problem")) == {
        ("Tom", "required"): 2
    }
    assert len(table.superseded_folders()) == 3


def test_replace_with_only_rejected_rows_empties_table(warehouse, pets):
    table = warehouse.create(PETS)
    table.load(pets((1, "Rex")))
    table.load(pets((None, "Tom")), Mode.REPLACE)
    assert table.read().count() == 0


@pytest.mark.parametrize("mode", [Mode.APPEND, Mode.REPLACE])
def test_failed_load_leaves_table_unchanged_and_retry_is_idempotent(
    warehouse, pets, mode
):
    table = warehouse.create(PETS)
    table.load(pets((1, "Rex")))
    with pytest.raises(Exception, match="required"):
        table.load(
            pets((2, "Bo")).union(pets((None, "Tom"))), mode, load_id="x", strict=True
        )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "Rex")]
    ) and not table.has_load("x")
    for _ in range(2):
        table.load(pets((2, "Bo")), mode, load_id="x")
    assert to_multiset(table.read())[(2, "Bo")] == 1


def test_uncommitted_load_files_are_ignored(warehouse, pets):
    table = warehouse.create(PETS)
    table.load(pets((1, "Rex")))
    pets((9, "Half")).write.parquet(
        table.folder.child("load=000002-replace-x/verdict=accepted")
    )
    table.load(pets((2, "Bo")), load_id="x")
    assert to_multiset(table.read()) == to_multiset([(1, "Rex"), (2, "Bo")])


def test_stale_attempt_committed_after_retry_does_not_duplicate_rows(warehouse, pets):
    table = warehouse.create(PETS)
    stale_attempt_dir = "load=000001-append-x"
    pets((1, "Rex")).write.parquet(
        table.folder.child(f"{stale_attempt_dir}/verdict=accepted")
    )
    table.load(pets((1, "Rex")), load_id="x")
    table.folder.write_text(f"{stale_attempt_dir}/_SUCCESS", "")
    assert (
        to_multiset(table.read())
        == to_multiset(table.read_load("x"))
        == {(1, "Rex"): 1}
    )


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, pets):
    table = warehouse.create(PETS_BY_NAME)
    table.load(pets((1, "a=/b"), (2, "Bo"), (3, None), (4, "Gone")))
    original_files = table.read(["Bo"]).inputFiles()
    table.store(
        pets((5, "a=/b"), (6, None)), Mode.REPLACE_PARTITIONS, partitions=["Gone"]
    )
    assert to_multiset(table.read()) == to_multiset([(5, "a=/b"), (2, "Bo"), (6, None)])
    assert to_multiset(table.read([None, "a=/b"])) == to_multiset(
        [(5, "a=/b"), (6, None)]
    )
    assert table.read(["Bo"]).inputFiles() == original_files
    assert "PartitionFilters: [isnotnull(name" in get_final_plan(
        table.read().filter("name = 'Bo'")
    )


@pytest.mark.parametrize("spec", [PETS, PETS_BY_NAME])
def test_reclaim_compacts_files_and_preserves_rows_quarantine_and_load_ids(
    warehouse, pets, spec
):
    table = warehouse.create(spec)
    table.load(pets((1, "Old"), (None, "Tom")), load_id="first")
    table.load(pets((2, "Bo")), Mode.REPLACE, load_id="second")
    for pet_id in (3, 4):
        table.load(pets((pet_id, "Bo"), (None, "Al")))
        before = (
            to_multiset(table.read()),
            to_multiset(table.quarantine()),
            table.loads(),
        )
        assert warehouse.reclaim() == [] and len(table.folder.glob("load=*")) == 1
        assert (
            to_multiset(table.read()),
            to_multiset(table.quarantine()),
            table.loads(),
        ) == before
    table.load(pets((1, "Old")), load_id="first")
    assert to_multiset(table.read_all_files()) == to_multiset(
        [(2, "Bo"), (3, "Bo"), (4, "Bo")]
    )
    assert len(table.read().inputFiles()) == 1
    assert to_multiset(table.quarantine("first").select("raw_record")) == {
        ('{"name":"Tom"}',): 1
    }
    with pytest.raises(LookupError, match="reclaimed"):
        table.read_load("second")


def test_interrupted_reclaim_does_not_lose_data(warehouse, pets, monkeypatch):
    table = warehouse.create(PETS)
    for run_number in (1, 2):
        table.load(pets((run_number, "Bo")), Mode.REPLACE, load_id=f"run{run_number}")
    for target, method_name in ((table, "_write"), (table.folder, "remove")):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(target, method_name, None)
            table.reclaim()
        assert (
            to_multiset(table.read())
            == to_multiset(table.read_load("run2"))
            == {(2, "Bo"): 1}
        )


def test_reclaim_retains_prior_run_folders_and_reads_skip_listing_them(
    warehouse, pets, monkeypatch
):
    table = warehouse.create(PETS)
    for seq in range(1, 2001):
        load_dir = Path(
            table.folder.uri.removeprefix("file:"), f"load={seq:06d}-append-{seq}"
        )
        load_dir.mkdir()
        (load_dir / "_SUCCESS").touch()
    table.load(pets((1, "Rex")))
    assert len(table.reclaim()) == 2000 and len(table.folder.glob("load=*")) == 2001
    original_glob, patterns = table.folder.glob, []
    monkeypatch.setattr(
        table.folder, "glob", lambda p: patterns.append(p) or original_glob(p)
    )
    assert to_multiset(table.read()) == {(1, "Rex"): 1} and table.has_load("7")
    assert len(patterns) == 5 and not any(p.startswith("load=*/") for p in patterns)


def test_upsert_keeps_incoming_row_or_latest_by_ordering_columns(warehouse, pets):
    table = warehouse.create(PETS)
    merge.upsert(table, pets((1, "m"), (2, "m"), (3, None)))
    before_df = table.read()
    merge.upsert(table, conform(pets((1, "a"), (4, "a"), (2, "Fluffy")), PETS))
    merge.upsert(table, pets((2, "a")), newest=["name"])
    assert to_multiset(
        merge.describe_changes(before_df, table.read(), ["id"])
    ) == to_multiset(
        [
            (1, "a", "updated"),
            (2, "m", "unchanged"),
            (3, None, "unchanged"),
            (4, "a", "inserted"),
        ]
    )
    assert table.quarantine().count() == 1


def test_append_new_keys_preserves_existing_rows_and_sorts_nulls_last(warehouse, pets):
    table = warehouse.create(PETS)
    merge.append_new_keys(table, pets((1, None), (1, "z"), (2, None)), ["name"])
    merge.append_new_keys(table, pets((1, "a"), (2, "a"), (3, "a")), ["name"])
    assert to_multiset(table.read()) == to_multiset([(1, "z"), (2, None), (3, "a")])


@pytest.mark.parametrize("threshold", ["-1", "40", "10m"])
def test_append_new_rows_deduplicates_sparse_and_dense_partitions(
    warehouse, pets, threshold
):
    table = warehouse.create(PETS_BY_NAME)
    existing_rows = [
        (pet_id, name) for name in ("thin", "full", None) for pet_id in range(20)
    ]
    batch = [
        (3, "thin"),
        (30, "thin"),
        (3, None),
        *((pet_id, "full") for pet_id in range(10, 40)),
    ]
    table.load(pets(*existing_rows))
    with settings(warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        merge.append_new_rows(
            table, conform(pets(*batch, *batch[:2], (None, "thin")), table.spec)
        )
    assert to_multiset(table.read()) == to_multiset({*existing_rows, *batch})
    assert to_multiset(table.quarantine().select("problem")) == {("required",): 1}


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "some.key": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("some.key") == "on"
    assert spark.conf.get("some.key", None) is None


def test_materialize_writes_to_checkpoint_dir(spark):
    result_df = materialize(spark.range(3).withColumn("odd name.", F.lit(1)))
    root = Path(get_checkpoint_root(spark)).as_uri()
    assert root == Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert result_df.count() == 3 and all(
        path.startswith(root) for path in result_df.inputFiles()
    )
