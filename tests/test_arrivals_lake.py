"""Tests for the border arrivals job. All records are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans.arrivals_lake import LakeSources, build_lake
from starloom.queries.datasets import dataset
from tests.odd_rows import LABEL_FILES
from tests.support import to_multiset, write_files


def test_build_lake_reports_expected_row_and_match_counts(warehouse, odd_dir, tmp_path):
    files_by_source = {
        "sas": {"failed.sas7bdat": "timed out"},
        "labels": LABEL_FILES,
        "airports": {
            "a.csv": "elevation_ft,iata_code\n1,XXX\n1,XXX\n01,XXX\n2,\n3,cut\n"
        },
        "cities": {"c.csv": "city;state_code\nOhare ;il\nOhare ;il\nOhare;IL\n;ZZ\n"},
        "temperatures": {"t.csv": "city,country\nOne,Orvessia\nOHARE ,Elsewhere\n"},
    }
    file_sets = [
        write_files(tmp_path / name, files) for name, files in files_by_source.items()
    ]
    source_df = dataset(warehouse.spark, odd_dir, "arrivals")
    padded_df = source_df.withColumn("i94port", F.rpad("i94port", 5, " "))
    arrivals_df = source_df.union(padded_df)
    assert to_multiset(
        build_lake(warehouse, LakeSources(arrivals_df, *file_sets), "Orvessia")
    ) == to_multiset(
        [
            ("arrivals", 9, None),
            ("countries", 3, 6),
            ("ports", 3, 7),
            ("modes", 3, 7),
            ("states", 0, 0),
            ("visas", 3, 6),
            ("airports", 4, 1),
            ("cities", 3, 4),
            ("temperatures", 2, 2),
        ]
    )
    assert warehouse.table("airports").spec.types["elevation_ft"] == "int"
    assert (
        warehouse.table("unreadable_files").read().first().file_key == "failed.sas7bdat"
    )
