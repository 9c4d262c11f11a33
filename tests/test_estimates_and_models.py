"""Test sketches against exact results and evaluate models on held-out data."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.operators import sketches
from starloom.plans.listener_models import (
    DAY_PARTS,
    record_model_metrics,
    score_churn_risk,
)
from starloom.plans.recommend import backtest_recommendations, recommend_artists
from starloom.queries import listening, profiling
from starloom.queries.datasets import dataset
from starloom.queries.listening import CUTOFF_MS
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def plays(data_dir: str, *required_columns: str) -> pd.DataFrame:
    query = """SELECT * REPLACE (round(length) AS length)
                   FROM listen_events WHERE page = 'NextSong'"""
    return run_sql(query, data_dir).to_pandas().dropna(subset=list(required_columns))


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    tables = {
        name: pd.read_parquet(f"{folder}/{name}.parquet")
        for name in profiling.PROFILED_DATASETS
    }
    actual = profiling.distinct_count_approx(spark, folder).collect()
    assert len(actual) == sum(len(table.columns) for table in tables.values())
    for table, column, estimate in actual:
        assert is_count_within_tolerance(estimate, tables[table][column].nunique()), (
            table,
            column,
        )


def test_approx_percentiles_are_input_values_within_one_percent_rank_error(
    spark, folder
):
    arrivals_pdf = pd.read_parquet(f"{folder}/arrivals.parquet")
    actual = profiling.quantile_profile_approx(spark, folder).collect()
    assert len(actual) == 50
    for column, percentile, count, estimate in actual:
        values = arrivals_pdf[column].dropna()
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= math.ceil(count * (percentile + 1) / 100)
        assert (values <= estimate).sum() >= count * (percentile - 1) // 100


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    num_rows = 600_000
    key = F.expr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END"
    )
    df = spark.range(num_rows, numPartitions=12).select(key.cast("double").alias("k"))
    (heavy_hitter,) = sketches.heavy_hitters(df, 0.002).collect()
    assert (
        heavy_hitter.k == -1
        and 0 <= heavy_hitter.estimate - num_rows / 500 <= num_rows * 0.0005
    )
    assert is_count_within_tolerance(
        sketches.approx_distinct_counts(df).first().estimate, num_rows
    )
    with_nan_df = df.withColumn("none", F.lit(float("nan")))
    medians = {
        row[0]: row for row in sketches.approx_percentiles(with_nan_df, [50]).collect()
    }
    assert medians["k"].estimate == pytest.approx(num_rows / 2, abs=num_rows / 100)
    assert medians["none"][2:] == (0, None)


def test_approx_hot_tracks_are_within_error_bounds(spark, folder):
    track_key = ["song", "artist", "length"]
    counts = Counter(
        plays(folder, *track_key)[track_key].itertuples(index=False, name=None)
    )
    actual = {
        row[:3]: row[3] for row in listening.hot_tracks_approx(spark, folder).collect()
    }
    total = counts.total()
    assert {
        key for key, count in counts.items() if count * 500 >= total
    } <= actual.keys()
    for key, estimate in actual.items():
        assert counts[key] * 1000 >= total and abs(estimate - counts[key]) <= math.ceil(
            total / 1000
        )


def test_approx_listeners_per_period_are_within_tolerance(spark, folder):
    plays_pdf = plays(folder, "userid", "ts")
    play_dates = (
        plays_pdf.ts.to_numpy("int64").astype("datetime64[ms]").astype("datetime64[D]")
    )
    period_starts = {
        "day": play_dates,
        "week": np.busday_offset(play_dates, 0, roll="backward", weekmask="Mon"),
        "month": play_dates.astype("datetime64[M]").astype("datetime64[D]"),
    }
    actual = {
        row[:2]: row[2:] for row in listening.listeners_approx(spark, folder).collect()
    }
    for grain, starts in period_starts.items():
        for period, users in plays_pdf.userid.groupby(starts.astype(object)):
            count, listeners = actual.pop((grain, period))
            assert count == len(users) and is_count_within_tolerance(
                listeners, users.nunique()
            )
    assert not actual


def test_preview_returns_five_source_rows(spark, folder):
    preview = to_multiset(profiling.preview_limit(spark, folder))
    assert preview.total() == 5 and preview <= to_multiset(
        dataset(spark, folder, "city_temperatures")
    )


def test_segments_explain_most_of_the_variance(spark, folder):
    plays_pdf = plays(folder, "userid", "ts")
    shares = pd.crosstab(
        plays_pdf.userid, plays_pdf.ts // 3_600_000 % 24 // 6, normalize="index"
    )
    actual = (
        listening.listener_segments(spark, folder)
        .toPandas()
        .set_index("userid")
        .sort_index()
    )
    features = actual[list(DAY_PARTS)]
    np.testing.assert_allclose(features, shares)
    assert set(actual.segment) <= {0, 1, 2, 3}
    inertia = (
        (features - features.groupby(actual.segment).transform("mean"))
        .pow(2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.5 * (features - features.mean()).pow(2).to_numpy().sum()


def test_churn_model_meets_auc_threshold_on_held_out_users(spark, data_root, warehouse):
    data_dir = str(data_root / "sf0.1")
    result = score_churn_risk(dataset(spark, data_dir, "listen_events"), CUTOFF_MS)
    scores = result.scores.toPandas()
    plays_pdf = plays(data_dir, "userid", "ts")
    assert sorted(scores.userid) == sorted(
        set(plays_pdf.userid[plays_pdf.ts < CUTOFF_MS])
    )
    assert (
        scores.lapsed != scores.userid.isin(plays_pdf.userid[plays_pdf.ts >= CUTOFF_MS])
    ).all()
    digests = [hashlib.md5(str(user).encode()).hexdigest() for user in scores.userid]
    assert list(scores.held_out) == [digest[0] in "0123" for digest in digests]
    holdout_pdf = scores[scores.held_out]
    risks = holdout_pdf.risk.to_numpy()
    margins = np.subtract.outer(risks[holdout_pdf.lapsed], risks[~holdout_pdf.lapsed])
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.7 and result.held_out_auc == pytest.approx(auc)
    metrics_df = record_model_metrics(warehouse, result, CUTOFF_MS).read()
    assert to_multiset(metrics_df) == {
        (CUTOFF_MS, len(holdout_pdf), result.held_out_auc): 1
    }


def test_churn_risk_ignores_post_cutoff_events_of_held_out_users(spark, folder):
    events_df = dataset(spark, folder, "listen_events")
    filtered_df = events_df.where(f"ts < {CUTOFF_MS} OR md5(string(userid)) >= '4'")
    risks = dict(
        listening.listener_lapse_model(spark, folder).select("userid", "risk").collect()
    )
    expected = dict(
        score_churn_risk(filtered_df, CUTOFF_MS)
        .scores.select("userid", "risk")
        .collect()
    )
    assert risks == pytest.approx(expected) and all(
        0 <= risk <= 1 for risk in risks.values()
    )


def _artists_by_user(plays_pdf: pd.DataFrame) -> dict[int, set[str]]:
    return {user: set(artists) for user, artists in plays_pdf.groupby("userid").artist}


def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, folder, data_dir
):
    plays_pdf = plays(folder, "userid", "artist", "ts")
    train_artists = _artists_by_user(plays_pdf[plays_pdf.ts < CUTOFF_MS])
    test_artists = _artists_by_user(plays_pdf[plays_pdf.ts >= CUTOFF_MS])
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    actual = (
        listening.artist_recommendations(spark, folder).toPandas().sort_values("place")
    )
    baseline_hits = 0
    for user, artists in train_artists.items():
        unplayed = [artist for artist in popular_artists if artist not in artists]
        recs_pdf = actual[actual.userid == user]
        assert list(recs_pdf.place) == list(range(1, len(unplayed[:10]) + 1))
        assert recs_pdf.artist.is_unique and set(recs_pdf.artist) <= set(unplayed)
        assert (
            recs_pdf.score.is_monotonic_decreasing and np.isfinite(recs_pdf.score).all()
        )
        assert list(recs_pdf.hit) == [
            artist in test_artists.get(user, ()) for artist in recs_pdf.artist
        ]
        baseline_hits += len(test_artists.get(user, set()).intersection(unplayed[:10]))
    if folder == data_dir:
        assert actual.hit.sum() > 1.5 * baseline_hits


def test_recommendations_ignore_post_cutoff_plays(spark, data_dir):
    events_df = dataset(spark, data_dir, "listen_events")
    full_history_recs, pre_cutoff_recs = (
        to_multiset(backtest_recommendations(df, CUTOFF_MS).drop("hit"))
        for df in (events_df, events_df.where(F.col("ts") < CUTOFF_MS))
    )
    assert full_history_recs == pre_cutoff_recs


def test_recommends_all_unplayed_artists_when_few_remain(spark):
    heavy_user_plays = [
        (1, f"known {number}") for number in range(2500) for _ in range(2)
    ]
    plays_df = spark.createDataFrame(
        [*heavy_user_plays, (2, "new a"), (2, "new b")], ["userid", "artist"]
    )
    recs_pdf = recommend_artists(plays_df).toPandas()
    assert sorted(recs_pdf.artist[recs_pdf.userid == 1]) == ["new a", "new b"]
    assert (recs_pdf.userid == 2).sum() == 10
