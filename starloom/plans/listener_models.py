"""Listener segmentation and churn models, trained with MLlib on one feature row per user."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.clock import DAY_MS, millis_to_hour
from starloom.operators.frames import having
from starloom.plans.star import is_play, plays
from starloom.schema import TableSpec
from starloom.scratch import materialize
from starloom.warehouse import StoredTable, Warehouse

log = logging.getLogger(__name__)

# Six-hour buckets, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
_SEED = 17

CHURN_MODEL_METRICS = TableSpec.of_types(
    "lapse_quality",
    {"cutoff_ms": "bigint", "held_out_users": "bigint", "held_out_auc": "double"},
)


def with_cluster(
    df: DataFrame, features: Column, num_clusters: int, output_col: str
) -> DataFrame:
    """Add a zero-based k-means cluster id computed from a feature array. Scans `df` several times."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(0))
    vectors = df.withColumn("features", array_to_vector(features))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, seed=_SEED, predictionCol=output_col, tol=1e-2, solver="row"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def listener_segments(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's share of plays per day part and a `segment` clustered from those shares."""
    day_part = F.floor(millis_to_hour(F.col("ts")) / 6)
    shares = [
        (F.count_if(day_part == i) / F.count("*")).alias(n)
        for i, n in enumerate(DAY_PARTS)
    ]
    user_features = materialize(
        plays(events, "userid", "ts").groupBy("userid").agg(*shares)
    )
    return with_cluster(user_features, F.array(*DAY_PARTS), num_segments, "segment")


class ChurnScores(NamedTuple):
    """Per-user scores (userid, lapsed, held_out, risk) and the ROC AUC on the holdout set.

    The AUC is None unless the holdout set contains both churned and retained users.
    """

    scores: DataFrame
    held_out_auc: float | None


def record_model_metrics(
    warehouse: Warehouse, result: ChurnScores, cutoff_ms: int
) -> StoredTable:
    """Append holdout metrics to CHURN_MODEL_METRICS to track model degradation across runs."""
    table = warehouse.create(CHURN_MODEL_METRICS)
    holdout_count = F.count_if("held_out")
    auc = F.lit(result.held_out_auc).cast("double")
    table.load(result.scores.agg(F.lit(cutoff_ms), holdout_count, auc))
    return table


def build_churn_examples(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return (userid, lapsed, held_out, activity) for each user with a play before the cutoff.

    The `activity` features use only events before the cutoff, and the `lapsed` label only events
    at or after it. A quarter of the users, selected by a hash of their id, are `held_out`.
    """
    age_days = (cutoff_ms - F.col("ts")) / DAY_MS
    is_prior_play = is_play() & (age_days > 0)
    play_count = F.count_if(is_prior_play)
    recency_days = F.min(F.when(is_prior_play, age_days))
    features = F.array(
        recency_days,
        F.log1p(recency_days),
        F.log1p(F.max(F.when(is_prior_play, age_days))),
        F.log1p(play_count),
        *(F.log1p(F.count_if(is_prior_play & (age_days <= days))) for days in (7, 28)),
        F.try_divide(
            F.count_if(is_prior_play & (F.col("level") == "paid")), play_count
        ),
        F.try_divide(play_count, F.count_if(age_days > 0)),
    )
    by_user = having(events, "userid", "ts").groupBy("userid")
    examples = by_user.agg(
        play_count.alias("played"),
        (F.count_if(is_play() & (age_days <= 0)) == 0).alias("lapsed"),
        (F.md5(F.col("userid").cast("string")) < "4").alias("held_out"),
        features.alias("activity"),
    )
    return examples.filter("played > 0").drop("played")


def score_churn_risk(events: DataFrame, cutoff_ms: int) -> ChurnScores:
    """Fit a logistic regression for churn (no plays at or after the cutoff) and score each user."""
    examples = materialize(build_churn_examples(events, cutoff_ms))
    split_labels = {
        tuple(row) for row in examples.select("held_out", "lapsed").distinct().collect()
    }
    examples = examples.withColumns(
        {
            "features": array_to_vector(F.col("activity")),
            "label": F.col("lapsed").cast("double"),
        }
    )
    if {(False, False), (False, True)} <= split_labels:
        model = LogisticRegression(regParam=0.01, tol=1e-3).fit(
            examples.filter("NOT held_out")
        )
        risk = vector_to_array(F.col("probability"))[1]
        scored = model.transform(examples).withColumn("risk", risk)
    else:
        # The training set has at most one class: predict it for every user, or 0 if it is empty.
        scored = examples.withColumn(
            "risk", F.lit(float((False, True) in split_labels))
        )

    auc = None
    if {(True, False), (True, True)} <= split_labels:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        auc = evaluator.evaluate(scored.filter("held_out"))
    log.info("lapse model: area under the ROC curve of the held-out users is %s", auc)
    return ChurnScores(scored.select("userid", "lapsed", "held_out", "risk"), auc)
