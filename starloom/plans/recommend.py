"""Cluster-based artist recommendations.

Users get low-dimensional embeddings based on the artists they have in common, are clustered on
those embeddings, and are recommended their cluster's top artists. The cost scales with the number
of observed (user, artist) pairs: no step cross-joins users with artists or self-joins a user's
artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import HotKeys, salted_join
from starloom.operators.ranking import row_number_per_key, top_n_per_key
from starloom.plans.listener_models import with_cluster
from starloom.plans.star import plays
from starloom.scratch import materialize

_EMBEDDING_COLUMNS = [f"axis{i}" for i in range(16)]
# Weight of listeners outside the cluster. Ranks the artists that no cluster member has played.
_NON_MEMBER_WEIGHT = 0.01
_PAGE_SIZE = 1000


def compute_user_embeddings(
    interactions: DataFrame, num_iterations: int = 2
) -> DataFrame:
    """Return (userid, taste): unit-length embeddings, close for users who play the same artists.

    Each user is initialized to a random hypercube vertex. Each iteration sets an artist's vector
    to the weighted mean of its listeners, then a user's to the weighted mean of their artists.
    Per-user noise decays faster than the signal shared by a community (Chen et al., "Fast and
    Accurate Network Embeddings via Very Sparse Random Projection", 2019).
    """
    init_exprs = [
        f"getbit(xxhash64(userid), {i}) - 0.5D AS {dim}"
        for i, dim in enumerate(_EMBEDDING_COLUMNS)
    ]
    weighted_means = [
        F.expr(f"sum(weight * {dim}) / sum(weight) AS {dim}")
        for dim in _EMBEDDING_COLUMNS
    ]
    embedded = interactions.selectExpr("*", *init_exprs)
    hot_keys = {key: HotKeys(interactions, [key]) for key in ("artist", "userid")}
    for key in ["artist", *["userid", "artist"] * (num_iterations - 1)]:
        averaged = embedded.groupBy(key).agg(*weighted_means)
        embedded = salted_join(
            interactions,
            averaged,
            [key],
            "inner",
            spread_by=list(hot_keys),
            hot=hot_keys[key],
        )
    user_vectors = materialize(embedded.groupBy("userid").agg(*weighted_means))

    centroid = user_vectors.agg(*map(F.avg, _EMBEDDING_COLUMNS)).first()
    centered = F.array(
        *(F.col(dim) - (mean or 0.0) for dim, mean in zip(_EMBEDDING_COLUMNS, centroid))
    )
    return (
        user_vectors.select("userid", centered.alias("offsets"))
        .withColumn(
            "norm", F.expr("sqrt(aggregate(offsets, 1e-30D, (sum, x) -> sum + x * x))")
        )
        .selectExpr("userid", "transform(offsets, x -> x / norm) AS taste")
    )


def rank_artists_by_cluster(
    interactions: DataFrame, members: DataFrame, num_clusters: int
) -> DataFrame:
    """Rank all artists by score in each cluster, returning (taste_group, artist, score, position)."""
    member_weights = salted_join(
        interactions, members.drop("depth"), ["userid"], "inner", spread_by=["artist"]
    )
    global_weights = interactions.groupBy("artist").agg(
        (F.sum("weight") * _NON_MEMBER_WEIGHT).alias("weight")
    )
    baseline_weights = global_weights.withColumn(
        "taste_group", F.explode(F.lit(list(range(num_clusters))))
    )
    grouped = union_all([member_weights, baseline_weights]).groupBy(
        "taste_group", "artist"
    )
    scores = grouped.agg(F.round(F.sum("weight"), 6).alias("score"))
    return row_number_per_key(scores, ["taste_group"], [F.desc("score"), "artist"])


def recommend_artists(
    play_events: DataFrame, top_n: int = 10, num_clusters: int = 16
) -> DataFrame:
    """Return (userid, place, artist, score) for each user's `top_n` unplayed artists.

    If a user has played k artists, their best `top_n` unplayed ones are within the first
    k + top_n of their cluster's ranking, so only those positions are joined. Positions are
    generated in pages and repartitioned to avoid skew from users who have played many artists.
    """
    grouped = play_events.groupBy("userid", "artist")
    interactions = materialize(grouped.agg(F.log1p(F.count("*")).alias("weight")))
    members = with_cluster(
        compute_user_embeddings(interactions),
        F.col("taste"),
        num_clusters,
        "taste_group",
    )
    rank_limits = interactions.groupBy("userid").agg(
        (F.count("*") + top_n).alias("depth")
    )
    members = materialize(members.drop("taste").join(rank_limits, "userid"))

    pages = members.withColumn(
        "first", F.expr(f"explode(sequence(1L, depth, {_PAGE_SIZE}))")
    )
    positions = F.expr(
        f"explode(sequence(first, least(first + {_PAGE_SIZE - 1}, depth)))"
    )
    user_positions = pages.repartition("userid", "first").withColumn(
        "position", positions
    )
    rankings = materialize(rank_artists_by_cluster(interactions, members, num_clusters))
    candidates = salted_join(
        user_positions,
        rankings,
        ["taste_group", "position"],
        "inner",
        spread_by=["userid"],
    )
    unplayed = candidates.join(interactions, ["userid", "artist"], "left_anti")
    recommendations = top_n_per_key(unplayed, ["userid"], ["position"], top_n)
    return recommendations.select("userid", "place", "artist", "score")


def backtest_recommendations(
    events: DataFrame, cutoff_ms: int, top_n: int = 10
) -> DataFrame:
    """Recommend from plays before the cutoff, and flag artists the user later played as `hit`."""
    play_events = plays(events, "userid", "artist", "ts")
    holdout = play_events.filter(F.col("ts") >= cutoff_ms).selectExpr(
        "userid", "artist", "true AS hit"
    )
    recommendations = recommend_artists(
        play_events.filter(F.col("ts") < cutoff_ms), top_n
    )
    labeled = recommendations.join(
        holdout.distinct(), ["userid", "artist"], "left"
    ).fillna({"hit": False})
    return labeled.select(*recommendations.columns, "hit")
