"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

Documents that share an LSH bucket are candidates. The result is identical to verifying every
candidate pair, but avoids enumerating all pairs in a bucket:

1. Documents with identical shingle sets are collapsed into one node.
2. In each bucket, every node is verified against the most central one. This connects a cluster of
   near-duplicates with work linear in its size.
3. If a bucket still spans several components, exact overlap bounds prune most cross-component
   pairs, such as documents that share only boilerplate. The remaining pairs are then verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.minhash import (
    CirculantMinHash,
    band_count,
    parity_bits,
    shingle_hashes,
    shingles,
)
from starloom.llm.rows import row_key, stored, take_rows
from starloom.llm.tasks import applied, cache_per_worker, to_utf8_bytes
from starloom.operators.frames import expand_struct_once
from starloom.operators.graph import connected_components
from starloom.operators.joins import (
    HotKeys,
    lookup_join,
    measured_broadcasts,
    salted_join,
)
from starloom.operators.ranking import least_per_key


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least
    `threshold`. The number of bands, each of `band_rows` coordinates, is chosen so that a pair
    exactly at the threshold is missed with probability at most `miss_chance`. The false negative
    rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("a shingle needs a word, and a band a row")
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the miss chance in (0, 1)"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    `component_id` is the minimum id in the connected component, and `kept` flags rows with that id.
    Texts that are null or have no words never match. Matching depends only on text, so duplicate
    rows get identical results. A null id represents a component only if it has no other id.
    """
    sketches = _compute_sketches(docs.select("doc_id", "text"), similarity)
    nodes = _cluster_nodes(docs.select("doc_id", "text"), sketches, similarity)
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = salted_join(
        nodes, component_ids, ["component"], "inner", spread_by=["node"]
    )
    rows = sketches.select("doc_id", "size", "digest")
    labelled = salted_join(
        rows, assignments.select("digest", "component_id"), ["digest"]
    )
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return labelled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the row with the minimum id and all its columns.

    Ties are broken by row hash. Rows with no words are kept, with exact duplicates removed.
    """
    sketches = _compute_sketches(docs, similarity)
    nodes = _cluster_nodes(docs, sketches, similarity).select(
        "component", "doc_id", "row_key"
    )
    representatives = least_per_key(nodes, ["component"], ["doc_id"]).select("row_key")
    empty_docs = sketches.filter("size = 0").select("row_key").distinct()
    return take_rows(
        docs, representatives.union(empty_docs).withColumn("copies", F.lit(1))
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (row_key, doc_id, size, digest, buckets): shingle count, set hash and LSH keys."""
    width = similarity.shingle_words
    band_rows = similarity.band_rows
    bands = band_count(similarity.threshold, band_rows, similarity.miss_chance)
    get_hasher = cache_per_worker(
        docs.sparkSession, CirculantMinHash, bands, band_rows, similarity.seed
    )

    def compute_sketch(text: bytes) -> tuple:
        hashes = shingle_hashes(text, width)
        buckets = get_hasher().buckets(hashes) if len(hashes) else []
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), buckets

    schema = "size bigint, digest binary, buckets array<bigint>"
    sketch_cols = expand_struct_once(
        applied(compute_sketch, schema, to_utf8_bytes(F.col("text")))
    )
    return stored(docs.select(row_key(docs), "doc_id", sketch_cols))


def _cluster_nodes(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, component, digest, doc_id, row_key) for each shingle set's lowest-id row."""
    distinct = least_per_key(
        sketches.filter("size > 0"), ["digest"], ["doc_id", "row_key"]
    )
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()))
    # File sizes greatly underestimate the size of band keys, shingles and near-duplicate texts.
    with measured_broadcasts(docs.sparkSession):
        return _with_components(nodes, docs, similarity)


def _with_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each node's connected `component` over verified edges and materialise the result."""
    candidates = _find_candidates(nodes)
    keyed_texts = docs.select(row_key(docs), to_utf8_bytes(F.col("text")).alias("text"))
    texts = keyed_texts.join(candidates.select("row_key", "node"), "row_key")
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]))

    center_pairs = _pair_with_bucket_centers(candidates)
    size = F.col("size")
    other_size = F.col("other_size")
    size_filtered = center_pairs.filter(
        similarity.reached(F.least(size, other_size), size, other_size)
    )
    components = connected_components(
        _verify(size_filtered.select("node", "other"), texts, similarity)
    )

    unresolved = _find_unresolved_nodes(
        _assign_components(center_pairs.select("node", "size", "bucket"), components)
    )
    cross_pairs = _cross_component_pairs(
        _filter_cross_component_candidates(unresolved, texts, similarity), similarity
    )
    component_edges = _verify(cross_pairs, texts, similarity).select(
        "component", "other_component"
    )
    merge_mapping = connected_components(component_edges).toDF("component", "merged")
    labelled = _assign_components(
        nodes.select("node", "digest", "doc_id", "row_key"), components
    )
    merged = lookup_join(labelled, merge_mapping, ["component"])
    return stored(
        merged.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared buckets and a `centrality` score.

    A cluster's original document falls in the largest bucket of most bands, so it scores highest.
    """
    memberships = _explode_buckets(nodes.select("node", "buckets"))
    bucket_sizes = memberships.groupBy("bucket").count().filter("count > 1")
    collisions = salted_join(
        memberships, bucket_sizes, ["bucket"], "inner", spread_by=["node"]
    )
    per_node = collisions.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"),
        F.sum(F.log("count")).alias("centrality"),
    )
    return stored(per_node.join(nodes.select("node", "size", "row_key"), "node"))


def _pair_with_bucket_centers(candidates: DataFrame) -> DataFrame:
    """Pair nodes with each bucket's most central node: (bucket, node, size, other, other_size)."""
    memberships = _explode_buckets(candidates.drop("row_key"))
    centers = memberships.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "size")).alias("top")
    )
    centers = centers.selectExpr(
        "bucket", "top.node AS other", "top.size AS other_size"
    )
    pairs = salted_join(memberships, centers, ["bucket"], "inner", spread_by=["node"])
    return stored(pairs.filter("node <> other").drop("centrality"))


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (node, other, ...) pairs that match on exact shingles rather than hashes."""
    width, cache = similarity.shingle_words, {}

    def compute_overlap(text: bytes, other_text: bytes) -> tuple[int, int, int]:
        # The join emits pairs with the same `other` consecutively, so cache its shingles.
        if cache.get("text") != other_text:
            cache.update(text=other_text, shingles=shingles(other_text, width))
        node_shingles = shingles(text, width)
        return (
            len(node_shingles & cache["shingles"]),
            len(node_shingles),
            len(cache["shingles"]),
        )

    pairs = stored(pairs.distinct())
    with_text = pairs.join(texts, "node")
    other_texts = texts.toDF("other", "other_text")
    hot_keys = HotKeys(pairs, ["other"])
    text_pairs = salted_join(
        with_text, other_texts, ["other"], "inner", spread_by=["node"], hot=hot_keys
    )
    schema = "overlap bigint, size bigint, other_size bigint"
    counts = expand_struct_once(
        applied(compute_overlap, schema, F.col("text"), F.col("other_text"))
    )
    is_match = similarity.reached(F.col("overlap"), F.col("size"), F.col("other_size"))
    return (
        text_pairs.select(*pairs.columns, counts)
        .filter(is_match)
        .select(*pairs.columns)
    )


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in more than one component."""
    key_flags = rows.groupBy(key).agg(
        F.expr("min(component) < max(component)").alias("several")
    )
    return salted_join(
        rows,
        key_flags.filter("several").select(key),
        [key],
        "inner",
        spread_by=["node"],
    )


def _find_unresolved_nodes(memberships: DataFrame) -> DataFrame:
    """Return (node, size, component, buckets) for nodes with unverified cross-component pairs."""
    unresolved = _filter_multi_component_keys(stored(memberships), "bucket")
    return unresolved.groupBy("node", "size", "component").agg(
        F.collect_list("bucket").alias("buckets")
    )


def _filter_cross_component_candidates(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep unresolved nodes that could match another component, adding `reach` and `parity`.

    `reach` counts a node's shingles that also occur in another component. It is an upper bound on
    the overlap with any node of another component.
    """
    width = similarity.shingle_words

    def compute_fingerprints(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        hashes = shingle_hashes(text, width)
        return hashes.view(np.int64), parity_bits(hashes)

    fingerprints = applied(
        compute_fingerprints,
        "hashes array<bigint>, parity array<bigint>",
        F.col("text"),
    )
    shingle_sets = stored(
        unresolved.join(texts, "node").select(
            *unresolved.columns, expand_struct_once(fingerprints)
        )
    )
    node_shingles = shingle_sets.select(
        "node", "component", F.explode("hashes").alias("shingle")
    )
    overlap_bounds = (
        _filter_multi_component_keys(node_shingles, "shingle")
        .groupBy("node")
        .agg(F.count("*").alias("reach"))
    )
    can_match = similarity.reached(F.col("reach"), F.col("size"), F.col("reach"))
    return stored(
        shingle_sets.drop("hashes").join(overlap_bounds, "node").filter(can_match)
    )


def _cross_component_pairs(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, other, component, other_component) for same-bucket pairs that survive pruning.

    The smaller node of a pair is the query and the larger is the target. Nodes in a bucket's
    largest component query on a `lane` join key that none of them has as a target, so the join
    never enumerates pairs within that component.
    """
    memberships = _explode_buckets(nodes)
    counts_by_bucket = (
        memberships.groupBy("bucket", "component").count().groupBy("bucket")
    )
    largest = counts_by_bucket.agg(
        F.expr("max(struct(count, component)).component"), F.count("*") > 1
    )
    largest = largest.toDF("bucket", "largest", "several").filter("several")
    memberships = salted_join(
        memberships, largest, ["bucket"], "inner", spread_by=["node"]
    )
    node_cols = ["node", "component", "size", "reach", "parity"]
    memberships = stored(
        memberships.selectExpr("bucket", "component = largest AS lane", *node_cols)
    )

    size = F.col("size")
    other_size = F.col("other_size")
    queries = memberships.filter(similarity.reached(F.col("reach"), size, size))
    targets = memberships.selectExpr(
        "bucket",
        "explode(IF(lane, array(false), array(false, true))) AS lane",
        *(f"{name} AS other_{name}" for name in node_cols),
    )
    pairs = salted_join(
        targets, queries, ["bucket", "lane"], "inner", spread_by=["other_node"]
    )
    bit_diffs = F.zip_with(
        "parity", "other_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    hamming_dist = F.aggregate(bit_diffs, F.lit(0), lambda acc, bits: acc + bits)
    return pairs.filter(
        F.expr("component <> other_component")
        & F.expr("size < other_size OR size = other_size AND node < other_node")
        & similarity.reached(F.least("reach", "other_reach"), size, other_size)
        & similarity.reached(
            F.shiftright(size + other_size - hamming_dist, 1), size, other_size
        )
    ).selectExpr("node", "other_node AS other", "component", "other_component")
