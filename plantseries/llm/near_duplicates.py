"""Near-duplicate clustering using DartMinHash LSH banding, with exact verification of every edge.

1. Exact duplicates are collapsed into one *node* per distinct text.
2. Nodes that share a signature band fall into the same bucket. Each bucket uses its best-connected node as its
   *pivot*, and all buckets with the same pivot form a *candidate group*.
3. Every node is compared with its pivots. This resolves a group of near duplicates of any size in linear time.
4. Nodes that do not match a pivot (*far* nodes) are compared with the rest of its group, so no edge is missed.
5. The clusters are the connected components of the resulting graph.

Comparisons run in tiles of bounded size, and each tile emits only a spanning forest of its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantseries.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_column,
    counts_to_offsets,
    find_run_boundaries,
)
from plantseries.llm.components import find_connected_components
from plantseries.llm.corpus import (
    document_key,
    select_fingerprinted_texts,
    filter_by_document_key,
    exclude_documents,
)
from plantseries.llm.darts import (
    MAX_COORDINATES,
    WeightedSets,
    compute_band_hashes,
    compute_dart_signatures,
)
from plantseries.operators.joins import broadcast_if_small, join_lookup, join_sparse
from plantseries.session import repartition_for_parallelism
from plantseries.storage.scratch import materialize, materialize_with_metrics

# When sizing lanes, a text counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 2000
# Up to this many lanes of far nodes, comparing them directly is cheaper than pruning first.
_SMALL_GROUP_LANES = 4
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the weighted Jaccard similarity of their shingle counts is at least ``threshold``.

    Tokenization splits on whitespace and ignores case. With the default bands, the false negative rate is 7 in a
    million for a pair at the default threshold, and 2 in a trillion at similarity 0.9. Candidate groups are
    hash-partitioned into *lanes* of about ``lane_size`` texts, and each tile compares two lanes. The lane size bounds
    task memory and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 30
    band_rows: int = 5
    lane_size: int = 256

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.lane_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )
        if self.bands * self.band_rows > MAX_COORDINATES:
            raise ValueError(f"A signature has at most {MAX_COORDINATES} coordinates.")


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``cluster_id``, ``cluster_size`` and ``kept`` flag for every row.

    A cluster contains all rows connected by near-duplicate matches or identical text. Its lowest ``doc_id`` is kept
    and used as the cluster id. Null ids sort last, and the fingerprint breaks ties. Rows with the same id and text
    get the same result. Texts without words, including nulls, form one cluster. A text shorter than one shingle
    only matches texts with the same words.
    """
    texts = select_fingerprinted_texts(docs)
    sketches = materialize(_compute_sketches(texts, config))
    sort_key = F.struct(
        F.isnull("doc_id").alias("is_nameless"), "doc_id", "fingerprint"
    )
    nodes = materialize(
        sketches.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("n_rows"),
            F.any_value("weight").alias("weight"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    candidate_groups = materialize(_build_candidate_groups(nodes))
    candidate_texts = materialize(
        _fetch_candidate_texts(candidate_groups, nodes, texts)
    )
    pivot_edges = materialize(
        _verify_candidate_pairs(
            _build_pivot_tiles(candidate_groups, config), candidate_texts, config
        )
    )
    remaining_edges = _verify_candidate_pairs(
        _build_remaining_tiles(candidate_groups, pivot_edges, candidate_texts, config),
        candidate_texts,
        config,
    )

    components = broadcast_if_small(
        find_connected_components(pivot_edges.union(remaining_edges))
    )
    clustered_nodes = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("size")
    )
    members = join_lookup(
        clustered_nodes.select("node", "root"),
        clusters.filter("size > 1"),
        ["root"],
        split_by=["node"],
    )
    doc_nodes = sketches.select(
        "doc_id", "fingerprint", F.col("fingerprint").alias("node")
    )
    representative = F.coalesce("keeper", sort_key)
    return join_lookup(
        doc_nodes, members, ["node"], "left", split_by=["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
        (representative == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster, preserving all columns.

    If several rows share the kept id and text, the other columns break the tie. Only those rows are grouped, and
    they are partially aggregated within each task, so any number of duplicates is safe.
    """
    duplicates = find_duplicate_clusters(docs, config).filter("cluster_size > 1")
    key_counts = duplicates.groupBy("doc_id", "fingerprint", "kept").count()
    duplicate_keys = materialize(key_counts.filter("not kept or count > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("kept")
    if tied_keys.isEmpty():
        return unique_docs
    first_row = F.min_by(
        "row", F.to_json(F.col("row").withField("text", F.isnull("row.text")))
    ).alias("row")
    return unique_docs.union(
        filter_by_document_key(docs, tied_keys, "left_semi")
        .groupBy("key")
        .agg(first_row)
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = WeightedSets.of_shingles(batch.to_pylist(), config.shingle_words)
        buckets = compute_band_hashes(
            compute_dart_signatures(sets, config.bands * config.band_rows), config.bands
        )
        return sets.totals.astype(np.int64), list(
            np.ascontiguousarray(buckets).view(np.int64)
        )

    return map_column(
        texts,
        "text",
        sketch_batch,
        "weight long, buckets array<long>",
        piece_size=96 << 10,
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every other ``node`` in its group and that node's ``weight``.

    A node has at most one pivot per band.
    """
    node_buckets = nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    # Among near duplicates, the original shares the most bands with the others.
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        join_lookup(
            node_buckets, shared_buckets, ["bucket"], split_by=["node"]
        ).withColumn("count", collision_count)
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("count", "node"))["node"].alias("pivot")
    )
    members_with_pivot = join_lookup(members, pivots, ["bucket"], split_by=["node"])
    return (
        members_with_pivot.filter("node != pivot")
        .select("pivot", "node", "weight")
        .distinct()
    )


def _fetch_candidate_texts(
    candidate_groups: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the ``text`` of each candidate ``node`` from just one of its exact duplicates."""
    candidate_nodes = candidate_groups.select(
        F.explode(F.array("pivot", "node")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.join(candidate_nodes, "node", "left_semi")
        .select("first.*")
        .select(document_key())
    )
    keyed_texts = texts.select(
        document_key(), F.col("fingerprint").alias("node"), "text"
    )
    return (
        join_sparse(keyed_texts, candidate_keys, ["key"], "left_semi")
        .dropDuplicates(["key"])
        .drop("key")
    )


def _lanes(config: SimilarityConfig, condition: Column) -> Column:
    weighted_count = F.sum(
        F.when(condition, 1 + F.col("weight") / _SHINGLES_PER_MEMBER)
        .otherwise(0)
        .cast("decimal(20, 4)")
    )
    return F.ceil(weighted_count / config.lane_size).cast("int")


def _assign_to_tiles(
    df: DataFrame, node_col: str, is_leader: bool, tiles_expr: str
) -> DataFrame:
    """Assign each node an array of tiles, each identified by two lanes. Leaders are compared with the whole tile."""
    tiles = F.expr(tiles_expr).cast("array<struct<one: int, other: int>>")
    return df.select(
        "pivot",
        F.col(node_col).alias("node"),
        F.lit(is_leader).alias("leads"),
        tiles.alias("tiles"),
    )


def _build_pivot_tiles(
    candidate_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    lane_counts = candidate_groups.groupBy("pivot").agg(
        _lanes(config, F.lit(True)).alias("lanes")
    )
    members = join_lookup(candidate_groups, lane_counts, ["pivot"], split_by=["node"])
    pivot_tiles = _assign_to_tiles(
        lane_counts,
        "pivot",
        True,
        "transform(sequence(0, lanes - 1), lane -> struct(0, lane))",
    )
    return pivot_tiles.union(
        _assign_to_tiles(
            members, "node", False, "array(struct(0, pmod(hash(node), lanes)))"
        )
    )


def _build_remaining_tiles(
    candidate_groups: DataFrame,
    pivot_edges: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build tiles pairing each lane of far nodes with every later lane. Lanes of nodes matching the pivot come last."""
    pivot_matches = pivot_edges.toDF("pivot", "node").withColumn("is_near", F.lit(True))
    members = candidate_groups.join(
        broadcast_if_small(pivot_matches), ["pivot", "node"], "left"
    ).fillna({"is_near": False})

    def count_lanes(df: DataFrame) -> DataFrame:
        counts = df.groupBy("pivot").agg(
            F.count("*").alias("size"),
            _lanes(config, ~F.col("is_near")).alias("far"),
            _lanes(config, F.col("is_near")).alias("near"),
        )
        return counts.filter("far > 0 and size > 1")

    lane_counts, metrics = materialize_with_metrics(
        count_lanes(members), most=F.max("far")
    )
    if (metrics["most"] or 0) > _SMALL_GROUP_LANES:
        members = materialize(
            _prune_large_groups(
                members,
                lane_counts.filter(F.col("far") > _SMALL_GROUP_LANES),
                texts,
                config,
            )
        )
        lane_counts = count_lanes(members)

    members_with_lane = join_lookup(
        members, lane_counts, ["pivot"], split_by=["node"]
    ).selectExpr(
        "*",
        "if(is_near, far + pmod(hash(node), near), pmod(hash(node), far)) as lane",
        "far + near - 1 as last",
    )
    later_lanes_expr = (
        "transform(sequence(least(lane + 1, last), last), other -> struct(lane, other))"
    )
    earlier_lanes_expr = (
        "transform(sequence(0, least(lane, far) - 1), other -> struct(other, lane))"
    )
    leader_tiles = _assign_to_tiles(
        members_with_lane.filter("not is_near"), "node", True, later_lanes_expr
    )
    return leader_tiles.union(
        _assign_to_tiles(
            members_with_lane.filter("lane > 0"), "node", False, earlier_lanes_expr
        )
    )


def _prune_large_groups(
    members: DataFrame,
    large_groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Drop nodes from large candidate groups if they have too many unshared shingles to match any other member.

    The bound is exact, so no match is lost. A group that shares only a passage or template is pruned in linear time.
    """

    def extract_regions(batch: pa.Array) -> Columns:
        sets = WeightedSets.of_shingles(batch.to_pylist(), config.shingle_words)
        return [
            to_list_array(
                sets.regions()[1].view(np.int64), counts_to_offsets(sets.totals)
            )
        ]

    large_group_flags = large_groups.select("pivot", F.lit(True).alias("in_crowd"))
    flagged_members = join_lookup(
        members, large_group_flags, ["pivot"], "left", split_by=["node"]
    )
    large_group_texts = texts.join(
        flagged_members.filter("in_crowd"), "node", "left_semi"
    )
    unshared_counts = (
        map_column(large_group_texts, "text", extract_regions, "regions array<long>")
        .select("node", F.explode("regions").alias("region"))
        .groupBy("region")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    is_prunable = F.col("in_crowd") & (
        (F.col("weight") - F.col("unshared")) / F.col("weight") < config.threshold
    )
    return (
        flagged_members.join(unshared_counts, "node", "left")
        .filter(~F.coalesce(is_prunable, F.lit(False)))
        .select(members.columns)
    )


def _verify_candidate_pairs(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each leader with the other nodes in its tile, and return a spanning forest of each tile's matches."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            edges = []
            for tile in batch["members"]:
                is_leader, nodes, tile_texts = (
                    field.to_pylist() for field in tile.values.flatten()
                )
                leaders = np.flatnonzero(is_leader)
                scores = _compute_similarities(
                    WeightedSets.of_shingles(tile_texts, config.shingle_words), leaders
                )
                edges += [
                    (nodes[src], nodes[dst])
                    for src, dst in _build_spanning_forest(
                        leaders, scores >= config.threshold
                    )
                ]
            yield [edge[0] for edge in edges], [edge[1] for edge in edges]

    member = F.struct("leads", "node", "text").alias("member")
    tile_members = tile_assignments.join(texts, "node").select(
        "pivot", F.explode("tiles").alias("tile"), member
    )
    tiles = (
        repartition_for_parallelism(tile_members, "pivot", "tile")
        .groupBy("pivot", "tile")
        .agg(F.collect_list("member").alias("members"))
    )
    return map_batches(
        tiles.select("members"), verify_tiles, "leader binary, other binary"
    )


def _compute_similarities(sets: WeightedSets, leaders: np.ndarray) -> np.ndarray:
    """Compute the exact similarity of each leader to every set, using an incidence matrix of shared regions."""
    set_indices, regions, _ = sets.regions()
    order = np.argsort(regions)
    frequencies = np.diff(find_run_boundaries(regions[order]))
    set_indices = set_indices[order][np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    blocks, columns = np.divmod(
        np.repeat(np.arange(len(frequencies)), frequencies), _MATRIX_COLUMNS
    )
    intersections = np.zeros((len(leaders), sets.count))
    for start, end in pairwise(find_run_boundaries(blocks)):
        incidence = np.zeros((sets.count, columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        intersections += incidence[leaders] @ incidence.T
    totals = sets.totals
    return intersections / (totals[leaders, None] + totals - intersections)


def _build_spanning_forest(
    leaders: np.ndarray, adjacency: np.ndarray
) -> Iterator[tuple[int, int]]:
    component_ids = np.arange(adjacency.shape[1])
    for leader, is_adjacent in zip(leaders, adjacency):
        unmerged_nodes = np.flatnonzero(
            is_adjacent & (component_ids != component_ids[leader])
        )
        if len(unmerged_nodes):
            ids_to_merge, first_indices = np.unique(
                component_ids[unmerged_nodes], return_index=True
            )
            component_ids[np.isin(component_ids, ids_to_merge)] = component_ids[leader]
            yield from ((leader, node) for node in unmerged_nodes[first_indices])
