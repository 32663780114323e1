"""Reachability and connected components over an edge table with columns `source` and `target`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import HotKeys, find_hot_keys, join_skewed
from filmstrata.operators.rows import union_all
from filmstrata.sources.scratch import IterationState, materialize

STEPS_PER_PASS = 5
MAX_SHORTCUTS = 10_000_000
EDGES_PER_CHUNK = 1_000_000


def find_reachable_nodes(
    edges: DataFrame, roots: DataFrame, max_shortcuts: int = MAX_SHORTCUTS
) -> DataFrame:
    """Return `root`, `node` and shortest-path `depth` for every node reachable from each `root`.

    Runs a breadth-first search from all roots at once until a step finds no new nodes. Cycles are supported. Each
    step joins only the frontier, and the visited set is shuffled once per multi-step pass. On deep graphs, each
    pass doubles the stride as long as doing so adds at most `max_shortcuts` shortcut edges.
    """
    paths = materialize(
        edges.selectExpr("source", "target", "1 AS length").dropna().distinct()
    )
    visited = (
        roots.selectExpr("root", "root AS node", "0 AS depth")
        .where("root IS NOT NULL")
        .distinct()
    )
    state, depth, stride = IterationState(), 0, 1
    while True:
        hot_keys = find_hot_keys(paths.select("source"))
        visits = [visited]
        for _ in range(STEPS_PER_PASS):
            visits.append(_expand_frontier(visits[-1], depth, paths, hot_keys))
            depth += stride
        visited = state.store(_min_depth_per_node(union_all(visits)))
        if visited.where(F.col("depth") == depth).isEmpty():
            return visited
        if (
            depth > STEPS_PER_PASS
            and _count_path_extensions(paths, stride) <= max_shortcuts
        ):
            known_paths = paths.toDF("root", "node", "depth")
            doubled = _min_depth_per_node(
                known_paths.union(
                    _expand_frontier(known_paths, stride, paths, hot_keys)
                )
            ).toDF(*paths.columns)
            paths, stride = materialize(doubled), 2 * stride


def _expand_frontier(
    visits: DataFrame, depth: int, paths: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Follow `paths` one step from the nodes visited at `depth`, salting the join on `hot_keys`."""
    frontier = visits.where(F.col("depth") == depth).selectExpr(
        "root", "node AS source", "depth"
    )
    join_keys = ["source"]
    # The next step's join implies this filter. Making it explicit lets both consumers of this step reuse one shuffle.
    paths = paths.where("target IS NOT NULL")
    if hot_keys:
        frontier = hot_keys.copy(frontier)
        paths = hot_keys.deal(paths)
        join_keys = [*join_keys, "_salt"]
    return _min_depth_per_node(
        frontier.join(paths, join_keys).selectExpr(
            "root", "target AS node", "depth + length AS depth"
        )
    )


def _min_depth_per_node(visits: DataFrame) -> DataFrame:
    return visits.groupBy("root", "node").agg(F.min("depth").alias("depth"))


def _count_path_extensions(paths: DataFrame, stride: int) -> float:
    """Count the ways a path of length `stride` can be extended by another path, without a self-join."""
    endpoints_sql = f"stack(2, target, DOUBLE(length = {stride}), 0, source, 0D, 1)"
    endpoints = paths.selectExpr(f"{endpoints_sql} AS (node, ending, starting)")
    per_node = endpoints.groupBy("node").agg(
        F.expr("sum(ending) * sum(starting) AS ways")
    )
    return per_node.agg(F.sum("ways")).first()[0]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `node`, `component` (its smallest node) and component `size` for every node connected to another.

    Each pass ranks the nodes by a reseeded hash and contracts every node into the lowest-ranked node it is known to
    reach. Considering only direct neighbours removes a constant fraction of the nodes for any topology, so even a
    long chain takes a logarithmic number of passes over a shrinking table (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Each task also computes the components of its local edges,
    which eliminates most of those passes.
    """
    state = IterationState()
    edges = state.store(_to_undirected_edges(edges))
    labels_by_pass = []
    while not labels_by_pass or not edges.isEmpty():
        labels_by_pass.append(
            materialize(
                _label_local_components(edges, len(labels_by_pass), edges_per_chunk)
            )
        )
        edges = state.store(
            _to_undirected_edges(_relabel_edges(edges, labels_by_pass[-1]))
        )

    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        later_labels = labels.selectExpr("node AS label", "label AS later_label")
        joined = join_skewed(earlier_labels, later_labels, "label", "left")
        labels = joined.selectExpr("node", "coalesce(later_label, label) AS label")
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(labels, components, "label").select("node", "component", "size")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where("source != target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _label_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Label each node with the lowest-ranked node it is connected to within any single chunk of edges."""

    # Nested so they are serialized by value and the executors don't need this package installed.
    def label_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = (
            pa.chunked_array(chunk["source"].chunks + chunk["target"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [chunk["source_rank"], chunk["target_rank"]]
        )
        rank_order = np.argsort(ranks)
        source, target = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        # Union-find on nodes indexed in rank order: attach each tree to a lower-ranked root, then compress paths.
        parent = np.arange(len(ranks))
        while (parent[source] != parent[target]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[source], parent[target]),
                np.minimum(parent[source], parent[target]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.table(
            {
                "node": nodes,
                "label": nodes.take(parent),
                "rank": ranks[rank_order][parent],
            }
        ).to_batches()

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield from label_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from label_chunk(pa.Table.from_batches(buffer))

    ranked = edges.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank"
            for endpoint in edges.columns
        ),
    )
    node_type = edges.schema["source"].dataType.simpleString()
    candidates = ranked.mapInArrow(
        label_chunks, f"node {node_type}, label {node_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("label", "rank").alias("label"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("source", "target"):
        joined = join_skewed(
            relabelled,
            labels.withColumnRenamed("node", endpoint),
            endpoint,
            probe=edges,
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return relabelled
