"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tilewright.operators.joins import join_skewed
from tilewright.runtime import materialize, materialize_with_metrics, get_setting

_EDGES_PER_TASK = 1_000_000


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node ``id`` of edges (``a``, ``b``) with its smallest connected id, ``component``.

    Until the edges fit in one task, every node is contracted into a random neighbour. Each round
    shrinks the graph by a constant factor, for both path and star graphs.
    """
    max_edges = get_setting(edges.sparkSession, "linksPerTask", _EDGES_PER_TASK)
    merge_maps = []
    edges, n_edges = materialize_with_metrics(edges, count("*"))
    while n_edges > max_edges:
        merge_maps.append(materialize(_merge_targets(edges, seed=len(merge_maps))))
        edges, n_edges = materialize_with_metrics(
            _contract_edges(edges, merge_maps[-1]), count("*")
        )
    components = edges.coalesce(1).mapInArrow(
        _compute_local_components, "id bigint, component bigint"
    )
    if not merge_maps:
        return components
    for merge_map in reversed(merge_maps):
        joined = join_skewed(
            merge_map, components.toDF("target", "component"), ["target"], "left"
        )
        components = joined.select(
            "id", coalesce("component", "target").alias("component")
        )
    components = materialize(components.toDF("id", "label"))
    min_ids = components.groupBy("label").agg(F.min("id").alias("component"))
    return join_skewed(components, min_ids, ["label"], "left").select("id", "component")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashes = [xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")]
    candidates = edges.select(
        explode(array("a", "b")).alias("id"),
        when(hashes[0] < hashes[1], col("a")).otherwise(col("b")).alias("target"),
        least(*hashes).alias("rank"),
    )
    return candidates.groupBy("id").agg(min_by("target", "rank").alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_skewed(
            edges, merge_map.toDF(endpoint, "target"), [endpoint], "left"
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a < b").distinct()


def _compute_local_components(batches):
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = label_components(len(ids), *node_indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component": ids[roots]})
