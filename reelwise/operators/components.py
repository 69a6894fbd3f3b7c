"""Connected components of the rating graph. Collaborative filtering cannot learn across components."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.assembly import union_with_label
from reelwise.operators.joins import Lookup, join_lookup
from reelwise.scratch import materialize, materialize_as_parquet

ARROW_BATCHES_PER_CHUNK = 200


def rating_components(pairs: DataFrame) -> DataFrame:
    """Return each user and movie with its component, identified by its smallest user id, and the component's sizes.

    Each user is first contracted into one of their movies, the *anchor*. This leaves a movie-only
    graph, so the ratings are scanned a fixed number of times and only the small graph is iterated on.
    """
    anchors = Lookup(pairs.groupBy("user_id").agg(F.min("movie_id").alias("node")))
    edges = anchors.join(pairs, "user_id").select(
        F.col("movie_id").alias("node"), F.col("node").alias("neighbour")
    )
    labels = Lookup(connected_components(edges))

    users = labels.join(anchors.rows, "node").select(
        F.col("user_id").alias("id"), "label"
    )
    nodes = union_with_label(
        "kind",
        {
            "user": users,
            "movie": labels.rows.select(F.col("node").alias("id"), "label"),
        },
    )
    is_user = F.col("kind") == "user"
    components = nodes.groupBy("label").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component"),
        F.count_if(is_user).alias("component_users"),
        F.count_if(~is_user).alias("component_movies"),
    )
    return join_lookup(nodes, components, "label").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` of the undirected edges (`node`, `neighbour`).

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration relabels every node
    to the reachable node with the smallest hash, which merges at least a constant fraction of the nodes.
    Even a long chain therefore needs only a logarithmic number of iterations. Reachability is computed
    within each chunk of edges, so a well-connected graph converges in one or two iterations.
    """
    edges = materialize(edges.select("node", "neighbour").distinct())
    nodes = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    labels = nodes.withColumn("original", F.col("node"))

    for iteration in count():
        if edges.isEmpty():
            break
        representatives = Lookup(_choose_representatives(edges, iteration))
        labels = materialize(_relabel_nodes(labels, representatives))
        edges = _relabel_nodes(
            _reverse_edges(_relabel_nodes(edges, representatives)), representatives
        )
        edges = materialize_as_parquet(
            edges.filter(F.col("node") != F.col("neighbour")).distinct()
        )
    return labels.select(F.col("original").alias("node"), F.col("node").alias("label"))


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    hashed = edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(iteration), endpoint)
            for endpoint in ("node", "neighbour")
        }
    )
    candidates = hashed.mapInArrow(
        _propose_representatives, "node bigint, name bigint, hash bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("name", "hash").alias("new_name"))


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the connected node with the smallest hash."""
    for chunk in batched(batches, ARROW_BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["node"], edges["neighbour"]])
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hashes = np.concatenate([edges["node_hash"], edges["neighbour_hash"]])[
            first_indices
        ]

        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[inverse_indices].reshape(2, -1)
        root_indices = hash_order[find_component_roots(src, dst, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes[hash_order],
                "name": nodes[root_indices],
                "hash": hashes[root_indices],
            }
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run union-find on `range(num_nodes)`, attaching larger roots to smaller ones and compressing paths."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _relabel_nodes(df: DataFrame, representatives: Lookup) -> DataFrame:
    return (
        representatives.join(df, "node", "left")
        .withColumn("node", F.coalesce("new_name", "node"))
        .drop("new_name")
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
