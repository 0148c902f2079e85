"""Connected components of a document graph, given as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickloom.runtime import Batches, checkpoint, map_batches

EDGE_SCHEMA = "doc_id long, component_id long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``doc_id`` in an edge list with the smallest id in its component, as ``component_id``.

    The root (smallest id) of each component has no row of its own in the result.

    In each iteration, every task contracts its partition of the edges into stars. Each document then keeps its smallest
    parent, links its other parents to that one, and advances to its grandparent (pointer jumping). Edges are
    partitioned evenly and parents are found by partial aggregation, so no task has to hold an entire component.
    """
    edges_df = checkpoint(edges_df.toDF("doc_id", "component_id"))
    while True:
        num_tasks = 1 + edges_df.count() // links_per_task
        stars_df = checkpoint(
            map_batches(
                edges_df.select("doc_id", "component_id").repartition(num_tasks),
                _contract_edges,
                EDGE_SCHEMA,
            )
        )
        if num_tasks == 1:
            return stars_df
        parents_df = checkpoint(
            stars_df.groupBy("doc_id").agg(F.min("component_id").alias("parent"))
        )
        other_parents_df = stars_df.join(parents_df, "doc_id").where(
            "component_id != parent"
        )
        relinked_df = other_parents_df.select(
            "component_id", "parent", lit(True)
        ).distinct()
        grandparents_df = parents_df.join(
            parents_df.toDF("parent", "grandparent"), "parent", "left"
        )
        shortcuts_df = grandparents_df.select(
            "doc_id", coalesce("grandparent", "parent"), col("grandparent").isNotNull()
        )
        edges_df = checkpoint(
            shortcuts_df.union(relinked_df).toDF("doc_id", "component_id", "changed")
        )
        if edges_df.where("changed").isEmpty():
            return edges_df.drop("changed")


def find_local_components(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Compute :func:`connected_components` in memory for the edges of a single task."""
    ids, endpoints = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    non_root_mask = parent != np.arange(len(ids))
    return pa.record_batch(
        {"doc_id": ids[non_root_mask], "component_id": ids[parent[non_root_mask]]}
    )


def _contract_edges(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        yield find_local_components(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
        )
