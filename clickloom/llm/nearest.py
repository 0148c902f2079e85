"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi 2012).

Vectors are augmented with an extra dimension that gives all data vectors the same norm and is 0 for queries. The
nearest vectors are then those with the highest inner product, so the triangle inequality can be used for pruning:

1. Assign query and data vectors to the cell of their nearest pivot, and collect statistics for each cell.
2. Use the statistics to bound the k-th neighbour distance of any query in a cell, and group neighbouring cells.
3. Replicate each data vector only to the groups whose distance bound it may fall within.
4. In each task, score part of a group's queries against a slice of its data, pruning cells that cannot reach the top k.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.arrays import run_start_mask
from clickloom.llm.tasks import broadcast_if_small
from clickloom.runtime import (
    Batches,
    checkpoint,
    map_batches,
    scratch_space,
    create_small_dataframe,
    store,
    shuffle_partition_count,
)

_NO_SCORE = np.iinfo(np.int64).min
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score long"
_TASK_KEY = ["group", "part", "slice"]
# Bounds are widened by this fraction of the largest vector norm, which far exceeds their rounding error.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 1024


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per element, or null if the vector is null or has a null or non-finite element."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class VoronoiJoin:
    """Finds the top ``k`` inner products per query. Other attributes tune performance without affecting the result."""

    k: int = 5
    pivots: int = 128
    queries_per_task: int = 2048
    rows_per_task: int = 65536

    def __post_init__(self) -> None:
        if min(self.k, self.pivots, self.queries_per_task, self.rows_per_task) < 1:
            raise ValueError(f"all sizes must be at least 1: {self}")

    def search(self, queries: DataFrame, data: DataFrame) -> DataFrame:
        """Return query_id, rank (1-based), vec_id and score, given inputs with ``vec_id`` and an integer ``vector``.

        Ties go to the smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all
        are returned. An id with several vectors appears once, with its best score. Short vectors are zero-padded. Rows
        are skipped if they have a null id, vector or element, or a norm of 2^31 or more, where scores could overflow.
        """
        spark = data.sparkSession
        queries = _filter_valid_vectors(queries)
        data = _filter_valid_vectors(data)
        with scratch_space(spark):
            pivots = (
                data.orderBy(xxhash64("vec_id", "vector"))
                .limit(self.pivots)
                .toArrow()["vector"]
            )
            if not len(pivots):
                return _rank_neighbours(
                    create_small_dataframe(spark, [], _NEIGHBOUR_SCHEMA), self.k
                )
            space = _PivotSpace.around(
                pivots,
                *data.union(queries)
                .agg(F.max(size("vector")), F.max(_squared_norm()))
                .first(),
            )
            queries, data = space.place(queries, lifted=False), space.place(
                data, lifted=True
            )
            query_routes, data_routes = self._plan(space, queries, data)

            row_hash = xxhash64("vec_id", "vector")
            task_queries = queries.join(query_routes, "cell").withColumn(
                "part", pmod(row_hash, "parts")
            )
            task_queries = task_queries.withColumn(
                "slice", _explode_range("slices")
            ).select(*_TASK_KEY, "vec_id", "vector")
            task_data = (
                data.join(data_routes, "cell")
                .where("distance >= bound")
                .withColumn("slice", pmod(row_hash, "slices"))
            )
            task_data = task_data.withColumn("part", _explode_range("parts")).select(
                *_TASK_KEY, *data.columns
            )
            task_queries, task_data = (
                df.repartition(shuffle_partition_count(spark), *_TASK_KEY).groupBy(
                    *_TASK_KEY
                )
                for df in (task_queries, task_data)
            )
            candidates = task_queries.cogroup(task_data).applyInArrow(
                lambda query_table, data_table: _search_slice(
                    space, self.k, query_table, data_table
                ),
                _NEIGHBOUR_SCHEMA,
            )
            return checkpoint(_rank_neighbours(candidates, self.k))

    def _plan(
        self, space: _PivotSpace, queries: DataFrame, data: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return routing tables: the group of each query cell, and the minimum pivot distance per data cell and group."""
        query_stats = _collect_cell_stats(queries)
        data_stats = _collect_cell_stats(data)
        # Take k + 1 vectors per cell, since one of them may be the query itself.
        is_near_pivot = (
            row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
            <= self.k + 1
        )
        seed_candidates = (
            data.select("cell", "vec_id", "distance", is_near_pivot.alias("central"))
            .where("central")
            .toPandas()
        )
        seed_candidates = seed_candidates.drop_duplicates("vec_id")

        pivot_distances = space.distances(space.pivots[query_stats["cell"]])
        radius = query_stats[["radius"]].to_numpy()
        seed_bounds = np.sort(
            pivot_distances[:, seed_candidates["cell"]]
            + seed_candidates["distance"].to_numpy()
        )
        kth_distance = radius + (
            seed_bounds[:, [self.k]] if len(seed_candidates) > self.k else np.inf
        )
        lower_bounds = (
            pivot_distances[:, data_stats["cell"]] - radius - kth_distance - space.slack
        )

        query_routes, data_routes = [], []
        groups = _group_cells(
            pivot_distances[:, query_stats["cell"]],
            query_stats["count"].to_numpy(),
            self.queries_per_task,
        )
        for group, members in enumerate(groups):
            candidate_cells = data_stats.assign(
                bound=lower_bounds[members].min(axis=0)
            ).query("radius >= bound")
            n_parts = -(
                -int(query_stats["count"][members].sum()) // self.queries_per_task
            )
            min_slices = shuffle_partition_count(data.sparkSession) // (
                n_parts * len(groups)
            )
            n_slices = max(
                -(-int(candidate_cells["count"].sum()) // self.rows_per_task),
                min_slices,
            )
            query_routes += [
                (cell, group, n_parts, n_slices)
                for cell in query_stats["cell"][members]
            ]
            data_routes += [
                (cell, group, n_parts, n_slices, bound)
                for cell, bound in zip(
                    candidate_cells["cell"], candidate_cells["bound"]
                )
            ]
        schema = "cell long, group long, parts long, slices long"
        return (
            broadcast_if_small(
                create_small_dataframe(data.sparkSession, query_routes, schema)
            ),
            broadcast_if_small(
                create_small_dataframe(
                    data.sparkSession, data_routes, f"{schema}, bound double"
                )
            ),
        )


@dataclass(frozen=True)
class _PivotSpace:
    """The augmented pivots and the squared norm shared by all augmented data vectors."""

    pivots: np.ndarray
    square: float

    @classmethod
    def around(
        cls, pivots: pa.ChunkedArray, n_dims: int, max_squared_norm: float
    ) -> _PivotSpace:
        return cls(
            np.unique(
                _augment_vectors(
                    _to_matrix(pivots.combine_chunks(), n_dims), max_squared_norm
                ),
                axis=0,
            ),
            max_squared_norm,
        )

    @property
    def slack(self) -> float:
        return _TOLERANCE * self.square**0.5

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        return _to_matrix(vectors, self.pivots.shape[1] - 1)

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared_distances = (
            (points**2).sum(axis=1, keepdims=True)
            - 2 * points @ self.pivots.T
            + (self.pivots**2).sum(axis=1)
        )
        return np.sqrt(squared_distances.clip(0))

    def place(self, df: DataFrame, lifted: bool) -> DataFrame:
        """Deduplicate the rows and add each one's Voronoi ``cell`` and ``distance`` to that cell's pivot."""
        schema = "vec_id long, vector array<long>, cell long, distance double"
        return store(
            map_batches(
                df.distinct(),
                partial(self._place, self.square if lifted else 0),
                schema,
            ),
            "cells",
        )

    def _place(self, target_squared_norm: float, batches: Batches) -> Batches:
        for batch in batches:
            distances = self.distances(
                _augment_vectors(self.matrix(batch["vector"]), target_squared_norm)
            )
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))


def _search_slice(
    space: _PivotSpace, k: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` in one data slice. Use float64 only where scores are exact, i.e. below 2^53."""
    data = data.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    dtype = np.float64 if space.square < 2.0**52 else np.int64
    query_matrix, data_matrix = (
        space.matrix(table["vector"].combine_chunks()).astype(dtype)
        for table in (queries, data)
    )
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    cells = data["cell"].to_numpy()
    starts = np.flatnonzero(
        run_start_mask(cells) | (np.arange(len(data_ids)) % _ROWS_PER_BATCH == 0)
    )
    stops = np.append(starts[1:], len(data_ids))
    radii = np.maximum.reduceat(data["distance"].to_numpy(), starts)
    query_norms = np.linalg.norm(query_matrix, axis=1, keepdims=True)
    upper_bounds = query_matrix @ space.pivots[cells[starts], :-1].T + query_norms * (
        radii + space.slack
    )

    best_scores, best_ids = np.full((2, len(query_matrix), k), _NO_SCORE)
    for block in np.argsort(-upper_bounds.sum(axis=0)):
        rows = slice(starts[block], stops[block])
        active_queries = np.flatnonzero(upper_bounds[:, block] >= best_scores[:, -1])
        scores = (query_matrix[active_queries] @ data_matrix[rows].T).astype(np.int64)
        can_improve = scores.max(axis=1) >= best_scores[active_queries, -1]
        active_queries = active_queries[can_improve]
        scores = scores[can_improve]
        scores[query_ids[active_queries, None] == data_ids[rows]] = _NO_SCORE
        candidate_ids = np.hstack(
            [best_ids[active_queries], np.broadcast_to(data_ids[rows], scores.shape)]
        )
        best_scores[active_queries], best_ids[active_queries] = _select_top_k(
            np.hstack([best_scores[active_queries], scores]), candidate_ids, k
        )
    query_idx, rank = np.nonzero(best_scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": best_ids[query_idx, rank],
            "score": best_scores[query_idx, rank],
        }
    )


def _select_top_k(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` highest scores of each row and their distinct ids, breaking ties by smaller id."""
    top_k = np.empty((2, len(scores), k), np.int64)
    for rank in range(k):
        best_scores = scores.max(axis=1, keepdims=True)
        best_ids = np.where(scores == best_scores, ids, np.iinfo(np.int64).max).min(
            axis=1, keepdims=True
        )
        top_k[:, :, rank] = best_scores[:, 0], best_ids[:, 0]
        scores[ids == best_ids] = _NO_SCORE
    return top_k


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Greedily group the largest unassigned cell with its nearest unassigned cells while their queries fit one task."""
    unassigned, groups = np.arange(len(counts)), []
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(
                pivot_distances[unassigned[counts[unassigned].argmax()], unassigned],
                kind="stable",
            )
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[unassigned]), capacity, "right")
        )
        groups.append(unassigned[:group_size])
        unassigned = unassigned[group_size:]
    return groups


def _collect_cell_stats(df: DataFrame) -> pd.DataFrame:
    cell_stats = df.groupBy("cell").agg(
        count("*").alias("count"), F.max("distance").alias("radius")
    )
    return cell_stats.toArrow().sort_by("cell").to_pandas()


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.where(col("vec_id").isNotNull() & (_squared_norm() < 2.0**62))


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _augment_vectors(matrix: np.ndarray, target_squared_norm: float) -> np.ndarray:
    """Append a dimension that raises each vector's squared norm to ``target_squared_norm`` if it is lower."""
    points = matrix.astype(np.float64)
    return np.column_stack(
        [points, np.sqrt((target_squared_norm - (points**2).sum(axis=1)).clip(0))]
    )
