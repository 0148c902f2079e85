from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col

from clickloom.llm.nearest import VoronoiJoin, _PivotSpace, quantize
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, data, k):
    best_scores: dict[int, dict[int, int]] = {}
    for query_id, query in queries:
        for vec_id, vector in data:
            if vec_id != query_id:
                score, scores = sum(
                    a * b for a, b in zip(query, vector)
                ), best_scores.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    top_k = {
        query_id: sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        for query_id, scores in best_scores.items()
    }
    return sorted(
        (query_id, rank, *hit)
        for query_id, hits in top_k.items()
        for rank, hit in enumerate(hits, 1)
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = np.concatenate([np.eye(4), -np.eye(4)]).astype(int) * 1000
    return list(
        enumerate(
            (
                centroids[rng.integers(8, size=count)] + rng.integers(-9, 9, (count, 4))
            ).tolist()
        )
    )


def test_skewed_clusters_match_brute_force(table, large_tables):
    large_tables()
    data = generate_clustered_vectors(600) + [
        (1000 + i, [1000, 3, 0, 0]) for i in range(300)
    ]
    knn_join = VoronoiJoin(pivots=24, queries_per_task=16, rows_per_task=50)
    result_df = knn_join.search(
        table(VECTORS_SCHEMA, *data[::7]), table(VECTORS_SCHEMA, *data)
    )
    assert sorted(result_df.collect()) == brute_force_knn(data[::7], data, 5)


def test_vectors_with_widely_varying_norms_match_brute_force(table):
    rng = np.random.default_rng(1)
    data = list(
        enumerate(
            (
                rng.integers(-3, 4, (400, 2)) * 10 ** rng.integers(0, 9, (400, 1)) + 1
            ).tolist()
        )
    )
    result_df = VoronoiJoin(k=3, pivots=40, queries_per_task=8).search(
        table(VECTORS_SCHEMA, *data[::5]), table(VECTORS_SCHEMA, *data)
    )
    assert sorted(result_df.collect()) == brute_force_knn(data[::5], data, 3)


def test_distant_cells_are_not_replicated_to_query_groups(table):
    vectors_df = table(VECTORS_SCHEMA, *generate_clustered_vectors(800))
    space = _PivotSpace.around(vectors_df.limit(48).toArrow()["vector"], 4, 1020.0**2)
    assignments_df, routes_df = VoronoiJoin(queries_per_task=50)._plan(
        space, space.place(vectors_df, False), space.place(vectors_df, True)
    )
    assert (
        routes_df.count() < 0.4 * 48 * assignments_df.select("group").distinct().count()
    )


def test_search_handles_edge_cases(table):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [5]),
        (1, [0, 9]),
        (2, []),
        (3, [-1, -1, 7]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            VECTORS_SCHEMA,
            *valid_rows,
            (None, [9, 9]),
            (4, None),
            (5, [1, None]),
            (6, [2**40, 0]),
        )
    )
    assert sorted(
        VoronoiJoin().search(vectors_df, vectors_df).collect()
    ) == brute_force_knn(valid_rows, valid_rows, 5)


def test_empty_queries_or_data_return_no_rows(table):
    vectors_df = table(VECTORS_SCHEMA, (1, [1]))
    empty_df = table(VECTORS_SCHEMA)
    assert (
        VoronoiJoin().search(vectors_df, empty_df).isEmpty()
        and VoronoiJoin().search(empty_df, vectors_df).isEmpty()
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(table):
    vectors_df = table(
        "x array<float>",
        ([0.5, -0.001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    )
    assert [row[0] for row in vectors_df.select(quantize(col("x"))).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]
