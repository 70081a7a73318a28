"""Test sharded HNSW nearest-neighbour search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from pricepanel.llm.neighbours import HnswConfig, build_index, find_nearest_neighbours
from pricepanel.llm.routing import Router
from tests.llm.corpus import table

SCHEMA = "vec_id bigint, embedding array<float>"


def make_point_cloud(shape: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 32))
    if shape == "uneven lengths":
        points *= rng.lognormal(size=(3000, 1))
    if shape == "copies":
        points[::3] = points[0]
        points[1::3] = points[1] + 0.02 * points[1::3]
    return points.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("shape", ["round", "uneven lengths", "copies"])
def test_recall_and_exact_scores_across_shards_and_blocks(spark, shape):
    points = make_point_cloud(shape)
    vectors_df = table(spark, list(enumerate(points.tolist())), SCHEMA)
    config = HnswConfig(shard_rows=1500, block_rows=50, search_width=64)
    index_df = build_index(vectors_df, config)
    assert index_df.select(explode("ids")).distinct().count() == len(points)

    queries_df = vectors_df.filter("vec_id % 20 = 0")
    neighbours = sorted(
        find_nearest_neighbours(index_df, queries_df, 10, config).collect()
    )
    assert [row[:2] for row in neighbours] == [
        (q, n + 1) for q in range(0, 3000, 20) for n in range(10)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    hits = 0
    for query_id in range(0, 3000, 20):
        scores = (points * points[query_id]).sum(axis=1)
        true_neighbours = [
            i for i in np.argsort(-scores, kind="stable")[:11] if i != query_id
        ][:10]
        query_results = [row for row in neighbours if row.query_id == query_id]
        assert [row.score for row in query_results] == pytest.approx(
            scores[[r.vec_id for r in query_results]], 1e-12
        )
        hits += len({row.vec_id for row in query_results} & set(true_neighbours))
    assert hits >= 0.95 * len(neighbours)


def test_query_probes_few_shards_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
    points = (points + 0.4 * rng.normal(size=points.shape)).astype(np.float32)
    vectors_df = table(spark, list(enumerate(points.tolist())), SCHEMA)
    config = HnswConfig(shard_rows=150)
    index_df = build_index(vectors_df, config)
    original_route = Router.route
    probe_counts = []

    def record_probe_count(router, vector, count):
        probe_counts.append(count)
        return original_route(router, vector, count)

    monkeypatch.setattr(Router, "route", record_probe_count)
    neighbours = find_nearest_neighbours(
        index_df, vectors_df.filter("vec_id % 20 = 0"), 20, config
    ).collect()
    assert probe_counts[0] <= 4 and index_df.select("cell").distinct().count() >= 40
    scores = points[::20] @ points.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true_neighbours = np.argsort(-scores)[:, :20]
    assert (
        sum(row.vec_id in true_neighbours[row.query_id // 20] for row in neighbours)
        >= 0.95 * true_neighbours.size
    )


def test_handles_edge_cases_duplicate_rows_ties_and_column_conflicts(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *[
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (5, [2.0, 1.0]),
            (4, [2.0, -1.0]),
            (3, [2.0, 1.0]),
        ],
        *[
            (6, [-(2.0**120), 0.0]),
            (7, [1.0, 1.0, 1.0]),
            (None, [9.0, 0.0]),
            (4, [8.0, 8.0]),
        ],
        *enumerate(invalid_vectors, start=10),
    ]
    conflicting_columns = dict.fromkeys(["id", "shard", "score", "rank"], lit("mine"))
    vectors_df = table(spark, rows, SCHEMA).withColumns(conflicting_columns)
    neighbours = sorted(
        find_nearest_neighbours(build_index(vectors_df), vectors_df, 20).collect()
    )
    assert neighbours[:4] == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 5, 2.0),
        (1, 4, 6, -(2.0**120)),
    ]
    assert [row.query_id for row in neighbours] == sorted([1, 3, 4, 5, 6] * 4)


def test_handles_empty_and_single_row_input(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], SCHEMA)
    assert (
        find_nearest_neighbours(build_index(empty_df), single_row_df, 5).collect() == []
    )
    index_df = build_index(single_row_df)
    assert find_nearest_neighbours(index_df, empty_df, 5).collect() == []
    assert find_nearest_neighbours(
        index_df, single_row_df, 5, skip_own_id=False
    ).collect() == [(1, 1, 1, 1.0)]
