"""Tests for HNSW graph search and exact top-k against brute-force search."""

import math

import numpy as np
import pytest

from larderlab.llm import queries, queries_sql
from larderlab.llm.nearest import build_index, search_index
from larderlab.llm.small_world import NO_NODE, Graph
from larderlab.llm.top_k import VerticalShard, exact_top_k
from tests.llm.corpora import assert_matches_sql, make_embeddings_df
from tests.llm.definitions import brute_force_top_k, recall
from tests.support import assert_same_rows

EDGE_CASE_VECTORS = [
    *(
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [5.0, 5.0]),
        (3, [0.0, 2.0]),
    ),
    *((4, None), (5, []), (6, [None, 1.0]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0])),
    *((9, [0.0, 0.0]), (10, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])),
]


def test_graph_is_layered_and_has_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 48))
    query_vectors = rng.normal(size=(50, 48))
    graph = Graph.build(vectors, 16, 64, rng)
    levels = np.diff(graph.offsets) // 16 - 2
    assert 60 < np.count_nonzero(levels) < 200 and (np.diff(levels) <= 0).all()
    for node in range(0, 2000, 37):
        base_neighbours = [
            n for n in graph.neighbours[graph.offsets[node] :][:32] if n != NO_NODE
        ]
        assert (
            node not in base_neighbours
            and len(set(base_neighbours)) == len(base_neighbours) >= 16
        )
    actual, _ = graph.search(query_vectors, 96)
    expected = np.square(query_vectors[:, None] - vectors).sum(axis=2).argsort()[:, :10]
    assert (
        np.mean(
            [np.isin(nearest_ids, row) for nearest_ids, row in zip(expected, actual)]
        )
        > 0.98
    )


def test_merges_shards_and_query_blocks_with_many_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr("larderlab.llm.vectors.QUERY_ROWS", 20)
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, shard_rows=400)
    assert sorted(
        i for row in index_df.select("vec_ids").collect() for i in row[0]
    ) == [*range(1500)]
    actual = sorted(
        search_index(index_df, embeddings_df.filter("vec_id % 25 = 0")).collect()
    )
    expected = brute_force_top_k(
        range(1500), vectors, range(0, 1500, 25), 10, euclidean=True
    )
    assert len(actual) == len(expected) and recall(actual, expected) > 0.99
    assert_same_rows(actual[:10], expected[:10])
    distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-14)


def test_search_has_high_recall_on_sample_embeddings(spark, small_dir):
    embeddings_df = queries.read_table(spark, small_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*embeddings_df.collect()))
    expected = brute_force_top_k(ids, vectors, ids[ids % 100 == 0], 10, euclidean=True)
    assert recall(queries.nearest_vectors(spark, small_dir).collect(), expected) >= 0.98


@pytest.mark.parametrize("euclidean", [False, True])
@pytest.mark.parametrize("spread", [1, 100, 2**27])
def test_pruning_preserves_top_k_and_ties(euclidean, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (600, 13))
    vectors[5::4], vectors[2] = vectors[1], 0
    shard = VerticalShard(np.arange(600), vectors, euclidean)
    expected = brute_force_top_k(range(600), vectors, range(20), 5, euclidean)
    assert list(zip(*shard.top(np.arange(20), vectors[:20], 5))) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert len(shard.survivors(vectors[3:4], 5)[0]) < 200


@pytest.mark.parametrize(("kind", "euclidean"), [("int", False), ("double", True)])
def test_sharded_exact_search_matches_brute_force(spark, kind, euclidean):
    vectors = np.random.default_rng(2).integers(-2, 3, (500, 6))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()), kind)
    result_df = exact_top_k(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        7,
        euclidean,
        shard_rows=100,
    )
    expected = brute_force_top_k(range(500), vectors, range(0, 500, 10), 7, euclidean)
    assert_same_rows(result_df.collect(), expected)


def test_search_handles_edge_case_vectors(spark):
    embeddings_df = make_embeddings_df(spark, EDGE_CASE_VECTORS)
    valid_vectors = np.array([[1.0, 0.0], [0.0, 2.0], [0.0, 2.0], [0.0, 0.0]])
    expected_nearest = brute_force_top_k(
        [1, 2, 3], valid_vectors[:3], [1, 2, 3], 10, euclidean=True
    )
    assert_same_rows(
        search_index(build_index(embeddings_df), embeddings_df).collect(),
        expected_nearest,
    )
    expected_top_k = brute_force_top_k(
        [1, 2, 3, 9], valid_vectors, [1, 2, 3, 9], 10, euclidean=False
    )
    assert_same_rows(
        exact_top_k(embeddings_df, embeddings_df, 10).collect(), expected_top_k
    )


def test_empty_input_returns_no_matches(spark):
    empty_df = make_embeddings_df(spark, [])
    embeddings_df = make_embeddings_df(spark, EDGE_CASE_VECTORS)
    assert search_index(build_index(empty_df), embeddings_df).isEmpty()
    assert exact_top_k(embeddings_df, empty_df, 3).isEmpty()


def test_sample_embeddings_match_reference_sql(spark, small_dir):
    result_df = queries.top_inner_products(spark, small_dir)
    assert_matches_sql(
        result_df, small_dir, "embeddings", queries_sql.TOP_INNER_PRODUCTS
    )
