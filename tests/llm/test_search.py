"""Test top-k search against a brute-force reference that scores every pair."""

import math

import numpy as np
import pytest

from formhouse.llm import queries, search
from formhouse.llm.mtree import MTree
from formhouse.llm.search import quantize, search_top_inner_products
from tests.llm.corpus import read_sample_rows
from tests.support import make_dataframe

EMBEDDING_COLUMNS = {
    "vec_id": "bigint",
    "embedding": "array<double>",
    "score": "string",
}


def brute_force_top_k(query_vectors, corpus_vectors, k):
    for query_id, query in query_vectors.items():
        candidates = [item for item in corpus_vectors.items() if item[0] != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        for rank, (score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -score


def clustered(random, count):
    centroids = random.integers(-1_000, 1_000, (40, 8))
    return centroids[random.integers(0, 40, count)] + random.integers(
        -20, 20, (count, 8)
    )


@pytest.mark.parametrize(
    "make",
    [
        clustered,
        lambda random, count: random.integers(-1, 2, (count, 3)),
        lambda random, count: np.zeros((count, 4), np.int64),
        lambda random, count: 2**29 + random.integers(-2, 3, (count, 4)),
    ],
    ids=["clusters", "ties", "copies", "beyond_floats"],
)
def test_mtree_returns_exact_top_k(make):
    random = np.random.default_rng(1)
    vectors = make(random, 600)
    ids = random.permutation(600) - 300
    corpus_vectors = dict(zip(ids.tolist(), vectors.tolist()))
    tree = MTree(ids, vectors, page_size=4)
    for batch in (slice(0, 1), slice(1, 30)):
        scores, neighbor_ids = tree.search(vectors[batch], 7, ids[batch])
        expected = brute_force_top_k(
            {key: corpus_vectors[key] for key in ids[batch].tolist()}, corpus_vectors, 7
        )
        assert list(zip(neighbor_ids.flat, scores.flat)) == [
            row[2:] for row in expected
        ]


def test_mtree_prunes_most_comparisons_on_clustered_vectors():
    vectors = clustered(np.random.default_rng(2), 20_000)
    tree = MTree(np.arange(20_000), vectors)
    tree.search(vectors[:200], 5)
    assert tree.comparisons < 0.15 * 200 * 20_000


def test_clustered_search_prunes_shards_without_losing_recall(spark, monkeypatch):
    corpus_vectors = dict(
        enumerate(clustered(np.random.default_rng(4), 4_000).tolist())
    )
    vectors = make_dataframe(
        spark, corpus_vectors.items(), {"vec_id": "bigint", "vector": "array<bigint>"}
    )
    original_search = search._ShardedIndex.search
    probe_counts = []

    def search_spy(index, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(index, probes_df, *args)

    monkeypatch.setattr(search._ShardedIndex, "search", search_spy)
    actual = search_top_inner_products(
        vectors.filter("vec_id < 50"), vectors, 3, shard_vectors=40
    ).collect()
    assert sorted(actual) == sorted(
        brute_force_top_k(dict(list(corpus_vectors.items())[:50]), corpus_vectors, 3)
    )
    assert sum(probe_counts) < 0.15 * 50 * 200


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    corpus_vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in corpus_vectors.items() if vec_id % 50 == 0
    }
    result = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_top_k(query_vectors, corpus_vectors, 5)
    )


def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(spark):
    random = np.random.default_rng(3)
    valid_vectors = {n: random.uniform(-2, 2, n % 4).tolist() for n in range(60)}
    valid_vectors |= dict.fromkeys(range(60, 90), [1.5, -0.25, 1.0])
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
        [1e300],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 100),
        (None, [9.0]),
        (61, valid_vectors[61]),
    ]
    vectors = quantize(make_dataframe(spark, rows, EMBEDDING_COLUMNS), scale=2)
    result = search_top_inner_products(
        vectors, vectors, 4, shard_vectors=20, block_queries=40
    )

    quantized = {
        vec_id: [math.floor(2 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force_top_k(quantized, quantized, 4)
    )


@pytest.mark.parametrize(
    ("rows", "exclude_self", "expected"),
    [([], True, []), ([(0, [3.0])], True, []), ([(0, [3.0])], False, [(0, 1, 0, 9)])],
)
def test_handles_fewer_than_k_candidates(spark, rows, exclude_self, expected):
    vectors = quantize(make_dataframe(spark, rows, EMBEDDING_COLUMNS), scale=1)
    assert (
        search_top_inner_products(vectors, vectors, 5, exclude_self).collect()
        == expected
    )
