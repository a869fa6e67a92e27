"""Test near-duplicate clustering against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from formhouse.llm import queries
from formhouse.llm.near_duplicates import (
    SimilarityConfig,
    _regroup_by_table_key,
    drop_near_duplicates,
    find_near_duplicates,
)
from formhouse.llm.tiles import find_similarity_components
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows, words_of


def shingles(text, width):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, config):
    docs = [(row[0], shingles(row[1], config.shingle_words)) for row in rows]
    component = {doc_id: doc_id for doc_id, _ in docs}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in docs
        if doc_id is not None and shingle_set
    ]
    candidates.sort(key=lambda row: len(row[1]))
    for (a, small), (b, large) in combinations(candidates, 2):
        if (
            100 * len(small) >= config.percent * len(large)
            and component[a] != component[b]
        ):
            overlap = len(small & large)
            if 100 * overlap >= config.percent * (len(small) + len(large) - overlap):
                low, high = sorted((component[a], component[b]))
                component = {
                    key: low if root == high else root
                    for key, root in component.items()
                }
    return Counter(
        (key, len(shingle_set), component[key], component[key] == key)
        for key, shingle_set in docs
    )


def replace_random_words(rng, words, num_edits):
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    result = queries.near_duplicate_components(spark, sample_dir).collect()
    assert Counter(map(tuple, result)) == brute_force_clusters(
        rows, SimilarityConfig(3, 85)
    )


def test_large_clusters_chains_near_misses_and_edge_cases_match_brute_force(spark):
    rng = Random(4)
    original, near_miss_base, passage, chain_doc = (
        [f"{prefix}{n}" for n in range(100)] for prefix in "wxyz"
    )
    texts = [replace_random_words(rng, original, rng.randint(0, 2)) for _ in range(120)]
    near_misses = [replace_random_words(rng, near_miss_base, 3) for _ in range(60)]
    texts += near_misses + [
        replace_random_words(rng, words, 1) for words in near_misses[::3]
    ]
    texts += [passage + replace_random_words(rng, passage[:30], 30) for _ in range(40)]
    texts += [chain_doc := replace_random_words(rng, chain_doc, 2) for _ in range(40)]
    # Sets of 17 and 20 shingles are exactly at the Jaccard threshold; 16 and 19 are just below.
    boundary_cases = (("p", 19), ("p", 22), ("q", 18), ("q", 21))
    texts += [
        [f"{prefix}{n}" for n in range(length)] for prefix, length in boundary_cases
    ]
    ids = rng.sample(range(100, 10_000), len(texts))
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(words), "a") for doc_id, words in zip(ids, texts)
    ]

    result = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(3, 85), block_members=16
    ).collect()
    assert Counter(map(tuple, result)) == brute_force_clusters(
        rows, SimilarityConfig(3, 85)
    )
    assert sum(row.kept for row in result if row.doc_id in ids[-4:]) == 3


def test_large_bucket_is_connected_in_small_tiles_at_linear_cost(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def match_all(payloads):
        assert len(payloads) < 200
        rows_compared.add(len(payloads))
        return np.ones((len(payloads), len(payloads)), bool)

    bucket_df = spark.range(5_000).selectExpr("0L AS group", "id", "'same' AS payload")
    members = find_similarity_components(
        bucket_df, match_all, block_members=64
    ).collect()
    assert len(members) == 5_000 and len({member.component for member in members}) == 1
    assert rows_compared.value < 3 * 5_000


def test_pairs_sharing_only_skewed_half_keys_are_matched_by_table_key(spark):
    def match_equal(payloads):
        values = payloads.to_numpy(zero_copy_only=False)
        return values[:, None] == values

    pairs_df = spark.range(600).selectExpr(
        "explode(array(id DIV 2 % 3, 3 + id DIV 2 % 5)) AS group",
        "id",
        "string(id DIV 2) payload",
    )
    components = dict(
        find_similarity_components(
            pairs_df, match_equal, 16, _regroup_by_table_key
        ).collect()
    )
    assert len(set(components.values())) == 300 and all(
        components[n] == components[n ^ 1] for n in range(600)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "Same text", "a"),
        (1, "same  TEXT", "b"),
        (1, "same  TEXT", "b"),
        (3, None, "a"),
    ]
    corpus_df = documents(spark, [*rows, (4, None, "a"), (None, "same text", "a")])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
    ]


def test_empty_corpus_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_half_key_pairs_need_fewer_minhashes_than_independent_tables():
    num_half_keys = SimilarityConfig(5, 80).half_keys()
    num_tables = num_half_keys * (num_half_keys - 1) // 2
    p_match = 0.8**3
    assert (1 - p_match) ** num_half_keys + num_half_keys * p_match * (1 - p_match) ** (
        num_half_keys - 1
    ) < 1e-6
    assert 3 * num_half_keys < 6 * num_tables / 20
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
