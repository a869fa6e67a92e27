"""Test sequence packing against exhaustive search and by reconstructing the input documents."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest

from formhouse.llm import queries
from formhouse.llm.packing import (
    MAX_PADDING_RATIO,
    solve_subset_sum,
    compute_packing_layout,
    generate_minimum_slack_patterns,
    pack_documents,
    assign_piece_positions,
)
from tests.llm.corpus import (
    checksum,
    documents,
    encode_text,
    make_edge_case_rows,
    read_sample_rows,
)


def pattern_token_count(pattern):
    return sum(length * count for length, count in pattern.items())


def validated_sequence_lengths(pieces):
    """Assert that sequence ids and offsets are contiguous, and return each sequence's length."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(sequences[piece.sequence_id])
        sequences[piece.sequence_id].append(piece.length)
    assert sorted(sequences) == list(range(len(sequences)))
    return [sum(sequences[sequence_id]) for sequence_id in sorted(sequences)]


def test_subset_sum_matches_exhaustive_search():
    rng = Random(7)
    for _ in range(300):
        available = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randint(0, 90)
        choices = product(*[range(count + 1) for count in available.values()])
        sums = [pattern_token_count(dict(zip(available, choice))) for choice in choices]
        solution = solve_subset_sum(available, capacity)
        assert pattern_token_count(solution) == max(
            total for total in sums if total <= capacity
        )
        assert solution <= Counter(available)


def test_minimum_slack_finds_exact_packing_that_best_fit_misses():
    assert list(generate_minimum_slack_patterns({4: 2, 3: 4}, 10)) == [
        ({4: 1, 3: 2}, 2)
    ]


def test_plan_for_trillions_of_pieces_is_compact_and_uses_each_once():
    rng = Random(8)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 257)}
    patterns = list(generate_minimum_slack_patterns(histogram, 256))
    used_counts = Counter()
    for pattern, num_sequences in patterns:
        assert pattern_token_count(pattern) <= 256
        used_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert used_counts == histogram and len(patterns) <= 4 * 256


def test_sample_tokens_are_packed_exactly_once_within_padding_limit(spark, sample_dir):
    tokens_by_doc = {
        row["doc_id"]: encode_text(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sizes = validated_sequence_lengths(pieces)
    assert max(sizes) == 1_024 and sum(sizes) > 0.99 * 1_024 * len(sizes)
    assert sum(1_024 - size for size in sizes[:-1]) <= MAX_PADDING_RATIO * sum(sizes)


def test_edge_case_sequences_contain_token_ids_followed_by_padding(spark):
    actual = Counter()
    for sequence in pack_documents(
        documents(spark, make_edge_case_rows()), 64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == 64 and not any(ids[sequence.n_tokens :])
        ends = list(accumulate(piece.length for piece in sequence.pieces))
        assert [piece.offset for piece in sequence.pieces] == [0, *ends[:-1]]
        for piece, end in zip(sequence.pieces, ends):
            indexed_tokens = enumerate(ids[piece.offset : end], piece.start)
            actual.update((piece.doc_id, *entry) for entry in indexed_tokens)
    assert actual == Counter(
        (row[0], *entry)
        for row in make_edge_case_rows()
        for entry in enumerate(encode_text(row[1]))
    )


def test_piece_positions_are_deterministic_with_skewed_lengths(spark):
    columns = "id AS doc_id", "0 AS start", "if(id < 1000, 4, 3) AS length"
    pieces_df = spark.range(3_000).selectExpr(*columns)
    first, second = (
        assign_piece_positions(pieces_df.repartition(n), 10).collect() for n in (2, 7)
    )
    assert (
        sorted(first) == sorted(second)
        and validated_sequence_lengths(first) == [10] * 1_000
    )
    with pytest.raises(ValueError):
        assign_piece_positions(pieces_df, 3)


def test_splits_documents_to_fill_gaps_when_no_short_pieces_exist(spark):
    texts = {doc_id: " a" * (36 + doc_id % 3) + f" {doc_id}" for doc_id in range(40)}
    rows = [(doc_id, text, "a") for doc_id, text in texts.items()]
    rows += [rows[0]] * 20 + [(None, texts[1], "a"), (None, texts[4], "a")] * 5
    corpus_df = documents(spark, rows)

    pieces = compute_packing_layout(corpus_df, 64).collect()
    assert set(validated_sequence_lengths(pieces)[:-1]) == {64}
    covered = Counter()
    for piece in pieces:
        span = range(piece.start, piece.start + piece.length)
        encodings = [
            encode_text(text) for doc_id, text, _ in rows if doc_id == piece.doc_id
        ]
        assert piece.ids_crc32 in {
            checksum(ids[span.start : span.stop]) for ids in encodings
        }
        covered.update((piece.doc_id, position) for position in span)
    assert covered == Counter(
        (row[0], position)
        for row in rows
        for position in range(len(encode_text(row[1])))
    )

    sequences = {
        row.sequence_id: row.ids for row in pack_documents(corpus_df, 64).collect()
    }
    for piece in (piece for piece in pieces if piece.doc_id is not None):
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        assert piece.ids_crc32 == checksum(
            ids[piece.offset : piece.offset + piece.length]
        )

    assert compute_packing_layout(corpus_df, 64, max_padding=1.0).count() == len(rows)


def test_empty_corpus_returns_no_sequences(spark):
    assert compute_packing_layout(documents(spark, []), 64).isEmpty()
    assert pack_documents(documents(spark, []), 64).isEmpty()
