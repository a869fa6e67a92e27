"""Lossless round-trip tests for the range coder and token files."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from formhouse.llm import queries
from formhouse.llm.range_coder import MAX_VOCAB_SIZE, decode, encode
from formhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    checksum,
    documents,
    encode_text,
    make_edge_case_rows,
    read_sample_rows,
)


def bits_per_id(ids, vocab_size):
    encoded = encode(ids, vocab_size)
    assert np.array_equal(decode(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize("vocabulary", [1, 2, 256, 50_257, 65_536, MAX_VOCAB_SIZE])
@pytest.mark.parametrize("count", [1, 2, 513, 40_000])
def test_token_ids_round_trip(vocabulary, count):
    random = np.random.default_rng(count)
    uniform_ids = random.integers(0, vocabulary, count)
    # Rare ids in a highly skewed distribution produce the narrowest intervals and longest carries.
    for ids in (
        uniform_ids,
        np.where(random.random(count) < 0.01, uniform_ids, vocabulary - 1),
    ):
        assert bits_per_id(ids, vocabulary) > 0


def test_each_context_order_improves_compression():
    random, count = np.random.default_rng(1), 2**18
    assert bits_per_id(random.integers(0, 16, count) * 999, 50_000) < 4.3

    # If the period divided the lane layout evenly, all lanes would see each new id at the same step.
    permuted_ids = random.permutation(64)
    second_order_ids, first_order_ids = [0, 1], [0]
    for _ in range(count):
        first_order_ids.append((first_order_ids[-1] + 1) % 61)
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 61)
    assert bits_per_id(permuted_ids[first_order_ids], 64) < 0.5
    assert bits_per_id(np.array(second_order_ids), 64) < 0.8


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode(np.array([5]), 5)


def test_sample_documents_round_trip_in_order(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    tokenized = sorted((row["doc_id"], encode_text(row["text"])) for row in rows)
    offsets = accumulate((len(ids) for _, ids in tokenized), initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(tokenized, offsets)
    ]
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect()) == expected
    )


def test_edge_case_rows_round_trip_across_files_and_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(session, make_edge_case_rows()), str(tmp_path), block_ids=10
    )
    stored_rows = read_token_files(session, str(tmp_path)).orderBy("start").collect()

    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored_rows
    )
    assert actual == Counter(
        (doc_id, *encode_text(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    non_null_ids = sorted(row[0] for row in make_edge_case_rows() if row[0] is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    block_count = session.read.parquet(f"{tmp_path}/manifest").count()
    assert block_count > len(list(tmp_path.glob("*.tok"))) > 1


def test_read_fails_on_corrupt_block(spark, tmp_path):
    write_token_files(documents(spark, [(1, "a few words", "a")]), str(tmp_path))
    [file] = tmp_path.glob("*.tok")
    original = file.read_bytes()
    # Simulated corruption: a wrong size in the header, a flipped bit, and a truncated file.
    flipped = original[:-1] + bytes([original[-1] ^ 1])
    for corrupted in (original[:12] + b"\xff" + original[13:], flipped, original[:9]):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="is damaged"):
            read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.tok")
    )
