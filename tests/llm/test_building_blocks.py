"""Test prefix sums, word splitting and tokenization against reference implementations."""

from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, desc, lit

from formhouse.llm import tokens, words
from formhouse.llm.frames import unwrap_rows, with_exclusive_prefix_sum, wrap_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenizer, tokenizer_file, words_of

FRAGMENTS = [*" \n\t\r.,'asZ9é<  　\x85\x1c🎉", "  ", "the", "'s", "<|endoftext|>"]
TEXTS = some.lists(
    some.none() | some.lists(some.sampled_from(FRAGMENTS)).map("".join), max_size=6
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return tokens.TextEncoder(tokenizer_json), tokenizer(request.param)


def assert_same_ids(encoders, texts):
    encoder, reference = encoders
    ids, bounds = encoder.encode(pa.array(["cut off", *texts])[1:], end_id=7)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_prefix_sum_continues_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    result_df = with_exclusive_prefix_sum(
        session.range(2_000), [desc("id")], col("id") % 7, "before"
    )
    ids = range(1_999, -1, -1)
    assert dict(result_df.collect()) == dict(
        zip(ids, accumulate((n % 7 for n in ids), initial=0))
    )
    assert len(result_df.inputFiles()) == 8


def test_wrap_and_unwrap_preserve_arbitrary_column_names(spark):
    df = spark.sql("SELECT 1 AS row, 2 AS `a.b`, 3 AS KEY, 4 AS added")
    restored_df = unwrap_rows(wrap_rows(df, key=lit(5), Added=lit(6)), "Added")
    assert restored_df.first().asDict() == {"row": 1, "a.b": 2, "KEY": 3, "Added": 6}


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    parsed = words.Words.of(pa.array(texts, pa.string()))
    decoded = parsed.vocabulary.take(parsed.codes).to_pylist()
    assert [decoded[a:b] for a, b in pairwise(parsed.bounds())] == list(
        map(words_of, texts)
    )


def test_ngram_ids_avoid_integer_overflow():
    vocabulary = [f"w{number}" for number in range(70_000)]
    parsed = words.Words.of(pa.array([" ".join(vocabulary + vocabulary[:12])]))
    _, ngram_ids = parsed.window_numbers(9)
    assert len(set(ngram_ids)) == 70_000
    assert ngram_ids[70_000:].tolist() == ngram_ids[:4].tolist()


def test_chunks_cover_each_text_once_and_split_after_oversized_text():
    texts = pa.array(
        [None, "x" * (2 * words.CHUNK_BYTES), *[""] * (words.CHUNK_ROWS + 5)]
    )
    sizes = [len(texts[chunk_slice]) for chunk_slice in words.iter_chunk_slices(texts)]
    assert sizes[0] == 2 and sum(sizes) == len(texts) and max(sizes) <= words.CHUNK_ROWS
    assert not list(words.iter_chunk_slices(texts[:0]))


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_are_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 200)
    for _ in range(3):
        assert_same_ids(encoders, EDGE_CASE_TEXTS)
