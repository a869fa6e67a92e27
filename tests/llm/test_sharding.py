"""Test sharding against a recursive reference implementation of extendible hashing."""

from collections import Counter

from formhouse.llm import queries
from formhouse.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows


def split(rows, max_bytes, shard_id=1, depth=0):
    """Recursively split (64-bit hash, byte size) rows by hash prefix and yield the shards."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes > max_bytes and len({hash_value for hash_value, _ in rows}) > 1:
        for bit in (0, 1):
            child_rows = [row for row in rows if row[0] >> (63 - depth) & 1 == bit]
            yield from split(child_rows, max_bytes, 2 * shard_id + bit, depth + 1)
    elif rows:
        yield shard_id, depth, total_bytes, len(rows), total_bytes > max_bytes


def test_splits_only_oversized_buckets_across_multiple_passes(spark):
    rows = make_edge_case_rows() + [
        (100 + n, "é" * (n % 40), "a") for n in range(3_000)
    ]
    corpus = documents(spark, rows + [(7, "copy", "a")] * 1_500)
    hashes = corpus.selectExpr(
        "xxhash64(doc_id)", "coalesce(octet_length(text), 0)"
    ).collect()
    directory = build_directory(corpus, max_bytes=100)
    shards = directory.collect()

    assert sorted(map(tuple, shards)) == sorted(split(hashes, 100))
    assert max(shard.depth for shard in shards) > 12
    assigned = assign_shards(corpus, directory).select("shard_id").collect()
    assert Counter(row.shard_id for row in assigned) == {
        s.shard_id: s.shard_rows for s in shards
    }


def test_shards_preserve_all_rows_and_lookup_reads_one_shard(spark, tmp_path):
    corpus = documents(spark, make_edge_case_rows())
    shards = write_shards(corpus, str(tmp_path), max_bytes=100_000)
    assert_same_rows(shards.read().drop("shard_id"), corpus.drop("shard_id"))
    matches_df = shards.find(6)
    assert [row.text for row in matches_df.collect()] == ["One TWO"] * 2
    assert len(matches_df.inputFiles()) == 1 < shards.directory().count()
    assert shards.find(10**12).isEmpty()


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    shards = write_shards(documents(spark, []), str(tmp_path))
    assert (
        shards.directory().isEmpty()
        and shards.read().isEmpty()
        and shards.find(1).isEmpty()
    )


def test_assign_shards_avoids_corpus_shuffle_and_python_udfs(spark, sample_dir, capsys):
    corpus = queries.read_table(spark, sample_dir, "documents")
    assign_shards(corpus, build_directory(corpus, max_bytes=200_000)).explain()
    corpus_plan, _, broadcast_plan = capsys.readouterr().out.partition(
        "BroadcastExchange"
    )
    assert "Exchange" not in corpus_plan and "documents" in corpus_plan
    assert (
        "Python" not in corpus_plan + broadcast_plan
        and "Arrow" not in corpus_plan + broadcast_plan
    )


def test_report_lists_every_document_with_its_size(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    sizes = {row["doc_id"]: len(row["text"].encode()) for row in rows}
    report = queries.hash_shards(spark, sample_dir).collect()
    assert sorted(row[:2] for row in report) == sorted(sizes.items())
    assert {row.shard_bytes for row in report} == {sum(sizes.values())}
