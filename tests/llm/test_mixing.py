"""Test source mixing against water-filling and fair queuing computed in plain Python."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from formhouse.llm import queries
from formhouse.llm.mixing import mix_sources
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows, words_of
from tests.support import make_dataframe, collect_sorted_records

WEIGHTS_SCHEMA = {"source": "string", "weight": "double"}


def reference_budget_allocation(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        level = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if level * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_each_source_is_within_one_document_of_its_target(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_sample_rows(sample_dir, "documents")
    }
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        document = docs_by_id.pop(row.doc_id)
        assert row.size == len(words_of(document["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[document["source"]].append(row)
    assert not docs_by_id

    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sampled_sizes = {
        source: sum(row.taken for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_budget_allocation(sizes).items():
        rows = by_source[source]
        assert [row[2:4] for row in rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(rows)
        assert abs(sampled_sizes[source] - target) < max(row.size for row in rows)
    assert 1.48 < sum(sampled_sizes.values()) / sum(sizes.values()) <= 1.5


def test_sources_are_interleaved_in_proportion_to_weights(spark):
    rows = [
        (n, "two words", ("hot", "hot", "cold", "unlisted")[n % 4]) for n in range(400)
    ]
    weights_df = make_dataframe(
        spark, [("hot", 3.0), ("cold", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(
        documents(spark, rows), weights_df, budget_ratio=0.8, max_epochs=1.5
    )
    stream = collect_sorted_records(
        mix.rows().select("doc_id", "source", "epoch", "position"), "position"
    )

    assert [row["position"] for row in stream] == list(range(0, 640, 2))
    for start in range(0, len(stream), 4):
        assert Counter(row["source"] for row in stream[start : start + 4]) == {
            "hot": 3,
            "cold": 1,
        }
    hot_rows = [row for row in stream if row["source"] == "hot"]
    assert [row["epoch"] for row in hot_rows] == [0] * 200 + [1] * 40
    first_epoch_ids = [row["doc_id"] for row in hot_rows[:200]]
    assert len(set(first_epoch_ids)) == 200 and first_epoch_ids != sorted(
        first_epoch_ids
    )


def test_mix_accounts_for_all_edge_case_rows_regardless_of_partitioning(spark):
    input_rows = make_edge_case_rows()
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(words_of(text))
    mix = queries.build_training_mix(documents(spark, input_rows))
    summary = mix.summary().collect()
    assert Counter(row.doc_id for row in summary) == Counter(
        row[0] for row in input_rows
    )
    expected = {
        sizes[source]: target
        for source, target in reference_budget_allocation(sizes).items()
    }
    assert {row.source_size: row.target for row in summary} == pytest.approx(expected)

    rerun_df = queries.build_training_mix(
        documents(spark, input_rows[::-1]).repartition(5)
    ).rows()
    assert rerun_df.filter(col("size") != "extra").isEmpty()
    expected_counts = Counter(row.doc_id for row in summary for _ in range(row.repeats))
    assert (
        Counter(row.doc_id for row in rerun_df.select("doc_id").collect())
        == expected_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = queries.build_training_mix(documents(spark, rows))
    assert [row[1:] for row in mix.summary().collect()] == [(0, 0, 0.0, 0, 0)] * len(
        rows
    )
    assert mix.rows().isEmpty()
