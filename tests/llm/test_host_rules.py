"""Test text statistics against a reference, and host filtering against known failure rates."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from formhouse.llm import queries
from formhouse.llm.host_rules import apply_host_rules, fit_beta_prior, url_host
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import make_dataframe

HOSTS_SCHEMA = {"failures": "bigint", "documents": "bigint"}


def reference_quality_stats(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(5)}
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def test_sample_stats_match_reference_and_passing_documents_are_kept(spark, sample_dir):
    input_rows = read_sample_rows(sample_dir, "documents")
    result = queries.host_rule_verdicts(spark, sample_dir).collect()
    expected = [
        reference_quality_stats(row["doc_id"], row["text"]) for row in input_rows
    ]
    assert sorted(row[:7] for row in result) == sorted(expected)
    assert all(row.kept != row.base_failed for row in result)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None, None)], []])
def test_edge_case_stats_match_reference(spark, rows):
    result = apply_host_rules(documents(spark, rows)).collect()
    assert Counter(row[:7] for row in result) == Counter(
        reference_quality_stats(*row[:2]) for row in rows
    )
    assert not any(row.kept is None or (row.kept and row.base_failed) for row in result)


def test_high_failure_rate_blocks_host_only_with_enough_documents(spark):
    rng = Random(8)
    host_counts = {f"{n}.example": (30, n % 5) for n in range(20)}
    host_counts |= {"spam.example": (20, 40), "new.example": (1, 2), None: (1, 50)}
    rows = [
        (0, text, host and f"https://WWW.{host}/{index}")
        for host, (num_passed, num_failed) in host_counts.items()
        for index, text in enumerate(
            [generate_text(rng, 40)] * num_passed + ["too short"] * num_failed
        )
    ]
    result_df = apply_host_rules(documents(spark, rows), url_host(col("source")))
    passing = {row.host: row for row in result_df.filter("NOT base_failed").collect()}

    assert [host for host in host_counts if not passing[host].kept] == ["spam.example"]
    assert passing["new.example"].host_failure_rate < 0.5
    assert passing["spam.example"].host_failure_rate > 0.5
    assert passing[None].host_failure_rate is None
    assert {row.failed_rules for row in result_df.filter("base_failed").collect()} == {
        "too_short"
    }


def test_beta_prior_is_recovered_despite_large_outlier_host(spark):
    rng = np.random.default_rng(9)
    sizes = rng.integers(1, 60, 8_000)
    hosts = zip(rng.binomial(sizes, rng.beta(2, 8, 8_000)).tolist(), sizes.tolist())
    prior = fit_beta_prior(
        make_dataframe(spark, [*hosts, (10**9, 10**9)], HOSTS_SCHEMA)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize("hosts", [[(3, 4)], [(0, 5), (0, 9)], [(1, 1), (0, 1)]])
def test_prior_concentrates_on_mean_without_overdispersion(spark, hosts):
    prior = fit_beta_prior(make_dataframe(spark, hosts, HOSTS_SCHEMA))
    assert prior.mean == np.mean([failures / size for failures, size in hosts])
    assert prior.strength >= 1_000
