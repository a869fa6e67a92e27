"""Quality rules that filter documents by their own statistics and their host's failure rate.

Rule failures are counted per host. A raw rate could block a host based on a single document, so
rates are shrunk towards a beta prior estimated from all hosts. If a host's shrunk rate still
exceeds the threshold, all of its documents are rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    var_samp,
    when,
)

from formhouse.llm.frames import Batches
from formhouse.llm.words import (
    WORD_PATTERN,
    Words,
    iter_chunk_slices,
    distinct,
    factorize,
)
from formhouse.operators.joins import join_by_size
from formhouse.runtime import materialize

SYMBOL_CHARS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 5
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# A document that fails any of these is rejected regardless of its host.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
# These are too weak to reject a document, but also count towards its host's failure rate.
WARNING_RULES = {
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 5 * n_words",
}

_MIN_PRIOR_DOCUMENTS = 2.0
_MAX_PRIOR_DOCUMENTS = 10_000.0


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate: ``strength`` pseudo-documents failing at rate ``mean``."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def apply_host_rules(
    documents: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept`` and reasons.

    ``host`` is the document's domain, for example :func:`url_host` of its URL. A document is
    kept unless it fails a base rule or its host's shrunk rate exceeds ``max_failure_rate``.

    Null text has no words and therefore fails. A document with a null host is filtered by the base
    rules alone and has a null ``host_failure_rate``. Duplicate rows are counted and returned
    separately. An empty corpus returns no rows.
    """
    rules = BASE_RULES | WARNING_RULES
    failed_rules = array(*[when(expr(rule), name) for name, rule in rules.items()])
    texts = documents.select("doc_id", host, "text").toDF("doc_id", "host", "text")
    document_stats = materialize(compute_text_statistics(texts)).withColumns(
        {
            "base_failed": expr(" OR ".join(BASE_RULES.values())),
            "failed_rules": array_compact(failed_rules),
        }
    )
    host_results = evaluate_hosts(document_stats, max_failure_rate)
    joined = join_by_size(document_stats, host_results, ["host"], "left").fillna(
        False, ["host_blocked"]
    )
    is_kept = expr("NOT base_failed AND NOT host_blocked AS kept")
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    host_columns = ["host", "host_failure_rate", "host_blocked"]
    return joined.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", is_kept, reasons, *host_columns
    )


def evaluate_hosts(document_stats: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's shrunk failure rate and flag those above ``max_failure_rate``."""
    host_counts = materialize(
        document_stats.dropna(subset=["host"])
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    rate = fit_beta_prior(host_counts).shrink(col("failures"), col("documents"))
    return host_counts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_blocked"),
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``failures`` and ``documents`` by the method of moments.

    Hosts are weighted equally so that a large one cannot dominate the prior. Sampling variance is
    subtracted first; the smaller the remaining variance, the stronger the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_factor = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or sampling_factor == 1:
        return BetaPrior(mean or 0.0, _MAX_PRIOR_DOCUMENTS)
    correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_PRIOR_DOCUMENTS
    return BetaPrior(
        mean, min(max(strength, _MIN_PRIOR_DOCUMENTS), _MAX_PRIOR_DOCUMENTS)
    )


def url_host(url: Column) -> Column:
    """Extract a URL's lowercased host without the ``www.`` prefix; null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with the exact counts in ``STATISTIC_COLUMNS``.

    These count words, code points in words, symbols, duplicate lines that contain a word
    (excluding the first occurrence), and words covered by a repeated 5-gram.
    """

    def compute_partition_statistics(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
            ):
                passthrough = chunk.drop_columns("text")
                columns = [
                    *passthrough.columns,
                    *_compute_batch_statistics(chunk["text"].fill_null("")),
                ]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, *STATISTIC_COLUMNS]
                )

    df = documents.drop(*STATISTIC_COLUMNS)
    placeholders = dict.fromkeys(STATISTIC_COLUMNS, lit(None).cast("bigint"))
    return df.mapInArrow(
        compute_partition_statistics, df.drop("text").withColumns(placeholders).schema
    )


def _compute_batch_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    n_symbols = (
        compute.count_substring_regex(texts, f"[{SYMBOL_CHARS}]")
        .to_numpy()
        .astype(np.int64)
    )
    n_chars = words.totals(compute.utf8_length(words.vocabulary))
    return [
        words.counts(),
        n_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of_lists(compute.split_pattern(texts, "\n"))
    has_word = compute.match_substring_regex(lines.vocabulary, WORD_PATTERN)
    line_mask = has_word.to_numpy(zero_copy_only=False)[lines.codes]
    distinct_keys = distinct((lines.owners << 32 | lines.codes)[line_mask])
    return lines.totals(has_word) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, ngram_ids = words.window_numbers(REPEAT_NGRAM_SIZE)
    doc_ngram_ids = factorize(words.owners[starts] << 32 | ngram_ids)
    repeated_starts = starts[np.bincount(doc_ngram_ids)[doc_ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=words.n_texts)
