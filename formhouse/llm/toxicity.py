"""Toxicity scoring based on clause matches in a weighted finite-state grammar.

The grammar is fixed. Additional insult terms and their weights are learned from labels, so the
model also works for languages with no available word list. A lexicon entry is either a whole word
or a stem followed by ``*``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    log,
    substring,
    when,
)

from formhouse.llm.frames import Batches, unwrap_rows, wrap_rows
from formhouse.llm.grammar import (
    HARM,
    INSULT,
    OTHER,
    SEED_WORDS,
    Transducer,
    build_clause_grammar,
)
from formhouse.llm.learning import (
    SampleLimit,
    Sigmoid,
    fit_sigmoid,
    sample_labelled_documents,
    score_text_column,
)
from formhouse.llm.words import Words, iter_chunk_slices, distinct
from formhouse.runtime import materialize

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=5_000, bytes=32 * 2**20)

_CLAUSE_END_TOKEN = "."
_STEM_LENGTHS = range(3, 9)
_SEED_WORD_WEIGHT = 5.0
_MAX_SCORED_CLAUSES = 5

_MAX_CANDIDATES = 2_000
_MIN_TOXIC_TEXTS = 2
_MIN_RATE_RATIO = 8.0
_MATCHES_FOR_FULL_COVERAGE = 4
_MIN_GAIN = 9.0

# Fallback when a class has no labels: a text with no match scores 0.05, one plain insult about 0.9.
_DEFAULT_SIGMOID = Sigmoid(3.0, -3.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A clause grammar, a lexicon mapping entries to (symbol, weight), and a score calibration."""

    grammar: Transducer
    lexicon: Mapping[str, tuple[int, float]]
    calibration: Sigmoid = _DEFAULT_SIGMOID

    @classmethod
    def with_insults(cls, insult_weights: Mapping[str, float]) -> "ToxicityModel":
        """Build a model from the English seed words plus the given insults.

        The given insults never override a seed word that has another role in the grammar.
        """
        seed_entries = {
            word: (symbol, _SEED_WORD_WEIGHT if symbol in (INSULT, HARM) else 0.0)
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        learned_entries = {
            entry: (INSULT, weight) for entry, weight in insult_weights.items()
        }
        grammar_entries = {
            word: entry for word, entry in seed_entries.items() if entry[0] != INSULT
        }
        return cls(
            build_clause_grammar(), seed_entries | learned_entries | grammar_entries
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's raw score: ``log1p`` of the sum of its five highest clause scores.

        All clauses are scanned. Summing only the top five keeps length from inflating the score.
        """
        tokens = tokenize_clauses(texts)
        entry_ids = _match_longest_entries(
            tokens.vocabulary, pa.array(self.lexicon.keys())
        )[tokens.codes]
        symbols, weights = map(np.array, zip(*self.lexicon.values(), (OTHER, 0.0)))
        clause_ends = np.flatnonzero(
            tokens.codes == tokens.vocabulary.index(_CLAUSE_END_TOKEN).as_py()
        )
        bounds = distinct(np.concatenate([tokens.bounds(), clause_ends + 1]))
        abusive_positions = np.flatnonzero(weights[entry_ids])
        clause_ids = distinct(np.searchsorted(bounds, abusive_positions, "right") - 1)
        spans = [
            entry_ids[start:end]
            for start, end in zip(bounds[clause_ids], bounds[clause_ids + 1])
        ]
        scores = [
            self.grammar.score(symbols[span].tolist(), weights[span].tolist())
            for span in spans
        ]
        text_offsets = np.searchsorted(
            tokens.owners[bounds[clause_ids]], np.arange(len(texts) + 1)
        )
        top_scores = [
            sorted(scores[start:end])[-_MAX_SCORED_CLAUSES:]
            for start, end in pairwise(text_offsets)
        ]
        return np.log1p(np.fromiter(map(sum, top_scores), np.float64))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (doc_id, label; 1 is toxic).

    Falls back to the seed words and the default calibration if either class has no examples, or
    if matches are not predictive of the toxic label.
    """
    examples = sample_labelled_documents(documents, labels, sample_limit)
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel.with_insults({})
    tokens_df = materialize(
        examples.mapInArrow(_tokenize_batches, "draw bigint, label int, token string")
    )
    model = ToxicityModel.with_insults(
        _select_terms_greedily(
            tokens_df, _find_candidate_terms(tokens_df, class_counts), class_counts
        )
    )
    scored_rows = examples.select(
        "label", score_text_column(col("text"), model.evidence)
    ).collect()
    classes, raw_scores = np.array(sorted(scored_rows)).T
    calibration = fit_sigmoid(raw_scores, classes == 1)
    if calibration.slope <= 0:
        return ToxicityModel.with_insults({})
    return ToxicityModel(model.grammar, model.lexicon, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to every row, without a shuffle.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts score the same as any text with no match.
    """
    score = score_text_column(
        col("text"), lambda texts: model.calibration(model.evidence(texts))
    )
    return documents.withColumn("score", score)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(wrap_rows(documents, text=col("text")), model)
    return unwrap_rows(scored_df.filter(col("score") < threshold))


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, normalizing quotation marks and clause ends to one token each."""
    words = Words.of(compute.replace_substring(texts, "\n", f" {_CLAUSE_END_TOKEN} "))
    lowercase_vocab = compute.utf8_lower(words.vocabulary)
    has_non_alnum = compute.invert(compute.utf8_is_alnum(lowercase_vocab))
    normalized = lowercase_vocab.filter(has_non_alnum)
    for pattern, replacement in (
        (r"\b['’]\b", "’"),
        (r'[^\pL\pM\pN’.,;!?"“”„«»]+', " "),
        (r"[.,;!?]+", f" {_CLAUSE_END_TOKEN} "),
        (r'["“”„«»]', ' " '),
        (r"’\B", " "),
    ):
        normalized = compute.replace_substring_regex(normalized, pattern, replacement)
    normalized = compute.replace_substring(normalized, "’", "'")
    return words.respelled(
        compute.replace_with_mask(lowercase_vocab, has_non_alnum, normalized)
    )


def _match_longest_entries(tokens: pa.Array, entries: pa.Array) -> np.ndarray:
    """Return the index of each token's most specific matching entry, or ``len(entries)`` if none."""
    entry_ids = compute.index_in(tokens, entries)
    is_stem = compute.ends_with(entries, "*")
    stems = compute.if_else(is_stem, compute.utf8_rtrim(entries, "*"), None)
    for length in sorted(
        set(compute.utf8_length(stems).drop_null().to_pylist()), reverse=True
    ):
        prefixes = compute.utf8_slice_codeunits(tokens, 0, length)
        entry_ids = compute.coalesce(entry_ids, compute.index_in(prefixes, stems))
    return entry_ids.fill_null(len(entries)).to_numpy()


def _tokenize_batches(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            tokens = tokenize_clauses(chunk["text"])
            packed_pairs = distinct(tokens.owners << 32 | tokens.codes)
            doc_rows = chunk.select(["draw", "label"]).take(packed_pairs >> 32)
            yield doc_rows.append_column(
                "token", tokens.vocabulary.take(packed_pairs & 0xFFFFFFFF)
            )


def _find_candidate_terms(
    tokens_df: DataFrame, class_counts: Mapping[int, int]
) -> dict[str, float]:
    """Return the words and stems most associated with toxic texts, with their log rate ratios."""
    token = col("token")
    stems = [
        when(F.length(token) >= length, concat(substring(token, 1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    toxic_count = col("toxic")
    clean_count = col("clean")
    # Smooth with a pseudocount of 0.5 in the larger class, so a clean count of 0 is not conclusive.
    rate_ratio = (toxic_count / class_counts[1]) / (
        clean_count / class_counts[0] + 0.5 / max(class_counts.values())
    )
    top_terms_df = (
        tokens_df.groupBy("token")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .select(explode(array(token, *stems)).alias("entry"), "toxic", "clean")
        .dropna()
        .groupBy("entry")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter((toxic_count >= _MIN_TOXIC_TEXTS) & (rate_ratio >= _MIN_RATE_RATIO))
        .orderBy(desc(toxic_count * log(rate_ratio)), "entry")
        .limit(_MAX_CANDIDATES)
    )
    return dict(top_terms_df.select("entry", log(rate_ratio)).collect())


def _select_terms_greedily(
    tokens_df: DataFrame,
    candidates: Mapping[str, float],
    class_counts: Mapping[int, int],
) -> dict[str, float]:
    """Select candidates greedily until none improves coverage of toxic texts beyond chance.

    A text is fully covered once four of its distinct words are matched, so a word that merely
    co-occurs with insults has little gain and is excluded. Ties go to the most specific entry.
    """
    if not candidates:
        return {}
    terms = sorted(
        candidates, key=lambda entry: (entry.endswith("*"), -len(entry), entry)
    )

    def match_terms(batches: Batches) -> Batches:
        for batch in batches:
            entry_ids = _match_longest_entries(batch["token"], pa.array(terms))
            matched = batch.drop_columns("token").append_column(
                "entry", pa.array(entry_ids)
            )
            yield matched.filter(entry_ids < len(terms))

    # The collected result is bounded: at most one row per sampled text and candidate.
    matches = (
        tokens_df.mapInArrow(match_terms, "draw bigint, label int, entry int")
        .groupBy("draw", "label", "entry")
        .count()
        .toArrow()
    )
    sample_keys, labels, term_ids, match_counts = (
        column.to_numpy() for column in matches.columns
    )
    text_keys, text_ids = np.unique(
        np.column_stack([sample_keys, labels]), axis=0, return_inverse=True
    )
    rows_by_term = [
        np.flatnonzero(_is_subsumed_by(term, terms)[term_ids]) for term in terms
    ]
    matches_needed, uncovered_counts = (
        np.full(len(text_keys), _MATCHES_FOR_FULL_COVERAGE, np.float64),
        match_counts.copy(),
    )

    def compute_marginal_coverage(term_id: int) -> np.ndarray:
        rows = rows_by_term[term_id]
        return np.minimum(
            np.bincount(text_ids[rows], uncovered_counts[rows], len(text_keys)),
            matches_needed,
        )

    def compute_gain(term_id: int) -> float:
        """Return the log-likelihood ratio of the newly covered words skewing toxic versus chance."""
        observed = np.bincount(text_keys[:, 1], compute_marginal_coverage(term_id), 2)
        expected = (
            observed.sum()
            * np.array([class_counts[0], class_counts[1]])
            / sum(class_counts.values())
        )
        skews_toxic = observed[1] > expected[1]
        return (
            float(observed @ np.log(np.maximum(observed, 1) / expected))
            if skews_toxic
            else 0.0
        )

    # Raise the threshold with the number of toxic texts, since more words can skew toxic by chance.
    min_gain = max(2 * np.log(class_counts[1]), _MIN_GAIN)
    # Lazy greedy selection: gains rarely increase, so only the top candidate's gain is recomputed.
    gains = np.array([compute_gain(term_id) for term_id in range(len(terms))])
    selected = {}
    while gains[best := int(gains.argmax())] >= min_gain:
        if compute_gain(best) >= gains[best]:
            selected[terms[best]] = candidates[terms[best]]
            matches_needed -= compute_marginal_coverage(best)
            uncovered_counts[rows_by_term[best]] = 0
        gains[best] = compute_gain(best)
    return selected


def _is_subsumed_by(entry: str, entries: list[str]) -> np.ndarray:
    """Return a mask of the ``entries`` that match only tokens also matched by ``entry``."""
    if entry.endswith("*"):
        return np.array([other.startswith(entry[:-1]) for other in entries])
    return np.array([other == entry for other in entries])
