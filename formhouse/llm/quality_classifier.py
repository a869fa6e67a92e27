"""Document quality classifier using a support vector machine with naive Bayes features (NBSVM).

Each text is represented by its set of hashed n-grams, weighted by their log-count ratio between
positive (good) and negative (bad) examples. A linear model with hinge loss is fitted to these
vectors by dual coordinate descent. See Wang and Manning, "Baselines and Bigrams" (2012), and Hsieh
et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).

Features include word n-grams and word shape n-grams. Shapes let the model detect all-caps text,
navigation menus and repeated words even when the words are out of vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formhouse.llm.frames import Batches, unwrap_rows, wrap_rows
from formhouse.llm.learning import (
    SampleLimit,
    Sigmoid,
    fit_sigmoid,
    sample_labelled_documents,
    score_text_column,
)
from formhouse.llm.words import Words, iter_chunk_slices, distinct, hash_strings

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=4_000, bytes=32 * 2**20)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 4)
_LONG_WORD_LENGTH = 6
_MIN_EXAMPLES = 3
_NUM_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
_MODEL_SCHEMA = (
    "ratios binary, weights binary, bias double, slope double, intercept double"
)

# Trailing characters that produce distinct word shapes.
_PUNCTUATION_CHARS = list("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` and ``weights`` by n-gram hash, with a margin-to-score calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Sigmoid = Sigmoid(1.0, 0.0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (doc_id, label; 1 is good).

    Feature extraction is distributed, but coordinate descent is inherently sequential and runs in
    a single task. Scores are calibrated on out-of-fold margins. If either class has fewer than
    three examples, a constant model is returned that predicts roughly the fraction of positive
    examples, or 1 if there are no negative examples.
    """
    texts = sample_labelled_documents(documents, labels, sample_limit)
    n_negative, n_positive = texts.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    if min(n_negative, n_positive) < _NUM_FOLDS:
        odds = (n_positive + 0.5) / n_negative if n_negative else np.inf
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, 0.0, Sigmoid(0.0, float(np.log(odds))))

    examples = texts.mapInArrow(
        _with_features, "draw bigint, label int, features binary"
    )
    model_df = examples.repartition(1).mapInArrow(
        lambda batches: _fit_calibrated(batches, cost), _MODEL_SCHEMA
    )
    [model_row] = model_df.collect()
    ratios, weights = (
        np.frombuffer(model_row[name], np.float32) for name in ("ratios", "weights")
    )
    return QualityModel(
        ratios, weights, model_row.bias, Sigmoid(model_row.slope, model_row.intercept)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, without a shuffle.

    The score is computed from the full text alone, so duplicate rows get the same score. Null
    texts and texts without words score 0.
    """
    # Both vectors have a fixed length, so the broadcast size is bounded.
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )
    bias, calibration = model.bias, model.calibration

    def score_batch(texts: pa.Array) -> np.ndarray:
        ratios, weights = broadcast_vectors.value
        doc_indices, features = extract_ngram_features(texts)
        feature_values = ratios[features].astype(np.float64)
        norms = np.sqrt(np.bincount(doc_indices, feature_values**2, len(texts)))
        dot_products = np.bincount(
            doc_indices, feature_values * weights[features], len(texts)
        )
        has_words = np.diff(np.searchsorted(doc_indices, np.arange(len(texts) + 1))) > 0
        return has_words * calibration(
            dot_products / np.where(norms > 0, norms, 1) + bias
        )

    return documents.withColumn("score", score_text_column(col("text"), score_batch))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    scored = score_quality(wrap_rows(documents, text=col("text")), model)
    return unwrap_rows(scored.filter(col("score") >= min_score))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs as two parallel arrays."""
    words = Words.of(texts)
    word_hashes = hash_strings(compute.utf8_lower(words.vocabulary))[words.codes]
    pairs = []
    for values, ngram_sizes in (
        (word_hashes, _WORD_NGRAM_SIZES),
        (_compute_word_shapes(words), _SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            doc_indices, hashes = words.window_hashes(values, ngram_size)
            features = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            pairs.append(doc_indices << _FEATURE_BITS | features)
    distinct_pairs = distinct(np.concatenate(pairs))
    return distinct_pairs >> _FEATURE_BITS, distinct_pairs & (_NUM_FEATURES - 1)


def dual_coordinate_descent(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimize ``(|w|^2 + b^2) / 2 + cost * sum(hinge loss)`` over sparse (index, value) rows."""
    weights, bias = np.zeros(num_features), 0.0
    duals = np.zeros(len(vectors))
    hessian_diagonal = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            features, values = vectors[row]
            gradient = signs[row] * (weights.take(features) @ values + bias) - 1
            new_dual = min(
                max(duals[row] - gradient / hessian_diagonal[row], 0.0), cost
            )
            if step := (new_dual - duals[row]) * signs[row]:
                weights[features] += step * values
                bias += step
                duals[row] = new_dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Encode each word's trailing punctuation, case, length bucket and whether it is a repeat.

    A repeat is a word identical to the previous word in the same text.
    """
    vocabulary = words.vocabulary
    punctuation_indices = compute.index_in(
        compute.utf8_slice_codeunits(vocabulary, -1), pa.array(_PUNCTUATION_CHARS)
    )
    shapes = (
        punctuation_indices.fill_null(len(_PUNCTUATION_CHARS))
        .to_numpy()
        .astype(np.uint64)
    )
    for flag in (
        compute.utf8_is_lower(vocabulary),
        compute.utf8_is_upper(vocabulary),
        compute.utf8_is_title(vocabulary),
        compute.greater_equal(compute.utf8_length(vocabulary), _LONG_WORD_LENGTH),
    ):
        shapes = 2 * shapes + flag.to_numpy(zero_copy_only=False)
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[1:] = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    return 2 * shapes[words.codes] + is_repeat


def _with_features(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            doc_indices, features = extract_ngram_features(chunk["text"])
            split_points = np.searchsorted(doc_indices, np.arange(1, len(chunk)))
            serialized = [
                doc_features.tobytes()
                for doc_features in np.split(features.astype(np.int32), split_points)
            ]
            yield chunk.select(["draw", "label"]).append_column(
                "features", pa.array(serialized)
            )


def _fit_calibrated(batches: Batches, cost: float) -> Batches:
    examples = sorted(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    feature_rows = [np.frombuffer(features, np.int32) for _, _, features in examples]
    is_positive = np.array([label == 1 for _, label, _ in examples])
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _NUM_FOLDS
    )
    margins = np.zeros(len(feature_rows))
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = _fit_svm(
            [feature_rows[index] for index in train_indices],
            is_positive[train_indices],
            cost,
        )
        for index in np.flatnonzero(folds == fold):
            features, values = _vectorize(feature_rows[index], model.ratios)
            margins[index] = model.weights[features] @ values + model.bias
    model = _fit_svm(feature_rows, is_positive, cost)
    vectors = {"ratios": model.ratios.tobytes(), "weights": model.weights.tobytes()}
    calibration = vars(fit_sigmoid(margins, is_positive))
    yield pa.RecordBatch.from_pylist([{**vectors, "bias": model.bias, **calibration}])


def _fit_svm(
    feature_rows: Sequence[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for features, label in zip(feature_rows, is_positive):
        counts[int(label), features] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_EXAMPLES
    smoothed = counts[:, is_frequent] + 1.0
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(positive_probs / negative_probs)
    vectors = [_vectorize(features, ratios) for features in feature_rows]
    weights, bias = dual_coordinate_descent(
        vectors, np.where(is_positive, 1.0, -1.0), _NUM_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _vectorize(
    features: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse vector of nonzero ratios, L2-normalized so long texts get no extra weight."""
    active_features = features[ratios[features] != 0]
    return active_features, ratios[active_features] / (
        np.linalg.norm(ratios[active_features]) or 1
    )
