"""Shared helpers for model-based filters: bounded training samples, calibration and scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from formhouse.llm.frames import utf8_byte_length
from formhouse.llm.words import iter_chunk_slices
from formhouse.runtime import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Per-class training sample limits. ``bytes`` is approximate, as texts are never truncated."""

    rows: int
    bytes: int


@dataclass(frozen=True)
class Sigmoid:
    """Logistic function that maps a raw score to a probability."""

    slope: float
    intercept: float

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (self.slope * values + self.intercept))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return a deterministic sample of ``text``, ``label`` and the pseudorandom sort key ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and labels with no matching
    document, are ignored. Texts are deduplicated within each class, and null is treated as empty.
    """
    matched_labels = labels.select("doc_id", col("label").cast("int")).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    hashed_labels = matched_labels.withColumn("draw", xxhash64("doc_id"))
    negative, positive = [
        hashed_labels.filter(col("label") == label).orderBy("draw").limit(limit.rows)
        for label in (0, 1)
    ]
    texts = (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(negative.union(positive)), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    text_bytes = utf8_byte_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("label").orderBy("draw")) - text_bytes
    )
    sample = texts.withColumn("before", preceding_bytes).filter(
        col("before") < limit.bytes
    )
    n_partitions = min(documents.sparkSession.sparkContext.defaultParallelism, 64)
    return materialize(sample.drop("before").repartition(n_partitions))


def fit_sigmoid(values: np.ndarray, is_positive: np.ndarray) -> Sigmoid:
    """Fit Platt scaling. Label smoothing keeps the fit finite even if the classes are separable."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([values, np.ones(len(values))])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    params = np.zeros(2)
    for _ in range(100):
        probabilities = Sigmoid(*params)(values)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-8:
            break
    return Sigmoid(*params.tolist())


def score_text_column(
    text: Column, score_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Score each full text with ``score_fn``, processing the rows in bounded chunks."""

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunk_scores = [
                score_fn(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)
            ]
            yield pa.array(np.concatenate([np.zeros(0), *chunk_scores]))

    # The score is deterministic. This flag only stops Spark from re-evaluating the UDF in a filter.
    return score_udf.asNondeterministic()(text)
