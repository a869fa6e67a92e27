"""Driver analysis and respondent segmentation over the seven ratings.

Both models depend only on the frequency of each rating pattern, which Spark computes. Seven ratings
on a 1-5 scale give at most 78,125 patterns, regardless of the number of responses.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from formhouse.functions.ratings import valid_rating_or_null
from formhouse.schema import ASPECTS, RATING_COLUMNS

_TARGET_COLUMN = "overall_event"
_PREDICTOR_COLUMNS = tuple(
    aspect for aspect in RATING_COLUMNS if aspect != _TARGET_COLUMN
)

_KMEANS_RESTARTS = 24
_KMEANS_MAX_ITERATIONS = 200


def count_rating_patterns(cleansed_df: DataFrame) -> DataFrame:
    """Count ``responses`` per rating pattern, keeping only rows where all seven ratings are valid."""
    ratings_df = cleansed_df.select(
        *[valid_rating_or_null(RATING_COLUMNS[a]).alias(a) for a in ASPECTS]
    )
    return ratings_df.dropna().groupBy(*ASPECTS).agg(count("*").alias("responses"))


def fit_overall_rating_drivers(cleansed_df: DataFrame) -> DataFrame:
    """Regress the overall rating on the other six. Estimates are null if the fit is not unique.

    The Gram matrix has integer entries, so the normal equations are solved in exact rational
    arithmetic and detecting singularity needs no numerical tolerance.
    """
    variables = ("1", *_PREDICTOR_COLUMNS, _TARGET_COLUMN)
    gram_row_exprs = [
        f"array({', '.join(f'coalesce(sum(responses * {a} * {b}), 0)' for b in variables)})"
        for a in variables
    ]
    *equations, target_row = (
        count_rating_patterns(cleansed_df).selectExpr(*gram_row_exprs).first()
    )
    row_count, r_squared = equations[0][0], None
    coefficients = _solve_exactly(equations)
    if coefficients:
        ss_total = target_row[-1] - Fraction(target_row[0] ** 2, row_count)
        ss_residual = target_row[-1] - sum(
            c * product for c, product in zip(coefficients, target_row)
        )
        r_squared = float(1 - ss_residual / ss_total) if ss_total else None
    terms = ["intercept", *_PREDICTOR_COLUMNS]
    estimates = (
        [float(c) for c in coefficients] if coefficients else [None] * len(terms)
    )
    result_columns = {
        "term": terms,
        "coefficient": pa.array(estimates, pa.float64()),
        "rows_used": [row_count] * len(terms),
        "r_squared": pa.array([r_squared] * len(terms), pa.float64()),
    }
    return cleansed_df.sparkSession.createDataFrame(pa.table(result_columns))


def segment_respondents(
    cleansed_df: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each rating pattern to a ``segment``, numbered from the lowest ratings to the highest.

    Runs k-means weighted by response count and keeps the best of several restarts. Patterns are
    sorted and restarts are seeded, so the result is deterministic.
    """
    patterns = (
        count_rating_patterns(cleansed_df)
        .toArrow()
        .sort_by([(a, "ascending") for a in ASPECTS])
    )
    points = np.column_stack(
        [patterns[aspect].to_numpy() for aspect in ASPECTS]
    ).astype(float)
    weights = patterns["responses"].to_numpy().astype(float)
    labels, centroids = np.arange(len(points)), points
    if len(points) > num_segments:
        rng = np.random.default_rng(seed)
        trials = (
            _k_means(points, weights, num_segments, rng)
            for _ in range(_KMEANS_RESTARTS)
        )
        _, labels, centroids = min(trials, key=lambda trial: trial[0])
    segment_ids = np.argsort(np.argsort(centroids.sum(axis=1), kind="stable")) + 1
    segmented = patterns.append_column(
        "segment", pa.array(segment_ids[labels], pa.int64())
    )
    return cleansed_df.sparkSession.createDataFrame(segmented)


def _solve_exactly(equations: list[list[int]]) -> list[Fraction] | None:
    matrix = np.array([[Fraction(value) for value in row] for row in equations])
    for index in range(len(matrix)):
        # In a Gram matrix, a zero pivot means a linearly dependent predictor.
        if matrix[index, index] == 0:
            return None
        pivot_row = matrix[index] / matrix[index, index]
        matrix -= np.outer(matrix[:, index], pivot_row)
        matrix[index] = pivot_row
    return list(matrix[:, -1])


def _k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray, np.ndarray]:
    squared_norms = (points**2).sum(axis=1, keepdims=True)

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return squared_norms - 2 * points @ centroids.T + (centroids**2).sum(axis=1)

    initial_indices, sampling_weights = [], weights
    for _ in range(num_clusters):
        initial_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * compute_squared_distances(
            points[initial_indices]
        ).min(axis=1)
    new_labels = compute_squared_distances(points[initial_indices]).argmin(axis=1)
    for _ in range(_KMEANS_MAX_ITERATIONS):
        labels = new_labels
        membership_weights = (labels == np.arange(num_clusters)[:, None]) * weights
        centroids = (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )
        squared_distances = compute_squared_distances(centroids)
        new_labels = squared_distances.argmin(axis=1)
        if (new_labels == labels).all() or not np.bincount(
            new_labels, minlength=num_clusters
        ).all():
            break
    return (membership_weights * squared_distances.T).sum(), labels, centroids
