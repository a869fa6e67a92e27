"""Tests that validate the models against NumPy solutions, brute-force search and holdout data."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest

from formhouse.models.adjusted_scores import compute_adjusted_event_scores
from formhouse.models.profiles import fit_overall_rating_drivers, segment_respondents
from formhouse.models.revisits import predict_revisits
from formhouse.models.sentiment import predict_comment_sentiment
from formhouse.models.topics import extract_comment_topics
from formhouse.queries import models
from formhouse.queries.common import TRAINING_CUTOFF
from formhouse.schema import (
    ASPECTS,
    COMMENT_COLUMN,
    OVERALL_RATING_COLUMN,
    RATING_COLUMNS,
    REVISIT_COLUMN,
    STORED_RESPONSES_SCHEMA,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_records,
    make_response,
    read_stored_responses,
)

RATING_SCALE = range(1, 6)
BASE_TIME = datetime(2024, 1, 1)


@pytest.fixture(params=["as_given", "flooded"])
def sample_rows(request, sample_dir):
    """Return the sample responses, as is or skewed so one synthetic response is a third of all rows."""
    rows = read_stored_responses(sample_dir)
    ratings = dict(zip(RATING_COLUMNS.values(), [1, 3, 2, 1, 1, 3, 2]))
    text_answers = {
        REVISIT_COLUMN: "Ya",
        COMMENT_COLUMN: "Acaranya sangat lumayan, lain kali cukup tambah waktu",
    }
    num_duplicates = len(rows) // 2 if request.param == "flooded" else 0
    return (
        rows
        + [make_response("E", BASE_TIME, **ratings, **text_answers)] * num_duplicates
    )


def complete_ratings(rows):
    patterns = [
        tuple(row[RATING_COLUMNS[aspect]] for aspect in ASPECTS) for row in rows
    ]
    return [
        pattern
        for pattern in patterns
        if all(rating in RATING_SCALE for rating in pattern)
    ]


def make_ratings_df(spark, patterns):
    columns = [RATING_COLUMNS[aspect] for aspect in ASPECTS]
    rows = [
        make_response("E", BASE_TIME, **dict(zip(columns, pattern)))
        for pattern in patterns
    ]
    return make_dataframe(spark, rows, STORED_RESPONSES_SCHEMA)


def reference_ridge_scores(rows):
    rows = [row for row in rows if row[OVERALL_RATING_COLUMN] in RATING_SCALE]
    if not rows:
        return {}
    events = sorted({row["event"] for row in rows})
    institutions = [
        "NA" if row["instansi"] in (None, "Na") else row["instansi"] for row in rows
    ]
    design = np.hstack(
        [
            np.equal.outer([row["event"] for row in rows], events),
            np.equal.outer(institutions, sorted(set(institutions))),
        ]
    ).astype(float)
    ratings = np.array([row[OVERALL_RATING_COLUMN] for row in rows])
    penalty = 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (ratings - ratings.mean())
    )
    return dict(zip(events, ratings.mean() + effects))


def collect_adjusted_scores(scores_df):
    return {row.event: row.adjusted_score for row in scores_df.collect()}


def clustering_cost(points, weights, labels):
    cost = 0
    for label in set(labels):
        mask = np.equal(labels, label)
        centroid = np.average(points[mask], axis=0, weights=weights[mask])
        cost += weights[mask] @ ((points[mask] - centroid) ** 2).sum(axis=1)
    return cost


def test_adjusted_scores_match_ridge_solution(spark, data_dir):
    scores = collect_adjusted_scores(models.adjusted_event_scores(spark, data_dir))
    assert scores == pytest.approx(
        reference_ridge_scores(read_stored_responses(data_dir)), abs=1e-9
    )


@pytest.mark.parametrize("ratings", [RATING_SCALE, [4]], ids=["varied", "all_equal"])
def test_adjusted_scores_handle_event_and_institution_name_collision(spark, ratings):
    rng = Random(4)
    rows = [
        make_response(
            rng.choice("AAAB"),
            BASE_TIME,
            instansi=rng.choice(["A", "A", "Na", None, "X"]),
        )
        | {OVERALL_RATING_COLUMN: rng.choice(ratings)}
        for _ in range(300)
    ]
    scores_df = compute_adjusted_event_scores(
        make_dataframe(spark, rows, STORED_RESPONSES_SCHEMA)
    )
    assert collect_adjusted_scores(scores_df) == pytest.approx(
        reference_ridge_scores(rows), abs=1e-9
    )


def test_rating_driver_coefficients_match_least_squares_fit(spark, sample_dir):
    ratings = np.array(complete_ratings(read_stored_responses(sample_dir)), float)
    overall_index = ASPECTS.index("overall_event")
    target = ratings[:, overall_index].copy()
    ratings[:, overall_index] = 1
    coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(ratings, target)
    terms = ["intercept" if aspect == "overall_event" else aspect for aspect in ASPECTS]

    fit = models.overall_rating_drivers(spark, sample_dir).collect()
    assert {row.term: row.coefficient for row in fit} == pytest.approx(
        dict(zip(terms, coefficients))
    )
    r_squared = pytest.approx(1 - residual_sum_squares / target.var() / len(target))
    assert [row[2:] for row in fit] == [(len(target), r_squared)] * 7


@pytest.mark.parametrize("count", [0, 3, 64])
def test_rank_deficient_fit_returns_nulls(spark, count):
    collinear_patterns = [
        (*pattern, pattern[-1]) for pattern in product([2, 5], repeat=6)
    ]
    fit_df = fit_overall_rating_drivers(
        make_ratings_df(spark, collinear_patterns[:count])
    ).drop("term")
    assert fit_df.collect() == [(None, count, None)] * 7


def test_segments_cover_all_patterns_and_are_ordered_by_mean_rating(spark, data_dir):
    counts = Counter(complete_ratings(read_stored_responses(data_dir)))
    result = models.respondent_segments(spark, data_dir).collect()
    assert sorted((row[:7], row.responses) for row in result) == sorted(counts.items())
    totals = defaultdict(list)
    for row in result:
        totals[row.segment] += [sum(row[:7])] * row.responses
    ranked_segments = sorted(totals, key=lambda segment: fmean(totals[segment]))
    assert ranked_segments == [1, 2, 3, 4][: len(counts)]


def test_segmentation_is_near_optimal_and_deterministic(spark):
    rng = Random(5)
    patterns = [
        p for n in range(1, 9) for p in [tuple(rng.choices(RATING_SCALE, k=7))] * n**2
    ]
    segments_df = segment_respondents(make_ratings_df(spark, patterns))
    matrix = np.array(segments_df.collect())
    points = matrix[:, :7]
    weights = matrix[:, 7]
    labels = matrix[:, 8]
    optimal_cost = min(
        clustering_cost(points, weights, (0, *rest))
        for rest in product(range(4), repeat=7)
    )
    assert clustering_cost(points, weights, labels) <= 1.1 * optimal_cost
    assert_same_rows(
        segment_respondents(make_ratings_df(spark, patterns[::-1])), segments_df
    )


def test_revisit_probabilities_depend_only_on_rating_pattern(spark, data_dir):
    holdout_rows = [
        row for row in read_stored_responses(data_dir) if row["date"] >= TRAINING_CUTOFF
    ]
    result = models.revisit_prediction(spark, data_dir).collect()
    assert sum(row.responses for row in result) == len(holdout_rows)
    assert all(0 <= row.probability <= 1 for row in result)
    assert len({row[1:8] for row in result}) == len(
        {(row[1:8], row.probability) for row in result}
    )


def test_revisit_holdout_error_is_within_tolerance_of_overall_rating_baseline(
    spark, sample_rows
):
    train_labels = defaultdict(list)
    for row in sample_rows:
        answer = (row[REVISIT_COLUMN] or "").strip(" ").lower()
        if row["date"] < TRAINING_CUTOFF and answer in ("ya", "mungkin", "tidak"):
            for key in (
                (
                    row[OVERALL_RATING_COLUMN]
                    if row[OVERALL_RATING_COLUMN] in RATING_SCALE
                    else 0
                ),
                "all",
            ):
                train_labels[key].append(answer == "ya")
    responses_df = make_dataframe(spark, sample_rows, STORED_RESPONSES_SCHEMA)
    predictions = predict_revisits(responses_df, TRAINING_CUTOFF).collect()

    def sum_squared_error(predict):
        outcomes = [
            (predict(row), row.positives, row.labelled - row.positives)
            for row in predictions
        ]
        return sum(
            n_pos * (1 - prob) ** 2 + n_neg * prob**2 for prob, n_pos, n_neg in outcomes
        )

    baseline_error = sum_squared_error(
        lambda row: fmean(train_labels[row.overall_event] or train_labels["all"])
    )
    assert sum_squared_error(lambda row: row.probability) <= 1.1 * baseline_error


def test_sentiment_scores_are_in_range_and_case_insensitive(spark, data_dir):
    result = models.comment_sentiment(spark, data_dir).collect()
    scores = {(row.comment.lower(), row.score) for row in result}
    assert len(dict(scores)) == len(scores)
    assert all(0 <= score <= 1 for _, score in scores)


def test_sentiment_holdout_auc_meets_threshold(spark, sample_rows):
    responses_df = make_dataframe(spark, sample_rows, STORED_RESPONSES_SCHEMA)
    scored_df = predict_comment_sentiment(responses_df, TRAINING_CUTOFF).select(
        "score", "positives", "negatives"
    )
    scores, positives, negatives = np.array(scored_df.collect()).T
    concordance = (np.sign(np.subtract.outer(scores, scores)) + 1) / 2
    assert (
        positives @ concordance @ negatives >= 0.8 * positives.sum() * negatives.sum()
    )


def test_topic_extraction_finds_known_themes_and_their_sentiment(spark):
    # Synthetic comments. "Next time" also starts clauses, but no opinion is ever expressed about it.
    comments = {
        ("Concert", 5): "Sound very good. Seats quite good, next time earlier",
        ("Concert", 1): "seats very cramped Seats quite cramped, next time earlier",
        ("Lecture", 2): "sound very patchy sound quite patchy! Seats as expected",
        (
            "Lecture",
            4,
        ): "Sound quite good 🎉 sound very good. Seats as expected; seats, seats",
    }
    rows = [
        make_response(
            event, BASE_TIME, **{OVERALL_RATING_COLUMN: rating, COMMENT_COLUMN: text}
        )
        for (event, rating), text in comments.items()
    ]
    themes_df = extract_comment_topics(
        make_dataframe(spark, rows * 20, STORED_RESPONSES_SCHEMA)
    )
    assert themes_df.orderBy("event", "theme").collect() == [
        ("Concert", "seats", 60, 20, 40, 0.75, ["good"], ["cramped"]),
        ("Concert", "sound", 20, 20, 0, 0.25, ["good"], ["patchy"]),
        ("Lecture", "seats", 80, 0, 0, 0.5, ["good"], ["cramped"]),
        ("Lecture", "sound", 80, 40, 40, 0.5, ["good"], ["patchy"]),
    ]


def test_theme_shares_sum_to_one_per_event(spark, data_dir):
    shares = Counter()
    for row in collect_sorted_records(models.comment_topics(spark, data_dir)):
        assert row["praise"] + row["complaints"] <= row["mentions"]
        shares[row["event"]] += row["share"]
    assert list(shares.values()) == pytest.approx([1] * len(shares))
