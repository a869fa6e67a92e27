"""Test the quality classifier's solver, held-out accuracy and edge-case handling."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from formhouse.llm import queries
from formhouse.llm.learning import SampleLimit, fit_sigmoid, sample_labelled_documents
from formhouse.llm.quality_classifier import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import make_dataframe

LABEL_COLUMNS = {"doc_id": "bigint", "label": "int"}


def shouted(text):
    return " ".join(f"{word.upper()}!!" for word in text.split())


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(n, (shouted, str)[n % 2](generate_text(rng, 60)), "a") for n in range(80)]
    labels = [(n, n % 2) for n in range(80)] + [(None, 1), (3, None), (4, 7), (999, 0)]
    return fit_quality_model(
        documents(spark, rows), make_dataframe(spark, labels, LABEL_COLUMNS)
    )


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(3)
    labels = rng.choice([-1.0, 1.0], 60)
    features = rng.normal(size=(60, 2)) + labels[:, None] * [0.8, -0.3] + 0.4
    weights, bias = dual_coordinate_descent(
        [(np.arange(2), x) for x in features], labels, 2, 0.1
    )

    def objective(candidates):
        margins = labels[:, None] * (
            np.column_stack([features, np.ones(60)]) @ candidates.T
        )
        return (candidates**2).sum(axis=1) / 2 + 0.1 * np.maximum(1 - margins, 0).sum(
            axis=0
        )

    grid = np.array(list(product(np.linspace(-1.5, 1.5, 41), repeat=3)))
    assert objective(np.array([[*weights, bias]]))[0] <= objective(grid).min() * 1.01


def test_calibration_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000)
    sigmoid = fit_sigmoid(
        raw_scores, rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * raw_scores))
    )
    assert (sigmoid.slope, sigmoid.intercept) == pytest.approx((2, -1), abs=0.1)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scored) == len(read_sample_rows(sample_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) > 0.9


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored = (
        score_quality(documents(spark, make_edge_case_rows()), model)
        .select("text", "score")
        .collect()
    )
    assert len(scored) == len(make_edge_case_rows())
    assert len(set(scored)) == len({row.text for row in scored})
    assert all(
        0 < row.score <= 1 if words_of(row.text) else row.score == 0 for row in scored
    )


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    rng = Random(2)
    prefix = generate_text(rng, 20)
    corpus_df = documents(
        spark,
        [(1, prefix, "a"), (2, f"{prefix} {shouted(generate_text(rng, 900))}", "a")],
    )
    assert (
        drop_low_quality(corpus_df, model, 0.7).collect()
        == corpus_df.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0.2)]
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    corpus_df = documents(spark, [(1, "one", "a"), (2, "two", "a")])
    model = fit_quality_model(corpus_df, make_dataframe(spark, labels, LABEL_COLUMNS))
    scored = score_quality(corpus_df, model).collect()
    assert [row.score for row in scored] == pytest.approx([score] * 2)
    assert score_quality(corpus_df.limit(0), model).isEmpty()


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    corpus_df = spark.range(300).selectExpr(
        "id AS doc_id", "if(id < 100, 'copy', id || 'xx') AS text"
    )
    labels_df = corpus_df.select("doc_id", (col("doc_id") >= 100).alias("label"))
    for limit, expected_positives in (
        (SampleLimit(20, 10**6), 20),
        (SampleLimit(20, 50), 10),
    ):
        sample_df = sample_labelled_documents(corpus_df, labels_df, limit)
        assert dict(sample_df.groupBy("label").count().collect()) == {
            0: 1,
            1: expected_positives,
        }
