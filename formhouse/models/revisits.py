"""Predict from their ratings whether respondents would attend again."""

from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from formhouse.functions.ratings import valid_rating_or_null
from formhouse.functions.text import normalize_answer
from formhouse.operators.groups import append_null_row
from formhouse.runtime import cached, materialize
from formhouse.schema import (
    ASPECTS,
    HIGHEST_RATING,
    LOWEST_RATING,
    RATING_COLUMNS,
    REVISIT_COLUMN,
    REVISIT_ANSWERS,
    REVISIT_YES,
)

_RATING_MIDPOINT = (LOWEST_RATING + HIGHEST_RATING) // 2

# The overall rating is the strongest predictor, so it is one-hot encoded. The other aspects are
# centred on the scale midpoint, with missing ratings encoded as 0.
_FEATURE_EXPRESSIONS = {
    f"overall_is_{level}": f"int(overall_event = {level})"
    for level in range(LOWEST_RATING, HIGHEST_RATING + 1)
} | {
    f"{aspect}_lean": f"if({aspect} = 0, 0, {aspect} - {_RATING_MIDPOINT})"
    for aspect in ASPECTS
    if aspect != "overall_event"
}

# A pattern's observed rate outweighs the model prior once it has more labelled responses than this.
_MODEL_PRIOR_STRENGTH = 200


def predict_revisits(
    cleansed_df: DataFrame, cutoff: date, penalty: float = 1e-4
) -> DataFrame:
    """Train on responses before ``cutoff`` and score each event's rating patterns from then on.

    Logistic regression gives each pattern a prior probability, which is updated with the pattern's
    own training labels. ``labelled`` and ``positives`` accompany each ``probability`` for evaluation.
    """
    is_before_cutoff = col("date") < cutoff
    train_df = materialize(
        _aggregate_rating_patterns(cleansed_df.filter(is_before_cutoff)).filter(
            "labelled > 0"
        )
    )
    scoring_df = _aggregate_rating_patterns(
        cleansed_df.filter(~is_before_cutoff), "event"
    )
    train_counts_df = train_df.selectExpr(
        *ASPECTS, "labelled AS answers", "positives AS yeses"
    )
    probability = expr(
        f"(yeses + chance * {_MODEL_PRIOR_STRENGTH}) / (answers + {_MODEL_PRIOR_STRENGTH})"
    )
    return (
        _fit_logistic_regression(train_df, penalty)
        .transform(_with_features(scoring_df))
        .join(train_counts_df, list(ASPECTS), "left")
        .fillna(0, ["answers", "yeses"])
        .select(*scoring_df.columns, probability.alias("probability"))
    )


def _fit_logistic_regression(train_df: DataFrame, penalty: float) -> Transformer:
    # The null row adds a pseudocount of 0.5 per class, so that any training set can be fitted.
    # Weight patterns by the square root of their count, so a mass-duplicated response cannot skew the fit.
    examples_df = _with_features(
        append_null_row(train_df).fillna(0, ASPECTS)
    ).selectExpr(
        "features",
        "stack(2, 1D, coalesce(positives / sqrt(labelled), .5D),"
        " 0D, coalesce((labelled - positives) / sqrt(labelled), .5D)) AS (label, weight)",
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="chance",
        regParam=penalty,
        tol=1e-4,
    )
    with cached(examples_df.filter("weight > 0")) as cached_df:
        return estimator.fit(cached_df)


def _aggregate_rating_patterns(cleansed_df: DataFrame, *group_keys: str) -> DataFrame:
    answer = normalize_answer(col(REVISIT_COLUMN))
    ratings = [
        coalesce(valid_rating_or_null(RATING_COLUMNS[a]), lit(0)).alias(a)
        for a in ASPECTS
    ]
    return cleansed_df.groupBy(*group_keys, *ratings).agg(
        count("*").alias("responses"),
        count_if(answer.isin(*REVISIT_ANSWERS)).alias("labelled"),
        count_if(answer == REVISIT_YES).alias("positives"),
    )


def _with_features(patterns_df: DataFrame) -> DataFrame:
    features_df = patterns_df.withColumns(
        {name: expr(sql) for name, sql in _FEATURE_EXPRESSIONS.items()}
    )
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    )
    return assembler.transform(features_df).drop(*_FEATURE_EXPRESSIONS)
