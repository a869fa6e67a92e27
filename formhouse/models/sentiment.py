"""Comment sentiment scoring, trained on the ratings submitted with the comments.

The model is naive Bayes over each comment's distinct words. It is stored as a table with one row
per word and applied with a join, so the vocabulary size is unbounded.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    log,
    log1p,
    sha2,
    sqrt,
    unhex,
)

from formhouse.functions.ratings import (
    MIN_SATISFIED_RATING,
    MAX_DISSATISFIED_RATING,
    valid_rating_or_null,
)
from formhouse.functions.text import distinct_words, has_text_content
from formhouse.operators.groups import prevent_recomputation, sum_or_zero
from formhouse.runtime import cached, materialize
from formhouse.schema import COMMENT_COLUMN, OVERALL_RATING_COLUMN

COUNT_COLUMNS = ("responses", "positives", "negatives")

# Neutral pseudocount added to every word, which shrinks the weights of rare words toward zero.
_SMOOTHING_PSEUDOCOUNT = 4.0

# Roughly how many respondents could plausibly write the same short comment independently.
_DUPLICATE_DAMPING_THRESHOLD = 10


def predict_comment_sentiment(cleansed: DataFrame, cutoff: date) -> DataFrame:
    """Train on responses before ``cutoff`` and score each distinct comment on or after it."""
    before_cutoff = col("date") < cutoff
    with cached(aggregate_comment_labels(cleansed.filter(before_cutoff))) as training:
        weights = materialize(compute_word_weights(downweight_duplicates(training)))
    return score_comments(
        aggregate_comment_labels(cleansed.filter(~before_cutoff)), weights
    )


def aggregate_comment_labels(cleansed: DataFrame, *keys: str) -> DataFrame:
    """Count total, satisfied and dissatisfied responses per ``keys`` and distinct comment."""
    rating = valid_rating_or_null(OVERALL_RATING_COLUMN)
    return (
        cleansed.filter(has_text_content(col(COMMENT_COLUMN)))
        .groupBy(*keys, col(COMMENT_COLUMN).alias("comment"))
        .agg(
            count("*").alias("responses"),
            count_if(rating >= MIN_SATISFIED_RATING).alias("positives"),
            count_if(rating <= MAX_DISSATISFIED_RATING).alias("negatives"),
        )
    )


def downweight_duplicates(comments: DataFrame) -> DataFrame:
    """Scale counts logarithmically so that a heavily duplicated comment cannot dominate."""
    duplicate_ratio = col("responses") / _DUPLICATE_DAMPING_THRESHOLD
    scale = log1p(duplicate_ratio) / duplicate_ratio
    return comments.withColumns(
        {n: (col(n) * scale).cast("decimal(8,6)") for n in COUNT_COLUMNS}
    )


def compute_word_weights(comments: DataFrame) -> DataFrame:
    """Compute each word's ``weight``: its log-likelihood ratio, satisfied vs. dissatisfied."""
    class_totals = comments.agg(
        sum_or_zero("positives") + 1, sum_or_zero("negatives") + 1
    ).first()
    positives, negatives = map(float, class_totals)
    prior = _SMOOTHING_PSEUDOCOUNT / (positives + negatives)
    ratio = (F.sum("positives") / positives + prior) / (
        F.sum("negatives") / negatives + prior
    )
    # Decimal sums do not depend on row order, which keeps scores deterministic.
    weight = log(ratio).cast("decimal(8,6)")
    words = comments.withColumn("word", explode(distinct_words(col("comment"))))
    return words.groupBy("word").agg(weight.alias("weight"))


def score_comments(comments: DataFrame, weights: DataFrame) -> DataFrame:
    """Add a ``score`` from 0 to 1 to distinct comments, or 0.5 if no word is in the vocabulary."""
    keyed = comments.withColumn(
        "digest", prevent_recomputation(unhex(sha2("comment", 256)))
    )
    words = keyed.select(
        "digest", explode_outer(distinct_words(col("comment"))).alias("word")
    )
    # Words in a comment are highly correlated, so divide by the square root of their count.
    logit = F.sum("weight").cast("double") / sqrt(count("*"))
    weighted_words = words.join(weights, "word")
    scores = weighted_words.groupBy("digest").agg(
        (1 / (1 + exp(-logit))).alias("score")
    )
    return keyed.join(scores, "digest", "left").fillna(0.5, "score").drop("digest")
