"""Event scores adjusted for the rating bias of the respondents' institutions.

A rating is modelled as the global mean plus an event effect and an institution effect, fitted by
ridge regression. The normal equations have one unknown per event and per institution, and one
symmetric off-diagonal term per observed pair. They are solved by the conjugate gradient method with
a diagonal (Jacobi) preconditioner. Each iteration is one join and one aggregation, and only four
sums are returned to the driver.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
)

from formhouse.functions.names import repair_na
from formhouse.functions.ratings import valid_rating_or_null
from formhouse.runtime import materialize, staged
from formhouse.schema import NA, OVERALL_RATING_COLUMN

L2_PENALTY = 10.0

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 5_000


def compute_adjusted_event_scores(
    cleansed_df: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Return each rated event's raw mean rating and its score adjusted for institution bias."""
    institution = coalesce(repair_na(col("instansi")), lit(NA))
    # Prefix the keys to avoid collisions, since an event and an institution may share a name.
    pairs_df = materialize(
        cleansed_df.filter(valid_rating_or_null(OVERALL_RATING_COLUMN).isNotNull())
        .groupBy(
            concat(lit("e"), "event").alias("event"),
            concat(lit("i"), institution).alias("institution"),
        )
        .agg(count("*").alias("rated"), F.sum(OVERALL_RATING_COLUMN).alias("points"))
    )
    [global_mean] = pairs_df.selectExpr("coalesce(sum(points) / sum(rated), 0)").first()
    centred_df = pairs_df.withColumn(
        "excess", col("points") - col("rated") * global_mean
    ).drop("points")
    events_df = pairs_df.groupBy(col("event").alias("unknown")).agg(
        F.sum("rated").alias("rated"), expr("sum(points) / sum(rated) AS mean_rating")
    )
    return events_df.join(_fit_effects(centred_df, penalty), "unknown").select(
        substr("unknown", lit(2)).alias("event"),
        "rated",
        "mean_rating",
        (col("effect") + global_mean).alias("adjusted_score"),
    )


def _fit_effects(pairs_df: DataFrame, penalty: float) -> DataFrame:
    # Every iteration shuffles the off-diagonal entries, so replace string keys with integer IDs first.
    exploded_df = pairs_df.selectExpr(
        "explode(array(event, institution)) AS unknown", "rated", "excess"
    )
    unknowns_df = materialize(
        exploded_df.groupBy("unknown")
        .agg(
            (F.sum("rated") + float(penalty)).alias("weight"),
            F.sum("excess").alias("residual"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    off_diagonal_df = materialize(
        pairs_df.join(unknowns_df.selectExpr("unknown AS event", "id AS a"), "event")
        .join(
            unknowns_df.selectExpr("unknown AS institution", "id AS b"), "institution"
        )
        .selectExpr("stack(2, a, b, b, a) AS (id, other)", "rated")
    )
    effects_df = _solve_normal_equations(unknowns_df.drop("unknown"), off_diagonal_df)
    return unknowns_df.select("id", "unknown").join(effects_df, "id")


def _solve_normal_equations(
    unknowns_df: DataFrame, off_diagonal_df: DataFrame
) -> DataFrame:
    state_df = unknowns_df.selectExpr(
        "*", "0D AS effect", "residual / weight AS direction"
    )
    if unknowns_df.isEmpty():
        return state_df.select("id", "effect")
    target_error = None
    with ExitStack() as staging_stack:
        for _ in range(_MAX_ITERATIONS):
            observation = Observation()
            # These four inner products give both the step size and the error after the step.
            observed_df = _with_matrix_vector_product(
                state_df, off_diagonal_df
            ).observe(
                observation,
                expr("sum(residual * residual / weight) AS error"),
                expr("sum(direction * image) AS curvature"),
                expr("sum(residual * image / weight) AS overlap"),
                expr("sum(image * image / weight) AS spread"),
            )
            # Release the previous iteration's staged data as soon as the new state is written.
            with staging_stack.pop_all():
                state_df = staging_stack.enter_context(staged(observed_df))
            error, curvature, cross_term, quadratic_term = observation.get.values()
            target_error = (
                error * _TOLERANCE**2 if target_error is None else target_error
            )
            if error <= target_error:
                return materialize(state_df.select("id", "effect"))
            alpha = error / curvature
            beta = (
                max(error - 2 * alpha * cross_term + alpha**2 * quadratic_term, 0.0)
                / error
            )
            residual = col("residual") - col("image") * alpha
            state_df = state_df.withColumns(
                {
                    "effect": col("effect") + col("direction") * alpha,
                    "residual": residual,
                    "direction": residual / col("weight") + col("direction") * beta,
                }
            ).drop("image")
    raise ArithmeticError(
        f"the event effects did not converge in {_MAX_ITERATIONS} steps"
    )


def _with_matrix_vector_product(
    state_df: DataFrame, off_diagonal_df: DataFrame
) -> DataFrame:
    """Add an ``image`` column: the product of the normal equations matrix and ``direction``."""
    directions_df = state_df.selectExpr("id AS other", "direction")
    off_diagonal_terms_df = off_diagonal_df.join(directions_df, "other").selectExpr(
        "id", "rated * direction AS image"
    )
    diagonal_terms_df = state_df.selectExpr("*", "weight * direction AS image")
    passthrough_aggs = [
        F.max(name).alias(name) for name in state_df.columns if name != "id"
    ]
    terms_df = diagonal_terms_df.unionByName(
        off_diagonal_terms_df, allowMissingColumns=True
    )
    return terms_df.groupBy("id").agg(*passthrough_aggs, F.sum("image").alias("image"))
