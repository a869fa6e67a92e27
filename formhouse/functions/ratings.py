"""Functions for parsing and validating rating answers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    lit,
    rint,
    size,
    transform,
    try_divide,
    when,
)

from formhouse.schema import HIGHEST_RATING, LOWEST_RATING

MIN_SATISFIED_RATING = 4
MAX_DISSATISFIED_RATING = 2


def parse_rating(text: Column) -> Column:
    """Parse a plain decimal as a double. ``4,5``, ``1e3``, ``NaN`` and words return null."""
    return when(text.rlike(r"^ *-?\d{1,9}(\.\d+)? *\z"), text).try_cast("double")


def mean_rating(answers: Column) -> Column:
    """Average the numeric answers in an array and round to an integer, with ties to even."""
    ratings = array_compact(transform(answers, lambda text: parse_rating(text)))
    total = aggregate(ratings, lit(0.0), lambda acc, x: acc + x)
    return rint(try_divide(total, size(ratings)))


def valid_rating_or_null(column: str) -> Column:
    """Return the rating in ``column`` if it is in range, else null so that aggregates skip it."""
    rating = col(column)
    return when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating)
