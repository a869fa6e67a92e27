"""Rating reports for events, their organising cabinets and their speakers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    split,
    substr,
    trim,
    trunc,
    try_divide,
    var_pop,
    when,
)

from formhouse.functions.ratings import MIN_SATISFIED_RATING, valid_rating_or_null
from formhouse.functions.text import normalize_answer
from formhouse.functions.times import month_bucket
from formhouse.operators.groups import top_n_per_group, sum_or_zero, append_null_row
from formhouse.operators.joins import join_aggregated
from formhouse.rules import TALK_MARKER
from formhouse.schema import (
    ASPECTS,
    HIGHEST_RATING,
    LOWEST_RATING,
    NA,
    RATING_COLUMNS,
    REVISIT_ANSWERS,
    REVISIT_YES,
)

_OVERALL_RATE_COLUMN = "overall_event_rates"


def event_scorecard(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Return each event's mean ratings and the share of respondents who would attend again."""
    answer = normalize_answer(col("revisit_expectation"))
    revisit_share = try_divide(
        count_if(answer == REVISIT_YES), count_if(answer.isin(*REVISIT_ANSWERS))
    )
    scores = facts.groupBy("event_name").agg(
        count("*").alias("responses"),
        *[
            avg(valid_rating_or_null(f"{aspect}_rates")).alias(f"mean_{aspect}")
            for aspect in ASPECTS
        ],
        revisit_share.alias("revisit_share"),
    )
    return _join_event_cabinets(scores, events, "responses")


def cabinet_rollup(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate reach and satisfaction by cabinet and quarter, with subtotals and a grand total."""
    rating = valid_rating_or_null(_OVERALL_RATE_COLUMN)
    institution = col("instance_name")
    # Pre-aggregate by event and institution because the rollup multiplies rows.
    audience_stats = facts.groupBy("event_name", institution).agg(
        count("*").alias("rows"),
        count(rating).alias("rated"),
        F.sum(rating).alias("rating_sum"),
        count_if(rating >= MIN_SATISFIED_RATING).alias("satisfied"),
    )
    events_with_quarter = events.withColumn("quarter", trunc("held_at", "quarter"))
    level = (
        when(grouping("cabinet") == 1, "total")
        .when(grouping("quarter") == 1, "cabinet")
        .otherwise("quarter")
    )
    measures = {
        "responses": sum_or_zero("rows"),
        "events": count_distinct("event_name"),
        "institutions": count_distinct(when(institution != NA, institution)),
        "mean_overall": try_divide(F.sum("rating_sum"), F.sum("rated")),
        "satisfied_share": try_divide(F.sum("satisfied"), F.sum("rated")),
    }
    return (
        append_null_row(
            join_aggregated(audience_stats, events_with_quarter, ["event_name"])
        )
        .rollup("cabinet", "quarter")
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .filter("responses > 0 OR level = 'total'")
        .select("level", "cabinet", "quarter", *measures)
    )


def top_events_by_cabinet(
    facts: DataFrame, events: DataFrame, top_n: int = 5, min_rated: int = 10
) -> DataFrame:
    """Return each cabinet's highest-rated events among those with at least ``min_rated`` ratings."""
    rating = valid_rating_or_null(_OVERALL_RATE_COLUMN)
    scores = facts.groupBy("event_name").agg(
        count(rating).alias("rated"), avg(rating).alias("mean_overall")
    )
    order_by = [desc("mean_overall"), desc("rated"), "event_name"]
    eligible_events = _join_event_cabinets(scores, events, "rated").filter(
        col("rated") >= min_rated
    )
    top_events = top_n_per_group(eligible_events, ["cabinet"], order_by, top_n)
    return top_events.select(
        "cabinet", "position", "event_name", "rated", "mean_overall"
    )


def rating_distribution(cleansed: DataFrame) -> DataFrame:
    """Return a rating histogram for each question an event asked, including empty bins."""
    ratings = cleansed.select(
        "event", *[valid_rating_or_null(c).alias(a) for a, c in RATING_COLUMNS.items()]
    )
    answers = ratings.unpivot(
        "event", list(RATING_COLUMNS), "aspect", "rating"
    ).dropna()
    bin_counts = [
        count_if(col("rating") == n) for n in range(LOWEST_RATING, HIGHEST_RATING + 1)
    ]
    return (
        answers.groupBy("event", "aspect")
        .agg(array(*bin_counts).alias("bars"), count("*").alias("answers"))
        .select(
            "event", "aspect", "answers", posexplode("bars").alias("index", "responses")
        )
        .selectExpr(
            "event",
            "aspect",
            f"bigint(index + {LOWEST_RATING}) AS rating",
            "responses",
            "responses / answers AS share",
        )
    )


def rating_reliability(cleansed: DataFrame) -> DataFrame:
    """Measure internal consistency and straight-lining in each event's ratings.

    For each event's most frequent set of two or more answered ``questions``, report Cronbach's
    ``alpha`` and the share of respondents who gave every question the same rating.
    """
    ratings = cleansed.select(
        "event", *[valid_rating_or_null(c).alias(a) for a, c in RATING_COLUMNS.items()]
    )
    answered_aspects = concat_ws(
        ",", *[when(isnotnull(aspect), aspect) for aspect in ASPECTS]
    )
    total_score = sum(coalesce(aspect, lit(0)) for aspect in ASPECTS)
    item_variance_sum = sum(coalesce(var_pop(aspect), lit(0)) for aspect in ASPECTS)
    question_sets = ratings.groupBy("event", answered_aspects.alias("asked")).agg(
        count("*").alias("responses"),
        (1 - try_divide(item_variance_sum, var_pop(total_score))).alias(
            "shared_spread"
        ),
        avg((least(*ASPECTS) == greatest(*ASPECTS)).cast("int")).alias("uniform_share"),
    )
    multi_question_sets = question_sets.withColumn(
        "questions", split("asked", ",")
    ).filter("size(questions) > 1")
    return top_n_per_group(
        multi_question_sets, ["event"], [desc("responses"), "asked"], 1
    ).selectExpr(
        "event",
        "questions",
        "responses",
        "size(questions) / (size(questions) - 1) * shared_spread AS alpha",
        "uniform_share",
    )


def monthly_rating_trend(facts: DataFrame, window_months: int = 3) -> DataFrame:
    """Return monthly volume and satisfaction with a moving average, including empty months."""
    rating = valid_rating_or_null(_OVERALL_RATE_COLUMN)
    active_months = facts.groupBy(
        month_bucket(col("timestamp")).alias("busy_month")
    ).agg(
        count("*").alias("responses"),
        count(rating).alias("rated"),
        sum_or_zero(rating).alias("points"),
    )
    # From here on there is one row per calendar month, so unpartitioned windows are small.
    next_active_month = lead("busy_month").over(Window.orderBy("busy_month"))
    month_ranges = active_months.withColumn(
        "until", coalesce(add_months(next_active_month, -1), "busy_month")
    )
    all_months = month_ranges.withColumn(
        "month", explode(sequence("busy_month", "until", expr("INTERVAL 1 MONTH")))
    ).selectExpr(
        "month",
        *[f"if(month = busy_month, {c}, 0) AS {c}" for c in active_months.columns[1:]],
    )
    month_window = Window.orderBy("month")
    trailing_window = month_window.rowsBetween(1 - window_months, 0)
    mean = try_divide("points", "rated")
    moving_mean = try_divide(
        F.sum("points").over(trailing_window), F.sum("rated").over(trailing_window)
    )
    return all_months.select(
        *("month", "responses", "rated"),
        mean.alias("mean_overall"),
        lag(mean).over(month_window).alias("previous_mean"),
        moving_mean.alias("moving_mean"),
    )


def speaker_scorecard(
    sheet_rows: DataFrame, talk_marker: str = TALK_MARKER
) -> DataFrame:
    """Aggregate ratings per speaker across events, using raw cells because cleansing averages them."""
    prefix = f"{talk_marker} "
    integer_rating_regex = rf"^ *([{LOWEST_RATING}-{HIGHEST_RATING}])(\.0+)? *\z"
    talk_ratings = (
        sheet_rows.select("sheet_id", inline("cells"))
        .filter(
            col("header").startswith(prefix) & col("value").rlike(integer_rating_regex)
        )
        .select(
            "sheet_id",
            trim(substr("header", lit(len(prefix) + 1))).alias("speaker"),
            regexp_extract("value", integer_rating_regex, 1)
            .cast("int")
            .alias("rating"),
        )
    )
    return (
        talk_ratings.filter(col("speaker") != "")
        .groupBy("speaker")
        .agg(
            count_distinct("sheet_id").alias("sheets"),
            count("*").alias("ratings"),
            avg("rating").alias("mean_rating"),
            avg((col("rating") >= MIN_SATISFIED_RATING).cast("int")).alias(
                "satisfied_share"
            ),
        )
    )


def _join_event_cabinets(
    scores: DataFrame, events: DataFrame, count_column: str
) -> DataFrame:
    """Join event scores to their cabinets. Duplicate dimension rows multiply ``count_column``."""
    event_cabinets = events.groupBy("event_name", "cabinet", "held_at").agg(
        count("*").alias("listed")
    )
    joined = event_cabinets.join(scores, "event_name")
    return joined.withColumn(count_column, col(count_column) * col("listed")).drop(
        "listed"
    )
