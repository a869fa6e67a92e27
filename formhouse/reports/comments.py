"""Reports on free-text comments and answers to non-standard questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline_outer,
    lit,
    trim,
    when,
    xxhash64,
)

from formhouse.functions.people import mask_contacts, usable_address
from formhouse.functions.ratings import (
    MIN_SATISFIED_RATING,
    MAX_DISSATISFIED_RATING,
    valid_rating_or_null,
)
from formhouse.functions.text import distinct_words, normalize_answer, has_text_content
from formhouse.operators.groups import top_n_per_group
from formhouse.runtime import materialize
from formhouse.schema import (
    COMMENT_COLUMN,
    MIN_ANONYMITY_GROUP_SIZE,
    OVERALL_RATING_COLUMN,
)


def comment_keywords(
    cleansed: DataFrame, top_n: int = 10, min_length: int = 4
) -> DataFrame:
    """Return each event's top words by document frequency, with the commenters' mean rating."""
    words = explode(distinct_words(col(COMMENT_COLUMN), min_length))
    word_stats = (
        cleansed.select(
            "event",
            words.alias("word"),
            valid_rating_or_null(OVERALL_RATING_COLUMN).alias("rating"),
        )
        .groupBy("event", "word")
        .agg(count("*").alias("comments"), avg("rating").alias("mean_overall"))
    )
    top_words = top_n_per_group(
        word_stats, ["event"], [desc("comments"), "word"], top_n
    )
    return top_words.select("event", "position", "word", "comments", "mean_overall")


def comment_review_sample(
    cleansed: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Sample comments, stratified by event and satisfaction band (low, middle or high).

    Sampling uses a hash of the text, so row order and duplicates do not affect the result.
    """
    rating = valid_rating_or_null(OVERALL_RATING_COLUMN)
    band = (
        when(rating <= MAX_DISSATISFIED_RATING, "low")
        .when(rating >= MIN_SATISFIED_RATING, "high")
        .otherwise("middle")
    )
    candidates = (
        cleansed.filter(has_text_content(col(COMMENT_COLUMN)) & rating.isNotNull())
        .select("event", band.alias("band"), col(COMMENT_COLUMN).alias("comment"))
        .distinct()
    )
    stratum_keys = ["event", "band"]
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        count("*").alias("candidates")
    )
    hash_order = [xxhash64(lit(seed), *stratum_keys, "comment"), "comment"]
    sampled = top_n_per_group(candidates, stratum_keys, hash_order, sample_size).join(
        stratum_sizes, stratum_keys
    )
    return sampled.selectExpr(
        *stratum_keys, "position AS pick", "candidates", "comment"
    )


def extra_answer_summary(harmonized: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent answers to unmapped questions, which warehouse reports don't cover.

    Extras are not masked upstream, so contact details are masked here. An answer is suppressed
    unless it came from at least ``MIN_ANONYMITY_GROUP_SIZE`` distinct email addresses, so one
    frequent respondent cannot meet the threshold alone.
    """
    answer = mask_contacts(normalize_answer(col("value")))
    answer_counts = materialize(
        harmonized.select("email", inline_outer("extras"))
        .filter(trim("value") != "")
        .groupBy(col("header").alias("question"), answer.alias("answer"))
        .agg(
            count("*").alias("responses"),
            count_distinct(usable_address(col("email"))).alias("people"),
        )
    )
    question_totals = answer_counts.groupBy("question").agg(
        F.sum("responses").alias("answered")
    )
    top_answers = top_n_per_group(
        answer_counts, ["question"], [desc("responses"), "answer"], top_n
    )
    return (
        top_answers.filter(col("people") >= MIN_ANONYMITY_GROUP_SIZE)
        .join(question_totals, "question")
        .selectExpr(
            "question",
            "position",
            "answer",
            "responses",
            "responses / answered AS share",
        )
    )
