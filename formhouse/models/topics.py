"""Aspect-based opinion mining to find what comments praise and complain about.

Feedback is mostly short clauses with an aspect followed by an opinion: "the sound, rather
patchy". Opinion words are learned from the ratings submitted with the comments. A theme is a
non-opinion word that usually starts its clause and is often followed by an opinion word. No
lexicon is needed and the vocabulary size is unbounded. See Hu and Liu, "Mining and Summarizing
Customer Reviews" (2004).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lead,
    lower,
    posexplode,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from formhouse.functions.names import surrogate_key
from formhouse.functions.text import has_text_content, extract_words
from formhouse.models.sentiment import (
    COUNT_COLUMNS,
    downweight_duplicates,
    aggregate_comment_labels,
    compute_word_weights,
)
from formhouse.operators.groups import (
    prevent_recomputation,
    top_n_per_group,
    sum_or_zero,
    with_group_aggregates,
)
from formhouse.runtime import materialize
from formhouse.schema import COMMENT_COLUMN

# An opinion word's usage rate differs by at least this factor between satisfied and dissatisfied.
MIN_OPINION_RATIO = 4.0
MIN_MENTIONS = 5
MIN_CLAUSE_INITIAL_SHARE = 0.5
MIN_OPINION_SHARE = 0.25
NUM_TYPICAL_WORDS = 3

# Split on any symbol except a hyphen or apostrophe, and before a capital after a lowercase word.
_CLAUSE_END_PATTERN = r"[^\p{L}\p{N} '-]+|(?<=\p{Ll}) (?=\p{Lu})"


def extract_comment_topics(
    cleansed: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Count ``mentions``, ``praise`` and ``complaints`` per event and ``theme``.

    ``share`` is the theme's fraction of the event's theme mentions. ``praised_as`` and
    ``faulted_as`` list its most frequent positive and negative opinion words across all events.
    """
    clauses = materialize(_extract_clauses(cleansed))
    texts = (
        downweight_duplicates(clauses)
        .groupBy("comment")
        .agg(*[F.sum(n).alias(n) for n in COUNT_COLUMNS])
    )
    aspect_opinions = materialize(
        _extract_aspect_opinions(texts, _classify_word_roles(texts, min_mentions))
    )
    themes = _select_themes(aspect_opinions)
    theme_mentions = aspect_opinions.drop("responses").join(
        themes, "theme", "left_semi"
    )
    per_event = (
        _with_clause_id(clauses)
        .join(theme_mentions, "clause")
        .groupBy("event", "theme")
        .agg(
            F.sum("responses").alias("mentions"),
            sum_or_zero(when(col("pleased"), col("responses"))).alias("praise"),
            sum_or_zero(when(~col("pleased"), col("responses"))).alias("complaints"),
        )
    )
    return (
        with_group_aggregates(per_event, ["event"], all_mentions=F.sum("mentions"))
        .join(themes, "theme")
        .selectExpr(
            *per_event.columns,
            "mentions / all_mentions AS share",
            "praised_as",
            "faulted_as"
        )
    )


def _extract_clauses(cleansed: DataFrame) -> DataFrame:
    """Split comments into clauses and aggregate label counts per event and distinct clause."""
    with_comments = cleansed.filter(has_text_content(col(COMMENT_COLUMN)))
    clauses = with_comments.withColumn(
        COMMENT_COLUMN, explode(split(COMMENT_COLUMN, _CLAUSE_END_PATTERN))
    )
    return aggregate_comment_labels(
        clauses.withColumn(COMMENT_COLUMN, lower(trim(COMMENT_COLUMN))), "event"
    )


def _with_clause_id(clauses: DataFrame) -> DataFrame:
    """Add a ``clause`` surrogate key to avoid shuffling the full text with each of its words."""
    return clauses.withColumn(
        "clause", prevent_recomputation(surrogate_key(col("comment")))
    )


def _explode_words_with_position(texts: DataFrame) -> DataFrame:
    words = posexplode(extract_words(col("comment"))).alias("place", "word")
    return _with_clause_id(texts).select("clause", "responses", words)


def _classify_word_roles(texts: DataFrame, min_mentions: int) -> DataFrame:
    """Return opinion words, with polarity in ``pleased``, and aspect words, where it is null."""
    usage = (
        _explode_words_with_position(texts)
        .groupBy("word")
        .agg(
            F.sum("responses").alias("uses"),
            expr("sum(if(place = 0, responses, 0)) AS opens"),
        )
    )
    weight, uses = col("weight"), col("uses")
    is_opinion = F.abs(weight) >= math.log(MIN_OPINION_RATIO)
    is_aspect = col("opens") >= uses * MIN_CLAUSE_INITIAL_SHARE
    roles = usage.join(compute_word_weights(texts), "word").filter(
        (uses >= min_mentions) & (is_opinion | is_aspect)
    )
    return materialize(
        roles.select("word", when(is_opinion, weight > 0).alias("pleased"))
    )


def _extract_aspect_opinions(texts: DataFrame, roles: DataFrame) -> DataFrame:
    """Pair each aspect word in a clause with the first ``opinion``, if any, before the next one."""
    clause_window = Window.partitionBy("clause").orderBy("place")
    next_polarity = lead("pleased").over(clause_window)
    return (
        _explode_words_with_position(texts)
        .join(roles, "word")
        .select(
            "clause",
            "responses",
            when(col("pleased").isNull(), col("word")).alias("theme"),
            when(next_polarity.isNotNull(), lead("word").over(clause_window)).alias(
                "opinion"
            ),
            next_polarity.alias("pleased"),
        )
        .dropna(subset="theme")
    )


def _select_themes(aspect_opinions: DataFrame) -> DataFrame:
    """Return aspects that meet ``MIN_OPINION_SHARE``, with their top opinion words by polarity."""
    pair_counts = aspect_opinions.groupBy("theme", "pleased", "opinion").agg(
        F.sum("responses").alias("times")
    )
    opinion_share = F.sum(when(col("opinion").isNotNull(), col("times"))) / F.sum(
        "times"
    )
    theme_opinions = with_group_aggregates(
        pair_counts, ["theme"], judged_share=opinion_share
    ).filter(col("judged_share") >= MIN_OPINION_SHARE)
    top_opinions = top_n_per_group(
        theme_opinions,
        ["theme", "pleased"],
        [desc("times"), "opinion"],
        NUM_TYPICAL_WORDS,
    )

    def collect_opinions(condition: Column) -> Column:
        ranked = collect_list(when(condition, struct("position", "opinion")))
        return sort_array(ranked)["opinion"]

    is_positive = col("pleased")
    return materialize(
        top_opinions.groupBy("theme").agg(
            collect_opinions(is_positive).alias("praised_as"),
            collect_opinions(~is_positive).alias("faulted_as"),
        )
    )
