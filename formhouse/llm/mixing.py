"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents that repeats once exhausted. A document's virtual
finish time is its source's cumulative word count divided by the source's target. Sorting all
documents by finish time interleaves the sources proportionally throughout the stream, which is
then truncated at the word budget. See Demers, Keshav and Shenker, "Analysis and Simulation
of a Fair Queueing Algorithm" (1989).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from formhouse.llm.frames import (
    null_safe_join_key,
    unwrap_rows,
    with_exclusive_prefix_sum,
    wrap_rows,
)
from formhouse.llm.words import WORD_PATTERN
from formhouse.operators.groups import sum_or_zero
from formhouse.operators.joins import join_by_size, join_aggregated
from formhouse.runtime import materialize

_DOCUMENT_KEY_COLUMNS = ["source_key", "doc_key"]


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``stream`` has one row per selected document and epoch."""

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def rows(self) -> DataFrame:
        """Return each document once per ``epoch`` in which it is selected.

        ``position`` is the document's word offset in the mix.
        """
        selected = wrap_rows(self.documents, **_keys()).join(
            self.stream, _DOCUMENT_KEY_COLUMNS
        )
        return unwrap_rows(selected, "epoch", "position")

    def summary(self) -> DataFrame:
        """Return each input row's size, source size, source target, words ``taken`` and repeats."""
        repeats = self.stream.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            count("*").alias("repeats")
        )
        joined = join_aggregated(
            self.sizes, repeats, _DOCUMENT_KEY_COLUMNS, "left"
        ).fillna(0, ["repeats"])
        return join_by_size(joined, self.targets, ["source_key"]).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the corpus word count, by ``weights`` (source, weight).

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by less than one document,
    and the mix never exceeds the budget. The result is deterministic for given rows and seed.

    Null text has no words. A null source is treated like any other; a source with no weight or no
    words contributes nothing. Within a source, rows with the same ``doc_id``, or with a null
    ``doc_id`` and the same text, are selected together. Ties in finish time are broken by source.
    An empty corpus produces an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    keyed = wrap_rows(documents, **_keys(), size=word_count)
    sizes = materialize(keyed.select("row.doc_id", *_DOCUMENT_KEY_COLUMNS, "size"))
    targets, budget = _compute_source_targets(sizes, weights, budget_ratio, max_epochs)
    scheduled = materialize(_schedule_documents(sizes, targets, seed))
    sort_keys = ["finish_time", "source_key", "epoch", "doc_key"]
    ordered = with_exclusive_prefix_sum(scheduled, sort_keys, col("size"), "position")
    stream = ordered.filter(col("position") + col("size") <= budget)
    return MixPlan(documents, sizes, targets, stream)


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_exclusive_prefix_sum(
        sources, [asc_nulls_last("source")], lit(1), "rank"
    )
    weight = get(
        lit(list(map(float, weights))), (col("rank") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _keys() -> dict[str, Column]:
    return {
        "source_key": null_safe_join_key(col("source")),
        "doc_key": coalesce(col("doc_id"), xxhash64("text")),
    }


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> tuple[DataFrame, float]:
    """Allocate by water-filling: raise words per unit weight until capped targets sum to the budget."""
    source_weights = weights.groupBy(
        null_safe_join_key(col("source")).alias("source_key")
    ).agg(greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"))
    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "source_key", "left").fillna(0.0, ["weight"])
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight)),
        ).first()
        budget = budget_ratio * total_words
        if (
            not uncapped_weight
            or (next_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            break
        level = next_level
    target = least(cap, weight * level)
    return sources.select("source_key", "source_size", target.alias("target")), budget


def _schedule_documents(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute finish times for (document, epoch) pairs that start before their source's target."""
    document_sizes = sizes.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sum("size").alias("size")
    )
    sort_keys = ["source_key", xxhash64(lit(seed), "doc_key"), "doc_key"]
    shuffled = with_exclusive_prefix_sum(
        document_sizes, sort_keys, col("size"), "before"
    )
    source_offsets = shuffled.groupBy("source_key").agg(F.min("before").alias("origin"))
    queues = source_offsets.join(targets.filter("target > 0"), "source_key")
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    start_offset = col("epoch") * col("source_size") + col("before") - col("origin")
    finish_time = (start_offset + col("size")) / col("target")
    return (
        join_by_size(shuffled, queues, ["source_key"])
        .withColumn("epoch", explode(epochs))
        .filter(start_offset < col("target"))
        .select(
            *_DOCUMENT_KEY_COLUMNS, "epoch", "size", finish_time.alias("finish_time")
        )
    )
