"""Edit-distance clustering to detect typos that the label rules missed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from formhouse.functions.names import surrogate_key
from formhouse.operators.components import connected_components
from formhouse.operators.groups import with_group_aggregates
from formhouse.runtime import materialize

# Shorter labels are mostly abbreviations, where a single edit usually gives a different name.
MIN_LINKED_LENGTH = 8


def cluster_spellings(
    cleansed: DataFrame, column: str, min_length: int = MIN_LINKED_LENGTH
) -> DataFrame:
    """Cluster values linked by chains of single edits and propose each cluster's most frequent."""
    value = col(column)
    counts = (
        cleansed.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias("responses"))
    )
    lowercased = when(length(value) >= min_length, lower(value))
    values = materialize(counts.withColumn("node", surrogate_key(lowercased)))
    texts = values.dropna(subset="node").select(lowercased).distinct()
    components = connected_components(build_single_edit_edges(texts))
    # Values shorter than min_length have a null node and form singleton clusters.
    cluster_key = struct(
        coalesce("component", "node"), when(col("node").isNull(), value)
    )
    clustered = with_group_aggregates(
        values.join(components, "node", "left").withColumn("cluster", cluster_key),
        ["cluster"],
        proposed=F.min(struct(-col("responses"), column))[column],
        spellings=count("*"),
        cluster_responses=F.sum("responses"),
    )
    return clustered.select(
        column, "responses", "proposed", "spellings", "cluster_responses"
    )


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges between text hashes, connecting exactly the texts linked by single-edit chains.

    Each text is bucketed under every pattern formed by substituting or inserting one wildcard.
    Texts in a bucket are all one edit apart, so an edge from each to the bucket's minimum node
    preserves connectivity without generating all pairs. Bucket size is bounded by the alphabet.

    A pattern is keyed by the hashes of the prefix and suffix around its wildcard. Both are
    cumulative XORs over the characters, so the cost is linear in text length, not quadratic.
    """
    characters = array_append(split("text", ""), lit(""))
    char_hashes = (
        texts.toDF("text")
        .select(surrogate_key(col("text")), length("text"), characters)
        .toDF("node", "length", "characters")
        .select("node", "length", posexplode("characters").alias("spot", "character"))
        .withColumn("left", xxhash64("spot", "character"))
        .withColumn("right", xxhash64(col("length") - col("spot"), "character"))
    )
    char_window = Window.partitionBy("node").orderBy("spot")
    suffix_hash = bit_xor("right").over(Window.partitionBy("node"))
    suffix_hash = suffix_hash.bitwiseXOR(bit_xor("right").over(char_window))
    prefix_hash = bit_xor("left").over(char_window).bitwiseXOR(col("left"))
    patterns = (
        char_hashes.withColumns({"before": prefix_hash, "after": suffix_hash})
        .selectExpr(
            "*", "explode(array(after ^ right, if(spot < length, after, NULL))) AS rest"
        )
        .dropna(subset="rest")
    )
    min_node = F.min("node").over(Window.partitionBy("before", "rest"))
    return (
        patterns.select("node", min_node.alias("least"))
        .filter("node != least")
        .distinct()
    )
