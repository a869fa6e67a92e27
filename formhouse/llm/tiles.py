"""Find connected components of similar members in groups of any size, with bounded task size.

Each task compares the members of a tile in memory and emits one edge per member instead of all
pairs. A small group is a single tile. A large group is split into blocks, and each block is first
compared only with block 0, a random sample. For a cluster of near-duplicates, this connects almost
all members at linear cost. Only the members outside a group's largest component are then compared
with all of its blocks, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from formhouse.llm.frames import Batches
from formhouse.llm.words import distinct, find_run_starts
from formhouse.operators.components import connected_components
from formhouse.operators.joins import join_by_size
from formhouse.runtime import materialize

MEMBERS_PER_BLOCK = 512
BLOCK_BYTES = 2 * 2**20

_TILE_KEY_COLUMNS = ["group", "low", "high"]
_LINKS_PER_BATCH = 50_000

SimilarityFn = Callable[[pa.Array], np.ndarray]


def find_similarity_components(
    members: DataFrame,
    similarity_fn: SimilarityFn,
    block_members: int = MEMBERS_PER_BLOCK,
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to another member of its groups.

    ``members`` must have the non-null columns ``group``, ``id`` and ``payload``, and is scanned
    several times. ``similarity_fn`` maps payloads from one group to a symmetric boolean matrix.
    ``refine`` optionally subdivides large groups that have many members outside their largest
    component.
    """
    block_fraction = greatest(
        octet_length("payload") / BLOCK_BYTES, lit(1 / block_members)
    )
    # Integer sums are order-independent, so a retried task produces the same blocks.
    members = members.withColumn("weight", ceil(block_fraction * BLOCK_BYTES))
    block_counts = members.groupBy("group").agg(
        _count_blocks(F.sum("weight")).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"))
    components = connected_components(
        _link_with_samples(members, large_groups, similarity_fn)
    )
    if large_groups.isEmpty():
        return components

    labelled_df = materialize(
        join_by_size(members, large_groups, ["group"], "left_semi")
        .join(components.toDF("id", "label"), "id", "left")
        .withColumn("label", coalesce("label", "id"))
    )
    if refine:
        # Skip groups with a single block of minority members: it costs no more than the sample pass.
        groups_to_refine = materialize(
            _find_unresolved_groups(labelled_df).filter("outer > 1").select("group")
        )
        if not groups_to_refine.isEmpty():
            refined_df = refine(
                join_by_size(labelled_df, groups_to_refine, ["group"], "left_semi")
            )
            unchanged_df = join_by_size(
                labelled_df, groups_to_refine, ["group"], "left_anti"
            )
            labelled_df = materialize(unchanged_df.unionByName(refined_df))
    extra_edges = materialize(_link_minority_members(labelled_df, similarity_fn))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges))
    )


def _link_with_samples(
    members: DataFrame, large_groups: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    blocked_df = join_by_size(members, large_groups, ["group"], "left").withColumns(
        {"block": _assign_block(num_blocks), "label": col("id")}
    )
    sample_partners = sequence(least(num_blocks - 1, lit(1)), num_blocks - 1)
    partner_blocks = when(col("block") == 0, sample_partners).otherwise(lit([0]))
    return _link_tiles(blocked_df, partner_blocks, similarity_fn)


def _find_unresolved_groups(labelled_df: DataFrame) -> DataFrame:
    """Return the groups that still have more than one component label.

    ``crowd`` is the label of the largest component by weight, ``inner`` is its block count, and
    ``outer`` is the block count of the remaining (minority) members.
    """
    weight = col("weight")
    return (
        labelled_df.groupBy("group", "label")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct(weight, "label"))["label"].alias("crowd"),
            _count_blocks(F.max(weight)).alias("inner"),
            _count_blocks(F.sum(weight) - F.max(weight)).alias("outer"),
        )
        .filter("outer > 0")
    )


def _link_minority_members(
    labelled_df: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Assign blocks, minority members first, and compare each minority block with all others."""
    num_minority_blocks = col("outer")
    num_majority_blocks = col("inner")
    is_minority = col("label") != col("crowd")
    blocked_df = join_by_size(
        labelled_df, _find_unresolved_groups(labelled_df), ["group"]
    ).withColumn(
        "block",
        when(is_minority, _assign_block(num_minority_blocks)).otherwise(
            num_minority_blocks + _assign_block(num_majority_blocks)
        ),
    )
    partner_blocks = sequence(
        lit(0),
        when(is_minority, num_minority_blocks + num_majority_blocks).otherwise(
            num_minority_blocks
        )
        - 1,
    )
    return _link_tiles(
        blocked_df, array_remove(partner_blocks, col("block")), similarity_fn
    )


def _count_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_BYTES)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("group", "id"), num_blocks)


def _link_tiles(
    members: DataFrame, partner_blocks: Column, similarity_fn: SimilarityFn
) -> DataFrame:
    """Replicate each member to one tile per partner block and link the labels of similar members."""

    def emit_edges(batches: Batches) -> Batches:
        edges = set()
        for tile in _iter_tiles(batches):
            if len(tile) > 1:
                labels = tile["label"].to_pylist()
                roots = [
                    labels[row]
                    for row in _label_components(similarity_fn(tile["payload"]))
                ]
                edges.update(
                    (label, root) for label, root in zip(labels, roots) if label != root
                )
            if len(edges) >= _LINKS_PER_BATCH:
                yield pa.record_batch(list(zip(*edges)), ["label", "root"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["label", "root"])

    block_pair = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return (
        members.withColumn("partner", explode(partner_blocks))
        .select("group", *block_pair, "block", "label", "payload")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "block", "label")
        .mapInArrow(emit_edges, "label bigint, root bigint")
        .distinct()
    )


def _iter_tiles(batches: Batches) -> Batches:
    """Yield one record batch per tile from a partition sorted by tile key."""

    def iter_key_runs() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in _TILE_KEY_COLUMNS]
            starts = distinct(np.concatenate([find_run_starts(key) for key in keys]))
            rows = batch.select(["label", "payload"])
            spans = pairwise([*starts.tolist(), len(batch)])
            for key, (start, end) in zip(
                zip(*[key[starts].tolist() for key in keys]), spans
            ):
                yield key, rows.slice(start, end - start)

    for _, tile_runs in groupby(iter_key_runs(), itemgetter(0)):
        chunks = [rows for _, rows in tile_runs]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def _label_components(adjacency: np.ndarray) -> list[int]:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots.tolist()
