"""Exact top-k search by integer inner product, using an M-tree with one subtree per shard.

The root page holds a few sampled routing vectors with covering radii and partitions the candidates
into regions. Each query first searches one shard of its nearest region. Its k-th best score there
becomes a threshold, and regions that cannot reach it are pruned using the triangle inequality.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from formhouse.llm.frames import Batches
from formhouse.llm.mtree import NO_SCORE_THRESHOLD, MTree, RootPage
from formhouse.operators.groups import prevent_recomputation, top_n_per_group
from formhouse.operators.joins import join_by_size
from formhouse.runtime import empty_frame, materialize
from formhouse.schema import to_ddl

VECTORS_PER_SHARD = 65_536
QUERIES_PER_BLOCK = 65_536
MAX_REGIONS = 4_096

_VECTOR_BATCH_SIZE = 1_024
_MAX_SQUARED_NORM = 2.0**62
_HIT_COLUMN_TYPES = {"query_id": "bigint", "vec_id": "bigint", "score": "bigint"}


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` component x to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    whose scaled norm is 2**31 or more, since their inner products could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(
        col("vec_id").cast("bigint"), prevent_recomputation(scaled).alias("scaled")
    )
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (_square("scaled") < _MAX_SQUARED_NORM)
    )
    return valid_df.select(
        "vec_id", transform("scaled", lambda x: floor(x)).alias("vector")
    )


def search_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by :func:`quantize`. Each task searches one shard
    for one block of queries. Large regions and the queries of hot shards are split by a hash of
    the id, so duplicate vectors do not cause skew.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates gets all of them.
    With ``exclude_self``, a query never matches the candidate with the same id. Duplicate ids are
    resolved by keeping the maximum vector. Shorter vectors are zero-padded. The result is empty
    if either input is empty.
    """
    spark = queries.sparkSession
    candidates = _deduplicate_vectors(candidates)
    if candidates.isEmpty():
        hits = empty_frame(spark, _HIT_COLUMN_TYPES)
    else:
        index = _ShardedIndex(candidates, shard_vectors)
        search_args = k, exclude_self, block_queries
        home_queries = materialize(index.home_shards(_deduplicate_vectors(queries)))
        home_hits = materialize(
            index.search(
                home_queries.withColumn("floor", lit(NO_SCORE_THRESHOLD)), *search_args
            )
        )
        thresholds = home_hits.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        queries_with_threshold = home_queries.join(thresholds, "vec_id", "left").select(
            "vec_id",
            "vector",
            col("shard").alias("home"),
            coalesce("floor", lit(NO_SCORE_THRESHOLD)).alias("floor"),
        )
        other_shard_queries = index.promising_shards(queries_with_threshold).filter(
            "shard != home"
        )
        hits = home_hits.union(index.search(other_shard_queries, *search_args))
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", col("position").cast("int").alias("rank"), "vec_id", "score"
    )


class _ShardedIndex:
    """An M-tree root page plus a non-empty candidate set, partitioned by region into shards."""

    def __init__(self, candidates: DataFrame, shard_vectors: int) -> None:
        spark = candidates.sparkSession
        num_candidates, self._width, max_squared_norm = candidates.agg(
            count("*"), F.max(F.size("vector")), F.max(_square("vector"))
        ).first()
        target_regions = max(
            math.ceil(2 * num_candidates / shard_vectors),
            spark.sparkContext.defaultParallelism,
        )
        sample = candidates.orderBy(xxhash64("vec_id")).limit(
            min(target_regions, MAX_REGIONS)
        )
        routing_vectors = sample.toArrow()["vector"].combine_chunks()
        self._root = root = RootPage(
            _to_matrix(routing_vectors, self._width), max_squared_norm
        )

        def assign_regions(
            batch: pa.RecordBatch, vectors: np.ndarray
        ) -> pa.RecordBatch:
            regions, distances = map(pa.array, root.place(vectors))
            return batch.append_column("region", regions).append_column(
                "distance", distances
            )

        assigned_df = materialize(
            self._mapped(candidates, assign_regions, "region bigint, distance double")
        )
        self._radii = np.full(len(routing_vectors), -np.inf)
        shard_ranges = []
        first_shard = 0
        for region, size, radius in sorted(
            assigned_df.groupBy("region").agg(count("*"), F.max("distance")).collect()
        ):
            self._radii[region], num_shards = radius, math.ceil(size / shard_vectors)
            shard_ranges.append(
                {"region": region, "first": first_shard, "parts": num_shards}
            )
            first_shard += num_shards
        # Small enough to broadcast: one row per region, so at most MAX_REGIONS rows.
        self._shards = broadcast(
            spark.createDataFrame(pa.Table.from_pylist(shard_ranges))
        )
        self._stored = self._in_one_shard(assigned_df)

    def home_shards(self, queries: DataFrame) -> DataFrame:
        """Assign each query to one ``shard`` of its nearest region."""
        root, radii = self._root, self._radii

        def add_nearest_region(
            batch: pa.RecordBatch, vectors: np.ndarray
        ) -> pa.RecordBatch:
            return batch.append_column("region", pa.array(root.nearest(vectors, radii)))

        return self._in_one_shard(
            self._mapped(queries, add_nearest_region, "region bigint")
        )

    def promising_shards(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every ``shard`` that could meet its score threshold, ``floor``."""
        root, radii = self._root, self._radii

        def add_candidate_regions(
            batch: pa.RecordBatch, vectors: np.ndarray
        ) -> pa.RecordBatch:
            region_mask = root.promising(vectors, batch["floor"].to_numpy(), radii)
            return batch.append_column(
                "regions", pa.array(map(np.flatnonzero, region_mask))
            )

        routed_df = self._mapped(
            queries, add_candidate_regions, "regions array<bigint>"
        )
        query_regions = routed_df.withColumn("region", explode("regions")).join(
            self._shards, "region"
        )
        shard_col = expr("explode(sequence(first, first + parts - 1)) AS shard")
        return query_regions.select(*queries.columns, shard_col)

    def search(
        self, routed_queries: DataFrame, k: int, exclude_self: bool, block_queries: int
    ) -> DataFrame:
        """Return the top ``k`` hits scoring at least ``floor`` for each query and ``shard``."""
        width = self._width

        def search_shard(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            hits = [np.zeros((3, 0), np.int64)]
            if len(queries) and len(candidates):
                vectors = _to_matrix(candidates["components"].combine_chunks(), width)
                tree = MTree(candidates["id"].to_numpy(), vectors)
                for batch in queries.combine_chunks().to_batches(_VECTOR_BATCH_SIZE):
                    query_ids = batch["vec_id"].to_numpy()
                    thresholds = batch["floor"].to_numpy()
                    excluded_ids = query_ids if exclude_self else None
                    scores, ids = tree.search(
                        _to_matrix(batch["vector"], width), k, excluded_ids, thresholds
                    )
                    is_hit = scores >= thresholds[:, None]
                    hits.append(
                        [query_ids[np.nonzero(is_hit)[0]], ids[is_hit], scores[is_hit]]
                    )
            return pa.table(dict(zip(_HIT_COLUMN_TYPES, np.hstack(hits))))

        num_blocks = col("blocks")
        block_counts = materialize(
            routed_queries.groupBy("shard").agg(
                ceil(count("*") / block_queries).alias("blocks")
            )
        )
        queries = join_by_size(routed_queries, block_counts, ["shard"]).select(
            "shard",
            _assign_hash_bucket(num_blocks, "shard").alias("block"),
            "vec_id",
            "vector",
            "floor",
        )
        candidates = (
            join_by_size(self._stored, block_counts, ["shard"])
            .select(
                "shard", explode(sequence(lit(0), num_blocks - 1)), "vec_id", "vector"
            )
            .toDF("own_shard", "for_block", "id", "components")
        )
        cogrouped = queries.groupBy("shard", "block").cogroup(
            candidates.groupBy("own_shard", "for_block")
        )
        return cogrouped.applyInArrow(search_shard, to_ddl(_HIT_COLUMN_TYPES))

    def _in_one_shard(self, df: DataFrame) -> DataFrame:
        shard_col = (col("first") + _assign_hash_bucket(col("parts"), "region")).alias(
            "shard"
        )
        return df.join(self._shards, "region").select("vec_id", "vector", shard_col)

    def _mapped(
        self,
        df: DataFrame,
        add_columns: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
        added_columns_ddl: str,
    ) -> DataFrame:
        width = self._width

        def process_batches(batches: Batches) -> Batches:
            for batch in batches:
                for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
                    chunk = batch.slice(offset, _VECTOR_BATCH_SIZE)
                    yield add_columns(chunk, _to_matrix(chunk["vector"], width))

        return df.mapInArrow(
            process_batches, f"{to_ddl(dict(df.dtypes))}, {added_columns_ddl}"
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _assign_hash_bucket(num_buckets: Column, group_col: str) -> Column:
    """Hash-bucket the rows of a region or shard, salted to be independent of earlier bucketing."""
    return pmod(xxhash64(lit(group_col), group_col, "vec_id"), num_buckets)


def _square(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width`` components.

    Truncation does not affect inner products because candidates have only zeros beyond ``width``.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
