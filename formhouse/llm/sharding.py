"""Shard a corpus under a byte limit with extendible hashing, using only DataFrame functions.

A bucket holds the documents that share a hash prefix. An oversized bucket splits on the next bit
without affecting other buckets, so most shards stay stable as the corpus grows. A bucket's id is
its prefix with a leading 1 bit: the root is 1, and the children of ``b`` are ``2b`` and
``2b + 1``. See Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing" (1979).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from formhouse.llm.frames import utf8_byte_length, unwrap_rows, wrap_rows
from formhouse.operators.joins import join_by_size, semi_join
from formhouse.paths import read_marker, write_marker
from formhouse.runtime import materialize

MAX_SHARD_BYTES = 32 * 2**20

_HASH_BITS = 62
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ShardedDataset:
    """Reader for the shards that :func:`write_shards` wrote to ``folder``."""

    spark: SparkSession
    folder: str

    def directory(self) -> DataFrame:
        """Read the shard directory: one row per shard, as returned by :func:`build_directory`."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def read(self) -> DataFrame:
        """Read all documents with their ``shard_id``."""
        return self._read("")

    def find(self, doc_id: int) -> DataFrame:
        """Look up the rows for ``doc_id``, reading only the shard it hashes to."""
        matches_hash = col("shard_id") == _bucket_at_depth(
            _hash_doc_id(lit(doc_id)), col("depth")
        )
        shard = self.directory().filter(matches_hash).first()
        if shard is None:
            return self.spark.createDataFrame([], self._schema())
        return self._read(f"shard_id={shard.shard_id}").filter(col("doc_id") == doc_id)

    def _read(self, partition_path: str) -> DataFrame:
        reader = self.spark.read.schema(self._schema()).option(
            "basePath", f"{self.folder}/shards"
        )
        return reader.parquet(f"{self.folder}/shards/{partition_path}")

    def _schema(self) -> StructType:
        return StructType.fromDDL(read_marker(self.spark, f"{self.folder}/schema"))


def write_shards(
    documents: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> ShardedDataset:
    """Write one Parquet partition per shard to a new folder. The shard directory is written last.

    See :func:`build_directory` for how nulls, duplicate ids and oversized documents are handled.
    """
    spark = documents.sparkSession
    directory = build_directory(documents, max_bytes)
    sharded_df = assign_shards(documents, directory)
    sharded_df.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        f"{folder}/shards"
    )
    write_marker(spark, f"{folder}/schema", sharded_df.schema.toDDL())
    directory.write.parquet(f"{folder}/directory")
    return ShardedDataset(spark, folder)


def build_directory(
    documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return one row per non-empty shard: ``shard_id``, ``depth``, ``shard_bytes``, ``shard_rows``.

    A document's size is the UTF-8 byte length of its text, or 0 if the text is null. Rows with the
    same ``doc_id``, including null, have the same hash and cannot be split. If such rows or a
    single document exceed the limit on their own, they get a dedicated shard flagged ``oversized``.
    An empty corpus has no shards. Each pass over the hashes and sizes resolves twelve split levels.
    """
    pending_df = materialize(
        documents.select(_hash_doc_id(col("doc_id")), utf8_byte_length("text")).toDF(
            "address", "bytes"
        )
    )
    shard_dfs = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS, _HASH_BITS)
        buckets = materialize(
            _compute_bucket_stats(pending_df, min_depth, max_depth, max_bytes)
        )
        split_buckets = buckets.filter("split")
        unsplit_buckets = buckets.filter("NOT split").drop("split")
        child_ids = split_buckets.selectExpr(
            "explode(array(2 * shard_id, 2 * shard_id + 1)) AS shard_id"
        )
        shard_dfs += [
            unsplit_buckets.filter("depth = 0"),
            unsplit_buckets.join(child_ids, "shard_id", "left_semi"),
        ]
        unresolved_buckets = split_buckets.filter(col("depth") == max_depth)
        if unresolved_buckets.isEmpty():
            break
        bucketed_df = pending_df.withColumn(
            "shard_id", _bucket_at_depth(col("address"), lit(max_depth))
        )
        pending_df = semi_join(bucketed_df, unresolved_buckets, ["shard_id"]).drop(
            "shard_id"
        )
    return materialize(reduce(DataFrame.unionByName, shard_dfs))


def assign_shards(documents: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each document's ``shard_id``, or null if the directory has no shard for its hash.

    The join key is the hash prefix at the minimum shard depth. Each prefix (slot) lists the few
    shards under it, so a single deep split does not double the size of the directory.
    """
    min_depth = lit(directory.agg(F.min("depth")).first()[0] or 0)
    slot = call_function("shiftright", col("shard_id"), col("depth") - min_depth)
    shards_by_slot = directory.groupBy(slot.alias("slot")).agg(
        collect_list(struct("shard_id", "depth")).alias("shards")
    )
    doc_hash = _hash_doc_id(col("doc_id"))
    wrapped_df = wrap_rows(
        documents, address=doc_hash, slot=_bucket_at_depth(doc_hash, min_depth)
    )
    matches = F.filter(
        "shards",
        lambda shard: shard.shard_id == _bucket_at_depth(col("address"), shard.depth),
    )
    joined_df = join_by_size(wrapped_df, shards_by_slot, ["slot"], "left")
    return unwrap_rows(
        joined_df.withColumn("shard_id", get(matches, 0).shard_id), "shard_id"
    )


def _compute_bucket_stats(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the size and ``split`` flag of each non-empty bucket in the inclusive depth range."""
    max_depth_stats = df.groupBy(_bucket_at_depth(col("address"), lit(max_depth))).agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("rows"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    is_oversized = F.sum("bytes") > max_bytes
    return (
        max_depth_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(_bucket_at_depth(col("low"), col("depth")).alias("shard_id"), "depth")
        .agg(
            F.sum("bytes").alias("shard_bytes"),
            F.sum("rows").alias("shard_rows"),
            is_oversized.alias("oversized"),
            (is_oversized & (F.min("low") < F.max("high"))).alias("split"),
        )
    )


def _hash_doc_id(doc_id: Column) -> Column:
    """Hash a document id to its bucket id at the maximum depth."""
    hash_bits = shiftrightunsigned(xxhash64(doc_id.cast("bigint")), 64 - _HASH_BITS)
    return hash_bits.bitwiseOR(lit(1 << _HASH_BITS))


def _bucket_at_depth(doc_hash: Column, depth: Column) -> Column:
    return call_function("shiftright", doc_hash, _HASH_BITS - depth)
