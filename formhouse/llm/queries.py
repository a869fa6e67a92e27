"""Predefined queries that run the corpus operators on full tables with production settings.

Each query takes a Spark session and a directory containing the ``documents``, ``labels``,
``embeddings`` and ``pages`` tables as ``<name>.parquet``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from formhouse.llm.frames import utf8_byte_length
from formhouse.llm.host_rules import apply_host_rules
from formhouse.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from formhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from formhouse.llm.packing import compute_packing_layout
from formhouse.llm.quality_classifier import fit_quality_model, score_quality
from formhouse.llm.search import quantize, search_top_inner_products
from formhouse.llm.sharding import write_shards
from formhouse.llm.token_files import read_token_files, write_token_files
from formhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from formhouse.llm.warc import read_warc, write_warc
from formhouse.operators.joins import join_by_size
from formhouse.runtime import create_temp_folder

SEQUENCE_TOKENS = 1024


@dataclass(frozen=True)
class ClassificationTask:
    """The label column, holdout split and decision threshold for a binary classifier."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return a predicate that is true for documents in the holdout fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, sf_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training split."""
        labels = read_table(spark, sf_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def predictions(self, scored: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``score`` and the ``predicted`` label."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


QUALITY_TASK = ClassificationTask("quality", folds=4, held_out_fold=2, threshold=0.7)
TOXICITY_TASK = ClassificationTask("toxic", folds=5, held_out_fold=0, threshold=0.5)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    weights = assign_cyclic_weights(documents, (3, 1, 2))
    return mix_sources(documents, weights, budget_ratio=1.5, max_epochs=2)


def build_sequence_layout(documents: DataFrame) -> DataFrame:
    """Return the sequence position and token id checksum of each document piece."""
    return compute_packing_layout(documents, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, sf_dir, "documents")).summary()


def hash_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 32 MiB and read back each document's shard metadata."""
    shards = write_shards(
        read_table(spark, sf_dir, "documents"), create_temp_folder(spark, "shards")
    )
    stored = shards.read().select(
        "doc_id", utf8_byte_length("text").alias("n_bytes"), "shard_id"
    )
    with_shard_metadata = join_by_size(stored, shards.directory(), ["shard_id"])
    return with_shard_metadata.select(
        *stored.columns, "depth", "shard_bytes", "shard_rows", "oversized"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier and predict each document's probability of being high quality."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(documents, QUALITY_TASK.training_labels(spark, sf_dir))
    return QUALITY_TASK.predictions(score_quality(documents, model))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return search_top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity on three-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and read back the record metadata."""
    output_dir = create_temp_folder(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and read back token counts and checksums."""
    output_dir = create_temp_folder(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier and predict each document's probability of being toxic."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity_model(documents, TOXICITY_TASK.training_labels(spark, sf_dir))
    return TOXICITY_TASK.predictions(score_toxicity(documents, model))


def host_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document, using its source as the host."""
    return apply_host_rules(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return one row per piece."""
    return build_sequence_layout(read_table(spark, sf_dir, "documents"))
