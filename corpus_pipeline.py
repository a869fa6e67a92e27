"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve their input columns, including extra ones. Handling of null, empty and duplicate
rows is defined by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formhouse.llm.frames import unwrap_rows, wrap_rows
from formhouse.llm.near_duplicates import drop_near_duplicates
from formhouse.llm.quality_classifier import drop_low_quality, fit_quality_model
from formhouse.llm.queries import (
    QUALITY_TASK,
    TOXICITY_TASK,
    read_table,
    build_sequence_layout,
    build_training_mix,
)
from formhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from formhouse.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, QUALITY_TASK.training_labels(spark, sf_dir))
    return drop_low_quality(docs, model, QUALITY_TASK.threshold)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose clauses score as toxic."""
    model = fit_toxicity_model(docs, TOXICITY_TASK.training_labels(spark, sf_dir))
    return drop_toxic(docs, model, TOXICITY_TASK.threshold)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice appears twice."""
    wrapped_docs = wrap_rows(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    return unwrap_rows(build_training_mix(wrapped_docs).rows())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences, returning one row per document segment."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
