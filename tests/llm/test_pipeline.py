"""Test each stage of the corpus pipeline. The low-quality and toxic texts are synthetic."""

import zlib
from collections import Counter
from random import Random

import pytest
from pyarrow import parquet

import corpus_pipeline
from formhouse.llm.queries import QUALITY_TASK, TOXICITY_TASK
from formhouse.runtime import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    encode_text,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
CLEAN, JUNK, TOXIC, COPIES = (
    range(start, start + 60) for start in (1_000, 2_000, 3_000, 4_000)
)


def write_input_tables(input_dir, rows, labels):
    parquet.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), input_dir / "documents.parquet"
    )
    parquet.write_table(
        make_arrow_table(labels, LABEL_COLUMNS), input_dir / "labels.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(11)
    texts = {doc_id: generate_text(rng, 200) for doc_id in CLEAN}
    texts |= {doc_id: generate_text(rng, 200).replace(" ", " | ") for doc_id in JUNK}
    texts |= {
        doc_id: f"{generate_text(rng, 200)} You stupid idiot." for doc_id in TOXIC
    }
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in texts
        if doc_id % 2
    ]
    texts |= {
        copy_id: texts[doc_id] + " Ba." * (doc_id % 2)
        for doc_id, copy_id in zip(CLEAN, COPIES)
    }
    rows = [
        (doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()
    ] + make_edge_case_rows()
    input_dir = write_input_tables(tmp_path, [], labels)
    corpus_df = documents(spark, rows)

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else corpus_df, input_dir))
        )
    assert all(result.dtypes == corpus_df.dtypes for result in results[:-1])
    high_quality, non_toxic, deduplicated, mixed = (
        Counter(row.doc_id for row in result.filter("doc_id >= 1000").collect())
        for result in results[:-1]
    )
    assert high_quality == Counter([*CLEAN, *TOXIC, *COPIES])
    assert non_toxic == Counter([*CLEAN, *COPIES])
    assert deduplicated == Counter(CLEAN)
    assert mixed.keys() <= deduplicated.keys() and max(mixed.values()) == 2

    token_counts = Counter()
    for row in results[-2].collect():
        token_counts[row.doc_id] += len(encode_text(row.text))
    assert dict(results[-1].groupBy("doc_id").sum("length").collect()) == token_counts


def test_empty_tables_return_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns


@pytest.mark.parametrize(
    ("task", "folds", "remainder"), [(QUALITY_TASK, 4, 2), (TOXICITY_TASK, 5, 0)]
)
def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, task, folds, remainder
):
    input_dir = write_input_tables(
        tmp_path, [], [(doc_id, 1, 0) for doc_id in range(40)]
    )
    training_ids = sorted(
        row.doc_id for row in task.training_labels(spark, input_dir).collect()
    )
    assert training_ids == [
        n for n in range(40) if zlib.crc32(str(n).encode()) % folds != remainder
    ]
