"""Read and write a corpus as files of range-coded token ids, sorted by ascending ``doc_id``.

A file is a sequence of blocks of whole documents. Each block can be verified and decoded on its own:

    header     magic, vocabulary size, document count, token count, body size, token and body CRC-32s
    body       id, id validity flag and token count of each document, then the encoded token ids

Files are published under their final names only once complete. The ``manifest`` Parquet table in
the same folder is written last and lists every block with its global token offset. Readers locate
blocks only through the manifest.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from formhouse.llm.frames import Batches, with_exclusive_prefix_sum
from formhouse.llm.range_coder import decode, encode
from formhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    TEXT_BYTES_PER_CALL,
    TextEncoder,
    ids_to_binary_array,
    broadcast_encoder,
)
from formhouse.llm.words import iter_chunk_slices
from formhouse.paths import create_empty_folder, resolve_path
from formhouse.runtime import materialize
from formhouse.task_files import open_folder, whole_file

TOKENS_PER_BLOCK = 2**21

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4sIIQQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")]
)
_BLOCKS_PER_TASK = 8

Block = tuple[np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the ids to a new folder.

    A block ends after the document that brings it to at least ``block_ids`` tokens. A null or
    empty text produces only ``end_id``. Rows with duplicate ``doc_id`` values are all written,
    ordered by a hash of their text, and null ids sort first. An empty corpus produces an empty
    manifest.
    """
    spark = documents.sparkSession
    folder_uri = create_empty_folder(spark, folder)
    get_encoder = broadcast_encoder(spark, tokenizer)

    def write_partition(batches: Batches) -> Batches:
        blocks = _iter_blocks(
            _tokenize_batches(batches, get_encoder(), end_id), block_ids
        )
        if (first_block := next(blocks, None)) is None:
            return
        vocabulary_size = max(get_encoder().vocabulary_size, end_id + 1)
        file_name = f"part-{TaskContext.get().partitionId():08d}.tok"
        manifest_rows = []
        filesystem, root = open_folder(folder_uri)
        with whole_file(filesystem, f"{root}/{file_name}") as file:
            for index, ids in chain([first_block], blocks):
                position, size = file.tell(), file.write(
                    _serialize_block(index, ids, vocabulary_size)
                )
                manifest_rows.append(
                    {
                        "file": file_name,
                        "position": position,
                        "size": size,
                        "ids": len(ids),
                    }
                )
        yield pa.RecordBatch.from_pylist(manifest_rows)

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    blocks = materialize(
        sorted_df.mapInArrow(
            write_partition, "file string, position bigint, size bigint, ids bigint"
        )
    )
    manifest = with_exclusive_prefix_sum(
        blocks, ["file", "position"], col("ids"), "start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. The read fails if a block is corrupt.
    """
    folder_uri = resolve_path(spark, folder)

    def read_blocks(batches: Batches) -> Batches:
        filesystem, root = open_folder(folder_uri)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{block['file']}") as file:
                block_bytes = file.read_at(block["size"], block["position"])
            index, ids = _deserialize_block(
                block_bytes, f"{block['file']} at {block['position']}"
            )
            offsets = np.append(0, np.cumsum(index["length"], dtype=np.int64))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids_to_binary_array(ids, offsets),
                }
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    num_partitions = max(
        manifest.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(num_partitions).mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize_batches(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[Block]:
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in iter_chunk_slices(batch["text"], TEXT_BYTES_PER_CALL)
        ):
            ids, offsets = encoder.encode(chunk["text"], end_id)
            index = np.empty(len(chunk), _DOCUMENT_INDEX_DTYPE)
            index["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
            index["has_id"] = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            index["length"] = np.diff(offsets)
            yield index, ids


def _iter_blocks(chunks: Iterable[Block], block_ids: int) -> Iterator[Block]:
    index = np.empty(0, _DOCUMENT_INDEX_DTYPE)
    ids = np.empty(0, TOKEN_ID_DTYPE)
    for chunk_index, chunk_ids in chunks:
        index = np.concatenate([index, chunk_index])
        ids = np.concatenate([ids, chunk_ids])
        while len(ids) >= block_ids:
            end_offsets = np.cumsum(index["length"], dtype=np.int64)
            last_doc = np.searchsorted(end_offsets, block_ids)
            yield index[: last_doc + 1], ids[: end_offsets[last_doc]]
            index = index[last_doc + 1 :]
            ids = ids[end_offsets[last_doc] :]
    if len(index):
        yield index, ids


def _serialize_block(index: np.ndarray, ids: np.ndarray, vocabulary_size: int) -> bytes:
    body = index.tobytes() + encode(ids, vocabulary_size)
    sizes = vocabulary_size, len(index), len(ids), len(body)
    return (
        struct.pack(
            _HEADER_FORMAT, _MAGIC, *sizes, zlib.crc32(ids), _checksum(sizes, body)
        )
        + body
    )


def _deserialize_block(block_bytes: bytes, location: str) -> Block:
    header = block_bytes[:_HEADER_BYTES].ljust(_HEADER_BYTES)
    body = block_bytes[_HEADER_BYTES:]
    magic, *sizes, ids_checksum, body_checksum = struct.unpack(_HEADER_FORMAT, header)
    if magic != _MAGIC or _checksum(sizes, body) != body_checksum:
        raise OSError(f"the block in {location} is damaged")
    vocabulary_size, num_documents, num_tokens, _ = sizes
    index = np.frombuffer(body, _DOCUMENT_INDEX_DTYPE, num_documents)
    ids = decode(body[index.nbytes :], num_tokens, vocabulary_size).astype(
        TOKEN_ID_DTYPE
    )
    if zlib.crc32(ids) != ids_checksum:
        raise OSError(
            f"the block in {location} does not decode to the ids that were written"
        )
    return index, ids


def _checksum(sizes: Iterable[int], body: bytes) -> int:
    return zlib.crc32(body, zlib.crc32(struct.pack("<4Q", *sizes)))
