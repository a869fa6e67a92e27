"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# DataFrames store token ids as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each encode call scans the entire word cache, so pass this much text to amortize the cost.
TEXT_BYTES_PER_CALL = 4 * 2**20

_MAX_REMEMBERED_BYTES = 64 * 2**20
_PIECES_PER_CALL = 2048

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Tokenizer wrapper that produces identical ids but caches them per word.

    A byte-level tokenizer never merges across word boundaries, so texts are split into pieces at
    those boundaries and only cache misses are tokenized. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._cuts_at_words = _is_plain_byte_level(tokenizer)
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_MULTIBYTE_SPACE_LEAD_BYTES] = False
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._opens_word[added_token.content.encode()[0]] = False
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets.

        Null texts are treated as empty.
        """
        encode_fn = self._by_pieces if self._cuts_at_words else self._as_wholes
        ids, offsets = encode_fn(texts.fill_null(""))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _as_wholes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _get_data_and_offsets(texts.cast(pa.binary()))
        is_boundary = self._word_edges(data)
        is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = compute.dictionary_encode(_build_binary_array(data, split_offsets))
        id_bytes, piece_offsets = _get_data_and_offsets(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        byte_offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)]
        return id_bytes.view(TOKEN_ID_DTYPE), byte_offsets // TOKEN_ID_DTYPE.itemsize

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the word boundaries where the text can safely be split.

        These are spaces before a word, periods and commas after a lowercase letter, and newlines
        after a lowercase letter or a period.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        previous, current = data[:-1], data[1:]
        follows_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
        is_period = data == ord(".")
        is_boundary[1:-1] |= follows_lowercase & (is_period[1:] | (current == ord(",")))
        is_boundary[1:-1] |= (follows_lowercase | is_period[:-1]) & (
            current == ord("\n")
        )
        return is_boundary

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, tokenizing and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        piece_indices = compute.index_in(self._known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = compute.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        batch_starts = range(0, len(cache_misses), _PIECES_PER_CALL)
        new_ids = [
            self._ask(cache_misses[start : start + _PIECES_PER_CALL])
            for start in batch_starts
        ]
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _ask(self, pieces: pa.Array) -> pa.Array:
        """Concatenate pieces that meet at a word boundary, tokenize, and split the ids by piece."""
        data, offsets = _get_data_and_offsets(pieces)
        segments = _build_binary_array(
            data, offsets[~self._word_edges(data)[offsets] | (offsets == 0)]
        )
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments.cast(pa.string()).to_pylist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        return ids_to_binary_array(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` folder.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        # Python workers reuse broadcast values across tasks, which also preserves the word cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value."""
    data = ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8)
    return _build_binary_array(data, offsets * TOKEN_ID_DTYPE.itemsize)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never span a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def _get_data_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
