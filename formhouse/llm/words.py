"""Batch tokenization into dictionary-encoded words for vectorized NumPy processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 4096

# Fibonacci hashing constant: the odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that split a batch into chunks of whole texts, to bound task memory."""
    sizes = compute.binary_length(texts).fill_null(0).to_numpy()
    weights = np.maximum(sizes, chunk_bytes // CHUNK_ROWS)
    starts = find_run_starts((np.cumsum(weights) - weights) // chunk_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode the values as zero-based integer codes, one per distinct value."""
    return (
        compute.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence's hash with its next element."""
    mixed = (hashes ^ next_values) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of ``n_texts`` texts, in order.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Operations that depend
    only on the word itself run once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        return cls.of_lists(compute.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one list of tokens per text, dropping empty strings."""
        encoded = compute.dictionary_encode(token_lists.flatten())
        codes = encoded.indices.to_numpy()
        is_non_empty = (compute.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_ids = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary,
            codes[is_non_empty].astype(np.int64),
            text_ids[is_non_empty],
            len(token_lists),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds())

    def bounds(self) -> np.ndarray:
        """Return word offsets such that text ``t`` spans ``bounds[t]:bounds[t + 1]``."""
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        word_values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, word_values, self.n_texts).astype(np.int64)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry with the zero or more words in its replacement string."""
        new_words = self.of(replacements)
        code_lists = pa.LargeListArray.from_arrays(
            new_words.bounds(), new_words.codes
        ).take(self.codes)
        text_ids = np.repeat(self.owners, code_lists.value_lengths().to_numpy())
        return type(self)(
            new_words.vocabulary,
            code_lists.flatten().to_numpy(),
            text_ids,
            self.n_texts,
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that fits within one text."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def padded_to(self, width: int) -> "Words":
        """Right-pad each non-empty text to at least ``width`` words with a blank token."""
        counts = self.counts()
        pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        if not pad_counts.any():
            return self
        pad_text_ids = np.repeat(np.arange(self.n_texts), pad_counts)
        insert_positions = np.cumsum(counts)[pad_text_ids]
        return type(self)(
            pa.concat_arrays([self.vocabulary, pa.array([" "], self.vocabulary.type)]),
            np.insert(self.codes, insert_positions, len(self.vocabulary)),
            np.insert(self.owners, insert_positions, pad_text_ids),
            self.n_texts,
        )

    def window_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start index and a collision-free ID shared by identical n-grams."""
        starts = self.window_starts(width)
        ngram_ids = self.codes[starts]
        vocab_size = len(self.vocabulary)
        for offset in range(1, width):
            if (int(ngram_ids.max(initial=0)) + 1) * vocab_size >= 2**63:
                ngram_ids = factorize(ngram_ids)
            ngram_ids = ngram_ids * vocab_size + self.codes[starts + offset]
        return starts, factorize(ngram_ids)

    def window_hashes(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index and a hash of its words' uint64 ``values``."""
        num_windows = max(len(values) - width + 1, 0)
        hashes = np.full(num_windows, width, np.uint64)
        for offset in range(width):
            hashes = combine_hashes(hashes, values[offset : offset + num_windows])
        starts = self.window_starts(width)
        return self.owners[starts], hashes[starts]
