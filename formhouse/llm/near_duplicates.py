"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

Standard banding computes independent minhashes for every hash table. Here each document gets m
half keys of three minhashes, and each pair of half keys forms the key of one table, so
m (m - 1) / 2 tables need only 3 m minhashes. See Andoni and Indyk, "Efficient Algorithms for
Substring Near Neighbor Problem" (2006), and Christiani, "Fast Locality-Sensitive Hashing
Frameworks" (2019).

1. Deduplicate documents with identical shingle sets.
2. Cluster candidates that share a table key and pass the set size and signature filters.
3. Compute exact similarity within each cluster and find connected components of the matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from formhouse.llm.frames import Batches, unwrap_rows, wrap_rows
from formhouse.llm.tiles import MEMBERS_PER_BLOCK, find_similarity_components
from formhouse.llm.words import (
    Words,
    combine_hashes,
    iter_chunk_slices,
    distinct,
    hash_strings,
)
from formhouse.operators.groups import with_group_aggregates
from formhouse.operators.joins import join_by_size, join_aggregated
from formhouse.runtime import materialize

_HALF_KEY_HASHES = 3
_HASH_BYTES = 2
_SIZE_BYTES = 4
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words becomes a single
    shingle. ``miss_rate`` bounds the false negative probability for a pair exactly at the
    threshold; that probability drops steeply above it. Pairs below the threshold never match.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"not a usable likeness: {self}")

    def half_keys(self) -> int:
        """Return the minimum number of half keys for a matching pair to collide on at least two.

        Allows a false negative probability of ``miss_rate / 2``.
        """
        collision_prob = (self.percent / 100) ** _HALF_KEY_HASHES
        return next(
            m
            for m in count(2)
            if sum(_binomial_pmf(m, collision_prob, 2)) <= self.miss_rate / 2
        )

    def min_equal_hashes(self) -> int:
        """Return the minimum number of equal minhashes required of a candidate pair.

        This is the highest cutoff that stays within the other half of ``miss_rate``.
        """
        num_hashes = self.half_keys() * _HALF_KEY_HASHES
        cdf = accumulate(_binomial_pmf(num_hashes, self.percent / 100, num_hashes + 1))
        return next(
            n for n, probability in enumerate(cdf) if probability > self.miss_rate / 2
        )


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Null texts and texts without words have no shingles and never match. Rows with a null
    ``doc_id`` never match either, and are kept with a null ``component_id``. Rows with the same
    id are assumed to be duplicates and get the same result. Empty input returns no rows.
    """
    sketcher = _Sketcher(config)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        texts.mapInArrow(
            sketcher.sketch,
            "doc_id bigint, n_shingles bigint, digest binary, signature binary",
        )
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("id"))
    )

    buckets = _group_by_half_key(distinct_sets, sketcher.half_keys)
    clusters = find_similarity_components(
        buckets, sketcher.may_link, block_members, _regroup_by_table_key
    )
    candidates = join_by_size(
        texts, clusters.toDF("doc_id", "group"), ["doc_id"]
    ).dropna()
    members = materialize(
        candidates.selectExpr("group", "doc_id AS id", "text AS payload")
    )
    components = find_similarity_components(members, sketcher.links, block_members)

    labeled_components = with_group_aggregates(
        components, ["component"], smallest=F.min("node")
    )
    digest_components = distinct_sets.join(
        labeled_components, col("id") == col("node"), "left"
    ).select("digest", coalesce("smallest", "id").alias("smallest"))
    component_id = when(is_matchable, col("smallest")).otherwise(col("doc_id"))
    return sketches.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component and all rows with null ``doc_id``."""
    kept_ids = find_near_duplicates(documents, config).filter("kept").select("doc_id")
    rows = wrap_rows(documents, doc_id=col("doc_id"))
    deduplicated = rows.join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unwrap_rows(deduplicated.unionByName(rows.filter("doc_id IS NULL")))


def _group_by_half_key(distinct_sets: DataFrame, num_half_keys: int) -> DataFrame:
    """Bucket signatures by half key, so that any two with the same table key share a bucket.

    All tables that use a given half key can be searched within its bucket. A document is
    therefore shuffled once per half key rather than once per table, and only if at least two of
    its half keys collide with other documents.
    """
    key_bytes = _HALF_KEY_HASHES * _HASH_BYTES
    half_key_columns = [
        xxhash64(
            lit(index),
            substring("signature", _SIZE_BYTES + index * key_bytes + 1, key_bytes),
        )
        for index in range(num_half_keys)
    ]
    keyed = distinct_sets.select("id", explode(array(*half_key_columns)).alias("key"))
    shared_keys = keyed.groupBy("key").count().filter("count > 1")
    candidate_keys = (
        join_aggregated(keyed, shared_keys, ["key"], "left_semi")
        .groupBy("id")
        .agg(collect_set("key").alias("keys"))
        .filter(size("keys") > 1)
    )
    candidates = materialize(
        candidate_keys.join(distinct_sets.select("id", "signature"), "id")
    )
    return candidates.selectExpr("explode(keys) AS group", "id", "signature AS payload")


def _regroup_by_table_key(members: DataFrame) -> DataFrame:
    """Split oversized buckets by rekeying each document on pairs of its oversized-bucket keys."""
    documents = members.groupBy(*members.drop("group").columns).agg(
        sort_array(collect_set("group")).alias("keys")
    )
    table_keys = transform(
        "keys",
        lambda key, index: transform(
            F.slice("keys", 1, index), lambda lower_key: xxhash64(lower_key, key)
        ),
    )
    return documents.withColumn("group", explode(flatten(table_keys))).drop("keys")


class _Sketcher:
    """Executor-side MinHash sketching, candidate filtering and exact verification."""

    def __init__(self, config: SimilarityConfig) -> None:
        self._likeness = config
        self.half_keys = config.half_keys()
        self._min_equal = config.min_equal_hashes()
        num_hashes = self.half_keys * _HALF_KEY_HASHES
        self._multipliers = hash_strings(
            pa.array(map(str, range(num_hashes)))
        ) | np.uint64(1)
        self._layout = np.dtype(
            [("size", f"<u{_SIZE_BYTES}"), ("hashes", f"<u{_HASH_BYTES}", num_hashes)]
        )

    def sketch(self, batches: Batches) -> Batches:
        """Yield each text's shingle count, 128-bit digest and signature (size plus minhashes)."""
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
            ):
                words = self._words(chunk["text"])
                doc_indices, shingles = words.window_hashes(
                    hash_strings(words.vocabulary)[words.codes],
                    self._likeness.shingle_words,
                )
                offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
                shingle_sets = [
                    distinct(shingles[start:end]) for start, end in pairwise(offsets)
                ]
                signatures = np.zeros(len(chunk), self._layout)
                signatures["size"] = list(map(len, shingle_sets))
                nonempty_rows = np.flatnonzero(signatures["size"])
                for column, multiplier in enumerate(self._multipliers):
                    minhashes = np.minimum.reduceat(
                        shingles * multiplier, offsets[nonempty_rows]
                    )
                    top_bits = combine_hashes(minhashes, multiplier) >> np.uint64(
                        64 - 8 * _HASH_BYTES
                    )
                    signatures["hashes"][nonempty_rows, column] = top_bits
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_shingles": signatures["size"].astype(np.int64),
                        "digest": [
                            xxhash.xxh3_128_digest(shingle_set)
                            for shingle_set in shingle_sets
                        ],
                        "signature": [signature.tobytes() for signature in signatures],
                    }
                )

    def may_link(self, payloads: pa.Array) -> np.ndarray:
        """Return a mask of pairs with compatible sizes, a shared table key and enough equal hashes."""
        signatures = np.frombuffer(b"".join(payloads.to_pylist()), self._layout)
        sizes = signatures["size"].astype(np.int64)
        hashes = signatures["hashes"].T.copy()
        size_compatible = 100 * sizes[:, None] >= self._likeness.percent * sizes
        is_candidate = size_compatible & size_compatible.T
        step = max(_MAX_MATRIX_CELLS // hashes.size, 1)
        for rows in (
            slice(start, start + step) for start in range(0, len(sizes), step)
        ):
            hash_matches = hashes[:, rows, None] == hashes[:, None, :]
            half_key_matches = hash_matches.reshape(
                self.half_keys, _HALF_KEY_HASHES, -1, len(sizes)
            ).all(axis=1)
            is_candidate[rows] &= half_key_matches.sum(axis=0, dtype=np.uint16) >= 2
            is_candidate[rows] &= (
                hash_matches.sum(axis=0, dtype=np.uint16) >= self._min_equal
            )
        return is_candidate

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of matching pairs, using exact Jaccard similarity on unhashed shingles."""
        words = self._words(texts)
        starts, window_ids = words.window_numbers(self._likeness.shingle_words)
        shingle_doc_pairs = distinct(window_ids * len(texts) + words.owners[starts])
        shingles, doc_indices = np.divmod(shingle_doc_pairs, len(texts))
        sizes = np.bincount(doc_indices, minlength=len(texts))
        # Build a binary incidence matrix with one column per shingle found in multiple texts.
        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
        doc_indices = doc_indices[shared_mask]
        intersection = np.zeros((len(texts), len(texts)), np.int64)
        step = _MAX_MATRIX_CELLS // len(texts)
        num_columns = int(is_shared.sum())
        for start in range(0, num_columns, step):
            chunk_slice = slice(*np.searchsorted(columns, [start, start + step]))
            incidence = np.zeros(
                (len(texts), min(step, num_columns - start)), np.float32
            )
            incidence[doc_indices[chunk_slice], columns[chunk_slice] - start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        return (intersection > 0) & (
            100 * intersection >= self._likeness.percent * union
        )

    def _words(self, texts: pa.Array) -> Words:
        return Words.of(compute.ascii_lower(texts)).padded_to(
            self._likeness.shingle_words
        )


def _binomial_pmf(
    trials: int, probability: float, num_outcomes: int
) -> Iterator[float]:
    """Yield the binomial probabilities of 0 to ``num_outcomes - 1`` successes."""
    return (
        math.comb(trials, successes)
        * probability**successes
        * (1 - probability) ** (trials - successes)
        for successes in range(num_outcomes)
    )
