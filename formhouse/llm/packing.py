"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece, and a subset-sum solver picks the lengths
that best fill the rest. Planning needs only a histogram of piece lengths, so the plan size depends
on the sequence length rather than the corpus size. See Gupta and Ho, "A New Heuristic Algorithm
for the One-Dimensional Bin-Packing Problem" (1999), and Fleszar and Hindi, "New Heuristics for
One-Dimensional Bin-Packing" (2002).

Documents longer than a sequence are split into pieces. If there are too few short pieces to stay
within the padding budget, the least-filled sequences are concatenated without padding, and pieces
that cross a sequence boundary are split again.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from formhouse.llm.frames import (
    Batches,
    null_safe_join_key,
    unwrap_rows,
    with_exclusive_prefix_sum,
    wrap_rows,
)
from formhouse.llm.tokens import (
    TOKEN_ID_DTYPE,
    TEXT_BYTES_PER_CALL,
    ids_to_binary_array,
    broadcast_encoder,
)
from formhouse.llm.words import iter_chunk_slices
from formhouse.operators.joins import join_aggregated, semi_join
from formhouse.runtime import materialize

# Maximum total padding, excluding the last sequence, as a fraction of the corpus token count.
MAX_PADDING_RATIO = 0.002

_PIECE_METADATA_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens"]
_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "slot_length",
        "first_rank",
        "end_rank",
        "copies",
        "first_place",
        "stride",
    )
)


def pack_documents(
    documents: DataFrame,
    capacity: int,
    tokenizer: str | None = None,
    end_id: int = 0,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenize, split and pack a corpus into sequences padded with ``end_id``."""
    pieces = split_documents(documents, capacity, tokenizer, end_id)
    positioned = split_overflowing_pieces(
        assign_piece_positions(pieces, capacity, max_padding), capacity
    )
    return assemble_sequences(positioned, capacity, end_id)


def compute_packing_layout(
    documents: DataFrame,
    capacity: int,
    tokenizer: str | None = None,
    end_id: int = 0,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Return the piece layout of :func:`pack_documents`, with ``ids_crc32`` instead of token ids.

    Token ids are dropped before the sort. Documents whose pieces need a second split are
    re-tokenized instead.
    """

    def split_with_checksum(texts: DataFrame) -> DataFrame:
        return _with_checksum(split_documents(texts, capacity, tokenizer, end_id))

    pieces = split_with_checksum(documents).select("doc_id", *_PIECE_METADATA_COLUMNS)
    positioned = assign_piece_positions(pieces, capacity, max_padding)
    fits_in_sequence = col("offset") + col("length") <= capacity
    doc_key = null_safe_join_key(col("doc_id").cast("bigint"))
    join_keys = ["owner", *_PIECE_METADATA_COLUMNS]
    overflowing = positioned.filter(~fits_in_sequence).withColumn("owner", doc_key)
    if overflowing.isEmpty():
        return positioned
    texts = documents.select("doc_id", "text", doc_key.alias("owner"))
    retokenized = split_with_checksum(
        semi_join(texts, overflowing, ["owner"])
    ).withColumn("owner", doc_key)
    with_ids = join_aggregated(
        overflowing, retokenized.drop("doc_id").dropDuplicates(join_keys), join_keys
    )
    split_pieces = _with_checksum(split_overflowing_pieces(with_ids, capacity))
    return positioned.filter(fits_in_sequence).union(
        split_pieces.select(*positioned.columns)
    )


def split_documents(
    documents: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into full-length pieces plus a remainder.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text produces only ``end_id``. Every row is treated
    as a separate document, including duplicates and rows with a null ``doc_id``.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in iter_chunk_slices(batch["text"], TEXT_BYTES_PER_CALL)
            ):
                ids, doc_offsets = get_encoder().encode(chunk["text"], end_id)
                doc_lengths = np.diff(doc_offsets)
                doc_indices = np.repeat(
                    np.arange(len(chunk)), -(-doc_lengths // capacity)
                )
                starts = (
                    np.arange(len(doc_indices))
                    - np.searchsorted(doc_indices, doc_indices)
                ) * capacity
                piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": ids_to_binary_array(ids, piece_offsets),
                    }
                )

    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_piece_positions(
    pieces: DataFrame, capacity: int, max_padding: float = MAX_PADDING_RATIO
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, both zero-based and without gaps.

    Only ``doc_id``, ``start`` and ``length`` are read; other columns pass through. Pieces of equal
    length are assigned to slots in hash order, which keeps reruns deterministic and avoids skew
    when most pieces have the same length. Empty input returns no rows.

    A piece may overflow into the next sequence; :func:`split_overflowing_pieces` splits it at the
    boundary.
    """
    key_columns = {name: col(name) for name in ("length", "doc_id", "start")}
    rows = materialize(wrap_rows(pieces, **key_columns))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    sort_keys = ["length", xxhash64("doc_id", "start"), "doc_id", "start"]
    ranked = with_exclusive_prefix_sum(rows, sort_keys, lit(1), "rank")
    plan = [
        dict(zip(_SLOT_SCHEMA.names, slot))
        for slot in _generate_slots(histogram, capacity, max_padding)
    ]
    slots = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan, _SLOT_SCHEMA)
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    relative_rank = "(rank - first_rank)"
    position = f"(first_place + {relative_rank} DIV copies * stride + {relative_rank} % copies * length)"
    positioned = ranked.join(broadcast(slots), join_condition).withColumns(
        {
            "sequence_id": expr(f"{position} DIV {capacity}"),
            "offset": expr(position) % capacity,
        }
    )
    return unwrap_rows(positioned, "sequence_id", "offset")


def split_overflowing_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Split pieces at sequence boundaries, moving the overflow to the start of the next sequence."""
    length, offset, sequence_id = map(col, ("length", "offset", "sequence_id"))
    head_length = least(length, capacity - offset)
    zero = lit(0).cast("bigint")
    field_names = ("skipped", "length", "sequence_id", "offset")
    head = (zero, head_length, sequence_id, offset)
    tail = (head_length, length - head_length, sequence_id + 1, zero)
    segments = [
        struct(*[value.alias(name) for name, value in zip(field_names, segment)])
        for segment in (head, tail)
    ]
    exploded = pieces.select(
        "doc_id", "start", "doc_tokens", "ids", inline(array(*segments))
    )
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    return exploded.filter(length > 0).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "length",
        "doc_tokens",
        f"substring(ids, int(skipped) * {bytes_per_id} + 1, int(length) * {bytes_per_id}) AS ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``ids`` and ``pieces`` metadata."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part.ids))
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def generate_minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (multiset of piece lengths, number of sequences) pairs until all pieces are assigned.

    A pattern repeats until too few pieces of one of its lengths remain. That leaves less than half
    of that length's pieces, and fewer than fit in one sequence, so there are at most
    ``4 * capacity`` patterns regardless of the number of pieces.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            remaining[length] -= copies * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter:
    """Return the count of each length that maximizes the total without exceeding ``target``.

    Lengths listed first are preferred. ``reachable`` is a bitset in which bit s is set if some
    subset of the pieces processed so far sums to s.
    """
    reachable, history = 1, []
    for length, count in available.items():
        if reachable >> target:
            break
        if length > target:
            continue
        history.append((length, reachable))
        remaining = min(count, target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= reachable << (group_size * length)
            remaining = remaining - group_size
            group_size = 2 * group_size
        reachable &= (2 << target) - 1

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _generate_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of piece ranks to positions.

    A position is a global token offset, including padding, from the start of the first sequence.
    Patterns are laid out fullest first, one sequence per repetition. Once the padding budget is
    exhausted, the remaining patterns are concatenated without padding.
    """
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    patterns = generate_minimum_slack_patterns(histogram, capacity)
    start = 0
    padding_budget = max_padding * _count_tokens(histogram)
    for pattern, num_sequences in sorted(
        patterns, key=lambda item: -_count_tokens(item[0])
    ):
        padding_budget -= (capacity - _count_tokens(pattern)) * num_sequences
        position = start
        stride = capacity if padding_budget >= 0 else _count_tokens(pattern)
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += copies * num_sequences
            yield length, first_rank, next_rank[length], copies, position, stride
            position += copies * length
        start += stride * num_sequences


def _count_tokens(length_counts: Mapping[int, int]) -> int:
    return sum(length * count for length, count in length_counts.items())
