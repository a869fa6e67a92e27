"""Adaptive context-mixing range coder for a single block of token ids.

The probability of each id mixes three predictions: its frequency so far (order 0), the usual
successor of the previous id (order 1), and the usual successor of the previous two (order 2).
Mixing weights are learned from each predictor's hit rate at the same confidence levels. The model
is reset for every block and uses only integer arithmetic, so decoding is deterministic across
platforms. See Martin, "Range Encoding" (1979), and Mahoney, "Adaptive Weighing of Context Models
for Lossless Data Compression" (2005).

Each block is split into lanes of up to 512 consecutive ids. Lanes have separate coder state but
share the model, so each step encodes the next id of every lane in a few vectorized operations.
"""

import numpy as np

MAX_VOCAB_SIZE = 2**19

_IDS_PER_LANE = 512
_COUNT_BITS = 20
_WEIGHT_BITS = 10
_TOTAL_BITS = np.uint64(_COUNT_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD_MAX = np.uint64(2**32 - 1)

# Successor table entry layout, from high to low bits: last update step, confidence, token id.
_ID_BITS = 19
_MAX_CONFIDENCE = 3
_STEP_SHIFT = _ID_BITS + 2
_PAIR_SLOTS = 2**17
_PAIR_STRIDE = 40_503


class _SuccessorPredictor:
    """Predicts the next id for each context by majority vote, with a saturating confidence count."""

    def __init__(self, num_contexts: int) -> None:
        self._entries = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts = contexts
        self.ids = entries & (MAX_VOCAB_SIZE - 1)
        self.confidence = (entries >> _ID_BITS) & _MAX_CONFIDENCE

    def learn(self, ids: np.ndarray, step: int) -> None:
        is_hit = ids == self.ids
        is_zero_confidence = self.confidence == 0
        confidence = self.confidence + (is_hit & (self.confidence < _MAX_CONFIDENCE))
        confidence -= ~(is_hit | is_zero_confidence)
        predicted_ids = self.ids + is_zero_confidence * (ids - self.ids)
        # Lanes may share a context. Taking the maximum resolves write conflicts deterministically.
        entries = step << _STEP_SHIFT | confidence << _ID_BITS | predicted_ids
        np.maximum.at(self._entries, self._contexts, entries)


class _MixtureModel:
    """Mixture distribution over each lane's next id, represented as intervals of ``range(2**30)``.

    An id's interval is its order-0 interval scaled by the order-0 weight, plus the probability
    mass of each higher-order model that predicts it.
    """

    def __init__(self, num_lanes: int, vocab_size: int) -> None:
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._first = _SuccessorPredictor(vocab_size)
        self._second = _SuccessorPredictor(_PAIR_SLOTS)
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._wins = np.ones((2 * (_MAX_CONFIDENCE + 1) ** 2, 3), np.int64)
        self._step, self._next_rescale = 0, 1
        self._rescale()

    def predict(self) -> None:
        order1, order2 = self._first, self._second
        order1.predict(self._last)
        order2.predict(
            (self._before_last * _PAIR_STRIDE + self._last) & (_PAIR_SLOTS - 1)
        )
        confidence_index = order1.confidence * (_MAX_CONFIDENCE + 1) + order2.confidence
        self._situation = (2 * confidence_index + (order1.ids == order2.ids)).astype(
            np.int64
        )
        weights = (
            self._wins * (2**_WEIGHT_BITS - 1) // self._wins.sum(axis=1, keepdims=True)
        )
        masses = (weights.T << _COUNT_BITS).astype(np.int32)
        self._first_mass = masses[1].take(self._situation)
        self._second_mass = masses[2].take(self._situation)
        self._scale = 2**_WEIGHT_BITS - (
            (self._first_mass + self._second_mass) >> _COUNT_BITS
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self._starts.take(ids)
        start, width = self._scale * start, self._scale * (
            self._starts[1:].take(ids) - start
        )
        for predictor, mass in (
            (self._first, self._first_mass),
            (self._second, self._second_mass),
        ):
            start += mass * (predictor.ids < ids)
            width += mass * (predictor.ids == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def id_at(self, points: np.ndarray) -> np.ndarray:
        order1_ids = self._first.ids
        order2_ids = self._second.ids
        order1_start = self._scale * self._starts.take(
            order1_ids
        ) + self._second_mass * (order2_ids < order1_ids)
        order2_start = self._scale * self._starts.take(
            order2_ids
        ) + self._first_mass * (order1_ids <= order2_ids)
        higher_order_mass = np.minimum(
            np.maximum(points - order1_start, 0), self._first_mass
        )
        higher_order_mass += np.minimum(
            np.maximum(points - order2_start, 0), self._second_mass
        )
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = np.repeat(ids, np.diff(self._starts))
        return self._owners.take(
            (points - higher_order_mass) // self._scale, mode="clip"
        )

    def learn(self, ids: np.ndarray) -> None:
        self._step += 1
        matched_order = np.maximum(
            np.int8(2) * (ids == self._second.ids), ids == self._first.ids
        )
        hit_counts = np.bincount(
            3 * self._situation + matched_order, minlength=self._wins.size
        )
        self._wins += hit_counts.reshape(self._wins.shape)
        self._first.learn(ids, self._step)
        self._second.learn(ids, self._step)
        self._before_last, self._last = self._last, ids.astype(np.int64)
        self._uncounted.append(self._last)
        if self._step == self._next_rescale:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), None, len(self._counts)
            )
            self._uncounted, self._next_rescale = [], self._step + 1 + self._step // 2
            self._rescale()

    def _rescale(self) -> None:
        """Rebuild the order-0 cumulative frequency table.

        The smoothing mass reserved for unseen ids grows with the number of distinct ids seen.
        """
        counts = self._counts
        available_range = 2**_COUNT_BITS - len(self._counts)
        smoothing_count = np.count_nonzero(counts) + 1
        total = int(counts.sum()) + smoothing_count
        widths = (
            1
            + (
                counts * available_range
                + smoothing_count * available_range // len(counts)
            )
            // total
        )
        self._starts = np.append(0, np.cumsum(widths)).astype(np.int32)
        self._owners = None


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode a non-empty array of ids below ``vocab_size``.

    The output contains each lane's word count, followed by the 32-bit words of each lane.
    """
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCAB_SIZE:
        raise ValueError(
            f"ids must lie below a vocabulary size of at most {MAX_VOCAB_SIZE}"
        )
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    id_matrix = np.pad(
        ids.astype(np.int32), (0, num_lanes * num_steps - len(ids))
    ).reshape(num_lanes, num_steps)
    model = _MixtureModel(num_lanes, vocab_size)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    # Row r holds the r-th word of every lane, with spare high bits for carries. Row 0 is unused.
    words = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    last_word_index = np.arange(num_lanes)

    def advance_low(delta: np.ndarray) -> None:
        np.add(low, delta, out=low)
        words[last_word_index[low < delta]] += np.uint64(1)

    def emit_word(lane_indices: np.ndarray) -> None:
        last_word_index[lane_indices] += num_lanes
        words[last_word_index[lane_indices]] = low[lane_indices] >> _WORD_BITS
        low[lane_indices] <<= _WORD_BITS
        range_size[lane_indices] <<= _WORD_BITS

    for step_ids in np.ascontiguousarray(id_matrix.T):
        model.predict()
        start, width = model.interval(step_ids)
        unit = range_size >> _TOTAL_BITS
        advance_low(unit * start)
        np.multiply(unit, width, out=range_size)
        emit_word(np.flatnonzero(range_size <= _WORD_MAX))
        model.learn(step_ids)
    # Flush: one more word, followed by implicit zeros, identifies a point in the final interval.
    advance_low(_WORD_MAX)
    emit_word(np.arange(num_lanes))

    word_counts = last_word_index // num_lanes
    rows = words.reshape(-1, num_lanes)[: word_counts.max() + 1]
    for row in range(len(rows) - 1, 1, -1):
        rows[row - 1] += rows[row] >> _WORD_BITS
    words_by_lane = (
        rows[1:].astype("<u4").T[np.arange(len(rows) - 1) < word_counts[:, None]]
    )
    return word_counts.astype("<u2").tobytes() + words_by_lane.tobytes()


def decode(encoded: bytes, num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode ``num_ids`` token ids from the output of :func:`encode`."""
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    word_counts = np.frombuffer(encoded, "<u2", num_lanes).astype(np.int64)
    lane_ends = np.cumsum(word_counts)
    words = np.insert(
        np.frombuffer(encoded, "<u4", offset=2 * num_lanes), lane_ends, 0
    ).astype(np.uint64)
    last_word_index = lane_ends - word_counts + np.arange(num_lanes) + 1
    code = words[last_word_index - 1] << _WORD_BITS | words[last_word_index]
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(num_lanes, vocab_size)
    id_matrix = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in id_matrix:
        model.predict()
        unit = range_size >> _TOTAL_BITS
        step_ids[:] = model.id_at((code // unit).astype(np.int32))
        start, width = model.interval(step_ids)
        code -= unit * start
        range_size = unit * width
        refill_lanes = np.flatnonzero(range_size <= _WORD_MAX)
        last_word_index[refill_lanes] += 1
        code[refill_lanes] = (
            code[refill_lanes] << _WORD_BITS | words[last_word_index[refill_lanes]]
        )
        range_size[refill_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    return id_matrix.T.reshape(-1)[:num_ids]


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
