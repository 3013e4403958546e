"""Components of a context-mixing model: hashed bit predictors and the online mixer.

Each byte is coded as two nibbles and each nibble as four bits, most significant first. Each context
hashes to a bucket of 16 counts, one per nibble value, which give the odds of each bit conditioned
on the preceding bits. Predictions are log-odds in favour of the observed bit. Mixing and refinement
are odd functions of the log-odds, so the probabilities of a bit's two values always sum to 1.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from kerbside.llm.batches import sizes_to_offsets
from kerbside.llm.lbfgs import minimise
from kerbside.llm.texts import GOLDEN_MULTIPLIER, LINE_FEED, TextBatch, preceding_bytes


class Context(NamedTuple):
    """A predictor's context: the last ``order`` bytes, optionally within the word, plus hints."""

    order: int
    bucket_bits: int
    hints: int = 0
    within_word: bool = False


# Bit masks for the two ``Symbols`` hints, after the current byte is shifted out of the key.
_WORD_LENGTH, _LATEST_ACCENT = 15 << 48, 15 << 52

CONTEXTS = (
    Context(1, 13),
    Context(2, 17, _WORD_LENGTH | _LATEST_ACCENT),
    Context(4, 17),
    Context(6, 18, _WORD_LENGTH, within_word=True),
)
NIBBLES = 16

# Log-odds are quantized to even multiples of this step and stored in one byte.
_ODDS_STEP = np.float32(1 / 12)
# The spare low bits of a cell's four bytes flag which thresholds its bucket total has reached.
_CONFIDENCE_THRESHOLDS = np.array([1, 4, 32, 1024])
_CONFIDENCE_MASK = np.uint32(0x01010101)
_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
# Mixer weights are selected by nibble position and the confidence of the two longest contexts.
_GATES = 2 * _CONFIDENCE_LEVELS**2
_REFINER_BINS = 12
# To fit the mixer's initial weights, log-odds are quantized to the nearest of these levels.
_LEVELS = np.array(
    [-8.5, -5.5, -3.7, -2.4, -1.6, -1, -0.5, 0, 0.5, 1, 1.6, 2.4, 3.7, 5.5, 8.5]
)
_LEVEL_MASK = np.uint32(0x0F0F0F0F)
# There is one weight set per gate and bit of the nibble. A pattern holds one level per predictor.
WEIGHT_SETS = 4 * _GATES
PATTERNS = 16 ** len(CONTEXTS)
# Strength of the L2 penalty that shrinks rarely used weight sets towards uniform weights.
_PRIOR_STRENGTH = 8
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(8)], np.uint64)


class Symbols:
    """Normalized model input: words with A-Z lower-cased, single spaces, and a terminator byte.

    Attributes:
        keys: The packed predictor inputs for each byte. From the least significant bits up: the
            byte, the six preceding bytes of its text, and two 4-bit hints. These are the current
            word's length so far and a hash of the text's last non-ASCII character (a language cue).
        offsets: The start offset of each text in ``keys``, followed by the length of ``keys``.
    """

    def __init__(self, texts: TextBatch) -> None:
        keep_mask = texts.in_word.copy()
        needs_space = np.ones(len(texts.word_starts) + 1, bool)
        needs_space[texts.word_offsets] = False
        spaces = texts.word_starts[needs_space[:-1]] - 1
        ends = texts.offsets[1:] - 1
        keep_mask[spaces] = keep_mask[ends] = True
        data = np.frombuffer(texts.data.tobytes().lower(), np.uint8).copy()
        data[spaces] = ord(" ")
        data = data[keep_mask]
        self.offsets = np.append(0, np.flatnonzero(data == LINE_FEED) + 1)

        self.keys = preceding_bytes(np.append(data, np.uint8(0)))[1:].astype("<u8")
        for distance in range(6):
            positions = self.offsets[:-1] + distance
            self.keys[positions[positions < self.offsets[1:]]] &= _LOW_BYTE_MASKS[
                distance + 1
            ]
        run_mask = in_word = (data != ord(" ")) & (data != LINE_FEED)
        word_length = np.zeros(len(data), np.uint8)
        for distance in range(1, 16):
            run_mask = run_mask[:-1] & in_word[distance - 1 : -1]
            word_length[distance:] += run_mask.view(np.uint8)
        change_points = np.flatnonzero((data >> 6 == 2) | (data == LINE_FEED))
        accent_hashes = (data[change_points] % 15 + 1) * (
            data[change_points] != LINE_FEED
        )
        latest_accent = np.repeat(
            np.roll(accent_hashes, 1), np.diff(change_points, prepend=-1)
        )
        self.keys.view(np.uint8)[7::8] = latest_accent << 4 | word_length


def bucket_offsets(extra_bits: int) -> np.ndarray:
    """Return each predictor's first bucket index, followed by the total number of buckets."""
    return sizes_to_offsets(
        [1 << (context.bucket_bits + extra_bits) for context in CONTEXTS]
    )


def compute_cell_indices(keys: np.ndarray, extra_bits: int) -> np.ndarray:
    """Return the count table index for each predictor, nibble position and key."""
    history = keys >> 8
    word_length = (keys >> 56) & 15
    nibbles = np.stack([(keys >> 4) & 15, keys & 15])
    high_nibble_hash = ((nibbles[0] + 1) << 56) * GOLDEN_MULTIPLIER
    cell_indices = np.empty((len(CONTEXTS), *nibbles.shape), np.uint64)
    bucket_offset = 0
    for indices, (order, bucket_bits, hints, within_word) in zip(
        cell_indices, CONTEXTS
    ):
        context = history & (_LOW_BYTE_MASKS[order] | hints)
        if within_word:
            context &= (_LOW_BYTE_MASKS | hints).take(
                word_length.view(np.int64), mode="clip"
            )
        np.multiply(context, GOLDEN_MULTIPLIER, out=indices[0])
        np.add(indices[0], high_nibble_hash, out=indices[1])
        indices >>= 64 - bucket_bits - extra_bits
        indices += bucket_offset
        indices <<= 4
        indices |= nibbles
        bucket_offset += 1 << (bucket_bits + extra_bits)
    return cell_indices.view(np.int64)


def add_counts(
    counts: np.ndarray, keys: np.ndarray, times: np.ndarray, extra_bits: int
) -> None:
    """Add each key's frequency (``times``) to the counts of both its nibbles in every context."""
    np.add.at(
        counts,
        compute_cell_indices(keys, extra_bits).ravel(),
        np.tile(times, 2 * len(CONTEXTS)),
    )


def add_patterns(
    counts: np.ndarray,
    keys: np.ndarray,
    times: np.ndarray,
    levels: np.ndarray,
    extra_bits: int,
) -> None:
    """Count each coded bit of each key by weight set and pattern of predictor ``levels``."""
    predictions = levels.take(compute_cell_indices(keys, extra_bits), mode="clip")
    codes = (predictions >> 1) & _LEVEL_MASK
    # From the lowest byte up, each index packs four level codes and then the weight set id.
    indices = np.zeros((2, len(keys), 4, 4), np.uint8)
    indices[..., 0], indices[..., 1] = (codes[0::2] | codes[1::2] << 4)[..., None].view(
        np.uint8
    )
    set_ids = _compute_gates(predictions) * np.uint32(0x04040404) + np.uint32(
        0x03020100
    )
    indices[..., 2] = set_ids[..., None].view(np.uint8)
    np.add.at(
        counts, indices.view("<u4").ravel().astype(np.intp), np.tile(times.repeat(4), 2)
    )


def best_weights(counts: np.ndarray) -> np.ndarray:
    """Fit one weight per predictor to minimise regularized log loss over the pattern counts."""
    patterns = np.flatnonzero(counts)
    inputs = _LEVELS[patterns[:, None] >> 4 * np.arange(len(CONTEXTS)) & 15]
    uniform_weights = np.full(len(CONTEXTS), 1 / len(CONTEXTS))
    total = counts.sum()
    frequencies = counts[patterns] / total
    l2_strength = _PRIOR_STRENGTH / total

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        nats = np.logaddexp(0, -(inputs @ weights))
        deviation = weights - uniform_weights
        gradient = (frequencies * np.expm1(-nats)) @ inputs + l2_strength * deviation
        return frequencies @ nats + l2_strength * (deviation @ deviation) / 2, gradient

    return minimise(objective, uniform_weights, evaluations=30)


def predictor_table(counts: np.ndarray) -> np.ndarray:
    """Build a table of 32-bit cells packing a nibble's four log-odds and its bucket confidence."""
    return _build_table(
        counts, 0, lambda logits: np.rint(logits / (2 * _ODDS_STEP)).clip(-63, 63)
    )


def held_out_levels(counts: np.ndarray) -> np.ndarray:
    """Build a leave-one-out version of ``predictor_table``, with log-odds quantized to levels.

    Each training byte is predicted as if it were unseen. Including its own count would leak the
    target and make the mixer heavily overweight rare contexts.
    """
    bin_edges = (_LEVELS[:-1] + _LEVELS[1:]) / 2
    return _build_table(counts, 1, bin_edges.searchsorted) * (counts > 0)


def _build_table(counts: np.ndarray, held_out: int, quantize: Callable) -> np.ndarray:
    buckets = counts.reshape(-1, NIBBLES)
    totals = buckets.sum(axis=1, keepdims=True) - held_out
    table = np.empty((len(buckets), NIBBLES, 4), np.int8)
    branches = buckets.astype(np.float32)
    for bit in reversed(range(4)):
        pairs = branches.reshape(len(buckets), -1, 2)
        logits = (
            np.log(np.maximum(pairs - held_out, 0) + 0.25)
            - np.log(pairs + 0.25)[:, :, ::-1]
        )
        codes = 2 * quantize(logits).reshape(branches.shape) + (
            totals >= _CONFIDENCE_THRESHOLDS[bit]
        )
        table[:, :, bit] = np.repeat(
            codes.astype(np.int8), NIBBLES // codes.shape[1], axis=1
        )
        branches = pairs[:, :, 0] + pairs[:, :, 1]
    return table.view(np.uint32).ravel()


def _compute_gates(predictions: np.ndarray) -> np.ndarray:
    confidence = np.bitwise_count(predictions[-2:] & _CONFIDENCE_MASK)
    gates = 2 * (confidence[0] * _CONFIDENCE_LEVELS + confidence[1])
    gates[1] += 1
    return gates


class Mixer:
    """Online logistic mixer, vectorized over lanes that each have independent weights.

    Attributes:
        weights: Log-odds weights, indexed by predictor, (lane, gate) and bit of the nibble.
        gains: Calibration factors, indexed by lane and magnitude of the mixed log-odds.
    """

    def __init__(self, weights: np.ndarray, gains: np.ndarray) -> None:
        # Unpickled arrays carry their own copy of the dtype, which makes ``add.at`` much slower.
        self.weights = weights.view(np.float32)
        self.gains = gains.view(np.float32)

    @classmethod
    def starting_from(cls, fitted_weights: Mapping[int, Sequence[float]]) -> "Mixer":
        """Create a mixer from ``best_weights`` results. Missing sets get uniform weights."""
        weights = np.full((len(CONTEXTS), WEIGHT_SETS), 1 / len(CONTEXTS), np.float32)
        for set_id, set_weights in fitted_weights.items():
            weights[:, set_id] = set_weights
        return cls(
            _ODDS_STEP * weights.reshape(-1, _GATES, 4),
            np.ones(_REFINER_BINS, np.float32),
        )

    def copies(self, num_lanes: int) -> "Mixer":
        """Replicate a single-lane mixer into ``num_lanes`` lanes with the same initial state."""
        return Mixer(
            np.tile(self.weights, (num_lanes, 1)), np.tile(self.gains, num_lanes)
        )

    def code(
        self, predictions: np.ndarray, lanes: np.ndarray, sizes: np.ndarray, rate: float
    ):
        """Compute each lane's cost in nats for its next bytes, then update its weights.

        ``predictions`` holds the table values at the bytes' ``compute_cell_indices``, by lane.
        """
        gate_indices = (
            np.repeat(lanes * _GATES, sizes) + _compute_gates(predictions)
        ).ravel()
        inputs = (predictions & ~_CONFIDENCE_MASK).view(np.int8).astype(np.float32)
        inputs = inputs.reshape(len(CONTEXTS), -1)

        # Process one predictor at a time, in place, to keep the arrays in the CPU cache.
        mixed_logits, buffer = np.zeros((2, inputs.shape[1]), np.float32)
        for weights, logits in zip(self.weights, inputs):
            weights.take(gate_indices, axis=0, out=buffer.reshape(-1, 4), mode="wrap")
            mixed_logits += np.multiply(buffer, logits, out=buffer)
        mixed_logits.clip(0.5 - _REFINER_BINS, _REFINER_BINS - 0.5, out=mixed_logits)
        bins = np.abs(mixed_logits, out=buffer).astype(np.int32).reshape(2, -1)
        bins += np.repeat((lanes * _REFINER_BINS).astype(np.int32), 4 * sizes)
        bins = bins.ravel().astype(np.intp)
        odds_against = self.gains.take(bins, mode="wrap")
        odds_against *= np.negative(mixed_logits, out=buffer)
        inverse_probs = np.exp(odds_against, out=odds_against) + 1
        nats = np.log(np.multiply(*inverse_probs.reshape(2, -1)))
        costs = np.add.reduceat(nats, 4 * sizes_to_offsets(sizes)[:-1])
        if rate == 0:
            return costs

        error = np.divide(odds_against, inverse_probs, out=odds_against)
        error *= np.float32(rate)
        np.add.at(self.gains, bins, np.multiply(error, mixed_logits, out=buffer))
        lane_gains = self.gains.reshape(-1, _REFINER_BINS)
        lane_gains[lanes] = lane_gains[lanes].clip(0.25, 2)
        error *= _ODDS_STEP**2
        for weights, logits in zip(self.weights, inputs):
            # View adjacent weights as one complex number to update both in a single operation.
            updates = (
                np.multiply(error, logits, out=buffer).view(np.complex64).reshape(-1, 2)
            )
            for weight_pair, update in zip(weights.view(np.complex64).T, updates.T):
                np.add.at(weight_pair, gate_indices, update)
        return costs
