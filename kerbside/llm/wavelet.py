"""A wavelet matrix, based on Claude, Navarro and Ordóñez (2015).

A sequence of n b-bit ids is stored as b bit planes of n bits each. The first plane holds the most
significant bit of every id. The ids are then stably sorted by that bit, the next plane holds their
next bit, and so on. Rank and select on the planes support accessing the id at a position, counting
an id's occurrences and locating them, each in b steps.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from kerbside.llm.batches import sizes_to_offsets

_BLOCK_BITS = 512
# Full sequences are reordered in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_UINT16_LANE_ONES = np.uint64(0x0001_0001_0001_0001)


class BitPlane:
    """A bit vector with rank and select, backed by one cumulative popcount per block."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self.length = packed, length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little").tobytes()
        num_blocks = len(bits) // _BLOCK_BITS + 1
        return cls(packed.ljust(num_blocks * _BLOCK_BITS // 8, b"\0"), len(bits))

    @cached_property
    def _blocks(self) -> np.ndarray:
        return np.frombuffer(self.packed, "<u8").reshape(-1, _BLOCK_BITS // 64)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def runs(self) -> Iterator[tuple[slice, slice, slice]]:
        """Yield each chunk's slice and the next plane's slices for its zeros and ones."""
        bounds = np.append(np.arange(0, self.length, _CHUNK_SIZE), self.length)
        ones = self.rank(bounds)
        offset_lists = (
            array.tolist() for array in (bounds, bounds - ones, self.zeros + ones)
        )
        return zip(*(map(slice, offsets, offsets[1:]) for offsets in offset_lists))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        )
        words = self._blocks[block] << (64 - prefix_bits).astype(np.uint64)
        return self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with these zero-based ``ranks``."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(
            self._blocks[unique_blocks].view(np.uint8), axis=1, bitorder="little"
        )
        rows, columns = np.nonzero(bits == bit)
        return (
            block * _BLOCK_BITS
            + columns[np.searchsorted(rows, inverse) + ranks - block_ranks[block]]
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ids stored as bit planes, most significant first."""

    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes = planes

    def __len__(self) -> int:
        return self.planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Encode non-negative ids, using one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        buffer, planes = np.empty_like(ids), []
        for level in reversed(range(max_id.bit_length())):
            bits = np.bitwise_and(ids, 1 << level, out=buffer) != 0
            planes.append(BitPlane.of(bits))
            for chunk, zeros, ones in planes[-1].runs():
                ids[chunk].take(
                    (~bits[chunk]).nonzero()[0], out=buffer[zeros], mode="clip"
                )
                ids[chunk].take(bits[chunk].nonzero()[0], out=buffer[ones], mode="clip")
            ids, buffer = buffer, ids
        return cls(planes)

    def to_array(self) -> np.ndarray:
        """Decode all ids by inverting the sorts from the last plane to the first."""
        ids = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(ids)
        for level, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << level
            bits = plane.bits()
            for chunk, zeros, ones in plane.runs():
                positions = _stable_sort_positions(bits[chunk])
                np.concatenate([ids[zeros], ids[ones]]).take(
                    positions, out=buffer[chunk], mode="clip"
                )
            ids, buffer = buffer, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        bounds = self._sorted_places(token_id, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._sorted_places(token_id, np.array([0, len(self)])))
        for level, plane in enumerate(reversed(self.planes)):
            bit = (token_id >> level) & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _sorted_places(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Map positions through all planes, following the bits of ``token_id``."""
        if token_id >> len(self.planes):
            return np.zeros_like(positions)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend((token_id >> level) & 1, positions)
        return positions


def _stable_sort_positions(bits: np.ndarray) -> np.ndarray:
    """Return the position of each item in a chunk after a stable sort by bit."""
    flags = np.zeros(-(-len(bits) // 4) * 4, "<u2")
    flags[: len(bits)] = bits
    # One multiplication gives the prefix sums of four lanes, so the cumsum is a quarter as long.
    counts = flags.view("<u8") * _UINT16_LANE_ONES
    counts[1:] += np.cumsum(counts[:-1] >> 48) * _UINT16_LANE_ONES
    ones = counts.view("<u2")
    position_if_zero = np.arange(len(flags), dtype=np.uint16) - ones
    position_if_one = ones + np.uint16(len(bits) - int(ones[-1])) - 1
    return (position_if_zero + flags * (position_if_one - position_if_zero))[
        : len(bits)
    ]
