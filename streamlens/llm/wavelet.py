"""A wavelet matrix: a sequence of ids stored as bit planes, supporting access, rank and select queries.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). Each plane holds one bit of every id, most
significant first. Each level stably partitions the sequence by its bit, zeros first, so equal ids end up contiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The rank directory stores one 32-bit count per block, a space overhead of 1/16 on top of the planes.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
# Ids are partitioned and merged in chunks of this size, which fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes`` is indexed by level, block and word; ``directory`` counts a level's set bits before each block."""

    length: int
    planes: np.ndarray
    directory: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = np.zeros(
            (max_id.bit_length(), len(ids) // BLOCK_BITS + 1, BLOCK_WORDS), "<u8"
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            packed = plane.reshape(-1).view(np.uint8)
            zeros = [ids[:0]]
            ones = []
            for start in range(0, len(ids), _CHUNK_SIZE):
                chunk = ids[start : start + _CHUNK_SIZE]
                bits = chunk & (1 << shift) != 0
                packed[start // 8 : (start + len(chunk) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            np.concatenate(zeros + ones, out=ids)
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, directory: bytes) -> WaveletMatrix:
        """Load a matrix from its serialized planes and directory without copying them."""
        num_blocks = length // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, num_blocks, BLOCK_WORDS)
        return cls(
            length, words, np.frombuffer(directory, "<u4").reshape(-1, num_blocks)
        )

    def decode(self) -> np.ndarray:
        """Reconstruct the original sequence by reversing the partitioning, starting from the last plane."""
        ids, merged = np.zeros(
            (2, self.length), np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            packed = self.planes[level].reshape(-1).view(np.uint8)
            read_offsets = [0, self._zeros(level)]
            ids[read_offsets[1] :] |= 1 << shift
            for start in range(0, self.length, _CHUNK_SIZE):
                chunk = merged[start : start + _CHUNK_SIZE]
                bits = np.unpackbits(
                    packed[start // 8 :], count=len(chunk), bitorder="little"
                ).view(bool)
                for bit, indices in enumerate(
                    [np.flatnonzero(~bits), np.flatnonzero(bits)]
                ):
                    chunk[indices] = ids[
                        read_offsets[bit] : read_offsets[bit] + len(indices)
                    ]
                    read_offsets[bit] += len(indices)
            ids, merged = merged, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions // 8] >> (positions % 8) & 1
            )
            ids = ids << 1 | bits
            positions = self._down(level, positions, bits)
        return ids

    def rank(self, token: int, position: int) -> int:
        """Count the occurrences of ``token`` before ``position``."""
        start, end = self._run(token, position)
        return end - start

    def select(self, token: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``token`` for each zero-based n in ``ordinals``."""
        positions = self._run(token, 0)[0] + ordinals
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token >> shift & 1
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    def _run(self, token: int, position: int) -> tuple[int, int]:
        """Return the range that occurrences of ``token`` before ``position`` occupy after the last level."""
        if token >> len(self.planes):
            return 0, 0
        bounds = np.array([0, position])
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            bounds = self._down(level, bounds, token >> shift & 1)
        return int(bounds[0]), int(bounds[1])

    def _down(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._ones_before(level, np.array([self.length]))[0])

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        return self.directory[level, blocks] + np.bitwise_count(
            self.planes[level, blocks] & masks
        ).sum(1, np.int64)

    def _select_bit(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Run select on one plane, locating each ordinal's block, then its word, then its bit offset."""
        ones = self.directory[level].astype(np.int64)
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        blocks = np.searchsorted(block_ranks, ordinals, side="right") - 1
        rows = np.arange(len(ordinals))
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = (ordinals - block_ranks[blocks])[:, None] - (
            popcounts.cumsum(axis=1) - popcounts
        )
        word_indices = (remaining >= 0).sum(axis=1) - 1
        bits = np.unpackbits(
            words[rows, word_indices].view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        bit_offsets = (
            bits.cumsum(axis=1, dtype=np.uint8) <= remaining[rows, word_indices, None]
        ).sum(axis=1)
        return BLOCK_BITS * blocks + 64 * word_indices + bit_offsets
