"""Prefix-free parsing and the suffix ordering derived from it.

See Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a short, content-defined string
selected by a rolling hash. A *phrase* runs from one trigger to the end of the next, so no phrase suffix that
contains a trigger is a prefix of another. The text's suffixes are therefore ordered first by the phrase suffix they
start with, as ranked by the dictionary's suffix array, and then by the text that follows.

The paper ranks that text using a suffix array of the parse, the sequence of phrase ids. Neither is built here.
Fixed-length substrings extend only a few bytes past their phrase, so ties are broken by sorting those raw bytes.

The triggers here are closed syncmers (Edgar, 2021): strings whose minimum rolling hash is their first or last.
This bounds the phrase length, so every substring of the target length contains the end of the phrase it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GRAM_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 17


class Phrases(NamedTuple):
    """Phrase occurrences. Each one's substrings start at ``origin + column``, for ``low <= column < high``."""

    trigger: np.ndarray
    document: np.ndarray
    origin: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selector: np.ndarray) -> Phrases:
        return Phrases(*(column[selector] for column in self))


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser for comparing all substrings of ``length`` bytes.

    An occurrence's *context* is a row of bytes starting at its origin. The first ``length`` bytes end with the
    phrase, and the rest cover as much of the following text as a substring starting in the phrase can span.
    """

    length: int

    @property
    def reach(self) -> int:
        """The maximum distance between consecutive triggers."""
        return min(62, (self.length - GRAM_BYTES) // 2)

    @property
    def trigger_bytes(self) -> int:
        return self.length - self.reach + 1

    @property
    def context_bytes(self) -> int:
        return self.length + self.reach - 1

    def lay_out(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the texts into one padded buffer and return it with their boundary offsets."""
        padding = bytes(self.context_bytes)
        bounds = np.cumsum([len(padding), *map(len, texts)])
        return np.frombuffer(b"".join([padding, *texts, padding]), np.uint8), bounds

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[Phrases]:
        """Yield phrases one buffer slice at a time, keeping those with a substring that fits within a single text."""
        ngrams = sliding_window_view(data, GRAM_BYTES).view("<u8")[:, 0]
        prev_position = 0
        for start in range(bounds[0], bounds[-1], _SLICE_BYTES):
            positions = start + self._triggers(
                ngrams[start : min(start + _SLICE_BYTES, bounds[-1]) + self.reach]
            )
            doc_indices = np.searchsorted(bounds, positions, side="right") - 1
            origin = positions - (self.reach - 1)
            low = (
                np.maximum(
                    np.append(prev_position, positions)[:-1] + 1, bounds[doc_indices]
                )
                - origin
            )
            high = np.minimum(
                self.reach, bounds[doc_indices + 1] - self.length + 1 - origin
            )
            prev_position = positions.max(initial=prev_position)
            yield Phrases(
                self._fingerprints(ngrams, positions), doc_indices, origin, low, high
            ).take(low < high)

    def _triggers(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = (ngrams * _MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        window_min, window_size = hashes, 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (window_min == hashes[: -self.reach]) | (window_min == hashes[self.reach :])
        )

    def _fingerprints(self, ngrams: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash each trigger's bytes. Collisions are harmless: they only group phrases that later compare unequal."""
        hashes = np.zeros(len(positions), np.uint64)
        last_offset = self.trigger_bytes - GRAM_BYTES
        for offset in [*range(0, last_offset, GRAM_BYTES), last_offset]:
            hashes = (hashes ^ ngrams[positions + offset]) * _MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return hashes.view(np.int64)

    def used_bytes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each context that its substrings cover."""
        columns = np.arange(self.context_bytes)
        return (columns >= low[:, None]) & (columns < high[:, None] + self.length - 1)

    def first_strings(
        self, contexts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a mask, indexed by occurrence and column, of the substrings that appear in no earlier row.

        Substrings that start with phrase suffixes of different lengths are never equal, so each column is ranked
        separately: its dictionary ranks are induced from the next column's, and the trailing raw bytes break ties.
        """
        dictionary, phrase_ids = _distinct_rows(contexts[:, : self.length])
        tails, tail_ids = _distinct_rows(contexts[:, self.length :])
        common_prefix_len = np.append(0, (tails[1:] != tails[:-1]).argmax(axis=1))
        suffix_rank = _distinct_rows(dictionary[:, self.reach :])[1]
        is_first = np.zeros((len(contexts), self.reach), bool)
        for column in reversed(range(self.reach)):
            suffix_keys = (
                dictionary[:, column].astype(np.int64) * len(dictionary) + suffix_rank
            )
            suffix_rank = np.unique(suffix_keys, return_inverse=True)[1]
            tail_rank = np.cumsum(common_prefix_len < column)
            rows = np.flatnonzero((low <= column) & (column < high))
            corpus_rank = (
                suffix_rank[phrase_ids[rows]] * (len(tails) + 1)
                + tail_rank[tail_ids[rows]]
            )
            is_first[rows[np.unique(corpus_rank, return_index=True)[1]], column] = True
        return is_first


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix in lexicographic order, and each input row's rank among them."""
    width = rows.shape[1]
    distinct, ranks = np.unique(
        np.ascontiguousarray(rows).view(f"V{width}")[:, 0], return_inverse=True
    )
    return distinct.view(np.uint8).reshape(-1, width), ranks
