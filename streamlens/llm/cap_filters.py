"""Spherical-cap filters from random product codes.

See Becker et al., "New directions in nearest neighbor searching with applications to lattice sieving" (2016). A filter
is a direction, and a unit vector passes it if their inner product meets a fixed threshold, the cap height. A code's
directions are all sums of one codeword from each of its few codebooks, so a vector's filters can be listed without an
exhaustive search. Codewords are Gaussian, so their inner products with a unit vector of any dimension are standard
normal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

# Expected number of unrelated vectors per cap, and of caps a vector passes per code. Filters in the same code
# share codewords and are correlated, so many sparse codes find more pairs than a few dense ones.
CAP_VECTORS = 256
CAPS_PER_CODE = 0.5
_MAX_CAP_FRACTION = 1 / 64
_MAX_CODEWORDS = 256
_TRIALS = 4000


@dataclass(frozen=True)
class CapFilters:
    """A set of ``codes`` independent product codes, each with ``books`` codebooks of ``words`` codewords."""

    codes: int
    books: int
    words: int
    height: float
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, cosine: float, recall: float, seed: int
    ) -> CapFilters:
        """Choose caps that stay small for ``num_vectors``, and enough codes to reach ``recall`` at similarity ``cosine``.

        The collision probability depends only on the angle, so it is estimated on random pairs and holds for any data.
        """
        cap_fraction = min(_MAX_CAP_FRACTION, CAP_VECTORS / max(1, num_vectors))
        num_codebooks = max(
            2, math.ceil(math.log(CAPS_PER_CODE / cap_fraction, _MAX_CODEWORDS))
        )
        num_codewords = math.ceil((CAPS_PER_CODE / cap_fraction) ** (1 / num_codebooks))
        code = cls(
            1,
            num_codebooks,
            num_codewords,
            -NormalDist().inv_cdf(cap_fraction) * math.sqrt(num_codebooks),
            seed,
        )
        scores, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIALS, num_codebooks, num_codewords)
        )
        left_hits, right_hits = (
            set(zip(*code.decode(s)))
            for s in (scores, cosine * scores + math.sqrt(1 - cosine**2) * noise)
        )
        collision_prob = (
            max(1, len({trial for trial, _ in left_hits & right_hits})) / _TRIALS
        )
        return replace(
            code, codes=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        )

    def codebooks(self, dimension: int) -> np.ndarray:
        """Generate a matrix with one column per codeword. The seed makes it identical in every task."""
        rng = np.random.default_rng([self.seed, dimension])
        return rng.standard_normal(
            (dimension, self.codes * self.books * self.words), np.float32
        )

    def passed(
        self, unit_vectors: np.ndarray, codebooks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every match, in ascending order. Ids are distinct across dimensions."""
        rows, filter_ids = self.decode(
            (unit_vectors.astype(np.float32) @ codebooks).reshape(
                -1, self.books, self.words
            )
        )
        rows, code_ids = np.divmod(rows, self.codes)
        return (
            rows,
            (unit_vectors.shape[1] * self.codes + code_ids) * self.words**self.books
            + filter_ids,
        )

    def decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode: return the row index and id of every codeword combination whose total score reaches ``height``.

        A combination has one codeword per codebook. A prefix is pruned if even the best codewords of the remaining
        codebooks cannot bring it to the threshold.
        """
        max_scores = scores.max(axis=2)
        max_remaining = max_scores[:, ::-1].cumsum(axis=1)[:, ::-1] - max_scores
        rows = np.arange(len(scores))
        filter_ids = np.zeros(len(scores), np.int64)
        sums = np.zeros(len(scores))
        for codebook in range(self.books):
            extended = sums[:, None] + scores[rows, codebook]
            prefix, codeword = np.nonzero(
                extended + max_remaining[rows, codebook, None] >= self.height
            )
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * self.words + codeword
            sums = extended[prefix, codeword]
        return rows, filter_ids
