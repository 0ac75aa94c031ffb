"""Balanced sampling by the cube method of Deville and Tillé (2004).

Inclusion probabilities follow a zero-drift random walk along directions that preserve both the expected number of
units and their expected total size. Every step ends when a probability reaches 0 or 1. All functions expect units
sorted by descending size, and both phases update ``probs`` in place.
"""

from __future__ import annotations

import numpy as np

# The flight phase resolves its last APPROACH_UNITS units one at a time. The landing phase enumerates every
# rounding of up to LANDING_UNITS units.
APPROACH_UNITS = 256
LANDING_UNITS = 12
# In the landing phase, a count error of one unit costs as much as a size error of this fraction of the mean unit size.
_COUNT_WEIGHT = 0.1
_ROUNDING_TOLERANCE = 1e-9


def fractional_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> None:
    """Resolve probabilities to 0 or 1 until at most ``leave`` remain fractional. ``leave`` must be at least two.

    Most units are updated in disjoint triples, vectorized: the null space of two constraints on three units is the
    cross product of (1, 1, 1) and their sizes. Outliers barely move that way, so the final steps go largest first.
    """
    while (
        excess := len(units := fractional_units(probs)) - leave - APPROACH_UNITS
    ) > 0:
        triples = units[: 3 * min(len(units) // 3, excess)].reshape(-1, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    while len(units := fractional_units(probs)) > leave:
        direction = _largest_unit_direction(probs[units], sizes[units])
        probs[units] = _random_walk_step(probs[None, units], direction[None], rng)[0]


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve all probabilities to 0 or 1.

    The last few units get the rounding closest to both totals; only they deviate from their inclusion probabilities.
    """
    run_flight_phase(probs, sizes, rng, LANDING_UNITS)
    if len(units := fractional_units(probs)):
        roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
        errors = roundings - probs[units]
        cost = (
            np.abs(errors @ sizes[units]) / max(1, sizes[units].mean())
            + _COUNT_WEIGHT * errors.sum(axis=1) ** 2
        )
        probs[units] = roundings[cost.argmin()]


def _largest_unit_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a null-space direction that allows a large step for the first (largest) unit.

    Of the other units, the larger move in the opposite direction and the smaller in the same direction, each in
    proportion to its slack.
    """
    if sizes[1] == sizes[-1]:
        return np.append([0, 1, -1], np.zeros(len(sizes) - 3))
    slack = np.minimum(probs, 1 - probs)[1:]
    other_sizes = sizes[1:]
    is_large = (other_sizes > np.median(other_sizes)) | (other_sizes == other_sizes[0])
    large_weights, small_weights = (
        slack * mask / (slack @ mask) for mask in (is_large, ~is_large)
    )
    scale = (sizes[0] - small_weights @ other_sizes) / (
        (large_weights - small_weights) @ other_sizes
    )
    return np.append(1, (scale - 1) * small_weights - scale * large_weights)


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row forward or backward to a face of the cube, preserving its expected value."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / np.abs(directions)).min(
            axis=1
        )
        backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    new_probs = probs + step[:, None] * directions
    return np.where(
        np.abs(new_probs - new_probs.round()) < _ROUNDING_TOLERANCE,
        new_probs.round(),
        new_probs,
    )
