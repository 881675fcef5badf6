"""Balanced sampling of one block of units using the cube method of Deville and Tillé (2004).

Each unit has a size and an inclusion probability. The flight phase takes a random walk over the
probabilities, preserving both their sum (the expected number of units) and their size-weighted sum
(the expected number of tokens), until nearly all are 0 or 1. Every step preserves each unit's
expected value. The landing phase resolves the remaining units, of which there are at most two.
"""

import numpy as np

# Probabilities within this tolerance of 0 or 1 are rounded to that value.
_TOLERANCE = 1e-9
_MAX_LANDING_ATTEMPTS = 32


def fractional_indexes(probs: np.ndarray) -> np.ndarray:
    """Return the indexes of the probabilities that are still fractional."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Resolve units until at most ``leave`` (two or more) are fractional, preserving both totals.

    Three units under two constraints always have a feasible direction. All disjoint triples are
    updated at once and each resolves a unit, so an iteration resolves a third of those remaining.
    """
    probs = probs.copy()
    while len(remaining := fractional_indexes(probs)) > leave:
        triples = rng.permutation(remaining)[: len(remaining) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _step_to_cube_face(probs[triples], directions, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the last few units to 0 or 1, staying as close to the token total as possible.

    Each step targets the largest remaining unit, so small ones tend to be resolved last. The unit
    count constraint is dropped for the last two, and the final unit is rounded to 0 or 1, so the
    error in the token total is at most half of that unit's size.
    """
    probs = probs.copy()
    while len(remaining := fractional_indexes(probs)) > 1:
        constraints = np.array([sizes[remaining], np.ones(len(remaining))])[
            : len(remaining) - 1
        ]
        null_space = np.linalg.svd(constraints)[2][len(constraints) :]
        direction = null_space[:, sizes[remaining].argmax()] @ null_space
        if np.abs(direction).max() < _TOLERANCE:
            direction = null_space[0]
        probs[remaining] = _step_to_cube_face(
            probs[None, remaining], direction[None], rng
        )[0]
    return probs.round()


def run_landing_with_retries(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, tokens: float
) -> np.ndarray:
    """Retry the landing phase until the token error is at most ``tokens``, or use the best attempt.

    The first attempt rarely fails unless there are few units. Retries then slightly bias their
    inclusion probabilities.
    """
    attempts = []
    for _ in range(_MAX_LANDING_ATTEMPTS):
        sample = run_landing_phase(probs, sizes, rng)
        attempts.append((abs((sample - probs) @ sizes), sample))
        if attempts[-1][0] <= tokens:
            break
    return min(attempts, key=lambda attempt: attempt[0])[1]


def _step_to_cube_face(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row along or against its direction to a cube face, preserving its expected value."""
    increasing = directions > 0
    with np.errstate(divide="ignore", over="ignore"):
        forward = (np.where(increasing, 1 - probs, probs) / np.abs(directions)).min(
            axis=1
        )
        backward = (np.where(increasing, probs, 1 - probs) / np.abs(directions)).min(
            axis=1
        )
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )
