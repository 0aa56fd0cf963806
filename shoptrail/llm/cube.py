"""The cube method of balanced sampling (Deville and Tillé, Biometrika 2004), for one bounded block of units.

Each unit has an inclusion probability and a size. The probabilities follow a random walk in the null space of
two balancing constraints, the expected unit count and the expected total size, and each step ends when one
probability reaches 0 or 1. Every step has mean zero, which preserves each unit's inclusion probability while
both totals stay fixed.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9
_MAX_LANDING_ATTEMPTS = 16


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities along or against its direction, up to the boundary of the unit cube."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / np.abs(directions)).min(
            axis=-1, keepdims=True
        )
        backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=-1, keepdims=True)
    is_forward = rng.random(forward.shape) * (forward + backward) < backward
    updated = probs + directions * np.where(is_forward, forward, -backward)
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most ``max_undecided`` units have a probability other than 0 or 1.

    ``max_undecided`` must be at least 2, and ``sizes`` must be sorted in ascending order. Any three units have a
    direction that preserves both totals, so all triples of adjacent units are updated in one vectorized step.
    """
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > max_undecided:
        triples = undecided[len(undecided) % 3 :].reshape(-1, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    return probs


def _attempt_landing(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Continue the random walk largest unit first, so only small units remain once no direction preserves both totals.

    The unit count constraint is then dropped, and the last probability is rounded to 0 or 1.
    """
    probs = probs.copy()
    all_constraints = np.stack([sizes / max(1, sizes.max()), np.ones(len(sizes))])
    for constraints in (all_constraints, all_constraints[:1]):
        while len(undecided := _undecided_indices(probs)):
            null_space = (
                np.eye(len(undecided))
                - np.linalg.pinv(constraints[:, undecided]) @ constraints[:, undecided]
            )
            movable = np.flatnonzero(null_space.diagonal() > _TOLERANCE)
            if not len(movable):
                break
            probs[undecided] = _random_walk_step(
                probs[undecided], null_space[movable[-1]], rng
            )
    return probs.round()


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the remaining probabilities to 0 or 1. ``sizes`` must be sorted in ascending order.

    A sample that misses the total size because a large unit was rounded last is rejected and redrawn (Fuller,
    Biometrika 2009). This biases the inclusion probabilities of units that are too large to balance.
    """
    samples_by_error = {}
    for _ in range(_MAX_LANDING_ATTEMPTS):
        sample = _attempt_landing(probs, sizes, rng)
        samples_by_error.setdefault(abs((sample - probs) @ sizes), sample)
        if min(samples_by_error) <= np.median(sizes) / 2:
            break
    return samples_by_error[min(samples_by_error)]
