"""BagMinHash signatures: equal components estimate the weighted Jaccard similarity of two bags.

Each element of a bag has Poisson processes over its weight: one for weights
up to 1, one for 1 to 2, one for 2 to 4, and so on, each twice as wide and as
fast as the one before.  A process deals its points, in order of time, to random
components, each with a random height within the process's range of weights; a
point counts for a bag if its height doesn't exceed the element's weight there.
A component holds the earliest point that counts.  Randomness comes from the
element alone, so two bags agree on a component with a probability of shared
weight over joint weight.

Points are made only up to a time by which every component has one, so a bag of
n elements costs about n plus m log m steps for m components.
"""

from __future__ import annotations

import math

import numpy as np

from tillroll.llm.words import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNIT = 2.0**-53


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """``size`` 64-bit components for distinct hashed elements with whole weights of 1 or more."""
    # One row per element and weight range (low, high].
    keys, low, high, most = [elements], [np.zeros(len(elements))], [np.ones(len(elements))], [weights]
    reach = 1
    while (above := weights > reach).any():
        keys.append(mixed(elements[above] ^ np.uint64(reach)))
        low.append(np.full(above.sum(), float(reach)))
        high.append(np.full(above.sum(), 2.0 * reach))
        most.append(weights[above])
        reach *= 2
    key, low, high, most = map(np.concatenate, (keys, low, high, most))
    limit = (math.log(size) + 4) / weights.sum()
    while True:
        components = _earliest(key, low, high, most, size, limit)
        if components is not None:
            return components
        limit *= 2


def _earliest(key, low, high, most, size, limit) -> np.ndarray | None:
    """The earliest counting point of each component, or None if one has none by ``limit``."""
    times, points, slots = [], [], []
    pace = 1 / (size * (high - low))
    now, made = np.zeros(len(key)), 0
    while len(key):
        block = max(1, 1024 // len(key))
        count = np.arange(made + 1, made + block + 1, dtype=np.uint64) * _STEP
        point = mixed(key[:, None] + count)
        time = now[:, None] + np.cumsum(-np.log(_uniform(point)) * pace[:, None], axis=1)
        row, column = np.nonzero(time < limit)
        chosen = point[row, column]
        height = low[row] + (high - low)[row] * _uniform(mixed(chosen ^ _STEP))
        counts = np.ceil(height) <= most[row]
        chosen = chosen[counts]
        times.append(time[row, column][counts])
        points.append(chosen)
        slots.append((mixed(chosen + _STEP) % np.uint64(size)).astype(np.int64))
        going = time[:, -1] < limit
        key, low, high, most, pace, now = (x[going] for x in (key, low, high, most, pace, time[:, -1]))
        made += block
    slot, order = np.concatenate(slots), np.argsort(-np.concatenate(times), kind="stable")
    components, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    components[slot[order]] = np.concatenate(points)[order]  # the last written, so the earliest, stays
    filled[slot] = True
    return components if filled.all() else None
