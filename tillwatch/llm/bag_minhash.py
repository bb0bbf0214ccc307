"""BagMinHash: signature components match with probability equal to weighted Jaccard similarity.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are
integers, and each level 1, 2, ... of each element has a rate-1 Poisson process whose points are
assigned to random components. A component keeps the earliest point from levels up to the weights.

Levels are not visited individually. One process represents a range of levels and is split in two
only when its next point is early enough to affect the signature. The initial ranges are (0, 1],
(1, 2], (2, 4], ... Updates are vectorized across all processes in a batch of bags.
"""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import GOLDEN_GAMMA, mix64

_HALF_BITS = np.uint64(32)
_LOWER_HALF_MASK = np.uint64(0xFFFFFFFF)
# A component packs its point's time into the upper 32 bits and the point ID into the lower 32.
_EMPTY_COMPONENT = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_BITS
_MAX_RUN_LENGTH = 64


class _Processes(NamedTuple):
    """Poisson processes for levels ``low + 1`` to ``high``, each positioned at its next point."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def take(self, mask: np.ndarray) -> "_Processes":
        if mask.all():
            return self
        indexes = np.flatnonzero(mask)
        return _Processes(*(field.take(indexes) for field in self))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    non_empty = [part for part in parts if len(part.bag)]
    return (
        non_empty[0]
        if len(non_empty) == 1
        else _Processes(*map(np.concatenate, zip(*parts)))
    )


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Draw exponential samples with mean 1 from the upper 32 bits of the random state."""
    return -np.log(((state >> _HALF_BITS).astype(np.uint32) + 0.5) * 2.0**-32)


def _init_processes(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Processes:
    """Create a process for each initial range that starts below the element's weight."""
    parts, low, high = [], 0, 1
    while not parts or len(bag_ids):
        active = weights > low
        bag_ids, weights, elements = (
            bag_ids[active],
            weights[active],
            mix64(elements[active]),
        )
        state = mix64(~elements)
        bounds = (np.full(len(bag_ids), bound, weights.dtype) for bound in (low, high))
        parts.append(
            _Processes(
                bag_ids,
                weights,
                *bounds,
                state,
                _sample_exponential(state) / (high - low)
            )
        )
        low, high = high, 2 * high
    return _concat_processes(parts)


def _split_processes(processes: _Processes) -> tuple[_Processes, _Processes]:
    """Bisect each range down to its point's level; return the leaf and sibling processes.

    A point is equally likely to fall in either half of its range. The sibling half has had no point
    yet, so its process restarts at that time. Halves above the weight are dropped.
    """
    leaves, siblings = [], []
    while not leaves or len(processes.bag):
        is_leaf = processes.high - processes.low == 1
        leaves.append(processes.take(is_leaf))
        bag, weight, low, high, state, time = processes.take(~is_leaf)
        middle = (low + high) // 2
        child_state = mix64(state)
        sibling_state = mix64(~state)
        is_lower = child_state % np.uint64(2) == 0
        child_range = np.where(is_lower, (low, middle), (middle, high))
        sibling_range = np.where(is_lower, (middle, high), (low, middle))
        sibling_time = time + _sample_exponential(sibling_state) / (high - middle)
        sibling = _Processes(bag, weight, *sibling_range, sibling_state, sibling_time)
        siblings.append(sibling.take(sibling.low < weight))
        child = _Processes(bag, weight, *child_range, mix64(child_state), time)
        processes = child.take(child.low < weight)
    return _concat_processes(leaves), _concat_processes(siblings)


def _update_signatures(
    leaves: _Processes, run_length: int, signatures: np.ndarray
) -> _Processes:
    """Update signatures in place with each leaf's next ``run_length`` points, then advance it."""
    num_components = signatures.shape[1]
    next_states = mix64(
        leaves.state
        + GOLDEN_GAMMA * np.arange(1, run_length + 1, dtype=np.uint64)[:, None]
    )
    states = np.vstack([leaves.state, next_states])
    times = np.vstack([leaves.time, _sample_exponential(next_states)])
    for step in range(run_length):
        times[step + 1] += times[step]
    point_ids = states[:-1] & _LOWER_HALF_MASK
    indexes = (point_ids * np.uint64(num_components) >> _HALF_BITS).view(
        np.int64
    ) + leaves.bag * num_components
    points = (
        times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS
        | point_ids
    )
    np.minimum.at(signatures.reshape(-1), indexes.ravel(), points.ravel())
    return leaves._replace(state=states[-1], time=times[-1])


def bag_signatures(
    num_bags: int,
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_components: int,
) -> np.ndarray:
    """Compute BagMinHash signatures as an array of shape ``(num_bags, num_components)``.

    Bag ``bag_ids[i]`` contains the 64-bit ``elements[i]`` with weight ``weights[i]``.
    """
    signatures = np.full((num_bags, num_components), _EMPTY_COMPONENT)
    processes = _init_processes(bag_ids, elements, weights)
    run_length = 1
    while len(processes.bag):
        leaves, siblings = _split_processes(processes)
        leaves = _update_signatures(leaves, run_length, signatures)
        # Prune processes past their signature's maximum time, since they can no longer change it.
        max_times = (
            (signatures.max(axis=1) >> _HALF_BITS).astype(np.uint32).view(np.float32)
        )
        processes = _concat_processes(
            [p.take(p.time <= max_times[p.bag]) for p in (leaves, siblings)]
        )
        run_length = min(2 * run_length, _MAX_RUN_LENGTH)
    return signatures & _LOWER_HALF_MASK
