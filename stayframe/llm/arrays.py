"""Small NumPy building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

# The increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers in which every bit depends on all the others."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ordered pairs of integers."""
    return mix64(mix64(first) * GOLDEN_RATIO_64 + second.astype(np.uint64, copy=False))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. On hashes this is far faster than ``np.unique``."""
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    return ordered[is_first]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values. Returns each element's number, and an element of each number."""
    codes, uniques = pd.factorize(values)
    examples = np.empty(len(uniques), np.int64)
    examples[codes] = np.arange(len(values))
    return codes, examples


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative key with the ascending positions at which it occurs."""
    if len(keys):
        order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
        for positions in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            yield int(keys[positions[0]]), positions


def sum_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact integer sums of the elements or rows of ``values`` for each code below ``size``."""
    if values.ndim == 2:
        return np.stack(
            [sum_by_code(codes, column, size) for column in values.T], axis=1
        )
    sums = np.zeros(size, np.int64)
    np.add.at(sums, codes, np.ascontiguousarray(values, np.int64))
    return sums


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For runs of the given lengths, each element's position in its run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sums of ``values[bounds[i]:bounds[i + 1]]``, where the runs cover all the values."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums
