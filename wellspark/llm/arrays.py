"""Small array routines that several operators use inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """The hashes of sequences after one more unsigned number has been appended to each."""
    return mix64((hashes + 1) * GOLDEN_RATIO_64 + following)


def hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of equally long columns of unsigned numbers."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = extend_hash(hashes, column)
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive hashes, made from those of its two halves."""
    if length == 1:
        return hashes
    shift = length // 2
    halves = window_hashes(hashes, length - shift)
    return extend_hash(halves[:-shift], halves[shift:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + length - 1`` for each start, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def portions(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices, each weighing no more than ``most`` plus its last element."""
    cuts = find_run_starts(lengths_to_offsets(weights)[:-1] // most)
    return (slice(*pair) for pair in pairwise([*cuts.tolist(), len(weights)]))
