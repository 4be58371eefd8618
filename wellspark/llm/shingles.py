"""Shingle sets, prefix filtering under multiple global orderings, and per-tile comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wellspark.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from wellspark.llm.texts import TextArray, WordBatch

ArrayOrColumn = np.ndarray | Column

# Number of 64-bit bitset words compared per batch.
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and prefix filter settings for linking near-duplicate texts.

    Attributes:
        shingle_words: Words per shingle. ASCII letters are lowercased and shingles are deduplicated
            per text. A shorter text yields one shingle, and a text with no words yields none.
        percent: Minimum Jaccard similarity, as a percentage.
        orders: Number of global orderings used for prefix filtering. Each additional ordering
            prunes more candidate pairs before verification, with no false negatives.
    """

    shingle_words: int = 5
    percent: int = 75
    orders: int = 3

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.orders <= 7
        ):
            raise ValueError(
                "need at least one word, 1 to 100 percent and 1 to 7 orders"
            )

    def prefix_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix lengths within which linked sets must overlap under any ordering."""
        return sizes - (sizes * self.percent + 99) // 100 + 1

    def is_reached(
        self, shared: ArrayOrColumn, size_sum: ArrayOrColumn
    ) -> ArrayOrColumn:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * shared >= self.percent * (size_sum - shared)


class ShingleSets:
    """Shingle sets for a batch of texts: text ``i`` has ``hashes[offsets[i] : offsets[i + 1]]``."""

    def __init__(self, texts: TextArray, length: int):
        words = WordBatch(texts, lower_ascii=True)
        # Zero-pad each text so that a short text still yields one full shingle.
        starts = words.offsets + (length - 1) * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - length + 1, words.counts > 0)
        hashes = window_hashes(padded, length)[concat_ranges(starts[:-1], counts)]

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        self.hashes = hashes[unique_indices]
        self.offsets = np.searchsorted(unique_indices, offsets)
        self.sizes = np.diff(self.offsets)


def compute_prefixes(
    sets: ShingleSets, doc_freqs: np.ndarray, config: SimilarityConfig
) -> dict[str, pa.Array]:
    """Compute each set's prefix filter columns from the document frequency of each shingle.

    Shingles unique to one set sort first in every ordering. They cannot match and are dropped. A
    set whose prefixes contain only such shingles is emptied, which is the case for most texts.

    Returns:
        ``shingles``: shingles that also occur in other sets. ``in_prefix``: a prefix membership
        bitmask per shingle, with one bit per ordering. ``first_prefix``: shingles in the prefix of
        the first ordering. ``commonness``: the mean bit length of the document frequencies, which
        is highest for an original with many near-duplicates.
    """
    is_shared = doc_freqs > 1
    n_shared = np.diff(lengths_to_offsets(is_shared)[sets.offsets])
    prefix_sizes = config.prefix_size(sets.sizes) - (sets.sizes - n_shared)
    n_shared[prefix_sizes <= 0] = 0
    keep_mask = is_shared & np.repeat(n_shared > 0, sets.sizes)
    hashes = sets.hashes[keep_mask]
    doc_freqs = doc_freqs[keep_mask]
    offsets = lengths_to_offsets(n_shared)

    in_prefix = np.zeros(len(hashes), np.int8)
    for order in range(config.orders):
        keys = _compute_sort_keys(hashes, doc_freqs, order)
        for row in np.flatnonzero(n_shared).tolist():
            segment = slice(offsets[row], offsets[row + 1])
            kth = prefix_sizes[row] - 1
            in_prefix[segment][
                keys[segment] <= np.partition(keys[segment], kth)[kth]
            ] |= (1 << order)

    in_first_prefix = (in_prefix & 1).astype(bool)
    hashes = hashes.view(np.int64)
    bit_length_sums = np.diff(lengths_to_offsets(np.frexp(doc_freqs)[1])[offsets])
    return {
        "commonness": pa.array(bit_length_sums / np.maximum(sets.sizes, 1)),
        "shingles": pa.ListArray.from_arrays(offsets, hashes),
        "in_prefix": pa.ListArray.from_arrays(offsets, in_prefix),
        "first_prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(in_first_prefix)[offsets], hashes[in_first_prefix]
        ),
    }


def _compute_sort_keys(
    hashes: np.ndarray, doc_freqs: np.ndarray, order: int
) -> np.ndarray:
    """Compute shingle sort keys for one global ordering.

    The first ordering sorts by ascending document frequency. The others bucket frequencies by order
    of magnitude, so that boilerplate still sorts last, and each uses its own hash to break ties.
    """
    freq_keys = (
        np.minimum(doc_freqs, (1 << 28) - 1)
        if order == 0
        else np.frexp(doc_freqs)[1] // 4
    )
    return freq_keys.astype(np.uint64) << 36 | extend_hash(hashes, order) >> 28


def find_linked_pairs(
    sets: pa.Table, candidate_mask: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and intersection sizes of the pairs in a tile that meet the threshold.

    Only pairs marked in the square matrix ``candidate_mask`` are considered. They are pruned by the
    size filter and then by each ordering's prefix filter before exact intersections are computed.
    """
    shingles = sets["shingles"].combine_chunks()
    lengths = shingles.value_lengths().to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    hashes = shingles.flatten().to_numpy()
    rows = lengths_to_segment_ids(lengths)
    in_prefix = sets["in_prefix"].combine_chunks().flatten().to_numpy()

    left, right = np.nonzero(np.triu(candidate_mask, 1))
    max_shared = np.minimum(lengths[left], lengths[right]).astype(np.int64)
    passes_size_filter = config.is_reached(max_shared, sizes[left] + sizes[right])
    left = left[passes_size_filter]
    right = right[passes_size_filter]
    for order in range(config.orders):
        prefix_mask = (in_prefix >> order & 1).astype(bool)
        has_overlap = (
            _overlaps(len(sets), rows[prefix_mask], hashes[prefix_mask], left, right)
            > 0
        )
        left = left[has_overlap]
        right = right[has_overlap]
    n_shared = _overlaps(len(sets), rows, hashes, left, right)
    is_linked = config.is_reached(n_shared, sizes[left] + sizes[right])
    return left[is_linked], right[is_linked], n_shared[is_linked]


def _overlaps(
    count: int,
    rows: np.ndarray,
    hashes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the hashes shared by each row pair, using bitsets over the tile's repeated hashes."""
    n_shared = np.zeros(len(left), np.int64)
    if not len(left):
        return n_shared
    _, inverse, hash_counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = (hash_counts > 1)[inverse]
    bit = (np.cumsum(hash_counts > 1) - 1)[inverse[is_repeated]]
    bitsets = np.zeros((count, bit.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (rows[is_repeated], bit // 64),
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    batch_size = max(1, _WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        n_shared[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return n_shared
