"""Approximate substring matching within an edit distance budget, using the q-gram lemma.

A passage of m characters that occurs with k edits keeps at least m + 1 - q (k + 1) of its q-grams,
and those lie on k + 1 neighbouring diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye and
Myers, 2006). Shared q-grams are counted in overlapping bands of diagonals, and only the bands that
reach this bound are aligned. The filter has no false negatives within the budget.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellspark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    portions,
    concat_ranges,
    find_run_starts,
)
from wellspark.llm.texts import TextArray, to_code_points

# Odd multipliers for the rolling hash and for slot selection.
_BASE = np.uint32(0x01000193)
_SCATTER = np.uint32(0x9E3779B1)
_STEP_HITS = 1 << 17
_BANDS_PER_BATCH = 4096


def normalize_texts(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of texts as lowercase, space-terminated alphanumeric runs."""
    codes, offsets = to_code_points(pc.utf8_lower(texts), " ")
    is_alnum = np.strings.isalnum(
        np.arange(codes.max(initial=0) + 1, dtype="<u4").view("<U1")
    )
    normalized = (
        np.where(is_alnum, np.arange(len(is_alnum)), ord(" ")).astype("<u4").take(codes)
    )
    is_extra_space = normalized == ord(" ")
    is_extra_space[1:] &= normalized[:-1] == ord(" ")
    return normalized[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class PassageIndex:
    """Inverted q-gram index over normalized passages of at least ``q`` characters.

    Each passage allows ``floor(length * error_rate)`` edits. The budget is reduced for short
    passages where the lemma would otherwise not guarantee a shared q-gram.
    """

    def __init__(self, passages: pa.Array, q: int, error_rate: float):
        self.q = q
        self.codes, offsets = to_code_points(passages)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        uncapped_budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)
        self.budgets = np.minimum(uncapped_budgets, self.lengths // q - 1)
        self.least_shared = self.lengths + 1 - q * (self.budgets + 1)
        # Diagonals are bucketed into cells of this width. A band spans two adjacent cells.
        self.width = int(self.budgets.max()) + 1
        self.reach = int(self.lengths.max()) + 2 * self.width

        n_qgrams = self.lengths - q + 1
        self.bits = min(int(n_qgrams.sum()).bit_length() + 4, 23)
        slots = self._slots(self.codes)[concat_ranges(self.starts, n_qgrams)]
        order = np.argsort(slots, kind="stable")
        slot_counts = np.bincount(slots, minlength=1 << self.bits)
        self.slot_offsets = lengths_to_offsets(slot_counts).astype(np.int32)
        self.is_filled = slot_counts > 0
        self.gram_passages = lengths_to_segment_ids(n_qgrams)[order].astype(np.int32)
        self.gram_places = concat_ranges(0, n_qgrams)[order].astype(np.int32)

    def find(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index, passage index and edit distance. Matches may repeat."""
        codes, offsets = normalize_texts(texts)
        # Separate texts with non-matching padding so that no band spans two texts.
        starts = offsets + self.reach + 4 * self.width * np.arange(len(offsets))
        padded = np.zeros(starts[-1] + self.reach, "<u4")
        for dest, start, end in zip(
            starts.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            padded[dest : dest + end - start] = codes[start:end]

        passage_ids, cells = self.promising_bands(padded)
        distances, ends = np.zeros((2, len(cells)), np.int64)
        for start in range(0, len(cells), _BANDS_PER_BATCH):
            batch = slice(start, start + _BANDS_PER_BATCH)
            distances[batch], ends[batch] = self._align(
                padded, passage_ids[batch], cells[batch]
            )
        is_match = distances <= self.budgets[passage_ids]
        return (
            np.searchsorted(starts, ends[is_match]) - 1,
            passage_ids[is_match],
            distances[is_match],
        )

    def promising_bands(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and first cell of each band with enough shared q-grams."""
        slots = self._slots(padded)
        positions = np.flatnonzero(self.is_filled.take(slots))
        slots = slots[positions].astype(np.int64)
        slot_starts = self.slot_offsets[slots]
        hit_counts = self.slot_offsets[slots + 1] - slot_starts

        bands = [np.zeros(0, np.int64)]
        for batch in portions(hit_counts, _STEP_HITS):
            # Extend the batch to fully cover every band that starts in it.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self.reach),
            )
            qgram_ids = concat_ranges(slot_starts[batch], hit_counts[batch])
            diagonals = (
                np.repeat(positions[batch], hit_counts[batch])
                - self.gram_places[qgram_ids]
            )
            cells = (
                self.gram_passages[qgram_ids].astype(np.int64) << 32
                | diagonals // self.width
            )
            cells.sort()
            run_starts = find_run_starts(cells)
            cells, n_shared = cells[run_starts], np.diff(run_starts, append=len(cells))
            n_shared[:-1] += np.where(np.diff(cells) == 1, n_shared[1:], 0)
            bands.append(cells[n_shared >= self.least_shared[cells >> 32]])
        bands = np.unique(np.concatenate(bands))
        return bands >> 32, bands & 0xFFFFFFFF

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions can only inflate counts, so no match is lost."""
        n_qgrams = len(codes) - self.q + 1
        hashes = codes[:n_qgrams].copy()
        for shift in range(1, self.q):
            hashes *= _BASE
            hashes += codes[shift : shift + n_qgrams]
        hashes *= _SCATTER
        return hashes >> (32 - self.bits)

    def _align(
        self, padded: np.ndarray, passage_ids: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum banded edit distance around its cell, and the match end."""
        lengths = self.lengths[passage_ids]
        band = np.arange(3 * self.width, dtype=np.int32)
        rows = np.arange(lengths.max())
        starts = (cells - 1) * self.width
        text = padded.take(
            starts[:, None] + np.arange(len(rows) + len(band)), mode="clip"
        )
        pattern = self.codes.take(self.starts[passage_ids][:, None] + rows, mode="clip")

        costs = np.zeros((len(cells), len(band)), np.int32)
        final_costs = costs.copy()
        for row in rows.tolist():
            next_costs = costs + (
                text[:, row : row + len(band)] != pattern[:, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            # A running minimum along the band accounts for insertions in the text.
            costs = np.minimum.accumulate(next_costs - band, axis=1) + band
            np.copyto(final_costs, costs, where=lengths[:, None] == row + 1)
        return final_costs.min(axis=1), starts + lengths + final_costs.argmin(axis=1)
