"""Text column expressions, and conversions of text batches to byte, code point and word arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    portions,
    concat_ranges,
    find_true_runs,
)

TextArray = pa.Array | pa.ChunkedArray

SLICE_BYTES = 2 << 20
# Added to each row's text size so that large batches of empty strings are still split.
ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def text_key(col_name: str = "text") -> Column:
    """Return a 16-byte hash of a text column for use as a join key."""
    return F.unhex(F.substring(F.sha2(text_or_empty(col_name), 256), 1, 32))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def estimate_row_bytes() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def estimate_total_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, which operators use to choose a partition count."""
    return docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def iter_text_slices(
    texts: TextArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` to bound task memory. Texts are never split."""
    return portions(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``target_bytes`` of ``text`` each, preserving order."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        chunks = [
            table[row_slice]
            for row_slice in iter_text_slices(table["text"], target_bytes)
        ]
        pending = chunks.pop().to_batches() if chunks else []
        yield from chunks
    if pending:
        yield pa.Table.from_batches(pending)


def to_utf8_bytes(
    texts: TextArray, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the concatenated bytes and text offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if terminator:
        empty, separator = (
            pa.scalar(text, pa.large_string()) for text in ("", terminator)
        )
        texts = pc.binary_join_element_wise(texts, empty, separator)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(
        pa.string()
    )


def to_code_points(
    texts: TextArray, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the flattened code points and text offsets."""
    data, _ = to_utf8_bytes(texts, terminator)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy() + len(terminator)
    )


class WordBatch:
    """A batch of texts split into words on ASCII whitespace.

    Attributes:
        starts, ends: The byte range of each word in ``data``.
        offsets: Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``.
        counts: The number of words in each text.
    """

    def __init__(self, texts: TextArray, lower_ascii: bool = False):
        data, self.text_offsets = to_utf8_bytes(texts, " ")
        # uint8 subtraction wraps around, so a range check needs only one comparison.
        self.data = (
            data | (data - ord("A") < 26) * np.uint8(32) if lower_ascii else data
        )
        self.starts, self.ends = find_true_runs(
            (data != ord(" ")) & (data - ord("\t") > 4)
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                chunks
                + (remaining_bytes.view(np.uint64) + (seed << 40)) * GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        if len(long_words):
            n_tail_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
            starts = np.repeat(
                self.starts[long_words], n_tail_chunks
            ) + 8 * concat_ranges(1, n_tail_chunks)
            tail_hashes = hash_chunks(
                starts, np.repeat(self.ends[long_words], n_tail_chunks)
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
            )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the first word index of each window of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the text span for each pair of ``first`` and ``last`` word indices, inclusive."""
        lengths = self.ends[last] - self.starts[first]
        return from_utf8_bytes(
            self.data[concat_ranges(self.starts[first], lengths)],
            lengths_to_offsets(lengths),
        )
