"""Exact substring deduplication across a corpus, doubling the window length at each level.

A window of words can be a duplicate only if all of its subwindows are. Short windows are therefore
counted first, shuffling under three bytes per word. Only passages made up of duplicate windows are
rechecked at twice the window length, until the full length is reached or no candidates remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import find_true_runs, window_hashes
from wellspark.llm.blocks import Records, Shards
from wellspark.llm.occurrences import query_shards, with_corpus_counts
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.storage import working_space
from wellspark.llm.texts import (
    WordBatch,
    select_id_and_text,
    estimate_row_bytes,
    text_or_empty,
    iter_text_slices,
    estimate_total_bytes,
)
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize

WINDOW_WORDS = 20
# Shorter windows repeat by chance too often to be useful for pruning.
MIN_LEVEL_LENGTH = 4

# A passage is a substring of a document's text, beginning at word offset ``start``.
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_PASSAGES_SCHEMA = "doc_id long, text_hash long, start long, text string"
_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
_INT64_MAX = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by starting word offset. Duplicates are
    detected in the original input, before any removal, and words are not normalized.

    All input rows and columns are returned, with ``text`` deduplicated. Adds or replaces
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (half-open spans of word offsets).
    Each word is removed with its trailing whitespace. Null texts and texts without duplicates are
    unchanged. Occurrences with the same id and offset tie, so duplicate rows get identical results.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with working_space(docs.sparkSession) as save_result:
        sorted_spans = F.sort_array(F.collect_list(F.array("start", "end"))).alias(
            "spans"
        )
        spans = save_result(
            _find_duplicate_spans(docs, window)
            .groupBy(*_DOCUMENT_KEY_COLUMNS)
            .agg(sorted_spans)
        )

    rows = nest_row(
        docs, doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64(text_or_empty())
    )
    # The spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    # sorting the texts.
    rows = skew_join(
        rows,
        spans.hint("shuffle_hash"),
        _DOCUMENT_KEY_COLUMNS,
        "left",
        match_nulls=True,
    )
    result = F.arrow_udf(
        _remove_spans_in_batches, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()(text_or_empty("row.text"), "spans")
    stats = {name: F.col(f"cut.{name}") for name in ("n_words", "n_removed", "removed")}
    return unnest_row(
        rows.withColumn("cut", result), text=F.coalesce("cut.text", "row.text"), **stats
    )


def get_level_lengths(window: int) -> list[int]:
    """Return the window lengths of the pruning levels, each half the next, e.g. [5, 10] for 20."""
    half = (window + 1) // 2
    return [*get_level_lengths(half), half] if half >= MIN_LEVEL_LENGTH else []


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    spark = docs.sparkSession
    passages, total_bytes = _documents_to_passages(docs)
    for length in get_level_lengths(window):
        shards = Shards.for_text(spark, total_bytes)
        passages = materialize(_surviving_passages(passages, shards, length, window))
        total_bytes = estimate_total_bytes(passages)
        if not total_bytes:
            return spark.createDataFrame([], _SPANS_SCHEMA)
    return _find_duplicate_window_spans(
        passages, Shards.for_text(spark, total_bytes), window
    )


def _documents_to_passages(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return one passage per distinct document, and their estimated total size in bytes."""
    location_columns = {"text_hash": F.xxhash64("text"), "start": F.lit(0).cast("long")}
    passages = select_id_and_text(docs).withColumns(location_columns)
    doc_counts = passages.groupBy(
        *_DOCUMENT_KEY_COLUMNS, estimate_row_bytes().alias("size")
    ).count()
    total_bytes, max_copies = doc_counts.agg(F.sum("size"), F.max("count")).first()
    # Duplicate rows would hash to the same chunk. Most tables have none and skip this shuffle.
    return passages.distinct() if (max_copies or 0) > 1 else passages, total_bytes or 0


class _Windows:
    """Fixed-length sliding word windows over a chunk of passages."""

    def __init__(self, passages: pa.Table, length: int):
        self.passages, self.length = passages, length
        self.words = WordBatch(passages["text"])
        self.starts = self.words.window_starts(length)
        self.hashes = self.hashed(seed=0)

    def hashed(self, seed: int) -> np.ndarray:
        return window_hashes(self.words.hashes(seed), self.length)[self.starts]

    def places(self, word_indices: np.ndarray) -> pa.Table:
        """Map word indices in the chunk to document keys and word offsets within the document."""
        rows = self.words.text_of(word_indices)
        starts = (
            self.passages["start"].to_numpy()[rows]
            + word_indices
            - self.words.offsets[rows]
        )
        return (
            self.passages.select(_DOCUMENT_KEY_COLUMNS)
            .take(rows)
            .append_column("start", [starts])
        )

    def runs(self, is_selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each run of consecutive selected windows."""
        # A gap after each passage keeps runs of one-word windows from crossing passage boundaries.
        starts = self.starts[is_selected]
        padded_starts = starts + self.words.text_of(starts)
        mask = np.zeros(len(self.words.starts) + len(self.passages), bool)
        mask[padded_starts] = True
        run_starts, run_ends = find_true_runs(mask)
        return (
            starts[np.searchsorted(padded_starts, run_starts)],
            run_ends - run_starts + self.length - 1,
        )


def _surviving_passages(
    passages: DataFrame, shards: Shards, length: int, window: int
) -> DataFrame:
    """Return subpassages of at least ``window`` words whose ``length``-word windows all repeat."""

    def extract_candidates(
        _: pa.Table, windows: _Windows, counts: np.ndarray
    ) -> pa.Table:
        starts, lengths = windows.runs(counts > 1)
        starts = starts[lengths >= window]
        lengths = lengths[lengths >= window]
        texts = windows.words.excerpts(starts, starts + lengths - 1)
        return windows.places(starts).append_column("text", texts)

    partition_key = F.xxhash64(*_DOCUMENT_KEY_COLUMNS, "start")
    return with_corpus_counts(
        passages,
        partition_key,
        shards,
        lambda chunk: _Windows(chunk, length),
        extract_candidates,
        _PASSAGES_SCHEMA,
    )


def _find_duplicate_window_spans(
    passages: DataFrame, shards: Shards, window: int
) -> DataFrame:
    """Return the spans covered by full-length windows that have an earlier occurrence.

    One hash selects a window's shard and another identifies it within the shard. This keeps the
    collision rate at about 1 in 10 ** 13, regardless of corpus size.
    """

    def extract_occurrences(chunk: pa.Table) -> tuple[_Windows, Records]:
        windows = _Windows(chunk, window)
        locations = windows.places(windows.starts)
        doc_ids = locations["doc_id"].fill_null(_INT64_MAX).to_numpy()
        return windows, {
            "hash": windows.hashes,
            "doc_id": doc_ids,
            "start": locations["start"].to_numpy(),
        }

    def build_requests(chunk: pa.Table) -> Records:
        windows, occurrences = extract_occurrences(chunk)
        first_occurrences, inverse, _ = _find_first_occurrences(occurrences)
        shard_ids = np.zeros(len(first_occurrences["hash"]), np.uint64)
        shard_ids[inverse] = shards.of(windows.hashed(seed=1))
        return {"shard": shard_ids, **first_occurrences}

    def flag_duplicates(first_occurrences: Records) -> np.ndarray:
        return _find_first_occurrences(first_occurrences)[2].astype(np.uint32)[:, None]

    def build_spans(
        chunk: pa.Table, cross_chunk_duplicates: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        windows, occurrences = extract_occurrences(chunk)
        _, inverse, is_duplicate = _find_first_occurrences(occurrences)
        starts, lengths = windows.runs(
            is_duplicate | np.isin(inverse, cross_chunk_duplicates, kind="table")
        )
        locations = windows.places(starts)
        return locations.append_column("end", [locations["start"].to_numpy() + lengths])

    partition_key = F.xxhash64(*_DOCUMENT_KEY_COLUMNS, "start")
    return query_shards(
        passages,
        partition_key,
        shards,
        build_requests,
        flag_duplicates,
        build_spans,
        _SPANS_SCHEMA,
    )


def _find_first_occurrences(
    occurrences: Records,
) -> tuple[Records, np.ndarray, np.ndarray]:
    """Return each hash's first occurrence, the inverse indices and a mask of later occurrences."""
    hashes, inverse = np.unique(occurrences["hash"], return_inverse=True)
    first_occurrences = {"hash": hashes}
    is_duplicate = np.zeros(len(inverse), bool)
    for name in ("doc_id", "start"):
        first_occurrences[name] = np.full(len(hashes), _INT64_MAX)
        np.minimum.at(
            first_occurrences[name],
            inverse,
            np.where(is_duplicate, _INT64_MAX, occurrences[name]),
        )
        is_duplicate |= occurrences[name] > first_occurrences[name][inverse]
    return first_occurrences, inverse, is_duplicate


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for text_slice in iter_text_slices(texts):
            yield _remove_spans(
                texts[text_slice],
                [_merge_spans(row or []) for row in spans[text_slice].to_pylist()],
            )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: pa.Array, spans: list[list[tuple[int, int]]]) -> pa.Array:
    """Return each text with its spans removed (null if unchanged), plus word counts and spans."""
    words = WordBatch(texts)

    def build_remaining_text(row: int) -> str:
        text_start = words.text_offsets[row]
        text_end = words.text_offsets[row + 1] - 1
        word_starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]], text_end
        )
        bounds = [text_start, *word_starts[np.ravel(spans[row])], text_end]
        return b"".join(
            words.data[a:b] for a, b in zip(bounds[0::2], bounds[1::2])
        ).decode()

    remaining_texts = [
        build_remaining_text(row) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]
    n_removed = [sum(end - start for start, end in row_spans) for row_spans in spans]
    fields = {
        "text": pa.array(remaining_texts, pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(n_removed, pa.int64()),
        "removed": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), names=list(fields))
