"""Tests for substring deduplication against a brute-force index of all word windows."""

import math

import pytest

from tests.builders import assert_rows_equal, count_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
    tokenize_words,
)
from wellspark.llm import substrings
from wellspark.llm.substrings import get_level_lengths, remove_duplicate_substrings

PASSAGE = generate_text("passage", 60)
WORDS = PASSAGE.split()
ROWS = [
    *(
        (
            50 - seed,
            f"{generate_text(seed, seed)}\n{PASSAGE}  {generate_text(-seed, 5)}",
        )
        for seed in range(30)
    ),
    *((60 + seed, replace_random_words(PASSAGE, seed, seed % 4)) for seed in range(12)),
    (80, " ".join(WORDS[:19])),
    (81, " ".join(WORDS[5:25]) + "\n"),
    (82, PASSAGE.upper()),
    # Each half is duplicated elsewhere, but their concatenation is unique.
    (83, " ".join(WORDS[30:45] + WORDS[:15])),
    (84, f"{generate_text('own', 25)} between {generate_text('own', 25)}"),
    (1000, replace_random_words(LONG_TEXT, 1, 1000)),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows, window):
    def get_ngrams(doc_id, words):
        rank = math.inf if doc_id is None else doc_id
        starts = range(len(words) - window + 1)
        return [
            (tuple(words[start : start + window]), (rank, start)) for start in starts
        ]

    tokenized_docs = [(doc_id, tokenize_words(text)) for doc_id, text in rows]
    first_positions = {}
    for ngram, position in (
        occurrence for doc in tokenized_docs for occurrence in get_ngrams(*doc)
    ):
        first_positions[ngram] = min(position, first_positions.get(ngram, position))
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            position[1]
            for ngram, position in get_ngrams(doc_id, words)
            if first_positions[ngram] < position
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words, sorted(
            removed_indices
        )


@pytest.mark.parametrize("window", [20, 13, 1])
def test_removes_duplicate_windows_and_keeps_first_occurrence(
    spark, many_shards, window
):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tokenize_words(row.text),
            removed_indices,
        )
        for row in remove_duplicate_substrings(documents(spark, ROWS), window).collect()
        for removed_indices in [
            [i for span in row.removed for i in range(span.start, span.end)]
        ]
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(ROWS, window), key=repr)


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, " a  b\n"), (2, "é\n\na b\tc\r\n"), (3, "x a\nb "), (4, None)]
    result_df = remove_duplicate_substrings(documents(spark, rows), window=2)
    assert_rows_equal(
        result_df, [rows[0], (2, "é\n\nc\r\n"), (3, "x "), rows[3]], "doc_id", "text"
    )
    passthrough_columns = tuple(
        name for name in CONFLICTING_COLUMNS if name != "n_words"
    )
    assert set(count_rows(result_df, *passthrough_columns)) == {passthrough_columns}


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    levels = []
    original_filter = substrings._surviving_passages
    monkeypatch.setattr(
        substrings,
        "_surviving_passages",
        lambda *args: levels.append(args[2]) or original_filter(*args),
    )
    rows = [(seed, generate_text(seed, 80)) for seed in range(5)]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), window=50),
        rows,
        "doc_id",
        "text",
    )
    assert get_level_lengths(50) == [4, 7, 13, 25] and levels == [4]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
