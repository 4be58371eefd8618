"""Tests comparing the q-gram filter with full alignment on texts with synthetic typos."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import count_rows, create_df
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from wellspark.llm import qgrams
from wellspark.llm.contamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from wellspark.llm.qgrams import PassageIndex
from wellspark.sources.scratch import materialize

SHORT = generate_text("short", 15, "bb")
LONG = generate_text("long", 90, "cc")
NAMELESS = generate_text("none", 12, "bb")
BENCHMARK_ITEMS = [
    (1, SHORT),
    (1, SHORT),
    (2, SHORT.upper()),
    (3, LONG),
    (None, NAMELESS),
]
BENCHMARK_ITEMS += [(4, "one"), (5, None)]


def min_substring_edit_distance(passage, text):
    """Return the passage's minimum edit distance to any substring, using the full DP matrix."""
    chars = np.array([*text], "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(text, n_edits, rng, edit_types=("", "z", "zz")):
    chars = [*text]
    for position in rng.sample(range(len(text)), n_edits):
        edit_type = rng.choice(edit_types)
        chars[position] = chars[position] + "z" if edit_type == "zz" else edit_type
    return "".join(chars)


@pytest.mark.parametrize("q, error_rate", [(8, 0.1), (4, 0.2), (5, 0)])
def test_filter_finds_all_matches_within_edit_budget(q, error_rate, monkeypatch):
    monkeypatch.setattr(qgrams, "_STEP_HITS", 500)
    rng = random.Random(q)
    passages = [generate_text(size, 40)[:size] for size in (24, 31, 80, 140)] + [
        "ab" * 30
    ]
    index = PassageIndex(pa.array(passages), q, error_rate)
    texts = ["", passages[3][:70], passages[3][70:]]
    for i in range(240):
        n_edits = max(0, index.budgets[i % 5] + rng.randint(-2, 2))
        edit_types = rng.choice([("",), ("zz",), ("", "z", "zz")])
        noisy_passage = add_typos(passages[i % 5], n_edits, rng, edit_types)
        texts.append(generate_text(i, i % 7) + noisy_passage + generate_text(-i, i % 3))

    actual = {}
    for text, passage, distance in zip(*index.find(pa.array(texts))):
        actual[text, passage] = min(distance, actual.get((text, passage), distance))
    expected = {
        (text_idx, i): distance
        for text_idx, text in enumerate(texts)
        for i, passage in enumerate(passages)
        for distance in [
            min_substring_edit_distance(passage, "".join(w + " " for w in text.split()))
        ]
        if distance <= index.budgets[i]
    }
    assert 100 < len(expected) < 240 and actual == expected


def test_filter_prunes_most_bands_in_clean_text():
    index = PassageIndex(
        pa.array([generate_text(seed, 25) for seed in range(50)]), 8, 0.1
    )
    padded_text = np.pad(qgrams.normalize_texts(pa.array([LONG_TEXT]))[0], index.reach)
    total_bands = 50 * len(padded_text) / index.width
    assert len(index.promising_bands(padded_text)[0]) < total_bands / 1000


@pytest.mark.parametrize(
    "leak", [ContaminationConfig(), ContaminationConfig(block_chars=300)]
)
def test_flags_documents_containing_benchmark_items(spark, leak):
    contaminated = {
        1: (SHORT, [1, 2], 0),
        2: (f"{LONG_TEXT} {re.sub(' ', ',\n', SHORT.title())}! {LONG}", [1, 2, 3], 0),
        3: (f"before {add_typos(SHORT, 4, random.Random(0), ['z'])} after", [1, 2], 4),
        4: (f"{generate_text(4, 20)} {LONG[: 3 * len(LONG) // 4]}", [3], 0),
        5: (NAMELESS, [], 0),
    }
    rows = [
        *((n, text) for n, (text, *_) in contaminated.items()),
        (1, SHORT),
        (6, SHORT[:40]),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    benchmark_df = create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    expected = [
        (n, True, *contaminated[n][1:]) if n in contaminated else (n, False, [], None)
        for n, _ in rows
    ]
    actual = find_contamination(docs, benchmark_df, leak).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "leak", [ContaminationConfig(), ContaminationConfig(block_chars=500)]
)
def test_preserves_clean_rows(spark, leak):
    docs = documents(spark, [(909, f"x {SHORT}"), (None, LONG), *EDGE_CASE_ROWS])
    clean_df = drop_contaminated(
        docs, create_df(spark, "item_id long, text string", BENCHMARK_ITEMS), leak
    )
    assert count_rows(clean_df) == count_rows(documents(spark, EDGE_CASE_ROWS))


def test_single_block_benchmark_avoids_corpus_shuffle(spark):
    docs = materialize(documents(spark, [(1, SHORT), (2, "clean")]))
    clean_df = drop_contaminated(
        docs, create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    )
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    benchmark_df = create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    result_df = find_contamination(
        documents(spark, [(1, SHORT)]), benchmark_df.limit(0)
    )
    assert result_df.collect() == [(1, False, [], None)]
    assert (
        drop_contaminated(documents(spark, [(1, SHORT)]), benchmark_df.limit(0)).count()
        == 1
    )
