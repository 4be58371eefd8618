"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import assert_rows_equal, count_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_random_words,
    tokenize_words,
)
from wellspark.llm import jaccard, shingles
from wellspark.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from wellspark.llm.shingles import (
    ShingleSets,
    SimilarityConfig,
    find_linked_pairs,
    compute_prefixes,
)

CHAIN_WORDS = [f"w{i}" for i in range(200)]
TEXTS = [
    # Near duplicates close to the similarity threshold, so only some pairs match.
    *(
        replace_random_words(generate_text("family", 100), seed, 1 + seed % 3)
        for seed in range(90)
    ),
    # A chain in which only adjacent texts match, at exactly 75% similarity.
    *(" ".join(CHAIN_WORDS[start : start + 39]) for start in range(0, 100, 5)),
    " ".join(CHAIN_WORDS[101:140]),
    *(
        generate_text("boilerplate", 30) + " " + generate_text(seed, seed % 9)
        for seed in range(30)
    ),
    *[generate_text("exact", 40)] * 20,
    generate_text("exact", 40).upper().replace(" ", "\n\t"),
    replace_random_words(LONG_TEXT, 0, 500),
    "a b c d",
    "a b c",
    "a b c d e",
]
ROWS = [*((i * 37 % 800, text) for i, text in enumerate(TEXTS)), *EDGE_CASE_ROWS]


def get_shingle_set(text):
    words = tokenize_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(texts):
    shingle_sets = {text: get_shingle_set(text) for text in texts}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: overlaps[pair] / n
        for pair, n in union_sizes.items()
        if 100 * overlaps[pair] >= 75 * n
    }


def get_min_doc_id(texts):
    return min(
        (
            doc_id
            for doc_id, text in ROWS
            if (text or "") in texts and doc_id is not None
        ),
        default=None,
    )


@pytest.fixture(scope="module")
def groups():
    components = {text or "": {text or ""} for _, text in ROWS}
    for a, b in brute_force_similar_pairs(components):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (
            doc_id,
            len(get_shingle_set(text)),
            get_min_doc_id(components[text]) if tokenize_words(text) else doc_id,
        )
        for doc_id, text in ROWS
    ]


def test_groups_match_brute_force_with_tiled_buckets(
    spark, many_shards, monkeypatch, groups
):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 8)
    assert_rows_equal(find_similarity_groups(documents(spark, ROWS)), groups)


def test_keeps_one_unmodified_row_per_group(spark, groups):
    docs = documents(spark, ROWS)
    deduped_rows = count_rows(drop_near_duplicates(docs))
    assert deduped_rows <= count_rows(docs)
    # Two unrelated texts share ID 909, and each is the representative of its own group.
    assert Counter(row[0] for row in deduped_rows.elements()) == Counter(
        [*{group_id for *_, group_id in groups}, 909]
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 30)
    pairs_df, members_df = find_similar_pairs(documents(spark, ROWS))
    similarities = brute_force_similar_pairs(text for _, text in ROWS)
    expected = [
        (*sorted(get_min_doc_id({text}) for text in pair), score)
        for pair, score in similarities.items()
    ]
    assert_rows_equal(pairs_df, expected)
    assert_rows_equal(
        members_df, [(doc_id, get_min_doc_id({text or ""})) for doc_id, text in ROWS]
    )


def test_empty_table(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []


def test_comparison_input_scales_linearly_with_cluster_size(spark, monkeypatch):
    input_counts = []
    original_compare = jaccard._compare

    def compare_spy(cells_df, *args):
        input_counts.append(cells_df.count())
        return original_compare(cells_df, *args)

    monkeypatch.setattr(jaccard, "TILE_TEXTS", 20)
    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    # Variants with two replaced words match the original but rarely each other, and most
    # variants with four match nothing.
    original = generate_text("crowd", 100)
    rows = [
        (0, original),
        *(
            (n, replace_random_words(original, n, 2 if n % 3 else 4))
            for n in range(1, 1500)
        ),
    ]
    group_sizes = count_rows(
        find_similarity_groups(documents(spark, rows)), "component_id"
    )
    assert (
        group_sizes[(0,)]
        == sum(bool(brute_force_similar_pairs([original, text])) for _, text in rows)
        + 1
    )
    assert len(rows) < input_counts[0] < 4 * len(rows) and input_counts[1] == 0


def test_extra_prefix_orderings_prune_candidates_without_losing_pairs(monkeypatch):
    vocabulary = [f"b{i}" for i in range(60)]
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(vocabulary, 6, replace=False)) for _ in range(300)]
    shingle_sets = ShingleSets(pa.array([*texts, texts[0] + " b60"]), 1)
    _, inverse, counts = np.unique(
        shingle_sets.hashes, return_inverse=True, return_counts=True
    )
    candidate_counts = []
    original_overlaps = shingles._overlaps
    monkeypatch.setattr(
        shingles,
        "_overlaps",
        lambda *args: candidate_counts.append(len(args[-1]))
        or original_overlaps(*args),
    )

    def run_join(n_orderings):
        config = SimilarityConfig(1, 75, n_orderings)
        table = pa.table(
            {
                "n_shingles": shingle_sets.sizes,
                **compute_prefixes(shingle_sets, counts[inverse], config),
            }
        )
        left, right, _ = find_linked_pairs(
            table, np.ones((len(table),) * 2, bool), config
        )
        return set(zip(left, right)), candidate_counts[-1]

    (baseline_pairs, n_baseline_candidates), (pairs, n_candidates) = run_join(
        1
    ), run_join(3)
    assert (0, 300) in baseline_pairs and baseline_pairs == pairs
    assert n_candidates < n_baseline_candidates / 5
