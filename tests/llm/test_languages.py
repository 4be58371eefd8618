"""Tests for CRF inference against brute-force enumeration and for accuracy on unseen texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.builders import assert_rows_equal, count_rows
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from wellspark.llm import crf
from wellspark.llm.languages import (
    SAMPLE_DOCS,
    fit_language_tagger,
    filter_by_language_score,
    detect_language,
)
from wellspark.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES)
LABELLED_ROWS = [
    (n, generate_text(n, 120, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)
]


@pytest.fixture(scope="module")
def tagger(spark):
    invalid_rows = [
        (1, None, "zz"),
        (2, "123 ...", "zz"),
        (3, generate_text(0, 50, "bb"), None),
    ]
    return fit_language_tagger(
        documents(
            spark, [*LABELLED_ROWS, *LABELLED_ROWS[:5], *invalid_rows], DOCS_SCHEMA
        )
    )


def collect_predictions(spark, tagger, rows):
    predictions = (
        documents(spark, rows)
        .select("doc_id", "text", detect_language(tagger))
        .collect()
    )
    assert len(predictions) == len(rows)
    return {text: result for _, text, result in predictions}


@pytest.mark.parametrize("block_steps", [1, 2, 96])
def test_forward_backward_matches_brute_force(monkeypatch, block_steps):
    monkeypatch.setattr(crf, "BLOCK_STEPS", block_steps)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        weights = np.exp(path_scores)
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    actual = crf.forward_backward(scores, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_detects_language_of_unseen_texts(spark, tagger):
    expected = {
        generate_text(f"new {n}", 8, LANGUAGES[n % 3]).title(): LANGUAGES[n % 3]
        for n in range(150)
    }
    predictions = collect_predictions(spark, tagger, list(enumerate(expected)))
    assert tagger.languages == LANGUAGES
    assert {text: result.lang for text, result in predictions.items()} == expected
    assert all(0.8 < result.score <= 1 for result in predictions.values())


def test_uses_context_to_label_code_switched_text(spark, tagger):
    # "ti" occurs in two languages, so only the surrounding words can disambiguate it.
    segments = [
        f"{generate_text(1, 20, lang)} ti {generate_text(2, 9, lang)}"
        for lang in ("aa", "bb", "aa")
    ]
    (result,) = collect_predictions(
        spark, tagger, [(1, " 42 ".join(segments))]
    ).values()
    assert result.spans == [(0, 30, "aa"), (31, 61, "bb"), (62, 92, "aa")]
    assert result.lang == "aa" and 0.55 < result.score < 0.75
    assert (np.diag(tagger.transitions) == tagger.transitions.max(axis=1)).all()


def test_edge_case_texts(spark, tagger):
    predictions = collect_predictions(
        spark, tagger, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 \U0001f600")]
    )
    for text, result in predictions.items():
        if any(map(str.isalpha, text or "")):
            assert result.lang in LANGUAGES and 0 < result.score <= 1
        else:
            assert result == ("und", 0, [])
    assert collect_predictions(spark, tagger, [(1, None)]) == {None: ("und", 0, [])}
    assert collect_predictions(spark, tagger, []) == {}


def test_filters_out_mixed_language_and_null_texts(spark, tagger):
    mixed_text = " ".join(generate_text(7, 30, lang) for lang in LANGUAGES)
    monolingual_row = (1, generate_text(7, 30, "cc"), None)
    docs = documents(
        spark,
        [monolingual_row, monolingual_row, (2, mixed_text, "aa"), (3, None, "aa")],
        DOCS_SCHEMA,
    )
    filtered_df = filter_by_language_score(docs, tagger)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, [(1, "cc", "found")] * 2, "doc_id", "lang", "found")


def test_sample_is_bounded_stratified_and_independent_of_row_order(spark):
    rows = [
        *LABELLED_ROWS[:3],
        *((n, generate_text(n, 40), "aa") for n in range(100, 200)),
    ]
    forward_tagger, reversed_tagger = (
        fit_language_tagger(
            documents(spark, ordered_rows, DOCS_SCHEMA), sample_docs=6, sample_chars=100
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_tagger.languages == LANGUAGES
    assert np.array_equal(forward_tagger.weights, reversed_tagger.weights)


def test_applies_per_language_sample_limit_before_shuffle(spark, monkeypatch):
    # Materialize the input: Spark omits the limit for in-memory tables known to be below it.
    docs = materialize(documents(spark, LABELLED_ROWS[:3], DOCS_SCHEMA))
    plans, original_to_arrow = [], type(docs).toArrow

    def to_arrow_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    fit_language_tagger(docs)
    assert f"row_number(), {SAMPLE_DOCS}, Partial" in plans[0]


def test_language_is_undetermined_without_training_labels(spark):
    tagger = fit_language_tagger(documents(spark, [], DOCS_SCHEMA))
    predictions_df = documents(spark, [(1, "word")]).select(
        detect_language(tagger).alias("found")
    )
    assert list(count_rows(predictions_df, "found.lang", "found.score")) == [("und", 0)]
