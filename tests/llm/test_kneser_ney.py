"""Tests comparing the Kneser-Ney n-gram model with a dict-based reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    tokenize_words,
)
from wellspark.llm.blocks import Shards
from wellspark.llm.hash_arrays import ShardedTableReader, get_shard_path, write_shard
from wellspark.llm.kneser_ney import FALLBACK_DISCOUNTS, load_model, train_model
from wellspark.llm.lookups import MAX_MMAP_BYTES
from wellspark.llm.perplexity import with_scores

START, END = " start", " end"
TRAINING_ROWS = [
    *((n, generate_text(n % 50, 60 + n)) for n in range(80)),
    *EDGE_CASE_ROWS,
]
UNSEEN_ROWS = [
    (1, generate_text("new", 200)),
    (2, generate_text("new", 200, "bb")),
    (3, generate_text(3, 30).upper()),
]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimated = Counter(counts.values()), [0]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimated = [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, n) for n in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize_words(text, lower=True) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.sums[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        ngrams = self.grams(text)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        log_prob = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        unigram_log_prob = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(ngrams)),
        )


def collect_scores(spark, model, rows, mappable_bytes=MAX_MMAP_BYTES):
    scored_rows = with_scores(documents(spark, rows), model, mappable_bytes).collect()
    assert Counter(row[:-1] for row in scored_rows) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows
    )
    return {row.text: row.scores for row in scored_rows}


@pytest.mark.parametrize(
    "order, mappable_bytes", [(1, MAX_MMAP_BYTES), (3, 0), (4, MAX_MMAP_BYTES)]
)
def test_scores_match_reference(spark, tmp_path, many_shards, order, mappable_bytes):
    model = train_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), order, mappable_bytes
    )
    reference = ReferenceKneserNey([text for _, text in TRAINING_ROWS], order)
    assert model.train_tokens == reference.tokens.total()
    for text, scores in collect_scores(
        spark, model, [*TRAINING_ROWS, *UNSEEN_ROWS], mappable_bytes
    ).items():
        assert scores == pytest.approx(reference.scores(text), rel=1e-9)


def test_loads_model_from_hadoop_filesystem(spark, tmp_path):
    model = train_model(documents(spark, TRAINING_ROWS), str(tmp_path))
    mount_key = "fs.viewfs.mounttable.models.link./trained"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    spark._jsc.sc().conf().set(f"spark.hadoop.{mount_key}", tmp_path.as_uri())
    loaded_model = load_model(spark, "viewfs://models/trained")
    assert collect_scores(spark, loaded_model, UNSEEN_ROWS) == collect_scores(
        spark, model, UNSEEN_ROWS
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey([text for _, text in TRAINING_ROWS], 3)
    assert reference.discounts[2][1:] != list(FALLBACK_DISCOUNTS)
    for context in [
        (START, START),
        ("again", "again"),
        ("unknown", "ka"),
        ("ka", "unknown"),
    ]:
        probs = (
            reference.probability((*context, word))
            for word in [*reference.tokens, "unknown"]
        )
        assert sum(probs) == pytest.approx(1)


def test_in_domain_text_has_lower_perplexity(spark, tmp_path):
    model = train_model(documents(spark, TRAINING_ROWS), str(tmp_path))
    scores = collect_scores(spark, model, UNSEEN_ROWS)
    in_domain_ppl, out_of_domain_ppl, train_ppl = (
        scores[text].perplexity for _, text in UNSEEN_ROWS
    )
    assert 10 * train_ppl < in_domain_ppl < out_of_domain_ppl / 10


def test_empty_and_tiny_corpora(spark, tmp_path, many_shards):
    empty_model = train_model(documents(spark, []), str(tmp_path / "empty"))
    assert collect_scores(spark, empty_model, [(1, "a b")]) == {"a b": (3, 0, 0, 0, 1)}
    assert collect_scores(spark, empty_model, []) == {}
    text = "a" + " " * 200_000
    sparse_model = train_model(documents(spark, [(1, text)]), str(tmp_path / "sparse"))
    expected = ReferenceKneserNey([text], 3).scores("a b")
    assert collect_scores(spark, sparse_model, [(1, "a b")])["a b"] == pytest.approx(
        expected
    )


def test_hash_arrays_round_trip_with_compact_storage(tmp_path):
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    shards = Shards(3)
    stored_hashes = hashes[:100_000]
    values = np.arange(100_000, dtype=np.uint64) % 200 + 2**40
    for shard in range(3):
        in_shard = shards.of(stored_hashes) == shard
        write_shard(
            get_shard_path(str(tmp_path), shard),
            shards,
            stored_hashes[in_shard],
            [values[in_shard]],
        )
    rows, row_indices = ShardedTableReader(str(tmp_path), shards, [], 1).look_up(hashes)
    assert rows[row_indices, 0].tolist() == [*values.tolist(), *[0] * 100_000]
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 5.7 * len(
        stored_hashes
    )
