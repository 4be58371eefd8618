"""Training and inference for a conditional random field that tags each word with a language.

A word's features are its prefixes, suffixes and character n-grams, hashed into a fixed-size table,
plus its lexicon memberships. Language transition weights are learned jointly with feature weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellspark.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from wellspark.llm.crf import forward_backward
from wellspark.llm.texts import TextArray, WordBatch, to_code_points

FEATURE_BITS = 17
MAX_AFFIX_LENGTH = 4
MAX_NGRAM_LENGTH = 3
# Each language's lexicon holds its most frequent words, subject to a minimum count.
LEXICON_SIZE = 500
LEXICON_MIN_COUNT = 5

# Average number of words before a training sequence switches document, and usually language.
SPAN_WORDS = 16
SEQUENCE_WORDS = 48
BATCH_WORDS = 6000
MIN_TRAINING_STEPS = 40
LEARNING_RATE = 0.1


class Tokens:
    """The words in a batch that contain a letter, lowercased and stripped of non-letters.

    Attributes:
        chosen: Each token's index in ``words``.
        kinds: Each token's index among the distinct words, whose letters are stored only once.
        counts: The number of tokens in each text.
    """

    def __init__(self, texts: TextArray):
        self.words = WordBatch(texts)
        encoded = pa.array(self.words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        example_idx = np.zeros(len(encoded.dictionary), np.int64)
        example_idx[word_ids] = np.arange(len(word_ids))

        code_points, offsets = to_code_points(
            pc.utf8_lower(self.words.excerpts(example_idx, example_idx))
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        self.letters = code_points[is_letter].astype(np.uint64)
        self.offsets = lengths_to_offsets(is_letter)[offsets]
        self.lengths = np.diff(self.offsets)
        self.chosen = np.flatnonzero(self.lengths[word_ids])
        self.kinds = word_ids[self.chosen]
        self.counts = np.diff(np.searchsorted(self.chosen, self.words.offsets))

    def spellings(self) -> np.ndarray:
        """Return a hash of the letters of each distinct word."""
        positional_hashes = extend_hash(
            self.letters, concat_ranges(0, self.lengths).view(np.uint64)
        )
        return np.diff(
            np.cumulative_sum(positional_hashes, include_initial=True)[self.offsets]
        )


@dataclass
class LanguageTagger:
    """A trained CRF language tagger. The size of its weights depends only on the language count."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return each token's marginal probability for each language, given its full text."""
        scores = self._scores(tokens, *self._features(tokens))
        return forward_backward(scores[tokens.kinds], tokens.counts, self.transitions)[
            0
        ]

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[str]) -> "LanguageTagger":
        """Fit the tagger on monolingual texts.

        The texts are split into spans and shuffled into synthetic code-switched sequences in which
        every word is labelled. The likelihood of those labels is maximized with AdaGrad.
        """
        languages, lang_ids = np.unique(np.array(labels, object), return_inverse=True)
        tokens = Tokens(texts)
        labels = np.repeat(lang_ids, tokens.counts)
        word_hashes = tokens.spellings()[tokens.kinds]
        num_languages = len(languages)
        model = cls(
            languages.tolist(),
            [
                _select_frequent_words(word_hashes[labels == lang_id])
                for lang_id in range(num_languages)
            ],
            np.zeros((num_languages, (1 << FEATURE_BITS) + num_languages), np.float32),
            np.zeros((num_languages, num_languages), np.float32),
        )
        if len(labels):
            model._optimize(tokens.words.excerpts(tokens.chosen, tokens.chosen), labels)
        return model

    def _optimize(self, words: pa.Array, labels: np.ndarray) -> None:
        rng, batches = np.random.default_rng(0), []
        while len(batches) < MIN_TRAINING_STEPS:
            split_points = np.flatnonzero(rng.random(len(words)) < 1 / SPAN_WORDS)
            span_bounds = np.concatenate([[0], split_points, [len(words)]])
            span_order = rng.permutation(len(span_bounds) - 1)
            shuffled_idx = concat_ranges(
                span_bounds[span_order], np.diff(span_bounds)[span_order]
            )
            batches += np.array_split(shuffled_idx, -(-len(words) // BATCH_WORDS))

        # A word has dozens of features but one transition, so transitions get a higher learning rate.
        param_groups = [
            (self.weights, LEARNING_RATE),
            (self.transitions, 5 * LEARNING_RATE),
        ]
        squared_grad_sums = [np.ones_like(params) for params, _ in param_groups]
        for batch in batches:
            gradients = self._gradients(Tokens(words.take(batch)), labels[batch])
            for (params, lr), squared_grad_sum, gradient in zip(
                param_groups, squared_grad_sums, gradients
            ):
                squared_grad_sum += gradient**2
                params += lr * gradient / np.sqrt(squared_grad_sum)

    def _gradients(
        self, tokens: Tokens, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients: observed minus expected counts."""
        word_ids, feature_ids = self._features(tokens)
        sequence_ids = np.arange(len(labels)) // SEQUENCE_WORDS
        scores = self._scores(tokens, word_ids, feature_ids)[tokens.kinds]
        probabilities, expected = forward_backward(
            scores, np.bincount(sequence_ids), self.transitions
        )

        weight_gradients = np.empty_like(self.weights)
        for lang_id, row in enumerate(weight_gradients):
            errors = (labels == lang_id) - probabilities[:, lang_id]
            errors_by_word = np.bincount(tokens.kinds, errors, len(tokens.lengths))
            row[:] = np.bincount(feature_ids, errors_by_word[word_ids], len(row))
        observed = np.zeros_like(expected)
        same_sequence = np.diff(sequence_ids) == 0
        np.add.at(observed, (labels[:-1][same_sequence], labels[1:][same_sequence]), 1)
        return weight_gradients, observed - expected

    def _scores(
        self, tokens: Tokens, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        lang_scores = [
            np.bincount(word_ids, row[feature_ids], len(tokens.lengths))
            for row in self.weights
        ]
        return np.stack(lang_scores, axis=1).astype(np.float32)

    def _features(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Extract the features of each distinct word as parallel arrays of word and feature IDs."""
        letter_word_ids = lengths_to_segment_ids(tokens.lengths)
        ngram_hashes, pairs = np.zeros(len(letter_word_ids) + 1, np.uint64), []

        def add_features(template_id: int, starts: np.ndarray) -> None:
            buckets = extend_hash(ngram_hashes[starts], template_id) >> (
                64 - FEATURE_BITS
            )
            pairs.append((letter_word_ids[starts], buckets.view(np.int64)))

        for n in range(1, max(MAX_AFFIX_LENGTH, MAX_NGRAM_LENGTH) + 1):
            ngram_hashes = extend_hash(ngram_hashes[:-1], tokens.letters[n - 1 :])
            if n <= MAX_AFFIX_LENGTH:
                add_features(0, tokens.offsets[:-1][tokens.lengths >= n])
                add_features(1, tokens.offsets[1:][tokens.lengths >= n] - n)
            if n <= MAX_NGRAM_LENGTH:
                add_features(
                    2,
                    np.flatnonzero(
                        letter_word_ids[n - 1 :] == letter_word_ids[: len(ngram_hashes)]
                    ),
                )

        word_hashes = pa.array(tokens.spellings())
        for lang_id, lexicon in enumerate(self.lexicons):
            matched_ids = np.flatnonzero(pc.is_in(word_hashes, pa.array(lexicon)))
            pairs.append(
                (matched_ids, np.full_like(matched_ids, (1 << FEATURE_BITS) + lang_id))
            )
        word_ids, feature_ids = zip(*pairs)
        return np.concatenate(word_ids), np.concatenate(feature_ids)


def _select_frequent_words(word_hashes: np.ndarray) -> np.ndarray:
    unique_hashes, counts = np.unique(word_hashes, return_counts=True)
    top_idx = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
    return unique_hashes[top_idx[counts[top_idx] >= LEXICON_MIN_COUNT]]
