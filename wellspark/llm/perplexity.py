"""Document scoring with a Kneser-Ney model that is memory-mapped on the workers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import lengths_to_offsets
from wellspark.llm.blocks import Records, Shards
from wellspark.llm.kneser_ney import KneserNeyModel
from wellspark.llm.lookups import (
    MAX_MMAP_BYTES,
    LookupResult,
    look_up_by_shuffle,
    distribute_if_small,
)
from wellspark.llm.ngram_counts import read_tokens, hash_tokens, pad_with_start_tokens
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.storage import working_space
from wellspark.llm.texts import (
    text_key,
    text_or_empty,
    iter_text_slices,
    estimate_total_bytes,
)
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize

_SLICE_BYTES = 4 << 20
_WORD_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double"
_SCORES_SCHEMA = f"{_WORD_SCORES_SCHEMA}, score double, perplexity double"


def with_scores(
    docs: DataFrame, model: KneserNeyModel, max_mmap_bytes: int = MAX_MMAP_BYTES
) -> DataFrame:
    """Add a ``scores`` struct column, replacing any existing column of that name.

    ``n_tokens`` includes the end token, and ``n_known`` counts in-vocabulary tokens. ``score`` is
    the text's log10 probability, and ``perplexity`` is ``10 ** (-score / n_tokens)``. All
    out-of-vocabulary words are scored as a single unknown word. ``base_score`` is a baseline: the
    unigram log10 probability with add-one smoothing. Only ``text`` is read, so duplicate rows get
    identical scores. A null text is scored as an empty string.

    Args:
        max_mmap_bytes: Models up to this size are memory-mapped on every worker, avoiding a
            shuffle. Larger models use sharded lookups, with identical results.
    """
    if distribute_if_small(docs.sparkSession, model.tables, max_mmap_bytes):
        return docs.withColumn("scores", _score_by_local_lookup(model))
    joined = skew_join(
        nest_row(docs, key=text_key()), _score_by_shuffle(docs, model), ["key"]
    )
    return unnest_row(joined, scores=F.col("scores"))


def _score_by_local_lookup(model: KneserNeyModel) -> Column:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, *tables = (table.open(shared=True) for table in model.tables)
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                hashes, lengths = hash_tokens(texts[text_slice])
                ids, scores = _compute_word_scores(
                    model, vocabulary.look_up(hashes), lengths
                )
                ids, positions = pad_with_start_tokens(ids, lengths, model.order)
                ngram_lookups = (
                    table.look_up(keys)
                    for table, keys in zip(tables, model.gram_hashes(ids))
                )
                scores |= _compute_text_scores(model, ngram_lookups, positions, lengths)
                yield pa.StructArray.from_arrays(scores.values(), names=list(scores))

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(score_batches, _SCORES_SCHEMA).asNondeterministic()(
        text_or_empty()
    )


def _score_by_shuffle(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``key`` and ``scores`` per distinct text, shuffling word and then n-gram lookups."""

    def encode_chunk(
        chunk: pa.Table, lookups: list[LookupResult], lengths: np.ndarray
    ) -> pa.Table:
        ids, scores = _compute_word_scores(model, lookups[0], lengths)
        id_lists = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
        return pa.table({"key": chunk["key"], **scores, "ids": id_lists})

    def hash_ngrams(chunk: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        ids = pc.list_flatten(chunk["ids"]).to_numpy()
        lengths = chunk["n_tokens"].to_numpy()
        ids, positions = pad_with_start_tokens(ids, lengths, model.order)
        return list(model.gram_hashes(ids)), positions

    def score_chunk(
        chunk: pa.Table, lookups: list[LookupResult], positions: np.ndarray
    ) -> pa.Table:
        columns = {
            name: chunk[name] for name in ("key", "n_tokens", "n_known", "base_score")
        }
        return pa.table(
            columns
            | _compute_text_scores(
                model, lookups, positions, chunk["n_tokens"].to_numpy()
            )
        )

    shards = Shards.for_text(docs.sparkSession, estimate_total_bytes(docs))
    partition_key = F.xxhash64("key")
    texts = (
        docs.select(text_or_empty().alias("text"))
        .distinct()
        .withColumn("key", text_key())
    )
    with working_space(docs.sparkSession) as save_result:
        schema = f"key binary, {_WORD_SCORES_SCHEMA}, ids array<long>"
        vocab_tables = model.tables[:1]
        ngram_tables = model.tables[1:]
        encoded = look_up_by_shuffle(
            texts,
            partition_key,
            shards,
            vocab_tables,
            read_tokens,
            encode_chunk,
            schema,
        )
        scored = look_up_by_shuffle(
            materialize(encoded),
            partition_key,
            shards,
            ngram_tables,
            hash_ngrams,
            score_chunk,
            f"key binary, {_SCORES_SCHEMA}",
        )
        return save_result(
            scored.select("key", F.struct(*scored.columns[1:]).alias("scores"))
        )


def _compute_word_scores(
    model: KneserNeyModel, vocab_lookup: LookupResult, lengths: np.ndarray
) -> tuple[np.ndarray, Records]:
    """Return the token ids and the per-text scores that depend only on the vocabulary."""
    rows, inverse = vocab_lookup
    counts, ids = rows.T
    unigram_log_probs = np.log10((counts + 1) / (model.train_tokens + model.choices))
    starts = lengths_to_offsets(lengths)[:-1]
    return ids[inverse], {
        "n_tokens": lengths,
        "n_known": np.add.reduceat((counts > 0)[inverse], starts, dtype=np.int64),
        "base_score": np.add.reduceat(unigram_log_probs[inverse], starts),
    }


def _compute_text_scores(
    model: KneserNeyModel,
    ngram_lookups: Iterable[LookupResult],
    positions: np.ndarray,
    lengths: np.ndarray,
) -> Records:
    log_probs = np.log10(model.probabilities(ngram_lookups, positions))
    score = np.add.reduceat(log_probs, lengths_to_offsets(lengths)[:-1])
    return {"score": score, "perplexity": 10 ** (-score / lengths)}
