"""Word-level language identification for documents, including code-switched text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import lengths_to_segment_ids, find_run_starts
from wellspark.llm.language_tagger import LanguageTagger, Tokens
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.texts import text_or_empty, iter_text_slices
from wellspark.operators.ranking import top_n_per_key
from wellspark.session import session_options

UNDETERMINED = "und"
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 1200
MAX_LANGUAGES = 256
MIN_SCORE = 0.6

_SLICE_BYTES = 3 << 20
_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start long, end long, lang string>>"
)


def fit_language_tagger(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageTagger:
    """Fit the tagger on a bounded sample of the ``text`` and ``lang`` columns.

    Samples at most ``sample_docs`` distinct texts, balanced across languages where possible. Long
    texts are cut to ``sample_chars`` characters from a random offset. The sample is independent of
    row order. Rows with a null language or no letters are ignored; if no rows remain, the tagger
    has no languages.
    """
    df = labelled_df.select(F.col("lang").cast("string"), text_or_empty()).toDF(
        "lang", "text"
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("lot", F.xxhash64("lang", "text"))
    sample_keys = df.select("lang", "lot").distinct()
    ranked_keys = top_n_per_key(sample_keys, ["lang"], ["lot"], sample_docs, "turn")
    sample_keys = ranked_keys.orderBy("turn", "lot").limit(sample_docs).select("lot")

    start = F.pmod(
        "lot", F.greatest(F.length("text") - sample_chars + 1, F.lit(1))
    ).cast("int")
    excerpts = df.join(F.broadcast(sample_keys), "lot", "left_semi").select(
        "lot", "lang", F.substr("text", start + 1, F.lit(sample_chars)).alias("text")
    )
    # Above this threshold Spark applies the limit only after shuffling a whole language to one task.
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(sample_docs)
    }
    with session_options(labelled_df.sparkSession, group_limit_conf):
        sample = excerpts.distinct().toArrow().sort_by("lot")
    labels = sample["lang"].to_pylist()
    if len(set(labels)) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageTagger.fit(sample["text"], labels)


def detect_language(tagger: LanguageTagger, text_col: str = "text") -> Column:
    """Return a struct of ``lang``, ``score`` and ``spans`` for the full text in ``text_col``.

    ``lang`` is the language with the largest expected share of the text's letters, with ties broken
    by name, and ``score`` is that share. ``spans`` lists the monolingual spans as end-exclusive word
    index ranges. Null texts and texts without letters get ``und``, score 0 and no spans, as do all
    texts if the tagger has no languages. No other column is read.
    """

    def detect_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield _detect_batch(tagger, texts[text_slice])

    if not tagger.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    # Mark the UDF nondeterministic so Spark does not run it for both a filter and the projection.
    return F.arrow_udf(detect_batches, _RESULT_SCHEMA).asNondeterministic()(
        text_or_empty(text_col)
    )


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose top language scores at least ``min_score``, and set ``lang`` to it.

    Texts with no letters or too mixed a language are dropped. Duplicate rows get the same result.
    """
    df = nest_row(docs, found=detect_language(tagger))
    df = df.filter(
        (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= min_score)
    )
    return unnest_row(df, lang=F.col("found.lang"))


def _detect_batch(tagger: LanguageTagger, texts: pa.Array) -> pa.Array:
    tokens = Tokens(texts)
    lang_names = pa.array([*tagger.languages, UNDETERMINED])
    probabilities = tagger.probabilities(tokens)
    text_ids = lengths_to_segment_ids(tokens.counts)
    token_lengths = tokens.lengths[tokens.kinds]
    shares = np.stack(
        [
            np.bincount(text_ids, lang_probs * token_lengths, len(texts))
            for lang_probs in probabilities.T
        ]
    )
    shares = shares / np.maximum(shares.sum(axis=0), np.finfo(float).tiny)
    top_lang_ids = np.where(
        tokens.counts > 0, shares.argmax(axis=0), len(lang_names) - 1
    )

    labels = probabilities.argmax(axis=1)
    first_idx = find_run_starts(text_ids * len(lang_names) + labels)
    last_idx = np.append(first_idx, len(labels))[1:] - 1
    text_offsets = tokens.words.offsets[text_ids[first_idx]]
    starts = tokens.chosen[first_idx] - text_offsets
    ends = tokens.chosen[last_idx] + 1 - text_offsets
    spans = pc.make_struct(
        starts,
        ends,
        lang_names.take(labels[first_idx]),
        field_names=["start", "end", "lang"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(text_ids[first_idx], np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [lang_names.take(top_lang_ids), shares.max(axis=0), spans],
        names=["lang", "score", "spans"],
    )
