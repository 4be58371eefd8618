"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

The corpus is tokenized once and only per-length counts are shuffled. Suffix sums over those counts
let any total, quantile or truncation loss be read from a single row. A corpus of N tokens has fewer
than sqrt(2 N) + 1 distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.tokenizer import count_tokens
from wellspark.sources.scratch import materialize

# Suffix sums are computed within length buckets of this size, then over one row per bucket.
LENGTH_BUCKET_SIZE = 1024


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a histogram with one row per distinct document length in tokens.

    Every row of ``docs`` is counted, with null or empty text as 0 tokens. Empty input gives no rows.

    Returns:
        ``n_tokens`` and ``n_docs``: the length and the number of documents of that length.
        ``docs_at_least`` and ``tokens_at_least``: totals for documents of at least this length.
        ``total_docs`` and ``total_tokens``: totals for the whole corpus.
        ``quantile``: the fraction of documents of at most this length.
        ``truncated_tokens``: the tokens retained if all documents are truncated to this length.
        ``first_limit``: the smallest context limit that maps to this row, which is the previous
            length plus one, or 0 for the shortest length.
    """
    counts = (
        docs.select(count_tokens(tokenizer_path).alias("n_tokens"))
        .groupBy("n_tokens")
        .count()
    )
    return with_suffix_sums(materialize(counts.withColumnRenamed("count", "n_docs")))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Build the histogram from ``n_docs`` per distinct ``n_tokens``, e.g. summed across corpora."""
    counts = counts.select(
        "n_tokens",
        "n_docs",
        (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.floor(F.col("n_tokens") / LENGTH_BUCKET_SIZE).alias("block"),
    )
    buckets = counts.groupBy("block").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    desc_window = Window.orderBy(F.desc("block"))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = buckets.select(
        "block",
        (F.sum("n_docs").over(desc_window) - F.col("n_docs")).alias("docs_above"),
        (F.sum("tokens").over(desc_window) - F.col("tokens")).alias("tokens_above"),
        F.sum("n_docs").over(unbounded_window).alias("total_docs"),
        F.sum("tokens").over(unbounded_window).alias("total_tokens"),
        F.lead("longest", default=-1).over(desc_window).alias("longest_below"),
    )
    bucket_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    suffix_sums = counts.join(buckets, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + F.sum("n_docs").over(bucket_window)).alias(
            "docs_at_least"
        ),
        (F.col("tokens_above") + F.sum("tokens").over(bucket_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
        (F.coalesce(F.lead("n_tokens").over(bucket_window), "longest_below") + 1).alias(
            "first_limit"
        ),
    )
    return suffix_sums.withColumns(
        {
            "quantile": (_count_shorter_docs() + F.col("n_docs")) / F.col("total_docs"),
            "truncated_tokens": _count_retained_tokens(F.col("n_tokens")),
        }
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``lost_tokens`` and ``truncated_docs`` per ``context_limit``."""
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    exploded_limits = F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    is_longest = F.col("docs_at_least") == F.col("n_docs")
    matched_rows = histogram.withColumn("context_limit", exploded_limits).filter(
        (limit >= F.col("first_limit")) & ((limit <= length) | is_longest)
    )
    retained_tokens = _count_retained_tokens(F.least(limit, length))
    docs_within_limit = F.when(limit >= length, F.col("n_docs")).otherwise(0)
    return matched_rows.select(
        "context_limit",
        retained_tokens.alias("kept_tokens"),
        (F.col("total_tokens") - retained_tokens).alias("lost_tokens"),
        (F.col("docs_at_least") - docs_within_limit).alias("truncated_docs"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact nearest-rank quantile of ``n_tokens`` for each probability (``share``)."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares lie between 0 and 1")
    decimal_probs = F.lit([Decimal(str(p)) for p in set(probabilities)]).cast(
        "array<decimal(16,15)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    return (
        histogram.withColumn("share", F.explode(decimal_probs))
        .filter(
            rank.between(
                _count_shorter_docs() + 1, _count_shorter_docs() + F.col("n_docs")
            )
        )
        .select(F.col("share").cast("double"), "n_tokens")
    )


def _count_shorter_docs() -> Column:
    return F.col("total_docs") - F.col("docs_at_least")


def _count_retained_tokens(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )
