"""Detect documents that contain exact or approximate matches of benchmark items.

Items are split into passages, the passages are indexed in blocks of bounded size, and the corpus is
scanned once per block. The search itself shuffles only matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.qgrams import PassageIndex, normalize_texts
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.storage import working_space
from wellspark.llm.texts import (
    rebatch_by_size,
    text_key,
    text_or_empty,
    iter_text_slices,
)
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize

_SCAN_BYTES = 1 << 20
_MATCHES_SCHEMA = "key binary, passage_id long, edit_distance long"


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark items. Case, punctuation and spacing are always ignored.

    Attributes:
        error_rate: Insertions, deletions and substitutions allowed per character of a passage.
        q: Length of the q-grams. A passage of m characters allows at most m // q - 1 edits.
        passage_chars: Maximum passage length. Longer items are split into equal passages, any of
            which can match. This detects both full copies within the error rate and long excerpts.
        least_chars: Minimum item length. Shorter items, like "yes", are inconclusive and skipped.
        block_chars: Approximate number of passage characters indexed and sent to tasks at a time.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 200
    least_chars: int = 24
    block_chars: int = 2_000_000

    def __post_init__(self):
        if not 1 <= self.q <= self.least_chars <= self.passage_chars // 2:
            raise ValueError("need 1 <= q <= least_chars <= passage_chars / 2")
        if not 0 <= self.error_rate < 1 / self.q:
            raise ValueError("q-grams can filter only for an error rate below 1 / q")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``edit_distance`` for every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``item_ids`` lists the matched items
    in ascending order, and ``edit_distance`` is the minimum over matched passages, or null.

    Each row is checked by its own text, regardless of its id. Null and empty texts are never
    flagged, and an empty benchmark flags nothing. An item with a null id still flags a row but is
    omitted from ``item_ids``. Duplicate items count once.
    """
    passages = materialize(_extract_passages(benchmark, config))
    contaminated = _find_contaminated_texts(
        docs, passages, _split_into_blocks(passages, config), config
    )
    joined = skew_join(
        docs.select("doc_id", text_key().alias("key")), contaminated, ["key"], "left"
    )
    return joined.select(
        "doc_id",
        F.col("edit_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "edit_distance",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged.

    If the benchmark fits in one block, rows are filtered during the scan, with no shuffle.
    Otherwise, the matches from all blocks are combined first and anti-joined to the corpus once.
    """
    passages = materialize(_extract_passages(benchmark, config))
    blocks = _split_into_blocks(passages, config)
    if len(blocks) == 1:
        return docs.filter(~_contains_passage(blocks[0].toArrow(), config))
    contaminated_keys = _find_contaminated_texts(docs, passages, blocks, config).select(
        "key"
    )
    return unnest_row(
        skew_join(
            nest_row(docs, key=text_key()), contaminated_keys, ["key"], "left_anti"
        )
    )


def _split_into_blocks(
    passages: DataFrame, config: ContaminationConfig
) -> list[DataFrame]:
    """Hash-partition the distinct passages into blocks of about ``block_chars`` characters."""
    deduped = passages.select("passage_id", "passage").distinct()
    num_blocks = math.ceil(
        (deduped.agg(F.sum(F.length("passage"))).first()[0] or 0) / config.block_chars
    )
    return [
        deduped.filter(F.pmod("passage_id", F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def _find_contaminated_texts(
    docs: DataFrame,
    passages: DataFrame,
    blocks: list[DataFrame],
    config: ContaminationConfig,
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(text_key().alias("key"), text_or_empty().alias("text"))
    with working_space(spark) as persist_result:
        matches = [_scan(texts, block.toArrow(), config) for block in blocks]
        matches = reduce(
            DataFrame.union, matches or [spark.createDataFrame([], _MATCHES_SCHEMA)]
        )
        item_matches = skew_join(
            matches, passages.select("passage_id", "item_id"), ["passage_id"]
        )
        return persist_result(
            item_matches.groupBy("key").agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.min("edit_distance").alias("edit_distance"),
            )
        )


def _extract_passages(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    def normalize(texts: pa.Array) -> pa.Array:
        code_points, offsets = normalize_texts(texts)
        decoded = str(code_points, "utf-32-le")
        return pa.array(
            [decoded[start:end].rstrip() for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )

    normalized_text = F.arrow_udf(normalize, "string").asNondeterministic()(
        text_or_empty()
    )
    items = benchmark.select("item_id", normalized_text.alias("text"))
    length = F.length("text").cast("long")
    items = items.filter(length >= config.least_chars).withColumns(
        {"length": length, "parts": F.ceil(length / config.passage_chars)}
    )

    def slice_passage(part):
        start, end = (
            F.floor(F.col("length") * bound / F.col("parts"))
            for bound in (part - 1, part)
        )
        return F.substr("text", (start + 1).cast("int"), (end - start).cast("int"))

    passage_col = F.explode(
        F.transform(F.sequence(F.lit(1), F.col("parts")), slice_passage)
    )
    passages = items.select("item_id", passage_col.alias("passage")).distinct()
    return passages.withColumn("passage_id", F.xxhash64("passage"))


def _scan(texts: DataFrame, block: pa.Table, config: ContaminationConfig) -> DataFrame:
    """Find matches for one passage block and materialize them so the block can be released."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(block["passage"], config.q, config.error_rate)
        for batch in rebatch_by_size(batches, _SCAN_BYTES):
            row_idx, passage_idx, distances = index.find(batch["text"])
            columns = [
                batch["key"].take(row_idx),
                block["passage_id"].take(passage_idx),
                distances,
            ]
            yield from pa.table(
                columns, names=["key", "passage_id", "edit_distance"]
            ).to_batches()

    if not len(block):
        return texts.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    return materialize(texts.mapInArrow(scan_partition, _MATCHES_SCHEMA))


def _contains_passage(block: pa.Table, config: ContaminationConfig) -> Column:
    def has_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(block["passage"], config.q, config.error_rate)
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SCAN_BYTES):
                row_idx, _, _ = index.find(texts[text_slice])
                yield pa.array(
                    np.isin(np.arange(text_slice.stop - text_slice.start), row_idx)
                )

    return F.arrow_udf(has_match, "boolean")(text_or_empty())
