"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns. Extra columns may have any name, texts are
never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.contamination import drop_contaminated
from wellspark.llm.jaccard import drop_near_duplicates
from wellspark.llm.languages import fit_language_tagger, filter_by_language_score
from wellspark.llm.packing import pack_documents
from wellspark.llm.queries import read_table
from wellspark.llm.rows import unnest_row, nest_row
from wellspark.llm.substrings import remove_duplicate_substrings
from wellspark.session import get_session
from wellspark.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one known language and label them with that language.

    The tagger is trained on documents that have a ``lang`` label; without any, the result is empty.
    Null and empty texts are dropped, ties are broken by language name, and duplicate rows get the
    same result.
    """
    return filter_by_language_score(docs, fit_language_tagger(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Null IDs sort last, and duplicate rows are reduced to one. Null and empty texts are not
    considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that lose every word.

    ``n_chars`` is recomputed for shortened documents. All others are unchanged, including null and
    empty texts. Null IDs sort last, and duplicate rows have the same passages removed.
    """
    nested_df = nest_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # The text is already a top-level column, so null it in the struct to avoid shuffling it twice.
    row_without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    deduped_df = remove_duplicate_substrings(
        nested_df.withColumn("row", row_without_text)
    )
    is_shortened = F.col("n_removed") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_shortened, text_length).otherwise(
            F.col("row.n_chars")
        )
    return unnest_row(
        deduped_df.filter(~is_shortened | (F.col("n_removed") < F.col("n_words"))),
        **updates,
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Only the text is checked, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a position in a training sequence.

    A null or empty text contributes only its end token, and a null source never conflicts.
    Duplicate rows are all packed, into separate sequences. Ties between equally full sequences go
    to the one created first.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    docs = read_table(spark, args.input, "documents")
    for name, stage in STAGES:
        stage(spark, docs, args.input).write.parquet(f"{args.output}/{name}.parquet")
        docs = read_table(spark, args.output, name)


if __name__ == "__main__":
    main()
