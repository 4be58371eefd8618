"""Queries that run each corpus operator on a full table in a folder, with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.contamination import find_contamination
from wellspark.llm.jaccard import find_similarity_groups
from wellspark.llm.kneser_ney import train_model
from wellspark.llm.languages import fit_language_tagger, detect_language
from wellspark.llm.neighbours import find_nearest_neighbours
from wellspark.llm.packing import pack_documents
from wellspark.llm.perplexity import with_scores
from wellspark.llm.storage import working_space
from wellspark.llm.substrings import remove_duplicate_substrings
from wellspark.llm.token_counts import compute_length_histogram
from wellspark.llm.token_files import read_token_files, write_token_files
from wellspark.llm.warc_reader import read_archives, resolve_revisits
from wellspark.llm.warc_writer import write_archives
from wellspark.sources.scratch import make_scratch_path

END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 over five-word shingles."""
    return find_similarity_groups(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's language and count its spans in other languages.

    A quarter of the documents are held out from training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=4)
    tagger = fit_language_tagger(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), detect_language(tagger).alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.spans").alias("n_spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a digest of each remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    # Skip single spaces: they need no replacement and account for nearly all whitespace.
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " "
    )
    digest = F.sha2(F.trim(normalized), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement."""
    return pack_documents(read_table(spark, folder, "documents"))


def token_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of document token counts, with totals, quantiles and truncation stats."""
    return compute_length_histogram(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, lengths and checksums."""
    path = make_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, END_ID)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def kneser_ney_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a trigram model, holding out one seventh from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=7)
    model = train_model(docs.filter(~held_out), make_scratch_path(spark, "model"))
    return with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
        "scores.perplexity",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through WARC files and return record and resolved payload metadata."""
    files = write_archives(
        read_table(spark, folder, "pages"), make_scratch_path(spark, "archives")
    )
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = read_archives(files).withColumns(payload_columns)
    with working_space(spark) as save_result:
        records = save_result(
            records.select(
                "page_id", "record_id", "record_type", "refers_to_id", *payload_columns
            )
        )
    return resolve_revisits(records, ["page_id", *payload_columns]).select(
        "page_id",
        *(
            F.coalesce(name, f"revisited.{name}").alias(name)
            for name in payload_columns
        ),
        "record_type",
        F.col("revisited.page_id").alias("refers_to"),
    )


QUERIES = (
    embedding_neighbours,
    jaccard_groups,
    language_id,
    substring_dedup,
    best_fit_packing,
    token_histogram,
    token_files,
    benchmark_decontamination,
    kneser_ney_scores,
    warc_round_trip,
)


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in holdout fold 2. Null ids always go to the training set."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
