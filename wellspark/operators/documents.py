"""Parsing, validation, flattening, profiling and serialization of JSON columns."""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wellspark.functions.arrays import evaluate_once
from wellspark.functions.logic import first_matching_label
from wellspark.functions.text import regexp_full_match
from wellspark.functions.variants import strict_variant_cast
from wellspark.operators.ranking import render_in_order

# Spark's parser recurses on each nesting level. A few thousand levels cause a stack overflow that
# kills the executor, so a single malicious payload could fail every run.
MAX_NESTING_DEPTH = 1500

# By default a well-formed document with a long string or number would be read as malformed.
_READ_LIMITS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_NESTING_DEPTH + 1),
}
_WHITE_SPACE = r"[ \t\r\n]*"
_EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def with_parsed_json(
    rows: DataFrame,
    json_col: str,
    single_quotes: bool = False,
    unquoted_keys: bool = False,
) -> DataFrame:
    """Parse ``json_col`` into a variant column ``document``, which is null for malformed JSON.

    Strings and numbers may have any length, and values may nest ``MAX_NESTING_DEPTH`` levels. For
    duplicate keys, the last value is kept. Spark only supports this through a session config that
    tasks read at execution time, so this function enables it and has to leave it enabled.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    options = {
        **_READ_LIMITS,
        "allowSingleQuotes": str(single_quotes),
        "allowUnquotedFieldNames": str(unquoted_keys),
        "allowNonNumericNumbers": "false",
    }
    # Spark stops after the first value and ignores trailing content. To reject such input, wrap
    # the text as [document, checksum] and verify that exactly those two elements are parsed.
    checksum = F.crc32(F.col(json_col).cast("binary"))
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def unwrap_document(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (F.get(items, 1).try_cast("long") == checksum)
        return F.when(is_valid, F.get(items, 0))

    parsed = F.from_json(wrapped_json, "array<variant>", options)
    return rows.withColumn("document", evaluate_once(parsed, unwrap_document))


def extract_array_entries(
    document: Column, path: str, field_names: Sequence[str]
) -> Column:
    """Extract the array at ``path`` as structs of the given fields, each kept as a variant.

    Returns null if there is no array. Non-object entries become null without affecting the others.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    return F.try_variant_get(document, path, f"array<struct<{fields_ddl}>>")


def documents_to_rows(
    rows: DataFrame,
    json_col: str,
    schema: StructType,
    path: str,
    root_values: Mapping[str, tuple[str, DataType]] | None = None,
    unquoted_keys: bool = False,
) -> DataFrame:
    """Explode each document's array at ``path``, or its root if that is an array, into rows.

    Single quotes are accepted. Values that do not match their declared type become null, and
    malformed documents produce no rows.

    Args:
        schema: Fields to read from each entry. They follow the 1-based ``entry_no`` column.
        root_values: Extra columns, each mapped to a JSON path in the document and a data type.
            Declare long numbers as decimals to avoid losing precision.
    """
    document = F.col("document")
    root_cols = {
        name: strict_variant_cast(
            F.try_variant_get(document, json_path, "variant"), dtype
        )
        for name, (json_path, dtype) in (root_values or {}).items()
    }
    entries = F.coalesce(
        *(
            extract_array_entries(document, json_path, schema.names)
            for json_path in ("$", path)
        )
    )
    return (
        with_parsed_json(
            rows, json_col, single_quotes=True, unquoted_keys=unquoted_keys
        )
        .withColumns(root_cols)
        .select("*", F.posexplode(entries).alias("_index", "_entry"))
        .select(
            *(name for name in rows.columns if name != json_col),
            (F.col("_index") + 1).alias("entry_no"),
            *(
                strict_variant_cast(F.col("_entry")[f.name], f.dataType).alias(f.name)
                for f in schema
            ),
            *root_cols,
        )
    )


def with_json_reject_reason(
    rows: DataFrame, json_col: str, unquoted_keys: bool = False
) -> DataFrame:
    """Add a rejection ``reason``, null for valid objects and arrays. Single quotes are accepted."""
    text = F.col(json_col)
    reason = first_matching_label(
        {
            "missing": text.isNull() | regexp_full_match(text, _WHITE_SPACE),
            "root": ~text.rlike(rf"\A{_WHITE_SPACE}[{{\[]"),
            "malformed": F.col("document").isNull(),
        }
    )
    parsed_df = with_parsed_json(
        rows, json_col, single_quotes=True, unquoted_keys=unquoted_keys
    )
    return parsed_df.withColumn("reason", reason).drop("document")


def rows_to_documents(
    rows: DataFrame,
    key: str,
    nested: str,
    members: Mapping[str, Column],
    order: Sequence[str],
) -> DataFrame:
    """Build one ASCII-only ``document`` per key, with rows sorted by ``order`` under ``nested``."""

    def render(items: Column) -> Column:
        return F.struct(F.array_join(items["entry"], ",").alias("text"))

    entry = F.struct(*(value.alias(name) for name, value in members.items()))
    entries = rows.select(key, *order, F.to_json(entry, _EXPORT_OPTIONS).alias("entry"))
    empty_document = F.to_json(F.struct(key, F.array().alias(nested)), _EXPORT_OPTIONS)
    prefix = F.left(empty_document, F.length(empty_document) - len("]}"))
    document = F.concat(prefix, F.array_join("pieces.text", ","), F.lit("]}"))
    return render_in_order(entries, [key], render).select(
        key, document.alias("document")
    )


def profile_paths(rows: DataFrame, json_col: str) -> DataFrame:
    """Count values and documents by path and type, for standard JSON objects and arrays only.

    The root is ``$``, an object field adds ``.key`` and an array entry adds ``[]``. Spark's
    built-in functions would need one pass over the data per nesting level, so tasks traverse the
    documents in Python and only the counts are shuffled.
    """
    json_df = rows.select(json_col).filter(F.col(json_col).isNotNull())
    partial_counts = json_df.mapInArrow(
        _count_paths,
        "json_path string, value_type string, value_count long, documents long",
    )
    return partial_counts.groupBy("json_path", "value_type").agg(
        F.sum("value_count").alias("value_count"), F.sum("documents").alias("documents")
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, document_counts = Counter(), Counter()
        for text in batch.column(0):
            path_counts = Counter(
                _iter_paths_and_types(_parse_json_container(text.as_py()))
            )
            value_counts.update(path_counts)
            document_counts.update(path_counts.keys())
        if value_counts:
            yield pa.record_batch(
                {
                    # A key may contain an unpaired surrogate, which UTF-8 cannot encode.
                    "json_path": [
                        path.encode(errors="replace").decode()
                        for path, _ in value_counts
                    ],
                    "value_type": [value_type for _, value_type in value_counts],
                    "value_count": list(value_counts.values()),
                    "documents": [
                        document_counts[path_and_type] for path_and_type in value_counts
                    ],
                }
            )


def _parse_json_container(text: str) -> dict | list | None:
    try:
        root = json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return root if isinstance(root, dict | list) else None


def _reject_json_constant(word: str) -> NoReturn:
    raise ValueError(f"{word} is not standard JSON")


def _iter_paths_and_types(root: dict | list | None) -> Iterator[tuple[str, str]]:
    stack: list[tuple[str, Any]] = [] if root is None else [("$", root)]
    while stack:
        path, value = stack.pop()
        yield path, _TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", entry) for entry in value)
