"""Parse and render the fixed-width format that forecasting tools use to exchange scripts.

An unindented line is a well header, a line with one leading space is a section header, and a line
with two holds a keyword, an expression and a qualifier::

    830006633000
     PRODUCTION
      START     01/2023                                   ...       PLAN23
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.functions.arrays import evaluate_once, split_before, zip_with_previous
from wellspark.functions.logic import all_of, first_matching_label, all_not_null
from wellspark.functions.text import normalize_name, trim_to_null
from wellspark.operators.columns import union_batches
from wellspark.operators.joins import skew_join
from wellspark.operators.ranking import max_per_key_with_ties, render_in_order

# The layout of a script line, in characters; the qualifier takes the rest of the line.
INDENT = "  "
KEYWORD_WIDTH = 10
EXPRESSION_WIDTH = 70


def parse_script_lines(files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into one row per script line, with its well and section.

    Files are split into wells and sections using array functions, which avoids a shuffle.
    ``sequence_no`` numbers a well's script lines; ``line_no`` numbers all lines of the file.
    """
    lines = F.transform(
        F.split("file_text", r"\r?\n"),
        lambda text, index: F.struct(text.alias("text"), (index + 1).alias("line_no")),
    )
    non_blank_lines = F.filter(lines, lambda line: F.trim(line["text"]) != "")
    wells = files.select(
        "file_name",
        F.explode(split_before(non_blank_lines, _is_well_header)).alias("lines"),
    )

    body_lines = F.filter("lines", lambda line: ~_is_well_header(line))
    wells = wells.select(
        "file_name",
        _extract_header(_is_well_header).alias("well_id"),
        F.transform(body_lines, lambda line, i: line.withField("place", i + 1)).alias(
            "lines"
        ),
    ).withColumn(
        "opens_with_section", _is_section_header(F.get("lines", 0)).cast("int")
    )

    sections = wells.select(
        "file_name",
        "well_id",
        "opens_with_section",
        F.posexplode(split_before("lines", _is_section_header)).alias(
            "runs_before", "lines"
        ),
    ).select(
        "file_name",
        "well_id",
        _extract_header(_is_section_header).alias("section_name"),
        (F.col("runs_before") + F.col("opens_with_section")).alias("section_lines"),
        "lines",
    )

    expression_start = len(INDENT) + KEYWORD_WIDTH + 1
    keyword = F.substring("text", len(INDENT) + 1, KEYWORD_WIDTH)
    expression = F.substring("text", expression_start, EXPRESSION_WIDTH)
    qualifier = F.substr("text", F.lit(expression_start + EXPRESSION_WIDTH))
    return sections.select(
        "*", F.inline(F.filter("lines", lambda line: ~_is_section_header(line)))
    ).select(
        "file_name",
        "line_no",
        "well_id",
        "section_name",
        (F.col("place") - F.col("section_lines")).alias("sequence_no"),
        trim_to_null(qualifier).alias("qualifier"),
        trim_to_null(keyword).alias("keyword"),
        trim_to_null(expression).alias("expression_text"),
    )


def find_unmatched_lines(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Return exported lines that have an unknown well or no qualifier, with the ``reason``."""
    known_wells = master.select(
        F.col("api_fm").alias("well_id"), F.lit(True).alias("known")
    ).distinct()
    reason = first_matching_label(
        {
            "unknown_well": F.col("known").isNull(),
            "no_qualifier": F.col("qualifier").isNull(),
        }
    )
    validated = skew_join(lines, known_wells, ["well_id"], "left").withColumn(
        "reason", reason
    )
    return validated.filter(all_not_null("reason")).drop("known")


def get_latest_scripts(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Return each script of a known well from its latest file, in the decline table's schema."""
    valid_lines = lines.filter(all_not_null("well_id", "qualifier")).withColumn(
        "script", normalize_name("qualifier")
    )
    latest = max_per_key_with_ties(valid_lines, ["well_id", "script"], "file_name")
    wells = master.select("well_key", F.col("api_fm").alias("well_id"))
    return skew_join(latest, wells, ["well_id"]).select(
        *schemas.DECLINE_LINES.names, F.col("file_name").alias("source_file")
    )


def upsert_scripts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert scripts by well and scenario, replacing all existing lines of each incoming script."""
    scenario = normalize_name("qualifier").alias("scenario")
    incoming_keys = incoming.select("well_key", scenario).distinct()
    unchanged = skew_join(
        existing.select("*", scenario),
        incoming_keys,
        incoming_keys.columns,
        "left_anti",
    )
    return union_batches([unchanged.drop("scenario"), incoming])


def fits_layout() -> Column:
    """Return whether a decline line fits the fixed-width layout without data loss. Never null."""
    string_cols = schemas.get_string_columns(schemas.DECLINE_LINES)
    return (
        all_not_null(*schemas.DECLINE_LINES.names)
        & (F.length("keyword") <= KEYWORD_WIDTH)
        & (F.length("expression_text") <= EXPRESSION_WIDTH)
        & all_of(~F.col(name).contains(char) for name in string_cols for char in "\r\n")
    )


def render_script_files(lines: DataFrame) -> DataFrame:
    """Render one ``file_text`` per property and qualifier from decline lines that fit the layout."""
    key_cols = ["propnum", "qualifier"]
    order_by = ["sequence_no", "section_name", "keyword", "expression_text"]
    valid_lines = lines.filter(fits_layout()).withColumnRenamed("well_key", "propnum")
    scripts = render_in_order(
        valid_lines.select(*key_cols, *order_by),
        key_cols,
        lambda chunk: _concat_fragments(F.transform(chunk, _render_line)),
    ).select(*key_cols, _concat_fragments(F.col("pieces")).alias("script"))
    header = _render_section_header(F.col("script.first_section"))
    return scripts.select(
        *key_cols,
        F.col("script.lines").alias("script_lines"),
        F.concat_ws("\n", "propnum", header, "script.text").alias("file_text"),
    )


def _make_fragment(
    text: Column, line_count: Column, first_section: Column, last_section: Column
) -> Column:
    """Build a fragment of consecutive lines; its leading header depends on the previous fragment."""
    return F.struct(
        text.alias("text"),
        line_count.cast("long").alias("lines"),
        first_section.alias("first_section"),
        last_section.alias("last_section"),
    )


def _render_line(line: Column) -> Column:
    text = F.concat(
        F.lit(INDENT),
        F.rpad(line["keyword"], KEYWORD_WIDTH, " "),
        F.rpad(line["expression_text"], EXPRESSION_WIDTH, " "),
        F.col("qualifier"),
    )
    return _make_fragment(text, F.lit(1), line["section_name"], line["section_name"])


def _concat_fragments(fragments: Column) -> Column:
    """Concatenate fragments, inserting a header wherever the section changes between them."""

    def prepend_header(pair: Column) -> Column:
        section = pair["item"]["first_section"]
        header = F.when(
            section != pair["previous"]["last_section"], _render_section_header(section)
        )
        return F.concat_ws("\n", header, pair["item"]["text"])

    def merge_fragments(evaluated: Column) -> Column:
        return _make_fragment(
            F.array_join(
                F.transform(zip_with_previous(evaluated), prepend_header), "\n"
            ),
            F.aggregate(
                evaluated["lines"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
            evaluated[0]["first_section"],
            F.element_at(evaluated, -1)["last_section"],
        )

    return evaluate_once(fragments, merge_fragments)


def _render_section_header(section: Column) -> Column:
    return F.concat(F.lit(" "), section)


def _is_well_header(line: Column) -> Column:
    return ~line["text"].startswith(" ")


def _is_section_header(line: Column) -> Column:
    return line["text"].startswith(" ") & ~line["text"].startswith(INDENT)


def _extract_header(is_header: Callable[[Column], Column]) -> Column:
    first_line = F.col("lines")[0]
    return F.when(is_header(first_line), trim_to_null(first_line["text"]))
