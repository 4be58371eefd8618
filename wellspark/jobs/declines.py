"""Load and export forecast scripts."""

from pyspark.sql import DataFrame

from wellspark.plans import declines, forecast_exports
from wellspark.settings import Settings
from wellspark.sources.scratch import materialize
from wellspark.sources.tables import Table
from wellspark.sources.text_files import write_text_files


def import_scripts(
    properties: DataFrame, lines: DataFrame, table: Table, settings: Settings
) -> None:
    """Drop and re-create the decline table from the selected scenarios in the reserves database."""
    table.replace(declines.select_scripts(properties, lines, settings))


def ingest_exports(files: DataFrame, table: Table) -> DataFrame:
    """Parse export files (name and text) into script lines, then store and return the lines."""
    table.replace(forecast_exports.parse_script_lines(files))
    return table.read()


def merge_exports(
    lines: DataFrame, master: DataFrame, table: Table, unmatched: Table
) -> None:
    """Upsert exported scripts into the decline table, replacing each script in full.

    Lines with an unknown well or no qualifier are written to ``unmatched``.
    """
    unmatched.replace(forecast_exports.find_unmatched_lines(lines, master))
    incoming = forecast_exports.get_latest_scripts(lines, master)
    table.create(incoming.schema)
    table.replace(forecast_exports.upsert_scripts(table.read(), incoming))


def export_scripts(lines: DataFrame, folder: str, rejected: Table) -> DataFrame:
    """Write each script to a new folder in the export format, and return the rendered scripts.

    Lines that do not fit the fixed-width layout are written to ``rejected``.
    """
    rejected.replace(lines.filter(~forecast_exports.fits_layout()))
    rendered = materialize(forecast_exports.render_script_files(lines))
    write_text_files(rendered, "file_text", folder)
    return rendered
