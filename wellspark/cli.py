"""Command-line interface: ``python -m wellspark <command> --help``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellspark import InputFolder, Settings, Target, schemas
from wellspark.jobs import (
    configs,
    declines,
    extracts,
    production,
    publish,
    refresh,
    surveys,
    wells,
)
from wellspark.jobs.readiness import build_readiness_report
from wellspark.plans.surveys import (
    summarize_coverage,
    get_apis_to_fetch,
    select_wells_to_survey,
)
from wellspark.plans.wells import (
    build_basic_master,
    get_distinct_wells,
    sample_completions,
    filter_by_areas,
)
from wellspark.queries.catalog import discover_queries
from wellspark.session import get_session
from wellspark.sources.database import Database, range_slices
from wellspark.sources.survey_service import SurveyService
from wellspark.sources.tables import TableStore
from wellspark.streaming import runner
from wellspark.streaming.catalog import MERGE_FUNCTIONS, STREAMS, compact

# Maps each JDBC credential property to the environment variable that supplies it.
DATABASE_CREDENTIAL_ENV_VARS = {
    "user": "WELLSPARK_DATABASE_USER",
    "password": "WELLSPARK_DATABASE_PASSWORD",
}


@dataclass(frozen=True)
class Run:
    """Execution context for a command: the Spark session and parsed options."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def inputs(self) -> InputFolder:
        return InputFolder(self.spark, self.options.input)

    @property
    def target(self) -> Target:
        return Target(self.spark, self.options.target)

    @property
    def settings(self) -> Settings:
        values = {
            field.name: getattr(self.options, field.name) for field in fields(Settings)
        }
        tuple_values = {
            name: tuple(value)
            for name, value in values.items()
            if isinstance(value, list)
        }
        return Settings(**(values | tuple_values))

    @property
    def database(self) -> Database:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in DATABASE_CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return Database(self.spark, self.options.url, credentials)

    @property
    def store(self) -> TableStore:
        """The database if ``--url`` is set, otherwise the target folder."""
        return self.database if self.options.url else self.target

    @property
    def extracted(self) -> DataFrame:
        """The result of the ``--sql`` query, read in range partitions if ``--slice-by`` is set."""
        options = self.options
        predicates = (
            range_slices(options.slice_by, options.bounds) if options.slice_by else ()
        )
        return self.database.extract(options.sql, predicates)

    def report(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show()

    def read(self, *names: str) -> list[DataFrame]:
        """Validate the columns of the named input tables and return their DataFrames."""
        self.inputs.check(*names)
        return [self.inputs[name] for name in names]


def extract(run: Run) -> None:
    """Write the result of a SQL query to the input folder as a source table."""
    run.inputs.add(run.options.name, run.extracted)


def extract_readings(run: Run) -> None:
    """Extract settled readings for a date range, overwriting existing readings in that range."""
    extracts.extract_readings(
        run.extracted, run.inputs, run.settings, run.options.first_day
    )


def refresh_all(run: Run) -> None:
    """Refresh all five target tables, resuming an interrupted run at its first incomplete stage."""
    refresh.RefreshJob(run.inputs, run.target, run.settings).run().show(truncate=False)


def bootstrap(run: Run) -> None:
    """Create initial well and production tables from a fixed-size sample of completions."""
    completions, readings = run.read("completions", "readings")
    sample = sample_completions(completions, run.options.area_text, run.options.size)
    wells.bootstrap_wells(sample, run.target["sample_wells"])
    production.bootstrap_history(readings, sample, run.target["sample_history"])


def merge_master(run: Run) -> None:
    """Merge a new extract into the basic well master and log the changes."""
    master = build_basic_master(
        *run.read("completions", "well_attributes"), run.settings.areas
    )
    table = run.target["well_master"]
    change_log = run.target["well_master_changes"]
    wells.merge_master(master, table, change_log).groupBy("change_kind").count().show()


def reload_history(run: Run) -> None:
    """Rebuild the production history in batches. Rerun to resume an incomplete reload."""
    completions, readings = run.read("completions", "readings")
    finished = production.reload_history_in_batches(
        readings,
        get_distinct_wells(filter_by_areas(completions, run.settings.areas)),
        run.target["production_history"],
        run.settings,
        portions=run.options.portions,
        at_most=run.options.at_most,
    )
    print(
        "The history has been replaced." if finished else "Portions remain; call again."
    )


def append_history(run: Run) -> None:
    """Refresh the basic master, then append the settled days after each well's high-water mark."""
    history = run.target["booked_history"]
    appended = production.append_new_days(
        *_load_readings_and_master(run), history, run.settings
    )
    print(f"Appended {appended.count()} well days.")


def deliver_history(run: Run) -> None:
    """Refresh the basic master, append new days to the published history, and log them by well."""
    history = run.store["production_history"]
    log_entries = production.append_new_days_with_log(
        *_load_readings_and_master(run), history, run.settings
    )
    run.target["delivery_log"].append(log_entries).groupBy("run_date").sum(
        "sent_rows"
    ).show()


def _load_readings_and_master(run: Run) -> tuple[DataFrame, DataFrame]:
    completions, attributes, readings = run.read(
        "completions", "well_attributes", "readings"
    )
    table = run.target["well_master"]
    return readings, wells.reload_basic_master(
        completions, attributes, table, run.settings
    )


def upsert_history(run: Run) -> None:
    """Upsert the production history with readings posted since a previous run."""
    completions, readings = run.read("completions", "readings")
    production.upsert_late_days(
        readings,
        get_distinct_wells(filter_by_areas(completions, run.settings.areas)),
        run.target["production_history"],
        run.settings,
        run.options.previous_run,
    )


def merge_exports(run: Run) -> None:
    """Upsert fixed-width forecast exports into the decline table of a refreshed target."""
    target = run.target
    lines = declines.ingest_exports(
        *run.read("forecast_exports"), target["export_lines"]
    )
    master = target["well_information"].read()
    table = target["decline_analyses"]
    declines.merge_exports(lines, master, table, target["unplaced_export_lines"])


def import_surveys(run: Run) -> None:
    """Fetch surveys missing from a refreshed target and store their headers and stations."""
    target, settings = run.target, run.settings
    master = target["well_information"].read()
    responses = target["survey_responses"]
    wells_without_stations = surveys.find_wells_without_stations(
        master, target["cwb_config_details"]
    )
    service = SurveyService(run.options.base_url, max_parallel=run.options.max_parallel)
    apis_to_fetch = get_apis_to_fetch(
        select_wells_to_survey(wells_without_stations, settings.storage_text)
    )
    surveys.ingest_responses(apis_to_fetch, service, responses)
    summarize_coverage(
        surveys.import_responses(
            wells_without_stations, responses.read(), target, settings
        )
    ).show()


def take_in_requests(run: Run) -> None:
    """Validate new configuration requests, then assign IDs to the valid ones and append them."""
    existing, requests = run.read("wellbore_configs", "config_requests")
    configs.merge_existing_configs(existing, run.target["cwb_config"])
    tables = (
        run.target[name]
        for name in ("cwb_config", "accepted_requests", "rejected_requests")
    )
    accepted = configs.ingest_requests(requests, *tables, run.settings.run_date)
    print(f"Accepted {accepted.count()} new requests.")


def publish_all(run: Run) -> None:
    """Publish the five target tables to a SQL database. Configurations are append-only."""
    if run.options.declared:
        publish.validate_master_constraints(run.target["well_information"].read())
        publish.create_declared_tables(run.database)
    publish.publish_tables(run.target, run.database)


def publish_configs(run: Run) -> None:
    """Insert new surveys and requests into the configuration tables of a SQL database."""
    location_tables = ("bottom_holes", "surface_holes")
    config_sources = ("survey_responses", "config_requests")
    run.inputs.check(
        "completions", "well_attributes", *location_tables, *config_sources
    )
    inserted = publish.publish_configs(run.inputs, run.database, run.settings)
    print(f"Inserted {inserted.count()} new requests.")


def readiness(run: Run) -> None:
    """Report which wells in a target or database are missing data required for analysis."""
    run.report(build_readiness_report(run.store))


def stream(run: Run) -> None:
    """Stream new Parquet files from the input folder into a target table."""
    name = run.options.name
    target = Target(run.spark, run.options.target, run.options.buckets)
    source, build_writer = STREAMS[name]
    stream_df = runner.read_stream(
        run.spark, run.options.input, source, run.options.files_per_batch
    )
    writer = build_writer(stream_df, target, run.settings)
    checkpoint = target.folder / f"checkpoints/{name}"
    runner.start(writer, checkpoint, run.options.every).awaitTermination()


def compact_stream(run: Run) -> None:
    """Compact the rows appended by a stream's micro-batches. Stop the stream first."""
    compact(run.target, run.options.name)


def query(run: Run) -> None:
    """Run a built-in query and show the first rows or write the full result as Parquet."""
    query_fn = discover_queries()[run.options.name]
    takes_settings = "settings" in inspect.signature(query_fn).parameters
    run.report(
        query_fn(
            run.spark, run.options.input, *([run.settings] if takes_settings else [])
        )
    )


def build_parser() -> argparse.ArgumentParser:
    source, target, database, settings, sql, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--input", required=True, help="folder of the source tables")
    target.add_argument("--target", required=True, help="folder of the target tables")
    database.add_argument("--url", required=True, help="JDBC address of the database")
    sql.add_argument(
        "--sql", required=True, help="a query that gives the table's columns"
    )
    sql.add_argument("--slice-by", help="a column by which to read in parallel slices")
    sql.add_argument(
        "--bounds", nargs="+", default=(), help="ascending values to cut at"
    )
    output.add_argument("--output", help="new folder for the result")
    settings.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    for field in fields(Settings)[1:]:
        type_kwargs = (
            {"nargs": "+"} if isinstance(field.default, tuple) else {"type": field.type}
        )
        option = "--" + field.name.replace("_", "-")
        settings.add_argument(
            option, default=field.default, help="default: %(default)s", **type_kwargs
        )

    parser = argparse.ArgumentParser(
        "wellspark", description="Prepare well data for forecasting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Run], None], *parents
    ) -> argparse.ArgumentParser:
        help_text = action.__doc__
        command = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        command.set_defaults(action=action)
        return command

    add_command("refresh", refresh_all, source, target, settings)
    add_command("merge-master", merge_master, source, target, settings)
    add_command("append-history", append_history, source, target, settings)
    add_command("take-in-requests", take_in_requests, source, target, settings)
    add_command("merge-exports", merge_exports, source, target)
    add_command("publish-configs", publish_configs, source, database, settings)

    command = add_command("extract", extract, database, source, sql)
    command.add_argument("name", choices=schemas.INPUT_SCHEMAS)

    command = add_command(
        "extract-readings", extract_readings, database, source, sql, settings
    )
    command.add_argument(
        "--first-day", type=date.fromisoformat, help="default: the very first"
    )

    command = add_command("deliver-history", deliver_history, source, target, settings)
    command.add_argument(
        "--url", help="JDBC address of the database; default: the target folder"
    )

    command = add_command("readiness", readiness, output).add_mutually_exclusive_group(
        required=True
    )
    command.add_argument("--target", help="folder of the target tables")
    command.add_argument("--url", help="JDBC address of the database")

    command = add_command("bootstrap", bootstrap, source, target)
    command.add_argument(
        "--area-text", required=True, help="text that the area must contain"
    )
    command.add_argument("--size", type=int, default=200, help="completions to take")

    command = add_command("reload-history", reload_history, source, target, settings)
    command.add_argument(
        "--portions", type=int, default=4, help="spans of time to load"
    )
    command.add_argument("--at-most", type=int, help="portions to load in this call")

    command = add_command("upsert-history", upsert_history, source, target, settings)
    command.add_argument("--previous-run", type=date.fromisoformat, required=True)

    command = add_command("import-surveys", import_surveys, target, settings)
    command.add_argument(
        "--base-url", required=True, help="address of the station list"
    )
    command.add_argument(
        "--max-parallel", type=int, default=8, help="requests under way at once"
    )

    command = add_command("publish", publish_all, target, database)
    command.add_argument(
        "--declared",
        action="store_true",
        help="create absent tables as the tool prescribes them",
    )

    command = add_command("stream", stream, source, target, settings)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="an interval such as '5 minutes'; default: run once"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )
    command.add_argument(
        "--buckets", type=int, help="parts of a new table that is upserted by key"
    )

    add_command("compact", compact_stream, target).add_argument(
        "name", choices=MERGE_FUNCTIONS
    )

    command = add_command("query", query, source, settings, output)
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wellspark").setLevel(logging.INFO)
    options.action(Run(get_session(), options))
