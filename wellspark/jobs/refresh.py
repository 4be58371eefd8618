"""Full refresh of all five tables of the forecasting database, in dependency order."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.jobs import configs, declines, production, surveys
from wellspark.jobs.wells import publish_master
from wellspark.operators.columns import union_batches
from wellspark.plans.wells import build_basic_master, build_enriched_master
from wellspark.settings import Settings
from wellspark.sources.inputs import InputFolder
from wellspark.sources.target import Target

log = logging.getLogger(__name__)

SOURCE_TABLES = (
    "completions",
    "well_attributes",
    "bottom_holes",
    "surface_holes",
    "readings",
    "reserve_properties",
    "decline_lines",
    "survey_responses",
    "wellbore_configs",
    "config_requests",
)
TARGET_TABLES = (
    "well_information",
    "production_history",
    "decline_analyses",
    "cwb_config",
    "cwb_config_details",
)


@dataclass(frozen=True)
class RefreshJob:
    """A resumable job that refreshes a target from a folder of extracts."""

    inputs: InputFolder
    target: Target
    settings: Settings

    def run(self) -> DataFrame:
        """Run all stages, and return the row count of each table.

        Each stage writes a success marker under ``runs/`` in the target. If the latest run had
        the same arguments and did not finish, it resumes from its first incomplete stage.
        """
        self.inputs.check(*SOURCE_TABLES)
        stages = self.stages()
        run_folder = self._run_folder(last_stage=list(stages)[-1])
        for name, stage in stages.items():
            if self.target.folder.holds(f"{run_folder}/{name}"):
                log.info("stage %s was finished earlier", name)
                continue
            log.info("stage %s starts", name)
            stage()
            self.target.folder.write_text(
                f"{run_folder}/{name}", datetime.now().isoformat()
            )
        return get_row_counts(self.target, TARGET_TABLES)

    def stages(self) -> dict[str, Callable[[], None]]:
        # Survey headers use config id 1, so they must load before requests are assigned ids.
        return {
            "master": self.load_master,
            "production": self.load_production,
            "declines": self.load_declines,
            "surveys": self.load_surveys,
            "requests": self.load_requests,
        }

    def load_master(self) -> None:
        inputs = self.inputs
        basic_master = build_basic_master(
            inputs["completions"], inputs["well_attributes"], self.settings.areas
        )
        publish_master(
            build_enriched_master(
                basic_master,
                inputs["bottom_holes"],
                inputs["surface_holes"],
                self.settings,
            ),
            self.target["well_information"],
            self.target.folder / "snapshots",
            datetime.now(),
        )

    def load_production(self) -> None:
        master = self.target["well_information"].read()
        history = self.target["production_history"]
        production.reload_history(
            self.inputs["readings"], master, history, self.settings
        )

    def load_declines(self) -> None:
        properties = self.inputs["reserve_properties"]
        lines = self.inputs["decline_lines"]
        declines.import_scripts(
            properties, lines, self.target["decline_analyses"], self.settings
        )

    def load_surveys(self) -> None:
        configs.merge_existing_configs(
            self.inputs["wellbore_configs"], self.target["cwb_config"]
        )
        master = self.target["well_information"].read()
        surveys.import_responses(
            master, self.inputs["survey_responses"], self.target, self.settings
        )

    def load_requests(self) -> None:
        configs.ingest_requests(
            self.inputs["config_requests"],
            self.target["cwb_config"],
            self.target["accepted_requests"],
            self.target["rejected_requests"],
            self.settings.run_date,
        )

    def _run_folder(self, last_stage: str) -> str:
        fingerprint = self.settings.fingerprint(self.inputs.folder.path)
        latest_run = self.target.folder.last_name("runs/*") or "0-"
        run_number, _, latest_fingerprint = latest_run.partition("-")
        is_finished = self.target.folder.holds(f"runs/{latest_run}/{last_stage}")
        if latest_fingerprint == fingerprint and not is_finished:
            return f"runs/{latest_run}"
        return f"runs/{int(run_number) + 1:06d}-{fingerprint}"


def get_row_counts(target: Target, table_names: Sequence[str]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each given table."""
    return union_batches(
        target[name]
        .read()
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in table_names
    )
