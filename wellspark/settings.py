"""The business parameters of a run."""

import hashlib
from dataclasses import dataclass, replace
from datetime import date, timedelta

# The forecast scenarios to import: the plan, and the January and July reserves reviews of
# 2018 to 2022.
SCENARIOS = (
    "PLAN23",
    "NS0118",
    "NS0718",
    "NS0119",
    "NS0719",
    "NS0120",
    "NS0720",
    "NS0121",
    "NS0721",
    "NS0122",
    "NS0722",
)


@dataclass(frozen=True)
class Settings:
    """Run configuration. Results depend on ``run_date``, never on the system clock.

    Attributes:
        run_date: The logical date of the run.
        settle_days: The minimum age, in days, at which readings are loaded.
        areas: Operating areas whose wells are in scope.
        state_text: The substring used to filter map locations by state.
        storage_text: The field name substring that identifies gas storage fields.
        storage_label: The area under which storage wells are reported.
        reserve_areas: The reserves database's codes for ``areas``.
        reserve_category: The reserve category whose forecasts are imported.
        scenarios: The forecast scenarios to import.
        zone: The time zone of the source systems' timestamps.
    """

    run_date: date
    settle_days: int = 2
    areas: tuple[str, ...] = ("Cook Inlet Offshore - CIO", "Kenai - KEN")
    state_text: str = "ak"
    storage_text: str = "Storage"
    storage_label: str = "Kenai Gas Storage"
    reserve_areas: tuple[str, ...] = ("KEN", "CIO")
    reserve_category: str = "1PDP"
    scenarios: tuple[str, ...] = SCENARIOS
    zone: str = "America/Anchorage"

    @property
    def last_settled_day(self) -> date:
        """The latest date whose readings are eligible for loading."""
        return self.run_date - timedelta(days=self.settle_days)

    def on(self, run_date: date) -> "Settings":
        """Return a copy of these settings with a different run date."""
        return replace(self, run_date=run_date)

    def fingerprint(self, *extra_values: object) -> str:
        """Return a short hash that lets a restarted run identify work started with the same values."""
        return hashlib.sha256(repr((self, *extra_values)).encode()).hexdigest()[:12]
