"""HTTP client for the directional survey service."""

import base64
import logging
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_ENV_VAR = "WELLSPARK_SURVEY_USER"
PASSWORD_ENV_VAR = "WELLSPARK_SURVEY_PASSWORD"

# Response fields for a station's measured depth and true vertical depth, in feet.
MD_FIELD = "station_md_uscust"
TVD_FIELD = "station_tvd_uscust"

_RESPONSE_SCHEMA = (
    "api14 string, url string, attempts int, http_status int, body string"
)
_RESPONSE_ARROW_TYPES = {
    "api14": pa.string(),
    "url": pa.string(),
    "attempts": pa.int32(),
    "http_status": pa.int32(),
    "body": pa.string(),
}
_MAX_BUFFERED_RESPONSES = 256

SurveyResponse = tuple[int | None, str | None]


@dataclass(frozen=True)
class SurveyRequest:
    """A single attempt to fetch a survey. ``row`` holds all columns of the input row."""

    url: str
    attempt: int
    row: Mapping[str, Any]
    headers: Mapping[str, str] = field(repr=False)


def http_get(request: SurveyRequest, timeout_seconds: float = 60.0) -> SurveyResponse:
    """Send an HTTP GET request and return the status code and body."""
    http_request = urllib.request.Request(request.url)
    for name, value in request.headers.items():
        # A redirect must not leak credentials to another host.
        http_request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(http_request, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def login_from_environment() -> tuple[str, str]:
    """Read credentials from the executor's environment to keep them out of query plans and logs."""
    return os.environ[USER_ENV_VAR], os.environ[PASSWORD_ENV_VAR]


@dataclass(frozen=True)
class SurveyService:
    """Survey service client with a concurrency limit and retries.

    Attributes:
        base_url: URL of the stations endpoint, without a query string.
        transport: Sends one request. Runs on executors.
        login: Returns the username and password for Basic authentication. Runs on executors.
        max_parallel: Maximum number of concurrent requests across the cluster.
        max_attempts: Maximum attempts per survey on timeouts, throttling or server errors.
        pause_seconds: Backoff before the first retry; doubles with each subsequent retry.
    """

    base_url: str
    transport: Callable[[SurveyRequest], SurveyResponse] = http_get
    login: Callable[[], tuple[str, str]] = login_from_environment
    max_parallel: int = 8
    max_attempts: int = 3
    pause_seconds: float = 1.0

    def with_urls(self, wells_df: DataFrame) -> DataFrame:
        """Add a ``url`` column with the station depth request URL for each ``api14``."""
        prefix = f"{self.base_url}?$filter=uwi="
        suffix = f"&$select={MD_FIELD},{TVD_FIELD}"
        return wells_df.withColumn(
            "url", F.concat(F.lit(prefix), F.url_encode("api14"), F.lit(suffix))
        )

    def fetch(self, wells_df: DataFrame) -> DataFrame:
        """Fetch the survey for each row's ``api14``, returning the last attempt's status and body.

        Each task sends one request at a time, so the task count limits concurrency. Every action
        on the result resends the requests, so materialize it once and reuse the stored responses.
        """
        requests_df = self.with_urls(wells_df).repartition(self.max_parallel, "api14")
        return requests_df.mapInArrow(self._fetch_batches, _RESPONSE_SCHEMA)

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        token = base64.b64encode(":".join(self.login()).encode()).decode()
        headers = {"Authorization": f"Basic {token}"}
        for batch in batches:
            for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                rows = batch.slice(offset, _MAX_BUFFERED_RESPONSES).to_pylist()
                responses = [self._ask(row, headers) for row in rows]
                yield pa.RecordBatch.from_pylist(
                    responses, pa.schema(_RESPONSE_ARROW_TYPES)
                )

    def _ask(self, row: dict[str, Any], headers: Mapping[str, str]) -> dict[str, Any]:
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.pause_seconds * 2 ** (attempt - 2))
            try:
                status, body = self.transport(
                    SurveyRequest(row["url"], attempt, row, headers)
                )
            except Exception as error:
                # Log only the exception type, since its message could include the auth headers.
                logger = logging.getLogger("wellspark.survey_service")
                logger.warning(
                    "no answer for %s: %s", row["api14"], type(error).__name__
                )
                status, body = None, None
            if not _is_transient_error(status):
                break
        return {**row, "attempts": attempt, "http_status": status, "body": body}


def _is_transient_error(status: int | None) -> bool:
    return status is None or status == 429 or 500 <= status <= 599
