"""HTTP client for the live forecast service, called from Spark tasks."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormledger.functions.replies import TIMEOUT_MS
from stormledger.schemas import RESPONSES, select_fields
from stormledger.session import SERVICE_URL, register_module_by_value

# The public forecast endpoint, used unless overridden in the session configuration.
DEFAULT_URL = "https://api.open-meteo.com/v1/forecast"

_REPLY = select_fields(RESPONSES, "elapsed_ms", "status_code", "body")

register_module_by_value(__name__)


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class LiveService:
    """Sends each request once. Failures are isolated per row, and rows without coordinates are not sent.

    At most ``tasks`` times ``calls_per_task`` requests are in flight; size them to the service's rate
    limit. Every action on the result calls the service again, so checkpoint or write it before reuse.
    """

    url: str | None = None
    tasks: int | None = None
    calls_per_task: int = 4
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        spark = requests_df.sparkSession
        url = self.url or spark.conf.get(SERVICE_URL, DEFAULT_URL)
        parsed_url = urlsplit(url)
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError(f"the forecast service needs an HTTP address, not {url!r}")
        repartitioned_df = requests_df.repartition(
            self.tasks or spark.sparkContext.defaultParallelism, "line_no"
        )
        schema = StructType([*requests_df.schema, *_REPLY])
        responses_df = repartitioned_df.mapInArrow(
            lambda batches: self._answer(url, batches), schema
        )
        return responses_df.withColumn(
            "response_id", F.when(F.isnotnull("elapsed_ms"), F.col("line_no"))
        )

    def _answer(
        self, url: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        response_type = pa.struct(
            {"elapsed_ms": pa.int32(), "status_code": pa.int32(), "body": pa.string()}
        )
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                responses = pool.map(
                    lambda request: self._send(url, request),
                    batch["request"].to_pylist(),
                )
                columns = pa.array(list(responses), response_type).flatten()
                yield pa.record_batch(
                    [*batch.columns, *columns],
                    names=[*batch.schema.names, *response_type.names],
                )

    def _send(
        self, url: str, request: dict
    ) -> tuple[int | None, int | None, str | None]:
        if request["latitude"] is None or request["longitude"] is None:
            return None, None, None
        request_url = (
            f"{url}{'&' if '?' in url else '?'}{urlencode(request, doseq=True)}"
        )
        start_time = time.monotonic()
        try:
            status, body = self.get(request_url, TIMEOUT_MS / 1000)
        except Exception:
            status, body = None, None
        return int((time.monotonic() - start_time) * 1000) + 1, status, body
