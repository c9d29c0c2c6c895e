"""Call a JSON API for each row of a requests DataFrame."""

import logging
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.functions.json_text import is_well_formed
from matchlake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, make_struct

logger = logging.getLogger(__name__)

OK = 200
NOT_FOUND = 404
TOKEN_REFUSED = 403
THROTTLED = 429

# Takes requests with a ``url`` column and adds the same response columns as ``Client.fetch``.
Fetcher = Callable[[DataFrame], DataFrame]

# Per-request retry state. Resumed requests carry these columns over from earlier attempts.
_RETRY_COLUMNS = ("tries", "failures")
_OUTCOME_SCHEMA = make_struct(
    **dict.fromkeys(_RETRY_COLUMNS, INT),
    is_finished=BOOLEAN,
    response_id=LONG,
    status=INT,
    body=STRING,
    fetched_at=TIMESTAMP,
)
# Response bodies can be large, so tasks emit them in small batches.
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class Call:
    """A single request attempt. ``attempt`` is 1-based, and ``request`` is the input row."""

    url: str
    params: Mapping[str, str] = field(repr=False)
    headers: Mapping[str, str] = field(repr=False)
    timeout: float
    attempt: int
    request: Mapping[str, Any]


@dataclass(frozen=True)
class Response:
    """The result of a call. The defaults mean no response; ``final`` marks it as non-retryable."""

    status: int | None = None
    body: str | None = None
    retry_after: float = 0.0
    final: bool = False
    response_id: int | None = None

    @property
    def is_passing_failure(self) -> bool:
        """Whether this is a transient failure: no response, rate limiting or a server error."""
        return self.status in (None, THROTTLED) or 500 <= self.status <= 599


def http_get(call: Call) -> Response:
    """Send an HTTP GET (the default transport). Headers are not forwarded on redirects."""
    query = urlencode(call.params)
    separator = "&" if "?" in call.url else "?"
    request = urllib.request.Request(
        call.url + separator + query if query else call.url
    )
    for name, value in call.headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=call.timeout)
    except urllib.error.HTTPError as exc:
        response = exc
    with response:
        retry_after = response.headers.get("Retry-After", "")
        body = response.read().decode("utf-8", errors="replace")
        return Response(
            response.status,
            body,
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


@dataclass(frozen=True)
class Client:
    """API client with rate limiting and retries.

    ``params`` and ``headers`` are passed only to the transport, so access tokens never appear in a
    column. ``calls_per_second`` is the job-wide rate limit, split evenly across ``workers`` tasks
    (by default, one per cluster core).

    Retries stop after ``max_tries`` transient failures, or if the transport returns ``None`` to
    indicate there is no service to call. If ``give_up_after_refusals`` is set, HTTP 403 responses
    are retried instead of finishing the request. After that many consecutive 403s, the task assumes
    the token has expired and returns its remaining requests as unfinished.
    """

    transport: Callable[[Call], Response | None] = http_get
    params: Mapping[str, str] = field(default_factory=dict, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 10.0
    max_tries: int = 3
    backoff_seconds: float = 1.0
    calls_per_second: float | None = None
    workers: int | None = None
    give_up_after_refusals: int | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and add its last response, continuing past failed requests.

        Every row gets ``tries``, ``failures`` and ``is_finished``. Attempted requests also get
        ``response_id``, ``status``, ``body`` and ``fetched_at``; ``error`` gives the failure reason.
        Each action on the result calls the API again, so write it once and read that table.
        Keep ``spark.speculation`` off, since speculative tasks would exceed the rate limit.
        """
        num_workers = (
            self.workers or requests.sparkSession.sparkContext.defaultParallelism
        )
        interval = num_workers / self.calls_per_second if self.calls_per_second else 0
        responses = requests.repartition(num_workers, "url").mapInArrow(
            lambda batches: _RateLimitedWorker(self, interval).answer_all(batches),
            StructType([*requests.drop(*_RETRY_COLUMNS).schema, *_OUTCOME_SCHEMA]),
        )
        fallback_id = F.when(
            F.col("fetched_at").isNotNull(), F.xxhash64("url", "fetched_at")
        )
        responses_with_id = responses.withColumn(
            "response_id", F.nvl("response_id", fallback_id)
        )
        return responses_with_id.withColumn("error", call_error())


def call_error() -> Column:
    """Classify a failed response as ``no_answer``, ``http`` or ``bad_json``; null on success."""
    return (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != OK, "http")
        .when(~is_well_formed("body"), "bad_json")
    )


class _RateLimitedWorker:
    """Sends one task's requests sequentially, at least ``interval`` seconds apart."""

    def __init__(self, client: Client, interval: float):
        self._client = client
        self._interval = interval
        # Delay the first call, since the previous task may have just made one.
        self._next_call = time.monotonic() + self._interval
        self._refusals = 0

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_columns = [
                name for name in batch.column_names if name not in _RETRY_COLUMNS
            ]
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH)
                rows = [self._ask(request) for request in requests.to_pylist()]
                outcomes = pa.RecordBatch.from_pylist(
                    rows, to_arrow_schema(_OUTCOME_SCHEMA)
                )
                columns = [
                    *requests.select(passthrough_columns).columns,
                    *outcomes.columns,
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_columns, *_OUTCOME_SCHEMA.names]
                )

    def _ask(self, request: Mapping[str, Any]) -> dict[str, Any]:
        client = self._client
        max_auth_failures = self._client.give_up_after_refusals
        attempts, failures = (request.get(name, 0) for name in _RETRY_COLUMNS)
        last_response, is_finished = {}, False
        while not is_finished and self._refusals < (max_auth_failures or math.inf):
            settings = client.params, client.headers, client.timeout
            response = self._call(
                Call(request["url"], *settings, attempts + 1, request)
            )
            if response is None:
                is_finished = True
                break
            attempts += 1
            last_response = vars(response) | {
                "fetched_at": datetime.now(UTC).replace(tzinfo=None)
            }
            self._refusals = (
                self._refusals + 1 if response.status == TOKEN_REFUSED else 0
            )
            should_retry = bool(self._refusals and max_auth_failures)
            if response.is_passing_failure:
                retry_delay = max(
                    response.retry_after, client.backoff_seconds * 2**failures
                )
                self._next_call = max(self._next_call, time.monotonic() + retry_delay)
                failures += 1
                should_retry = failures < client.max_tries
            is_finished = response.final or not should_retry
        return last_response | {
            "tries": attempts,
            "failures": failures,
            "is_finished": is_finished,
        }

    def _call(self, call: Call) -> Response | None:
        wait_seconds = self._next_call - time.monotonic()
        if wait_seconds > 0:
            time.sleep(wait_seconds)
        self._next_call = time.monotonic() + self._interval
        try:
            return self._client.transport(call)
        except Exception as exc:
            # Don't log the exception message, since it could contain the access token.
            logger.warning("A call to %s raised %s", call.url, type(exc).__name__)
            return Response()
