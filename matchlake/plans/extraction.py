"""Extract a roster's data from the web service: accounts, then match lists, then matches."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.bronze.accounts import count_handle_requests, resolve_profiles
from matchlake.bronze.ingest import get_requested_matches
from matchlake.bronze.responses import REQUEST_KEYS, RESPONSE_SPECS, validate_responses
from matchlake.functions.urls import DEFAULT_SERVICE, Service
from matchlake.operators.joins import union_by_name
from matchlake.operators.ranking import latest_per_key
from matchlake.schemas import BOOLEAN, INT, STRING, extend_schema
from matchlake.sources.folders import read_folder, write_folder
from matchlake.sources.inputs import ResponseLogs
from matchlake.sources.lake import Lake
from matchlake.sources.table import Table
from matchlake.sources.web import Fetcher
from matchlake.sources.workspace import (
    materialize,
    materialize_with,
    observe_metrics,
    new_work_dir,
)

logger = logging.getLogger(__name__)

_LOG_SCHEMAS = {
    "account": schemas.ACCOUNT_RESPONSES,
    "matchlist": schemas.MATCHLIST_RESPONSES,
    "match": schemas.MATCH_RESPONSES,
}

# A request's current state is its log row that sorts last by these columns.
_PROGRESS_ORDER = ("is_finished", "tries")


@dataclass(frozen=True)
class Extraction:
    """A named, resumable extraction, such as a daily run, that logs responses to lake tables.

    ``fetch`` is normally a method of a ``Client``, which holds the token and the quota. The logs
    are the only state: rerunning the extraction, with a new token if needed, resumes only the
    unfinished requests. Responses are written roughly every ``calls_per_write`` calls, which
    limits the quota lost to a crash.
    """

    lake: Lake
    name: str
    fetch: Fetcher
    service: Service = DEFAULT_SERVICE
    calls_per_write: int = 50_000

    def run(self, roster_df: DataFrame) -> bool:
        """Fetch each account, match list and match once, deduplicating requests across players.

        Returns False if any requests are still pending because the token has expired.
        """
        if not self._ask("account", count_handle_requests(roster_df)):
            return False
        players_df = materialize(resolve_profiles(roster_df, self.logs().account))
        if not self._ask("matchlist", players_df):
            return False
        return self._ask(
            "match", get_requested_matches(players_df, self.logs().matchlist)
        )

    def logs(self) -> ResponseLogs:
        """Return the responses fetched so far, in the format that the bronze job reads."""
        return ResponseLogs(
            **{
                name: self._log(name).read().dropna(subset="fetched_at")
                for name in _LOG_SCHEMAS
            }
        )

    def requests(self) -> DataFrame:
        """Return every known request with its ``tries``, latest response and ``outcome``.

        The outcome is ``waiting``, ``ok``, ``failed`` or ``unlogged`` (finished with no response).
        """
        outcome = (
            F.when(~F.col("is_finished"), "waiting")
            .when(F.col("tries") == 0, "unlogged")
            .when(F.col("error").isNull(), "ok")
            .otherwise("failed")
        )
        return union_by_name(
            self._standing(endpoint, "response_id", "status", "error").select(
                F.lit(endpoint).alias("endpoint"),
                F.concat_ws("#", *keys).alias("request_key"),
                "tries",
                "response_id",
                "status",
                outcome.alias("outcome"),
            )
            for endpoint, keys in REQUEST_KEYS.items()
        )

    def _log(self, endpoint: str) -> Table:
        state_fields = {
            "tries": INT,
            "failures": INT,
            "is_finished": BOOLEAN,
            "error": STRING,
        }
        schema = extend_schema(_LOG_SCHEMAS[endpoint], **state_fields)
        return self.lake.table(f"extractions/{self.name}/{endpoint}_responses", schema)

    def _standing(self, endpoint: str, *columns: str) -> DataFrame:
        keys = REQUEST_KEYS[endpoint]
        log_df = self._log(endpoint).read().select(*keys, *_PROGRESS_ORDER, *columns)
        return latest_per_key(log_df, keys, _PROGRESS_ORDER)

    def _ask(self, endpoint: str, requests_df: DataFrame) -> bool:
        """Send the pending requests and return whether all of them have finished."""
        log_table = self._log(endpoint)
        keys = list(REQUEST_KEYS[endpoint])
        pending_df, metrics = materialize_with(
            requests_df.select(*keys)
            .distinct()
            .join(self._standing(endpoint, "failures"), keys, "left")
            .filter("is_finished IS NOT TRUE")
            .fillna({"tries": 0, "failures": 0, "is_finished": False}),
            count=F.count("*"),
        )
        for batch_df in self._portions(
            pending_df.drop("is_finished"), metrics["count"]
        ):
            responses_df = self.fetch(
                batch_df.withColumn("url", self.service.url(endpoint))
            )
            validated_df = validate_responses(
                responses_df, RESPONSE_SPECS[endpoint]
            ).withColumn("error", F.col("reason"))
            observed_df, observation = observe_metrics(
                validated_df, waiting=F.count_if(~F.col("is_finished"))
            )
            log_table.append(observed_df.select(*log_table.schema.names))
            if observation.get["waiting"]:
                unsent_df = pending_df.join(log_table.read(), keys, "left_anti")
                log_table.append(unsent_df, skip_empty=True)
                logger.warning(
                    "Extraction %s stopped among the %s requests", self.name, endpoint
                )
                return False
        return True

    def _portions(
        self, requests_df: DataFrame, num_requests: int
    ) -> Iterator[DataFrame]:
        """Yield the requests in batches of roughly ``calls_per_write`` rows."""
        num_batches = math.ceil(num_requests / self.calls_per_write)
        if num_batches == 1:
            yield requests_df
        elif num_batches:
            staging_dir = new_work_dir(self.lake.spark, "requests")
            batched_df = requests_df.withColumn(
                "portion", F.pmod(F.xxhash64("*"), F.lit(num_batches))
            )
            write_folder(batched_df, staging_dir, partition_by="portion")
            staged_df = read_folder(self.lake.spark, staging_dir, batched_df.schema)
            for batch_id in range(num_batches):
                yield staged_df.filter(F.col("portion") == batch_id).drop("portion")
