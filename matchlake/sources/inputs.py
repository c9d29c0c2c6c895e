"""Batch and streaming readers for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.sources.files import escape_glob


@dataclass(frozen=True)
class ResponseLogs:
    """API response logs, one per endpoint."""

    account: DataFrame
    matchlist: DataFrame
    match: DataFrame

    def by_endpoint(self) -> dict[str, DataFrame]:
        """Return the logs keyed by endpoint name."""
        return {
            "account": self.account,
            "matchlist": self.matchlist,
            "match": self.match,
        }


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored as ``<table>.parquet`` files or directories in ``folder``.

    Schemas are explicit, so query planning does not open any data files.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    @property
    def roster(self) -> DataFrame:
        """Player handles submitted through the lookup form."""
        return self._read("roster", schemas.ROSTER)

    @property
    def account_responses(self) -> DataFrame:
        """One row per attempt to resolve a handle."""
        return self._read("account_responses", schemas.ACCOUNT_RESPONSES)

    @property
    def matchlist_responses(self) -> DataFrame:
        """One row per attempt to list a player's recent matches."""
        return self._read("matchlist_responses", schemas.MATCHLIST_RESPONSES)

    @property
    def match_responses(self) -> DataFrame:
        """One row per attempt to fetch a match document."""
        return self._read("match_responses", schemas.MATCH_RESPONSES)

    @property
    def logs(self) -> ResponseLogs:
        """The response logs for all three endpoints."""
        return ResponseLogs(
            self.account_responses, self.matchlist_responses, self.match_responses
        )

    @property
    def bronze(self) -> DataFrame:
        """Bronze data from previous runs: one row per match fetch for a tracked player."""
        return self._read("bronze_matches", schemas.BRONZE)

    @property
    def profiles(self) -> DataFrame:
        """The profile table as of the last run."""
        return self._read("stored_profiles", schemas.STORED_PROFILES)

    @property
    def watched_games(self) -> DataFrame:
        """Games from additional accounts monitored for account takeover."""
        return self._read("watched_games", schemas.WATCHED_GAMES)

    def files_of(self, table_name: str) -> str:
        """Return a table's path as a glob pattern for Spark readers."""
        return f"{escape_glob(str(self.folder).rstrip('/'))}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        if self.streaming:
            # The streaming reader rejects a single file path but accepts a glob that matches it.
            return self.spark.readStream.schema(schema).parquet(
                self.files_of(f"{{{table_name}}}")
            )
        return self.spark.read.schema(schema).parquet(self.files_of(table_name))
