"""Streaming extraction metrics computed from the API response logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.calls import union_response_logs
from matchlake.bronze.match_lists import get_all_listed_matches
from matchlake.functions.clock import epoch_microseconds
from matchlake.schemas import LONG, STRING, TIMESTAMP, make_struct
from matchlake.sources.inputs import ResponseLogs
from matchlake.sources.lake import Lake
from matchlake.sources.merges import KeyedTable
from matchlake.sources.table import LoadResult, Progress
from matchlake.sources.web import OK, THROTTLED, TOKEN_REFUSED
from matchlake.streaming.trigger import append_available_rows, run_trigger

_WINDOW_FIELDS = {"endpoint": STRING, "window_start": TIMESTAMP}
_CALL_COUNTS = {
    "calls": "true",
    "ok": f"status <=> {OK}",
    "throttled": f"status <=> {THROTTLED}",
    "refused": f"status <=> {TOKEN_REFUSED}",
    "unanswered": "status IS NULL",
}
_CALL_HEALTH_SCHEMA = make_struct(**_WINDOW_FIELDS, **dict.fromkeys(_CALL_COUNTS, LONG))

_MICROS_PER_SECOND = 1_000_000


def stream_call_health(
    lake: Lake,
    logs: ResponseLogs,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> KeyedTable:
    """Maintain API call counts, in total and by outcome, per endpoint and sliding window."""
    health_table = KeyedTable(
        lake.table("live/call_health", _CALL_HEALTH_SCHEMA), list(_WINDOW_FIELDS)
    )

    def merge_batch(batch: DataFrame, progress: Progress) -> LoadResult:
        increments = batch.withColumn(
            "period", F.window("fetched_at", window_duration, slide_duration)
        ).selectExpr(
            "endpoint",
            "period.start AS window_start",
            *(
                f"bigint({condition}) AS {name}"
                for name, condition in _CALL_COUNTS.items()
            ),
        )
        return health_table.add(increments, progress)

    calls = union_response_logs(logs, "fetched_at", "status")
    run_trigger(lake, "call_health", calls, (health_table.table, merge_batch))
    return health_table


def stream_fetch_lag(
    lake: Lake,
    matchlist_responses: DataFrame,
    match_responses: DataFrame,
    max_lag_seconds: int = 600,
) -> DataFrame:
    """Append a row for each match successfully fetched within ``max_lag_seconds`` of being listed.

    The stream-stream join is keyed on match ID and a time bucket as wide as the maximum lag. This
    reduces skew from frequently fetched matches and compares responses only with lists close in time.
    """
    max_lag_us = max_lag_seconds * _MICROS_PER_SECOND
    listed_matches = get_all_listed_matches(matchlist_responses).select(
        F.col("response_id").alias("list_response_id"),
        "puuid",
        "matchId",
        epoch_microseconds("fetched_at").alias("listed"),
    )
    fetched_matches = match_responses.filter(F.col("status") == OK).select(
        F.col("response_id").alias("match_response_id"),
        "matchId",
        epoch_microseconds("fetched_at").alias("answered"),
    )
    list_bucket = F.expr(f"listed div {max_lag_us}")
    candidate_buckets = F.expr(
        f"sequence((answered - {max_lag_us}) div {max_lag_us}, answered div {max_lag_us})"
    )
    lag_us = F.col("answered") - F.col("listed")
    fetch_lags = (
        listed_matches.withColumn("stretch", list_bucket)
        .join(
            fetched_matches.withColumn("stretch", F.explode(candidate_buckets)),
            ["matchId", "stretch"],
        )
        .filter(lag_us.between(0, max_lag_us))
        .withColumn("lag_seconds", lag_us / _MICROS_PER_SECOND)
        .select(
            "list_response_id", "match_response_id", "puuid", "matchId", "lag_seconds"
        )
    )
    return append_available_rows(lake, "fetch_lag", fetch_lags)
