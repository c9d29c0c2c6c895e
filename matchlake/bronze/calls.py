"""Build and send API requests, and analyze the response logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.accounts import count_handle_requests
from matchlake.functions.urls import DEFAULT_SERVICE, Service
from matchlake.operators.joins import union_by_name
from matchlake.operators.sequences import Sequences
from matchlake.sources.inputs import ResponseLogs
from matchlake.sources.table import Table
from matchlake.sources.web import OK, TOKEN_REFUSED, Fetcher


def build_request_urls(
    roster: DataFrame,
    profiles: DataFrame,
    bronze: DataFrame,
    service: Service = DEFAULT_SERVICE,
) -> DataFrame:
    """Build the distinct URLs needed to refresh all accounts, match lists and stored matches.

    Distinct keys produce distinct URLs, so deduplication runs on the shorter keys instead.
    """
    keys_by_endpoint = {
        "account": count_handle_requests(roster),
        "matchlist": profiles.select("puuid").dropna().distinct(),
        "match": bronze.select("matchId").distinct(),
    }
    return union_by_name(
        df.select(F.lit(endpoint).alias("kind"), service.url(endpoint).alias("url"))
        for endpoint, df in keys_by_endpoint.items()
    )


def fetch_matches(
    requested_matches: DataFrame,
    fetch: Fetcher,
    response_table: Table,
    service: Service = DEFAULT_SERVICE,
) -> DataFrame:
    """Fetch each distinct ``matchId`` in ``requested_matches`` and report each request's outcome.

    ``fetch`` is normally a ``Client`` method. Each request's final response, including its body, is
    appended to ``response_table``. The report reads that table, so evaluating it repeats no calls.
    """
    requests = (
        requested_matches.select("matchId")
        .distinct()
        .withColumn("url", service.url("match"))
    )
    load_result = response_table.append(fetch(requests))
    return response_table.rows_of(load_result).select(
        "matchId", "tries", "status", F.length("body").alias("body_chars"), "error"
    )


def union_response_logs(logs: ResponseLogs, *columns: str) -> DataFrame:
    """Union ``columns`` from all three logs, tagging each row with its source ``endpoint``."""
    return union_by_name(
        log.select(F.lit(endpoint).alias("endpoint"), *columns)
        for endpoint, log in logs.by_endpoint().items()
    )


def token_outages(logs: ResponseLogs) -> DataFrame:
    """Find periods of token rejections with no successful call to any endpoint in between.

    Rejections are grouped by the next successful call. When timestamps tie, the success is treated
    as earlier than the rejection.
    """
    status = F.col("status")
    calls = union_response_logs(logs, "fetched_at", "status").filter(
        status.isin(OK, TOKEN_REFUSED)
    )
    call_counts = calls.groupBy("fetched_at", "status").count()
    return (
        Sequences.of(call_counts, [], [F.desc("fetched_at"), F.desc("status")])
        .least_before(recovered_at=F.when(status == OK, F.col("fetched_at")))
        .rows.filter(status == TOKEN_REFUSED)
        .groupBy("recovered_at")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_refused_at"),
            F.sum("count").alias("refused_calls"),
        )
        .select("started_at", "last_refused_at", "refused_calls", "recovered_at")
    )
