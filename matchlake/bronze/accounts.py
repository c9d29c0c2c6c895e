"""Resolve user-entered handles to accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.responses import (
    ACCOUNT_SPEC,
    RECENCY_COLUMNS,
    validate_responses,
    filter_valid_responses,
)
from matchlake.functions.handles import is_handle, split_handle
from matchlake.operators.joins import lookup_join
from matchlake.operators.ranking import latest_per_key
from matchlake.operators.sequences import Sequences
from matchlake.sources.web import NOT_FOUND
from matchlake.sources.workspace import materialize

HANDLE = ["nick", "tag"]

# Per-handle folders are named by concatenating this prefix, the nick and the tag.
HANDLE_FOLDER_PREFIX = "registro"


def parse_handles(roster: DataFrame) -> DataFrame:
    """Split each request's handle into ``nick`` and ``tag``, both null if the handle is invalid."""
    nick, tag = split_handle("handle")
    return roster.select(
        "request_id",
        is_handle("handle").alias("is_valid"),
        nick.alias("nick"),
        tag.alias("tag"),
    )


def invalid_handles(roster: DataFrame) -> DataFrame:
    """Return roster rows that cannot be looked up because the handle has no separator."""
    return roster.filter(~is_handle("handle"))


def count_handle_requests(roster: DataFrame) -> DataFrame:
    """Count ``requests`` per valid handle."""
    valid_handles = parse_handles(roster).filter("is_valid")
    return valid_handles.groupBy(*HANDLE).agg(F.count("*").alias("requests"))


def parse_account_responses(account_responses: DataFrame) -> DataFrame:
    """Parse ``puuid``, ``gameName`` and ``tagLine`` from valid account responses."""
    return filter_valid_responses(account_responses, ACCOUNT_SPEC).select(
        *HANDLE, "document.*", *RECENCY_COLUMNS
    )


def lookup_accounts(roster: DataFrame, account_responses: DataFrame) -> DataFrame:
    """Return each request's ``outcome`` and the account from its latest valid response, if any."""
    recency_if_valid = F.when(F.col("document").isNotNull(), F.struct(*RECENCY_COLUMNS))
    lookup_results = (
        validate_responses(account_responses, ACCOUNT_SPEC)
        .groupBy(*HANDLE)
        .agg(
            F.max_by("document", recency_if_valid).alias("account"),
            F.bool_or(F.col("status").eqNullSafe(NOT_FOUND)).alias("is_unknown"),
        )
    )
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("account").isNotNull(), "resolved")
        .when(F.col("is_unknown"), "not_found")
        .when(~F.col("is_unknown"), "failed")
        .otherwise("not_asked")
    )
    requests = lookup_join(parse_handles(roster), lookup_results, HANDLE, "left")
    return requests.select("request_id", outcome.alias("outcome"), "account.*")


def join_handles_to_accounts(
    roster: DataFrame, account_responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join distinct handles to their latest valid responses. Both sides have one row per handle."""
    latest_responses = latest_per_key(
        parse_account_responses(account_responses), HANDLE, RECENCY_COLUMNS
    )
    return count_handle_requests(roster).join(latest_responses, HANDLE, how)


def resolve_profiles(roster: DataFrame, account_responses: DataFrame) -> DataFrame:
    """Return one profile per resolved roster account, taken from its latest response."""
    accounts = join_handles_to_accounts(roster, account_responses).drop(
        *HANDLE, "requests"
    )
    return latest_per_key(accounts, ["puuid"], RECENCY_COLUMNS).drop(*RECENCY_COLUMNS)


def get_most_requested_account(
    roster: DataFrame, account_responses: DataFrame
) -> DataFrame:
    """Return the most requested ``puuid`` (smallest on a tie), or no rows if nothing resolves."""
    accounts = join_handles_to_accounts(roster, account_responses)
    request_counts = accounts.groupBy("puuid").agg(F.sum("requests").alias("requests"))
    return request_counts.orderBy(F.desc("requests"), "puuid").limit(1).select("puuid")


def handle_history(account_responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period an account was seen under one handle."""
    handle_columns = ["gameName", "tagLine"]
    handle = F.struct(*handle_columns)
    observations = (
        parse_account_responses(account_responses)
        .drop(*HANDLE)
        .dropna(subset=handle_columns)
    )
    periods = materialize(
        Sequences.of(observations, ["puuid"], RECENCY_COLUMNS)
        .looking_back(
            1, is_change=lambda window: ~handle.eqNullSafe(F.lag(handle).over(window))
        )
        .running_sums(handle_number=F.col("is_change").cast("int"))
        .rows.groupBy("puuid", "handle_number", *handle_columns)
        .agg(
            F.min("fetched_at").alias("valid_from"), F.count("*").alias("observations")
        )
    )
    period_ends = periods.selectExpr(
        "puuid", "handle_number - 1 AS handle_number", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["puuid", "handle_number"], "left").selectExpr(
        "puuid",
        "int(handle_number)",
        *handle_columns,
        "valid_from",
        "valid_to",
        "observations"
    )


def find_folder_collisions(
    roster: DataFrame, account_responses: DataFrame
) -> DataFrame:
    """Find folder names shared by multiple handles, such as ``ab#c`` and ``a#bc``."""
    return (
        join_handles_to_accounts(roster, account_responses, "left")
        .groupBy(F.concat(F.lit(HANDLE_FOLDER_PREFIX), *HANDLE).alias("folder"))
        .agg(
            F.count("*").alias("handles"),
            F.sum("requests").alias("requests"),
            F.count_distinct("puuid").alias("accounts"),
        )
        .filter("handles > 1")
    )
