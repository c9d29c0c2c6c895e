"""Streaming loads for the profile, bronze and silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.accounts import HANDLE, parse_account_responses
from matchlake.bronze.ingest import MATCH_COLUMNS, to_bronze_rows, with_puuid
from matchlake.bronze.matches import explode_participants, validate_matches
from matchlake.bronze.responses import (
    RECENCY_COLUMNS,
    build_match_spec,
    get_invalid_responses,
)
from matchlake.operators.joins import lookup_join
from matchlake.operators.ranking import latest_per_key
from matchlake.schemas import ACCOUNT, LONG, STRING, TIMESTAMP, extend_schema
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules, filter_ranked_rows
from matchlake.silver.loading import append_new_games, quarantine_bad_rows
from matchlake.sources.lake import Lake
from matchlake.sources.merges import KeyedTable
from matchlake.sources.table import LoadResult, Progress, Table, compact_for_write
from matchlake.sources.workspace import materialize
from matchlake.streaming.trigger import run_trigger


def stream_profiles(lake: Lake, account_responses: DataFrame) -> KeyedTable:
    """Upsert the latest response for each account. Older responses that arrive late are ignored."""
    schema = extend_schema(ACCOUNT, fetched_at=TIMESTAMP, response_id=LONG)
    profiles = KeyedTable(lake.table("live/profiles", schema), ["puuid"])

    def upsert_profiles(accounts: DataFrame, progress: Progress) -> LoadResult:
        stored_profiles = profiles.read(only=accounts.select("puuid")).withColumn(
            "is_new", F.lit(False)
        )
        candidates = stored_profiles.unionByName(
            accounts.withColumn("is_new", F.lit(True))
        )
        latest = latest_per_key(candidates, ["puuid"], RECENCY_COLUMNS)
        return profiles.upsert(latest.filter("is_new").drop("is_new"), progress)

    accounts = parse_account_responses(account_responses).drop(*HANDLE)
    run_trigger(lake, "profiles", accounts, (profiles.table, upsert_profiles))
    return profiles


def stream_bronze(lake: Lake, match_responses: DataFrame, profiles: DataFrame) -> Table:
    """Append records for the players in ``profiles`` to bronze and quarantine invalid responses."""

    def append_records(validated: DataFrame, progress: Progress) -> LoadResult:
        documents = validated.select("matchId", *RECENCY_COLUMNS, "document.info.*")
        participants = with_puuid(explode_participants(documents))
        players = profiles.select("puuid").distinct()
        tracked = lookup_join(participants, players, ["puuid"], "left_semi")
        records = materialize(
            tracked.select("response_id", "seat", *MATCH_COLUMNS, "participant")
        )
        return lake.bronze.append(
            to_bronze_rows(records, lake.bronze.state().schema), progress
        )

    def quarantine_responses(validated: DataFrame, progress: Progress) -> LoadResult:
        return lake.unusable_responses.append(
            compact_for_write(get_invalid_responses(validated, "match")), progress
        )

    run_trigger(
        lake,
        "match_documents",
        validate_matches(match_responses, build_match_spec(STRING)),
        (lake.bronze, append_records),
        (lake.unusable_responses, quarantine_responses),
    )
    return lake.bronze


def stream_silver(
    lake: Lake, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> Table:
    """Run one incremental silver load over the bronze files that no earlier trigger has read."""
    run_trigger(
        lake,
        "ranked_rows",
        filter_ranked_rows(bronze, rules),
        (
            lake.silver,
            lambda batch_df, progress: append_new_games(
                lake, batch_df, rules, progress
            ),
        ),
        (
            lake.bad_counters,
            lambda batch_df, progress: quarantine_bad_rows(
                lake, batch_df, rules, progress
            ),
        ),
    )
    return lake.silver
