"""Bronze ingestion: resolve handles to matches and store each player's participant records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.bronze.accounts import invalid_handles, resolve_profiles
from matchlake.bronze.match_lists import PLAYER_MATCH_KEY, get_latest_listed_matches
from matchlake.bronze.matches import explode_participants, validate_matches
from matchlake.bronze.responses import (
    RECENCY_COLUMNS,
    get_all_invalid_responses,
    build_match_spec,
    quarantine_responses,
)
from matchlake.functions.columns import quoted
from matchlake.operators.discovery import (
    Field,
    plan_fields,
    expand_json_records,
    infer_value_kinds,
)
from matchlake.operators.joins import Lookup, lookup_join
from matchlake.operators.ranking import latest_per_key
from matchlake.schemas import PARTICIPANT, STRING, prune_participant_schema
from matchlake.sources.inputs import ResponseLogs
from matchlake.sources.lake import Lake
from matchlake.sources.table import LOAD_ID, LoadResult
from matchlake.sources.workspace import materialize, run_concurrently, store

# Bronze columns that come from the match rather than the participant.
MATCH_COLUMNS = ("matchId", "gameCreation", "queueId", "fetched_at")

# Fields present in every batch. Other fields get a column only if some record has a value.
_BASE_FIELDS = [
    Field(field.name, field.name, field.dataType)
    for field in PARTICIPANT
    if field.name != "styles"
]


@dataclass(frozen=True)
class IngestReport:
    """Per-table load results for one run of the bronze job."""

    profiles: LoadResult
    bronze: LoadResult
    invalid_handles: LoadResult
    unusable_responses: LoadResult


def ingest(lake: Lake, roster: DataFrame, logs: ResponseLogs) -> IngestReport:
    """Overwrite profiles and append the roster's recent matches to bronze, even if already stored.

    Invalid handles and responses are quarantined without blocking other records. Players removed
    from the roster lose their profile but remain in the known players table.
    """
    return prepare_ingest(lake, roster, logs)()


def prepare_ingest(
    lake: Lake, roster: DataFrame, logs: ResponseLogs
) -> Callable[[], IngestReport]:
    """Run the ``ingest`` steps that don't touch bronze, and return a callable that runs the rest.

    Each match document is parsed once and reused for both bronze and the quarantine table.
    """

    def resolve_players() -> tuple[LoadResult, DataFrame]:
        profiles_load = replace_profiles(lake, roster, logs.account)
        return profiles_load, materialize(
            get_requested_matches(lake.profiles.read(), logs.matchlist)
        )

    (profiles_load, requested_matches), validated_matches, invalid_handles_load = (
        run_concurrently(
            lake.spark,
            resolve_players,
            lambda: parse_matches(logs.match),
            lambda: lake.invalid_handles.write(invalid_handles(roster)),
        )
    )

    def append_matches() -> LoadResult:
        records = materialize(
            extract_player_records(requested_matches, validated_matches).select(
                *MATCH_COLUMNS, "participant"
            )
        )
        return lake.bronze.append(to_bronze_rows(records, lake.bronze.state().schema))

    def finish_ingest() -> IngestReport:
        players = lake.profiles.read().withColumn("seen_in", F.lit(profiles_load.id))
        bronze_load, quarantine_load, _ = run_concurrently(
            lake.spark,
            append_matches,
            lambda: quarantine_responses(
                get_all_invalid_responses(logs, validated_matches),
                lake.unusable_responses,
            ),
            lambda: lake.known_players.upsert(players),
        )
        return IngestReport(
            profiles_load, bronze_load, invalid_handles_load, quarantine_load
        )

    return finish_ingest


def preview_bronze(lake: Lake) -> DataFrame:
    """Return each roster player's bronze row count (``stored_rows``) and latest fetched row."""
    players = Lookup.of(lake.profiles.read().select("puuid"))
    player_rows = players.thin_out(lake.bronze.read(), ["puuid"])
    latest = latest_per_key(
        player_rows, ["puuid"], ["fetched_at", "matchId"], stored_rows=F.count("*")
    )
    preview_columns = map(quoted, player_rows.drop("puuid", "stored_rows").columns)
    row_count = F.zeroifnull("stored_rows").alias("stored_rows")
    return players.rows.join(latest, "puuid", "left").select(
        "puuid", row_count, *preview_columns
    )


def replace_profiles(
    lake: Lake, roster: DataFrame, account_responses: DataFrame
) -> LoadResult:
    """Overwrite the profile table's data and schema with the roster's current accounts."""
    return lake.profiles.write(resolve_profiles(roster, account_responses))


def get_requested_matches(
    players: DataFrame, matchlist_responses: DataFrame
) -> DataFrame:
    """Return the distinct player-match pairs from the latest match lists of ``players``."""
    listed_matches = get_latest_listed_matches(matchlist_responses).join(
        players, "puuid", "left_semi"
    )
    return listed_matches.select(*PLAYER_MATCH_KEY).distinct()


def parse_matches(match_responses: DataFrame) -> DataFrame:
    """Store and return the output of ``validate_matches``, with participants as JSON strings."""
    return store(validate_matches(match_responses, build_match_spec(STRING)))


def extract_player_records(
    requested_matches: DataFrame, validated_matches: DataFrame
) -> DataFrame:
    """Return the match fields and ``participant`` JSON for each requested player-match pair.

    The latest response from ``parse_matches`` and the players who need it are selected on ids only.
    The JSON payloads are then joined once, on both response and player, so a match listed by many
    players neither skews the join nor is duplicated in full for each of them.
    """
    valid_matches = validated_matches.filter("reason IS NULL")
    latest_responses = latest_per_key(
        valid_matches.select("matchId", *RECENCY_COLUMNS), ["matchId"], RECENCY_COLUMNS
    )
    selected_keys = store(
        lookup_join(requested_matches, latest_responses, ["matchId"]).select(
            "response_id", "puuid"
        )
    )
    documents = valid_matches.selectExpr("matchId", *RECENCY_COLUMNS, "document.info.*")
    participants = with_puuid(explode_participants(documents))
    return participants.join(selected_keys, selected_keys.columns, "left_semi")


def with_puuid(participants: DataFrame) -> DataFrame:
    """Add a ``puuid`` column parsed from the ``participant`` JSON."""
    player = F.from_json("participant", prune_participant_schema("puuid"))
    return participants.select("*", F.inline(F.array(player)))


def to_bronze_rows(
    records: DataFrame, target_schema: StructType | None = None
) -> DataFrame:
    """Expand the ``participant`` JSON into one column per field, including newly discovered ones.

    ``target_schema`` is the destination table's current schema. ``records`` is read twice.
    """
    base_keys = [field.key for field in _BASE_FIELDS]
    kinds_by_key = infer_value_kinds(records, "participant", skip=base_keys)
    non_null_kinds = {key: kinds for key, kinds in kinds_by_key.items() if kinds}
    discovered_fields = plan_fields(
        non_null_kinds, target_schema, reserved=[*base_keys, *records.columns, LOAD_ID]
    )
    return expand_json_records(
        records, "participant", [*_BASE_FIELDS, *discovered_fields]
    )
