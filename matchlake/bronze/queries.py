"""Bronze jobs over a directory of input tables. Jobs that write use a new scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.bronze import (
    accounts,
    calls,
    ingest,
    match_lists,
    matches,
    quality,
    responses,
)
from matchlake.bronze.fetches import compact
from matchlake.functions.json_text import is_well_formed, top_level_field
from matchlake.functions.urls import DEFAULT_SERVICE, Service
from matchlake.operators import discovery, flattening
from matchlake.schemas import BRONZE
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.sources.table import LOAD_ID
from matchlake.sources.workspace import materialize, run_concurrently


def split_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user-entered handle and split it into nick and tag."""
    return accounts.parse_handles(Inputs(spark, data_dir).roster)


def request_urls(
    spark: SparkSession, data_dir: str, service: Service = DEFAULT_SERVICE
) -> DataFrame:
    """List the request URLs needed for a full refresh."""
    inputs = Inputs(spark, data_dir)
    return calls.build_request_urls(
        inputs.roster, inputs.profiles, inputs.bronze, service
    )


def json_field(
    spark: SparkSession, data_dir: str, field: str = "gameName"
) -> DataFrame:
    """Extract a top-level field from each account response, returning null for malformed JSON."""
    return Inputs(spark, data_dir).account_responses.select(
        "response_id",
        is_well_formed("body").alias("is_json"),
        top_level_field("body", field).alias("field_value"),
    )


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user-entered handle to an account, or report why it is unresolved."""
    inputs = Inputs(spark, data_dir)
    return accounts.lookup_accounts(inputs.roster, inputs.account_responses)


def profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the profile table's data and schema with the roster's accounts and read it back."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "profile_snapshot")
    lake.profiles.write(inputs.profiles)
    ingest.replace_profiles(lake, inputs.roster, inputs.account_responses)
    return lake.profiles.read()


def handle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's handle history, which the profile table does not retain."""
    return accounts.handle_history(Inputs(spark, data_dir).account_responses)


def folder_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-handle folders used by multiple handles, before migrating them to shared tables."""
    inputs = Inputs(spark, data_dir)
    return accounts.find_folder_collisions(inputs.roster, inputs.account_responses)


def match_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each player's latest match list into one row per match."""
    return match_lists.get_latest_listed_matches(
        Inputs(spark, data_dir).matchlist_responses
    )


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listed matches that the next extraction still needs to load."""
    inputs = Inputs(spark, data_dir)
    listed_matches = match_lists.get_latest_listed_matches(inputs.matchlist_responses)
    return match_lists.build_fetch_backlog(
        listed_matches, inputs.match_responses, inputs.bronze
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect players who played more games between extractions than one match list can hold."""
    inputs = Inputs(spark, data_dir)
    listed_matches = match_lists.get_latest_listed_matches(inputs.matchlist_responses)
    return match_lists.find_history_gaps(listed_matches, inputs.bronze)


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each match's latest valid document and quarantine invalid ones with a reason."""
    lake = Lake.scratch(spark, "match_details")
    validated_matches = materialize(
        matches.validate_matches(Inputs(spark, data_dir).match_responses)
    )
    responses.quarantine_responses(
        responses.get_invalid_responses(validated_matches, "match"),
        lake.unusable_responses,
    )
    return matches.get_match_details(validated_matches)


def explode_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per participant in each fetched match, including untracked players."""
    return matches.seats(Inputs(spark, data_dir).match_responses)


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write participant records with an inferred schema and report each column's completeness."""
    records = materialize(
        matches.extract_participant_records(Inputs(spark, data_dir).match_responses)
    )
    key_profile = materialize(discovery.profile_keys(records, "record", "fetched_at"))
    fields = discovery.plan_fields(
        discovery.collect_kinds(key_profile), reserved=["fetched_at", LOAD_ID]
    )
    table = Lake.scratch(spark, "records_to_table").table("bronze/participants")
    load_result = table.write(discovery.expand_json_records(records, "record", fields))
    return discovery.build_completeness_report(key_profile, load_result.rows_added)


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten match documents into a wide table with dotted column names and return its cells."""
    bodies = matches.get_latest_bodies(Inputs(spark, data_dir).match_responses)
    flattened = flattening.flatten_documents(bodies, "body")
    table = Lake.scratch(spark, "flatten_json").table("bronze/flat_matches")
    table.write(flattening.pivot_cells(flattened, reserved=[LOAD_ID]))
    return flattening.explode_cells(flattened)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the roster's recent matches to the existing bronze table and return the new rows."""
    lake = Lake.scratch(spark, "bronze_ingest")
    report = _ingest_after_history(lake, Inputs(spark, data_dir))
    return lake.bronze.rows_of(report.bronze).select(_bronze_columns())


def ingest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest and return each roster player's bronze row count and latest row."""
    lake = Lake.scratch(spark, "ingest_preview")
    _ingest_after_history(lake, Inputs(spark, data_dir))
    puuid, *preview_columns = _bronze_columns()
    return ingest.preview_bronze(lake).select(puuid, "stored_rows", *preview_columns)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze to the latest fetch per player and match, and read it back."""
    lake = Lake.scratch(spark, "bronze_compaction")
    lake.bronze.append(Inputs(spark, data_dir).bronze)
    compact(lake.bronze)
    return lake.bronze.read()


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze columns by month to reveal nulls and out-of-range values."""
    return quality.column_profile(Inputs(spark, data_dir).bronze)


def game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values changed by later fetches, which can cause duplicate games in silver."""
    return quality.corrections(Inputs(spark, data_dir).bronze)


def token_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an expired token blocked extraction, with their recovery times."""
    return calls.token_outages(Inputs(spark, data_dir).logs)


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed requests and invalid bodies from all three logs, with the failure reason."""
    return responses.get_all_invalid_responses(Inputs(spark, data_dir).logs)


def _ingest_after_history(lake: Lake, inputs: Inputs) -> ingest.IngestReport:
    """Seed the bronze table from ``inputs.bronze``, then ingest into it."""
    finish_ingest, _ = run_concurrently(
        lake.spark,
        lambda: ingest.prepare_ingest(lake, inputs.roster, inputs.logs),
        lambda: lake.bronze.append(inputs.bronze),
    )
    return finish_ingest()


def _bronze_columns() -> list[str]:
    columns = BRONZE.fieldNames()
    columns.insert(columns.index("challenges"), "objectiveSteals")
    return columns
