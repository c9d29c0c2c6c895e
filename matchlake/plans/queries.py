"""End-to-end and table-level jobs over an input directory. Output goes to a new scratch lake."""

from collections.abc import Mapping
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.accounts import resolve_profiles
from matchlake.bronze.fetches import (
    Cutoffs,
    iter_incremental_batches,
    filter_fetched_before,
    filter_fetched_since,
)
from matchlake.bronze.match_lists import PLAYER_MATCH_KEY
from matchlake.bronze.matches import seats
from matchlake.bronze.quality import describe_conflicts
from matchlake.functions.clock import parse_timestamp_ntz
from matchlake.gold.form import get_kpi_table
from matchlake.operators.joins import union_by_name
from matchlake.operators.merging import (
    AmbiguousMergeError,
    MergeCondition,
    MatchCondition,
    find_new_rows,
)
from matchlake.plans.migration import bootstrap_lake
from matchlake.plans.refresh import refresh
from matchlake.plans.restatement import restate
from matchlake.schemas import PLAYER_KPIS
from matchlake.silver.loading import load
from matchlake.silver.queries import LOAD_CUTOFFS
from matchlake.sources.folders import WRITE_MODES, read_folder, write_folder
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.sources.merges import insert_new, upsert
from matchlake.sources.workspace import materialize, run_concurrently, new_work_dir

# Default cutoff: bronze rows fetched before this date are existing data; the rest are a new batch.
STORED_UNTIL = "2024-04-01"

SAME_PLAYER = MatchCondition(equal=["puuid"])
SAME_MATCH = MatchCondition(equal=PLAYER_MATCH_KEY)
SAME_GAME_BY_TIME = MatchCondition(
    equal=["puuid", "championName"], near="gameCreation", within=60_000
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold pipeline, from submitted handles to per-player KPIs."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "full_refresh")
    bootstrap_lake(
        lake, inputs.files_of("bronze_matches"), inputs.files_of("stored_profiles")
    )
    return refresh(lake, inputs.roster, inputs.logs).players


def silver_restatement(
    spark: SparkSession, data_dir: str, cuts: Cutoffs = LOAD_CUTOFFS
) -> DataFrame:
    """Restate silver from each game's latest fetch and return the affected players' KPIs."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "silver_restatement")
    for batch in iter_incremental_batches(bronze, cuts):
        load(lake, batch)
    affected_players = restate(lake, bronze)
    kpis = get_kpi_table(lake).read().select(*PLAYER_KPIS.names)
    return affected_players.join(kpis, "puuid", "left").fillna({"games": 0})


def write_modes(
    spark: SparkSession,
    data_dir: str,
    stored_until: str = STORED_UNTIL,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Report the result of writing the new batch in each mode, to missing and existing tables."""
    bronze = Inputs(spark, data_dir).bronze
    existing_rows = filter_fetched_before(bronze, stored_until)
    new_rows = filter_fetched_since(bronze, stored_until)
    work_dir = new_work_dir(spark, "write_modes")
    is_existing = F.col("fetched_at") < parse_timestamp_ntz(stored_until)

    def run_write_case(mode: str, target_state: str) -> DataFrame:
        target_path = f"{work_dir}/{mode}_{target_state}"
        rejected = False
        if target_state == "present":
            write_folder(existing_rows, target_path, options=options)
        try:
            write_folder(new_rows, target_path, mode, options=options)
        except FileExistsError:
            rejected = True
        return read_folder(spark, target_path, options=options).agg(
            F.lit(mode).alias("write_mode"),
            F.lit(target_state).alias("target_state"),
            F.lit(rejected).alias("refused"),
            F.count_if(is_existing).alias("old_rows"),
            F.count_if(~is_existing).alias("new_rows"),
        )

    cases = product(WRITE_MODES, ["missing", "present"])
    return union_by_name(
        run_concurrently(spark, *(partial(run_write_case, *case) for case in cases))
    )


def merge_insert_only(
    spark: SparkSession,
    data_dir: str,
    condition: MergeCondition = SAME_MATCH,
    stored_until: str = STORED_UNTIL,
) -> DataFrame:
    """Run an insert-only merge into bronze, skipping rows whose player-match key already exists."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "merge_insert_only")
    insert_new(lake.bronze, filter_fetched_before(bronze, stored_until), condition)
    insert_new(lake.bronze, filter_fetched_since(bronze, stored_until), condition)
    return lake.bronze.read().select(
        *PLAYER_MATCH_KEY, "gameCreation", "championName", "visionScore", "fetched_at"
    )


def merge_upsert(
    spark: SparkSession, data_dir: str, condition: MergeCondition = SAME_PLAYER
) -> DataFrame:
    """Upsert newly resolved profiles into the profile table without deleting any rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "merge_upsert")
    _, resolved_profiles = run_concurrently(
        spark,
        lambda: lake.profiles.write(inputs.profiles),
        lambda: materialize(resolve_profiles(inputs.roster, inputs.account_responses)),
    )
    upsert(lake.profiles, resolved_profiles, condition)
    return lake.profiles.read()


def upsert_conflicts(
    spark: SparkSession, data_dir: str, stored_until: str = STORED_UNTIL
) -> DataFrame:
    """Try to upsert refetched games into bronze and list the keys that make the merge ambiguous."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "upsert_conflicts")
    lake.bronze.write(filter_fetched_before(bronze, stored_until))
    refetched = filter_fetched_since(bronze, stored_until)
    try:
        upsert(lake.bronze, refetched, SAME_MATCH)
    except AmbiguousMergeError as exc:
        conflicts = exc.conflicts
    else:
        conflicts = refetched.selectExpr(*PLAYER_MATCH_KEY, "0L AS source_rows").filter(
            "false"
        )
    return describe_conflicts(conflicts, refetched, lake.bronze.read())


def new_rows_anti_join(
    spark: SparkSession, data_dir: str, condition: MergeCondition = SAME_GAME_BY_TIME
) -> DataFrame:
    """Find fetched participants missing from bronze, matching on start time instead of match ID."""
    inputs = Inputs(spark, data_dir)
    participants = materialize(seats(inputs.match_responses, ["puuid", "championName"]))
    new_rows = find_new_rows(participants, inputs.bronze, condition)
    return new_rows.select("matchId", "seat", "puuid", "championName", "gameCreation")
