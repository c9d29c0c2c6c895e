"""Silver jobs over a directory of input tables. Jobs that write use a new scratch lake."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.accounts import get_most_requested_account
from matchlake.bronze.fetches import (
    Cutoffs,
    iter_incremental_batches,
    filter_fetched_before,
)
from matchlake.functions.clock import month_of
from matchlake.operators import casting
from matchlake.operators.joins import lookup_join, union_by_name
from matchlake.schemas import COUNTERS, SILVER
from matchlake.silver import audit, cleaning, loading
from matchlake.sources.folders import read_folder, write_folder
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.sources.workspace import run_concurrently, new_work_dir

# Default cutoffs for jobs that replay history: two historical runs, then one over all data.
LOAD_CUTOFFS = ("2024-03-01", "2024-05-01", None)


def ranked_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the input bronze table into silver rows without writing them."""
    return cleaning.clean(Inputs(spark, data_dir).bronze)


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from all of bronze, quarantine bad counters, and read silver back."""
    lake = Lake.scratch(spark, "silver_matches")
    loading.rebuild(lake, Inputs(spark, data_dir).bronze)
    return lake.silver.read()


def incremental_silver(
    spark: SparkSession, data_dir: str, cuts: Cutoffs = LOAD_CUTOFFS
) -> DataFrame:
    """Load silver incrementally, appending only games above each player's high-water mark."""
    return _replay_loads(spark, data_dir, cuts).silver.read()


def load_audit(
    spark: SparkSession, data_dir: str, cuts: Cutoffs = (*LOAD_CUTOFFS, None)
) -> DataFrame:
    """Log existing, pending and added row counts per run and player. The last run is a rerun."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "load_audit")
    audit_log = lake.table("silver/load_audit")
    for cutoff in cuts:
        audit.run_audited_load(lake, filter_fetched_before(bronze, cutoff), audit_log)
    return audit_log.read()


def gated_load(
    spark: SparkSession, data_dir: str, cuts: Cutoffs = (*LOAD_CUTOFFS, None)
) -> DataFrame:
    """Report each player's high-water mark and latest new games per run, flagging skipped runs."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "gated_load")

    def run_load(load_number: int, cutoff: str | None) -> DataFrame:
        load_result = loading.load(
            lake, filter_fetched_before(bronze, cutoff), number=load_number
        )
        preview = audit.load_preview(lake.silver, load_result)
        if not load_result.rows_added:
            preview = union_by_name([preview, spark.range(1).drop("id")])
        skipped = F.lit(not load_result.rows_added).alias("skipped")
        return preview.select(F.lit(load_number).alias("load_number"), skipped, "*")

    return union_by_name(
        run_load(load_number, cutoff) for load_number, cutoff in enumerate(cuts, 1)
    )


def silver_backfill(
    spark: SparkSession, data_dir: str, cuts: Cutoffs = LOAD_CUTOFFS
) -> DataFrame:
    """Backfill skipped late-arriving games and report each one's lag behind the high-water mark."""
    lake = _replay_loads(spark, data_dir, cuts)
    high_water_marks = loading.get_high_water_marks(lake.silver.read())
    load_result = loading.backfill(lake, Inputs(spark, data_dir).bronze)
    backfilled = lookup_join(
        lake.silver.rows_of(load_result), high_water_marks, ["puuid"], "left"
    )
    lag_ms = F.try_subtract("high_water", "gameCreation")
    return backfilled.select(*SILVER.names, lag_ms.alias("behind_ms"))


def pending_check(
    spark: SparkSession, data_dir: str, last_run: str = "2024-05-01"
) -> DataFrame:
    """Report each player's high-water mark and pending rows for silver built at ``last_run``."""
    bronze = Inputs(spark, data_dir).bronze
    return audit.pending_check(
        bronze, cleaning.clean(filter_fetched_before(bronze, last_run))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept and dropped bronze rows per fetch date, with one reason for each dropped row."""
    return cleaning.cleaning_funnel(Inputs(spark, data_dir).bronze)


def bad_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranked rows a load would quarantine, with the counters that failed validation."""
    rejected = cleaning.find_bad_counter_rows(Inputs(spark, data_dir).bronze)
    return rejected.select("puuid", "matchId", "fetched_at", "bad_counters")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order game counts to help schedule backfills."""
    return audit.late_arrivals(Inputs(spark, data_dir).bronze)


def cast_columns(
    spark: SparkSession, data_dir: str, types: Mapping[str, str] = cleaning.NARROW_TYPES
) -> DataFrame:
    """Downcast the counters to ``types``. Values that overflow become null and are counted."""
    counters = Inputs(spark, data_dir).bronze.select(
        "puuid", "matchId", "fetched_at", *COUNTERS
    )
    return casting.cast_columns(counters, types, count_losses_as="overflows")


def partitioned_write(
    spark: SparkSession,
    data_dir: str,
    partition_by: str | Sequence[str] = ("game_month", "lane"),
) -> DataFrame:
    """Write silver in partitions that readers can prune, and aggregate it by month and lane."""
    games = ranked_games(spark, data_dir).withColumn(
        "game_month", month_of("fecha_local")
    )
    path = new_work_dir(spark, "partitioned_write")
    write_folder(games, path, partition_by=partition_by)
    return (
        read_folder(spark, path, games.schema)
        .groupBy("game_month", "lane")
        .agg(
            F.count("*").alias("games"),
            F.count_distinct("puuid").alias("players"),
            F.sum("kills").alias("total_kills"),
        )
    )


def player_scan(
    spark: SparkSession, data_dir: str, puuid: str | None = None
) -> DataFrame:
    """Read one player's games from the silver table. Defaults to the most requested account."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "player_scan")

    def resolve_puuids() -> list[str]:
        if puuid is not None:
            return [puuid]
        return list(
            get_most_requested_account(inputs.roster, inputs.account_responses).first()
            or ()
        )

    _, puuids = run_concurrently(
        spark, lambda: loading.rebuild(lake, inputs.bronze), resolve_puuids
    )
    return loading.read_player_games(lake.silver, *puuids)


def _replay_loads(spark: SparkSession, data_dir: str, cuts: Cutoffs) -> Lake:
    """Build a lake by running one load per cutoff.

    Each batch omits previously processed rows, since reloading them would be a no-op.
    """
    bronze = Inputs(spark, data_dir).bronze
    lake = Lake.scratch(spark, "incremental_silver")
    for batch in iter_incremental_batches(bronze, cuts):
        loading.load(lake, batch)
    return lake
