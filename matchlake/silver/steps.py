"""Individual steps of the silver job, for debugging why a row was kept, changed or dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.fetches import filter_fetched_before
from matchlake.functions import arithmetic, clock
from matchlake.operators.joins import union_by_name
from matchlake.silver import cleaning, loading
from matchlake.sources.inputs import Inputs

_FETCH_KEYS = ("puuid", "matchId", "fetched_at")


def drop_junk_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out bronze rows with a placeholder lane. Null lanes are kept."""
    return (
        Inputs(spark, data_dir)
        .bronze.filter(cleaning.has_usable_lane())
        .select(*_FETCH_KEYS, "lane")
    )


def ranked_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze rows to ranked queues."""
    return (
        Inputs(spark, data_dir)
        .bronze.filter(cleaning.is_ranked())
        .select(*_FETCH_KEYS, "queueId")
    )


def newer_than(spark: SparkSession, data_dir: str, epoch_ms: int = 0) -> DataFrame:
    """Filter bronze rows to games started after ``epoch_ms`` (by default, any valid start time)."""
    bronze = Inputs(spark, data_dir).bronze
    return bronze.filter(F.col("gameCreation") > epoch_ms).select(
        *_FETCH_KEYS, "gameCreation"
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bronze row's start time to UTC wall-clock time."""
    return _derive_bronze_columns(
        spark, data_dir, started_utc=clock.epoch_to_timestamp("gameCreation")
    )


def local_time(
    spark: SparkSession, data_dir: str, zone: str = clock.LOCAL_TIMEZONE
) -> DataFrame:
    """Convert each bronze row's start time to local wall-clock time."""
    return _derive_bronze_columns(
        spark, data_dir, fecha_local=clock.local_time("gameCreation", zone)
    )


def zero_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bronze row's KDA denominator, treating zero deaths as one."""
    return _derive_bronze_columns(
        spark, data_dir, divisor=arithmetic.zero_guard("deaths")
    )


def match_kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bronze row's KDA."""
    return _derive_bronze_columns(
        spark, data_dir, kda=arithmetic.match_kda("kills", "deaths", "assists")
    )


def round_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bronze row's kill/death ratio, with the same rounding as the reports."""
    ratio = arithmetic.round_scaled(F.try_divide("kills", "deaths"), 2)
    return _derive_bronze_columns(spark, data_dir, kd_ratio=ratio)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid bronze rows to the silver schema, before deduplication."""
    return cleaning.with_silver_columns(
        cleaning.select_typed_games(Inputs(spark, data_dir).bronze)
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid bronze rows, before local time and KDA are added."""
    return cleaning.select_typed_games(Inputs(spark, data_dir).bronze).distinct()


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of each player's latest silver game.

    Deduplication is skipped because duplicates cannot change the maximum.
    """
    games = cleaning.select_typed_games(Inputs(spark, data_dir).bronze)
    return loading.get_high_water_marks(games).select("puuid", "high_water")


def high_water_join(
    spark: SparkSession, data_dir: str, last_run: str = "2024-05-01"
) -> DataFrame:
    """Return bronze rows above their player's silver high-water mark as of ``last_run``."""
    bronze = Inputs(spark, data_dir).bronze
    loaded_games = cleaning.select_typed_games(filter_fetched_before(bronze, last_run))
    return loading.filter_pending_rows(
        bronze.select(*_FETCH_KEYS, "gameCreation"), loaded_games
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per player in the bronze and silver layers."""
    bronze = Inputs(spark, data_dir).bronze
    layers = {"bronze": bronze, "silver": cleaning.clean(bronze)}
    return union_by_name(
        df.groupBy(F.lit(layer).alias("layer"), "puuid").agg(
            F.count("*").alias("row_count")
        )
        for layer, df in layers.items()
    )


def _derive_bronze_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .bronze.withColumns(columns)
        .select(*_FETCH_KEYS, *columns)
    )
