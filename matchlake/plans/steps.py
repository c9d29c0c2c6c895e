"""Standalone versions of the scans, unions and joins that make up the larger jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.bronze.accounts import resolve_profiles
from matchlake.operators.joins import union_by_name
from matchlake.operators.merging import MergeCondition, upsert_rows
from matchlake.silver.loading import rebuild
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake
from matchlake.sources.workspace import materialize


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole bronze table with its declared schema."""
    return Inputs(spark, data_dir).bronze


def pruned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the two bronze columns needed for the high-water mark comparison."""
    return Inputs(spark, data_dir).bronze.select("puuid", "gameCreation")


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and players before and after building silver. A missing table reads as empty."""
    lake = Lake.scratch(spark, "scan_or_empty")
    snapshots = {"missing": lake.silver.read()}
    rebuild(lake, Inputs(spark, data_dir).bronze)
    snapshots["present"] = lake.silver.read()
    return union_by_name(
        games.agg(
            F.lit(state).alias("table_state"),
            F.count("*").alias("games"),
            F.count_distinct("puuid").alias("players"),
        )
        for state, games in snapshots.items()
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and newly resolved profiles by column name, as their schemas differ."""
    inputs = Inputs(spark, data_dir)
    resolved_profiles = resolve_profiles(inputs.roster, inputs.account_responses)
    return union_by_name([inputs.profiles, resolved_profiles])


def upsert_join(
    spark: SparkSession,
    data_dir: str,
    condition: MergeCondition = "source.puuid = target.puuid",
) -> DataFrame:
    """Preview the profile table after an upsert on a SQL merge condition, without writing it."""
    inputs = Inputs(spark, data_dir)
    resolved_profiles = materialize(
        resolve_profiles(inputs.roster, inputs.account_responses)
    )
    return upsert_rows(resolved_profiles, inputs.profiles, condition)
