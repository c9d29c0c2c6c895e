"""Distinct counts, quantiles and frequent items from sketches that merge across partitions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import LOCAL_TIMEZONE, local_time
from matchlake.functions.columns import ColumnOrName
from matchlake.functions.items import distinct_items, format_items
from matchlake.gold.champions import filter_known_champions
from matchlake.schemas import BUILD_SLOTS, STATS

# HyperLogLog with 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.1%.
_REGISTER_BITS = 13
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def champion_players(bronze: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct players per champion and queue."""
    return (
        bronze.dropna(subset=["championName", "queueId"])
        .groupBy("championName", "queueId")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.hll_sketch_estimate(_player_sketch()).alias("players"),
        )
    )


def daily_sketches(bronze: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Build one ``sketch`` of active players per ``local_date``, across all queues."""
    local_date = local_time("gameCreation", zone).cast("date").alias("local_date")
    return bronze.groupBy(local_date).agg(_player_sketch().alias("sketch"))


def estimate_distinct_players(
    sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Merge ``daily_sketches`` over a date range into one row of estimated distinct ``players``."""
    sketches_in_range = sketches.filter(
        F.col("local_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(_estimate_union("sketch").alias("players"))


def active_players(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct players for each date with games, and over its trailing ``days`` window."""
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("local_date", "age").alias("local_date"))
        .agg(
            _estimate_union(F.when(F.col("age") == 0, F.col("sketch"))).alias(
                "daily_players"
            ),
            _estimate_union("sketch").alias(f"players_{days}d"),
        )
        .filter("daily_players > 0")
    )


def stat_quantiles(games: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each stat per champion, with at most 0.1% rank error."""
    quantiles = [
        F.percentile_approx(stat, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(stat)
        for stat in STATS
    ]
    return (
        filter_known_champions(games)
        .groupBy("championName")
        .agg(F.count("*").alias("games"), *quantiles)
        .unpivot(["championName", "games"], list(STATS), "stat", "found")
        .withColumn("found", F.col("found").cast("array<bigint>"))
        .selectExpr(
            "championName",
            "stat",
            "games",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def popular_builds(games: DataFrame, error: float = 0.001) -> DataFrame:
    """Return every build with a frequency of at least ``2 * error``, and none below ``error``.

    A frequent-items sketch does this in bounded memory, so the many rare builds are never shuffled.
    With ``10 / error`` counters, its counts are off by at most ``0.35 * error`` of all games.
    """
    build = F.nullif(format_items(distinct_items(BUILD_SLOTS)), F.lit(""))
    k = math.ceil(1 / error)
    sketch = F.expr(f"approx_top_k_accumulate(build, {10 * k}) AS sketch")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {10 * k}), {k}) AS top"
    )
    return (
        games.select(
            build.alias("build"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(sketch, F.count("*").alias("total"))
        # Without a grouping key, Spark fails on partitions that hold no sketch.
        .groupBy(F.lit("all"))
        .agg(top_k, F.sum("total").alias("total"))
        .selectExpr("total", "inline(top) AS (build, games)")
        .filter(
            F.col("build").isNotNull()
            & (F.col("games") >= 1.5 * error * F.col("total"))
        )
        .drop("total")
    )


def _player_sketch() -> Column:
    # Hash the ID first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("puuid"), _REGISTER_BITS)


def _estimate_union(sketch: ColumnOrName) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
