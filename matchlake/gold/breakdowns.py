"""Metric breakdowns by lane, hour of week, month and cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import percent
from matchlake.functions.clock import month_of, week_of
from matchlake.gold.figures import metric_columns, rollup_aggregates, total_aggregates


def lane_performance(games: DataFrame) -> DataFrame:
    """Compute metrics per player and lane; ``is_main`` flags the most played non-null lane."""
    mean_cols = {
        "mean_damage": "totalDamageDealtToChampions",
        "mean_gold": "goldEarned",
        "mean_minions": "totalMinionsKilled",
    }
    lane_stats = games.groupBy("puuid", "lane").agg(
        *total_aggregates(),
        *(
            F.expr(f"sum({stat}) / count(*) AS {name}")
            for name, stat in mean_cols.items()
        ),
    )
    has_lane = F.col("lane").isNotNull()
    rank_window = Window.partitionBy("puuid").orderBy(
        has_lane.desc(), F.desc("games"), "lane"
    )
    is_main = (has_lane & (F.row_number().over(rank_window) == 1)).alias("is_main")
    return lane_stats.select(
        "puuid", "lane", "games", *metric_columns(), *mean_cols, is_main
    )


def local_hour_performance(games: DataFrame) -> DataFrame:
    """Compute games, players and win rate for all 168 hours of the local week (Monday = 1)."""
    hourly_stats = games.groupBy(
        (F.weekday(F.col("fecha_local").cast("date")) + 1).alias("local_weekday"),
        F.hour("fecha_local").alias("local_hour"),
    ).agg(
        F.count("*").alias("games"),
        F.count_distinct("puuid").alias("players"),
        percent(F.count_if("win"), F.count("*")).alias("win_rate"),
    )
    hour_spine = games.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS local_weekday", "int(id % 24) AS local_hour"
    )
    return hour_spine.join(hourly_stats, hour_spine.columns, "left").fillna(
        {"games": 0, "players": 0}
    )


def performance_cube(games: DataFrame) -> DataFrame:
    """Compute metrics for every combination of champion, lane and month, with all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions (champion = 4, lane = 2, month = 1),
    which distinguishes subtotal nulls from nulls in the data.

    ``DataFrame.cube`` would shuffle eight copies of its input to count distinct players. This
    repartitions the totals by player first, so the copies are counted within each partition.
    """
    dimension_bits = {"championName": 4, "lane": 2, "game_month": 1}
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        games.withColumn("game_month", month_of("fecha_local"))
        .groupBy("puuid", *dimension_bits)
        .agg(*total_aggregates())
        .repartition("puuid")
        .withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(dimension_bits)))))
        )
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimension_bits)
        .agg(F.count_distinct("puuid").alias("players"), *rollup_aggregates())
        .select("rolled_up", *dimension_bits, "players", "games", *metric_columns())
    )


def player_retention(games: DataFrame) -> DataFrame:
    """Compute weekly retention, with players grouped into cohorts by their first active week.

    Both windows have one row per week in each partition, so the date range bounds partition size.
    """
    player_weeks = games.select(
        "puuid", week_of("fecha_local").alias("week")
    ).distinct()
    player_window = Window.partitionBy("puuid")
    cohort_window = Window.partitionBy("cohort_week")
    return (
        player_weeks.withColumn("cohort_week", F.min("week").over(player_window))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_later"),
        )
        .agg(F.count("*").alias("active_players"))
        .withColumn("cohort_players", F.max("active_players").over(cohort_window))
        .withColumn("retention", F.col("active_players") / F.col("cohort_players"))
    )
