"""Gold job that reads the silver table and writes the report tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.gold.champions import champion_pool, pool_shares, with_display_labels
from matchlake.gold.kpis import kpi_cards, player_kpis
from matchlake.schemas import KPI_COLUMNS
from matchlake.sources.lake import Lake
from matchlake.sources.workspace import materialize, run_concurrently


def analyse(lake: Lake) -> DataFrame:
    """Rebuild all report tables from the silver table and return the per-player report.

    A missing silver table is treated as empty, so every known player is then reported without data.
    """
    games = lake.silver.read()
    _, pool = run_concurrently(
        lake.spark,
        lambda: lake.player_kpis.write(player_kpis(games)),
        lambda: materialize(champion_pool(games)),
    )
    kpis = lake.player_kpis.read()
    run_concurrently(
        lake.spark,
        lambda: lake.player_report.write(
            player_report(lake.profiles.read(), kpis, pool)
        ),
        lambda: lake.kpi_cards.write(kpi_cards(kpis)),
        lambda: lake.champion_pool.write(with_display_labels(pool)),
        lambda: lake.pool_shares.write(pool_shares(pool)),
    )
    return lake.player_report.read()


def player_report(profiles: DataFrame, kpis: DataFrame, pool: DataFrame) -> DataFrame:
    """Return one row per player with a profile or games. ``has_data`` flags those with games."""
    profile_ids = profiles.select("puuid").dropna().distinct()
    pool_summary = pool.groupBy("puuid").agg(
        F.count("*").alias("champions"),
        F.min_by("championName", "pool_rank").alias("top_champion"),
    )
    return (
        kpis.join(pool_summary, "puuid", "left")
        .join(profile_ids, "puuid", "full")
        .selectExpr(
            "puuid",
            "games IS NOT NULL AS has_data",
            "coalesce(games, 0) AS games",
            *KPI_COLUMNS,
            "coalesce(champions, 0) AS champions",
            "top_champion",
        )
    )
