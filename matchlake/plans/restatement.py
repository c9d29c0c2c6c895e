"""Restatement of silver and its downstream KPIs from the latest fetch of every game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.fetches import get_latest_fetches
from matchlake.gold.form import recompute_player_kpis, refresh_kpis
from matchlake.schemas import COUNTERS, SILVER
from matchlake.silver.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    select_typed_games,
    with_silver_columns,
)
from matchlake.silver.loading import range_partition_by_player
from matchlake.sources.lake import Lake
from matchlake.sources.workspace import materialize, store_step

_GAME_COLUMNS = ("gameCreation", "queueId", "championName", "lane", "win", *COUNTERS)


def restate(
    lake: Lake, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile silver to exactly the latest fetches and recompute the affected players' KPIs.

    Loads are append-only, so silver can contain both the original and corrected versions of a game,
    or miss a late-arriving one. Returns ``rows_removed`` and ``rows_added`` per affected player. If
    the job fails between its two writes, the next KPI refresh detects that silver was rewritten
    and runs a full recompute.
    """
    refresh_kpis(lake)
    expected = with_silver_columns(
        select_typed_games(get_latest_fetches(bronze, _GAME_COLUMNS), rules), rules
    )
    version_counts, metrics = store_step(
        expected.withColumn("is_right", F.lit(True))
        .union(lake.silver.read().withColumn("is_right", F.lit(False)))
        .groupBy(*SILVER.names)
        .agg(
            F.expr("bigint(max(is_right)) AS wanted"),
            F.expr("count_if(NOT is_right) AS stored"),
        ),
        differing=F.expr("count_if(wanted != stored)"),
    )
    affected_players = materialize(
        version_counts.filter("wanted != stored")
        .groupBy("puuid")
        .agg(
            F.expr("sum(greatest(stored - wanted, 0)) AS rows_removed"),
            F.expr("sum(greatest(wanted - stored, 0)) AS rows_added"),
        )
    )
    if metrics["differing"]:
        lake.silver.write(
            range_partition_by_player(
                version_counts.filter("wanted = 1").select(*SILVER.names)
            )
        )
        recompute_player_kpis(lake, affected_players.select("puuid"))
    return affected_players
