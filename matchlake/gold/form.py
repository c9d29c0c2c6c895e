"""Incrementally update each player's KPIs without rescanning their history.

Each player's row stores running totals and their latest games alongside the metrics. New games are
added to the totals and ranked against the stored games, so the cost of an update is independent of
the history's length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchlake.gold.figures import (
    RECENCY_COLUMNS,
    RECENT_GAMES,
    SUM_EXPRESSIONS,
    metrics_with_deltas,
    newest_first,
    rollup_aggregates,
    terms,
    total_aggregates,
)
from matchlake.operators.joins import lookup_join, union_by_name
from matchlake.operators.ranking import top_n_per_key
from matchlake.schemas import (
    DOUBLE,
    KPI_COLUMNS,
    INT,
    LONG,
    SILVER,
    STRING,
    extend_schema,
    make_struct,
)
from matchlake.sources.lake import Lake
from matchlake.sources.merges import KeyedTable
from matchlake.sources.table import LOAD_ID, LoadResult

PLAYER_FORM_SCHEMA = make_struct(
    puuid=STRING,
    **dict.fromkeys(SUM_EXPRESSIONS, LONG),
    **dict.fromkeys(KPI_COLUMNS, DOUBLE),
    newest_games=ArrayType(StructType([SILVER[name] for name in RECENCY_COLUMNS])),
)


def update_form(
    stored_form: DataFrame, new_games: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return ``stored_form`` updated with ``new_games``, which must not already be counted in it.

    ``aggregates`` are computed over each player's new games and appended as extra columns.
    """
    overall_totals = (
        union_by_name(
            [
                new_games.withColumns(terms()),
                stored_form.select("puuid", *SUM_EXPRESSIONS),
            ]
        )
        .groupBy("puuid")
        .agg(
            *rollup_aggregates(),
            *(column.alias(name) for name, column in aggregates.items()),
        )
    )
    stored_games = stored_form.select("puuid", F.inline("newest_games"))
    candidates = stored_games.unionByName(new_games.select(stored_games.columns))
    recent_totals = (
        top_n_per_key(
            candidates, ["puuid"], newest_first(), RECENT_GAMES, "recency_rank"
        )
        .groupBy("puuid")
        .agg(
            *total_aggregates("recent_"),
            F.collect_list(F.struct(*RECENCY_COLUMNS)).alias("newest_games"),
        )
    )
    return overall_totals.join(recent_totals, "puuid").select(
        "puuid", *SUM_EXPRESSIONS, *metrics_with_deltas(), "newest_games", *aggregates
    )


def get_kpi_table(lake: Lake) -> KeyedTable:
    """Return the KPI table maintained by ``refresh_kpis``."""
    schema = extend_schema(PLAYER_FORM_SCHEMA, refreshed_in=INT)
    return KeyedTable(lake.table("gold/maintained_kpis", schema), ["puuid"])


def refresh_kpis(lake: Lake) -> LoadResult:
    """Upsert KPIs for only the players affected by silver loads since the last refresh.

    ``refreshed_in`` is the last load that changed the player. The KPI table tracks which loads it
    has processed, so if the job stops between a load and its refresh, the next refresh catches up.
    """
    kpi_table = get_kpi_table(lake)
    silver_state = lake.silver.state()
    kpi_state = kpi_table.table.state()
    last_processed_load = kpi_state.progress.get("silver", -1)
    progress = {"silver": silver_state.last_load}
    if last_processed_load == silver_state.last_load:
        return LoadResult(kpi_state.last_load + 1, kpi_state.rows, 0)
    new_games = lake.silver.read(
        after_load=last_processed_load, with_load_id=True, state=silver_state
    )
    if last_processed_load in silver_state.loads:
        return kpi_table.upsert(
            _refresh_form(kpi_table.read(only=new_games.select("puuid")), new_games),
            progress,
        )
    # Full refresh: silver is new or has been rewritten, so new_games holds the entire table.
    return kpi_table.upsert(
        _refresh_form(kpi_table.read().limit(0), new_games),
        progress,
        dropping=kpi_table.read(),
    )


def recompute_player_kpis(lake: Lake, players: DataFrame) -> LoadResult:
    """Recompute the KPIs for ``players`` after a silver rewrite that affected only them."""
    kpi_table = get_kpi_table(lake)
    silver_state = lake.silver.state()
    games = lake.silver.read(with_load_id=True, state=silver_state)
    player_games = lookup_join(games, players, ["puuid"], "left_semi")
    progress = {"silver": silver_state.last_load}
    return kpi_table.upsert(
        _refresh_form(kpi_table.read().limit(0), player_games),
        progress,
        dropping=players,
    )


def _refresh_form(stored_form: DataFrame, new_games: DataFrame) -> DataFrame:
    return update_form(stored_form, new_games, refreshed_in=F.max(LOAD_ID))
