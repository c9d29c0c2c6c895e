"""Auditing for silver loads: pending rows, rows added per load and late-arriving games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import epoch_to_timestamp, local_time
from matchlake.gold.history import get_latest_games
from matchlake.operators.joins import CountedSide, Lookup, lookup_join
from matchlake.operators.sequences import Sequences
from matchlake.silver.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    has_valid_counters,
    has_usable_lane,
    is_ranked,
    select_typed_games,
)
from matchlake.silver.loading import get_high_water_marks, is_pending, load
from matchlake.sources.lake import Lake
from matchlake.sources.table import LoadResult, Table
from matchlake.sources.workspace import materialize


def pending_check(
    bronze: DataFrame,
    silver: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    player_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each bronze player's row count per layer, high-water mark and pending row count.

    Pass ``player_counts`` (the row ``count`` per ``puuid`` in ``bronze``) to scan bronze only once.
    """
    start_times = bronze.select("puuid", "gameCreation")
    high_water_marks = get_high_water_marks(silver)
    if player_counts is None:
        joined = lookup_join(start_times, high_water_marks, ["puuid"], "left")
    else:
        joined = CountedSide(start_times, ["puuid"], player_counts).join(
            Lookup.of(high_water_marks), "left"
        )
    return (
        joined.groupBy("puuid", "silver_rows", "high_water")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(is_pending()).alias("pending_rows"),
        )
        .select(
            "puuid",
            "bronze_rows",
            F.zeroifnull("silver_rows").alias("silver_rows"),
            "high_water",
            local_time("high_water", rules.zone).alias("high_water_local"),
            "pending_rows",
            (F.col("pending_rows") > 0).alias("has_pending"),
        )
    )


def rows_added(table: Table, load_result: LoadResult, count_col: str) -> DataFrame:
    """Count the rows per player, as ``count_col``, in the load just written to ``table``."""
    return (
        table.rows_of(load_result).groupBy("puuid").agg(F.count("*").alias(count_col))
    )


def load_preview(
    silver: Table, load_result: LoadResult, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's latest games in a load and prior high-water mark (``mark_local``)."""
    high_water_marks = get_high_water_marks(silver.rows_before(load_result))
    local_marks = high_water_marks.select(
        "puuid", local_time("high_water", rules.zone).alias("mark_local")
    )
    return local_marks.join(
        get_latest_games(silver.rows_of(load_result)), "puuid", "right"
    )


def run_audited_load(
    lake: Lake,
    bronze: DataFrame,
    audit_log: Table,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadResult:
    """Run one ``load`` and append each player's existing, pending and added counts to ``audit_log``.

    Silver records which audit entry its load belongs to. If the job fails before writing that
    entry, rerunning it on the same ``bronze`` writes the missing entry.
    """
    load_number = audit_log.state().last_load + 1
    silver_state = lake.silver.state()
    # An empty silver table has no high-water marks to join, so skip the per-player aggregation.
    player_counts, clean_player_stats = (
        _summarize_players(bronze, rules) if silver_state.rows else (None, None)
    )
    load_result = load(
        lake, bronze, rules, {"audit": load_number}, players=clean_player_stats
    )
    if silver_state.progress.get("audit") == load_number and not load_result.rows_added:
        added_count = lake.silver.read(after_load=silver_state.last_load - 1).count()
        load_result = LoadResult(
            silver_state.last_load, silver_state.rows - added_count, added_count
        )
    pending_counts = pending_check(
        bronze, lake.silver.rows_before(load_result), rules, player_counts
    )
    audit_log.append(
        pending_counts.join(
            rows_added(lake.silver, load_result, "rows_added"), "puuid", "left"
        ).select(
            F.lit(load_number).alias("load_number"),
            "puuid",
            F.col("silver_rows").alias("rows_before"),
            F.col("pending_rows").alias("rows_pending"),
            F.zeroifnull("rows_added").alias("rows_added"),
        )
    )
    return load_result


def late_arrivals(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count clean games by arrival delay, in UTC days from game start to first fetch.

    A game is ``overtaken`` if it arrived out of order, after a newer game of the same player. A
    ``load`` between the two fetches would advance the high-water mark past it, so that it would
    need a ``backfill``.
    """
    first_fetches = (
        select_typed_games(bronze, rules, "fetched_at")
        .groupBy("puuid", "gameCreation")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    game_date = epoch_to_timestamp("gameCreation").cast("date")
    return (
        Sequences.of(first_fetches, ["puuid"], ["fetched_at", "gameCreation"])
        .greatest_before(newest_so_far="gameCreation")
        .rows.groupBy(
            F.datediff(F.col("fetched_at").cast("date"), game_date).alias("days_late")
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("newest_so_far") > F.col("gameCreation")).alias(
                "overtaken"
            ),
        )
    )


def _summarize_players(
    bronze: DataFrame, rules: CleaningRules
) -> tuple[DataFrame, DataFrame]:
    """Compute two per-player summaries in a single scan.

    The first has total row counts; the second has the count and earliest start time of clean rows.
    """
    is_clean = is_ranked(rules) & has_usable_lane(rules) & has_valid_counters()
    player_stats = materialize(
        bronze.select("puuid", "gameCreation", is_clean.alias("is_clean"))
        .groupBy("puuid")
        .agg(
            F.count("*").alias("count"),
            F.count_if("is_clean").alias("games"),
            F.expr("min(gameCreation) FILTER (WHERE is_clean) AS gameCreation"),
        )
    )
    clean_player_stats = player_stats.filter("games > 0").selectExpr(
        "puuid", "games AS count", "gameCreation"
    )
    return player_stats.select("puuid", "count"), clean_player_stats
