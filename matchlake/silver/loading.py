"""Silver table writes: full rebuilds, incremental loads and backfills.

Each load is a single atomic append and reads its high-water marks from the stored table, so an
interrupted job is safe to rerun.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import CountedSide, Lookup, lookup_join
from matchlake.silver.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    find_bad_counter_rows,
    select_typed_games,
    with_silver_columns,
)
from matchlake.sources.lake import Lake
from matchlake.sources.table import LoadResult, Progress, Table, compact_for_write
from matchlake.sources.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)


def rebuild(
    lake: Lake, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> LoadResult:
    """Overwrite silver with all clean games in ``bronze`` and quarantine rows with bad counters."""
    load_result, _ = run_concurrently(
        lake.spark,
        lambda: lake.silver.write(
            _prepare_for_write(select_typed_games(bronze, rules).distinct(), rules)
        ),
        lambda: lake.bad_counters.write(
            compact_for_write(find_bad_counter_rows(bronze, rules))
        ),
    )
    return load_result


def load(
    lake: Lake,
    bronze: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    progress: Progress | None = None,
    number: int = 1,
    players: DataFrame | None = None,
) -> LoadResult:
    """Append the new games in ``bronze`` to silver and quarantine its invalid rows.

    The result has silver's row counts before and after, and a load ID of at least ``number``. Rows
    processed by an earlier load can safely be omitted from ``bronze``, because the clean ones are
    already at or below their player's high-water mark.

    Pass ``players`` to reuse per-player aggregates of the clean rows; see ``filter_pending_rows``.
    """
    load_result, _ = run_concurrently(
        lake.spark,
        lambda: append_new_games(lake, bronze, rules, progress, number, players),
        lambda: quarantine_bad_rows(lake, bronze, rules, progress),
    )
    return load_result


def append_new_games(
    lake: Lake,
    bronze: DataFrame,
    rules: CleaningRules,
    progress: Progress | None,
    number: int = 1,
    players: DataFrame | None = None,
) -> LoadResult:
    """Append games newer than their player's latest stored game (the high-water mark).

    If there are none, silver is left unchanged. Late-arriving games at or below the high-water
    mark require a ``backfill``.
    """
    games = select_typed_games(bronze, rules)
    silver_state = lake.silver.state()
    if silver_state.rows:
        games = filter_pending_rows(
            games, lake.silver.read(state=silver_state), players
        )
    new_rows = _prepare_for_write(games.distinct(), rules)
    load_result = lake.silver.append(
        new_rows, progress, least_id=number, skip_empty=True
    )
    if not load_result.rows_added:
        logger.info("Nothing is new; silver still has %d rows", load_result.rows_stored)
    return load_result


def quarantine_bad_rows(
    lake: Lake, bronze: DataFrame, rules: CleaningRules, progress: Progress | None
) -> LoadResult:
    """Append rows with bad counters to the quarantine table, skipping those already there."""
    bad_rows = find_bad_counter_rows(bronze, rules)
    quarantine_state = lake.bad_counters.state()
    if quarantine_state.rows:
        join_keys = ["puuid", "matchId", "fetched_at"]
        existing_keys = (
            lake.bad_counters.read(state=quarantine_state).select(*join_keys).distinct()
        )
        # The join may read these few rows twice, so materialize them to avoid rescanning bronze.
        bad_rows = lookup_join(
            materialize(bad_rows), existing_keys, join_keys, "left_anti"
        )
    return lake.bad_counters.append(
        compact_for_write(bad_rows), progress, skip_empty=not progress
    )


def load_unprocessed_bronze(
    lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> LoadResult:
    """Run one ``load`` over only the bronze rows that no completed run has processed."""
    bronze_state = lake.bronze.state()
    targets = (lake.silver, lake.bad_counters)
    last_processed_load = min(
        table.state().progress.get("bronze", -1) for table in targets
    )
    unprocessed = lake.bronze.read(after_load=last_processed_load, state=bronze_state)
    return load(lake, unprocessed, rules, progress={"bronze": bronze_state.last_load})


def backfill(
    lake: Lake, bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> LoadResult:
    """Append games missing from silver, regardless of age, without updating existing ones.

    The tables are compared on keys only, so full rows are shuffled just for the few missing games.
    If silver is empty, every game is missing. Rows with a null player or start time are skipped.
    """
    join_keys = ["puuid", "gameCreation"]
    games = select_typed_games(bronze, rules).dropna(subset=join_keys)
    silver_state = lake.silver.state()
    if silver_state.rows:
        existing_keys = (
            lake.silver.read(state=silver_state).select(*join_keys).distinct()
        )
        missing_keys = (
            games.select(*join_keys)
            .distinct()
            .join(existing_keys, join_keys, "left_anti")
        )
        games = lookup_join(games, missing_keys, join_keys, "left_semi")
    return lake.silver.append(
        _prepare_for_write(games.distinct(), rules), skip_empty=True
    )


def range_partition_by_player(games: DataFrame) -> DataFrame:
    """Sort games so that each output file covers one range of players, latest games first.

    The range key includes the start time, so a high-volume player spans several normal-sized files.
    """
    return games.orderBy("puuid", F.desc("gameCreation"), "goldEarned")


def cluster_by_player(silver: Table) -> LoadResult:
    """Compact silver into a single load to co-locate each player's games."""
    return silver.write(range_partition_by_player(silver.read()))


def read_player_games(silver: Table, *puuids: str) -> DataFrame:
    """Read the given players' games. The scan skips files that cover other player ranges."""
    return silver.read().filter(F.col("puuid").isin(*puuids))


def get_high_water_marks(silver: DataFrame) -> DataFrame:
    """Return each player's max ``gameCreation`` (``high_water``) and row count (``silver_rows``)."""
    return silver.groupBy("puuid").agg(
        F.max("gameCreation").alias("high_water"), F.count("*").alias("silver_rows")
    )


def is_pending() -> Column:
    """Return whether a row is above its player's ``high_water`` mark, or the player has none."""
    return F.col("high_water").isNull() | (F.col("gameCreation") > F.col("high_water"))


def get_batch_high_water_marks(batch: DataFrame, silver: DataFrame) -> Lookup:
    """Return high-water marks for the players in ``batch``, excluding any before its oldest game.

    The batch's player and time ranges are pushed down to the scan to skip files outside them.
    """
    players = Lookup.of(
        batch.groupBy("puuid").agg(F.min("gameCreation").alias("oldest")),
        first=F.min("puuid"),
        last=F.max("puuid"),
        oldest=F.min("oldest"),
    )
    min_puuid, max_puuid, min_start_time = players.measures.values()
    in_range = F.col("puuid").between(min_puuid, max_puuid) & (
        F.col("gameCreation") >= min_start_time
    )
    high_water_marks = get_high_water_marks(
        players.thin_out(silver.filter(in_range), ["puuid"])
    )
    if not players.is_small:
        high_water_marks = high_water_marks.join(players.rows, "puuid", "left_semi")
    return players.same_size(high_water_marks.drop("silver_rows"))


def filter_pending_rows(
    bronze: DataFrame, silver: DataFrame, players: DataFrame | None = None
) -> DataFrame:
    """Return bronze rows above their player's high-water mark, or whose player has none.

    Pass ``players`` (the row ``count`` and minimum ``gameCreation`` per ``puuid`` in ``bronze``)
    to scan bronze only once.
    """
    if players is None:
        joined = get_batch_high_water_marks(bronze, silver).join_to(
            bronze, ["puuid"], "left"
        )
    else:
        joined = CountedSide(bronze, ["puuid"], players).join(
            get_batch_high_water_marks(players, silver), "left"
        )
    return joined.filter(is_pending()).drop("high_water")


def _prepare_for_write(games: DataFrame, rules: CleaningRules) -> DataFrame:
    return with_silver_columns(range_partition_by_player(games), rules)
