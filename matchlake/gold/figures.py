"""Metrics shared by all reports: win rate, KDA and mean vision score.

Each metric is a ratio of additive totals, so Spark can partially aggregate before a shuffle, and a
subset of games can be excluded by subtraction without a second pass.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.arithmetic import kda_ratio, percent

# Number of latest games that count towards a player's recent form.
RECENT_GAMES = 5

# SQL expression to sum over silver games for each total.
SUM_EXPRESSIONS = {
    "games": "1L",
    "wins": "bigint(win)",
    "takedowns": "bigint(kills) + assists",
    "total_deaths": "bigint(deaths)",
    "total_vision": "bigint(visionScore)",
}

# Includes every column the metrics read, so games that tie on all of these are interchangeable.
RECENCY_COLUMNS = ("gameCreation", "win", "kills", "deaths", "assists", "visionScore")


def terms() -> dict[str, Column]:
    """Return ``SUM_EXPRESSIONS`` as columns, keyed by total name."""
    return {name: F.expr(expr) for name, expr in SUM_EXPRESSIONS.items()}


def total_aggregates(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that compute all totals over silver games."""
    return [
        F.expr(f"sum({expr}) AS {prefix}{name}")
        for name, expr in SUM_EXPRESSIONS.items()
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated totals."""
    return [F.expr(f"sum({name}) AS {name}") for name in SUM_EXPRESSIONS]


def compute_metrics(get_total: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Return the metric expressions by name. ``get_total`` maps a total's name to its column."""
    return {
        "win_rate": percent(get_total("wins"), get_total("games")),
        "kda": kda_ratio(get_total("takedowns"), get_total("total_deaths")),
        "vision": F.try_divide(get_total("total_vision"), get_total("games")),
    }


def metric_columns() -> list[Column]:
    """Return the three metrics as aliased columns."""
    return [metric.alias(name) for name, metric in compute_metrics().items()]


def metrics_with_deltas() -> list[Column]:
    """Return each metric followed by its change due to the games in the ``recent_`` totals.

    The delta is the metric over all games minus the metric over the baseline of older games. It is
    null if there are no older games.
    """
    baseline = compute_metrics(lambda name: F.col(name) - F.col(f"recent_{name}"))
    has_baseline = F.expr("games > recent_games")
    columns = []
    for name, overall in compute_metrics().items():
        delta = F.when(has_baseline, overall - baseline[name])
        columns += [overall.alias(name), delta.alias(f"{name}_delta")]
    return columns


def newest_first() -> list[Column]:
    """Return the recency sort order: start time descending, then the result columns ascending."""
    start_time_col, *tiebreaker_cols = RECENCY_COLUMNS
    return [F.desc(start_time_col), *map(F.asc, tiebreaker_cols)]


def oldest_first() -> list[Column]:
    """Return the exact reverse of the ``newest_first`` sort order."""
    start_time_col, *tiebreaker_cols = RECENCY_COLUMNS
    return [F.asc(start_time_col), *map(F.desc, tiebreaker_cols)]
