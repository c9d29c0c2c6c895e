"""Detect possible account takeovers from changes in play behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.clock import week_of
from matchlake.operators.joins import union_by_name
from matchlake.operators.ranking import latest_per_key
from matchlake.sources.workspace import materialize

# Habits are compared by the distribution of games across champions or four-hour buckets.
_HABITS = {"pool": "upper(championName)", "hours": "hour(fecha_local) div 4"}

_SHIFTS = ("skill_shift", "pool_shift", "hours_shift")
_PLAYER_WEEK_KEYS = ["puuid", "changed_week"]


def suspicious_accounts(
    games: DataFrame,
    min_games: int = 10,
    threshold: float = 4.5,
    lone_threshold: float = 5.0,
) -> DataFrame:
    """Return each account's strongest weekly change point and flag it if suspicious.

    A week is a candidate if there are at least ``min_games`` games both before it and from it
    onward. The two periods are compared on skill (log KDA), champion pool and hours of play. Each
    ``_shift`` is in standard deviations under the null hypothesis of no change, and ``score`` is
    their Euclidean norm. ``is_suspicious`` is true if the score exceeds ``threshold`` and at least
    two shifts exceed half that threshold, or if any single shift exceeds ``lone_threshold``.
    """
    shifts = _candidate_change_points(_weekly_totals(games), min_games).select(
        *_PLAYER_WEEK_KEYS,
        F.col("earlier.games").cast("bigint").alias("games_before"),
        F.col("later.games").cast("bigint").alias("games_after"),
        _skill_shift().alias("skill_shift"),
        *(_habit_shift(habit).alias(f"{habit}_shift") for habit in _HABITS),
    )
    scored = shifts.withColumn(
        "score", F.sqrt(sum(F.col(name) ** 2 for name in _SHIFTS))
    )
    top_change_points = latest_per_key(scored, ["puuid"], ["score", "changed_week"])
    sorted_shifts = F.sort_array(F.array(*_SHIFTS), asc=False)
    has_multiple_shifts = (F.col("score") > threshold) & (
        sorted_shifts[1] > threshold / 2
    )
    return top_change_points.withColumn(
        "is_suspicious", has_multiple_shifts | (sorted_shifts[0] > lone_threshold)
    )


def _weekly_totals(games: DataFrame) -> DataFrame:
    skill = F.expr("log1p(greatest(kda, 0))")
    habit_cols = (F.expr(expr).alias(habit) for habit, expr in _HABITS.items())
    habit_totals = materialize(
        games.dropna(subset=["fecha_local"])
        .groupBy("puuid", week_of("fecha_local").alias("changed_week"), *habit_cols)
        .agg(
            F.count("*").cast("double").alias("games"),
            F.sum(skill).alias("skill"),
            F.sum(skill**2).alias("skill_squared"),
        )
    )
    terms = union_by_name(
        [
            habit_totals.drop(*_HABITS),
            *(_chi_squared_terms(habit_totals, name) for name in _HABITS),
        ]
    )
    return terms.groupBy(*_PLAYER_WEEK_KEYS).agg(
        *(F.sum(name).alias(name) for name in terms.columns[2:])
    )


def _chi_squared_terms(habit_totals: DataFrame, habit: str) -> DataFrame:
    """Compute weekly increments of the two sums needed for a habit's chi-squared statistic.

    One counts distinct categories. The other sums each category's squared cumulative game count
    divided by its total game count. This avoids cross joining change points with categories,
    whatever the cardinality.
    """
    category_window = Window.partitionBy("puuid", habit)
    games = F.col("games")
    cumulative_games = F.sum(games).over(category_window.orderBy("changed_week"))
    squares = (cumulative_games**2 - (cumulative_games - games) ** 2) / F.sum(
        games
    ).over(category_window)
    is_first_week = (cumulative_games == games).cast("int").alias(f"{habit}_values")
    weekly_counts = habit_totals.groupBy(*_PLAYER_WEEK_KEYS, habit).agg(
        F.sum(games).alias("games")
    )
    return weekly_counts.select(
        *_PLAYER_WEEK_KEYS, squares.alias(f"{habit}_squares"), is_first_week
    )


def _candidate_change_points(weekly_totals: DataFrame, min_games: int) -> DataFrame:
    """Return eligible weeks with totals before (``earlier``) and from that week on (``later``).

    The input has one row per player and week, so the number of weeks bounds each window partition.
    """
    metric_cols = weekly_totals.drop("puuid", "changed_week").columns
    player_window = Window.partitionBy("puuid").orderBy("changed_week")
    frames = {
        "earlier": player_window.rowsBetween(Window.unboundedPreceding, -1),
        "later": player_window.rowsBetween(0, Window.unboundedFollowing),
    }
    period_totals = {
        period: F.struct(*(F.sum(name).over(frame).alias(name) for name in metric_cols))
        for period, frame in frames.items()
    }
    is_eligible = (F.col("earlier.games") >= min_games) & (
        F.col("later.games") >= min_games
    )
    return weekly_totals.withColumns(period_totals).filter(is_eligible)


def _skill_shift() -> Column:
    """Return the absolute two-sample t statistic for skill before and after the change point."""
    squared_deviations = sum(
        F.expr(f"{period}.skill_squared - pow({period}.skill, 2) / {period}.games")
        for period in ("earlier", "later")
    )
    pooled_variance = F.greatest(squared_deviations, F.lit(1e-9)) / F.expr(
        "earlier.games + later.games - 2"
    )
    mean_diff = F.expr("later.skill / later.games - earlier.skill / earlier.games")
    return F.abs(mean_diff) / F.sqrt(
        pooled_variance * F.expr("1 / earlier.games + 1 / later.games")
    )


def _habit_shift(habit: str) -> Column:
    """Return a habit's chi-squared statistic across the change point as a non-negative z-score."""
    games_before = F.col("earlier.games")
    games_after = F.col("later.games")
    total = games_before + games_after
    chi_squared = (
        (total * F.col(f"earlier.{habit}_squares") - games_before**2)
        * total
        / games_before
        / games_after
    )
    dof = F.expr(f"earlier.{habit}_values + later.{habit}_values - 1")
    # Fisher's normal approximation to the chi-squared distribution.
    observed, expected = (
        F.sqrt(F.greatest(x, F.lit(0))) for x in (2 * chi_squared, 2 * dof - 1)
    )
    return F.greatest(observed - expected, F.lit(0))
