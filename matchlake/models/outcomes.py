"""Win probability and player churn models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import parse_timestamp_ntz
from matchlake.gold.figures import RECENT_GAMES, oldest_first
from matchlake.gold.history import build_player_histories, moving_sum
from matchlake.operators.regression import fit_probability
from matchlake.schemas import STATS
from matchlake.sources.workspace import materialize

# Too small to matter on real data, but keeps the weights finite if the classes are separable.
_L2_PENALTY = 0.01


def win_model(games: DataFrame, train_before: str) -> DataFrame:
    """Train on game stats before ``train_before`` and predict ``win_probability`` for the rest."""
    columns = ["puuid", "gameCreation", *STATS, "win"]
    is_training = F.col("fecha_local") < parse_timestamp_ntz(train_before)
    game_stats = materialize(games.select(*columns, is_training.alias("is_earlier")))
    probability = fit_probability(
        game_stats.filter("is_earlier"), STATS, "win", F.lit(1), _L2_PENALTY
    )
    return game_stats.filter("NOT is_earlier").select(
        *columns, probability.alias("win_probability")
    )


def next_game_model(games: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Predict each player's next-game win probability from their overall and recent win rates.

    Every game after a player's first ``recent_games`` is a training example, with the win rates
    before that game as features. Examples with identical features are aggregated before fitting.
    """
    win_flag = F.col("win").cast("int")
    rolling_stats = materialize(
        build_player_histories(games, oldest_first())
        .looking_back(
            recent_games,
            recent_wins=moving_sum(win_flag, 1 - recent_games, 0),
            recent_wins_before=moving_sum(win_flag, -recent_games, -1),
        )
        .running_sums(games=F.lit(1), wins=win_flag)
        .rows.filter(F.col("games") >= recent_games)
        .select("puuid", "win", "games", "wins", "recent_wins", "recent_wins_before")
    )
    training_df = (
        rolling_stats.filter(F.col("games") > recent_games)
        .groupBy(
            (F.col("games") - 1).alias("games"),
            (F.col("wins") - win_flag).alias("wins"),
            F.col("recent_wins_before").alias("recent_wins"),
        )
        .agg(F.count_if("win").alias("won_next"), F.count("*").alias("cases"))
    )
    features = [F.col("wins") / F.col("games"), F.col("recent_wins") / recent_games]
    probability = fit_probability(
        training_df, features, "won_next", "cases", penalty=1.0
    )
    latest_stats = rolling_stats.groupBy("puuid").agg(
        F.max("games").alias("games"),
        F.max("wins").alias("wins"),
        F.max_by("recent_wins", "games").alias("recent_wins"),
    )
    return latest_stats.select(
        "puuid", "games", probability.alias("next_win_probability")
    )


def lapse_model(games: DataFrame, today: str, window_days: int = 28) -> DataFrame:
    """Predict each active player's probability of not playing in the next ``window_days``.

    A player is active if they played in the ``window_days`` before ``today``. The model is trained
    one window earlier, where the labels are known. Games on or after ``today`` are ignored.
    """
    game_date = F.col("fecha_local").cast("date")
    age = F.col("age")
    activity = materialize(
        games.select(
            "puuid", F.datediff(F.lit(today).cast("date"), game_date).alias("age")
        )
        .filter(age.between(1, 2 * window_days))
        .groupBy("puuid")
        .agg(
            F.count_if(age <= window_days).alias("recent_games"),
            F.min(age).alias("idle_days"),
            F.count_if(age > window_days).alias("earlier_games"),
            F.min(F.when(age > window_days, age - window_days)).alias(
                "earlier_idle_days"
            ),
        )
    )
    features = ["recent_games", "idle_days"]
    training_df = (
        activity.filter("earlier_games > 0")
        .groupBy("earlier_games", "earlier_idle_days")
        .agg(F.count_if(F.col("recent_games") == 0), F.count("*"))
        .toDF(*features, "lapsed", "players")
    )
    probability = fit_probability(
        training_df, features, "lapsed", "players", _L2_PENALTY
    )
    active_players = activity.filter("recent_games > 0")
    return active_players.select(
        "puuid", *features, probability.alias("lapse_probability")
    )
