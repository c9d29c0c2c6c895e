"""K-means clustering of players by playstyle."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.schemas import STATS
from matchlake.sources.workspace import materialize_with, run_concurrently


def playstyle_clusters(
    games: DataFrame, styles: int = 5, min_games: int = 10, starts: int = 3
) -> DataFrame:
    """Assign a ``playstyle`` cluster to each player with at least ``min_games`` games.

    Runs k-means on standardised mean stats. It can converge to a poor local optimum, so it is run
    with ``starts`` different seeds and the model with the lowest cost is kept.
    """
    players, metrics = materialize_with(
        games.groupBy("puuid")
        .agg(F.count("*").alias("games"), *(F.avg(stat).alias(stat) for stat in STATS))
        .filter(F.col("games") >= min_games),
        points=F.approx_count_distinct(F.xxhash64(*STATS)),
        **{f"mean_{stat}": F.avg(stat) for stat in STATS},
        **{f"spread_{stat}": F.stddev_pop(stat) for stat in STATS},
    )
    # MLlib fails if the number of clusters exceeds the number of distinct points.
    styles = min(styles, metrics["points"])
    if styles < 2:
        return players.selectExpr("puuid", "games", "0 AS playstyle")

    def standardise(stat: str) -> Column:
        return (F.col(stat) - metrics[f"mean_{stat}"]) / (
            metrics[f"spread_{stat}"] or 1
        )

    feature_vector = array_to_vector(F.array(*map(standardise, STATS)))
    features_df = players.select("puuid", "games", feature_vector.alias("features"))
    fit_tasks = [
        partial(
            KMeans(k=styles, seed=seed, tol=0.01, predictionCol="playstyle").fit,
            features_df,
        )
        for seed in range(starts)
    ]
    models = run_concurrently(games.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
