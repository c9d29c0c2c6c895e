"""Top-N and latest-row selection per key, without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName, quoted


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the row number limit before the shuffle, so each partition emits at most
    ``n`` rows per key. This holds only up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1,000 by default); use ``Sequences`` for larger ``n``.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's row with the highest ``order_by``, plus ``aggregates`` of all its rows."""
    retained_cols = [name for name in df.columns if name not in aggregates]
    values = F.struct(*(quoted(name) for name in retained_cols if name not in keys))
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        F.max_by(values, F.struct(*map(quoted, order_by))).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in retained_cols
    ]
    return latest_df.selectExpr(*columns, *aggregates)
