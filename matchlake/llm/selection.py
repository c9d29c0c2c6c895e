"""Exact order statistics of a column, computed without a sort or shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative error of the quantile sketch for pivots. It affects the number of passes, not the result.
PIVOT_ERROR = 2e-4


def value_at_rank(
    df: DataFrame,
    column: str,
    count: int,
    rank: int,
    relative_error: float = PIVOT_ERROR,
) -> float:
    """Return the ``rank``-th smallest (1-based) of the ``count`` non-null doubles in ``column``.

    A quantile sketch picks pivots on both sides of the rank, and exact counts determine whether the
    value is a pivot or which interval contains it (Floyd and Rivest, 1975). The search repeats on
    that interval, which holds at most about ``6 * relative_error`` of the values, even with ties.
    """
    if not 1 <= rank <= count:
        raise ValueError(f"rank must be from 1 to {count}, not {rank}")
    value = F.col(column)
    while True:
        probabilities = np.clip(
            (rank - 0.5) / count + relative_error * np.array([-2, 0, 2]), 0, 1
        )
        pivots = sorted(
            set(df.approxQuantile(column, probabilities.tolist(), relative_error))
        )
        # Odd buckets hold values equal to a pivot; even buckets hold the intervals around them.
        bucket = sum(
            (value >= pivot).cast("int") + (value > pivot).cast("int")
            for pivot in pivots
        )
        sizes = df.agg(
            *(F.count_if(bucket == k) for k in range(2 * len(pivots) + 1))
        ).first()
        target_bucket = int(np.searchsorted(np.cumsum(list(sizes)), rank))
        if target_bucket % 2:
            return pivots[target_bucket // 2]
        df = df.filter(bucket == target_bucket)
        count = sizes[target_bucket]
        rank = rank - sum(sizes[:target_bucket])
