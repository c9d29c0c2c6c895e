"""Selection by rank returns the same value as a full sort."""

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.selection import PIVOT_ERROR, value_at_rank

VALUES = [
    *np.random.default_rng(0).normal(size=2000).tolist(),
    *[0.25] * 1000,
    0.0,
    -0.0,
]


@pytest.mark.parametrize("error", [PIVOT_ERROR, 0.02], ids=["fine", "coarse"])
def test_value_is_exact_with_ties_nulls_and_coarse_sketch(spark, error):
    df = spark.createDataFrame(pa.table({"key": [None, *VALUES, None]}))
    ranks = [1, 700, 1700, len(VALUES)]

    actual = [value_at_rank(df, "key", len(VALUES), rank, error) for rank in ranks]
    assert actual == [sorted(VALUES)[rank - 1] for rank in ranks]


@pytest.mark.parametrize("count, rank", [(0, 1), (3, 0), (3, 4)])
def test_rejects_out_of_range_rank(spark, count, rank):
    with pytest.raises(ValueError, match="rank"):
        value_at_rank(spark.range(count), "id", count, rank)
