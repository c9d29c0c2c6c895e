"""NumPy sparse matrices for use inside tasks, and distributed vector sums over a DataFrame."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SparseRows:
    """A batch's ``slots`` (indices) and ``amounts`` (values) arrays in coordinate (COO) format."""

    count: int
    row: np.ndarray
    slot: np.ndarray
    amount: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Convert an Arrow batch without creating a Python object per element."""
        col_indices = batch["slots"]
        row_indices = np.repeat(
            np.arange(len(col_indices)), col_indices.value_lengths().to_numpy()
        )
        values = batch["amounts"].flatten().to_numpy().astype(float)
        return cls(
            len(col_indices), row_indices, col_indices.flatten().to_numpy(), values
        )

    def dense(self, num_cols: int) -> np.ndarray:
        """Return the first ``num_cols`` columns as a dense matrix."""
        matrix = np.zeros((self.count, num_cols))
        in_bounds = self.slot < num_cols
        matrix[self.row[in_bounds], self.slot[in_bounds]] = self.amount[in_bounds]
        return matrix


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, a vector of length ``size``, over all Arrow batches of ``df``.

    Spark adds the partial sums element-wise, so only one vector is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum((batch_fn(batch) for batch in batches), np.zeros(size))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "part": partial_sum[indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, part double")
    indices, sums = partial_sums_df.groupBy("cell").sum("part").toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = sums.to_numpy()
    return total
