"""Skew-resistant running aggregates and lookback windows over each key's ordered rows.

A window partitioned by key sends all of a key's rows to a single task. Instead, this module sorts
rows by key and ordering columns and splits them into blocks of roughly equal size, so a hot key
spans many blocks. Windows run within each block, and only small summaries cross block boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName
from matchlake.operators.joins import SPLITS_PER_PARTITION
from matchlake.operators.ranking import top_n_per_key
from matchlake.sources.workspace import materialize_with, get_shuffle_partitions

_BLOCK = "_block"
_POSITION = "_place"
_CONSTANT_KEY = "_only_key"


@dataclass(frozen=True)
class Sequences:
    """One ordered sequence of rows per key, split into blocks. Keys must not be null."""

    _blocks: DataFrame
    _keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> "Sequences":
        """Sort each key's rows by ``order_by``. Without keys, all rows form one sequence.

        The sorted rows are materialized because range partitioning samples its bounds, so
        recomputing the sort would produce different blocks.
        """
        sorted_df = df.orderBy(*keys, *order_by).withColumn(
            _POSITION, F.monotonically_increasing_id()
        )
        if not keys:
            # Avoid Spark's single-partition window warning; only block summaries go to one task.
            sorted_df = sorted_df.withColumn(_CONSTANT_KEY, F.lit(0))
            keys = [_CONSTANT_KEY]
        materialized_df, metrics = materialize_with(sorted_df, rows=F.count("*"))
        num_blocks = SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        block_size = max(math.ceil(metrics["rows"] / num_blocks), 1)
        return cls(
            materialized_df.withColumn(_BLOCK, F.expr(f"{_POSITION} div {block_size}")),
            tuple(keys),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding internal columns."""
        return self._blocks.drop(_BLOCK, _POSITION, _CONSTANT_KEY)

    def numbered(self, output_col: str) -> "Sequences":
        """Add a 1-based row number within each sequence."""
        return self.running_sums(**{output_col: F.lit(1)})

    def running_sums(self, **terms: ColumnOrName) -> "Sequences":
        """Add the running sum of each term, including the current row. Terms must not be null."""
        return self._running(
            terms, F.sum, lambda local, carry: local + F.zeroifnull(carry), 0
        )

    def greatest_before(self, **terms: ColumnOrName) -> "Sequences":
        """Add the running maximum of each term, excluding the current row."""
        return self._running(terms, F.max, F.greatest, -1)

    def least_before(self, **terms: ColumnOrName) -> "Sequences":
        """Add the running minimum of each term, excluding the current row."""
        return self._running(terms, F.min, F.least, -1)

    def looking_back(
        self, lookback: int, **window_fns: Callable[[WindowSpec], Column]
    ) -> "Sequences":
        """Add window columns, such as lags or moving sums, over up to ``lookback`` preceding rows.

        Each block is temporarily padded with the preceding rows while the window is evaluated.
        """
        tails_df = top_n_per_key(
            self._blocks, [*self._keys, _BLOCK], [F.desc(_POSITION)], lookback, "_rank"
        )
        following_rows = (
            Window.partitionBy(*self._keys).orderBy(_POSITION).rowsBetween(1, lookback)
        )
        target_blocks = F.array_remove(
            F.collect_set(_BLOCK).over(following_rows), F.col(_BLOCK)
        )
        overlap_df = (
            tails_df.withColumn("_borrowers", target_blocks)
            .withColumn(_BLOCK, F.explode("_borrowers"))
            .drop("_rank", "_borrowers")
        )
        blocks_df = (
            self._blocks.withColumn("_borrowed", F.lit(False))
            .unionByName(overlap_df.withColumn("_borrowed", F.lit(True)))
            .withColumns(
                {name: fn(self._within_block()) for name, fn in window_fns.items()}
            )
            .filter("NOT _borrowed")
            .drop("_borrowed")
        )
        return replace(self, _blocks=blocks_df)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _BLOCK).orderBy(_POSITION)

    def _running(
        self,
        terms: Mapping[str, ColumnOrName],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> "Sequences":
        """Aggregate each term within its block, then combine with the carry from earlier blocks."""
        block_keys = [*self._keys, _BLOCK]
        frame_start = Window.unboundedPreceding
        running_window = self._within_block().rowsBetween(frame_start, frame_end)
        preceding_blocks = (
            Window.partitionBy(*self._keys).orderBy(_BLOCK).rowsBetween(frame_start, -1)
        )

        # Safe to broadcast: only a block's first key can start in an earlier block, so there is at
        # most one carry per block, and the block count depends only on the shuffle partition count.
        carry = F.struct(
            *(aggregate(name).over(preceding_blocks).alias(name) for name in terms)
        )
        carry_df = (
            self._blocks.groupBy(*block_keys)
            .agg(*(aggregate(term).alias(name) for name, term in terms.items()))
            .withColumns(
                {"_carried": carry, "_earlier": F.count("*").over(preceding_blocks)}
            )
            .filter("_earlier > 0")
            .select(*block_keys, "_carried")
        )
        local_aggs = {
            name: aggregate(term).over(running_window) for name, term in terms.items()
        }
        combined_aggs = {
            name: combine(F.col(name), F.col("_carried")[name]) for name in terms
        }
        blocks_df = self._blocks.withColumns(local_aggs).join(
            F.broadcast(carry_df), block_keys, "left"
        )
        return replace(
            self, _blocks=blocks_df.withColumns(combined_aggs).drop("_carried")
        )
