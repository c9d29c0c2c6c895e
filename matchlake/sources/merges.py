"""Insert-only merges and upserts of a batch into a target table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import lookup_join, union_by_name
from matchlake.operators.merging import MergeCondition, find_new_rows, upsert_rows
from matchlake.sources.table import LoadResult, Progress, Table
from matchlake.sources.workspace import materialize

CHANGED_IN = "changed_in"


def insert_new(
    table: Table,
    source: DataFrame,
    condition: MergeCondition,
    partition_by: str | Sequence[str] = (),
) -> LoadResult:
    """Append source rows that match no target row, creating the table if needed.

    The merge is idempotent and does not rewrite existing files. The source is read twice, so
    ``materialize`` it first if it is expensive to compute or can change between reads.
    """
    if table.exists():
        source = find_new_rows(source, table.read(), condition)
    return table.append(source, partition_by=partition_by)


def upsert(table: Table, source: DataFrame, condition: MergeCondition) -> LoadResult:
    """Update matched rows and insert unmatched rows, creating the table if needed.

    The result is staged first, so existing data stays intact after a crash or after the
    ``AmbiguousMergeError`` raised when multiple source rows match one target row. The source is
    read twice, so ``materialize`` it first if it is expensive to compute or can change between reads.
    """
    if table.exists():
        source = upsert_rows(source, table.read(), condition)
    return table.write(source)


@dataclass(frozen=True)
class KeyedTable:
    """An incrementally updated table with one row per key, such as per-player totals.

    ``changed_in`` records the ID of the load that last modified each row. Keys must not be null.
    """

    table: Table
    keys: Sequence[str]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by a semi join on all columns of ``only``."""
        state = self.table.state()
        df = self.table.read(state=state).drop(CHANGED_IN)
        if only is None or not state.rows:
            return df
        return lookup_join(df, only.distinct(), only.columns, "left_semi").select(
            df.columns
        )

    def changed_since(self, load_id: int) -> DataFrame:
        """Return the rows inserted or updated after ``load_id``."""
        return self.table.read().filter(F.col(CHANGED_IN) > load_id).drop(CHANGED_IN)

    def upsert(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        dropping: DataFrame | None = None,
    ) -> LoadResult:
        """Delete the keys in ``dropping`` and upsert ``df``, which must have one row per key."""
        state = self.table.state()
        df = df.withColumn(CHANGED_IN, F.lit(state.last_load + 1))
        if state.rows:
            df = materialize(df)
            stale_keys = union_by_name(
                changes.select(*self.keys)
                for changes in (df, dropping)
                if changes is not None
            )
            unchanged = self.table.read(state=state).join(
                stale_keys, list(self.keys), "left_anti"
            )
            df = df.unionByName(unchanged).hint("rebalance")
        return self.table.write(df, progress)

    def add(
        self, increments: DataFrame, progress: Progress | None = None
    ) -> LoadResult:
        """Add ``increments`` to the running totals. All non-key columns must be additive."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        existing = self.read(only=increments.select(*self.keys))
        return self.upsert(
            existing.unionByName(increments).groupBy(*self.keys).agg(*sums), progress
        )
