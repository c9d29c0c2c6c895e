"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle
and nothing downstream reuses the join's partitioning, which excludes most joins to per-key
aggregates. These joins estimate the size of the lookup side and broadcast it if it is small enough.
Otherwise they salt the hot keys on the skewed side.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from matchlake.functions.columns import quoted
from matchlake.sources.workspace import (
    materialize_with,
    observe_metrics,
    get_shuffle_partitions,
)

# Hot keys are salted into splits of at most 1/SPLITS_PER_PARTITION of an average shuffle partition.
SPLITS_PER_PARTITION = 4

# Keys with at most this many rows are not worth salting.
MIN_ROWS_PER_SPLIT = 100


@dataclass(frozen=True)
class Lookup:
    """The side of a join that has few rows per key, and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    is_small: bool
    measures: Mapping[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, /, **metrics: Column) -> "Lookup":
        """Materialize ``rows``, computing their size and any extra ``metrics`` in the same pass.

        The estimated size is compared with ``spark.sql.autoBroadcastJoinThreshold``.
        """
        size_sql = " + ".join(
            _size_estimate_sql(quoted(field.name), field.dataType)
            for field in rows.schema
        )
        materialized_df, observed = materialize_with(
            rows, _count=F.count("*"), _bytes=F.sum(F.expr(size_sql)), **metrics
        )
        is_small = (observed["_bytes"] or 0) <= _get_broadcast_threshold(
            rows.sparkSession
        )
        return cls(
            materialized_df,
            observed["_count"],
            is_small,
            {name: observed[name] for name in metrics},
        )

    def same_size(self, rows: DataFrame) -> "Lookup":
        """Reuse this size estimate for ``rows`` known to be no larger, such as a loop's next state.

        The rows are neither materialized nor measured, so ``count`` is only an upper bound.
        """
        return replace(self, rows=rows)

    def join_to(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this lookup. Supports inner, left, left_semi and left_anti joins."""
        return SkewedSide(rows, on).join(self, how)

    def thin_out(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Prefilter ``rows`` with a broadcast semi join if possible, else return them unchanged.

        This lets a small batch filter a large table during the scan, before any aggregation.
        """
        return self.join_to(rows, on, "left_semi") if self.is_small else rows


class SkewedSide:
    """The side of a join that may have hot keys. Reuse an instance to detect them only once."""

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows = rows
        self._on = list(on)

    def join(self, lookup: Lookup, how: str = "inner") -> DataFrame:
        """Broadcast ``lookup`` if it is small; otherwise sort-merge join, salting any hot keys."""
        if lookup.is_small:
            return self._rows.join(F.broadcast(lookup.rows), self._on, how)
        if not self._heavy_keys:
            return self._rows.join(lookup.rows.hint("merge"), self._on, how)
        # Salt by partition id: it is stable across task retries and can spread out duplicate rows.
        salted_df = self._with_salt(
            self._rows, F.pmod(F.spark_partition_id(), "_salts")
        )
        replicated_df = self._with_salt(
            lookup.rows, F.expr("explode(sequence(0, _salts - 1))")
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self._on, "_salt"], how
        ).drop("_salt")

    @cached_property
    def _heavy_keys(self) -> dict[int, int]:
        """Map each hot key's hash to the number of salt values it needs.

        Fewer than ``num_splits`` keys can each exceed 1/``num_splits`` of the rows, so the result
        is bounded by the shuffle partition count alone and is safe to collect and broadcast.
        """
        num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(
            self._rows.sparkSession
        )
        hashes_df, observation = observe_metrics(
            self._rows.select(self._key_hash()), rows=F.count("*")
        )
        top_keys = (
            hashes_df.groupBy("_key_hash")
            .count()
            .orderBy(F.desc("count"))
            .take(num_splits)
        )
        if not top_keys:
            return {}
        split_size = max(observation.get["rows"] / num_splits, MIN_ROWS_PER_SPLIT)
        return {
            key: math.ceil(count / split_size)
            for key, count in top_keys
            if count > split_size
        }

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        hot_keys = {
            "_key_hash": list(self._heavy_keys),
            "_salts": list(self._heavy_keys.values()),
        }
        salt_counts_df = rows.sparkSession.createDataFrame(pa.table(hot_keys))
        return (
            rows.select("*", self._key_hash())
            .join(F.broadcast(salt_counts_df), "_key_hash", "left")
            .withColumn("_salts", F.coalesce("_salts", F.lit(1)))
            .withColumn("_salt", salt)
            .drop("_key_hash", "_salts")
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(*map(quoted, self._on)).alias("_key_hash")


class CountedSide(SkewedSide):
    """A skewed side that detects hot keys from precomputed counts, avoiding an extra scan.

    ``counts_df`` has one row per key, with that key's row count in the ``count`` column.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], counts_df: DataFrame):
        super().__init__(rows, on)
        self._counts = counts_df

    @cached_property
    def _heavy_keys(self) -> dict[int, int]:
        num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(
            self._rows.sparkSession
        )
        counts_df, observation = observe_metrics(
            self._counts.select(self._key_hash(), "count"), rows=F.sum("count")
        )
        top_keys = counts_df.orderBy(F.desc("count")).take(num_splits)
        if not top_keys:
            return {}
        split_size = max(observation.get["rows"] / num_splits, MIN_ROWS_PER_SPLIT)
        return {
            key: math.ceil(count / split_size)
            for key, count in top_keys
            if count > split_size
        }


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has few rows per key."""
    return Lookup.of(lookup_df).join_to(rows, on, how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_estimate_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType | MapType | VariantType):
        return f"16L + 4L * coalesce(octet_length(to_json({expr})), 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    return "8L"
