"""A Bloom filter stored as a DataFrame so that it can scale beyond a single machine.

This is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one row and sets
one bit in each of that row's eight words. Building is an aggregation and probing is an equi-join.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = [f"word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], bits_per_key: float = 12
) -> DataFrame:
    """Build a Bloom filter on ``keys``. Twelve bits per key give about 0.4% false positives."""
    (distinct_count,) = df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()
    num_blocks = max(1, math.ceil(distinct_count * bits_per_key / _BLOCK_BITS))
    return (
        df.groupBy(_block(keys, num_blocks))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()))
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def might_contain(
    bloom_filter: DataFrame, probes: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Test the distinct ``keys`` of ``probes``. ``output_col`` is false only for absent keys."""
    (num_blocks,) = bloom_filter.select("blocks").first() or (1,)
    all_bits_set = reduce(
        and_,
        (mask.bitwiseAND(F.col(word)) != 0 for word, mask in _bit_masks(keys).items()),
    )
    return (
        probes.select(*keys)
        .distinct()
        .select(*keys, _block(keys, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(*keys, F.coalesce(all_bits_set, F.lit(False)).alias(output_col))
    )


def _block(keys: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).alias("block")


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from six bits of a second hash of the key."""
    hash_expr = f"xxhash64({', '.join(keys)}, 'bits')"
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, {6 * index}) & 63))"
        )
        for index, word in enumerate(_WORDS)
    }
