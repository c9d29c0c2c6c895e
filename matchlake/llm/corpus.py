"""Column expressions and joins shared by the document operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.inputs import Inputs

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from ``directory``."""
    return spark.read.parquet(Inputs(spark, directory).files_of(name))


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def digest(text: Column) -> Column:
    """Return a 16-byte SHA-256 prefix to shuffle in place of the full ``text``."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key() -> Column:
    """Build an (id, text digest) key that distinguishes documents despite null or duplicate ids."""
    return F.struct("doc_id", digest(sanitised_text()).alias("digest"))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a left_semi or left_anti join to materialised row keys in ``row``."""
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    return keyed_docs.join(keys, "row", how).select("document.*")


def bounded_sample(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Sample up to ``limit`` of ``row_count`` rows, taking those with the lowest ``key`` hashes."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    # Without this filter, every partition would send ``limit`` rows to the task that merges them.
    return (
        df.filter(hash_fraction * row_count < 2 * limit + 100)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each step is stored, unless already configured."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.select(column).schema[0].dataType.simpleString()
