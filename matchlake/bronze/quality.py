"""Bronze data quality checks: nulls, out-of-range values, corrections and upsert conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from matchlake.bronze.match_lists import PLAYER_MATCH_KEY
from matchlake.functions.clock import month_of
from matchlake.functions.columns import quoted
from matchlake.operators.joins import Lookup
from matchlake.schemas import LONG, NESTED_FIELDS


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute per-column null counts and bigint min/max values by fetch month, in one pass."""
    return (
        bronze.groupBy(month_of("fetched_at").alias("fetch_month"))
        .agg(F.array(*map(_summarize_column, bronze.schema)).alias("summaries"))
        .select("fetch_month", F.inline("summaries"))
    )


def corrections(bronze: DataFrame) -> DataFrame:
    """Return scalar values that differ between the first and latest fetch of a player's match."""
    compared_columns = bronze.drop(
        *PLAYER_MATCH_KEY, *NESTED_FIELDS, "fetched_at"
    ).columns
    values = F.struct(*map(quoted, compared_columns))
    first = F.col("first")
    latest = F.col("latest")
    changes = [
        F.struct(
            F.lit(name).alias("column_name"),
            first[name].cast("string").alias("old_value"),
            latest[name].cast("string").alias("new_value"),
        )
        for name in compared_columns
    ]
    return (
        bronze.groupBy(*PLAYER_MATCH_KEY)
        .agg(
            F.min_by(values, "fetched_at").alias("first"),
            F.max_by(values, "fetched_at").alias("latest"),
        )
        .filter(first != latest)
        .select(*PLAYER_MATCH_KEY, F.inline(F.array(*changes)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def describe_conflicts(
    conflicts: DataFrame, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Report row counts for the keys that caused an upsert of refetched games to be rejected.

    ``source_versions`` is 1 for plain duplicates and greater than 1 when fetches disagree.
    """
    conflict_keys = Lookup.of(conflicts.select(*PLAYER_MATCH_KEY, "source_rows"))

    def count_by_key(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*PLAYER_MATCH_KEY).agg(F.count("*").alias(alias))

    target_counts = count_by_key(
        conflict_keys.thin_out(target, PLAYER_MATCH_KEY), "target_rows"
    )
    source_versions = (
        conflict_keys.thin_out(source, PLAYER_MATCH_KEY).drop("fetched_at").distinct()
    )
    version_counts = count_by_key(source_versions, "source_versions")
    return conflict_keys.rows.join(target_counts, PLAYER_MATCH_KEY).join(
        version_counts, PLAYER_MATCH_KEY
    )


def _summarize_column(column: StructField) -> Column:
    value = F.col(quoted(column.name))
    numeric_value = value if column.dataType == LONG else F.lit(None).cast("bigint")
    return F.struct(
        F.lit(column.name).alias("column_name"),
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull(value)).alias("null_rows"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
