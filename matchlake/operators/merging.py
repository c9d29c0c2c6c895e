"""SQL MERGE semantics for DataFrames: finding new source rows and computing upserts.

Both sides are deduplicated on the columns that the condition references before they are joined, so
duplicate keys never cause join fan-out. The match result is then joined back to the full rows.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import quoted
from matchlake.operators.joins import Lookup, lookup_join, union_by_name
from matchlake.sources.workspace import store

# Each side's condition columns are packed into a struct, which makes equality null-safe.
_SOURCE_KEY = "_source_key"
_TARGET_KEY = "_target_key"


@dataclass(frozen=True)
class MatchCondition:
    """Condition matching source rows to target rows. All given parts must hold; nulls never match.

    ``equal`` lists the equi-join keys. ``near`` names an integer column whose values may differ by
    at most ``within``. ``where`` is any SQL predicate over the aliases ``source`` and ``target``.
    If used alone it must include an equality, or Spark has to compare every distinct source value
    with every distinct target value.
    """

    equal: Sequence[str] = ()
    near: str | None = None
    within: int = 0
    where: str | None = None

    def __post_init__(self):
        if isinstance(self.equal, str):
            raise TypeError("equal takes a list of column names")
        if not (self.equal or self.near or self.where):
            raise ValueError("A match needs at least one of equal, near and where")
        if self.within < 0:
            raise ValueError("within must not be negative")

    @property
    def is_equality(self) -> bool:
        """Whether the condition is a plain equi-join on ``equal``."""
        return not (self.near or self.where)

    def columns_of(self, df: DataFrame) -> list[str]:
        """Return the quoted names of the columns in ``df`` that the condition may reference."""
        condition_text = " ".join(
            [*self.equal, self.near or "", self.where or ""]
        ).replace("``", "`")
        return [
            quoted(name)
            for name in df.columns
            if re.search(
                rf"(?<!\w){re.escape(name)}(?!\w)", condition_text, re.IGNORECASE
            )
        ]


# A SQL string over ``source`` and ``target`` is shorthand for ``MatchCondition(where=text)``.
MergeCondition = MatchCondition | str


class AmbiguousMergeError(Exception):
    """Raised when multiple source rows match the same target row.

    ``conflicts`` has those target rows' condition columns and their match count in ``source_rows``.
    """

    def __init__(self, conflicts: DataFrame, count: int):
        super().__init__(f"{count} target keys are matched by more than one source row")
        self.conflicts = conflicts


def find_new_rows(
    source: DataFrame, target: DataFrame, condition: MergeCondition
) -> DataFrame:
    """Return the source rows that match no target row, keeping duplicates."""
    match = _as_match_condition(condition)
    if match.is_equality:
        return _anti_join_on_keys(source, target, match.equal)
    match_cols = match.columns_of(source)
    key = _key(match_cols, _SOURCE_KEY)
    matched_keys_df = _join_on_condition(
        source.select(match_cols).distinct(), target, match, "left_semi"
    ).select(key)
    return lookup_join(
        source.select("*", key), matched_keys_df, [_SOURCE_KEY], "left_anti"
    ).drop(_SOURCE_KEY)


def upsert_rows(
    source: DataFrame, target: DataFrame, condition: MergeCondition
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``.

    Matched rows are updated with all source values, including nulls, and keep their target-only
    columns. Unmatched source rows are inserted. Raises ``AmbiguousMergeError`` if multiple source
    rows match one target row; this check uses only the condition columns.
    """
    match = _as_match_condition(condition)
    if match.is_equality:
        return _upsert_on_keys(source, target, match.equal)
    source_key = _key(match.columns_of(source), _SOURCE_KEY)
    target_key = _key(match.columns_of(target), _TARGET_KEY)

    keyed_source_df = source.select(source_key, F.struct("*").alias("_offer"))
    key_pairs = _matched_keys(source, target, match)
    changes = Lookup.of(
        key_pairs.join_to(keyed_source_df, [_SOURCE_KEY], "left").select(
            _TARGET_KEY, "_offer"
        )
    )
    is_insert = F.col(_TARGET_KEY).isNull()

    updates = changes.same_size(changes.rows.filter(~is_insert))
    joined_df = updates.join_to(target.select("*", target_key), [_TARGET_KEY], "left")
    updated_df = joined_df.select(_updated_columns(source.columns, target.columns))
    return union_by_name(
        [updated_df, changes.rows.filter(is_insert).select("_offer.*")]
    )


def _anti_join_on_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join on ``keys``, storing matched keys first so Spark can split skewed source keys."""
    source_lookup = Lookup.of(source.select(*map(quoted, keys)).distinct())
    matched_keys_df = _join_target_keys(target, source_lookup, keys)
    return source.join(store(matched_keys_df), list(keys), "left_anti").select(
        *map(quoted, source.columns)
    )


def _upsert_on_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert using one materialized row per source key for conflict checks, updates and inserts."""
    source_lookup = Lookup.of(
        source.groupBy(*map(quoted, keys)).agg(
            F.count("*").alias("_rows"), F.first(F.struct("*")).alias("_offer")
        ),
        has_repeats=F.bool_or(F.col("_rows") > 1),
    )
    if source_lookup.measures["has_repeats"]:
        duplicate_keys = source_lookup.same_size(
            source_lookup.rows.filter("_rows > 1").drop("_offer")
        )
        conflicts = Lookup.of(_join_target_keys(target, duplicate_keys, keys))
        if conflicts.count:
            conflicts_df = conflicts.rows.withColumnRenamed("_rows", "source_rows")
            raise AmbiguousMergeError(conflicts_df, conflicts.count)
        inserts_df = _anti_join_on_keys(source, target, keys)
    else:
        inserts_df = _join_target_keys(target, source_lookup, keys, "left_anti").select(
            "_offer.*"
        )
    joined_df = source_lookup.join_to(target, keys, "left")
    updated_df = joined_df.select(_updated_columns(source.columns, target.columns))
    return union_by_name([updated_df, inserts_df])


def _join_target_keys(
    target: DataFrame,
    source_lookup: Lookup,
    keys: Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    target_keys_df = source_lookup.thin_out(
        target.select(*map(quoted, keys)), keys
    ).distinct()
    return source_lookup.rows.join(target_keys_df, list(keys), how)


def _matched_keys(
    source: DataFrame, target: DataFrame, match: MatchCondition
) -> Lookup:
    """Pair each matched target key with its source key, raising if the match is ambiguous."""
    match_cols = match.columns_of(source)
    source_counts_df = source.groupBy(match_cols).agg(F.count("*").alias("_rows"))
    is_ambiguous = F.col("_rows") > 1
    key_pairs = Lookup.of(
        _join_on_condition(source_counts_df, target, match, "inner")
        .select(
            _key([f"source.{name}" for name in match_cols], _SOURCE_KEY),
            _key([f"target.{name}" for name in match.columns_of(target)], _TARGET_KEY),
            "_rows",
        )
        .groupBy(_TARGET_KEY)
        .agg(F.min(_SOURCE_KEY).alias(_SOURCE_KEY), F.sum("_rows").alias("_rows")),
        ambiguous=F.count_if(is_ambiguous),
    )
    if key_pairs.measures["ambiguous"]:
        conflicts_df = key_pairs.rows.filter(is_ambiguous)
        raise AmbiguousMergeError(
            conflicts_df.selectExpr(f"{_TARGET_KEY}.*", "_rows AS source_rows"),
            key_pairs.measures["ambiguous"],
        )
    return key_pairs


def _updated_columns(
    source_cols: Sequence[str], target_cols: Sequence[str]
) -> list[Column]:
    """Return target columns, then source-only columns, taking values from ``_offer`` if present."""
    source_row = F.col("_offer")
    remaining_cols = {name.lower(): name for name in source_cols}
    columns = []
    for name in target_cols:
        value = F.col(quoted(name))
        if name.lower() in remaining_cols:
            value = F.when(source_row.isNull(), value).otherwise(
                source_row[remaining_cols.pop(name.lower())]
            )
        columns.append(value.alias(name))
    return columns + [source_row[name].alias(name) for name in remaining_cols.values()]


def _join_on_condition(
    source_values: DataFrame, target: DataFrame, match: MatchCondition, how: str
) -> DataFrame:
    """Join distinct source values to distinct target values on the match condition."""
    predicates = [f"source.{name} = target.{name}" for name in map(quoted, match.equal)]
    if match.equal:
        source_lookup = Lookup.of(source_values)
        source_values = source_lookup.rows
        target = source_lookup.thin_out(target, match.equal)
    if match.where:
        predicates.append(f"({match.where})")
    if match.near:
        existence_only = how == "left_semi" and not match.where
        source_values, target_values = _bin_for_range_join(
            source_values, target, match, existence_only
        )
        predicates += [
            "source._cell = target._cell",
            f"try_subtract(target._least, source.{quoted(match.near)}) <= {match.within}",
            f"try_subtract(source.{quoted(match.near)}, target._greatest) <= {match.within}",
        ]
    else:
        target_values = target.select(match.columns_of(target)).distinct()
    join_condition = F.expr(" AND ".join(predicates))
    return source_values.alias("source").join(
        target_values.alias("target"), join_condition, how
    )


def _bin_for_range_join(
    source_values: DataFrame,
    target: DataFrame,
    match: MatchCondition,
    existence_only: bool,
) -> tuple[DataFrame, DataFrame]:
    """Bin both sides so a range join can run as an equi-join on bins as wide as the tolerance.

    Values within the tolerance fall in the same or adjacent bins, so each source value is
    replicated to three bins. An existence check needs only each bin's minimum and maximum,
    regardless of how many values the bin holds.
    """
    range_col = quoted(match.near)
    bin_id = F.expr(f"{range_col} div {max(match.within, 1)}")
    group_cols = (
        map(quoted, match.equal) if existence_only else match.columns_of(target)
    )
    target_bins_df = target.groupBy(*group_cols, bin_id.alias("_cell")).agg(
        F.min(range_col).alias("_least"), F.max(range_col).alias("_greatest")
    )
    candidate_bins = F.array(
        *(F.try_add(bin_id, F.lit(offset)) for offset in (-1, 0, 1))
    )
    return source_values.withColumn("_cell", F.explode(candidate_bins)), target_bins_df


def _key(columns: Sequence[str], name: str) -> Column:
    return F.struct(*columns).alias(name)


def _as_match_condition(condition: MergeCondition) -> MatchCondition:
    return MatchCondition(where=condition) if isinstance(condition, str) else condition
