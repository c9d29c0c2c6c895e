"""Test that insert-only merges and upserts follow SQL MERGE semantics for any condition."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.operators.merging import (
    AmbiguousMergeError,
    MatchCondition,
    find_new_rows,
    upsert_rows,
)
from matchlake.schemas import LONG, STRING, make_struct
from matchlake.sources.merges import KeyedTable, insert_new, upsert
from tests.comparing import assert_same_rows, rows_of

SCHEMA = make_struct(id=LONG, v=STRING)
TARGET = [(1, "a"), (2, "b"), (2, "b2"), (4, "d"), (None, "n")]
SOURCE = [(2, "B"), (3, "c"), (3, "c2"), (4, None), (None, "m")]
UNMATCHED = [(3, "c"), (3, "c2"), (None, "m")]
MATCH_ON_ID = MatchCondition(equal=["id"])

parametrize_merge_condition = pytest.mark.parametrize(
    "condition", [MATCH_ON_ID, "source.id = target.id"]
)


@pytest.fixture
def table(lake):
    table = lake.table("target")
    table.write(lake.spark.createDataFrame(TARGET, SCHEMA))
    return table


@parametrize_merge_condition
def test_insert_only_adds_all_unmatched_rows(spark, table, condition):
    load = insert_new(table, spark.createDataFrame(SOURCE, SCHEMA), condition)

    assert (load.rows_before, load.rows_added) == (5, 3)
    assert_same_rows(table.read(), TARGET + UNMATCHED)


@parametrize_merge_condition
def test_upsert_overwrites_even_with_nulls(spark, table, condition):
    upsert(table, spark.createDataFrame(SOURCE, SCHEMA), condition)
    updated_rows = [(1, "a"), (2, "B"), (2, "B"), (4, None), (None, "n")]
    assert_same_rows(table.read(), updated_rows + UNMATCHED)


@pytest.mark.parametrize("merge", [insert_new, upsert])
def test_merge_creates_missing_table_and_is_idempotent(spark, lake, merge):
    table = lake.table("new")
    rows = [(1, "a"), (2, None)]
    for _ in range(2):
        merge(table, spark.createDataFrame(rows, SCHEMA), MATCH_ON_ID)
        assert_same_rows(table.read(), rows)


def test_merge_preserves_partitioning(spark, lake):
    table = lake.table("new")
    insert_new(
        table, spark.createDataFrame([(1, "a")], SCHEMA), MATCH_ON_ID, partition_by="v"
    )
    insert_new(table, spark.createDataFrame([(2, "b")], SCHEMA), MATCH_ON_ID)
    upsert(table, spark.createDataFrame([(1, "c")], SCHEMA), MATCH_ON_ID)

    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {"v=b", "v=c"}


def test_ambiguous_upsert_raises_and_leaves_table_unchanged(spark, table):
    state_before = table.state()
    with pytest.raises(AmbiguousMergeError) as exc_info:
        upsert(table, spark.createDataFrame([*SOURCE, (2, "B")], SCHEMA), MATCH_ON_ID)

    assert rows_of(exc_info.value.conflicts) == [(2, 2)]
    assert table.state() == state_before


def test_upsert_preserves_target_only_columns_and_adds_source_only_columns(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source_df = spark.createDataFrame([(True, 2), (False, 3)], "extra boolean, ID long")
    assert_same_rows(
        upsert_rows(source_df, target_df, MATCH_ON_ID),
        [(1, "a", None), (2, "b", True), (3, None, False)],
    )


def test_condition_supports_different_column_names_and_null_safe_equality(spark):
    target_df = spark.createDataFrame(TARGET, SCHEMA)
    source_df = spark.createDataFrame([(None,), (1,), (9,)], "`old id` long")
    assert rows_of(
        find_new_rows(source_df, target_df, "source.`old id` <=> target.id")
    ) == [(9,)]


@pytest.mark.parametrize("parts", [{}, {"near": "id", "within": -1}, {"equal": "id"}])
def test_invalid_match_condition_is_rejected(parts):
    with pytest.raises((ValueError, TypeError)):
        MatchCondition(**parts)


timestamps = st.integers(-12, 12) | st.sampled_from([None, -(2**63), 2**63 - 1])
timestamped_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), timestamps), min_size=8, max_size=25
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(timestamped_rows, timestamped_rows, st.integers(0, 4), st.booleans())
def test_range_join_matches_brute_force(
    big_spark, source, target, tolerance, only_later
):
    def is_match(source_row, target_row):
        if None in source_row + target_row or source_row[0] != target_row[0]:
            return False
        return (
            (1 if only_later else -tolerance)
            <= source_row[1] - target_row[1]
            <= tolerance
        )

    condition = MatchCondition(
        ["key"], "time", tolerance, "source.time > target.time" if only_later else None
    )
    input_dfs = [
        big_spark.createDataFrame(rows, "key string, time long")
        for rows in (source, target)
    ]
    expected = [
        row
        for row in source
        if not any(is_match(row, target_row) for target_row in target)
    ]
    assert_same_rows(find_new_rows(*input_dfs, condition), expected)


def test_source_row_updates_all_target_rows_in_range(spark):
    target_df = spark.createDataFrame([(10, "a"), (12, "b"), (13, "c")], SCHEMA)
    range_condition = MatchCondition(near="id", within=1)

    actual_df = upsert_rows(
        spark.createDataFrame([(11, "x"), (20, "y")], SCHEMA),
        target_df,
        range_condition,
    )
    assert rows_of(actual_df) == [(11, "x"), (11, "x"), (13, "c"), (20, "y")]
    with pytest.raises(AmbiguousMergeError):
        upsert_rows(
            spark.createDataFrame([(9, "x"), (11, "y")], SCHEMA),
            target_df,
            range_condition,
        )


def test_keyed_table_keeps_latest_row_per_key_and_tracks_changes(spark, lake):
    keyed_table = KeyedTable(lake.table("keyed", SCHEMA), ["id"])
    first_load = keyed_table.upsert(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    )
    keyed_table.upsert(spark.createDataFrame([(1, "A")], SCHEMA))
    keyed_table.upsert(
        spark.createDataFrame([(4, "d")], SCHEMA), dropping=spark.range(2, 3)
    )

    assert rows_of(keyed_table.read()) == [(1, "A"), (3, "c"), (4, "d")]
    assert_same_rows(
        spark.read.parquet(keyed_table.table.path).select("id", "v"), keyed_table.read()
    )
    assert rows_of(keyed_table.read(only=spark.range(3))) == [(1, "A")]
    assert rows_of(keyed_table.changed_since(first_load.id)) == [(1, "A"), (4, "d")]
