"""Check that the skew-safe operators match Spark's native joins and window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlake.operators.casting import cast_columns, nested_to_json
from matchlake.operators.joins import Lookup, lookup_join, union_by_name
from matchlake.operators.ranking import latest_per_key, top_n_per_key
from matchlake.operators.sequences import Sequences
from tests.comparing import assert_same_rows, get_physical_plan, rows_of


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame where half of the rows have key 0 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 101 END"
    return spark.range(0, num_rows, numPartitions=16).selectExpr(
        "id", f"{key_expr} AS key", "pmod(xxhash64(id), 100) AS value"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(any_spark, how):
    df = make_skewed_df(any_spark)
    lookup_df = any_spark.range(60).selectExpr("id div 2 AS key", "string(id) AS name")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(big_spark):
    df = make_skewed_df(big_spark)
    lookup_df = big_spark.range(101).selectExpr("id AS key")

    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_fraction(lookup_join(df, lookup_df, ["key"], "left")) < 0.45


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark):
    def get_join_plan(name_length):
        names_df = spark.range(1000).withColumn(
            "name", F.repeat(F.col("id") % 10, name_length)
        )
        return get_physical_plan(Lookup.of(names_df).join_to(spark.range(5000), ["id"]))

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(20_000)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [20, 3000])
def test_sequences_match_native_window_functions(any_spark, keys, count):
    df = make_skewed_df(any_spark, count).dropna()
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_fns = {
        "third_last": lambda w: F.lag("value", 3).over(w),
        "moving_sum": lambda w: F.sum("value").over(w.rowsBetween(-3, 0)),
    }
    expected = df.withColumns(
        {name: fn(window) for name, fn in lookback_fns.items()}
        | {
            "place": F.row_number().over(window),
            "total": F.sum("value").over(window),
            "high": F.max("value").over(preceding_window),
            "low": F.min("value").over(preceding_window),
        }
    )
    result = (
        Sequences.of(df, keys, [F.desc("id")])
        .looking_back(3, **lookback_fns)
        .running_sums(place=F.lit(1), total="value")
        .greatest_before(high="value")
        .least_before(low="value")
    )
    assert_same_rows(result.rows.select(expected.columns), expected)


def test_sequences_spread_hot_key_across_partitions(big_spark):
    df = make_skewed_df(big_spark).withColumn("key", F.lit(0))
    numbered_df = Sequences.of(df, ["key"], ["id"]).numbered("place").rows
    assert max_partition_fraction(numbered_df.filter("place > 0")) < 0.5


def test_top_and_latest_rows_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("a", 0, "oldest"), (None, 5, "only")],
        "key string, time int, `a.b` string",
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["time"], versions=F.count("*")),
        [("a", 2, None, 3), (None, 5, "only", 1)],
    )
    assert_same_rows(
        top_n_per_key(df, ["key"], ["time"], 2, "place"),
        [("a", 0, "oldest", 1), ("a", 1, "old", 2), (None, 5, "only", 1)],
    )


def test_union_by_name_keeps_duplicates_and_fills_missing_columns(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 3 AS c, 4 AS a")
    result = union_by_name([first_df, first_df, second_df])
    assert rows_of(result) == [(1, 2, None), (1, 2, None), (4, None, 3)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_does_not_wrap_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame(
        [(127, 1), (130, -129), (None, 2)], "vision long, kills long"
    )
    target_types = {"vision": "tinyint", "kills": "tinyint"}

    lenient_df = cast_columns(df, target_types, count_losses_as="lost")
    assert_same_rows(lenient_df, [(127, 1, 0), (None, None, 2), (None, 2, 0)])
    with pytest.raises(Exception, match="vision does not fit tinyint: 130"):
        cast_columns(df, target_types).collect()


def test_nested_to_json_serialises_only_non_null_nested_values(spark):
    df = spark.sql(
        "SELECT named_struct('a', int(NULL)) AS perks, cast(NULL AS array<int>) AS styles,"
        " 'text' AS challenges, array(1) AS other"
    )
    result = nested_to_json(df, ["perks", "styles", "challenges", "absent"])
    assert rows_of(result) == [('{"a":null}', None, "text", [1])]
