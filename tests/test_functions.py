"""Test column expressions against Python reference implementations and hand-picked cases."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from urllib.parse import quote
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.functions import arithmetic, clock, handles, items, json_text, urls
from matchlake.schemas import ACCOUNT

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, sql_type="string"):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results as a list."""
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases, sql_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, sql_type)))
        == cases
    )


@pytest.mark.parametrize("decimals", [1, 2])
def test_rounding_matches_numpy_for_small_ratios(spark, decimals):
    ratios_df = spark.range(301 * 200).selectExpr(
        "(id div 200) / (id % 200 + 1) AS ratio"
    )
    actual = ratios_df.withColumn(
        "rounded", arithmetic.round_scaled("ratio", decimals)
    ).toPandas()
    assert np.array_equal(actual.rounded, actual.ratio.round(decimals))


def test_zero_guard_replaces_only_zero(spark):
    assert_expression_results(
        spark, arithmetic.zero_guard("x"), {0: 1, 1: 1, 7: 7, -1: -1, None: None}, "int"
    )


def test_kda_does_not_overflow_at_max_int(spark):
    assert_expression_results(
        spark, arithmetic.match_kda("x", F.lit(0), "x"), {2**31 - 1: 2.0**32 - 2}, "int"
    )


def test_two_decimals(spark):
    cases = {
        0.5: "0.50",
        -12.3: "-12.30",
        -0.004: "0.00",
        0.125: "0.12",
        23 / 40: "0.57",
    }
    edge_cases = {12345678.9: "12345678.90", None: None}
    assert_expression_results(
        spark, arithmetic.two_decimals("x"), cases | edge_cases, "double"
    )


def test_logistic_is_strictly_between_zero_and_one(spark):
    low, midpoint, high = evaluate_expression(
        spark, arithmetic.logistic("x"), [-1e9, 0.0, 1e9], "double"
    )
    assert 0 < low < midpoint == 0.5 < high < 1


@few_examples
@given(st.lists(st.integers(-(10**12), 2 * 10**12), min_size=30, max_size=60))
def test_local_time_uses_historical_timezone_offsets(spark, epoch_millis):
    epoch_millis += [0, 1_200_000_000_000, 1_205_632_799_999, 1_205_632_800_000]
    utc_times = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
        for ms in epoch_millis
    ]
    timezones = {
        clock.local_time: clock.LOCAL_TIMEZONE,
        clock.epoch_to_timestamp: "UTC",
    }
    for expression, timezone in timezones.items():
        expected = [
            time.astimezone(ZoneInfo(timezone)).replace(tzinfo=None)
            for time in utc_times
        ]
        assert (
            evaluate_expression(spark, expression("x"), epoch_millis, "long")
            == expected
        )


def test_local_time_is_null_for_out_of_range_epoch(spark):
    assert_expression_results(
        spark, clock.local_time("x"), {2**63 - 1: None, -(2**63): None}, "long"
    )


def test_calendar_periods_ignore_session_timezone(spark):
    sunday_night = datetime(2024, 3, 31, 23, 59, 59)
    monday = datetime(2024, 4, 1)
    weeks = {sunday_night: date(2024, 3, 25), monday: date(2024, 4, 1)}

    assert_expression_results(spark, clock.week_of("x"), weeks, "timestamp_ntz")
    assert_expression_results(
        spark,
        clock.month_of("x"),
        {sunday_night: "2024-03", monday: "2024-04"},
        "timestamp_ntz",
    )


def test_split_handle_uses_first_separator_and_trims_whitespace(spark):
    cases = {
        " Ana # 007 ": ["Ana", "007"],
        "\t\xa0A na　#\nb ": ["A na", "b"],
        "a#b#c": ["a", "b#c"],
        "​a#": ["​a", ""],
        "#": ["", ""],
        "a＃b": [None, None],
        None: [None, None],
    }
    assert_expression_results(spark, F.array(*handles.split_handle("x")), cases)


@few_examples
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_path_segment_encoding_matches_urllib(spark, segments):
    segments += ["".join(map(chr, range(128))), "%7E%2A+"]
    assert evaluate_expression(spark, urls.encode_path_segment("x"), segments) == [
        quote(segment, "") for segment in segments
    ]


def test_service_url_is_configurable(spark):
    service = urls.Service("games.test", "europe", match_path="/m/{x}.json")
    assert_expression_results(
        spark, service.url("match"), {"a b": "https://europe.games.test/m/a%20b.json"}
    )


def test_build_ignores_slot_order_duplicates_and_empty_slots(spark):
    slots_df = spark.createDataFrame(
        [(100, 0, 9, 100), (0, 0, 0, 0)], "a int, b int, c int, d int"
    )
    builds_df = slots_df.select(
        items.format_items(items.distinct_items(slots_df.columns))
    )
    assert [build for (build,) in builds_df.collect()] == ["9,100", ""]


def test_is_well_formed_requires_single_complete_json_value(spark):
    valid = ["null", " 1 ", '"text"', "[]", '\n{"a": [1, {"b": null}]}\n', '"\\u00e9"']
    # Intentionally malformed JSON.
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a":1',
        '{"a":1}}',
        "{} {}",
        "1,2",
        "[1,]",
        "{'a':1}",
        "{a:1}",
    ]
    invalid += [
        "NaN",
        "007",
        "nul",
        '"line\nbreak"',
        '"\\x"',
        "<html>",
        "1]",
        "/* note */ 1",
    ]
    invalid += ['{"a":1}],"z":[1', '1],"sealed":true} <html>', '1,"z":2']
    invalid += ["1}} x", '1},"content":{"a":2']
    assert_expression_results(
        spark,
        json_text.is_well_formed("x"),
        {text: text in valid for text in valid + invalid},
    )


def test_is_well_formed_matches_strict_parser_on_fuzzed_json(spark):
    def is_valid_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    # Intentionally corrupt the bodies with random mutations.
    rng = random.Random(0)
    body = '{"puuid":"a","n":[1.5,{"b":null}],"c":{}}'
    fragments = [*'{}[]",: \\0e', "", "null", "}}", '],"z":[', ',"content":{"a":', body]
    corpus = [body, "[1]", '"a"', "1"]
    for _ in range(4000):
        text = rng.choice(corpus[:200])
        position = rng.choice([len(text), rng.randint(0, len(text))])
        corpus.append(
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.randint(0, 1) :]
        )
    assert_expression_results(
        spark,
        json_text.is_well_formed("x"),
        {text: is_valid_json(text) for text in corpus},
    )


def test_strict_parsing_yields_null_for_malformed_json_or_schema_mismatch(spark):
    cases = {
        '{"other": {"puuid": "inner"}, "puuid": "\\u0061"}': "a",
        '{"puuid": "a", "gameName": "cut o': None,
        '{"puuid": "a"} trailing': None,
        '[{"puuid": "a"}]': None,
        '{"PUUID": "a"}': None,
    }
    assert_expression_results(
        spark, json_text.parse_json_strict("x", ACCOUNT)["puuid"], cases
    )


def test_top_level_field_supports_dotted_keys(spark):
    cases = {
        '{"a.b": [1]}': "[1]",
        '{"a.b": "é"}': "é",
        '{"a": {"b": 1}}': None,
        "{bad": None,
    }
    assert_expression_results(spark, json_text.top_level_field("x", "a.b"), cases)
