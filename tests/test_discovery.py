"""Test schema inference and flattening for JSON with unknown fields and nesting."""

import json

from matchlake.bronze import steps
from matchlake.bronze.matches import extract_participant_records
from matchlake.operators import discovery, flattening
from matchlake.operators.casting import nested_to_json
from matchlake.schemas import DOUBLE, LONG, NESTED_FIELDS, make_struct
from matchlake.sources.inputs import Inputs
from matchlake.sources.table import LOAD_ID
from matchlake.sql_definitions import load_sql_definition
from tests.comparing import assert_same_rows, run_sql_definition, rows_of, run_sql


def make_json_df(spark, *documents):
    return spark.createDataFrame(
        list(enumerate(map(json.dumps, documents))), "id int, text string"
    )


def test_inferred_schema_is_union_of_keys_with_narrowest_types(spark):
    records_df = make_json_df(
        spark,
        {"count": 1, "ratio": 1, "flag": True, "mixed": 1, "never": None},
        {"ratio": 0.5, "mixed": "007", "nested": {"a": [1]}},
    )
    fields = discovery.plan_fields(discovery.infer_value_kinds(records_df, "text"))
    expanded_df = discovery.expand_json_records(records_df, "text", fields)

    assert expanded_df.schema.simpleString() == (
        "struct<id:int,count:bigint,flag:boolean,mixed:string,nested:string,never:string,"
        "ratio:double>"
    )
    assert rows_of(expanded_df) == [
        (0, 1, True, "1", None, None, 1.0),
        (1, None, None, "007", '{"a":[1]}', None, 0.5),
    ]


def test_writing_expanded_records_preserves_non_null_counts(spark, lake, data_dir):
    records_df = extract_participant_records(Inputs(spark, data_dir).match_responses)
    value_kinds = discovery.infer_value_kinds(records_df, "record")
    fields = discovery.plan_fields(value_kinds, reserved=["fetched_at", LOAD_ID])
    table = lake.table("participants")
    table.write(discovery.expand_json_records(records_df, "record", fields))

    non_null_counts = table.read().toPandas().count()
    expected = run_sql_definition("records_to_table", data_dir)
    assert {field.key: non_null_counts[field.column] for field in fields} == dict(
        zip(expected.column_name, expected.filled_rows)
    )


def test_colliding_keys_are_renamed_without_data_loss(spark):
    records_df = make_json_df(spark, {"Kills": 1, "kills": 2, "id": 3, "": 4})
    fields = discovery.plan_fields(
        discovery.infer_value_kinds(records_df, "text"), reserved=["id"]
    )
    (row,) = discovery.expand_json_records(records_df, "text", fields).collect()

    assert {field.key: row[field.column] for field in fields} == json.loads(
        records_df.first().text
    )
    assert len({name.lower() for name in row.asDict()}) == 5


def test_schema_evolution_reuses_compatible_columns():
    existing_schema = make_struct(wide=DOUBLE, narrow=LONG)
    value_kinds = {"wide": {"BIGINT"}, "narrow": {"DECIMAL"}}
    narrow, wide = discovery.plan_fields(value_kinds, existing_schema)

    assert (wide.column, wide.type) == ("wide", DOUBLE)
    assert narrow.column != "narrow" and narrow.type == DOUBLE
    assert discovery.plan_fields(
        value_kinds, existing_schema.add(narrow.column, DOUBLE)
    ) == [narrow, wide]


def test_high_cardinality_keys_overflow_into_map_without_data_loss(spark):
    sparse_fields = {f"key{i}": str(i) for i in range(10_001)}
    first = {"usual": 1, "other_fields": 3}
    second = {"usual": 2, "other_fields": 4}
    records_df = make_json_df(spark, first | sparse_fields, second)
    fields = discovery.plan_fields(discovery.infer_value_kinds(records_df, "text"))
    expanded_df = discovery.expand_json_records(records_df, "text", fields)
    pivoted_df = flattening.pivot_cells(
        flattening.flatten_documents(records_df, "text")
    )

    for df in (expanded_df, pivoted_df):
        assert rows_of(df.drop("other_fields")) == [(0, 3, 1), (1, 4, 2)]
        assert [row.other_fields for row in df.orderBy("id").collect()] == [
            sparse_fields,
            {},
        ]


def test_flattens_objects_recursively_and_preserves_arrays(spark):
    deeply_nested = "bottom"
    for _ in range(20):
        deeply_nested = {"d": deeply_nested}
    document = {
        "a": {"b": 1, "empty": {}, "none": None, "list": [{"inner": 1}, None]},
        "numbers": {"tiny": 1e-7, "huge": 1e21, "long": 2**63 - 1, "half": -0.5},
        "texts": {"json": '{"x":1}', "null": "null"},
        "yes": True,
    }
    flattened_df = flattening.flatten_documents(
        make_json_df(spark, document | deeply_nested), "text"
    )

    assert_same_rows(
        flattening.explode_cells(flattened_df).drop("id"),
        [
            ("a.b", "1", None),
            ("a.list", None, 2),
            ("numbers.tiny", "0.0000001", None),
            ("numbers.huge", "1" + "0" * 21, None),
            ("numbers.long", "9223372036854775807", None),
            ("numbers.half", "-0.5", None),
            ("texts.json", '{"x":1}', None),
            ("texts.null", "null", None),
            ("yes", "true", None),
            (".".join("d" * 20), "bottom", None),
        ],
    )


def test_pivot_creates_one_typed_column_per_path(spark):
    first = {"a": {"b": 1}, "a.b": 2, "a.b#2": 3, "c": [{"d": 1}, None]}
    documents_df = make_json_df(spark, first, {"a": {"x": 0.5}}, {})
    pivoted_df = flattening.pivot_cells(
        flattening.flatten_documents(documents_df, "text")
    )

    assert dict(pivoted_df.dtypes) == {
        "id": "int",
        "a.x": "double",
        "c": "variant",
    } | dict.fromkeys(["a.b", "a.b#2", "a.b#2#1"], "bigint")
    assert rows_of(nested_to_json(pivoted_df, ["c"])) == [
        (0, 1, 2, 3, None, '[{"d":1},null]'),
        (1, None, None, None, 0.5, None),
        (2, None, None, None, None, None),
    ]


def test_nested_values_round_trip_through_json(spark, data_dir):
    def parse_nested_fields(df):
        selected_df = df.select(["matchId", "seat", *NESTED_FIELDS])
        return [
            (match_id, seat, [text and json.loads(text) for text in json_strings])
            for match_id, seat, *json_strings in rows_of(selected_df)
        ]

    expected = run_sql(load_sql_definition("newest_participants"), data_dir)
    assert parse_nested_fields(
        steps.nested_to_text(spark, data_dir)
    ) == parse_nested_fields(expected)
