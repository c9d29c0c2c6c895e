"""Tests for snapshot deduplication and conversation rendering. All turns are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.llm.chat import ChatTemplate, format_chats
from matchlake.llm.queries import formatted_chats
from matchlake.sql_definitions import load_sql_definition
from tests.comparing import assert_same_rows, rows_of
from tests.llm.texts import collect_sorted_dicts, with_clashing_columns

CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PLAIN_TEMPLATE = ChatTemplate("", ":", ";", replying_role="a")


def make_chat_log(rows):
    return pa.Table.from_pylist(
        [dict(zip(CONVERSATION_SCHEMA.names, row)) for row in rows], CONVERSATION_SCHEMA
    )


def make_conversation(conv_id, texts, step=1):
    return [(conv_id, step * k, "ua"[k % 2], text) for k, text in enumerate(texts)]


def format_chats_with_sql(chat_log):
    with duckdb.connect() as connection:
        connection.register("conversations", chat_log)
        return pa.table(connection.sql(load_sql_definition("formatted_chats")))


def test_removes_prefix_and_duplicate_conversations(spark):
    snapshots = [
        *make_conversation(1, "p"),
        *make_conversation(2, "pq"),
        *make_conversation(3, "pqr"),
        *make_conversation(4, "pqr", step=10),
    ]
    distinct_chats = [
        *make_conversation(5, "px"),
        *make_conversation(6, "qp"),
        *make_conversation(7, ["pq"]),
        (8, 0, "a", "p"),
    ]
    actual = format_chats(
        spark.createDataFrame(make_chat_log(snapshots + distinct_chats)), PLAIN_TEMPLATE
    )

    assert rows_of(actual.select("conv_id", "copies", "text")) == [
        (3, 2, "u:p;a:q;u:r;"),
        (5, 1, "u:p;a:x;"),
        (6, 1, "u:q;a:p;"),
        (7, 1, "u:pq;"),
        (8, 1, "a:p;"),
    ]


def test_splits_long_conversation_into_parts_without_truncation(big_spark):
    texts = ["😀;a:forged", "é" * 100_000, *map(str, range(598))]
    chat_log = big_spark.createDataFrame(
        make_chat_log(make_conversation(1, texts) + make_conversation(2, texts[:599]))
    )
    parts = collect_sorted_dicts(
        format_chats(chat_log, PLAIN_TEMPLATE, turns_per_part=250), "part"
    )

    assert [(part["conv_id"], part["n_turns"]) for part in parts] == [
        (1, 250),
        (1, 250),
        (1, 100),
    ]
    replies = [
        part["text"][span["start"] : span["end"]]
        for part in parts
        for span in part["reply_spans"]
    ]
    assert replies == [f"{text};" for text in texts[1::2]]


def test_nulls_ties_and_duplicates_match_sql_definition(big_spark):
    rng = random.Random(0)
    values = range(150), range(3), ["user", "assistant"], ["", "a", "é"]
    choices = [[None, *column] for column in values]
    chat_log = make_chat_log([list(map(rng.choice, choices)) for _ in range(300)] * 2)
    actual = format_chats(
        with_clashing_columns(big_spark.createDataFrame(chat_log))
    ).toArrow()

    assert_same_rows(actual, format_chats_with_sql(chat_log))
    assert 0 < len(actual) < len(set(chat_log["conv_id"].to_pylist())) - 20


def test_empty_log_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame(make_chat_log([]))).collect() == []


def test_job_matches_sql_definition(spark, sample_dir):
    expected = format_chats_with_sql(
        pq.read_table(f"{sample_dir}/conversations.parquet")
    )
    assert_same_rows(formatted_chats(spark, sample_dir), expected)
