"""Builders for test input rows. All players, matches and responses are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake import schemas
from matchlake.functions.clock import HOUR_MS

INPUT_SCHEMAS = {
    "roster": schemas.ROSTER,
    "account_responses": schemas.ACCOUNT_RESPONSES,
    "matchlist_responses": schemas.MATCHLIST_RESPONSES,
    "match_responses": schemas.MATCH_RESPONSES,
    "bronze_matches": schemas.BRONZE,
    "stored_profiles": schemas.STORED_PROFILES,
    "watched_games": schemas.WATCHED_GAMES,
}

NEW_YEAR = datetime(2024, 1, 1)
NEW_YEAR_MS = 1_704_067_200_000

_ids = count(1)


def hour_to_epoch_ms(hour):
    """Convert an offset in hours from the start of 2024 to epoch milliseconds."""
    return NEW_YEAR_MS + round(hour * HOUR_MS)


def participant(puuid, **fields):
    """Build a winning top-lane participant with all counters at 0, unless overridden by ``fields``."""
    defaults = {"teamId": 100, "championName": "Arn", "lane": "TOP", "win": True}
    return {"puuid": puuid, **defaults, **dict.fromkeys(schemas.COUNTERS, 0), **fields}


def make_game(puuid, hour, **fields):
    """Build a bronze row for a ranked match that started at ``hour`` and was fetched an hour later."""
    match = {
        "matchId": f"M{hour}",
        "gameCreation": hour_to_epoch_ms(hour),
        "queueId": 420,
        "fetched_at": NEW_YEAR + timedelta(hours=hour + 1),
    }
    return participant(puuid, **match | fields)


def request(handle):
    return {"request_id": next(_ids), "handle": handle, "submitted_at": NEW_YEAR}


def make_response(body, minute=0, status=200, **asked_for):
    """Build a response log row. ``body`` is serialized as JSON unless it is a string or ``None``."""
    return {
        "response_id": next(_ids),
        **asked_for,
        "fetched_at": NEW_YEAR + timedelta(minutes=minute),
        "status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def account(puuid, handle, **response_fields):
    nick, tag = handle.split("#", 1)
    body = {"puuid": puuid, "gameName": nick, "tagLine": tag}
    return make_response(body, nick=nick, tag=tag, **response_fields)


def make_match_document(hour, *participants, **info):
    defaults = {
        "gameCreation": hour_to_epoch_ms(hour),
        "queueId": 420,
        "participants": participants,
    }
    return {"info": defaults | info}


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_bronze_df(spark, *games):
    return make_input_df(spark, "bronze_matches", games)


def write_inputs(data_dir, **tables):
    """Add a Parquet file to each input table in ``data_dir``, empty if no rows are given for it."""
    for table_name in INPUT_SCHEMAS:
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            table_dir / f"{next(_ids)}.parquet",
        )
    return str(data_dir)
