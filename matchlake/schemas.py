"""Column groups, table schemas and API response schemas."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

STATS = (
    "kills",
    "deaths",
    "assists",
    "totalDamageDealtToChampions",
    "goldEarned",
    "visionScore",
    "totalMinionsKilled",
)
ITEM_SLOTS = tuple(f"item{slot}" for slot in range(7))
# The last slot holds a trinket, which is not part of a build.
BUILD_SLOTS = ITEM_SLOTS[:-1]
COUNTERS = STATS + ITEM_SLOTS

# The API returns this same puuid for every bot.
BOT_PUUID = "BOT"


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *make_struct(**fields)])


def _response_log_schema(*keys: str) -> StructType:
    return make_struct(
        response_id=LONG,
        **dict.fromkeys(keys, STRING),
        fetched_at=TIMESTAMP,
        status=INT,
        body=STRING,
    )


ROSTER = make_struct(request_id=LONG, handle=STRING, submitted_at=TIMESTAMP)
ACCOUNT_RESPONSES = _response_log_schema("nick", "tag")
MATCHLIST_RESPONSES = _response_log_schema("puuid")
MATCH_RESPONSES = _response_log_schema("matchId")

ACCOUNT = make_struct(puuid=STRING, gameName=STRING, tagLine=STRING)
STORED_PROFILES = extend_schema(ACCOUNT, shard=STRING)
# Every account ever resolved, with the ID of the last profile table load that included it.
KNOWN_PLAYERS = extend_schema(ACCOUNT, seen_in=INT)
MATCH_IDS = ArrayType(STRING)

# Nested participant fields. Declaring them as strings makes Spark's parser keep the raw JSON.
NESTED_FIELDS = ("challenges", "perks", "styles")

PARTICIPANT = make_struct(
    puuid=STRING,
    teamId=LONG,
    championName=STRING,
    lane=STRING,
    win=BOOLEAN,
    **dict.fromkeys(COUNTERS, LONG),
    pingCount=LONG,
    objectiveSteals=LONG,
    **dict.fromkeys(NESTED_FIELDS, STRING),
)


def prune_participant_schema(*fields: str) -> StructType:
    """Return the participant schema pruned to ``fields``, so that the parser skips the rest."""
    return StructType([PARTICIPANT[name] for name in fields])


def match_document_schema(participant_type: DataType = PARTICIPANT) -> StructType:
    """Return the match response schema, with participants parsed as ``participant_type``."""
    info = make_struct(
        gameCreation=LONG,
        queueId=LONG,
        gameDuration=LONG,
        participants=ArrayType(participant_type),
    )
    return make_struct(info=info)


BRONZE = make_struct(
    puuid=STRING,
    matchId=STRING,
    gameCreation=LONG,
    queueId=LONG,
    teamId=LONG,
    championName=STRING,
    lane=STRING,
    win=BOOLEAN,
    **dict.fromkeys(COUNTERS, LONG),
    pingCount=LONG,
    challenges=STRING,
    perks=STRING,
    fetched_at=TIMESTAMP,
)

# Games of accounts monitored for takeovers, limited to the columns required for cleaning.
WATCHED_GAMES = StructType(
    [
        BRONZE[name]
        for name in ("puuid", "gameCreation", "queueId", "championName", "lane", "win")
    ]
    + [BRONZE[name] for name in COUNTERS]
)

SILVER = make_struct(
    puuid=STRING,
    fecha_local=TIMESTAMP,
    championName=STRING,
    lane=STRING,
    kda=DOUBLE,
    win=BOOLEAN,
    **dict.fromkeys(COUNTERS, INT),
    gameCreation=LONG,
)

# Quarantined ranked bronze rows, with the names of the counters that failed validation.
BAD_COUNTERS = extend_schema(
    StructType([field for field in BRONZE if field.name not in NESTED_FIELDS]),
    bad_counters=STRING,
)

UNUSABLE_RESPONSES = make_struct(
    endpoint=STRING,
    response_id=LONG,
    asked_for=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    reason=STRING,
    body=STRING,
)

KPI_COLUMNS = (
    "win_rate",
    "win_rate_delta",
    "kda",
    "kda_delta",
    "vision",
    "vision_delta",
)
PLAYER_KPIS = make_struct(
    puuid=STRING, games=LONG, **dict.fromkeys(KPI_COLUMNS, DOUBLE)
)
