"""Validate API responses and quarantine failed or malformed ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchlake import schemas
from matchlake.functions.json_text import with_parsed_json
from matchlake.operators.joins import union_by_name
from matchlake.sources.inputs import ResponseLogs
from matchlake.sources.table import LoadResult, Table, compact_for_write
from matchlake.sources.web import OK, call_error

# Sort key for responses: greater values are more recent.
RECENCY_COLUMNS = ("fetched_at", "response_id")

# Columns that identify the requested resource in each endpoint's log.
REQUEST_KEYS = {
    "account": ("nick", "tag"),
    "matchlist": ("puuid",),
    "match": ("matchId",),
}


@dataclass(frozen=True)
class ResponseSpec:
    """A response body schema and a SQL predicate that checks ``document`` for required fields."""

    schema: DataType
    is_complete: str


def build_match_spec(participant_type: DataType) -> ResponseSpec:
    """Build the spec for a match document whose participants are parsed as ``participant_type``."""
    return ResponseSpec(
        schemas.match_document_schema(participant_type),
        "document.info.gameCreation IS NOT NULL AND document.info.participants IS NOT NULL",
    )


ACCOUNT_SPEC = ResponseSpec(schemas.ACCOUNT, "document.puuid IS NOT NULL")
MATCHLIST_SPEC = ResponseSpec(schemas.MATCH_IDS, "document IS NOT NULL")
# Match spec for when participants only need to be counted.
MATCH_SUMMARY_SPEC = build_match_spec(schemas.prune_participant_schema())
RESPONSE_SPECS = {
    "account": ACCOUNT_SPEC,
    "matchlist": MATCHLIST_SPEC,
    "match": MATCH_SUMMARY_SPEC,
}


def filter_valid_responses(responses: DataFrame, spec: ResponseSpec) -> DataFrame:
    """Keep HTTP 200 responses with a well-formed body matching ``spec``, parsed as ``document``."""
    successful_responses = responses.filter(f"status = {OK}")
    parsed_responses = with_parsed_json(
        successful_responses, "document", "body", spec.schema
    )
    return parsed_responses.filter(spec.is_complete).drop("body")


def validate_responses(responses: DataFrame, spec: ResponseSpec) -> DataFrame:
    """Annotate each response with either its parsed ``document`` or a failure ``reason``.

    Possible reasons are ``no_answer``, ``http``, ``bad_json`` and ``wrong_shape``.
    """
    body = F.when(F.col("status") == OK, F.col("body"))
    is_valid = F.expr(spec.is_complete)
    return with_parsed_json(responses, "document", body, spec.schema).withColumns(
        {
            "document": F.when(is_valid, F.col("document")),
            "reason": F.when(~is_valid, F.coalesce(call_error(), F.lit("wrong_shape"))),
        }
    )


def get_invalid_responses(validated_responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the rows rejected by ``validate_responses``, in a schema shared by all endpoints."""
    return validated_responses.filter("reason IS NOT NULL").select(
        F.lit(endpoint).alias("endpoint"),
        "response_id",
        F.concat_ws("#", *REQUEST_KEYS[endpoint]).alias("asked_for"),
        "fetched_at",
        "status",
        "reason",
        "body",
    )


def get_all_invalid_responses(
    logs: ResponseLogs, validated_matches: DataFrame | None = None
) -> DataFrame:
    """Return invalid responses from all three logs, reusing ``validated_matches`` if provided."""
    validated_logs = {
        endpoint: validate_responses(log, RESPONSE_SPECS[endpoint])
        for endpoint, log in logs.by_endpoint().items()
    }
    if validated_matches is not None:
        validated_logs["match"] = validated_matches
    return union_by_name(
        get_invalid_responses(df, endpoint) for endpoint, df in validated_logs.items()
    )


def quarantine_responses(invalid_responses: DataFrame, quarantine: Table) -> LoadResult:
    """Append invalid responses that are not already quarantined, so reruns are idempotent."""
    if quarantine.exists():
        join_keys = ["endpoint", "response_id", "fetched_at"]
        invalid_responses = invalid_responses.join(
            quarantine.read(), join_keys, "left_anti"
        )
    return quarantine.append(compact_for_write(invalid_responses))
