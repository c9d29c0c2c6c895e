"""Tests for the web API client, using mock transports and dummy tokens."""

import io
import json
import urllib.error
import urllib.request
from datetime import timedelta
from email.message import Message

from matchlake.bronze.calls import fetch_matches
from matchlake.plans.extraction import Extraction
from matchlake.plans.refresh import refresh
from matchlake.sources.web import Response, Call, Client, http_get
from tests.building import make_input_df, make_match_document, participant, request
from tests.comparing import assert_same_rows, rows_of, column_values


def test_retries_only_transient_errors_and_isolates_failed_requests(spark, lake):
    responses_by_match = {
        "fine": [Response(200, "null")],
        "throttled": [Response(429, "{}"), Response(200, '{"é":1}')],
        "down": [Response(500, ""), Response(503, ""), Response(502, "")],
        "forbidden": [Response(403, "{}")],
        "page": [Response(200, "<html>")],
    }

    def transport(call):
        assert (call.headers, call.params) == ({"X-Token": "made-up"}, {"count": "20"})
        if call.request["matchId"] == "unreachable":
            raise RuntimeError(call.headers)
        return responses_by_match[call.request["matchId"]][call.attempt - 1]

    client = Client(
        transport, {"count": "20"}, {"X-Token": "made-up"}, backoff_seconds=0
    )
    match_ids_df = spark.createDataFrame(
        [*responses_by_match, "fine", "unreachable"], "string"
    ).toDF("matchId")
    response_table = lake.table("answers")

    assert_same_rows(
        fetch_matches(match_ids_df, client.fetch, response_table),
        [
            ("fine", 1, 200, 4, None),
            ("throttled", 2, 200, 7, None),
            ("down", 3, 502, 0, "http"),
            ("forbidden", 1, 403, 2, "http"),
            ("page", 1, 200, 6, "bad_json"),
            ("unreachable", 3, None, None, "no_answer"),
        ],
    )
    assert '{"é":1}' in column_values(response_table.read(), "body")
    assert "made-up" not in f"{rows_of(response_table.read())}{client}"


def test_rate_limit_applies_across_all_tasks(spark):
    client = Client(lambda call: Response(200, "1"), calls_per_second=40, workers=4)
    fetch_times = column_values(
        client.fetch(spark.range(44).selectExpr("string(id) AS url")), "fetched_at"
    )
    assert max(fetch_times) - min(fetch_times) >= timedelta(seconds=0.99)


def test_default_transport_returns_http_errors_as_responses(monkeypatch):
    sent_requests = []

    def mock_urlopen(http_request, timeout):
        sent_requests.append(
            (http_request.full_url, http_request.unredirected_hdrs, timeout)
        )
        headers = Message()
        headers["Retry-After"] = "7"
        raise urllib.error.HTTPError("", 429, "", headers, io.BytesIO("é".encode()))

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    response = http_get(
        Call("https://a.test/x?y=1", {"q": "a b"}, {"Token": "made-up"}, 5, 1, {})
    )

    assert response == Response(429, "é", retry_after=7)
    assert sent_requests == [("https://a.test/x?y=1&q=a+b", {"Token": "made-up"}, 5)]


def service(call_log, refused=None):
    """Return a ``fetch`` function for a mock API with six players who share three matches.

    URLs ending in ``refused`` return HTTP 403. All other calls are logged to ``call_log``.
    """
    puuids = [f"p{i}" for i in range(6)]
    bodies = {f"/by-handle/{puuid}/x": {"puuid": puuid} for puuid in puuids}
    bodies["/ids"] = ["M0", "M1", "M2"]
    bodies |= {
        f"/M{hour}": make_match_document(hour, *map(participant, puuids))
        for hour in range(3)
    }

    def transport(call):
        if refused and call.url.endswith(refused):
            return Response(403, "{}")
        with open(call_log, "a") as log:
            print(call.url, file=log)
        matching_bodies = [
            json.dumps(body)
            for suffix, body in bodies.items()
            if call.url.endswith(suffix)
        ]
        return (
            Response(200, *matching_bodies) if matching_bodies else Response(404, "{}")
        )

    return Client(transport, workers=1, give_up_after_refusals=1).fetch


def test_extraction_resumes_with_new_token_without_duplicate_calls(
    spark, lake, tmp_path
):
    handles = [f"p{i}#x" for i in range(6)] + ["p0 # x", "unknown#x", "invalid"]
    roster_df = make_input_df(spark, "roster", map(request, handles))
    call_log = tmp_path / "calls"

    first_run = Extraction(
        lake, "monday", service(call_log, refused="/ids"), calls_per_write=4
    )
    assert not first_run.run(roster_df)
    pending_df = (
        first_run.requests()
        .filter("outcome = 'waiting'")
        .select("endpoint", "tries", "status")
    )
    assert rows_of(pending_df) == [("matchlist", 0, None)] * 5 + [("matchlist", 1, 403)]

    second_run = Extraction(lake, "monday", service(call_log, refused="/M1"))
    assert not second_run.run(roster_df)

    final_run = Extraction(lake, "monday", service(call_log))
    assert final_run.run(roster_df) and final_run.run(roster_df)
    calls = call_log.read_text().splitlines()
    assert len(calls) == len(set(calls)) == 7 + 6 + 3
    assert column_values(final_run.requests(), "outcome") == ["failed"] + ["ok"] * 15
    assert column_values(final_run.requests(), "tries") == [1] * 14 + [2] * 2
    assert (
        column_values(refresh(lake, roster_df, final_run.logs()).players, "games")
        == [3] * 6
    )
