"""Synthetic test data whose expected results can be calculated by hand."""

import json

from tests.building import (
    account,
    make_game,
    make_match_document,
    participant,
    request,
    make_response,
    write_inputs,
)

_COLUMNS = (
    "queueId",
    "lane",
    "championName",
    "win",
    "kills",
    "deaths",
    "assists",
    "visionScore",
)
_ROWS = [
    ("A", 0, 420, "TOP", "Arn", True, 5, 2, 3, 20),
    ("A", 1, 440, "TOP", "Arn", False, 1, 8, 0, 10),
    ("A", 2, 420, "MIDDLE", "Bel", True, 7, 0, 4, 30),
    ("A", 3, 420, "JUNGLE", "Vex", False, 2, 3, 5, 15),
    ("A", 4, 420, None, "Vex", True, 4, 4, 4, 25),
    ("A", 5, 440, "BOTTOM", "Lum", True, 0, 1, 20, 130),
    ("A", 6, 420, "TOP", "Arn", False, 3, 6, 1, 12),
    ("A", 6, 420, "TOP", "Arn", False, 3, 6, 1, 12),
    ("A", 7, 450, "MIDDLE", "Bel", True, 9, 9, 9, 0),
    ("A", 8, 420, "NONE", "Arn", False, 0, 0, 0, 0),
    ("B", 0, 420, "TOP", "Arn", True, 0, 0, 2, 5),
]

EXAMPLE_GAMES = [
    make_game(puuid, hour, **dict(zip(_COLUMNS, values)))
    for puuid, hour, *values in _ROWS
]


def write_weekly_inputs(input_dir, **ana_overrides):
    """Write inputs where Ana has one existing game and two new ones, one of them with Bo.

    Includes duplicates, invalid and unknown handles, failed requests and malformed responses.
    """
    ana = participant("ana", **ana_overrides)
    bo = participant("bo", win=False)
    return write_inputs(
        input_dir,
        roster=map(request, ["Ana#1", " Ana # 1", "Bo#2", "Nobody#3", "no separator"]),
        account_responses=[
            account("ana", "Ana#1"),
            account("bo", "Bo#2"),
            account(None, "Nobody#3", status=404),
        ],
        matchlist_responses=[
            make_response(["M2", "M1", "M1", "M0", "cut"], puuid="ana"),
            make_response(["M1", "M2"], puuid="bo"),
            make_response({}, minute=1, puuid="bo"),
        ],
        match_responses=[
            make_response(make_match_document(0, ana), matchId="M0"),
            make_response(
                make_match_document(1, ana, bo, participant("stranger")), matchId="M1"
            ),
            make_response(make_match_document(2, ana), matchId="M2"),
            make_response(None, minute=1, status=None, matchId="M2"),
            make_response(json.dumps(make_match_document(3, ana))[:-1], matchId="cut"),
        ],
        bronze_matches=[make_game("ana", 0)],
        stored_profiles=[{"puuid": "gone", "shard": "north"}],
    )
