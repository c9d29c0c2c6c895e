"""Small input tables that cover the edge cases their schemas allow.

The data is skewed: one player, one handle and one match each account for about a third of their
table. Ties, duplicates and nulls appear wherever possible. All data is synthetic, and the malformed
response bodies are intentional.
"""

import json
import random
from datetime import timedelta

from matchlake.schemas import COUNTERS, ITEM_SLOTS, STATS
from tests.building import NEW_YEAR, request, make_response, hour_to_epoch_ms

HOT_KEY_PLAYER = "busy"
HOT_KEY_MATCH = "M_crowd"

PLAYERS = [
    HOT_KEY_PLAYER,
    "Busy",
    "",
    "é/ *~",
    "𠮷",
    "ｚ",
    *(f"p{n}" for n in range(24)),
]
MATCHES = [HOT_KEY_MATCH, "", "m 1", *(f"M{i}" for i in range(330))]
CHAMPIONS = ["Arn", "ARN", "Bel'ix", "Cyr", "Düna", "Eld", "Fyr", "Gol", "", "𠮷", "ｚ"]
LANES = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM"]

EDGE_CASE_VALUES = {
    "teamId": [None, 300],
    "championName": [None],
    "lane": [None, "NONE", "nan", "null", "NA", "", "none", " TOP", "007", "a/b=c%"],
    "win": [None],
    **dict.fromkeys(
        COUNTERS, [None, -1, 130, 40_000, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
    ),
}
EDGE_CASE_START_TIMES = [
    0,
    -1,
    1_200_000_000_000,
    hour_to_epoch_ms(24 * 121 + 3),
    hour_to_epoch_ms(24 * 121 + 3) - 1,
]
EDGE_CASE_HANDLES = [
    None,
    "",
    "#",
    "plain",
    "a＃b",
    "ab#c",
    "a#bc",
    "abc#",
    "a#b#c",
    "é%+ /#*~",
]
WHITESPACE_PADDING = ["", "", "", " ", "\t", "\n", "\xa0", "　"]
CHALLENGES = [
    {"hits": 3, "share": 0.25},
    {
        "hits": -2,
        "Hits": 1e3,
        "text": "12",
        "flag": True,
        "none": None,
        "deep": {"a": 1},
    },
    {},
]
PERKS = [
    {"styles": [{"style": 510}, {"style": 520}]},
    {"styles": [{"style": 510}]},
    {"styles": [{}, {"style": 520}]},
    {"styles": []},
]
EXTRA_FIELDS = [
    {},
    {"objectiveSteals": 2, "styles": [{"style": 1}]},
    {
        "Kills": 4,
        "a.b": "dotted",
        "never": None,
        "load_id": 7,
        "fetched_at": "noon",
        "": 1,
    },
    {"ratio": 1, "mixed": [1], "with `tick": {}},
    {"ratio": 0.5, "mixed": "text"},
]


def generate_edge_case_tables(seed=5):
    """Generate the rows of each input table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "roster": [request(generator.typed_handle()) for _ in range(150)],
        "account_responses": [generator.account_response() for _ in range(150)],
        "matchlist_responses": [generator.matchlist_response() for _ in range(90)],
        "match_responses": [generator.match_response() for _ in range(210)],
        "bronze_matches": generator.bronze(),
        "stored_profiles": [generator.profile() for _ in range(36)],
    }


class _RowGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.starts = {match_id: self.start() for match_id in MATCHES}
        self.line_ups = {match_id: self.line_up() for match_id in MATCHES}
        self.recent = MATCHES[:60]
        self.handles = [f"name{i}#007" for i in range(25)] + EDGE_CASE_HANDLES

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def now_and_then(self, edge_cases, default, probability=0.05):
        return self.choice(edge_cases) if self.random() < probability else default

    def start(self):
        hour = 24 * 3 * self.randrange(55) + self.randrange(8)
        return self.now_and_then(
            EDGE_CASE_START_TIMES,
            hour_to_epoch_ms(hour) + self.choice([0, 0, 1, 60_000]),
        )

    def line_up(self):
        group_start = self.randrange(0, len(PLAYERS), 6)
        return [
            HOT_KEY_PLAYER,
            *self.sample(
                PLAYERS[max(group_start, 1) : group_start + 6], self.randrange(5)
            ),
        ]

    def participant(self, puuid):
        defaults = {
            "teamId": self.skewed([100, 200]),
            "championName": self.skewed(CHAMPIONS),
            "lane": self.skewed(LANES),
            "win": self.random() < 0.5,
            **{stat: self.choice([0, 0, 1, 2, 8, 23, 40]) for stat in STATS},
            **{
                slot: self.choice([0, 0, 9, 10, 200, 1001, 3000]) for slot in ITEM_SLOTS
            },
        }
        return {"puuid": puuid} | {
            name: self.now_and_then(
                EDGE_CASE_VALUES[name], value, 0.01 if name in COUNTERS else 0.06
            )
            for name, value in defaults.items()
        }

    def queue(self):
        return self.now_and_then([None, 450], self.choice([420, 440]), 0.1)

    def stored_text(self, values):
        text = json.dumps(self.choice(values))
        malformed = [
            None,
            "nan",
            "",
            "[1]",
            text[:-1],
            text + "}",
            text.replace('"', "'"),
        ]
        return self.now_and_then(malformed, text, 0.3)

    def bronze(self):
        participant_keys = [
            (match_id, puuid)
            for match_id, players in self.line_ups.items()
            for puuid in players
        ]
        participant_keys += [
            (hot_match_id, puuid)
            for hot_match_id in MATCHES[:3]
            for puuid in self.sample(PLAYERS, 24)
        ]
        rows_by_key = {}
        for match_id, puuid in participant_keys:
            row = self.participant(puuid) | {
                "matchId": match_id,
                "gameCreation": self.now_and_then(
                    [self.start()], self.starts[match_id]
                ),
                "queueId": self.queue(),
                "pingCount": self.choice([None, 3]),
                "challenges": self.stored_text(CHALLENGES),
                "perks": self.stored_text(PERKS),
            }
            day_offset = max(row["gameCreation"] - hour_to_epoch_ms(0), 0) // (
                hour_to_epoch_ms(24) - hour_to_epoch_ms(0)
            )
            for _ in range(self.choice([1, 1, 2, 3])):
                fetched_at = NEW_YEAR + timedelta(
                    days=day_offset + self.choice([0, 1, 1, 7, 70])
                )
                correction = self.now_and_then(
                    [{"visionScore": 99}, {"queueId": 450}], {}, 0.1
                )
                rows_by_key[puuid, match_id, fetched_at] = (
                    row | correction | {"fetched_at": fetched_at}
                )
        rows = list(rows_by_key.values())
        return rows + self.sample(rows, 100) + rows[:1] * 300

    def answer(self, document, **request_params):
        text = json.dumps(
            document,
            indent=self.choice([None, 1]),
            sort_keys=self.random() < 0.5,
            ensure_ascii=self.random() < 0.5,
        )
        malformed = [
            None,
            "",
            " ",
            "null",
            "{}",
            "7",
            "<html>",
            text[:-1],
            text + "x",
            text + text,
        ]
        status = self.now_and_then([None, 403, 403, 403, 404, 429, 500], 200, 0.25)
        body = self.now_and_then(malformed, text, 0.2)
        return make_response(body, self.randrange(40) * 2.5, status, **request_params)

    def typed_handle(self):
        handle = self.skewed(self.handles)
        return handle and self.choice(WHITESPACE_PADDING) + handle.replace(
            "#", self.choice(WHITESPACE_PADDING) + "#", 1
        )

    def account_response(self):
        handle = self.skewed(
            [handle for handle in self.handles if handle and "#" in handle]
        )
        nick, tag = handle.split("#", 1)
        owner_puuid = PLAYERS[self.handles.index(handle) % len(PLAYERS)]
        document = {
            "puuid": self.now_and_then([None, *PLAYERS[:3]], owner_puuid, 0.1),
            "gameName": self.now_and_then(
                [None, nick.upper(), 'say "hi"\n'], nick, 0.3
            ),
            self.now_and_then(["TagLine"], "tagLine"): tag,
        }
        return self.answer(document, nick=nick, tag=tag)

    def matchlist_response(self):
        puuid = self.skewed(PLAYERS)
        match_ids = [
            match_id for match_id in self.recent if puuid in self.line_ups[match_id]
        ]
        match_ids += (
            self.choices([None, "never_fetched", *self.recent], k=3) + match_ids[:1]
        )
        unknown_ids = [f"new{i}" for i in range(20)]
        return self.answer(
            self.now_and_then([[], [None], unknown_ids], match_ids, 0.2), puuid=puuid
        )

    def match_response(self):
        match_id = self.skewed(self.recent)
        extra_puuids = self.choices(["BOT", "BOT", None, "stranger", *PLAYERS], k=4)
        nested_fields = [
            {},
            {"challenges": self.choice(CHALLENGES), "perks": self.choice(PERKS)},
        ]
        participants = [
            self.participant(puuid)
            | self.choice(nested_fields)
            | self.choice(EXTRA_FIELDS)
            for puuid in self.line_ups[match_id] + extra_puuids
        ]
        offset_ms = self.choice([0, 0, 60_000, -60_001, 200 * 86_400_000])
        info = {
            "gameCreation": self.now_and_then(
                [None], self.starts[match_id] + offset_ms
            ),
            "queueId": self.queue(),
            "participants": self.now_and_then(
                [None, [], [None, {}]], participants, 0.15
            ),
        }
        metadata = {
            "text": '{"not":"opened"}',
            "small": 1e-7,
            "half": 0.5,
            "yes": True,
            "none": {},
        }
        for level in range(self.choice([0, 1, 14])):
            metadata = {f"level{level}": metadata, "list": [[level], None]}
        return self.answer({"metadata": metadata, "info": info}, matchId=match_id)

    def profile(self):
        row = {
            "puuid": self.skewed([*PLAYERS, "gone"]),
            "gameName": "old",
            "tagLine": "1",
        }
        return {
            name: self.now_and_then([None], value, 0.1) for name, value in row.items()
        } | {"shard": self.choice([None, "north", "south"])}
