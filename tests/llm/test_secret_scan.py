"""The indexed secret scan matches a plain regex scan. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.queries import secret_spans
from matchlake.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    find_secrets,
    mask_secrets,
)
from matchlake.llm.trigrams import MATCH_ALL, Query, build_index, search
from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from tests.llm.texts import make_corpus_df, collect_sorted_dicts, with_clashing_columns

TEXT_FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "secret",
        "token",
        "API_KEY",
        "apikey",
        "to\u212aen",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "\ufeff",
        "short",
        "A1B2C3",
        "0123456789abcdef",
    ],
    *["token=", "0123456789abcdef" * 2, "ghp_" + "x" * 36, "xoxb-", "sk_live_", "AIza"],
    *["eyJaaaaaaaa.eyJbbbbbbbb.", "PRIVATE KEY-----\n"],
]
PATTERNS = [
    *(rule.pattern for rule in BASE_RULES),
    *["ab(cd|ef)+gh?i", "(abc)*def", "x(ab){2,3}[yz]"],
    *[r"\bkey[-_ ]?\d+|pin(?=x)", "abc|d", "é(?i:abc)"],
]


def secrets_in(text, rules=RULES, whole=()):
    spans = sorted(
        (match.start(0 if rule in whole else rule.group), index, match.end(rule.group))
        for index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": rules[index].kind, "start": start, "end": end}
        for start, index, end in spans
    ]


def masked(text):
    characters = list(text)
    for secret in secrets_in(text):
        characters[secret["start"] : secret["end"]] = "\0" * (
            secret["end"] - secret["start"]
        )
    return re.sub("\0+", "[SECRET]", "".join(characters))


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
@settings(deadline=None, max_examples=30)
def test_regex_matches_satisfy_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))), Query.of(pattern)
    )


def test_queries_require_trigrams_common_to_all_matches():
    query = Query.of("(?i)Pass(word|wd)=.+")
    assert matches_query("my passwd=", query) and not matches_query("pass word=", query)
    assert [rule.kind for rule in RULES if Query.of(rule.pattern) == MATCH_ALL] == [
        "hex"
    ]
    with pytest.raises(ValueError, match="empty"):
        Rule("anything", "a*")


def test_full_index_prunes_candidates_without_changing_results(spark):
    docs = make_corpus_df(
        spark, ["token=abcdefgh", "tok, spoken", "toke", "AKIA", None]
    )
    index = build_index(docs)
    queries = [Query.of("token"), Query.of("AKIA.")]

    assert rows_of(search(index, queries)) == [(0, 1), (1, 1), (3, 2)]
    assert_same_rows(find_secrets(docs, index=index), find_secrets(docs))


def test_scan_and_masking_match_regex_reference(big_spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    texts += ["token: secret: abcdefghij", "😀 password=abcdefgh " * 5000]
    docs = make_corpus_df(big_spark, texts)
    actual = [
        row["secrets"] for row in collect_sorted_dicts(find_secrets(docs), "doc_id")
    ]

    assert actual == list(map(secrets_in, texts))
    assert {secret["kind"] for secrets in actual for secret in secrets} == {
        r.kind for r in RULES
    }
    assert rows_of(mask_secrets(docs)) == list(enumerate(map(masked, texts)))


def test_handles_edge_case_rows(spark):
    secret_text = "token=abcdefgh"
    docs = make_corpus_df(
        spark,
        [None, "", secret_text, secret_text, "clean", secret_text],
        [1, 2, 3, 3, 3, None],
    )
    masked_docs = mask_secrets(with_clashing_columns(docs))

    assert masked_docs.columns == with_clashing_columns(docs).columns
    expected = [(id_, text and masked(text)) for id_, text in rows_of(docs)]
    assert_same_rows(masked_docs.select("doc_id", "text"), expected)
    assert_same_rows(
        find_secrets(docs), [(id_, secrets_in(text)) for id_, text in rows_of(docs)]
    )
    assert find_secrets(make_corpus_df(spark, [])).collect() == []


def test_job_reports_sample_secrets_without_python_udfs(spark, sample_dir):
    def format_spans(secrets):
        return ",".join(":".join(map(str, secret.values())) for secret in secrets)

    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        base_secrets = secrets_in(doc["text"], BASE_RULES, whole=BASE_RULES)
        counts = [
            sum(secret["kind"] == rule.kind for secret in base_secrets)
            for rule in BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_secrets).encode()).hexdigest()
        spans = format_spans(secrets_in(doc["text"], whole=BASE_RULES))
        expected.append((doc["doc_id"], *counts, digest, spans))
    result = secret_spans(spark, sample_dir)

    assert_same_rows(result, expected)
    assert any(row[-1] for row in expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_job_reports_full_assignment_span_when_value_meets_min_length(spark, tmp_path):
    # These credentials are fake. Each case is (text, counts, base spans, extra spans).
    cases = [
        ('😀 Token = "' + "0f" * 16 + '"', (1, 0, 1), ["assign:2:43", "hex:11:43"], []),
        ("password=1234567 api_key:12345678", (1, 0, 0), ["assign:17:33"], []),
        (
            "secret=AKIA0123456789AB AKIA0123456789A",
            (1, 1, 0),
            ["assign:0:23", "access:7:23"],
            [],
        ),
        ("0" * 31 + "apikey=12345678", (1, 0, 1), ["hex:0:32", "assign:31:46"], []),
        ("token=ghp_" + "x" * 36, (1, 0, 0), ["assign:0:46"], ["github:6:46"]),
        ("PRIVATE KEY-----\n" + "Z" * 40, (0, 0, 0), [], ["private_key:17:57"]),
        ("token: secret: abcdefghij", (0, 0, 0), [], []),
        (None, (0, 0, 0), [], []),
    ]
    make_corpus_df(spark, [text for text, *_ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            id_,
            *counts,
            hashlib.sha256(",".join(base).encode()).hexdigest(),
            ",".join(base + extra),
        )
        for id_, (_, counts, base, extra) in enumerate(cases)
    ]

    assert_same_rows(secret_spans(spark, str(tmp_path)), expected)
