"""Licence notices are detected at any position in a text, without false positives."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.llm.licenses import NoticeIndex, scan_licenses
from matchlake.llm.notices import NOTICES, Notice
from matchlake.llm.queries import license_notices
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    make_corpus_df,
    collect_sorted_dicts,
    replace_words,
    make_text,
    with_clashing_columns,
)


def make_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(wording, text, window_factor):
    notice_shingles = make_shingles(wording)
    text_shingles = make_shingles(text)
    width = int(window_factor * len(notice_shingles))
    windows = (
        text_shingles[start : start + width] for start in range(len(text_shingles))
    )
    return max(
        len(set(notice_shingles).intersection(window)) for window in windows
    ) / len(set(notice_shingles))


def test_distinguishes_and_locates_every_default_notice():
    prefixes = [f"😀 {make_text(seed % 67, seed)}\n" for seed in range(len(NOTICES))]
    wordings = [notice.wording.upper().replace(" ", "\n * ") for notice in NOTICES]
    texts = [
        f"{prefix}{wording}. {make_text(9, 0)}"
        for prefix, wording in zip(prefixes, wordings)
    ]
    actual = NoticeIndex(NOTICES, 0.8, 1e-4).scan(pa.array(texts)).to_pylist()

    for notice, prefix, wording, matches in zip(NOTICES, prefixes, wordings, actual):
        expected = notice.license, notice.terms, 1, len(prefix), len(prefix + wording)
        assert [tuple(match.values()) for match in matches] == [expected]


def test_scan_of_edited_notices_matches_brute_force():
    rng = random.Random(0)
    notices = [
        Notice(str(size), "permissive", make_text(size, size))
        for size in (8, 15, 27, 60, 130)
    ]
    sampled = [rng.choice(notices) for _ in range(300)]
    texts = [
        f"{make_text(rng.randrange(200), -k)} {replace_words(notice.wording, rng.randint(1, 7), k)} end"
        for k, notice in enumerate(sampled, 1000)
    ]
    actual = NoticeIndex(notices, 0.8, 1e-4).scan(pa.array(texts)).to_pylist()

    scores = [
        best_containment(notice.wording, text, 1.25)
        for notice, text in zip(sampled, texts)
    ]
    assert 50 < sum(score >= 0.8 for score in scores) < 250
    for notice, score, matches in zip(sampled, scores, actual):
        expected = [(notice.license, score)] if score >= 0.8 else []
        assert [
            (match["license"], match["containment"]) for match in matches
        ] == expected


def test_distant_notice_fragments_do_not_match():
    halves = make_text(15, 1), make_text(15, 2)
    index = NoticeIndex([Notice("X", "permissive", " ".join(halves))], 0.8, 1e-4)
    assert index.scan(
        pa.array([f" {make_text(300, 3)} ".join(halves)])
    ).to_pylist() == [[]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        NoticeIndex([Notice("X", "permissive", "too short")], 0.8, 1e-4)


def test_handles_edge_case_rows(spark):
    two_notice_text = (
        f"Released under the MIT License. {make_text(80_000, 1)} All rights reserved"
    )
    docs = make_corpus_df(
        spark,
        [None, "", two_notice_text, "cc by-sa 4.0", "cc by-sa 4.0"],
        [1, 2, None, 3, 3],
    )
    assert_same_rows(
        scan_licenses(with_clashing_columns(docs)).drop("matches"),
        [
            (1, [], None),
            (2, [], None),
            (None, ["All-Rights-Reserved", "MIT"], "reserved"),
            *[(3, ["CC-BY-SA-4.0"], "copyleft")] * 2,
        ],
    )
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []


def test_job_finds_sample_notices_without_shuffle(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    notice_shingles = [
        (notice.license, set(make_shingles(notice.wording))) for notice in NOTICES
    ]
    result = license_notices(spark, sample_dir)
    actual = collect_sorted_dicts(result, "doc_id")

    assert any(
        row["licenses"] for row in actual
    ) and "Exchange" not in get_physical_plan(result)
    for doc, row in zip(docs, actual, strict=True):
        doc_shingles = set(make_shingles(doc["text"]))
        scores = [
            (name, len(shingles & doc_shingles) / len(shingles))
            for name, shingles in notice_shingles
        ]
        full_matches, candidates = (
            {name for name, score in scores if score >= threshold}
            for threshold in (1, 0.8)
        )
        assert full_matches <= set(row["licenses"]) <= candidates
