"""Test the CLI in-process, using a dummy API token."""

import json
import re
from functools import partial
from pathlib import Path

import pytest

from matchlake import cli
from matchlake.catalog import discover_jobs
from matchlake.gold.form import get_kpi_table
from matchlake.sources.web import Response, Client
from tests.building import (
    make_bronze_df,
    make_game,
    make_match_document,
    participant,
    write_inputs,
)
from tests.comparing import column_values
from tests.worked_example import write_weekly_inputs


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_each_layer_runs_independently(run, lake, tmp_path):
    input_dir = write_weekly_inputs(tmp_path / "inputs")
    run("start", lake.root, "--bronze", f"{input_dir}/bronze_matches.parquet")
    assert re.search(
        r"now has 5\..*ana\| +4\|",
        run("ingest", lake.root, "--inputs", input_dir),
        re.S,
    )
    assert (lake.bronze.state().rows, lake.silver.state().rows) == (5, 1)

    assert re.search(
        r"now has 4\..*mark_local.*Arn", run("load", lake.root, "--update-kpis"), re.S
    )
    assert run("load", lake.root) == "Nothing is new. Silver has 4 rows.\n"
    assert column_values(get_kpi_table(lake).read(), "games") == [1, 3]

    run("backfill", lake.root)
    assert f"{lake.root}/silver/_replaced/matches/" in run("compact", lake.root)
    assert (lake.bronze.state().rows, lake.silver.state().rows) == (4, 4)

    with pytest.raises(SystemExit, match="analyse first"):
        run("show", lake.root, "ana#1")
    run("analyse", lake.root)
    assert "100.00%" in run("show", lake.root, "ana#1")
    with pytest.raises(SystemExit, match="No known player"):
        run("show", lake.root, "nobody#1")


def test_report_is_written_to_lake(spark, run, lake):
    lake.bronze.append(make_bronze_df(spark, make_game("a", 0), make_game("a", 1)))
    run("load", lake.root)
    run("report", lake.root, "win_streaks")

    assert column_values(lake.table("reports/win_streaks").read(), "longest_wins") == [
        2
    ]


def test_refresh_fetches_single_handle_from_api(run, lake, monkeypatch):
    bodies_by_url = {
        "https://europe.api.example/account/v1/accounts/by-handle/Ana/1": {
            "puuid": "ana"
        },
        "https://europe.api.example/match/v5/matches/by-puuid/ana/ids": ["M0"],
        "https://europe.api.example/match/v5/matches/M0": make_match_document(
            0, participant("ana")
        ),
    }

    def fake_transport(request):
        is_authorized = request.headers == {"X-Token": "made-up"}
        return (
            Response(200, json.dumps(bodies_by_url[request.url]))
            if is_authorized
            else Response(403, "{}")
        )

    monkeypatch.setattr(cli, "Client", partial(Client, fake_transport, workers=1))
    command = ["refresh", lake.root, "--handle", "Ana#1", "--service", "region=europe"]

    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "expired")
    with pytest.raises(SystemExit, match="token was refused"):
        run(*command)
    assert not lake.profiles.exists()

    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up")
    assert "Arn" in run(*command)


def test_docs_list_all_jobs():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(discover_jobs())


def test_job_can_be_listed_run_saved_and_resumed(spark, run, lake, tmp_path):
    input_dir = write_inputs(tmp_path / "inputs", bronze_matches=[make_game("a", 0)])
    assert "champion_pool" in run("jobs")

    run("run", "champion_pool", input_dir, "--output", tmp_path / "pool")
    assert column_values(
        spark.read.parquet(str(tmp_path / "pool")), "championName"
    ) == ["Arn"]

    run("run", "streaming_silver", input_dir, "--lake", lake.root)
    assert lake.silver.state().rows == 1
    with pytest.raises(SystemExit, match="streaming"):
        run("run", "champion_pool", input_dir, "--lake", lake.root)
