"""Match-history analytics on Spark: keep a lake up to date, or run one job over input tables."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchlake.bronze.fetches import compact
from matchlake.bronze.ingest import preview_bronze, ingest
from matchlake.catalog import discover_jobs
from matchlake.functions.clock import LOCAL_TIMEZONE
from matchlake.functions.urls import Service
from matchlake.gold.dashboard import get_player_dashboard
from matchlake.gold.form import refresh_kpis
from matchlake.gold.report import analyse
from matchlake.plans.extraction import Extraction
from matchlake.plans.migration import (
    migrate_histories,
    read_player_folders,
    bootstrap_lake,
)
from matchlake.plans.refresh import refresh
from matchlake.plans.reports import REPORTS, publish_report
from matchlake.plans.restatement import restate
from matchlake.schemas import ROSTER
from matchlake.session import build_session
from matchlake.silver import loading
from matchlake.silver.audit import load_preview
from matchlake.silver.cleaning import CleaningRules
from matchlake.sources.inputs import Inputs, ResponseLogs
from matchlake.sources.lake import Lake
from matchlake.sources.table import TableMissingError
from matchlake.sources.web import Client

# The environment variable that holds the API access token.
TOKEN_ENV_VAR = "MATCHLAKE_TOKEN"

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, logging the row counts of every write."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    arguments.command(arguments)


def _start(arguments: argparse.Namespace) -> None:
    """Bootstrap a lake from existing bronze and profile files."""
    bootstrap_lake(
        _open_lake(arguments),
        arguments.bronze,
        arguments.profiles,
        _build_rules(arguments),
    )


def _import(arguments: argparse.Namespace) -> None:
    """Migrate match histories from per-handle folders into the shared tables."""
    lake = _open_lake(arguments)
    histories = read_player_folders(lake, arguments.folders)
    migrate_histories(lake, histories, _build_rules(arguments)).players.show(
        arguments.rows
    )


def _refresh(arguments: argparse.Namespace) -> None:
    """Run ingest, load and analyse in order."""
    lake = _open_lake(arguments)
    report = refresh(
        lake, *_load_roster_and_logs(lake, arguments), _build_rules(arguments)
    )
    report.players.show(arguments.rows)


def _ingest(arguments: argparse.Namespace) -> None:
    """Fetch the roster's recent matches, append them to bronze, and preview the table."""
    lake = _open_lake(arguments)
    append_result = ingest(lake, *_load_roster_and_logs(lake, arguments)).bronze
    print(
        f"Bronze gained {append_result.rows_added} rows and now has {append_result.rows_stored}."
    )
    preview_bronze(lake).show(arguments.rows)


def _load(arguments: argparse.Namespace) -> None:
    """Load bronze games newer than each player's watermark into silver, and preview them."""
    lake = _open_lake(arguments)
    rules = _build_rules(arguments)
    load_result = loading.load_unprocessed_bronze(lake, rules)
    if load_result.rows_added:
        print(
            f"Silver gained {load_result.rows_added} rows and now has {load_result.rows_stored}."
        )
        load_preview(lake.silver, load_result, rules).show(arguments.rows)
    else:
        print(f"Nothing is new. Silver has {load_result.rows_stored} rows.")
    if arguments.update_kpis:
        refresh_kpis(lake)


def _analyse(arguments: argparse.Namespace) -> None:
    """Rebuild the dashboard tables from silver."""
    analyse(_open_lake(arguments)).show(arguments.rows)


def _report(arguments: argparse.Namespace) -> None:
    """Rebuild the named reports, each in its own table under reports/."""
    lake = _open_lake(arguments)
    for name in arguments.names:
        publish_report(lake, name).show(arguments.rows)


def _backfill(arguments: argparse.Namespace) -> None:
    """Backfill silver with late-arriving games that incremental loads skipped."""
    lake = _open_lake(arguments)
    loading.backfill(lake, lake.bronze.read(), _build_rules(arguments))


def _restate(arguments: argparse.Namespace) -> None:
    """Restate silver to keep only the latest fetch of each game, and update the affected KPIs."""
    lake = _open_lake(arguments)
    restate(lake, lake.bronze.read(), _build_rules(arguments)).show(arguments.rows)


def _compact(arguments: argparse.Namespace) -> None:
    """Deduplicate bronze fetches, cluster silver by player, and list unused folders."""
    lake = _open_lake(arguments)
    compact(lake.bronze)
    loading.cluster_by_player(lake.silver)
    print(*lake.bronze.unused_folders(), *lake.silver.unused_folders(), sep="\n")


def _show(arguments: argparse.Namespace) -> None:
    """Print one player's dashboard cards, champion pool and latest games."""
    try:
        dashboard = get_player_dashboard(_open_lake(arguments), arguments.handle)
    except (ValueError, LookupError) as exc:
        raise SystemExit(exc) from exc
    except TableMissingError as exc:
        raise SystemExit(
            "There are no dashboard tables yet. Run analyse first"
        ) from exc
    for df in (dashboard.cards, dashboard.champion_pool, dashboard.games):
        df.show(arguments.rows, truncate=False)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs that run over a folder of input tables."""
    for name, job in discover_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job over a folder of input tables, and print or write its result."""
    job = discover_jobs()[arguments.job]
    if arguments.lake and "lake" not in inspect.signature(job).parameters:
        raise SystemExit("Only the streaming jobs take --lake")
    job_kwargs = {"lake": _open_lake(arguments)} if arguments.lake else {}
    result = job(_create_session(arguments), arguments.inputs, **job_kwargs)
    if arguments.output:
        result.write.options(**dict(arguments.storage)).parquet(arguments.output)
    else:
        result.show(arguments.rows)


def _load_roster_and_logs(
    lake: Lake, arguments: argparse.Namespace
) -> tuple[DataFrame, ResponseLogs]:
    """Return the roster and response logs from ``--inputs`` if set, or run a live extraction."""
    if arguments.inputs:
        inputs = Inputs(lake.spark, arguments.inputs)
        return inputs.roster, inputs.logs
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"Put the service's access token in {TOKEN_ENV_VAR}")

    now = datetime.now(UTC).replace(tzinfo=None)
    if arguments.roster:
        roster = lake.spark.read.schema(ROSTER).parquet(arguments.roster)
    else:
        requests = [
            (request_id, handle, now)
            for request_id, handle in enumerate(arguments.handle)
        ]
        roster = lake.spark.createDataFrame(requests, ROSTER)
    client = Client(
        headers={arguments.token_header: os.environ[TOKEN_ENV_VAR]},
        calls_per_second=arguments.calls_per_second,
        give_up_after_refusals=5,
    )
    name = arguments.extraction or f"{now:%Y%m%d-%H%M%S}"
    extraction = Extraction(
        lake, name, client.fetch, Service(**dict(arguments.service))
    )
    if not extraction.run(roster):
        raise SystemExit(
            f"The token was refused. Renew it and add --extraction {name} to resume"
        )
    return roster, extraction.logs()


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _open_lake(arguments: argparse.Namespace) -> Lake:
    return Lake(
        _create_session(arguments), arguments.lake, options=dict(arguments.storage)
    )


def _build_rules(arguments: argparse.Namespace) -> CleaningRules:
    return CleaningRules(zone=arguments.zone)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument("--conf", **setting_kwargs, help="a Spark setting")
    common_parser.add_argument(
        "--storage", **setting_kwargs, help="a storage option, such as fs.s3a.endpoint"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    lake_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    lake_parser.add_argument("lake", help="the lake's root folder")

    cleaning_parser = argparse.ArgumentParser(add_help=False)
    cleaning_parser.add_argument(
        "--zone", default=LOCAL_TIMEZONE, help="the zone in which games are dated"
    )

    fetch_parser = argparse.ArgumentParser(add_help=False)
    source_group = fetch_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--handle", action="append", help="a nick#tag to fetch")
    source_group.add_argument("--roster", help="a Parquet table of handles to fetch")
    source_group.add_argument(
        "--inputs", help="a folder with a roster and recorded answers"
    )
    fetch_parser.add_argument(
        "--extraction", help="the name of a stopped extraction to resume"
    )
    fetch_parser.add_argument(
        "--service", **setting_kwargs, help="the service's host, region or a path"
    )
    fetch_parser.add_argument(
        "--token-header", default="X-Token", help=f"carries ${TOKEN_ENV_VAR}"
    )
    fetch_parser.add_argument(
        "--calls-per-second", type=float, default=10, help="the shared quota"
    )

    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *parents) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    start_parser = add_command("start", _start, lake_parser, cleaning_parser)
    start_parser.add_argument(
        "--bronze", required=True, help="a path or pattern of Parquet files"
    )
    start_parser.add_argument("--profiles", help="a path or pattern of Parquet files")
    add_command("import", _import, lake_parser, cleaning_parser).add_argument(
        "folders", help="a pattern of folders"
    )
    add_command("refresh", _refresh, lake_parser, fetch_parser, cleaning_parser)
    add_command("ingest", _ingest, lake_parser, fetch_parser)
    load_parser = add_command("load", _load, lake_parser, cleaning_parser)
    load_parser.add_argument(
        "--update-kpis", action="store_true", help="also update gold/maintained_kpis"
    )
    add_command("analyse", _analyse, lake_parser)
    report_parser = add_command("report", _report, lake_parser)
    report_parser.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    add_command("backfill", _backfill, lake_parser, cleaning_parser)
    add_command("restate", _restate, lake_parser, cleaning_parser)
    add_command("compact", _compact, lake_parser)
    add_command("show", _show, lake_parser).add_argument("handle", help="nick#tag")
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run, common_parser)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the jobs command",
    )
    run_parser.add_argument("inputs", help="the folder of input tables")
    run_parser.add_argument("--output", help="a new folder for the result, as Parquet")
    run_parser.add_argument(
        "--lake", help="where a streaming job keeps its tables, so that it can resume"
    )
    return parser
