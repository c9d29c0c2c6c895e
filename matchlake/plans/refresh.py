"""End-to-end refresh of the bronze, silver and gold layers, in that order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchlake.bronze.ingest import IngestReport, ingest
from matchlake.gold.report import analyse
from matchlake.silver.audit import rows_added
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules
from matchlake.silver.loading import load_unprocessed_bronze
from matchlake.sources.inputs import ResponseLogs
from matchlake.sources.lake import Lake
from matchlake.sources.table import LoadResult


@dataclass(frozen=True)
class RefreshReport:
    """Load results of a refresh, with a summary of each roster account in ``players``."""

    ingested: IngestReport
    silver: LoadResult
    players: DataFrame


def refresh(
    lake: Lake,
    roster: DataFrame,
    logs: ResponseLogs,
    rules: CleaningRules = DEFAULT_RULES,
) -> RefreshReport:
    """Process the roster's latest matches through all three layers.

    The layers share data only through stored tables, so each can also run independently. Rerun an
    interrupted refresh to recover: bronze may gain duplicates, but silver and gold are idempotent.
    """
    ingest_report = ingest(lake, roster, logs)
    silver_result = load_unprocessed_bronze(lake, rules)
    gold_report = analyse(lake)
    players = (
        lake.profiles.read()
        .select("puuid")
        .join(
            rows_added(lake.bronze, ingest_report.bronze, "bronze_added"),
            "puuid",
            "left",
        )
        .join(rows_added(lake.silver, silver_result, "silver_added"), "puuid", "left")
        .fillna({"bronze_added": 0, "silver_added": 0})
        .join(gold_report.drop("has_data", "champions"), "puuid")
    )
    return RefreshReport(ingest_report, silver_result, players)
