"""Check that each lake report matches the job of the same name run on the lake's source files."""

from concurrent.futures import ThreadPoolExecutor

from matchlake.catalog import discover_jobs
from matchlake.plans.migration import bootstrap_lake
from matchlake.plans.reports import REPORTS, publish_report
from matchlake.sources.inputs import Inputs
from tests.comparing import assert_same_rows

# This job holds out later games by default, whereas the report trains on all games.
REPORT_KWARGS = {"champion_recommendations": {"train_before": "9999-01-01"}}


def test_reports_match_job_output(spark, lake, odd_dir):
    bootstrap_lake(lake, Inputs(spark, odd_dir).files_of("bronze_matches"))

    def assert_report_matches_job(name):
        report = publish_report(lake, name)
        expected = discover_jobs()[name](spark, odd_dir, **REPORT_KWARGS.get(name, {}))
        assert report.columns == expected.columns
        # Cluster IDs depend on row order, so exclude them from the comparison.
        assert_same_rows(report.drop("playstyle"), expected.drop("playstyle"))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_report_matches_job, REPORTS))
