"""Bronze fetch history: point-in-time filters, incremental batches and deduplication."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.bronze.match_lists import PLAYER_MATCH_KEY
from matchlake.functions.clock import parse_timestamp_ntz
from matchlake.operators.ranking import latest_per_key, top_n_per_key
from matchlake.sources.table import LoadResult, Table

# The UTC date or timestamp of each run. ``None`` means the run has no cutoff.
Cutoffs = Sequence[str | None]


def filter_fetched_before(bronze: DataFrame, cutoff: str | None) -> DataFrame:
    """Return rows fetched before a UTC date or timestamp, or all rows for ``None``."""
    return (
        bronze
        if cutoff is None
        else bronze.filter(F.col("fetched_at") < parse_timestamp_ntz(cutoff))
    )


def filter_fetched_since(bronze: DataFrame, cutoff: str | None) -> DataFrame:
    """Return rows fetched at or after a UTC date or timestamp, or all rows for ``None``."""
    return (
        bronze
        if cutoff is None
        else bronze.filter(F.col("fetched_at") >= parse_timestamp_ntz(cutoff))
    )


def iter_incremental_batches(
    bronze: DataFrame, cutoffs: Cutoffs
) -> Iterator[DataFrame]:
    """Yield one batch per cutoff, containing the rows fetched since the previous cutoff."""
    for since, until in pairwise([None, *cutoffs]):
        yield filter_fetched_before(filter_fetched_since(bronze, since), until)


def get_latest_fetches(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each player-match's latest fetch, which may correct earlier ones."""
    fetches = bronze.select(*PLAYER_MATCH_KEY, *columns, "fetched_at")
    latest = top_n_per_key(
        fetches, PLAYER_MATCH_KEY, [F.desc("fetched_at")], 1, "fetch_rank"
    )
    return latest.drop("fetched_at", "fetch_rank")


def compact(bronze: Table) -> LoadResult:
    """Deduplicate bronze in place, keeping the latest fetch per player and match.

    ``copies`` counts the appended rows that each row represents, accumulated across compactions.
    """
    fetches = bronze.read()
    previous_copies = F.col("copies") if "copies" in fetches.columns else F.lit(None)
    copies = F.sum(F.coalesce(previous_copies, F.lit(1)))
    return bronze.write(
        latest_per_key(fetches, PLAYER_MATCH_KEY, ["fetched_at"], copies=copies)
    )
