"""Migrate existing historical data into a lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.clock import epoch_to_timestamp
from matchlake.functions.columns import quoted
from matchlake.operators.casting import cast_columns, nested_to_json
from matchlake.operators.joins import lookup_join, union_by_name
from matchlake.schemas import BRONZE
from matchlake.silver.cleaning import DEFAULT_RULES, CleaningRules
from matchlake.silver.loading import backfill, load, quarantine_bad_rows
from matchlake.sources.lake import Lake
from matchlake.sources.table import LoadResult
from matchlake.sources.workspace import materialize, run_concurrently, store

# Column that records the per-handle source folder of each legacy history row.
FOLDER_COLUMN = "handle_folder"


@dataclass(frozen=True)
class MigrationReport:
    """A migration's load results per table, plus per-player folder and row counts."""

    bronze: LoadResult
    silver: LoadResult
    players: DataFrame


def bootstrap_lake(
    lake: Lake,
    bronze_path: str,
    profiles_path: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> LoadResult:
    """Populate a new lake from existing bronze and profile files, and build its silver table.

    An interrupted bootstrap can be rerun. Raises ``FileExistsError`` if the lake holds other data.
    """
    reader = lake.spark.read.options(**lake.options, mergeSchema=True)
    bronze_df = _cast_to_bronze_types(reader.parquet(bronze_path))
    if missing_cols := set(BRONZE.names) - set(bronze_df.columns):
        raise ValueError(f"{bronze_path} lacks the columns {sorted(missing_cols)}")
    bronze_state = lake.bronze.state()
    if bronze_state.loads and bronze_path not in bronze_state.progress:
        raise FileExistsError(lake.bronze.path)

    def copy_profiles() -> None:
        if profiles_path and not lake.profiles.exists():
            lake.profiles.write(reader.parquet(profiles_path))

    silver_result, *_ = run_concurrently(
        lake.spark,
        lambda: load(lake, bronze_df, rules, progress={"bronze": 1}),
        lambda: bronze_state.loads or lake.bronze.append(bronze_df, {bronze_path: 1}),
        copy_profiles,
    )
    return silver_result


def read_player_folders(lake: Lake, path_glob: str) -> DataFrame:
    """Read histories stored in one folder per handle, recording the folder in ``FOLDER_COLUMN``.

    ``path_glob`` matches folders of Parquet files, such as append-only Delta tables. Their schemas
    may differ. A missing ``fetched_at`` defaults to the file's modification time.
    """
    df = lake.spark.read.options(**lake.options).parquet(path_glob, mergeSchema=True)
    modified_at = epoch_to_timestamp(F.unix_millis("_metadata.file_modification_time"))
    return df.withColumns(
        {
            FOLDER_COLUMN: F.regexp_extract("_metadata.file_path", "(.*)/", 1),
            "fetched_at": (
                F.nvl("fetched_at", modified_at)
                if "fetched_at" in df.columns
                else modified_at
            ),
        }
    )


def migrate_histories(
    lake: Lake, histories_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> MigrationReport:
    """Deduplicate per-handle histories, append the new rows to bronze and backfill silver.

    Rows are attributed by ``puuid``, which separates players who shared a folder and consolidates
    those who had several. A missing match id or fetch time is derived from the game's start time.
    Every step is idempotent, so rerunning or restarting a migration creates no duplicates.
    """
    initial_state = lake.bronze.state()
    existing_df = lake.bronze.read(state=initial_state)
    incoming_df = union_by_name(
        [existing_df.limit(0), _cast_to_bronze_types(histories_df.drop(FOLDER_COLUMN))]
    ).withColumns(
        {
            "matchId": F.nvl("matchId", F.concat(F.lit("started_"), "gameCreation")),
            "fetched_at": F.nvl("fetched_at", epoch_to_timestamp("gameCreation")),
        }
    )
    dedup_cols = [quoted(name) for name in incoming_df.columns if name != "fetched_at"]
    flagged_df = (
        union_by_name(
            [
                incoming_df,
                existing_df.drop("fetched_at").withColumn("_is_stored", F.lit(True)),
            ]
        )
        .groupBy(*dedup_cols)
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.max("_is_stored").alias("_is_stored"),
        )
        .filter("fetched_at IS NOT NULL OR _is_stored IS NULL")
    )
    if initial_state.rows:
        flagged_df = store(flagged_df)
    columns = [quoted(name) for name in incoming_df.columns]
    new_rows_df = flagged_df.filter("_is_stored IS NULL").select(columns)
    bronze_result = lake.bronze.append(new_rows_df, skip_empty=True)
    # If bronze was empty, it now holds every distinct row, so no separate copy is needed.
    distinct_df = (
        flagged_df.select(columns)
        if initial_state.rows
        else lake.bronze.rows_of(bronze_result)
    )
    silver_result, _ = run_concurrently(
        lake.spark,
        lambda: backfill(lake, distinct_df, rules),
        lambda: quarantine_bad_rows(lake, distinct_df, rules, None),
    )
    return MigrationReport(
        bronze_result, silver_result, _locate_player_rows(lake, histories_df)
    )


def _locate_player_rows(lake: Lake, histories_df: DataFrame) -> DataFrame:
    folder_counts_df = materialize(histories_df.groupBy(FOLDER_COLUMN, "puuid").count())
    folders_df = folder_counts_df.groupBy(FOLDER_COLUMN).agg(
        F.expr("count(*) > 1 AS is_mixed")
    )
    players_df = (
        lookup_join(folder_counts_df, folders_df, [FOLDER_COLUMN])
        .groupBy("puuid")
        .agg(
            F.count("*").alias("folders"),
            F.count_if("is_mixed").alias("mixed_folders"),
            F.sum("count").alias("folder_rows"),
        )
    )
    for count_col, table in {
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
    }.items():
        counts_df = table.read().groupBy("puuid").agg(F.count("*").alias(count_col))
        players_df = players_df.join(counts_df, "puuid", "left").fillna({count_col: 0})
    return players_df


def _cast_to_bronze_types(df: DataFrame) -> DataFrame:
    bronze_types = {field.name: field.dataType.simpleString() for field in BRONZE}
    flat_df = nested_to_json(df, df.columns)
    casts = {
        name: bronze_types[name]
        for name, dtype in flat_df.dtypes
        if bronze_types.get(name, dtype) != dtype
    }
    return cast_columns(flat_df, casts)
