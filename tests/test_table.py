"""Tests for folders and tables: write modes, schema evolution, partitioning and failed writes."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchlake.schemas import SILVER
from matchlake.sources.files import HadoopFileSystem, escape_glob
from matchlake.sources.folders import WRITE_MODES, read_folder, write_folder
from matchlake.sources.table import Table, TableMissingError
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, column_values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1]"))


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def read_ids_with_plain_spark(spark, path):
    """Read the IDs with Spark's built-in Parquet reader, bypassing the table API."""
    return column_values(spark.read.parquet(escape_glob(path)), "id")


@pytest.mark.parametrize("mode", WRITE_MODES)
def test_all_write_modes_create_missing_folder(spark, table, mode):
    write_folder(spark.range(2), table.path, mode)
    assert column_values(read_folder(spark, table.path), "id") == [0, 1]


@pytest.mark.parametrize(
    "mode, ids", [("overwrite", [1]), ("append", [0, 1]), ("ignore", [0])]
)
def test_write_modes_on_existing_folder(spark, table, mode, ids):
    spark.range(1).write.parquet(table.path)
    write_folder(spark.range(1, 2), table.path, mode)
    assert (
        column_values(read_folder(spark, table.path), "id")
        == read_ids_with_plain_spark(spark, table.path)
        == ids
    )


def test_error_mode_rejects_existing_folder_with_no_rows(spark, table):
    write_folder(spark.range(0), table.path)
    with pytest.raises(FileExistsError):
        write_folder(spark.range(1), table.path, "error")
    with pytest.raises(Exception, match="save mode"):
        write_folder(spark.range(1), table.path, "merge")


def test_table_is_compatible_with_plain_parquet_reader(spark, table):
    spark.range(2).write.parquet(table.path)
    assert column_values(table.read(), "id") == [0, 1]

    assert table.append(spark.range(2, 4)).rows_stored == 4
    assert read_ids_with_plain_spark(spark, table.path) == [0, 1, 2, 3]
    assert table.write(spark.range(7, 8)).rows_stored == 1
    assert read_ids_with_plain_spark(spark, table.path) == [7]


def test_missing_table_reads_as_empty_only_with_schema(lake, table):
    assert lake.silver.read().schema == SILVER and lake.silver.read().isEmpty()
    with pytest.raises(TableMissingError):
        table.read()


def test_corrupt_table_is_not_treated_as_missing(spark, table):
    table.write(spark.range(1))
    Path(table.path, "load_id=2").mkdir()
    Path(table.path, "load_id=2", "_load.json").write_text("damaged on purpose")
    with pytest.raises(ValueError):
        table.read()


def test_append_merges_schema_by_name_without_rewriting_files(spark, table):
    table.append(spark.sql("SELECT 1 AS id, 'x' AS old"))
    original_files = snapshot_files(table.path)
    table.append(spark.sql("SELECT true AS `is.new`, 2 AS ID"))

    assert table.read().columns == ["id", "old", "is.new"]
    assert rows_of(table.read()) == [(1, "x", None), (2, None, True)]
    assert original_files.items() <= snapshot_files(table.path).items()
    with pytest.raises(TypeError, match="stored as int"):
        table.append(spark.sql("SELECT 'three' AS id"))


def test_overwrite_replaces_schema_and_can_read_from_same_table(spark, table):
    table.write(spark.range(3))
    table.write(table.read().select((F.col("id") * 2).alias("double")))

    assert column_values(table.read(), "*") == [0, 2, 4]
    assert [
        read_ids_with_plain_spark(spark, path) for path in table.unused_folders()
    ] == [[0, 1, 2]]


def test_partition_values_round_trip(spark, table):
    rows = [
        (1, lane, "2024-01")
        for lane in [None, "TOP", "top", " TOP", "007", "null", "a/b=c%"]
    ]
    table.append(
        spark.createDataFrame(rows, "id int, lane string, month string"), None, "lane"
    )

    assert_same_rows(table.read(), rows)
    assert "PartitionFilters: [isnotnull(lane" in get_physical_plan(
        table.read().filter("lane = 'TOP'")
    )
    with pytest.raises(ValueError, match="partitioned by"):
        table.append(table.read(), partition_by=["month", "lane"])
    with pytest.raises(Exception, match="empty text"):
        table.append(table.read().withColumn("lane", F.lit("")))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_formats_round_trip_with_compression(spark, tmp_path, file_format):
    codec = {"parquet": "gzip", "orc": "zlib", "json": "gzip"}[file_format]
    table = Table(
        spark, str(tmp_path), file_format=file_format, options={"compression": codec}
    )
    rows = [(1, "é\n", datetime(2024, 1, 1, 0, 0, 0, 5000)), (2, None, None)]
    table.write(
        spark.createDataFrame(rows, "id long, `Winrate (%)` string, time timestamp_ntz")
    )

    assert rows_of(table.read()) == rows
    assert all(".gz" in file or ".zlib" in file for file in table.read().inputFiles())


@pytest.mark.parametrize("write", [Table.append, Table.write])
def test_failed_write_leaves_table_unchanged(spark, table, monkeypatch, write):
    table.write(spark.range(1))
    with pytest.raises(Exception, match="lost task"):
        write(table, spark.range(9).filter("assert_true(id < 8, 'lost task') IS NULL"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "rename", lambda *_: 1 / 0)
        write(table, spark.range(5, 9))
    assert (
        column_values(table.read(), "id")
        == read_ids_with_plain_spark(spark, table.path)
        == [0]
    )

    table.append(spark.range(1, 2))
    assert column_values(table.read(), "id") == [0, 1]


def test_loads_can_be_read_incrementally_and_overwrite_preserves_progress(spark, table):
    first_load = table.append(spark.range(1), {"a": 1})
    table.append(spark.range(1, 3), {"b": 5})
    assert rows_of(table.read(after_load=first_load.id, with_load_id=True)) == [
        (1, 2),
        (2, 2),
    ]

    table.write(table.read(), {"a": 2})
    assert table.state().progress == {"a": 2, "b": 5}


def test_overwrite_interrupted_between_renames_completes_on_next_read(
    spark, table, monkeypatch
):
    table.write(spark.range(1))
    original_rename = HadoopFileSystem.rename

    def fail_final_rename(fs, src, dst):
        return 1 / 0 if dst == table.path else original_rename(fs, src, dst)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "rename", fail_final_rename)
        table.write(spark.range(5, 7))
    assert (
        column_values(table.read(), "id")
        == read_ids_with_plain_spark(spark, table.path)
        == [5, 6]
    )
