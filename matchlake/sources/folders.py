"""Read and write plain data directories using Spark's built-in save modes and schema merging.

These writes are not atomic. Use the ``table`` module for crash-safe writes.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.functions.columns import quoted
from matchlake.schemas import STRING
from matchlake.sources.files import escape_glob

WRITE_MODES = ("overwrite", "append", "error", "ignore")


def write_folder(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path``, creating the directory if needed. If it already exists:

    - ``overwrite`` replaces it, so ``df`` must not be read from it;
    - ``append`` adds to it, even if the columns differ;
    - ``ignore`` skips the write, and ``error`` raises ``FileExistsError`` without writing.

    ``options`` are passed to the writer and the file system, so they can include storage settings.
    """
    partition_columns = as_column_names(partition_by)
    df = repartition_for_write(df, partition_columns)
    try:
        df.write.save(
            path, file_format, mode, partition_columns or None, **options or {}
        )
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_ALREADY_EXISTS":
            raise FileExistsError(path) from exc
        raise


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` using ``schema`` if given, otherwise the merged schema of all files."""
    read_options = {"mergeSchema": "true", **(options or {})}
    return spark.read.load(escape_glob(path), file_format, schema, **read_options)


def repartition_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` so small partitions get one file and large ones are split across tasks."""
    for name in partition_columns:
        if df.schema[name].dataType == STRING:
            # Spark would silently read an empty partition value back as null.
            value = F.col(quoted(name))
            empty_value_error = F.raise_error(
                f"Partition column {name} holds empty text"
            )
            df = df.withColumn(
                name, F.when(value == "", empty_value_error).otherwise(value)
            )
    return df.hint("rebalance", *partition_columns) if partition_columns else df


def as_column_names(columns: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)
