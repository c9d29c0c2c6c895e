"""Materialize results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchlake.sources.files import HadoopFileSystem, escape_glob

# Temporary directory that ``store`` writes to while ``materialize_with_cleanup`` builds a result.
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # The SparkContext keeps its checkpoint directory even after the session config changes.
        if not f"{current_dir}/".startswith(
            f"{HadoopFileSystem(spark, configured_dir, {}).absolute(configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir:
        return current_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(_get_local_temp_dir().name)
    return _get_local_temp_dir().name


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/matchlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an observation that collects ``aggregates`` during the first action."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def materialize_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def store(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but backed by Parquet, for large data and iterative joins.

    A checkpoint inherits its plan's size estimate, which iterative joins multiply at each step until
    planning stalls. Parquet has accurate size statistics, compression and column pruning.
    """
    spark = rows.sparkSession
    temp_dir = _steps_folder.get()
    path = f"{temp_dir}/{uuid.uuid4().hex}" if temp_dir else new_work_dir(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def store_step(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` as Parquet and compute ``aggregates`` in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return store(rows), observation.get


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` as Parquet and delete the intermediate tables it stored.

    Cleanup also runs on failure. Only the returned DataFrame may depend on the intermediate tables.
    """
    parent = f"{get_checkpoint_dir(spark)}/matchlake/steps"
    with HadoopFileSystem(spark, parent, {}).scratch(parent) as temp_dir:
        token = _steps_folder.set(temp_dir)
        try:
            result = build()
        finally:
            _steps_folder.reset(token)
        return store(result)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="matchlake-", ignore_cleanup_errors=True)
