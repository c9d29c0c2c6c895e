"""Tables with atomic writes, so an interrupted job can be rerun safely.

A table is a plain directory with one ``load_id=<n>`` partition per write, and needs no special
reader. Each load is written to a staging directory and committed by a rename, which moves it into
the table for an append or replaces the table for an overwrite. This requires a single writer per
table and a file system with atomic directory renames.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.functions.columns import quoted
from matchlake.schemas import INT, extend_schema
from matchlake.sources.files import HadoopFileSystem, escape_glob
from matchlake.sources.folders import (
    as_column_names,
    repartition_for_write,
    read_folder,
)
from matchlake.sources.workspace import observe_metrics

logger = logging.getLogger(__name__)

LOAD_ID = "load_id"

# A writer's read offset for each of its sources.
Progress = Mapping[str, int]

# Metadata file stored in each load's directory, so it is committed atomically with the data.
_NOTE = "_load.json"


class TableMissingError(Exception):
    """Raised when a table with no declared schema is read before its first write."""


@dataclass(frozen=True)
class LoadResult:
    """Load ID and row counts for a single write."""

    id: int
    rows_before: int
    rows_added: int

    @property
    def rows_stored(self) -> int:
        """The table's row count after the write."""
        return self.rows_before + self.rows_added


@dataclass(frozen=True)
class TableState:
    """A table's load IDs and latest load metadata. The defaults represent a missing table."""

    loads: Sequence[int] = ()
    rows: int = 0
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)

    @property
    def last_load(self) -> int:
        """The latest load ID, or 0 if none. IDs increase monotonically, even across overwrites."""
        return max(self.loads, default=0)


@dataclass(frozen=True)
class Table:
    """A table at ``path``, in any of Spark's file formats.

    If ``schema`` is set, reads return an empty DataFrame until the first write. A directory without
    load partitions is read as load 0. ``options`` are passed to the reader, writer and file system.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def state(self) -> TableState:
        """Return the current table state. Only an absent or empty directory counts as missing."""
        names = self._files.names_in(self.path)
        if not names and self._files.exists(self._beside("_next")):
            self._finish_overwrite()
            names = self._files.names_in(self.path)
        load_ids = sorted(
            int(name.split("=")[1]) for name in names if name.startswith(f"{LOAD_ID}=")
        )
        if load_ids:
            metadata = json.loads(
                self._files.read_text(f"{self._folder(load_ids[-1])}/{_NOTE}")
            )
            return TableState(
                load_ids,
                **metadata | {"schema": StructType.fromJson(metadata["schema"])},
            )
        if all(name.startswith(("_", ".")) for name in names):
            return TableState()
        df = read_folder(self.spark, self.path, None, self.file_format, self.options)
        return TableState([0], df.count(), df.schema)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.state().loads)

    def read(
        self,
        after_load: int = -1,
        with_load_id: bool = False,
        state: TableState | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current loads, or those in ``state``, valid until the next overwrite.

        Loads up to and including ``after_load`` are pruned without listing their files.
        """
        state = state or self.state()
        schema = state.schema or self.schema
        if schema is None:
            raise TableMissingError(self.path)
        load_dirs = [
            escape_glob(self._folder(load)) for load in state.loads if load > after_load
        ]
        read_options = {
            **self.options,
            **({"basePath": self.path} if load_dirs else {}),
        }
        read_schema = extend_schema(schema, **{LOAD_ID: INT})
        df = self.spark.read.load(
            load_dirs, self.file_format, read_schema, **read_options
        )
        load_id_exprs = [f"coalesce({LOAD_ID}, 0) AS {LOAD_ID}"] if with_load_id else []
        return df.selectExpr(*map(quoted, schema.names), *load_id_exprs)

    def rows_of(self, load: LoadResult) -> DataFrame:
        """Return the rows written by ``load``."""
        return (
            self.read(load.id - 1, True).filter(F.col(LOAD_ID) == load.id).drop(LOAD_ID)
        )

    def rows_before(self, load: LoadResult) -> DataFrame:
        """Return the rows that existed before ``load`` was appended."""
        return (
            self.read(with_load_id=True).filter(F.col(LOAD_ID) < load.id).drop(LOAD_ID)
        )

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        partition_by: str | Sequence[str] = (),
        least_id: int = 1,
        skip_empty: bool = False,
    ) -> LoadResult:
        """Append ``df`` without rewriting existing files, adding any new columns to the schema.

        ``progress`` is committed with the data, so a restarted job knows exactly where to resume.
        If ``skip_empty`` is set, an empty load is not committed.
        """
        state = self.state()
        if state.loads == [0]:
            self.write(self.read())
            state = self.state()
        if (
            partition_by
            and state.loads
            and as_column_names(partition_by) != state.partition_by
        ):
            raise ValueError(f"The table is partitioned by {state.partition_by}")
        schema = df.schema
        if state.schema:
            schema = _merge_schema(self.read(state.last_load, state=state), df)

        write_state = replace(
            state, schema=schema, partition_by=partition_by or state.partition_by
        )
        load_id = max(state.last_load + 1, least_id)
        with self._files.scratch(self._beside("_staged")) as staging_dir:
            rows_added = self._stage(df, staging_dir, write_state, progress)
            if rows_added or not skip_empty:
                self._files.rename(staging_dir, self._folder(load_id))
        return LoadResult(load_id, state.rows, rows_added)

    def write(self, df: DataFrame, progress: Progress | None = None) -> LoadResult:
        """Overwrite the table's data and schema with ``df``, which may be read from this table.

        The old files are archived rather than deleted; see ``unused_folders``.
        """
        state = self.state()
        partition_by = [name for name in state.partition_by if name in df.columns]
        write_state = replace(
            state, rows=0, schema=df.schema, partition_by=partition_by
        )
        load_id = state.last_load + 1
        with self._files.scratch(self._beside("_staged")) as staging_dir:
            rows_added = self._stage(
                df, f"{staging_dir}/{LOAD_ID}={load_id}", write_state, progress
            )
            self._set_aside(self._beside("_next"))
            self._files.rename(staging_dir, self._beside("_next"))
        self._finish_overwrite()
        return LoadResult(load_id, 0, rows_added)

    def unused_folders(self) -> list[str]:
        """List the directories archived by overwrites. They can be deleted or left to expire."""
        archive_dir = self._beside("_replaced")
        return sorted(
            f"{archive_dir}/{name}" for name in self._files.names_in(archive_dir)
        )

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path, self.options)

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/{LOAD_ID}={load_id}" if load_id else self.path

    def _beside(self, sibling_dir: str) -> str:
        parent, _, name = self._files.absolute(self.path).rpartition("/")
        return f"{parent}/{sibling_dir}/{name}"

    def _stage(
        self,
        df: DataFrame,
        load_dir: str,
        write_state: TableState,
        progress: Progress | None,
    ) -> int:
        """Write a load's data and metadata, and return the number of rows written."""
        if LOAD_ID in map(str.lower, df.columns):
            raise ValueError(f"The column name {LOAD_ID} is reserved")
        partition_columns = as_column_names(write_state.partition_by)
        df, observation = observe_metrics(
            repartition_for_write(df, partition_columns), rows=F.count("*")
        )
        df.write.save(
            load_dir,
            self.file_format,
            partitionBy=partition_columns or None,
            **self.options,
        )
        rows_added = observation.get["rows"]
        metadata = {
            "rows": write_state.rows + rows_added,
            "schema": write_state.schema.toNullable().jsonValue(),
            "partition_by": partition_columns,
            "progress": {**write_state.progress, **(progress or {})},
        }
        self._files.write_text(f"{load_dir}/{_NOTE}", json.dumps(metadata))
        logger.info(
            "%s: %d rows kept, %d added", self.path, write_state.rows, rows_added
        )
        return rows_added

    def _finish_overwrite(self) -> None:
        """Swap in the new data. After a crash between the renames, ``state`` completes the swap."""
        self._set_aside(self.path)
        self._files.rename(self._beside("_next"), self.path)

    def _set_aside(self, directory: str) -> None:
        if self._files.exists(directory):
            self._files.rename(
                directory, f"{self._beside('_replaced')}/{uuid.uuid4().hex}"
            )


def compact_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per task."""
    return df.hint("rebalance")


def _merge_schema(existing: DataFrame, incoming: DataFrame) -> StructType:
    """Merge both schemas, rejecting type changes since Parquet cannot read mixed-type columns."""
    existing_types = {name.lower(): dtype for name, dtype in existing.dtypes}
    for name, dtype in incoming.dtypes:
        if existing_types.get(name.lower(), dtype) != dtype:
            raise TypeError(
                f"Column {name} is stored as {existing_types[name.lower()]}, not as {dtype}"
            )
    return existing.unionByName(incoming, allowMissingColumns=True).schema
