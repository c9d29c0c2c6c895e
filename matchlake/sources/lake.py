"""Data lake tables for one deployment, shared across all players."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.sources.merges import KeyedTable
from matchlake.sources.table import Table
from matchlake.sources.workspace import new_work_dir


class Lake:
    """Catalog of the tables under ``root``. Each table is created on first write.

    ``options`` are storage options, such as the ``fs.s3a.*`` settings of an object store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self.options = dict(options or {})

        self.profiles = self.table("bronze/profiles", schemas.ACCOUNT)
        known_players = self.table("bronze/known_players", schemas.KNOWN_PLAYERS)
        self.known_players = KeyedTable(known_players, ["puuid"])
        self.bronze = self.table("bronze/matches", schemas.BRONZE)
        self.silver = self.table("silver/matches", schemas.SILVER)

        self.invalid_handles = self.table("quarantine/invalid_handles", schemas.ROSTER)
        self.unusable_responses = self.table(
            "quarantine/responses", schemas.UNUSABLE_RESPONSES
        )
        self.bad_counters = self.table("quarantine/bad_counters", schemas.BAD_COUNTERS)

        self.player_kpis = self.table("gold/player_kpis", schemas.PLAYER_KPIS)
        self.kpi_cards = self.table("gold/kpi_cards")
        self.champion_pool = self.table("gold/champion_pool")
        self.pool_shares = self.table("gold/pool_shares")
        self.player_report = self.table("gold/player_report")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Lake":
        """Create an empty lake in the shared checkpoint directory."""
        return cls(spark, new_work_dir(spark, prefix))

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the table at ``name`` under the root, with the lake's format and storage options."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, self.file_format, self.options
        )
