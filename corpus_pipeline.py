"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, whatever the schema. All stages return an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.corpus import read_table
from matchlake.llm.decontamination import drop_leaks
from matchlake.llm.near_copies import NearCopies
from matchlake.llm.packing import chunk_documents, pack_chunks
from matchlake.llm.quality import resample_like_labelled
from matchlake.llm.secret_scan import MASK, mask_secrets
from matchlake.llm.tokens import Vocabulary
from matchlake.sources.workspace import materialize_with_cleanup


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to resemble those labelled high quality. Drops null and blank texts."""
    return resample_like_labelled(docs, read_table(spark, sf_dir, "labels")).kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Also deduplicates identical rows and empty texts."""
    return NearCopies.of(docs).kept


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars`` to match. Keeps all rows and preserves null texts."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    is_masked = F.col("text").contains(MASK)
    return masked.withColumn(
        "n_chars", F.coalesce(F.when(is_masked, F.length("text")), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    chunks = chunk_documents(docs, Vocabulary.load())
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", select_quality),
    ("near_copies", drop_near_copies),
    ("decontamination", decontaminate),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to Parquet in the session's shared directory.

    Each intermediate table is deleted once the next is written, so only the final output remains.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
