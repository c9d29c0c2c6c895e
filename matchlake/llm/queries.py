"""Jobs that run each operator on a directory of tables with production settings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.chat import format_chats
from matchlake.llm.corpus import read_table
from matchlake.llm.decontamination import find_leaks
from matchlake.llm.embeddings import link_embeddings
from matchlake.llm.language_model import LanguageModel
from matchlake.llm.licenses import scan_licenses
from matchlake.llm.near_copies import NearCopies
from matchlake.llm.packing import chunk_documents, pack_chunks
from matchlake.llm.quality import resample_like_labelled
from matchlake.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from matchlake.llm.tokens import Vocabulary, count_tokens

TOKEN_LIMIT = 512


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against positively labelled documents and flag the sample."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_like_labelled(docs, labels).decisions


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's licence notices and their most restrictive terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), Vocabulary.load())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the representatives."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representatives."""
    return NearCopies.of(read_table(spark, data_dir, "documents")).classes


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that occur in the documents, with their locations."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        parts = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model with a 20% holdout and compute every document's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(cast(doc_id AS string)) % 5 <=> 1")
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
