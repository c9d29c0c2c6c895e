"""Near-duplicate detection: clustering documents that are identical or lightly edited.

Order MinHash buckets provide candidate pairs, and two texts get an edge if a banded alignment of
their k-mers meets the similarity threshold. A cluster is a connected component of this graph. It
includes everything an all-pairs alignment per bucket would connect, without generating those pairs:

1. Exact duplicates are collapsed into one node.
2. K-mers unique to a text cannot align, which gives an upper bound on its similarity to any other.
   This prunes texts that only share a passage, no matter how many of them there are.
3. Each text is aligned with one leader per bucket. This connects a large cluster in linear time.
4. Buckets that still span several components are split into tiles. A task searches a tile and emits
   only edges that merge components.

Any text, bucket or k-mer may be a hot key. Per-key aggregates are therefore materialised before
they are joined back, so that adaptive query execution can split the skewed join partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.alignment import alignment_similarity
from matchlake.llm.arrays import Postings, offsets_to_row_indices
from matchlake.llm.batches import map_texts, slice_batches, rebatch_by_group
from matchlake.llm.classes import (
    aggregate_components,
    find_connected_components,
    with_components,
)
from matchlake.llm.corpus import (
    freeing_shuffles,
    filter_by_row_keys,
    row_key,
    sanitised_text,
)
from matchlake.llm.order_minhash import OrderMinHash
from matchlake.sources.workspace import (
    get_shuffle_partitions,
    store,
    materialize_with_cleanup,
    store_step,
)

SIMILARITY_THRESHOLD = 0.8

# Approximate limits on texts and k-mers per block. Each tile in step 4 is a pair of blocks.
TEXTS_PER_BLOCK = 128
KMERS_PER_BLOCK = 500_000

# If texts would be replicated to more tiles than this on average, tighten the similarity bound first.
TILES_PER_TEXT = 8

# Duplicates grow in proportion to the corpus, so never broadcast these tables, whatever their size.
_JOIN_HINT = "merge"

_TILE_KEY = ["largest", "row_block", "column_block"]
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearCopies:
    """Clusters of near-duplicate documents in ``docs``.

    Matching ignores case and the type of whitespace. Texts under five words match only if all their
    words do, so null and empty texts form one cluster. Each cluster's representative is the row with
    the lowest ``doc_id``, nulls last. Ties between different texts go to the lowest SHA-256.
    """

    docs: DataFrame
    _rows: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: float = SIMILARITY_THRESHOLD,
        hasher: OrderMinHash = OrderMinHash(),
    ) -> "NearCopies":
        """Cluster texts whose ``alignment.alignment_similarity`` is at least ``similarity``."""
        spark = docs.sparkSession
        with freeing_shuffles(spark):
            return cls(
                docs,
                materialize_with_cleanup(
                    spark, lambda: _find_representatives(docs, similarity, hasher)
                ),
            )

    @property
    def classes(self) -> DataFrame:
        """Each row's ``doc_id``, its representative's id as ``class_id``, and a ``kept`` flag.

        Duplicate input rows produce duplicate output rows.
        """
        return self._rows.selectExpr(
            "row.doc_id", "keeper.doc_id AS class_id", "row = keeper AS kept"
        )

    @property
    def kept(self) -> DataFrame:
        """The deduplicated ``docs``: one row per cluster, even if that row has exact duplicates."""
        row_counts = self._rows.groupBy("row", F.expr("row = keeper AS kept")).count()
        duplicate_keys, metrics = store_step(
            row_counts.filter("NOT kept OR count > 1"), repeated=F.count_if("kept")
        )
        unique_docs = filter_by_row_keys(
            self.docs, duplicate_keys.hint(_JOIN_HINT), "left_anti"
        )
        if not metrics["repeated"]:
            return unique_docs
        duplicated_docs = filter_by_row_keys(
            self.docs, duplicate_keys.filter("kept"), "left_semi"
        )
        deduplicated = duplicated_docs.groupBy(row_key()).agg(
            F.first(F.struct("*")).alias("document")
        )
        return unique_docs.union(deduplicated.select("document.*"))


def _find_representatives(
    docs: DataFrame, similarity: float, hasher: OrderMinHash
) -> DataFrame:
    """Map each ``row`` key to the key of its cluster's representative, ``keeper``."""
    sketch_schema = "struct<kmers long, buckets array<long>>"
    sketch = map_texts(docs.sparkSession, hasher, OrderMinHash.sketch, sketch_schema)
    rows = store(docs.select(row_key().alias("row"), sketch.alias("sketch")))
    texts = _deduplicate_texts(rows)
    members = _filter_shared_buckets(texts)
    search = _LinkSearch(_get_member_texts(docs, texts, members), hasher, similarity)
    representative = F.min_by("row", F.struct(F.isnull("row.doc_id"), "row"))
    representatives = aggregate_components(
        texts, search.components(members), keeper=representative
    )
    clusters = texts.join(representatives, "node", "left").selectExpr(
        "row.digest", "coalesce(keeper, row) AS keeper"
    )
    return rows.select("row", "row.digest").join(clusters, "digest").drop("digest")


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text, with its sketch and its lowest-id ``row`` key."""
    return store(
        rows.groupBy("row.digest")
        .agg(F.min("row.doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .select(F.struct("doc_id", "digest").alias("row"), "sketch.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _filter_shared_buckets(texts: DataFrame) -> DataFrame:
    members = texts.select("node", "kmers", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return store(
        members.join(store(shared_buckets).hint(_JOIN_HINT), "bucket", "left_semi")
    )


def _get_member_texts(
    docs: DataFrame, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each ``node`` in ``members``."""
    member_keys = store(
        texts.select("row", "node").join(members.select("node").distinct(), "node")
    )
    joined = docs.select(row_key().alias("row"), sanitised_text()).join(
        member_keys.hint(_JOIN_HINT), "row"
    )
    return store(joined.select("node", "text").dropDuplicates(["node"]))


@dataclass(frozen=True)
class _LinkSearch:
    """Finds similarity edges among the members ``(bucket, node, kmers)`` of shared buckets."""

    bodies: DataFrame
    hasher: OrderMinHash
    similarity: float

    def components(self, members: DataFrame) -> DataFrame:
        members = self._within_reach(members, self._shared_with_other_texts(members))
        # The text with the fewest unique k-mers is likely the original that the others derive from.
        leader = F.min_by(_node_summary(), F.struct(F.expr("kmers - shared"), "node"))
        leaders = store(members.groupBy("bucket").agg(leader.alias("other")))
        candidates = members.join(leaders, "bucket").filter("node != other.node")
        components = find_connected_components(self._links_to_leaders(candidates))

        groups = self._open_groups(
            store(with_components(candidates.drop("other"), components))
        )
        edges, metrics = store_step(self._links_in_tiles(groups), links=F.count("*"))
        return (
            find_connected_components(edges.union(components))
            if metrics["links"]
            else components
        )

    def _shared_with_other_texts(self, members: DataFrame) -> DataFrame:
        kmer_counts = (
            self._kmers(self.bodies).groupBy("kmer").agg(F.count("*"), F.min("node"))
        )
        unique_counts = (
            kmer_counts.toDF("kmer", "texts", "node")
            .filter("texts = 1")
            .groupBy("node")
            .count()
        )
        node_counts = (
            members.select("node", "kmers")
            .distinct()
            .join(unique_counts, "node", "left")
        )
        return node_counts.selectExpr("node", "kmers - zeroifnull(count) AS shared")

    def _shared_with_other_components(self, members: DataFrame) -> DataFrame:
        """Count the k-mers each node shares with other components.

        This tighter bound separates two large clusters without comparing their members pairwise.
        """
        nodes = members.select("node", "component").distinct()
        kmers = self._kmers(store(self.bodies.join(nodes, "node")))
        is_shared = F.expr("min(component) < max(component) AS is_shared")
        shared_kmers = (
            kmers.groupBy("kmer").agg(is_shared).filter("is_shared").select("kmer")
        )
        shared_occurrences = kmers.join(store(shared_kmers), "kmer", "left_semi")
        return shared_occurrences.groupBy("node").agg(F.count("*").alias("shared"))

    def _within_reach(self, members: DataFrame, shared_counts: DataFrame) -> DataFrame:
        """Attach ``shared`` k-mer counts and drop members that cannot meet the threshold."""
        with_counts = members.drop("shared").join(shared_counts, "node")
        return store(
            with_counts.filter(F.expr("shared / kmers") >= self.similarity - _EPSILON)
        )

    def _open_groups(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, deduplicated per ``largest`` component."""
        component_sizes = (
            members.groupBy("bucket", "component").count().groupBy("bucket")
        )
        bucket_stats = component_sizes.agg(
            F.expr("max_by(component, (count, component)) AS largest"),
            F.expr("count(*) AS parts"),
        )
        unresolved_buckets = store(bucket_stats.filter("parts > 1").drop("parts"))
        return store(
            members.join(unresolved_buckets, "bucket").drop("bucket").distinct()
        )

    def _links_in_tiles(self, groups: DataFrame, may_tighten: bool = True) -> DataFrame:
        """Find edges within each group for the nodes outside its largest component."""
        block_counts, metrics = store_step(
            groups.groupBy("largest").agg(
                _count_blocks("component != largest").alias("row_blocks"),
                _count_blocks("true").alias("column_blocks"),
                F.min("kmers").alias("shortest"),
            ),
            copies=F.expr(
                "coalesce(sum(row_blocks * column_blocks) / sum(column_blocks), 0)"
            ),
        )
        if may_tighten and metrics["copies"] > TILES_PER_TEXT:
            candidates = self._within_reach(
                groups, self._shared_with_other_components(groups)
            )
            upper_bound = F.expr("shared / (kmers + greatest(shortest - shared, 0))")
            pruned = candidates.join(block_counts, "largest").filter(
                upper_bound >= self.similarity - _EPSILON
            )
            return self._links_in_tiles(
                store(pruned.select(groups.columns)), may_tighten=False
            )

        def replicate_to_tiles(
            rows: DataFrame, axis: str, other_axis: str
        ) -> DataFrame:
            return rows.selectExpr(
                "largest",
                f"pmod(xxhash64(node), {axis}_blocks) AS {axis}_block",
                f"explode(sequence(0, {other_axis}_blocks - 1)) AS {other_axis}_block",
                f"{axis == 'row'} AS is_row",
                "node",
                "component",
                "text",
            )

        hasher, threshold = self.hasher, self.similarity

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, tiles in rebatch_by_group(batches, _TILE_KEY):
                edges = [
                    edge
                    for tile in tiles
                    for edge in _find_tile_links(batch[tile], hasher, threshold)
                ]
                nodes, other_nodes = np.array(edges, np.int64).reshape(-1, 2).T
                yield pa.record_batch({"node": nodes, "other": other_nodes})

        texts = groups.join(block_counts.filter("row_blocks > 0"), "largest").join(
            self.bodies, "node"
        )
        tile_rows = replicate_to_tiles(
            texts.filter("component != largest"), "row", "column"
        )
        return (
            tile_rows.unionByName(replicate_to_tiles(texts, "column", "row"))
            .repartition(get_shuffle_partitions(groups.sparkSession), *_TILE_KEY)
            .sortWithinPartitions(_TILE_KEY)
            .mapInArrow(search_tiles, "node long, other long")
        )

    def _links_to_leaders(self, candidates: DataFrame) -> DataFrame:
        """Align each ``node`` once with each leader (``other``), if the similarity bound allows."""
        max_shared = F.expr("least(shared, other.shared)")
        can_match = (
            max_shared / (F.expr("kmers + other.kmers") - max_shared)
            >= self.similarity - _EPSILON
        )
        candidate_pairs = candidates.filter(can_match).selectExpr(
            "node", "other.node AS other"
        )
        pairs, metrics = store_step(candidate_pairs.distinct(), pairs=F.count("*"))
        if not metrics["pairs"]:
            return pairs

        hasher, threshold = self.hasher, self.similarity

        def filter_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                sides = hasher.kmers(batch["text"]), hasher.kmers(batch["other_text"])
                sequences = (
                    [side.hashes[a:b] for a, b in pairwise(side.bounds)]
                    for side in sides
                )
                scores = np.array(
                    [alignment_similarity(*pair, threshold) for pair in zip(*sequences)]
                )
                yield batch.select(["node", "other"]).filter(
                    scores >= threshold - _EPSILON
                )

        # Join leader texts second, once rows are wide enough for Spark to split skewed partitions.
        leader_texts = self.bodies.toDF("other", "other_text")
        with_texts = pairs.join(self.bodies, "node").join(leader_texts, "other")
        return store(
            with_texts.mapInArrow(filter_similar_pairs, "node long, other long")
        )

    def _kmers(self, texts: DataFrame) -> DataFrame:
        """Explode ``text`` into one row per labelled ``kmer``."""
        hasher = self.hasher

        def explode_kmers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                kmers = hasher.labelled_kmers(batch["text"])
                exploded = batch.drop_columns("text").take(
                    offsets_to_row_indices(kmers.bounds)
                )
                yield exploded.append_column(
                    "kmer", pa.array(kmers.hashes.view(np.int64))
                )

        return texts.mapInArrow(
            explode_kmers, f"{texts.drop('text').schema.toDDL()}, kmer long"
        )


def _node_summary() -> Column:
    return F.struct("node", "kmers", "shared")


def _count_blocks(condition: str) -> Column:
    text_blocks = f"count_if({condition}) / {TEXTS_PER_BLOCK}"
    return F.expr(
        f"ceil(greatest({text_blocks}, sum(if({condition}, kmers, 0)) / {KMERS_PER_BLOCK}))"
    )


def _find_tile_links(
    tile: pa.RecordBatch, hasher: OrderMinHash, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges from a tile's rows to its columns that merge two components.

    An inverted index of the columns' k-mers limits alignment to pairs with enough overlap.
    """
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    is_row = np.asarray(tile["is_row"])
    unlabelled = hasher.kmers(tile["text"])
    labelled = hasher.labelled_kmers(tile["text"])
    kmer_counts = np.diff(unlabelled.bounds)
    text_indices = offsets_to_row_indices(unlabelled.bounds)
    index = Postings.of(
        labelled.hashes[~is_row[text_indices]], text_indices[~is_row[text_indices]]
    )
    sequences, kmer_sets = (
        np.split(kmers.hashes, unlabelled.bounds[1:])
        for kmers in (unlabelled, labelled)
    )
    for row in np.flatnonzero(is_row):
        shared_counts = np.bincount(index.find(kmer_sets[row])[1], minlength=len(tile))
        upper_bounds = shared_counts / (kmer_counts[row] + kmer_counts - shared_counts)
        for column in np.flatnonzero(upper_bounds >= threshold - _EPSILON):
            if components[row] == components[column]:
                continue
            if (
                alignment_similarity(sequences[row], sequences[column], threshold)
                >= threshold
            ):
                components[components == components[row]] = components[column]
                yield nodes[row], nodes[column]
