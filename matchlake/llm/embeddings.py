"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one node, and each node is encoded with ``binary_codes``.
Each substring of the code is the key for one hash table. Full codes are compared within a bucket,
and only nodes with a Hamming neighbour there are joined to their vectors for exact reranking.

Large buckets are split into blocks, and each pair of blocks forms a tile that fits in one task. A
pair of nodes is counted only in the first table where it collides. Pairs are never shuffled: a tile
emits only each node's link count and one edge per node that preserves its connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.batches import BroadcastModel, rebatch_by_group
from matchlake.llm.binary_codes import Quantiser, to_unit_vectors
from matchlake.llm.classes import aggregate_components, find_connected_components
from matchlake.llm.corpus import bounded_sample
from matchlake.operators.graphs import local_connected_components
from matchlake.operators.joins import SPLITS_PER_PARTITION, lookup_join
from matchlake.sources.workspace import get_shuffle_partitions, store

# Maximum number of vectors used to fit the quantiser. All vectors are still indexed.
SAMPLE_SIZE = 8192

# The block size is chosen within this range to spread the work across all partitions.
BLOCK_SIZES = range(128, 1025)

_BUCKET_KEY = ["label", "size", "table", "substring"]
_TILE_KEY = [*_BUCKET_KEY, "row_block", "column_block"]
_BATCH_SIZE = 1 << 20


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.99,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows that share a label and meet ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether that is its own id). No link has a similarity
    below ``min_cosine``, and ``recall`` is an approximate lower bound on the fraction of qualifying
    pairs found.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Vectors of different dimensions never link. Duplicate rows link to each
    other. A component's id is null only if all of its ids are null. Other columns are ignored.
    """
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    hashes = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("low", "high")
    )
    keyed_df = embeddings.select(
        "vec_id", "label", "embedding", F.when(is_valid, F.struct(*hashes)).alias("key")
    )
    nodes = store(
        keyed_df.dropna(subset="key")
        .groupBy("key", F.col("label").cast("string"), "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumns(
            {"size": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )
    edges = store(_find_links(nodes, min_cosine, recall, sample_size))

    components = find_connected_components(
        edges.filter("node != other").select("node", "other").distinct()
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = (
        nodes.join(degrees, "node", "left")
        .join(
            aggregate_components(nodes, components, least=F.min("least_id")),
            "node",
            "left",
        )
        .selectExpr(
            "key",
            "copies - 1 + zeroifnull(links) n_links",
            "nvl(least, least_id) least",
        )
    )
    return (
        keyed_df.select("vec_id", "key")
        .join(node_stats, "key", "left")
        .selectExpr(
            "vec_id", "zeroifnull(n_links) n_links", "nvl(least, vec_id) component_id"
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _find_links(
    nodes: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and component root ``other``."""
    group_counts = nodes.groupBy("label", "size").count()
    num_nodes, comparisons_per_node, dimension = group_counts.selectExpr(
        "sum(count)",
        "sum(double(count) * count) / sum(count)",
        "max_by(size, (count, size))",
    ).first()
    if not num_nodes:
        return nodes.selectExpr("node", "copies AS links", "node AS other")

    sample = (
        bounded_sample(nodes, "key", num_nodes, sample_size)
        .select("embedding")
        .toArrow()
    )
    unit_vectors = to_unit_vectors(sample["embedding"].combine_chunks(), dimension)
    quantiser = Quantiser.fit(unit_vectors, comparisons_per_node, min_cosine, recall)
    radius = quantiser.radius

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, _TILE_KEY):
            has_neighbour = np.zeros(len(batch), bool)
            for _, rows, columns in _find_hamming_neighbours(batch, tiles, radius):
                has_neighbour[rows] = has_neighbour[columns] = True
            yield batch.filter(has_neighbour)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, _TILE_KEY):
            yield _rerank_candidates(
                batch, _find_hamming_neighbours(batch, tiles, radius), min_cosine
            )

    num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    block_size = int(
        np.clip(
            num_nodes * quantiser.tables / num_splits, BLOCK_SIZES[0], BLOCK_SIZES[-1]
        )
    )
    tiles = _assign_tiles(store(_encode_embeddings(nodes, quantiser)), block_size)
    candidates = store(
        _partition_by_tile(tiles).mapInArrow(filter_candidates, tiles.schema)
    )
    with_vectors = candidates.join(nodes.select("node", "copies", "embedding"), "node")
    return _partition_by_tile(with_vectors).mapInArrow(
        rerank, "node long, links long, other long"
    )


def _encode_embeddings(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    broadcast_quantiser = BroadcastModel(nodes.sparkSession, quantiser)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_quantiser.load()
        chunk_size = max(_BATCH_SIZE // max(model.projection.shape), 1)
        for chunk in (
            batch[k : k + chunk_size]
            for batch in batches
            for k in range(0, len(batch), chunk_size)
        ):
            codes = model.codes(to_unit_vectors(chunk["embedding"], len(model.mean)))
            code_lists = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * model.tables, codes.ravel()
            )
            yield chunk.drop_columns("embedding").append_column("code", code_lists)

    schema = "node long, label string, size int, code array<int>"
    return nodes.select("node", "label", "size", "embedding").mapInArrow(encode, schema)


def _assign_tiles(encoded_df: DataFrame, block_size: int) -> DataFrame:
    """Split each bucket into blocks and replicate each node to every tile involving its block."""
    entries = encoded_df.select("*", F.posexplode("code").alias("table", "substring"))
    num_blocks = F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    large_buckets = entries.groupBy(*_BUCKET_KEY).agg(num_blocks).filter("blocks > 1")
    return (
        lookup_join(entries, large_buckets, _BUCKET_KEY, "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(hash(node), blocks) own",
            "explode(sequence(0, blocks - 1)) partner",
        )
        .selectExpr(
            *_BUCKET_KEY,
            "least(own, partner) AS row_block",
            "greatest(own, partner) AS column_block",
            "own <= partner AS is_row",
            "own >= partner AS is_column",
            "node",
            "code",
        )
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by tile.

    Tiles are CPU-heavy for their size, so an explicit partition count prevents AQE coalescing.
    """
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEY)
    return partitioned_df.sortWithinPartitions(_TILE_KEY)


def _find_hamming_neighbours(
    batch: pa.RecordBatch, tiles: list[slice], radius: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile with its pairs within ``radius`` that did not collide in an earlier table."""
    codes = batch["code"].flatten().to_numpy().reshape(len(batch), -1).T
    tables = batch["table"].to_numpy()
    is_row, is_column = (np.asarray(batch[side]) for side in ("is_row", "is_column"))
    for tile in tiles:
        rows, columns = (
            tile.start + np.flatnonzero(mask[tile]) for mask in (is_row, is_column)
        )
        if tile.stop - tile.start == 1 or not len(rows) or not len(columns):
            continue
        is_neighbour = (rows[:, None] < columns) | ~is_row[columns]
        chunk_size = max(_BATCH_SIZE // (len(columns) * len(codes)), 1)
        for start in range(0, len(rows), chunk_size):
            diff_bits = (
                codes[:, rows[start : start + chunk_size], None]
                ^ codes[:, None, columns]
            )
            is_first_collision = diff_bits[: tables[tile.start]].all(axis=0)
            distances = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint16)
            is_neighbour[start : start + chunk_size] &= is_first_collision & (
                distances <= radius
            )
        neighbour_rows, neighbour_columns = np.nonzero(is_neighbour)
        if len(neighbour_rows):
            yield tile, rows[neighbour_rows], columns[neighbour_columns]


def _rerank_candidates(
    batch: pa.RecordBatch,
    candidates: Iterator[tuple[slice, np.ndarray, np.ndarray]],
    min_cosine: float,
) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros_like(copies)
    roots = nodes.copy()
    for tile, rows, columns in candidates:
        unit_vectors = to_unit_vectors(
            batch["embedding"][tile], batch["size"][tile.start].as_py()
        )
        rows = rows - tile.start
        columns = columns - tile.start
        is_link = (unit_vectors @ unit_vectors.T)[rows, columns] >= min_cosine
        rows, columns = rows[is_link], columns[is_link]
        np.add.at(link_counts[tile], rows, copies[tile][columns])
        np.add.at(link_counts[tile], columns, copies[tile][rows])
        sorted_nodes, ranks = np.unique(nodes[tile], return_inverse=True)
        roots[tile] = sorted_nodes[
            local_connected_components(len(ranks), ranks[rows], ranks[columns])[ranks]
        ]
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "other": roots}
    ).filter(link_counts > 0)
