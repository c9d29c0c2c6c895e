"""Packing tokenised documents into as few training sequences as possible, with minimal splitting.

The planner in ``cutting_stock`` receives only the histogram of chunk lengths. Its plan allocates
numbered slots for each length. Chunks are numbered within each length and joined to those slots.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from matchlake.llm.batches import BroadcastModel, slice_batches
from matchlake.llm.corpus import get_column_type, sanitised_text
from matchlake.llm.cutting_stock import Configuration, plan_sequences
from matchlake.llm.tokens import SHARING_BYTES, Vocabulary
from matchlake.operators.sequences import Sequences
from matchlake.sources.workspace import store

MAX_SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = (
    "slot_length",
    "first_slot",
    "slots",
    "each",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian uint32 token ids). Only a document's first chunk can be partial. A null or empty
    text produces one chunk containing just ``eos_id``. Duplicate rows produce duplicate chunks.
    """
    broadcast_vocabulary = BroadcastModel(docs.sparkSession, vocabulary)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = broadcast_vocabulary.load()
        for batch in slice_batches(batches, SHARING_BYTES):
            doc_ids = batch["doc_id"]
            for token_ids, offsets in local_vocabulary.encode(batch["text"]):
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
                yield _split_into_chunks(
                    doc_ids, ids_with_eos, np.diff(offsets) + 1, capacity
                )
                doc_ids = doc_ids[len(offsets) - 1 :]

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", sanitised_text()).mapInArrow(encode_and_chunk, schema)


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise
    ``ValueError``. Chunks of equal length fill their slots ordered by ``doc_id`` and ``piece``.
    Any previous assignment is replaced. Other columns are preserved and shuffled only once.
    """
    keys = ["doc_id", "piece", "length"]
    with_payload = chunks.drop("sequence_id", "offset").select(
        *keys, F.struct("*").alias("whole")
    )
    stored_chunks = store(
        with_payload.withColumn("row", F.monotonically_increasing_id())
    )

    demand = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in stored_chunks.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(
            f"{demand[0]} pieces do not have a length from 1 to {capacity}"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(demand))
    )

    chunks_by_length = Sequences.of(
        stored_chunks.drop("whole"), ["length"], ["doc_id", "piece", "row"]
    )
    slot_index = "(number - first_slot)"
    join_condition = F.expr(
        f"length = slot_length AND {slot_index} >= 0 AND {slot_index} < slots"
    )
    assignments = (
        chunks_by_length.numbered("number")
        .rows.join(F.broadcast(slots), join_condition)
        .selectExpr(
            "row",
            f"first_sequence + {slot_index} div each AS sequence_id",
            f"first_offset + {slot_index} % each * length AS offset",
        )
    )
    return stored_chunks.join(assignments, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one row per ``sequence_id``, with ``ids`` and its chunks' ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries that attention must not cross during training.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split concatenated ``token_ids`` into per-document chunks of at most ``capacity`` tokens."""
    doc_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_row_indices(doc_offsets)
    chunk_indices = np.arange(len(doc_indices))
    ends = (
        doc_lengths[doc_indices]
        - (doc_offsets[doc_indices + 1] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (chunk_indices - doc_offsets[doc_indices]).astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a table of slot ranges, with one row per configuration and chunk length in it."""
    rows = []
    allocated_slots = Counter()
    first_sequence = 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, slots_per_sequence in Counter(configuration).items():
            num_slots = num_sequences * slots_per_sequence
            rows.append(
                (
                    length,
                    allocated_slots[length] + 1,
                    num_slots,
                    slots_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            allocated_slots[length] += num_slots
            offset += length * slots_per_sequence
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
