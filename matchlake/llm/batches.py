"""Helpers for processing a partition's Arrow batches in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.corpus import sanitised_text

# Target bytes of text per slice, so that its arrays fit the CPU caches. Longer texts are not split.
SLICE_BYTES = 1 << 18

Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A model of bounded size, broadcast with its code so that executors need no install."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self) -> Model:
        """Deserialise a task-local copy of the model."""
        return pickle.loads(self._pickled.value)


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into arrays of about ``slice_bytes`` bytes."""
    return (texts[start:end] for start, end in _slice_bounds(texts, slice_bytes))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each slice has about ``slice_bytes`` bytes of ``text``."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in _slice_bounds(batch["text"], slice_bytes)
    )


def map_texts(
    spark: SparkSession,
    model: Model,
    compute: Callable[[Model, pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return an Arrow UDF column that applies ``compute(model, texts)`` one slice at a time."""
    broadcast_model = BroadcastModel(spark, model)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.load()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    compute(local_model, chunk)
                    for chunk in slice_texts(texts, slice_bytes)
                ]
            )

    return F.arrow_udf(compute_batches, return_type)(sanitised_text())


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input that is sorted by ``keys`` so that no group spans two batches.

    Yields each batch with the row slices of its groups. For many small groups this is far cheaper
    than a grouped map, which transfers each group separately.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        group_starts = [
            0,
            *(np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1).tolist(),
        ]
        pending = batch.slice(group_starts[-1])
        if group_starts[-1]:
            yield batch.slice(0, group_starts[-1]), [
                slice(*bounds) for bounds in pairwise(group_starts)
            ]
    if pending is not None:
        yield pending, [slice(0, len(pending))]


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return pairwise(
        [
            *np.flatnonzero(
                np.diff(cumulative_bytes // slice_bytes, prepend=-1)
            ).tolist(),
            len(texts),
        ]
    )
