"""Stream deduplication that handles arbitrarily late and heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of ``stream`` once, in the micro-batch where it first appears.

    Unlike a batch ``distinct``, a streaming one does no partial aggregation before the shuffle, so
    all duplicates of a row would go to one task. Streams have no built-in operator for map-side
    deduplication, so it is done with Arrow.
    """
    return stream.mapInArrow(_deduplicate_within_batches, stream.schema).distinct()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
