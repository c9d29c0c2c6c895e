"""Each pipeline stage handles the test rows that target it. The credential here is fake."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchlake.llm.corpus import read_table
from matchlake.sources.workspace import store
from tests.comparing import column_values
from tests.llm.texts import (
    collect_sorted_dicts,
    replace_words,
    make_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = make_text(25, "item")
TEXTS = {
    **{doc_id: make_text(200, doc_id) for doc_id in range(10)},
    10: "buy " * 300,
    11: None,
    12: "",
    20: make_text(200, 0),
    21: replace_words(make_text(200, 1), 2, 0),
    30: f"{make_text(90, 30)} {BENCHMARK_ITEM} {make_text(90, 31)}",
    40: f"{make_text(90, 40)} password=made-up-value {make_text(90, 41)}",
    None: make_text(5000, 50),
}


def write_tables(data_dir, row_slice):
    ids = [*TEXTS, 2]
    texts = [TEXTS[doc_id] for doc_id in ids]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": pa.nulls(len(ids), pa.string()),
            "source": ["web"] * len(ids),
            "n_chars": [len(text or "") for text in texts],
        },
        "labels": {"doc_id": [*range(10), 10, 11], "quality": [1] * 10 + [0, None]},
        "benchmark": {"item_id": [1, None], "text": [BENCHMARK_ITEM, None]},
    }
    tables["labels"]["doc_id"] += [20, 21, 30, 40]
    tables["labels"]["quality"] += [1] * 4
    for name, columns in tables.items():
        pq.write_table(pa.table(columns)[row_slice], data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    data_dir = write_tables(tmp_path, slice(None))
    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    expected_dtypes = docs.dtypes
    expected_ids = column_values(docs, "doc_id")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [[10, 11, 12], [2, 20, 21], [30], []], strict=True
    ):
        docs = store(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            docs.dtypes == expected_dtypes
            and column_values(docs, "doc_id") == expected_ids
        )
    assert docs.filter("n_chars != length(text)").isEmpty()

    chunks = collect_sorted_dicts(pack(spark, docs, data_dir), "piece")
    for doc_id in expected_ids:
        packed = b"".join(chunk["ids"] for chunk in chunks if chunk["doc_id"] == doc_id)
        text = TEXTS[doc_id].replace("made-up-value", "[SECRET]")
        assert np.frombuffer(packed, "<u4").tolist() == [*ids_of(text), 0]


@pytest.mark.parametrize("rows", [0, 3])
def test_runs_end_to_end(spark, tmp_path, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    chunks = corpus_pipeline.run(spark, write_tables(tmp_path, slice(rows)))

    assert column_values(chunks, "doc_id") == list(range(rows))
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - existing_markers) == 1
