"""Importance resampling returns the expected sample size and favours high-quality documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm.corpus import read_table
from matchlake.llm.quality import (
    BUCKET_BITS,
    ImportanceModel,
    Resample,
    resample_like_labelled,
)
from tests.comparing import assert_same_rows, get_physical_plan, rows_of, column_values
from tests.llm.texts import make_corpus_df, make_text, with_clashing_columns


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fraction = labels.agg(F.avg("quality")).first()[0]
    result = resample_like_labelled(docs, labels.where("doc_id % 2 = 0"), fraction)
    held_out = result.decisions.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )

    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
    assert result.decisions.where("kept").count() == round(fraction * docs.count())
    assert_same_rows(
        result.kept.select("doc_id"), result.decisions.where("kept").select("doc_id")
    )
    assert "Exchange" not in get_physical_plan(result.kept)


def test_samples_documents_in_proportion_to_weight(spark):
    # Each word has two features, so a second word triples the text's weight.
    model = ImportanceModel(np.full(1 << BUCKET_BITS, np.log(3) / 2))
    docs = make_corpus_df(spark, ["one", "two words"] * 20_000)
    samples = [Resample.of(docs, model, 0.02, seed).kept.toPandas() for seed in (1, 2)]

    assert [len(sample) for sample in samples] == [800, 800]
    assert all(
        (sample.text == "two words").mean() == pytest.approx(0.75, abs=0.05)
        for sample in samples
    )
    assert len(set(samples[0].doc_id) & set(samples[1].doc_id)) < 80


def test_handles_edge_case_rows(big_spark):
    good_text = make_text(300, 1)
    texts = [
        good_text,
        good_text,
        f"{good_text} " * 500,
        good_text,
        "buy " * 500,
        "$$$ !!! " * 200,
        None,
        "",
        " \n",
    ]
    docs = with_clashing_columns(
        make_corpus_df(big_spark, texts, [1, 1, 2, None, 3, 4, 5, 6, 7])
    )
    labels = make_labels_df(big_spark, [(1, 1), (2, 1), (3, 0), (4, None), (None, 0)])
    result = resample_like_labelled(docs, with_clashing_columns(labels))

    assert result.kept.columns == docs.columns
    assert column_values(result.kept, "doc_id") == [1, 1, 2, None]
    blank_docs = result.decisions.where("log_weight IS NULL").select("doc_id", "kept")
    assert rows_of(blank_docs) == [(5, False), (6, False), (7, False)]


def test_duplicate_and_unmatched_labels_do_not_drop_high_quality_documents(spark):
    docs = make_corpus_df(
        spark, [*(make_text(300, seed) for seed in range(4)), "buy " * 500]
    )
    matched_labels = [(doc_id, 1) for doc_id in range(4)] + [(4, 0)] * 3
    labels = make_labels_df(
        spark, matched_labels + [(doc_id, 0) for doc_id in range(10, 20)]
    )

    assert column_values(resample_like_labelled(docs, labels).kept, "doc_id") == [
        0,
        1,
        2,
        3,
    ]


def test_handles_empty_inputs_and_rejects_invalid_fraction(spark):
    docs = make_corpus_df(spark, ["a", ""])
    empty_labels = make_labels_df(spark, [])
    assert column_values(resample_like_labelled(docs, empty_labels).kept, "text") == [
        "a"
    ]
    assert (
        resample_like_labelled(
            make_corpus_df(spark, []), empty_labels
        ).decisions.collect()
        == []
    )
    with pytest.raises(ValueError, match="share"):
        Resample.of(make_corpus_df(spark, []), ImportanceModel(np.zeros(1)), share=2)
