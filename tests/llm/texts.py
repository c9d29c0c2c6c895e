"""Helpers for building test corpora. All texts here are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators also use, for testing name collisions.
CLASHING_NAMES = "row key node kept count digest document hits secrets score piece length part".split()


def words(count, seed):
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def make_text(num_words, seed):
    return " ".join(words(num_words, seed))


def replace_words(text, num_edits, seed):
    """Return the text with ``num_edits`` evenly spaced words replaced."""
    tokens = text.split()
    step = len(tokens) // num_edits
    start = random.Random(seed).randrange(step)
    tokens[start : start + step * num_edits : step] = words(num_edits, f"edit {seed}")
    return " ".join(tokens)


def make_corpus_df(spark, texts, ids=None):
    """Build a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in [*CLASHING_NAMES, "a.b"]})


def collect_sorted_dicts(df, *sort_columns):
    return df.orderBy(*sort_columns).toArrow().to_pylist()


def reference_connected_components(num_nodes, edges):
    """Label each node in ``range(num_nodes)`` with the smallest ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted([labels[src], labels[dst]])
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
