"""Flatten arbitrarily nested JSON documents into columns named by dotted path."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import quoted
from matchlake.functions.json_text import variant_type, scalar_to_string
from matchlake.operators.discovery import (
    OVERFLOW_FIELD,
    Field,
    collect_kinds,
    plan_fields,
    filter_unmapped_entries,
)
from matchlake.sources.workspace import materialize_with

# Documents nested deeper than this need additional passes.
_LEVELS_PER_PASS = 6


def flatten_documents(documents: DataFrame, json_col: str) -> DataFrame:
    """Replace ``json_col`` with ``cells``, an array of each document's non-null leaves.

    Objects are expanded to any depth and arrays are left intact. Each cell has a dotted ``path``, a
    variant ``value``, an ``elements`` count for arrays, a ``kind``, and an occurrence ``number``
    among cells with the same path. Each document is flattened within its row, without a shuffle.
    """
    root = _make_node(F.lit(None).cast("string"), F.try_parse_json(json_col))
    flattened = documents.withColumn("cells", F.array(root)).drop(json_col)
    has_objects = True
    while has_objects:
        flattened, metrics = materialize_with(
            flattened.withColumn("cells", _expand_nodes(F.col("cells"))),
            has_objects=F.bool_or(F.array_contains("cells.kind", "OBJECT")),
        )
        has_objects = metrics["has_objects"]

    # A key containing a dot can collide with the path of a nested key.
    def add_occurrence_number(cell: Column, index: Column) -> Column:
        occurrences = F.filter(
            F.slice("paths", 1, index + 1), lambda path: path == cell["path"]
        )
        return cell.withField(
            "number", F.when(F.col("has_repeats"), F.size(occurrences)).otherwise(1)
        )

    paths = F.col("cells.path")
    has_duplicates = (F.size(F.array_distinct(paths)) < F.size(paths)).alias(
        "has_repeats"
    )
    # Use a generator (inline) so these expressions are evaluated once per row, not once per cell.
    return (
        flattened.select(
            "*", F.inline(F.array(F.struct(paths.alias("paths"), has_duplicates)))
        )
        .withColumn("cells", F.transform("cells", add_occurrence_number))
        .drop("paths", "has_repeats")
    )


def pivot_cells(flattened: DataFrame, reserved: Collection[str] = ()) -> DataFrame:
    """Pivot cells to wide format, with one typed column per path. Paths with arrays stay variants.

    Duplicate paths within a document go to the columns ``<path>#2``, ``<path>#3`` and so on.
    """

    def build_key(cell: Column) -> Column:
        needs_suffix = (cell["number"] > 1) | cell["path"].rlike(r"#\d+$")
        return F.concat_ws("#", cell["path"], F.when(needs_suffix, cell["number"]))

    passthrough_cols = flattened.drop("cells").columns
    cells = flattened.select(F.explode("cells").alias("cell"))
    kinds = collect_kinds(
        cells.select(build_key(F.col("cell")).alias("key"), "cell.kind")
    )
    fields = plan_fields(kinds, reserved=[*passthrough_cols, *reserved])

    def build_column(field: Field) -> Column:
        if field == OVERFLOW_FIELD:
            return filter_unmapped_entries(F.col("cells"), fields).cast(field.type)
        value = F.col("cells")[field.key]
        return value if "ARRAY" in kinds[field.key] else value.cast(field.type)

    values_by_key = F.map_from_arrays(F.transform("cells", build_key), "cells.value")
    return flattened.withColumn("cells", values_by_key).select(
        *map(quoted, passthrough_cols),
        *(build_column(field).alias(field.column) for field in fields),
    )


def explode_cells(flattened: DataFrame) -> DataFrame:
    """Explode to long format: one row per path, with scalar ``value_text`` or array ``elements``."""
    passthrough_cols = [quoted(name) for name in flattened.drop("cells").columns]
    cells = flattened.select(*passthrough_cols, F.explode("cells").alias("cell"))
    return cells.filter("cell.number = 1").select(
        *passthrough_cols,
        F.col("cell.path").alias("column_name"),
        F.when(F.col("cell.kind") != "ARRAY", scalar_to_string("cell.value")).alias(
            "value_text"
        ),
        "cell.elements",
    )


def _expand_nodes(nodes: Column) -> Column:
    """Expand objects in ``nodes`` by up to ``_LEVELS_PER_PASS`` levels and return non-null cells."""
    for _ in range(_LEVELS_PER_PASS):
        nodes = F.flatten(F.transform(nodes, _children))
    cells = F.transform(F.transform(nodes, _with_element_count), _with_kind)
    return F.filter(cells, lambda cell: cell["kind"] != "VOID")


def _children(node: Column) -> Column:
    """Return an object node's children, or wrap any other node in a single-element array."""
    children = F.transform(
        F.map_entries(node["value"].try_cast("map<string,variant>")),
        lambda child: _make_node(
            F.concat_ws(".", node["path"], child["key"]), child["value"]
        ),
    )
    return F.coalesce(children, F.array(_make_node(node["path"], node["value"])))


def _with_element_count(node: Column) -> Column:
    return node.withField(
        "elements", F.array_size(node["value"].try_cast("array<variant>"))
    )


def _with_kind(node: Column) -> Column:
    # Skip variant_type for arrays, where it would infer the schema of every element.
    kind = F.when(node["elements"].isNotNull(), "ARRAY").otherwise(
        variant_type(node["value"])
    )
    return node.withField("kind", kind)


def _make_node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))
