"""Schema inference for JSON records whose fields are not known in advance.

Spark finds the keys and their value kinds (JSON types). Only that summary is collected to the
driver, where it becomes the table schema. When dynamic keys exceed the column limit, the rare
ones go into an overflow map column.
"""

import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructField, StructType

from matchlake.functions.columns import quoted
from matchlake.functions.json_text import variant_type, explode_entries
from matchlake.schemas import BOOLEAN, DOUBLE, LONG, STRING

# Maximum number of keys per batch that get a dedicated column.
MAX_COLUMNS = 1000

# Sentinel for all keys without a dedicated column.
OVERFLOW_KEY = None

# JSON value kinds that each column type accepts, narrowest first. Others fall back to STRING.
_COMPATIBLE_KINDS = {
    BOOLEAN: {"BOOLEAN"},
    LONG: {"BIGINT"},
    DOUBLE: {"BIGINT", "DECIMAL", "DOUBLE"},
}

# The non-null value kinds observed for each key.
KindsByKey = Mapping[str | None, set[str]]


@dataclass(frozen=True)
class Field:
    """A JSON key and the column that stores it."""

    key: str | None
    column: str
    type: DataType


OVERFLOW_FIELD = Field(OVERFLOW_KEY, "other_fields", MapType(STRING, STRING))


def infer_value_kinds(
    records: DataFrame, json_col: str, skip: Collection[str] = ()
) -> KindsByKey:
    """Infer the value kinds of each top-level key in ``json_col``, excluding keys in ``skip``."""
    if skip:
        remaining_keys = F.array_except(F.json_object_keys(json_col), F.lit(list(skip)))
        records = records.filter(F.size(remaining_keys) > 0)
    return collect_kinds(
        _explode_entries(records.select(json_col), json_col).filter(
            ~F.col("key").isin(*skip)
        )
    )


def collect_kinds(entries: DataFrame) -> KindsByKey:
    """Collect the non-null value kinds of each key to the driver.

    ``entries`` has ``key`` and ``kind`` columns, with one row per occurrence or a ``records``
    count. Above ``MAX_COLUMNS`` keys, only the most frequent are kept, excluding ties at the
    cutoff, and ``OVERFLOW_KEY`` represents the rest.
    """
    frequency = F.sum("records") if "records" in entries.columns else F.count("*")
    by_key = entries.groupBy("key", "kind").agg(frequency.alias("uses")).groupBy("key")
    key_stats = by_key.agg(
        F.collect_set("kind").alias("kinds"), F.sum("uses").alias("uses")
    )
    top_keys = key_stats.orderBy(F.desc("uses"), "key").take(MAX_COLUMNS + 1)
    cutoff = top_keys[-1].uses if len(top_keys) > MAX_COLUMNS else 0
    kinds = {
        row.key: set(row.kinds) - {"VOID"} for row in top_keys if row.uses > cutoff
    }
    return kinds | ({OVERFLOW_KEY: {"OBJECT"}} if cutoff else {})


def plan_fields(
    kinds: KindsByKey,
    existing_schema: StructType | None = None,
    reserved: Collection[str] = (),
) -> list[Field]:
    """Map each key to a column, reusing its column in ``existing_schema`` if the type is compatible.

    A key cannot be used as the column name if it is ``reserved``, differs from another name only in
    case, or already exists with too narrow a type. It then gets a hash suffix derived from the key
    and type, so that no value is lost and later batches resolve to the same column.
    """
    existing_types = {field.name: field.dataType for field in existing_schema or ()}
    reserved = [*reserved, OVERFLOW_FIELD.column]
    used_names = {"", *(name.lower() for name in [*existing_types, *reserved])}
    fields = []
    for key in sorted(kinds.keys() - {OVERFLOW_KEY}):
        if (
            key in existing_types
            and key not in reserved
            and _is_compatible_type(existing_types[key], kinds[key])
        ):
            fields.append(Field(key, key, existing_types[key]))
            continue
        column = key
        column_type = _narrowest_type(kinds[key])
        if key.lower() in used_names:
            column = (
                f"{key}_{zlib.crc32((key + column_type.simpleString()).encode()):08x}"
            )
        used_names.add(column.lower())
        fields.append(Field(key, column, column_type))
    return [*fields, OVERFLOW_FIELD] if OVERFLOW_KEY in kinds else fields


def expand_json_records(
    records: DataFrame, json_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Replace ``json_col`` with one column per field. Nested values remain JSON strings."""
    if OVERFLOW_FIELD in fields:
        all_entries = F.from_json(json_col, OVERFLOW_FIELD.type)
        records = records.withColumn(
            OVERFLOW_FIELD.column, filter_unmapped_entries(all_entries, fields)
        )
    mapped_fields = [field for field in fields if field != OVERFLOW_FIELD]
    if not mapped_fields:
        return records.drop(json_col)
    passthrough_cols = [name for name in records.columns if name != json_col]
    json_schema = StructType(
        [StructField(field.key, field.type) for field in mapped_fields]
    )
    expanded = records.select(
        *map(quoted, passthrough_cols),
        F.inline(F.array(F.from_json(json_col, json_schema))),
    )
    return expanded.toDF(*passthrough_cols, *(field.column for field in mapped_fields))


def filter_unmapped_entries(map_col: Column, fields: Sequence[Field]) -> Column:
    """Keep the map entries whose keys have no dedicated column in ``fields``."""
    mapped_keys = [field.key for field in fields if field != OVERFLOW_FIELD]
    return F.map_filter(map_col, lambda key, _: ~key.isin(mapped_keys))


def profile_keys(records: DataFrame, json_col: str, time_col: str) -> DataFrame:
    """Return the record count and first and last time per top-level ``key`` and value ``kind``."""
    grouped = _explode_entries(records.select(json_col, time_col), json_col).groupBy(
        "key", "kind"
    )
    return grouped.agg(
        F.count("*").alias("records"),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
    )


def build_completeness_report(key_profile: DataFrame, total_records: int) -> DataFrame:
    """Summarise ``profile_keys`` output: null and non-null counts and first/last seen per key."""

    def when_non_null(column: str) -> Column:
        return F.when(F.col("kind") != "VOID", F.col(column))

    non_null_count = F.zeroifnull(F.sum(when_non_null("records")))
    return key_profile.groupBy(F.col("key").alias("column_name")).agg(
        non_null_count.alias("filled_rows"),
        (total_records - non_null_count).alias("null_rows"),
        F.min(when_non_null("first")).alias("first_seen"),
        F.max(when_non_null("last")).alias("last_seen"),
    )


def _explode_entries(records: DataFrame, json_col: str) -> DataFrame:
    parsed = records.withColumn(json_col, F.try_parse_json(json_col))
    return explode_entries(parsed, json_col).withColumn("kind", variant_type("value"))


def _is_compatible_type(column_type: DataType, kinds: set[str]) -> bool:
    return column_type == STRING or kinds <= _COMPATIBLE_KINDS.get(column_type, set())


def _narrowest_type(kinds: set[str]) -> DataType:
    return next(
        (
            dtype
            for dtype in _COMPATIBLE_KINDS
            if kinds and _is_compatible_type(dtype, kinds)
        ),
        STRING,
    )
