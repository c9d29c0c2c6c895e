"""Strict JSON parsing.

Spark's parsers stop after the first value and may return partial results for malformed input. To
reject truncated responses, the text is wrapped in an envelope object before parsing. It is valid
only if it contains exactly one value and the parser reaches the end of the envelope without error.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType

from matchlake.functions.columns import ColumnOrName, as_column
from matchlake.schemas import STRING, make_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Placed before and after the payload. Random, so that input cannot close or reopen the envelope.
_SENTINEL_KEY = secrets.token_hex(8)

# Enough decimal places to format any double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def parse_json_strict(text: ColumnOrName, schema: DataType) -> Column:
    """Parse JSON, returning null unless the whole text is well-formed and matches ``schema``."""
    return F.transform(
        _parse_envelope(text, schema),
        lambda envelope: F.when(
            _is_valid_envelope(envelope), F.map_values(envelope["content"])[0]
        ),
    )[0]


def is_well_formed(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value. JSON ``null`` is valid; SQL NULL is not."""
    return F.coalesce(
        F.exists(_parse_envelope(text, STRING), _is_valid_envelope), F.lit(False)
    )


def top_level_field(text: ColumnOrName, field_name: str) -> Column:
    """Extract a top-level field, decoding strings and returning other values as JSON text."""
    return parse_json_strict(text, make_struct(**{field_name: STRING}))[field_name]


def with_parsed_json(
    df: DataFrame, output_col: str, text: ColumnOrName, schema: DataType
) -> DataFrame:
    """Add the parsed value as ``output_col``, parsing each row's JSON exactly once.

    The optimizer inlines a projected expression into every filter that uses it. It cannot do so
    with the output of a generator, hence the one-element ``explode``.
    """
    return df.withColumn(
        output_col, F.explode(F.array(parse_json_strict(text, schema)))
    )


def explode_entries(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode the objects in a variant column into one row per ``key`` and ``value`` pair."""
    entries = df.sparkSession.tvf.variant_explode(F.col(variant_col).outer())
    return (
        df.lateralJoin(entries)
        .filter(F.col("key").isNotNull())
        .drop(variant_col, "pos")
    )


def normalise_quotes(text: ColumnOrName) -> Column:
    """Replace single quotes with double quotes to repair nested values from legacy loads."""
    return F.replace(text, F.lit("'"), F.lit('"'))


def variant_type(variant: ColumnOrName) -> Column:
    """Return the type: OBJECT, ARRAY, STRING, BOOLEAN, BIGINT, DECIMAL, DOUBLE or VOID (null)."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(variant), "<", 1), "(", 1
    )


def variant_to_number(variant: ColumnOrName, number_type: str = "double") -> Column:
    """Cast only JSON numbers. A plain cast would also accept ``"12"`` and ``true``."""
    return F.to_json(variant).try_cast(number_type)


def scalar_to_string(variant: ColumnOrName) -> Column:
    """Convert a scalar variant to a string, formatting numbers in plain decimal notation."""
    variant = as_column(variant)
    decimal_str = F.call_function(
        "format_number", variant.try_cast("double"), F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(variant_type(variant) == "DOUBLE", decimal_str).otherwise(
        variant.cast("string")
    )


def _parse_envelope(text: ColumnOrName, schema: DataType) -> Column:
    """Return the parsed envelope in a one-element array, for lambdas to use without reparsing."""
    prefix = f'{{"content":{{"{_SENTINEL_KEY}":'
    suffix = f',"{_SENTINEL_KEY}":null}}}}'
    wrapped = F.concat(F.lit(prefix), as_column(text), F.lit(suffix))
    envelope_schema = make_struct(content=MapType(STRING, schema), damage=STRING)
    return F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope["damage"].isNull() & (
        F.map_keys(envelope["content"]) == F.lit([_SENTINEL_KEY] * 2)
    )
