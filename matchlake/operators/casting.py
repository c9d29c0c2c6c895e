"""Cast column types without silent overflow."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from matchlake.functions.columns import quoted


def cast_columns(
    df: DataFrame, target_types: Mapping[str, str], count_losses_as: str | None = None
) -> DataFrame:
    """Cast columns using a mapping of column names to SQL types.

    A value that cannot be cast fails the job. If ``count_losses_as`` is set, the value becomes null
    instead, and a column of that name counts the failed casts in each row.
    """
    columns, failure_count = {}, F.lit(0)
    for name, sql_type in target_types.items():
        value = F.col(quoted(name))
        cast_value = value.try_cast(sql_type)
        cast_failed = value.isNotNull() & cast_value.isNull()
        if count_losses_as:
            columns[name] = cast_value
            failure_count += cast_failed.cast("int")
        else:
            cast_error = F.raise_error(
                F.concat(F.lit(f"{name} does not fit {sql_type}: "), value)
            )
            columns[name] = F.when(cast_failed, cast_error).otherwise(cast_value)
    if count_losses_as:
        columns[count_losses_as] = failure_count
    return df.withColumns(columns)


def nested_to_json(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialise ``columns`` to JSON, skipping missing or scalar columns and preserving nulls."""
    nested_types = StructType | ArrayType | MapType | VariantType
    return df.withColumns(
        {
            field.name: F.to_json(quoted(field.name), {"ignoreNullFields": "false"})
            for field in df.schema
            if field.name in columns and isinstance(field.dataType, nested_types)
        }
    )
