"""Column expressions for a player's item build in a game."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName, as_column

EMPTY_SLOT = 0


def distinct_items(slot_cols: Sequence[str]) -> Column:
    """Return the distinct item codes in non-empty slots, sorted so slot order does not matter."""
    return F.sort_array(
        F.array_distinct(F.array_remove(F.array(*slot_cols), EMPTY_SLOT))
    )


def format_items(items: ColumnOrName) -> Column:
    """Format item codes as a comma-separated string."""
    return F.array_join(as_column(items).cast("array<string>"), ",")
