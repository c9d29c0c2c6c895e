"""Player handles of the form ``nick#tag``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName, as_column

SEPARATOR = "#"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_handle(text: ColumnOrName) -> Column:
    """Check whether the text contains the separator. Return false for null."""
    return F.coalesce(as_column(text).contains(SEPARATOR), F.lit(False))


def split_handle(text: ColumnOrName) -> tuple[Column, Column]:
    """Split on the first separator into a trimmed nick and tag, both null if it is missing."""
    parts = F.when(is_handle(text), F.split(text, SEPARATOR, 2))
    trim_chars = F.lit(WHITE_SPACE)
    return F.btrim(parts[0], trim_chars), F.btrim(parts[1], trim_chars)
