"""Lenient reading of numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# A decimal or scientific number, or NaN / Infinity, with optional sign;
# surrounding white space is trimmed first.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$"


def as_number(col: Column | str, dtype=None) -> Column:
    """Read a text or numeric column as a double; null if it is not a number.

    Text is trimmed of surrounding white space, so ``' 1.0 '``, ``'1'`` and
    ``'01'`` all read as 1.0 while ``'x'`` reads as null. Java-style type
    suffixes such as ``'1d'`` are not numbers. Numeric columns are widened.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and isinstance(dtype, NumericType):
        return c.cast("double")
    text = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))
