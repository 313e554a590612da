"""Column expressions for cleaning delivered text.

Every helper returns a Spark ``Column`` built from built-in expressions, so the
work stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """Cast to text; integers print as plain digits, null stays null."""
    return col_of(c).cast("string")


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Spark's ``trim`` strips the space character alone, so tabs, no-break
    spaces and inner spaces stay, as the feeds' cleaning rule requires.
    """
    return F.trim(as_text(c))


def clean_text(c: str | Column) -> Column:
    """Text with outer spaces removed, then upper-cased (for Y/N style codes)."""
    return F.upper(strip_spaces(c))


# A decimal number, or one of the words for a value that is not finite. Casts alone
# would also take type suffixes, hexadecimal digits and line breaks.
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?))\z"


def as_number(c: str | Column) -> Column:
    """Read a value as a double; unreadable text gives null, never an error."""
    text = strip_spaces(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def is_finite_number(c: str | Column) -> Column:
    """True when the value, outer spaces removed, is a finite decimal number."""
    number = as_number(c)
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(col_of(c).isNotNull(), F.coalesce(finite, F.lit(False)))


def trim_columns(df: DataFrame) -> DataFrame:
    """Turn every column into text with outer U+0020 spaces removed.

    Names, order and nulls are kept, empty text stays empty. One projection,
    so Catalyst collapses it into the surrounding plan.
    """
    return df.select([strip_spaces(F.col(f"`{name}`")).alias(name) for name in df.columns])


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
