"""Join helper: comparable keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from riskbeam.functions.text import is_integral, strip_spaces


def key_pair(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> tuple[Column, Column]:
    """Comparable join keys for two feed columns.

    Integral keys are compared as numbers, which equals comparing their
    cleaned text (digits print one way) and keeps both sides partitioned on
    the same numeric key. Any other pairing compares the cleaned text, the
    way the feeds compare once every column has become text.
    """
    lt = left.schema[left_col].dataType
    rt = right.schema[right_col].dataType
    if is_integral(lt) and is_integral(rt):
        return left[left_col].cast("bigint"), right[right_col].cast("bigint")
    return strip_spaces(left[left_col]), strip_spaces(right[right_col])
