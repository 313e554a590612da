"""Words of names and free text, alike for every case, accent and punctuation."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=100_000)
def _kept(char: str) -> str:
    """Letters and decimal digits as they are, nothing for marks, a space for the rest."""
    kind = unicodedata.category(char)
    return char if kind[0] == "L" or kind == "Nd" else "" if kind[0] == "M" else " "


def split_words(text: str | None) -> list[str] | None:
    """Lower-case words without accents; anything but letters and decimal digits parts them."""
    return None if text is None else "".join(map(_kept, unicodedata.normalize("NFD", text.lower()))).split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def words_of(texts: pd.Series) -> pd.Series:
    """The words of each text in their order. Spark has no Unicode decomposition of its own."""
    return texts.map(split_words, na_action="ignore")


def name_form(words: Column) -> Column:
    """A name's words in code-point order, joined by spaces, so that their order in the name doesn't matter."""
    return F.array_join(F.array_sort(words), " ")
