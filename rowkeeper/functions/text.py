"""Text length in the units the three database dialects use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowkeeper.functions.money import col_of


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points, blanks included."""
    return F.char_length(col_of(c))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(col_of(c), "UTF-16LE")) / 2).cast("bigint")


def length_in(c: str | Column, unit: str = "chars") -> Column:
    if unit == "chars":
        return char_length(c)
    if unit == "utf16":
        return utf16_length(c)
    raise ValueError(f"unknown length unit {unit!r}")
