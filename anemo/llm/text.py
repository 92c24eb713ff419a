"""Shared text conventions: white space, lower-casing and word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters, 0x20 and 0x09 to 0x0D.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged. Pure ASCII text takes the
    faster general lower-casing, which then does the same."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than white space."""
    parts = F.split(whole(text), r"[\x20\x09-\x0D]+")
    return (F.size(parts) - F.size(F.filter(parts, lambda p: p == ""))).cast("long")
