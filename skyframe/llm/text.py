"""Text helpers shared by the operators: ASCII white space and words as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def stripped(text: Column) -> Column:
    """``text`` without ASCII white space at both ends."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def ascii_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for null or blank text."""
    body = stripped(text)
    return F.when(F.length(body) > 0, F.split(body, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(
        F.array().cast("array<string>")
    )
