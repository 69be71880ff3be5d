"""Words, lines and fingerprints of texts as native column expressions.

Blanks are the six ASCII white-space characters (space, tab, line feed,
vertical tab, form feed, carriage return); a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(text_or_empty(text), BLANK_RUN), "")


def lines(text: Column) -> Column:
    """The text split at line feeds; null and empty texts have one empty line."""
    return F.split(text_or_empty(text), "\n")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(value: Column) -> Column:
    """128 bits of a value as two independent 64-bit hashes."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit("second"), value).alias("b"))
