"""Column expressions shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that names an expression from outside computes it again for every element;
    binding it to a lambda variable first keeps array expressions linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def count_words(text: Column) -> Column:
    """Number of blank-separated words as a long; 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def words(text: Column) -> Column:
    """The blank-separated words of a text in order; an empty array for NULL or no words."""
    return let(F.btrim(text_or_empty(text), F.lit(BLANKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, r"[\x20\x09-\x0D]+")))
