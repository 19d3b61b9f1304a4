"""Text column expressions: unwrapping, tokenizing and line splitting, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unwrap(text: Column) -> Column:
    """Join words hyphenated across a line break, then turn other line breaks into one space."""
    joined = F.regexp_replace(text, r"-\r?\n", "")
    return F.regexp_replace(joined, r"\r?\n", " ")


def whitespace_tokens(text: Column, lower: bool = True) -> Column:
    """Tokens split on runs of white space, empty tokens dropped, optionally lower-cased."""
    src = F.lower(text) if lower else text
    return F.filter(F.split(src, r"\s+"), lambda t: t != F.lit(""))


def space_tokens(text: Column) -> Column:
    """Tokens split at every single space; empty tokens are kept (``a  b`` gives a, '', b)."""
    return F.split(text, " ", -1)


def word_terms(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.filter(
        F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != F.lit("")
    )


def lines(text: Column) -> Column:
    """Lines split at LF; a CR directly before the LF belongs to the line end."""
    return F.split(F.regexp_replace(text, "\r\n", "\n"), "\n", -1)
