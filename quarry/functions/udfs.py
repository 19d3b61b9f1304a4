"""Vectorized Python functions for what Spark SQL has no built-in for (Arrow batches, not rows)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Accent- and case-insensitive form of a name: NFKD, combining marks removed, case folded,
    white space collapsed."""
    return names.map(_fold)
