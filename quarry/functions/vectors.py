"""Point tables: ``(id, array<double>)`` rows, validated and reduced JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def modal_length(df: DataFrame, vec: str) -> int | None:
    """The most common array length among arrays without null or NaN elements (ties: the longer)."""
    ok = clean_vector_predicate(F.col(vec))
    row = (
        df.where(ok)
        .groupBy(F.size(vec).alias("d"))
        .count()
        .orderBy(F.desc("count"), F.desc("d"))
        .first()
    )
    return None if row is None else int(row["d"])


def clean_vector_predicate(v: Column) -> Column:
    """True for non-null arrays whose elements are all non-null and not NaN."""
    return v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))


def valid_points(df: DataFrame, id_col: str, vec: str, extra: list[str] | None = None) -> tuple[DataFrame, int]:
    """Rows with a clean vector of the modal length, as ``(id_col, x array<double>, *extra)``."""
    d = modal_length(df, vec)
    cols = [F.col(id_col), F.col(vec).cast("array<double>").alias("x")] + [F.col(c) for c in (extra or [])]
    if d is None:
        return df.select(*cols).limit(0), 0
    pts = df.where(clean_vector_predicate(F.col(vec)) & (F.size(vec) == d)).select(*cols)
    return pts, d


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v
    )


def norm2(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def elementwise_sum(df: DataFrame, keys: list[str], vec: str, d: int, out: str = "sum") -> DataFrame:
    """Component-wise sums per key using one aggregate per component (partial aggregation)."""
    aggs = [F.sum(F.col(vec)[i]).alias(f"_c{i}") for i in range(d)]
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *aggs)
    return g.select(*keys, "n", F.array(*[F.col(f"_c{i}") for i in range(d)]).alias(out))
