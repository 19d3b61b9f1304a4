"""Text jobs: word counts, shingles, inverted index, TF-IDF and web-log parsing, all as DataFrame plans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CHUNK = 64  # characters per piece when cutting long texts for shingling


def token_counts(df: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """Count every token occurrence (partial aggregation before the shuffle)."""
    return df.select(F.explode(tokens).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def bigrams(tokens: Column) -> Column:
    """Consecutive tokens joined by one space."""
    return F.filter(
        F.transform(tokens, lambda t, i: F.when(i + 1 < F.size(tokens), F.concat_ws(" ", t, F.get(tokens, i + 1)))),
        lambda b: b.isNotNull(),
    )


def shingle_rows(df: DataFrame, key: str, text: Column, k: int) -> DataFrame:
    """``(key, shingle)`` for every position of the text: substrings of length k plus the k-1 end pieces.

    The text is cut into pieces of CHUNK code points (one regex pass), each piece extended by the first
    k - 1 characters of the next, so every shingle is taken from a short string and a long text is
    spread over many rows.  Duplicates are kept; callers dedupe when they need sets.
    """
    cut = df.select(F.col(key), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), 0).alias("_pieces"))
    pieces = F.col("_pieces")
    with_next = F.transform(
        pieces,
        lambda p, i: F.struct(
            F.length(p).alias("n"),
            F.concat(p, F.coalesce(F.substring(F.get(pieces, i + 1), 1, k - 1), F.lit(""))).alias("s"),
        ),
    )
    exploded = cut.select(F.col(key), F.explode(with_next).alias("_p"))
    return exploded.select(
        F.col(key),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.col("_p.n")), lambda i: F.substring(F.col("_p.s"), i, k))
        ).alias("shingle"),
    )


def shingle_set_sizes(text: Column, ks: tuple[int, ...]) -> Column:
    """For each length in ``ks`` the number of distinct shingles of a text, its k - 1 shorter end pieces included."""

    def distinct(codes: np.ndarray, k: int) -> int:
        if len(codes) < k:
            return len(codes)  # end pieces only, all of different lengths
        width = max(1, int(codes.max()).bit_length())
        names, used = np.zeros(len(codes) - k + 1, dtype=np.uint64), 0
        for i in range(k):
            if used + width > 64:  # equal beginnings get a short number in place of their characters
                names = np.unique(names, return_inverse=True)[1].astype(np.uint64)
                used = int(names.max()).bit_length()
            names = names << np.uint64(width) | codes[i: i + len(names)]
            used += width
        return len(np.unique(names)) + k - 1

    @F.arrow_udf("array<bigint>")
    def sizes(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            points = np.frombuffer((value.as_py() or "").encode("utf-32-le"), dtype=np.uint32)
            codes = np.unique(points, return_inverse=True)[1].astype(np.uint64)
            out.append([distinct(codes, k) for k in ks])
        return pa.array(out, pa.list_(pa.int64()))

    return sizes(text)


def document_frequency_join(counts: DataFrame, key: str, term: str) -> DataFrame:
    """Adds ``df`` (number of documents containing the term) to per-(document, term) counts."""
    dfreq = counts.groupBy(term).agg(F.count(F.lit(1)).alias("df"))
    return counts.join(dfreq, term)


# Web server logs -----------------------------------------------------------------------------------

# Combined log format: address, ident, user, [time +hhmm], "request", status, bytes, "referrer", "agent", rest.
ACCESS_LOG_PATTERN = (
    r'^([0-9.]+) (\S+) ("[^"]*"|\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$'
)


def parse_access_log(df: DataFrame, line: str = "line") -> DataFrame:
    """Parsed fields of combined-format lines plus ``good``; bad lines keep null fields."""
    c = F.col(line)
    good = c.rlike(ACCESS_LOG_PATTERN)

    def g(i: int) -> Column:
        return F.when(good, F.regexp_extract(c, ACCESS_LOG_PATTERN, i))

    parsed = df.select(
        good.alias("good"),
        g(1).alias("ip"),
        g(3).alias("_u"),
        g(4).alias("time_text"),
        g(5).alias("request"),
        g(6).cast("int").alias("status"),
        g(7).alias("bytes_text"),
    )
    return parsed.select(
        "good", "ip",
        F.when(F.col("_u").startswith('"') & F.col("_u").endswith('"') & (F.length("_u") >= 2),
               F.expr("substring(_u, 2, length(_u) - 2)")).otherwise(F.col("_u")).alias("user"),
        "time_text", "request", "status",
        F.when(F.col("bytes_text") == "-", F.lit(0)).otherwise(F.col("bytes_text").try_cast("long")).alias("bytes"),
        F.try_to_timestamp(F.col("time_text"), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("time"),
    )
