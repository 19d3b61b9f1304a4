"""Packing documents into training batches with little padding.

Texts are cut into sequences of at most ``context`` tokens.  The histogram of sequence lengths over the
whole corpus has at most ``context`` entries, whatever the corpus size; dynamic programming over it finds
the padded lengths (bucket boundaries) with the least total padding.  Inside a bucket every batch takes
as many sequences as fit the token budget.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import ByteTokenizer, rank_file
from quarry.session import stage_table
from quarry.sources.tables import table

CONTEXT = 2048
BUCKETS = 12
BATCH_TOKENS = 65536
#: Rows numbered by one task when batches are formed.
SLOT_ROWS = 100_000


def token_count(text: Column, ranks_file: str | None = None) -> Column:
    """Number of byte-level BPE tokens of a text (null: 0).  ``ranks_file`` is a tiktoken rank file,
    by default the 50k vocabulary in the folder named by TOKENIZER_DIR; it is read once, by the caller."""
    content = rank_file(ranks_file)
    loaded = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(ByteTokenizer(content))
        return pa.array([len(loaded[0].encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths, ascending, for which padding every sequence up to the next one adds the fewest
    tokens.  ``lengths`` ascend; at most ``buckets`` boundaries are used and the longest length is one."""
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate(([0], np.cumsum(counts))).astype(float)
    # cost[i, j]: tokens held by lengths i..j when all are padded to length j
    cost = (rows[None, 1:] - rows[:-1, None]) * lengths[None, :]
    cost[np.tril_indices(n, -1)] = np.inf
    best, cuts = cost[0], []
    for _ in range(1, buckets):
        before = np.concatenate(([np.inf], best[:-1]))[:, None] + cost
        cuts.append(before.argmin(axis=0))
        best = before.min(axis=0)
    out, j = [], n - 1
    for cut in reversed(cuts):
        out.append(int(lengths[j]))
        j = int(cut[j]) - 1
    return [*reversed(out)] if j < 0 else [int(lengths[j]), *reversed(out)]


def pack(lengths: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Batches for ``lengths(doc_id, n_tokens)``: one row per sequence with
    ``doc_id, first_token, n_tokens, padded_to, batch_id``.

    A document of more than ``context`` tokens gives several sequences; an empty one gives one sequence
    of 0 tokens in a bucket of its own.  Every batch of a bucket but its last holds
    ``batch_tokens // padded_to`` sequences (at least one).  Repeated rows and null ids are packed like
    any other row.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(context).cast("long"))
    cut = lengths.select("doc_id", "n_tokens", F.explode(starts).alias("first_token")).select(
        "doc_id", "first_token", F.least(F.col("n_tokens") - F.col("first_token"), F.lit(context)).alias("n_tokens"))
    cut = stage_table(cut, "sequences")
    histogram = sorted(cut.groupBy("n_tokens").count().collect())
    filled = [r for r in histogram if r.n_tokens > 0]
    bounds = [0] + best_boundaries(np.array([r.n_tokens for r in filled]), np.array([r[1] for r in filled]), buckets)
    slots = sum(r[1] for r in histogram) // SLOT_ROWS + 1
    placed = cut.withColumn("padded_to", F.element_at(F.filter(
        F.array(*[F.lit(b) for b in bounds]), lambda b: b >= F.col("n_tokens")), 1))
    placed = placed.withColumn("slot", F.pmod(F.xxhash64("doc_id", "first_token"), F.lit(slots)))
    earlier = Window.partitionBy("padded_to").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("padded_to", "slot").agg(F.count(F.lit(1)).alias("rows")).select(
        "padded_to", "slot", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("padded_to", "slot").orderBy("doc_id", "first_token")
    numbered = placed.withColumn("number", F.row_number().over(within) - 1).join(offsets, ["padded_to", "slot"])
    size = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    batch = F.floor((F.col("number") + F.col("offset")) / size)
    return numbered.select("doc_id", "first_token", "n_tokens", "padded_to",
                           F.concat_ws("-", "padded_to", batch).alias("batch_id"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Training batches for the texts of ``documents``."""
    return pack(documents.select("doc_id", token_count(F.col("text")).alias("n_tokens")))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches over every document of the folder."""
    return pack_documents(table(spark, folder, "documents"))
