"""Near-duplicate documents by SimHash fingerprints, compared around the code words of a covering code.

A 64-bit fingerprint is cut into two halves.  Two fingerprints that differ in at most ``max_bits <= 5``
bits differ in at most two bits in one half.  The anchors of a half are the words of the perfect
[31, 26] Hamming code on its lower 31 bits, whose covering radius is one: the midpoint of two halves
that are two bits apart lies within one bit of an anchor, so both lie within two bits of it.  Sending each
distinct fingerprint to every anchor within two bits (at most 16 per half) therefore brings every
linked pair together at some anchor, and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.operators.relational import spread
from quarry.session import stage_table
from quarry.sources.tables import table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Shingles hashed at once, so a very long text needs no more memory than a short one.
BLOCK = 1 << 16
#: Up to this many fingerprints at one anchor are compared pair by pair; larger groups are walked.
PAIRWISE = 16


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of one text: bit b is set when over half of the shingle hashes have it set.

    A-Z are lower-cased, words are runs without ASCII white space, shingles count as often as they
    occur, a text of fewer words is one shingle, and a text without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(tokens))
    first, last = starts[: len(tokens) - span + 1], ends[span - 1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), BLOCK):
        pairs = zip(first[at: at + BLOCK].tolist(), last[at: at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in pairs], dtype="<u8")
        slots = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += (np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    bits = counts * 2 > len(first)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long holding the 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(t.as_py(), words) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return simhash(text)


def anchors(half: Column) -> Column:
    """Code words of the [31, 26] Hamming code within two bits of the lower 31 bits of ``half``.

    The syndrome (the exclusive or of the numbers of the set bits) names the bit to flip to reach the
    nearest word; any two bits whose numbers combine to the syndrome lead to the others.
    """
    word = half.bitwiseAND(F.lit(0x7FFFFFFF))
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (n - 1) for n in range(1, 32) if n >> k & 1)
        odd = F.bit_count(word.bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + odd * (1 << k)
    flip = F.array(*[F.lit(0 if n == 0 else 1 << (n - 1)).cast("long") for n in range(32)])
    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(syndrome))
    near = F.transform(pairs, lambda i: word.bitwiseXOR(F.get(flip, i)).bitwiseXOR(F.get(flip, i.bitwiseXOR(syndrome))))
    return F.when(syndrome == 0, F.array(word)).otherwise(near)


def near_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up all fingerprints within ``max_bits`` of each other under the same key.

    Rows are sorted by key.  Small groups give their linked pairs.  A larger group is walked: each
    fingerprint reached is compared with those not reached yet, so a dense group of n copies gives
    n - 1 links and is left after few comparisons.
    """
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= PAIRWISE, sizes)
    left, right = [], []
    for d in range(1, PAIRWISE):
        at = np.flatnonzero((keys[d:] == keys[:-d]) & small[d:])
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + d]) <= max_bits]
        left.append(prints[at])
        right.append(prints[at + d])
    for k in np.flatnonzero(sizes > PAIRWISE):
        rest = prints[edges[k]: edges[k + 1]]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                close = np.bitwise_count(rest ^ at) <= max_bits
                found, rest = rest[close], rest[~close]
                reached.extend(found)
                left.append(np.full(len(found), at))
                right.append(found)
    none = np.empty(0, dtype=np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links between the distinct values of ``prints.fingerprint`` that connect every
    two values at most ``max_bits`` apart, directly or through others."""
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5: halves are covered to two differing bits")
    value = F.col("fingerprint")
    halves = F.concat(
        anchors(value),
        F.transform(anchors(F.shiftrightunsigned(value, 32)), lambda a: a.bitwiseOR(F.lit(1 << 40))),
    )
    placed = spread(prints.select("fingerprint").distinct()).select(F.explode(halves).alias("anchor"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)

        def linked(keys, values):
            a, b = near_links(keys, values, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy().view(np.uint64)))
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last anchor may go on
            if done:
                yield linked(keys[:done], values[:done])
                keys, values = keys[done:], values[done:]
        if len(keys):
            yield linked(keys, values)

    gathered = placed.repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
    return gathered.mapInArrow(compare, "src long, dst long").distinct()


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fingerprint, group)``: the fingerprints that have others nearby, with the same group value
    for all that are linked, directly or through others.  Fingerprints without links are absent."""
    found = connected_components(stage_table(fingerprint_links(prints, max_bits), "fingerprint-links"))
    return found.select(F.col("id").alias("fingerprint"), F.col("label").alias("group"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits, the document's own included.  Null texts count as empty (fingerprint 0); rows that
    share a doc_id each keep a row; documents with a null doc_id take part, and their component_id is
    null only where the whole component has no doc_id.
    """
    prints = stage_table(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "simhash")
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    grouped = owners.join(fingerprint_groups(owners, max_bits), "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    components = grouped.join(least, "group").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows with a null doc_id come after all others; of rows that agree in doc_id the one whose text has
    the least hash stays.  Columns are those of the input.
    """
    order = F.struct(F.col("doc_id").isNull().alias("late"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    prints = stage_table(
        documents.select(order.alias("place"), fingerprint(F.col("text"), words).alias("fingerprint")), "simhash")
    owners = prints.groupBy("fingerprint").agg(F.min("place").alias("place"))
    groups = owners.join(fingerprint_groups(owners, max_bits), "fingerprint", "left")
    kept = groups.groupBy(F.coalesce("group", "fingerprint").alias("group")).agg(F.min("place").alias("place"))
    keys = kept.select(F.coalesce("place.id", F.lit(0)).alias("_kept_id"), F.col("place.late").alias("_kept_late"),
                       F.col("place.hash").alias("_kept_hash"))
    same = ((F.coalesce(documents["doc_id"], F.lit(0)) == keys["_kept_id"])
            & (documents["doc_id"].isNull() == keys["_kept_late"]) & (F.xxhash64(documents["text"]) == keys["_kept_hash"]))
    found = documents.join(keys, same)
    return found.dropDuplicates(["_kept_id", "_kept_late", "_kept_hash"]).select(*[documents[c] for c in documents.columns])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the folder."""
    return near_duplicates(table(spark, folder, "documents"))
