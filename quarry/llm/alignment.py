"""Token groups that two tokenizers share, and how often their tokens are linked across a corpus.

Both tokenizers cut the same bytes.  Wherever a token of one and a token of the other end at the same byte, a group ends.
Most groups hold one token of each, so groups are found by skipping runs along the diagonal: the two lists of token ends
are compared at the current index shift in stretches that double while they agree.  Where they differ, the one group
there is resolved token by token, and its surplus of tokens changes the shift.

Tokens of one group are linked.  How many documents link a pair of ids says which token of the second vocabulary a
token of the first one usually corresponds to.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.likelihood import common_words
from quarry.llm.tokens import ByteTokenizer, rank_file
from quarry.session import stage_table
from quarry.sources.tables import table

#: Texts aligned together: a batch ends after this many texts or characters.
BATCH_TEXTS, BATCH_CHARS = 256, 1 << 19
#: Groups with more links than this are linked id by id rather than token by token.
LARGE_GROUP = 1 << 12
#: Linked id pairs looked up inside the tasks, the most frequent first; all others are joined.
FREQUENT = 1_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")
ROW = "struct<row:bigint,doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string>"
SUMS = ["row", "key", "times", "n_best", "count_sum"]


def shared_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups that hold more than one token of either list, as rows ``first a, end a, first b, end b`` of token numbers.

    ``a`` and ``b`` are ascending token ends with the same last value.  All tokens between the groups returned pair off
    one to one.
    """
    out = []
    width = a.itemsize
    left, right = a.tobytes(), b.tobytes()
    a, b = memoryview(left).cast(a.dtype.char), memoryview(right).cast(b.dtype.char)
    i, j, size = 0, 0, len(left)
    while i < len(a):
        step, at, to = width, i * width, j * width
        while left[at: at + step] == right[to: to + step]:
            at += step
            to += step
            if at >= size:
                return np.array(out, dtype=np.int64).reshape(-1, 4)
            step += step
        while step > width:
            step >>= 1
            if left[at: at + step] == right[to: to + step]:
                at += step
                to += step
        first, start = i, j = at // width, to // width
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
        out.append((first, i, start, j))
    return np.array(out, dtype=np.int64).reshape(-1, 4)


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first[k], first[k] + 1, ...``, ``sizes[k]`` of them, for every k in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def name_table(count: int, inner: str, last: str) -> np.ndarray:
    """Two rows for each id below ``count``: its decimal digits and the sign after it, within and at the end of a side of a
    group, filled with zero bytes."""
    names = np.array([f"{i}{sign}".encode() for i in range(count) for sign in (inner, last)])
    return names.view(np.uint8).reshape(len(names), -1)


class TokenPair:
    """Two tokenizers with the bytes of their tokens: byte-level BPE (a) and sentencepiece pieces (b)."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.byte_level = ByteTokenizer(ranks)
        self.piece_model = model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        held = {i: token for token, i in self.byte_level.ranks.items()}
        self.a_sizes = np.array([len(held.get(i, b"")) for i in range(max(held) + 1)])
        spelled = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                   for i in range(model.get_piece_size())]
        self.b_sizes = np.array([len(t) for t in spelled])
        self.b_bytes, self.b_starts = np.frombuffer(b"".join(spelled), dtype=np.uint8), np.cumsum(self.b_sizes) - self.b_sizes
        self.a_names, self.b_names = name_table(len(self.a_sizes), ",", "|"), name_table(len(self.b_sizes), ",", ";")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a text after a space, or none where the pieces do not keep every byte (byte-level tokens always do)."""
        b = np.array(self.piece_model.encode(text, num_threads=1), dtype=np.int32)
        whole = np.frombuffer(f" {text}".encode(), dtype=np.uint8)
        sizes = self.b_sizes[b]
        if not text or sizes.sum() != len(whole) or (self.b_bytes[ranges(self.b_starts[b], sizes)] != whole).any():
            return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int32)
        return np.array(self.byte_level.encode(f" {text}"), dtype=np.int32), b

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Columns ``n_a, n_b, n_groups, n_links, groups_sha256`` for the texts, and the distinct linked id ``pairs`` of all
        texts in turn (as ``a * ids of b + b``), with the number of links of each as ``times`` and those of text k between
        ``bounds[k]`` and ``bounds[k + 1]``."""
        coded = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(c[side]) for c in coded], dtype=np.int64) for side in (0, 1))
        a, b = (np.concatenate([c[side] for c in coded]).astype(np.int64) for side in (0, 1))
        odd = shared_groups(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        heads = []
        for first, end, count in ((odd[:, 0], odd[:, 1], len(a)), (odd[:, 2], odd[:, 3], len(b))):
            head = np.ones(count, dtype=bool)
            head[ranges(first + 1, end - first - 1)] = False
            heads.append(np.flatnonzero(head))
        a_first, b_first = heads
        a_size, b_size = np.diff(a_first, append=len(a)), np.diff(b_first, append=len(b))
        text = np.repeat(np.arange(len(texts)), n_a)[a_first]
        n_links = np.zeros(len(texts), dtype=np.int64)
        np.add.at(n_links, text, a_size * b_size)
        pairs, times = self.linked(a, b, text, a_first, b_first, a_size, b_size)
        width = len(self.a_sizes) * len(self.b_sizes)
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text, minlength=len(texts)), "n_links": n_links,
                "groups_sha256": self.digests(a, b, a_first, b_first, a_size, b_size, n_a + n_b),
                "bounds": np.searchsorted(pairs, np.arange(len(texts) + 1) * width), "pairs": pairs % width, "times": times}

    def linked(self, a, b, text, a_first, b_first, a_size, b_size) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked id pairs of each text, ascending by text and pair, and the links of each."""
        width = len(self.b_sizes)
        base = text * (len(self.a_sizes) * width)
        large = a_size * b_size > LARGE_GROUP
        a_part, b_part = np.where(large, 0, a_size), np.where(large, 0, b_size)
        left = ranges(a_first, a_part)
        repeats = np.repeat(b_part, a_part)
        keys = np.repeat(np.repeat(base, a_part) + a[left] * width, repeats) + b[ranges(np.repeat(b_first, a_part), repeats)]
        keys, times = np.unique(keys, return_counts=True)
        if not large.any():
            return keys, times
        more, counts = [keys], [times]
        for g in np.flatnonzero(large):
            (x, m), (y, n) = (np.unique(ids[at: at + size], return_counts=True) for ids, at, size in
                              ((a, a_first[g], a_size[g]), (b, b_first[g], b_size[g])))
            more.append((base[g] + x[:, None] * width + y).ravel())
            counts.append((m[:, None] * n).ravel())
        keys, place = np.unique(np.concatenate(more), return_inverse=True)
        times = np.zeros(len(keys), dtype=np.int64)
        np.add.at(times, place, np.concatenate(counts))
        return keys, times

    def digests(self, a, b, a_first, b_first, a_size, b_size, sizes: np.ndarray) -> list[str]:
        """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        names = np.zeros((len(a) + len(b), max(self.a_names.shape[1], self.b_names.shape[1])), dtype=np.uint8)
        for ids, first, size, before, table in ((a, a_first, a_size, b_first, self.a_names),
                                                (b, b_first, b_size, a_first + a_size, self.b_names)):
            last = np.zeros(len(ids), dtype=np.int64)
            last[first + size - 1] = 1
            names[np.arange(len(ids)) + np.repeat(before, size), : table.shape[1]] = table[2 * ids + last]
        used = names > 0
        ends = np.concatenate(([0], np.cumsum(used.sum(axis=1))))[np.concatenate(([0], np.cumsum(sizes)))].tolist()
        written = names[used].tobytes()
        return [hashlib.sha256(written[low: high - 1]).hexdigest() if low < high else "" for low, high in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def loaded_pair(ranks: bytes, pieces: bytes) -> TokenPair:
    """The tokenizers, set up once per Python process."""
    return TokenPair(ranks, pieces)


def text_groups(documents: DataFrame, ranks_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """For every row of ``documents``: ``row`` (a number of its own, ``doc_id`` and the columns of ``TokenPair.align``), and its
    distinct linked id ``pairs`` with their ``times``."""
    with open(pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        ranks, pieces = rank_file(ranks_file), file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = loaded_pair(ranks, pieces)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, held = [], 0
                while at + len(texts) < batch.num_rows and len(texts) < BATCH_TEXTS and held < BATCH_CHARS:
                    texts.append(batch.column(1)[at + len(texts)].as_py() or "")
                    held += len(texts[-1])
                found = tokenizers.align(texts)
                numbers = batch.column(0).slice(at, len(texts))
                row = pa.StructArray.from_arrays([*numbers.flatten(), *(pa.array(found[c]) for c in COUNTS)], ["row", "doc_id", *COUNTS])
                bounds = pa.array(found["bounds"].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [row, *(pa.ListArray.from_arrays(bounds, pa.array(found[c])) for c in ("pairs", "times"))], ["row", "pairs", "times"])
                at += len(texts)

    numbered = documents.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id")), "text")
    return numbered.mapInArrow(align, f"row {ROW}, pairs array<bigint>, times array<bigint>")


def pair_values(groups: DataFrame, width: int) -> DataFrame:
    """``key, seen, best`` for every linked id pair: the number of documents that hold it, and whether no other pair of its
    first id is held by more."""
    counts = groups.select(F.explode("pairs").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("seen"))
    most = F.max("seen").over(Window.partitionBy(F.floor(F.col("key") / width)))  # at most as many rows as b has ids
    return counts.select("key", "seen", (F.col("seen") == most).cast("long").alias("best"))


def link_sums(groups: DataFrame, common: DataFrame) -> DataFrame:
    """For each row of ``groups`` its sums over ``common`` pairs, under its own number as key, and a row for each other pair."""
    known = common.orderBy("key").select("key", "seen", "best").toArrow()
    keys, seen, best = (c.to_numpy() for c in known.columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pairs, times = batch.columns
            text = np.repeat(np.arange(batch.num_rows), pairs.value_lengths().to_numpy())
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            place = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            found = keys[place] == pairs if len(keys) else np.zeros(len(pairs), dtype=bool)
            sums = []
            for column in (best, seen):
                total = np.zeros(batch.num_rows, dtype=np.int64)
                np.add.at(total, text[found], times[found] * column[place[found]])
                sums.append(pa.array(total))
            none = pa.array(np.zeros(batch.num_rows, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([row, row.field("row"), none, *sums], SUMS)
            rest = pa.array(np.zeros(int((~found).sum()), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([row.take(pa.array(text[~found])), pa.array(pairs[~found]), pa.array(times[~found]), rest, rest], SUMS)

    return groups.mapInArrow(add_up, f"row {ROW}, key bigint, times bigint, n_best bigint, count_sum bigint")


def align_tokens(documents: DataFrame, ranks_file: str | None = None, pieces_file: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_best`` counts the links whose pair is held by as many documents as any pair of its first id, ``count_sum`` adds up over
    the links the documents that hold their pair.  A null or empty text, and one that a tokenizer changes, has no tokens:
    all counts are 0 and the digest is empty.  Repeated rows and null ids are documents like any other.
    """
    groups = stage_table(text_groups(documents, ranks_file, pieces_file), "token-groups")
    with open(pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        width = sentencepiece.SentencePieceProcessor(model_proto=file.read()).get_piece_size()
    common, rare = common_words(stage_table(pair_values(groups, width), "token-pairs"), frequent)
    rare = rare.select("key", F.col("seen").alias("rare_seen"), F.col("best").alias("rare_best"))
    parts = link_sums(groups, common)
    joined = parts.join(rare, (parts["key"] == rare["key"]) & (parts["times"] > 0), "left")
    sums = [F.sum(F.col(total) + F.col("times") * F.coalesce(value, F.lit(0))).alias(total)
            for total, value in (("n_best", "rare_best"), ("count_sum", "rare_seen"))]
    return joined.groupBy("row").agg(*sums).select(
        "row.doc_id", "row.n_a", "row.n_b", "row.n_groups", "row.n_links", "n_best", "count_sum", "row.groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shared token groups of every document of the folder."""
    return align_tokens(table(spark, folder, "documents"))
