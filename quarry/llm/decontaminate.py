"""Benchmark decontamination: find training passages that hold a test item.

Test items form a small inverted index with BM25 impacts.  Every passage of every document is a query:
all items that score at least ``MIN_SCORE`` are retrieved with block-max WAND, and a retrieved item
counts as leaked when the passage overlaps both its question and its answer.

Impacts are divided by the score an item reaches against its own text, so scores run from 0 to about 1 and one
threshold fits short and long items.  Passages are windows of two neighbouring runs of ``half`` words,
where ``half`` is at least the longest item, so every item that occurs in a text lies whole in a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

MIN_SCORE = 0.5
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
K1, B = 1.2, 0.75
#: Items are indexed in parts of at most this many, so that the blocks of a part stay small.
INDEX_ITEMS = 512
#: Indexes searched in one pass over the documents.  Bounds what is sent to a task; larger benchmarks take further passes.
PASS_INDEXES = 128
BLOCKS = 64
MIN_HALF = 64
#: Bytes of text matched at once.
SLICE_BYTES = 1 << 20
PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
LEAK = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"
LEAK_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                 ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates words."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(PUNCTUATION).split()


def shingles(words: list[bytes]) -> set[tuple]:
    """Runs of five words; fewer words are one run."""
    return {tuple(words[i: i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's answer is its last sentence or line, the question is what precedes it.  An item of one
    sentence is both."""
    parts = [w for w in map(words_of, re.split(r"(?<=[.!?])\s+|\n", text)) if w]
    return ([w for p in parts[:-1] for w in p] or parts[-1], parts[-1]) if parts else ([], [])


class ItemIndex:
    """Inverted index of test items with BM25 impacts and their maxima per block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, t, words_of(t)) for i, t in items]
        kept = [x for x in kept if x[2]]
        self.ids = [i for i, _, _ in kept]
        self.parts = [question_and_answer(t) for _, t, _ in kept]
        self.half = max([MIN_HALF, *(len(w) for _, _, w in kept)])
        self.block = -(-len(kept) // BLOCKS) or 1
        mean = sum(len(w) for _, _, w in kept) / max(1, len(kept))
        counts: dict[bytes, dict[int, int]] = {}
        for n, (_, _, words) in enumerate(kept):
            for w in words:
                held = counts.setdefault(w, {})
                held[n] = held.get(n, 0) + 1
        self.terms = {w: k for k, w in enumerate(counts)}
        self.postings: list[tuple[np.ndarray, np.ndarray]] = []
        own = np.zeros(len(kept))
        for held in counts.values():
            at, tf = np.array(list(held)), np.array(list(held.values()), dtype=float)
            size = np.array([len(kept[n][2]) for n in at]) / mean
            idf = np.log(1 + (len(kept) - len(at) + 0.5) / (len(at) + 0.5))
            impact = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size))
            own[at] += impact
            self.postings.append((at, impact))
        self.bounds = np.zeros((len(counts), BLOCKS), dtype=np.float32)
        for k, (at, impact) in enumerate(self.postings):
            impact /= own[at]
            np.maximum.at(self.bounds[k], at // self.block, impact.astype(np.float32))

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray) -> dict[int, float]:
        """Items of the given blocks that reach ``MIN_SCORE`` against the distinct ``terms``, by WAND: lists are
        ordered by their next item, and items before the first that could reach the threshold are skipped."""
        found = {}
        for b in blocks:
            cursors = []
            for t in terms[self.bounds[terms, b] > 0]:
                at, impact = self.postings[t]
                low, high = np.searchsorted(at, (b * self.block, (b + 1) * self.block))
                cursors.append([at[low:high].tolist(), impact[low:high].tolist(), 0, float(self.bounds[t, b])])
            while cursors:
                cursors.sort(key=lambda c: c[0][c[2]])
                reach, pivot = 0.0, None
                for c in cursors:
                    reach += c[3]
                    if reach >= MIN_SCORE - 1e-6:
                        pivot = c[0][c[2]]
                        break
                if pivot is None:
                    break
                score = 0.0
                for c in cursors:
                    while c[2] < len(c[0]) and c[0][c[2]] < pivot:
                        c[2] += 1
                    if c[2] < len(c[0]) and c[0][c[2]] == pivot:
                        score += c[1][c[2]]
                        c[2] += 1
                cursors = [c for c in cursors if c[2] < len(c[0])]
                if score >= MIN_SCORE:
                    found[pivot] = score
        return found

    def verify(self, item: int, passage: list[bytes]) -> tuple[float, float]:
        """Share of the question's five-word runs, and of the answer's words, that the passage holds."""
        question, answer = self.parts[item]
        runs, words = shingles(question), set(answer)
        held = shingles(passage) if len(question) >= SHINGLE_WORDS else {
            tuple(passage[i: i + len(question)]) for i in range(len(passage))}
        return len(runs & held) / len(runs), len(words & set(passage)) / len(words)

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items found in it, each once with its best passage."""
        words = [words_of(t) for t in texts]
        out: list[dict[int, dict]] = [{} for _ in texts]
        if not self.ids or not any(words):
            return [[] for _ in texts]
        sizes = np.array([len(w) for w in words])
        halves = -(-sizes // self.half)
        first = np.concatenate(([0], np.cumsum(halves)))  # number of each text's first half; its passages start there
        terms = np.fromiter((self.terms.get(w, -1) for ws in words for w in ws), dtype=np.int64, count=int(sizes.sum()))
        place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        half = np.repeat(first[:-1], sizes) + place // self.half
        known = terms >= 0
        terms, half, inner = terms[known], half[known], (place >= self.half)[known]
        width = len(self.terms)
        keys = np.unique(np.concatenate((half * width + terms, (half[inner] - 1) * width + terms[inner])))
        if not len(keys):
            return [[] for _ in texts]
        passage, terms = keys // width, keys % width
        starts = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
        ends = np.append(starts[1:], len(keys))
        reach = np.add.reduceat(self.bounds[terms], starts, axis=0)
        for k in np.flatnonzero((reach >= MIN_SCORE - 1e-4).any(axis=1)):
            row = int(np.searchsorted(first, passage[starts[k]], side="right")) - 1
            items = self.retrieve(terms[starts[k]: ends[k]], np.flatnonzero(reach[k] >= MIN_SCORE - 1e-4))
            at = int(passage[starts[k]] - first[row]) * self.half
            for item, score in items.items():
                question, answer = self.verify(item, words[row][at: at + 2 * self.half])
                if min(question, answer) >= MIN_OVERLAP and score > out[row].get(item, {"score": 0})["score"]:
                    out[row][item] = {"item_id": self.ids[item], "score": score,
                                      "question_overlap": question, "answer_overlap": answer}
        return [list(x.values()) for x in out]


def build_indexes(benchmark: DataFrame, size: int = INDEX_ITEMS, together: int = PASS_INDEXES) -> Iterator[list[ItemIndex]]:
    """Indexes over all items, each of at most ``size``, in lists of at most ``together``; null and empty items hold nothing
    to leak."""
    rows = ((r.item_id, r.text) for r in benchmark.select("item_id", "text").where("text is not null").toLocalIterator())
    while part := list(islice(rows, size * together)):
        yield [ItemIndex(part[at: at + size]) for at in range(0, len(part), size)]


def leaked_items(indexes: list[ItemIndex], text: Column) -> Column:
    """Array of the items of all indexes that leaked into each text."""

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        found, part, held = [], [], 0
        for k, text in enumerate(texts, 1):
            part.append(text.as_py())
            held += len(part[-1] or "")
            if held >= SLICE_BYTES or k == len(texts):
                found += [sum(leaks, []) for leaks in zip(*(index.leaks(part) for index in indexes), strict=True)]
                part, held = [], 0
        return pa.array(found, type=LEAK_ARROW)

    return search(text)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap``: one row per document row and leaked item.

    Null and empty texts hold no item; repeated documents and items each count, null ids are kept.
    """
    parts = [documents.select("doc_id", F.explode(leaked_items(indexes, F.col("text"))).alias("leak")) for indexes in build_indexes(benchmark)]
    none = documents.select("doc_id", F.explode(F.from_json(F.lit("[]"), LEAK)).alias("leak"))
    return reduce(DataFrame.unionByName, parts or [none]).select("doc_id", "leak.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a test item; columns are unchanged, and null texts and repeated rows stay."""
    for indexes in build_indexes(benchmark):
        documents = documents.where(F.size(leaked_items(indexes, documents["text"])) == 0)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents of the folder."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
