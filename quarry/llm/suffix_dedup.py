"""Removal of long byte strings that occur earlier in the corpus, by prefix doubling.

Every position gets a name for the 1, 2, 4, ... bytes that follow it: the name of a longer string is made from the pair
of names at the position and at a growing offset, so equal strings have equal names.  Ranking all positions in every
round would shuffle many times the input; positions are therefore ranked in groups.  The 100-byte windows that
share the same least 62-byte name (their anchor) are neighbours and form one run, and equal windows have equal anchors.

1. Whole texts are ranked first: a later copy of a text is removed entirely, and only the first copy goes on.
2. Anchors are ranked by name; a run whose anchor is unique is settled and leaves.
3. The rest is ranked by the pair (anchor, whole run).  All but the first of equal runs are repeats.
4. Where one anchor has different runs, one run of each kind is ranked window by window, at the full 100 bytes.

Names are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import brief_shuffles, short_batches, stage_table
from quarry.sources.tables import table

LENGTH = 100
ANCHOR = 62
#: Windows that start in this many bytes are named at once, so long texts need no more memory than short ones.
BLOCK = 1 << 16
#: Size of the filters that keep later copies and unique anchors out of the next step: 16 MB each whatever the input.
FILTER_BITS = 1 << 27
#: Sorts documents without an id after all others.
LAST = (1 << 63) - 1
BYTE_NAMES = np.random.default_rng(19).integers(0, 2**64, 256, dtype=np.uint64)
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: A place is text version, start and number of windows in one long, so places of a document sort by position.
VERSION_BITS, START_SHIFT, VERSION_SHIFT = 25, 7, 38


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Name of each pair of names."""
    mixed = first * LEFT
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= RIGHT
    mixed ^= mixed >> np.uint64(29)
    return mixed


def doubled(names: np.ndarray, offset: int) -> np.ndarray:
    """Names of the strings made of the one at each position and the one ``offset`` further on."""
    return pair_names(names[:-offset], names[offset:]) if len(names) > offset else names[:0]


def position_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the ``ANCHOR`` and of the ``LENGTH`` bytes from each position on."""
    names, anchor = BYTE_NAMES[data], None
    for offset in (1, 2, 4, 8, 16, 32):
        if offset == 32:
            anchor = doubled(names, ANCHOR - 32)
        names = doubled(names, offset)
    return anchor, doubled(names, LENGTH - 64)


def first_minima(names: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least name among the ``width`` names from each position on."""
    least, place, held = names, np.arange(len(names), dtype=np.int32), 1
    while held < width:
        step = min(held, width - held)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.minimum(least[step:], least[:-step])
        held += step
    return place


def blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to pieces of about ``BLOCK`` bytes: the bytes, and for each part its text, its start in the text and in
    the piece.  Parts of a long text overlap so that each window lies whole in exactly one."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(0, len(text) - LENGTH + 1), BLOCK):
            held.append((row, at, size, text[at: at + BLOCK + LENGTH - 1]))
            size += len(held[-1][3])
            if size >= BLOCK:
                yield joined(held)
                held, size = [], 0
    if held:
        yield joined(held)


def joined(parts: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, starts, places, texts = zip(*parts, strict=True)
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.array(rows), np.array(starts), np.array(places)


def text_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with a common anchor: anchor name, name of the run, text, start in the text, number of windows."""
    for data, rows, starts, places in blocks(texts):
        anchors, windows = position_names(data)
        anchor = first_minima(anchors, LENGTH - ANCHOR + 1)
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(inside, places, 1)
        np.add.at(inside, np.append(places[1:], len(data)) - LENGTH + 1, -1)
        inside = np.cumsum(inside[: len(windows)], dtype=np.int8) > 0
        changed = np.diff(anchor, prepend=-1) != 0
        changed[1:] |= ~inside[:-1]
        first = np.flatnonzero(inside & changed)
        closed = np.append(changed[1:], True)
        closed[:-1] |= ~inside[1:]
        last = np.flatnonzero(inside & closed)
        part = np.searchsorted(places, first, side="right") - 1
        count = last - first + 1
        name = pair_names(windows[first] + count.astype(np.uint64), windows[last])
        yield anchors[anchor[first]].view(np.int64), name.view(np.int64), rows[part], first - places[part] + starts[part], count


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that only a few texts at a time are copied into Python."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(column: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in column.to_pylist()]


def place_of(version: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return version << VERSION_SHIFT | start << START_SHIFT | count - 1


def name_filter(names: DataFrame) -> np.ndarray:
    """The values of ``name`` as a bit map of ``FILTER_BITS`` bits.  Other names that fall on a set bit pass too, which
    costs work but changes no result."""
    bit = F.col("name").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = names.select(F.shiftright(bit, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
    with brief_shuffles(names.sparkSession):
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether each name falls on a set bit."""
    bit = names.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def with_places(texts: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` joined with the lists of ``places`` of their ids, and the texts of all other ids, which stay where
    they are: only texts whose id passes a filter on the listed ids are shuffled."""
    bits = name_filter(places.select(F.xxhash64("id").alias("name")))

    @F.arrow_udf("boolean")
    def listed(names: pa.Array) -> pa.Array:
        return pa.array(passes(bits, names.to_numpy()))

    found = listed(F.xxhash64("id"))
    return texts.where(found).join(places, "id", "left"), texts.where(~found)


def first_copies(texts: DataFrame) -> np.ndarray:
    """Filter on ``name`` that the first copy of every text of at least ``LENGTH`` bytes passes."""
    size = F.octet_length("text").alias("size")
    copies = texts.where(size >= LENGTH).groupBy(F.xxhash64("text").alias("digest"), size)
    return name_filter(copies.agg(F.min(F.struct("id", "name")).alias("first")).select("first.name"))


def anchor_names(texts: DataFrame, firsts: np.ndarray) -> DataFrame:
    """``anchor`` for every run of the first copies."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(passes(firsts, batch.column("name").to_numpy())))
            for anchor, *_ in text_runs(text_bytes(batch.column("text"))):
                yield pa.RecordBatch.from_arrays([pa.array(anchor)], ["anchor"])

    return texts.select("name", "text").mapInArrow(select, "anchor long")


def shared_runs(texts: DataFrame, firsts: np.ndarray, anchors: np.ndarray) -> DataFrame:
    """``anchor, run, id, place`` for the runs of the first copies whose anchor passes the filter."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(passes(firsts, batch.column("name").to_numpy())))
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            for anchor, run, row, start, count in text_runs(text_bytes(batch.column("text"))):
                kept = passes(anchors, anchor)
                columns = [anchor, run, ids[row], place_of(versions[row], start, count)]
                yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], ["anchor", "run", "id", "place"])

    return texts.mapInArrow(select, "anchor long, run long, id long, place long")


def run_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``window, id, place`` for every single window of the runs listed in ``places``."""
    for batch in slices(batches):
        texts = text_bytes(batch.column("text"))
        for text, doc, version, places in zip(texts, batch.column("id").to_pylist(), batch.column("version").to_pylist(),
                                              batch.column("places"), strict=True):
            places = np.unique(places.values.to_numpy())
            places = places[places >> VERSION_SHIFT == version]
            starts = places >> START_SHIFT & (1 << 31) - 1
            counts = (places & (1 << START_SHIFT) - 1) + 1
            for at in range(0, len(starts), 512):
                first, n = starts[at: at + 512], counts[at: at + 512]
                cut = b"".join(text[s: s + c + LENGTH - 1] for s, c in zip(first.tolist(), n.tolist(), strict=True))
                windows = position_names(np.frombuffer(cut, dtype=np.uint8))[1]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                windows = windows[np.repeat(np.cumsum(n + LENGTH - 1) - n - LENGTH + 1, n) + step]
                where = place_of(np.int64(version), np.repeat(first, n) + step, np.int64(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows.view(np.int64)), pa.array(np.full(len(where), doc)), pa.array(where)], ["window", "id", "place"])


def cut_texts(texts: DataFrame, firsts: np.ndarray) -> DataFrame:
    """Removed byte ranges and a digest of the rest for each text: all of a later copy, else what ``places`` cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            first = passes(firsts, batch.column("name").to_numpy())
            for text, doc, version, places, original in zip(text_bytes(batch.column("text")), batch.column("id").to_pylist(),
                                                            batch.column("version").to_pylist(), batch.column("places"), first, strict=True):
                spans = covered(places.values.to_numpy(), version) if places.is_valid else []
                if len(text) >= LENGTH and not original:
                    spans = [(0, len(text))]
                kept, at = hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(text[at:start])
                    at = end
                kept.update(text[at:])
                rows.append({"doc_id": None if doc == LAST else doc, "n_bytes": len(text), "n_removed": sum(e - s for s, e in spans), "n_spans": len(spans),
                             "kept_sha256": kept.hexdigest(), "spans": [{"start": s, "end": e} for s, e in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema=CUT)

    return texts.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:bigint,end:bigint>>")


def covered(places: np.ndarray, version: int) -> list[tuple[int, int]]:
    """The maximal byte ranges under the windows at the places of one text version."""
    places = np.unique(places)
    places = places[places >> VERSION_SHIFT == version]
    if not len(places):
        return []
    starts = places >> START_SHIFT & (1 << 31) - 1
    reach = np.maximum.accumulate(starts + (places & (1 << START_SHIFT) - 1) + LENGTH)
    opens = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return list(zip(starts[opens].tolist(), reach[np.append(opens[1:], len(starts)) - 1].tolist(), strict=True))


CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                 ("kept_sha256", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans``.

    A byte goes when a 100-byte string over it also starts earlier: in a document with a smaller id, or further up in the
    same one.  ``spans`` are the maximal removed byte ranges of the UTF-8 text, ``kept_sha256`` digests what is left.
    Null texts are empty.  Rows without an id come last.  Rows that agree in id and text count as one document,
    so neither loses bytes to the other; different texts under one id are ordered by their hash.
    """
    with short_batches(documents.sparkSession):
        return stage_table(_cut_repeats(documents), "kept-texts")


def _cut_repeats(documents: DataFrame) -> DataFrame:
    version = F.xxhash64("text").bitwiseAND(F.lit((1 << VERSION_BITS) - 1)).alias("version")
    texts = documents.select(F.coalesce("doc_id", F.lit(LAST)).alias("id"), version, "text")
    texts = texts.select("id", "version", F.xxhash64("id", "version").alias("name"), "text")
    firsts = first_copies(texts)
    anchors = anchor_names(texts, firsts).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    runs = stage_table(shared_runs(texts, firsts, name_filter(anchors.select(F.col("anchor").alias("name")))), "runs")

    where = F.struct("id", "place")
    kinds = stage_table(runs.groupBy("anchor", "run").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n")), "run-kinds")
    repeats = runs.join(kinds.where("n > 1"), ["anchor", "run"]).where(where != F.col("first")).select("id", "place")
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    chosen = kinds.join(mixed, "anchor").select("first.*").groupBy("id").agg(F.collect_list("place").alias("places"))

    listed, _ = with_places(texts, stage_table(chosen, "mixed-runs"))
    windows = listed.where("places IS NOT NULL").select("id", "version", "text", "places")
    windows = stage_table(windows.mapInArrow(run_windows, "window long, id long, place long"), "windows")
    first = windows.groupBy("window").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = windows.join(first, "window").where(where != F.col("first")).select("id", "place")

    cuts = stage_table(repeats.union(later).groupBy("id").agg(F.collect_list("place").alias("places")), "cuts")
    listed, others = with_places(texts, cuts)
    whole = others.withColumn("places", F.lit(None).cast("array<long>"))
    return cut_texts(listed.unionByName(whole).select("id", "version", "name", "text", "places"), firsts)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated byte strings of every document of the folder."""
    return remove_repeats(table(spark, folder, "documents"))
