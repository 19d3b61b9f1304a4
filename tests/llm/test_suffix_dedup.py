"""Removed bytes against a direct search for every 100-byte string."""

import hashlib
import random

import pytest

from quarry.llm import suffix_dedup


def by_search(rows):
    """Expected (doc_id, text) -> (removed, spans, digest) with ids unique and sorted."""
    seen, out = {}, {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if seen.setdefault(data[at: at + 100], (doc, at)) != (doc, at):
                gone[at: at + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    base = prose(300)
    edited = base[:500] + "X" + base[501:900] + base[950:]
    out = [None, "", "short", passage[:99], passage[:100], passage[:100], base, base, edited, "a" * 450, "ab" * 200, "b" + "a" * 120]
    out += [prose(rng.randint(5, 40)) + passage[rng.randint(0, 60):] + prose(20) for _ in range(12)]
    out += [prose(40) + base[a: a + 130] + prose(3) + base[a + 40: a + 260] for a in range(0, 900, 150)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("block", [suffix_dedup.BLOCK, 333])
def test_matches_direct_search(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    rows = list(enumerate(texts(block)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, place string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == by_search(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text), (1, text), (None, text), (2, None)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, len(text)), (1, 0), (1, 0), (2, 0)]


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_reach_python_in_short_batches(spark, monkeypatch):
    """Every stored step, the result among them, hands few texts at a time to Python, and the setting is put back."""
    setting, seen, store = "spark.sql.execution.arrow.maxRecordsPerBatch", [], suffix_dedup.stage_table
    before = spark.conf.get(setting)

    def watched(df, name):
        seen.append((name, int(spark.conf.get(setting))))
        return store(df, name)

    monkeypatch.setattr(suffix_dedup, "stage_table", watched)
    suffix_dedup.remove_repeats(spark.createDataFrame([(1, "a" * 300)], "doc_id long, text string"))
    assert seen[-1][0] == "kept-texts" and all(rows <= 1000 for _, rows in seen)
    assert spark.conf.get(setting) == before
