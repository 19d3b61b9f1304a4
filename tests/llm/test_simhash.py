"""SimHash fingerprints and components against direct definitions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 4:
                label[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def sample_texts():
    """Texts made up for the test: near copies, exact copies, empty and odd ones."""
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \n\t", "One", "one two Three", "É è x y z w", *base, base[0], base[1].upper()]
    for text in base[:3]:
        for _ in range(8):
            words = text.split()
            words[rng.randrange(300)] = "changed"
            text = " ".join(words)
            texts.append(text)
    return texts


def test_fingerprints_and_components_match_definition(spark):
    texts = sample_texts()
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_one_document_of_each_group_stays(spark):
    texts = sample_texts()
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(7, texts[7], 99), (None, texts[7], 98), (None, "alone here now yes", 97)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra long")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    wanted = sorted(set(plain_components([plain_fingerprint(t) for t in texts])))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == wanted
    assert [r.extra for r in kept.collect() if r.doc_id is None] == [97]


@pytest.mark.parametrize("spread", [2, 4])
def test_links_join_all_close_fingerprints(spark, spread):
    rng = np.random.default_rng(3)
    prints = []
    for centre in rng.integers(0, 1 << 63, 12):
        for _ in range(40):
            value = int(centre)
            for bit in rng.integers(0, 64, spread):
                value ^= 1 << int(bit)
            prints.append(value)
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "i long, fingerprint long")
    groups = {r.i: r.group for r in frame.join(simhash.fingerprint_groups(frame), "fingerprint", "left").collect()}
    wanted = plain_components(prints)
    seen = {}
    for i, w in enumerate(wanted):
        mates = wanted.count(w)
        assert (groups[i] is None) == (mates == 1)
        if mates > 1:
            assert seen.setdefault(w, groups[i]) == groups[i]
    assert len(set(seen.values())) == len(seen)


def test_anchors_cover_two_bits(spark):
    values = [(0,), (5,), (0x7FFFFFFF,), (123456789,), (0xFFFFFFFF,)]
    for value, near in spark.createDataFrame(values, "v long").select("v", simhash.anchors(F.col("v"))).collect():
        assert len(near) in (1, 16)
        assert all(bin(a ^ (value & 0x7FFFFFFF)).count("1") <= 2 for a in near)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
