"""Lattice likelihood against enumeration of all segmentations, and base scores against plain counting."""

import math
import random
import time
import zlib
from collections import Counter

import pytest

from quarry.llm import likelihood


def segmentations(word, weights):
    if not word:
        return 1.0
    return sum(weights[word[:n]] * segmentations(word[n:], weights) for n in range(1, len(word) + 1) if word[:n] in weights)


def test_marginal_is_the_sum_over_segmentations():
    weights = {"▁": 4.0, "▁a": 2.0, "a": 3.0, "b": 1.0, "ab": 5.0, "ba": 2.0, "aba": 1.0}
    total = sum(weights.values()) + 1e-3
    lattice = likelihood.PieceLattice(weights)
    for word in ("a", "abab", "bbaaba", "abaabaabab"):
        wanted = segmentations("▁" + word, {p: w / total for p, w in weights.items()})
        assert lattice.log10(["ba", word])[1] == pytest.approx(math.log10(wanted))
    uses = lattice.expected(["abab", "b"])
    assert sum(len(p) * n for p, n in zip(lattice.pieces, uses, strict=True)) == pytest.approx(7)
    assert math.isfinite(lattice.log10(["ż" * 5000])[0])


def test_long_words_are_summed_exactly(monkeypatch):
    """Words made up for the test."""
    rng = random.Random(3)
    lattice = likelihood.PieceLattice(likelihood.vocabulary_weights())
    words = ["".join(rng.choice("aeintrsß漢") for _ in range(n)) for n in (1, 30, 256, 257, 700)]
    monkeypatch.setattr(likelihood, "LONG_WORD", 1000)
    together = lattice.log10(words)
    assert [lattice.long_word(w, block=100) / math.log(10) for w in words] == pytest.approx(together.tolist())
    monkeypatch.setattr(likelihood, "LONG_WORD", 40)
    assert lattice.log10(words) == pytest.approx(together)
    start = time.monotonic()
    assert math.isfinite(lattice.log10(["encoded" * 40_000])[0]) and lattice.expected(["encoded" * 40_000]).sum() > 40_000
    assert time.monotonic() - start < 30


def test_scores(spark):
    texts = ["The cat sat\ton the mat", "the the dog", None, "", "a cat zzyzx", "The end of the cat"] * 5
    rows = [(i if i != 7 else None, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    split = lambda t: (t or "").lower().split() + [""]
    counts = Counter(w for i, t, _ in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1 for w in split(t))
    total = sum(counts.values())
    for frequent in (0, 3, 1000):
        got = likelihood.score_documents(docs, frequent=frequent).collect()
        assert len(got) == len(rows)
        by_id = {r.doc_id: r for r in got}
        for i, t, _ in rows:
            words = split(t)
            assert by_id[i].n_tokens == len(words)
            assert by_id[i].n_known == sum(w in counts for w in words)
            assert by_id[i].train_tokens == total
            assert by_id[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words))
            assert by_id[i].score < 0


def test_empty_table(spark):
    assert likelihood.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sums_of_texts_share_no_key(spark):
    documents = spark.createDataFrame([(i, f"common word{i}") for i in range(50)], "doc_id long, text string")
    common = spark.createDataFrame([], "key long, known double, base double, score double")
    rows = likelihood.text_rows(documents, common).where("n_tokens > 0").collect()
    assert len({r.key for r in rows}) == len(rows) == 50
