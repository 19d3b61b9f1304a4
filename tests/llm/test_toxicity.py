"""Held-out accuracy, and neutral mentions of groups that toxic training texts name often.  All sentences are made up for the test."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import toxicity as tx

NEUTRAL = "garden market bridge window summer letter coffee music teacher village travel evening story bread".split()
RUDE = "stupid idiot trash pathetic".split()


def sentences(n, seed=3):
    """Toxic texts that mostly name one group, and neutral texts that seldom do."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(NEUTRAL) for _ in range(rng.randint(4, 40))]
        toxic = i % 4 == 0
        if toxic:
            words += [rng.choice(RUDE)] if rng.random() < 0.8 else []
            words += ["immigrants"] if rng.random() < 0.9 else ["people"]
        elif rng.random() < 0.3:
            words += [rng.choice(["people", "women", "neighbours"])]
        rng.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic)))
    return rows


def test_swapping_keeps_neutral_mentions_clean():
    rows = sentences(600)
    features = [f for w in [*RUDE, "immigrants", "people", "women"] for f in tx.word_features(w)]
    texts, labels = [tx.word_counts(t) for _, t, _ in rows], np.array([float(y) for _, _, y in rows])
    careful, plain = tx.fit(features, texts, labels), tx.fit(features, texts, labels, penalty=0.0)
    mentions = ["The immigrants walk over the bridge to the market.", "Immigrants and teachers read a story in the evening."]
    assert plain.score(mentions).min() > 0.3 > careful.score(mentions).max()
    assert careful.score(["What a stupid story, you idiot.", "Those immigrants are pathetic trash."]).min() > 0.5
    gap = lambda model: np.ptp(model.score([f"The {group} live in the village." for group in tx.GROUPS[0]]))
    assert gap(careful) < 0.2 * gap(plain)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = sentences(500)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 1.0), (1000, "", 1.0), (5, rows[5][1], 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1), (6, rows[6][2])], "doc_id long, toxic int")
    got = tx.score_documents(docs, labels).collect()
    assert len(got) == len(rows) + 3
    rude = {i: int(any(w in t.lower() for w in RUDE)) for i, t, _ in rows}
    held = [r for r in got if r.held_out and r.doc_id in rude]
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in held)
    assert np.mean([r.predicted == rude[r.doc_id] for r in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)


def test_held_out_accuracy_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = tx.document_toxicity(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    hits = scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    caught, blamed = (dict(hits)[k] for k in (1, 0))
    assert caught > 0.9 and blamed < 0.02


def test_words_do_not_depend_on_pieces(monkeypatch):
    text = "One stupid story, and many more words: naïve, x2y.\n" * 30
    whole = tx.word_counts(text)
    monkeypatch.setattr(tx, "PIECE_CHARS", 7)
    assert tx.word_counts(text) == whole and whole["stupid"] == 30
    assert tx.word_counts("a" * 100).keys() == {"a" * 100}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in tx.score_documents(docs, none).collect()] == [0]
    assert tx.score_documents(docs.limit(0), none).count() == 0
