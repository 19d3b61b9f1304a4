"""The quality network: held-out accuracy on texts made up for the test, its gradient, and odd rows."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import quality


def examples(n):
    rng = random.Random(2)
    words = ["river", "stone", "house", "green", "walk", "light", "paper", "under"]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(3, 200))]
        good = i % 3 > 0
        rows.append((i, " ".join(text) if good else "## ".join(text), int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = examples(400)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 1.0), (1000, "", 1.0), (5, rows[5][1], 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5, None), (None, 1), (6, rows[6][2])], "doc_id long, quality int")
    got = quality.score_documents(docs, labels).collect()
    assert len(got) == len(rows) + 3
    truth = {i: q for i, _, q in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in got)


def test_held_out_accuracy_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = quality.document_quality(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93


def test_whole_text_counts():
    net = quality.fit([t for _, t, _ in examples(200)], np.array([float(q) for _, _, q in examples(200)]))
    clean, junk = "river stone house " * 3000, "river## stone## house## " * 3000
    first, second = net.score([clean + junk, clean])
    assert first < second
    assert np.allclose(net.score([clean, None, junk, "a"]), np.concatenate([net.score([t]) for t in (clean, None, junk, "a")]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.score_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
