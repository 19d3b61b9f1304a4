"""Whole documents that the stages between raw documents and training batches drop."""

import corpus_pipeline


def test_later_copies_leave_the_pipeline(spark):
    text = "\n".join(" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 20), ("b", 60), ("c", 15)))
    docs = spark.createDataFrame([(1, text, len(text)), (2, text, len(text)), (3, "other", 5)], "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, corpus_pipeline.lines(spark, docs, "").collect())) == [(1, text, len(text)), (3, "other", 5)]
