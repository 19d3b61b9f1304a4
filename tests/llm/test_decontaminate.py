"""Retrieval against scoring every item, and planted leaks."""

import random

import numpy as np

from quarry.llm import decontaminate as dc


def items_and_words(seed=1, n=90):
    """Test items made up of random words."""
    rng = random.Random(seed)
    words = ["the", "of", "and"] * 30 + ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(600)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(8, 40))) + ". " + " ".join(rng.choice(words) for _ in range(4)) + ".")
             for i in range(n)]
    return rng, words, items


def test_retrieval_equals_scoring_every_item():
    rng, words, items = items_and_words()
    index = dc.ItemIndex(items)
    for _ in range(300):
        _, text = rng.choice(items)
        tokens = dc.words_of(text)
        query = set(rng.sample(tokens, rng.randint(1, len(tokens)))) | {rng.choice(words).encode() for _ in range(30)}
        terms = np.array(sorted(index.terms[w] for w in query if w in index.terms))
        scores = np.zeros(len(items))
        for t in terms:
            at, impact = index.postings[t]
            scores[at] += impact
        wanted = {int(i) for i in np.flatnonzero(scores >= dc.MIN_SCORE)}
        assert set(index.retrieve(terms, np.arange(dc.BLOCKS))) == wanted


def test_planted_leaks(spark):
    rng, words, items = items_and_words(2)
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, prose(rng.randint(0, 400)), "x") for i in range(60)]
    planted = {(100 + k, k) for k in range(40)}
    docs += [(100 + k, f"{prose(rng.randint(0, 300))} {items[k][1].upper() if k % 2 else items[k][1]} {prose(rng.randint(0, 300))}", "x") for k in range(40)]
    question = items[50][1].rsplit(". ", 1)[0]
    docs += [(200, f"{prose(50)} {question}", "question only"), (None, items[60][1], "no id"), (201, None, None), (202, "", None), (100, docs[60][1], "again")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame([*items, (900, None), (901, "")], "item_id long, text string")
    found = dc.find_leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(None, 60)}
    assert sum(r.doc_id == 100 for r in found) == 2
    kept = dc.drop_leaks(frame, benchmark)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60), 200, 201, 202]


def test_items_in_several_indexes(spark):
    _, _, items = items_and_words(3, 20)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [[len(i.ids) for i in part] for part in dc.build_indexes(benchmark, 8, 2)] == [[8, 8], [4]]


def test_several_indexes_and_very_long_texts(spark, monkeypatch):
    """The last text of a batch is over the size at which texts are searched."""
    build = dc.build_indexes
    monkeypatch.setattr(dc, "build_indexes", lambda benchmark: build(benchmark, 8, 2))
    rng, words, items = items_and_words(3, 20)
    filler = " ".join(rng.choice(words) for _ in range(200_000))
    docs = [(0, items[3][1]), (1, None), (2, filler), (3, f"{filler} {items[12][1]} {items[19][1]}"), (4, "7" * 1_200_000), (5, " " * 1_200_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in dc.find_leaks(frame, benchmark).collect()) == [(0, 3), (3, 12), (3, 19)]
    assert dc.ItemIndex(items).leaks([]) == [] and dc.ItemIndex(items).leaks(["", None]) == [[], []]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_leaks(docs, benchmark).count() == 0
    assert dc.drop_leaks(docs, benchmark).count() == 1
    assert dc.find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b c d")], "item_id long, text string")).count() == 0
