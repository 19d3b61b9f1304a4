"""Results that must not depend on how often a plan runs, on repeated loads, or on the size of the counts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.relational import assign_ids, running_totals
from quarry.plans import documents, messages, social


def test_ids_are_consecutive_on_many_wide_rows(spark):
    rows = spark.range(0, 1_000_000, 1, 40).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("wide "), 40).alias("text"), "id")
    ids = assign_ids(rows, ["key", "id"], "n")
    assert ids.agg(F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")).first()[:] == (1_000_000, 1_000_000, 0, 999_999)
    total = running_totals(rows.select("key", F.lit(1).alias("one")), ["key"], ["one"])
    assert total.agg(F.count("*"), F.max("cum_one")).first()[:] == (1_000_000, 1_000_000)


def test_source_without_weighted_edges_has_distance_zero(spark, tables):
    day = dt.datetime(2017, 1, 1)
    folder = tables(follows=[{"src_id": 1, "dst_id": 2, "weight": None, "since": day}, {"src_id": 2, "dst_id": 3, "weight": 1.0, "since": day}])
    assert {r.person_id: r.distance for r in social.shortest_paths(spark, folder).collect()} == {1: 0.0, 2: float("inf"), 3: float("inf")}


def test_term_statistic_of_many_documents(spark, tables):
    n = 60_000
    folder = tables(documents=[{"doc_id": i, "text": "bad words" if i % 2 else "good words", "lang": "en", "source": "s", "n_chars": 9} for i in range(n)],
                    labels=[{"doc_id": i, "quality": 1, "toxic": i % 2} for i in range(n)])
    top = documents.select_toxic_terms(spark, folder, 2).collect()
    assert [(r.term, r.statistic) for r in top] == [("bad", float(n)), ("good", float(n))]


def test_every_word_has_neighbours(spark, data_root):
    got = messages.word_vectors(spark, os.path.join(data_root, "sf0.001"))
    per_word = got.groupBy("word").agg(F.count("*").alias("n"), F.min("rank").alias("low"), F.max("rank").alias("high"))
    assert per_word.count() > 20
    assert per_word.where("n != 5 or low != 1 or high != 5").isEmpty()
    assert got.where("word = neighbour or abs(similarity) > 1.000001").isEmpty()


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).union(spark.createDataFrame([(900, 901), (950, 950)], "src long, dst long"))
    labels = {r.id: r.label for r in graph.connected_components(chain).collect()}
    assert labels == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900, 950: 950}


def test_documents_are_dealt_evenly_for_training(spark, monkeypatch, sf001):
    from pyspark.ml.classification import DecisionTreeClassifier

    seen = []

    class Watched(DecisionTreeClassifier):
        def _fit(self, dataset):
            seen.append((dataset.columns, max(len(part) for part in dataset.select("doc_id").rdd.glom().collect())))
            return super()._fit(dataset)

    monkeypatch.setattr(documents, "PART_DOCS", 100)
    found = documents._language(spark, sf001, Watched(maxDepth=2, seed=1))
    assert found.count() == documents.language_docs(spark, sf001).count()
    assert "tokens" not in seen[0][0] and seen[0][1] <= 200


def test_targets_travel_in_short_lists(spark, monkeypatch):
    monkeypatch.setattr(graph, "LIST_TARGETS", 20)
    edges = spark.range(1000).select((F.col("id") % 3).alias("src"), (F.col("id") + 7).alias("dst"))
    lists = graph._target_lists(edges).collect()
    assert sorted((r.src, t) for r in lists for t in r.targets) == sorted((r.src, r.dst) for r in edges.collect())
    assert {r.src: r.outdeg for r in lists} == {0: 334, 1: 333, 2: 333}
    assert max(len(r.targets) for r in lists) <= 60
