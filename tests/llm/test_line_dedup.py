"""Removed lines against a direct search for every repeated run."""

import random

import pytest

from quarry.llm import line_dedup


def by_search(rows, least):
    """Compares every two places and cuts the later one of all maximal equal runs that are long enough."""
    lines = [(doc, i, " ".join(x.split("\t")).strip()) for doc, text in rows for i, x in enumerate((text or "").split("\n")) if x.split()]
    gone, above = set(), {}
    for p, (doc, _, content) in enumerate(lines):
        runs = {}
        for q in range(p):
            if lines[q][2] == content:
                joined = p and q and lines[p - 1][0] == doc and lines[q - 1][0] == lines[q][0]
                start, words = above.get(q - 1, (p, 0)) if joined else (p, 0)
                runs[q] = start, words + len(content.split())
                if runs[q][1] >= least:
                    gone.update((doc, i) for i in range(lines[start][1], lines[p][1] + 1))
        above = runs
    return {doc: text and "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in gone) for doc, text in rows}


@pytest.mark.parametrize("least", [6, 20])
def test_matches_direct_search(spark, least):
    rng = random.Random(least)
    line = lambda: " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij"]) for _ in range(rng.randint(0, 9)))
    pool = [line() for _ in range(40)]
    passage = [line() for _ in range(12)]
    texts = [None, "", "\n\n", "one line only"]
    for _ in range(40):
        body = [rng.choice(pool) for _ in range(rng.randint(1, 12))]
        if rng.random() < 0.5:
            body += passage[rng.randint(0, 5):]
        texts.append("\n".join(body + [line()]))
    texts += [texts[10], texts[10], "\n".join(passage * 3)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string").repartition(5)
    got = line_dedup.remove_repeated_lines(docs, least)
    assert got.columns == ["doc_id", "text", "first", "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == by_search(rows, least)


def test_short_lines_at_the_end_of_a_run(spark):
    passage = "\n".join(" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 60), ("b", 30), ("c", 10)))
    rows = [(1, passage), (2, f"new start\n{passage}\nnew end"), (3, passage.rsplit("\n", 1)[0] + "\nother end")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, passage), (2, "new start\nnew end"), (3, "other end")]


def test_long_single_line_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, f"new start\n{text}\nnew end"), (None, text)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.text) for r in got) == [(1, text), (1, text), (2, "new start\nnew end"), (9, "")]


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
