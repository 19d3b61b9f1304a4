"""Personal data: plain matches against the patterns themselves, disguises mapped back to their source.
All names, numbers and addresses are made up for the test."""

import hashlib
import random
import re
import time

from quarry.llm import personal_data as pd


def by_patterns(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
        if 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_plain_matches_equal_the_patterns():
    rng = random.Random(1)
    parts = ["a@b.c", "@", "x", ".", "..", "-", " ", "+", "1", "23", "255", "300", "4111 1111 1111 1111", "é", "a.b%c", "(", ")", "@x.yz", "0000"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert sorted(pd.identifiers(text)) == by_patterns(text), text


def test_disguises_map_back_to_their_source():
    cases = {
        "write to jane.doe [at] example [dot] com now": ("email", "jane.doe [at] example [dot] com"),
        "mail bob at example dot org today": ("email", "bob at example dot org"),
        "it is jоhn@exаmple.com here": ("email", "jоhn@exаmple.com"),
        "host 10 dot 0 dot 0 dot 7 is up": ("ip", "10 dot 0 dot 0 dot 7"),
        "call plus one five five five zero one two three four five now": ("phone", "plus one five five five zero one two three four five"),
        "call plus 44 20 7946 0958 now": ("phone", "plus 44 20 7946 0958"),
        "call +1 555 two 34 5678 now": ("phone", "+1 555 two 34 5678"),
        "call +1 555 \u017fix 34 5678 now": ("phone", "+1 555 \u017fix 34 5678"),
        "ask info@\u041aMAIL.com today": ("email", "info@\u041aMAIL.com"),
        "ana at example dot pt": ("email", "ana at example dot pt"),
        "bob at example dot dev": ("email", "bob at example dot dev"),
        "see ａｎｎ＠ｍａｉｌ．ｎｅｔ ok": ("email", "ａｎｎ＠ｍａｉｌ．ｎｅｔ"),
    }
    for text, (kind, source) in cases.items():
        known = sorted(pd.identifiers(text))
        spans = [(pd.KINDS[k], text[s:e]) for s, k, e in known + pd.disguised(text, known)]
        assert (kind, source) in spans, (text, spans)


def test_no_disguise_is_skipped(monkeypatch):
    rng = random.Random(2)
    parts = ["plus", "+", "two", "Zéro", "fünf", "one", "7", "555", "1234", "dot", "[.]", ".", "at", "(at)", "@", "ann", "mail", "com", "pt", "\u041a", "\u200b",
             "-", "(", ")", "4111 1111 1111 111"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(3, 14))) for _ in range(30_000)]
    found = [pd.disguised(text, sorted(pd.identifiers(text))) for text in texts]
    monkeypatch.setattr(pd, "HINT", re.compile(""))
    for text, spans in zip(texts, found, strict=True):
        assert spans == pd.disguised(text, sorted(pd.identifiers(text))), text


def test_prose_is_left_alone():
    for text in ("We met at noon. The dot on the map is one of two.", "Look at the point of it", "Look at this point in time", "one two three go", ""):
        assert pd.disguised(text, []) == []


def test_rows(spark):
    text = "a@b.co 1.2.3.4 at b [at] c [dot] de"
    rows = [(1, text, "x"), (1, text, "y"), (None, None, "z"), (2, "", None)]
    got = pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == 4
    full = [r for r in got if r.doc_id == 1]
    assert all(r.n_email == 1 and r.n_ip == 1 and r.n_disguised == 1 for r in full)
    assert full[0].base_sha256 == hashlib.sha256(b"email:0:6,ip:7:14").hexdigest()
    assert full[0].spans == "email:0:6,ip:7:14,email:18:35"
    assert {r.base_sha256 for r in got if r.doc_id != 1} == {hashlib.sha256(b"").hexdigest()}


def test_very_long_runs_take_no_longer_than_their_length(spark):
    """Texts made up for the test: one disguised address beside a long run of one character."""
    runs = [" ", "\n", "7", "a", "1.", "[ ", "x at "]
    docs = spark.createDataFrame([(k, f"bob (at) example (dot) com {run * 200_000}") for k, run in enumerate(runs)], "doc_id long, text string")
    start = time.monotonic()
    assert all("email:0:" in r.spans for r in pd.find_personal_data(docs).collect())
    assert time.monotonic() - start < 60
    assert pd.find_personal_data(docs.limit(0)).count() == 0
