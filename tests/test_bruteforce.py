"""Graph, shingling and similarity jobs against direct Python computations on the same rows."""

import collections
import hashlib
import heapq
import itertools
import math
import re

import pyarrow.parquet as pq
import pytest

from quarry.plans import social


def _edges(folder):
    t = pq.read_table(f"{folder}/follows.parquet").to_pylist()
    return t, sorted({(r["src_id"], r["dst_id"]) for r in t})


def test_pagerank_classic(spark, sf001):
    _, edges = _edges(sf001)
    out = collections.defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(10):
        contrib = collections.defaultdict(float)
        for s, r in ranks.items():
            for d in out.get(s, []):
                contrib[d] += r / len(out[s])
        ranks = {v: 0.15 + 0.85 * c for v, c in contrib.items()}
    got = {r["person_id"]: r["rank"] for r in social.pagerank(spark, sf001).collect()}
    assert got.keys() == ranks.keys()
    assert all(math.isclose(got[k], ranks[k], rel_tol=1e-9) for k in ranks)


def test_pagerank_converged_and_stationary(spark, sf001):
    _, edges = _edges(sf001)
    verts = sorted({v for e in edges for v in e})
    out = collections.Counter(s for s, _ in edges)
    r = {v: 1.0 for v in verts}
    while True:
        c = collections.defaultdict(float)
        for s, d in edges:
            c[d] += r[s] / out[s]
        new = {v: 0.15 + 0.85 * c[v] for v in verts}
        delta = max(abs(new[v] - r[v]) for v in verts)
        r = new
        if delta <= 0.001:
            break
    got = {x["person_id"]: x["rank"] for x in social.pagerank_converged(spark, sf001).collect()}
    assert all(math.isclose(got[v], r[v], rel_tol=1e-9) for v in verts)
    n = len(verts)
    s = {v: 1.0 / n for v in verts}
    rounds = 0
    while True:
        c = collections.defaultdict(float)
        for a, b in edges:
            c[b] += s[a] / out[a]
        new = {v: c[v] for v in verts}
        change = sum(abs(new[v] - s[v]) for v in verts)
        s, rounds = new, rounds + 1
        if change < 1 / 12:
            break
    rows = social.stationary_rank(spark, sf001).collect()
    assert {x["rounds"] for x in rows} == {rounds}
    assert all(math.isclose(x["rank"], s[x["person_id"]], rel_tol=1e-9, abs_tol=1e-15) for x in rows)


def test_closure_and_components(spark, tables):
    # A small graph with a cycle, a self-loop, a chain and a separate pair.
    follows = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 5), (6, 7), (7, 8), (9, 10), (9, 10)]
    rows = [{"src_id": a, "dst_id": b, "weight": 1.0, "since": None} for a, b in follows]
    folder = tables(follows=rows)
    adj = collections.defaultdict(set)
    for a, b in follows:
        adj[a].add(b)
    want = set()
    for s in list(adj):
        stack, seen = list(adj[s]), set()
        while stack:
            x = stack.pop()
            if x in seen:
                continue
            seen.add(x)
            stack.extend(adj.get(x, ()))
        want |= {(s, x) for x in seen}
    got = {(r["src_id"], r["dst_id"]) for r in social.transitive_closure(spark, folder).collect()}
    assert got == want
    comp = {r["person_id"]: (r["component_id"], r["size"]) for r in social.connected_components(spark, folder).collect()}
    assert comp == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 3), 7: (6, 3), 8: (6, 3), 9: (9, 2), 10: (9, 2)}


def test_components_sf001(spark, sf001):
    _, edges = _edges(sf001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in {v for e in edges for v in e}:
        groups[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in groups.values() for v in m}
    got = {r["person_id"]: (r["component_id"], r["size"]) for r in social.connected_components(spark, sf001).collect()}
    assert got == want


def test_shortest_paths_dijkstra(spark, sf001):
    rows, _ = _edges(sf001)
    w = {}
    for r in rows:
        if r["weight"] is not None:
            k = (r["src_id"], r["dst_id"])
            w[k] = min(w.get(k, math.inf), r["weight"])
    adj = collections.defaultdict(list)
    for (a, b), x in w.items():
        adj[a].append((b, x))
    verts = {r["src_id"] for r in rows} | {r["dst_id"] for r in rows}
    best = {1: (0.0, 0)} if 1 in verts else {}
    heap = [(0.0, 0, 1)] if best else []
    while heap:
        d, h, v = heapq.heappop(heap)
        if (d, h) > best.get(v, (math.inf, 0)):
            continue
        for u, x in adj[v]:
            cand = (d + x, h + 1)
            if cand < best.get(u, (math.inf, 0)):
                best[u] = cand
                heapq.heappush(heap, (cand[0], cand[1], u))
    got = {r["person_id"]: (r["distance"], r["hops"]) for r in social.shortest_paths(spark, sf001).collect()}
    assert got.keys() == verts
    for v in verts:
        if v in best:
            assert math.isclose(got[v][0], best[v][0], rel_tol=1e-9) and got[v][1] == best[v][1]
        else:
            assert got[v] == (math.inf, None)


# Shingles -------------------------------------------------------------------------------------------

def _unwrap(t):
    return re.sub(r"\r?\n", " ", re.sub(r"-\r?\n", "", t))


def _shingles(t, k):
    return {t[i:i + k] for i in range(len(t))}


P = 2 ** 31 - 1
COEF = [(1 + (7919 * i) % 999, 1 + (104729 * i) % 999) for i in range(100)]


def _x(s):
    return int(hashlib.md5(s.encode()).hexdigest()[:15], 16) % P


@pytest.fixture()
def library_folder(tables, sf001):
    books = pq.read_table(f"{sf001}/books.parquet").to_pylist()
    base = books[0]["text"]
    extra = [
        {"path": "copy/exact.txt", "text": base},
        {"path": "copy/near.txt", "text": base.replace(" ", "  ", 50)},
        {"path": "copy/crlf.txt", "text": base.replace("\n", "\r\n")},
        {"path": "empty.txt", "text": ""},
        {"path": "short.txt", "text": "ab-\ncd"},
        {"path": "accents.txt", "text": "café über naïve — “quoted” \U0001F600 end"},
    ]
    return tables(books=books + extra), {b["path"]: b["text"] for b in books + extra}
