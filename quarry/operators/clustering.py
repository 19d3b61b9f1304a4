"""Clustering over point tables ``(id, x array<double>)``.

Distances to a small set of centres are computed inside tasks with NumPy on Arrow batches; only
per-cluster partial sums (k x d numbers per task) leave the executors, so each Lloyd round is one
distributed pass.  The centres themselves are model-sized driver state.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _matrix(batch, col: str = "x") -> np.ndarray:
    vals = batch[col].to_numpy()
    if len(vals) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in vals])


def nearest(X: np.ndarray, C: np.ndarray):
    """Index of the nearest centre (ties: lower index) and the squared distance to it."""
    d2 = (X * X).sum(1)[:, None] - 2 * X @ C.T + (C * C).sum(1)[None, :]
    d2 = np.maximum(d2, 0.0)
    idx = np.argmin(d2, axis=1)
    # Recompute the winning distance exactly to avoid cancellation in the expansion above.
    diff = X - C[idx]
    return idx, (diff * diff).sum(1)


def assign(points: DataFrame, id_col: str, centres: np.ndarray) -> DataFrame:
    """``(id, cluster, dist2)`` for every point against fixed centres."""
    C = np.asarray(centres, dtype=float)

    def run(batches):
        import pandas as pd

        for b in batches:
            if len(b) == 0:
                continue
            X = _matrix(b)
            idx, d2 = nearest(X, C)
            yield pd.DataFrame({id_col: b[id_col].to_numpy(), "cluster": idx.astype("int32"), "dist2": d2})

    return points.select(id_col, "x").mapInPandas(run, f"{id_col} long, cluster int, dist2 double")


def cluster_sums(points: DataFrame, centres_by_run: dict[int, np.ndarray]):
    """Per run and cluster: point count, coordinate sum and summed squared distance, in one pass."""
    runs = {int(k): np.asarray(c, dtype=float) for k, c in centres_by_run.items()}

    def run(batches):
        import pandas as pd

        acc = {}
        for b in batches:
            if len(b) == 0:
                continue
            X = _matrix(b)
            for r, C in runs.items():
                idx, d2 = nearest(X, C)
                k = C.shape[0]
                n = np.bincount(idx, minlength=k).astype(float)
                s = np.zeros_like(C)
                np.add.at(s, idx, X)
                e = np.bincount(idx, weights=d2, minlength=k)
                if r in acc:
                    a = acc[r]
                    acc[r] = (a[0] + n, a[1] + s, a[2] + e)
                else:
                    acc[r] = (n, s, e)
        rows = [(r, a[0].tobytes(), a[1].tobytes(), a[2].tobytes()) for r, a in acc.items()]
        yield pd.DataFrame(rows, columns=["run", "n", "s", "e"])

    out = points.select("x").mapInPandas(run, "run int, n binary, s binary, e binary").collect()
    total = {}
    for row in out:
        C = runs[row["run"]]
        k, d = C.shape
        n = np.frombuffer(row["n"]).copy()
        s = np.frombuffer(row["s"]).reshape(k, d).copy()
        e = np.frombuffer(row["e"]).copy()
        if row["run"] in total:
            t = total[row["run"]]
            total[row["run"]] = (t[0] + n, t[1] + s, t[2] + e)
        else:
            total[row["run"]] = (n, s, e)
    for r, C in runs.items():
        if r not in total:
            total[r] = (np.zeros(C.shape[0]), np.zeros_like(C), np.zeros(C.shape[0]))
    return total


def sample_distinct(points: DataFrame, id_col: str, k: int, seed: int) -> np.ndarray:
    """k distinct points, the first k distinct ones in a seeded hash order of the ids.

    A bounded top-(4k + 16) by hash is usually enough; only when it holds fewer than k distinct
    vectors are duplicates removed over the whole table.
    """
    order = [F.xxhash64(F.col(id_col), F.lit(seed)), F.col(id_col)]
    top = points.orderBy(*order).limit(4 * k + 16).select("x").collect()
    chosen, seen = [], set()
    for r in top:
        key = tuple(r["x"])
        if key not in seen:
            seen.add(key)
            chosen.append(r["x"])
        if len(chosen) == k:
            return np.array(chosen, dtype=float)
    if len(top) < 4 * k + 16:
        return np.array(chosen, dtype=float)
    cand = points.dropDuplicates(["x"]).orderBy(*order).limit(k)
    return np.array([r["x"] for r in cand.collect()], dtype=float)


def lloyd(points: DataFrame, id_col: str, ks: list[int], tol: float = 0.015, max_iter: int = 100, seed: int = 1):
    """Lloyd k-means for several k at once (one pass per round for all unfinished runs).

    Start from k distinct sampled points; move each centre to the mean of its points (an empty cluster
    keeps its centre); a run stops when the summed squared centre movement is at most ``tol``.
    Returns ``{k: (centres, rounds)}``.
    """
    pts = points.select(id_col, "x").cache()
    pool = sample_distinct(pts, id_col, max(ks), seed)
    centres = {k: pool[:k].copy() for k in ks}
    done: dict[int, tuple[np.ndarray, int]] = {}
    rounds = {k: 0 for k in ks}
    for _ in range(max_iter):
        active = {k: c for k, c in centres.items() if k not in done}
        if not active:
            break
        sums = cluster_sums(pts, active)
        for k, C in active.items():
            n, s, _ = sums[k]
            new = C.copy()
            nz = n > 0
            new[nz] = s[nz] / n[nz][:, None]
            move = float(((new - C) ** 2).sum())
            centres[k] = new
            rounds[k] += 1
            if move <= tol:
                done[k] = (new, rounds[k])
    for k in ks:
        if k not in done:
            done[k] = (centres[k], rounds[k])
    return done


def between_cluster_variation(C: np.ndarray) -> float:
    """Sum over unordered pairs of distinct centres of their squared distance (unweighted)."""
    U = np.unique(C, axis=0) if len(C) else C
    if len(U) < 2:
        return 0.0
    d2 = ((U[:, None, :] - U[None, :, :]) ** 2).sum(-1)
    return float(np.triu(d2, 1).sum())


def _sq_dists(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of A and rows of B (differences, no expansion)."""
    out = np.empty((len(A), len(B)))
    for start in range(0, len(A), 256):
        chunk = A[start:start + 256]
        diff = chunk[:, None, :] - B[None, :, :]
        out[start:start + 256] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def centroid_linkage(X: np.ndarray, until: int = 1, weights: np.ndarray | None = None):
    """Exact centroid-linkage agglomeration of the rows of X down to ``until`` clusters.

    Merges the pair of clusters with the closest centroids (ties: lowest (smaller id, larger id)),
    gives the new cluster the next id, and logs (step, id_a, id_b, new_id, distance, size).  Each
    row's nearest active neighbour is cached, so a merge costs O(n) apart from rows whose cached
    neighbour was merged away.  ``weights`` gives starting cluster sizes (default 1).
    """
    n = len(X)
    if n == 0:
        return []
    cap = 2 * n
    sizes = np.zeros(cap)
    sizes[:n] = 1 if weights is None else weights
    cent = np.zeros((cap, X.shape[1]))
    cent[:n] = X
    active = np.zeros(cap, dtype=bool)
    active[:n] = True
    D = np.full((cap, cap), np.inf)
    D[:n, :n] = _sq_dists(X, X)
    np.fill_diagonal(D, np.inf)
    rowmin = D.min(1)
    rowarg = D.argmin(1)
    log = []
    next_id = n
    remaining = n
    step = 0
    while remaining > until:
        m = rowmin[active].min()
        rows = np.flatnonzero(active & (rowmin == m))
        best = None
        for i in rows:
            for j in np.flatnonzero(D[i] == m):
                pair = (min(i, j), max(i, j))
                if best is None or pair < best:
                    best = pair
        a, b = best
        na, nb = sizes[a], sizes[b]
        c = next_id
        next_id += 1
        step += 1
        sizes[c] = na + nb
        cent[c] = (na * cent[a] + nb * cent[b]) / (na + nb)
        for r in (a, b):
            active[r] = False
            D[r, :] = np.inf
            D[:, r] = np.inf
            rowmin[r] = np.inf
        act = np.flatnonzero(active)
        if len(act):
            diff = cent[act] - cent[c]
            newd = np.einsum("ij,ij->i", diff, diff)
            D[c, act] = newd
            D[act, c] = newd
        active[c] = True
        rowmin[c] = D[c].min()
        rowarg[c] = D[c].argmin()
        if len(act):
            lost = act[(rowarg[act] == a) | (rowarg[act] == b)]
            for r in lost:
                rowarg[r] = D[r].argmin()
                rowmin[r] = D[r, rowarg[r]]
            closer = act[D[act, c] < rowmin[act]]
            rowmin[closer] = D[closer, c]
            rowarg[closer] = c
        remaining -= 1
        log.append((step, int(a), int(b), int(c), float(np.sqrt(max(m, 0.0))), int(na + nb)))
    return log


def _log_densities(X: np.ndarray, weights, means, covs) -> np.ndarray:
    """log(w_j N(x | mu_j, S_j)) for every row and component."""
    k, d = means.shape
    out = np.empty((len(X), k))
    for j in range(k):
        L = np.linalg.cholesky(covs[j])
        z = np.linalg.solve(L, (X - means[j]).T)
        logdet = 2 * np.log(np.diag(L)).sum()
        out[:, j] = np.log(max(weights[j], 1e-300)) - 0.5 * (d * np.log(2 * np.pi) + logdet + (z * z).sum(0))
    return out


def _responsibilities(X, weights, means, covs):
    lp = _log_densities(X, weights, means, covs)
    m = lp.max(1, keepdims=True)
    p = np.exp(lp - m)
    tot = p.sum(1, keepdims=True)
    return p / tot, (m[:, 0] + np.log(tot[:, 0]))


def gmm_estep(points: DataFrame, weights, means, covs):
    """Sufficient statistics of one EM step: per component sum of memberships, of x, of x xᵀ; log-likelihood."""
    k, d = means.shape

    def run(batches):
        import pandas as pd

        nk = np.zeros(k)
        sx = np.zeros((k, d))
        sxx = np.zeros((k, d, d))
        ll = 0.0
        for b in batches:
            if len(b) == 0:
                continue
            X = _matrix(b)
            R, lls = _responsibilities(X, weights, means, covs)
            nk += R.sum(0)
            sx += R.T @ X
            sxx += np.einsum("nk,ni,nj->kij", R, X, X)
            ll += float(lls.sum())
        yield pd.DataFrame({"nk": [nk.tobytes()], "sx": [sx.tobytes()], "sxx": [sxx.tobytes()], "ll": [ll]})

    parts = points.select("x").mapInPandas(run, "nk binary, sx binary, sxx binary, ll double").collect()
    nk = sum(np.frombuffer(p["nk"]) for p in parts)
    sx = sum(np.frombuffer(p["sx"]).reshape(k, d) for p in parts)
    sxx = sum(np.frombuffer(p["sxx"]).reshape(k, d, d) for p in parts)
    ll = sum(p["ll"] for p in parts)
    return nk, sx, sxx, ll


def gmm_memberships(points: DataFrame, id_col: str, weights, means, covs) -> DataFrame:
    def run(batches):
        import pandas as pd

        for b in batches:
            if len(b) == 0:
                continue
            R, _ = _responsibilities(_matrix(b), weights, means, covs)
            yield pd.DataFrame({id_col: b[id_col].to_numpy(), "probabilities": list(R)})

    return points.select(id_col, "x").mapInPandas(run, f"{id_col} long, probabilities array<double>")
