"""Point-table jobs over ``embeddings(vec_id, embedding, label)``.

Points are the rows whose embedding is non-null, has no null or NaN element and has the most common
length d (ties: the greater d).  Distances are squared Euclidean in all d dimensions unless stated.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import valid_points
from quarry.operators import clustering as cl
from quarry.operators.neighbours import near_pairs
from quarry.operators.relational import with_scalars
from quarry.session import cut_lineage
from quarry.sources.tables import table



def points(spark: SparkSession, folder: str, with_label: bool = False):
    e = table(spark, folder, "embeddings")
    return valid_points(e, "vec_id", "embedding", ["label"] if with_label else None)


def _ml_frame(pts: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return pts.withColumn("features", F.when(F.col("x").isNotNull(), array_to_vector("x")))


def kmeans_lloyd(spark: SparkSession, folder: str, k: int = 10, tol: float = 0.015, max_iter: int = 100) -> DataFrame:
    """Lloyd k-means from k sampled distinct points; each point's final cluster and squared distance."""
    pts, _ = points(spark, folder)
    centres, _ = cl.lloyd(pts, "vec_id", [k], tol, max_iter)[k]
    return cl.assign(pts, "vec_id", centres)


def _quality(pts: DataFrame, run_centres: dict[int, np.ndarray]):
    sums = cl.cluster_sums(pts, run_centres)
    out = {}
    for k, C in run_centres.items():
        _, _, e = sums[k]
        sse = float(e.sum())
        out[k] = (sse, cl.between_cluster_variation(C))
    return out


def cluster_quality(spark: SparkSession, folder: str) -> DataFrame:
    """SSE, between-cluster variation and their ratio for the grouping of points by label."""
    pts, d = points(spark, folder, with_label=True)
    g = pts.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                 *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)])
    centres = g.select(F.col("label").alias("_label"), F.array(*[F.col(f"m{i}") for i in range(d)]).alias("c"))
    j = pts.join(centres, pts["label"].eqNullSafe(centres["_label"])).select(
        F.aggregate(F.zip_with("x", "c", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v).alias("e"))
    sse = j.agg(F.sum("e")).first()[0] or 0.0
    C = np.array([r["c"] for r in centres.collect()], dtype=float)  # one row per label
    bcv = cl.between_cluster_variation(C) if len(C) else 0.0
    return spark.createDataFrame([(len(C), float(sse), bcv, bcv / sse if sse else None)],
                                 "n_clusters bigint, sse double, bcv double, ratio double")


def kmeans_sweep(spark: SparkSession, folder: str, ks=range(1, 21), tol: float = 0.015) -> DataFrame:
    """Elbow table: SSE, BCV and BCV/SSE of Lloyd k-means for each k (all k advance together)."""
    pts, _ = points(spark, folder)
    ks = list(ks)
    runs = cl.lloyd(pts, "vec_id", ks, tol)
    q = _quality(pts, {k: runs[k][0] for k in ks})
    rows = [(k, q[k][0], q[k][1], q[k][1] / q[k][0] if q[k][0] else None) for k in ks]
    return spark.createDataFrame(rows, "k int, sse double, bcv double, ratio double")


def cure_clusters(spark: SparkSession, folder: str, k: int = 10, sample: int = 500, reps: int = 4,
                  shrink: float = 0.2, seed: int = 5) -> DataFrame:
    """CURE: cluster a bounded random sample by centroid linkage into k clusters, pick up to ``reps``
    scattered representatives per cluster, shrink them by ``shrink`` toward the centroid, then assign
    every point (distributed) to the cluster of its nearest representative."""
    pts, _ = points(spark, folder)
    smp = pts.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(sample).collect()
    X = np.array([r["x"] for r in smp], dtype=float)
    log = cl.centroid_linkage(X, until=min(k, len(X)))
    parent = list(range(2 * len(X)))
    for _, a, b, c, _, _ in log:
        parent[a] = parent[b] = c

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    members: dict[int, list[int]] = {}
    for i in range(len(X)):
        members.setdefault(root(i), []).append(i)
    rep_rows, rep_label = [], []
    for label, (_, idx) in enumerate(sorted(members.items(), key=lambda kv: min(kv[1]))):
        P = X[idx]
        centroid = P.mean(0)
        chosen = [int(np.argmax(((P - centroid) ** 2).sum(1)))]
        while len(chosen) < min(reps, len(P)):
            dmin = np.min([((P - P[c]) ** 2).sum(1) for c in chosen], axis=0)
            chosen.append(int(np.argmax(dmin)))
        for c in chosen:
            rep_rows.append(P[c] + shrink * (centroid - P[c]))
            rep_label.append(label)
    R = np.array(rep_rows)
    labels = np.array(rep_label)
    assigned = cl.assign(pts, "vec_id", R)
    lab = spark.createDataFrame([(i, int(l)) for i, l in enumerate(labels)], "cluster int, label int")
    return assigned.join(F.broadcast(lab), "cluster").select("vec_id", F.col("label").alias("cluster"),
                                                               F.col("dist2").alias("rep_dist2"))


def kmeans_model(spark: SparkSession, folder: str, k: int = 10, max_iter: int = 20) -> DataFrame:
    """k-means with parallel (k-means||) initialization; each point's cluster and squared distance."""
    from pyspark.ml.clustering import KMeans

    pts, _ = points(spark, folder)
    model = KMeans(k=k, maxIter=max_iter, initMode="k-means||", seed=1).fit(_ml_frame(pts))
    C = np.array([np.asarray(c) for c in model.clusterCenters()])
    return cl.assign(pts, "vec_id", C).select("vec_id", "cluster", F.col("dist2").alias("cost_share"))


def bisecting_kmeans(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    from pyspark.ml.clustering import BisectingKMeans

    pts, _ = points(spark, folder)
    model = BisectingKMeans(k=k, seed=1).fit(_ml_frame(pts))
    return model.transform(_ml_frame(pts)).select("vec_id", F.col("prediction").cast("int").alias("cluster"))


def gaussian_mixture(spark: SparkSession, folder: str, k: int = 10, tol: float = 0.01, max_iter: int = 100,
                     seed: int = 1) -> DataFrame:
    """Ten-component full-covariance Gaussian mixture fitted by EM; soft memberships and hard labels.

    Each E-step runs inside tasks (NumPy over Arrow batches) and returns only the sufficient
    statistics per component (weight, sum, outer-product sum); the M-step on those k x d x d numbers
    runs on the driver, with a small ridge keeping covariances positive definite.  Stops when the
    mean log-likelihood improves by less than ``tol``.
    """
    pts, d = points(spark, folder)
    pts = pts.select("vec_id", "x").cache()
    means = cl.sample_distinct(pts, "vec_id", k, seed)
    k = len(means)
    n, s = _column_stats(pts, d)
    mu_all = s / max(n, 1)
    base_cov = gram(pts, d, mu_all) / max(n - 1, 1) + 1e-6 * np.eye(d)
    covs = np.array([base_cov.copy() for _ in range(k)])
    weights = np.full(k, 1.0 / k)
    prev = None
    for _ in range(max_iter):
        stats = cl.gmm_estep(pts, weights, means, covs)
        nk, sx, sxx, ll = stats
        weights = nk / nk.sum()
        means = sx / np.maximum(nk, 1e-300)[:, None]
        covs = np.array([sxx[j] / max(nk[j], 1e-300) - np.outer(means[j], means[j]) + 1e-6 * np.eye(d) for j in range(k)])
        covs = (covs + covs.transpose(0, 2, 1)) / 2
        mean_ll = ll / max(n, 1)
        if prev is not None and abs(mean_ll - prev) < tol:
            break
        prev = mean_ll
    probs = cl.gmm_memberships(pts, "vec_id", weights, means, covs)
    return probs.select("vec_id", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int").alias("cluster"),
                        "probabilities")


def embedding_similarity_join(spark: SparkSession, folder: str, max_distance: float = 1.5,
                              bucket: float = 2.0, tables: int = 3, certain: float = 0.5) -> DataFrame:
    """Euclidean similarity join, reported with exact distances: points up to ``max_distance`` apart that share a bucket of some
    random projection, and every pair up to ``certain``.  Points are compared in blocks, so that a pair is met once however many buckets
    it shares."""
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import vector_to_array

    pts, width = points(spark, folder)
    # Materialize the validated points: the optimizer may otherwise hash rows that the validity filter drops.
    frame = cut_lineage(_ml_frame(pts))
    model = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket,
                                        numHashTables=tables, seed=1).fit(frame)
    marks = F.array(*[vector_to_array(F.col("hashes")[i])[0] for i in range(tables)])
    return near_pairs(model.transform(frame).select("vec_id", "x", marks.alias("marks")), width, max_distance, certain)


def scale_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Unit L2 norm; division by sample deviation; min-max to [0, 1]; division by largest magnitude."""
    from pyspark.ml.feature import MaxAbsScaler, MinMaxScaler, Normalizer, StandardScaler
    from pyspark.ml.functions import vector_to_array

    pts, _ = points(spark, folder)
    f = _ml_frame(pts)
    f = Normalizer(inputCol="features", outputCol="_l2", p=2.0).transform(f)
    f = StandardScaler(inputCol="features", outputCol="_std", withMean=False, withStd=True).fit(f).transform(f)
    f = MinMaxScaler(inputCol="features", outputCol="_mm").fit(f).transform(f)
    f = MaxAbsScaler(inputCol="features", outputCol="_ma").fit(f).transform(f)
    return f.select("vec_id", vector_to_array("_l2").alias("l2"), vector_to_array("_std").alias("std"),
                    vector_to_array("_mm").alias("minmax"), vector_to_array("_ma").alias("maxabs"))


def _sign_fixed(v: np.ndarray) -> np.ndarray:
    return v if v[np.argmax(np.abs(v))] >= 0 else -v


def gram(pts: DataFrame, d: int, centred_by: np.ndarray | None = None) -> np.ndarray:
    """``XᵀX`` (d x d) summed from per-task partial products."""
    mu = None if centred_by is None else np.asarray(centred_by, dtype=float)

    def run(batches):
        import pandas as pd

        G = np.zeros((d, d))
        for b in batches:
            if len(b):
                X = np.stack([np.asarray(v, dtype=float) for v in b["x"].to_numpy()])
                if mu is not None:
                    X = X - mu
                G += X.T @ X
        yield pd.DataFrame({"g": [G.tobytes()]})

    parts = pts.select("x").mapInPandas(run, "g binary").collect()
    return sum(np.frombuffer(p["g"]).reshape(d, d) for p in parts) if parts else np.zeros((d, d))


def _column_stats(pts: DataFrame, d: int):
    row = pts.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)]).first()
    n = row["n"]
    return n, np.array([row[f"s{i}"] or 0.0 for i in range(d)])


def embedding_pca(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Projection of each (uncentred) point on the top-k eigenvectors of the sample covariance."""
    pts, d = points(spark, folder)
    n, s = _column_stats(pts, d)
    mean = s / n
    cov = gram(pts, d, mean) / (n - 1)
    w, V = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:k]
    comps = np.array([_sign_fixed(V[:, i]) for i in order])
    explained = [float(w[i] / w.sum()) for i in order]
    cols = [F.aggregate(F.zip_with("x", F.array(*[F.lit(float(c)) for c in comp]), lambda a, b: a * b),
                        F.lit(0.0), lambda acc, v: acc + v) for comp in comps]
    return pts.select("vec_id", F.array(*cols).alias("pc"),
                      F.array(*[F.lit(e) for e in explained]).alias("explained"))


def embedding_svd(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top singular values and right singular vectors of the (uncentred) points matrix, via the Gram matrix."""
    pts, d = points(spark, folder)
    G = gram(pts, d)
    w, V = np.linalg.eigh(G)
    order = [i for i in np.argsort(w)[::-1][:k] if w[i] > 1e-9 * max(w.max(), 1e-300)]
    rows = [(j, float(math.sqrt(max(w[i], 0.0))), [float(x) for x in _sign_fixed(V[:, i])]) for j, i in enumerate(order)]
    return spark.createDataFrame(rows, "index int, singular_value double, v array<double>")


def embedding_column_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity between every pair of dimensions, from the Gram matrix of the points."""
    pts, d = points(spark, folder)
    G = gram(pts, d)
    rows = []
    for i in range(d):
        for j in range(i + 1, d):
            den = math.sqrt(G[i, i] * G[j, j])
            rows.append((i, j, float(G[i, j] / den) if den > 0 else None))
    return spark.createDataFrame(rows, "dim_i int, dim_j int, cosine double")


def _corr_pairs(spark: SparkSession, pts: DataFrame, d: int, method: str, name: str) -> DataFrame:
    from pyspark.ml.stat import Correlation

    M = Correlation.corr(_ml_frame(pts), "features", method).first()[0].toArray()
    rows = [(i, j, None if math.isnan(M[i, j]) else float(M[i, j])) for i in range(d) for j in range(i + 1, d)]
    return spark.createDataFrame(rows, f"dim_i int, dim_j int, {name} double")


def embedding_pearson(spark: SparkSession, folder: str) -> DataFrame:
    pts, d = points(spark, folder)
    return _corr_pairs(spark, pts, d, "pearson", "r")


def embedding_spearman(spark: SparkSession, folder: str) -> DataFrame:
    pts, d = points(spark, folder)
    return _corr_pairs(spark, pts, d, "spearman", "rho")


def label_centroid_angles(spark: SparkSession, folder: str) -> DataFrame:
    """Angles between label centroids, raw and with each component divided by its mean over centroids."""
    pts, d = points(spark, folder, with_label=True)
    cents = pts.where(F.col("label").isNotNull()).groupBy("label").agg(
        *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)]).collect()
    labels = [r["label"] for r in cents]
    C = np.array([[r[f"m{i}"] for i in range(d)] for r in cents], dtype=float).reshape(len(cents), d)
    mu = C.mean(0) if len(C) else np.zeros(d)
    S = C / np.where(mu == 0, 1.0, mu)

    def angle(u, v):
        den = np.linalg.norm(u) * np.linalg.norm(v)
        if den == 0:
            return None
        return float(np.degrees(np.arccos(np.clip(u @ v / den, -1.0, 1.0))))

    rows = []
    for a in range(len(labels)):
        for b in range(len(labels)):
            if labels[a] < labels[b]:
                rows.append((labels[a], labels[b], angle(C[a], C[b]), angle(S[a], S[b])))
    return spark.createDataFrame(rows, "label_a int, label_b int, angle_deg double, angle_scaled_deg double")


def vector_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """First three components, their degree-2 expansion and weighting, and the orthonormal DCT."""
    from pyspark.ml.feature import DCT, ElementwiseProduct, PolynomialExpansion, VectorSlicer
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Vectors

    pts, _ = points(spark, folder)
    f = _ml_frame(pts)
    f = VectorSlicer(inputCol="features", outputCol="_f3", indices=[0, 1, 2]).transform(f)
    f = PolynomialExpansion(inputCol="_f3", outputCol="_p2", degree=2).transform(f)
    f = ElementwiseProduct(inputCol="_f3", outputCol="_w", scalingVec=Vectors.dense([1.0, 0.01, 0.5])).transform(f)
    f = DCT(inputCol="features", outputCol="_dct", inverse=False).transform(f)
    return f.select("vec_id", vector_to_array("_f3").alias("first3"), vector_to_array("_p2").alias("poly2"),
                    vector_to_array("_w").alias("weighted"), vector_to_array("_dct").alias("dct"))


def logistic_gd(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Full-batch logistic gradient descent, labels +1 (label 0) / -1 (other), step 1, no intercept."""
    pts, d = points(spark, folder, with_label=True)
    data = pts.where(F.col("label").isNotNull()).select(
        "x", F.when(F.col("label") == 0, 1.0).otherwise(-1.0).alias("y")).cache()
    w = np.zeros(d)
    out = []
    for r in range(1, rounds + 1):
        wl = F.array(*[F.lit(float(v)) for v in w])
        margin = F.col("y") * F.aggregate(F.zip_with("x", wl, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        coef = (1.0 / (1.0 + F.exp(-margin)) - 1.0) * F.col("y")
        g = data.agg(*[F.sum(coef * F.col("x")[i]).alias(f"g{i}") for i in range(d)]).first()
        w = w - np.array([g[f"g{i}"] or 0.0 for i in range(d)])
        out.append((r, [float(v) for v in w]))
    return spark.createDataFrame(out, "round int, weights array<double>")


def centroid_multiclass_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and per-class metrics of labelling each point by the nearest label centroid."""
    pts, d = points(spark, folder, with_label=True)
    lab = pts.where(F.col("label").isNotNull())
    cents = lab.groupBy("label").agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)]).orderBy("label").collect()
    labels = [r["label"] for r in cents]
    C = np.array([[r[f"m{i}"] for i in range(d)] for r in cents], dtype=float)
    assigned = cl.assign(lab.select("vec_id", "x"), "vec_id", C)
    lmap = spark.createDataFrame([(i, int(l)) for i, l in enumerate(labels)], "cluster int, prediction int")
    pred = assigned.join(F.broadcast(lmap), "cluster").join(lab.select("vec_id", "label"), "vec_id")
    conf = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).cache()
    tp = conf.where(F.col("label") == F.col("prediction")).select("label", F.col("n").alias("tp"))
    actual = conf.groupBy("label").agg(F.sum("n").alias("n_true"))
    predicted = conf.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("n_pred"))
    total = conf.agg(F.sum("n").alias("N"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("correct"))
    per = with_scalars(actual.join(predicted, "label", "full").join(tp, "label", "left"), total).fillna(0, ["tp", "n_true", "n_pred"])
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    rec = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(0.0)
    per = per.select("label", prec.alias("precision"), rec.alias("recall"),
                     F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0).alias("f1"),
                     ((F.col("n_pred") - F.col("tp")) / (F.col("N") - F.col("n_true"))).alias("false_positive_rate"),
                     (F.coalesce("correct", F.lit(0)) / F.col("N")).alias("accuracy"), "n_true", "N")
    wf1 = per.agg((F.sum(F.col("f1") * F.col("n_true")) / F.first("N")).alias("weighted_f1"))
    return with_scalars(conf.join(per.drop("n_true", "N"), "label"), wf1).select(
        "label", "prediction", "n", "precision", "recall", "f1", "false_positive_rate", "accuracy", "weighted_f1")


def column_similarity_sampled(spark: SparkSession, folder: str, threshold: float = 0.1) -> DataFrame:
    """Cosine similarity of embedding dimensions estimated by DIMSUM sampling (pairs of columns are
    sampled per row with probability tied to their norms, so work drops for dissimilar columns), next
    to the exact value from the Gram matrix, with the mean absolute error on every row."""
    from pyspark.mllib.linalg import Vectors as OldVectors
    from pyspark.mllib.linalg.distributed import RowMatrix

    pts, d = points(spark, folder)
    G = gram(pts, d)
    rows = pts.select("x").rdd.map(lambda r: OldVectors.dense(r["x"]))
    approx = RowMatrix(rows, numCols=d).columnSimilarities(threshold).entries
    est = spark.createDataFrame(approx.map(lambda e: (int(e.i), int(e.j), float(e.value))), "dim_i int, dim_j int, sampled double")
    exact_rows = []
    for i in range(d):
        for j in range(i + 1, d):
            den = math.sqrt(G[i, i] * G[j, j])
            exact_rows.append((i, j, float(G[i, j] / den) if den > 0 else None))
    exact = spark.createDataFrame(exact_rows, "dim_i int, dim_j int, exact double")
    j = exact.join(est, ["dim_i", "dim_j"], "left").withColumn("sampled", F.coalesce("sampled", F.lit(0.0)))
    mae = j.agg(F.avg(F.abs(F.col("exact") - F.col("sampled"))).alias("mean_abs_error"))
    return with_scalars(j, mae).select("dim_i", "dim_j", "exact", "sampled", "mean_abs_error")
