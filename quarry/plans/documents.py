"""Document classifiers and evaluation over ``documents`` and ``labels``.

Features are counts of the 1,000 most frequent lower-cased white-space tokens (ties by token).  Each
classifier holds out a random 30% of the rows, fits on the rest and reports every row's split and
prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators.relational import even_parts, running_totals, with_scalars
from quarry.session import scratch_path
from quarry.sources.tables import table

VOCAB = 1000
HOLDOUT_SEED = 29
#: Documents with their features in one partition.
PART_DOCS = 10_000


def labelled_docs(spark: SparkSession, folder: str, label: str) -> DataFrame:
    d = table(spark, folder, "documents").where(F.col("text").isNotNull()).select("doc_id", "text", "n_chars")
    lab = table(spark, folder, "labels").where(F.col(label).isNotNull()).select("doc_id", label)
    return d.join(lab, "doc_id").withColumn("tokens", tx.whitespace_tokens(F.col("text")))


def language_docs(spark: SparkSession, folder: str) -> DataFrame:
    d = table(spark, folder, "documents").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    return d.select("doc_id", "lang", tx.whitespace_tokens(F.col("text")).alias("tokens"))


def top_tokens(docs: DataFrame, size: int = VOCAB) -> list[str]:
    """The ``size`` most frequent tokens (ties by token): a bounded top-k, not a vocabulary collect."""
    counts = docs.select(F.explode("tokens").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("c"))
    return [r["t"] for r in counts.orderBy(F.desc("c"), "t").limit(size).collect()]


def count_features(docs: DataFrame, vocab: list[str]) -> DataFrame:
    from pyspark.ml.feature import CountVectorizerModel

    model = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")
    return model.transform(docs)


def _split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", F.when(F.rand(HOLDOUT_SEED) < 0.7, "train").otherwise("test"))


def _binary(spark: SparkSession, folder: str, estimator) -> DataFrame:
    docs = labelled_docs(spark, folder, "quality")
    data = _split(count_features(docs, top_tokens(docs)).withColumn("label", F.col("quality").cast("double")))
    data = even_parts(data.select("doc_id", "split", "label", "features"), PART_DOCS).cache()
    model = estimator.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select("doc_id", "split", F.col("prediction").cast("int").alias("prediction"))


def _language(spark: SparkSession, folder: str, estimator) -> DataFrame:
    from pyspark.ml.feature import IndexToString, StringIndexer

    docs = language_docs(spark, folder)
    data = _split(count_features(docs, top_tokens(docs)))
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(data.where(F.col("split") == "train"))
    data = even_parts(indexer.setHandleInvalid("keep").transform(data).select("doc_id", "split", "label", "features"), PART_DOCS).cache()
    model = estimator.fit(data.where(F.col("split") == "train"))
    out = model.transform(data)
    back = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels).transform(out)
    return back.select("doc_id", "split", F.col("predicted_lang").alias("prediction"))


def logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression

    return _binary(spark, folder, LogisticRegression(regParam=0.3, elasticNetParam=0.8, maxIter=100))


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import LinearSVC

    return _binary(spark, folder, LinearSVC(regParam=0.1, maxIter=10))


def boosted_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import GBTClassifier

    return _binary(spark, folder, GBTClassifier(maxIter=10, seed=1))


def multinomial_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression

    return _language(spark, folder, LogisticRegression(family="multinomial", maxIter=100, regParam=0.01))


def tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import DecisionTreeClassifier

    return _language(spark, folder, DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=1))


def forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import RandomForestClassifier

    return _language(spark, folder, RandomForestClassifier(numTrees=10, seed=1))


def perceptron_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    docs = language_docs(spark, folder)
    n_classes = docs.select("lang").distinct().count()
    return _language(spark, folder, MultilayerPerceptronClassifier(layers=[VOCAB, 32, n_classes], maxIter=100, seed=1))


def one_vs_rest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression, OneVsRest

    return _language(spark, folder, OneVsRest(classifier=LogisticRegression(maxIter=50, regParam=0.01)))


def naive_bayes_toxic(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) scores over all tokens, computed with joins.

    Per-class token counts form a table keyed by token; each document's score adds its token counts
    times the class log-probabilities, so the vocabulary never has to fit on one machine.
    """
    docs = labelled_docs(spark, folder, "toxic").select("doc_id", F.col("toxic").cast("int").alias("c"), "tokens")
    dt = docs.select("doc_id", "c", F.explode("tokens").alias("t")).groupBy("doc_id", "c", "t").agg(
        F.count(F.lit(1)).alias("k")).cache()
    tc = dt.groupBy("t").agg(*[F.sum(F.when(F.col("c") == c, F.col("k")).otherwise(0)).alias(f"n{c}") for c in (0, 1)])
    stats = with_scalars(
        docs.agg(F.count(F.lit(1)).alias("docs"), *[F.count(F.when(F.col("c") == c, 1)).alias(f"d{c}") for c in (0, 1)]),
        tc.agg(F.count(F.lit(1)).alias("V"), F.sum("n0").alias("T0"), F.sum("n1").alias("T1")))
    theta = with_scalars(tc, stats).select(
        "t", *[F.log((F.col(f"n{c}") + 1) / (F.col(f"T{c}") + F.col("V"))).alias(f"lt{c}") for c in (0, 1)])
    sums = dt.join(theta, "t").groupBy("doc_id").agg(*[F.sum(F.col("k") * F.col(f"lt{c}")).alias(f"s{c}") for c in (0, 1)])
    scored = with_scalars(docs.select("doc_id").join(sums, "doc_id", "left"), stats).select(
        "doc_id", *[(F.log((F.col(f"d{c}") + 1) / (F.col("docs") + 2)) + F.coalesce(F.col(f"s{c}"), F.lit(0.0))).alias(f"score_{c}")
                    for c in (0, 1)])
    return scored.withColumn("prediction", F.when(F.col("score_1") > F.col("score_0"), 1).otherwise(0))


def text_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenizer, hashed term counts (2^18) and logistic regression as one pipeline; saved, reloaded, scored."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    docs = labelled_docs(spark, folder, "quality").select("doc_id", "text", F.col("quality").cast("double").alias("label"))
    data = _split(docs).cache()
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18),
        LogisticRegression(maxIter=10, regParam=0.001),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    path = scratch_path(spark, "quality-pipeline")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    out = reloaded.transform(data)
    p1 = vector_to_array("probability")[1]
    return out.select("doc_id", "split", p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))


def select_toxic_terms(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k terms whose presence is most tied to the toxic label (2x2 chi-squared), ties by term."""
    docs = labelled_docs(spark, folder, "toxic").select("doc_id", F.col("toxic").cast("int").alias("y"), "tokens")
    totals = docs.agg(F.count(F.lit(1)).alias("N"), F.sum("y").alias("Y"))
    pres = docs.select("doc_id", "y", F.explode(F.array_distinct("tokens")).alias("term"))
    g = with_scalars(pres.groupBy("term").agg(F.sum("y").alias("a"), F.count(F.lit(1)).alias("nt")), totals)
    a, nt, ones, n = (F.col(c).cast("double") for c in ("a", "nt", "Y", "N"))  # products of counts outgrow a long
    b = nt - a
    c = ones - a
    d = n - nt - c
    num = n * (a * d - b * c) * (a * d - b * c)
    den = nt * (n - nt) * ones * (n - ones)
    stat = F.when(den > 0, num / den).otherwise(0.0)
    top = g.select("term", stat.alias("statistic")).orderBy(F.desc("statistic"), "term").limit(k)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(F.desc("statistic"), "term")).cast("int").alias("rank"),
                      "term", "statistic")


def length_quality_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 at every distinct length threshold, with ROC and PR areas.

    Positives and negatives are counted per distinct score, turned into running totals over the
    descending scores (range-partitioned, no single-partition window), and the trapezoid areas are
    summed from each point and its predecessor.
    """
    d = table(spark, folder, "documents").where(F.col("n_chars").isNotNull()).select("doc_id", "n_chars")
    lab = table(spark, folder, "labels").where(F.col("quality").isNotNull()).select("doc_id", "quality")
    j = d.join(lab, "doc_id")
    per = j.groupBy(F.col("n_chars").cast("double").alias("threshold")).agg(
        F.count(F.when(F.col("quality") == 1, 1)).alias("p"), F.count(F.when(F.col("quality") != 1, 1)).alias("q"))
    cum = running_totals(per, ["threshold"], ["p", "q"], ascending=False)
    tot = j.agg(F.count(F.when(F.col("quality") == 1, 1)).alias("_pos"), F.count(F.when(F.col("quality") != 1, 1)).alias("_neg"))
    c = with_scalars(cum, tot)
    tp, fp = F.col("cum_p"), F.col("cum_q")
    ptp, pfp = tp - F.col("p"), fp - F.col("q")
    prec = tp / (tp + fp)
    prev_prec = F.when(ptp + pfp > 0, ptp / (ptp + pfp)).otherwise(prec)
    rec = F.when(F.col("_pos") > 0, tp / F.col("_pos")).otherwise(0.0)
    prev_rec = F.when(F.col("_pos") > 0, ptp / F.col("_pos")).otherwise(0.0)
    tpr, ptpr = rec, prev_rec
    fpr = F.when(F.col("_neg") > 0, fp / F.col("_neg")).otherwise(0.0)
    pfpr = F.when(F.col("_neg") > 0, pfp / F.col("_neg")).otherwise(0.0)
    pts = c.select("threshold", tp.alias("tp"), fp.alias("fp"), prec.alias("precision"), rec.alias("recall"),
                   F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0).alias("f1"),
                   ((fpr - pfpr) * (tpr + ptpr) / 2).alias("_roc"), ((rec - prev_rec) * (prec + prev_prec) / 2).alias("_pr"))
    areas = pts.agg(F.sum("_roc").alias("auc_roc"), F.sum("_pr").alias("auc_pr"))
    return with_scalars(pts.drop("_roc", "_pr"), areas)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    curve = length_quality_curve(spark, folder)
    return curve.orderBy(F.desc("f1"), F.desc("threshold")).limit(1).select("threshold", "precision", "recall", "f1")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Two-fold grid search over hashed-feature sizes and regularization of the quality pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import HashingTF, RegexTokenizer
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    docs = labelled_docs(spark, folder, "quality").select("doc_id", "text", F.col("quality").cast("double").alias("label"))
    tf = HashingTF(inputCol="words", outputCol="features")
    lr = LogisticRegression(maxIter=10)
    pipe = Pipeline(stages=[RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+"), tf, lr])
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [1 << 10, 1 << 14]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                        numFolds=2, seed=3, parallelism=2)
    model = cv.fit(docs)
    rows = [(int(pm[tf.numFeatures]), float(pm[lr.regParam]), float(m), bool(m == max(model.avgMetrics)))
            for pm, m in zip(grid, model.avgMetrics)]
    return spark.createDataFrame(rows, "num_features int, reg_param double, mean_auc double, best boolean")


SELECT_TOXIC_TERMS_SQL = """
WITH d AS (SELECT d.doc_id, l.toxic AS y, list_distinct(list_filter(regexp_split_to_array(lower(d.text), '\\s+'), lambda x: x <> '')) AS toks
           FROM documents d JOIN labels l USING (doc_id) WHERE d.text IS NOT NULL AND l.toxic IS NOT NULL),
t AS (SELECT count(*) AS N, sum(y) AS Y FROM d),
p AS (SELECT unnest(toks) AS term, y FROM d),
g AS (SELECT term, sum(y) AS a, count(*) AS nt FROM p GROUP BY 1),
s AS (SELECT term, CASE WHEN nt * (N - nt) * Y * (N - Y) > 0
        THEN N * (a * (N - nt - Y + a) - (nt - a) * (Y - a)) ^ 2 / (nt * (N - nt) * Y * (N - Y)) ELSE 0.0 END AS statistic FROM g, t)
SELECT CAST(row_number() OVER (ORDER BY statistic DESC, term) AS INTEGER) AS rank, term, statistic
FROM s ORDER BY statistic DESC, term LIMIT 50
"""

LENGTH_QUALITY_CURVE_SQL = """
WITH j AS (SELECT CAST(d.n_chars AS DOUBLE) AS s, l.quality AS q FROM documents d JOIN labels l USING (doc_id)
           WHERE d.n_chars IS NOT NULL AND l.quality IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE q = 1) AS npos, count(*) FILTER (WHERE q <> 1) AS nneg FROM j),
g AS (SELECT s, count(*) FILTER (WHERE q = 1) AS p, count(*) FILTER (WHERE q <> 1) AS n FROM j GROUP BY s),
c AS (SELECT s, p, n, sum(p) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS fp FROM g),
m AS (SELECT s, tp, fp, tp - p AS ptp, fp - n AS pfp, tp / (tp + fp) AS prec, tp / npos AS rec, fp / nneg AS fpr,
             (tp - p) / npos AS prec_rec, (fp - n) / nneg AS pfpr FROM c, t),
r AS (SELECT *, CASE WHEN ptp + pfp > 0 THEN ptp / (ptp + pfp) ELSE prec END AS pprec FROM m)
SELECT s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1,
       sum((fpr - pfpr) * (rec + prec_rec) / 2) OVER () AS auc_roc,
       sum((rec - prec_rec) * (prec + pprec) / 2) OVER () AS auc_pr
FROM r
"""

BEST_F1_THRESHOLD_SQL = "SELECT threshold, precision, recall, f1 FROM (" + LENGTH_QUALITY_CURVE_SQL + ") ORDER BY f1 DESC, threshold DESC LIMIT 1"

NAIVE_BAYES_TOXIC_SQL = """
WITH d AS (SELECT d.doc_id, l.toxic AS c, list_filter(regexp_split_to_array(lower(d.text), '\\s+'), lambda x: x <> '') AS toks
           FROM documents d JOIN labels l USING (doc_id) WHERE d.text IS NOT NULL AND l.toxic IS NOT NULL),
dt AS (SELECT doc_id, c, t, count(*) AS k FROM (SELECT doc_id, c, unnest(toks) AS t FROM d) GROUP BY ALL),
tc AS (SELECT t, sum(CASE WHEN c = 0 THEN k ELSE 0 END) AS n0, sum(CASE WHEN c = 1 THEN k ELSE 0 END) AS n1 FROM dt GROUP BY t),
st AS (SELECT (SELECT count(*) FROM d) AS docs, (SELECT count(*) FROM d WHERE c = 0) AS d0, (SELECT count(*) FROM d WHERE c = 1) AS d1,
              count(*) AS V, sum(n0) AS T0, sum(n1) AS T1 FROM tc),
th AS (SELECT t, ln((n0 + 1) / (T0 + V)) AS lt0, ln((n1 + 1) / (T1 + V)) AS lt1 FROM tc, st),
s AS (SELECT doc_id, sum(k * lt0) AS s0, sum(k * lt1) AS s1 FROM dt JOIN th USING (t) GROUP BY 1),
f AS (SELECT d.doc_id, ln((d0 + 1.0) / (docs + 2)) + coalesce(s0, 0) AS score_0, ln((d1 + 1.0) / (docs + 2)) + coalesce(s1, 0) AS score_1
      FROM d LEFT JOIN s USING (doc_id), st)
SELECT doc_id, score_0, score_1, CASE WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction FROM f
"""


def toxicity_lexicon(spark: SparkSession, folder: str, min_docs: int = 3) -> DataFrame:
    """A word lexicon learned from labelled documents: smoothed log-odds of a token appearing in
    non-toxic rather than toxic text (positive = benign).  Tokens in fewer than ``min_docs`` documents
    are left out."""
    docs = labelled_docs(spark, folder, "toxic").select(F.col("toxic").cast("int").alias("y"),
                                                       F.array_distinct("tokens").alias("t"))
    pres = docs.select("y", F.explode("t").alias("word")).groupBy("word").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("tox"), F.count(F.when(F.col("y") == 0, 1)).alias("ok"))
    n = docs.agg(F.count(F.when(F.col("y") == 1, 1)).alias("T"), F.count(F.when(F.col("y") == 0, 1)).alias("O"))
    j = with_scalars(pres.where(F.col("tox") + F.col("ok") >= min_docs), n)
    score = F.log((F.col("ok") + 1) / (F.col("O") + 2)) - F.log((F.col("tox") + 1) / (F.col("T") + 2))
    return j.select("word", score.alias("score"))


def quality_text_features(docs: DataFrame) -> DataFrame:
    """Small numeric text features for streaming models: log length, mean token length, share of
    upper-case letters and share of punctuation."""
    t = F.col("text")
    n = F.greatest(F.length(t), F.lit(1))
    toks = tx.whitespace_tokens(t)
    return docs.select(
        "*",
        F.log1p(F.length(t).cast("double")).alias("f_log_len"),
        (F.length(F.regexp_replace(t, r"\s+", "")) / F.greatest(F.size(toks), F.lit(1))).alias("f_token_len"),
        (F.length(F.regexp_replace(t, r"[^\p{Lu}]", "")) / n).alias("f_upper"),
        (F.length(F.regexp_replace(t, r"[^\p{P}]", "")) / n).alias("f_punct"),
    )


QUALITY_TEXT_FEATURES = ["f_log_len", "f_token_len", "f_upper", "f_punct"]
