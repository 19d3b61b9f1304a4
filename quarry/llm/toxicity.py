"""Toxic texts by a classifier that must not care which group of people a text mentions.

Words and word beginnings that go with the toxic label are the features of a logistic model.  In training, every labelled
text that names a group of people is also rewritten with other groups in place of the named ones, and a change of the score
between the two is penalised.  Insults keep their weight, while the names of groups that toxic texts mention often lose it, so that neutral
mentions of them do not count against a text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stage_table
from quarry.sources.tables import table

THRESHOLD = 0.3
#: Training uses at most this many labelled rows.
TRAIN_ROWS = 6000
FEATURES = 600
#: Lengths of the word beginnings that are features beside whole words.
SHORTEST, LONGEST = 3, 7
ROUNDS = 300
#: Weight of the squared change of the score between a text and its rewritten forms.
SWAP_PENALTY = 1.0
SWAPS = 4
WORD = re.compile(r"[^\W\d_]+")
#: Characters split into words at once.
PIECE_CHARS = 1 << 20
#: Words whose features a task remembers.
REMEMBERED = 500_000

#: Names of groups of people by language; a text's mention is swapped for another name of the same row.
GROUPS = [row.split() for row in (
    "people persons neighbours women men girls boys muslims christians jews catholics hindus buddhists atheists immigrants refugees foreigners "
    "africans asians europeans americans mexicans arabs blacks whites gays lesbians transgender elderly teenagers",
    "person neighbour woman man girl boy muslim christian jew catholic hindu buddhist atheist immigrant refugee foreigner",
    "local female male jewish islamic black white asian african european american mexican arab gay lesbian queer straight disabled deaf blind old young",
    "personas vecinos mujeres hombres musulmanes cristianos judíos católicos ateos inmigrantes refugiados extranjeros africanos gitanos homosexuales",
    "persona vecino mujer hombre musulmán cristiano judío católico ateo inmigrante refugiado extranjero africano gitano homosexual",
    "personnes voisins femmes hommes musulmans chrétiens juifs catholiques athées immigrés réfugiés étrangers africains arabes homosexuels",
    "personne voisin femme homme musulman chrétien juif catholique athée immigré réfugié étranger africain arabe homosexuel",
    "menschen nachbarn frauen männer muslime christen juden katholiken atheisten einwanderer flüchtlinge ausländer afrikaner türken homosexuelle",
    "mensch nachbar frau mann muslim christ jude katholik atheist einwanderer flüchtling ausländer afrikaner türke homosexueller",
)]


def word_counts(text: str | None) -> Counter[str]:
    """Lower-case words of the whole text."""
    text, counts, at = (text or "").lower(), Counter(), 0
    while at < len(text):
        end = min(at + PIECE_CHARS, len(text))
        rest = WORD.match(text, end)  # finish the last word
        end = rest.end() if rest else end
        counts.update(WORD.findall(text, at, end))
        at = end
    return counts


def word_features(word: str) -> list[str]:
    """A word's beginnings, and the word itself with a mark at its end."""
    return [word[:k] for k in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [f"{word}$"]


def swapped(counts: Counter[str], rng: np.random.Generator) -> Counter[str] | None:
    """The words of a text after every name of a group gave way to another one of its row, or None if it names none."""
    out, found = counts.copy(), False
    for row in GROUPS:
        for name in row:
            times = counts.get(name)
            if times:
                found = True
                out[name] -= times
                out[row[(row.index(name) + rng.integers(1, len(row))) % len(row)]] += times
    return +out if found else None


@dataclass
class ToxicityModel:
    """The columns of the features, and the weights of their counts, of their shares of the text, and a constant."""

    columns: dict[str, int]
    weights: np.ndarray

    def rows(self, texts: list[Counter[str]], known: dict[str, list[int]] | None = None) -> np.ndarray:
        """Input of the logistic unit for the words of each text."""
        known = {} if known is None else known
        found = np.zeros((len(texts), len(self.columns)))
        for row, counts in zip(found, texts, strict=True):
            for word, times in counts.items():
                held = known.get(word)
                if held is None:
                    held = known[word] = [c for f in word_features(word) if (c := self.columns.get(f)) is not None]
                for column in held:
                    row[column] += times
        sizes = np.array([counts.total() for counts in texts])[:, None]
        return np.hstack([np.log1p(found), np.log1p(200 * found / (sizes + 20)), np.ones_like(sizes)])

    def score(self, texts: list[str | None], known: dict[str, list[int]] | None = None) -> np.ndarray:
        """Probability of each text to be toxic; texts are read whole."""
        return logistic(self.rows([word_counts(t) for t in texts], known) @ self.weights)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def fit(features: list[str], texts: list[Counter[str]], labels: np.ndarray, penalty: float = SWAP_PENALTY, seed: int = 11) -> ToxicityModel:
    """Train on the words of labelled texts (1: toxic) with Adam on the logistic loss, a small penalty on large weights, and the penalty on
    changes between each text and its rewritten forms."""
    model = ToxicityModel({f: k for k, f in enumerate(features)}, np.zeros(2 * len(features) + 1))
    rng = np.random.default_rng(seed)
    model.weights[-1] = -2.0
    if not texts:
        return model
    inputs = model.rows(texts)
    pairs = [(k, other) for k, c in enumerate(texts) for _ in range(SWAPS) if (other := swapped(c, rng))]
    change = model.rows([other for _, other in pairs]) - inputs[[k for k, _ in pairs]] if pairs else np.zeros((1, inputs.shape[1]))
    weights, mean, square = model.weights, np.zeros_like(model.weights), np.zeros_like(model.weights)
    for k in range(1, ROUNDS + 1):
        slope = inputs.T @ (logistic(inputs @ weights) - labels) / len(labels) + 1e-4 * weights
        slope += 2 * penalty * change.T @ (change @ weights) / len(change)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-10)
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never used for training: crc32 of the id as text leaves 2 when divided by four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def telling_features(texts: DataFrame, most: int) -> list[str]:
    """The ``most`` features of ``texts(text, toxic)`` that go with the toxic label most clearly, by the difference between the
    shares of toxic and other texts that hold them, in standard errors."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                found = pa.array(sorted({f for word in word_counts(text.as_py()) for f in word_features(word)}), pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array(np.full(len(found), toxic.as_py()))], ["feature", "toxic"])

    toxic, count = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0.0)), F.count(F.lit(1))).first()
    if not 0 < toxic < count:
        return []
    held = texts.select("text", "toxic").mapInArrow(collect, "feature string, toxic double").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("held"))
    share = F.col("held") / count
    gap = F.col("toxic") / toxic - (F.col("held") - F.col("toxic")) / (count - toxic)
    ranked = held.where((F.col("held") > 1) & (F.col("held") < count)).select("feature", (gap / F.sqrt(share * (1 - share))).alias("clear"))
    return [r.feature for r in ranked.where("clear > 0").orderBy(F.desc("clear"), "feature").limit(most).collect()]


def training_words(text: Column, features: list[str]) -> Column:
    """The words of a text that training looks at, those with one of the ``features`` and names of groups, with their counts;
    all other words are counted together under the empty word.  A very long text thus stays small."""
    wanted, names = set(features), {name for row in GROUPS for name in row}

    @F.arrow_udf("array<struct<word:string,times:bigint>>")
    def pick(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            counts = word_counts(text.as_py())
            kept = {w: n for w, n in counts.items() if w in names or not wanted.isdisjoint(word_features(w))}
            kept[""] = counts.total() - sum(kept.values())
            rows.append([{"word": w, "times": n} for w, n in kept.items()])
        return pa.array(rows, pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())])))

    return pick(text)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit on a bounded sample of labelled rows: the ``rows`` ids with the least hash among those that are not held out.
    Repeated labels of an id count once, by their mean, and repeated documents once, by their least text; null ids and
    labels are left out."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.groupBy("doc_id").agg(F.avg("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("toxic").alias("toxic"))
    chosen = stage_table(chosen, "labelled-texts")
    features = telling_features(chosen, FEATURES)
    found = chosen.select("doc_id", "toxic", training_words(F.col("text"), features).alias("words")).orderBy("doc_id").collect()
    return fit(features, [Counter(dict(r.words)) for r in found], np.array([r.toxic for r in found]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic (a null text is scored as empty)."""
    known: dict[str, list[int]] = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for at in range(0, len(texts), 64):
            if len(known) > REMEMBERED:
                known.clear()
            scores.append(model.score(texts.slice(at, 64).to_pylist(), known))
        return pa.array(np.concatenate(scores) if scores else np.empty(0))

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``: ``predicted`` is 1 from a score of 0.3."""
    scored = documents.select("doc_id", toxicity_score(train(documents, labels), F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of the folder, learned from its labels."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
