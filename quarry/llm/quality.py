"""Document quality by a small convolutional network over the bytes of the text, in NumPy.

Filters of ``WIDTH`` bytes slide over the whole text.  Their responses are max-pooled in overlapping chunks
(each chunk is two neighbouring halves of ``HALF`` bytes, so chunks overlap by half), the mean over all
chunks gives one value per filter, and a logistic unit turns these into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

WIDTH = 6
FILTERS = 16
HALF = 64
THRESHOLD = 0.3
#: Training uses at most this many labelled rows, of texts no longer than TRAIN_BYTES.
TRAIN_ROWS = 4000
TRAIN_BYTES = 20_000
#: Passes over the sample; small samples are passed more often, to make at least STEPS steps of 64 texts.
EPOCHS, STEPS = 10, 400
#: Halves convolved at once: the working set stays in the processor's cache and long texts need no more memory.
BLOCK = 256


@dataclass
class ByteNetwork:
    """Filter weights ``taps[offset, byte, filter]`` (byte 0 is padding and weighs nothing), and the output unit."""

    taps: np.ndarray
    out: np.ndarray
    bias: float

    def halves(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each run of ``HALF`` positions."""
        last = np.zeros(len(data) // HALF, dtype=bool)
        last[np.cumsum(sizes) - 1] = True
        found = np.empty((len(data) // HALF, FILTERS), dtype=np.float32)
        data = np.concatenate((data, np.zeros(WIDTH, dtype=np.uint8)))
        for at in range(0, len(found), BLOCK):
            first, n = at * HALF, min(BLOCK, len(found) - at) * HALF
            total = self.taps[0].take(data[first: first + n], axis=0)
            for k in range(1, WIDTH):
                total += self.taps[k].take(data[first + k: first + k + n], axis=0)
            total = total.reshape(-1, HALF, FILTERS)
            total[last[at: at + BLOCK], 1 - WIDTH:] = 0  # would reach into the next text
            found[at: at + BLOCK] = total.max(axis=1)
        return np.maximum(found, 0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text; texts are read whole."""
        scores = np.empty(len(texts))
        for at in range(0, len(texts), 64):
            data, sizes = padded(texts[at: at + 64])
            pooled, _ = pool(self.halves(data, sizes), sizes)
            scores[at: at + 64] = 1 / (1 + np.exp(-(pooled @ self.out + self.bias)))
        return scores


def padded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each filled with zeros to whole halves, and the number of halves of each."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([(len(p) + WIDTH - 2) // HALF + 1 for p in parts])
    return np.frombuffer(b"".join(p.ljust(n * HALF, b"\0") for p, n in zip(parts, sizes, strict=True)), dtype=np.uint8), sizes


def pool(halves: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean over the chunks of each text, and for each chunk and filter the half its maximum lies in.
    A text of a single half is one chunk; the last half of a longer text closes the chunk before it."""
    ends = np.cumsum(sizes)
    after = np.arange(1, len(halves) + 1)
    after[ends - 1] -= 1
    pick = np.where(halves[after] > halves, after[:, None], np.arange(len(halves))[:, None])
    chunks = np.take_along_axis(halves, pick, axis=0)
    weight = np.repeat(1 / np.maximum(sizes - 1, 1), sizes)
    weight[(ends - 1)[sizes > 1]] = 0
    return np.add.reduceat(chunks * weight[:, None], ends - sizes, axis=0), pick


def fit(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Train on labelled texts (1: good) with Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.3, FILTERS), 0.0)
    net.taps[:, 0] = 0
    if not len(texts):
        return net
    state = [[np.zeros_like(net.taps), np.zeros_like(net.taps)], [np.zeros(FILTERS + 1), np.zeros(FILTERS + 1)]]
    step, offsets = 0, np.arange(WIDTH)
    for _ in range(max(epochs, -(-STEPS // -(-len(texts) // 64)))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at: at + 64]
            data, sizes = padded([texts[i] for i in rows])
            data = np.concatenate((data, np.zeros(WIDTH, dtype=np.uint8)))
            total = sum(net.taps[k].take(data[k: len(data) - WIDTH + k], axis=0) for k in range(WIDTH))
            responses = total.reshape(-1, HALF, FILTERS)
            responses[np.cumsum(sizes) - 1, 1 - WIDTH:] = 0
            where = responses.argmax(axis=1)
            halves = np.maximum(np.take_along_axis(responses, where[:, None], axis=1)[:, 0], 0)
            pooled, pick = pool(halves, sizes)
            error = (1 / (1 + np.exp(-(pooled @ net.out + net.bias))) - labels[rows]) / len(rows)
            # back to the byte positions that gave each chunk its maximum
            share = np.repeat(error / np.maximum(sizes - 1, 1), sizes)
            share[(np.cumsum(sizes) - 1)[sizes > 1]] = 0
            upstream = share[:, None] * net.out
            chosen = np.take_along_axis(halves, pick, axis=0) > 0
            positions = pick * HALF + np.take_along_axis(where, pick, axis=0)
            grad = np.zeros_like(net.taps)
            filters = np.broadcast_to(np.arange(FILTERS), positions.shape)[chosen]
            seen = data[positions[chosen][:, None] + offsets]
            np.add.at(grad, (offsets[None, :], seen, filters[:, None]), upstream[chosen][:, None].astype(np.float32))
            grad[:, 0] = 0
            grads = [grad + 1e-5 * net.taps, np.append(pooled.T @ error, error.sum()) + 1e-5 * np.append(net.out, 0)]
            step += 1
            moves = []
            for (mean, square), g in zip(state, grads, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                moves.append(0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
            net.taps -= moves[0]
            net.out -= moves[1][:-1]
            net.bias -= moves[1][-1]
    return net


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used for training: crc32 of the id as text is a multiple of five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ByteNetwork:
    """Fit on a bounded sample of labelled rows: the ``rows`` ids with the least hash among those that are
    not held out.  Repeated labels of an id count once, by their mean, and repeated documents once, by their least
    text; null ids and labels are left out."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.groupBy("doc_id").agg(F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").where(F.octet_length("text") <= TRAIN_BYTES)
    chosen = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))
    found = sorted(chosen.collect())
    return fit([r.text for r in found], np.array([r.quality for r in found]))


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Probability that a text is of good quality (a null text is scored as empty)."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.score(texts.to_pylist()))

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``: ``predicted`` is 1 from a score of 0.3."""
    scored = documents.select("doc_id", quality_score(train(documents, labels), F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` with a score of at least 0.3, with their columns unchanged."""
    return documents.where(quality_score(train(documents, labels), documents["text"]) >= THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of the folder, learned from its labels."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
