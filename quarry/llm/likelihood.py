"""Document likelihood from subword lattices and corpus word counts.

A word's lattice holds every way to segment it into pieces of an existing subword vocabulary.  The log-space forward
recursion sums the weight of all segmentations, so spelling variants and unseen words get their full
marginal probability.  Words seen in training also have an arc of their own: the word's probability is
``(c + T * lattice) / (N + T)`` with its count ``c``, ``N`` training tokens and ``T`` distinct ones, plus one.
The vocabulary is taken as it is; its order gives the first piece weights, and one pass of expected counts
over the distinct training words fits them to the corpus.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stage_table
from quarry.sources.tables import table

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
START = "▁"
PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Weight kept for all bytes together.
BYTE_WEIGHT = 1e-3
#: The end of a text is a token; no word is empty, so the empty string stands for it.
END = b""
#: Words looked up inside the tasks, most frequent first; all others are joined.  Bounds what tasks are sent.
FREQUENT = 500_000
#: Words are handled together up to this many characters; longer ones on their own.
LONG_WORD = 256
#: Distinct words counted in a task before they are passed on.
COUNTED = 300_000
SUMS = pa.schema([("row", pa.struct([("row", pa.int64()), ("doc_id", pa.int64())])), ("key", pa.int64()), ("n_tokens", pa.int64()),
                  ("known", pa.float64()), ("base", pa.float64()), ("score", pa.float64())])


class PieceLattice:
    """Segmentations of words into weighted pieces; characters outside the vocabulary are spelled in bytes.

    Words of one length are handled together, position by position, as NumPy columns.
    """

    def __init__(self, weights: dict[str, float]):
        self.pieces = sorted(weights, key=lambda p: int(piece_hash(p)))
        self.hashes = np.array([piece_hash(p) for p in self.pieces], dtype=np.uint64)
        values = np.array([weights[p] for p in self.pieces])
        total = values.sum() + BYTE_WEIGHT
        self.logs = np.append(np.log(values / total), -np.inf)
        self.longest = max(map(len, weights), default=1)
        self.byte = math.log(BYTE_WEIGHT / 256 / total)

    def arcs(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Arcs of equally long words by start and end: piece number and log weight for each word."""
        size = len(letters)
        spelled = self.byte * (1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))
        for i in range(size):
            code = np.zeros(letters.shape[1], dtype=np.uint64)
            for j in range(i + 1, min(size, i + self.longest) + 1):
                code = (code + letters[j - 1] + np.uint64(1)) * PRIME
                place = np.minimum(np.searchsorted(self.hashes, code), len(self.hashes) - 1)
                place = np.where(self.hashes[place] == code, place, len(self.hashes))
                log = self.logs[place]
                if j == i + 1:
                    log = np.where(place < len(self.hashes), log, spelled[i])
                yield i, j, place, log

    def forward(self, letters: np.ndarray) -> np.ndarray:
        """Log weight of all segmentations of each prefix (rows) of each word (columns)."""
        alpha = np.full((len(letters) + 1, letters.shape[1]), -np.inf)
        alpha[0] = 0
        for i, j, _, log in self.arcs(letters):
            np.logaddexp(alpha[j], alpha[i] + log, out=alpha[j])
        return alpha

    def long_word(self, word: str, block: int = 1 << 16) -> float:
        """Log weight of all segmentations of one very long word.  Only the arcs that exist are followed, found for ``block``
        starts at a time, so time and memory grow in proportion to the word."""
        letters = np.frombuffer(f"{START}{word}".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        spelled = self.byte * (1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))
        reached = [0.0] + [-math.inf] * (self.longest + 1)  # log weights of the prefixes ahead, by length modulo the list's size
        ring = len(reached)
        for at in range(0, len(letters), block):
            starts = np.arange(at, min(at + block, len(letters)))
            code, found = np.zeros(len(starts), dtype=np.uint64), []
            for size in range(1, self.longest + 1):
                starts = starts[starts + size <= len(letters)]
                code = (code[: len(starts)] + letters[starts + size - 1] + np.uint64(1)) * PRIME
                place = np.minimum(np.searchsorted(self.hashes, code), len(self.hashes) - 1)
                log = np.where(self.hashes[place] == code, self.logs[place], spelled[starts] if size == 1 else -np.inf)
                held = np.flatnonzero(log > -np.inf)
                found.append((starts[held], np.full(len(held), size), log[held]))
            begin, size, log = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((size, begin))
            last = at
            for i, k, weight in zip(begin[order].tolist(), size[order].tolist(), log[order].tolist(), strict=True):
                if i != last:
                    reached[last % ring], last = -math.inf, i
                low, high = sorted((reached[i % ring] + weight, reached[(i + k) % ring]))
                reached[(i + k) % ring] = high + math.log1p(math.exp(low - high))
            reached[last % ring] = -math.inf
        return reached[len(letters) % ring]

    def log10(self, words: list[str]) -> np.ndarray:
        """Marginal log10 probability of each word."""
        out = np.empty(len(words))
        usual = np.array([k for k, w in enumerate(words) if len(w) <= LONG_WORD], dtype=np.int64)
        for rows, letters in by_length([words[k] for k in usual]):
            out[usual[rows]] = self.forward(letters)[-1]
        for k in np.setdiff1d(np.arange(len(words)), usual):
            out[k] = self.long_word(words[k])
        return out / math.log(10)

    def expected(self, words: list[str]) -> np.ndarray:
        """Expected number of uses of each piece in all words together, in the order of ``pieces``.  Words longer than
        ``LONG_WORD`` are counted in stretches of that length."""
        uses = np.zeros(len(self.pieces) + 1)
        for _, letters in by_length([w[at: at + LONG_WORD] for w in words for at in range(0, len(w), LONG_WORD)]):
            alpha = self.forward(letters)
            beta = np.full(alpha.shape, -np.inf)
            beta[-1] = 0
            for i, j, place, log in reversed(list(self.arcs(letters))):
                through = log + beta[j]
                np.logaddexp(beta[i], through, out=beta[i])
                np.add.at(uses, place, np.exp(alpha[i] + through - alpha[-1]))
        return uses[:-1]


def piece_hash(piece: str) -> np.uint64:
    """Polynomial hash of the characters, as the lattice forms it for every stretch of a word."""
    code = 0
    for c in piece:
        code = (code + ord(c) + 1) * int(PRIME) % 2**64
    return np.uint64(code)


def by_length(words: list[str], most: int = 4096, letters: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equally long words in groups of at most ``most`` words or about ``letters`` characters: their places, and their code
    points by position (rows) after the mark of a word start."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    starts = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for low, high in zip(starts, np.append(starts, len(order))[1:], strict=True):
        step = max(1, min(most, letters // (int(sizes[order[low]]) + 1)))
        for at in range(low, high, step):
            rows = order[at: min(at + step, high)]
            text = "".join(START + words[r] for r in rows).encode("utf-32-le", "surrogatepass")
            yield rows, np.frombuffer(text, dtype="<u4").reshape(len(rows), -1).T.astype(np.uint64)


def vocabulary_weights(model_file: str | None = None) -> dict[str, float]:
    """Pieces of a sentencepiece model with weights that fall with their place in its scores, without pieces
    that lower-cased words cannot hold.  The default is the 32k model in the folder named by TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scored = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    usable = {p: s for p, s in scored.items() if START not in p[1:] and p.encode().translate(LOWER) == p.encode()}
    return {p: 1 / (10 + k) for k, p in enumerate(sorted(usable, key=lambda p: (-usable[p], p)))}


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, not learned from: crc32 of the id as text leaves 1 when divided by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A-Z lower-cased, and the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(LOWER).split(), END]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, trained, seen``: occurrences in the documents learned from, and in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, other = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            words = list(trained.keys() | other.keys())
            mine = np.array([trained[w] for w in words], dtype=np.int64)
            rest = np.array([other[w] for w in words], dtype=np.int64)
            trained.clear()
            other.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(mine), pa.array(mine + rest)],
                                              ["word", "trained", "seen"])

        for batch in batches:
            for text, out in zip(batch.column(0), batch.column(1), strict=True):
                (other if out.as_py() else trained).update(tokens(text.as_py()))
                if len(trained) + len(other) > COUNTED:
                    yield flush()
        yield flush()

    counted = documents.select("text", held_out(F.col("doc_id")).alias("out")).mapInArrow(
        count, "word binary, trained long, seen long")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))


def fit_pieces(counts: DataFrame, weights: dict[str, float]) -> PieceLattice:
    """Piece weights from their expected uses in the distinct training words (one row per piece comes back)."""
    start = PieceLattice(weights)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(start.pieces))
        for batch in batches:
            uses += start.expected([w.decode("utf-8", "surrogatepass") for w in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array(start.pieces, pa.string()), pa.array(uses)], ["piece", "uses"])

    distinct = counts.where((F.col("trained") > 0) & (F.octet_length("word") > 0)).select("word")
    uses = distinct.mapInArrow(expect, "piece string, uses double").groupBy("piece").agg(F.sum("uses"))
    found = dict(uses.collect())
    return PieceLattice({p: found.get(p, 0.0) + 0.01 for p in weights})


def word_values(counts: DataFrame, lattice: PieceLattice) -> tuple[DataFrame, int]:
    """``key, seen, known, base, score`` for every word (key: its 64-bit hash), and the number of training tokens."""
    total, distinct = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()

    @F.arrow_udf("double")
    def spelled(words: pa.Array) -> pa.Array:
        return pa.array(lattice.log10([w.decode("utf-8", "surrogatepass") for w in words.to_pylist()]))

    counts = counts.withColumn("spelled", spelled("word"))
    base = F.log10((F.col("trained") + 0.5) / (total + 0.5 * (distinct + 1)))
    unseen = F.col("spelled") + math.log10((distinct + 1) / (total + distinct + 1))
    seen = F.log10((F.col("trained") + (distinct + 1) * F.pow(F.lit(10.0), "spelled")) / (total + distinct + 1))
    values = counts.select(
        F.xxhash64("word").alias("key"), "seen", (F.col("trained") > 0).cast("double").alias("known"), base.alias("base"),
        F.when(F.col("trained") > 0, seen).otherwise(unseen).alias("score"))
    return stage_table(values, "word-values"), total


def common_words(values: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split ``values`` at a power of two of the occurrences, so that at most ``most`` words are common."""
    sizes = sorted(values.groupBy(F.floor(F.log2("seen")).alias("power")).count().collect(), reverse=True)
    least, held = 62, 0
    for power, n in sizes:
        held += n
        if held > most:
            break
        least = power
    return values.where(F.col("seen") >= 1 << least), values.where(F.col("seen") < 1 << least)


def text_rows(documents: DataFrame, common: DataFrame) -> DataFrame:
    """For each text a row with its number of tokens and the sums over ``common`` words, and for each other word a row with
    its hash as ``key`` and no tokens.  The key of the sums is the number of the text, which spreads them over all tasks
    of a join."""
    known = common.orderBy("key").select("key", "known", "base", "score").toArrow()
    keys, *columns = (c.to_numpy() for c in known.columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of a batch of texts."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [tokens(t) for t in part.column("text").to_pylist()]
                sizes = np.array([len(t) for t in texts])
                hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for t in texts for w in t), np.uint64, int(sizes.sum()))
                hashes = hashes.view(np.int64)
                place = np.searchsorted(keys, hashes)
                found = np.zeros(len(hashes), dtype=bool)
                inside = place < len(keys)
                found[inside] = keys[place[inside]] == hashes[inside]
                text = np.repeat(np.arange(len(texts)), sizes)
                sums = [np.bincount(text[found], c[place[found]], len(texts)).astype(float) for c in columns]
                ids = part.column("row")
                yield pa.RecordBatch.from_arrays(
                    [ids, ids.field("row"), pa.array(sizes), *map(pa.array, sums)], SUMS.names)
                others = ids.take(pa.array(text[~found]))
                zeros = np.zeros(len(others))
                yield pa.RecordBatch.from_arrays(
                    [others, pa.array(hashes[~found]), pa.array(zeros.astype(np.int64)), *[pa.array(zeros)] * 3], SUMS.names)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.select(F.struct("row", "doc_id").alias("row"), "text").mapInArrow(
        add_up, "row struct<row:bigint,doc_id:bigint>, key long, n_tokens long, known double, base double, score double")


def score_documents(documents: DataFrame, model_file: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is the log10 likelihood under smoothed word frequencies, ``score`` the log10 probability
    under the lattice model.  Null and empty texts consist of the end token.  Words are joined by a
    64-bit hash.
    """
    counts = stage_table(word_counts(documents), "words")
    values, total = word_values(counts, fit_pieces(counts, vocabulary_weights(model_file)))
    common, rare = common_words(values, frequent)
    parts = text_rows(documents, common)
    rare = rare.select("key", *[F.col(c).alias(f"rare_{c}") for c in ("known", "base", "score")])
    sums = [F.sum(F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))).alias(c) for c in ("known", "base", "score")]
    joined = parts.join(rare, (parts["key"] == rare["key"]) & (parts["n_tokens"] == 0), "left")
    scored = joined.groupBy("row").agg(F.sum("n_tokens").alias("n_tokens"), *sums)
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "n_tokens", F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document of the folder."""
    return score_documents(table(spark, folder, "documents"))
