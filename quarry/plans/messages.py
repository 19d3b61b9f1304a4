"""Batch jobs over the message stream table: word counts, bigrams and the vowel-word top list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators import text as ops
from quarry.sources.tables import table


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of tokens split at single spaces; empty tokens count as the word ''."""
    lines = table(spark, folder, "message_lines").where(F.col("text").isNotNull())
    return ops.token_counts(lines, tx.space_tokens(F.col("text")), "word")


def top_vowel_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k token occurrences with the most lower-case ASCII vowels (ties: greater token first)."""
    lines = table(spark, folder, "message_lines").where(F.col("text").isNotNull())
    words = lines.select(F.explode(tx.space_tokens(F.col("text"))).alias("word"))
    scored = words.select("word", F.regexp_count("word", F.lit("[aeiou]")).cast("int").alias("n_vowels"))
    top = scored.orderBy(F.desc("n_vowels"), F.desc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_vowels"), F.desc("word"))).alias("rank"),
        "word", "n_vowels",
    )


def message_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of consecutive lower-cased token pairs within a line."""
    lines = table(spark, folder, "message_lines").where(F.col("text").isNotNull())
    return ops.token_counts(lines, ops.bigrams(tx.whitespace_tokens(F.col("text"))), "bigram")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM message_lines WHERE text IS NOT NULL)
GROUP BY word
"""

TOP_VOWEL_WORDS_SQL = """
WITH w AS (SELECT unnest(string_split(text, ' ')) AS word FROM message_lines WHERE text IS NOT NULL),
s AS (SELECT word, CAST(length(word) - length(regexp_replace(word, '[aeiou]', '', 'g')) AS INTEGER) AS n_vowels FROM w)
SELECT CAST(row_number() OVER (ORDER BY n_vowels DESC, word DESC) AS INTEGER) AS rank, word, n_vowels
FROM s ORDER BY n_vowels DESC, word DESC LIMIT 10
"""

MESSAGE_BIGRAMS_SQL = """
WITH t AS (SELECT line_id, list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda x: x <> '') AS toks
           FROM message_lines WHERE text IS NOT NULL),
b AS (SELECT toks[i] || ' ' || toks[i + 1] AS bigram FROM t, range(1, len(toks)) r(i))
SELECT bigram, count(*) AS count FROM b GROUP BY bigram
"""


def word_vectors(spark: SparkSession, folder: str, size: int = 50, min_count: int = 5, neighbours: int = 5) -> DataFrame:
    """Word2Vec over the message lines: the nearest words of every word of the vocabulary, by cosine, ties by word.

    The learned model holds one vector per word and fits the driver by construction; it is sent to the tasks, which
    compare their words with all others in blocks.
    """
    import numpy as np
    import pandas as pd
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    lines = table(spark, folder, "message_lines").where(F.col("text").isNotNull()).select(
        tx.whitespace_tokens(F.col("text")).alias("tokens"))
    model = Word2Vec(vectorSize=size, minCount=min_count, inputCol="tokens", outputCol="v", seed=1, maxIter=1).fit(lines)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("x"))
    learned = sorted(vectors.collect())
    words = np.array([r["word"] for r in learned], dtype=object)
    unit = np.array([r["x"] for r in learned]).reshape(len(learned), size)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    place = {w: k for k, w in enumerate(words)}

    def nearest(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = np.array([place[w] for w in batch["word"].iloc[at: at + 256]])
                cosine = unit[rows] @ unit.T
                cosine[np.arange(len(rows)), rows] = -np.inf
                best = np.argsort(-cosine, axis=1, kind="stable")[:, : min(neighbours, len(words) - 1)]
                ranks = np.tile(np.arange(1, best.shape[1] + 1), len(rows))
                yield pd.DataFrame({"word": np.repeat(words[rows], best.shape[1]), "rank": ranks, "neighbour": words[best.ravel()],
                                    "similarity": np.take_along_axis(cosine, best, axis=1).ravel()})

    return vectors.select("word").mapInPandas(nearest, "word string, rank int, neighbour string, similarity double")

