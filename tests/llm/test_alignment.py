"""Shared token groups against a direct construction from the two tokenizers."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def byte_table():
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def groups_directly(text, tokenizers):
    """Groups of one text as two lists of ids each, by comparing all byte offsets."""
    byte_level, model = tokenizers
    letters = byte_table()
    a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = model.encode(text) if text else []
    a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes))
    out, low = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        out.append(([i for i, e in zip(a, a_ends, strict=True) if low < e <= end], [i for i, e in zip(b, b_ends, strict=True) if low < e <= end]))
        low = end
    return out


def test_equals_direct_construction(spark, tokenizers):
    rng = random.Random(4)
    words = ["running", "Straße", "naïve", "<|endoftext|>", "2024", "antidisestablishmentarianism", "🙂", "naoh", "x", "\n\n", "   ", "tab\t", "日本語"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "▁ is not a space", "</s>", "abc" * 3000, texts[0], "a b", "\x00"]
    docs = spark.createDataFrame([(None if k == 7 else k // 2, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    expected, held, most = [], Counter(), Counter()
    for text in texts:
        found = groups_directly(text or "", tokenizers)
        links = Counter((x, y) for a, b in found for x in a for y in b)
        held.update(links.keys())
        expected.append((found, links))
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    wanted = []
    for k, (found, links) in enumerate(expected):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        wanted.append((None if k == 7 else k // 2, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links.values()),
                       sum(n for (a, b), n in links.items() if held[a, b] == most[a]), sum(n * held[p] for p, n in links.items()),
                       hashlib.sha256(written.encode()).hexdigest() if found else ""))
    for frequent in (alignment.FREQUENT, 20):
        got = alignment.align_tokens(docs.repartition(3), frequent=frequent).collect()
        assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_shared_groups_of_shifted_lists():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = rng.integers(2, 300)
        a, b = (np.append(np.flatnonzero(rng.random(size) < rng.choice([0.2, 0.9])), size) for _ in range(2))
        odd = alignment.shared_groups(a, b)
        ends = [(a[x - 1], b[y - 1]) for _, x, _, y in odd.tolist()]
        assert all(x == y for x, y in ends)
        inner = set(range(len(a))) - {i for x, y, _, _ in odd.tolist() for i in range(x, y)}
        assert {int(a[i]) for i in inner} | {int(x) for x, _ in ends} == set(a.tolist()) & set(b.tolist())


def test_very_long_texts(spark):
    """Texts made up for the test: one kind of character without a break."""
    docs = spark.createDataFrame([(k, c * 300_000) for k, c in enumerate(" \na7=")], "doc_id long, text string")
    assert all(r.n_a and r.n_links >= r.n_groups for r in alignment.align_tokens(docs).collect())


def test_empty_tables(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
