"""Bucket boundaries against trying all of them, and batches that hold every token once."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, tokens


def padding(bounds, lengths, counts):
    return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, counts, strict=True))


@pytest.mark.parametrize("seed", range(6))
def test_boundaries_are_optimal(seed):
    rng = random.Random(seed)
    lengths = np.array(sorted(rng.sample(range(1, 60), 10)))
    counts = np.array([rng.randint(1, 30) for _ in lengths])
    for buckets in (1, 2, 4, 12):
        bounds = packing.best_boundaries(lengths, counts, buckets)
        assert len(bounds) <= buckets and bounds == sorted(set(bounds)) and bounds[-1] == lengths[-1]
        size = min(buckets, len(lengths))
        best = min(padding([*c, lengths[-1]], lengths, counts) for c in itertools.combinations(lengths[:-1], size - 1))
        assert padding(bounds, lengths, counts) == best


def test_batches_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLOT_ROWS", 30)
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 1, 5, 9, 40, 100, 101, 250])) for i in range(200)] + [(None, 7), (3, 9), (3, 9)]
    frame = spark.createDataFrame([(i, n, "x") for i, n in rows], "doc_id long, n_tokens long, slot string").repartition(4)
    got = packing.pack(frame, context=100, buckets=3, batch_tokens=400).collect()
    assert sum(r.n_tokens for r in got) == sum(n for _, n in rows)
    assert all(r.n_tokens <= r.padded_to <= 100 for r in got)
    batches = defaultdict(list)
    for r in got:
        batches[r.padded_to, r.batch_id].append(r)
    partial = defaultdict(int)
    for (size, _), held in batches.items():
        most = 400 // max(size, 1)
        assert len(held) <= most
        partial[size] += len(held) < most
    assert all(n <= 1 for n in partial.values())


def test_tokens_do_not_depend_on_pieces(spark):
    text = "Some words, and  spaces \n then more. " * 40
    assert "".join(tokens.pieces(text, 50)) == text and len(tokens.pieces(text, 50)) > 10
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    whole = {r.doc_id: r.n_tokens for r in packing.pack_documents(docs).collect()}
    assert whole[1] > 300 and whole[2] == whole[3] == 0


def test_long_runs_are_tokenized_like_short_ones():
    """Texts made up for the test, with runs of one character that the split pattern alone cannot take."""
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours = tokens.ByteTokenizer(tokens.rank_file())
    for blank in (" ", "\n", "\t ", "\u2003"):
        for text in (f"a word{blank * 12_000}and more", f"end{blank * 12_000}", f"{blank * 12_000}.", f"a {blank * 12_000}\nb" * 2):
            assert ours.encode(text) == reference.encode(text, add_special_tokens=False).ids
    assert len(ours.encode(" " * 1_000_000)) > 1000 and len(ours.encode("7" * 1_000_000)) > 1000


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
