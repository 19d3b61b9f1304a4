"""Byte-level BPE tokens of whole texts, however long."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters tokenized at once; texts are cut before white space, where the split pattern cuts too.
PIECE_CHARS = 1 << 16
LONG = 10_000
#: Runs of white space too long for the split pattern, which looks ahead and would use up its stack.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)


def rank_file(path: str | None = None) -> bytes:
    """Content of a tiktoken rank file, by default the 50k vocabulary in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class ByteTokenizer:
    """Tokenizes with the vocabulary of a rank file; strings of special tokens are ordinary text."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        if len(text) < LONG:
            return self.words.encode_ordinary(text)
        out, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank belongs to the word after it
            for piece in pieces(text[at: run.start()]):
                out += self.words.encode_ordinary(piece)
            out += self.blanks.encode_ordinary(text[run.start(): end])
            at = end
        for piece in pieces(text[at:]):
            out += self.words.encode_ordinary(piece)
        return out


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """The text cut between a visible character and a space every ``size`` characters or a little later."""
    out, at = [], 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        out.append(text[at:cut])
        at = cut
    return [*out, text[at:]]
