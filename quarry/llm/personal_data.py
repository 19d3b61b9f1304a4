"""Personal data in texts, written plainly or disguised.

Emails, IP addresses, card and phone numbers are first matched in the text itself.  Then a transducer
rewrites disguises (look-alike letters, full-width characters, invisible characters, spelled digits, "at" and
"dot" in words or brackets) and records for every character it emits which source characters it stands for, so what is
found in the rewritten text is reported as a span of the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.top_level_domains import NAMES
from quarry.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters with the Latin letters they look like.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсхуԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοντ", "ABESIJKMHOPCTXYaesijopcxydqwhABEZHIKMNOPTYXovt", strict=True))
#: Full-width forms of the printable ASCII characters, and other signs for "at" and "dot".
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"﹫": "@", "。": ".", "․": ".", "‐": "-", "‑": "-", " ": " "}
#: Letters that match "i", "k" and "s" when case is ignored.
LOOKALIKES |= {"\u0130": "I", "\u0131": "i", "\u017f": "s", "\u212a": "K"}
INVISIBLE = "­​‌‍⁠﻿"
#: Number words of English, Spanish, French and German for each digit.
SPELLED = {
    "zero": "0", "oh": "0", "cero": "0", "zéro": "0", "null": "0", "one": "1", "uno": "1", "un": "1", "eins": "1",
    "two": "2", "dos": "2", "deux": "2", "zwei": "2", "three": "3", "tres": "3", "trois": "3", "drei": "3",
    "four": "4", "cuatro": "4", "quatre": "4", "vier": "4", "five": "5", "cinco": "5", "cinq": "5", "fünf": "5",
    "six": "6", "seis": "6", "sechs": "6", "seven": "7", "siete": "7", "sept": "7", "sieben": "7",
    "eight": "8", "ocho": "8", "huit": "8", "acht": "8", "nine": "9", "nueve": "9", "neuf": "9", "neun": "9",
}
AT, DOT = r"(?:at|arroba|arobase|ät|@)", r"(?:dot|punto|point|punkt|\.)"
NUMBER = r"(?:%s)" % "|".join(sorted(SPELLED, key=len, reverse=True))
#: Domain endings that in prose are common words after "dot" or "point".
WORDS = frozenset("am as be by do here how in is like me my new no now one so to you".split())
ENDINGS = r"(?:%s)" % "|".join(name for name in NAMES if name not in WORDS)
#: Patterns start at the first blank of a run, so that a long run is read once.
BLANKS = r"(?<!\s)\s+"
BARE_DOT = rf"{BLANKS}(?:dot|punto|point|punkt)\s+"
#: What the transducer rewrites.  A bare "at" counts only before a name with a spelled dot and a domain ending.
REWRITE = re.compile(
    rf"(?P<at>(?:{BLANKS})?[\[({{<]\s*{AT}\s*[\])}}>]\s*|{BLANKS}(?:at|arroba|arobase)\s+(?=[\w-]+(?:{BARE_DOT}[\w-]+)*{BARE_DOT}{ENDINGS}\b)|{BLANKS}@\s*|@\s+)"
    rf"|(?P<dot>(?:{BLANKS})?[\[({{<]\s*{DOT}\s*[\])}}>]\s*|{BARE_DOT})"
    rf"|(?P<plus>\bplus\s+(?={NUMBER}\b|[0-9]))"
    rf"|(?P<digit>\b{NUMBER}\b)"
    rf"|(?P<gone>[{INVISIBLE}])", re.IGNORECASE)
#: Without any of these a text holds no disguise that could complete a match.  The first is for lower-case text, the
#: second for the text as it is.  A spelled digit needs another digit beside it, or letters that no address can hold.
HINT = re.compile(rf"[\[({{<]\s*{AT}\s*[\])}}>]|\b(?:dot|punto|point|punkt)\b|[\[({{<]\s*\.\s*[\])}}>]|\s@|@\s"
                  rf"|\bplus\s+(?:{NUMBER}\b|[0-9])|\b{NUMBER}\b[\s().+-]+(?:{NUMBER}\b|[0-9])|[0-9][\s().+-]+{NUMBER}\b"
                  rf"|\b(?:{'|'.join(w for w in SPELLED if not w.isascii())})\b")
ODD = re.compile(f"[{INVISIBLE}{re.escape(''.join(LOOKALIKES))}]")
TABLE = str.maketrans(LOOKALIKES)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, found outwards from each ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """Every identifier of a text as (start, kind number, end), kind by kind."""
    for start, end in emails(text):
        yield start, 0, end
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), 2, m.end()
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.start(), 3, m.end()


def rewrite(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each of its characters the start and end of its source."""
    plain = text.translate(TABLE)
    out, starts, ends, at = [], [], [], 0
    for m in REWRITE.finditer(plain):
        out.append(plain[at: m.start()])
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        at = m.end()
        kind = m.lastgroup
        if kind != "gone":
            out.append({"at": "@", "dot": ".", "plus": "+"}.get(kind) or SPELLED[m[0].lower()])
            starts.append(m.start())
            ends.append(m.end())
    out.append(plain[at:])
    starts.extend(range(at, len(plain)))
    ends.extend(range(at + 1, len(plain) + 1))
    return "".join(out), starts, ends


def disguised(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only after rewriting and touch none of the ``known`` ones."""
    if not HINT.search(text.lower()) and (text.isascii() or not ODD.search(text)):
        return []
    plain, starts, ends = rewrite(text)
    taken = sorted((s, e) for s, _, e in known)
    found = []
    for start, kind, end in sorted((starts[s], k, ends[e - 1]) for s, k, e in identifiers(plain)):
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if not taken or taken[0][0] >= end:
            found.append((start, kind, end))
    return found


def personal_spans(text: Column) -> Column:
    """``plain`` and ``hidden`` identifiers of each text as ``kind:start:end`` strings in text order, in code points with
    the end excluded; null texts hold none."""

    @F.arrow_udf("struct<plain:array<string>,hidden:array<string>,spans:string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            plain = sorted(identifiers(text))
            hidden = disguised(text, plain)
            named = [[f"{KINDS[k]}:{s}:{e}" for s, k, e in spans] for spans in (plain, hidden, sorted(plain + hidden))]
            rows.append({"plain": named[0], "hidden": named[1], "spans": ",".join(named[2])})
        return pa.array(rows, pa.struct([("plain", pa.list_(pa.string())), ("hidden", pa.list_(pa.string())), ("spans", pa.string())]))

    return find(text)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, plainly written identifiers counted by kind and digested, all ``spans``, and the
    number ``n_disguised`` of those found only behind a disguise."""
    found = documents.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found.plain", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("found.plain", ","), 256).alias("base_sha256"),
                        F.col("found.spans").alias("spans"), F.size("found.hidden").cast("long").alias("n_disguised"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the folder."""
    return find_personal_data(table(spark, folder, "documents"))
