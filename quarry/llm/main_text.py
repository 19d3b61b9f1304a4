"""Main text of web pages by a linear-chain conditional random field over the text blocks of the page.

A page is read into leaf blocks, each with the tags, classes and ids above it and a few features of its text.  The field
labels the blocks in page order as article or not; neighbouring labels influence each other.  It is trained on
labelled pages: a bounded sample of the pages that mark their article themselves, and pages that put the texts of that
sample into other common layouts, so that it also knows pages built differently.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr "
                   "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
                   "msub msubsup msup mtable mtd mtext mtr munder munderover none mprescripts semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no tags: everything up to their end tag is left out.
RAW = frozenset("script style textarea title".split())
#: Elements whose content is no page text.  It is left out when their end tag comes, so one that is never closed hides nothing.
HIDDEN = frozenset("noscript template svg iframe object select button annotation annotation-xml".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                           "menu nav ol p pre section table ul".split())
#: Start tags that end open elements whose end tag can be omitted: those elements, and what they are looked for within.
CELLS, GROUPS, LISTS = ("td", "th"), ("thead", "tbody", "tfoot"), ("ul", "ol", "menu")
ENDS = {"li": (("li",), LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "td": (CELLS, ("table",)), "th": (CELLS, ("table",)),
        "tr": ((*CELLS, "tr"), ("table",))} | dict.fromkeys(GROUPS, ((*CELLS, "tr", *GROUPS), ("table",)))
TRAIN_PAGES = 300
#: Labelled pages longer than this are left out of training.
TRAIN_CHARS = 50_000
ROUNDS = 150

#: Where common layouts put the article and what surrounds it: tag and attributes.
ARTICLE_PLACES = ["article", "main", 'div id="content"', 'div class="content"', 'div class="post"', 'div class="post-body"',
                  'div class="entry-content"', 'div class="article-body"', 'section class="story"', 'div class="text"', 'div id="main"', "div",
                  "section", 'td class="body"', 'div role="main"', 'div class="page"']
OTHER_PLACES = ["nav", 'ul class="menu"', 'div class="navbar"', 'div class="breadcrumbs"', "header", 'div class="site-header"', 'div id="header"',
                'div class="masthead"', "aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', "footer", 'div class="footer"',
                'div id="footer"', 'div class="copyright"', 'div class="cookie-notice"', 'div class="notice"', 'div class="alert"', 'div id="consent"',
                'div class="banner"', 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"',
                'div class="promo"', "form", 'form class="search"', 'div class="newsletter"', 'div class="subscribe"', 'div class="related"',
                'div class="share"', 'div class="social"', 'div class="tags"', 'div class="pagination"']
COMMENT_PLACES = ['div id="comments"', 'section class="comments"', 'div class="comment"', 'ol class="comment-list"', 'article class="comment"',
                  'div class="reader-comments"', 'div class="discussion"', 'div class="replies"']

#: Parts of class and id names of what stands inside articles but does not belong to them.
BESIDE = frozenset("ad ads advert advertisement sponsored promo banner notice alert cookie consent newsletter subscribe related share social "
                   "pagination comment comments".split())
BESIDE_TAGS = frozenset(["<nav>", "<aside>", "<footer>", "<form>"])


@dataclass
class Block:
    """One leaf block: its text, the features above it, the share of it that is link text, and a given label."""

    text: str
    above: frozenset[str]
    linked: float
    label: str | None = None

    def features(self) -> list[str]:
        words = self.text.split()
        kind = "sentence" if self.text[-1] in ".!?…:\"»”" else "open"
        return [*self.above, f"words {min(len(words), 60).bit_length()} {kind}", f"links {round(self.linked * 4)}",
                "sign" if "©" in self.text else "plain"]


@dataclass
class Reader:
    """Collects the text of the current block while the tags of a page go by."""

    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def close(self, above: frozenset[str], label: str | None) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            self.blocks.append(Block(text, above, min(1.0, self.linked / len(text)), label))
        self.parts, self.linked = [], 0

    def state(self) -> tuple[int, list[str], int, int]:
        return len(self.blocks), self.parts, len(self.parts), self.linked

    def restore(self, state: tuple[int, list[str], int, int]) -> None:
        """Forget all text since ``state``."""
        count, self.parts, held, self.linked = state
        del self.blocks[count:], self.parts[held:]


@dataclass
class Stack:
    """The open elements, each with the features above its text and a given label, and where those of each name are."""

    names: list[str] = field(default_factory=lambda: [""])
    inner: list[tuple[frozenset[str], str | None]] = field(default_factory=lambda: [(frozenset(), None)])
    places: defaultdict[str, list[int]] = field(default_factory=lambda: defaultdict(list))

    def last(self, names: tuple[str, ...]) -> int:
        """Place of the innermost open element with one of the names, or 0."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=0)

    def open(self, name: str, attributes: str) -> None:
        (above, label), own = self.inner[-1], {f"<{name}>"}
        for key, *values in NAMES.findall(attributes):
            value = "".join(values)
            if key.lower() == "data-label":
                label = value
            else:
                own.update(part.lower() for part in NAME_PARTS.findall(value))
        self.places[name].append(len(self.names))
        self.names.append(name)
        self.inner.append((above | own, label))

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all within it."""
        for name in self.names[place:]:
            self.places[name].pop()
        del self.names[place:], self.inner[place:]


def page_blocks(page: str | None) -> list[Block]:
    """Leaf blocks of a page in order; scripts, styles, markup and comments hold none."""
    page, reader, stack, at = page or "", Reader(), Stack(), 0
    hidden: dict[int, tuple] = {}
    links = 0
    while True:
        tag = TOKEN.search(page, at)
        text = page[at: tag.start() if tag else len(page)]
        if text:
            reader.parts.append(text)
            reader.linked += len(text) if links else 0
        if not tag:
            reader.close(*stack.inner[-1])
            return reader.blocks
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if not closing and tag[3].endswith("/") and (name in ("svg", "math") or stack.places["svg"] and name not in VOID):
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in HIDDEN:
            place = stack.last((name,))
            if not closing:
                hidden[len(stack.names)] = reader.state(), links
                stack.open(name, tag[3])
            elif place:
                state, links = hidden[place]
                reader.restore(state)
                stack.close(place)
            continue
        if name in INLINE:
            links = max(0, links + (-1 if closing else 1)) if name == "a" else links
            continue
        if name == "br":
            reader.parts.append(" ")
            continue
        reader.close(*stack.inner[-1])
        links = 0
        if closing:
            place = stack.last((name,))
            if place:
                stack.close(place)
        elif name not in VOID:
            if stack.names[-1] == "p" and name in ENDS_PARAGRAPH:
                stack.close(len(stack.names) - 1)
            ended, within = ENDS.get(name, ((), ()))
            while (place := stack.last(ended)) > stack.last(within):
                stack.close(place)
            stack.open(name, tag[3])


def lay_out(article: list[str], others: list[str], rng: np.random.Generator) -> str:
    """A page that holds the paragraphs in a random common layout, with ``data-label`` on what is the article."""
    pick = lambda items: items[rng.integers(len(items))]

    def wrap(place: str, inner: str, label: str = "other") -> str:
        return f'<{place} data-label="{label}">{inner}</{place.split()[0]}>'

    def aside(places: list[str]) -> str:
        texts = [html.escape(pick(others)) for _ in range(rng.integers(1, 4))]
        style = rng.integers(4)
        inner = ("".join(f'<li><a href="/x">{t[:40]}</a></li>' for t in texts), "".join(f"<p>{t}</p>" for t in texts),
                 " ".join(texts), f"<h3>{texts[0][:30]}</h3><div>{texts[-1]}</div>")[style]
        return wrap(pick(places), inner)

    def comments() -> str:
        return wrap(pick(COMMENT_PLACES), "".join(f"<{t}>{html.escape(pick(article + others))}</{t}>" for t in ("p", "div", "p")[: rng.integers(1, 4)]))

    body = []
    for k, text in enumerate(article):
        tag = "h1" if k == 0 else ("p", "p", "p", "p", "h2", "li", "blockquote", "div", "pre", "td")[rng.integers(10)]
        block = f"<{tag}>{html.escape(text)}</{tag}>"
        body.append(f"<table><tr>{block}</tr></table>" if tag == "td" else block)
        if rng.random() < 0.08:
            body.append(aside(OTHER_PLACES))
    if rng.random() < 0.3:
        body.append(comments())
    page = [aside(OTHER_PLACES) for _ in range(rng.integers(1, 4))] + [wrap(pick(ARTICLE_PLACES), "".join(body), "article")]
    page += [comments()] * int(rng.random() < 0.5) + [aside(OTHER_PLACES) for _ in range(rng.integers(1, 4))]
    return f"<html><body>{wrap(pick(['div', 'div class=wrapper', 'div id=page']), ''.join(page))}</body></html>"


def marked_article(blocks: list[Block]) -> np.ndarray:
    """Which blocks stand in the element that a page marks as its article, without what is set in between."""
    marked = np.array([bool({"<article>", "<main>"} & b.above) for b in blocks], dtype=bool)
    shared = frozenset.intersection(*(b.above for b, m in zip(blocks, marked, strict=True) if m)) if marked.any() else frozenset()
    return marked & np.array([(b.above - shared).isdisjoint(BESIDE) and b.above.isdisjoint(BESIDE_TAGS) for b in blocks], dtype=bool)


def labelled_pages(pages: list[str], seed: int = 3) -> list[tuple[list[Block], np.ndarray]]:
    """Blocks and labels of the pages that mark their article, and of the texts of all pages in other layouts.  Nobody knows what
    the texts of a page without a mark are, so there they serve as either, and only their places tell them apart."""
    rng, out, split = np.random.default_rng(seed), [], []
    for page in pages:
        blocks = page_blocks(page)
        inside = marked_article(blocks)
        if inside.any():
            out.append((blocks, inside))
        texts = [[b.text for b, i in zip(blocks, inside, strict=True) if not inside.any() or i == side] for side in (True, False)]
        if texts[0]:
            split.append(texts)
    others = [t for _, rest in split for t in rest] or ["Home", "Contact us", "All rights reserved."]
    for article, _ in split * 3:
        blocks = page_blocks(lay_out(article[:40], others, rng))
        out.append((blocks, np.array([b.label == "article" for b in blocks])))
    return [(b, y) for b, y in out if b]


@dataclass
class BlockField:
    """Feature weights for the label "article", scores of neighbouring labels, and of the first label."""

    weights: dict[str, float]
    steps: np.ndarray
    first: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The best labelling of all blocks together, by Viterbi."""
        if not blocks:
            return []
        (stay, enter), (leave, go_on) = self.steps.tolist()
        out, inside, back = self.first.tolist()[0], self.first.tolist()[1], []
        cache: dict[frozenset[str], float] = {}
        for k, block in enumerate(blocks):
            if block.above not in cache:
                cache[block.above] = sum(self.weights.get(f, 0.0) for f in block.above)
            score = cache[block.above] + sum(self.weights.get(f, 0.0) for f in block.features()[len(block.above):])
            if k:
                back.append((inside + leave > out + stay, inside + go_on > out + enter))
                out, inside = max(out + stay, inside + leave), max(out + enter, inside + go_on)
            inside += score
        labels = [inside > out]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def text(self, page: str | None) -> str:
        """The article's blocks joined by spaces."""
        blocks = page_blocks(page)
        return " ".join(b.text for b, keep in zip(blocks, self.decode(blocks), strict=True) if keep)


def train(pages: list[tuple[list[Block], np.ndarray]], rounds: int = ROUNDS) -> BlockField:
    """Maximise the conditional likelihood of the labels (with a small penalty on large weights) by Adam."""
    names: dict[str, int] = {}
    length, count = max((len(b) for b, _ in pages), default=0), len(pages)
    cells, features = [], []
    truth, real = np.zeros((length, count)), np.zeros((length, count), dtype=bool)
    for n, (blocks, labels) in enumerate(pages):
        truth[: len(blocks), n], real[: len(blocks), n] = labels, True
        for t, block in enumerate(blocks):
            for f in block.features():
                cells.append(t * count + n)
                features.append(names.setdefault(f, len(names)))
    cells, features = np.array(cells, dtype=np.int64), np.array(features, dtype=np.int64)
    values = np.zeros(len(names) + 6)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    hot = np.stack([1 - truth, truth], axis=-1)
    follows = real[1:]
    known = np.concatenate([np.einsum("tna,tnb->ab", hot[:-1] * follows[..., None], hot[1:]).ravel(), hot[:1].sum(axis=(0, 1))]) if count else None
    for k in range(1, rounds + 1 if count else 1):
        weights, steps, first = values[:-6], values[-6:-2].reshape(2, 2), values[-2:]
        score = np.zeros((length, count, 2))
        score[..., 1] = np.bincount(cells, weights[features], length * count).reshape(length, count)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[0] = first + score[0]
        for t in range(1, length):
            moved = np.logaddexp(forward[t - 1, :, :1] + steps[0], forward[t - 1, :, 1:] + steps[1]) + score[t]
            forward[t] = np.where(follows[t - 1][:, None], moved, forward[t - 1])
        total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        for t in range(length - 2, -1, -1):
            ahead = score[t + 1] + backward[t + 1]
            moved = np.logaddexp(steps[:, 0] + ahead[:, :1], steps[:, 1] + ahead[:, 1:])
            backward[t] = np.where(follows[t][:, None], moved, 0)
        chance = np.exp(forward + backward - total[:, None]) * real[..., None]
        both = np.exp(forward[:-1, :, :, None] + steps + (score + backward)[1:, :, None, :] - total[:, None, None]) * follows[..., None, None]
        slope = np.bincount(features, (chance[..., 1] - truth * real).ravel()[cells], len(names))
        slope = np.concatenate([slope, both.sum(axis=(0, 1)).ravel() - known[:4], chance[0].sum(axis=0) - known[4:]]) / count + 1e-3 * values
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        values -= 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return BlockField({f: float(values[i]) for f, i in names.items()}, values[-6:-2].reshape(2, 2), values[-2:])


def fit(pages: DataFrame, sample: int = TRAIN_PAGES) -> BlockField:
    """Train on ``sample`` different pages: those that mark an article first, each group by least hash.  Hashes are
    ranked first, so that only the chosen pages themselves leave the tasks, each once."""
    hashed = pages.select("html", F.xxhash64("html").alias("hash"), F.lower("html").rlike("<(article|main)[ >]").alias("marked")).where(
        F.length("html") <= TRAIN_CHARS)
    least = [r.hash for r in hashed.select("hash", "marked").distinct().orderBy(F.desc("marked"), "hash").limit(sample).collect()]
    chosen = hashed.where(F.col("hash").isin(least)).groupBy("hash").agg(F.min("html").alias("html"))
    return train(labelled_pages([r.html for r in chosen.orderBy("hash").collect()]))


def main_text(model: BlockField, page: Column) -> Column:
    """The article text of a column of pages (empty where there is none)."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(p.as_py()) for p in pages], pa.string())

    return extract(page)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a null page has empty text."""
    found = pages.select("page_id", "url", main_text(fit(pages), F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the folder."""
    return extract_text(table(spark, folder, "pages"))
