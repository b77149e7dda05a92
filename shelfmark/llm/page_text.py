"""The main text of web pages, found by a recurrent network that reads each page's blocks in order.

A page is a sequence of text blocks (see ``page_blocks``). A block is described by the tags and class names on its path,
its hashed words, and how much of it is punctuation or links. A bidirectional LSTM labels every block as article or
not, with the whole page as context.

No page comes with labels, so the network learns from what markup says. Pages that mark their article teach directly. From their texts
further pages are composed in other layouts, with menus, headers, notices, adverts, sidebars, forms, comments and footers under the names
that web designers use, and often without any name on the article.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.block_labeller import BlockLabeller
from shelfmark.llm.page_blocks import TextBlock, text_blocks
from shelfmark.llm.words import PUNCTUATION, blocks

BUCKETS = 256  # for hashed names, and as many for hashed words
NUMBERS = 6
GROUP_CHARS = 4 << 20  # of markup, read together

# Elements that hold each part of a page: the tag and the words of its class or id.
PARTS = {
    "article": ["article", "main", "div content", "div post", "div entry content", "div article body", "section story", "div main text", "div page content"],
    "header": ["header", "div header", "div site header", "div masthead", "div top bar", "header banner"],
    "menu": ["nav", "div menu", "ul menu", "div navbar", "div navigation", "ol breadcrumb", "div nav links"],
    "notice": ["div cookie notice", "div cookies", "div consent", "div notice", "div alert", "div gdpr", "div message"],
    "advert": ["div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div promo", "aside promotion"],
    "sidebar": ["aside", "div sidebar", "div widget", "div related", "div popular posts", "section recommended", "div share social"],
    "form": ["form", "form search", "form newsletter", "form signup", "form login", "div subscribe"],
    "comments": ["div comments", "section comments", "ol comment list", "div comment", "div responses", "div discussion", "ul replies"],
    "footer": ["footer", "div footer", "div site footer", "div copyright", "div legal"],
}
_BEFORE = ["notice", "header", "menu", "advert", "sidebar", "form"]
_AFTER = ["advert", "comments", "sidebar", "form", "menu", "notice", "footer"]
_WITHIN = ["advert", "notice", "sidebar", "form"]
_NOT_ARTICLE = {name.split()[0] for part in ("menu", "footer", "form", "sidebar") for name in PARTS[part]} - {"div", "ul", "ol", "section"}
_NOT_ARTICLE_NAMES = {w for part, names in PARTS.items() if part != "article" for n in names for w in n.split()[1:]} - {"site", "top", "list", "links", "posts"}
_FILLER = "This page has nothing but this one plain sentence, which stands for the text of an article."

Example = tuple[list[TextBlock], list[int]]


@lru_cache(1 << 14)
def _path_features(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(BUCKETS, np.uint8)
    names = {w for element in path for w in element.split()} | {f"in {w}" for element in path[-1:] for w in element.split()}
    out[[zlib.crc32(name.encode()) % BUCKETS for name in names]] = 1
    return out


class _Features:
    """Features of many blocks, kept small; only the rows asked for become a matrix."""

    def __init__(self, found: list[TextBlock]) -> None:
        place: dict[tuple[str, ...], int] = {}
        self.path = np.array([place.setdefault(b.path, len(place)) for b in found], dtype=np.int64)
        self.paths = np.stack([_path_features(p) for p in place]) if place else np.zeros((0, BUCKETS), np.uint8)
        buckets, counts, marks = [], [], []
        for block in blocks(pa.array([b.text for b in found], pa.large_string()), PUNCTUATION):
            buckets.append((block.words() >> np.uint64(56)).astype(np.uint8))
            counts.append(np.diff(block.word_offsets))
            sizes = np.diff(block.text_offsets)
            marks.append(np.add.reduceat(PUNCTUATION[block.data], block.text_offsets[:-1]) / sizes)
        self.words = np.concatenate(buckets or [np.zeros(0, np.uint8)])
        self.ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int64)
        length = np.array([len(b.text) for b in found], dtype=np.float32)
        linked = np.array([b.linked for b in found], dtype=np.float32)
        closed = np.array([b.text[-1] in ".!?:;…\"'”»)" for b in found], dtype=np.float32)
        shape = [np.log1p(length) / 5, length > 80, linked / np.maximum(length, 1), closed, np.concatenate([*marks, []]), np.ones(len(found))]
        self.numbers = np.stack(shape, axis=1).astype(np.float32)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.ends[rows + 1] - self.ends[rows]
        at = np.arange(sizes.sum()) + np.repeat(self.ends[rows] - np.cumsum(sizes) + sizes, sizes)
        slots = np.repeat(np.arange(len(rows)) * BUCKETS, sizes) + self.words[at]
        words = np.bincount(slots, minlength=len(rows) * BUCKETS).reshape(-1, BUCKETS) / np.sqrt(np.maximum(sizes, 1))[:, None]
        return np.concatenate([self.paths[self.path[rows]], words, self.numbers[rows]], axis=1, dtype=np.float32)


def _marked(path: tuple[str, ...]) -> bool:
    """Whether markup itself says that a block belongs to an article: the innermost element that tells decides."""
    in_article = any(e.split()[0] in ("article", "main") for e in path)
    for element in reversed(path):
        tag, *names = element.split()
        if tag in ("article", "main"):
            return True
        if tag in _NOT_ARTICLE or not _NOT_ARTICLE_NAMES.isdisjoint(names) or (tag == "header" and not in_article):
            return False
    return False


class _Composer:
    """Pages in many layouts, composed of given texts."""

    def __init__(self, prose: list[str], short: list[str], seed: int) -> None:
        self.rng, self.prose, self.short = random.Random(seed), prose or [_FILLER], short or ["Home", "About us"]

    def _sentence(self) -> str:
        words = self.rng.choice(self.prose).split(" ")
        start, n = self.rng.randrange(len(words)), self.rng.choice([1, 4, 10, 25, 80])
        return " ".join(words[start : start + n])

    def _part(self, kind: str, around: tuple[str, ...]) -> list[TextBlock]:
        rng = self.rng
        path, n = (*around, rng.choice(PARTS[kind])), rng.choice([1, 1, 2, 3, 6])
        if kind in ("menu", "sidebar", "header") and rng.random() < 0.7:
            texts = [rng.choice(self.short) for _ in range(n + 1)]
            return [TextBlock((*path, "ul", "li"), t, len(t)) for t in texts]
        leaf = rng.choice([("p",), ("div",), (), ("div", "p"), ("li",), ("h3",)])
        if kind == "form":
            leaf = rng.choice([("label",), ("button",), ("p",)])
        return [TextBlock((*path, *leaf), self._sentence() if rng.random() < 0.7 else rng.choice(self.short), 0) for _ in range(n)]

    def page(self) -> Example:
        rng = self.rng
        outer = rng.choice([("html", "body"), ("html", "body", "div"), ("html", "body", "div wrapper"), ("html", "body", "div container", "div row")])
        named = rng.random() < 0.75
        inner = (*outer, rng.choice(PARTS["article"]) if named else "div")
        if rng.random() < 0.2:
            inner = (*inner, "div")
        found: Example = ([], [])

        def put(some: list[TextBlock], label: int) -> None:
            found[0].extend(some)
            found[1].extend([label] * len(some))

        for kind in _BEFORE:
            if rng.random() < 0.45:
                put(self._part(kind, outer), 0)
        title = (*inner, "header", "h1") if named and rng.random() < 0.2 else (*inner, "h1")
        put([TextBlock(title, self._sentence(), 0)], 1)
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            leaf = rng.choice([("p",)] * 8 + [("h2",), ("ul", "li"), ("blockquote", "p"), ("table", "tr", "td"), ("pre",), ("div",), ("h3",), ()])
            text = self._sentence() if leaf != ("p",) or rng.random() < 0.3 else rng.choice(self.prose)
            put([TextBlock((*inner, *leaf), text, rng.choice([0] * 9 + [len(text)]))], 1)
            if rng.random() < 0.06:
                put(self._part(rng.choice(_WITHIN), inner), 0)
        if rng.random() < 0.15:
            put(self._part("comments", inner), 0)
        for kind in _AFTER:
            if rng.random() < 0.45:
                put(self._part(kind, outer), 0)
        return found


def learn(pages: DataFrame, sample: int = 400, longest: int = 50_000, composed: int = 1200, seed: int = 3) -> BlockLabeller:
    """Fit the network on at most ``sample`` pages of up to ``longest`` characters, and on ``composed`` pages made of their texts.

    The sample is the same on each run: the different pages whose content hashes lowest.
    """
    short = pages.filter(F.length("html") <= longest).select("html", F.xxhash64("html").alias("hash"))
    lowest = [r.hash for r in short.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    chosen = short.filter(F.col("hash").isin(lowest)).groupBy("hash").agg(F.min("html").alias("html")).collect() if lowest else []
    examples: list[Example] = []
    for _, page in sorted(chosen):
        found = text_blocks(page)
        examples.append((found, [int(_marked(b.path)) for b in found]))
    examples = [e for e in examples if any(e[1])]
    texts = [(b.text, label) for found, labels in examples for b, label in zip(found, labels, strict=True)]
    composer = _Composer([t for t, label in texts if label], [t for t, label in texts if not label and len(t) < 60], seed)
    examples += [composer.page() for _ in range(composed)]

    features = _Features([b for found, _ in examples for b in found])
    truth = np.array([label for _, labels in examples for label in labels])
    model = BlockLabeller(2 * BUCKETS + NUMBERS)
    model.fit(features, truth, np.array([len(found) for found, _ in examples]))
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The main text of each page: the blocks labelled as article, in order, one a line."""
    found = [text_blocks(page or "") for page in pages]
    every = [b for page in found for b in page]
    kept = model.label(_Features(every), np.array([len(page) for page in found])) >= 0.5
    texts, at = [], 0
    for page in found:
        texts.append("\n".join(b.text for b, keep in zip(page, kept[at : at + len(page)], strict=True) if keep))
        at += len(page)
    return texts


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The columns of ``pages`` but for html, with ``text``, the main text (empty if there is none), and ``n_chars``, its length.

    Null and empty pages have no text, and repeated rows are read each on its own. Columns named text or n_chars are replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, first = batch.column("html"), 0
            while first < len(batch):
                group, size = [], 0
                while first + len(group) < len(batch) and size < GROUP_CHARS:
                    group.append(html[first + len(group)].as_py())
                    size += len(group[-1] or "")
                texts = main_texts(group, model)
                rest = [batch.column(c).slice(first, len(group)) for c in kept]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept, "text", "n_chars"])
                first += len(group)

    schema = pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*kept, "html").mapInArrow(run, schema)
