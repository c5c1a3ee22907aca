"""Extract the main text of web pages with a recurrent block labeller.

A page becomes the sequence of its leaf blocks. Each block is described by its
tag path and its words, hashed into two short vectors. A small bidirectional
LSTM reads the whole sequence and labels every block as content or not, so a
block is judged by what stands before and after it. The network is written in
numpy and trained on generated pages whose content is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

PATH_SIZE, WORD_SIZE, HIDDEN = 64, 32, 12

# Elements whose text is never shown as part of a page's text.
HIDDEN_TEXT = "script|style|noscript|template|title|textarea|select|svg|iframe|object"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Opening one of these ends an open one of the same kind.
SIBLINGS = frozenset("dd dt li option p td th tr".split())

ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'">])*+"""
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<skip>{HIDDEN_TEXT})\b{ATTRIBUTES}>.*?(?:</(?P=skip)\s*>|\Z)"
                    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>{ATTRIBUTES})>|<[!?][^>]*>",
                    re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    """Text of a leaf block, its tag path, and how much of it is links."""

    path: tuple[str, ...]
    text: str
    linked: float


def leaf_blocks(html: str) -> list[Block]:
    """Blocks of text in page order; inline elements don't end a block."""
    blocks: list[Block] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []
    links, linked, place = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            blocks.append(Block(tuple(label for _, label in path), whole,
                                min(1.0, linked / len(whole))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        linked += len(part) * (links > 0)

    for found in MARKUP.finditer(html):
        add(html[place:found.start()])
        place = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = int(not found["close"])
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        open_tags = [name for name, _ in path]
        if found["close"]:
            if tag in open_tags:
                del path[len(path) - 1 - open_tags[::-1].index(tag):]
        elif tag not in VOID:
            if tag in SIBLINGS and path and path[-1][0] == tag:
                path.pop()
            names = " ".join(filter(None, (n for m in NAMES.findall(found["rest"]) for n in m)))
            path.append((tag, f"{tag} {names.lower()}".strip()))
    add(html[place:])
    flush()
    return blocks


@lru_cache(maxsize=100_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and names of the path; words within names count on their own."""
    vector = np.zeros(PATH_SIZE)
    for label in path:
        for part in re.findall(r"[a-z0-9]+", label):
            vector[crc32(part.encode()) % PATH_SIZE] = 1
    return vector


def block_vector(block: Block) -> np.ndarray:
    words = block.text.lower().split()
    hashed = np.bincount([crc32(w.encode()) % WORD_SIZE for w in words], minlength=WORD_SIZE)
    stops = sum(map(block.text.count, ".!?"))
    return np.concatenate([path_vector(block.path), hashed / len(words),
                           [np.log1p(len(words)) / 4, block.linked, min(1.0, stops / len(words)), 1.0]])


INPUTS = PATH_SIZE + WORD_SIZE + 4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Bidirectional LSTM with one output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Labeller:
        shape = (INPUTS + HIDDEN, 4 * HIDDEN)
        return cls({"ahead": rng.normal(0, 0.15, shape), "back": rng.normal(0, 0.15, shape),
                    "out": rng.normal(0, 0.3, 2 * HIDDEN + 1)})

    @staticmethod
    def read(x: np.ndarray, mask: np.ndarray, w: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """Hidden states along the first axis; states stay zero until a sequence begins.

        The values behind each state are kept only for ``learning``.
        """
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, steps = [], []
        for step, real in zip(x, mask[:, :, None]):
            joined = np.concatenate([step, h], axis=1)
            gates = joined @ w
            i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            kept = c
            c = (f * kept + i * g) * real
            h = o * np.tanh(c) * real
            states.append(h)
            if learning:
                steps.append((joined, i, f, o, g, kept, c, real))
        return np.array(states), steps

    @staticmethod
    def gradient(slope: np.ndarray, steps: list, w: np.ndarray) -> np.ndarray:
        """Gradient of the weights, given that of the hidden states."""
        total = np.zeros_like(w)
        dh = dc = np.zeros((slope.shape[1], HIDDEN))
        for d, (joined, i, f, o, g, kept, c, real) in zip(slope[::-1], steps[::-1]):
            dh = (dh + d) * real
            t = np.tanh(c)
            dc = (dc + dh * o * (1 - t * t)) * real
            dgates = np.concatenate([dc * g * i * (1 - i), dc * kept * f * (1 - f),
                                     dh * t * o * (1 - o), dc * i * (1 - g * g)], axis=1)
            total += joined.T @ dgates
            dh, dc = (dgates @ w.T)[:, INPUTS:], dc * f
        return total

    def states(self, x: np.ndarray, mask: np.ndarray, learning: bool) -> tuple[np.ndarray, list, list]:
        ahead, steps = self.read(x, mask, self.weights["ahead"], learning)
        back, back_steps = self.read(x[::-1], mask[::-1], self.weights["back"], learning)
        ones = np.ones((*mask.shape, 1))
        return np.concatenate([ahead, back[::-1], ones], axis=2), steps, back_steps

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return sigmoid(self.states(x, mask, learning=False)[0] @ self.weights["out"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy per block."""
        states, steps, back_steps = self.states(x, mask, learning=True)
        error = (sigmoid(states @ self.weights["out"]) - y) * mask / mask.sum()
        slope = error[:, :, None] * self.weights["out"]
        return {"out": np.einsum("tbh,tb->h", states, error),
                "ahead": self.gradient(slope[:, :, :HIDDEN], steps, self.weights["ahead"]),
                "back": self.gradient(slope[::-1, :, HIDDEN:2 * HIDDEN], back_steps,
                                      self.weights["back"])}


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (block, page, value), and which of its blocks are real."""
    longest = max(len(p) for p in pages)
    x = np.zeros((longest, len(pages), pages[0].shape[1]))
    mask = np.zeros((longest, len(pages)))
    for k, page in enumerate(pages):
        x[:len(page), k] = page
        mask[:len(page), k] = 1
    return x, mask


# Ways in which pages mark their parts: the element that holds a part, and short texts
# usual in it. Made up for training.
CONTENT = ["article", "main", 'div class="content"', 'div id="post"', 'div class="entry body"',
           'section class="story"', 'div role="main"', 'div class="article text"']
OTHER = {
    "menu": ["nav", 'div class="menu"', 'ul class="nav links"', 'div id="navigation"'],
    "head": ["header", 'div id="header"', 'div class="masthead top"'],
    "foot": ["footer", 'div class="footer"', 'div id="bottom"'],
    "side": ["aside", 'div class="sidebar"', 'div class="related widget"'],
    "advert": ['div class="ad"', 'div class="advert banner"', 'section class="sponsored promo"'],
    "notice": ['div class="cookie notice"', 'div class="alert"', 'div id="consent"'],
    "form": ["form", 'form class="search"', 'div class="newsletter subscribe"'],
    "comments": ['section class="comments"', 'div id="comments"', 'ol class="comment list"'],
}
PHRASES = {"menu": "home about contact", "head": "welcome login", "foot": "© all rights reserved",
           "side": "read more related", "advert": "buy now", "notice": "we use cookies accept",
           "form": "search subscribe email", "comments": "reply said comment"}


def training_page(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and labels of the blocks of a generated page."""
    def words(low: int, high: int) -> str:
        lengths = rng.integers(2, 10, rng.integers(low, high))
        text = " ".join("".join(map(chr, rng.integers(97, 123, n))) for n in lengths)
        return text.capitalize() + "." * int(rng.random() < 0.8)

    def element(holder: str, inner: str) -> str:
        return f"<{holder}>{inner}</{holder.split()[0]}>"

    def part(kind: str) -> str:
        few = [words(1, 6) if rng.random() < 0.5 else words(5, 25) for _ in range(rng.integers(1, 7))]
        if rng.random() < 0.5:
            few[0] = f"{PHRASES[kind]} {few[0]}"
        if kind == "menu" or rng.random() < 0.2:
            few = [f'<a href="/">{text}</a>' for text in few]
        tag = rng.choice(["li", "p", "div"])
        inner = few[0] if len(few) == 1 else "".join(element(tag, text) for text in few)
        return element(rng.choice(OTHER[kind]), inner)

    marked = "\x01"
    texts = [element("h1", marked + words(3, 12))] * int(rng.random() < 0.8)
    for _ in range(rng.integers(1, 20)):
        tag = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote"])
        texts.append(element(tag, marked + words(1, 12 if rng.random() < 0.3 else 120)))
        if rng.random() < 0.04:
            texts.append(part(rng.choice(["advert", "side", "notice"])))
    before = [part(k) for k in ("notice", "head", "menu", "advert") if rng.random() < 0.6]
    after = [part(k) for k in ("comments", "side", "form", "advert", "foot") if rng.random() < 0.5]
    page = "".join([*before, element(rng.choice(CONTENT), "".join(texts)), *after])
    if rng.random() < 0.3:
        page = element('div class="wrapper"', page)
    blocks = leaf_blocks(f"<html><body>{page}</body></html>")
    labels = [marked in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(marked, "")
    return np.array([block_vector(b) for b in blocks]), np.array(labels, float)


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 800, epochs: int = 6, seed: int = 0) -> Labeller:
    """Fit a labeller on generated pages by Adam; the same arguments give the same one."""
    rng = np.random.default_rng(seed)
    known = [training_page(rng) for _ in range(pages)]
    model = Labeller.fresh(rng)
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    spread = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(pages), max(1, pages // 32)):
            x, mask = padded([known[k][0] for k in batch])
            y = padded([known[k][1][:, None] for k in batch])[0][:, :, 0]
            step += 1
            for k, g in model.gradients(x, mask, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                model.weights[k] -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


# Blocks of pages that are labelled together, padding included; a longer page is read alone.
BLOCKS_TOGETHER = 20_000


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """Content blocks of each page, joined by an empty line."""
    split = [leaf_blocks(page) for page in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if split[k]), key=lambda k: len(split[k]))
    while order:  # pages of similar length are read together
        most = max(1, min(64, BLOCKS_TOGETHER // len(split[order[-1]])))
        group, order = order[-most:], order[:-most]
        x, mask = padded([np.array([block_vector(b) for b in split[k]]) for k in group])
        found = model.probabilities(x, mask) >= 0.5
        for column, k in enumerate(group):
            texts[k] = "\n\n".join(b.text for b, keep in zip(split[k], found[:, column]) if keep)
    return texts


def extracted(batches: Iterable[pa.RecordBatch], model: Labeller, html_column: str,
              text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index(html_column)
        texts = main_texts([page or "" for page in batch.column(place).to_pylist()], model)
        yield batch.remove_column(place).append_column(text_column, pa.array(texts, pa.string()))


def extract_main_text(pages: DataFrame, model: Labeller | None = None, html_column: str = "html",
                      text_column: str = "text") -> DataFrame:
    """Replace each page's HTML by its main text.

    The text holds the article's blocks in page order, joined by two line
    feeds; character references are decoded and white space is one space. It is
    empty for a null or empty page and for one without content. Other columns
    are kept; one already named ``text_column`` is replaced.
    """
    pages = pages.drop(text_column) if text_column != html_column else pages
    schema = StructType([*(f for f in pages.schema if f.name != html_column),
                         StructField(text_column, StringType())])
    return pages.mapInArrow(partial(extracted, model=model or trained_labeller(),
                                    html_column=html_column, text_column=text_column), schema)
