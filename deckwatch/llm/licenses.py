"""Find license notices in texts by patience alignment with templates.

Words that occur once in the text and once in the template anchor the
alignment. The longest increasing run of anchors is kept, and the gaps between
them are aligned in the same way. The share of the template's words that find
their place is its coverage, so edited notices are found as well. Only the
words that tell a license from its relatives must all be there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import byte_texts
from deckwatch.llm.notices import usual_notices

EDGES = b".,;:!?\"'()[]{}<>#*$%&|/\\=_~-`"
# These say the same before a number, or nothing.
NUMBERING = {b"", b"version", b"v", b"ver", b"edition"}
# Words too common to look a notice up by.
SMALL = {b"the", b"a", b"under", b"of", b"or", b"by", b"any", b"to"}
CURLY = [quote.encode() for quote in "\u2018\u2019\u201c\u201d"]
# A number at a word's end, perhaps after v, and the .0 that it may do without.
VERSION = re.compile(rb"^v?(\d[\d.]*?|.*?\d)(?:\.0)?(\+?)$")
SPDX_TAG = b"SPDX-License-Identifier:"


class Template(NamedTuple):
    """A notice's words and the ranges of its telling words; texts are searched for the first."""

    license: str
    words: list[bytes]
    telling: list[tuple[int, int]]


def plain(text: bytes) -> bytes:
    """Lower case, with one spelling of license and straight quotes."""
    text = text.lower().replace(b"licence", b"license")
    for quote in CURLY:
        text = text.replace(quote, b'"')
    return text


def notice_words(text: bytes) -> tuple[list[bytes], list[int]]:
    """Words of a plain text without the punctuation around them, and their places.

    Comment marks and words like "version" are left out; v2.0 and 2 are alike.
    """
    words, places = [], []
    for place, word in enumerate(text.split()):
        word = word.strip(EDGES)
        if word not in NUMBERING:
            if word[-1:].isdigit() or word[-1:] == b"+":
                word = VERSION.sub(rb"\1\2", word)
            words.append(word)
            places.append(place)
    return words, places


def template(license_id: str, text: str) -> Template:
    """Words in {braces} are telling; without braces, all are."""
    words: list[bytes] = []
    telling = []
    for i, part in enumerate(re.split("[{}]", text)):
        start = len(words)
        words += notice_words(plain(part.encode()))[0]
        if i % 2:
            telling.append((start, len(words)))
    return Template(license_id, words, telling or [(0, len(words))])


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs that increase on both sides, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(b)
            piles.append(i)
        else:
            tops[pile], piles[pile] = b, i
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def aligned(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Matching positions of text and template words, increasing on both sides."""
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {word: j for j, word in enumerate(template[b:b_end], b) if there[word] == 1}
        anchors = increasing([(i, place[word]) for i, word in enumerate(text[a:a_end], a)
                              if here[word] == 1 and word in place])
        found += anchors
        edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
        if anchors:
            todo += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(edges, edges[1:])]
    return sorted(found)


class Templates:
    """Templates by their first telling words."""

    def __init__(self, templates: Iterable[Template]):
        self.starting: dict[tuple[bytes, ...], list[Template]] = defaultdict(list)
        # For each word that texts are searched for: where it stands in telling words, and their number.
        self.shapes: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for t in templates:
            key = tuple(t.words[slice(*t.telling[0])])
            if key:
                self.starting[key].append(t)
                rare = max(range(len(key)), key=lambda i: (key[i] not in SMALL, len(key[i])))
                self.shapes[key[rare]].add((rare, len(key)))

    def starts(self, words: list[bytes]) -> Iterator[tuple[int, Template]]:
        """Places of first telling words in a text."""
        for i, word in enumerate(words):
            for before, length in self.shapes.get(word, ()):
                if i >= before:
                    for t in self.starting.get(tuple(words[i - before:i - before + length]), ()):
                        yield i - before, t


def placed(words: list[bytes], start: int, t: Template) -> list[tuple[int, int]]:
    """Alignment of a template whose first telling words stand at ``start``; empty if others don't."""
    a, b = t.telling[0]
    slack = len(t.words) // 4 + 1
    low, high = max(0, start - a - slack), start + b - a
    pairs = [(low + i, j) for i, j in aligned(words[low:start], t.words[:a])]
    pairs += [(start + k, a + k) for k in range(b - a)]
    pairs += [(high + i, b + j) for i, j in
              aligned(words[high:high + len(t.words) - b + slack], t.words[b:])]
    place = {j: i for i, j in pairs}
    whole = all(place.get(j, -1) == place.get(first, -2) + j - first
                for first, end in t.telling for j in range(first, end))
    return pairs if whole else []


def tagged(text: bytes) -> Iterator[tuple[int, int, str, float]]:
    """SPDX tags: first and last word, license expression as written, and 1."""
    if SPDX_TAG not in text:
        return
    words = text.split()
    for i, word in enumerate(words):
        if SPDX_TAG in word:
            rest = word.split(SPDX_TAG, 1)[1]
            parts, last = ([rest], i) if rest else (words[i + 1:i + 2], i + 1)
            while words[last + 1:last + 2] and words[last + 1] in (b"AND", b"OR", b"WITH"):
                parts += words[last + 1:last + 3]
                last += 2
            expression = re.match(rb"[\w.+:() -]*", b" ".join(parts))[0].rstrip(b".:- ")
            while expression.endswith(b")") and expression.count(b")") > expression.count(b"("):
                expression = expression[:-1]
            if expression:
                yield i, min(last, len(words) - 1), expression.decode("utf-8", "replace"), 1.0


def notices(text: bytes, templates: Templates, coverage: float) -> list[tuple[str, float, int, int]]:
    """License, coverage, first and last word of each notice; the longest where they overlap."""
    best = sorted(tagged(text))
    lower = plain(text)
    if any(word in lower for word in templates.shapes):
        words, places = notice_words(lower)
        found = []
        for start, t in templates.starts(words):
            pairs = placed(words, start, t)
            if pairs and len(pairs) >= coverage * len(t.words) - 1e-9:
                found.append((-len(pairs), -len(pairs) / len(t.words), t.license,
                              places[pairs[0][0]], places[pairs[-1][0]]))
        for _, share, name, first, last in sorted(found):
            i = bisect_left(best, (last + 1,))
            if not i or best[i - 1][1] < first:
                best.insert(i, (first, last, name, -share))
    return [(name, share, first, last) for first, last, name, share in best]


def notice_rows(batches: Iterable[pa.RecordBatch], templates: Templates,
                coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(byte_texts(batch, "text")):
            for notice in notices(text, templates, coverage):
                rows.append(row)
                found.append(notice)
        name, share, first, last = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(name, pa.string()),
             pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
            names=["id", "license", "coverage", "first_word", "last_word"])


def license_notices(docs: DataFrame, templates: dict[str, str | list[str]] | None = None,
                    coverage: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """License notices of every text, one row each.

    Returns the id, license, coverage (share of the template's words found in
    order), and the first and last word of the notice, counted from 0. Of
    overlapping matches the one with more words found stays, then the higher
    coverage. Texts without a notice, also null and empty ones, have no row.

    ``templates`` has one or more wordings of each license. Their words in
    {braces} must be found without others between them; without braces, all
    must. By default these are the one-line notices, file headers and texts of
    the usual licenses. SPDX-License-Identifier tags count as well; their
    license is the expression as written.
    """
    wordings = usual_notices() if templates is None else templates
    known = Templates(template(name, text) for name, texts in wordings.items()
                      for text in ([texts] if isinstance(texts, str) else texts))
    id_type = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(notice_rows, templates=known, coverage=coverage),
        f"id {id_type}, license string, coverage double, first_word long, last_word long")
    return found.withColumnRenamed("id", id_column)
