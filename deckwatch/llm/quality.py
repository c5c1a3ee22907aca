"""Quality rules for texts, run as a short-circuit cascade.

A text is kept if it passes every rule, so the order of the rules changes only
the cost. Cost and selectivity of each rule are estimated on a sample; the rule
that rejects most per second of work goes first, then the next best on what is
left. Measurements are made when a rule first asks for them and then shared.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import SPACES, byte_texts

SYMBOLS = "#*$%&|<>"
# Letters (and all of other scripts) become "a", white space " ", the rest ".".
LETTER_MAP = bytes(ord("a") if b >= 128 or chr(b).isalpha() else 32 if b in SPACES else ord(".")
                   for b in range(256))


class Measured:
    """A text with its measurements, each made once and only on demand."""

    def __init__(self, raw: bytes):
        self.raw = raw

    @cached_property
    def text(self) -> str:
        return self.raw.decode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.raw.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lettered_words(self) -> int:
        """Words that hold a letter."""
        return len(re.findall(b"a[^ ]*", self.raw.translate(LETTER_MAP)))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that the text holds twice or more."""
        if self.n_words < 4:
            return 0
        known: dict[bytes, int] = {}
        ids = np.array([known.setdefault(word, len(known)) for word in self.words], np.int64)
        pairs = ids[:-1] * len(known) + ids[1:]
        if len(known) >= 1 << 21:  # keep three ids within 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True,
                                     return_counts=True)
        starts = np.flatnonzero(count[window] > 1)
        inside = np.zeros(len(ids), bool)
        for shift in range(3):
            inside[starts + shift] = True
        return int(inside.sum())


@dataclass(frozen=True)
class Rule:
    """A named test that a text of good quality passes."""

    name: str
    passes: Callable[[Measured], bool]


def enough_words(t: Measured) -> bool:
    return t.n_words >= 50


def little_repetition(t: Measured) -> bool:
    return 100 * t.n_repeat_words <= 50 * t.n_words


def usual_word_length(t: Measured) -> bool:
    return 3 * t.n_words <= t.word_chars <= 10 * t.n_words


def few_symbols(t: Measured) -> bool:
    return 10 * t.n_symbols <= t.n_words


def mostly_lettered(t: Measured) -> bool:
    return 10 * t.lettered_words >= 8 * t.n_words


def few_repeated_lines(t: Measured) -> bool:
    return 2 * t.n_dup_lines <= len(t.lines)


BASE_RULES = (Rule("enough_words", enough_words), Rule("little_repetition", little_repetition))
RULES = (*BASE_RULES, Rule("usual_word_length", usual_word_length), Rule("few_symbols", few_symbols),
         Rule("mostly_lettered", mostly_lettered), Rule("few_repeated_lines", few_repeated_lines))


def trials(batches: Iterable[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    """Seconds and outcome of every rule on every sampled text, each rule on its own."""
    for batch in batches:
        rows = []
        for row, raw in enumerate(byte_texts(batch, "text")):
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                passed = rule.passes(Measured(raw))
                rows.append((hash(raw), row, k, time.perf_counter() - began, not passed))
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame(rows, columns=["text", "row", "rule", "seconds", "rejected"]),
            preserve_index=False)


def cascade_order(outcomes: pd.DataFrame, rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """Rules by rejections per second among the texts that earlier ones let pass."""
    cost = outcomes.groupby("rule").seconds.mean()
    left = outcomes.pivot_table(index=["text", "row"], columns="rule", values="rejected",
                                aggfunc="max").astype(bool)
    order: list[int] = []
    while len(order) < len(rules):
        rest = [k for k in range(len(rules)) if k not in order]
        if cost.empty:
            order += rest
            break
        best = max(rest, key=lambda k: (left[k].sum() / cost[k], -cost[k]))
        order.append(best)
        left = left[~left[best]]
    return tuple(rules[k] for k in order)


def planned_cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000,
                    text_column: str = "text") -> tuple[Rule, ...]:
    """Order the rules by about ``sample_rows`` rows; this never changes a verdict."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text_column).alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = sample.mapInArrow(partial(trials, rules=rules),
                              "text long, row long, rule long, seconds double, rejected boolean")
    return cascade_order(found.toPandas(), rules)


def judged(batches: Iterable[pa.RecordBatch], rules: tuple[Rule, ...], base: tuple[Rule, ...],
           measures: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        verdicts, values = [], {name: [] for name in measures}
        for raw in byte_texts(batch, "text"):
            text = Measured(raw)
            verdicts.append((all(rule.passes(text) for rule in rules),
                             not all(rule.passes(text) for rule in base) if base else None))
            for name, column in values.items():
                column.append(getattr(text, name))
        kept, failed = zip(*verdicts) if verdicts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(v, pa.int64()) for v in values.values()),
             pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_())],
            names=["id", *measures, "base_failed", "kept"])


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] | None = None,
                     base: tuple[Rule, ...] = BASE_RULES, measures: tuple[str, ...] = (),
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Whether each text passes all rules, in the cascade's order.

    Returns one row per input row: the id, the asked ``measures`` (attributes
    of ``Measured``), base_failed (a ``base`` rule rejects the text) and kept.
    Asking for measures makes them for every text, also those rejected early.
    A null text counts as empty, which has no words and is rejected. An empty
    table gives an empty result.
    """
    cascade = rules if rules is not None else planned_cascade(docs, text_column=text_column)
    id_type = docs.schema[id_column].dataType.simpleString()
    fields = "".join(f", {name} long" for name in measures)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(judged, rules=cascade, base=base, measures=measures),
        f"id {id_type}{fields}, base_failed boolean, kept boolean")
    return found.withColumnRenamed("id", id_column)
