"""Corpus operators against brute force on small rows that the tests build.

All texts are made up. They include null and empty texts, repeated rows, ties
and columns whose names the operators also use.
"""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deckwatch.llm import html, licenses, lines, mixing, neighbours, notices, packing, quality
from deckwatch.llm import queries, repeats, similar, toxicity

SCHEMA = "doc_id long, text string, source string, kept string, size string"


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(300)]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice("   \n") for _ in range(n))

    base, shared = text(300), text(120)
    near = base.split(" ")
    near[40] = "changed"
    return [base, base.upper(), " ".join(near), text(80) + shared + text(50), shared + text(200),
            text(5000), "ab" * 700, "one two", "ONE  two\n", "", None, " \n\t", base, text(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x", "y") for i, t in enumerate(made_texts())]
    rows += [rows[3], (None, "no id here, but a longer line", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_every_operator_takes_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = toxicity.Model(np.array([1]), np.array([1.0]), 0.0)
    for result in (packing.pack_documents(empty, queries.tokenizer_ranks()),
                   lines.drop_repeated_lines(empty), repeats.remove_repeats(empty),
                   similar.similar_documents(empty), mixing.mix_sources(empty),
                   quality.quality_verdicts(empty), licenses.license_notices(empty),
                   toxicity.score_toxicity(empty, model)):
        assert result.count() == 0


def test_packing_round_trip(docs):
    capacity = 64
    pieces = packing.pack_documents(docs, queries.tokenizer_ranks(), capacity).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for row in docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        start = 0
        for k, n in enumerate(packing.piece_lengths(len(ids), capacity)):
            expected[(str(row.doc_id), k, start, n, zlib.crc32(ids[start:start + n].tobytes()))] += 1
            start += n
    found = Counter((str(None if p.doc_id != p.doc_id else int(p.doc_id)), p.piece, p.start, p.length,
                     p.ids_crc32) for p in pieces.itertuples())
    assert found == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= capacity
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / capacity + 2


def test_lines_of_earlier_documents_go(docs):
    last = 1 << 63
    rows = [(last if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()]
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), last), doc)
    expected = Counter()
    for doc, text in rows:
        kept = [line for line in (text or "").split("\n")
                if len(key(line)) < 10 or first[key(line)] == doc]
        expected["\n".join(kept)] += 1
    found = lines.drop_repeated_lines(docs).collect()
    assert Counter(r.text or "" for r in found) == expected
    assert found[0].kept == "x" or found[0].kept is None


def test_a_line_across_partitions_keeps_its_first_document():
    End = type("End", (), {})
    ends = []
    for part, high, doc, single in [(0, 5, 3, False), (1, 5, 9, True), (2, 7, 1, False)]:
        end = End()
        end.part, end.high, end.low, end.doc, end.single = part, high, 0, doc, single
        ends.append(end)
    assert lines.carried_keys(ends) == {1: (5, 0, 3), 2: (5, 0, 3)}


def test_repeated_strings_go_everywhere(docs):
    length = 200
    texts = [(r.text or "").encode() for r in docs.collect()]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for text in texts:
        keep = np.ones(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                keep[i:i + length] = False
        expected[np.frombuffer(text, np.uint8)[keep].tobytes()] += 1
    found = repeats.remove_repeats(docs, length).collect()
    assert Counter(bytes(r.kept) for r in found) == expected


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = words_of(row.text)
        grams = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets[row.doc_id] = grams
    component = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = similar.similar_documents(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        doc: (len(sets[doc]), component[doc]) for doc in sets}


def test_near_duplicates_of_a_group_in_blocks(docs, monkeypatch):
    def no_pairs(batches, similarity):
        for _ in batches:
            yield similar.pair_rows(np.zeros(0, np.int64), np.zeros(0, np.int64))

    whole = similar.similar_documents(docs).collect()
    monkeypatch.setattr(similar, "GROUP_POINTS", 2)
    monkeypatch.setattr(similar, "neighbour_pairs", no_pairs)  # leaves all pairs to the groups
    assert Counter(similar.similar_documents(docs).collect()) == Counter(whole)


def test_form_letters_need_little_memory():
    """Made-up sets of 1,000 n-grams with 850 in common: alike by coarse counts, not by fine ones."""
    rng, n = np.random.default_rng(6), 2500
    common = rng.integers(0, 1 << 40, 850)
    fine = [np.bincount(np.append(common, rng.integers(0, 1 << 40, 150)) % similar.FINE_GROUPS,
                        minlength=similar.FINE_GROUPS).astype(np.int32) for _ in range(n)]
    ids = pa.array(np.arange(n))
    same = pa.array(np.zeros(n, np.int64))
    batch = pa.RecordBatch.from_arrays(
        [same, ids, pa.array(np.full(n, 1000)), ids, same,
         similar.binary([f.reshape(-1, similar.GROUPS).sum(axis=0, dtype=np.int32) for f in fine]),
         pa.array([zlib.compress(f.tobytes(), 1) for f in fine], pa.binary())],
        names=["group", "doc", "n", "component", "block", "counts", "fine"])
    tracemalloc.start()
    found = sum(b.num_rows for b in similar.tree_pairs([batch], 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found < n and peak < 120e6


def test_near_duplicates_go_whatever_their_ids(spark):
    """Made-up rows without an id, or with one that another text has, too."""
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdef", k=6)) for _ in range(100)) for _ in range(4)]
    rows = [(1, texts[0]), (None, texts[0] + " more"), (None, texts[1]), (None, texts[1] + " more"),
            (1, texts[2]), (2, texts[3]), (2, texts[3]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.text or "").removesuffix(" more") for r in kept) == sorted([*texts, ""])


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), ["a", "b", "c", None][min(3, rng.randrange(12))])
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).toPandas()
    assert mixed.copies.between(0, 3).all()
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source.fillna("~")).sum()
    target = mixed.groupby(mixed.source.fillna("~")).target.first()
    assert (abs(taken - target) <= 60).all()
    assert target.sum() == pytest.approx(mixed["size"].sum())


def test_mix_prefers_longer_documents_and_takes_clashing_names(spark):
    rng = random.Random(4)
    rows = [(i, "word " * (1500 if i % 2 else 60), "ab"[rng.randrange(8) // 7], 1, 2, 3, 4, 5) for i in range(2000)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, odds int, last int, certain int, samples int, target int")
    mixed = mixing.mix_sources(docs, preference=mixing.longer_first()).where("source = 'a'").toPandas()
    assert (mixed.odds == 1).all() and (mixed["last"] == 2).all()
    long = mixed["size"] > 100
    assert mixed.copies[long].mean() > mixed.copies[~long].mean() + 0.05
    assert abs((mixed["size"] * mixed.copies).sum() - mixed.target.iloc[0]) <= 1500


def test_quality_measures_and_order(docs):
    found = quality.quality_verdicts(docs, measures=("n_words", "n_repeat_words")).collect()
    by_id = {r.doc_id: r for r in found}
    for row in docs.where("doc_id is not null").collect():
        words = (row.text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:]))
                  if windows[w] > 1 for k in range(3)}
        assert (by_id[row.doc_id].n_words, by_id[row.doc_id].n_repeat_words) == (
            len(words), len(inside))
        assert not (by_id[row.doc_id].kept and by_id[row.doc_id].base_failed)
    reverse = quality.quality_verdicts(docs, rules=quality.RULES[::-1]).collect()
    assert Counter((r.doc_id, r.kept) for r in reverse) == Counter((r.doc_id, r.kept) for r in found)


def test_vectors_of_other_lengths_change_nothing(spark):
    rows = [(i, [math.cos(i), math.sin(i)]) for i in range(20)]
    schema = "vec_id long, embedding array<double>"
    alone = spark.createDataFrame(rows, schema)
    mixed = spark.createDataFrame([*rows, (20, [1.0, 2.0, 3.0]), (21, [1.0, 2.0, 2.0])], schema)
    found = {r for r in neighbours.nearest_neighbours(mixed, mixed.where("vec_id % 10 = 0"), k=3).collect()}
    expected = neighbours.nearest_neighbours(alone, alone.where("vec_id % 10 = 0"), k=3).collect()
    assert {r for r in found if r.query_id < 20} == set(expected) and len(expected) == 6
    assert [r.vec_id for r in found if r.query_id == 20] == [21]


def test_neighbours_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2000, 32))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [0.0] * 32), (5001, [float("nan")] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 3")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(rows.vec_id) & set(np.argsort(-scores)[:5]))
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], atol=1e-12)
    assert hits >= 0.9 * 5 * found.query_id.nunique()
    assert found[(found.query_id == 3) & (found["rank"] == 1)].vec_id.item() == 7


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.1])] * 6 + [(i, [1.0, float(i)]) for i in range(2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_license_notices_survive_edits(spark):
    texts = ["x y z. Released under the MIT License. More.",
             "This work is** licensed under the GNU General Public License, edition 3.",
             "no notice", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.license, r.first_word) for r in licenses.license_notices(docs).collect()}
    assert found == {0: ("MIT", 3), 1: ("GPL-3.0-only", 0)}


def test_related_licenses_are_told_apart(spark):
    expected = {"This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
                "Licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0-only",
                "Licensed under the GNU GPL v3.0 or later.": "GPL-3.0-or-later",
                "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
                "Licensed under the Apache License, Version 1.1.": "Apache-1.1",
                "Distributed under the terms of the MIT License.": "MIT",
                "Released under the EUPL License.": None, "Released under the Other MIT License.": None}
    docs = spark.createDataFrame([(text,) for text in expected], "text string")
    found = licenses.license_notices(docs, id_column="text").collect()
    assert sorted((r.text, r.license) for r in found) == sorted(
        (text, name) for text, name in expected.items() if name)


def test_license_texts_headers_and_tags_are_found(spark):
    """The names of the holders are made up."""
    mit = notices.TEXTS["MIT"][0].translate({ord("{"): None, ord("}"): None})
    expected = {
        "Copyright 2020 A. Holder\n\n" + mit.replace("Software without", "Softwares without"): "MIT",
        notices.whole("GPL-3", "Version 3").translate({ord("{"): None, ord("}"): None}): "GPL-3.0-only",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of "
        "the GNU General Public License as published by\n# the Free Software Foundation, either version 2 "
        "of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the "
        "hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
        "# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for "
        "more details.\n": "GPL-2.0-or-later",
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint a;": "(MIT OR Apache-2.0)"}
    docs = spark.createDataFrame([(text,) for text in expected], "text string")
    found = licenses.license_notices(docs, id_column="text").collect()
    assert sorted((r.text, r.license) for r in found) == sorted(expected.items())


def test_toxicity_learns_held_out_words(spark):
    """Made-up insults mark the toxic rows."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("lmnopqr", k=6)) for _ in range(200)]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["Zorkface", "zorkhead", "grubwit"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train_toxicity(docs.where("doc_id < 400"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).toPandas()
    assert ((scored.toxicity >= 0.5) == (scored.label == 1)).mean() > 0.95


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><ul><li>'
            '<a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav><article><h1>A &amp; B'
            '</h1><p>First  <b>bold</b>\nline of the story. It goes on.</p><p>Second part of it, also '
            'with some words.</p></article><footer>&copy; all rights reserved</footer></body></html>')
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in html.extract_main_text(pages).collect()}
    assert found == {1: "A & B\n\nFirst bold line of the story. It goes on.\n\nSecond part of it, "
                        "also with some words.", 2: "", 3: ""}


def test_a_very_long_page_needs_little_memory():
    page = "<article>" + "".join(f"<p>Part {i} of a long story, told in full.</p>" for i in range(6000)) + "</article>"
    model = html.trained_labeller()
    tracemalloc.start()
    texts = html.main_texts([page, "<p>Short one.</p>"] * 3, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts[0].count("of a long story") == 6000
    assert peak < 200 << 20
