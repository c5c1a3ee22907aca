"""Token alignment against the sets of all token ends. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from deckwatch.llm import alignment, packing, queries
from deckwatch.llm.tokens import encode, encoder

SCHEMA = "doc_id long, text string, block string, links string, code int"
PIECES = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def byte_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_alignment(text: str, byte_tokenizer, pieces):
    """Ids, groups and linked id pairs from the sorted union and intersection of all ends."""
    a, b = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    table = sorted(alignment.rank_table(queries.tokenizer_ranks()).items(), key=lambda item: item[1])
    ends_a = np.cumsum([len(table[i][0]) for i in a])
    ends_b = np.cumsum([1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
                        for i in b])
    cuts = np.union1d(ends_a, ends_b)
    links = [(a[i], b[j]) for i, j in zip(np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts))]
    groups, i, j = [], 0, 0
    for end in np.intersect1d(ends_a, ends_b):
        i2, j2 = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
        groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
        i, j = i2, j2
    return len(a), len(b), ";".join(groups), links


def test_alignment_matches_all_ends(spark, byte_tokenizer):
    rng = random.Random(2)
    parts = ["The", " quick", "brown", "\n\n", "   ", "überaus", "日本語", "🙂", "<|endoftext|>", "</s>", "1234",
             "it's", "\t", "antidisestablishment", " a", ".", "é", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 5, 400]))) for _ in range(40)] + [" ", "x", "x" * 5000]
    odd = [None, "", "a ▁ that isn't given back"]
    rows = [(i, text, "x", "y", 1) for i, text in enumerate([*texts, *odd])] + [(None, "x", "x", "y", 1)]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=queries.tokenizer_file(PIECES))
    expected = {i: plain_alignment(t, byte_tokenizer, pieces) for i, t in enumerate(texts)}
    expected[None] = expected[texts.index("x")]
    count = Counter(link for *_, links in expected.values() for link in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = alignment.align_tokenizers(docs, queries.tokenizer_ranks(), queries.tokenizer_file(PIECES)).collect()
    assert len(result) == len(rows)
    for r in result:
        n_a, n_b, groups, links = expected.get(r.doc_id, (0, 0, "", []))
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.n_best == sum(count[link] == most[link[1]] for link in links)
        assert r.count_sum == sum(count[link] for link in links)


def test_long_runs_are_jumped():
    rng = np.random.default_rng(1)
    for _ in range(200):
        ends = np.arange(1, 300)
        keep = [np.append(rng.random(298) > rng.choice([0, 0.02, 0.5]), True) for _ in range(2)]
        a, b = (ends[k].astype(np.int64) for k in keep)
        assert alignment.shared_stretches(a, b) == np.union1d(a, b).tolist()


def test_white_space_of_any_length_is_encoded(spark, byte_tokenizer):
    encoding = encoder(queries.tokenizer_ranks())
    for text in (" " * 1_000_000 + "x", "a" + " \n" * 80_000 + "b\t c" + "\t" * 150_000):
        assert encode(encoding, text, special=False).tolist() == \
            byte_tokenizer.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, queries.tokenizer_ranks())
    assert pieces.agg({"length": "sum"}).first()[0] == 1_000_001


def test_an_empty_table_aligns_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.align_tokenizers(empty, queries.tokenizer_ranks(),
                                      queries.tokenizer_file(PIECES)).count() == 0
