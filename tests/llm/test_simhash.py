"""SimHash fingerprints and their components against all pairs. All texts are made up."""

import random

import numpy as np
import pytest
import xxhash

from deckwatch.llm import simhash

SCHEMA = "doc_id long, text string, print string, component string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: list[int], prints: list[int], bits: int) -> dict[int, int]:
    values = np.array(prints, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= bits
    found = np.array(ids)
    while True:
        least = np.array([found[row].min() for row in near])
        if (least == found).all():
            return dict(zip(ids, found.tolist()))
        found = least


@pytest.mark.parametrize("group_points", [3, 1 << 15])
def test_components_match_all_pairs(spark, group_points):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(200)]
    base = rng.choices(words, k=400)
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one", " ".join(base).upper()]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randint(0, 12)):
            near[rng.randrange(400)] = rng.choice(words)
        texts.append("  ".join(near))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    prints = [plain_fingerprint(text) for text in texts]
    least = smallest_reachable(list(range(len(texts))), prints, 3)
    docs = spark.createDataFrame([*rows, rows[9], (None, "one two", "x", "y")], SCHEMA).repartition(3)
    result = simhash.simhash_documents(docs, group_points=group_points).collect()
    assert len(result) == len(texts) + 2
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", least[r.doc_id])
               for r in result if r.doc_id is not None)
    assert [r.component_id for r in result if r.doc_id is None] == [3]


@pytest.mark.parametrize("count", [1, 10 ** 7, 10 ** 12])
def test_near_fingerprints_agree_on_a_mask(count):
    rng = random.Random(count)
    masks = simhash.block_masks(count, 3)
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not difference & mask for mask in masks)


def test_a_group_is_linked_by_few_links():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (2000, 2)).astype(np.uint64)
    prints = np.unique(np.uint64(12345) ^ flips[:, 0] ^ flips[:, 1])
    a, b = simhash.group_links(prints, 3)
    assert len(a) == len(prints) - 1
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 3).all()


def test_an_empty_table_has_no_components(spark):
    assert simhash.simhash_documents(spark.createDataFrame([], SCHEMA)).count() == 0
