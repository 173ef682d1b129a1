"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ovalrank.llm import jaccard_join
from tests.llm.odd_rows import documents, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width=5):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(texts, percent=75):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
        if root == (root := [root[r] for r in root]):
            break
    return {i * 3: (len(s), root[i] * 3) for i, s in enumerate(sets)}


@pytest.mark.parametrize("group_grams", [2_000_000, 300])
def test_components_equal_all_pairs(spark, monkeypatch, group_grams):
    monkeypatch.setattr(jaccard_join, "GROUP_GRAMS", group_grams)
    texts = made_up_texts()
    got = jaccard_join.link_similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(texts)
    assert len(got) == len(texts)


def test_empty_table(spark):
    assert jaccard_join.link_similar_texts(documents(spark, ["a"]).limit(0)).count() == 0


def test_tree_clusters_equal_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.choice(500, 60, replace=False)
    sets = {tuple(np.unique(np.where(rng.random(60) < rng.choice([.03, .1, .2]), rng.choice(500, 60), base)).tolist()) for _ in range(150)}
    sets = [np.array(s) for s in sets]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    got = jaccard_join.cluster_sets(np.concatenate(sets), offsets, 75)
    root = list(range(len(sets)))
    for _ in range(20):
        for i, x in enumerate(sets):
            for j in range(i):
                both = len(np.intersect1d(x, sets[j]))
                if 100 * both >= 75 * (len(x) + len(sets[j]) - both):
                    root[i] = root[j] = min(root[i], root[j])
    assert got.tolist() == root


def test_repeats_are_counted_in_little_memory():
    def part(keys, grams, owners):
        return {"keys": keys, "grams": np.array(grams, "<u4").tobytes(), "owners": np.array(owners, "<u2").tobytes()}

    def counts(rows):
        table = pa.Table.from_pylist(rows, pa.schema({"keys": pa.list_(pa.int64()), "grams": pa.binary(), "owners": pa.binary()}))
        found = jaccard_join._count_repeated(table).to_pylist()
        return {k: sum(r["repeated"] for r in found if r["set_key"] == k) for k in {r["set_key"] for r in found} if k >= 0}

    # Key -1 stands for several sets; a row without owners holds counts.
    rows = [part([5, 9], [1, 2, 3], [0, 1, 1]), part([-1, 7], [3, 1, 4], [0, 1, 1]), part([5, 7], [2, 0], [])]
    assert counts(rows) == {5: 3, 9: 1, 7: 1}
    assert counts([part([5], [1], [0])]) == {}
    size = 1_000_000
    large = [part([i], np.arange(size) + i * (size - 10), np.zeros(size)) for i in range(3)]
    tracemalloc.start()
    try:
        assert counts(large) == {0: 10, 1: 20, 2: 10}
        assert tracemalloc.get_traced_memory()[1] < 25 * 3 * size
    finally:
        tracemalloc.stop()
