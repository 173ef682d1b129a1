"""Removal of repeated passages against a plain scan over all windows."""

from __future__ import annotations

import re

import numpy as np

from ovalrank.llm.fm_index import FmIndex
from ovalrank.llm.substring_dedup import remove_repeated_passages
from tests.llm.odd_rows import documents, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, window=13):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j:j + window]), i)
    out = {}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j:j + window])] < i for k in range(j, j + window)}
        out[i * 3] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_removed_words_equal_a_plain_scan(spark):
    texts = made_up_texts(vocabulary=120)
    got = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute(texts)
    assert len(got) == len(texts) and sum(r.n_removed for r in got) > 300


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, ["a"]).limit(0)).count() == 0


def test_index_counts_every_pattern():
    rng = np.random.default_rng(5)
    sequences = [rng.integers(1, 5, rng.integers(4, 12)) for _ in range(40)]
    text, first = np.concatenate(sequences), np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    index = FmIndex(text, first)
    ends = np.concatenate([np.arange(a + 4, b + 1) for a, b in zip(first[:-1], first[1:])])
    length, low, high = index.matches(text, ends, 4)
    grams = [tuple(s[i:i + 4]) for s in sequences for i in range(len(s) - 3)]
    for end, n, a, b in zip(ends, length, low, high):
        count = grams.count(tuple(text[end - 4:end]))
        assert (n == 4) == (count > 1) and (b - a == count or count == 1)
