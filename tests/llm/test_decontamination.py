"""Benchmark texts in documents against a plain scan over all windows."""

from __future__ import annotations

import re

from ovalrank.llm.decontamination import find_benchmark_texts
from tests.llm.odd_rows import documents, made_up_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, items, window=10):
    out = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(window, len(w))
            targets = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if w and item is not None else set()
            for j in range(len(own) - n + 1):
                if tuple(own[j:j + n]) in targets:
                    hit |= set(range(j, j + n))
                    found.add(item)
        out[i * 3] = (len(own), sorted(hit), found)
    return out


def test_hits_equal_a_plain_scan(spark):
    texts = made_up_texts(vocabulary=150)
    items = [(1, " ".join(texts[0].split()[5:40])), (2, texts[2]), (3, None), (4, ""), (5, "one TWO three"), (None, texts[4]),
             (6, " ".join((texts[6] or "").split()[:10])), (2, texts[2]), (7, "w1"), (8, "never seen words here at all in any text of this"),
             (9, "Été straße"), (10, "ab " * 30)]
    table = spark.createDataFrame([(t, i, 0) for i, t in items], "text string, item_id long, words int")
    got = find_benchmark_texts(documents(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.hits, set(r["items"])) for r in got} == brute(texts, items)
    assert len(got) == len(texts)


def test_empty_tables(spark):
    docs = documents(spark, ["a b c", None])
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_benchmark_texts(docs.limit(0), items).count() == 0
    assert [r.hits for r in find_benchmark_texts(docs, items.limit(0)).collect()] == [[], []]
