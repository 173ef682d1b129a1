"""Ranked search for the words of a query in all documents, by Block-Max MaxScore.

The index is a table with one row per shard, a few thousand documents in order of their
length. It holds a posting list per term, in blocks of 256 documents, and the most favourable
word count and text length of each block. From these follows the most that a block can add to
a score. A search reads a query's lists by falling bound until the rest can't lift a new
document among the best; those are the essential lists. The other lists only complete the
documents found, and their blocks stay packed where the bound shows that it is of no use.
Every task keeps its best documents of each query, and Spark merges these.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovalrank.llm import spans
from ovalrank.llm.tables import read_table, stored

#: Bytes of text and number of documents at which a shard ends.
SHARD_BYTES = 32 << 20
SHARD_DOCUMENTS = 16_384

#: Queries that are searched for in one pass over the index.
QUERIES_AT_ONCE = 2000

_TERM = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_NO_ID = np.iinfo(np.int64).max  # sorts last
_INTS = ["lengths", "lists", "blocks", "block_sizes", "block_counts", "block_lengths", "large_at", "large"]
INDEX_SCHEMA = ("documents long, words long, ids array<long>, terms array<long>, frequencies array<int>, "
                + ", ".join(f"{c} array<int>" for c in _INTS) + ", places binary, counts binary")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts (runs of letters, digits and non-ASCII characters, A-Z as a-z), and where each text's start."""
    words = spans.Words(texts, _TERM)
    return words.hashes(spans.LOWER_CODES).astype(np.int64), words.first


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _pack(ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """The row of one shard from its documents and its (document, term, count) postings."""
    order = np.lexsort((ids, lengths))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    doc = place[doc]
    by_term = np.lexsort((doc, term))
    doc, term, count = doc[by_term], term[by_term], count[by_term]
    ids, lengths = ids[order], lengths[order]
    new_list = np.flatnonzero(np.diff(term, prepend=term[:1] - 1))
    key = np.stack([term, doc >> 8])
    new_block = np.flatnonzero((np.diff(key, axis=1, prepend=key[:, :1] - 1) != 0).any(axis=0))
    at = np.flatnonzero(count > 255)
    most, least = (np.maximum.reduceat(count, new_block), np.minimum.reduceat(lengths[doc], new_block)) if len(doc) else (count, count)
    parts = {
        "ids": pa.array(ids, pa.int64(), mask=ids == _NO_ID), "terms": term[new_list], "frequencies": np.diff(new_list, append=len(doc)),
        "lengths": lengths, "lists": np.diff(np.searchsorted(new_block, new_list), append=len(new_block)), "blocks": doc[new_block] >> 8,
        "block_sizes": np.diff(new_block, append=len(doc)), "block_counts": most, "block_lengths": least, "large_at": at, "large": count[at]}
    columns = [pa.array([len(ids)], pa.int64()), pa.array([lengths.sum()], pa.int64())]
    for name, values in parts.items():
        values = values if isinstance(values, pa.Array) else pa.array(values, pa.int64() if name == "terms" else pa.int32())
        columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    columns += [pa.array([(doc & 255).astype(np.uint8).tobytes()]), pa.array([np.minimum(count, 255).astype(np.uint8).tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["documents", "words", *parts, "places", "counts"])


def build_index(docs: DataFrame, terms: np.ndarray | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents with a term. Ids are whole numbers; they may be null or repeated.

    With ``terms``, ascending term hashes, only their lists are written; the lengths of texts still count all terms.
    """

    def run(batches):
        held, size = [], 0
        for batch in spans.slabs(batches, 1):
            found, first = _terms(batch.column(1))
            lengths, row = np.diff(first), np.repeat(np.arange(len(batch)), np.diff(first))
            if terms is not None:
                at = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
                known = terms[at] == found if len(terms) else np.zeros(len(found), dtype=bool)
                row, at, names = row[known], at[known], terms
            else:
                names, at = np.unique(found, return_inverse=True)
            keys, count = np.unique(row * max(len(names), 1) + at, return_counts=True)
            some = np.flatnonzero(lengths)
            ids = batch.column(0).cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            before = sum(len(h[0]) for h in held)
            doc = before + np.searchsorted(some, keys // max(len(names), 1))
            held.append((ids[some], lengths[some], doc, names[keys % max(len(names), 1)] if len(keys) else keys, count))
            size += batch.column(1).nbytes
            if size >= SHARD_BYTES or before + len(some) >= SHARD_DOCUMENTS:
                yield _pack(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield _pack(*map(np.concatenate, zip(*held)))

    return stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, INDEX_SCHEMA), "lexical_index")


class _Shard:
    """One row of the index with the numbers of the whole corpus applied to it."""

    def __init__(self, batch: pa.RecordBatch, row: int, documents: int, words: int):
        part = {c: batch.column(c)[row].values for c in ["ids", "terms", *_INTS]}
        self.ids = part["ids"].fill_null(_NO_ID).to_numpy()
        self.terms = part["terms"].to_numpy()
        lengths, self.lists, self.blocks, sizes, counts, shortest, at, large = (part[c].to_numpy().astype(np.int64) for c in _INTS)
        scale = lambda n: 8 * (10 + 90 * n * documents // words)
        self.scale, self.lists, self.sizes, self.first = scale(lengths), _starts(self.lists), sizes, _starts(sizes)
        self.places = np.frombuffer(batch.column("places")[row].as_buffer(), dtype=np.uint8)
        self.counts = np.frombuffer(batch.column("counts")[row].as_buffer(), dtype=np.uint8)
        self.large_at, self.large = at, large
        self.most = 1_000_000_000 * counts // (1000 * counts + scale(shortest))  # by block
        self.bounds = np.maximum.reduceat(self.most, self.lists[:-1]) if len(self.terms) else self.most
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in these blocks, and what one unit of the term's weight adds to each."""
        sizes = self.sizes[blocks]
        at = np.repeat(self.first[blocks] - _starts(sizes)[:-1], sizes) + np.arange(sizes.sum())
        doc = np.repeat(self.blocks[blocks] << 8, sizes) + self.places[at]
        count = self.counts[at].astype(np.int64)
        if len(self.large_at) and len(over := np.flatnonzero(count == 255)):
            found = np.minimum(np.searchsorted(self.large_at, at[over]), len(self.large_at) - 1)
            count[over] = np.where(self.large_at[found] == at[over], self.large[found], 255)
        return doc, 1_000_000_000 * count // (1000 * count + self.scale[doc])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.unpacked:
            self.unpacked[term] = self.unpack(np.arange(self.lists[term], self.lists[term + 1]))
        return self.unpacked[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best and score ``least`` or more, and their exact scores."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        at, weights = at[here], weights[here]
        bounds = weights * self.bounds[at]
        order = np.argsort(-bounds, kind="stable")
        at, weights, bounds = at[order].tolist(), weights[order].tolist(), bounds[order]
        rest = [*np.cumsum(bounds[::-1])[::-1].tolist(), 0]  # from each list on
        score, essential = np.zeros(len(self.ids), dtype=np.int64), 0
        while essential < len(at) and rest[essential] >= least:
            doc, unit = self.whole_list(at[essential])
            score[doc] += weights[essential] * unit
            essential += 1
            if essential & (essential - 1) == 0 and len(score) > k:  # the k-th sum so far is a bound, too
                least = max(least, int(np.partition(score, -k)[-k]))
        found = np.flatnonzero((score > 0) & (score + rest[essential] >= least))
        score = score[found]
        for i in range(essential, len(at)):
            if not len(found):
                break
            own = np.arange(self.lists[at[i]], self.lists[at[i] + 1])
            block = own[np.minimum(np.searchsorted(self.blocks[own], found >> 8), len(own) - 1)]
            held = self.blocks[block] == found >> 8
            stay = score + np.where(held, weights[i] * self.most[block], 0) + rest[i + 1] >= least
            found, score, block = found[stay], score[stay], block[stay & held]
            if len(block):
                doc, unit = self.unpacked[at[i]] if at[i] in self.unpacked else self.unpack(np.unique(block))
                place = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                score = score + np.where(doc[place] == found, weights[i] * unit[place], 0)
        stay = score >= least
        return found[stay], score[stay]


def _read_queries(queries: DataFrame, id_col: str, text_col: str) -> tuple[list, list[np.ndarray]]:
    rows = queries.groupBy(F.col(id_col).alias("id")).agg(F.concat_ws("\n", F.collect_list(text_col)).alias("text")).toArrow()
    found, first = _terms(rows["text"].combine_chunks())
    return rows["id"].to_pylist(), [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]


def _search_once(index: DataFrame, ids: list, wanted: list[np.ndarray], k: int, corpus, kind: str, id_col: str) -> DataFrame:
    spark = index.sparkSession
    terms = np.unique(np.concatenate([*wanted, np.zeros(0, dtype=np.int64)]))
    names = spark.createDataFrame([(int(t),) for t in terms], "term long")
    having = (index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("p")).select("p.*")
              .join(F.broadcast(names), F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("frequencies").alias("n")))
    documents, words = corpus["documents"] or 0, corpus["words"] or 0
    weights = np.zeros(len(terms), dtype=np.int64)
    for row in having.collect():  # one row per term of these queries at most
        weights[np.searchsorted(terms, row["term"])] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["n"] + 1)))
    of = [weights[np.searchsorted(terms, w)] for w in wanted]

    def run(batches):
        best = {}
        for batch in batches:
            for row in range(len(batch)):
                shard = _Shard(batch, row, documents, words)
                if not len(shard.terms):
                    continue
                for q, (own, weight) in enumerate(zip(wanted, of)):
                    scores, docs = best.get(q, (np.zeros(0, dtype=np.int64),) * 2)
                    found, more = shard.best(own, weight, k, int(scores[-1]) if len(scores) == k else 1)
                    if len(found):
                        scores, docs = np.concatenate([scores, more]), np.concatenate([docs, shard.ids[found]])
                        order = np.lexsort((docs, -scores))[:k]
                        best[q] = scores[order], docs[order]
        if best:
            docs = np.concatenate([d for _, d in best.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(best), [len(d) for _, d in best.values()]), pa.int32()), pa.array(docs, mask=docs == _NO_ID),
                 pa.array(np.concatenate([s for s, _ in best.values()]))], ["query", "doc", "score"])

    found = index.mapInArrow(run, "query int, doc long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    names = spark.createDataFrame(list(enumerate(ids)), f"query int, id {kind}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select(F.col("id").alias(id_col), "rank", F.col("doc").alias("doc_id"), "score"))


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(id, rank, doc_id, score): the ``k`` documents that score highest for each query, fewer if fewer score above 0.

    A rare term counts more, and so does a frequent one within a document, less so in a long one.
    Equal scores rank by id, null ids last. Query rows with the same id are one query, as are those
    without an id; null and empty queries find nothing. Queries are taken in groups of bounded size.
    """
    corpus = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    kind = queries.schema[id_col].dataType.simpleString()
    groups = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    out = None
    for group in range(groups):
        part = queries.where(F.pmod(F.xxhash64(id_col), F.lit(groups)) == group) if groups > 1 else queries
        found = _search_once(index, *_read_queries(part, id_col, text_col), k, corpus, kind, id_col)
        out = found if out is None else out.unionByName(found)
    return out


def best_documents(spark, folder: str) -> DataFrame:
    """The ten documents of ``documents`` that score highest for each text of ``benchmark``."""
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    terms = np.zeros(0, dtype=np.int64)
    for batch in items.select("text").toArrow().to_batches():
        terms = np.union1d(terms, _terms(batch.column(0))[0])
    return search(build_index(read_table(spark, folder, "documents"), terms), items)
