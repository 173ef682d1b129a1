"""Toxicity of texts by how well they compress: one zstandard dictionary of ordinary text, one of toxic text.

A text is cut into short windows of whole words. Each window is compressed with either
dictionary, and what the toxic one saves is the evidence of that window. Thresholds on these
savings, calibrated on texts that the dictionaries haven't seen, turn them into a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovalrank.llm import spans
from ovalrank.llm.tables import read_table

#: Texts of each label that the model is fitted on, chosen by a hash of their id, and the longest one in characters.
TRAINING_TEXTS = 3000
TRAINING_CHARACTERS = 40_000

#: Bytes after which a window ends at the next word.
WINDOW = 48

#: Bytes of the dictionary of ordinary text, and most bytes of toxic runs put before it.
ORDINARY_BYTES = 32 << 10
TOXIC_BYTES = 8 << 10

#: Lengths in bytes of the runs whose frequency is compared, and table size for their hashes.
RUN_BYTES = (5, 8, 11)
_BUCKETS = 1 << 22

#: Most saved bytes that are told apart.
_MOST = 9


def _lowered(texts: pa.Array) -> pa.Array:
    """Texts in lower case with a blank before the first word; null counts as empty."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), lower, pa.scalar("", pa.large_string()))


class _Windows:
    """Consecutive windows of whole words, each with the blank before it; ``first`` tells where each text's start."""

    def __init__(self, texts: pa.Array, size: int):
        words = spans.Words(_lowered(texts))
        blank = np.where(spans.NOT_BLANK, np.arange(256), 32).astype(np.uint8)
        self.data = blank[words.data].tobytes()
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        piece = (words.starts - words.offsets[row]) // size
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (piece[1:] != piece[:-1])
        begin = np.flatnonzero(new)
        self.starts = words.starts[begin] - 1
        self.ends = words.ends[np.append(begin[1:], len(row))[:len(begin)] - 1]
        self.first = np.searchsorted(begin, words.first)

    def parts(self) -> list[bytes]:
        return [self.data[a:b] for a, b in zip(self.starts.tolist(), self.ends.tolist())]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=2 * WINDOW, dict_size=len(content), write_content_size=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=how)


@dataclass
class ToxicityModel:
    """Contents of both dictionaries; evidence by bytes saved; weights of a text's evidence."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    weights: np.ndarray

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes by which the toxic dictionary beats the ordinary one, by window, and where each text's windows start."""
        windows = _Windows(texts, WINDOW)
        # Both hold the same ordinary text at the same distance, so ordinary windows come out alike.
        with_toxic = _compressor(self.toxic + self.ordinary).compress
        without = _compressor(bytes(len(self.toxic)) + self.ordinary).compress
        saved = [len(without(w)) - len(with_toxic(w)) for w in windows.parts()]
        return np.clip(np.array(saved, dtype=np.int64), 0, _MOST), windows.first

    def measures(self, saved: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per text: total evidence, the same for its length, the strongest window, and the length."""
        value = np.concatenate([[0.0], np.cumsum(self.evidence[saved])])
        total, n = value[first[1:]] - value[first[:-1]], np.diff(first)
        most = np.zeros(len(n))
        some = n > 0
        if some.any():
            most[some] = np.maximum.reduceat(self.evidence[saved], first[:-1][some])
        return np.column_stack([np.ones(len(n)), np.log1p(total), total / np.sqrt(n + 1.0), most, np.log1p(n)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.measures(*self.savings(texts)) @ self.weights, -30, 30)))


def _runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Runs of ``size`` bytes within a word and the blank before it: starts, hash buckets and text of each; all bytes."""
    words = spans.Words(_lowered(texts))
    counts = np.maximum(words.ends - words.starts + 2 - size, 0)
    first = np.cumsum(counts) - counts
    starts = np.repeat(words.starts - 1 - first, counts) + np.arange(counts.sum())
    buckets = (spans.range_hash(spans.EXACT_CODES[words.data], starts, starts + size) & np.uint64(_BUCKETS - 1)).astype(np.int64)
    return starts, buckets, np.searchsorted(words.offsets, starts, side="right") - 1, words.data.tobytes()


def _slices(texts: pa.Array, rows: int = 200):
    for start in range(0, len(texts), rows):
        yield start, texts.slice(start, rows)


def without_copies(texts: pa.Array) -> np.ndarray:
    """Positions of texts that are no near copies of earlier ones: none of their smallest 5-word hashes came before."""
    kept, seen = [], set()
    for start, part in _slices(texts):
        words = spans.Words(_lowered(part))
        runs, first = spans.grams(words.hashes(spans.EXACT_CODES), words.first, 5)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            marks = np.column_stack([np.minimum.reduceat(spans.mix(runs + np.uint64(salt)), first[some]) for salt in range(4)])
            for row, own in zip(some.tolist(), marks.tolist()):
                if seen.isdisjoint(own):
                    kept.append(start + row)
                seen.update(own)
    return np.array(kept, dtype=np.int64)


def toxic_runs(texts: pa.Array, toxic: np.ndarray, ratio: float = 10.0, surprise: float = 15.0) -> bytes:
    """Runs of bytes that many toxic texts have and few others, the most frequent last.

    A run counts if its share of toxic texts is ``ratio`` times that of the others, and if a
    likelihood-ratio test finds the difference at least ``surprise``.
    """
    n = np.array([np.sum(~toxic), np.sum(toxic)], dtype=float)
    telling = {}
    for size in RUN_BYTES:
        found = np.zeros((2, _BUCKETS), dtype=np.int32)
        for start, part in _slices(texts):
            _, buckets, row, _ = _runs(part, size)
            keys = np.unique(row * _BUCKETS + buckets)
            for label in (0, 1):
                np.add.at(found[label], keys[toxic[start + keys // _BUCKETS] == label] % _BUCKETS, 1)
        candidate = np.flatnonzero((found[1] >= 3) & (found[1] * n[0] >= ratio * (found[0] + 0.5) * n[1]))
        seen = found[:, candidate].astype(float)
        expected = seen.sum(axis=0) * (n / n.sum())[:, None]
        test = 2 * sum(np.where(a > 0, a * np.log(np.maximum(a, 1e-9) / np.maximum(b, 1e-9)), 0)
                       for a, b in [*zip(seen, expected), *zip(n[:, None] - seen, n[:, None] - expected)])
        telling[size] = np.zeros(_BUCKETS, dtype=bool)
        telling[size][candidate[test >= surprise]] = True
    runs: Counter[bytes] = Counter()
    for _, part in _slices(texts.filter(pa.array(toxic))):
        depth = np.zeros(1, dtype=np.int64)
        for size in RUN_BYTES:
            starts, buckets, _, whole = _runs(part, size)
            hit = starts[telling[size][buckets]]
            depth = np.bincount(hit, minlength=len(whole) + 1) - np.bincount(hit + size, minlength=len(whole) + 1) + depth
        inside = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        runs.update(whole[a:b] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))
    out = b""
    for run, _ in sorted(runs.items(), key=lambda item: (-item[1], item[0])):
        if run not in out and len(out) + len(run) <= TOXIC_BYTES:
            out = run + out
    return out


def ordinary_dictionary(texts: pa.Array) -> bytes:
    """The dictionary that zstandard trains on these texts; without enough text, the text itself."""
    samples = [p for _, part in _slices(texts) for p in _Windows(part, 200).parts()][:100_000]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:ORDINARY_BYTES].ljust(8)


def _dictionaries(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    return ToxicityModel(ordinary_dictionary(texts.filter(pa.array(~toxic))), toxic_runs(texts, toxic),
                         np.zeros(_MOST + 1), np.zeros(5))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; all but the first are held back a little."""
    weights, hold = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    hold[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (y - p) - hold * weights)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, share: float | None = None) -> ToxicityModel:
    """Train both dictionaries on the texts that are no copies, and calibrate on each half of the texts with dictionaries of the other.

    ``share`` is the part of toxic texts to expect, if it isn't that of these texts. With texts of
    one label only, or none, every text gets the same score.
    """
    chosen = without_copies(texts)
    texts, toxic = texts.take(pa.array(chosen)), np.asarray(toxic, dtype=bool)[chosen]
    model = _dictionaries(texts, toxic)
    if toxic.all() or not toxic.any():
        model.weights[0] = 30.0 * (1 if len(toxic) and toxic[0] else -1)
        return model
    half = np.arange(len(toxic)) % 2 == 0
    half[np.argsort(toxic, kind="stable")] = half.copy()  # as many of each label in both halves
    seen = []
    for own in (half, ~half):
        saved, first = _dictionaries(texts.filter(pa.array(~own)), toxic[~own]).savings(texts.filter(pa.array(own)))
        seen.append((saved, first, toxic[own]))
    counts = np.ones((2, _MOST + 1)) * 0.5
    for saved, first, label in seen:
        of = np.repeat(label, np.diff(first))
        for k in (0, 1):
            counts[k] += np.bincount(saved[of == k], minlength=_MOST + 1)
    odds = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    model.evidence = np.maximum.accumulate(np.maximum(odds, 0))
    model.evidence[0] = 0
    x = np.concatenate([model.measures(saved, first) for saved, first, _ in seen])
    y = np.concatenate([label for *_, label in seen]).astype(float)
    model.weights = _logistic(x, y)
    if share is not None and 0 < share < 1:
        model.weights[0] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit the model on at most ``texts`` labelled documents of either kind, which are collected.

    Texts beyond ``TRAINING_CHARACTERS`` are left out of this sample, as are null texts. A label
    is 1 or 0; others and nulls are skipped. An id with both labels counts as toxic.
    """
    rated = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    share = rated.agg(F.avg("toxic")).first()[0]
    of = [rated.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(texts) for k in (0, 1)]
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.length("text") <= TRAINING_CHARACTERS).join(F.broadcast(of[0].unionByName(of[1])), "id")
            .groupBy("id", "toxic").agg(F.min("text").alias("text")).select("toxic", "text", F.xxhash64("id").alias("at")).toArrow())
    rows = rows.sort_by([("at", "ascending"), ("text", "ascending")])
    return fit_toxicity(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the whole text is toxic. It replaces a column of that name.

    A null or empty text gets the score of a text without words.
    """
    kept = [c for c in docs.columns if c != "toxicity"]
    at = kept.index(text_col)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])

    def score(batches):
        for batch in spans.slabs(batches, at):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(at)))], [*kept, "toxicity"])

    return rows.mapInArrow(score, rows.select("*", F.lit(0.0).alias("toxicity")).schema)


def scored_documents(spark, folder: str) -> DataFrame:
    """Toxicity of each text of ``documents``, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by a checksum of the id, whose labels are never used. A document
    without an id has no label and isn't held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
