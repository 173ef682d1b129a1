"""Words of whole Arrow text batches as numpy arrays: spans, hashes and k-grams.

A batch is handled as one byte array, so the work per word is a few vector operations
and never a Python call. Hashes are 64 bits wide and the same on every machine. Nulls
count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled at once; a longer text is handled alone.
SLAB_BYTES = 1 << 20

#: Buckets of the table of hashed k-gram counts.
COUNT_BUCKETS = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_CODES = _BYTE_CODES[_LOWER]  # A-Z count as a-z
EXACT_CODES = _BYTE_CODES

#: True for bytes that belong to words: all but blank, tab, line feed, \v, \f and carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, 9, 10, 11, 12, 13]] = False

_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16) * 5 // 4, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps)
    return have[:n]


def range_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``codes[start:end]``; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.multiply(codes, _power(_ODD, "up", len(codes)), out=sums[1:])
    np.cumsum(sums[1:], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_ODD_INVERSE, "down", len(codes) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text array, and where each text starts (one more entry than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slabs(batches: Iterator[pa.RecordBatch], text: int, most: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches at row borders so that column ``text`` holds about ``most`` bytes at once."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(text))[1])
        piece = np.cumsum(lengths) // most
        cuts = np.flatnonzero(np.diff(piece, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(lengths)]):
            yield batch.slice(a, b - a)


class Words:
    """The words of a text array: byte spans, and ``first[i]:first[i + 1]`` for text i."""

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_BLANK):
        self.data, self.offsets = text_bytes(texts)
        within = inside[self.data]
        before, after = np.zeros(len(within), dtype=bool), np.zeros(len(within), dtype=bool)
        before[1:], after[:-1] = within[:-1], within[1:]
        filled = np.diff(self.offsets) > 0
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        self.starts = np.flatnonzero(within & ~before)
        self.ends = np.flatnonzero(within & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        return range_hash(codes[self.data], self.starts, self.ends)


def grams(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words of a text, and where each text's runs start.

    A text with fewer words, but not none, has one run: all of its words.
    """
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    of = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(of[-1]) - np.repeat(of[:-1] - first[:-1], counts)
    return range_hash(hashes, starts, np.minimum(starts + width, np.repeat(first[1:], counts))), of


def gram_counts(texts: DataFrame, width: int, codes: np.ndarray) -> np.ndarray:
    """How often runs of ``width`` words occur in the column, added up in fixed hashed buckets.

    The table has ``COUNT_BUCKETS`` entries whatever the input, so it can go to every
    task. It tells very frequent runs from ordinary ones, which serves as an order of
    search; no result depends on how exact the counts are.
    """
    chunk = 1 << 16

    def count(batches):
        total = np.zeros(COUNT_BUCKETS, dtype=np.int64)
        for batch in slabs(batches, 0):
            words = Words(batch.column(0))
            runs, _ = grams(words.hashes(codes), words.first, width)
            np.add.at(total, (runs & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64), 1)
        if total.any():
            parts = np.minimum(total, 65535).astype(np.uint16).reshape(-1, chunk)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(chunk, dtype=np.int64), 0
        for batch in batches:
            part = batch.column(0)[0].as_py()
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), dtype=np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((COUNT_BUCKETS // chunk, chunk), dtype=np.int64)
    for row in texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():  # 16 MB in all
        out[row["part"]] = np.frombuffer(row["counts"], dtype=np.int32)
    return out.ravel()


def rarity_order(counts: np.ndarray) -> np.ndarray:
    """A level per bucket of ``gram_counts``: 0 for ordinary counts, higher the more frequent."""
    mean = counts.mean()
    excess = counts - mean - 4 * np.sqrt(mean) - 2
    return np.where(excess > 0, np.clip(np.log2(np.maximum(excess, 1)) + 1, 1, 31), 0).astype(np.uint8)


def ordered_tokens(runs: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Run hashes as positive numbers that sort rare runs first, the same way everywhere."""
    level = levels[(runs & np.uint64(COUNT_BUCKETS - 1)).astype(np.int64)]
    return ((level.astype(np.uint64) << np.uint64(58)) | (mix(runs) >> np.uint64(6))).astype(np.int64)
