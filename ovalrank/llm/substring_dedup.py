"""Remove passages that already occur in an earlier document, found with FM-indexes.

A window is ``window`` consecutive words. Every window is keyed by its rarest short run
of words, its anchor; equal windows have equal anchors. Neighbouring windows with the same
anchor form a segment. Segments whose anchor occurs in one document only can't repeat and
stay where they are. The others are reduced to distinct ones and dealt out by anchor, so
all places of a repeated window meet in one shard. There a compressed index of the shard's
segments gives, by backward search, the earliest document of each window.

Very frequent runs are anchors only of windows that lie wholly within frequent text. Such
windows stand in the same few segments everywhere, so a passage that half of the documents
share is a handful of rows by the time it reaches its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovalrank.llm import spans
from ovalrank.llm.fm_index import FmIndex
from ovalrank.llm.tables import read_table, stored, without_leftovers

#: Words of an anchor.
ANCHOR = 6

#: Bits of the filter of anchors that occur in several documents (8 MB), whatever the input.
FILTER_BITS = 1 << 26

#: Bytes of segment text that one index holds.
SHARD_BYTES = 8 << 20


class _Segments:
    """Segments of a batch: text row, first word, number of words and windows, anchor and hash."""

    def __init__(self, texts: pa.Array, window: int, levels: np.ndarray):
        self.words = words = spans.Words(texts)
        hashes = words.hashes(spans.EXACT_CODES)
        width = min(ANCHOR, window)
        runs = spans.range_hash(hashes, np.arange(max(len(hashes) - width + 1, 0)), np.arange(width, max(len(hashes), width - 1) + 1))
        tokens = spans.ordered_tokens(runs, levels)
        total = max(len(hashes) - window + 1, 0)  # windows, those across a border of texts included
        best, at = tokens[:total].copy(), np.arange(total)
        for step in range(1, window - width + 1):
            other = tokens[step:step + total]
            less = other < best
            best[less] = other[less]
            at[less] = np.flatnonzero(less) + step
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        valid = np.flatnonzero(row[:total] == row[window - 1:]) if total else np.zeros(0, dtype=np.int64)
        new = np.ones(len(valid), dtype=bool)
        new[1:] = (np.diff(at[valid]) != 0) | (np.diff(valid) != 1)
        starts = np.flatnonzero(new)
        self.start = valid[starts]
        self.windows = np.diff(np.append(starts, len(valid)))
        self.end = self.start + self.windows + window - 1
        self.anchor, self.row = best[self.start], row[self.start]
        self.place = self.start - words.first[self.row]
        self.key = (spans.range_hash(hashes, self.start, self.end) >> np.uint64(1)).astype(np.int64)

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("start", "windows", "end", "anchor", "row", "place", "key"):
            setattr(self, name, getattr(self, name)[chosen])


def _bit(anchor: np.ndarray) -> np.ndarray:
    return (spans.mix(anchor.astype(np.uint64)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _anchors(window: int, levels: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slabs(batches, 1):
            found = _Segments(batch.column(1), window, levels)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[found.row]
            yield pa.RecordBatch.from_arrays([pa.array(found.anchor), pa.array(_bit(found.anchor)), pa.array(ids)], ["anchor", "bit", "id"])
    return run


def _filter(bits: DataFrame) -> np.ndarray:
    """The rows' bits as a packed filter of fixed size, put together on the cluster."""
    with without_leftovers(bits.sparkSession):
        words = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def _repeatable(window: int, levels: np.ndarray, packed: np.ndarray, with_text: bool):
    """Segments whose anchor may occur in several documents: with their text, or with their place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slabs(batches, 1):
            found = _Segments(batch.column(1), window, levels)
            bit = _bit(found.anchor)
            found.keep(np.flatnonzero((packed[bit >> 6] >> (bit & 63)) & 1))
            ids = pa.array(batch.column(0).to_numpy(zero_copy_only=False)[found.row])
            if with_text:
                data, words = found.words.data.tobytes(), found.words
                texts = [data[a:b] for a, b in zip(words.starts[found.start], words.ends[found.end - 1])]
                yield pa.RecordBatch.from_arrays([pa.array(found.key), pa.array(found.anchor), ids, pa.array(texts, pa.binary())],
                                                 ["key", "anchor", "id", "words"])
            else:
                yield pa.RecordBatch.from_arrays([pa.array(found.key), ids, pa.array(found.place)], ["key", "id", "place"])
    return run


def _search_shard(window: int):
    """Earliest document of each window of the segments, as one array per segment that may lose words."""
    def search(table: pa.Table) -> pa.RecordBatch:
        words = spans.Words(table["words"].combine_chunks())
        _, symbols = np.unique(words.hashes(spans.EXACT_CODES), return_inverse=True)
        symbols = symbols + 1
        index = FmIndex(symbols, words.first)
        first, last = table["first_id"].to_numpy(), table["last_id"].to_numpy()
        windows = np.diff(words.first) - window + 1
        of = np.concatenate([[0], np.cumsum(windows)])
        row = np.repeat(np.arange(len(windows)), windows)
        ends = np.arange(of[-1]) - of[row] + words.first[row] + window
        length, low, high = index.matches(symbols, ends, window)
        earliest = first[row]
        again = np.flatnonzero(length == window)
        if len(again):
            low, at, back = np.unique(low[again], return_index=True, return_inverse=True)
            high = high[again][at]
            ids = np.append(first[index.sequence[index.places]], 0)
            earliest[again] = np.minimum.reduceat(ids, np.stack([low, high], axis=1).ravel())[::2][back]
        useful = np.flatnonzero(np.minimum.reduceat(earliest, of[:-1]) < last)
        chosen = np.isin(row, useful)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(windows[useful])]).astype(np.int32), earliest[chosen])
        return pa.RecordBatch.from_arrays([pa.array(table["key"].to_numpy()[useful]), lists], ["key", "earliest"])

    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([search(table)])
    return run


def _keep_words(window: int, in_place: bool):
    """Text left after removing the windows whose first words are listed beside each text.

    ``in_place`` leaves the other texts as they are and passes the column ``row`` on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spans.slabs(batches, 1):
            words = spans.Words(batch.column(1))
            places = batch.column(2)
            change = np.zeros(len(words.starts) + 1, dtype=np.int64)
            rows = np.repeat(np.arange(len(places)), places.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
            starts = words.first[rows] + places.flatten().to_numpy()
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            kept = np.cumsum(change[:-1]) == 0
            data = words.data.tobytes()
            texts = []
            for a, b in zip(words.first[:-1], words.first[1:]):
                at = a + np.flatnonzero(kept[a:b])
                texts.append(b" ".join([data[x:y] for x, y in zip(words.starts[at].tolist(), words.ends[at].tolist())]))
            left = np.concatenate([[0], np.cumsum(kept)])
            n, removed = np.diff(words.first), np.diff(words.first) - (left[words.first[1:]] - left[words.first[:-1]])
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            if in_place:
                texts = pc.if_else(pa.array(removed > 0), texts, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(removed), texts, *batch.columns[3:]],
                                             ["id", "n_words", "n_removed", "kept", "row"][:len(batch.columns) + 1])
    return run


def _repeats(texts: DataFrame, window: int) -> DataFrame:
    """(id, places) of texts that lose words: where the windows start that an earlier text has, too."""
    levels = spans.rarity_order(spans.gram_counts(texts.select("text"), min(ANCHOR, window), spans.EXACT_CODES))
    anchors = texts.mapInArrow(_anchors(window, levels), "anchor long, bit long, id long")
    several = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.first("bit").alias("bit")).where("a < b")
    packed = _filter(several)

    segments = texts.mapInArrow(_repeatable(window, levels, packed, True), "key long, anchor long, id long, words binary")
    segments = stored(segments.groupBy("key").agg(F.min("anchor").alias("anchor"), F.min("id").alias("first_id"),
                                                  F.max("id").alias("last_id"), F.first("words").alias("words")), "segments")
    size = segments.agg(F.sum(F.length("words"))).first()[0] or 0
    shards = size // SHARD_BYTES * 2 + 16
    answers = (segments.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
               .applyInArrow(_search_shard(window), "key long, earliest array<long>"))

    places = texts.mapInArrow(_repeatable(window, levels, packed, False), "key long, id long, place long")
    return (places.join(answers, "key").select("id", "place", F.posexplode("earliest").alias("step", "first_id"))
            .where("first_id < id").groupBy("id").agg(F.collect_list((F.col("place") + F.col("step"))).alias("places")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row; ``kept`` has the words left, joined by blanks.

    A word goes if it lies in a window of ``window`` words whose sequence also starts in a
    document with a smaller id. Windows are judged on the input, so the first document
    keeps all of its words. Words are compared as they are, whatever white space is between.

    Null, empty and blank texts have no words, and texts shorter than a window lose none.
    Ids are distinct integers. Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kept = texts.join(_repeats(texts, window), "id", "left").select("id", "text", "places").mapInArrow(
        _keep_words(window, False), "id long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("id", id_col)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Rows of ``docs`` as (n_words, n_removed, kept, row), where ``row`` holds all columns but the text.

    The same words go as in :func:`remove_repeated_passages`, but a text that loses none is
    ``kept`` as it is, white space and null included. Each text is shuffled once.
    """
    row = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row.alias("row"))
    joined = texts.join(_repeats(texts.select("id", "text"), window), "id", "left").select("id", "text", "places", "row")
    schema = StructType.fromDDL("id long, n_words long, n_removed long, kept string").add(joined.schema["row"])
    return joined.mapInArrow(_keep_words(window, True), schema).drop("id")


def repeated_passages_removed(spark, folder: str) -> DataFrame:
    """Words of each text of ``documents`` left after removing passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
