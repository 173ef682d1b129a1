"""Token ids of documents as ORC files that are sorted by document id.

ORC keeps ids in integer runs, and per stripe and row group the range of document ids and a
Bloom filter of them. Readers take stripes in parallel and skip those without a wanted id.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovalrank.llm import spans
from ovalrank.llm.tables import read_table, stored
from ovalrank.plans.staging import run_folder

#: Words that a Python worker remembers with their ids.
REMEMBERED = 700_000

#: First bytes of characters that may be white space beyond ASCII.
_WIDE_BLANK = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

#: True for ASCII letters and digits.
_WORD_BYTE = np.array([chr(i).isalnum() and i < 0x80 for i in range(256)])


def _pieces(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Starts of pieces that a byte-level tokenizer encodes alike on their own and within the text.

    Its split pattern joins a blank with the word after it, so it never runs across the
    place before the last blank between two words. Nor does it join a letter or digit with one of
    ``marks`` after it, or a single line feed with what stands around it. So words
    are pieces of their own, which repeat far more often than words with their marks.
    """
    begins = np.zeros(len(data), dtype=bool)
    follows = spans.NOT_BLANK[data[1:]] & (data[1:] > 0x20) & ~_WIDE_BLANK[data[1:]]
    begins[:-1] = (data[:-1] == 0x20) & follows
    at = 1 + np.flatnonzero(marks[data[1:]])
    last, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    begins[at[_WORD_BYTE[last] | (lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)]] = True
    if marks[0x0A]:
        feeds = 1 + np.flatnonzero((data[1:-1] == 0x0A) & follows[1:])
        feeds = feeds[(data[feeds - 1] > 0x20) & (data[feeds - 1] < 0x7F)]
        begins[feeds] = begins[feeds + 1] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def _marks(tokenizer_json: str) -> np.ndarray:
    """Which bytes are punctuation or a line feed that no added token of the tokenizer holds, as these are found before the text is split."""
    added = "".join(token["content"] for token in json.loads(tokenizer_json).get("added_tokens", []))
    return np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n" if c not in added])


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of whole texts by a byte-level tokenizer file, each with ``end_id``; null counts as empty.

    Rows keep their order and partitions. ``tokenizer_json`` is the file's content.
    """
    # A worker process keeps the value from task to task, and with it the tokenizer and the words it has met.
    shared, marks = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json}), _marks(tokenizer_json)

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        kept = shared.value
        if "tokenizer" not in kept:
            kept |= {"tokenizer": Tokenizer.from_str(kept["json"]), "known": {}}
        tokenizer, known = kept["tokenizer"], kept["known"]
        for batch in spans.slabs(batches, 1, 12 << 20):
            data, offsets = spans.text_bytes(batch.column(1))
            starts = _pieces(data, offsets, marks)
            coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)),
                                                     pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
            words = coded.dictionary.to_pylist()
            new = [w for w in words if w not in known]
            if len(known) + len(new) > REMEMBERED:
                # Words that came back are likely to come again.
                known = kept["known"] = {w: known[w] for w in words if w in known}
            for at in range(0, len(new), 20_000):
                part = new[at:at + 20_000]
                known.update(zip(part, [np.array(e.ids, dtype=np.int32).tobytes() for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]))
            ids = pa.array([known[w] for w in words], pa.large_binary()).take(coded.indices)
            flat, at = spans.text_bytes(ids)
            at = at[np.searchsorted(starts, offsets)] // 4
            flat = np.insert(np.frombuffer(flat, dtype=np.int32), at[1:], end_id)
            lists = pa.ListArray.from_arrays((at + np.arange(len(at))).astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write ORC files to the new folder ``path``, ascending by id within and across files."""
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (encode_documents(ordered, tokenizer_json, end_id, id_col, text_col).write
     .option("orc.bloom.filter.columns", id_col).option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document in token files.

    ``start`` is the number of ids of all documents before it. The checksum is that of the ids
    as little-endian 32-bit numbers.
    """
    def measure(batches):
        for batch in batches:
            lists = batch.column(1)
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).tolist()
            data = memoryview(lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), pa.array(sums, pa.int64()), batch.column(2)],
                                             ["id", "n_tokens", "ids_crc32", "file"])

    files = spark.read.schema(f"{id_col} long, ids array<int>").orc(path).select(id_col, "ids", F.col("_metadata.file_name").alias("file"))
    rows = stored(files.mapInArrow(measure, "id long, n_tokens long, ids_crc32 long, file string"), "token_counts")
    before = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    totals = rows.groupBy("file").agg(F.min("id").alias("least"), F.sum("n_tokens").alias("n"))
    totals = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(totals, "file").select(F.col("id").alias(id_col), start.alias("start"), "n_tokens", "ids_crc32")


def find_documents(spark: SparkSession, path: str, wanted: list[int], id_col: str = "doc_id") -> DataFrame:
    """(id, ids) of the wanted documents in token files; ids that are in no file give no row.

    The ORC reader gets the filter, so it skips stripes and row groups by their indexes and Bloom filters.
    """
    return spark.read.schema(f"{id_col} long, ids array<int>").orc(path).where(F.col(id_col).isin(wanted))


def documents_in_token_files(spark, folder: str) -> DataFrame:
    """Write the texts of ``documents`` to token files and tell where each document lies in them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = run_folder(spark, "llm/token_files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer, 2)
    return read_token_files(spark, path)
