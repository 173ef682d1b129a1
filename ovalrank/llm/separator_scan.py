"""Token counts per document of flat token files that have no index.

The files are one stream of fixed-width ids in which an end id closes each document.
Blocks are searched for end ids on their own; a running sum over the blocks then joins
documents that begin in one block and end in a later one.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovalrank.llm.tables import stored

#: Ids searched at once.
BLOCK_IDS = 1 << 22

#: Bytes of a file that one row stands for; a multiple of every id width.
RANGE_BYTES = 1 << 26


def _opened(path: str):
    """A file of any store that Arrow knows, by the path that Spark gives it."""
    store, name = FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(name)


def _reachable(path: str) -> bool:
    try:
        _opened(path).close()
    except (OSError, ValueError):
        return False
    return True


def read_flat_files(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(path, start, length) of the byte ranges of the non-empty files of a folder.

    The files are not read here, so they can be of any size. In a store that only Spark can
    read, the result is (path, content) instead, and each file has at most 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    one = files.select("path").first()
    if one and not _reachable(one["path"]):
        return files.select("path", "content")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "length", F.explode(starts).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.lit(range_bytes), F.col("length") - F.col("start")).alias("length"))
    size = files.agg(F.sum("length")).first()[0] or 0
    return ranges.repartition(max(spark.sparkContext.defaultParallelism, size // RANGE_BYTES + 1))


def count_document_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_ids: int = BLOCK_IDS) -> DataFrame:
    """(document, start, n_tokens, ended) for each document of the stream, numbered from 0.

    ``files`` has ``path``, and either ``content`` or the ``start`` and ``length`` of byte ranges,
    which begin at whole ids and are read block by block. The stream runs through the files in
    order of path, and a document may run from one into the next. ``n_tokens`` includes the end
    id. Ids after the last end id make a document with ``ended`` false. Files hold whole ids; null
    or empty content adds nothing.
    """
    width = np.dtype(dtype).itemsize

    def found(path, at, data):
        ids = np.frombuffer(data, dtype=dtype)
        return pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([at // width]), pa.array([len(ids)]), pa.array([np.flatnonzero(ids == end_id)], pa.list_(pa.int64()))],
            ["path", "block", "n", "ends"])

    def search(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer() or b"") if content.is_valid else b""
                for at in range(0, len(data), block_ids * width):
                    yield found(path, at, data[at:at + block_ids * width])

    def search_ranges(batches):
        for batch in batches:
            for path, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                with _opened(path) as file:
                    for at in range(start, start + length, block_ids * width):
                        size = min(block_ids * width, start + length - at)
                        data = file.read_at(size, at)
                        if len(data) < size:
                            raise EOFError(f"{path} is shorter than before")
                        yield found(path, at, data)

    whole = "content" in files.columns
    files = files.select("path", "content") if whole else files.select("path", "start", "length")
    blocks = stored(files.mapInArrow(search if whole else search_ranges, "path string, block long, n long, ends array<long>"), "blocks")
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    summed = (blocks.select("path", "block", "n", F.size("ends").alias("n_ends"), F.array_max("ends").alias("last"))
              .select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"),
                      F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("first")))  # a row per block
    summed = stored(summed.select("path", "block", "n", "n_ends", "base", "first", (F.col("base") + F.col("last") + 1).alias("after"))
                    .withColumn("open", F.coalesce(F.max("after").over(before), F.lit(0))), "block_sums")
    ends = blocks.select("path", "block", "ends").join(summed.select("path", "block", "base", "first", "open"), ["path", "block"])
    previous = F.when(F.col("i") == 0, F.col("open")).otherwise(F.col("base") + F.get("ends", F.col("i") - 1) + 1)
    closed = (ends.select("*", F.posexplode("ends").alias("i", "end"))
              .select((F.col("first") + F.col("i")).alias("document"), previous.alias("start"), (F.col("base") + F.col("end") + 1).alias("stop"))
              .select("document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended")))
    rest = (summed.agg(F.sum("n_ends").alias("document"), F.coalesce(F.max("after"), F.lit(0)).alias("start"), F.sum("n").alias("n"))
            .where("n > start").select("document", "start", (F.col("n") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended")))
    return closed.unionByName(rest)
