"""A table kept up to date by a stream: the newest row per key, rewritten only where a batch has rows.

Rows are spread over numbered slots. A batch merges its rows with those of the slots it
touches and writes these slots anew to a folder of its own. Then it writes the list of them,
one small file, and only then do readers see the batch. If it stops before that, the batch
runs again from the same state; once the list is there, running it again changes nothing.

Readers open the newest copy of each slot, so reading does not slow down with the number of
batches. Copies that later batches replaced stay on disk, since a reader may still need them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovalrank.streaming.latest import latest_per_key

#: Slots of a table; a batch reads and writes those that its rows fall into.
SLOTS = 1024


def _copies(spark: SparkSession, path: str) -> DataFrame:
    """(slot, batch) of every copy that a finished batch wrote."""
    return spark.read.schema("slot int, batch long").parquet(f"{path}/lists")


def _rows(spark: SparkSession, path: str, schema: StructType, newest: dict[int, int]) -> DataFrame:
    if not newest:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/rows/batch={batch}/slot={slot}" for slot, batch in newest.items()]
    return spark.read.schema(schema).parquet(*folders)


def read_kept_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table as the last finished batch left it."""
    newest = _copies(spark, path).groupBy("slot").agg(F.max("batch").alias("batch")).collect()
    return _rows(spark, path, schema, {r["slot"]: r["batch"] for r in newest})


def merge_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], order: Sequence[str],
                spread: Sequence[str]) -> None:
    """Merge one batch into the table at ``path``; the newest row per key by ``order`` stays.

    ``spread`` names those of the keys whose rows share a slot. Batches are numbered from 0. A
    batch that was merged before is left out.
    """
    spark = batch.sparkSession
    copies = _copies(spark, path).collect() if batch_id else []
    if any(r["batch"] == batch_id for r in copies):
        return
    newest: dict[int, int] = {}
    for r in copies:
        newest[r["slot"]] = max(r["batch"], newest.get(r["slot"], 0))
    slot = F.pmod(F.xxhash64(*spread), F.lit(SLOTS)).cast("int")
    touched = [r["slot"] for r in batch.select(slot.alias("slot")).distinct().collect()]
    held = _rows(spark, path, batch.schema, {s: newest[s] for s in touched if s in newest})
    merged = latest_per_key(held.unionByName(batch), keys, order).select(*batch.columns, slot.alias("slot"))
    merged.hint("rebalance", "slot").write.mode("overwrite").partitionBy("slot").parquet(f"{path}/rows/batch={batch_id}")
    (spark.createDataFrame([(s,) for s in touched], "slot int").coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/lists/batch={batch_id}"))


def keep_up_to_date(source: DataFrame, path: str, checkpoint: str, keys: Sequence[str], order: Sequence[str],
                    spread: Sequence[str]) -> None:
    """Merge all that a streaming source has now into the table at ``path``, then stop.

    Called again with the same ``checkpoint``, it goes on after the last finished batch.
    """
    query = (source.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, path, keys, order, spread))
             .trigger(availableNow=True).start())
    query.awaitTermination()
