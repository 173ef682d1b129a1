"""Streaming upserts: keep the latest row per key from a stream of snapshots.

A stream of rows is reduced by a stateful streaming aggregation, the newest row per
key (``max`` over a struct led by the ordering columns, so late rows, however late,
still win when they are newer). Each micro-batch emits only the keys it changed
(update mode) and ``foreachBatch`` writes them to a folder named by the batch id with
overwrite, so a batch replayed after a failure rewrites the same folder: no loss and
no duplicates. The current table is the newest row per key over that log, so it is
the same whether the stream ran once or stopped and restarted from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Newest row per key by ``order`` (then by the remaining columns)."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    return (rows.groupBy(*keys)
            .agg(F.max(F.struct(*order, *rest)).alias("_r"))
            .select(*keys, "_r.*"))


def run_upsert_stream(spark: SparkSession, source: DataFrame, keys: Sequence[str],
                      order: Sequence[str], log_dir: str, checkpoint: str) -> None:
    """Run a streaming source to its current end, writing per-key updates to ``log_dir``.

    ``source`` is a streaming DataFrame; the call uses the available-now trigger, so
    it processes everything present and stops. Calling it again after new files
    arrive resumes from the checkpoint.
    """
    latest = latest_per_key(source, keys, order)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id:012d}")

    query = (latest.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_table(spark: SparkSession, log_dir: str, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """The upserted table: newest row per key over every written batch."""
    log = spark.read.option("basePath", log_dir).parquet(f"{log_dir}/batch=*")
    log = log.drop("batch")
    return latest_per_key(log, keys, order)


def file_stream(spark: SparkSession, folder: str, file_glob: str,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files or tables of ``folder`` matching ``file_glob`` (schema from a scan).

    A match may be one file or a folder of part files. The braces make every name a
    pattern, which is the form in which a file stream takes both.
    """
    path = f"{folder.rstrip('/')}/{{{file_glob}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
