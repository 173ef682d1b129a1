"""Stage tables: materialize intermediate results and cut lineage.

When the session names a shared ``spark.checkpoint.dir``, stage tables are written
there as Parquet (partitioned by competition where present) and read back, so a lost
executor never forces a model fit to be recomputed. Without that setting they are
persisted in executor memory and disk instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared directory."""
    base = shared_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base}/ovalrank/{name}/{uuid.uuid4().hex}"


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` once; later readers see a short plan."""
    base = shared_dir(spark)
    if base is None:
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        return out
    path = run_folder(spark, f"stage/{name}")
    if "competition" in df.columns:
        # Rows of a competition go to few tasks, else every task writes a file for each competition.
        df.hint("rebalance", "competition").write.mode("overwrite").partitionBy("competition").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    back = spark.read.schema(df.schema).parquet(path)  # an empty table leaves no file to tell the columns
    return back.select(*df.columns)
