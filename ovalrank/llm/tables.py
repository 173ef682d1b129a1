"""Small helpers around DataFrames: checkpoints, readers and size-checked broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovalrank.plans.staging import stage

#: Rows of two or three numbers up to which a join side is sent to every executor (about 32 MB).
BROADCAST_ROWS = 500_000

#: Size of the batches in which texts go to Python, and Spark's own setting.
BATCH_BYTES = "4m"
DEFAULT_BATCH_BYTES = "67108864b"

T = TypeVar("T")


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of ``BATCH_BYTES``, unless the session has a limit of its own.

    Spark's limit of 10,000 rows alone lets long texts fill an executor's memory.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == DEFAULT_BATCH_BYTES:
        spark.conf.set(name, BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table of ``folder``, whose rows go to Python in batches of limited size."""
    limit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of the actions inside as soon as each of them is over."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps start from these files, also after executors are lost. The files stay
    there; clear the folder once the results are saved.
    """
    limit_batches(df.sparkSession)
    with without_leftovers(df.sparkSession):
        return stage(df.sparkSession, df, f"llm/{name}")


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """Send ``value`` to every executor once; the function returned gives it to a task.

    The class of ``value`` travels with it, so executors need no copy of this package.
    """
    packed, held = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> T:
        if not held:
            held.append(pickle.loads(packed.value))
        return held[0]
    return get


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else as it is.

    Give it stored data of a few plain columns: it counts the rows. Without the
    hint Spark shuffles both sides, with the same result.
    """
    return F.broadcast(df) if df.count() <= rows else df
