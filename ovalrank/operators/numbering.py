"""Consecutive row numbers per group that do not put a whole group into one task.

``row_number().over(Window.partitionBy(group))`` sorts each group inside a single
task, so one competition holding a third of the rows would be numbered by one
core. Here the rows are range-partitioned and sorted on (group, order) instead, which
spreads a hot group over many tasks. Each task tags its rows with its partition id
and its position (``monotonically_increasing_id`` counts up in the sorted order). A
table of row counts per (partition, group) gives every partition its starting
number within each group as a running sum over the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovalrank.plans.staging import stage


def number_within(df: DataFrame, group: str, order: list[Column], name: str = "seq") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... per ``group`` in ``order`` (which must break ties).

    The sorted, tagged rows are staged once so that both the counts and the numbered
    rows read the same partitions. The offsets table has at most one row per
    (partition, group) pair that holds rows, which is bounded by the partition count
    plus the group count whatever the data size, so it is broadcast.
    """
    spark = df.sparkSession
    tagged = df.orderBy(F.col(group), *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = stage(spark, tagged, "numbering")
    counts = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_mono").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_opart"), F.col(group).alias("_ogroup"), "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = (tagged["_part"] == offsets["_opart"]) & tagged[group].eqNullSafe(offsets["_ogroup"])
    seq = F.col("_before") + (F.col("_mono") - F.col("_first")) + 1
    return (tagged.join(F.broadcast(offsets), cond, "inner")
            .select(*df.columns, seq.cast("int").alias(name)))
