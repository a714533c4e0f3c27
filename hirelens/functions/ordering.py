"""Distributed global ranking without a single-partition window.

Rows are range-partitioned on the order key (Spark samples the key to balance
the partitions), numbered within each partition, and shifted by the running
total of the rows in earlier partitions.  That running total is a window over
one row per partition, so its size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], out: str = "global_rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based dense position over the whole DataFrame in ``order``.

    ``order`` must be a total order (end it with a unique key).
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
