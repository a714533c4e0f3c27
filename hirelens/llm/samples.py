"""Bounded samples of texts to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` texts of ``docs`` as a column ``text``, copies included: those with the least hashes.

    A bound on the hash, from the number of rows, leaves about twice as many before they are sorted, and
    copies travel as one row with their number, so the task that picks them reads as much from a
    large table as from a small one.
    """
    share = min(1.0, 2 * rows / max(docs.count(), 1))
    few = docs.select("text", F.xxhash64("text").alias("_order")).where("text IS NOT NULL")
    if share < 1:
        few = few.where(F.col("_order") < int((share - 0.5) * 2**64))
    few = few.groupBy("_order").agg(F.first("text").alias("text"), F.count("*").alias("_copies")).orderBy("_order").limit(rows)
    before = F.coalesce(F.sum("_copies").over(Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    few = few.withColumn("_take", F.least("_copies", rows - before)).where("_take > 0")
    return few.select("text", F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_copy")).select("text")
