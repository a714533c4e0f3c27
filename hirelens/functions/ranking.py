"""Ranked-list metrics: recall@k, NDCG@k and MRR, computed for all k in one pass.

Rows are ranked once per list (score descending, then item id ascending), a
second window orders the same partition by label for the ideal DCG, and one
``groupBy(list)`` produces every k.  Means weight each list equally; a list
without positives counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KS = (5, 10, 20)


def rank_lists(scored: DataFrame, list_cols: list[str], score: str = "score", item: str = "job_id",
               out: str = "rank") -> DataFrame:
    """Add a 1-based rank per list: score descending, then item ascending."""
    w = Window.partitionBy(*list_cols).orderBy(F.desc(score), F.asc(item))
    return scored.withColumn(out, F.row_number().over(w))


def _gain(label: Column) -> Column:
    return F.pow(F.lit(2.0), label.cast("double")) - 1.0


def _discount(rank: Column) -> Column:
    return F.log2(rank.cast("double") + 1.0)


def per_list_metrics(ranked: DataFrame, list_cols: list[str], ks=DEFAULT_KS, label: str = "label",
                     rank: str = "rank", item: str = "job_id") -> DataFrame:
    """One row per list: ``positives, rows, mrr`` and ``recall_k, ndcg_k`` per k.

    ``ranked`` carries ``rank``; the ideal order (labels descending) is ranked
    here.
    """
    ideal_w = Window.partitionBy(*list_cols).orderBy(F.desc(label), F.asc(item))
    lab = F.col(label)
    r = F.col(rank)
    with_ideal = ranked.withColumn("_irank", F.row_number().over(ideal_w))
    aggs = [
        F.count("*").alias("rows"),
        F.sum(F.when(lab > 0, 1).otherwise(0)).alias("positives"),
        F.coalesce(F.max(F.when(lab > 0, 1.0 / r.cast("double"))), F.lit(0.0)).alias("mrr"),
    ]
    for k in ks:
        aggs += [
            F.sum(F.when((lab > 0) & (r <= k), 1).otherwise(0)).alias(f"_hits_{k}"),
            F.sum(F.when(r <= k, _gain(lab) / _discount(r)).otherwise(0.0)).alias(f"_dcg_{k}"),
            F.sum(
                F.when(F.col("_irank") <= k, _gain(lab) / _discount(F.col("_irank"))).otherwise(0.0)
            ).alias(f"_idcg_{k}"),
        ]
    per = with_ideal.groupBy(*list_cols).agg(*aggs)
    out = [*list_cols, "rows", "positives", "mrr"]
    cols = [F.col(c) for c in out]
    for k in ks:
        cols.append(
            F.when(F.col("positives") > 0, F.col(f"_hits_{k}") / F.col("positives"))
            .otherwise(0.0)
            .alias(f"recall_{k}")
        )
        cols.append(
            F.when(F.col(f"_idcg_{k}") > 0, F.col(f"_dcg_{k}") / F.col(f"_idcg_{k}"))
            .otherwise(0.0)
            .alias(f"ndcg_{k}")
        )
    return per.select(*cols)


def mean_by_k(per_list: DataFrame, group_cols: list[str], ks=DEFAULT_KS) -> DataFrame:
    """Long table ``group_cols, k, requests, rows, recall, ndcg, mrr`` of means over lists."""
    aggs = [F.count("*").alias("requests"), F.sum("rows").alias("rows"), F.avg("mrr").alias("mrr")]
    for k in ks:
        aggs += [F.avg(f"recall_{k}").alias(f"recall_{k}"), F.avg(f"ndcg_{k}").alias(f"ndcg_{k}")]
    wide = per_list.groupBy(*group_cols).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("k"),
                    F.col(f"recall_{k}").alias("recall"),
                    F.col(f"ndcg_{k}").alias("ndcg"),
                )
                for k in ks
            ]
        )
    )
    return wide.select(*group_cols, "requests", "rows", "mrr", stacked.alias("m")).select(
        *group_cols,
        F.col("m.k").cast("int").alias("k"),
        "requests",
        "rows",
        F.col("m.recall").alias("recall"),
        F.col("m.ndcg").alias("ndcg"),
        "mrr",
    )


def ks_frame(spark, ks=DEFAULT_KS) -> DataFrame:
    return spark.createDataFrame([(int(k),) for k in ks], "k int")
