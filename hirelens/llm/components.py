"""Connected components of a link table by repeated contraction, on Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import scratch_dir

FEW_LINKS = 50_000  # up to here a pass may send its names through the driver, a few MB


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read again.

    A checkpoint would carry the filters of all passes before into each plan, which grow without end.
    """
    path = scratch_dir(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its least node.

    Each pass sends every node to its least neighbour, follows these pointers twice more, and
    keeps the links whose ends still differ. Every linked node but the least of its
    neighbourhood moves, so long chains shrink fourfold a pass. NULL ends and self-links are
    ignored. Passes are cut by tables in the shared checkpoint folder, so a lost executor costs one pass.
    Beyond ``FEW_LINKS`` all joins are merge joins: names compress so well in these tables that
    Spark would take them for small ones and send them through the driver.
    """
    links = links.select("a", "b").where("a != b")
    links = _stored(links.distinct())
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while count := links.count():
        join = "broadcast" if count <= FEW_LINKS else "merge"
        both = links.union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up"))
        up = _stored(up.select("node", F.least("node", "up").alias("up")))
        for _ in range(2):
            over = up.select(F.col("node").alias("up"), F.col("up").alias("over"))
            up = up.join(over.hint(join), "up").select("node", F.col("over").alias("up"))
        up = _stored(up)
        for end in ("a", "b"):
            links = links.join(up.withColumnRenamed("node", end).hint(join), end).drop(end).withColumnRenamed("up", end)
        links = _stored(links.select("a", "b").where("a != b").distinct())
        moved = up.withColumnRenamed("node", "component")
        names = _stored(names.join(moved.hint(join), "component", "left").select("node", F.coalesce("up", "component").alias("component")))
    return names
