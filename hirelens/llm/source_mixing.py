"""Mix sources to target weights by balanced sampling with the cube method.

Every document enters the mix ``floor(r)`` times, where r is its source's target over its size, and
once more with probability r - floor(r). The cube method draws these extra copies so that each
source's number of words and of documents come out as expected, not only on average.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.ordering import global_rank
from hirelens.session import scratch_dir

BLOCK_ROWS = 4096  # rows balanced in one group; a larger source is cut into such blocks
LANDING_UNITS = 12  # documents of a source that are decided together at the end
SEED = 7
_SETTLED = 1e-9  # a probability this close to 0 or 1 is decided


def _move(chance: list[float], units: list[int], slope: Sequence[float], draw: float) -> None:
    """Move the chances of ``units`` along ``slope``, one way or the other, until one is 0 or 1.

    The longer way is the less likely one, so every expected value stays as it was.
    """
    up = down = np.inf
    for unit, step in zip(units, slope):
        if step > 0:
            up, down = min(up, (1 - chance[unit]) / step), min(down, chance[unit] / step)
        elif step < 0:
            up, down = min(up, chance[unit] / -step), min(down, (1 - chance[unit]) / -step)
    way = up if draw * (up + down) < down else -down
    for unit, step in zip(units, slope):
        value = chance[unit] + way * step
        chance[unit] = 0.0 if value < _SETTLED else 1.0 if value > 1 - _SETTLED else value


def _land(chance: list[float], size: list[float], units: list[int]) -> None:
    """Decide the last few units in the way that keeps the words best; a document off counts as a few words off."""
    ways = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    p, words = np.array([chance[u] for u in units]), np.array([size[u] for u in units])
    documents_off = np.abs(ways.sum(axis=1) - p.sum())
    off = np.abs(ways @ words - p @ words) + documents_off * words.mean() / 20
    for unit, way in zip(units, ways[np.argmin(off)]):
        chance[unit] = float(way)


def balance(chance: np.ndarray, size: np.ndarray, draws: np.random.Generator, land: bool) -> np.ndarray:
    """Chances after the flight of the cube method: all but two units at most are 0 or 1.

    Three undecided units at a time move through the null space of (1, size), so neither the sum
    of chances nor that of chance times size changes. ``land`` decides all units: up to
    ``LANDING_UNITS`` of various sizes wait for the end, where they make up for the two left open.
    """
    chance, size = chance.tolist(), size.tolist()
    flying = [unit for unit, value in enumerate(chance) if 0 < value < 1]
    waiting: list[int] = []
    if land:
        places = set(np.linspace(len(flying) // 4, len(flying) - 1, LANDING_UNITS).astype(int).tolist()) if flying else set()
        waiting = [unit for place, unit in enumerate(flying) if place in places]
        flying = [unit for place, unit in enumerate(flying) if place not in places]
    open_units: list[int] = []
    for unit, draw in zip(flying, draws.random(len(flying)).tolist()):
        open_units.append(unit)
        if len(open_units) == 3:
            a, b, c = (size[u] for u in open_units)
            _move(chance, open_units, (b - c, c - a, a - b) if not a == b == c else (1, -1, 0), draw)
            open_units = [u for u in open_units if 0 < chance[u] < 1]
    if open_units and land or waiting:
        _land(chance, size, open_units + waiting)
    return np.array(chance)


def source_targets(sources: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """``sources(source, source_size, ...)`` with ``target double``.

    Sources in code point order, NULL last, weigh ``weights`` in turn and split ``share`` times all
    sizes. A target stops at ``most`` times its source's size; what is over goes to the others by weight.
    """
    ranked = global_rank(sources, [F.asc_nulls_last("source")], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    path = scratch_dir(sources.sparkSession, "source-weights")
    ranked.withColumn("_weight", weight).withColumn("_most", most * F.col("source_size")).write.parquet(path)
    weighed = sources.sparkSession.read.parquet(path)
    level, before = 0.0, None
    while level != before:  # each pass stops at least one more source at its most
        before = level
        full = F.col("_weight") * level > F.col("_most")
        total, taken, rest = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("_most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))
        ).first()
        if rest:
            level = max(level, (share * total - taken) / rest)
    return weighed.withColumn("target", F.least("_most", F.col("_weight") * level)).drop("_rank", "_weight", "_most")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), most: float = 2.0) -> DataFrame:
    """doc_id, size, source_size, target, taken for every row of ``docs(doc_id, text, source)``.

    ``size`` counts the words of the whole text (NULL or empty: 0) and ``taken`` those that the mix
    takes, repeats included: a whole multiple of ``size``, at most ``ceil(most)`` times. Each source's
    sum of ``taken`` comes within a few words of ``target`` where the source has a few dozen documents or more. Draws depend on ids and texts alone, so
    reruns agree. NULL sources form one source of their own, repeated rows are drawn one by one, other columns are ignored, and an
    empty table gives an empty result.

    Each source is balanced in blocks of ``BLOCK_ROWS`` rows, and the two rows that a block may leave
    open are balanced again with those of its other blocks, until one block is left.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("draw")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = source_targets(sources, share, weights, most).withColumnRenamed("source", "_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level_rows = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    level_rows = level_rows.withColumn("whole", F.floor(copies)).withColumn("chance", copies - F.col("whole"))
    schema = "doc_id long, source string, size long, draw long, source_size long, target double, n long, whole long, chance double, blocks long, block long"

    def settle(part: pd.DataFrame) -> pd.DataFrame:
        # Large documents are decided first, so those left open are small.
        part = part.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
        draws = np.random.default_rng([SEED, int(part["draw"].iat[0]) & 0xFFFFFFFF, len(part)])
        part["chance"] = balance(part["chance"].to_numpy(), part["size"].to_numpy(), draws, land=part["blocks"].iat[0] == 1)
        return part

    done, level = [], 0
    while True:
        blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / BLOCK_ROWS))
        level_rows = level_rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("draw", F.lit(level)), F.col("blocks")))
        level_rows.groupBy("source", "block").applyInPandas(settle, schema).write.parquet(f"{folder}/level-{level}")
        settled = spark.read.parquet(f"{folder}/level-{level}")
        still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~still_open))
        level_rows = settled.where(still_open).withColumn("n", 2 * F.col("blocks"))
        if level_rows.isEmpty():
            break
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    taken = ((F.col("whole") + F.col("chance")) * F.col("size")).cast("long")
    return out.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
