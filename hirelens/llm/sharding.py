"""Even shards that keep linked documents together, by balanced label propagation on DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from hirelens.session import checkpoint_dir

CELLS = 64  # parts that a group moves in: a group of a third of all rows has parts of a 192th
TICKETS = 1024
BLOCK_ROWS = 20_000


def _numbered(rows: DataFrame, keys: list[str], name: str, blocks: int) -> DataFrame:
    """``rows`` with a gapless number from 0 within ``keys``, without one task for each key.

    Rows are dealt to ``blocks`` by hash of ``id``, numbered there, and shifted by the sizes of the blocks before.
    """
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)))
    sizes = rows.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(W.partitionBy(*keys).orderBy("_block")) - F.col("_size")
    sizes = sizes.select(*keys, "_block", before.alias("_before"))
    own = F.row_number().over(W.partitionBy(*keys, "_block").orderBy("id")) - 1
    return rows.withColumn("_own", own).join(sizes, [*keys, "_block"]).withColumn(name, F.col("_own") + F.col("_before")).drop("_block", "_own", "_before")


def _loads(cells: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _settle(cells: DataFrame, quotas: list[int], large: Column, rounds: int = 12) -> DataFrame:
    """``cells`` with every group that isn't large whole, moved as wholes out of shards above their quota.

    Each round looks at a share of a full shard's groups that grows with its excess, so that the
    last rounds choose single groups. Groups that fit no open place whole stay where they are.
    """
    held = cells.withColumn("held", F.sum("n").over(W.partitionBy("_link", "shard")))
    best = F.max(F.struct("held", F.xxhash64("_link", "shard"), "shard")).over(W.partitionBy("_link"))["shard"]
    cells = held.withColumn("shard", F.when(large, F.col("shard")).otherwise(best)).drop("held").checkpoint()
    for turn in range(rounds):
        load = _loads(cells, len(quotas))
        if all(n <= q for n, q in zip(load, quotas)):
            break
        excess = F.array(*[F.lit(max(0, n - q)).cast("long") for n, q in zip(load, quotas)])
        share = F.array(*[F.lit((8 * (n - q) + TICKETS) / n if n > q else 1.0) for n, q in zip(load, quotas)])
        draw = F.pmod(F.xxhash64("_link", F.when(large, F.col("_cell")).otherwise(-1), F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
        drawn = cells.withColumn("ticket", (draw / F.get(share, "shard") * TICKETS).cast("int")).withColumn("out", (F.get(excess, "shard") > 0) & (draw < F.get(share, "shard")))
        leaving = drawn.where("out").groupBy("shard", "ticket").agg(F.sum("n").alias("n"))
        leaving = leaving.withColumn("upto", F.sum("n").over(W.partitionBy("shard").orderBy("n", "ticket"))).where(F.col("upto") <= F.get(excess, "shard"))
        # Open places of all shards in a row: tickets take them in order, and one that would cross into the next shard waits.
        leaving = leaving.withColumn("last", F.sum("n").over(W.orderBy("shard", "upto")))  # shards x TICKETS rows at most
        place, to = 0, F.lit(None).cast("int")
        for s, (n, q) in enumerate(zip(load, quotas)):
            if q > n:
                to = F.when((F.col("last") - F.col("n") >= place) & (F.col("last") <= place + q - n), F.lit(s)).otherwise(to)
                place += q - n
        moves = leaving.select("shard", "ticket", to.alias("to"), F.lit(True).alias("out"))
        moved = drawn.join(F.broadcast(moves), ["shard", "ticket", "out"], "left")
        cells = moved.select("_link", "_cell", "n", "size", F.coalesce("to", "shard").alias("shard")).checkpoint()
    return cells


def balanced_shards(rows: DataFrame, link: Column, shards: int = 16, rounds: int = 10) -> DataFrame:
    """``rows(id, ...)`` with ``shard`` and ``slot``: shard sizes differ by one row at most.

    Rows with equal ``link`` are linked (NULL links none). They start in shards given by the hash
    of ``id``. In each round a group's parts move towards the shard that holds most of its rows;
    tickets drawn by hash admit movers up to the shard's room, where rows that want to leave count
    as room for those that come. Rounds end when nothing moves. Then groups still cut
    are joined, and whole groups leave shards above their quota. Last, rows without links fill the open
    places, with the few rows of groups that fit nowhere whole. Only groups near a shard's size
    or above are spread on purpose. ``slot`` numbers a shard's rows from 0.

    ``id`` should be unique; rows that repeat one are placed one by one, in any order among
    themselves. Columns of ``rows`` named ``shard`` or ``slot`` are replaced; all others stay.
    An empty table gives an empty one.
    """
    checkpoint_dir(rows.sparkSession)
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select("id", F.struct(*columns).alias("_given"), link.alias("_link"), F.pmod(F.xxhash64("id"), F.lit(CELLS)).alias("_cell")).checkpoint()
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    cells = rows.where("_link IS NOT NULL").groupBy("_link", "_cell").agg(F.count(F.lit(1)).alias("n"))
    group = W.partitionBy("_link")
    cells = cells.withColumn("size", F.sum("n").over(group)).where("size > 1")
    cells = cells.withColumn("shard", (F.col("_cell") % shards).cast("int")).checkpoint()
    # A small group draws one ticket and moves whole; a large one draws for each of its parts.
    large = F.col("size") * 4 > sum(quotas) // shards

    load = _loads(cells, shards)
    for _ in range(rounds):
        free = F.array(*[F.lit(q - n).cast("long") for q, n in zip(quotas, load)])
        held = cells.withColumn("held", F.sum("n").over(W.partitionBy("_link", "shard")))
        rank = F.struct("held", F.xxhash64("_link", "shard").alias("tie"), "shard")
        held = held.withColumn("best", F.max(F.when(~large | (F.get(free, "shard") > 0), rank)).over(group))
        moves = (F.col("best.shard") != F.col("shard")) & (F.struct("held", F.xxhash64("_link", "shard")) < F.struct("best.held", "best.tie"))
        held = held.withColumn("to", F.when(moves, F.col("best.shard")))
        held = held.withColumn("ticket", F.pmod(F.xxhash64("_link", F.when(large, F.col("_cell")).otherwise(-1)), F.lit(TICKETS))).checkpoint()
        leaving = _loads(held.where(F.col("to").isNotNull() & ~large), shards)
        room = F.array(*[F.lit(max(0, q - n + out)).cast("long") for q, n, out in zip(quotas, load, leaving)])
        wanted = held.where("to IS NOT NULL").groupBy("to", "ticket").agg(F.sum("n").alias("n"))
        wanted = wanted.withColumn("upto", F.sum("n").over(W.partitionBy("to").orderBy("n", "ticket")))
        admitted = wanted.where(F.col("upto") <= F.get(room, "to")).select("to", "ticket", F.lit(True).alias("go")).checkpoint()
        if admitted.isEmpty():
            break
        moved = held.join(F.broadcast(admitted), ["to", "ticket"], "left")  # shards x TICKETS rows at most
        cells = moved.select("_link", "_cell", "n", "size", F.when(F.col("go"), F.col("to")).otherwise(F.col("shard")).alias("shard")).checkpoint()
        load = _loads(cells, shards)
    cells = _settle(cells, quotas, large)
    load = _loads(cells, shards)

    blocks = max(1, total // shards // BLOCK_ROWS + 1)
    placed = rows.join(cells.select("_link", "_cell", "shard"), ["_link", "_cell"], "left")
    linked = _numbered(placed.where("shard IS NOT NULL"), ["shard"], "slot", blocks)
    over = F.col("slot") >= F.get(F.array(*[F.lit(q).cast("long") for q in quotas]), "shard")
    free = placed.where("shard IS NULL").withColumn("slot", F.lit(None).cast("long")).unionByName(linked.where(over))
    free = _numbered(free.drop("shard", "slot").withColumn("_all", F.lit(0)), ["_all"], "_free", blocks * shards).drop("_all")
    place, shard, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        taken = min(load[s], quotas[s])
        inside = (F.col("_free") >= place) & (F.col("_free") < place + quotas[s] - taken)
        shard = F.when(inside, F.lit(s)).otherwise(shard)
        slot = F.when(inside, F.col("_free") - place + taken).otherwise(slot)
        place += quotas[s] - taken
    free = free.withColumn("shard", shard).withColumn("slot", slot).drop("_free")
    return linked.where(~over).unionByName(free).select("_given.*", "shard", "slot")
