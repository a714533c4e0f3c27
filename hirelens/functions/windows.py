"""Point-in-time trailing counts: events in ``[as_of - N days, as_of]`` per key.

A range join of cutoffs to events costs cutoffs x events per key.  Instead the
cutoffs become zero-weight probe rows in the event stream, at ``as_of`` and at
``as_of - N days - 1 microsecond``, and a running sum gives "events at or
before t" at every probe; the difference of two probes is the closed window.

The running sum is split by time bucket so that one hot key (a job holding a
large share of all events) is spread over many tasks: a sort-based window runs
within each ``(key, bucket)``, and a per-key running total over the small table
of bucket sums supplies everything before the probe's bucket.  Buckets of a few
days keep that table much smaller than the events, as most keys have few a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def trailing_counts(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    values: dict[str, Column],
    windows: list[int],
    as_of_col: str = "as_of",
    time_col: str = "created_at",
    bucket_seconds: int = 5 * 86_400,
) -> DataFrame:
    """For each distinct ``(key, as_of)`` of ``probes``: ``<value>_<N>d`` counts.

    ``values`` maps an output prefix to a boolean condition on ``events``; both
    window ends are included.  Returns ``key, as_of`` and one long column per
    value and window.
    """
    names = list(values)
    bucket = F.lit(bucket_seconds * 1_000_000)
    offsets = sorted({0, *windows})

    # Events older than the earliest window start or newer than the latest
    # cutoff cancel out of every difference below, so they are filtered at the
    # scan (one scalar aggregate over the cutoffs): a single serving cutoff
    # reads only the last ``max(windows)`` days of the log.
    bounds = probes.agg(F.min(as_of_col).alias("lo"), F.max(as_of_col).alias("hi")).first()
    if bounds["lo"] is not None:
        lo = F.lit(bounds["lo"]).cast("timestamp") - F.expr(f"INTERVAL {max(windows)} DAYS") - F.expr(
            "INTERVAL 1 SECOND")
        events = events.where((F.col(time_col) >= lo) & (F.col(time_col) <= F.lit(bounds["hi"]).cast("timestamp")))

    ev = events.select(
        F.col(key).alias("k"),
        F.unix_micros(F.col(time_col).cast("timestamp")).alias("t"),
        *[F.when(cond, F.lit(1)).otherwise(F.lit(0)).alias(n) for n, cond in values.items()],
        F.lit(None).cast("long").alias("p_asof"),
        F.lit(None).cast("int").alias("p_off"),
    )
    pr = (
        probes.select(F.col(key).alias("k"), F.unix_micros(F.col(as_of_col).cast("timestamp")).alias("p_asof"))
        .distinct()
        .select("k", "p_asof", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("p_off"))
        .select(
            "k",
            (
                F.col("p_asof")
                - F.col("p_off").cast("long") * F.lit(MICROS_PER_DAY)
                - F.when(F.col("p_off") > 0, F.lit(1)).otherwise(F.lit(0))
            ).alias("t"),
            *[F.lit(0).alias(n) for n in names],
            "p_asof",
            "p_off",
        )
    )
    rows = ev.unionByName(pr).withColumn("b", F.floor(F.col("t") / bucket))

    bucket_sums = rows.groupBy("k", "b").agg(*[F.sum(n).alias(n) for n in names])
    before = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_sums.select(
        "k", "b", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"pre_{n}") for n in names]
    )

    within = Window.partitionBy("k", "b").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_probe = (
        rows.select(
            "k", "b", "p_asof", "p_off", *[F.sum(n).over(within).alias(f"run_{n}") for n in names]
        )
        .where(F.col("p_off").isNotNull())
        .join(prefix, ["k", "b"])
        .select("k", "p_asof", "p_off", *[(F.col(f"run_{n}") + F.col(f"pre_{n}")).alias(n) for n in names])
    )

    aggs = []
    for n in names:
        upto = F.sum(F.when(F.col("p_off") == 0, F.col(n)))
        for w in windows:
            aggs.append((upto - F.sum(F.when(F.col("p_off") == w, F.col(n)))).alias(f"{n}_{w}d"))
    return at_probe.groupBy("k", "p_asof").agg(*aggs).select(
        F.col("k").alias(key),
        F.timestamp_micros("p_asof").alias(as_of_col),
        *[f"{n}_{w}d" for n in names for w in windows],
    )
