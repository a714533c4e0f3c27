"""Near-equal embedding vectors by random-rotation binary codes with correction factors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.words import mix
from hirelens.session import checkpoint_dir

MISSED = 1e-6  # chance that a pair right at the threshold shares no bucket
SURE = 5.0  # standard errors of the bounds
_NODES = "vec_id long, label string, node long, unit array<double>"


def _rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix; the same for each seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, with a hash of label and vector as node; both NULL for unusable vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            vectors = [np.array([np.nan if x is None else x for x in v or []], dtype=np.float64) for v in part.column("embedding").to_pylist()]
            rows = []
            for vec_id, label, vector in zip(part.column("vec_id").to_pylist(), part.column("label").to_pylist(), vectors):
                top = np.abs(vector).max() if len(vector) else 0
                if label is not None and top > 0 and np.isfinite(top):
                    scaled = vector / top  # so that very large or small values can't overflow
                    unit = scaled / np.sqrt(scaled @ scaled)
                    bits = np.concatenate([unit.view(np.uint64), np.frombuffer(f"{label:>24}".encode()[:24], dtype=np.uint64)])
                    node = mix((mix(bits) * (2 * np.arange(len(bits), dtype=np.uint64) + np.uint64(1))).sum(keepdims=True))
                    rows.append((vec_id, f"{len(unit)}:{label}", int(node.view(np.int64)[0]), unit))
                else:
                    rows.append((vec_id, None, None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.list_(pa.float64())))], names=["vec_id", "label", "node", "unit"])


def _codes(bits: int, bands: int):
    """Binary code, correction factor and bucket keys of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(u) for u in batch.column("unit").to_pylist()])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                units = np.stack(rows.column("unit").to_numpy(zero_copy_only=False))
                if size not in planes:
                    need = bits * bands
                    planes[size] = np.concatenate([_rotation(size, 100 + s) for s in range(-(-need // size))])[:need]
                code, factor = binary_codes(units)
                sides = (units @ planes[size].T > 0).reshape(len(units), bands, bits)
                keys = (sides.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
                keys = mix(keys + (np.arange(bands, dtype=np.uint64) << np.uint64(48)))
                buckets = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("label"), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(factor), buckets], names=["node", "label", "code", "factor", "buckets"])

    return run


def _padded(units: np.ndarray) -> np.ndarray:
    """Rotated vectors in at least 128 dimensions: more dimensions give longer codes and closer estimates."""
    size = max(128, -(-units.shape[1] // 64) * 64)
    return units @ _rotation(size, 1)[:, : units.shape[1]].T


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed signs of the rotated vectors, inner product of each vector with its own code)."""
    rotated = _padded(units)
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])


def estimated_cosines(code: np.ndarray, factor: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(unbiased estimate of the cosine of each coded vector with a full one, its standard error)."""
    rotated = _padded(units)
    size = rotated.shape[1]
    signs = np.unpackbits(code, axis=1).astype(np.float64) * 2 - 1
    estimate = (signs * rotated).sum(axis=1) / np.sqrt(size) / factor
    return estimate, np.sqrt((1 - factor**2) / factor**2 / (size - 1))


def _possible(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u) for u in batch.column("unit").to_pylist()])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                code = np.frombuffer(b"".join(rows.column("code").to_pylist()), dtype=np.uint8).reshape(rows.num_rows, -1)
                estimate, error = estimated_cosines(code, rows.column("factor").to_numpy(), np.stack(rows.column("unit").to_numpy(zero_copy_only=False)))
                yield rows.select(["a", "b", "unit"]).filter(pa.array(estimate + SURE * error >= cosine))

    return run


def _exact(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [float(np.dot(a, b)) >= cosine for a, b in zip(batch.column("unit").to_numpy(zero_copy_only=False), batch.column("other").to_numpy(zero_copy_only=False))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors(vec_id, embedding, label)``.

    Vectors of equal labels are linked from ``cosine`` on. A vector that is NULL, zero or has a
    NULL or non-finite component is linked with nothing, nor is one without label. Equal vectors
    form one node and are counted, not paired. Buckets of hyperplane signs give candidates: their
    number of bits follows the table's size, and their number the chance ``MISSED``. Codes
    then rule out pairs whose upper bound is too low, and the rest is computed in full.
    Tables of nodes meet in merge joins, so none of them passes through the driver.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    every = vectors.mapInArrow(_units, _NODES).checkpoint()
    units = every.where("node IS NOT NULL")
    nodes = units.groupBy("node").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    full = units.dropDuplicates(["node"]).select("node", "label", "unit").checkpoint()
    bits = max(8, math.ceil(math.log2(max(2, full.count()))))
    bands = math.ceil(math.log(MISSED) / math.log1p(-((1 - math.acos(cosine) / math.pi) ** bits)))
    codes = full.mapInArrow(_codes(bits, bands), "node long, label string, code binary, factor double, buckets array<long>").checkpoint()

    sides = codes.select("node", F.explode("buckets").alias("bucket"), "label", F.conv(F.hex(F.substring("code", 1, 8)), 16, -10).cast("long").alias("c1"), F.conv(F.hex(F.substring("code", 9, 8)), 16, -10).cast("long").alias("c2"))
    sides = sides.select("node", F.xxhash64("bucket", "label").alias("bucket"), "c1", "c2")
    a, b = sides.alias("a"), sides.alias("b")
    apart = F.bit_count(F.expr("a.c1 ^ b.c1")) + F.bit_count(F.expr("a.c2 ^ b.c2"))
    share = math.acos(cosine) / math.pi
    most = 128 * share + (SURE + 1) * math.sqrt(128 * share * (1 - share))  # differing signs among the first 128
    pairs = a.join(b.hint("merge"), F.expr("a.bucket = b.bucket AND a.node < b.node")).where(apart <= most).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    pairs = pairs.join(codes.select(F.col("node").alias("a"), "code", "factor", "label").hint("merge"), "a")
    pairs = pairs.join(full.select(F.col("node").alias("b"), "unit", F.col("label").alias("own")).hint("merge"), "b").where("label = own").select("a", "b", "code", "factor", "unit")
    pairs = pairs.mapInArrow(_possible(cosine), "a long, b long, unit array<double>")
    pairs = pairs.join(full.select(F.col("node").alias("a"), F.col("unit").alias("other")).hint("merge"), "a").select("a", "b", "unit", "other")
    links = pairs.mapInArrow(_exact(cosine), "a long, b long").checkpoint()

    both = links.union(links.select("b", "a")).toDF("node", "other")
    counts = both.join(nodes.select(F.col("node").alias("other"), "copies").hint("merge"), "other").groupBy("node").agg(F.sum("copies").alias("others"))
    names = connected_components(links)
    nodes = nodes.join(counts.hint("merge"), "node", "left").join(names.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least.hint("merge"), "component").select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    out = every.select("vec_id", "node").join(nodes.hint("merge"), "node", "left")
    component = F.coalesce("component_id", "vec_id")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
