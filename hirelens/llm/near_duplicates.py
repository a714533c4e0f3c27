"""Near-duplicate documents by HyperMinHash registers, banding and an exact check on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.words import blocks, mix, split_words
from hirelens.session import checkpoint_dir

BANDS, BAND_ROWS = 32, 6  # at a similarity of 0.85 a pair shares no band once in 4 million
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
HUBS = 8  # members of a bucket from which each node's next candidate is taken
LOOKS = 4  # buckets in which a node looks for its next candidate
PASSES = 3
PARITY_WORDS = 4  # 64 bits each
# Chance that two unequal minima give the same register: same leading-zero count (about 1/3) and mantissa.
COLLISION = 1 / 3 / 2**MANTISSA_BITS
_PROBES = np.argsort(np.random.default_rng(5).random((REGISTERS, REGISTERS)), axis=1)
_SIGNATURE = "doc_id long, text_hash long, node long, n_shingles long, registers binary, bands array<long>, bits array<long>, parity array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the distinct lower-cased word shingles, sorted by both.

    A text of one to ``size`` - 1 words has its whole sequence as its only shingle.
    """
    words = split_words(texts, lower=True)
    at, hashes = words.windows(size)
    documents = words.document[at]
    counts = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = np.full(len(short), n, dtype=np.uint64)
            for j in range(n):
                total = total * np.uint64(0xD6E8FEB86659FD93) + words.hashes[words.first[short] + j]
            documents, hashes = np.concatenate([documents, short]), np.concatenate([hashes, mix(total)])
    order = np.lexsort((hashes, documents))
    documents, hashes = documents[order], hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (documents[1:] != documents[:-1]) | (hashes[1:] != hashes[:-1])
    return documents[new], hashes[new]


def hyperminhash(documents: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Registers (rows x REGISTERS, uint16): leading-zero count and mantissa of each bucket's least hash.

    An empty bucket copies the first filled one of its own fixed random order, so that short
    documents agree in a band as often as their sets do. Rows without shingles stay 0.
    """
    bucket = (hashes >> np.uint64(32)) % np.uint64(REGISTERS)
    least = np.full(rows * REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, documents * REGISTERS + bucket.astype(np.int64), mix(hashes + np.uint64(1)))
    least = least.reshape(rows, REGISTERS)
    filled = least != np.iinfo(np.uint64).max
    exponent_and_mantissa = np.maximum(least, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    registers = (exponent_and_mantissa - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(REGISTERS):
        if not len(row):
            break
        source = _PROBES[empty, turn]
        found = filled[row, source]
        registers[row[found], empty[found]] = registers[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    registers[~filled.any(axis=1)] = 0
    return registers


def set_keys(documents: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each document's set: equal sets, equal keys."""
    total = np.bincount(documents, minlength=rows).astype(np.uint64)
    np.add.at(total, documents, mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return mix(total)


def parity_bits(documents: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """(rows x PARITY_WORDS) bits, each the parity of how many shingles fall on it.

    Two sets differ in at least as many shingles as their bits do.
    """
    size = 64 * PARITY_WORDS
    place = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
    odd = np.bincount(documents * size + place, minlength=rows * size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, PARITY_WORDS)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            n = batch.num_rows
            documents, hashes = shingle_sets(batch.column("text"), size)
            registers = hyperminhash(documents, hashes, n)
            counts = np.bincount(documents, minlength=n)
            node = set_keys(documents, hashes, n)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
            for j in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + registers[:, j::BAND_ROWS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(node.view(np.int64)),
                    pa.array(counts.astype(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel()),
                    pa.ListArray.from_arrays(np.arange(0, n * 3 + 1, 3, dtype=np.int32), np.packbits(registers & 1, axis=1).view(np.int64).ravel()),
                    pa.ListArray.from_arrays(np.arange(0, (n + 1) * PARITY_WORDS, PARITY_WORDS, dtype=np.int32), parity_bits(documents, hashes, n).ravel()),
                ],
                names=["doc_id", "text_hash", "node", "n_shingles", "registers", "bands", "bits", "parity"],
            )

    return run


def _estimated(similarity: float):
    """Keep pairs whose collision-corrected estimate is within five standard errors of the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            estimate = ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)
            smaller = np.minimum(batch.column("na").to_numpy(), batch.column("nb").to_numpy())
            error = np.sqrt(similarity * (1 - similarity) / np.minimum(smaller, REGISTERS))
            keep = pa.array(estimate >= similarity - 5 * error)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], names=["a", "b"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            documents, hashes = shingle_sets(batch.column("text"), size)
            offsets = np.searchsorted(documents, np.arange(batch.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            # A repeated doc_id brings its other texts along; a node takes only the set it names.
            own = pa.array(set_keys(documents, hashes, batch.num_rows).view(np.int64) == batch.column("node").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("node").filter(own), sets.filter(own)], names=["node", "shingles"])

    return run


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the similarity."""
    for end in ("a", "b"):
        side = classes.select(F.col("node").alias(end), F.col("registers").alias(f"r{end}"), F.col("n_shingles").alias(f"n{end}"))
        pairs = pairs.join(side, end)
    near_size = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    pairs = pairs.where(near_size).mapInArrow(_estimated(percent / 100), "a long, b long").checkpoint()
    needed = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "doc_id")
    sets = docs.join(needed, "doc_id").select("node", "text").mapInArrow(_sets(size), "node long, shingles array<long>").checkpoint()
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"s{end}")), end)
    shared = F.size(F.array_intersect("sa", "sb"))
    return pairs.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b").distinct().checkpoint()


def _meeting(members: DataFrame, hubs: DataFrame, possible: Column) -> DataFrame:
    """Pairs of a member and a hub that share a bucket, each made once.

    Near copies share most of their buckets, so a pair counts only in the first one.
    """
    first = F.get(F.array_intersect("bands", "hub_bands"), F.lit(0))
    return members.join(hubs, "band").where(possible & (first == F.col("band")))


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs(doc_id, text, ...)``.

    Documents are linked when their sets of lower-cased word shingles have a Jaccard similarity
    of at least ``percent`` / 100; a component is named by its least doc_id, and that document is
    kept. Equal sets form one node, so copies are never compared with each other. A text
    without words (or NULL) is linked with nothing. Rows that repeat a doc_id get a result each.
    A row without doc_id counts as a copy of its text's other rows, names no component, and is
    compared with no different text; it is kept when no row with an id has its set.

    Nodes are first compared with the least node of a bucket they share. In each of ``PASSES`` more
    passes, every node gets one new candidate of another component, the one whose registers agree
    best. Members that are still in different components are at last compared across those
    components, so groups of near copies give a few pairs per member and no link is missed in any bucket.
    """
    return _components(docs, shingle_words, percent).drop("text_hash")


def _components(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The result of ``near_duplicate_components`` with each row's ``text_hash``."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_signatures(shingle_words), _SIGNATURE).checkpoint()
    filled = signatures.where("n_shingles > 0")
    least = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    classes = filled.join(least, ["node", "doc_id"]).dropDuplicates(["node"]).checkpoint()
    bands = classes.select("node", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last").drop("last")
    shared = bands.join(leaders, "band").checkpoint()  # only buckets of two nodes or more

    def named(nodes: DataFrame) -> DataFrame:
        return nodes.join(names.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))

    def apart() -> DataFrame:
        """Members of the buckets that hold several components."""
        members = named(shared.select("band", "node"))
        open_ = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return members.join(open_.select("band"), "band").select("band", F.col("node").alias("a"), F.col("component").alias("own"))

    # Each node with the least of its leaders; most components are complete after that.
    compared = shared.groupBy("node").agg(F.min("leader").alias("b")).where("node != b").withColumnRenamed("node", "a").checkpoint()
    links = _similar(docs, classes, compared, shingle_words, percent)
    names = connected_components(links)

    def differing(name: str, words: int) -> Column:
        return sum((F.bit_count(F.get(name, F.lit(i)).bitwiseXOR(F.get(f"hub_{name}", F.lit(i)))) for i in range(words)), F.lit(0))

    # Most pairs are ruled out before they are made. Parity bits bound the shingles that two sets
    # don't share, which is close for short documents. For long ones, a bit of each register
    # differs with half the chance that the register does.
    chance = (1 - percent / 100) / 2
    most = REGISTERS * chance + 5 * (REGISTERS * chance * (1 - chance)) ** 0.5
    possible = differing("parity", PARITY_WORDS) * (100 + percent) <= (F.col("n") + F.col("hub_n")) * (100 - percent)
    possible &= (differing("bits", 3) <= most) | (F.least("n", "hub_n") < REGISTERS)

    # Then each node with its best candidate, a few times, and last with all of the other components.
    # For a candidate, a node looks into a few buckets: of those they share, near copies mostly choose the same.
    for turn, hubs in enumerate((*[HUBS] * PASSES, None)):
        members = apart()
        if hubs:
            order = F.xxhash64("band", F.lit(turn))
            members = members.groupBy("a", "own", F.pmod(order, F.lit(LOOKS))).agg(F.min_by("band", order).alias("band")).select("band", "a", "own")
        bands = F.array().cast("array<long>") if hubs else F.col("bands")
        members = members.join(classes.select(F.col("node").alias("a"), "bits", "parity", F.col("n_shingles").alias("n"), bands.alias("bands")), "a").checkpoint()
        if members.isEmpty():
            break
        other = members.select("band", F.struct(F.xxhash64("a", F.lit(turn)).alias("turn"), F.col("a").alias("b"), F.col("own").alias("other"), F.col("bits").alias("hub_bits"), F.col("parity").alias("hub_parity"), F.col("n").alias("hub_n"), F.col("bands").alias("hub_bands")).alias("hub"))
        if hubs:
            other = other.groupBy("band", F.pmod("hub.turn", F.lit(hubs))).agg(F.min("hub").alias("hub"))
        other = other.select("band", "hub.*")
        pairs = members.join(other, "band").where("own != other").where(possible) if hubs else _meeting(members, other, F.expr("own < other") & possible)
        pairs = pairs.select(F.col("a").alias("node"), F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), differing("bits", 3).alias("gap"))
        pairs = pairs.join(compared, ["a", "b"], "left_anti")
        if hubs:
            pairs = pairs.groupBy("node").agg(F.min(F.struct("gap", "a", "b")).alias("best")).select("best.a", "best.b")
        pairs = pairs.select("a", "b").distinct().checkpoint()
        links = links.union(_similar(docs, classes, pairs, shingle_words, percent))
        compared = compared.union(pairs)
        names = connected_components(links)

    ids = named(classes.select("node", "doc_id"))
    components = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = ids.join(components, "component").select("node", "component_id")
    out = signatures.select("doc_id", "text_hash", "node", "n_shingles").join(ids, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"), "text_hash")
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; rows repeated whole stay once."""
    found = _components(docs, shingle_words, percent)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_dropped")).distinct()
    docs = docs.withColumn("_text", F.xxhash64("text"))
    kept = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text") == F.col("_dropped")), "left_anti")
    return kept.dropDuplicates(["doc_id", "_text"]).drop("_text")
