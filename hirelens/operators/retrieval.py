"""Documents, hashed embeddings and exact cosine top-k retrieval.

Text is rendered per entity, embedded per entity, and only then paired, so the
expensive string work never runs per (user, job) pair.  The top-k similarity
join streams blocks of item vectors past blocks of queries and multiplies them with
NumPy: neither side has to fit in one task, no pair is ever materialized as a row,
and only k items per query leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.hashing import term_buckets
from hirelens.functions.text import tokens
from hirelens.session import scratch_dir

NOT_SPECIFIED = "not specified"


def _or_not_specified(c):
    return F.when(c.isNull() | (c == ""), F.lit(NOT_SPECIFIED)).otherwise(c)


def job_documents(job_snaps: DataFrame) -> DataFrame:
    """``job_id, text``: the seven-line job text used for embedding.

    Skills are the distinct normalized names in casefold order, so the order of
    links in the source never changes the text.
    """
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Title: "), F.coalesce("title", F.lit(""))),
        F.concat(F.lit("Company: "), F.coalesce("company_name", F.lit(""))),
        F.concat(F.lit("Location: "), _or_not_specified(F.col("location"))),
        F.concat(F.lit("Work mode: "), _or_not_specified(F.col("remote_mode"))),
        F.concat(F.lit("Seniority: "), _or_not_specified(F.col("seniority"))),
        F.concat(F.lit("Skills: "), F.array_join(F.array_sort(F.array_distinct("skills")), ", ")),
        F.concat(F.lit("Description: "), F.coalesce("description", F.lit(""))),
    )
    return job_snaps.select("job_id", text.alias("text"))


def candidate_documents(cand_snaps: DataFrame, id_col: str = "user_id") -> DataFrame:
    """``user_id, text``: the five-line profile text used as the retrieval query.

    Years print as a double (``3.0``, ``4.5``); roles keep snapshot order and
    skills are the sorted normalized set.
    """
    years = F.when(F.col("years_experience").isNull(), F.lit(NOT_SPECIFIED)).otherwise(
        F.concat(F.col("years_experience").cast("double").cast("string"), F.lit(" years"))
    )
    pref = F.when(
        F.col("remote_preference").isNull() | (F.col("remote_preference") == ""), F.lit("any")
    ).otherwise(F.col("remote_preference"))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Target roles: "), F.array_join("target_roles", ", ")),
        F.concat(F.lit("Skills: "), F.array_join("skills", ", ")),
        F.concat(F.lit("Experience: "), years),
        F.concat(F.lit("Location: "), _or_not_specified(F.col("location"))),
        F.concat(F.lit("Work preference: "), pref),
    )
    return cand_snaps.select(id_col, text.alias("text"))


def terms(tokens_col) -> F.Column:
    """Tokens followed by the ``a::b`` bigram of every adjacent token pair."""
    t = F.col(tokens_col)
    m = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, m), F.slice(t, 2, m), lambda a, b: F.concat(a, F.lit("::"), b))
    return F.concat(t, bigrams)


def _bucket_vectors(docs: DataFrame, id_col: str, dim: int, hash_name: str, normalize: bool) -> DataFrame:
    """``id, embedding``: the term counts of each document's hash buckets.

    A vector depends on its own document alone, so nothing is shuffled: terms are hashed in place
    and an Arrow batch counts them. With ``normalize`` the vector is divided by ``max(norm, 1e-12)``
    in double precision before the cast to float, so a document without terms stays all zeros.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def count(buckets: pd.Series) -> pd.Series:
        out = []
        for b in buckets:
            vec = np.bincount(b, minlength=dim).astype(np.float64) if len(b) else np.zeros(dim)
            out.append((vec / max(float(np.sqrt(np.dot(vec, vec))), 1e-12) if normalize else vec).astype(np.float32))
        return pd.Series(out)

    words = docs.select(id_col, tokens(F.col("text")).alias("_tokens"))
    return words.select(id_col, count(term_buckets(terms("_tokens"), dim, hash_name)).alias("embedding"))


def hash_embed(docs: DataFrame, id_col: str, dim: int = 384, hash_name: str = "md5") -> DataFrame:
    """``id, embedding``: L2-normalized hashed term counts; no tokens gives zeros."""
    return _bucket_vectors(docs, id_col, dim, hash_name, True)


def raw_term_vectors(docs: DataFrame, id_col: str, dim: int = 384, hash_name: str = "md5") -> DataFrame:
    """``id, embedding``: un-normalized hashed term counts."""
    return _bucket_vectors(docs, id_col, dim, hash_name, False)


def normalize_vectors(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Scale each vector to unit length as ``v / max(norm(v), 1e-12)``; zeros stay zero."""
    v = F.col(col)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    # A column of its own that is read twice: merged into the division, the norm would be summed again for each element.
    least, known = F.lit(1e-12), df.withColumn("_norm", norm)

    def divided(by):
        return F.transform(v, lambda x: (x.cast("double") / by).cast("float"))

    return known.withColumn(col, F.when(F.col("_norm") > least, divided(F.col("_norm"))).otherwise(divided(least))).drop("_norm")


# ---------------------------------------------------------------------------
# exact top-k

# Bytes of vectors in one block, and of scores held at once in a task.
BLOCK_BYTES = 16 * 1024 * 1024
SCORE_BYTES = 32 * 1024 * 1024
# Items for each cluster that k-means is fitted on.
FIT_ROWS = 64


def _packed(kind: str):
    """One row (number in its partition, ids, vectors) of raw bytes for each Arrow batch of ``id, vector`` rows.

    A third column, the rows' clusters, is packed likewise.
    """

    def run(batches):
        for block, batch in enumerate(batches):
            if batch.num_rows:
                vectors = np.vstack(batch.column(1).to_numpy(zero_copy_only=False)).astype(kind)
                ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                packed = [ids, vectors, *(c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[2:])]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([c.tobytes()], pa.binary()) for c in packed)],
                                                 names=["block", "ids", "vectors", "clusters"][:len(packed) + 1])

    return run


class _Best:
    """The ``k`` best items of each query of one block, while blocks of items pass by.

    With ``probed``, only items of the clusters that a query probes count for it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, probed=None):
        self.ids, self.vectors, self.k = ids, vectors.astype(np.float64), k
        self.probes = probed(self.vectors) if probed else None  # queries x clusters
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)  # k-th best score so far
        self.kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float64))  # query, item, score
        self.new: list[tuple[np.ndarray, ...]] = []
        self.waiting = 0

    def _scores(self, part: slice, items: np.ndarray, clusters: np.ndarray | None) -> np.ndarray:
        """Single-precision scores of some queries; -inf where a query does not probe the item's cluster."""
        queries = self.vectors[part].astype(np.float32)
        if clusters is None:
            return queries @ items.T
        scores = np.full((len(queries), len(items)), -np.inf, np.float32)
        starts = np.flatnonzero(np.diff(clusters, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(clusters)]):
            asking = np.flatnonzero(self.probes[part, clusters[start]])
            scores[asking, start:end] = queries[asking] @ items[start:end].T
        return scores

    def add(self, ids: np.ndarray, vectors: np.ndarray, clusters: np.ndarray | None = None) -> None:
        """Score a block of items: in single precision, and in double where an item may be among the best.

        ``clusters`` are those of the items, in ascending order.
        """
        rough, k = vectors.astype(np.float32, copy=False), min(self.k, len(ids))
        slack = 1e-4 * self.norms * np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max()) + 1e-8
        step = max(1, SCORE_BYTES // (4 * len(ids)))
        for at in range(0, len(self.ids), step):
            part = slice(at, at + step)
            scores = self._scores(part, rough, clusters)
            least = self.least[part]
            if np.isneginf(least).any():
                least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
            near = scores >= (least - slack[part])[:, None]
            query, item = np.nonzero(near if clusters is None else near & (scores > -np.inf))
            exact = np.empty(len(query))
            for i in range(0, len(query), 8192):
                some = slice(i, i + 8192)
                exact[some] = np.einsum("ij,ij->i", self.vectors[at + query[some]], vectors[item[some]].astype(np.float64))
            self.new.append((at + query, ids[item], exact))
            self.waiting += len(query)
            if self.waiting > max(len(self.kept[0]), SCORE_BYTES // 8):
                self.merge()
        if self.waiting > len(self.kept[0]):
            self.merge()

    def merge(self) -> np.ndarray:
        """Keep the best; the ranks of what is kept. Scores count to 9 decimals, then the smallest item id."""
        query, item, score = (np.concatenate(c) for c in zip(self.kept, *self.new))
        order = np.lexsort((item, -np.round(score, 9), query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.k], place[place < self.k]
        self.kept, self.new, self.waiting = (query[order], item[order], score[order]), [], 0
        last = place == self.k - 1
        self.least[self.kept[0][last]] = self.kept[2][last]
        return place + 1


def _best_items(k: int, kind: str, probed=None):
    """Ranked items of each query block; a task gets a few query blocks, each with every block of items in turn.

    ``probed`` tells from query vectors which clusters each query probes (queries x clusters); then only the
    items of those count, and the items of a block must be in order of their clusters.
    """

    def run(batches):
        best: dict[int, _Best] = {}
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                item_ids, items, ids, queries = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in
                                                 (("item_ids", np.int64), ("items", kind), ("ids", np.int64), ("vectors", "f8")))
                if block not in best:
                    best[block] = _Best(ids, queries.reshape(len(ids), -1), k, probed)
                clusters = np.frombuffer(batch.column("clusters")[row].as_buffer(), np.int64) if probed else None
                best[block].add(item_ids, items.reshape(len(item_ids), -1), clusters)
        for block in best.values():
            ranks = block.merge()
            query, item, score = block.kept
            for at in range(0, len(ranks), 100_000):
                some = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(block.ids[query[some]]), pa.array(ranks[some].astype(np.int32)), pa.array(item[some]), pa.array(score[some])],
                                                 names=["query", "rank", "item", "score"])

    return run


def top_k_similar(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    n_items: int,
    n_queries: int,
    query_col: str = "user_id",
    item_col: str = "job_id",
    vector_col: str = "embedding",
    block_rows: int = 4096,
    dim: int | None = None,
) -> DataFrame:
    """Exact top-k by dot product: ``query, rank, item, score``.

    ``k`` is clamped to ``[1, n_items]``.  Ranking is by the score rounded to 9
    decimals, descending, then the smallest item id.  ``n_items`` must be exact
    (it bounds k); ``n_queries`` and ``dim`` only size the blocks and may be estimates.

    Plan: items are packed into blocks and stored once under the checkpoint
    folder. Queries are dealt into blocks of at most about ``block_rows`` rows. A
    cross join streams all item blocks past each query block, and its task keeps
    the k best per query. So neither side is copied to disk for each block of
    the other, no partial lists are merged, and a task holds two blocks at a time.
    """
    if n_items <= 0:
        return queries.sparkSession.createDataFrame([], f"`{query_col}` long, rank int, `{item_col}` long, score double")
    k = max(1, min(int(k), int(n_items)))
    rows = max(1, min(block_rows, BLOCK_BYTES // (8 * (dim or 1))))
    dealt = items.select(item_col, vector_col).repartition(math.ceil(n_items / rows))
    best = _streamed_past(queries.select(query_col, vector_col), dealt, k, n_queries, rows)
    return best.toDF(query_col, "rank", item_col, "score")


def _streamed_past(queries: DataFrame, items: DataFrame, k: int, n_queries: int, rows: int, probed=None) -> DataFrame:
    """``query, rank, item, score``: the best of all ``items``, one block for each partition, for each query.

    ``items`` are ids, vectors and, with ``probed``, clusters; see ``_best_items``.
    """
    spark = queries.sparkSession
    kind = "f8" if items.schema[1].dataType.elementType == T.DoubleType() else "f4"
    binary = "block long, ids binary, vectors binary"
    packed = binary + ", clusters binary" if probed else binary
    folder = scratch_dir(spark, "item-blocks")
    items.mapInArrow(_packed(kind), packed).write.parquet(folder)
    stored = spark.read.schema(packed).parquet(folder).drop("block").withColumnsRenamed({"ids": "item_ids", "vectors": "items"})
    stored = stored.coalesce(1)  # every task reads all of it, a block at a time
    tasks = max(math.ceil(n_queries / rows), min(n_queries, spark.sparkContext.defaultParallelism), 1)
    asked = queries.repartition(tasks).mapInArrow(_packed("f8"), binary)
    pairs = stored.hint("shuffle_replicate_nl").crossJoin(asked)
    return pairs.mapInArrow(_best_items(k, kind, probed), "query long, rank int, item long, score double")


# ---------------------------------------------------------------------------
# approximate top-k: inverted file over k-means clusters


def approx_top_k_similar(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    n_items: int,
    query_col: str = "user_id",
    item_col: str = "job_id",
    vector_col: str = "embedding",
    clusters: int | None = None,
    target_mean_recall: float = 0.97,
    target_min_recall: float = 0.85,
    sample_queries: int = 256,
    block_rows: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Approximate cosine top-k by probing the nearest k-means clusters.

    Items are clustered with MLlib k-means (cosine distance), fitted on about
    ``FIT_ROWS`` items a cluster at most; every item is then assigned.  Each query
    probes clusters in decreasing centroid similarity until the probed items
    reach a budget, and is scored exactly against those items only, so every
    reported score is the true cosine.  The budget is tuned on a sample of
    ``sample_queries`` queries whose exact top-k is computed: it is the
    smallest number of probed items for which the sample's mean recall
    reaches ``target_mean_recall`` and its worst recall ``target_min_recall``
    (at least k).  Item blocks in cluster order stream past blocks of queries as
    in ``top_k_similar``, and a query skips the clusters that it does not probe: only its k
    best leave a task, however many clusters it probes and queries share one.  The
    driver holds only the centroids, the cluster sizes and the sample's
    cluster hits: bounded by clusters x sample size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if n_items <= 0:
        return top_k_similar(queries, items, k, 0, 0, query_col, item_col, vector_col)
    k = max(1, min(int(k), int(n_items)))
    c = clusters or max(1, min(4096, int(round(math.sqrt(n_items)))))
    # k-means and the budget tuning pass over the items several times, so their vectors are computed once and kept.
    queries = queries.select(query_col, vector_col)
    it = items.select(F.col(item_col).alias("iid"), F.col(vector_col).alias("iv")).persist()
    nonzero = it.where(F.exists("iv", lambda x: x != 0))
    if n_items > FIT_ROWS * c:
        nonzero = nonzero.sample(fraction=FIT_ROWS * c / n_items, seed=seed)
    model = KMeans(k=c, seed=seed, maxIter=20, distanceMeasure="cosine", featuresCol="f",
                   predictionCol="cluster").fit(nonzero.select(array_to_vector("iv").alias("f")))
    cent = np.vstack([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])
    cent /= np.maximum(np.linalg.norm(cent, axis=1, keepdims=True), 1e-12)
    assigned = model.transform(it.withColumn("f", array_to_vector("iv"))).select(
        "iid", "iv", F.col("cluster").cast("int").alias("cluster")
    ).persist()
    sizes_rows = assigned.groupBy("cluster").count().collect()
    sizes = np.zeros(cent.shape[0], dtype=np.int64)
    for r in sizes_rows:
        sizes[r["cluster"]] = r["count"]
    target = _tuned_budget(queries, assigned, cent, sizes, k, n_items, query_col, vector_col,
                           target_mean_recall, target_min_recall, sample_queries, seed)

    def probed(vectors: np.ndarray) -> np.ndarray:
        order = np.argsort(-(vectors @ cent.T), axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        out = np.zeros(order.shape, dtype=bool)
        np.put_along_axis(out, order, before < target, axis=1)
        return out

    rows = max(1, min(block_rows, BLOCK_BYTES // (8 * cent.shape[1])))
    dealt = assigned.select("iid", "iv", "cluster").repartitionByRange(math.ceil(n_items / rows), "cluster", "iid")
    best = _streamed_past(queries, dealt.sortWithinPartitions("cluster"), k, queries.count(), rows, probed)
    assigned.unpersist()
    it.unpersist()
    return best.toDF(query_col, "rank", item_col, "score")


def _tuned_budget(queries, assigned, cent, sizes, k, n_items, query_col, vector_col,
                  mean_target, min_target, sample_queries, seed) -> int:
    """Smallest probed-item budget that meets the recall targets on a query sample."""
    q = queries.select(F.col(query_col).alias("qid"), F.col(vector_col).alias("qv"))
    total = q.count()
    if total == 0:
        return int(k)
    frac = min(1.0, (sample_queries * 1.5) / total)
    sample = q.sample(fraction=frac, seed=seed).limit(sample_queries).persist()
    exact = _exact_sample(sample, assigned, k, n_items)
    hits = exact.join(assigned.select("iid", "cluster"), "iid").groupBy("qid", "cluster").count().collect()
    qs = sample.collect()
    sample.unpersist()
    per_query: dict[int, dict[int, int]] = {}
    for r in hits:
        per_query.setdefault(r["qid"], {})[r["cluster"]] = r["count"]
    budgets = np.unique(np.concatenate([[k], np.cumsum(np.sort(sizes)[::-1])]))
    recalls = np.zeros((len(qs), len(budgets)))
    for i, row in enumerate(qs):
        order = np.argsort(-(cent @ np.asarray(row["qv"], dtype=np.float64)), kind="stable")
        covered = np.cumsum(sizes[order])
        found = np.cumsum([per_query.get(row["qid"], {}).get(int(c), 0) for c in order])
        need = min(k, n_items)
        for j, b in enumerate(budgets):
            n_probe = min(int((covered < b).sum()) + 1, len(order))
            recalls[i, j] = found[n_probe - 1] / need
    ok = (recalls.mean(axis=0) >= mean_target) & (recalls.min(axis=0) >= min_target)
    return int(min(n_items, budgets[np.argmax(ok)] if ok.any() else n_items))


def _exact_sample(sample: DataFrame, assigned: DataFrame, k: int, n_items: int) -> DataFrame:
    """``qid, iid`` of the exact top-k of the sampled queries."""
    items = assigned.select(F.col("iid").alias("job_id"), F.col("iv").alias("embedding"))
    queries = sample.select(F.col("qid").alias("user_id"), F.col("qv").alias("embedding"))
    top = top_k_similar(queries, items, k, n_items, sample.count())
    return top.select(F.col("user_id").alias("qid"), F.col("job_id").alias("iid"))


# ---------------------------------------------------------------------------
# pretrained encoders


TOKEN_DIM = 64


def usable_tokens(encoder: DataFrame, dim: int = TOKEN_DIM) -> DataFrame:
    """``token, vector`` of the encoder's rows that have exactly ``dim`` finite values."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return encoder.where((F.size("vector") == dim) & finite).select("token", "vector")


def token_embed(docs: DataFrame, id_col: str, encoder: DataFrame, dim: int = TOKEN_DIM) -> DataFrame:
    """``id, embedding array<double>``: the sum of the vectors of a text's tokens, at unit length.

    Every occurrence counts; tokens that the encoder lacks are ignored, and a text without known
    ones gives zeros. The sums combine before the shuffle, so one row a document leaves a task.
    """
    words = docs.select(id_col, F.explode_outer(tokens(F.col("text"))).alias("token"))
    known = words.join(encoder.select("token", "vector"), "token", "left")
    value = [F.get("vector", F.lit(i)).cast("double") for i in range(dim)]
    sums = known.groupBy(id_col).agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"_{i}") for i, v in enumerate(value)])
    raw = sums.select(id_col, F.array(*[f"_{i}" for i in range(dim)]).alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    raw = raw.select(id_col, "embedding", norm.alias("_norm"))
    return raw.select(id_col, F.when(F.col("_norm") > 0, F.transform("embedding", lambda x: x / F.col("_norm"))).otherwise(F.col("embedding")).alias("embedding"))


class EncoderUnavailable(RuntimeError):
    """The requested text encoder cannot be loaded in this environment."""


class SentenceEncoder:
    """A pretrained sentence encoder loaded by name from the ``sentence_transformers`` package.

    ``load()`` returns a function from a list of texts to a float matrix; it
    is called once per Arrow task, never per row.
    """

    def __init__(self, name: str, dim: int):
        self.name = name
        self.dim = dim

    def load(self):
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as exc:
            raise EncoderUnavailable(f"sentence_transformers is not installed: {exc}") from exc
        try:
            model = SentenceTransformer(self.name, local_files_only=True)  # no downloads on the executors
        except Exception as exc:  # weights missing or unreadable
            raise EncoderUnavailable(f"cannot load encoder {self.name!r}: {exc}") from exc
        return lambda texts: np.asarray(model.encode(list(texts), normalize_embeddings=True), dtype=np.float32)


class OnnxEncoder:
    """A transformer encoder exported to ONNX, with a ``tokenizers`` JSON tokenizer.

    Token states are mean-pooled over the attention mask and L2-normalized.
    """

    def __init__(self, model_path: str, tokenizer_path: str, dim: int, max_length: int = 256,
                 name: str | None = None):
        self.model_path = model_path
        self.tokenizer_path = tokenizer_path
        self.dim = dim
        self.max_length = max_length
        self.name = name or model_path

    def load(self):
        try:
            import onnxruntime as ort
            from tokenizers import Tokenizer
        except ImportError as exc:
            raise EncoderUnavailable(str(exc)) from exc
        try:
            session = ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
            tok = Tokenizer.from_file(self.tokenizer_path)
        except Exception as exc:  # files missing or unreadable
            raise EncoderUnavailable(f"cannot load encoder {self.name!r}: {exc}") from exc
        tok.enable_truncation(self.max_length)
        tok.enable_padding()
        names = {i.name for i in session.get_inputs()}

        def encode(texts):
            enc = tok.encode_batch(list(texts))
            ids = np.asarray([e.ids for e in enc], dtype=np.int64)
            mask = np.asarray([e.attention_mask for e in enc], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feeds["token_type_ids"] = np.zeros_like(ids)
            states = session.run(None, {n: v for n, v in feeds.items() if n in names})[0]
            m = mask[..., None].astype(np.float32)
            pooled = (states * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1e-9)
            return (pooled / np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)).astype(np.float32)

        return encode


def model_embed(docs: DataFrame, id_col: str, encoder, batch_size: int = 64,
                fallback_dim: int = 384, fallback_hash: str = "md5") -> DataFrame:
    """``id, embedding, encoder``: unit vectors from a pretrained encoder, in Arrow batches.

    The encoder is tried once on the driver; if it cannot load, the whole table
    falls back to ``hash_embed`` (one encoder per table, never a mix), and the
    ``encoder`` column names what was used.  Otherwise each task loads the
    encoder once and embeds its partition ``batch_size`` texts at a time.
    """
    try:
        encoder.load()
    except EncoderUnavailable:
        return hash_embed(docs, id_col, fallback_dim, fallback_hash).withColumn(
            "encoder", F.lit(f"hashing-{fallback_hash}"))
    name = encoder.name
    schema = T.StructType([T.StructField(id_col, T.LongType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def embed(batches):
        encode = encoder.load()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                vecs = encode(chunk["text"].fillna("").tolist())
                yield pd.DataFrame({id_col: chunk[id_col].to_numpy(), "embedding": list(vecs)})

    return docs.select(id_col, "text").mapInPandas(embed, schema).withColumn("encoder", F.lit(name))
