"""Ranked lexical search: the best documents for each query item, by grouping documents on matched terms.

Within a block of documents, bitmaps tell which documents hold which of an item's terms. Documents
with the same mask of matched terms share a highest possible score, so masks are evaluated from the
highest one down, and the rest is left out as soon as none can reach the item's k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.words import BLOCK_BYTES, Words, blocks, split_words

ITEM_BYTES = 4 << 20  # item texts searched in one pass over the documents
CELLS = 1 << 22  # term counts (terms x documents) held at once
_NO_ID = 2**63 - 1
_DOCUMENTS, _LENGTH = -1, -2  # keys of the corpus totals among the document frequencies

# A term is a run of digits, letters and characters beyond ASCII. Other bytes count as spaces.
_TERM_BYTES = np.full(256, 32, dtype=np.uint8)
for _kept in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _TERM_BYTES[list(_kept)] = list(_kept)
_TERM_BYTES[0x41:0x5B] = range(0x61, 0x7B)


def split_terms(texts: pa.Array) -> Words:
    """Terms of each whole text with A-Z in lower case; NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_TERM_BYTES[data])))


class Items:
    """A block of query items: their distinct terms, and for each item its terms with repeats."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        terms = split_terms(texts)
        self.ids = ids
        self.terms = np.unique(terms.hashes)
        place = np.searchsorted(self.terms, terms.hashes)
        self.own = [np.unique(place[a:b], return_counts=True) for a, b in zip(terms.first[:-1], terms.first[1:])]
        self.weights = np.zeros(len(self.terms), dtype=np.int64)

    def counts(self, terms: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(term, document, occurrences) of the items' terms in a block of documents, by term."""
        if not len(self.terms):
            return (np.empty(0, dtype=np.int64),) * 3
        place = np.minimum(np.searchsorted(self.terms, terms.hashes), len(self.terms) - 1)
        known = self.terms[place] == terms.hashes
        rows = len(terms.first) - 1
        key, times = np.unique(place[known] * rows + terms.document[known], return_counts=True)
        return key // max(rows, 1), key % max(rows, 1), times


def _frequencies(docs: DataFrame, items: Items) -> dict[int, int]:
    """Documents that hold each term, documents with any term, and the length of all, over the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        held, documents, length = np.zeros(len(items.terms), dtype=np.int64), 0, 0
        for batch in blocks(batches):
            terms = split_terms(batch.column("text"))
            held += np.bincount(items.counts(terms)[0], minlength=len(held))
            documents += int((np.diff(terms.first) > 0).sum())
            length += len(terms.hashes)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, [_DOCUMENTS, _LENGTH])), pa.array(np.append(held[found], [documents, length]))], names=["term", "n"])

    return {row["term"]: row["n"] for row in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(own: tuple[np.ndarray, np.ndarray], weights: np.ndarray, impact: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores, ids) of one item after a block, whose ``impact[term, document]`` is 0 where a term is missing."""
    terms, repeats = own
    worth = repeats * weights[terms]
    useful = np.argsort(-worth, kind="stable")[: np.count_nonzero(worth)]
    terms, worth = terms[useful], worth[useful]
    rows = impact[terms]
    most = worth * rows.max(axis=1, initial=0)
    # Bits stand for the 64 heaviest terms. Lighter ones count as matched by every document.
    bits = np.packbits(rows[:64] > 0, axis=0, bitorder="little")
    mask = np.zeros((rows.shape[1], 8), dtype=np.uint8)
    mask[:, : bits.shape[0]] = bits.T
    masks, group = np.unique(mask.view(np.uint64).ravel(), return_inverse=True)
    highest = (masks[:, None] >> np.arange(min(len(terms), 64), dtype=np.uint64) & np.uint64(1)).astype(np.int64) @ most[:64] + most[64:].sum()
    order = np.argsort(-highest, kind="stable")
    ranked = highest[order]
    turn = np.empty_like(order)
    turn[order] = np.arange(len(order))
    document_turn = turn[group]
    start, step = 0, 4
    while start < len(order):
        least = best[0][k - 1] if len(best[0]) == k else 1
        if ranked[start] < least:
            break  # no later mask can reach the k-th best score
        stop = min(start + step, int(np.searchsorted(-ranked, -least, side="right")))
        members = np.flatnonzero((document_turn >= start) & (document_turn < stop))
        scores = worth @ rows[:, members].astype(np.int64)
        good = scores >= least
        best = _best(np.append(best[0], scores[good]), np.append(best[1], ids[members[good]]), k)
        start, step = stop, 4 * step
    return best


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id, score: the ``k`` best of all ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A term weighs floor(1000 ln((2N + 2) / (2 df + 1))), where N counts the documents with any term and df those
    that hold it. Each of an item's terms, repeats included, adds its weight times
    10^9 tf div (1000 tf + 12 m) with m = 75 + 25 n N div L, for a document of n terms among L in all.
    Only scores above 0 count; equal ones go by ascending id, NULL last.

    Texts are searched whole. NULL and empty texts match nothing. Repeated documents are ranked one by one.
    Equal items count once; one id with several texts gets a list for each. Other columns are ignored, and
    without items or documents the result is empty. Terms are compared by 64-bit hashes.

    Items are sent to the executors in blocks of about ``ITEM_BYTES`` of text; each block takes two
    passes over the documents. A task keeps k documents an item, whatever the size of its input.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES) or 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    results = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        block = Items(own["item_id"].combine_chunks(), own["text"].combine_chunks())
        results.append(_rank_block(docs, block, schema, k))
    ranked = reduce(DataFrame.union, results)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def _rank_block(docs: DataFrame, items: Items, schema: T.StructType, k: int) -> DataFrame:
    held = _frequencies(docs, items)
    documents, length = held.get(_DOCUMENTS, 0), max(held.get(_LENGTH, 0), 1)
    items.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(items.terms))], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(items.own)
        width = max(1, CELLS // max(len(items.terms), 1))
        for batch in blocks(batches, size=4 * BLOCK_BYTES):
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                terms = split_terms(part.column("text"))
                term, document, times = items.counts(terms)
                m = 75 + 25 * np.diff(terms.first) * documents // length
                impact = np.zeros((len(items.terms), part.num_rows), dtype=np.int32)
                impact[term, document] = 1_000_000_000 * times // (1000 * times + 12 * m[document])
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy()
                best = [_search(own, items.weights, impact, ids, kept, k) for own, kept in zip(items.own, best)]
        item = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        if len(item):
            scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(item), items.ids.take(pa.array(item)), pa.array(ids), pa.array(scores)], names=schema.names)

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return docs.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
