"""Passages that an earlier document already holds, found by hashed word windows.

Anchors thin out the search: the least-hashed run of ``ANCHOR_WORDS`` words of a window is the same
wherever the window stands. Only windows whose anchor occurs in different texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.words import Words, blocks, split_words
from hirelens.session import checkpoint_dir

ANCHOR_WORDS = 5
_RESULT = "doc_id long, n_words long, n_removed long, kept string"


def _anchored(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor) of every window of ``size`` words."""
    anchors = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    at, hashes = words.windows(min(ANCHOR_WORDS, size))
    anchors[at] = hashes
    at, _ = words.windows(size)
    least = anchors[at]
    for j in range(1, size - min(ANCHOR_WORDS, size) + 1):
        least = np.minimum(least, anchors[at + j])
    return at, least


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(size: int):
    """(anchor, text_hash) once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            at, anchors = _anchored(words, size)
            documents = words.document[at]
            new = np.ones(len(at), dtype=bool)  # neighbouring windows mostly share their anchor
            new[1:] = (anchors[1:] != anchors[:-1]) | (documents[1:] != documents[:-1])
            yield pa.RecordBatch.from_arrays([_signed(anchors[new]), batch.column("text_hash").take(pa.array(documents[new]))], names=["anchor", "text_hash"])

    return run


def _candidates(size: int):
    """(doc_id, window) of the windows whose anchor is among the document's repeated ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            batch = batch.filter(batch.column("anchors").is_valid())
            words = split_words(batch.column("text"))
            at, anchors = _anchored(words, size)
            _, windows = words.windows(size)
            ends = np.searchsorted(at, words.first)
            keep = np.zeros(len(at), dtype=bool)
            lists = batch.column("anchors")
            for i in range(batch.num_rows):
                own = slice(ends[i], ends[i + 1])
                keep[own] = np.isin(anchors[own], lists[i].values.to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(words.document[at[keep]])), _signed(windows[keep])], names=["doc_id", "window"])

    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            at, windows = words.windows(size)
            ends = np.searchsorted(at, words.first)
            repeated, copies = batch.column("windows"), batch.column("copy").to_pylist()
            counts, removed, kept = np.diff(words.first), [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = (text or "").encode().split()
                gone = np.zeros(len(own) + 1, dtype=np.int64)
                if copies[i] and len(own) >= size:
                    gone[0] = 1
                elif repeated[i].is_valid:
                    hit = np.isin(windows[ends[i] : ends[i + 1]], repeated[i].values.to_numpy().view(np.uint64))
                    starts = at[ends[i] : ends[i + 1]][hit] - words.first[i]
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + size, -1)
                gone = np.cumsum(gone[:-1]) > 0
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if removed[-1] else own).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs(doc_id, text, ...)``.

    A word goes if a window of ``window_words`` words covers it that also stands in a document with
    a smaller doc_id. Windows are judged on the texts as given. ``kept`` joins the other words with single
    spaces. NULL texts have no words. Rows that repeat a doc_id don't make each other's words
    go, and rows without doc_id neither lose words nor make others lose them.

    Of equal texts only the first is searched; the others lose every word if they have a
    window at all. Texts are shuffled once, by doc_id, for both the search and the removal.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    firsts = hashed.where("doc_id IS NOT NULL").groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    anchors = hashed.where("doc_id IS NOT NULL").select("text_hash", "text").mapInArrow(_anchors(window_words), "anchor long, text_hash long")
    repeated = anchors.groupBy("anchor").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low < high").select("anchor")
    hits = anchors.join(repeated, "anchor").groupBy("text_hash").agg(F.collect_set("anchor").alias("anchors"))
    hits = hits.join(firsts, "text_hash").select(F.col("first").alias("doc_id"), F.explode("anchors").alias("anchor"))
    hits = hits.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")).checkpoint()
    copies = hashed.select("doc_id", "text_hash").join(firsts, "text_hash").where("doc_id > first").select("doc_id", "text_hash").distinct()

    windows = docs.join(hits, "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(_candidates(window_words), "doc_id long, window long")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "first")
    gone = windows.join(earliest, "window").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    copies = copies.groupBy("doc_id").agg(F.collect_set("text_hash").alias("copied"))
    marked = docs.join(gone, "doc_id", "left").join(copies, "doc_id", "left")
    copy = F.coalesce(F.array_contains("copied", F.xxhash64("text")), F.lit(False))
    return marked.select("doc_id", "text", "windows", copy.alias("copy")).mapInArrow(_remove(window_words), _RESULT)
