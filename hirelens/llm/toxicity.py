"""Toxic spans and document scores from a two-state linear-chain conditional random field.

The states are clean and toxic. Word and word-start log-odds, counted over labelled documents,
give each word its evidence. Words without evidence all share one potential, so a run of them is a
power of one 2 x 2 matrix and the chain is exact while only words with evidence are visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.words import Words, blocks, mix, split_words
from hirelens.session import checkpoint_dir

BINS = 1 << 18
START_BYTES = 4
MAX_LABELLED = 20_000  # labelled documents that the model is fitted on, chosen by hash of doc_id
LEAST_EVIDENCE = 1.0
CHAIN_WORDS = 64
PRIOR = 10
_RESULT = "doc_id long, score double, spans string"


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bins of each word and of its first four bytes (lower-cased); shorter words have bin 0 there."""
    word = (words.hashes >> np.uint64(46)).astype(np.int64)
    start = np.zeros(len(word), dtype=np.uint64)
    long = np.flatnonzero(words.end - words.start > START_BYTES)
    for j in range(START_BYTES):
        byte = words.data[words.start[long] + j].astype(np.uint64)
        byte += np.uint64(32) * ((byte >= 65) & (byte <= 90)).astype(np.uint64)
        start[long] = start[long] * np.uint64(256) + byte
    return word, np.where(start > 0, (mix(start) >> np.uint64(46)).astype(np.int64), 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold each feature; the last bin counts all documents."""
    counts = np.zeros((2, 2 * BINS + 1), dtype=np.int64)
    for batch in blocks(batches):
        words = split_words(batch.column("text"), lower=True)
        toxic = batch.column("toxic").to_numpy().astype(np.int64)
        counts[:, -1] += np.bincount(toxic, minlength=2)
        word, start = _features(words)
        for n, bins in enumerate((word, start)):
            pairs = np.unique(words.document * BINS + bins)
            np.add.at(counts, (toxic[pairs // BINS], pairs % BINS + n * BINS), 1)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_pydict({"bin": held, "clean": counts[0, held], "toxic": counts[1, held]})


@dataclass
class Model:
    """Evidence of each feature bin, and the chain's parameters.

    ``weights``: score of entering, staying in and leaving the toxic state, the toxic state's
    score for a word without evidence, and its bias and slope for a word with evidence.
    """

    evidence: np.ndarray
    weights: np.ndarray

    def chains(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """(words, index of each word with evidence, its evidence)."""
        words = split_words(texts, lower=True)
        word, start = _features(words)
        evidence = np.maximum(self.evidence[word], self.evidence[BINS + start])
        at = np.flatnonzero(evidence >= LEAST_EVIDENCE)
        return words, at, evidence[at]


def _padded(words: Words, at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the documents that have evidence: (document, gap before each word, values, filled)."""
    documents = words.document[at]
    rows, row, counts = np.unique(documents, return_inverse=True, return_counts=True)
    place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    shape = len(rows), int(counts.max(initial=0))
    gaps, padded, filled = np.zeros(shape), np.zeros(shape), np.zeros(shape, dtype=bool)
    before = np.where(place == 0, words.first[documents] - 1, np.concatenate([[0], at[:-1]]))
    gaps[row, place], padded[row, place], filled[row, place] = at - before - 1, values, True
    return rows, gaps, padded, filled


def _powers(weights: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The matrix of ``gaps`` words without evidence, up to a factor."""
    step = np.exp(np.array([[0.0, weights[0] + weights[3]], [weights[2], weights[1] + weights[3]]]))
    values, vectors = np.linalg.eig(step)
    scale = (values / values.max()) ** gaps[..., None]
    return np.einsum("ij,...j,jk->...ik", vectors, scale, np.linalg.inv(vectors)), np.log(values.max()) * gaps


def marginals(weights: np.ndarray, gaps: np.ndarray, evidence: np.ndarray, filled: np.ndarray, tail: np.ndarray, backward: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(chance that each word is toxic, log partition function of each row) by forward-backward.

    ``tail``: words without evidence after the last one with it. Every chain starts from clean.
    """
    enter = np.exp(np.array([[0.0, weights[0]], [weights[2], weights[1]]]))
    between, logs = _powers(weights, gaps)
    last, last_log = _powers(weights, tail)
    own = np.stack([np.ones_like(evidence), np.exp(np.minimum(weights[4] + weights[5] * evidence, 50))], axis=-1)
    step = (between @ enter * own[:, :, None, :]).transpose(1, 2, 3, 0).copy()  # word, from, to, row
    size, rows = gaps.shape[1], len(gaps)
    forward, on = np.zeros((size + 1, 2, rows)), filled.T
    forward[0, 0] = 1
    norms = np.ones((size, rows))
    for k in range(size):
        new = forward[k, 0] * step[k, 0] + forward[k, 1] * step[k, 1]
        norms[k] = np.where(on[k], new[0] + new[1], 1)
        forward[k + 1] = np.where(on[k], new / norms[k], forward[k])
    total = last_log + np.where(filled, logs, 0).sum(axis=1) + np.log(norms).sum(axis=0)
    total += np.log(np.einsum("ir,rij->r", forward[size], last))
    toxic = np.zeros((size, rows))
    if not backward:
        return toxic.T, total
    back = last.sum(axis=2).T
    for k in range(size - 1, -1, -1):
        both = forward[k + 1] * back
        toxic[k] = np.where(on[k], both[1] / both.sum(axis=0), 0)
        new = step[k, :, 0] * back[0] + step[k, :, 1] * back[1]
        back = np.where(on[k], new / new.sum(axis=0), back)
    return toxic.T, total


def _path_scores(w: np.ndarray, gaps: np.ndarray, evidence: np.ndarray, filled: np.ndarray, tail: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Score of the labelled path of each row; words without evidence are labelled clean."""
    before = np.concatenate([np.zeros((len(labels), 1), dtype=int), labels[:, :-1]], axis=1)
    near = gaps == 0
    steps = np.where(near, np.select([before & labels == 1, before == 1, labels == 1], [w[1], w[2], w[0]], 0.0), before * w[2] + labels * w[0])
    last = labels[np.arange(len(labels)), np.maximum(filled.sum(axis=1) - 1, 0)]
    return np.where(filled, steps + labels * (w[4] + w[5] * evidence), 0).sum(axis=1) + last * (tail > 0) * w[2]


def _fit_chain(gaps: np.ndarray, evidence: np.ndarray, filled: np.ndarray, tail: np.ndarray, labels: np.ndarray, documents: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of greatest likelihood, by gradient steps on six numbers with a small penalty.

    ``documents``: how many labelled documents each row stands for. The penalty is that of one
    prior for all of them, so it fades as they grow in number, however rare the toxic ones are.
    """
    w = np.array([-2.0, 0.0, 0.0, -4.0, -3.0, 1.0])

    def loss(w: np.ndarray) -> float:
        lost = marginals(w, gaps, evidence, filled, tail, backward=False)[1] - _path_scores(w, gaps, evidence, filled, tail, labels)
        return float(documents @ lost + w @ w) / float(documents.sum())

    first, second = np.zeros(6), np.zeros(6)
    for t in range(1, steps + 1):
        slope = np.array([(loss(w + d) - loss(w - d)) / 2e-4 for d in np.eye(6) * 1e-4])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w = w - 0.2 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, chain_rows: int = 500) -> Model:
    """Fit the model on at most ``max_labelled`` documents of ``labels(doc_id, toxic)``.

    The labelled words of a toxic document are those with at least half the evidence of its
    strongest word; a clean document has none.
    The chain's six parameters come from up to ``chain_rows`` of these documents of each label, with
    at most ``CHAIN_WORDS`` words of evidence each. Toxic documents are often rare, so each label is
    drawn by itself and then weighted by its true share. Feature counts come from all documents.
    Labels other than 0 and 1 are ignored. Without labelled documents every score is 0.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").repartition(8, "doc_id").checkpoint()
    sums = sample.mapInArrow(_count, "bin long, clean long, toxic long").groupBy("bin").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = sums.toArrow()  # a row for each bin at most
    counts = np.zeros((2, 2 * BINS + 1), dtype=np.int64)
    counts[:, found["bin"].to_numpy()] = found["clean"].to_numpy(), found["toxic"].to_numpy()
    counts, seen = counts[:, :-1], counts[:, -1]
    # A feature seen in few documents says little: its odds shrink towards those of all documents,
    # as if PRIOR more documents held it, and lose 1.5 standard errors.
    share = (seen + 1) / (seen.sum() + 2)
    evidence = np.log((counts[1] + PRIOR * share[1]) / (counts[0] + PRIOR * share[0]) * share[0] / share[1])
    evidence -= 1.5 / np.sqrt(counts[1] + 1)
    evidence[[BINS]] = 0
    model = Model(evidence.astype(np.float32), np.array([-2.0, 0.0, 0.0, -4.0, -3.0, 1.0]))

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, at, values = model.chains(batch.column("text"))
            if len(at):
                rows, gaps, values, filled = _padded(words, at, values)
                sizes = filled.sum(axis=1)
                last = np.full(len(rows), -1)
                np.maximum.at(last, np.searchsorted(rows, words.document[at]), at)
                tail = words.first[rows + 1] - 1 - last
                toxic = batch.column("toxic").to_numpy()[rows]
                yield pa.RecordBatch.from_pydict({"gaps": [g[:n] for g, n in zip(gaps, sizes)], "evidence": [v[:n] for v, n in zip(values, sizes)], "tail": tail, "toxic": toxic})

    clean, toxic = (sample.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(chain_rows) for label in (0, 1))
    short = clean.union(toxic).where(F.length("text") < 50_000)
    rows = short.mapInArrow(sequences, "gaps array<double>, evidence array<double>, tail long, toxic int")
    rows = rows.where(F.size("gaps") <= CHAIN_WORDS).collect()
    if any(r.toxic for r in rows) and min(seen) > 0:
        shape = len(rows), max(len(r.gaps) for r in rows)
        gaps, values, filled, labels_ = np.zeros(shape), np.zeros(shape), np.zeros(shape, dtype=bool), np.zeros(shape, dtype=int)
        for i, r in enumerate(rows):
            n = len(r.gaps)
            gaps[i, :n], values[i, :n], filled[i, :n] = r.gaps, r.evidence, True
            labels_[i, :n] = r.toxic * (values[i, :n] >= values[i, :n].max() / 2)
        stands_for = seen / np.minimum(seen, chain_rows)
        model.weights = _fit_chain(gaps, values, filled, np.array([float(r.tail) for r in rows]), labels_, stands_for[[r.toxic for r in rows]])
    return model


def _scored(model: Model, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """(score, spans) of each text."""
    score, spans = np.zeros(len(texts)), [""] * len(texts)
    words, at, values = model.chains(texts)
    if not len(at):
        return score, spans
    # Documents of like length share a table, so one long text doesn't widen the rows of all others.
    document = words.document[at]
    width = np.frexp(np.bincount(document, minlength=len(texts)))[1]
    chance = np.zeros(len(at))
    for w in np.unique(width[document]):
        own = np.flatnonzero(width[document] == w)
        rows, gaps, evidence, filled = _padded(words, at[own], values[own])
        last = np.full(len(rows), -1)
        np.maximum.at(last, np.searchsorted(rows, document[own]), at[own])
        toxic, _ = marginals(model.weights, gaps, evidence, filled, (words.first[rows + 1] - 1 - last).astype(float))
        score[rows] = 1 - np.prod(1 - toxic, axis=1)
        chance[own] = toxic[filled]
    hit = at[chance > 0.5]
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    found: dict[int, list[list[int]]] = {}
    for i, word in zip(words.document[hit].tolist(), hit.tolist()):
        begin = characters[words.offsets[i]]
        span = [word, characters[words.start[word]] - begin, characters[words.end[word]] - begin]
        own = found.setdefault(i, [])
        if own and own[-1][0] == word - 1:
            own[-1][0], own[-1][2] = word, span[2]
        else:
            own.append(span)
    for i, own in found.items():
        spans[i] = ",".join(f"{a}:{b}" for _, a, b in own)
    return score, spans


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, spans) for each row of ``docs(doc_id, text, ...)``.

    ``score`` is the chance that any word is toxic, taking words as independent given their
    marginals; texts without evidence, empty or NULL, score 0. ``spans`` lists the words that are
    more likely toxic than not, as start:end in characters, comma-joined; neighbours are merged.
    Texts of any length are scored whole, with memory and time in step with their words of evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            score, spans = _scored(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(spans, pa.string())], names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _RESULT)


def drop_toxic(docs: DataFrame, model: Model, score: float) -> DataFrame:
    """``docs``, all columns, without the rows whose text scores ``score`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(_scored(shared.value, batch.column("text"))[0] < score))

    return docs.mapInArrow(run, docs.schema)
