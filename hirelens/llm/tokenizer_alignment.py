"""Align two tokenizers' tokens by merging their end offsets along the merge path.

Both tokenizers cut the same bytes, so their tokens' ends are two sorted lists. Diagonal binary
searches cut the merging of these lists into pieces of equal work that advance together. Wherever
both lists hold an end, a group of tokens closes; a group may begin in an earlier piece.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.words import BLOCK_BYTES, blocks
from hirelens.session import scratch_dir

PIECE = 256  # ends merged by one piece
DIRECT_LINKS = 1024  # groups with more links are counted by distinct ids
CACHED_WORDS = 600_000
SHORT = 100  # characters
# How byte-level tokenizers cut a text before merging: contractions, letters, digits, other signs, spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PAIR_BITS = 20  # vocabularies of up to a million ids


def common_ends(a: np.ndarray, b: np.ndarray, width: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of all values that both hold; both increase strictly."""
    if not len(a) or not len(b):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    cut = np.append(np.arange(0, len(a) + len(b), width), len(a) + len(b))
    low, high = np.maximum(0, cut - len(b)), np.minimum(cut, len(a))
    while (low < high).any():  # how many of the first ``cut`` merged ends come from a
        middle = (low + high) // 2
        open_ = low < high
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(cut - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    i, i_end = low[:-1].copy(), low[1:]
    j, j_end = cut[:-1] - i, cut[1:] - i_end
    closed_a = np.full((width, len(i)), -1, dtype=np.int64)
    closed_b = np.empty((width, len(i)), dtype=np.int64)
    for step in range(width):
        right = b[np.minimum(j, len(b) - 1)]
        take_a = (i < i_end) & ((j >= j_end) | (a[np.minimum(i, len(a) - 1)] <= right))
        take_b = ~take_a & (j < j_end)
        # On a tie a's end goes first, perhaps as the last one of the piece before.
        np.copyto(closed_a[step], i - 1, where=take_b & (a[i - 1] == right))
        closed_b[step] = j
        i += take_a
        j += take_b
    closed_a, closed_b = closed_a.T.ravel(), closed_b.T.ravel()
    found = closed_a >= 0
    return closed_a[found], closed_b[found]


def _byte_level() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A, a JSON file) and a SentencePiece model (B), with each token's bytes.

    Texts are cut before each space that follows a visible character. No token of either kind spans
    such a place, so each different word of a text is encoded once and kept.
    """

    def __init__(self, json_text: str, model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel workers
        self.a = Tokenizer.from_str(json_text)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = _byte_level()
        self.a_bytes = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode() for token, i in self.a.get_vocab().items()}
        ordinary = {self.a_bytes[i]: i for i in json.loads(json_text)["model"]["vocab"].values()}  # ids rank the merges
        self.short = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ordinary, special_tokens={})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the SentencePiece model has pieces that span several words")
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        for i, token in self.a_bytes.items():
            self.a_length[i] = len(token)
        self.b_length = np.array([len(token) for token in self.b_bytes])
        self.a_table = pa.array([self.a_bytes.get(i, b"") for i in range(len(self.a_length))], pa.large_binary())
        self.b_table = pa.array(self.b_bytes, pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.restored = np.empty(0, dtype=bool)
        self.a_ids, self.b_ids = np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int32)
        self.a_ends, self.b_ends = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words that start with a space, and note whether both decode to the same bytes."""
        raw = pa.array(words, pa.large_binary())
        restored = np.ones(len(words), dtype=bool)
        for name, table, encode in (("a", self.a_table, self._encode_a), ("b", self.b_table, self._encode_b)):
            ids = encode(words)
            counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            flat = np.fromiter(itertools.chain.from_iterable(ids), dtype=np.int32, count=int(counts.sum()))
            to = np.cumsum(counts)
            restored &= _same_bytes(raw, table.take(pa.array(flat)), to)
            ends = getattr(self, f"{name}_ends")
            setattr(self, f"{name}_ids", np.append(getattr(self, f"{name}_ids"), flat))
            setattr(self, f"{name}_ends", np.append(ends, ends[-1] + to))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.restored = np.append(self.restored, restored)

    def _encode_a(self, words: list[str]) -> list[list[int]]:
        """Short ASCII words go to the faster library, which gives the same ids; Unicode classes may differ beyond."""
        others = iter(self.a.encode_batch_fast([w for w in words if len(w) > SHORT or not w.isascii()], add_special_tokens=False))
        return [self.short.encode_ordinary(w) if len(w) <= SHORT and w.isascii() else next(others).ids for w in words]

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        return self.b.encode([w[1:] for w in words], num_threads=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(A's ids, B's ids, which texts have tokens); the ids of all texts follow each other.

        NULL and empty texts, and those that either tokenizer can't restore, have no tokens.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        filled = np.flatnonzero(pc.not_equal(texts, "").to_numpy(zero_copy_only=False))
        has_tokens = np.zeros(len(texts), dtype=bool)
        if not len(filled):
            return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int32), has_tokens
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.binary_join_element_wise(empty, texts.take(filled), space)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[: offsets[-1]]
        # A visible character ends in a byte above the space. Of the others, 0x80 and up, those whose
        # second-last byte may belong to a wide space don't count.
        visible, wide = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
        visible[33:] = True
        wide[[0x80, 0x81, 0x9A, 0xC2]] = True
        at = np.flatnonzero(data == 32)
        at = at[at > 1]
        before = data[at - 1]
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[at[visible[before] & ~((before >= 0x80) & wide[data[at - 2]])]] = True
        starts[offsets[1:] - 1] = False  # the last space stays with its word
        starts[offsets] = True
        cuts = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), texts.buffers()[2]).dictionary_encode()
        own = words.dictionary.to_pylist()
        new = [w for w in own if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self._forget()
            new = own
        for at in range(0, len(new), 20_000):
            self._learn(new[at : at + 20_000])
        word = np.array([self.known[w] for w in own])[words.indices.to_numpy()]
        text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
        good = np.ones(len(texts), dtype=bool)
        good[text[~self.restored[word]]] = False
        has_tokens[filled[good]] = True
        word = word[good[text]]
        return _gather(self.a_ids, self.a_ends, word), _gather(self.b_ids, self.b_ends, word), has_tokens


@functools.lru_cache(maxsize=1)
def _tokenizers(json_text: str, model: bytes) -> TokenizerPair:
    """One pair for all tasks of a worker process, which so share the words that it knows."""
    return TokenizerPair(json_text, model)


def _same_bytes(words: pa.Array, tokens: pa.Array, to: np.ndarray) -> np.ndarray:
    """Which words equal their joined tokens; word i's tokens end before ``to[i]``."""
    word_ends, token_ends = (np.frombuffer(x.buffers()[1], dtype=np.int64) for x in (words, tokens))
    word_bytes, token_bytes = (np.frombuffer(x.buffers()[2], dtype=np.uint8) for x in (words, tokens))
    joined = token_ends[np.append(0, to)]
    same = np.diff(joined) == np.diff(word_ends[: len(words) + 1])
    rows = np.flatnonzero(same)
    other = _gather(word_bytes, word_ends, rows) != _gather(token_bytes, joined, rows)
    same[np.repeat(rows, np.diff(joined)[rows])[other]] = False
    return same


def _gather(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """values[ends[r]:ends[r + 1]] of every row, joined."""
    sizes = ends[rows + 1] - ends[rows]
    to = np.cumsum(sizes)
    return values[np.arange(to[-1] if len(to) else 0) + np.repeat(ends[rows] - to + sizes, sizes)]


@dataclass
class Groups:
    """Groups of a block of texts: group g ends with A's token ``a_last[g]`` and B's ``b_last[g]``."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray
    text: np.ndarray  # the text of each group, among those with tokens

    @property
    def a_count(self) -> np.ndarray:
        return np.diff(self.a_last, prepend=-1)

    @property
    def b_count(self) -> np.ndarray:
        return np.diff(self.b_last, prepend=-1)


def align(pair: TokenizerPair, texts: pa.Array) -> tuple[Groups, np.ndarray]:
    """The groups of all texts, and which texts have tokens."""
    a, b, has_tokens = pair.encode(texts)
    a_end, b_end = np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b])
    a_last, b_last = common_ends(a_end, b_end)
    sizes = pc.binary_length(texts.cast(pa.large_binary())).to_numpy(zero_copy_only=False)[has_tokens].astype(np.int64) + 1
    return Groups(a, b, a_last, b_last, np.searchsorted(np.cumsum(sizes), a_end[a_last])), has_tokens


def _digests(groups: Groups, texts: int, names: pa.Array) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    size = len(names) // 3
    order = np.empty(len(groups.a) + len(groups.b), dtype=np.int64)
    a_text, b_text = groups.a.astype(np.int64), groups.b.astype(np.int64)
    a_text[groups.a_last] += size
    b_text[groups.b_last] += 2 * size
    order[np.arange(len(a_text)) + np.repeat(np.append(0, groups.b_last[:-1] + 1), groups.a_count)] = a_text
    order[np.arange(len(b_text)) + np.repeat(groups.a_last + 1, groups.b_count)] = b_text
    written = names.take(pa.array(order))
    ends = np.frombuffer(written.buffers()[1], dtype=np.int64)
    data = memoryview(written.buffers()[2])
    last = np.searchsorted(groups.text, np.arange(texts), side="right") - 1
    to = ends[groups.a_last[last] + groups.b_last[last] + 2].tolist()
    return [hashlib.sha256(data[start : end - 1]).hexdigest() for start, end in zip([0, *to], to)]


def _linked_pairs(groups: Groups) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, id pair, links) for every text and pair, sorted by pair, then text."""
    a_count, b_count = groups.a_count, groups.b_count
    links = a_count * b_count
    few = np.flatnonzero(links <= DIRECT_LINKS)
    group = np.repeat(few, links[few])
    place = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    a = groups.a[(groups.a_last - a_count + 1)[group] + place // b_count[group]].astype(np.int64)
    b = groups.b[(groups.b_last - b_count + 1)[group] + place % b_count[group]]
    text, pair, times = [groups.text[group]], [a << _PAIR_BITS | b], [np.ones(len(group), dtype=np.int64)]
    for g in np.flatnonzero(links > DIRECT_LINKS):
        a, a_times = np.unique(groups.a[groups.a_last[g] - a_count[g] + 1 : groups.a_last[g] + 1], return_counts=True)
        b, b_times = np.unique(groups.b[groups.b_last[g] - b_count[g] + 1 : groups.b_last[g] + 1], return_counts=True)
        pair.append((a.astype(np.int64)[:, None] << _PAIR_BITS | b).ravel())
        times.append(np.outer(a_times, b_times).ravel())
        text.append(np.full(len(pair[-1]), groups.text[g]))
    text, pair, times = map(np.concatenate, (text, pair, times))
    texts = int(text.max(initial=0)) + 1
    order = np.argsort(pair * texts + text) if texts < 1 << 63 - 2 * _PAIR_BITS else np.lexsort((text, pair))
    text, pair, times = text[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])) if len(pair) else np.empty(0, dtype=bool))
    return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


ALIGNED = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places array<int>, times array<long>, pairs array<long>, documents array<int>"


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, kind))


def _aligned_block(pair: TokenizerPair, names: pa.Array, batch: pa.RecordBatch, block: int) -> Iterator[pa.RecordBatch]:
    """One row for each document, and one with the block's id pairs and the number of documents that link each."""
    groups, has_tokens = align(pair, batch.column("text"))
    rows, texts = batch.num_rows, int(has_tokens.sum())
    own = np.flatnonzero(has_tokens)

    def spread(values) -> np.ndarray:
        out = np.zeros(rows, dtype=np.int64)
        out[own] = values
        return out

    n_groups = np.bincount(groups.text, minlength=texts)
    last = np.cumsum(n_groups) - 1
    n_links = np.diff(np.append(0, np.cumsum(groups.a_count * groups.b_count)[last])) if texts else []
    digests = np.full(rows, "", dtype=object)
    if texts:
        digests[own] = _digests(groups, texts, names)
    text, linked, times = _linked_pairs(groups)
    first = np.flatnonzero(np.append(True, linked[1:] != linked[:-1])) if len(linked) else np.empty(0, dtype=np.int64)
    place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(linked))))
    order = np.argsort(text, kind="stable")
    counts = spread(np.bincount(text, minlength=texts))
    none = pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int32()))
    columns = [pa.array(np.full(rows, block)), batch.column("doc_id").cast(pa.int64())]
    columns += [pa.array(spread(v)) for v in (np.diff(groups.a_last[last], prepend=-1), np.diff(groups.b_last[last], prepend=-1), n_groups, n_links)]
    columns += [pa.array(digests, pa.string()), _lists(place[order], counts, pa.int32()), _lists(times[order], counts, pa.int64()), *none]
    schema = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times", "pairs", "documents"]
    yield pa.RecordBatch.from_arrays(columns, names=schema)
    summary = [pa.array([block]), *[pa.nulls(1, c.type) for c in columns[1:9]]]
    summary += [_lists(linked[first], np.array([len(first)]), pa.int64()), _lists(np.diff(np.append(first, len(linked))), np.array([len(first)]), pa.int32())]
    yield pa.RecordBatch.from_arrays(summary, names=schema)


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: str) -> DataFrame:
    """Alignment of both tokenizers' tokens in every row of ``docs(doc_id, text)``.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of an A and a B token in one group),
    n_best (links whose id pair is the most widespread one of its A id, by documents), count_sum
    (documents that hold a link's pair, summed over links) and groups_sha256. NULL and empty texts
    and those that a tokenizer can't restore have zeros and an empty digest. Very long texts are
    worked on alone, repeated rows count as documents of their own, other columns are ignored, and an empty table gives an
    empty result. Both files are read here and sent to the executors.

    Documents are aligned in blocks. Only a block's different id pairs are counted and joined with
    the corpus counts, so a pair that all documents hold is one row a block there.
    """
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as file, open(piece_model, "rb") as model:
        files = spark.sparkContext.broadcast((file.read(), model.read()))
    size = max(json.loads(files.value[0])["model"]["vocab"].values()) + 2**16
    if size >= 1 << _PAIR_BITS:
        raise ValueError("the vocabulary is too large")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*files.value)
        most = max(len(pair.a_length), len(pair.b_length))
        names = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(most)], pa.large_binary())
        block = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, size=4 * BLOCK_BYTES):
            yield from _aligned_block(pair, names, batch, block)
            block += 1

    path = scratch_dir(spark, "aligned")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED).write.parquet(path)
    aligned = spark.read.parquet(path)
    held = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held"))
    held = held.select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.shiftright("pair", _PAIR_BITS))
    best = totals.groupBy("a").agg(F.max("total").alias("best"))  # one row for each id of A's vocabulary at most
    totals = totals.join(F.broadcast(best), "a").select("pair", "total", (F.col("total") == F.col("best")).alias("is_best"))
    counts = held.join(totals, "pair").select("block", "place", "total", "is_best")
    rows = spark.read.parquet(path).where("pairs is null").drop("pairs", "documents")

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        total, is_best = np.zeros(counts.num_rows, dtype=np.int64), np.zeros(counts.num_rows, dtype=np.int64)
        place = counts["place"].to_numpy()
        total[place], is_best[place] = counts["total"].to_numpy(), counts["is_best"].to_numpy()
        places, times = pc.list_flatten(rows["places"]).to_numpy(), pc.list_flatten(rows["times"]).to_numpy()
        ends = np.cumsum(pc.list_value_length(rows["places"]).to_numpy())
        sums = [np.diff(np.append(0, np.append(0, np.cumsum(v[places] * times))[ends])) for v in (is_best, total)]
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        for name, values in zip(("n_best", "count_sum"), sums):
            kept = kept.append_column(name, pa.array(values, pa.int64()))
        return kept.append_column("groups_sha256", rows["groups_sha256"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(add_up, schema)
