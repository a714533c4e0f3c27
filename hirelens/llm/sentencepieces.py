"""SentencePiece encoding and decoding of whole texts by a batched Viterbi search in NumPy.

Texts are cut at every space, which the next word carries as its marker; each different word of a
block is encoded once, and words of equal length advance together. At every position the hashes of the substrings that end
there are looked up among the sorted piece hashes, and a running maximum keeps the best
score and its piece as back-pointer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelens.llm.words import BLOCK_BYTES, blocks, mix

MARK = "▁"  # stands for a space in pieces
_SPACE = 0x110000  # its code here, which no character has, so a marker in a text stays apart
_BASE = np.uint64(0x9E3779B97F4A7C15)
CELLS = 1 << 20  # characters of words worked on at once


@dataclass
class Pieces:
    """A vocabulary: piece strings, and the sorted hashes of those that a text can hold."""

    texts: list[str]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray  # ids of the 256 byte pieces
    unknown: float
    table: pa.Array  # each piece's bytes in a text
    sieve: np.ndarray  # whether any key starts with these 20 bits: most substrings need no search
    first: np.ndarray  # place of the first key with these 20 bits or more
    most: int  # keys that share their first 20 bits


def _hash(codes: np.ndarray) -> np.ndarray:
    """Prefix hashes of rows of code points: column i hashes the first i of them."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    values = mix(codes.astype(np.uint64) + np.uint64(1))
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + values[:, i]
    return out


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has byte pieces.

    A model of merge rules stores ranks for scores. They are turned to log-probabilities by
    Zipf's law, -log(rank + 1), so the most probable cut is found; it can differ from the cut
    that the merge rules give. Unigram models keep their scores.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if (byte_ids == model.unk_id()).any():
        raise ValueError("the model has no byte pieces, so not every text could be restored")
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(1 - scores)
    keys = np.empty(len(plain), dtype=np.uint64)
    lengths = np.array([len(texts[i]) for i in plain])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        keys[own] = _hash(np.array([[_SPACE if c == MARK else ord(c) for c in texts[plain[i]]] for i in own]))[:, -1]
    order = np.argsort(keys)
    sieve = np.zeros(1 << 20, dtype=bool)
    sieve[keys >> np.uint64(44)] = True
    first = np.minimum(np.searchsorted(keys[order], np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)), len(keys) - 1)
    raw = [t.replace(MARK, " ").encode() for t in texts]
    for value, piece in enumerate(byte_ids):
        raw[piece] = bytes([value])
    return Pieces(texts, keys[order], np.array(plain)[order], scores[order], int(lengths.max()), byte_ids, float(scores.min()) - 10, pa.array(raw, pa.large_binary()), sieve, first, int(np.bincount(keys >> np.uint64(44)).max()))


def _viterbi(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(best piece that ends at each position, its length) for rows of words of one length.

    A character outside the vocabulary gets piece -1.
    """
    rows, size = codes.shape
    prefix = _hash(codes)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(pieces.longest, _BASE)]))
    best = np.full((rows, size + 1), -np.inf)
    best[:, 0] = 0
    piece, length = np.full((rows, size + 1), -1), np.ones((rows, size + 1), dtype=np.int64)
    for end in range(1, size + 1):
        best[:, end] = best[:, end - 1] + pieces.unknown
        starts = np.arange(max(0, end - pieces.longest), end)
        keys = prefix[:, end, None] - prefix[:, starts] * powers[end - starts]
        row, start = np.nonzero(pieces.sieve[keys >> np.uint64(44)])
        keys = keys[row, start]
        at = pieces.first[keys >> np.uint64(44)]
        for _ in range(pieces.most - 1):  # keys that share these bits stand side by side
            at = np.where(pieces.keys[at] < keys, np.minimum(at + 1, len(pieces.keys) - 1), at)
        known = pieces.keys[at] == keys
        row, start, at = row[known], starts[start[known]], at[known]
        total = best[row, start] + pieces.scores[at]
        np.maximum.at(best[:, end], row, total)
        top = total == best[row, end]
        piece[row[top], end], length[row[top], end] = pieces.ids[at[top]], end - start[top]
    return piece, length


def encode_words(pieces: Pieces, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids of all words in turn, number of them for each word); each word follows a space."""
    found_word, found_place, found_piece = [], [], []
    sizes = np.array([len(w) for w in words], dtype=np.int64) + 1
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for part in np.array_split(own, -(-len(own) * int(size) // CELLS)):
            codes = np.full((len(part), size), _SPACE, dtype=np.uint32)
            text = "".join([words[i] for i in part]).encode("utf-32-le", "surrogatepass")
            codes[:, 1:] = np.frombuffer(text, dtype=np.uint32).reshape(len(part), size - 1)
            piece, length = _viterbi(pieces, codes)
            active, place = np.arange(len(part)), np.full(len(part), size)
            while len(active):
                ids = piece[active, place]
                found_word.append(part[active])
                found_place.append(4 * place)
                found_piece.append(ids)
                for n in np.flatnonzero(ids < 0):  # a character outside the vocabulary becomes its bytes
                    values = pieces.byte_ids[list(words[part[active[n]]][place[n] - 2].encode())]
                    ids[n] = values[-1]
                    found_word.append(np.full(len(values) - 1, part[active[n]]))
                    found_place.append(4 * place[n] - np.arange(len(values) - 1, 0, -1))
                    found_piece.append(values[:-1])
                place = place - length[active, place]
                active, place = active[place > 0], place[place > 0]
    if not words:
        return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64)
    word, place, ids = map(np.concatenate, (found_word, found_place, found_piece))
    return ids[np.lexsort((place, word))].astype(np.int32), np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes block after block, and keeps up to ``words`` words that it has met with their ids."""

    def __init__(self, pieces: Pieces, words: int = 250_000):
        self.pieces, self.limit = pieces, words
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text, as if a space stood before it; NULL and empty texts have none."""
        texts = texts.cast(pa.string()).fill_null("")
        parts = pc.split_pattern(texts, " ")
        counts = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(parts).to_numpy())
        parts = parts.filter(pc.not_equal(texts, "")).flatten().dictionary_encode()
        if len(self.words) + len(parts.dictionary) > self.limit:
            self._forget()
        new = parts.dictionary.filter(pc.invert(pc.is_in(parts.dictionary, value_set=self.words)))
        ids, sizes = encode_words(self.pieces, new.to_pylist())
        self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        word = pc.index_in(parts.dictionary, value_set=self.words).to_numpy(zero_copy_only=False)[parts.indices.to_numpy()]
        sizes = self.ends[word + 1] - self.ends[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(ends[-1]) + np.repeat(self.ends[word] - ends[:-1], sizes)
        return pa.ListArray.from_arrays(pa.array(ends[np.concatenate([[0], np.cumsum(counts)])], pa.int32()), pa.array(self.ids[take], pa.int32()))


def decode_texts(pieces: Pieces, ids: pa.Array) -> pa.Array:
    """The texts that the encoder was given; NULL lists give NULL."""
    flat = pieces.table.take(ids.flatten())
    ends = np.frombuffer(flat.buffers()[1], dtype=np.int64) if len(flat) else np.zeros(1, dtype=np.int64)
    data = memoryview(flat.buffers()[2]) if len(flat) and flat.buffers()[2] else memoryview(b"")
    last = ends[np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())].tolist()
    texts = [bytes(data[a + 1 : b]).decode("utf-8", "replace") for a, b in zip([0, *last], last)]
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``piece_ids array<int>``, which replaces a column of that name."""
    docs = docs.drop("piece_ids")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in blocks(batches, size=2 * BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, encoder.encode(batch.column("text"))], names=[*batch.schema.names, "piece_ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``decoded string`` made from ``piece_ids``; it replaces a column of that name."""
    docs = docs.drop("decoded")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, decode_texts(shared.value, part.column("piece_ids"))], names=[*part.schema.names, "decoded"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("decoded", T.StringType())]))
