"""Personal data in whole texts: fixed patterns, and a skip-chain random field that adds to them.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The field
labels tokens that hold a digit or an at sign. Neighbouring tokens share a potential, and so does
each token with one of the same digits or letters that a pattern found in its document. Loopy message passing then carries a label from
where a pattern finds it to where the same value stands alone, as a phone number without its
country code does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.samples import sample_texts

from hirelens.llm.words import blocks

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 5_000  # documents that the potentials are counted on, chosen by hash of the text
MAX_SHAPES = 4_096
ADD_FROM = 0.9  # least probability of a span that the field adds

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+@?")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Atomic digit runs that start where no digit precedes match the same text in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_DIGIT = str.maketrans("", "", " -")

Span = tuple[int, int, int]  # kind, start, end in characters


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = text.find("@")
    place = 0
    while at >= 0:
        start = at  # every run before an at sign is looked at once
        while start > place and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        place = domain.end() if domain else at + 1
        if domain:
            yield start, place
        at = text.find("@", place)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass the kind's check, by kind, then start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if 16 <= len(d := m[0].translate(_DIGIT)) <= 19 and _luhn(d)]
    found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    """Digits as 0 and letters as a, with runs of letters cut to one; at most 40 characters."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", token[:60])).strip(".,;:!?\"'#*%&$")[:40]


def _same(token: str) -> str:
    """What distant tokens must share to be linked: the last seven digits, or else the letters and digits."""
    digits = re.sub(r"[^0-9]", "", token)
    return digits[-7:] if len(digits) >= 7 and "@" not in token else re.sub(r"\W+", "", token.lower())


@dataclass
class Tokens:
    """Tokens of a block of texts with the links between them."""

    document: list[int] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    shapes: list[str] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)  # 0: none, else 1 + kind of the pattern span
    near: list[tuple[int, int]] = field(default_factory=list)
    far: list[tuple[int, int]] = field(default_factory=list)

    def add(self, i: int, text: str, found: list[Span]) -> None:
        keys: list[tuple[int, str]] = []
        source: dict[str, int] = {}  # the first token of each key that a pattern found
        marks = sorted((a, b, kind) for kind, a, b in found)
        at = 0
        for m in _TOKEN.finditer(text):
            n, (start, end) = len(self.spans), m.span()
            while at < len(marks) and marks[at][1] <= start:
                at += 1
            hit = at < len(marks) and marks[at][0] < end
            if n and self.document[-1] == i and start - self.spans[-1][1] == 1:
                self.near.append((n - 1, n))
            if len(key := _same(m[0])) >= 4:
                keys.append((n, key))
                if hit:
                    source.setdefault(key, n)
            self.document.append(i)
            self.spans.append((start, end))
            self.shapes.append(_shape(m[0]))
            self.labels.append(1 + marks[at][2] if hit else 0)
        self.far += [(source[key], n) for n, key in keys if source.get(key, n) != n]


@dataclass
class Field:
    """Log potentials: by token shape, between neighbours, and between distant linked tokens."""

    shapes: dict[str, np.ndarray]
    other: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def marginals(self, tokens: Tokens, rounds: int = 8) -> np.ndarray:
        """Label probabilities (tokens x labels) after ``rounds`` of damped message passing."""
        own = np.array([self.shapes.get(s, self.other) for s in tokens.shapes])
        labels = np.array(tokens.labels)
        own[labels > 0] = -20  # what a pattern found is known
        own[labels > 0, labels[labels > 0]] = 0
        links = np.array(tokens.near + tokens.far, dtype=int).reshape(-1, 2)
        factors = np.exp(np.concatenate([np.tile(self.near, (len(tokens.near), 1, 1)), np.tile(self.far, (len(tokens.far), 1, 1))]))
        source, target = links.T.ravel(), links[:, ::-1].T.ravel()
        factors = np.concatenate([factors, factors.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), own.shape[1]))
        for turn in range(rounds + 1):
            belief = own.copy()
            np.add.at(belief, target, messages)
            if turn == rounds or not len(links):
                break
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", sent, factors))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            messages[labels[target] > 0] = 0  # many unlabelled repeats can't outvote a pattern
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


_PAIRS = "factor string, shape string, a int, b int"


def _observations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        tokens = Tokens()
        for i, text in enumerate(batch.column("text").to_pylist()):
            tokens.add(i, text or "", pattern_spans(text or ""))
        rows = [("shape", s, y, 0) for s, y in zip(tokens.shapes, tokens.labels)]
        rows += [(name, "", tokens.labels[a], tokens.labels[b]) for name, links in (("near", tokens.near), ("far", tokens.far)) for a, b in links]
        yield pa.RecordBatch.from_pylist([dict(zip(("factor", "shape", "a", "b"), r)) for r in rows], pa.schema([("factor", pa.string()), ("shape", pa.string()), ("a", pa.int32()), ("b", pa.int32())]))


def fit(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit each potential by its own counts over the pattern labels of up to ``sample`` documents.

    The ``MAX_SHAPES`` commonest token shapes get a potential; rarer ones count as unlabelled.
    """
    texts = sample_texts(docs, sample).repartition(8, "text")
    counts = texts.mapInArrow(_observations, _PAIRS).groupBy("factor", "shape", "a", "b").count()
    top = counts.orderBy(F.desc("count"), "factor", "shape", "a", "b").limit(5 * MAX_SHAPES).collect()
    n = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = {}
    pairs = {"near": np.full((n, n), 0.1), "far": np.full((n, n), 0.1) + np.eye(n)}
    for row in top:
        if row.factor == "shape":
            shapes.setdefault(row.shape, np.zeros(n))[row.a] += row["count"]
        elif row.factor == "near" or (row.a and row.b):  # a pattern's miss is no proof against a distant token
            pairs[row.factor][row.a, row.b] += row["count"]
    none = np.array([1.0] + [0.02] * (n - 1))
    lift = {}
    for name, table in pairs.items():
        table = (table + table.T) / 2
        share = table.sum(axis=1)
        lift[name] = np.log(table * table.sum() / np.outer(share, share))
    lift["far"][0, 0] = 0  # a far link always has a labelled end, so such pairs are never counted
    return Field({s: np.log((c + none) / (c + none).sum()) for s, c in shapes.items()}, np.log(none / none.sum()), lift["near"], lift["far"])


def _added(field: Field, tokens: Tokens, texts: list[str]) -> dict[int, list[Span]]:
    """Runs of neighbouring tokens that the field labels alike, outside the pattern spans."""
    added: dict[int, list[Span]] = {}
    if not tokens.spans:
        return added
    chance = field.marginals(tokens)
    best = chance.argmax(axis=1)
    near, run = {b for _, b in tokens.near}, None
    for n in np.flatnonzero((best > 0) & (chance.max(axis=1) >= ADD_FROM) & (np.array(tokens.labels) == 0)).tolist():
        i, (start, end) = tokens.document[n], tokens.spans[n]
        text = texts[i]
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        kind = int(best[n]) - 1
        if run == (n - 1, kind) and n in near:
            added[i][-1] = (kind, added[i][-1][1], end)
        elif start < end:
            added.setdefault(i, []).append((kind, start, end))
        run = (n, kind)
    return added


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, pattern_spans, spans) for each row of ``docs``.

    The counts and ``pattern_spans`` are of the patterns alone; ``spans`` also has what the field
    adds. Spans are kind:start:end in characters, by kind, then start. NULL texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    counts = [f"n_{kind}" for kind in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [pattern_spans(t) for t in texts]
            tokens = Tokens()
            for i, text in enumerate(texts):
                tokens.add(i, text, found[i])
            added = _added(shared.value, tokens, texts)
            columns = [batch.column("doc_id")]
            columns += [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in range(len(KINDS))]
            columns += [pa.array([_joined(s) for s in found], pa.string()), pa.array([_joined(s + added.get(i, [])) for i, s in enumerate(found)], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *counts, "pattern_spans", "spans"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", pattern_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
