"""Secrets in whole texts, on DataFrame functions alone: fixed patterns, and character Markov models.

The patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Two
first-order character models, of random strings and of ordinary identifiers, then compare every
other token of eight characters or more; a log-likelihood ratio above the prior odds against a secret adds its span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.samples import sample_texts

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# A run is taken whole, so asking for its least length at once finds the same matches.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# The ordinary model is counted on tokens of eight characters or more, so the ratio holds from there.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
SAMPLE_DOCUMENTS = 5_000  # documents that the character models are counted on, chosen by hash of the text
PRIOR_ODDS = 10_000  # ordinary tokens for each secret

_SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"


def _none() -> Column:
    return F.array().cast(_SPANS)


def _spans(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of all matches: positions are running sums over the pieces between them.

    ``keep``: an array with a boolean for each match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, m: F.struct(F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("own")))
    if keep is not None:
        lengths = F.zip_with(lengths, keep, lambda m, kept: F.struct(m["gap"].alias("gap"), m["own"].alias("own"), kept.alias("kept")))
    start = F.struct(F.lit(0).cast("long").alias("at"), _none().alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + m["own"]
        spans = F.concat(state["spans"], F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))))
        if keep is not None:  # most tokens are ordinary: only kept spans are ever copied
            spans = F.when(m["kept"], spans).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(lengths, start, step, lambda state: state["spans"])


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start, then kind. An assigned value needs six characters."""
    lower = F.lower(text)
    assigns = F.lit(False)
    for word in ASSIGN_WORDS:
        assigns = assigns | F.contains(lower, F.lit(word))
    long_value = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1)), lambda v: F.length(v) >= 6)
    return F.array_sort(
        F.concat(
            F.when(assigns, _spans(text, ASSIGN, 0, long_value)).otherwise(_none()),
            F.when(F.contains(text, F.lit("AKIA")), _spans(text, ACCESS, 1)).otherwise(_none()),
            F.when(text.rlike(HEX), _spans(text, HEX, 2)).otherwise(_none()),
        )
    )


def _bigrams(token: Column) -> Column:
    """Codes (first * 128 + second) of the token's neighbouring characters; the token is ASCII."""
    letters, pairs = F.split(token, ""), F.greatest(F.length(token) - 1, F.lit(0))
    return F.zip_with(F.slice(letters, 1, pairs), F.slice(letters, 2, pairs), lambda a, b: F.ascii(a) * 128 + F.ascii(b))


def fit(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of each character pair, random string against ordinary identifier.

    Labelled samples come from up to ``sample`` documents: what the patterns find is random, other
    tokens of eight characters or more are ordinary. Without any random string all its
    characters are taken as equally likely.
    """
    texts = sample_texts(docs, sample)
    secrets = F.transform(pattern_spans(F.col("text")), lambda s: F.col("text").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    values = F.transform(secrets, lambda s: F.regexp_extract(s, r"([A-Za-z0-9+/_.=-]+)$", 1))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0))
    random = texts.select(F.lit(1).alias("random"), F.explode(values).alias("token"))
    ordinary = texts.where(~F.col("text").rlike(r"(?i)AKIA|passw|secret|token|api_?key|[0-9a-f]{24}")).select(F.lit(0), F.explode(words))
    pairs = random.union(ordinary).where("length(token) > 1").select("random", F.explode(_bigrams(F.col("token"))).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.where("pair < 16384").groupBy("random", "pair").count().collect()}  # 2 x 128 x 128 at most
    letters = [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."]
    ends = [{b: sum(counts.get((side, a * 128 + b), 0) for a in letters) + 0.5 for b in letters} for side in (0, 1)]
    totals = [sum(own.values()) for own in ends]
    ratios = [0.0] * (128 * 128)
    for a in letters:
        rows = [sum(counts.get((side, a * 128 + b), 0) for b in letters) for side in (0, 1)]
        for b in letters:
            # A pair seldom seen falls back on how common its second character is.
            plain, random_ = ((counts.get((side, a * 128 + b), 0) + 5 * ends[side][b] / totals[side]) / (rows[side] + 5) for side in (0, 1))
            ratios[a * 128 + b] = round(math.log(random_ / plain), 3)
    return ratios


def _with_spans(docs: DataFrame, ratios: list[float], found: str, every: str) -> DataFrame:
    """``docs`` with the pattern spans, and with all spans; a NULL ``text`` counts as empty."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    likely = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: F.aggregate(_bigrams(t), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) > math.log(PRIOR_ODDS))
    added = F.when(text.rlike(TOKEN), _spans(text, TOKEN, 3, likely)).otherwise(_none())
    docs = docs.withColumn(found, pattern_spans(text)).withColumn(every, added)
    apart = F.filter(every, lambda t: ~F.exists(found, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return docs.withColumn(every, F.array_sort(F.concat(found, apart)))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, pattern_spans, spans) for each row of ``docs``.

    Counts and ``pattern_spans`` are of the patterns alone; ``spans`` also has the tokens that the
    character models add (kind random). Spans are kind:start:end in characters, by start, then
    kind, comma-joined. NULL texts count as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = _with_spans(docs, ratios, "found", "all")
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:  # a second parameter of the lambda would be the span's index
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return out.select("doc_id", *map(count, range(3)), joined("found").alias("pattern_spans"), joined("all").alias("spans"))


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "<secret>") -> DataFrame:
    """``docs``, all columns, with ``mark`` in ``text`` for each secret; touching secrets share one.

    NULL texts stay NULL. A column ``n_chars`` follows the new text.
    """
    found, every = (f"_{name}_{len(docs.columns)}" for name in ("found", "every"))
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(F.lit(0), span["start"] - state["at"]).cast("int"))
        more = F.when((span["start"] > state["at"]) | (state["at"] == 0), F.concat(gap, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], more).alias("done"))

    def end(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    out = _with_spans(docs, ratios, found, every)
    out = out.withColumn("text", F.when(F.size(every) > 0, F.aggregate(every, start, step, end)).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
