"""Ranked search, source mixing and token alignment against plain versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest

from hirelens.llm import lexical_ranking, source_mixing, tokenizer_alignment

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, k):
    held = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, terms in held if terms)
    length = sum(sum(terms.values()) for _, terms in held)
    df = collections.Counter(t for _, terms in held for t in terms)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, terms in held:
            m = 75 + 25 * sum(terms.values()) * n_docs // length
            score = 0
            for t in _terms(text):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(90)] + ["ÄB", "Ab", "ab", "x-y", "名前"]
    docs = [(i, " ".join(random.choice(words, random.integers(0, 60)))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(30)]  # ties by id
    docs += [(600, None), (601, ""), (602, "..."), (603, "w1 " * 50_000 + "rare")]
    items = [(i, " ".join(random.choice(words, size))) for i, size in enumerate((3, 12, 40, 400))]  # the last has over 64 terms
    items += [(4, docs[3][1]), (5, "rare rare"), (6, "unheard"), (7, None), (8, "")]
    found = lexical_ranking.rank_documents(
        spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string").repartition(7),
        spark.createDataFrame([*items, items[0]], "item_id int, text string"), k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 20)


def test_search_in_several_blocks_of_items(spark, monkeypatch):
    docs = [(i, f"alpha{i % 5} beta{i % 3} gamma") for i in range(50)] + [(99, "other")]
    items = [(i, f"alpha{i % 5} beta1") for i in range(10)]
    monkeypatch.setattr(lexical_ranking, "ITEM_BYTES", 40)
    monkeypatch.setattr(lexical_ranking, "CELLS", 30)
    found = lexical_ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 4)


def test_search_without_items_or_documents(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_ranking.rank_documents(none, items).count() == 0
    assert lexical_ranking.rank_documents(docs, items.limit(0)).count() == 0


def _mix_rows():
    random = np.random.default_rng(2)
    rows = []
    for source, count in (("b", 300), ("a", 900), (None, 200), ("é", 60), ("empty", 5)):
        rows += [(len(rows) + i, " ".join(["w"] * int(n)) if source != "empty" else None, source) for i, n in enumerate(random.lognormal(3, 1, count))]
    return [*rows, (5000, "w " * 40_000, "a")]


def test_mix_meets_each_target_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_ROWS", 64)  # several blocks and levels
    rows = _mix_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, source string, size int")
    mix = {r["doc_id"]: r for r in source_mixing.mix_sources(docs).collect()}
    again = {r["doc_id"]: r for r in source_mixing.mix_sources(docs.repartition(3)).collect()}
    assert mix == again and len(mix) == len(rows)
    sizes, taken = collections.Counter(), collections.Counter()
    for doc_id, text, source in rows:
        row = mix[doc_id]
        assert row["size"] == len((text or "").split())
        assert row["taken"] in ([0] if not row["size"] else [0, row["size"], 2 * row["size"]])
        sizes[source] += row["size"]
        taken[source] += row["taken"]
    # Sources in code point order, NULL last, weigh 3, 1, 2, 3, 1; those that reach twice their size leave the rest to others.
    weights, goal = {"a": 3, "b": 1, "empty": 2, "é": 3, None: 1}, 1.5 * sum(sizes.values())
    low, high = 0.0, goal
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(2 * sizes[s], w * middle) for s, w in weights.items()) < goal else (low, middle)
    for doc_id, _, source in rows:
        assert mix[doc_id]["source_size"] == sizes[source]
        assert mix[doc_id]["target"] == pytest.approx(min(2 * sizes[source], weights[source] * low), rel=1e-6)
    for source in ("b", None, "é"):
        assert taken[source] == pytest.approx(min(2 * sizes[source], weights[source] * low), abs=15)


def test_flight_keeps_both_totals_and_every_expected_value():
    size = np.random.default_rng(3).integers(1, 500, 40).astype(float)
    runs = []
    for seed in range(4000):
        chance = source_mixing.balance(np.full(40, 0.3), size, np.random.default_rng(seed), land=False)
        assert ((chance > 0) & (chance < 1)).sum() <= 2
        assert chance.sum() == pytest.approx(12) and chance @ size == pytest.approx(0.3 * size.sum())
        runs.append(chance)
    assert np.abs(np.mean(runs, axis=0) - 0.3).max() < 0.04


def test_mix_of_an_empty_table(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@pytest.mark.parametrize("width", [1, 2, 3, 7, 1000])
def test_common_ends_for_all_piece_widths(width):
    random = np.random.default_rng(width)
    for size in (1, 5, 300):
        a, b = (np.append(np.unique(random.integers(0, 2 * size, size)), 2 * size) for _ in range(2))
        i, j = tokenizer_alignment.common_ends(a, b, width)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _aligned(texts, files):
    """Plain alignment of whole texts by the original tokenizers."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as json_text, open(files[1], "rb") as model:
        pair = tokenizer_alignment.TokenizerPair(json_text.read(), model.read())
    groups, spread = {}, collections.Counter()
    for key, text in texts.items():
        groups[key] = []
        if not text:
            continue
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        a_raw, b_raw = [pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]
        if not b"".join(a_raw) == b"".join(b_raw) == (" " + text).encode():
            continue
        at_a = at_b = 0
        group = ([], [])
        while a or b:
            if at_a <= at_b:
                at_a += len(a_raw.pop(0))
                group[0].append(a.pop(0))
            else:
                at_b += len(b_raw.pop(0))
                group[1].append(b.pop(0))
            if at_a == at_b:
                groups[key].append(group)
                group = ([], [])
        spread.update({(x, y) for g in groups[key] for x in g[0] for y in g[1]})
    best = collections.Counter()
    for (x, _), n in spread.items():
        best[x] = max(best[x], n)
    out = {}
    for key, found in groups.items():
        links = [(x, y) for g in found for x in g[0] for y in g[1]]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        out[key] = (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links), sum(spread[x] == best[x[0]] for x in links),
                    sum(spread[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if found else "")
    return out


def test_alignment_equals_a_plain_version(spark, tokenizer_files, monkeypatch):
    texts = ["", None, "x", " ", "  two  spaces \n \n end ", "<|endoftext|> <s> x", "\x1c \x85 b", "日本語 テスト 🎉🎉", "lower_case and CamelCase", "a▁ b",
             "=" * 3000 + " " * 777, "ab " * 3000, "é \u0000 z", "ﬁ Ω x", "x\r\n y\t z　 q", "naïve façade coöperate", "unbelievable", "unbelievable"]
    texts = dict(enumerate(texts))
    monkeypatch.setattr(tokenizer_alignment, "DIRECT_LINKS", 3)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_a int").repartition(3)
    found = tokenizer_alignment.align_documents(docs, *tokenizer_files)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found.collect()} == _aligned(texts, tokenizer_files)
    assert tokenizer_alignment.align_documents(docs.limit(0), *tokenizer_files).count() == 0
