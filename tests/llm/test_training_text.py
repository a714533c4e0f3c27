"""The training-text operators on small rows made up for these tests, against plain versions of each."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import (
    benchmark_leaks,
    components,
    near_duplicates,
    personal_data,
    repeated_passages,
    secret_scan,
    sentencepieces,
    sharding,
    toxicity,
    vector_duplicates,
    web_archive,
)
from hirelens.llm.components import connected_components
from hirelens.llm.words import split_words
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, extra string, score double"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with edited copies, repeats, short and empty texts and a NULL."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(30, 120))] for _ in range(12)]
    out = ["", None, "one", "One", "two words", " two\twords ", "x" * 5000]
    for b in base:
        for edits in (0, 0, 1, 2, 4, 9):
            c = list(b)
            for _ in range(edits):
                c[rng.randrange(len(c))] = rng.choice(words)
            out.append(" ".join(c))
    rng.shuffle(out)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "e", 1.0) for i, t in enumerate(texts)], DOCS)


def test_words_match_the_pattern(texts):
    found = split_words(pa.array(texts))
    own = [[bytes(found.data[a:b]).decode() for a, b in zip(found.start[i:j], found.end[i:j])] for i, j in zip(found.first, found.first[1:])]
    assert own == [_words(t) for t in texts]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_vector_groups_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW_LINKS", 0)  # take these few links for many
    rows = [(i, [1.0, i % 3 / 100, 0.0] if i % 2 else [0.0, i % 5 / 100, 1.0], 1) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # a broadcast of any table fails
    try:
        found = {r.component_id for r in vector_duplicates.near_vectors(vectors).collect()}
        links = spark.range(30).selectExpr("id AS a", "id + 3 AS b")
        groups = {r.component for r in connected_components(links).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {0, 1}
    assert groups == {0, 1, 2}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = _words((t or "").lower())
        sets.append(set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set())
    name = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = [low if n == high else n for n in name]
    found = near_duplicates.near_duplicate_components(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), n, n == i) for i, n in enumerate(name)}


def test_a_text_under_a_repeated_id_is_kept(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(20)) for x in "ab")
    rows = spark.createDataFrame([(3, a), (5, a), (5, b), (None, a), (None, "c")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.drop_near_duplicates(rows).collect()} == {(3, a), (5, b), (None, "c")}


def test_near_copies_meet_once_however_many_buckets_they_share(spark):
    buckets = {1: [10, 20, 30], 2: [10, 20, 31], 3: [11, 20, 30], 4: [12, 22, 32]}
    members = spark.createDataFrame([(band, a, bands) for a, bands in buckets.items() for band in bands], "band long, a long, bands array<long>")
    hubs = members.toDF("band", "b", "hub_bands")
    pairs = near_duplicates._meeting(members, hubs, F.expr("a < b")).select("a", "b").collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (1, 3), (2, 3)]


def test_compared_pairs_grow_in_step_with_a_group_of_near_copies(spark, monkeypatch):
    compared = []
    similar = near_duplicates._similar

    def counted(docs, classes, pairs, *rest):
        compared[-1] += pairs.count()
        return similar(docs, classes, pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    rng = random.Random(6)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    for size in (60, 240):
        rows = []
        for i in range(size):
            words = list(base)
            for _ in range(2):
                words[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
            rows.append((i, " ".join(words)))
        compared.append(0)
        found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r["component_id"] for r in found.collect()} == {0}
    assert compared[1] <= 5 * compared[0], compared


def test_a_very_long_token_is_scored_in_step_with_its_length(spark):
    token = "Ab3" * 100_000  # made up; embedded images are as long
    pairs = spark.createDataFrame([(token,), ("xy",), ("x",)], "t string").select(secret_scan._bigrams(F.col("t")).alias("p")).collect()
    codes = [ord(a) * 128 + ord(b) for a, b in zip("Ab3", "b3A")]
    assert pairs[0]["p"] == (codes * 100_000)[:-1] and pairs[1]["p"] == [ord("x") * 128 + ord("y")] and pairs[2]["p"] == []


def test_near_duplicates_of_no_rows(docs):
    assert near_duplicates.drop_near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_repeated_passages_match_a_scan_in_order(docs, texts):
    seen, expected = {}, {}
    for i, t in enumerate(texts):
        w = _words(t)
        gone = set()
        for k in range(len(w) - 12):
            if seen.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = repeated_passages.remove_repeated_passages(docs, 13).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_shards_are_even_and_keep_copies_together(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 300, F.lit("hot")).when(F.col("id") < 600, (F.col("id") % 60).cast("string")).alias("link"))
    out = sharding.balanced_shards(rows, F.col("link"), shards=7).toPandas()
    sizes = out.groupby("shard").size()
    assert len(out) == 1000 and sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard")["slot"])
    small = out[out.link.notna() & (out.link != "hot")].groupby("link")["shard"].nunique()
    assert (small == 1).mean() > 0.9


def test_groups_stay_whole_when_every_row_has_a_copy(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 10_000).alias("link"), F.lit("mine").alias("_cell"), F.lit(-1).alias("shard"))
    out = sharding.balanced_shards(rows, F.col("link")).toPandas()
    assert sorted(out.columns) == ["_cell", "id", "link", "shard", "slot"] and set(out["_cell"]) == {"mine"}
    assert set(out.groupby("shard").size()) == {1250} and out.id.nunique() == 20_000
    assert (out.groupby("link")["shard"].nunique() == 1).all()
    assert sharding.balanced_shards(rows.limit(0), F.col("link")).count() == 0


def test_personal_data_spreads_to_the_same_number_without_its_prefix(spark):
    # Invented numbers.
    rows = [(i, f"call +1 (555) 010-{1000 + i} now or write a{i}@b.example.org", None, None) for i in range(50)]
    rows += [(90, "home +1 (555) 010-7777 text text and later (555) 010-7777 again", None, None), (91, None, None, None), (92, "card 4111 1111 1111 1111 ip 1.2.3.400", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit(docs)).collect()}
    assert found[90].pattern_spans == "phone:5:22" and found[90].spans == "phone:5:22,phone:43:57"
    assert found[91].spans == "" and (found[92].n_card, found[92].n_ip) == (1, 0)


def test_personal_data_spreads_to_every_repeat(spark):
    # Invented numbers. Half of the ten-digit numbers are orders, so the shape alone proves nothing.
    rows = [(i, f"call +1 555010{1000 + i} or +1 555010{1000 + i} now", None, None) for i in range(50)]
    rows += [(100 + i, f"order 777020{1000 + i} and 777030{1000 + i} now", None, None) for i in range(50)]
    field = personal_data.fit(spark.createDataFrame(rows, DOCS))
    text = "first 5550107777 then +1 5550107777 now" + " or 5550107777 again" * 30 + " order 7770209999 and 7770209999"
    docs = spark.createDataFrame([(1, text, None, None)], DOCS)
    found = personal_data.find_personal_data(docs, field).first().spans.split(",")
    bare = [m.span() for m in re.finditer(r"(?<!\+1 )5550107777", text)]
    start = text.index("+1")
    assert found == [f"phone:{a}:{b}" for a, b in sorted([*bare, (start, start + 13)])]


def test_email_scan_matches_the_pattern():
    rng = random.Random(1)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice("ab1.@-_ ") for _ in range(30))
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == 0] == [m.span() for m in email.finditer(text)]


def test_secrets_by_pattern_and_by_character_model(spark):
    # Invented secrets.
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, f"ordinary sentences mention configuration parameters token={''.join(rng.choices(letters, k=40))}", None, None) for i in range(60)]
    rows += [(100 + i, "internationalization responsibilities characteristics environments implementation", None, None) for i in range(60)]
    loose = "".join(rng.choices(letters, k=40))
    rows += [(200, f"é {loose} internationalization_responsibilities", None, None), (201, None, None, None), (202, "token=abc password=token:abcdefgh", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = secret_scan.fit(docs.where("doc_id < 200"))  # an odd string among so few samples would pass for ordinary
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs, model).collect()}
    assert found[200].spans == "random:2:42" and found[200].pattern_spans == ""
    assert (found[201].n_assign, found[201].spans, found[202].n_assign) == (0, "", 0)
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, model).collect()}
    assert clean[200] == "é <secret> internationalization_responsibilities" and clean[201] is None


def test_secrets_are_counted_by_kind(spark):
    # Invented secrets.
    key, hexa = "AKIA" + "Q7" * 8, "0a1b2c" * 4
    texts = [f"token={hexa}", f"{key} {hexa} {hexa}", f"{key} password: abcdef", "none"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in secret_scan.find_secrets(docs, [0.0] * 128 * 128).collect()}
    assert found == {0: (1, 0, 1), 1: (0, 1, 2), 2: (1, 1, 0), 3: (0, 0, 0)}


def test_short_random_strings_are_secrets_too(spark):
    # Invented secrets.
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "configuration parameters responsibilities characteristics environments implementation sentences"
    rows = [(i, f"token={''.join(rng.choices(letters, k=40))}", None, None) for i in range(200)] + [(200 + i, words, None, None) for i in range(200)]
    model = secret_scan.fit(spark.createDataFrame(rows, DOCS))
    keys = ["".join(rng.choices(letters, k=k)) for k in (12, 16, 19)]
    docs = spark.createDataFrame([(i, f"configuration {key} parameters", None, None) for i, key in enumerate(keys)] + [(9, words, None, None)], DOCS)
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs, model).collect()}
    assert found == {i: f"random:14:{14 + len(key)}" for i, key in enumerate(keys)} | {9: ""}


def test_benchmark_items_with_other_numbers(spark):
    item = "a train leaves the old station with 12 wagons and returns with 12 wagons after 3 hours of slow travel"
    same = item.replace("12", "40").replace("3 hours", "9 hours")
    mixed = item.replace("12 wagons and", "40 wagons and")
    rows = [(1, f"Intro text. {item} and more", None, None), (2, f"other {same} end", None, None), (3, mixed, None, None), (4, None, None, None), (5, "nothing to see here at all in this text", None, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks.find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert found[1].verbatim and not found[2].verbatim and not {4, 5} & set(found)
    assert 3 not in found  # one value of the item stands for two


def test_benchmark_items_count_as_a_whole(spark):
    item = "Which of the following is the best description of the role of salt in bread made with yeast and flour at home"
    steps = "add 5 apples to the red basket then add 7 apples to the red basket then add 9 apples to the red basket then stop"
    other = "Which of the following is the best description of the role of a judge in an old court that hears only small cases"
    texts = {
        1: other,
        2: item.replace("salt in", "plain sea salt in"),
        3: "So: " + steps,
        4: steps.replace("5", "1").replace("7", "2").replace("9", "3"),
        6: " ".join(item.split()[6:]),
        7: ("filler words come first " * 20_000) + steps + " " + item,
    }
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()] + [(1, item, None, None)], DOCS)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame([(1, item), (2, steps)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(1, 1, True), (2, 1, True), (3, 2, True), (4, 2, False), (6, 1, True), (7, 1, True), (7, 2, True)}
    empty = docs.limit(0)
    assert benchmark_leaks.find_leaks(empty, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 0


def test_benchmark_items_without_a_plain_window_are_found_verbatim(spark):
    items = {1: "What is the capital of France?", 2: "Sort 5 3 9 1 7 2 8 in ascending order", 3: "法国的首都是哪里？", 4: "7 7 7 7 7 7 7 7 7 7 7 7 7 7 7 7 7 7 8", 5: "?!"}
    texts = {
        10: 'They asked: "What is the capital of France?" and left',
        11: "what is the capital of Spain? France has one too",
        12: "Now sort 5 3 9 1 7 2 8 in ascending order, please",
        13: "Sort 5 3 9 1 7 2 6 in ascending order. Sort 5 3 9 1 and 1 7 2 8 in ascending order",
        14: "问题：法国的首都是哪里？答案是巴黎。",
        15: "法国的首都是巴黎",
        16: "7 " * 40 + "8",
        17: "7 " * 17 + "8",
        18: "the capital of France",
        19: None,
    }
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], DOCS)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_windows, r.item_windows, r.verbatim) for r in found) == [(10, 1, 1, 1, True), (12, 2, 1, 1, True), (14, 3, 1, 1, True), (16, 4, 1, 1, True)]


def test_chain_marginals_match_enumeration():
    w, evidence = np.array([-1.0, 0.3, 0.2, -2.0, -1.0, 1.0]), [2.0, None, None, 1.0, 3.0, None]
    total, toxic = 0.0, np.zeros(6)
    for path in itertools.product((0, 1), repeat=6):
        score, before = 0.0, 0
        for state, e in zip(path, evidence):
            score += {(0, 0): 0, (0, 1): w[0], (1, 1): w[1], (1, 0): w[2]}[before, state] + state * (w[3] if e is None else w[4] + w[5] * e)
            before = state
        total += math.exp(score)
        toxic += math.exp(score) * np.array(path)
    found, log_total = toxicity.marginals(w, np.array([[0.0, 2.0, 0.0]]), np.array([[2.0, 1.0, 3.0]]), np.ones((1, 3), bool), np.array([1.0]))
    assert np.allclose(found[0], (toxic / total)[[0, 3, 4]]) and math.isclose(log_total[0], math.log(total))


def test_a_long_toxic_text_does_not_widen_short_ones():
    model = toxicity.Model(np.zeros(2 * toxicity.BINS, dtype=np.float32), np.array([-2.0, 0.5, 0.0, -4.0, -3.0, 1.0]))
    rude = pa.array(["snarl"])  # a stand-in for abuse
    model.evidence[toxicity._features(split_words(rude, lower=True))[0]] = 4
    texts = ["a snarl here", "snarl " * 100_000, None, "", *["plain words and a snarl snarl"] * 5000]
    tracemalloc.start()
    score, spans = toxicity._scored(model, pa.array(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6  # one table for all would need 5,002 rows of 100,000 words
    for i in (0, 1, 4):
        alone = toxicity._scored(model, pa.array([texts[i]]))
        assert math.isclose(score[i], alone[0][0]) and spans[i] == alone[1][0]
    assert score[2] == score[3] == 0 and spans[1] == f"0:{6 * 100_000 - 1}"


def test_toxic_documents_are_found_among_unseen_ones(spark):
    rng = random.Random(3)
    plain, rude = [f"word{i}" for i in range(300)], ["grumble", "snarl"]  # stand-ins for abuse
    rows = []
    for i in range(400):
        text = rng.choices(plain, k=40)
        if i % 5 == 0:
            text[rng.randrange(40)] = rng.choice(rude)
        rows.append((i, " ".join(text), None, None))
    docs = spark.createDataFrame(rows + [(900, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(250)] + [(3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()}
    assert sum((found[i] >= 0.7) == (i % 5 == 0) for i in range(250, 400)) >= 145 and found[900] == 0


def test_toxic_documents_are_found_where_they_are_rare(spark):
    rng = random.Random(5)
    plain, rows = [f"word{i}" for i in range(300)], []
    for i in range(10_000):
        text = rng.choices(plain, k=20)
        if i % 400 == 0:
            text[10] = "snarl"  # a stand-in for abuse
        if i % 400 == 0 or i % 9 == 1:
            text[3] = "mutter"
        rows.append((i, " ".join(text), None, None))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 400 == 0)) for i in range(8_000)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()}
    assert {i for i in range(8_000, 10_000) if found[i] >= 0.7} == set(range(8_000, 10_000, 400))


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((20, 16))
    vectors = np.concatenate([base + s * rng.standard_normal((20, 16)) for s in (0, 0, 0.1, 0.25, 0.35)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, vectors[0].tolist(), None)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(100)[:, None] % 2 == np.arange(100) % 2)
    name = list(range(100))
    for a, b in np.argwhere(linked):
        low, high = sorted((name[a], name[b]))
        name = [low if n == high else n for n in name]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: (int(linked[i].sum()) - 1, name[i]) for i in range(100)} | {i: (0, i) for i in (500, 501, 502, 503)}


def test_pieces_restore_every_text(spark, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = sentencepieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = [*texts, "  two  spaces ", "▁ mark▁▁x", "日本語 \x00 😀\n\t ñ"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(odd)], DOCS)
    found = {r.doc_id: r.decoded for r in sentencepieces.decode_documents(sentencepieces.encode_documents(docs, pieces), pieces).collect()}
    assert found == {i: t or "" for i, t in enumerate(odd)}


def test_best_cut_matches_all_cuts():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = sentencepieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {pieces.texts[i]: s for i, s in zip(pieces.ids, pieces.scores)}
    for word in ("hello", "worlds", "thing"):
        text, best = "▁" + word, -math.inf
        for cuts in itertools.product((0, 1), repeat=len(text) - 1):
            parts = re.findall(r"[^|]+", "".join(c + "|" * k for c, k in zip(text, (*cuts, 0))))
            best = max(best, sum(score.get(p, -math.inf) for p in parts))
        ids, _ = sentencepieces.encode_words(pieces, [word])
        assert math.isclose(sum(score[pieces.texts[i]] for i in ids), best)


def test_derived_records_refer_to_their_response(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x\r\nWARC-Type: evil", "<p>a &amp; b<script>no</script><br>c<style>never closed"), (2, None, None)], "page_id long, url string, html string")
    rows = {(r.source_id, r.warc_type): r for r in web_archive.derive_records(web_archive.page_responses(pages)).collect()}
    text = rows[1, "conversion"]
    head, _, block = text.record.partition("\r\n\r\n")
    assert block == "a & b\nc\r\n\r\n" and text.content_length == len("a & b\nc") and "\r\nWARC-Type: evil" not in head
    assert text.refers_to == rows[1, "metadata"].refers_to and text.payload_digest in rows[1, "metadata"].record
    assert rows[2, "conversion"].content_length == 0 and len(rows) == 4
