"""Benchmark items in documents, verbatim or with other numbers, names and units; DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

WINDOW = 8  # words of a template window
LITERAL_WORDS = 5  # of them, words that aren't placeholders
LEAST_SHARE = 0.5  # of an item's windows, that a passage must share
# Scripts written without spaces: each character, with its marks, counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\x{30FC}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]\p{M}*"
PUNCTUATION = r"""[.,;:!?…"'“”‘’«»()\[\]{}。、，；：！？「」『』（）《》]"""
BROADCAST_WINDOWS = 500_000  # windows of all items that are sent to every executor; more are joined by shuffle
UNITS = "mm|cm|m|km|mg|g|kg|t|ml|l|s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|%|percent|euros?|dollars?|usd|eur|miles?|feet|inches|pounds?"


def _spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\x09-\x0D\x20]+", " "))


def template(text: Column) -> Column:
    """The text's words with typed placeholders.

    A word with a digit is a number, a unit is one only after a number, and a name is a capitalised
    word inside a sentence. Other words lose their case and the punctuation after them.
    """
    text = _spaced(text)
    text = F.regexp_replace(text, r"(?<=[^.!?: ] )\p{Lu}[\p{L}'-]*(?=[.,;:!?]*(?: |$))", "<name>")
    text = F.regexp_replace(text, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<number>")
    text = F.regexp_replace(F.lower(text), rf"(?<=<number> )(?:{UNITS})(?=[.,;:!?]*(?: |$))", "<unit>")
    return F.split(F.regexp_replace(text, r"(?<=[^ ])[.,;:!?]+(?= |$)", ""), " ")


def _windows(words: Column) -> Column:
    last = F.size(words) - WINDOW + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))))


def _compared(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the item's windows that the passage shares (``held``) and their values there (``slots``).

    ``pairs(words, raw, passage, shift)``: ``passage`` holds the document's ``word`` and ``own`` spelling
    from the item's word ``shift`` on.
    """
    bare = lambda word: F.regexp_replace(word, r"[.,;:!?]+$", "")
    there = lambda i: F.get("passage", i - F.col("shift"))
    cell = lambda word, i: F.struct(
        F.coalesce(there(i)["word"] == word, F.lit(False)).alias("same"),
        F.when(word.isin("<name>", "<number>", "<unit>"), F.struct(bare(F.get("raw", i)).alias("item"), bare(there(i)["own"]).alias("own"))).alias("slot"),
    )
    cells = pairs.withColumn("cells", F.transform("words", cell))
    starts = F.sequence(F.lit(0), F.size("cells") - WINDOW)
    cells = cells.withColumn("held", F.filter(starts, lambda i: F.forall(F.slice("cells", i + 1, F.lit(WINDOW)), lambda c: c["same"])))
    slots = F.flatten(F.transform("held", lambda i: F.slice("cells", i + 1, F.lit(WINDOW))["slot"]))
    return cells.withColumn("slots", F.array_distinct(F.filter(slots, lambda s: s.isNotNull())))


def _exact_words(text: Column) -> Column:
    """The text's words in lower case without punctuation around them; numbers and names stay."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "), UNSPACED, " $0 ")
    text = F.regexp_replace(text, rf"(?<![^ ]){PUNCTUATION}++|(?<!{PUNCTUATION}){PUNCTUATION}++(?![^ ])", "")
    return F.filter(F.split(text, " +"), lambda w: w != "")


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """``find_leaks`` for ``items(item_id, text)`` that only their whole word sequence can prove.

    An item is cut into tiles of ``WINDOW`` words, the last one flush with its end. A document
    holds it where all tiles match at the item's own distances. None if no item has a word.
    """
    items = items.select("item_id", _exact_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - WINDOW, F.lit(0))
    places = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(WINDOW)), F.array(last)))
    tiles = items.select("item_id", "words", F.size(places).alias("tiles"), F.explode(places).alias("item_place"))
    tile = F.slice("words", F.col("item_place") + 1, F.lit(WINDOW))
    tiles = tiles.select("item_id", "tiles", "item_place", F.size(tile).alias("length"), F.xxhash64(tile).alias("window"))
    lengths = {r.length: r["count"] for r in tiles.groupBy("length").count().collect()}  # WINDOW rows at most
    if not lengths:
        return None
    words = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("row"), _exact_words(F.col("text")).alias("words"))
    # At the end of a text a slice is shorter, and then matches only an item that is as short.
    windows = F.transform("words", lambda _, i: F.array(*[F.xxhash64(F.slice("words", i + 1, F.lit(n))) for n in sorted(lengths)]))
    found = words.select("doc_id", "row", F.posexplode(windows).alias("place", "windows")).select("doc_id", "row", "place", F.explode("windows").alias("window"))
    found = found.join(F.broadcast(tiles) if sum(lengths.values()) <= BROADCAST_WINDOWS else tiles, "window")
    start = F.when(F.col("tiles") > 1, F.col("place") - F.col("item_place")).otherwise(0)
    found = found.groupBy("doc_id", "row", "item_id", "tiles", start.alias("start")).agg(F.collect_set("item_place").alias("held")).where(F.size("held") == F.col("tiles"))
    one = F.lit(1).cast("long")
    return found.select("doc_id", "item_id").distinct().select("doc_id", "item_id", one.alias("n_windows"), one.alias("item_windows"), F.lit(True).alias("verbatim"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_windows, item_windows, verbatim) for each document that holds an item.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``. Windows of ``WINDOW`` template words, at
    least ``LITERAL_WORDS`` of them plain, are joined by hash and give the places where an item may
    stand. There the whole item is compared: a document holds it if one passage shares
    ``LEAST_SHARE`` of the item's windows, so a common opening is no leak, and if one mapping of
    values holds for all of them: equal values of the item stand for equal values of the document,
    and different ones for different ones. A passage may have up to ``WINDOW`` words put in or left out.
    ``verbatim`` tells that all values are the item's own.

    Items without a plain window (short ones, lists of numbers, scripts without spaces) are found
    verbatim only, and count as one window; an item of one word is in every document that has the
    word. Rows without an id or text are never found. Repeated rows count once, and rows that share
    an id are compared each by itself. Texts of any length are read whole: a long one costs time in
    step with its length, and its words are gathered once for all its passages.
    """
    given = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").dropDuplicates(["item_id"]).select("item_id", "text")
    items = given.select("item_id", template(F.col("text")).alias("words"), F.split(_spaced(F.col("text")), " ").alias("raw"))
    windows = items.select("item_id", "words", F.posexplode(_windows(F.col("words"))).alias("item_place", "window"))
    plain = F.size(F.filter(F.slice("words", F.col("item_place") + 1, F.lit(WINDOW)), lambda w: ~w.startswith("<")))
    windows = windows.where(plain >= LITERAL_WORDS).select("item_id", "item_place", "window", F.size("words").alias("length"))
    searched = windows.groupBy("item_id").agg(F.count(F.lit(1)).alias("plain_windows"))
    small = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("row"), "text")
    words = docs.select("doc_id", "row", template(F.col("text")).alias("words"))  # a column of its own: a lambda would compute it for each window
    places = words.select("doc_id", "row", F.posexplode(_windows(F.col("words"))).alias("place", "window"))
    found = places.join(F.broadcast(windows) if small else windows, "window")

    # Places whose windows with many placeholders, all taken as shared, still don't reach the share are out.
    pair = ["doc_id", "row", "item_id"]
    found = found.groupBy(*pair, "length", (F.col("place") - F.col("item_place")).alias("start")).agg(F.count(F.lit(1)).alias("n"))
    near = W.partitionBy(*pair).orderBy("start")
    apart = (F.col("start") - F.lag("start").over(near) > WINDOW).cast("int")
    found = found.withColumn("apart", apart).withColumn("passage_no", F.sum(F.coalesce("apart", F.lit(0))).over(near))
    found = found.withColumn("n", F.sum("n").over(W.partitionBy(*pair, "passage_no"))).join(searched, "item_id")
    item_windows = F.col("length") - WINDOW + 1
    found = found.where(F.col("n") + item_windows - F.col("plain_windows") >= LEAST_SHARE * item_windows)

    # Each document's words are made once and cut into the passages to compare.
    wanted = found.groupBy("doc_id", "row").agg(F.collect_list(F.struct("item_id", "start", "length", "passage_no")).alias("wanted"))
    both = F.arrays_zip(template(F.col("text")).alias("word"), F.split(_spaced(F.col("text")), " ").alias("own"))
    texts = docs.join(wanted, ["doc_id", "row"]).select("doc_id", "row", "wanted", both.alias("both"))
    cut = lambda w: F.struct(
        w["item_id"].alias("item_id"), w["start"].alias("start"), w["passage_no"].alias("passage_no"), F.greatest(-w["start"], F.lit(0)).alias("shift"),
        F.slice("both", F.greatest(w["start"], F.lit(0)) + 1, w["length"] + F.least(w["start"], F.lit(0))).alias("passage"),
    )
    passages = texts.where(F.size("both") > 0).select("doc_id", "row", F.explode(F.transform("wanted", cut)).alias("p")).select("doc_id", "row", "p.*")
    compared = _compared(passages.join(items, "item_id")).select(*pair, "start", "passage_no", "held", "slots", (F.size("words") - WINDOW + 1).alias("item_windows"))

    # A passage counts as one stretch, or together with those a few words off where it was edited.
    stretch = F.explode(F.array(F.struct(F.lit("one").alias("kind"), F.col("start").cast("long").alias("no")), F.struct(F.lit("edited").alias("kind"), F.col("passage_no").cast("long").alias("no"))))
    leaks = compared.withColumn("stretch", stretch).groupBy(*pair, "stretch", "item_windows").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("held", "slots")])
    leaks = leaks.where(F.size("held") >= LEAST_SHARE * F.col("item_windows"))
    one_to_one = (F.size(F.array_distinct(F.col("slots")["item"])) == F.size("slots")) & (F.size(F.array_distinct(F.col("slots")["own"])) == F.size("slots"))
    leaks = leaks.where(one_to_one).groupBy("doc_id", "item_id", "item_windows").agg(
        F.max(F.size("held")).cast("long").alias("n_windows"), F.max(F.forall("slots", lambda s: s["item"] == s["own"])).alias("verbatim"))
    leaks = leaks.select("doc_id", "item_id", "n_windows", F.col("item_windows").cast("long").alias("item_windows"), "verbatim")
    whole = _whole_items(docs, given.join(searched, "item_id", "left_anti"))
    return leaks if whole is None else leaks.union(whole)
