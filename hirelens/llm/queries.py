"""The operators applied to whole tables: each function takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import benchmark_leaks, lexical_ranking, near_duplicates, repeated_passages, secret_scan, sentencepieces, sharding, source_mixing, tokenizer_alignment, toxicity, vector_duplicates, web_archive
from hirelens.llm import personal_data as personal_data_

TOXIC_SCORE = 0.7


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The SentencePiece model in ``tokenizer_dir``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Components of documents whose three-word shingle sets have a similarity of at least 0.85."""
    return near_duplicates.near_duplicate_components(_table(spark, path, "documents"), shingle_words=3, percent=85)


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of the id's decimal digits, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score of every document, with the offending words; learned from the rows not held out."""
    docs = _table(spark, path, "documents")
    model = toxicity.fit(docs, _table(spark, path, "labels").where(~_held_out(F.col("doc_id"))))
    scored = toxicity.score_documents(docs, model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"), "spans")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    docs = _table(spark, path, "documents")
    found = personal_data_.find_personal_data(docs, personal_data_.fit(docs))
    return found.withColumn("base_sha256", F.sha2("pattern_spans", 256)).drop("pattern_spans")


def secrets(spark: SparkSession, path: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    docs = _table(spark, path, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit(docs))
    return found.withColumn("base_sha256", F.sha2("pattern_spans", 256)).drop("pattern_spans")


def document_pieces(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    pieces = sentencepieces.load_pieces(piece_model(tokenizer_dir))
    encoded = sentencepieces.encode_documents(_table(spark, path, "documents").select("doc_id", "text"), pieces)
    decoded = sentencepieces.decode_documents(encoded, pieces)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("restored"))


def derived_web_records(spark: SparkSession, path: str) -> DataFrame:
    """Metadata and plain-text records of every web page."""
    return web_archive.derive_records(web_archive.page_responses(_table(spark, path, "pages")))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Sixteen shards of all documents: row counts at most one apart, equal texts together where they fit."""
    docs = _table(spark, path, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    out = sharding.balanced_shards(rows, F.struct("text_hash", "text_crc32", "size"))
    return out.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, path: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names and units."""
    return benchmark_leaks.find_leaks(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.93."""
    return vector_duplicates.near_vectors(_table(spark, path, "embeddings"), cosine=0.93)


def repeated_passages_removed(spark: SparkSession, path: str) -> DataFrame:
    """What is left of every document without the 13-word windows that earlier documents hold."""
    out = repeated_passages.remove_repeated_passages(_table(spark, path, "documents"), window_words=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, path: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_ranking.rank_documents(_table(spark, path, "documents"), _table(spark, path, "benchmark"), k=20)


def mixed_sources(spark: SparkSession, path: str) -> DataFrame:
    """How often every document enters a mix of one and a half times all words, with set weights of the sources."""
    return source_mixing.mix_sources(_table(spark, path, "documents"), share=1.5, weights=(3, 1, 2), most=2)


def aligned_tokens(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level tokenizer's tokens with SentencePiece's in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokenizer_alignment.align_documents(_table(spark, path, "documents"), os.path.join(folder, "byte_bpe_50k.json"), piece_model(folder))
