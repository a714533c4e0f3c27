"""One run that brings the catalog and its stored retrieval index up to date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import catalog, retrieval, snapshots
from hirelens.plans.catalog import load_feed_tables, write_feed_load
from hirelens.plans.serving import index_manifest, write_index
from hirelens.session import scratch_dir
from hirelens.sources.tables import Tables

ENCODER, DIM = "hashing", 384


def _postings(jobs: DataFrame, links: DataFrame, skills: DataFrame) -> DataFrame:
    """``job_id, posting, text, text_sha256`` of the active jobs; ``posting`` is the external id or else the job id."""
    docs = retrieval.job_documents(snapshots.job_snapshots(jobs, links, skills).where("is_active"))
    names = jobs.select("job_id", F.coalesce("external_id", F.col("job_id").cast("string")).alias("posting"))
    return docs.join(names, "job_id").withColumn("text_sha256", F.sha2("text", 256))


def _embedded(postings: DataFrame) -> DataFrame:
    return postings.join(retrieval.hash_embed(postings, "job_id", DIM), "job_id").drop("text")


def refresh_job_index(spark: SparkSession, path: str, now: str = "2026-04-20 00:00:00", index_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Load the feed, expire old postings, and embed only postings whose text is new or changed.

    ``index_dir`` holds the index of an earlier run; without one, the given catalog is embedded
    first. ``out_dir`` (a new folder under the checkpoint folder by default) receives the jobs,
    skills and job_skills tables, the rejected feed lines, and the new index with its manifest, so
    it can be the ``index_dir`` of the next run and of ``recommend_all_users``.

    Returns ``posting, action, embedding``: one row for each posting in the old or the new index,
    which was ``added``, ``removed``, ``updated`` (another text) or ``kept``.
    """
    t = Tables(spark, path)
    out_dir = out_dir or scratch_dir(spark, "catalog")
    stored = index_manifest(spark, index_dir) if index_dir else None
    if stored is None or stored["encoder"] != ENCODER or int(stored["dim"]) != DIM:
        index_dir = scratch_dir(spark, "job-index")
        write_index(_embedded(_postings(t.jobs, t.job_skills, t.skills)), index_dir, ENCODER, DIM)
    old = spark.read.parquet(f"{index_dir}/vectors.parquet")

    load = load_feed_tables(t.job_feed, t.jobs, t.skills, t.job_skills, now)
    write_feed_load(replace(load, jobs=catalog.expire_jobs(load.jobs, now)), out_dir)
    new = Tables(spark, out_dir)
    postings = _postings(new.jobs, new.job_skills, new.skills)
    before = old.select("job_id", F.col("posting").alias("old_posting"), F.col("text_sha256").alias("old_sha256"), F.col("embedding").alias("old_embedding"))
    action = (
        F.when(F.col("text_sha256").isNull(), "removed").when(F.col("old_sha256").isNull(), "added")
        .when(F.col("text_sha256") != F.col("old_sha256"), "updated").otherwise("kept")
    )
    compared = postings.join(before, "job_id", "full_outer").withColumn("action", action)
    changed = F.col("action").isin("added", "updated")
    compared = compared.withColumn("text", F.when(changed, F.col("text")))
    compared.write.parquet(f"{out_dir}/compared.parquet")
    compared = spark.read.parquet(f"{out_dir}/compared.parquet")

    columns = ["job_id", "posting", "text_sha256", "embedding", "action"]
    fresh = compared.where(changed).select("job_id", "posting", "text_sha256", "text", "action")
    fresh = fresh.join(retrieval.hash_embed(fresh, "job_id", DIM), "job_id").select(columns)
    same = compared.where("action = 'kept'").withColumn("embedding", F.col("old_embedding")).select(columns)
    index = write_index(fresh.union(same), out_dir, ENCODER, DIM)
    gone = compared.where("action = 'removed'").select(F.col("old_posting").alias("posting"), "action", F.lit(None).cast("array<float>").alias("embedding"))
    return index.select("posting", "action", "embedding").union(gone)
