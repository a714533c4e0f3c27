"""Streaming load of the job feed into the catalog.

Feed lines arrive in micro-batches.  Each batch appends its parsed lines to a
line log, then recomputes only the external ids it touched, from the base
catalog and every logged line of those ids.  Because the winner of an id is
always chosen over all its logged lines, the final catalog does not depend on
where the batch boundaries fall, and a replayed batch overwrites its own
output instead of applying twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import catalog
from hirelens.schemas import TABLES
from hirelens.streaming.state import latest_groups, latest_rows, read_log, run_available, write_batch


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(TABLES["job_feed"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


class FeedLoader:
    """Applies feed micro-batches to a base catalog, keeping its state under ``out_dir``.

    Logs: ``lines`` (every parsed line with its reject reason), ``jobs``
    (rows of the touched jobs), ``skills`` (new dictionary rows) and ``links``
    (the link set of each touched job).
    """

    def __init__(self, jobs: DataFrame, skills: DataFrame, links: DataFrame, out_dir: str, now):
        self.jobs, self.skills, self.links = jobs, skills, links
        self.out_dir = out_dir.rstrip("/")
        self.now = now

    def _root(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def lines(self, spark: SparkSession) -> DataFrame:
        schema = catalog.read_job_feed(spark.createDataFrame([], TABLES["job_feed"])).schema
        return read_log(spark, self._root("lines"), schema).drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(catalog.read_job_feed(batch), self._root("lines"), batch_id)
        lines = self.lines(spark).persist()
        touched = (
            lines.where(F.col("reject_reason").isNull()).select("external_id")
            .join(catalog.read_job_feed(batch).where(F.col("reject_reason").isNull()).select("external_id"),
                  "external_id", "left_semi").distinct()
        )
        their_lines = lines.join(touched, "external_id", "left_semi")
        base = self.jobs.join(touched, "external_id", "left_semi")
        jobs_now = catalog.upsert_jobs(base, their_lines, self.now)
        write_batch(jobs_now, self._root("jobs"), batch_id)
        skills_now = catalog.upsert_skills(self.skills, lines)
        new_names = catalog.feed_skill_entries(catalog.read_job_feed(batch)).select("normalized").distinct()
        write_batch(skills_now.join(new_names, "normalized", "left_semi")
                    .join(self.skills.select("normalized"), "normalized", "left_anti"),
                    self._root("skills"), batch_id)
        links_now = catalog.link_job_skills(
            self.links.join(jobs_now.select("job_id"), "job_id", "left_semi"), their_lines, jobs_now, skills_now
        ).join(jobs_now.select("job_id"), "job_id", "left_semi")
        write_batch(links_now, self._root("links"), batch_id)
        lines.unpersist()

    def result(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """``jobs, skills, job_skills, quarantine`` after every processed batch."""
        job_cols = TABLES["jobs"].fieldNames()
        updated = latest_rows(read_log(spark, self._root("jobs"), TABLES["jobs"]), ["job_id"]).select(*job_cols)
        jobs = self.jobs.select(*job_cols).join(updated.select("job_id"), "job_id", "left_anti").unionByName(updated)
        new_skills = latest_rows(read_log(spark, self._root("skills"), TABLES["skills"]), ["normalized"])
        skills = self.skills.select(*TABLES["skills"].fieldNames()).unionByName(
            new_skills.select(*TABLES["skills"].fieldNames()))
        link_cols = TABLES["job_skills"].fieldNames()
        relinked = latest_groups(read_log(spark, self._root("links"), TABLES["job_skills"]), ["job_id"])
        links = self.links.select(*link_cols).join(relinked.select("job_id").distinct(), "job_id", "left_anti") \
            .unionByName(relinked.select(*link_cols))
        quarantine = self.lines(spark).where(F.col("reject_reason").isNotNull())
        return jobs, skills, links, quarantine


def run_feed_load(stream: DataFrame, loader: FeedLoader, checkpoint: str) -> None:
    """Process the available feed lines into ``loader``'s logs, resuming from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(loader.apply)
    run_available(writer, checkpoint)
