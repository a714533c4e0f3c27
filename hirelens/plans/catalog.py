"""Catalog jobs over a table folder: feed loads, dedup, expiry and listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import catalog, constraints
from hirelens.session import scratch_dir
from hirelens.sources.tables import Tables

# Default load time: after the sample feed was fetched.
DEFAULT_LOAD_TIME = "2026-04-07 00:00:00"
# Default time for expiry and listings.
DEFAULT_AS_OF = "2026-04-06 00:00:00"


@dataclass
class FeedLoad:
    jobs: DataFrame
    skills: DataFrame
    job_skills: DataFrame
    quarantine: DataFrame


def load_feed_tables(feed: DataFrame, jobs: DataFrame, skills: DataFrame, links: DataFrame, now) -> FeedLoad:
    """The catalog, dictionary and link tables after loading ``feed`` at ``now``."""
    records = catalog.read_job_feed(feed)
    new_jobs = catalog.upsert_jobs(jobs, records, now)
    new_skills = catalog.upsert_skills(skills, records)
    new_links = catalog.link_job_skills(links, records, new_jobs, new_skills)
    quarantine = records.where(F.col("reject_reason").isNotNull())
    return FeedLoad(new_jobs, new_skills, new_links, quarantine)


def write_feed_load(load: FeedLoad, out_dir: str) -> None:
    """Write the four tables of one load under ``out_dir`` (a new folder per load)."""
    load.jobs.write.mode("overwrite").parquet(f"{out_dir}/jobs.parquet")
    load.skills.write.mode("overwrite").parquet(f"{out_dir}/skills.parquet")
    load.job_skills.write.mode("overwrite").parquet(f"{out_dir}/job_skills.parquet")
    load.quarantine.write.mode("overwrite").parquet(f"{out_dir}/job_feed_quarantine.parquet")


def load_job_feed(spark: SparkSession, path: str, now: str = DEFAULT_LOAD_TIME, out_dir: str | None = None) -> DataFrame:
    """Load the job feed into the catalog; returns the new jobs table.

    The new jobs, skills, links and the quarantined lines are written to ``out_dir``, or a new
    folder under the checkpoint folder. Ids come from the feed's keys, so a load repeated over its own
    result adds nothing.
    """
    t = Tables(spark, path)
    load = load_feed_tables(t.job_feed, t.jobs, t.skills, t.job_skills, now)
    out_dir = out_dir or scratch_dir(spark, "catalog")
    write_feed_load(load, out_dir)
    return spark.read.parquet(f"{out_dir}/jobs.parquet")


def read_job_feed(spark: SparkSession, path: str) -> DataFrame:
    return catalog.read_job_feed(Tables(spark, path).job_feed)


def upsert_jobs(spark: SparkSession, path: str, now: str = DEFAULT_LOAD_TIME) -> DataFrame:
    t = Tables(spark, path)
    return catalog.upsert_jobs(t.jobs, catalog.read_job_feed(t.job_feed), now)


def upsert_skills(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return catalog.upsert_skills(t.skills, catalog.read_job_feed(t.job_feed))


def link_job_skills(spark: SparkSession, path: str, now: str = DEFAULT_LOAD_TIME) -> DataFrame:
    t = Tables(spark, path)
    return load_feed_tables(t.job_feed, t.jobs, t.skills, t.job_skills, now).job_skills


def catalog_dedup(spark: SparkSession, path: str) -> DataFrame:
    return catalog.catalog_dedup(Tables(spark, path).jobs)


def expire_jobs(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return catalog.expire_jobs(Tables(spark, path).jobs, as_of)


def filter_jobs(spark: SparkSession, path: str, location: str | None = "remote", remote_mode: str | None = None,
                posted_after: str | None = "2026-01-01 00:00:00") -> DataFrame:
    """Active jobs matching the filters (defaults: remote postings since 2026)."""
    return catalog.filter_jobs(Tables(spark, path).jobs, location, remote_mode, posted_after)


def lookup_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Details for every job id that appears in the interaction log."""
    t = Tables(spark, path)
    return catalog.lookup_jobs(t.jobs, t.interactions.select("job_id"))


def page_jobs(spark: SparkSession, path: str, page: int = 1, size: int = 20) -> DataFrame:
    return catalog.page_jobs(Tables(spark, path).jobs, page, size)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Every key, uniqueness, NOT NULL, foreign-key, length and value-rule break in the folder."""
    t = Tables(spark, path)
    names = ["users", "candidate_profiles", "candidate_target_roles", "skills", "candidate_skills", "jobs",
             "job_skills", "recommendation_requests", "recommendation_items", "interactions"]
    return constraints.check_constraints({n: t[n] for n in names})


# -- reference SQL ------------------------------------------------------------
# DuckDB statements over the service tables registered as views under their
# names; each states what the query of the same name returns with its default
# parameters, and the tests compare the two.

EXPIRE_JOBS_SQL = """
SELECT job_id, external_id, title, company_name, description, location, remote_mode, seniority, employment_type,
       salary_min, salary_max, salary_currency, source, source_url, posted_at::TIMESTAMP AS posted_at,
       expires_at::TIMESTAMP AS expires_at,
       CASE WHEN is_active AND expires_at IS NOT NULL AND expires_at <= TIMESTAMP '2026-04-06 00:00:00'
            THEN false ELSE is_active END AS is_active,
       created_at::TIMESTAMP AS created_at,
       CASE WHEN is_active AND expires_at IS NOT NULL AND expires_at <= TIMESTAMP '2026-04-06 00:00:00'
            THEN TIMESTAMP '2026-04-06 00:00:00' ELSE updated_at::TIMESTAMP END AS updated_at
FROM jobs
"""

FILTER_JOBS_SQL = """
SELECT job_id, title, location, remote_mode, posted_at::TIMESTAMP AS posted_at
FROM jobs
WHERE is_active AND location ILIKE '%remote%' AND posted_at >= TIMESTAMP '2026-01-01 00:00:00'
"""

LOOKUP_JOBS_SQL = """
SELECT ids.job_id, j.job_id IS NOT NULL AS found, j.title, j.company_name, j.description, j.location,
       j.remote_mode, j.seniority, j.employment_type, j.salary_min, j.salary_max, j.salary_currency,
       j.source_url, j.posted_at::TIMESTAMP AS posted_at
FROM (SELECT DISTINCT job_id FROM interactions) ids
LEFT JOIN (SELECT * FROM jobs WHERE is_active) j ON j.job_id = ids.job_id
"""

PAGE_JOBS_SQL = """
WITH ordered AS (
    SELECT job_id, title, company_name, posted_at,
           row_number() OVER (ORDER BY posted_at DESC NULLS LAST, created_at DESC, job_id) AS list_position
    FROM jobs WHERE is_active
)
SELECT CAST(list_position AS INTEGER) AS list_position, job_id, title, company_name,
       posted_at::TIMESTAMP AS posted_at, (SELECT count(*) FROM jobs WHERE is_active) AS total
FROM ordered WHERE list_position BETWEEN 1 AND 20
"""

CATALOG_DEDUP_SQL = """
WITH active AS (
    SELECT job_id, posted_at,
           replace(lower(trim(title)), 'ß', 'ss') AS t, replace(lower(trim(company_name)), 'ß', 'ss') AS c,
           location, description
    FROM jobs WHERE is_active
),
grouped AS (
    SELECT job_id,
           first(job_id ORDER BY posted_at ASC NULLS LAST, job_id) OVER g AS canonical_job_id,
           count(*) OVER g AS group_size
    FROM active
    WINDOW g AS (PARTITION BY t, c, location, description)
)
SELECT job_id, canonical_job_id, group_size, job_id <> canonical_job_id AS is_duplicate
FROM grouped WHERE group_size >= 2
"""
