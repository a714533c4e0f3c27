"""Job catalog maintenance: feed parsing, merges, skill dictionary, links and listings.

Merges return a new snapshot of the table instead of updating in place; the
caller writes it to a new folder.  New ids hash the natural key, so a retried
task or a rerun of the same feed produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import casefold, collapse_whitespace
from hirelens.schemas import JOB_RECORD_COLUMNS, TABLES

JOB_COLUMNS = TABLES["jobs"].fieldNames()

# ISO local date-time with optional fraction and no zone.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def stable_id(*parts: Column, namespace: str) -> Column:
    """A positive 63-bit id derived from a namespace and the natural key."""
    return F.pmod(F.xxhash64(F.lit(namespace), *parts), F.lit(2**62)) + F.lit(2**62)


def read_job_feed(feed: DataFrame) -> DataFrame:
    """Typed job records, one per non-blank feed line, with a ``reject_reason``.

    ``posted_at`` is read as UTC from zone-free ISO text; empty or NULL gives
    NULL.  Lines with a NULL external id are ``missing_external_id``; other lines
    with non-empty, malformed or impossible ``posted_at`` are ``bad_posted_at``.
    """
    record = [*JOB_RECORD_COLUMNS, "posted_at", "skills"]
    blank = F.lit(True)
    for c in record:
        blank = blank & F.col(c).isNull()
    raw = F.col("posted_at")
    shaped = raw.rlike(ISO_LOCAL_PATTERN)
    parsed = F.when(shaped, raw.try_cast("timestamp"))
    empty = raw.isNull() | (raw == "")
    reason = (
        F.when(F.col("external_id").isNull(), F.lit("missing_external_id"))
        .when(~empty & parsed.isNull(), F.lit("bad_posted_at"))
    )
    skills = F.transform(
        F.coalesce(F.col("skills"), F.array().cast("array<struct<name:string,required:boolean>>")),
        lambda s: F.struct(s["name"].alias("name"), F.coalesce(s["required"], F.lit(False)).alias("required")),
    )
    return feed.where(~blank).select(
        "line_id",
        *JOB_RECORD_COLUMNS,
        F.when(reason.isNull(), parsed).alias("posted_at"),
        skills.alias("skills"),
        reason.alias("reject_reason"),
    )


def winning_lines(records: DataFrame) -> DataFrame:
    """The accepted line with the highest ``line_id`` per external id."""
    good = records.where(F.col("reject_reason").isNull())
    payload = F.struct(*[F.col(c) for c in records.columns if c != "reject_reason"])
    return (
        good.groupBy("external_id")
        .agg(F.max_by(payload, F.col("line_id")).alias("w"))
        .select("w.*")
    )


def upsert_jobs(jobs: DataFrame, records: DataFrame, now) -> DataFrame:
    """Merge the winning feed line per external id into the catalog.

    Matched jobs keep ``job_id, created_at, expires_at`` and take every record
    field and ``posted_at`` from the line, NULLs included; they become active
    with ``updated_at = now``.  Unknown keys become new jobs.  Other catalog rows
    pass through unchanged.
    """
    now_c = F.lit(now).cast("timestamp")
    win = winning_lines(records).select(
        *[F.col(c).alias(f"f_{c}") for c in [*JOB_RECORD_COLUMNS, "posted_at"]]
    )
    # Hand-made jobs have no key: they are set aside, or the join would gather them in one task.
    keyed = jobs.where(F.col("external_id").isNotNull())
    merged = keyed.join(win, keyed["external_id"] == win["f_external_id"], "full_outer")
    in_feed = F.col("f_external_id").isNotNull()
    in_catalog = F.col("job_id").isNotNull()
    cols = [
        F.when(in_catalog, F.col("job_id")).otherwise(stable_id(F.col("f_external_id"), namespace="job")).alias("job_id")
    ]
    for c in [*JOB_RECORD_COLUMNS, "posted_at"]:
        cols.append(F.when(in_feed, F.col(f"f_{c}")).otherwise(F.col(c)).alias(c))
    cols += [
        F.when(in_catalog, F.col("expires_at")).alias("expires_at"),
        F.when(in_feed, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(in_catalog, F.col("created_at")).otherwise(now_c).alias("created_at"),
        F.when(in_feed, now_c).otherwise(F.col("updated_at")).alias("updated_at"),
    ]
    return merged.select(*cols).select(*JOB_COLUMNS).unionByName(jobs.where(F.col("external_id").isNull()).select(*JOB_COLUMNS))


def feed_skill_entries(records: DataFrame) -> DataFrame:
    """``line_id, external_id, pos, display, normalized, required`` per listed skill.

    Display is the name with white space collapsed; names empty after trimming
    are dropped.  Lines with a NULL external id never count.
    """
    lines = records.where(F.col("external_id").isNotNull())
    exploded = lines.select("line_id", "external_id", F.posexplode("skills").alias("pos", "s"))
    display = collapse_whitespace(F.col("s.name"))
    return exploded.select(
        "line_id",
        "external_id",
        "pos",
        display.alias("display"),
        casefold(display).alias("normalized"),
        F.col("s.required").alias("required"),
    ).where(F.col("display").isNotNull() & (F.col("display") != ""))


def upsert_skills(skills: DataFrame, records: DataFrame) -> DataFrame:
    """Extend the dictionary with names first seen in the feed.

    The display form of a new name is its spelling on the lowest line id, at the
    earliest list position.  Existing rows never change.
    """
    entries = feed_skill_entries(records)
    first = entries.groupBy("normalized").agg(
        F.min_by("display", F.struct("line_id", "pos")).alias("display_name")
    )
    new = first.join(skills.select("normalized"), "normalized", "left_anti")
    return skills.select("skill_id", "normalized", "display_name").unionByName(
        new.select(stable_id(F.col("normalized"), namespace="skill").alias("skill_id"), "normalized", "display_name")
    )


def link_job_skills(links: DataFrame, records: DataFrame, jobs_after: DataFrame, skills_after: DataFrame) -> DataFrame:
    """Insert links from each external id's winning line; old links never change.

    ``required`` is the listed flag (NULL as false) and ``weight`` is
    ``max(0.1, 1 - 0.05 i)`` for list index ``i``; a skill repeated within the
    line keeps its first occurrence.
    """
    win = winning_lines(records).select("line_id", "external_id", "skills")
    entries = feed_skill_entries(win.withColumn("reject_reason", F.lit(None).cast("string")))
    first = entries.groupBy("external_id", "normalized").agg(
        F.min_by(F.struct("pos", "required"), F.col("pos")).alias("f")
    )
    job_ids = jobs_after.where(F.col("external_id").isNotNull()).select("external_id", "job_id")
    new = (
        first.join(job_ids, "external_id")
        .join(skills_after.select("normalized", "skill_id"), "normalized")
        .select(
            "job_id",
            "skill_id",
            F.col("f.required").alias("required"),
            F.greatest(F.lit(0.1), F.lit(1.0) - F.lit(0.05) * F.col("f.pos")).alias("weight"),
        )
    )
    old = links.select("job_id", "skill_id", "required", "weight")
    return old.unionByName(new.join(old.select("job_id", "skill_id"), ["job_id", "skill_id"], "left_anti"))


def catalog_dedup(jobs: DataFrame) -> DataFrame:
    """Reposts: active jobs sharing title, company (trimmed, casefolded), location and description.

    The canonical job of a group is the earliest posted (NULL last), then the
    smallest id.  Grouping uses a SHA-256 digest of the tuple so the shuffle
    carries 32 bytes per job instead of the description.
    """
    def part(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(c).cast("string"), F.lit(":"), c))

    key = F.sha2(
        F.concat(
            part(casefold(F.trim(F.col("title")))),
            part(casefold(F.trim(F.col("company_name")))),
            part(F.col("location")),
            part(F.col("description")),
        ),
        256,
    )
    active = jobs.where(F.col("is_active")).select("job_id", "posted_at", key.alias("dup_key"))
    groups = (
        active.groupBy("dup_key")
        .agg(
            F.count("*").alias("group_size"),
            F.min_by("job_id", F.struct(F.col("posted_at").isNull(), F.col("posted_at"), F.col("job_id"))).alias(
                "canonical_job_id"
            ),
        )
        .where(F.col("group_size") >= 2)
    )
    return active.join(groups, "dup_key").select(
        "job_id",
        "canonical_job_id",
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("job_id") != F.col("canonical_job_id")).alias("is_duplicate"),
    )


def expire_jobs(jobs: DataFrame, as_of) -> DataFrame:
    """Deactivate active jobs whose ``expires_at`` is at or before ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    due = F.col("is_active") & F.col("expires_at").isNotNull() & (F.col("expires_at") <= t)
    return jobs.select(
        *[
            F.when(due, F.lit(False)).otherwise(F.col("is_active")).alias(c) if c == "is_active"
            else F.when(due, t).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
            else F.col(c)
            for c in JOB_COLUMNS
        ]
    )


def filter_jobs(jobs: DataFrame, location: str | None = None, remote_mode: str | None = None,
                posted_after=None) -> DataFrame:
    """Active jobs passing every given filter; a NULL job column fails its filter.

    ``location`` is matched case-insensitively anywhere in the job's location,
    with ``%`` and ``_`` acting as wildcards.
    """
    cond = F.col("is_active")
    if location is not None:
        cond = cond & F.col("location").ilike("%" + location.strip() + "%")
    if remote_mode is not None:
        cond = cond & (F.col("remote_mode") == F.lit(remote_mode))
    if posted_after is not None:
        cond = cond & (F.col("posted_at") >= F.lit(posted_after).cast("timestamp"))
    return jobs.where(F.coalesce(cond, F.lit(False))).select("job_id", "title", "location", "remote_mode", "posted_at")


DETAIL_COLUMNS = [
    "title", "company_name", "description", "location", "remote_mode", "seniority", "employment_type",
    "salary_min", "salary_max", "salary_currency", "source_url", "posted_at",
]


def lookup_jobs(jobs: DataFrame, ids: DataFrame) -> DataFrame:
    """Details for each requested id; unknown and inactive jobs are ``found = false``."""
    active = jobs.where(F.col("is_active")).select("job_id", *DETAIL_COLUMNS, F.lit(True).alias("found"))
    return ids.select("job_id").distinct().join(active, "job_id", "left").select(
        "job_id", F.coalesce("found", F.lit(False)).alias("found"), *DETAIL_COLUMNS
    )


def page_order() -> list[Column]:
    return [F.desc_nulls_last("posted_at"), F.desc("created_at"), F.asc("job_id")]


def page_jobs(jobs: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One page of active jobs, newest first, with the unpaged total.

    The page is a top-N with an offset, so only ``page * size`` rows per task
    survive the sort; the total is a separate count.
    """
    if not 1 <= size <= 100 or page < 1:
        raise ValueError("page must be >= 1 and size within 1..100")
    active = jobs.where(F.col("is_active"))
    total = active.count()
    start = (page - 1) * size
    rows = active.orderBy(*page_order()).offset(start).limit(size)
    w = Window.orderBy(*page_order())
    return rows.select(
        (F.row_number().over(w) + F.lit(start)).cast("int").alias("list_position"),
        "job_id", "title", "company_name", "posted_at",
        F.lit(total).cast("long").alias("total"),
    )
