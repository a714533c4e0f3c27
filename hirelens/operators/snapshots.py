"""Per-user and per-job snapshots: the entity rows that retrieval and features read.

Each snapshot is one aggregation per entity followed by left joins on the
entity key, so Spark hash-partitions every input once on that key and the
joins reuse the partitioning (no extra exchange between them).  Per-entity
lists are small by construction (a profile holds at most 10 roles and 50
skills; a posting a handful of skills).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _or_empty(c):
    return F.coalesce(c, F.array().cast("array<string>"))


def ordered_roles(roles: DataFrame) -> DataFrame:
    """``user_id, target_roles, role_count``: names ordered by (priority, role_name)."""
    return roles.groupBy("user_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("priority", "role_name"))),
            lambda s: s["role_name"],
        ).alias("target_roles"),
        F.count("role_name").cast("int").alias("role_count"),
    )


def user_skill_sets(links: DataFrame, skills: DataFrame) -> DataFrame:
    """``user_id, skills``: sorted distinct normalized names of linked, known skills."""
    known = links.select("user_id", "skill_id").join(
        skills.select("skill_id", "normalized"), "skill_id"
    )
    return known.groupBy("user_id").agg(
        F.array_sort(F.collect_set("normalized")).alias("skills")
    )


def candidate_snapshots(
    users: DataFrame,
    profiles: DataFrame,
    roles: DataFrame,
    links: DataFrame,
    skills: DataFrame,
) -> DataFrame:
    """One row per user: roles in priority order, normalized skill set, profile fields.

    ``years_experience`` stays NULL when unknown; features turn it into 0.
    """
    prof = profiles.select(
        "user_id", "current_title", "years_experience", "location", "remote_preference"
    )
    return (
        users.select("user_id")
        .join(prof, "user_id", "left")
        .join(ordered_roles(roles).drop("role_count"), "user_id", "left")
        .join(user_skill_sets(links, skills), "user_id", "left")
        .select(
            "user_id",
            "current_title",
            _or_empty(F.col("target_roles")).alias("target_roles"),
            _or_empty(F.col("skills")).alias("skills"),
            "years_experience",
            "location",
            "remote_preference",
        )
    )


def eligible_candidates(
    users: DataFrame, roles: DataFrame, links: DataFrame, skills: DataFrame
) -> DataFrame:
    """Users with at least one target role or one linked known skill."""
    role_counts = roles.groupBy("user_id").agg(F.count("*").cast("int").alias("role_count"))
    skill_counts = (
        links.select("user_id", "skill_id")
        .join(skills.select("skill_id", "normalized"), "skill_id")
        .groupBy("user_id")
        .agg(F.countDistinct("normalized").cast("int").alias("skill_count"))
    )
    out = (
        users.select("user_id")
        .join(role_counts, "user_id", "left")
        .join(skill_counts, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("role_count", F.lit(0)).alias("role_count"),
            F.coalesce("skill_count", F.lit(0)).alias("skill_count"),
        )
    )
    return out.where((F.col("role_count") > 0) | (F.col("skill_count") > 0))


def profile_view(
    users: DataFrame,
    profiles: DataFrame,
    roles: DataFrame,
    links: DataFrame,
    skills: DataFrame,
) -> DataFrame:
    """Readable profile per user: ordered roles and skill display names.

    Display names sort in code-point order (``PyTorch`` before ``Python``), which
    is Spark's binary string order.
    """
    display = (
        links.select("user_id", "skill_id")
        .join(skills.select("skill_id", "display_name"), "skill_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("display_name")).alias("skill_names"))
    )
    prof = profiles.select(
        "user_id",
        "current_title",
        "years_experience",
        "location",
        "remote_preference",
        "minimum_salary",
        "salary_currency",
    )
    return (
        users.select("user_id")
        .join(prof, "user_id", "left")
        .join(ordered_roles(roles).drop("role_count"), "user_id", "left")
        .join(display, "user_id", "left")
        .select(
            "user_id",
            "current_title",
            "years_experience",
            "location",
            "remote_preference",
            "minimum_salary",
            "salary_currency",
            _or_empty(F.col("target_roles")).alias("target_roles"),
            _or_empty(F.col("skill_names")).alias("skills"),
        )
    )


def job_snapshots(jobs: DataFrame, links: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per job, inactive included, with its skill set and required-skill set."""
    linked = (
        links.select("job_id", "skill_id", "required")
        .join(skills.select("skill_id", "normalized"), "skill_id")
        .groupBy("job_id")
        .agg(
            F.array_sort(F.collect_set("normalized")).alias("skills"),
            F.array_sort(
                F.collect_set(F.when(F.col("required"), F.col("normalized")))
            ).alias("required_skills"),
        )
    )
    return jobs.select(
        "job_id",
        "title",
        "company_name",
        "description",
        "location",
        "remote_mode",
        "seniority",
        "posted_at",
        "created_at",
        "is_active",
    ).join(linked, "job_id", "left").select(
        "job_id",
        "title",
        "company_name",
        "description",
        "location",
        "remote_mode",
        "seniority",
        "posted_at",
        "created_at",
        "is_active",
        _or_empty(F.col("skills")).alias("skills"),
        _or_empty(F.col("required_skills")).alias("required_skills"),
    )
