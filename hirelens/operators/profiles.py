"""Profile patches: validation, user creation, scalar upserts and list replacement.

Patches apply in ``(received_at, patch_id)`` order.  "Last value wins" is a
``max_by`` over that order, which aggregates map-side, so a user with many
patches never needs its patches gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import casefold, collapse_whitespace
from hirelens.operators.catalog import stable_id
from hirelens.schemas import PROFILE_SCALARS

PREFERENCES = ["onsite", "hybrid", "remote", "any"]
MAX_ROLES, MAX_SKILLS = 10, 50
MAX_YEARS, MAX_SALARY = 80, 10_000_000
MAX_TEXT = 160


def _norm_list(c: Column) -> Column:
    return F.transform(c, lambda v: collapse_whitespace(v))


def _has_blank(c: Column) -> Column:
    return F.coalesce(F.exists(c, lambda v: F.coalesce(v, F.lit("")) == ""), F.lit(False))


def _has_duplicate(c: Column) -> Column:
    return F.coalesce(F.size(F.array_distinct(F.transform(c, lambda v: casefold(v)))) < F.size(c), F.lit(False))


def validate_profile_patches(patches: DataFrame) -> DataFrame:
    """One row per distinct patch with normalized lists and the first failing rule.

    Returns every patch column (lists normalized) plus ``reject_reason``.
    """
    distinct = patches.dropDuplicates(["patch_id"])
    roles, skills = _norm_list(F.col("target_roles")), _norm_list(F.col("skills"))
    n = distinct.select(
        *[c for c in distinct.columns if c not in {"target_roles", "skills"}],
        roles.alias("target_roles"),
        skills.alias("skills"),
    )
    r, s = F.col("target_roles"), F.col("skills")

    def out_of(c, lo, hi):
        return c.isNotNull() & ~c.between(lo, hi)

    reason = (
        F.when(F.coalesce(F.size("unknown_fields"), F.lit(0)) > 0, F.lit("unknown_field"))
        .when(_has_blank(r) | _has_blank(s), F.lit("blank_value"))
        .when(_has_duplicate(r) | _has_duplicate(s), F.lit("duplicate_value"))
        .when(F.coalesce(F.size(r) > MAX_ROLES, F.lit(False)), F.lit("too_many_roles"))
        .when(F.coalesce(F.size(s) > MAX_SKILLS, F.lit(False)), F.lit("too_many_skills"))
        .when(out_of(F.col("years_experience"), 0, MAX_YEARS), F.lit("years_out_of_range"))
        .when(out_of(F.col("minimum_salary"), 0, MAX_SALARY), F.lit("salary_out_of_range"))
        .when(out_of(F.length("salary_currency"), 3, 8), F.lit("bad_currency"))
        .when(F.length("current_title") > MAX_TEXT, F.lit("title_too_long"))
        .when(F.length("location") > MAX_TEXT, F.lit("location_too_long"))
        .when(F.col("remote_preference").isNotNull() & ~F.col("remote_preference").isin(PREFERENCES),
              F.lit("bad_preference"))
    )
    return n.withColumn("reject_reason", reason)


def valid_patches(patches: DataFrame) -> DataFrame:
    return validate_profile_patches(patches).where(F.col("reject_reason").isNull())


def ensure_users(users: DataFrame, user_ids: DataFrame, now) -> DataFrame:
    """Existing users plus one new row per unseen id, with ``auth_provider_id = local|<id>``."""
    new = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct().join(
        users.select("user_id"), "user_id", "left_anti"
    )
    t = F.lit(now).cast("timestamp")
    return users.select("user_id", "auth_provider_id", "email", "created_at", "updated_at").unionByName(
        new.select(
            "user_id",
            F.concat(F.lit("local|"), F.col("user_id").cast("string")).alias("auth_provider_id"),
            F.lit(None).cast("string").alias("email"),
            t.alias("created_at"),
            t.alias("updated_at"),
        )
    )


def _order() -> Column:
    return F.struct("received_at", "patch_id")


def _last_sent(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), _order())).alias(c)


def patch_profiles(profiles: DataFrame, valid: DataFrame, now) -> DataFrame:
    """Partial upsert: each scalar takes the last non-NULL value sent, else the stored one."""
    t = F.lit(now).cast("timestamp")
    latest = valid.groupBy("user_id").agg(*[_last_sent(c) for c in PROFILE_SCALARS]).select(
        "user_id", *[F.col(c).alias(f"p_{c}") for c in PROFILE_SCALARS], F.lit(True).alias("patched")
    )
    stored = profiles.select("user_id", *PROFILE_SCALARS, "created_at", "updated_at")
    merged = stored.join(latest, "user_id", "full_outer")
    return merged.select(
        "user_id",
        *[F.coalesce(F.col(f"p_{c}"), F.col(c)).alias(c) for c in PROFILE_SCALARS],
        F.coalesce(F.col("created_at"), t).alias("created_at"),
        F.when(F.col("patched").isNotNull(), t).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def last_lists(valid: DataFrame, col: str) -> DataFrame:
    """``user_id, <col>``: the last non-NULL list each user sent."""
    return valid.where(F.col(col).isNotNull()).groupBy("user_id").agg(
        F.max_by(F.col(col), _order()).alias(col)
    )


def replace_roles(roles: DataFrame, valid: DataFrame) -> DataFrame:
    """New target-role table: replaced lists for users who sent one, others unchanged.

    A replaced role keeps its ``role_id`` when the same (user, name) existed.
    """
    sent = last_lists(valid, "target_roles")
    kept = roles.join(sent.select("user_id"), "user_id", "left_anti").select(
        "role_id", "user_id", "role_name", "priority"
    )
    fresh = sent.select("user_id", F.posexplode("target_roles").alias("priority", "role_name"))
    old_ids = roles.select("user_id", "role_name", F.col("role_id").alias("old_id"))
    fresh = fresh.join(old_ids, ["user_id", "role_name"], "left").select(
        F.coalesce("old_id", stable_id(F.col("user_id"), F.col("role_name"), namespace="role")).alias("role_id"),
        "user_id",
        "role_name",
        F.col("priority").cast("int").alias("priority"),
    )
    return kept.unionByName(fresh)


def sent_skill_names(valid: DataFrame) -> DataFrame:
    """``user_id, display, normalized`` for every skill in each user's last sent list."""
    sent = last_lists(valid, "skills")
    return sent.select("user_id", F.explode_outer("skills").alias("display")).select(
        "user_id", "display", casefold(F.col("display")).alias("normalized")
    )


def extend_skills_from_names(skills: DataFrame, names: DataFrame) -> DataFrame:
    """Add unknown normalized names to the dictionary (first display spelling by name order)."""
    new = (
        names.where(F.col("normalized").isNotNull())
        .groupBy("normalized")
        .agg(F.min("display").alias("display_name"))
        .join(skills.select("normalized"), "normalized", "left_anti")
    )
    return skills.select("skill_id", "normalized", "display_name").unionByName(
        new.select(stable_id(F.col("normalized"), namespace="skill").alias("skill_id"), "normalized", "display_name")
    )


def replace_skill_links(links: DataFrame, valid: DataFrame, skills_after: DataFrame) -> DataFrame:
    """New candidate-skill table: last sent list per user, matched by casefolded name."""
    names = sent_skill_names(valid)
    sent_users = names.select("user_id").distinct()
    kept = links.join(sent_users, "user_id", "left_anti").select("user_id", "skill_id", "proficiency", "years_used")
    fresh = (
        names.where(F.col("normalized").isNotNull())
        .join(skills_after.select("normalized", "skill_id"), "normalized")
        .select("user_id", "skill_id")
        .distinct()
        .join(links.select("user_id", "skill_id", "proficiency", "years_used"), ["user_id", "skill_id"], "left")
    )
    return kept.unionByName(fresh.select("user_id", "skill_id", "proficiency", "years_used"))
