"""Profile jobs over a table folder: patches, users, snapshots and views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import profiles, snapshots
from hirelens.session import scratch_dir
from hirelens.sources.tables import Tables

# Default time at which a patch batch is applied: after the sample patches arrived.
DEFAULT_NOW = "2026-04-07 00:00:00"


@dataclass
class PatchResult:
    users: DataFrame
    profiles: DataFrame
    roles: DataFrame
    skills: DataFrame
    links: DataFrame
    rejects: DataFrame

    def view(self) -> DataFrame:
        return snapshots.profile_view(self.users, self.profiles, self.roles, self.links, self.skills)


def apply_patch_batch(patches: DataFrame, users: DataFrame, stored_profiles: DataFrame, roles: DataFrame,
                      links: DataFrame, skills: DataFrame, now) -> PatchResult:
    """All tables after applying one batch of patches."""
    checked = profiles.validate_profile_patches(patches)
    valid = checked.where(F.col("reject_reason").isNull())
    new_users = profiles.ensure_users(users, valid.select("user_id"), now)
    new_profiles = profiles.patch_profiles(stored_profiles, valid, now)
    new_roles = profiles.replace_roles(roles, valid)
    new_skills = profiles.extend_skills_from_names(skills, profiles.sent_skill_names(valid))
    new_links = profiles.replace_skill_links(links, valid, new_skills)
    rejects = checked.where(F.col("reject_reason").isNotNull())
    return PatchResult(new_users, new_profiles, new_roles, new_skills, new_links, rejects)


def _write_lists(r: PatchResult, out_dir: str) -> None:
    r.roles.write.mode("overwrite").parquet(f"{out_dir}/candidate_target_roles.parquet")
    r.skills.write.mode("overwrite").parquet(f"{out_dir}/skills.parquet")
    r.links.write.mode("overwrite").parquet(f"{out_dir}/candidate_skills.parquet")


def write_patch_result(r: PatchResult, out_dir: str) -> None:
    r.users.write.mode("overwrite").parquet(f"{out_dir}/users.parquet")
    r.profiles.write.mode("overwrite").parquet(f"{out_dir}/candidate_profiles.parquet")
    _write_lists(r, out_dir)
    r.rejects.write.mode("overwrite").parquet(f"{out_dir}/profile_patch_rejects.parquet")


def _apply(spark: SparkSession, path: str, now) -> PatchResult:
    t = Tables(spark, path)
    return apply_patch_batch(t.profile_patches, t.users, t.candidate_profiles, t.candidate_target_roles,
                             t.candidate_skills, t.skills, now)


def apply_profile_patches(spark: SparkSession, path: str, now: str = DEFAULT_NOW, out_dir: str | None = None) -> DataFrame:
    """Apply the patch table; returns the resulting profile view.

    The five profile tables and the rejected patches are written to ``out_dir``, or a new folder
    under the checkpoint folder. Applying the same patches to that result changes nothing.
    """
    out_dir = out_dir or scratch_dir(spark, "profiles")
    write_patch_result(_apply(spark, path, now), out_dir)
    return profile_view(spark, out_dir)


def validate_profile_patches(spark: SparkSession, path: str) -> DataFrame:
    return profiles.validate_profile_patches(Tables(spark, path).profile_patches).select(
        "patch_id", "user_id", "target_roles", "skills", "reject_reason"
    )


def ensure_users(spark: SparkSession, path: str, now: str = DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, path)
    ids = t.profile_patches.select("user_id").unionByName(t.recommendation_requests.select("user_id"))
    return profiles.ensure_users(t.users, ids, now)


def patch_profiles(spark: SparkSession, path: str, now: str = DEFAULT_NOW) -> DataFrame:
    t = Tables(spark, path)
    return profiles.patch_profiles(t.candidate_profiles, profiles.valid_patches(t.profile_patches), now)


def replace_profile_lists(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Target roles after the last role list of each user's valid patches; skill lists follow the same rule.

    Roles, skill links and the skill dictionary with names it didn't know go to ``out_dir``, or a
    new folder under the checkpoint folder.
    """
    r = _apply(spark, path, DEFAULT_NOW)
    out_dir = out_dir or scratch_dir(spark, "profile-lists")
    _write_lists(r, out_dir)
    return spark.read.parquet(f"{out_dir}/candidate_target_roles.parquet")


def profile_view(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return snapshots.profile_view(t.users, t.candidate_profiles, t.candidate_target_roles, t.candidate_skills, t.skills)


def candidate_snapshots(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return snapshots.candidate_snapshots(t.users, t.candidate_profiles, t.candidate_target_roles,
                                         t.candidate_skills, t.skills)


def job_snapshots(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return snapshots.job_snapshots(t.jobs, t.job_skills, t.skills)


def eligible_candidates(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return snapshots.eligible_candidates(t.users, t.candidate_target_roles, t.candidate_skills, t.skills)


# -- reference SQL ------------------------------------------------------------
# DuckDB statements over the service tables registered as views under their
# names; each states what the query of the same name returns with its default
# parameters, and the tests compare the two.

ELIGIBLE_CANDIDATES_SQL = """
WITH roles AS (SELECT user_id, count(*) AS role_count FROM candidate_target_roles GROUP BY user_id),
sk AS (
    SELECT cs.user_id, count(DISTINCT s.normalized) AS skill_count
    FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id GROUP BY cs.user_id
)
SELECT u.user_id, CAST(coalesce(r.role_count, 0) AS INTEGER) AS role_count,
       CAST(coalesce(sk.skill_count, 0) AS INTEGER) AS skill_count
FROM users u LEFT JOIN roles r ON r.user_id = u.user_id LEFT JOIN sk ON sk.user_id = u.user_id
WHERE coalesce(r.role_count, 0) + coalesce(sk.skill_count, 0) > 0
"""

ENSURE_USERS_SQL = """
SELECT user_id, auth_provider_id, email, created_at::TIMESTAMP AS created_at, updated_at::TIMESTAMP AS updated_at
FROM users
UNION ALL
SELECT user_id, 'local|' || CAST(user_id AS VARCHAR), NULL, TIMESTAMP '2026-04-07 00:00:00',
       TIMESTAMP '2026-04-07 00:00:00'
FROM (SELECT user_id FROM profile_patches UNION SELECT user_id FROM recommendation_requests) ids
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
"""

PROFILE_VIEW_SQL = """
WITH roles AS (
    SELECT user_id, list(role_name ORDER BY priority, role_name) AS target_roles
    FROM candidate_target_roles GROUP BY user_id
),
sk AS (
    SELECT cs.user_id, list(s.display_name ORDER BY s.display_name) AS skills
    FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id GROUP BY cs.user_id
)
SELECT u.user_id, p.current_title, p.years_experience, p.location, p.remote_preference, p.minimum_salary,
       p.salary_currency, coalesce(r.target_roles, []) AS target_roles, coalesce(sk.skills, []) AS skills
FROM users u
LEFT JOIN candidate_profiles p ON p.user_id = u.user_id
LEFT JOIN roles r ON r.user_id = u.user_id
LEFT JOIN sk ON sk.user_id = u.user_id
"""

CANDIDATE_SNAPSHOTS_SQL = """
WITH roles AS (
    SELECT user_id, list(role_name ORDER BY priority, role_name) AS target_roles
    FROM candidate_target_roles GROUP BY user_id
),
sk AS (
    SELECT cs.user_id, list_sort(list_distinct(list(s.normalized))) AS skills
    FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id GROUP BY cs.user_id
)
SELECT u.user_id, p.current_title, coalesce(r.target_roles, []) AS target_roles, coalesce(sk.skills, []) AS skills,
       p.years_experience, p.location, p.remote_preference
FROM users u
LEFT JOIN candidate_profiles p ON p.user_id = u.user_id
LEFT JOIN roles r ON r.user_id = u.user_id
LEFT JOIN sk ON sk.user_id = u.user_id
"""

JOB_SNAPSHOTS_SQL = """
WITH sk AS (
    SELECT js.job_id, list_sort(list_distinct(list(s.normalized))) AS skills,
           list_sort(list_distinct(list(s.normalized) FILTER (WHERE js.required))) AS required_skills
    FROM job_skills js JOIN skills s ON s.skill_id = js.skill_id GROUP BY js.job_id
)
SELECT j.job_id, j.title, j.company_name, j.description, j.location, j.remote_mode, j.seniority,
       j.posted_at::TIMESTAMP AS posted_at, j.created_at::TIMESTAMP AS created_at, j.is_active,
       coalesce(sk.skills, []) AS skills, coalesce(sk.required_skills, []) AS required_skills
FROM jobs j LEFT JOIN sk ON sk.job_id = j.job_id
"""

# Patches with list values normalized and the first failing rule (NULL when valid).
CHECKED_PATCHES_CTE = """
distinct_patches AS (SELECT DISTINCT ON (patch_id) * FROM profile_patches ORDER BY patch_id),
normalized AS (
    SELECT * EXCLUDE (target_roles, skills),
           list_transform(target_roles, lambda v: trim(regexp_replace(v, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')))
               AS target_roles,
           list_transform(skills, lambda v: trim(regexp_replace(v, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))) AS skills
    FROM distinct_patches
),
checked AS (
    SELECT *,
        CASE WHEN coalesce(len(unknown_fields), 0) > 0 THEN 'unknown_field'
             WHEN coalesce(len(list_filter(target_roles, lambda v: coalesce(v, '') = '')), 0) > 0
                  OR coalesce(len(list_filter(skills, lambda v: coalesce(v, '') = '')), 0) > 0 THEN 'blank_value'
             WHEN coalesce(len(list_distinct(list_transform(target_roles, lambda v: replace(lower(v), 'ß', 'ss'))))
                           < len(target_roles), false)
                  OR coalesce(len(list_distinct(list_transform(skills, lambda v: replace(lower(v), 'ß', 'ss'))))
                              < len(skills), false) THEN 'duplicate_value'
             WHEN coalesce(len(target_roles) > 10, false) THEN 'too_many_roles'
             WHEN coalesce(len(skills) > 50, false) THEN 'too_many_skills'
             WHEN years_experience IS NOT NULL AND NOT (years_experience BETWEEN 0 AND 80) THEN 'years_out_of_range'
             WHEN minimum_salary IS NOT NULL AND NOT (minimum_salary BETWEEN 0 AND 10000000)
                  THEN 'salary_out_of_range'
             WHEN salary_currency IS NOT NULL AND NOT (length(salary_currency) BETWEEN 3 AND 8) THEN 'bad_currency'
             WHEN length(current_title) > 160 THEN 'title_too_long'
             WHEN length(location) > 160 THEN 'location_too_long'
             WHEN remote_preference IS NOT NULL AND remote_preference NOT IN ('onsite', 'hybrid', 'remote', 'any')
                  THEN 'bad_preference'
        END AS reject_reason
    FROM normalized
),
valid AS (SELECT * FROM checked WHERE reject_reason IS NULL)
"""

VALIDATE_PROFILE_PATCHES_SQL = "WITH " + CHECKED_PATCHES_CTE + """
SELECT patch_id, user_id, target_roles, skills, reject_reason FROM checked
"""

# Scalar fields after the valid patches: last non-NULL value sent, else the stored one.
PATCHED_SCALARS_CTE = """
last_sent AS (
    SELECT user_id,
           arg_max(current_title, (received_at, patch_id)) FILTER (WHERE current_title IS NOT NULL) AS current_title,
           arg_max(years_experience, (received_at, patch_id)) FILTER (WHERE years_experience IS NOT NULL)
               AS years_experience,
           arg_max(location, (received_at, patch_id)) FILTER (WHERE location IS NOT NULL) AS location,
           arg_max(remote_preference, (received_at, patch_id)) FILTER (WHERE remote_preference IS NOT NULL)
               AS remote_preference,
           arg_max(minimum_salary, (received_at, patch_id)) FILTER (WHERE minimum_salary IS NOT NULL)
               AS minimum_salary,
           arg_max(salary_currency, (received_at, patch_id)) FILTER (WHERE salary_currency IS NOT NULL)
               AS salary_currency
    FROM valid GROUP BY user_id
),
patched AS (
    SELECT coalesce(p.user_id, l.user_id) AS user_id,
           coalesce(l.current_title, p.current_title) AS current_title,
           coalesce(l.years_experience, p.years_experience) AS years_experience,
           coalesce(l.location, p.location) AS location,
           coalesce(l.remote_preference, p.remote_preference) AS remote_preference,
           coalesce(l.minimum_salary, p.minimum_salary) AS minimum_salary,
           coalesce(l.salary_currency, p.salary_currency) AS salary_currency,
           coalesce(p.created_at::TIMESTAMP, TIMESTAMP '2026-04-07 00:00:00') AS created_at,
           CASE WHEN l.user_id IS NOT NULL THEN TIMESTAMP '2026-04-07 00:00:00' ELSE p.updated_at::TIMESTAMP END
               AS updated_at
    FROM candidate_profiles p FULL OUTER JOIN last_sent l ON l.user_id = p.user_id
)
"""

PATCH_PROFILES_SQL = "WITH " + CHECKED_PATCHES_CTE + "," + PATCHED_SCALARS_CTE + """
SELECT * FROM patched
"""

APPLY_PROFILE_PATCHES_SQL = "WITH " + CHECKED_PATCHES_CTE + "," + PATCHED_SCALARS_CTE + """,
all_users AS (SELECT user_id FROM users UNION SELECT user_id FROM valid),
sent_roles AS (
    SELECT user_id, arg_max(target_roles, (received_at, patch_id)) AS roles
    FROM valid WHERE target_roles IS NOT NULL GROUP BY user_id
),
roles AS (
    SELECT user_id, list(role_name ORDER BY priority, role_name) AS target_roles FROM (
        SELECT user_id, role_name, priority FROM candidate_target_roles
        WHERE user_id NOT IN (SELECT user_id FROM sent_roles)
        UNION ALL
        SELECT user_id, unnest(roles) AS role_name, unnest(range(len(roles))) AS priority FROM sent_roles
    ) GROUP BY user_id
),
sent_skills AS (
    SELECT user_id, arg_max(skills, (received_at, patch_id)) AS skills
    FROM valid WHERE skills IS NOT NULL GROUP BY user_id
),
sent_names AS (
    SELECT user_id, display, replace(lower(display), 'ß', 'ss') AS normalized
    FROM (SELECT user_id, unnest(skills) AS display FROM sent_skills)
),
dictionary AS (
    SELECT skill_id, normalized, display_name FROM skills
    UNION ALL
    SELECT NULL, normalized, min(display) FROM sent_names
    WHERE normalized NOT IN (SELECT normalized FROM skills) GROUP BY normalized
),
user_skill_names AS (
    SELECT cs.user_id, s.display_name FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id
    WHERE cs.user_id NOT IN (SELECT user_id FROM sent_skills)
    UNION ALL
    SELECT DISTINCT n.user_id, d.display_name FROM sent_names n JOIN dictionary d ON d.normalized = n.normalized
),
skill_lists AS (
    SELECT user_id, list(display_name ORDER BY display_name) AS skills FROM user_skill_names GROUP BY user_id
)
SELECT u.user_id, p.current_title, p.years_experience, p.location, p.remote_preference, p.minimum_salary,
       p.salary_currency, coalesce(r.target_roles, []) AS target_roles, coalesce(s.skills, []) AS skills
FROM all_users u
LEFT JOIN patched p ON p.user_id = u.user_id
LEFT JOIN roles r ON r.user_id = u.user_id
LEFT JOIN skill_lists s ON s.user_id = u.user_id
"""
