"""Declared schemas of the service tables and of the ranking feature vector.

Every table is read with its schema spelled out, so a scan never infers types
and a drifted file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SKILL = T.StructType(
    [T.StructField("name", S, True), T.StructField("required", B, True)]
)

RANKER_NODE = _schema(
    ("tree", I), ("position", I), ("split_feature", I), ("threshold", D), ("leaf_value", D)
)

JOB_RECORD_FIELDS = [
    ("external_id", S),
    ("title", S),
    ("company_name", S),
    ("description", S),
    ("location", S),
    ("remote_mode", S),
    ("seniority", S),
    ("employment_type", S),
    ("salary_min", I),
    ("salary_max", I),
    ("salary_currency", S),
    ("source", S),
    ("source_url", S),
]
JOB_RECORD_COLUMNS = [n for n, _ in JOB_RECORD_FIELDS]

TABLES: dict[str, T.StructType] = {
    "skills": _schema(("skill_id", L), ("normalized", S), ("display_name", S)),
    "jobs": _schema(
        ("job_id", L),
        *JOB_RECORD_FIELDS,
        ("posted_at", TS),
        ("expires_at", TS),
        ("is_active", B),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "job_skills": _schema(
        ("job_id", L), ("skill_id", L), ("required", B), ("weight", D)
    ),
    "job_feed": _schema(
        ("line_id", L),
        ("fetched_at", TS),
        *JOB_RECORD_FIELDS,
        ("posted_at", S),
        ("skills", T.ArrayType(FEED_SKILL, True)),
    ),
    "users": _schema(
        ("user_id", L),
        ("auth_provider_id", S),
        ("email", S),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "candidate_profiles": _schema(
        ("user_id", L),
        ("current_title", S),
        ("years_experience", D),
        ("location", S),
        ("remote_preference", S),
        ("minimum_salary", I),
        ("salary_currency", S),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "candidate_target_roles": _schema(
        ("role_id", L), ("user_id", L), ("role_name", S), ("priority", I)
    ),
    "candidate_skills": _schema(
        ("user_id", L), ("skill_id", L), ("proficiency", I), ("years_used", D)
    ),
    "profile_patches": _schema(
        ("patch_id", L),
        ("received_at", TS),
        ("user_id", L),
        ("current_title", S),
        ("target_roles", T.ArrayType(S, True)),
        ("skills", T.ArrayType(S, True)),
        ("years_experience", D),
        ("location", S),
        ("remote_preference", S),
        ("minimum_salary", I),
        ("salary_currency", S),
        ("unknown_fields", T.ArrayType(S, True)),
    ),
    "recommendation_requests": _schema(
        ("request_id", L),
        ("user_id", L),
        ("model_version", S),
        ("retrieval_version", S),
        ("candidate_count", I),
        ("returned_count", I),
        ("latency_ms", I),
        ("fallback_used", B),
        ("created_at", TS),
    ),
    "recommendation_items": _schema(
        ("request_id", L),
        ("job_id", L),
        ("position", I),
        ("retrieval_score", D),
        ("ranking_score", D),
    ),
    "interactions": _schema(
        ("interaction_id", L),
        ("user_id", L),
        ("job_id", L),
        ("event_type", S),
        ("recommendation_request_id", L),
        ("model_version", S),
        ("created_at", TS),
        ("received_at", TS),
    ),
    "model_versions": _schema(
        ("model_id", L),
        ("version", S),
        ("model_type", S),
        ("status", S),
        ("artifact_path", S),
        ("metrics_json", S),
        ("created_at", TS),
        ("activated_at", TS),
    ),
    "ranker_artifacts": _schema(
        ("artifact_id", L),
        ("version", S),
        ("schema_version", S),
        ("feature_names", T.ArrayType(S, True)),
        ("nodes", T.ArrayType(RANKER_NODE, True)),
        ("created_at", TS),
    ),
    "encoder_tokens": _schema(
        ("token_id", L), ("token", S), ("vector", T.ArrayType(T.FloatType(), True))
    ),
    "evaluation_cases": _schema(
        ("case_id", L),
        ("target_roles", T.ArrayType(S, True)),
        ("skills", T.ArrayType(S, True)),
        ("years_experience", D),
        ("location", S),
        ("remote_preference", S),
        ("relevant_external_ids", T.ArrayType(S, True)),
    ),
}

PROFILE_SCALARS = [
    "current_title",
    "years_experience",
    "location",
    "remote_preference",
    "minimum_salary",
    "salary_currency",
]

EVENT_TYPES = ["impression", "click", "save", "dismiss", "apply"]
POSITIVE_EVENTS = ["save", "apply"]

FEATURE_SCHEMA_VERSION = "features-v001"
CONTENT_MODEL_VERSION = "content-v001"
RETRIEVAL_VERSION = "retrieval-v001"
EVALUATION_VERSION = "evaluation-v001"

# The ranking feature vector, in schema order.
FEATURE_NAMES = [
    "user_years_experience",
    "user_skill_count",
    "user_target_role_count",
    "user_interaction_count_7d",
    "user_interaction_count_30d",
    "user_click_rate_30d",
    "user_save_rate_30d",
    "user_apply_rate_30d",
    "job_age_days",
    "job_skill_count",
    "job_required_skill_count",
    "job_impression_count_30d",
    "job_click_count_30d",
    "job_save_count_30d",
    "job_apply_count_30d",
    "job_popularity_30d",
    "skill_overlap_count",
    "skill_overlap_ratio",
    "required_skill_match_ratio",
    "missing_required_skill_count",
    "candidate_job_title_overlap",
    "target_role_exact_match",
    "same_location",
    "remote_compatible",
    "retrieval_score",
    "retrieval_position",
]
