"""Audit of the service's table rules: keys, uniqueness, NOT NULL, foreign keys,
text lengths and value checks.

Parquet enforces none of these, so the audit reports every breaking row (or
every repeated key value) as one long table ``table_name, rule, columns,
row_key, detail``.  Each rule is one scan with a predicate, one aggregate on the
key, or one lookup of a child's distinct keys in the parent.  Only the keys
missing there meet the child's rows, and adaptive execution splits a key that
is hot).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Primary keys of the service tables.
PRIMARY_KEYS = {
    "users": ["user_id"],
    "candidate_profiles": ["user_id"],
    "candidate_target_roles": ["role_id"],
    "skills": ["skill_id"],
    "candidate_skills": ["user_id", "skill_id"],
    "jobs": ["job_id"],
    "job_skills": ["job_id", "skill_id"],
    "recommendation_requests": ["request_id"],
    "recommendation_items": ["request_id", "job_id"],
    "interactions": ["interaction_id"],
}

# Unique constraints other than the primary key (NULLs never collide).
UNIQUE_KEYS = {
    "users": [["auth_provider_id"]],
    "skills": [["normalized"]],
    "jobs": [["external_id"]],
    "candidate_target_roles": [["user_id", "role_name"]],
    "recommendation_items": [["request_id", "position"]],
}

# Columns declared NOT NULL, besides the key columns.
NOT_NULL = {
    "users": ["auth_provider_id", "created_at", "updated_at"],
    "candidate_profiles": ["created_at", "updated_at"],
    "candidate_target_roles": ["user_id", "role_name", "priority"],
    "skills": ["normalized", "display_name"],
    "jobs": ["title", "company_name", "description", "is_active", "created_at", "updated_at"],
    "job_skills": ["required", "weight"],
    "recommendation_requests": ["user_id", "model_version", "retrieval_version", "candidate_count",
                                "returned_count", "fallback_used", "created_at"],
    "recommendation_items": ["position"],
    "interactions": ["user_id", "job_id", "event_type", "created_at"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("candidate_profiles", "user_id", "users", "user_id"),
    ("candidate_target_roles", "user_id", "users", "user_id"),
    ("candidate_skills", "user_id", "users", "user_id"),
    ("candidate_skills", "skill_id", "skills", "skill_id"),
    ("job_skills", "job_id", "jobs", "job_id"),
    ("job_skills", "skill_id", "skills", "skill_id"),
    ("recommendation_requests", "user_id", "users", "user_id"),
    ("recommendation_items", "request_id", "recommendation_requests", "request_id"),
    ("recommendation_items", "job_id", "jobs", "job_id"),
    ("interactions", "user_id", "users", "user_id"),
    ("interactions", "job_id", "jobs", "job_id"),
    ("interactions", "recommendation_request_id", "recommendation_requests", "request_id"),
]

# Maximum text lengths of the declared VARCHAR columns.
MAX_LENGTHS = {
    "users": {"auth_provider_id": 255, "email": 320},
    "candidate_profiles": {"current_title": 160, "location": 160, "remote_preference": 20, "salary_currency": 8},
    "candidate_target_roles": {"role_name": 160},
    "skills": {"normalized": 120, "display_name": 120},
    "jobs": {"external_id": 255, "title": 240, "company_name": 240, "location": 160, "remote_mode": 20,
             "seniority": 40, "employment_type": 40, "salary_currency": 8, "source": 80, "source_url": 1000},
    "recommendation_requests": {"model_version": 80, "retrieval_version": 80},
    "interactions": {"event_type": 20, "model_version": 80},
}

# Rows whose keys one task counts. Ids compress so well that partitions sized by their bytes would hold many millions.
KEYS_PER_TASK = 500_000


@dataclass
class ValueCheck:
    table: str
    name: str
    columns: list[str]
    ok: Column = field(repr=False)


def value_checks() -> list[ValueCheck]:
    """The declared CHECK rules; a NULL column passes where the rule allows it."""
    return [
        ValueCheck("candidate_profiles", "remote_preference_in_set", ["remote_preference"],
                   F.col("remote_preference").isNull()
                   | F.col("remote_preference").isin("onsite", "hybrid", "remote", "any")),
        ValueCheck("candidate_profiles", "years_experience_not_negative", ["years_experience"],
                   F.col("years_experience").isNull() | (F.col("years_experience") >= 0)),
        ValueCheck("jobs", "remote_mode_in_set", ["remote_mode"],
                   F.col("remote_mode").isNull() | F.col("remote_mode").isin("onsite", "hybrid", "remote")),
        ValueCheck("interactions", "event_type_in_set", ["event_type"],
                   F.col("event_type").isin("impression", "click", "save", "dismiss", "apply")),
    ]


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
                               for c in cols])


def _violations(df: DataFrame, table: str, rule: str, cols: list[str], key_cols: list[str],
                detail: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(", ".join(cols)).alias("columns"),
        _key_text(key_cols).alias("row_key"),
        detail.cast("string").alias("detail"),
    )


def repeated_keys(df: DataFrame, table: str, rule: str, cols: list[str], rows: int) -> DataFrame:
    """Key values held by more than one row (rows with a NULL key part are skipped).

    ``rows`` is the table's size; it only sets the number of tasks.
    """
    present = df.select(*cols)
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    dealt = present.repartition(max(1, math.ceil(rows / KEYS_PER_TASK)), *cols)
    dup = dealt.groupBy(*cols).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    return _violations(dup, table, rule, cols, cols, F.concat(F.lit("rows="), F.col("_rows").cast("string")))


def orphans(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Rows of ``child`` whose ``column`` is set but not in ``parent_keys``.

    The child's distinct values are looked up, and only the missing ones, usually few, meet the child's rows.
    """
    missing = child.select(column).where(F.col(column).isNotNull()).distinct().join(parent_keys, column, "left_anti")
    return child.join(missing.hint("shuffle_hash"), column, "left_semi")  # so the child's rows are not sorted


def row_rule_violations(df: DataFrame, table: str) -> DataFrame:
    """NULL keys, NOT NULL, length and value-check breaks of one table, in a single scan.

    Every rule of a row is evaluated in one projection that collects the broken
    ones into an array, which is then exploded; the table is read once however
    many rules it has.
    """
    key = PRIMARY_KEYS[table]
    rules: list[tuple[str, list[str], Column, Column]] = []
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    rules.append(("primary_key_null", key, null_key, F.lit("NULL key")))
    for c in NOT_NULL.get(table, []):
        rules.append(("not_null", [c], F.col(c).isNull(), F.lit("NULL")))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        rules.append(("too_long", [c], F.coalesce(F.length(c) > n, F.lit(False)),
                      F.concat(F.lit(f"length>{n}: "), F.length(c).cast("string"))))
    for chk in value_checks():
        if chk.table == table:
            rules.append((chk.name, chk.columns, ~F.coalesce(chk.ok, F.lit(False)),
                          F.coalesce(F.col(chk.columns[0]).cast("string"), F.lit("NULL"))))
    broken = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(", ".join(cols)).alias("columns"),
                                        detail.cast("string").alias("detail")))
                  for rule, cols, cond, detail in rules]),
        lambda v: v.isNotNull(),
    )
    return (
        df.select(_key_text(key).alias("row_key"), F.explode(broken).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.rule", "v.columns", "row_key", "v.detail")
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule break over the given tables, as ``table_name, rule, columns, row_key, detail``.

    Per table: one scan for all row-level rules, one aggregate per key or
    unique constraint, and one lookup of missing parents per foreign key (reading only the
    key columns).  Tables missing from ``tables`` are skipped, together with the
    foreign keys that need them.
    """
    parts: list[DataFrame] = []
    for table, key in PRIMARY_KEYS.items():
        if table not in tables:
            continue
        df = tables[table]
        rows = df.count()
        parts.append(row_rule_violations(df, table))
        parts.append(repeated_keys(df, table, "primary_key_repeated", key, rows))
        for cols in UNIQUE_KEYS.get(table, []):
            parts.append(repeated_keys(df, table, "unique_repeated", cols, rows))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        if child in tables and parent in tables:
            broken = orphans(tables[child], ccol, tables[parent].select(F.col(pcol).alias(ccol)))
            parts.append(_violations(broken, child, "foreign_key_missing", [ccol], PRIMARY_KEYS[child],
                                     F.concat(F.lit(f"{parent}.{pcol}="), F.col(ccol).cast("string"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
