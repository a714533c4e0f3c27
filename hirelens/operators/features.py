"""The 26 point-in-time ranking features, labels and training rows.

Serving and training call the same ``feature_columns`` definition on a table of
pairs ``request_id, user_id, job_id, as_of, retrieval_score, retrieval_position``.
Entity work (tokenizing titles, roles and locations, skill sets) happens once
per entity; the pair step only intersects small arrays.

Profiles, skills and jobs are read as they are now; only events respect
``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import casefold, token_set
from hirelens.functions.windows import trailing_counts
from hirelens.operators.events import valid_events
from hirelens.schemas import FEATURE_NAMES, FEATURE_SCHEMA_VERSION, POSITIVE_EVENTS

_D = "double"


def served_pairs(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Every served item with its request's user and time as ``as_of``.

    ``retrieval_position`` is the served position (training replays what was shown).
    """
    return items.join(
        requests.select("request_id", "user_id", F.col("created_at").alias("as_of")), "request_id"
    ).select(
        "request_id",
        "user_id",
        "job_id",
        "as_of",
        F.col("retrieval_score"),
        F.col("position").alias("retrieval_position"),
    )


# ---------------------------------------------------------------------------
# activity windows


def user_activity_features(cutoffs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Features 4-8 per distinct ``(user_id, as_of)`` of ``cutoffs``."""
    ev = valid_events(interactions)
    et = F.col("event_type")
    counts = trailing_counts(
        cutoffs.select("user_id", "as_of"),
        ev,
        "user_id",
        {"all": F.lit(True), "click": et == "click", "save": et == "save", "apply": et == "apply"},
        [7, 30],
    )
    denom = F.greatest(F.col("all_30d"), F.lit(1)).cast(_D)
    return counts.select(
        "user_id",
        "as_of",
        F.col("all_7d").cast(_D).alias("user_interaction_count_7d"),
        F.col("all_30d").cast(_D).alias("user_interaction_count_30d"),
        (F.col("click_30d") / denom).alias("user_click_rate_30d"),
        (F.col("save_30d") / denom).alias("user_save_rate_30d"),
        (F.col("apply_30d") / denom).alias("user_apply_rate_30d"),
    )


def job_activity_features(cutoffs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Features 12-16 per distinct ``(job_id, as_of)``, over all users' events."""
    ev = valid_events(interactions)
    et = F.col("event_type")
    counts = trailing_counts(
        cutoffs.select("job_id", "as_of"),
        ev,
        "job_id",
        {t: et == t for t in ["impression", "click", "save", "apply"]},
        [30],
    )
    return counts.select(
        "job_id",
        "as_of",
        F.col("impression_30d").cast(_D).alias("job_impression_count_30d"),
        F.col("click_30d").cast(_D).alias("job_click_count_30d"),
        F.col("save_30d").cast(_D).alias("job_save_count_30d"),
        F.col("apply_30d").cast(_D).alias("job_apply_count_30d"),
        (F.col("click_30d") + 3 * F.col("save_30d") + 5 * F.col("apply_30d"))
        .cast(_D)
        .alias("job_popularity_30d"),
    )


# ---------------------------------------------------------------------------
# entity side inputs for the pair features


def candidate_side(cand_snaps: DataFrame) -> DataFrame:
    """Per-user inputs of the match features, tokenized once per user."""
    return cand_snaps.select(
        "user_id",
        F.col("skills").alias("c_skills"),
        F.size("target_roles").cast(_D).alias("c_role_count"),
        F.transform("target_roles", lambda r: token_set(r)).alias("c_role_tokens"),
        F.transform("target_roles", lambda r: casefold(r)).alias("c_roles_cf"),
        token_set(F.col("location")).alias("c_loc_tokens"),
        F.col("location").isNull().alias("c_loc_null"),
        F.col("remote_preference").alias("c_pref"),
        F.greatest(F.coalesce(F.col("years_experience"), F.lit(0.0)), F.lit(0.0)).alias("c_years"),
    )


def job_side(job_snaps: DataFrame) -> DataFrame:
    """Per-job inputs of the match features, tokenized once per job."""
    title = F.coalesce(F.col("title"), F.lit(""))
    return job_snaps.select(
        "job_id",
        F.col("skills").alias("j_skills"),
        F.col("required_skills").alias("j_required"),
        token_set(title).alias("j_title_tokens"),
        casefold(title).alias("j_title_cf"),
        token_set(F.col("location")).alias("j_loc_tokens"),
        F.col("location").isNull().alias("j_loc_null"),
        F.col("remote_mode").alias("j_mode"),
        F.col("posted_at").alias("j_posted_at"),
        F.col("created_at").alias("j_created_at"),
    )


# ---------------------------------------------------------------------------
# pair features, as column expressions over pairs joined with both sides


def skill_match_columns() -> dict[str, Column]:
    c, j, r = F.col("c_skills"), F.col("j_skills"), F.col("j_required")
    overlap = F.size(F.array_intersect(c, j)).cast(_D)
    req_size = F.size(r)
    return {
        "skill_overlap_count": overlap,
        "skill_overlap_ratio": overlap / F.greatest(F.size(j), F.lit(1)).cast(_D),
        "required_skill_match_ratio": F.when(req_size == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(c, r)).cast(_D) / req_size.cast(_D)
        ),
        "missing_required_skill_count": F.size(F.array_except(r, c)).cast(_D),
    }


def role_match_columns() -> dict[str, Column]:
    title_tokens = F.col("j_title_tokens")
    shares = F.transform(
        F.col("c_role_tokens"),
        lambda rt: F.when(F.size(rt) == 0, F.lit(0.0)).otherwise(
            F.size(F.array_intersect(rt, title_tokens)).cast(_D) / F.size(rt).cast(_D)
        ),
    )
    return {
        "candidate_job_title_overlap": F.coalesce(F.array_max(shares), F.lit(0.0)),
        "target_role_exact_match": F.when(
            F.exists(F.col("c_roles_cf"), lambda r: F.instr(F.col("j_title_cf"), r) > 0), F.lit(1.0)
        ).otherwise(F.lit(0.0)),
    }


def preference_match_columns() -> dict[str, Column]:
    pref = F.col("c_pref")
    return {
        "same_location": F.when(
            ~F.col("c_loc_null") & ~F.col("j_loc_null") & F.arrays_overlap("c_loc_tokens", "j_loc_tokens"),
            F.lit(1.0),
        ).otherwise(F.lit(0.0)),
        "remote_compatible": F.when(
            pref.isNull() | (pref == "") | (pref == "any") | (pref == F.col("j_mode")), F.lit(1.0)
        ).otherwise(F.lit(0.0)),
    }


def context_columns() -> dict[str, Column]:
    age = (
        F.unix_micros(F.col("as_of").cast("timestamp")) - F.unix_micros(F.col("j_posted_at"))
    ).cast(_D) / F.lit(86_400_000_000.0)
    return {
        "user_years_experience": F.col("c_years").cast(_D),
        "user_skill_count": F.size("c_skills").cast(_D),
        "user_target_role_count": F.col("c_role_count"),
        "job_age_days": F.coalesce(F.greatest(age, F.lit(0.0)), F.lit(0.0)),
        "job_skill_count": F.size("j_skills").cast(_D),
        "job_required_skill_count": F.size("j_required").cast(_D),
        "retrieval_score": F.coalesce(F.col("retrieval_score").cast(_D), F.lit(0.0)),
        "retrieval_position": F.greatest(
            F.coalesce(F.col("retrieval_position").cast(_D), F.lit(0.0)), F.lit(0.0)
        ),
    }


def with_sides(pairs: DataFrame, cand_snaps: DataFrame, job_snaps: DataFrame) -> DataFrame:
    """Pairs joined with the per-user and per-job inputs.

    Users missing from the snapshot behave as empty profiles (no skills, no
    roles, NULL location and preference). The user side, which has the longer
    lists, comes last: no later join moves it, and each user's rows end up together.
    """
    jobs = pairs.join(job_side(job_snaps), "job_id", "left")
    return _without_gaps(jobs.join(candidate_side(cand_snaps), "user_id", "left"))


def _without_gaps(joined: DataFrame) -> DataFrame:
    """Pairs joined with both sides, with empty values where a user or job is unknown."""
    empty = F.array().cast("array<string>")
    empty_nested = F.array().cast("array<array<string>>")
    return joined.select(
        *[c for c in joined.columns if c not in {"c_skills", "c_role_count", "c_role_tokens", "c_roles_cf",
                                               "c_loc_tokens", "c_loc_null", "c_years", "j_skills",
                                               "j_required", "j_title_tokens", "j_title_cf",
                                               "j_loc_tokens", "j_loc_null"}],
        F.coalesce("c_skills", empty).alias("c_skills"),
        F.coalesce("c_role_count", F.lit(0.0)).alias("c_role_count"),
        F.coalesce("c_role_tokens", empty_nested).alias("c_role_tokens"),
        F.coalesce("c_roles_cf", empty).alias("c_roles_cf"),
        F.coalesce("c_loc_tokens", empty).alias("c_loc_tokens"),
        F.coalesce("c_loc_null", F.lit(True)).alias("c_loc_null"),
        F.coalesce("c_years", F.lit(0.0)).alias("c_years"),
        F.coalesce("j_skills", empty).alias("j_skills"),
        F.coalesce("j_required", empty).alias("j_required"),
        F.coalesce("j_title_tokens", empty).alias("j_title_tokens"),
        F.coalesce("j_title_cf", F.lit("")).alias("j_title_cf"),
        F.coalesce("j_loc_tokens", empty).alias("j_loc_tokens"),
        F.coalesce("j_loc_null", F.lit(True)).alias("j_loc_null"),
    )


def build_features(
    pairs: DataFrame,
    cand_snaps: DataFrame,
    job_snaps: DataFrame,
    interactions: DataFrame,
    keep: list[str] | None = None,
    moments: DataFrame | None = None,
) -> DataFrame:
    """All 26 features in schema order, plus ``schema_version``.

    ``keep`` lists extra columns to carry through, of the pairs or of ``job_side`` (``request_id``,
    ``user_id``, ``job_id`` and ``as_of`` are always kept). ``moments`` holds at least the pairs' users, jobs
    and times, where that takes less work to read again than the pairs do.
    """
    moments = pairs if moments is None else moments
    job_act = job_activity_features(moments.select("job_id", "as_of"), interactions)
    # All that depends on user and time alone is joined once for each of them, not for each pair.
    asked = moments.select("user_id", "as_of").distinct()
    users = asked.join(user_activity_features(asked, interactions), ["user_id", "as_of"], "left").join(
        candidate_side(cand_snaps), "user_id", "left"
    ).withColumnsRenamed({"user_id": "_user", "as_of": "_time"})
    jobs = pairs.join(job_act, ["job_id", "as_of"], "left").join(job_side(job_snaps), "job_id", "left")
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("as_of").eqNullSafe(F.col("_time"))
    full = _without_gaps(jobs.join(users, same, "left").drop("_user", "_time"))
    cols = {**context_columns(), **skill_match_columns(), **role_match_columns(), **preference_match_columns()}
    for name in [
        "user_interaction_count_7d",
        "user_interaction_count_30d",
        "user_click_rate_30d",
        "user_save_rate_30d",
        "user_apply_rate_30d",
        "job_impression_count_30d",
        "job_click_count_30d",
        "job_save_count_30d",
        "job_apply_count_30d",
        "job_popularity_30d",
    ]:
        cols[name] = F.coalesce(F.col(name), F.lit(0.0))
    extra = [c for c in (keep or []) if c not in {"request_id", "user_id", "job_id", "as_of"}]
    return full.select(
        "request_id",
        "user_id",
        "job_id",
        "as_of",
        *extra,
        F.lit(FEATURE_SCHEMA_VERSION).alias("schema_version"),
        *[cols[n].alias(n) for n in FEATURE_NAMES],
    )


def match_features(pairs: DataFrame, cand_snaps: DataFrame, job_snaps: DataFrame, keep: list[str]) -> DataFrame:
    """Only the event-free features (context, skill, role, preference) for the pairs."""
    base = with_sides(pairs, cand_snaps, job_snaps)
    cols = {**context_columns(), **skill_match_columns(), **role_match_columns(), **preference_match_columns()}
    return base.select(*keep, *[cols[n].alias(n) for n in FEATURE_NAMES if n in cols])


# ---------------------------------------------------------------------------
# validation, labels and training rows


class FeatureSchemaError(ValueError):
    """The feature columns do not match the declared feature schema."""


def validate_features(rows: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rows with a NULL, NaN or infinite feature: ``request_id, job_id, bad_features``.

    A wrong set of feature columns fails the whole job, naming the missing and
    extra features.
    """
    names = names or FEATURE_NAMES
    present = [c for c in rows.columns if c not in {"request_id", "user_id", "job_id", "as_of", "served_at",
                                                      "label", "schema_version", "split"}]
    missing = [n for n in names if n not in rows.columns]
    extra = [c for c in present if c not in names]
    if missing or extra:
        raise FeatureSchemaError(f"feature schema mismatch: missing={missing} extra={extra}")

    def bad(n):
        c = F.col(n).cast(_D)
        return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(n))

    flagged = rows.select("request_id", "job_id", F.array_compact(F.array(*[bad(n) for n in names])).alias("bad_features"))
    return flagged.where(F.size("bad_features") > 0)


def label_served_items(requests: DataFrame, items: DataFrame, interactions: DataFrame) -> DataFrame:
    """``request_id, job_id, label``: 1 when a save or apply on that request and job
    happened at or after the request time (no upper limit), else 0."""
    positives = (
        valid_events(interactions, POSITIVE_EVENTS)
        .where(F.col("recommendation_request_id").isNotNull())
        .groupBy(F.col("recommendation_request_id").alias("request_id"), "job_id")
        .agg(F.max("created_at").alias("last_positive_at"))
    )
    served = items.select("request_id", "job_id").join(
        requests.select("request_id", F.col("created_at").alias("served_at")), "request_id", "left"
    )
    return served.join(positives, ["request_id", "job_id"], "left").select(
        "request_id",
        "job_id",
        F.when(F.col("last_positive_at") >= F.col("served_at"), F.lit(1)).otherwise(F.lit(0)).alias("label"),
    )


def build_training_set(
    requests: DataFrame,
    items: DataFrame,
    interactions: DataFrame,
    cand_snaps: DataFrame,
    job_snaps: DataFrame,
) -> DataFrame:
    """One labelled row per served item with its 26 features at request time."""
    labels = label_served_items(requests, items, interactions)
    pairs = served_pairs(requests, items)
    labelled = pairs.join(labels, ["request_id", "job_id"])  # before the rows get wide
    return build_features(labelled, cand_snaps, job_snaps, interactions, keep=["label"], moments=pairs).select(
        "request_id",
        "user_id",
        "job_id",
        F.col("as_of").alias("served_at"),
        "label",
        "schema_version",
        *FEATURE_NAMES,
    )
