"""Feature, label and evaluation jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import evaluation, features, retrieval, scoring, snapshots
from hirelens.schemas import FEATURE_NAMES
from hirelens.sources.tables import Tables


def snapshots_of(t: Tables):
    cand = snapshots.candidate_snapshots(t.users, t.candidate_profiles, t.candidate_target_roles,
                                         t.candidate_skills, t.skills)
    jobs = snapshots.job_snapshots(t.jobs, t.job_skills, t.skills)
    return cand, jobs


def served_features(t: Tables) -> DataFrame:
    """All 26 features for every served item at its request time."""
    cand, jobs = snapshots_of(t)
    pairs = features.served_pairs(t.recommendation_requests, t.recommendation_items)
    return features.build_features(pairs, cand, jobs, t.interactions)


def served_match_features(t: Tables) -> DataFrame:
    """The event-free features for every served item (no activity windows)."""
    cand, jobs = snapshots_of(t)
    pairs = features.served_pairs(t.recommendation_requests, t.recommendation_items)
    return features.match_features(pairs, cand, jobs, keep=["request_id", "job_id"])


def training_rows(t: Tables) -> DataFrame:
    cand, jobs = snapshots_of(t)
    return features.build_training_set(t.recommendation_requests, t.recommendation_items, t.interactions, cand, jobs)


def served_rows(t: Tables) -> DataFrame:
    return evaluation.served_scored_rows(t.recommendation_requests, t.recommendation_items, t.interactions)


# -- features ---------------------------------------------------------------


def user_activity_features(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    req = t.recommendation_requests.select("request_id", "user_id", F.col("created_at").alias("as_of"))
    feats = features.user_activity_features(req, t.interactions)
    return req.join(feats, ["user_id", "as_of"], "left").select(
        "request_id", "user_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_NAMES[3:8]],
    )


def job_activity_features(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    pairs = features.served_pairs(t.recommendation_requests, t.recommendation_items)
    feats = features.job_activity_features(pairs.select("job_id", "as_of"), t.interactions)
    return pairs.join(feats, ["job_id", "as_of"], "left").select(
        "request_id", "job_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_NAMES[11:16]],
    )


def context_features(spark: SparkSession, path: str) -> DataFrame:
    names = ["user_years_experience", "user_skill_count", "user_target_role_count", "job_age_days",
             "job_skill_count", "job_required_skill_count", "retrieval_score", "retrieval_position"]
    return served_match_features(Tables(spark, path)).select("request_id", "job_id", *names)


def skill_match_features(spark: SparkSession, path: str) -> DataFrame:
    return served_match_features(Tables(spark, path)).select("request_id", "job_id", *FEATURE_NAMES[16:20])


def role_match_features(spark: SparkSession, path: str) -> DataFrame:
    return served_match_features(Tables(spark, path)).select("request_id", "job_id", *FEATURE_NAMES[20:22])


def preference_match_features(spark: SparkSession, path: str) -> DataFrame:
    return served_match_features(Tables(spark, path)).select("request_id", "job_id", *FEATURE_NAMES[22:24])


def build_features(spark: SparkSession, path: str) -> DataFrame:
    return served_features(Tables(spark, path))


def validate_features(spark: SparkSession, path: str) -> DataFrame:
    feats = served_features(Tables(spark, path)).drop("user_id", "as_of", "schema_version")
    return features.validate_features(feats)


def label_served_items(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return features.label_served_items(t.recommendation_requests, t.recommendation_items, t.interactions)


def content_score(spark: SparkSession, path: str) -> DataFrame:
    return scoring.content_score(served_match_features(Tables(spark, path)), ["request_id", "job_id"])


def match_reasons(spark: SparkSession, path: str) -> DataFrame:
    return scoring.match_reasons(served_match_features(Tables(spark, path)), ["request_id", "job_id"])


def minmax_scores(spark: SparkSession, path: str) -> DataFrame:
    items = Tables(spark, path).recommendation_items
    return scoring.minmax_scores(items).select("request_id", "job_id", "scaled")


def rank_top_n(spark: SparkSession, path: str, limit: int = 10) -> DataFrame:
    t = Tables(spark, path)
    jobs = t.jobs.select("job_id", F.coalesce("posted_at", "created_at").alias("recency"))
    rows = t.recommendation_items.join(jobs, "job_id", "left").select(
        "request_id", "job_id", F.col("ranking_score").alias("score"), "recency", "position"
    )
    top = scoring.rank_top_n(rows, "request_id", limit, tie="position", out="new_position")
    return top.select(
        "request_id", F.col("new_position").cast("int").alias("new_position"), "job_id", "score",
        scoring.shown_score(F.col("score")).alias("shown_score"),
    )


# -- served-list evaluation -------------------------------------------------


def recall_at_k(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.recall_at_k(served_rows(Tables(spark, path)))


def ndcg_at_k(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.ndcg_at_k(served_rows(Tables(spark, path)))


def mrr(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.mrr(served_rows(Tables(spark, path)))


def coverage_metrics(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.coverage_metrics(served_rows(Tables(spark, path)))


def diversity_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return evaluation.diversity_metrics(served_rows(t), t.jobs)


def segment_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    feats = served_features(t).select("request_id", "job_id", "user_interaction_count_30d", "remote_compatible")
    rows = served_rows(t).select("request_id", "job_id", "score", "label").join(feats, ["request_id", "job_id"])
    return evaluation.segment_metrics(rows)


def served_model_metrics(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.served_model_metrics(served_rows(Tables(spark, path)))


def champion_challenger(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return evaluation.champion_challenger(served_rows(t), t.recommendation_requests)


def position_click_rates(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return evaluation.position_click_rates(t.recommendation_requests, t.recommendation_items, t.interactions)


def serving_funnel_daily(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return evaluation.serving_funnel_daily(t.recommendation_requests, t.interactions)


def latency_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.latency_percentiles(Tables(spark, path).recommendation_requests)


def approx_latency_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.approx_latency_percentiles(Tables(spark, path).recommendation_requests)


def reliability_metrics(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.reliability_metrics(Tables(spark, path).recommendation_requests)


def approx_distinct_users_per_job(spark: SparkSession, path: str) -> DataFrame:
    return evaluation.approx_distinct_users_per_job(Tables(spark, path).interactions)


# -- documents and vectors --------------------------------------------------


def job_documents(spark: SparkSession, path: str) -> DataFrame:
    _, jobs = snapshots_of(Tables(spark, path))
    return retrieval.job_documents(jobs)


def candidate_documents(spark: SparkSession, path: str) -> DataFrame:
    cand, _ = snapshots_of(Tables(spark, path))
    return retrieval.candidate_documents(cand)


def hash_embed(spark: SparkSession, path: str, dim: int = 384, hash_name: str = "md5") -> DataFrame:
    _, jobs = snapshots_of(Tables(spark, path))
    return retrieval.hash_embed(retrieval.job_documents(jobs), "job_id", dim, hash_name)


def normalize_vectors(spark: SparkSession, path: str, dim: int = 384) -> DataFrame:
    _, jobs = snapshots_of(Tables(spark, path))
    raw = retrieval.raw_term_vectors(retrieval.job_documents(jobs), "job_id", dim)
    return retrieval.normalize_vectors(raw)


# -- reference SQL ------------------------------------------------------------
# DuckDB statements over the service tables registered as views under their
# names; each states what the query of the same name returns with its default
# parameters, and the tests compare the two.

# Scored served rows shared by the list metrics.
SERVED_RANKED_CTE = """
labels AS (
    SELECT i.request_id, i.job_id, i.ranking_score AS score,
           CASE WHEN p.last_at >= r.created_at THEN 1 ELSE 0 END AS label
    FROM recommendation_items i
    LEFT JOIN recommendation_requests r ON r.request_id = i.request_id
    LEFT JOIN (SELECT recommendation_request_id AS request_id, job_id, max(created_at) AS last_at
               FROM (SELECT DISTINCT ON (interaction_id) * FROM interactions
                     WHERE event_type IN ('save', 'apply')
                     ORDER BY interaction_id, received_at NULLS FIRST, user_id NULLS FIRST, job_id NULLS FIRST, event_type NULLS FIRST, recommendation_request_id NULLS FIRST, model_version NULLS FIRST, created_at NULLS FIRST)
               WHERE recommendation_request_id IS NOT NULL
               GROUP BY 1, 2) p ON p.request_id = i.request_id AND p.job_id = i.job_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, job_id) AS rnk,
              row_number() OVER (PARTITION BY request_id ORDER BY label DESC, job_id) AS ideal_rnk
    FROM labels
),
per_request AS (
    SELECT request_id, k,
           sum(label) AS positives,
           sum(CASE WHEN rnk <= k THEN label ELSE 0 END) AS hits,
           sum(CASE WHEN rnk <= k THEN (pow(2, label) - 1) / log2(rnk + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN ideal_rnk <= k THEN (pow(2, label) - 1) / log2(ideal_rnk + 1) ELSE 0 END) AS idcg,
           coalesce(1.0 / min(CASE WHEN label > 0 THEN rnk END), 0) AS rr
    FROM ranked CROSS JOIN (VALUES (5), (10), (20)) ks(k)
    GROUP BY request_id, k
)
"""

LABEL_SERVED_ITEMS_SQL = "WITH " + SERVED_RANKED_CTE + """
SELECT request_id, job_id, CAST(label AS INTEGER) AS label FROM labels
"""

RECALL_AT_K_SQL = "WITH " + SERVED_RANKED_CTE + """
SELECT CAST(k AS INTEGER) AS k,
       avg(CASE WHEN positives > 0 THEN hits / positives ELSE 0 END)::DOUBLE AS recall,
       count(*) AS requests
FROM per_request GROUP BY k
"""

NDCG_AT_K_SQL = "WITH " + SERVED_RANKED_CTE + """
SELECT CAST(k AS INTEGER) AS k,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END)::DOUBLE AS ndcg,
       count(*) AS requests
FROM per_request GROUP BY k
"""

MRR_SQL = "WITH " + SERVED_RANKED_CTE + """
SELECT avg(rr)::DOUBLE AS mrr, count(*) AS requests FROM per_request WHERE k = 5
"""

COVERAGE_METRICS_SQL = "WITH " + SERVED_RANKED_CTE + """
SELECT CAST(k AS INTEGER) AS k,
       (SELECT count(DISTINCT job_id) FROM ranked) AS candidate_jobs,
       count(DISTINCT CASE WHEN rnk <= k THEN job_id END) AS unique_jobs,
       coalesce(count(DISTINCT CASE WHEN rnk <= k THEN job_id END)
                / nullif((SELECT count(DISTINCT job_id) FROM ranked), 0), 0)::DOUBLE AS catalog_coverage
FROM ranked CROSS JOIN (VALUES (5), (10), (20)) ks(k)
GROUP BY k
"""

DIVERSITY_METRICS_SQL = "WITH " + SERVED_RANKED_CTE + """,
cut AS (
    SELECT r.request_id, ks.k,
           coalesce(j.company_name, CASE WHEN j.job_id IS NULL THEN CAST(r.job_id AS VARCHAR) END) AS company,
           CASE WHEN j.job_id IS NULL THEN CAST(r.job_id AS VARCHAR)
                ELSE replace(lower(j.title), 'ß', 'ss') END AS title
    FROM ranked r CROSS JOIN (VALUES (5), (10), (20)) ks(k)
    LEFT JOIN jobs j ON j.job_id = r.job_id
    WHERE r.rnk <= ks.k
),
per AS (
    SELECT request_id, k,
           count(DISTINCT company) + max(CASE WHEN company IS NULL THEN 1 ELSE 0 END) AS companies,
           count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS titles,
           count(*) AS n
    FROM cut GROUP BY request_id, k
)
SELECT CAST(k AS INTEGER) AS k, avg(companies)::DOUBLE AS mean_companies, avg(titles)::DOUBLE AS mean_titles,
       avg(companies / n)::DOUBLE AS mean_company_ratio
FROM per GROUP BY k
"""

SERVED_MODEL_METRICS_SQL = "WITH " + SERVED_RANKED_CTE + """
SELECT q.model_version, CAST(p.k AS INTEGER) AS k, count(*) AS requests,
       avg(CASE WHEN positives > 0 THEN hits / positives ELSE 0 END)::DOUBLE AS recall,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END)::DOUBLE AS ndcg,
       avg(rr)::DOUBLE AS mrr
FROM per_request p JOIN recommendation_requests q ON q.request_id = p.request_id
GROUP BY q.model_version, p.k
"""

POSITION_CLICK_RATES_SQL = """
WITH ev AS (
    SELECT DISTINCT ON (interaction_id) interaction_id, recommendation_request_id AS request_id, job_id, event_type
    FROM interactions
    WHERE event_type IN ('impression', 'click', 'save', 'dismiss', 'apply')
    ORDER BY interaction_id, received_at NULLS FIRST, user_id NULLS FIRST, job_id NULLS FIRST, event_type NULLS FIRST, recommendation_request_id NULLS FIRST, model_version NULLS FIRST, created_at NULLS FIRST
),
flags AS (
    SELECT i.request_id, i.job_id, i.position, q.model_version,
           max(CASE WHEN e.event_type = 'click' THEN 1 ELSE 0 END) AS clicked,
           max(CASE WHEN e.event_type = 'save' THEN 1 ELSE 0 END) AS saved,
           max(CASE WHEN e.event_type = 'apply' THEN 1 ELSE 0 END) AS applied
    FROM recommendation_items i
    JOIN recommendation_requests q ON q.request_id = i.request_id
    LEFT JOIN ev e ON e.request_id = i.request_id AND e.job_id = i.job_id
    GROUP BY i.request_id, i.job_id, i.position, q.model_version
)
SELECT model_version, CAST(position AS INTEGER) AS position, count(*) AS impressions,
       (sum(clicked) / count(*))::DOUBLE AS click_rate, (sum(saved) / count(*))::DOUBLE AS save_rate,
       (sum(applied) / count(*))::DOUBLE AS apply_rate
FROM flags GROUP BY model_version, position
"""

SERVING_FUNNEL_DAILY_SQL = """
WITH ev AS (
    SELECT DISTINCT ON (interaction_id) interaction_id, recommendation_request_id, event_type
    FROM interactions
    WHERE event_type IN ('impression', 'click', 'save', 'dismiss', 'apply')
    ORDER BY interaction_id, received_at NULLS FIRST, user_id NULLS FIRST, job_id NULLS FIRST, event_type NULLS FIRST, recommendation_request_id NULLS FIRST, model_version NULLS FIRST, created_at NULLS FIRST
),
req AS (
    SELECT request_id, model_version, CAST(created_at AS DATE) AS day FROM recommendation_requests
),
counts AS (
    SELECT r.day, r.model_version,
           CAST(count_if(e.event_type = 'impression') AS BIGINT) AS impressions,
           CAST(count_if(e.event_type = 'click') AS BIGINT) AS clicks,
           CAST(count_if(e.event_type = 'save') AS BIGINT) AS saves,
           CAST(count_if(e.event_type = 'apply') AS BIGINT) AS applies,
           CAST(count_if(e.event_type = 'dismiss') AS BIGINT) AS dismisses
    FROM ev e JOIN req r ON r.request_id = e.recommendation_request_id
    GROUP BY r.day, r.model_version
)
SELECT r.day, r.model_version, count(*) AS requests,
       coalesce(any_value(c.impressions), 0) AS impressions, coalesce(any_value(c.clicks), 0) AS clicks,
       coalesce(any_value(c.saves), 0) AS saves, coalesce(any_value(c.applies), 0) AS applies,
       coalesce(any_value(c.dismisses), 0) AS dismisses
FROM req r LEFT JOIN counts c ON c.day = r.day AND c.model_version = r.model_version
GROUP BY r.day, r.model_version
"""

LATENCY_PERCENTILES_SQL = """
WITH groups AS (
    SELECT 'all' AS "group", latency_ms FROM recommendation_requests
    UNION ALL
    SELECT model_version, latency_ms FROM recommendation_requests
),
lists AS (
    SELECT "group", count(latency_ms) AS n, list_sort(list(latency_ms) FILTER (WHERE latency_ms IS NOT NULL)) AS v
    FROM groups GROUP BY "group"
)
SELECT "group", n AS requests,
       CAST(CASE WHEN n = 0 THEN 0 ELSE v[CAST(round_even((n - 1) * 0.50, 0) AS BIGINT) + 1] END AS INTEGER) AS p50,
       CAST(CASE WHEN n = 0 THEN 0 ELSE v[CAST(round_even((n - 1) * 0.95, 0) AS BIGINT) + 1] END AS INTEGER) AS p95,
       CAST(CASE WHEN n = 0 THEN 0 ELSE v[CAST(round_even((n - 1) * 0.99, 0) AS BIGINT) + 1] END AS INTEGER) AS p99
FROM lists
"""

RELIABILITY_METRICS_SQL = """
SELECT count(*) AS requests, CAST(count_if(fallback_used) AS BIGINT) AS fallback_requests,
       coalesce(round_even(count_if(fallback_used) / nullif(count(*), 0), 6), 0)::DOUBLE AS fallback_rate,
       CAST(count_if(returned_count = 0) AS BIGINT) AS empty_results
FROM recommendation_requests
"""

MINMAX_SCORES_SQL = """
SELECT request_id, job_id,
       CASE WHEN max(ranking_score) OVER w = min(ranking_score) OVER w THEN 0.5
            ELSE (ranking_score - min(ranking_score) OVER w) / (max(ranking_score) OVER w - min(ranking_score) OVER w)
       END::DOUBLE AS scaled
FROM recommendation_items
WINDOW w AS (PARTITION BY request_id)
"""

RANK_TOP_N_SQL = """
WITH ordered AS (
    SELECT i.request_id, i.job_id, i.ranking_score AS score,
           row_number() OVER (PARTITION BY i.request_id
                              ORDER BY i.ranking_score DESC, coalesce(j.posted_at, j.created_at) DESC NULLS LAST,
                                       i.position) AS new_position
    FROM recommendation_items i LEFT JOIN jobs j ON j.job_id = i.job_id
)
SELECT request_id, CAST(new_position AS INTEGER) AS new_position, job_id, score,
       round_even(score, 6)::DOUBLE AS shown_score
FROM ordered WHERE new_position <= 10
"""

VALID_EVENTS_CTE = """
ev AS (
    SELECT DISTINCT ON (interaction_id) interaction_id, user_id, job_id, event_type, created_at
    FROM interactions WHERE event_type IN ('impression', 'click', 'save', 'dismiss', 'apply')
    ORDER BY interaction_id, received_at NULLS FIRST, user_id NULLS FIRST, job_id NULLS FIRST, event_type NULLS FIRST, recommendation_request_id NULLS FIRST, model_version NULLS FIRST, created_at NULLS FIRST
)
"""

USER_ACTIVITY_FEATURES_SQL = "WITH " + VALID_EVENTS_CTE + """,
counts AS (
    SELECT r.request_id, r.user_id,
           coalesce(count_if(e.created_at >= r.created_at - INTERVAL 7 DAY), 0) AS c7,
           count(e.interaction_id) AS c30,
           coalesce(count_if(e.event_type = 'click'), 0) AS clicks,
           coalesce(count_if(e.event_type = 'save'), 0) AS saves,
           coalesce(count_if(e.event_type = 'apply'), 0) AS applies
    FROM recommendation_requests r
    LEFT JOIN ev e ON e.user_id = r.user_id
                  AND e.created_at BETWEEN r.created_at - INTERVAL 30 DAY AND r.created_at
    GROUP BY r.request_id, r.user_id
)
SELECT request_id, user_id, c7::DOUBLE AS user_interaction_count_7d, c30::DOUBLE AS user_interaction_count_30d,
       (clicks / greatest(c30, 1))::DOUBLE AS user_click_rate_30d,
       (saves / greatest(c30, 1))::DOUBLE AS user_save_rate_30d,
       (applies / greatest(c30, 1))::DOUBLE AS user_apply_rate_30d
FROM counts
"""

JOB_ACTIVITY_FEATURES_SQL = "WITH " + VALID_EVENTS_CTE + """,
counts AS (
    SELECT i.request_id, i.job_id,
           coalesce(count_if(e.event_type = 'impression'), 0) AS imp, coalesce(count_if(e.event_type = 'click'), 0) AS clk,
           coalesce(count_if(e.event_type = 'save'), 0) AS sav, coalesce(count_if(e.event_type = 'apply'), 0) AS app
    FROM recommendation_items i
    JOIN recommendation_requests r ON r.request_id = i.request_id
    LEFT JOIN ev e ON e.job_id = i.job_id
                  AND e.created_at BETWEEN r.created_at - INTERVAL 30 DAY AND r.created_at
    GROUP BY i.request_id, i.job_id
)
SELECT request_id, job_id, imp::DOUBLE AS job_impression_count_30d, clk::DOUBLE AS job_click_count_30d,
       sav::DOUBLE AS job_save_count_30d, app::DOUBLE AS job_apply_count_30d,
       (clk + 3 * sav + 5 * app)::DOUBLE AS job_popularity_30d
FROM counts
"""

# Per-pair sides: user skill set, job skill sets, profile and title fields.
PAIR_SIDES_CTE = """
user_sk AS (
    SELECT cs.user_id, list_distinct(list(s.normalized)) AS c
    FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id GROUP BY cs.user_id
),
job_sk AS (
    SELECT js.job_id, list_distinct(list(s.normalized)) AS j,
           list_distinct(list(s.normalized) FILTER (WHERE js.required)) AS r
    FROM job_skills js JOIN skills s ON s.skill_id = js.skill_id GROUP BY js.job_id
),
roles AS (SELECT user_id, list(role_name) AS roles, count(*) AS n FROM candidate_target_roles GROUP BY user_id),
pairs AS (
    SELECT i.request_id, i.job_id, r.user_id, r.created_at AS as_of, i.position, i.retrieval_score,
           coalesce(us.c, []) AS c, coalesce(js.j, []) AS j, coalesce(js.r, []) AS r,
           coalesce(ro.roles, []) AS roles, coalesce(ro.n, 0) AS role_n,
           p.years_experience, p.location AS u_loc, p.remote_preference,
           jb.title, jb.location AS j_loc, jb.remote_mode, jb.posted_at
    FROM recommendation_items i
    JOIN recommendation_requests r ON r.request_id = i.request_id
    LEFT JOIN user_sk us ON us.user_id = r.user_id
    LEFT JOIN job_sk js ON js.job_id = i.job_id
    LEFT JOIN roles ro ON ro.user_id = r.user_id
    LEFT JOIN candidate_profiles p ON p.user_id = r.user_id
    LEFT JOIN jobs jb ON jb.job_id = i.job_id
)
"""

CONTEXT_FEATURES_SQL = "WITH " + PAIR_SIDES_CTE + """
SELECT request_id, job_id,
       greatest(0, coalesce(years_experience, 0))::DOUBLE AS user_years_experience,
       len(c)::DOUBLE AS user_skill_count, role_n::DOUBLE AS user_target_role_count,
       CASE WHEN posted_at IS NULL THEN 0
            ELSE greatest(0, (epoch_us(as_of) - epoch_us(posted_at)) / 1e6 / 86400) END::DOUBLE AS job_age_days,
       len(j)::DOUBLE AS job_skill_count, len(r)::DOUBLE AS job_required_skill_count,
       coalesce(retrieval_score, 0)::DOUBLE AS retrieval_score, greatest(position, 0)::DOUBLE AS retrieval_position
FROM pairs
"""

SKILL_MATCH_FEATURES_SQL = "WITH " + PAIR_SIDES_CTE + """
SELECT request_id, job_id,
       len(list_filter(j, lambda x: list_contains(c, x)))::DOUBLE AS skill_overlap_count,
       (len(list_filter(j, lambda x: list_contains(c, x))) / greatest(len(j), 1))::DOUBLE AS skill_overlap_ratio,
       CASE WHEN len(r) = 0 THEN 1.0
            ELSE len(list_filter(r, lambda x: list_contains(c, x))) / len(r) END::DOUBLE AS required_skill_match_ratio,
       len(list_filter(r, lambda x: NOT list_contains(c, x)))::DOUBLE AS missing_required_skill_count
FROM pairs
"""

PREFERENCE_MATCH_FEATURES_SQL = "WITH " + PAIR_SIDES_CTE + """
SELECT request_id, job_id,
       CASE WHEN u_loc IS NULL OR j_loc IS NULL THEN 0.0
            WHEN len(list_intersect(
                     regexp_extract_all(replace(lower(u_loc), 'ß', 'ss'), '[a-z0-9][a-z0-9+#.-]*'),
                     regexp_extract_all(replace(lower(j_loc), 'ß', 'ss'), '[a-z0-9][a-z0-9+#.-]*'))) > 0
            THEN 1.0 ELSE 0.0 END AS same_location,
       CASE WHEN remote_preference IS NULL OR remote_preference IN ('', 'any') OR remote_preference = remote_mode
            THEN 1.0 ELSE 0.0 END AS remote_compatible
FROM pairs
"""

ROLE_MATCH_FEATURES_SQL = "WITH " + PAIR_SIDES_CTE + """,
tok AS (
    SELECT request_id, job_id, roles,
           replace(lower(coalesce(title, '')), 'ß', 'ss') AS t,
           list_distinct(regexp_extract_all(replace(lower(coalesce(title, '')), 'ß', 'ss'),
                                            '[a-z0-9][a-z0-9+#.-]*')) AS tt
    FROM pairs
)
SELECT request_id, job_id,
       coalesce(list_max(list_transform(roles, lambda x:
           CASE WHEN len(list_distinct(regexp_extract_all(replace(lower(x), 'ß', 'ss'), '[a-z0-9][a-z0-9+#.-]*'))) = 0
                THEN 0.0
                ELSE len(list_filter(list_distinct(regexp_extract_all(replace(lower(x), 'ß', 'ss'),
                                                                      '[a-z0-9][a-z0-9+#.-]*')),
                                     lambda y: list_contains(tt, y)))
                     / len(list_distinct(regexp_extract_all(replace(lower(x), 'ß', 'ss'), '[a-z0-9][a-z0-9+#.-]*')))
           END)), 0)::DOUBLE AS candidate_job_title_overlap,
       CASE WHEN len(list_filter(roles, lambda x: contains(t, replace(lower(x), 'ß', 'ss')))) > 0
            THEN 1.0 ELSE 0.0 END AS target_role_exact_match
FROM tok
"""

JOB_DOCUMENTS_SQL = """
WITH sk AS (
    SELECT js.job_id, list_sort(list_distinct(list(s.normalized))) AS skills
    FROM job_skills js JOIN skills s ON s.skill_id = js.skill_id
    GROUP BY js.job_id
)
SELECT j.job_id,
       concat_ws(chr(10),
           'Title: ' || coalesce(j.title, ''),
           'Company: ' || coalesce(j.company_name, ''),
           'Location: ' || CASE WHEN j.location IS NULL OR j.location = '' THEN 'not specified' ELSE j.location END,
           'Work mode: ' || CASE WHEN j.remote_mode IS NULL OR j.remote_mode = '' THEN 'not specified'
                                 ELSE j.remote_mode END,
           'Seniority: ' || CASE WHEN j.seniority IS NULL OR j.seniority = '' THEN 'not specified'
                                 ELSE j.seniority END,
           'Skills: ' || array_to_string(coalesce(sk.skills, []), ', '),
           'Description: ' || coalesce(j.description, '')) AS text
FROM jobs j LEFT JOIN sk ON sk.job_id = j.job_id
"""

CANDIDATE_DOCUMENTS_SQL = """
WITH roles AS (
    SELECT user_id, list(role_name ORDER BY priority, role_name) AS roles
    FROM candidate_target_roles GROUP BY user_id
),
sk AS (
    SELECT cs.user_id, list_sort(list_distinct(list(s.normalized))) AS skills
    FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id
    GROUP BY cs.user_id
)
SELECT u.user_id,
       concat_ws(chr(10),
           'Target roles: ' || array_to_string(coalesce(r.roles, []), ', '),
           'Skills: ' || array_to_string(coalesce(sk.skills, []), ', '),
           'Experience: ' || CASE WHEN p.years_experience IS NULL THEN 'not specified'
                                  ELSE CAST(p.years_experience AS VARCHAR) || ' years' END,
           'Location: ' || CASE WHEN p.location IS NULL OR p.location = '' THEN 'not specified' ELSE p.location END,
           'Work preference: ' || CASE WHEN p.remote_preference IS NULL OR p.remote_preference = '' THEN 'any'
                                       ELSE p.remote_preference END) AS text
FROM users u
LEFT JOIN roles r ON r.user_id = u.user_id
LEFT JOIN sk ON sk.user_id = u.user_id
LEFT JOIN candidate_profiles p ON p.user_id = u.user_id
"""

CONTENT_SCORE_SQL = """
WITH skill AS (""" + SKILL_MATCH_FEATURES_SQL + """),
role AS (""" + ROLE_MATCH_FEATURES_SQL + """),
pref AS (""" + PREFERENCE_MATCH_FEATURES_SQL + """),
served AS (
    SELECT i.request_id, i.job_id,
           least(greatest((coalesce(i.retrieval_score, 0) + 1) / 2, 0), 1) AS sim
    FROM recommendation_items i JOIN recommendation_requests r ON r.request_id = i.request_id
)
SELECT s.request_id, s.job_id, s.sim::DOUBLE AS sim,
       least(greatest(0.65 * s.sim + 0.2 * k.skill_overlap_ratio + 0.1 * r.candidate_job_title_overlap
                      + 0.05 * p.remote_compatible, 0), 1)::DOUBLE AS score
FROM served s
JOIN skill k ON k.request_id = s.request_id AND k.job_id = s.job_id
JOIN role r ON r.request_id = s.request_id AND r.job_id = s.job_id
JOIN pref p ON p.request_id = s.request_id AND p.job_id = s.job_id
"""

SEGMENT_METRICS_SQL = """
WITH ua AS (""" + USER_ACTIVITY_FEATURES_SQL + """),
pref AS (""" + PREFERENCE_MATCH_FEATURES_SQL + """),
lab AS (""" + LABEL_SERVED_ITEMS_SQL + """),
rows AS (
    SELECT i.request_id, i.job_id, i.ranking_score AS score, l.label, u.user_interaction_count_30d AS c30,
           p.remote_compatible
    FROM recommendation_items i
    JOIN recommendation_requests r ON r.request_id = i.request_id
    JOIN ua u ON u.request_id = i.request_id
    JOIN pref p ON p.request_id = i.request_id AND p.job_id = i.job_id
    JOIN lab l ON l.request_id = i.request_id AND l.job_id = i.job_id
),
tagged AS (
    SELECT 'all' AS segment, * FROM rows
    UNION ALL SELECT CASE WHEN c30 = 0 THEN 'cold_start' ELSE 'engaged' END, * FROM rows
    UNION ALL SELECT CASE WHEN remote_compatible >= 0.5 THEN 'remote_compatible' ELSE 'remote_incompatible' END,
                     * FROM rows
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment, request_id ORDER BY score DESC, job_id) AS rnk,
              row_number() OVER (PARTITION BY segment, request_id ORDER BY label DESC, job_id) AS ideal_rnk
    FROM tagged
),
per_request AS (
    SELECT segment, request_id, k, count(*) AS n,
           sum(label) AS positives,
           sum(CASE WHEN rnk <= k THEN label ELSE 0 END) AS hits,
           sum(CASE WHEN rnk <= k THEN (pow(2, label) - 1) / log2(rnk + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN ideal_rnk <= k THEN (pow(2, label) - 1) / log2(ideal_rnk + 1) ELSE 0 END) AS idcg,
           coalesce(1.0 / min(CASE WHEN label > 0 THEN rnk END), 0) AS rr
    FROM ranked CROSS JOIN (VALUES (5), (10), (20)) ks(k)
    GROUP BY segment, request_id, k
),
names AS (
    SELECT segment, k FROM (VALUES ('all'), ('cold_start'), ('engaged'), ('remote_compatible'),
                                   ('remote_incompatible')) s(segment)
    CROSS JOIN (VALUES (5), (10), (20)) ks(k)
)
SELECT nm.segment, CAST(nm.k AS INTEGER) AS k,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS rows,
       count(p.request_id) AS requests,
       coalesce(avg(CASE WHEN p.positives > 0 THEN p.hits / p.positives ELSE 0 END), 0)::DOUBLE AS recall,
       coalesce(avg(CASE WHEN p.idcg > 0 THEN p.dcg / p.idcg ELSE 0 END), 0)::DOUBLE AS ndcg,
       coalesce(avg(p.rr), 0)::DOUBLE AS mrr
FROM names nm LEFT JOIN per_request p ON p.segment = nm.segment AND p.k = nm.k
GROUP BY nm.segment, nm.k
"""

CHAMPION_CHALLENGER_SQL = "WITH " + SERVED_RANKED_CTE + """,
req_days AS (SELECT DISTINCT model_version, CAST(created_at AS DATE) AS day FROM recommendation_requests),
shared AS (
    SELECT v.model_version, v.day FROM req_days v
    JOIN req_days c ON c.day = v.day AND c.model_version = 'content-v001'
    WHERE v.model_version <> 'content-v001'
),
per AS (
    SELECT p.request_id, q.model_version, CAST(q.created_at AS DATE) AS day,
           CASE WHEN p.idcg > 0 THEN p.dcg / p.idcg ELSE 0 END AS ndcg, p.rr
    FROM per_request p JOIN recommendation_requests q ON q.request_id = p.request_id
    WHERE p.k = 20
),
version_side AS (
    SELECT s.model_version, avg(p.ndcg) AS ndcg, avg(p.rr) AS mrr
    FROM shared s JOIN per p ON p.model_version = s.model_version AND p.day = s.day
    GROUP BY s.model_version
),
content_side AS (
    SELECT s.model_version, avg(p.ndcg) AS ndcg, avg(p.rr) AS mrr
    FROM shared s JOIN per p ON p.model_version = 'content-v001' AND p.day = s.day
    GROUP BY s.model_version
),
days AS (SELECT model_version, count(*) AS days FROM shared GROUP BY model_version)
SELECT d.model_version, d.days, v.ndcg::DOUBLE AS ndcg, c.ndcg::DOUBLE AS content_ndcg,
       (v.ndcg - c.ndcg)::DOUBLE AS ndcg_diff, v.mrr::DOUBLE AS mrr, c.mrr::DOUBLE AS content_mrr,
       (v.mrr - c.mrr)::DOUBLE AS mrr_diff
FROM days d
LEFT JOIN version_side v ON v.model_version = d.model_version
LEFT JOIN content_side c ON c.model_version = d.model_version
"""

# All 26 features of every served item, joined from the per-group feature statements.
FEATURE_ROWS_CTE = """
ctx AS (""" + CONTEXT_FEATURES_SQL + """),
ua AS (""" + USER_ACTIVITY_FEATURES_SQL + """),
ja AS (""" + JOB_ACTIVITY_FEATURES_SQL + """),
sm AS (""" + SKILL_MATCH_FEATURES_SQL + """),
rm AS (""" + ROLE_MATCH_FEATURES_SQL + """),
pm AS (""" + PREFERENCE_MATCH_FEATURES_SQL + """),
feature_rows AS (
    SELECT c.request_id, r.user_id, c.job_id, r.created_at::TIMESTAMP AS as_of, 'features-v001' AS schema_version,
           c.user_years_experience, c.user_skill_count, c.user_target_role_count,
           u.user_interaction_count_7d, u.user_interaction_count_30d, u.user_click_rate_30d, u.user_save_rate_30d,
           u.user_apply_rate_30d, c.job_age_days, c.job_skill_count, c.job_required_skill_count,
           a.job_impression_count_30d, a.job_click_count_30d, a.job_save_count_30d, a.job_apply_count_30d,
           a.job_popularity_30d, s.skill_overlap_count, s.skill_overlap_ratio, s.required_skill_match_ratio,
           s.missing_required_skill_count, o.candidate_job_title_overlap, o.target_role_exact_match,
           p.same_location, p.remote_compatible, c.retrieval_score, c.retrieval_position
    FROM ctx c
    JOIN recommendation_requests r ON r.request_id = c.request_id
    JOIN ua u ON u.request_id = c.request_id
    JOIN ja a ON a.request_id = c.request_id AND a.job_id = c.job_id
    JOIN sm s ON s.request_id = c.request_id AND s.job_id = c.job_id
    JOIN rm o ON o.request_id = c.request_id AND o.job_id = c.job_id
    JOIN pm p ON p.request_id = c.request_id AND p.job_id = c.job_id
)
"""

BUILD_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTE + """
SELECT * FROM feature_rows
"""

MATCH_REASONS_SQL = "WITH " + FEATURE_ROWS_CTE + """,
early AS (
    SELECT request_id, job_id, least(greatest((retrieval_score + 1) / 2, 0), 1) AS sim,
           list_filter([CASE WHEN skill_overlap_ratio >= 0.5 THEN 'Strong skill overlap'
                             WHEN skill_overlap_ratio > 0 THEN 'Some matching skills' END,
                        CASE WHEN candidate_job_title_overlap >= 0.75 THEN 'Matches preferred role' END,
                        CASE WHEN remote_compatible = 1 THEN 'Matches work preference' END],
                       lambda x: x IS NOT NULL) AS reasons
    FROM feature_rows
)
SELECT request_id, job_id,
       list_slice(CASE WHEN sim >= 0.65 OR len(reasons) = 0 THEN list_append(reasons, 'Similar job content')
                       ELSE reasons END, 1, 3) AS match_reasons
FROM early
"""

VALIDATE_FEATURES_SQL = "WITH " + FEATURE_ROWS_CTE + """
SELECT request_id, job_id, bad_features FROM (
    SELECT request_id, job_id,
           list_filter([""" + ",\n                        ".join(
    f"CASE WHEN {n} IS NULL OR isnan({n}) OR isinf({n}) THEN '{n}' END" for n in FEATURE_NAMES) + """],
                       lambda x: x IS NOT NULL) AS bad_features
    FROM feature_rows
) WHERE len(bad_features) > 0
"""
