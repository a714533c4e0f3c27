"""Serving jobs: retrieval, recommendations and their logs, over a table folder.

Each job takes ``(spark, path)`` where ``path`` holds one ``<table>.parquet``
per service table, plus keyword parameters with defaults.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import evaluation, retrieval, serving_log, snapshots
from hirelens.operators.recommend import job_index, query_documents, query_vectors, recommend_content
from hirelens.operators.recommend import retrieve_top_jobs as _retrieve
from hirelens.plans.analytics import CANDIDATE_DOCUMENTS_SQL, JOB_DOCUMENTS_SQL
from hirelens.plans.feedback import append_new
from hirelens.plans.profiles import ELIGIBLE_CANDIDATES_SQL
from hirelens.schemas import CONTENT_MODEL_VERSION, RETRIEVAL_VERSION
from hirelens.session import scratch_dir
from hirelens.sources.tables import Tables, is_missing_path

# Default serving time: the day after the serving log in the sample tables ends.
DEFAULT_AS_OF = "2026-04-06 00:00:00"


def _serve_all(spark: SparkSession, path: str, as_of: str, limit: int, index_dir: str | None, log_dir: str) -> DataFrame:
    """Recommend for every user once, write the run's logs and register its model version; returns the served rows."""
    t = Tables(spark, path)
    index = spark.read.parquet(f"{index_dir}/vectors.parquet") if index_dir else None
    folder = scratch_dir(spark, "recommendations")
    recommend_content(t, as_of, limit, index=index).write.parquet(f"{folder}/served.parquet")
    recs = spark.read.parquet(f"{folder}/served.parquet")
    eligible = snapshots.eligible_candidates(t.users, t.candidate_target_roles, t.candidate_skills, t.skills)
    n_active = t.jobs.where(F.col("is_active")).count()
    requests = serving_log.request_rows(
        recs, t.users, eligible, as_of, max(0, min(200, n_active)), CONTENT_MODEL_VERSION, RETRIEVAL_VERSION, True
    )
    items = serving_log.item_rows(recs, requests)
    serving_log.write_run(requests, items, serving_log.impression_rows(items, requests), log_dir, _run_id(as_of))
    versions = serving_log.register_model_versions(serving_log.read_log(spark, log_dir, "recommendation_requests"))
    target = f"{log_dir}/model_versions.parquet"
    append_new(target, versions, "version").write.mode("append").parquet(target)
    return recs


def _run_id(as_of: str) -> str:
    return as_of.replace(" ", "T").replace(":", "")


def recommend_all_users(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF, limit: int = 20,
                        index_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Top ``limit`` jobs with scores and reasons for every eligible user, content-scored.

    With ``index_dir``, the folder of an index by ``build_job_index`` or ``refresh_job_index`` with
    default parameters, the jobs' vectors are read from there and none is computed. The run's request,
    item and impression logs and its model version go to ``log_dir``, or a new folder under the
    checkpoint folder; ``read_log`` reads them. A repeated run replaces its own rows there.
    """
    recs = _serve_all(spark, path, as_of, limit, index_dir, log_dir or scratch_dir(spark, "recommendation-logs"))
    return recs.select(
        "user_id", "position", "job_id", "score", "match_reasons",
        "candidate_count", "model_version", "retrieval_version",
    )


def retrieve_top_jobs(spark: SparkSession, path: str, k: int = 200) -> DataFrame:
    """Exact cosine top-k active jobs for every eligible user."""
    return _retrieve(Tables(spark, path), k).top


def index_manifest(spark: SparkSession, index_dir: str):
    """The manifest of a stored index, or None where there is none."""
    try:
        rows = spark.read.json(f"{index_dir}/manifest.json").collect()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    return rows[0] if rows else None


def write_index(vectors: DataFrame, index_dir: str, encoder: str, dim: int) -> DataFrame:
    """Store ``vectors`` with a one-row manifest (encoder, dim, count, retrieval version), and read them back."""
    spark = vectors.sparkSession
    vectors.write.mode("overwrite").parquet(f"{index_dir}/vectors.parquet")
    written = spark.read.parquet(f"{index_dir}/vectors.parquet")
    written.agg(F.count("*").alias("count")).select(
        F.lit(encoder).alias("encoder"), F.lit(dim).alias("dim"), "count",
        F.lit(RETRIEVAL_VERSION).alias("retrieval_version"),
    ).coalesce(1).write.mode("overwrite").json(f"{index_dir}/manifest.json")
    return written


def _stored_index(spark: SparkSession, index_dir: str, encoder: str, dim: int) -> DataFrame | None:
    """The stored vectors, if their manifest names this encoder and dimension."""
    stored = index_manifest(spark, index_dir)
    if stored is None or stored["encoder"] != encoder or int(stored["dim"]) != dim:
        return None
    return spark.read.parquet(f"{index_dir}/vectors.parquet")


def build_job_index(spark: SparkSession, path: str, dim: int = 384, encoder: str = "hashing",
                    index_dir: str | None = None) -> DataFrame:
    """Vectors of every active job's document, stored with a manifest for retrieval.

    ``encoder`` is ``hashing`` (MD5 buckets) or ``hashing-blake2b``.  The
    vectors go to ``<index_dir>/vectors.parquet`` and a one-row manifest
    (encoder, dim, count, retrieval version) to ``<index_dir>/manifest.json``.
    A stored index is reused only when its manifest names the same encoder and
    dimension; otherwise it is rebuilt.  Without ``index_dir`` a new folder
    under the session's checkpoint folder is used.
    """
    hashes = {"hashing": "md5", "hashing-blake2b": "blake2b"}
    if encoder not in hashes:
        raise ValueError(f"unknown encoder {encoder!r}; choose one of {sorted(hashes)}")
    index_dir = index_dir or scratch_dir(spark, "job-index")
    stored = _stored_index(spark, index_dir, encoder, dim)
    if stored is not None:
        return stored
    t = Tables(spark, path)
    jobs = snapshots.job_snapshots(t.jobs, t.job_skills, t.skills)
    vectors = job_index(jobs, dim, hashes[encoder]).select(
        "job_id", "embedding", F.lit(encoder).alias("encoder"), F.lit(dim).cast("int").alias("dim")
    )
    return write_index(vectors, index_dir, encoder, dim)


def _token_encoder(t: Tables) -> tuple[str, int, Callable[[DataFrame, str], DataFrame]]:
    """Name, dimension and embedding function: the stored token vectors, or hashing when none counts."""
    known = retrieval.usable_tokens(t.encoder_tokens)
    if known.isEmpty():
        return "hashing", 384, retrieval.hash_embed
    return "tokens", retrieval.TOKEN_DIM, lambda docs, id_col: retrieval.token_embed(docs, id_col, known)


def retrieve_with_encoder(spark: SparkSession, path: str, k: int = 200, index_dir: str | None = None) -> DataFrame:
    """Top ``k`` active jobs of every eligible user by the stored text encoder, from stored job vectors.

    The job vectors and their manifest go to ``index_dir``, or a new folder under the checkpoint
    folder, and are reused when encoder and dimension match. If no row of ``encoder_tokens`` is
    usable, jobs and profiles are both hashed.
    """
    t = Tables(spark, path)
    name, dim, embed = _token_encoder(t)
    index_dir = index_dir or scratch_dir(spark, "encoder-index")
    items = _stored_index(spark, index_dir, name, dim)
    if items is None:
        jobs = snapshots.job_snapshots(t.jobs, t.job_skills, t.skills).where("is_active")
        items = write_index(embed(retrieval.job_documents(jobs), "job_id"), index_dir, name, dim)
    cand = snapshots.candidate_snapshots(t.users, t.candidate_profiles, t.candidate_target_roles, t.candidate_skills, t.skills)
    queries = embed(query_documents(t, cand), "user_id")
    top = retrieval.top_k_similar(queries, items, k, n_items=items.count(), n_queries=t.users.count(), dim=dim)
    return top.select("user_id", "rank", "job_id", "score", F.lit(name).alias("encoder"))


def approx_top_jobs(spark: SparkSession, path: str, k: int = 200) -> DataFrame:
    """Approximate cosine top-k active jobs per eligible user (inverted file over clusters)."""
    t = Tables(spark, path)
    cand = snapshots.candidate_snapshots(
        t.users, t.candidate_profiles, t.candidate_target_roles, t.candidate_skills, t.skills
    )
    jobs = snapshots.job_snapshots(t.jobs, t.job_skills, t.skills)
    n_active = t.jobs.where(F.col("is_active")).count()
    return retrieval.approx_top_k_similar(query_vectors(t, cand), job_index(jobs), k, n_active)


def model_embed(spark: SparkSession, path: str, encoder=None, batch_size: int = 64) -> DataFrame:
    """Job documents embedded by a pretrained encoder, or hashed when it cannot load.

    The default encoder is the folder's ``encoder_tokens``, joined and summed in Spark. ``encoder``
    can be any object with ``name``, ``dim`` and ``load()`` (see ``SentenceEncoder`` and ``OnnxEncoder``).
    """
    t = Tables(spark, path)
    docs = retrieval.job_documents(snapshots.job_snapshots(t.jobs, t.job_skills, t.skills))
    if encoder is None:
        name, _, embed = _token_encoder(t)
        return embed(docs, "job_id").withColumn("encoder", F.lit(name))
    return retrieval.model_embed(docs, "job_id", encoder, batch_size, fallback_dim=encoder.dim)


def log_recommendations(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF, limit: int = 20,
                        out_dir: str | None = None) -> DataFrame:
    """Run the content recommender for every user and write its request, item and impression logs.

    Returns the request rows as written.  Without ``out_dir`` the logs go to a
    new folder under the session's checkpoint folder.
    """
    out_dir = out_dir or scratch_dir(spark, "recommendation-logs")
    _serve_all(spark, path, as_of, limit, None, out_dir)
    requests = serving_log.read_log(spark, out_dir, "recommendation_requests")
    return requests.where(F.col("run_id") == _run_id(as_of)).drop("run_id")


def register_model_versions(spark: SparkSession, path: str) -> DataFrame:
    """Registry of the model versions in the request log, first use and request count."""
    return serving_log.register_model_versions(Tables(spark, path).recommendation_requests)


def company_cap_rerank(spark: SparkSession, path: str, cap: int = 3) -> DataFrame:
    """Served lists with at most ``cap`` jobs per company, renumbered."""
    t = Tables(spark, path)
    return serving_log.company_cap_rerank(t.recommendation_items, t.jobs, cap)


# -- retrieval evaluation ---------------------------------------------------


def retrieved_and_relevant(t: Tables, k: int = 200) -> tuple[DataFrame, DataFrame]:
    """Each user's saved or applied jobs, and the top ``k`` of the users who have such jobs: others are in no metric."""
    relevant = evaluation.relevant_jobs(t.interactions, t.jobs)
    return _retrieve(t, k, users=relevant.select("user_id").distinct()).top, relevant


def truth_set_metrics(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """Per user: recall, NDCG and MRR of the retrieved list against every saved or applied job."""
    t = Tables(spark, path)
    return evaluation.truth_set_metrics(*retrieved_and_relevant(t), k)


def ranked_list_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Per (user, k): list metrics of the retrieved list labelled by membership in the relevant set."""
    t = Tables(spark, path)
    return evaluation.ranked_list_metrics(*retrieved_and_relevant(t))


def evaluate_retrieval(spark: SparkSession, path: str) -> DataFrame:
    """Retrieval quality, coverage and diversity against saves and applies, by work preference."""
    t = Tables(spark, path)
    n_active = t.jobs.where(F.col("is_active")).count()
    return evaluation.evaluate_retrieval(*retrieved_and_relevant(t), t.candidate_profiles, t.jobs, n_active)


def evaluate_retrieval_cases(spark: SparkSession, path: str, k: int = 200) -> DataFrame:
    """Retrieval quality, coverage and diversity on stored test profiles that name the postings to find.

    Postings are named by external id; unknown, inactive and repeated ones add nothing, and a
    case without any is skipped.
    """
    t = Tables(spark, path)
    active = t.jobs.where("is_active")
    cases = t.evaluation_cases.withColumnRenamed("case_id", "user_id")
    wanted = cases.select("user_id", F.explode("relevant_external_ids").alias("external_id")).distinct()
    relevant = wanted.join(active.select("external_id", "job_id"), "external_id").select("user_id", "job_id").distinct()
    asked = cases.join(relevant, "user_id", "left_semi")
    items = job_index(snapshots.job_snapshots(t.jobs, t.job_skills, t.skills))
    queries = retrieval.hash_embed(retrieval.candidate_documents(asked), "user_id")
    n_active = active.count()
    top = retrieval.top_k_similar(queries, items, k, n_active, cases.count(), dim=384)
    return evaluation.evaluate_retrieval(top, relevant, asked.select("user_id", "remote_preference"), t.jobs, n_active)


# -- reference SQL ------------------------------------------------------------
# DuckDB statements over the service tables registered as views under their
# names; each states what the query of the same name returns with its default
# parameters, and the tests compare the two.

REGISTER_MODEL_VERSIONS_SQL = """
SELECT model_version AS version,
       CASE WHEN model_version = 'content-v001' THEN 'content-retrieval' ELSE 'lightgbm-lambdarank' END AS model_type,
       'active' AS status, min(created_at)::TIMESTAMP AS first_used_at, count(*) AS request_count
FROM recommendation_requests GROUP BY model_version
"""

COMPANY_CAP_RERANK_SQL = """
WITH rows AS (
    SELECT i.request_id, i.job_id, i.position,
           row_number() OVER (PARTITION BY i.request_id, j.company_name,
                                           CASE WHEN j.company_name IS NULL THEN i.job_id END
                              ORDER BY i.position, i.job_id) AS nth
    FROM recommendation_items i LEFT JOIN jobs j ON j.job_id = i.job_id
)
SELECT request_id, job_id, CAST(position AS INTEGER) AS position,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY position, job_id) AS INTEGER) AS new_position
FROM rows WHERE nth <= 3
"""

# Hashed term vectors (MD5 buckets, dimension 384) of the eligible users' and
# the active jobs' documents, as sparse (id, bucket, value) rows.
HASHED_VECTORS_CTE = """
docs AS (
    SELECT 'u' AS side, user_id AS id, text FROM (""" + CANDIDATE_DOCUMENTS_SQL + """)
    WHERE user_id IN (SELECT user_id FROM (""" + ELIGIBLE_CANDIDATES_SQL + """))
    UNION ALL
    SELECT 'j', job_id, text FROM (""" + JOB_DOCUMENTS_SQL + """)
    WHERE job_id IN (SELECT job_id FROM jobs WHERE is_active)
),
toks AS (
    SELECT side, id, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[a-z0-9][a-z0-9+#.-]*') AS t FROM docs
),
terms AS (
    SELECT side, id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || '::' || t[i + 1])) AS term
    FROM toks
),
counts AS (
    SELECT side, id, CAST(('0x' || substr(md5(term), 1, 15)) AS BIGINT) % 384 AS bucket, count(*) AS n
    FROM terms GROUP BY ALL
),
vec AS (
    SELECT side, id, bucket,
           CAST(CAST(n AS DOUBLE) / greatest(sqrt(sum(CAST(n AS DOUBLE) * n) OVER (PARTITION BY side, id)), 1e-12)
                AS FLOAT) AS v
    FROM counts
)
"""

RETRIEVE_TOP_JOBS_SQL = "WITH " + HASHED_VECTORS_CTE + """,
users_q AS (SELECT DISTINCT id AS user_id FROM docs WHERE side = 'u'),
jobs_i AS (SELECT DISTINCT id AS job_id FROM docs WHERE side = 'j'),
dots AS (
    SELECT q.id AS user_id, i.id AS job_id, sum(CAST(q.v AS DOUBLE) * CAST(i.v AS DOUBLE)) AS score
    FROM vec q JOIN vec i ON i.bucket = q.bucket AND i.side = 'j'
    WHERE q.side = 'u'
    GROUP BY q.id, i.id
),
scored AS (
    SELECT u.user_id, j.job_id, coalesce(d.score, 0) AS score
    FROM users_q u CROSS JOIN jobs_i j
    LEFT JOIN dots d ON d.user_id = u.user_id AND d.job_id = j.job_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, job_id) AS rnk FROM scored
)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, job_id, score::DOUBLE AS score
FROM ranked WHERE rnk <= 200
"""

RECOMMEND_ALL_USERS_SQL = "WITH " + HASHED_VECTORS_CTE + """,
users_q AS (SELECT DISTINCT id AS user_id FROM docs WHERE side = 'u'),
jobs_i AS (SELECT DISTINCT id AS job_id FROM docs WHERE side = 'j'),
dots AS (
    SELECT q.id AS user_id, i.id AS job_id, sum(CAST(q.v AS DOUBLE) * CAST(i.v AS DOUBLE)) AS score
    FROM vec q JOIN vec i ON i.bucket = q.bucket AND i.side = 'j'
    WHERE q.side = 'u'
    GROUP BY q.id, i.id
),
top AS (
    SELECT * FROM (
        SELECT u.user_id, j.job_id, coalesce(d.score, 0) AS retrieval_score,
               row_number() OVER (PARTITION BY u.user_id ORDER BY round(coalesce(d.score, 0), 9) DESC, j.job_id)
                   AS retrieval_rank
        FROM users_q u CROSS JOIN jobs_i j
        LEFT JOIN dots d ON d.user_id = u.user_id AND d.job_id = j.job_id
    ) WHERE retrieval_rank <= 200
),
user_sk AS (
    SELECT cs.user_id, list_distinct(list(s.normalized)) AS c
    FROM candidate_skills cs JOIN skills s ON s.skill_id = cs.skill_id GROUP BY cs.user_id
),
job_sk AS (
    SELECT js.job_id, list_distinct(list(s.normalized)) AS j
    FROM job_skills js JOIN skills s ON s.skill_id = js.skill_id GROUP BY js.job_id
),
roles AS (SELECT user_id, list(role_name) AS roles FROM candidate_target_roles GROUP BY user_id),
pairs AS (
    SELECT t.*, coalesce(us.c, []) AS c, coalesce(js.j, []) AS j, coalesce(ro.roles, []) AS roles,
           p.remote_preference, jb.remote_mode, coalesce(jb.posted_at, jb.created_at) AS recency,
           replace(lower(coalesce(jb.title, '')), 'ß', 'ss') AS t_title,
           list_distinct(regexp_extract_all(replace(lower(coalesce(jb.title, '')), 'ß', 'ss'),
                                            '[a-z0-9][a-z0-9+#.-]*')) AS tt
    FROM top t
    LEFT JOIN user_sk us ON us.user_id = t.user_id
    LEFT JOIN job_sk js ON js.job_id = t.job_id
    LEFT JOIN roles ro ON ro.user_id = t.user_id
    LEFT JOIN candidate_profiles p ON p.user_id = t.user_id
    JOIN jobs jb ON jb.job_id = t.job_id
),
feat AS (
    SELECT user_id, job_id, retrieval_rank, recency,
           least(greatest((retrieval_score + 1) / 2, 0), 1) AS sim,
           len(list_filter(j, lambda x: list_contains(c, x))) / greatest(len(j), 1) AS skill_ratio,
           coalesce(list_max(list_transform(roles, lambda x:
               CASE WHEN len(list_distinct(regexp_extract_all(replace(lower(x), 'ß', 'ss'),
                                                              '[a-z0-9][a-z0-9+#.-]*'))) = 0 THEN 0.0
                    ELSE len(list_filter(list_distinct(regexp_extract_all(replace(lower(x), 'ß', 'ss'),
                                                                          '[a-z0-9][a-z0-9+#.-]*')),
                                         lambda y: list_contains(tt, y)))
                         / len(list_distinct(regexp_extract_all(replace(lower(x), 'ß', 'ss'),
                                                                '[a-z0-9][a-z0-9+#.-]*')))
               END)), 0) AS title_overlap,
           CASE WHEN remote_preference IS NULL OR remote_preference IN ('', 'any')
                     OR remote_preference = remote_mode THEN 1.0 ELSE 0.0 END AS remote_ok
    FROM pairs
),
scored AS (
    SELECT *, least(greatest(0.65 * sim + 0.2 * skill_ratio + 0.1 * title_overlap + 0.05 * remote_ok, 0), 1)
              AS score,
           list_filter([CASE WHEN skill_ratio >= 0.5 THEN 'Strong skill overlap'
                             WHEN skill_ratio > 0 THEN 'Some matching skills' END,
                        CASE WHEN title_overlap >= 0.75 THEN 'Matches preferred role' END,
                        CASE WHEN remote_ok = 1 THEN 'Matches work preference' END], lambda x: x IS NOT NULL)
               AS early_reasons
    FROM feat
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recency DESC NULLS LAST,
                                                               retrieval_rank) AS position
    FROM scored
)
SELECT user_id, CAST(position AS INTEGER) AS position, job_id, score::DOUBLE AS score,
       list_slice(CASE WHEN sim >= 0.65 OR len(early_reasons) = 0
                       THEN list_append(early_reasons, 'Similar job content') ELSE early_reasons END, 1, 3)
           AS match_reasons,
       CAST(least(200, (SELECT count(*) FROM jobs WHERE is_active)) AS INTEGER) AS candidate_count,
       'content-v001' AS model_version, 'retrieval-v001' AS retrieval_version
FROM ranked WHERE position <= 20
"""

# Per user, the distinct active jobs saved or applied to (each event id once),
# beside the user's retrieved list.
RETRIEVED_AND_RELEVANT_CTE = """
top AS (""" + RETRIEVE_TOP_JOBS_SQL + """),
relevant AS (
    SELECT DISTINCT e.user_id, e.job_id
    FROM (SELECT DISTINCT ON (interaction_id) * FROM interactions WHERE event_type IN ('save', 'apply')
          ORDER BY interaction_id, received_at NULLS FIRST, user_id NULLS FIRST, job_id NULLS FIRST,
                   event_type NULLS FIRST, recommendation_request_id NULLS FIRST, model_version NULLS FIRST,
                   created_at NULLS FIRST) e
    JOIN jobs j ON j.job_id = e.job_id AND j.is_active
),
labelled AS (
    SELECT t.user_id, t.job_id, t.rank, CASE WHEN r.job_id IS NULL THEN 0 ELSE 1 END AS label
    FROM top t LEFT JOIN relevant r ON r.user_id = t.user_id AND r.job_id = t.job_id
    WHERE t.user_id IN (SELECT user_id FROM relevant)
)
"""

TRUTH_SET_METRICS_SQL = "WITH " + RETRIEVED_AND_RELEVANT_CTE + """,
sizes AS (SELECT user_id, count(*) AS relevant FROM relevant GROUP BY user_id),
per AS (
    SELECT user_id,
           count_if(label = 1 AND rank <= 20) AS hits,
           sum(CASE WHEN label = 1 AND rank <= 20 THEN 1 / log2(rank + 1) ELSE 0 END) AS dcg,
           coalesce(max(CASE WHEN label = 1 THEN 1.0 / rank END), 0) AS mrr
    FROM labelled GROUP BY user_id
)
SELECT p.user_id, s.relevant, (p.hits / s.relevant)::DOUBLE AS recall,
       (p.dcg / list_sum(list_transform(range(1, least(s.relevant, 20) + 1), lambda i: 1 / log2(i + 1))))::DOUBLE
           AS ndcg,
       p.mrr::DOUBLE AS mrr
FROM per p JOIN sizes s ON s.user_id = p.user_id
"""

RANKED_LIST_METRICS_SQL = "WITH " + RETRIEVED_AND_RELEVANT_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY label DESC, rank) AS ideal_rnk FROM labelled
),
per AS (
    SELECT user_id, k,
           sum(label) AS positives,
           sum(CASE WHEN rank <= k THEN label ELSE 0 END) AS hits,
           sum(CASE WHEN rank <= k THEN label / log2(rank + 1) ELSE 0 END) AS dcg,
           sum(CASE WHEN ideal_rnk <= k THEN label / log2(ideal_rnk + 1) ELSE 0 END) AS idcg,
           coalesce(1.0 / min(CASE WHEN label > 0 THEN rank END), 0) AS mrr
    FROM ranked CROSS JOIN (VALUES (5), (10), (20)) ks(k)
    GROUP BY user_id, k
)
SELECT user_id, CAST(k AS INTEGER) AS k,
       (CASE WHEN positives > 0 THEN hits / positives ELSE 0 END)::DOUBLE AS recall,
       (CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END)::DOUBLE AS ndcg,
       mrr::DOUBLE AS mrr
FROM per
"""

EVALUATE_RETRIEVAL_SQL = "WITH " + RETRIEVED_AND_RELEVANT_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY label DESC, rank) AS ideal_rnk FROM labelled
),
per AS (
    SELECT user_id, k,
           CASE WHEN sum(label) > 0 THEN sum(CASE WHEN rank <= k THEN label ELSE 0 END) / sum(label) ELSE 0 END
               AS recall,
           CASE WHEN sum(CASE WHEN ideal_rnk <= k THEN label / log2(ideal_rnk + 1) ELSE 0 END) > 0
                THEN sum(CASE WHEN rank <= k THEN label / log2(rank + 1) ELSE 0 END)
                     / sum(CASE WHEN ideal_rnk <= k THEN label / log2(ideal_rnk + 1) ELSE 0 END)
                ELSE 0 END AS ndcg,
           coalesce(1.0 / min(CASE WHEN label > 0 THEN rank END), 0) AS mrr,
           count(DISTINCT CASE WHEN rank <= k THEN j.company_name END) AS companies,
           count(DISTINCT CASE WHEN rank <= k THEN replace(lower(j.title), 'ß', 'ss') END) AS titles
    FROM ranked r CROSS JOIN (VALUES (5), (10), (20)) ks(k)
    JOIN jobs j ON j.job_id = r.job_id
    GROUP BY user_id, k
),
seg AS (
    SELECT u.user_id, s.segment
    FROM (SELECT DISTINCT user_id FROM labelled) u
    LEFT JOIN candidate_profiles p ON p.user_id = u.user_id
    CROSS JOIN LATERAL (VALUES ('all'),
        ('remote_preference:' || CASE WHEN p.remote_preference IS NULL OR p.remote_preference = '' THEN 'unknown'
                                      ELSE p.remote_preference END)) s(segment)
),
shown AS (
    SELECT s.segment, ks.k, count(DISTINCT l.job_id) AS jobs
    FROM seg s JOIN labelled l ON l.user_id = s.user_id CROSS JOIN (VALUES (5), (10), (20)) ks(k)
    WHERE l.rank <= ks.k
    GROUP BY s.segment, ks.k
)
SELECT s.segment, CAST(p.k AS INTEGER) AS k, count(*) AS cases,
       round_even(avg(p.recall), 6)::DOUBLE AS recall, round_even(avg(p.ndcg), 6)::DOUBLE AS ndcg,
       round_even(avg(p.mrr), 6)::DOUBLE AS mrr,
       round_even(any_value(sh.jobs) / (SELECT count(*) FROM jobs WHERE is_active), 6)::DOUBLE AS coverage,
       round_even(avg(p.companies), 6)::DOUBLE AS mean_companies,
       round_even(avg(p.titles), 6)::DOUBLE AS mean_titles
FROM seg s JOIN per p ON p.user_id = s.user_id
LEFT JOIN shown sh ON sh.segment = s.segment AND sh.k = p.k
GROUP BY s.segment, p.k
"""
