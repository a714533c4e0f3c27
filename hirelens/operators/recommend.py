"""Candidate retrieval and content-scored recommendations for every user at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators import retrieval, snapshots
from hirelens.operators.features import match_features
from hirelens.operators.scoring import content_score_column, match_reasons_column, rank_top_n, similarity
from hirelens.schemas import CONTENT_MODEL_VERSION, RETRIEVAL_VERSION
from hirelens.sources.tables import Tables


@dataclass
class Retrieval:
    """Retrieval output and the sizes the caller needs."""

    top: DataFrame  # user_id, rank, job_id, score
    candidate_count: int
    cand_snaps: DataFrame
    job_snaps: DataFrame


def job_index(job_snaps: DataFrame, dim: int = 384, hash_name: str = "md5") -> DataFrame:
    """``job_id, embedding`` for active jobs: hashed, unit-length job documents."""
    active = job_snaps.where(F.col("is_active"))
    return retrieval.hash_embed(retrieval.job_documents(active), "job_id", dim, hash_name)


def query_documents(t: Tables, cand_snaps: DataFrame) -> DataFrame:
    """``user_id, text`` of eligible users' profiles."""
    eligible = snapshots.eligible_candidates(t.users, t.candidate_target_roles, t.candidate_skills, t.skills)
    return retrieval.candidate_documents(cand_snaps.join(eligible.select("user_id"), "user_id", "left_semi"))


def query_vectors(t: Tables, cand_snaps: DataFrame, dim: int = 384, hash_name: str = "md5") -> DataFrame:
    """``user_id, embedding`` for eligible users' profile documents."""
    return retrieval.hash_embed(query_documents(t, cand_snaps), "user_id", dim, hash_name)


def retrieve_top_jobs(t: Tables, k: int = 200, dim: int = 384, hash_name: str = "md5",
                      block_rows: int = 4096, jobs: DataFrame | None = None, users: DataFrame | None = None,
                      index: DataFrame | None = None) -> Retrieval:
    """Exact cosine top-k active jobs for every eligible user's profile vector.

    ``jobs`` replaces the folder's catalog, ``users(user_id)`` narrows the queries, and
    ``index(job_id, embedding)`` gives stored vectors of the active jobs, which are then not embedded again.

    Two scalar counts are taken first: active jobs (exact, it bounds k) and
    users (an upper bound on queries, it only sizes the blocks).
    """
    cand = snapshots.candidate_snapshots(
        t.users, t.candidate_profiles, t.candidate_target_roles, t.candidate_skills, t.skills
    )
    catalog = t.jobs if jobs is None else jobs
    jobs = snapshots.job_snapshots(catalog, t.job_skills, t.skills)
    items = job_index(jobs, dim, hash_name) if index is None else index.select("job_id", "embedding")
    n_active = (catalog.where(F.col("is_active")) if index is None else index).count()
    n_users = t.users.count()
    asking = cand if users is None else cand.join(users, "user_id", "left_semi")
    top = retrieval.top_k_similar(
        query_vectors(t, asking, dim, hash_name),
        items,
        k,
        n_items=n_active,
        n_queries=n_users,
        block_rows=block_rows,
        dim=dim,
    )
    return Retrieval(top=top, candidate_count=max(0, min(k, n_active)), cand_snaps=cand, job_snaps=jobs)


def recommend_content(t: Tables, as_of, limit: int = 20, k: int = 200, dim: int = 384,
                      hash_name: str = "md5", index: DataFrame | None = None) -> DataFrame:
    """Top ``limit`` active jobs per eligible user, by content score, with reasons.

    One row per (user_id, position): job_id, unrounded score, match_reasons,
    candidate_count and the model and retrieval versions.
    """
    r = retrieve_top_jobs(t, k, dim, hash_name, index=index)
    pairs = r.top.select(
        "user_id",
        "job_id",
        F.lit(as_of).cast("timestamp").alias("as_of"),
        F.col("score").alias("retrieval_score"),
        F.col("rank").alias("retrieval_position"),
    )
    feats = match_features(
        pairs, r.cand_snaps, r.job_snaps,
        keep=["user_id", "job_id", "j_posted_at", "j_created_at", F.col("retrieval_position").alias("retrieval_rank")],
    )
    sim = similarity(F.col("retrieval_score"))
    scored = feats.select(
        "user_id",
        "job_id",
        "retrieval_rank",
        F.col("retrieval_score"),
        F.coalesce("j_posted_at", "j_created_at").alias("recency"),
        content_score_column(sim).alias("score"),
        match_reasons_column(sim).alias("match_reasons"),
    )
    top = rank_top_n(scored, "user_id", limit, score="score", recency="recency", tie="retrieval_rank")
    return top.select(
        "user_id",
        F.col("position").cast("int").alias("position"),
        "job_id",
        "score",
        "match_reasons",
        F.lit(r.candidate_count).cast("int").alias("candidate_count"),
        F.lit(CONTENT_MODEL_VERSION).alias("model_version"),
        F.lit(RETRIEVAL_VERSION).alias("retrieval_version"),
        "retrieval_score",
        "retrieval_rank",
    )
