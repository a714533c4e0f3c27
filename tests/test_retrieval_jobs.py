"""Stored encoder, refreshed index, retrieval cases and backtest over whole table folders."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest

from hirelens.operators import retrieval, snapshots
from hirelens.operators.recommend import query_documents
from hirelens.plans import refresh, serving
from hirelens.sources.tables import Tables


def _changed(folder, tmp_path, **tables):
    """A copy of ``folder`` by links, with some tables replaced."""
    for name in os.listdir(folder):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(folder, name), tmp_path / name)
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _tokens(text):
    return re.findall(r"[a-z0-9][a-z0-9+#.-]*", text.casefold())


def test_token_vectors_are_summed_at_unit_length(spark):
    rows = [("a", [3.0, 0.0]), ("b", [0.0, 2.0]), ("c", [1.0, float("nan")]), ("d", [1.0]), ("e", [None, 1.0]), ("f", None), ("g", [float("inf"), 0.0])]
    encoder = retrieval.usable_tokens(spark.createDataFrame(rows, "token string, vector array<float>"), 2)
    assert {r["token"] for r in encoder.collect()} == {"a", "b"}
    docs = spark.createDataFrame([(1, "A b B unknown"), (2, "c d"), (3, None), (4, "a a")], "id long, text string")
    found = {r["id"]: r["embedding"] for r in retrieval.token_embed(docs, "id", encoder, 2).collect()}
    assert found[1] == pytest.approx([0.6, 0.8]) and found[4] == [1.0, 0.0]
    assert found[2] == found[3] == [0.0, 0.0]


def test_retrieval_with_the_stored_encoder_equals_scoring_every_pair(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    encoder = {r["token"]: np.array(r["vector"], dtype=np.float64) for r in t.encoder_tokens.collect()
               if r["vector"] is not None and len(r["vector"]) == 64 and all(v is not None and math.isfinite(v) for v in r["vector"])}

    def embed(text):
        total = sum((encoder[x] for x in _tokens(text) if x in encoder), np.zeros(64))
        return total / (np.linalg.norm(total) or 1)

    jobs = retrieval.job_documents(snapshots.job_snapshots(t.jobs, t.job_skills, t.skills).where("is_active")).collect()
    jobs = sorted((r["job_id"], r["text"]) for r in jobs)
    ids, matrix = np.array([j for j, _ in jobs]), np.array([embed(text) for _, text in jobs])
    cand = snapshots.candidate_snapshots(t.users, t.candidate_profiles, t.candidate_target_roles, t.candidate_skills, t.skills)
    expected = {}
    for user in query_documents(t, cand).collect():
        scores = matrix @ embed(user["text"])
        expected[user["user_id"]] = ids[np.argsort(-np.round(scores, 9), kind="stable")[:7]].tolist()
    index = str(tmp_path / "index")
    found = serving.retrieve_with_encoder(spark, sf_small, k=7, index_dir=index).orderBy("user_id", "rank").collect()
    lists = {}
    for row in found:
        assert row["encoder"] == "tokens"
        lists.setdefault(row["user_id"], []).append(row["job_id"])
    assert lists == expected
    manifest = serving.index_manifest(spark, index)
    assert (manifest["encoder"], manifest["dim"], manifest["count"]) == ("tokens", 64, len(ids))


def test_retrieval_hashes_both_sides_without_usable_tokens(spark, sf_small, tmp_path):
    useless = spark.createDataFrame([(1, "python", [1.0, 2.0])], "token_id long, token string, vector array<float>")
    folder = _changed(sf_small, tmp_path, encoder_tokens=useless)
    found = serving.retrieve_with_encoder(spark, folder, k=5)
    assert {tuple(r) for r in found.drop("encoder").collect()} == {tuple(r) for r in serving.retrieve_top_jobs(spark, sf_small, k=5).collect()}
    assert {r["encoder"] for r in found.select("encoder").distinct().collect()} == {"hashing"}


def test_refreshed_index_equals_a_new_one_and_a_second_run_embeds_nothing(spark, sf_small, tmp_path):
    first = str(tmp_path / "first")
    rows = refresh.refresh_job_index(spark, sf_small, out_dir=first).collect()
    assert len({r["posting"] for r in rows}) == len(rows)
    assert {"added", "updated", "kept"} <= {r["action"] for r in rows}
    assert all((r["embedding"] is None) == (r["action"] == "removed") for r in rows)
    built = {r["job_id"]: r["embedding"] for r in serving.build_job_index(spark, first, index_dir=str(tmp_path / "new")).collect()}
    assert {r["job_id"]: r["embedding"] for r in spark.read.parquet(f"{first}/vectors.parquet").collect()} == built
    Tables(spark, sf_small).job_feed.write.parquet(f"{first}/job_feed.parquet")
    again = refresh.refresh_job_index(spark, first, index_dir=first, out_dir=str(tmp_path / "second"))
    assert {r["action"]: r["count"] for r in again.groupBy("action").count().collect()} == {"kept": len(built)}


def test_recommendations_from_a_stored_index_are_the_same(spark, sf_small, tmp_path):
    serving.build_job_index(spark, sf_small, index_dir=str(tmp_path))
    stored = serving.recommend_all_users(spark, sf_small, index_dir=str(tmp_path))
    assert stored.exceptAll(serving.recommend_all_users(spark, sf_small)).isEmpty()


def test_retrieval_cases_count_only_active_known_postings(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    job = t.jobs.where("is_active and external_id is not null").orderBy("job_id").first()
    idle = t.jobs.where("not is_active and external_id is not null").orderBy("job_id").first()
    row = (["x"], [], None, None, None)
    cases = [(1, [job["title"]], ["Python", None, " sql "], 3.0, job["location"], "", [job["external_id"], job["external_id"], "no such posting"]),
             (2, *row, [idle["external_id"]]), (3, *row, [])]
    folder = _changed(sf_small, tmp_path, evaluation_cases=spark.createDataFrame(cases, t.evaluation_cases.schema))
    found = serving.evaluate_retrieval_cases(spark, folder).collect()
    assert {(r["segment"], r["k"], r["cases"]) for r in found} == {(s, k, 1) for s in ("all", "remote_preference:unknown") for k in (5, 10, 20)}
    assert all(r["recall"] in (0.0, 1.0) for r in found)


def test_approximate_search_ranks_each_query_in_one_place(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 8))

    def vectors(n):
        v = centers[np.arange(n) % 6] + 0.2 * rng.normal(size=(n, 8))
        return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)

    users, jobs = vectors(60), vectors(900)
    queries, items = (spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(m)], f"{c} long, embedding array<float>")
                      for c, m in (("user_id", users), ("job_id", jobs)))
    found = retrieval.approx_top_k_similar(queries, items, 20, len(jobs), clusters=6, block_rows=100)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "CoGroup" not in plan  # no lists of single clusters are shuffled and merged
    exact = users.astype(float) @ jobs.astype(float).T
    lists = {}
    for r in found.orderBy("user_id", "rank").collect():
        assert math.isclose(r["score"], exact[r["user_id"], r["job_id"]], abs_tol=1e-9)
        lists.setdefault(r["user_id"], []).append(r["job_id"])
    assert len(lists) == 60 and all(len(set(jobs_of)) == 20 for jobs_of in lists.values())
    recall = [len(set(jobs_of) & set(np.argsort(-exact[u])[:20])) / 20 for u, jobs_of in lists.items()]
    assert np.mean(recall) >= 0.95 and min(recall) >= 0.8
