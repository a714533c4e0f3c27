"""Small exact cases for the operators, on rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.operators import catalog, events, features, profiles, retrieval
from hirelens.operators import evaluation
from hirelens.schemas import TABLES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def interactions(spark, rows):
    """Interaction rows ``(id, user, job, type, request, created_at)``; received one second later."""
    full = [(i, u, j, t, r, None, c, c + dt.timedelta(seconds=1)) for i, u, j, t, r, c in rows]
    return spark.createDataFrame(full, TABLES["interactions"])


def test_latency_percentile_rounds_the_index_half_to_even(spark):
    reqs = spark.createDataFrame(
        [(i, 1, "m", "r", 1, 1, v, False, T0) for i, v in enumerate([1, 2, 3, 4, None])],
        TABLES["recommendation_requests"],
    )
    out = {r["group"]: r for r in evaluation.latency_percentiles(reqs).collect()}
    assert out["all"]["requests"] == 4
    assert out["all"]["p50"] == 3
    assert out["all"]["p99"] == 4


def test_user_window_is_closed_at_both_ends_and_counts_each_event_once(spark):
    as_of = T0
    ev = interactions(spark, [
        (1, 7, 1, "click", None, as_of - dt.timedelta(days=7)),  # first instant of the 7-day window
        (2, 7, 1, "click", None, as_of - dt.timedelta(days=7, microseconds=1)),  # just outside 7 days
        (3, 7, 1, "save", None, as_of),  # at the cutoff: counts
        (4, 7, 1, "save", None, as_of + dt.timedelta(microseconds=1)),  # after the cutoff: never counts
        (5, 7, 1, "Click", None, as_of),  # mis-cased type: ignored
        (3, 7, 1, "save", None, as_of),  # a repeated delivery of event 3
    ])
    cut = spark.createDataFrame([(7, as_of)], "user_id long, as_of timestamp")
    row = features.user_activity_features(cut, ev).collect()[0]
    assert row["user_interaction_count_7d"] == 2.0
    assert row["user_interaction_count_30d"] == 3.0
    assert row["user_save_rate_30d"] == pytest.approx(1 / 3)


def test_label_counts_saves_at_or_after_the_request(spark):
    reqs = spark.createDataFrame([(10, 1, "m", "r", 3, 3, 5, False, T0)], TABLES["recommendation_requests"])
    items = spark.createDataFrame([(10, 1, 1, 0.5, 0.9), (10, 2, 2, 0.4, 0.8), (10, 3, 3, None, 0.7)],
                                  TABLES["recommendation_items"])
    ev = interactions(spark, [
        (1, 1, 1, "save", 10, T0),  # exactly at request time: positive
        (2, 1, 2, "apply", 10, T0 - dt.timedelta(seconds=1)),  # before the request: not a label
        (3, 1, 3, "apply", 99, T0 + dt.timedelta(days=3)),  # another request: not a label
    ])
    labels = {r["job_id"]: r["label"] for r in features.label_served_items(reqs, items, ev).collect()}
    assert labels == {1: 1, 2: 0, 3: 0}


def test_earliest_delivery_represents_a_repeated_id(spark):
    ev = spark.createDataFrame([
        (1, 5, 9, "click", None, None, T0, T0 + dt.timedelta(hours=2)),
        (1, 5, 9, "click", None, None, T0, T0 + dt.timedelta(hours=1)),
        (2, 5, 9, "click", None, None, T0, T0),  # same content, distinct id: a genuine repeat
    ], TABLES["interactions"])
    out = {r["interaction_id"]: r for r in events.dedupe_event_deliveries(ev).collect()}
    assert out[1]["deliveries"] == 2
    assert out[1]["received_at"] == T0 + dt.timedelta(hours=1)
    assert out[2]["deliveries"] == 1


def _brute_top_k(q, items, ids, k):
    s = q @ items.T
    out = []
    for r in range(len(q)):
        order = sorted(range(len(ids)), key=lambda i: (-round(s[r, i], 9), ids[i]))[:k]
        out.append([(ids[i], s[r, i]) for i in order])
    return out


@pytest.mark.parametrize("use_broadcast", [False, True])
def test_top_k_matches_brute_force_with_ties(spark, use_broadcast):
    rng = np.random.default_rng(7)
    items = rng.normal(size=(40, 8))
    items[5] = items[3]  # identical vectors tie exactly; the smaller id wins
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    items[11] = 0.0  # a zero vector scores 0 everywhere
    q = rng.normal(size=(9, 8))
    q /= np.linalg.norm(q, axis=1, keepdims=True)
    q[2] = 0.0  # a zero query still gets k rows, ordered by id
    ids = [100 + i for i in range(40)]
    idf = spark.createDataFrame([(ids[i], items[i].astype(np.float32).tolist()) for i in range(40)],
                                "job_id long, embedding array<float>")
    qdf = spark.createDataFrame([(i, q[i].astype(np.float32).tolist()) for i in range(9)],
                                "user_id long, embedding array<float>")
    got = retrieval.top_k_similar(qdf, idf, 15, 40, 9, block_rows=16, dim=8 if use_broadcast else None).collect()
    f32 = lambda m: m.astype(np.float32).astype(np.float64)
    want = _brute_top_k(f32(q), f32(items), ids, 15)
    for u in range(9):
        rows = sorted((r for r in got if r["user_id"] == u), key=lambda r: r["rank"])
        assert [r["job_id"] for r in rows] == [i for i, _ in want[u]]
        assert [r["rank"] for r in rows] == list(range(1, 16))
        assert np.allclose([r["score"] for r in rows], [s for _, s in want[u]])


@pytest.mark.parametrize("dim", [6, None])
def test_top_k_copies_no_vectors_for_each_block(spark, dim):
    rng = np.random.default_rng(3)
    q, items = rng.normal(size=(30, 6)), rng.normal(size=(50, 6))
    idf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "job_id long, embedding array<double>")
    qdf = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], "user_id long, embedding array<double>")
    top = retrieval.top_k_similar(qdf, idf, 7, 50, 30, block_rows=8, dim=dim)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan
    got = {(r["user_id"], r["rank"]): r["job_id"] for r in top.collect()}
    want = _brute_top_k(q, items, list(range(50)), 7)
    assert got == {(u, i + 1): job for u in range(30) for i, (job, _) in enumerate(want[u])}


def test_hash_embed_buckets_and_norm(spark):
    docs = spark.createDataFrame([(1, "Python"), (2, "!!! ???"), (3, "c++ C++ next.js")], "id long, text string")
    rows = {r["id"]: np.asarray(r["embedding"]) for r in retrieval.hash_embed(docs, "id").collect()}
    assert np.argmax(rows[1]) == 166 and np.isclose(np.linalg.norm(rows[1]), 1.0)
    assert not rows[2].any()
    assert np.isclose(np.linalg.norm(rows[3]), 1.0)


def test_feed_lines_are_parsed_and_rejected_with_reasons(spark):
    base = {c: None for c in TABLES["job_feed"].fieldNames()}

    def line(i, ext, posted):
        return {**base, "line_id": i, "fetched_at": T0, "external_id": ext, "title": "t", "posted_at": posted}

    rows = [line(1, "a", "2026-02-01T09:30:00"), line(2, "b", "2026-02-30T09:00:00"),
            line(3, "c", "2026-02-01"), line(4, "d", "2026-02-01T09:00:00+02:00"), line(5, None, "2026-02-01T09:00:00"),
            line(6, "e", ""), {**base, "line_id": 7, "fetched_at": T0}]
    feed = spark.createDataFrame([tuple(r[c] for c in TABLES["job_feed"].fieldNames()) for r in rows],
                                 TABLES["job_feed"])
    out = {r["line_id"]: r for r in catalog.read_job_feed(feed).collect()}
    assert 7 not in out  # blank line
    assert out[1]["reject_reason"] is None and out[1]["posted_at"] == dt.datetime(2026, 2, 1, 9, 30)
    assert out[2]["reject_reason"] == "bad_posted_at"
    assert out[3]["reject_reason"] == "bad_posted_at"
    assert out[4]["reject_reason"] == "bad_posted_at"
    assert out[5]["reject_reason"] == "missing_external_id"
    assert out[6]["reject_reason"] is None and out[6]["posted_at"] is None
    assert out[1]["skills"] == []


def test_patch_validation_reports_the_first_failing_rule(spark):
    schema = TABLES["profile_patches"]

    def patch(pid, **kw):
        row = {c: None for c in schema.fieldNames()}
        row.update(patch_id=pid, received_at=T0, user_id=1, unknown_fields=[])
        row.update(kw)
        return tuple(row[c] for c in schema.fieldNames())

    df = spark.createDataFrame([
        patch(1, target_roles=["  Data   Engineer ", "ML"]),
        patch(2, unknown_fields=["x"], skills=[" "]),
        patch(3, skills=["Go", "go "]),
        patch(4, years_experience=80.0, minimum_salary=10_000_000, salary_currency="EUR"),
        patch(5, years_experience=-1.0),
        patch(6, remote_preference="Remote"),
        patch(6, remote_preference="Remote"),  # the same patch delivered twice
    ], schema)
    out = {r["patch_id"]: r for r in profiles.validate_profile_patches(df).collect()}
    assert len(out) == 6
    assert out[1]["reject_reason"] is None and out[1]["target_roles"] == ["Data Engineer", "ML"]
    assert out[2]["reject_reason"] == "unknown_field"
    assert out[3]["reject_reason"] == "duplicate_value"
    assert out[4]["reject_reason"] is None
    assert out[5]["reject_reason"] == "years_out_of_range"
    assert out[6]["reject_reason"] == "bad_preference"


def test_candidate_document_prints_years_as_a_double(spark):
    snaps = spark.createDataFrame(
        [(1, ["Data Engineer"], ["python", "sql"], 3.0, "Kraków", None), (2, [], [], None, "", "remote")],
        "user_id long, target_roles array<string>, skills array<string>, years_experience double, "
        "location string, remote_preference string",
    )
    docs = {r["user_id"]: r["text"] for r in retrieval.candidate_documents(snaps).collect()}
    assert docs[1] == ("Target roles: Data Engineer\nSkills: python, sql\nExperience: 3.0 years\n"
                       "Location: Kraków\nWork preference: any")
    assert docs[2] == "Target roles: \nSkills: \nExperience: not specified\nLocation: not specified\n" \
                      "Work preference: remote"


def test_upsert_is_idempotent_except_update_time(spark):
    base = {c: None for c in TABLES["job_feed"].fieldNames()}
    lines = [
        {**base, "line_id": 1, "fetched_at": T0, "external_id": "x", "title": "Old", "company_name": "C",
         "description": "d", "posted_at": "2026-01-01T00:00:00"},
        {**base, "line_id": 2, "fetched_at": T0, "external_id": "x", "title": "New", "company_name": "C",
         "description": "d", "posted_at": ""},
    ]
    feed = spark.createDataFrame([tuple(r[c] for c in TABLES["job_feed"].fieldNames()) for r in lines],
                                 TABLES["job_feed"])
    jobs = spark.createDataFrame([], TABLES["jobs"])
    once = catalog.upsert_jobs(jobs, catalog.read_job_feed(feed), "2026-04-07 00:00:00")
    twice = catalog.upsert_jobs(once, catalog.read_job_feed(feed), "2026-04-08 00:00:00")
    a, b = once.collect(), twice.collect()
    assert len(a) == len(b) == 1
    assert a[0]["title"] == "New" and a[0]["posted_at"] is None
    assert a[0]["job_id"] == b[0]["job_id"]
    assert {k: v for k, v in a[0].asDict().items() if k != "updated_at"} == \
           {k: v for k, v in b[0].asDict().items() if k != "updated_at"}


def test_constraint_audit_reports_each_planted_break(spark):
    from hirelens.operators import constraints

    users = spark.createDataFrame([(1, "a", None, T0, T0), (1, "b", None, T0, T0), (2, "a", "x" * 400, T0, T0)],
                                  TABLES["users"])
    profiles_df = spark.createDataFrame([(3, None, -1.0, None, "Remote", None, None, T0, T0)],
                                        TABLES["candidate_profiles"])
    out = {(r["table_name"], r["rule"], r["columns"]) for r in
           constraints.check_constraints({"users": users, "candidate_profiles": profiles_df}).collect()}
    assert out == {
        ("users", "primary_key_repeated", "user_id"),
        ("users", "unique_repeated", "auth_provider_id"),
        ("users", "too_long", "email"),
        ("candidate_profiles", "foreign_key_missing", "user_id"),
        ("candidate_profiles", "years_experience_not_negative", "years_experience"),
        ("candidate_profiles", "remote_preference_in_set", "remote_preference"),
    }


def test_approximate_reach_is_within_tolerance_of_exact(spark, sf_mid):
    from hirelens.plans import analytics
    from hirelens.sources.tables import Tables

    approx = analytics.approx_distinct_users_per_job(spark, sf_mid)
    ev = Tables(spark, sf_mid).interactions.where(F.col("event_type").isin("click", "save", "apply"))
    exact = ev.groupBy("job_id").agg(F.countDistinct("user_id").alias("exact"))
    rows = approx.join(exact, "job_id", "full_outer").collect()
    assert rows and all(r["users"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        limit = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["users"] - r["exact"]) <= limit


def test_approximate_top_k_recall_against_exact(spark, sf_mid):
    from hirelens.plans import serving

    exact = serving.retrieve_top_jobs(spark, sf_mid)
    approx = serving.approx_top_jobs(spark, sf_mid)
    per_user = exact.alias("e").join(approx.alias("a"), ["user_id", "job_id"], "left").groupBy("user_id").agg(
        (F.count("a.rank") / F.count("*")).alias("recall"))
    stats = per_user.agg(F.avg("recall").alias("mean"), F.min("recall").alias("worst")).collect()[0]
    assert stats["mean"] >= 0.95 and stats["worst"] >= 0.80
    sizes = approx.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("job_id").alias("d")).collect()
    assert all(r["n"] == r["d"] == 200 for r in sizes)


def test_feed_links_keep_first_occurrence_and_never_change_old_links(spark):
    base = {c: None for c in TABLES["job_feed"].fieldNames()}
    line = {**base, "line_id": 1, "fetched_at": T0, "external_id": "x", "title": "t", "company_name": "c",
            "description": "d",
            "skills": [("Python ", True), ("python", False), ("Big\tData", None), ("Go", True)]}
    feed = spark.createDataFrame([tuple(line[c] for c in TABLES["job_feed"].fieldNames())], TABLES["job_feed"])
    records = catalog.read_job_feed(feed)
    skills = spark.createDataFrame([(1, "python", "Python"), (2, "go", "Go")], TABLES["skills"])
    jobs = catalog.upsert_jobs(spark.createDataFrame([], TABLES["jobs"]), records, "2026-04-07 00:00:00")
    job_id = jobs.collect()[0]["job_id"]
    old = spark.createDataFrame([(job_id, 2, False, 0.3)], TABLES["job_skills"])  # an existing link
    new_skills = catalog.upsert_skills(skills, records)
    names = {r["normalized"]: r for r in new_skills.collect()}
    assert names["big data"]["display_name"] == "Big Data" and len(names) == 3
    links = {r["skill_id"]: r for r in catalog.link_job_skills(old, records, jobs, new_skills).collect()}
    assert links[1]["required"] is True and links[1]["weight"] == 1.0
    assert links[names["big data"]["skill_id"]]["required"] is False
    assert links[names["big data"]["skill_id"]]["weight"] == pytest.approx(0.9)
    assert links[2]["required"] is False and links[2]["weight"] == 0.3


def test_filter_jobs_wildcards_and_null_columns(spark):
    def job(j, location, mode, posted, active=True):
        row = {c: None for c in TABLES["jobs"].fieldNames()}
        row.update(job_id=j, title="t", company_name="c", description="d", location=location, remote_mode=mode,
                   posted_at=posted, is_active=active, created_at=T0, updated_at=T0)
        return tuple(row[c] for c in TABLES["jobs"].fieldNames())

    jobs = spark.createDataFrame([
        job(1, "Remote - Europe", "remote", T0), job(2, "Zürich", "hybrid", T0), job(3, None, "remote", T0),
        job(4, "remote - US", None, None), job(5, "Remote - Asia", "remote", T0, active=False),
    ], TABLES["jobs"])
    ids = lambda **kw: sorted(r["job_id"] for r in catalog.filter_jobs(jobs, **kw).collect())
    assert ids(location="  REMOTE ") == [1, 4]
    assert ids(location="z_rich") == [2]
    assert ids(location="re%e") == [1, 4]
    assert ids(remote_mode="remote") == [1, 3]
    assert ids(posted_after="2026-03-01 12:00:00") == [1, 2, 3]
    assert ids() == [1, 2, 3, 4]


def test_job_document_ignores_skill_order_and_marks_missing_fields(spark):
    snaps = spark.createDataFrame(
        [(1, "Data Engineer", "Acme", "Build pipelines.", "", None, "senior", ["sql", "python"]),
         (2, "Data Engineer", "Acme", "Build pipelines.", "", None, "senior", ["python", "sql", "python"])],
        "job_id long, title string, company_name string, description string, location string, "
        "remote_mode string, seniority string, skills array<string>",
    )
    docs = {r["job_id"]: r["text"] for r in retrieval.job_documents(snaps).collect()}
    assert docs[1] == docs[2] == ("Title: Data Engineer\nCompany: Acme\nLocation: not specified\n"
                                  "Work mode: not specified\nSeniority: senior\nSkills: python, sql\n"
                                  "Description: Build pipelines.")


def test_wide_lists_are_shuffled_for_one_join_only(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = spark.createDataFrame([(1, 2, 3, T0, 0.5, 1)],
                                      "request_id long, user_id long, job_id long, as_of timestamp, retrieval_score double, retrieval_position int")
        cand = spark.createDataFrame([(2, ["dev"], ["sql"], 1.0, "x", "any")],
                                     "user_id long, target_roles array<string>, skills array<string>, years_experience double, location string, remote_preference string")
        jobs = spark.createDataFrame([(3, "dev", ["sql"], ["sql"], "x", "remote", T0, T0)],
                                     "job_id long, title string, skills array<string>, required_skills array<string>, location string, remote_mode string, posted_at timestamp, created_at timestamp")
        events = spark.createDataFrame([(7, 2, 3, "click", T0, T0)],
                                       "interaction_id long, user_id long, job_id long, event_type string, created_at timestamp, received_at timestamp")
        out = features.build_features(pairs, cand, jobs, events)
        plan = out._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moved = [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
        assert moved and not [m for m in moved if "c_skills" in m and "j_skills" in m]
        row = out.first()
        assert (row["skill_overlap_count"], row["job_click_count_30d"], row["user_interaction_count_7d"]) == (1.0, 1.0, 1.0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def moved_columns(df):
    """The columns that each shuffle of a plan moves."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]


@pytest.fixture
def one_pair(spark):
    """A served pair without a time, its profile and its job; no side is small enough to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs = spark.createDataFrame([(1, 2, 3, None, 0.5, 1)],
                                  "request_id long, user_id long, job_id long, as_of timestamp, retrieval_score double, retrieval_position int")
    cand = spark.createDataFrame([(2, ["dev"], ["sql"], 1.0, "x", "any")],
                                 "user_id long, target_roles array<string>, skills array<string>, years_experience double, location string, remote_preference string")
    jobs = spark.createDataFrame([(3, "dev", ["sql"], ["sql"], "x", "remote", T0, T0)],
                                 "job_id long, title string, skills array<string>, required_skills array<string>, location string, remote_mode string, posted_at timestamp, created_at timestamp")
    yield pairs, cand, jobs
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_profile_lists_are_not_shuffled_for_each_pair(spark, one_pair):
    matched = features.match_features(*one_pair, keep=["user_id", "job_id"])
    events = interactions(spark, [(7, 2, 3, "click", None, T0)])
    built = features.build_features(*one_pair, events)
    for out in (matched, built):
        moved = moved_columns(out)
        assert moved and not [m for m in moved if "c_skills" in m and "job_id" in m]
        row = out.first()  # the profile counts although the time is unknown
        assert (row["skill_overlap_count"], row["same_location"], row["user_years_experience"]) == (1.0, 1.0, 1.0)


def test_vector_length_is_summed_once_for_each_vector(spark, tmp_path):
    rows = [(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, None), (4, [])]
    spark.createDataFrame(rows, "id long, embedding array<float>").write.parquet(str(tmp_path / "v"))
    out = retrieval.normalize_vectors(spark.read.parquet(str(tmp_path / "v")))
    assert dict(map(tuple, out.collect())) == {1: [pytest.approx(0.6), pytest.approx(0.8)], 2: [0.0, 0.0], 3: None, 4: []}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "transform(" in line and "aggregate(" in line]


def test_constraint_audit_counts_keys_in_tasks_of_bounded_size(spark, monkeypatch):
    from hirelens.operators import constraints

    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 100)
    rows = spark.range(1000).union(spark.range(3)).withColumnRenamed("id", "user_id")
    repeated = constraints.repeated_keys(rows, "users", "primary_key_repeated", ["user_id"], rows.count())
    assert sorted((r["row_key"], r["detail"]) for r in repeated.collect()) == [(f"user_id={i}", "rows=2") for i in range(3)]
    assert repeated.rdd.getNumPartitions() == 11
    child = spark.createDataFrame([(1, 5), (2, 5000), (3, 5000), (4, None)], "role_id long, user_id long")
    assert sorted(r["role_id"] for r in constraints.orphans(child, "user_id", rows).collect()) == [2, 3]
