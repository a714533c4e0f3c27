"""Metrics of retrieved lists against the jobs that users saved or applied to."""

from __future__ import annotations

import math
import re

import pytest

from hirelens.operators import evaluation


@pytest.fixture
def lists(spark):
    """Lists of users 1 to 3 and relevant jobs of users 1, 2 and 4, joined as large tables are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    top = spark.createDataFrame([(user, rank, 10 * rank, 1.0 / rank) for user in (1, 2, 3) for rank in (1, 2, 3)],
                                "user_id long, rank int, job_id long, score double")
    relevant = spark.createDataFrame([(1, 20), (1, 99), (2, 77), (4, 10)], "user_id long, job_id long")
    yield top, relevant
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _keys_moved_by(df):
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())}


def test_truth_set_counts_relevant_jobs_that_were_not_retrieved(lists):
    found = evaluation.truth_set_metrics(*lists)
    assert _keys_moved_by(found) == {"user_id"}
    rows = {r["user_id"]: r for r in found.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["relevant"] == 2 and rows[1]["recall"] == 0.5 and rows[1]["mrr"] == 0.5
    assert rows[1]["ndcg"] == pytest.approx((1 / math.log2(3)) / (1 + 1 / math.log2(3)))
    assert (rows[2]["relevant"], rows[2]["recall"], rows[2]["ndcg"], rows[2]["mrr"]) == (1, 0.0, 0.0, 0.0)


def test_ranked_lists_count_only_retrieved_jobs(lists):
    found = evaluation.ranked_list_metrics(*lists)
    assert _keys_moved_by(found) == {"user_id"}
    rows = {(r["user_id"], r["k"]): r for r in found.collect()}
    assert set(rows) == {(user, k) for user in (1, 2) for k in (5, 10, 20)}
    assert rows[1, 5]["recall"] == 1.0 and rows[1, 5]["ndcg"] == pytest.approx(1 / math.log2(3))
    assert rows[2, 5]["recall"] == rows[2, 5]["mrr"] == 0.0


def test_only_shown_ranks_are_joined_with_the_jobs(spark, lists):
    top, relevant = lists
    jobs = spark.createDataFrame([(10 * i, f"company {i % 2}", f"title {i}") for i in (1, 2, 3)], "job_id long, company_name string, title string")
    profiles = spark.createDataFrame([(1, "remote"), (2, None)], "user_id long, remote_preference string")
    found = evaluation.evaluate_retrieval(top, relevant, profiles, jobs, 4, ks=(1, 2))
    assert re.search(r"Filter \(.*rank#\d+ <= 2\)", found._jdf.queryExecution().executedPlan().toString())
    rows = {(r["segment"], r["k"]): r for r in found.collect()}
    assert rows["all", 2]["cases"] == 2 and rows["all", 2]["coverage"] == 0.5 and rows["all", 1]["coverage"] == 0.25
    assert rows["all", 2]["mean_companies"] == 2.0 and rows["remote_preference:remote", 2]["recall"] == 1.0
