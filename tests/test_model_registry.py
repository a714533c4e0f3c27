"""Stored rankers: trees, the active version, promotion decisions and missing models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hirelens.operators import model_registry
from hirelens.schemas import FEATURE_NAMES, FEATURE_SCHEMA_VERSION, TABLES

RETRIEVAL = FEATURE_NAMES.index("retrieval_score")


def stump(below, above):
    """One split of the retrieval score at 0.5; None leaves the child out."""
    leaves = [(0, p, None, None, v) for p, v in ((2, below), (3, above)) if v is not None]
    return [(0, 1, RETRIEVAL, 0.5, None), *leaves]


@pytest.fixture(scope="module")
def artifacts(spark):
    rows = [
        ("good", FEATURE_SCHEMA_VERSION, FEATURE_NAMES, stump(0.0, 1.0)),
        ("same", FEATURE_SCHEMA_VERSION, FEATURE_NAMES, stump(0.0, 2.0)),
        ("reversed", FEATURE_SCHEMA_VERSION, FEATURE_NAMES, stump(1.0, 0.0)),
        ("old schema", "features-v000", FEATURE_NAMES, stump(0.0, 1.0)),
        ("torn tree", FEATURE_SCHEMA_VERSION, FEATURE_NAMES, stump(0.0, None)),
        ("empty", FEATURE_SCHEMA_VERSION, FEATURE_NAMES, []),
    ]
    return spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)], TABLES["ranker_artifacts"])


@pytest.fixture(scope="module")
def eval_rows(spark):
    rows = spark.createDataFrame([(1, 1, 1, 0.9), (1, 2, 0, 0.5)], "request_id long, job_id long, label int, retrieval_score double")
    return rows.select("*", *[F.lit(0.0).alias(n) for n in FEATURE_NAMES if n != "retrieval_score"])


def test_active_version_is_the_ranker_activated_last(spark):
    rows = [(1, "a", "ranker", "active", "2026-01-01"), (2, "b", "ranker", "active", None), (3, "c", "ranker", "candidate", "2026-03-01"),
            (4, "d", "content-retrieval", "active", "2026-04-01"), (5, "e", "ranker", "active", "2026-01-01")]
    registry = spark.createDataFrame(rows, "model_id long, version string, model_type string, status string, activated_at string")
    assert model_registry.active_version(registry) == "e"
    assert model_registry.active_version(registry.where("false")) is None


def test_scoring_without_a_saved_model_uses_the_content_score(spark, sf_small, tmp_path):
    from hirelens.plans import training

    out = training.score_with_fallback(spark, sf_small, str(tmp_path / "none"))
    assert out.where("NOT fallback_used OR score IS NULL").isEmpty() and not out.isEmpty()
