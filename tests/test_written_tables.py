"""Jobs write their tables, and running them again over the result adds nothing."""

from __future__ import annotations

import os

import pytest
from hirelens.plans import catalog, profiles, training


def _beside(source: str, changed: str) -> None:
    """Complete the folder ``changed`` with links to all tables of ``source`` that it lacks."""
    for name in os.listdir(source):
        if not os.path.exists(f"{changed}/{name}"):
            os.symlink(f"{source}/{name}", f"{changed}/{name}")


def _same(spark, first: str, second: str, tables: list[str]) -> None:
    for name in tables:
        a, b = (spark.read.parquet(f"{d}/{name}.parquet") for d in (first, second))
        a, b = (d.drop("updated_at") for d in (a, b))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty(), name


def test_a_feed_loaded_twice_adds_nothing(spark, sf_small, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    jobs = catalog.load_job_feed(spark, sf_small, out_dir=first)
    assert jobs.count() > spark.read.parquet(f"{sf_small}/jobs.parquet").count()
    _beside(sf_small, first)
    catalog.load_job_feed(spark, first, out_dir=second)
    _same(spark, first, second, ["jobs", "skills", "job_skills", "job_feed_quarantine"])


def test_patches_applied_twice_change_nothing(spark, sf_small, tmp_path):
    first, second, lists = (str(tmp_path / n) for n in ("first", "second", "lists"))
    view = profiles.apply_profile_patches(spark, sf_small, out_dir=first)
    roles = profiles.replace_profile_lists(spark, sf_small, out_dir=lists)
    tables = ["candidate_target_roles", "candidate_skills", "skills"]
    _same(spark, first, lists, tables)
    assert roles.count() == spark.read.parquet(f"{first}/candidate_target_roles.parquet").count()
    _beside(sf_small, first)
    assert profiles.apply_profile_patches(spark, first, out_dir=second).exceptAll(view).isEmpty()
    _same(spark, first, second, [*tables, "users", "candidate_profiles", "profile_patch_rejects"])


def test_training_rows_are_written(spark, sf_small, tmp_path):
    rows = training.build_training_set(spark, sf_small, out_path=str(tmp_path / "rows.jsonl"))
    assert spark.read.text(str(tmp_path / "rows.jsonl")).count() == rows.count() > 0
    assert all(f.name.endswith(".gz") for f in (tmp_path / "rows.jsonl").glob("part-*"))
