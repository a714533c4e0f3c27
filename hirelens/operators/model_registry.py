"""Stored rankers: reading them from the registry tables, and deciding which may be promoted.

The registry holds a few models however large the service tables grow, so their trees are read to
the driver and scored there as column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.evaluation import list_metric_table


def active_version(registry: DataFrame) -> str | None:
    """The active ranker activated last in ``model_versions``, or None."""
    rankers = registry.where((F.col("model_type") != "content-retrieval") & (F.col("status") == "active"))
    row = rankers.orderBy(F.desc_nulls_last("activated_at"), F.desc("model_id")).select("version").first()
    return row and row["version"]
