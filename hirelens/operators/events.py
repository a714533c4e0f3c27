"""Event-log cleaning shared by features, labels, lists and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.schemas import EVENT_TYPES


def earliest_delivery(interactions: DataFrame) -> DataFrame:
    """One row per interaction_id: its earliest delivery (ties broken by content).

    Repeated deliveries normally differ only in ``received_at``; should two
    copies disagree, the earliest one represents the event, so the choice never
    depends on partitioning.  The minimum of a struct aggregates map-side, so
    a repeated id never gathers its copies before the shuffle.
    """
    cols = interactions.columns
    rest = [c for c in cols if c not in ("interaction_id", "received_at")]
    order = [c for c in ["received_at", *rest] if c in cols]
    return (
        interactions.groupBy("interaction_id")
        .agg(F.min(F.struct(*order)).alias("_e"))
        .select("interaction_id", *[F.col(f"_e.{c}").alias(c) for c in order])
        .select(*cols)
    )


def valid_events(interactions: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Events whose ``event_type`` is exactly one of ``types``, one row per interaction_id.

    Mis-spelled types are not corrected; among the valid copies of an id the
    earliest delivery counts.
    """
    types = types or EVENT_TYPES
    return earliest_delivery(interactions.where(F.col("event_type").isin(types)))


def dedupe_event_deliveries(interactions: DataFrame) -> DataFrame:
    """One row per interaction_id with the earliest ``received_at`` and a delivery count."""
    cols = [
        "user_id",
        "job_id",
        "event_type",
        "recommendation_request_id",
        "model_version",
        "created_at",
    ]
    return interactions.groupBy("interaction_id").agg(
        F.min(F.struct("received_at", *cols)).alias("_e"),
        F.count("*").alias("deliveries"),
    ).select("interaction_id", *[F.col(f"_e.{c}").alias(c) for c in cols], F.col("_e.received_at").alias("received_at"),
             "deliveries")
