"""Streaming application of profile patches.

Each micro-batch validates its patches and appends them to a patch log, then
recomputes the profile view of the users it touched from the base tables and
every logged patch of those users.  Patches are always applied in
``(received_at, patch_id)`` order over the whole log and a repeated patch id
counts once, so the result does not depend on batch boundaries, late or
repeated deliveries, or replays after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators import profiles, snapshots
from hirelens.schemas import TABLES
from hirelens.streaming.state import latest_rows, read_log, run_available, write_batch


def read_patch_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(TABLES["profile_patches"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


VIEW_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("current_title", T.StringType()),
    T.StructField("years_experience", T.DoubleType()), T.StructField("location", T.StringType()),
    T.StructField("remote_preference", T.StringType()), T.StructField("minimum_salary", T.IntegerType()),
    T.StructField("salary_currency", T.StringType()),
    T.StructField("target_roles", T.ArrayType(T.StringType())), T.StructField("skills", T.ArrayType(T.StringType())),
])


class PatchApplier:
    """Applies patch micro-batches over base profile tables; state lives under ``out_dir``.

    Logs: ``patches`` (every received patch row), ``views`` (profile views of
    touched users) and ``rejects`` (invalid patches with their reason).
    """

    def __init__(self, users: DataFrame, stored_profiles: DataFrame, roles: DataFrame, links: DataFrame,
                 skills: DataFrame, out_dir: str, now):
        self.users, self.profiles, self.roles, self.links, self.skills = users, stored_profiles, roles, links, skills
        self.out_dir = out_dir.rstrip("/")
        self.now = now

    def _root(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, self._root("patches"), batch_id)
        logged = read_log(spark, self._root("patches"), TABLES["profile_patches"]).drop("batch_id")
        checked = profiles.validate_profile_patches(logged).persist()
        valid = checked.where(F.col("reject_reason").isNull())
        touched = batch.select("user_id").distinct()
        mine = valid.join(touched, "user_id", "left_semi")
        skills_now = profiles.extend_skills_from_names(self.skills, profiles.sent_skill_names(valid))
        users_now = profiles.ensure_users(self.users.join(touched, "user_id", "left_semi"), mine.select("user_id"),
                                          self.now)
        prof_now = profiles.patch_profiles(self.profiles.join(touched, "user_id", "left_semi"), mine, self.now)
        roles_now = profiles.replace_roles(self.roles.join(touched, "user_id", "left_semi"), mine)
        links_now = profiles.replace_skill_links(self.links.join(touched, "user_id", "left_semi"), mine, skills_now)
        view = snapshots.profile_view(users_now, prof_now, roles_now, links_now, skills_now)
        write_batch(view.select(*VIEW_SCHEMA.fieldNames()), self._root("views"), batch_id)
        write_batch(checked.where(F.col("reject_reason").isNotNull()).join(touched, "user_id", "left_semi")
                    .select("patch_id", "user_id", "reject_reason"), self._root("rejects"), batch_id)
        checked.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """The profile view of every user after every processed batch."""
        base = snapshots.profile_view(self.users, self.profiles, self.roles, self.links, self.skills)
        updated = latest_rows(read_log(spark, self._root("views"), VIEW_SCHEMA), ["user_id"])
        return base.select(*VIEW_SCHEMA.fieldNames()).join(updated.select("user_id"), "user_id", "left_anti") \
            .unionByName(updated.select(*VIEW_SCHEMA.fieldNames()))

    def rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("patch_id", T.LongType()), T.StructField("user_id", T.LongType()),
                               T.StructField("reject_reason", T.StringType())])
        return latest_rows(read_log(spark, self._root("rejects"), schema), ["patch_id"])


def run_patch_stream(stream: DataFrame, applier: PatchApplier, checkpoint: str) -> None:
    """Process the available patches into ``applier``'s logs, resuming from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(applier.apply)
    run_available(writer, checkpoint)
