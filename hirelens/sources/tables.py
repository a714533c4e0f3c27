"""Typed scans of the service tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied afterwards are pushed into the Parquet
    scan by Catalyst, so callers select only what they use.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written at its path yet; other faults must not pass for that."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).jobs``."""

    def __init__(self, spark: SparkSession, root: str):
        # Days, windows and as-of literals are defined in UTC; a session in
        # another zone would shift every day boundary.
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
