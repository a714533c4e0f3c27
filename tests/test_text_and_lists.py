"""Case folding, feed timestamps, keyless jobs and whole request lists."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from hirelens.functions.text import casefold
from hirelens.operators.catalog import ISO_LOCAL_PATTERN


def test_casefold_equals_python(spark):
    words = ["Straße", "STRASSE", "ΟΔΟΣ", "µ", "ﬁn", "Zürich", "", None, "ŉ", "İstanbul"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", casefold(F.col("w")).alias("folded")).collect()
    assert [r.folded for r in rows] == [None if w is None else w.casefold() for w in words]


def test_feed_time_with_a_trailing_newline_is_malformed(spark):
    rows = spark.createDataFrame([("2026-02-03T09:00:00",), ("2026-02-03T09:00:00\n",)], "t string")
    assert [r.ok for r in rows.select(F.col("t").rlike(ISO_LOCAL_PATTERN).alias("ok")).collect()] == [True, False]
