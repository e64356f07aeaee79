"""Row filters that must stay where they are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIN = "_pin"


def where_here(df: DataFrame, cond: Column) -> DataFrame:
    """Filter on columns already computed, without the optimizer moving the test down.

    A filter on parsed fields would otherwise be pushed below the parsing
    projection, re-parsing the text once per field tested and, after a
    spreading exchange, on the single scan task.  The partition id is not
    deterministic, so a test that also reads it stays above the
    projection and reuses its one parse.
    """
    pinned = df.withColumn(_PIN, F.spark_partition_id())
    return pinned.where(cond & (F.col(_PIN) >= 0)).drop(_PIN)
