"""Keyed joins and window sums over the demo line streams.

Bean lines carry a hot id on both sides, so every all-pairs join here is
written so that adaptive execution can split the hot key: outer joins are
the inner pairs plus anti-joins for the lonely rows, and the interval join
slices each key by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import interval_join

PAIR_COLUMNS = ["left_line_id", "right_line_id", "id", "name", "sex"]


def keyed_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on ``id`` with no time bound: inner, left, right or full.

    Lonely rows of an outer join come from anti-joins, which (unlike a
    full outer sort-merge join) adaptive execution can split when one id
    is hot.
    """
    l_ = left.select("left_line_id", "id", "name")
    r_ = right.select("right_line_id", "id", "sex")
    pairs = l_.join(r_, "id", "inner").select(*PAIR_COLUMNS)
    out = pairs
    if how in ("left", "full"):
        lonely = l_.join(r_.select("id"), "id", "left_anti").select(
            "left_line_id", F.lit(None).cast("bigint").alias("right_line_id"), "id", "name",
            F.lit(None).cast("string").alias("sex"))
        out = out.unionByName(lonely)
    if how in ("right", "full"):
        lonely = r_.join(l_.select("id"), "id", "left_anti").select(
            F.lit(None).cast("bigint").alias("left_line_id"), "right_line_id", "id",
            F.lit(None).cast("string").alias("name"), "sex")
        out = out.unionByName(lonely)
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown join type {how!r}")
    return out


def bean_interval_join(left: DataFrame, right: DataFrame, lower_s: int = -5, upper_s: int = 5,
                       slice_s: int = 60) -> DataFrame:
    """Pairs with equal id and right ts in [left ts + lower, left ts + upper] seconds."""
    l_ = left.select("left_line_id", "id", "name", "left_ts")
    r_ = right.select("right_line_id", "id", "sex", "right_ts")
    j = interval_join(l_, r_, ["id"], "left_ts", "right_ts", lower_s, upper_s, bucket_ms=slice_s)
    return j.select("left_line_id", "right_line_id", "id", "name", "sex", "left_ts", "right_ts")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with id, ts and a non-NaN value."""
    return readings.where(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() &
                          F.col("vc").isNotNull() & ~F.isnan("vc"))


def windowed_sum(readings: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Sum of vc per sensor and tumbling event-time window."""
    df = readings if "et" in readings.columns else readings.withColumn(
        "et", F.timestamp_millis("ts"))
    return (df.groupBy("sensor_id", F.window("et", window).alias("_w"))
            .agg(F.sum("vc").alias("vc_sum"))
            .select("sensor_id", F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "vc_sum"))
