"""Comma-separated demo line streams: sensor readings and the two keyed bean streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = "^-?[0-9]+$"
NUMBER = r"^(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def _field(parts, i: int):
    return F.try_element_at(parts, F.lit(i))


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """``sensor_id,ts_ms,vc`` lines to typed readings; fields are not trimmed.

    A missing or empty id is null; ts must be a whole number; vc a double
    ('NaN' is NaN); anything else is null.  Extra fields are ignored.
    """
    parts = F.split(F.col("line"), ",")
    sid, ts, vc = _field(parts, 1), _field(parts, 2), _field(parts, 3)
    return lines.select(
        "line_id",
        F.when(sid != "", sid).alias("sensor_id"),
        F.when(ts.rlike(WHOLE_NUMBER), ts.try_cast("bigint")).alias("ts"),
        F.when(vc.rlike(NUMBER), vc.try_cast("double")).alias("vc"))


def parse_bean_lines(lines: DataFrame) -> DataFrame:
    """Valid ``id,name|sex,ts_seconds`` lines: exactly three fields, a whole-number third.

    Returns line_id, side, id, attr (name on the left, sex on the right), ts.
    """
    parts = F.split(F.col("line"), ",")
    return (lines.where((F.size(parts) == 3) & _field(parts, 3).rlike(WHOLE_NUMBER))
            .select("line_id", "side", "arrived_at", _field(parts, 1).alias("id"),
                    _field(parts, 2).alias("attr"),
                    _field(parts, 3).try_cast("bigint").alias("ts")))


def bean_sides(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    b = parse_bean_lines(lines)
    left = b.where(F.col("side") == "left").select(
        F.col("line_id").alias("left_line_id"), "id", F.col("attr").alias("name"),
        F.col("ts").alias("left_ts"), F.col("arrived_at").alias("left_arrived_at"))
    right = b.where(F.col("side") == "right").select(
        F.col("line_id").alias("right_line_id"), "id", F.col("attr").alias("sex"),
        F.col("ts").alias("right_ts"), F.col("arrived_at").alias("right_arrived_at"))
    return left, right
