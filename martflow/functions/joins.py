"""Join helpers: size-checked broadcast and time-bucketed interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; otherwise leave it to a shuffle join.

    Dimension snapshots grow with the business; the count is cheap on a
    Parquet scan and keeps a grown dimension from being broadcast blindly.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def time_buckets(lo_ms: Column, hi_ms: Column, width_ms: int) -> Column:
    """Array of bucket numbers covering [lo_ms, hi_ms]."""
    return F.sequence(F.floor(lo_ms / F.lit(width_ms)), F.floor(hi_ms / F.lit(width_ms)))


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ms: str, right_ms: str,
                  lower_ms: int, upper_ms: int, bucket_ms: int | None = None,
                  how: str = "inner") -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``keys`` and
    ``right_ms`` in [left_ms + lower_ms, left_ms + upper_ms], bounds inclusive.

    With ``bucket_ms`` the right side is tagged with its time bucket and the
    left side is copied into the (at most a few) buckets its range touches,
    so a hot key is split into time slices instead of one huge task.  Each
    pair meets in exactly one bucket, so no pair is lost or repeated.
    Column names of the two sides must not clash outside ``keys``.
    """
    cond_range = ((F.col(right_ms) >= F.col(left_ms) + F.lit(lower_ms)) &
                  (F.col(right_ms) <= F.col(left_ms) + F.lit(upper_ms)))
    if bucket_ms is None:
        return left.join(right, keys, "inner").where(cond_range)
    lb = left.withColumn("_bucket", F.explode(time_buckets(F.col(left_ms) + F.lit(lower_ms),
                                                           F.col(left_ms) + F.lit(upper_ms),
                                                           bucket_ms)))
    rb = right.withColumn("_bucket", F.floor(F.col(right_ms) / F.lit(bucket_ms)))
    return lb.join(rb, [*keys, "_bucket"], "inner").where(cond_range).drop("_bucket")
