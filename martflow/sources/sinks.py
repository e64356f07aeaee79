"""Writers: summary tables partitioned by day, JSON topics, routed outputs.

Every writer is idempotent for a rerun: a summary day is replaced, not
appended twice, and streaming writers key their output by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_day(stats: DataFrame) -> DataFrame:
    """Add ``dt``, the UTC date of the window start ``stt``."""
    return stats.withColumn("dt", F.to_date(F.col("stt")))


def write_stats(stats: DataFrame, path: str, transient: tuple[str, ...] = ()) -> None:
    """Write summary rows in declared column order, partitioned by ``dt``.

    Transient (in-flight only) fields are dropped; days present in this
    write replace the same days on disk (dynamic partition overwrite).
    Adaptive execution splits a large day over several tasks.
    """
    df = with_day(stats.drop(*transient))
    (df.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))


def as_json_topic(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as one JSON text each (``value``), optionally with a message key."""
    cols = [F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, path: str, topic: str, part: int) -> None:
    """Write rows as JSON lines to a part of a topic folder; writing the part again replaces it."""
    as_json_topic(df).write.mode("overwrite").text(f"{path}/{topic}/part={part}")
