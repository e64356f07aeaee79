"""Behaviour-log intake: parse raw lines, quarantine the bad ones, archive raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import is_json_object
from martflow.functions.rows import where_here

# The fields the jobs read; unknown fields stay in the raw text.
LOG_SCHEMA = (
    "common struct<ar string, ba string, ch string, is_new string, md string, mid string, "
    "os string, uid string, vc string>, "
    "start string, "
    "page struct<page_id string, last_page_id string, item string, item_type string, "
    "during_time bigint, source_type string>, "
    "displays array<struct<display_type string, item string, item_type string>>, "
    "ts double"  # 1.7e12 and 1700000000000.0 are numbers too; whole milliseconds stay exact
)


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """Raw lines plus the parsed record, its ``ts`` in whole ms and a quarantine ``reason`` (null for good records).

    Reasons, in order: 'unparseable' (not a JSON object), 'no_mid', 'no_ts'.
    """
    # from_json keeps fields read before a syntax error, so the object test is separate.
    parsed = (raw.withColumn("r", F.from_json(F.col("value"), LOG_SCHEMA))
              .withColumn("ts", F.col("r.ts").try_cast("bigint"))
              .withColumn("_obj", is_json_object("value")))
    reason = (F.when(~F.col("_obj"), F.lit("unparseable"))
              .when(F.col("r.common.mid").isNull(), F.lit("no_mid"))
              .when(F.col("ts").isNull(), F.lit("no_ts")))
    return parsed.withColumn("reason", reason).drop("_obj")


def log_records(raw: DataFrame, with_user: bool = False) -> DataFrame:
    """Valid records, flattened to the columns the jobs use.

    ``is_start`` marks start records; every other record is a page record,
    an entry when ``last_page_id`` is null (an empty string is not).
    ``with_user`` adds ``uid``, the text id of the user logged in.
    """
    return _flat(where_here(parse_log_lines(raw), F.col("reason").isNull()), with_user)


def all_records(raw: DataFrame) -> DataFrame:
    """All lines as in ``log_records``, with the ``reason`` of those that cannot become records; these have no other field."""
    parsed = parse_log_lines(raw)
    return _flat(parsed.withColumn("r", F.when(F.col("reason").isNull(), F.col("r"))), False, "reason")


def _flat(p: DataFrame, with_user: bool, *more: str) -> DataFrame:
    return p.select(
        "log_id", "arrived_at", "value",
        F.col("r.common.mid").alias("mid"),
        F.col("r.common.is_new").alias("raw_is_new"),
        F.col("r.common.vc").alias("vc"),
        F.col("r.common.ch").alias("ch"),
        F.col("r.common.ar").alias("ar"),
        F.col("r.start").isNotNull().alias("is_start"),
        F.col("r.page.page_id").alias("page_id"),
        F.col("r.page.last_page_id").alias("last_page_id"),
        F.col("r.page.item").alias("item"),
        F.col("r.page.item_type").alias("item_type"),
        F.col("r.page.during_time").alias("during_time"),
        F.col("r.displays").alias("displays"),
        "ts",
        *([F.col("r.common.uid").alias("uid")] if with_user else []), *more,
    ).withColumn("is_entry", ~F.col("is_start") & F.col("last_page_id").isNull())


def quarantine_bad_logs(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot become records, with the reason, unchanged."""
    return (where_here(parse_log_lines(raw), F.col("reason").isNotNull())
            .select("log_id", "reason", "value"))


def land_raw_logs(raw: DataFrame) -> DataFrame:
    """Every raw line untouched, tagged with its UTC arrival day for archiving."""
    return raw.select("log_id", F.to_date("arrived_at").alias("dt"), "value")


def write_raw_archive(landed: DataFrame, path: str, part: int) -> None:
    """Archive raw lines in one folder per arrival day, as ``dt=<day>/part=<part>``.

    Landing a part again replaces that part alone, so the day's other lines stay.
    Parquet keeps a line whole that has line breaks inside.
    """
    (landed.select("value", "dt", F.lit(part).alias("part")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "part").parquet(path))
