"""Traffic layer: new-visitor flags, the log split, unique visits, bounces, lateness.

All of these are per-device sequence rules.  None of them sorts a whole
device in one task: a busy device (a kiosk can send a tenth of all lines)
is split by time, and "first of a group" rules are aggregations, which
Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def correct_new_flag(records: DataFrame) -> DataFrame:
    """Keep ``is_new = '1'`` only on each device's first claiming record by (ts, log_id).

    Later claims become '0'; an earlier '0' does not mark the device, and
    other values pass unchanged.  The first claim per device is an
    aggregate; it is matched back on the unique ``log_id`` so no device
    key is ever a join key.
    """
    firsts = (records.where(F.col("raw_is_new") == "1")
              .groupBy("mid").agg(F.min(F.struct("ts", "log_id")).alias("_f"))
              .select(F.col("_f.log_id").alias("log_id"), F.lit(True).alias("_first")))
    return (records.join(firsts, "log_id", "left")
            .withColumn("is_new", F.when((F.col("raw_is_new") == "1") & F.col("_first").isNull(),
                                         F.lit("0")).otherwise(F.col("raw_is_new")))
            .drop("_first"))


def new_flag_rows(corrected: DataFrame) -> DataFrame:
    return corrected.select("log_id", "mid", "raw_is_new", "is_new")


def page_records(corrected: DataFrame) -> DataFrame:
    return corrected.where(~F.col("is_start"))


def split_logs(corrected: DataFrame) -> DataFrame:
    """Start, page and display rows in one long table (``kind`` tells them apart).

    Display rows carry the element's item and item type, the page id of
    their page, and their 1-based position in the array.
    """
    base = ["log_id", "kind", "pos", "mid", "is_new", "page_id", "last_page_id", "item",
            "item_type", "ts"]
    records = corrected.select(
        "log_id", F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("page")).alias("kind"),
        F.lit(0).alias("pos"), "mid", "is_new", "page_id", "last_page_id", "item", "item_type",
        "ts")
    displays = (page_records(corrected)
                .select("log_id", "mid", "is_new", "page_id", "ts",
                        F.posexplode("displays").alias("_p", "_d"))
                .select("log_id", F.lit("display").alias("kind"), (F.col("_p") + 1).alias("pos"),
                        "mid", "is_new", "page_id", F.lit(None).cast("string").alias("last_page_id"),
                        F.col("_d.item").alias("item"), F.col("_d.item_type").alias("item_type"),
                        "ts"))
    return records.unionByName(displays).select(*base)


def unique_visits(pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """First entry page of each device on each UTC day, by (ts, log_id).

    ``extra`` columns of the chosen record ride along in the aggregate.
    """
    day = F.to_date(F.timestamp_millis("ts"))
    firsts = (pages.where(F.col("is_entry"))
              .groupBy("mid", day.alias("visit_date"))
              .agg(F.min(F.struct("ts", "log_id", *extra)).alias("_f")))
    return firsts.select(F.col("_f.log_id").alias("log_id"), "mid", "visit_date",
                         F.col("_f.ts").alias("ts"), *[F.col(f"_f.{c}").alias(c) for c in extra])


def bounces(pages: DataFrame, within_ms: int = 10_000, slice_ms: int = HOUR_MS,
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Entry pages whose device's next page is an entry, absent, or ``within_ms`` or more later.

    Only the next page within ``within_ms`` can save an entry, so pages are
    sliced per device into ``slice_ms`` spans, and the first ``within_ms``
    of each span are copied into the span before as look-ahead rows.  A
    window over (device, span) then sees every next page that matters,
    and a busy device is spread over many tasks.
    """
    width = max(slice_ms, within_ms)
    cols = ["log_id", "mid", "ts", "is_entry", *extra]
    p = pages.select(*cols).withColumn("_slice", F.floor(F.col("ts") / F.lit(width)))
    ahead = (p.where(F.col("ts") - F.col("_slice") * F.lit(width) < F.lit(within_ms))
             .withColumn("_slice", F.col("_slice") - 1)
             .withColumn("_ahead", F.lit(True)))
    allp = p.withColumn("_ahead", F.lit(False)).unionByName(ahead)
    w = Window.partitionBy("mid", "_slice").orderBy("ts", "log_id")
    nxt = (allp.withColumn("_next_ts", F.lead("ts").over(w))
           .withColumn("_next_entry", F.lead("is_entry").over(w)))
    keep = (~F.col("_ahead") & F.col("is_entry") &
            (F.col("_next_ts").isNull() | F.col("_next_entry") |
             (F.col("_next_ts") - F.col("ts") >= F.lit(within_ms))))
    return nxt.where(keep).select("log_id", "mid", "ts", *extra)


def late_arrivals(records: DataFrame, delay_ms: int = 14_000, chunk_ms: int = 10_000) -> DataFrame:
    """Records whose ts is below (largest ts of strictly earlier arrivals) - delay.

    The running maximum over arrival order is a prefix scan.  Arrivals are
    cut into ``chunk_ms`` spans: a small per-span maximum table gives the
    maximum of all earlier spans, and a window inside each span gives the
    rest, so no single task sees the whole stream.
    """
    r = (records.select("log_id", "mid", "ts", "arrived_at")
         .withColumn("_chunk", F.floor(F.unix_millis("arrived_at") / F.lit(chunk_ms))))
    spans = (r.groupBy("_chunk").agg(F.max("ts").alias("_cmax"))
             .withColumn("_before", F.max("_cmax").over(
                 Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
             .select("_chunk", "_before"))
    inside = Window.partitionBy("_chunk").orderBy("arrived_at", "log_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    marked = (r.withColumn("_in", F.max("ts").over(inside))
              .join(spans, "_chunk")
              .withColumn("_mark", F.greatest("_in", "_before") - F.lit(delay_ms)))
    return (marked.where(F.col("_mark").isNotNull() & (F.col("ts") < F.col("_mark")))
            .select("log_id", "mid", "ts", (F.col("_mark") - F.col("ts")).alias("lateness_ms")))


def visitor_measures(pages: DataFrame, visits: DataFrame, bounced: DataFrame) -> DataFrame:
    """One measure row per page view, unique visit and bounce, at the record's ts.

    ``visits`` and ``bounced`` must carry vc, ch, ar and is_new of their record.
    """
    keys = ["vc", "ch", "ar", "is_new", "ts"] + (["et"] if "et" in pages.columns else [])
    zero = F.lit(0).cast("long")
    pv = pages.select(*keys, zero.alias("uv"), F.lit(1).cast("long").alias("pv"),
                      F.col("is_entry").cast("long").alias("sv"), zero.alias("uj"),
                      F.coalesce(F.col("during_time"), zero).alias("dur"))
    uv = visits.select(*keys, F.lit(1).cast("long").alias("uv"), zero.alias("pv"),
                       zero.alias("sv"), zero.alias("uj"), zero.alias("dur"))
    uj = bounced.select(*keys, zero.alias("uv"), zero.alias("pv"), zero.alias("sv"),
                        F.lit(1).cast("long").alias("uj"), zero.alias("dur"))
    return pv.unionByName(uv).unionByName(uj)
