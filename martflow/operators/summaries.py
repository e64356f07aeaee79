"""Ten-second summary tables: visitors, products, provinces and keywords.

Each is an event-time tumbling-window aggregate.  The same functions run
on batch and on streaming inputs; a streaming input must carry a
watermark on the event-time column ``et``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.time import format_text_time

WINDOW = "10 seconds"
VISITOR_COLUMNS = ["stt", "edt", "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "sv_ct", "uj_ct",
                   "dur_sum", "ts"]
PRODUCT_COLUMNS = ["stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id",
                   "tm_name", "category3_id", "category3_name", "display_ct", "click_ct",
                   "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
                   "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount",
                   "comment_ct", "good_comment_ct", "ts"]
PROVINCE_COLUMNS = ["stt", "edt", "province_id", "province_name", "province_area_code",
                    "province_iso_code", "province_3166_2_code", "order_amount", "order_count",
                    "ts"]
KEYWORD_COLUMNS = ["keyword", "ct", "source", "stt", "edt", "ts"]
MONEY = "decimal(16,2)"


def with_event_time(df: DataFrame, ms_col: str = "ts") -> DataFrame:
    """Add the event-time column ``et`` from epoch milliseconds."""
    return df.withColumn("et", F.timestamp_millis(F.col(ms_col)))


def _window_text(df: DataFrame) -> DataFrame:
    return (df.withColumn("stt", format_text_time(F.col("_w.start")))
            .withColumn("edt", format_text_time(F.col("_w.end"))).drop("_w"))


def _now_ms():
    return F.unix_millis(F.current_timestamp())


def visitor_stats(measures: DataFrame, window: str = WINDOW) -> DataFrame:
    """Sums of uv, pv, sv, uj and duration per window and (vc, ch, ar, is_new)."""
    if "et" not in measures.columns:
        measures = with_event_time(measures)
    agg = (measures.groupBy(F.window("et", window).alias("_w"), "vc", "ch", "ar", "is_new")
           .agg(F.sum("uv").alias("uv_ct"), F.sum("pv").alias("pv_ct"), F.sum("sv").alias("sv_ct"),
                F.sum("uj").alias("uj_ct"), F.sum("dur").alias("dur_sum"), F.min("ts").alias("ts")))
    return _window_text(agg).select(*VISITOR_COLUMNS)


def keyword_stats(tokens: DataFrame, window: str = WINDOW, source: str = "search") -> DataFrame:
    """Occurrences per window and keyword; ``ts`` is the write time."""
    if "et" not in tokens.columns:
        tokens = with_event_time(tokens)
    agg = tokens.groupBy(F.window("et", window).alias("_w"), "keyword").agg(
        F.count(F.lit(1)).alias("ct"))
    return (_window_text(agg).withColumn("source", F.lit(source)).withColumn("ts", _now_ms())
            .select(*KEYWORD_COLUMNS))


def province_stats(order_wide: DataFrame, window: str = WINDOW, amount_scale: int = 2) -> DataFrame:
    """Order amount and distinct orders per window and province, at order time.

    ``amount_scale=0`` rounds each line to whole units before summing.
    Lines are summed by order first, so orders are counted as rows and no set of
    ids is held; in a stream, both sums keep state until the window closes.
    """
    df = order_wide
    if "et" not in df.columns:
        df = df.withColumn("et", F.try_to_timestamp("create_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    amount = F.col("split_total_amount")
    if amount_scale != 2:
        amount = F.round(amount, amount_scale)
    keys = ["province_id", "province_name", "province_area_code", "province_iso_code",
            "province_3166_2_code"]
    orders = df.groupBy(F.window("et", window).alias("_w"), *keys, "order_id").agg(F.sum(amount).alias("_amount"))
    agg = orders.groupBy("_w", *keys).agg(F.sum("_amount").cast(MONEY).alias("order_amount"), F.count("order_id").alias("order_count"))
    return _window_text(agg).withColumn("ts", _now_ms()).select(*PROVINCE_COLUMNS)


PRODUCT_MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
                    "order_amount", "payment_amount", "refund_amount", "comment_ct",
                    "good_comment_ct"]
MONEY_MEASURES = {"order_amount", "payment_amount", "refund_amount"}
ID_KINDS = {"order": "order_ct", "paid": "paid_order_ct", "refund": "refund_order_ct"}


def product_measure_frame(df: DataFrame, ts_ms, sku, measures: dict, id_kind: str | None = None,
                          order_id=None) -> DataFrame:
    """Shape one measure source as (ts, sku_id, id_kind, oid, <all measures>), missing ones 0."""
    cols = [F.col(ts_ms).alias("ts") if isinstance(ts_ms, str) else ts_ms.alias("ts"),
            (F.col(sku) if isinstance(sku, str) else sku).cast("long").alias("sku_id"),
            F.lit(id_kind).cast("string").alias("id_kind"),
            (order_id if order_id is not None else F.lit(None)).cast("long").alias("oid")]
    for m in PRODUCT_MEASURES:
        if m in measures:
            v = measures[m]
            v = F.col(v) if isinstance(v, str) else v
        else:
            v = F.lit(0)
        cols.append(F.coalesce(v.cast(MONEY if m in MONEY_MEASURES else "long"), F.lit(0)).cast(MONEY if m in MONEY_MEASURES else "long").alias(m))
    return df.select(*cols)


def product_window_sums(measures: DataFrame, window: str = WINDOW) -> DataFrame:
    """Measure sums and distinct order counts per window and SKU (before attributes).

    A first aggregate per (window, sku, order id) collapses repeats of an
    order, so the second one counts distinct orders by counting rows; both
    combine map-side, and a hot SKU never builds a set in memory.  In a
    stream, both keep their state until the watermark closes the window.
    In a batch, rows that belong to no order go to the second one directly and are shuffled once.
    """
    if "et" not in measures.columns:
        measures = with_event_time(measures)
    sums = [F.sum(m).alias(m) for m in PRODUCT_MEASURES]
    w = F.window("et", window).alias("_w")
    by_id = measures if measures.isStreaming else measures.where(F.col("id_kind").isNotNull())
    per_id = by_id.groupBy(w, "sku_id", "id_kind", "oid").agg(*sums, F.min("ts").alias("ts"))
    if not measures.isStreaming:
        per_id = per_id.unionByName(measures.where(F.col("id_kind").isNull()).select(w, "sku_id", "id_kind", "oid", *PRODUCT_MEASURES, "ts"))
    counts = [F.count(F.when((F.col("id_kind") == k) & F.col("oid").isNotNull(), F.lit(1))).alias(name) for k, name in ID_KINDS.items()]
    agg = per_id.groupBy("_w", "sku_id").agg(*sums, *counts, F.min("ts").alias("ts"))
    return _window_text(agg)


def with_product_attributes(sums: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add SKU, SPU, brand and category attributes (inner lookup) after the aggregate."""
    return sums.join(product_dim, "sku_id").select(*PRODUCT_COLUMNS)
