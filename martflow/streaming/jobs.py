"""The streaming jobs.  Each takes streaming DataFrames and folders and starts one query.

Every job writes through an idempotent ``foreachBatch`` sink and keeps its
own checkpoint, so it resumes where it stopped.  Readers of a job's output
take the latest row per key (``sinks.latest_per_key``), which is what an
upserting table or a compacted topic keeps.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import sized_broadcast
from martflow.functions.time import format_text_time, parse_text_time
from martflow.operators import keywords, routing, summaries, trade, traffic
from martflow.operators.demo_joins import valid_readings
from martflow.sources import changes as chg
from martflow.sources import logs
from martflow.sources.lines import parse_sensor_lines
from martflow.sources.sinks import write_topic
from martflow.streaming import state
from martflow.streaming.outputs import Outputs
from martflow.streaming.sinks import STATE_ON_DISK, side_by_side, start, write_batch

TOPIC_SCHEMA = "log_id bigint, arrived_at timestamp, value string"


def _fix_flag(value, raw_is_new, is_new):
    """The record's JSON text with a corrected new flag; other fields stay byte for byte."""
    return F.when(raw_is_new.eqNullSafe(is_new), value).otherwise(
        F.regexp_replace(value, '"is_new"\\s*:\\s*"1"', '"is_new":"0"'))


# ---------------------------------------------------------------- logs
def split_logs_job(raw: DataFrame, out: str, checkpoint: str, trigger=None):
    """Quarantine, new-flag correction in arrival order, and the three log outputs.

    Writes ``rows`` (the long split table), topics ``page``, ``start`` and
    ``display`` (record JSON), and ``quarantine`` (bad lines with reason).
    """
    marked = state.mark_first_claims(logs.all_records(raw))

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        firsts = state.first_claims(df).withColumn("_first", F.lit(True)).persist()
        flag = F.when((F.col("raw_is_new") == "1") & F.col("_first").isNull(), F.lit("0")).otherwise(F.col("raw_is_new"))
        good = df.where(~F.col("is_mark") & F.col("reason").isNull()).join(sized_broadcast(firsts), "log_id", "left").withColumn("is_new", flag)
        js = good.withColumn("value", _fix_flag(F.col("value"), F.col("raw_is_new"), F.col("is_new")))
        disp = (good.where(~F.col("is_start"))
                .select("log_id", "arrived_at", "page_id", "ts", F.posexplode("displays").alias("pos", "d"))
                .select("log_id", "arrived_at", F.to_json(F.struct(
                    F.col("d.display_type").alias("display_type"), F.col("d.item").alias("item"),
                    F.col("d.item_type").alias("item_type"), F.col("page_id"), (F.col("pos") + 1).alias("pos")))
                    .alias("value")))
        parts = {"rows": traffic.split_logs(good),
                 "page": js.where(~F.col("is_start")).select("log_id", "arrived_at", "value"),
                 "start": js.where(F.col("is_start")).select("log_id", "arrived_at", "value"),
                 "display": disp,
                 "quarantine": df.where(F.col("reason").isNotNull()).select("log_id", "reason", "value")}
        side_by_side(*(partial(write_batch, part, f"{out}/{name}", batch_id) for name, part in parts.items()))
        firsts.unpersist()
        df.unpersist()

    return start(marked, "split_logs", sink, checkpoint, trigger, conf=STATE_ON_DISK)


def page_records_of(topic: DataFrame) -> DataFrame:
    """Page records read back from the page topic (the flag in the JSON is already corrected)."""
    return logs.log_records(topic).withColumn("is_new", F.col("raw_is_new"))


def unique_visits_job(page_topic: DataFrame, out: str, checkpoint: str, keep_ms: int = state.DAY_MS, trigger=None):
    marked = state.mark_first_visits(page_records_of(page_topic).drop("displays"), keep_ms)
    return start(marked, "unique_visits", lambda df, b: write_batch(state.first_visits(df), out, b), checkpoint, trigger, conf=STATE_ON_DISK)


def bounces_job(page_topic: DataFrame, out: str, checkpoint: str, delay: str = "2 seconds 1 millisecond",
                within_ms: int = 10_000, trigger=None):
    """Bounces with their measures' columns and, as ``value``, the page's JSON as it came.

    Only an entry can bounce, so the state holds the JSON of no other page.
    """
    pages = page_records_of(page_topic).withColumn("et", F.timestamp_millis("ts")) \
        .withWatermark("et", delay).withColumn("value", F.when(F.col("is_entry"), F.col("value")))
    b = state.bounces_stream(pages, within_ms, extra=("vc", "ch", "ar", "is_new", "value"))
    return start(b, "bounces", lambda df, i: write_batch(df, out, i), checkpoint, trigger, conf=STATE_ON_DISK)


def visitor_stats_job(page_topic: DataFrame, visits: DataFrame, bounced: DataFrame, out: str,
                      checkpoint: str, delay: str = "14 seconds", trigger=None):
    """Page, visit and bounce measures united into ten-second windows.

    Each input carries its own watermark (Spark combines them with the
    minimum), so a fast input cannot make a slower one's rows late; the
    delay must also cover how far the visit and bounce streams trail.
    """
    def wm(df):
        return summaries.with_event_time(df).withWatermark("et", delay)

    m = traffic.visitor_measures(wm(page_records_of(page_topic)), wm(visits), wm(bounced))
    return start(summaries.visitor_stats(m), "visitor_stats", lambda df, i: write_batch(df, out, i),
                 checkpoint, trigger)


def search_tokens_job(page_topic: DataFrame, dictionary: DataFrame, out: str, checkpoint: str,
                      trigger=None):
    """Keyword occurrences of each search; segmentation is per search, so each micro-batch is exact."""
    searches = keywords.search_events(page_records_of(page_topic))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(keywords.keyword_tokens(df, dictionary), out, batch_id)

    return start(searches, "search_tokens", sink, checkpoint, trigger)


def keyword_stats_job(tokens: DataFrame, out: str, checkpoint: str, delay: str = "2 seconds",
                      trigger=None):
    t = summaries.with_event_time(tokens).withWatermark("et", delay)
    return start(summaries.keyword_stats(t), "keyword_stats", lambda df, i: write_batch(df, out, i),
                 checkpoint, trigger)


# ---------------------------------------------------------------- changes
FACTS = "change_id long, ts timestamp, table_name string, type string, data string, sink_table string"
DIMENSION_CHANGES = "change_id long, ts timestamp, sink_table string, data string"


def route_changes_job(raw_changes: DataFrame, read_rules, read_starts, out: str, checkpoint: str, trigger=None):
    """Routing with rules that change while the stream runs.

    ``read_rules()`` returns the rule table as it is now; it is read again
    for every micro-batch, and each change uses the rule in force at its
    own ts.  Facts go to ``facts``, split by the topic that their rule names, dimension rows into
    the dimension tables, which start from ``read_starts`` (see ``Outputs.upsert``), and the
    others to ``unrouted``.  All of them become visible together.
    A record delivered again, in whatever later batch, is routed once: the state
    keeps all ids.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        outputs = Outputs(df.sparkSession, out)
        if batch_id <= outputs.last_batch():
            df.write.format("noop").mode("overwrite").save()  # the state still has to take in the ids
            return
        env = chg.normalize_changes(df).persist()
        rules = read_rules()
        ddl = routing.dimension_ddl(rules)
        routed = routing.routed_changes(env, rules).persist()
        routed.count()  # fills what the outputs share
        dimension_changes = routed.where(F.col("sink_type") == "hbase").select("change_id", "ts", "sink_table", "data")
        facts = routed.where(F.col("sink_type") == "kafka").select("change_id", "ts", "table_name", "type", "data", "sink_table")
        versions = {}
        side_by_side(lambda: versions.update(outputs.upsert(routing.changed_cells(routed, ddl), ddl, read_starts, batch_id)),
                     partial(outputs.write, dimension_changes, "dimension_changes", batch_id),
                     partial(outputs.write, facts, "facts", batch_id, ("sink_table",)),
                     partial(outputs.write, routing.unrouted_changes(env, rules), "unrouted", batch_id))
        outputs.commit(batch_id, versions)
        routed.unpersist()
        env.unpersist()

    return start(raw_changes.dropDuplicates(["change_id"]), "route_changes", sink, checkpoint, trigger, conf=STATE_ON_DISK)


def routed_rows(outputs: Outputs) -> DataFrame:
    """All that a routing job has routed: ``change_id, sink_type, sink_table, data``."""
    facts = outputs.read("facts", FACTS).select("change_id", F.lit("kafka").alias("sink_type"), "sink_table", "data")
    return facts.union(outputs.read("dimension_changes", DIMENSION_CHANGES).select("change_id", F.lit("hbase"), "sink_table", "data"))


# ---------------------------------------------------------------- trade
def _typed(raw_changes: DataFrame, table: str, schema: str) -> DataFrame:
    env = chg.normalize_changes(chg.records_of_table(raw_changes, "shopdb", table), dedupe=False)
    return chg.table_facts(env, table, schema)


def current_dimensions(outputs: Outputs) -> dict[str, DataFrame]:
    """The tables that order lines are looked up in, as a routing or upsert job keeps them."""
    whole = dict.fromkeys(("id", "spu_id", "tm_id", "category3_id"), "bigint") | {"price": trade.MONEY}
    return {name: outputs.dimension(f"dim_{name}", whole) for name in trade.LOOKUPS}


def order_wide_job(raw_orders: DataFrame, raw_lines: DataFrame, read_dims, as_of: str, out: str,
                   checkpoint: str, delay: str = "1 millisecond", trigger=None):
    """Orders and lines as two watermarked streams, an interval join, then lookups; rows go to a topic as JSON.

    ``read_dims()`` returns the dimension tables as they are now.  It is called for every
    micro-batch, so a row gets the values current when it is joined.
    A redelivered change (same change_id) arrives next to its original, so
    it is dropped within the watermark delay before it can join twice.
    """
    o = (_typed(raw_orders, "order_info", trade.ORDER_SCHEMA)
         .withColumn("order_et", parse_text_time("create_time"))
         .where(F.col("order_et").isNotNull()).withWatermark("order_et", delay)
         .dropDuplicatesWithinWatermark(["change_id"]))
    line = (_typed(raw_lines, "order_detail", trade.DETAIL_SCHEMA)
            .withColumn("line_et", parse_text_time("create_time"))
            .where(F.col("line_et").isNotNull()).withWatermark("line_et", delay)
            .dropDuplicatesWithinWatermark(["change_id"]))
    os_ = o.select(F.col("id").alias("o_id"), "user_id", "province_id", "order_status", "total_amount",
                   "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
                   "feight_fee", "create_time", "order_et")
    ls = line.select(F.col("id").alias("detail_id"), F.col("order_id"), "sku_id", "sku_name",
                     "order_price", "sku_num", "split_total_amount", "split_activity_amount",
                     "split_coupon_amount", "line_et")
    lo, hi = trade.ORDER_LINE_RANGE_MS
    joined = ls.join(os_, (ls["order_id"] == os_["o_id"]) &
                     (ls["line_et"] >= os_["order_et"] + F.expr(f"INTERVAL {lo // 1000} SECONDS")) &
                     (ls["line_et"] <= os_["order_et"] + F.expr(f"INTERVAL {hi // 1000} SECONDS")))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_topic(trade.order_wide(df, read_dims(), as_of), out, "dwm_order_wide", batch_id)

    return start(joined.drop("o_id", "order_et", "line_et"), "order_wide", sink, checkpoint, trigger)


def payment_wide_job(raw_payments: DataFrame, wide: DataFrame, out: str, checkpoint: str,
                     delay: str = "1 millisecond", trigger=None):
    """Payments and the order-wide stream, joined on order id with order time in range."""
    p = trade.payment_info(chg.normalize_changes(chg.records_of_table(raw_payments, "shopdb", "payment_info"), dedupe=False))
    p = p.withWatermark("pay_time", delay).dropDuplicatesWithinWatermark(["change_id"])
    ps = p.select(F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
                  F.col("user_id").alias("pay_user_id"), F.col("total_amount").alias("pay_total_amount"),
                  "subject", "payment_type", format_text_time("pay_time").alias("payment_create_time"),
                  "callback_time", "pay_time")
    w = (wide.withColumnRenamed("create_time", "order_create_time")
         .withColumn("order_et", parse_text_time("order_create_time")).withWatermark("order_et", delay)
         .drop("expire_time", "operate_time", "create_date", "create_hour"))
    lo, hi = trade.PAYMENT_RANGE_MS
    j = ps.join(w, (ps["p_order_id"] == w["order_id"]) &
                (w["order_et"] >= ps["pay_time"] - F.expr(f"INTERVAL {-lo // 1000} SECONDS")) &
                (w["order_et"] <= ps["pay_time"] + F.expr(f"INTERVAL {hi // 1000} SECONDS")))
    j = (j.drop("user_id", "total_amount").withColumnRenamed("pay_user_id", "user_id")
         .withColumnRenamed("pay_total_amount", "total_amount").select(*trade.PAYMENT_WIDE_COLUMNS))
    return start(j, "payment_wide", lambda df, i: write_topic(df, out, "dwm_payment_wide", i), checkpoint, trigger)


def province_stats_job(wide: DataFrame, out: str, checkpoint: str, delay: str = "2 seconds",
                       trigger=None):
    w = wide.withColumn("et", parse_text_time("create_time")).withWatermark("et", delay)
    return start(summaries.province_stats(w), "province_stats", lambda df, i: write_batch(df, out, i),
                 checkpoint, trigger)


def product_stats_job(page_topic: DataFrame, facts: DataFrame, wide: DataFrame, pay_wide: DataFrame,
                      product_dim: DataFrame, out: str, checkpoint: str, delay: str = "2 seconds",
                      trigger=None):
    """Eight measure streams, each with its own watermark, united into ten-second windows.

    Product attributes are looked up in each micro-batch after the
    windows close, so the aggregate state holds ids and sums only.
    """
    def wm(df):
        return summaries.with_event_time(df).withWatermark("et", delay)

    pages = page_records_of(page_topic)
    sku_item = F.when(F.col("item").rlike("^-?[0-9]+$"), F.col("item").try_cast("bigint"))
    clicks = (pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
              .withColumn("_sku", sku_item).where(F.col("_sku").isNotNull()))
    parts = [wm(summaries.product_measure_frame(clicks, "ts", "_sku", {"click_ct": F.lit(1)}))]
    disp = (pages.select("ts", F.explode("displays").alias("_d"))
            .select("ts", F.col("_d.item").alias("item"), F.col("_d.item_type").alias("item_type"))
            .where(F.col("item_type") == "sku_id").withColumn("_sku", sku_item)
            .where(F.col("_sku").isNotNull()))
    parts.append(wm(summaries.product_measure_frame(disp, "ts", "_sku", {"display_ct": F.lit(1)})))
    ins = facts.where(F.col("type") == "insert")

    def fact(table, schema, measures, id_kind=None, oid=None):
        df = ins.where(F.col("table_name") == table).select(F.from_json("data", schema).alias("_f")) \
            .select("_f.*").withColumn("_ms", F.unix_millis(parse_text_time("create_time"))) \
            .where(F.col("_ms").isNotNull() & F.col("sku_id").isNotNull())
        return wm(summaries.product_measure_frame(df, "_ms", "sku_id", measures, id_kind,
                                                  F.col(oid) if oid else None))

    parts.append(fact("favor_info", "sku_id bigint, create_time string", {"favor_ct": F.lit(1)}))
    parts.append(fact("cart_info", "sku_id bigint, create_time string", {"cart_ct": F.lit(1)}))
    parts.append(fact("comment_info", "sku_id bigint, appraise string, create_time string",
                      {"comment_ct": F.lit(1),
                       "good_comment_ct": F.when(F.col("appraise") == "1201", 1).otherwise(0)}))
    parts.append(fact("order_refund_info",
                      "sku_id bigint, order_id bigint, refund_amount decimal(16,2), create_time string",
                      {"refund_amount": F.col("refund_amount")}, "refund", "order_id"))
    w = wide.withColumn("_ms", F.unix_millis(parse_text_time("create_time")))
    parts.append(wm(summaries.product_measure_frame(
        w, "_ms", "sku_id", {"order_sku_num": "sku_num", "order_amount": "split_total_amount"},
        "order", F.col("order_id"))))
    pw = pay_wide.withColumn("_ms", F.unix_millis(parse_text_time("payment_create_time")))
    parts.append(wm(summaries.product_measure_frame(pw, "_ms", "sku_id",
                                                    {"payment_amount": "split_total_amount"},
                                                    "paid", F.col("order_id"))))
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    sums = summaries.product_window_sums(allm)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(summaries.with_product_attributes(df, sized_broadcast(product_dim)), out, batch_id)

    return start(sums, "product_stats", sink, checkpoint, trigger)


# ---------------------------------------------------------------- demo lines
def sensor_early_window_sum_job(lines: DataFrame, out: str, checkpoint: str, window: str = "5 seconds",
                                trigger=None):
    """Five-second sums in update mode: every trigger re-emits the windows it changed.

    The watermark is the largest ts seen (no delay), so a window whose end
    it has passed is closed and its late readings are dropped; the sink
    keeps every emitted value and readers take the latest per window.
    """
    r = valid_readings(parse_sensor_lines(lines)).withColumn("et", F.timestamp_millis("ts")) \
        .withWatermark("et", "0 seconds")
    agg = (r.groupBy("sensor_id", F.window("et", window).alias("_w")).agg(F.sum("vc").alias("vc_sum"))
           .select("sensor_id", F.col("_w.start").alias("window_start"),
                   F.col("_w.end").alias("window_end"), "vc_sum"))
    return start(agg, "sensor_early_window_sum", lambda df, i: write_batch(df, out, i), checkpoint,
                 trigger, output_mode="update")


def bean_full_join_job(left: DataFrame, right: DataFrame, out: str, checkpoint: str,
                       retention_s: int = 10, trigger=None):
    """Full outer join of the two line streams, pairs within ``retention_s`` of event time.

    Spark keeps each side's rows until the watermark passes them by the
    retention, then emits the ones that never met a partner.
    """
    delay = f"{retention_s} seconds"
    l_ = (left.withColumn("l_et", F.timestamp_seconds("left_ts")).withWatermark("l_et", delay)
          .select("left_line_id", F.col("id").alias("l_id"), "name", "l_et"))
    r_ = (right.withColumn("r_et", F.timestamp_seconds("right_ts")).withWatermark("r_et", delay)
          .select("right_line_id", F.col("id").alias("r_id"), "sex", "r_et"))
    cond = ((l_["l_id"] == r_["r_id"]) &
            (r_["r_et"] >= l_["l_et"] - F.expr(f"INTERVAL {retention_s} SECONDS")) &
            (r_["r_et"] <= l_["l_et"] + F.expr(f"INTERVAL {retention_s} SECONDS")))
    j = l_.join(r_, cond, "full_outer").select(
        "left_line_id", "right_line_id", F.coalesce("l_id", "r_id").alias("id"), "name", "sex")
    return start(j, "bean_full_join", lambda df, i: write_batch(df, out, i), checkpoint, trigger)
