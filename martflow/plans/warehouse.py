"""The warehouse's datasets and reports, each built from the raw tables under one folder.

Every public function here takes ``(spark, root)`` and returns a
DataFrame.  They compose the layer operators into one plan per dataset:
raw logs -> records -> visits / bounces -> visitor summary, changes ->
routed facts -> wide tables -> product / province summaries, and the
shopping reports; the daily reports on stored summaries are in ``reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import demo_joins, keywords, routing, shopping, summaries, trade, traffic
from martflow.sources import changes as chg
from martflow.sources import lines, logs
from martflow.sources.sinks import with_day, write_stats
from martflow.functions.joins import sized_broadcast
from martflow.plans.staging import Layers, spread, stage
from martflow.session import run_dir
from martflow.sources.tables import Tables, camel_columns, find_table

# Fixed "now" for ages.
AS_OF = "2026-03-09"
SHOP_ZONE = "+08:00"


class Run:
    """One build over the tables under ``root``, with its shared layers staged once.

    ``records`` (parsed, flag-corrected logs), ``changes`` (the change
    envelope), ``routed`` (routed changes) and ``order_wide`` each feed
    several branches of the bigger plans, so they are materialised on
    first use; single-use layers stay lazy.
    """

    def __init__(self, spark: SparkSession, root: str, stage_layers: bool = True):
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self._layers = Layers(spark)
        self._stage = stage_layers

    def _layer(self, name, build):
        return self._layers.get(name, build) if self._stage else build()

    # logs
    def raw_logs(self) -> DataFrame:
        return spread(self.t.log_lines)

    def parsed_records(self) -> DataFrame:
        return logs.log_records(self.raw_logs()).drop("value")

    def records(self) -> DataFrame:
        return self._layer("records", lambda: traffic.correct_new_flag(self.parsed_records()))

    def pages(self) -> DataFrame:
        return traffic.page_records(self.records())

    def tokens(self) -> DataFrame:
        return keywords.keyword_tokens(keywords.search_events(self.pages()), self.t.segment_words)

    # changes
    def changes(self) -> DataFrame:
        return self._layer("changes", lambda: chg.normalize_changes(spread(self.t.db_changes)))

    def routed(self) -> DataFrame:
        """Routed changes without their row images, whose routed columns are in ``data``."""
        return self._layer("routed", lambda: routing.routed_changes(self.changes(), self.t.table_process).drop("before", "after"))

    # trade
    def orders_lines(self):
        ch = self.changes().where(F.col("database") == "shopdb")
        return trade.order_info(ch), trade.order_detail(ch)

    def joined(self) -> DataFrame:
        return trade.join_order_details(*self.orders_lines())

    def payments(self) -> DataFrame:
        return trade.payment_info(self.changes().where(F.col("database") == "shopdb"))

    def order_wide(self) -> DataFrame:
        return self._layer("order_wide", lambda: trade.order_wide(
            self.joined(), self.t.dims(), AS_OF, products=self._products()))

    def _products(self) -> DataFrame:
        """SKU with SPU, brand and category, built and size-checked once per run."""
        if not hasattr(self, "_product_dim"):
            dim = trade.product_dim(self.t.sku_info, self.t.spu_info, self.t.base_trademark,
                                    self.t.base_category3)
            self._product_dim = sized_broadcast(dim, 500_000)
        return self._product_dim

    def payment_wide(self) -> DataFrame:
        return trade.payment_wide(self.payments(), self.order_wide())

    # summaries
    def visitor_stats(self) -> DataFrame:
        pages = self.pages()
        extra = ("vc", "ch", "ar", "is_new")
        visits = traffic.unique_visits(pages, extra=extra)
        bounced = traffic.bounces(pages, extra=extra)
        return summaries.visitor_stats(traffic.visitor_measures(pages, visits, bounced))

    def keyword_stats(self) -> DataFrame:
        return summaries.keyword_stats(self.tokens())

    def province_stats(self) -> DataFrame:
        return summaries.province_stats(self.order_wide())

    def product_measures(self) -> DataFrame:
        """All eight product measure sources as one union (one shuffle for the aggregate)."""
        pages = self.pages()
        sku_item = F.when(F.col("item").rlike("^-?[0-9]+$"), F.col("item").try_cast("bigint"))
        clicks = (pages.where((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id"))
                  .withColumn("_sku", sku_item).where(F.col("_sku").isNotNull()))
        clicks = summaries.product_measure_frame(clicks, "ts", "_sku", {"click_ct": F.lit(1)})
        disp = (pages.select("ts", F.explode("displays").alias("_d"))
                .select("ts", F.col("_d.item").alias("item"),
                        F.col("_d.item_type").alias("item_type"))
                .where(F.col("item_type") == "sku_id")
                .withColumn("_sku", sku_item).where(F.col("_sku").isNotNull()))
        displays = summaries.product_measure_frame(disp, "ts", "_sku", {"display_ct": F.lit(1)})
        facts = self.routed().where((F.col("sink_type") == "kafka") & (F.col("type") == "insert"))

        def fact(table, schema, measures, id_kind=None, oid=None):
            df = (facts.where(F.col("table_name") == table)
                  .select(F.from_json("data", schema).alias("_f")).select("_f.*"))
            df = df.withColumn("_ms", F.unix_millis(F.try_to_timestamp(
                "create_time", F.lit("yyyy-MM-dd HH:mm:ss"))))
            df = df.where(F.col("_ms").isNotNull() & F.col("sku_id").isNotNull())
            return summaries.product_measure_frame(df, "_ms", "sku_id", measures(), id_kind,
                                                   F.col(oid) if oid else None)

        favors = fact("favor_info", "sku_id bigint, create_time string",
                      lambda: {"favor_ct": F.lit(1)})
        carts = fact("cart_info", "sku_id bigint, create_time string", lambda: {"cart_ct": F.lit(1)})
        comments = fact("comment_info", "sku_id bigint, appraise string, create_time string",
                        lambda: {"comment_ct": F.lit(1),
                                 "good_comment_ct": F.when(F.col("appraise") == "1201", 1)
                                 .otherwise(0)})
        refunds = fact("order_refund_info",
                       "sku_id bigint, order_id bigint, refund_amount decimal(16,2), "
                       "create_time string",
                       lambda: {"refund_amount": F.col("refund_amount")}, "refund", "order_id")
        wide = self.order_wide().withColumn("_ms", F.unix_millis(F.try_to_timestamp(
            "create_time", F.lit("yyyy-MM-dd HH:mm:ss"))))
        orders = summaries.product_measure_frame(
            wide, "_ms", "sku_id", {"order_sku_num": "sku_num",
                                    "order_amount": "split_total_amount"},
            "order", F.col("order_id"))
        pw = self.payment_wide().withColumn("_ms", F.unix_millis(F.try_to_timestamp(
            "payment_create_time", F.lit("yyyy-MM-dd HH:mm:ss"))))
        pays = summaries.product_measure_frame(pw, "_ms", "sku_id",
                                               {"payment_amount": "split_total_amount"}, "paid",
                                               F.col("order_id"))
        out = clicks
        for df in (displays, favors, carts, comments, refunds, orders, pays):
            out = out.unionByName(df)
        return out

    def product_dim(self) -> DataFrame:
        return self._products().withColumnRenamed("dim_sku_name", "sku_name")

    def product_stats(self) -> DataFrame:
        sums = summaries.product_window_sums(self.product_measures())
        return summaries.with_product_attributes(sums, self.product_dim())


# ---------------------------------------------------------------- logs
def land_raw_logs(spark, root):
    return logs.land_raw_logs(Tables(spark, root).log_lines)


def quarantine_bad_logs(spark, root):
    return logs.quarantine_bad_logs(spread(Tables(spark, root).log_lines))


def new_flag_correction(spark, root):
    return traffic.new_flag_rows(Run(spark, root, stage_layers=False).records())


def split_logs(spark, root):
    return traffic.split_logs(Run(spark, root).records())


def unique_visits(spark, root):
    return traffic.unique_visits(Run(spark, root, stage_layers=False).pages())


def bounces(spark, root):
    return traffic.bounces(Run(spark, root, stage_layers=False).pages())


def late_arrivals(spark, root):
    return traffic.late_arrivals(Run(spark, root).parsed_records())


def visitor_stats(spark, root):
    return Run(spark, root).visitor_stats()


def search_keywords(spark, root):
    return keywords.search_keywords(Run(spark, root, stage_layers=False).tokens())


def keyword_stats(spark, root):
    return Run(spark, root, stage_layers=False).keyword_stats()


# ---------------------------------------------------------------- changes
def _changes(spark, root):
    return Run(spark, root, stage_layers=False).changes()


def capture_changes(spark, root):
    return _changes(spark, root).select(*chg.ENVELOPE_COLUMNS)


def quarantine_bad_changes(spark, root):
    return chg.quarantine_bad_changes(spread(Tables(spark, root).db_changes))


def current_routing_rules(spark, root):
    return routing.current_rules(Tables(spark, root).table_process)


def route_changes(spark, root):
    return routing.route_changes(_changes(spark, root), Tables(spark, root).table_process)


def unrouted_changes(spark, root):
    return routing.unrouted_changes(_changes(spark, root), Tables(spark, root).table_process)


def dimension_ddl(spark, root):
    return routing.dimension_ddl(Tables(spark, root).table_process)


def dimension_starts(spark, root, ddl):
    """Cells of the starting snapshot of each declared dimension table; one without a snapshot starts empty."""
    starts = spark.createDataFrame([], "sink_table string, id string, column_name string, value string")
    for row in ddl.collect():
        snapshot = find_table(spark, root, row["sink_table"].removeprefix("dim_"))
        if snapshot is not None:
            starts = starts.unionByName(routing.snapshot_cells(row["sink_table"], snapshot, list(row["columns"])))
    return starts


def dimension_upsert(spark, root):
    t = Tables(spark, root)
    ddl = routing.dimension_ddl(t.table_process)
    routed = routing.routed_changes(_changes(spark, root), t.table_process)
    return routing.upsert_dimension(dimension_starts(spark, root, ddl), routed, ddl).select(
        "sink_table", "id", "column_name", "value")


def dimension_history(spark, root):
    """Versions of all dimension rows, so that facts can meet the values of their time."""
    t = Tables(spark, root)
    ddl = routing.dimension_ddl(t.table_process)
    changed = routing.changed_cells(routing.routed_changes(_changes(spark, root), t.table_process), ddl)
    cells = routing.starting_cells(dimension_starts(spark, root, ddl)).unionByName(changed)
    return routing.dimension_history(stage(spark, cells, "dimension-cells"))


def live_trademark_table(spark, root):
    t = Tables(spark, root)
    ch = _changes(spark, root).where((F.col("database") == "shopdb") &
                                    (F.col("table_name") == "base_trademark"))
    return routing.changelog_table(t.base_trademark, ch, "id", ["id", "tm_name", "logo_url"],
                                   "id bigint, tm_name string, logo_url string")


FEED_DATABASES = ["shopdb"]
FEED_TABLES = ["order_info", "payment_info", "activity_info"]


def change_feed_latest(spark, root):
    return chg.change_feed(_changes(spark, root), FEED_DATABASES, FEED_TABLES, "latest").select(
        "change_id", "ts", "table_name", "type")


def change_feed_initial(spark, root):
    return chg.change_feed(_changes(spark, root), FEED_DATABASES, FEED_TABLES, "initial").select(
        "change_id", "ts", "table_name", "type", "is_snapshot")


def dimension_scan_camel(spark, root):
    return camel_columns(Tables(spark, root).sku_info)


# ---------------------------------------------------------------- demo lines
def sensor_lines_parse(spark, root):
    return lines.parse_sensor_lines(Tables(spark, root).sensor_lines)


def sensor_window_sum(spark, root):
    return demo_joins.windowed_sum(demo_joins.valid_readings(sensor_lines_parse(spark, root)))


def _beans(spark, root):
    return lines.bean_sides(Tables(spark, root).bean_lines)


def bean_interval_join(spark, root):
    return demo_joins.bean_interval_join(*_beans(spark, root))


def bean_inner_join(spark, root):
    return demo_joins.keyed_join(*_beans(spark, root), how="inner")


def bean_left_join(spark, root):
    return demo_joins.keyed_join(*_beans(spark, root), how="left")


def bean_right_join(spark, root):
    return demo_joins.keyed_join(*_beans(spark, root), how="right")


def bean_full_join(spark, root):
    return demo_joins.keyed_join(*_beans(spark, root), how="full")


# ---------------------------------------------------------------- trade
def order_lines_joined(spark, root):
    return trade.order_lines_joined(Run(spark, root, stage_layers=False).joined())


def unmatched_order_lines(spark, root):
    return trade.unmatched_order_lines(*Run(spark, root).orders_lines())


def order_wide(spark, root):
    return Run(spark, root, stage_layers=False).order_wide()


def dimension_misses(spark, root):
    r = Run(spark, root, stage_layers=False)
    return trade.dimension_misses(r.joined(), r.t.dims(), AS_OF)


def payment_wide(spark, root):
    return Run(spark, root).payment_wide()


def unmatched_payments(spark, root):
    r = Run(spark, root)
    orders, _ = r.orders_lines()
    return trade.unmatched_payments(r.payments(), orders)


def merge_partial_order_wide(spark, root):
    """Order lines as partial wide rows, completed by the partial rows of their orders."""
    run = Run(spark, root)
    return trade.merge_partial_order_wide(*trade.partial_rows(run.orders_lines()[1], run.joined()))


def province_stats(spark, root):
    return Run(spark, root, stage_layers=False).province_stats()


def product_stats(spark, root):
    return Run(spark, root).product_stats()


# ---------------------------------------------------------------- shopping
def purchase_funnel(spark, root):
    """How many users get from a product page to cart, order and payment on each day."""
    pages = traffic.page_records(logs.log_records(spread(Tables(spark, root).log_lines), with_user=True))
    changes = _changes(spark, root).where(F.col("database") == "shopdb")
    return shopping.purchase_funnel(shopping.funnel_actions(pages, changes))


def review_keywords(spark, root):
    """The words that buyers use in reviews of each product, found with the full dictionary."""
    inserts = _changes(spark, root).where((F.col("database") == "shopdb") & (F.col("table_name") == "comment_info") & (F.col("type") == "insert"))
    field = lambda name: F.get_json_object("after", f"$.{name}")
    spu = F.when(field("spu_id").rlike("^-?[0-9]+$"), field("spu_id").try_cast("bigint"))
    reviews = inserts.select(F.col("change_id").alias("review"), spu.alias("spu_id"), field("appraise").eqNullSafe("1201").alias("good"), field("comment_txt").alias("text"))
    reviews = stage(spark, reviews.where("spu_id is not null and text is not null"), "reviews")
    return keywords.review_keywords(reviews, Tables(spark, root).lexicon)


def skus_bought_together(spark, root):
    """The ten SKUs most often bought with each SKU, for recommendations."""
    changes = _changes(spark, root).where(F.col("database") == "shopdb")
    lines_ = chg.table_facts(changes, "order_detail", "order_id bigint, sku_id bigint")
    return shopping.skus_bought_together(stage(spark, lines_, "order-skus"))


def daily_business_report(spark, root, tz: str = SHOP_ZONE):
    """Traffic, orders, payments and refunds of each day in the shop's time zone."""
    run = Run(spark, root)
    refunds = chg.table_facts(run.changes().where(F.col("database") == "shopdb"), "order_refund_info",
                              f"create_time string, refund_amount {trade.MONEY}")
    return shopping.daily_business_report(traffic.page_records(run.parsed_records()), run.order_wide(),
                                          run.payment_wide(), refunds, tz)


SUMMARIES = ("visitor_stats", "product_stats", "province_stats", "keyword_stats")


def summary_backfill(spark, root, out: str | None = None):
    """Rebuild the four summary tables under ``out`` (by default a fresh folder in the
    shared folder), partitioned by day, and count rows written per table and day."""
    run, fresh = Run(spark, root), out is None
    out = out or run_dir(spark, "summaries")
    counts = None
    for name in SUMMARIES:
        path, stats = f"{out}/{name}", getattr(run, name)()
        if not fresh:  # the folder may hold other days, which don't count
            stats = stage(spark, stats, name)
        write_stats(stats, path)
        c = ((spark.read.parquet(path) if fresh else with_day(stats)).groupBy("dt").count()
             .select(F.lit(name).alias("table_name"), "dt", F.col("count").alias("row_count")))
        counts = c if counts is None else counts.unionByName(c)
    return counts
