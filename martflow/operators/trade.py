"""Trade layer: typed orders, lines and payments, interval joins and dimension lookups.

The wide tables follow the shop's order flow: an order line meets its
order within five seconds, picks up user, province and product
attributes, and a payment meets the wide lines of its order placed up to
fifteen minutes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import interval_join, sized_broadcast
from martflow.functions.time import (age_in_years, format_text_time, parse_text_time,
                                     whole_seconds_between)
from martflow.sources.changes import table_facts

MONEY = "decimal(16,2)"
ORDER_SCHEMA = (f"id bigint, user_id bigint, province_id bigint, order_status string, "
                f"total_amount {MONEY}, activity_reduce_amount {MONEY}, "
                f"coupon_reduce_amount {MONEY}, original_total_amount {MONEY}, "
                f"feight_fee {MONEY}, create_time string, operate_time string, expire_time string")
DETAIL_SCHEMA = (f"id bigint, order_id bigint, sku_id bigint, sku_name string, "
                 f"order_price {MONEY}, sku_num bigint, split_total_amount {MONEY}, "
                 f"split_activity_amount {MONEY}, split_coupon_amount {MONEY}, create_time string")
PAYMENT_SCHEMA = (f"id bigint, order_id bigint, user_id bigint, total_amount {MONEY}, "
                  f"payment_type string, subject string, payment_status string, "
                  f"create_time string, callback_time string")

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "expire_time", "create_time", "operate_time",
    "create_date", "create_hour", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id", "category3_id",
    "spu_name", "tm_name", "category3_name"]
PAYMENT_WIDE_COLUMNS = [
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "feight_fee", "split_feight_fee", "split_activity_amount",
    "split_coupon_amount", "split_total_amount", "order_create_time", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
    "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]



def wide_schema(columns: list[str]) -> str:
    """Types of the columns of a wide table, to read it back from a topic."""
    def kind(name: str) -> str:
        if name.endswith("_id") or name == "sku_num":
            return "bigint"
        return MONEY if name.endswith(("_amount", "_price", "_fee")) else "int" if name == "user_age" else "string"

    return ", ".join(f"{c} {kind(c)}" for c in columns)


#: Tables that order lines are looked up in.
LOOKUPS = ("user_info", "base_province", "sku_info", "spu_info", "base_trademark", "base_category3")
ORDER_LINE_RANGE_MS = (-5_000, 5_000)
PAYMENT_RANGE_MS = (-15 * 60_000, 5_000)


def order_info(changes: DataFrame) -> DataFrame:
    """Order inserts with event time ``order_ms`` (null when create_time does not parse)."""
    o = table_facts(changes, "order_info", ORDER_SCHEMA)
    return o.withColumn("order_ms", F.unix_millis(parse_text_time("create_time")))


def order_detail(changes: DataFrame) -> DataFrame:
    """Order-line inserts with event time ``line_ms``."""
    d = table_facts(changes, "order_detail", DETAIL_SCHEMA)
    return d.withColumn("line_ms", F.unix_millis(parse_text_time("create_time")))


def payment_info(changes: DataFrame) -> DataFrame:
    """Payment inserts; pay time is create_time, or the change's ts if that does not parse."""
    p = table_facts(changes, "payment_info", PAYMENT_SCHEMA)
    pay = F.coalesce(parse_text_time("create_time"), F.col("change_ts"))
    return p.withColumn("pay_time", pay).withColumn("pay_ms", F.unix_millis(pay))


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), "user_id", "province_id", "order_status",
                         "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                         "original_total_amount", "feight_fee", "create_time", "order_ms")


def _line_side(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("id").alias("detail_id"), "order_id", "sku_id", "sku_name",
                        "order_price", "sku_num", "split_total_amount", "split_activity_amount",
                        "split_coupon_amount", F.col("create_time").alias("line_create_time"),
                        "line_ms")


def join_order_details(orders: DataFrame, lines: DataFrame,
                       range_ms: tuple[int, int] = ORDER_LINE_RANGE_MS) -> DataFrame:
    """Each line with its order when the line time lies in [order + lower, order + upper]."""
    j = interval_join(_order_side(orders), _line_side(lines), ["order_id"], "order_ms", "line_ms",
                      range_ms[0], range_ms[1])
    return j.withColumn("offset_s", ((F.col("line_ms") - F.col("order_ms")) / 1000).cast("int"))


def order_lines_joined(joined: DataFrame) -> DataFrame:
    return joined.select("detail_id", "order_id", "sku_id", "sku_num", "order_price",
                         "split_total_amount", "user_id", "province_id", "create_time", "offset_s")


def unmatched_order_lines(orders: DataFrame, lines: DataFrame,
                          range_ms: tuple[int, int] = ORDER_LINE_RANGE_MS) -> DataFrame:
    """Lines with no order in range, with the offset from their order when one exists."""
    o = orders.select(F.col("id").alias("order_id"), "order_ms")
    l_ = lines.select(F.col("change_id").alias("_line"), F.col("id").alias("detail_id"),
                      "order_id", "line_ms")
    j = l_.join(o, "order_id", "left")
    off = F.col("line_ms") - F.col("order_ms")
    in_range = off.between(range_ms[0], range_ms[1])
    g = (j.groupBy("_line", "detail_id", "order_id")
         .agg(F.max(F.coalesce(in_range, F.lit(False))).alias("_hit"),
              F.min((off / 1000).cast("int")).alias("offset_s")))
    return g.where(~F.col("_hit")).select("detail_id", "order_id", "offset_s")


def user_dim(users: DataFrame, as_of: str) -> DataFrame:
    return users.select(F.col("id").alias("user_id"),
                        age_in_years("birthday", as_of).alias("user_age"),
                        F.col("gender").alias("user_gender"))


def province_dim(provinces: DataFrame) -> DataFrame:
    return provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"),
                            F.col("area_code").alias("province_area_code"),
                            F.col("iso_code").alias("province_iso_code"),
                            F.col("iso_3166_2").alias("province_3166_2_code"))


def product_dim(skus: DataFrame, spus: DataFrame, trademarks: DataFrame,
                categories: DataFrame) -> DataFrame:
    """SKU with its SPU, brand and category names, pre-joined once (inner lookups).

    SPU, brand and category tables are small; each is broadcast after a
    row-count check.  The SKU table itself stays a regular join input.
    """
    s = skus.select(F.col("id").alias("sku_id"), F.col("sku_name").alias("dim_sku_name"),
                    F.col("price").cast(MONEY).alias("sku_price"), "spu_id", "tm_id",
                    "category3_id")
    return (s.join(sized_broadcast(spus.select(F.col("id").alias("spu_id"), "spu_name")), "spu_id")
            .join(sized_broadcast(trademarks.select(F.col("id").alias("tm_id"), "tm_name")), "tm_id")
            .join(sized_broadcast(categories.select(F.col("id").alias("category3_id"),
                                                    F.col("name").alias("category3_name"))),
                  "category3_id"))


def lookup(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
           broadcast_rows: int | None = None) -> DataFrame:
    """Add a dimension's current columns by ``key``.  A miss drops the row (``how='left'`` keeps it).

    With ``broadcast_rows`` the dimension is broadcast when it is at most
    that many rows; a bigger one, such as users, goes through a shuffle
    join, where adaptive execution splits a hot key.
    """
    d = sized_broadcast(dim, broadcast_rows) if broadcast_rows else dim
    return facts.join(d, key, how)


def order_wide(joined: DataFrame, dims: dict[str, DataFrame], as_of: str,
               products: DataFrame | None = None) -> DataFrame:
    """The 35-column order-line wide table: joined lines plus six inner lookups.

    ``products`` may pass an already built (and size-checked) ``product_dim``.
    """
    w = lookup(joined, user_dim(dims["user_info"], as_of), "user_id", broadcast_rows=200_000)
    w = lookup(w, province_dim(dims["base_province"]), "province_id", broadcast_rows=100_000)
    if products is None:
        products = sized_broadcast(product_dim(dims["sku_info"], dims["spu_info"],
                                               dims["base_trademark"], dims["base_category3"]),
                                   500_000)
    w = lookup(w, products.drop("dim_sku_name", "sku_price"), "sku_id")
    ct = parse_text_time("create_time")
    w = (w.withColumn("split_feight_fee", F.lit(None).cast(MONEY))
         .withColumn("expire_time", F.lit(None).cast("string"))
         .withColumn("operate_time", F.lit(None).cast("string"))
         .withColumn("create_date", F.date_format(ct, "yyyy-MM-dd"))
         .withColumn("create_hour", F.date_format(ct, "HH")))
    return w.select(*ORDER_WIDE_COLUMNS)


def dimension_misses(joined: DataFrame, dims: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Joined lines that a lookup drops, naming the failed lookups in order.

    The SPU, brand and category lookups are checked only when the SKU is found.
    """
    u = dims["user_info"].select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    p = dims["base_province"].select(F.col("id").alias("province_id"), F.lit(True).alias("_p"))
    s = dims["sku_info"].select(F.col("id").alias("sku_id"), F.lit(True).alias("_s"), "spu_id",
                                "tm_id", "category3_id")
    sp = dims["spu_info"].select(F.col("id").alias("spu_id"), F.lit(True).alias("_sp"))
    tm = dims["base_trademark"].select(F.col("id").alias("tm_id"), F.lit(True).alias("_tm"))
    c3 = dims["base_category3"].select(F.col("id").alias("category3_id"), F.lit(True).alias("_c3"))
    j = (joined.select("detail_id", "user_id", "province_id", "sku_id")
         .join(sized_broadcast(u, 200_000), "user_id", "left")
         .join(sized_broadcast(p, 100_000), "province_id", "left")
         .join(sized_broadcast(s, 500_000), "sku_id", "left")
         .join(sized_broadcast(sp, 500_000), "spu_id", "left")
         .join(sized_broadcast(tm, 500_000), "tm_id", "left")
         .join(sized_broadcast(c3, 500_000), "category3_id", "left"))
    sku_found = F.col("_s").isNotNull()
    names = F.array_compact(F.array(
        F.when(F.col("_u").isNull(), F.lit("user")),
        F.when(F.col("_p").isNull(), F.lit("province")),
        F.when(~sku_found, F.lit("sku")),
        F.when(sku_found & F.col("_sp").isNull(), F.lit("spu")),
        F.when(sku_found & F.col("_tm").isNull(), F.lit("trademark")),
        F.when(sku_found & F.col("_c3").isNull(), F.lit("category3"))))
    return (j.withColumn("missing", F.array_join(names, ","))
            .where(F.col("missing") != "").select("detail_id", "missing"))


def payment_wide(payments: DataFrame, wide: DataFrame,
                 range_ms: tuple[int, int] = PAYMENT_RANGE_MS) -> DataFrame:
    """Each payment with the wide lines of its order placed in [pay + lower, pay + upper].

    The payment's user_id and total_amount replace the order's.
    """
    p = payments.select(F.col("id").alias("payment_id"), "order_id",
                        F.col("user_id").alias("pay_user_id"),
                        F.col("total_amount").alias("pay_total_amount"), "subject",
                        "payment_type", format_text_time("pay_time").alias("payment_create_time"),
                        "callback_time", "pay_ms")
    w = (wide.withColumnRenamed("create_time", "order_create_time")
         .withColumn("order_ms", F.unix_millis(parse_text_time("order_create_time")))
         .drop("expire_time", "operate_time", "create_date", "create_hour"))
    # order time in [pay + lower, pay + upper]  <=>  pay in [order - upper, order - lower]
    j = interval_join(w, p, ["order_id"], "order_ms", "pay_ms", -range_ms[1], -range_ms[0])
    j = (j.drop("user_id", "total_amount")
         .withColumnRenamed("pay_user_id", "user_id")
         .withColumnRenamed("pay_total_amount", "total_amount"))
    return j.select(*PAYMENT_WIDE_COLUMNS)


def unmatched_payments(payments: DataFrame, orders: DataFrame,
                       range_ms: tuple[int, int] = PAYMENT_RANGE_MS) -> DataFrame:
    """Payments with no order of their id placed in range: 'no_order' or 'out_of_range'."""
    o = orders.select(F.col("id").alias("order_id"), "order_ms", F.lit(True).alias("_exists"))
    p = payments.select(F.col("change_id").alias("_pay"), F.col("id").alias("payment_id"),
                        "order_id", "pay_ms")
    off = F.col("order_ms") - F.col("pay_ms")
    g = (p.join(o, "order_id", "left")
         .groupBy("_pay", "payment_id", "order_id")
         .agg(F.max(F.coalesce(off.between(range_ms[0], range_ms[1]), F.lit(False))).alias("_hit"),
              F.max(F.coalesce("_exists", F.lit(False))).alias("_exists")))
    return (g.where(~F.col("_hit"))
            .select("payment_id", "order_id",
                    F.when(F.col("_exists"), F.lit("out_of_range")).otherwise(F.lit("no_order"))
                    .alias("reason")))


# Columns a partial wide row takes from another row of its line where it has none itself.
MERGE_FILL_COLUMNS = ["order_status", "create_time", "create_date", "coupon_reduce_amount",
                      "activity_reduce_amount", "original_total_amount", "feight_fee",
                      "total_amount", "user_id", "sku_id", "sku_name", "order_price", "sku_num"]
LINE_COLUMNS = ["sku_id", "sku_name", "order_price", "sku_num"]


def partial_rows(lines: DataFrame, joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wide rows as they are known from the order lines alone, and from their orders alone."""
    order_columns = [c for c in MERGE_FILL_COLUMNS if c not in LINE_COLUMNS]
    ordered = joined.withColumn("create_date", F.date_format(parse_text_time("create_time"), "yyyy-MM-dd"))
    blank = [F.lit(None).cast(ordered.schema[c].dataType).alias(c) for c in order_columns]
    a = lines.select(F.col("id").alias("detail_id"), "order_id", *LINE_COLUMNS, *blank,
                     "split_activity_amount", "split_coupon_amount", "split_total_amount")
    return a, ordered.select("detail_id", *order_columns)


def merge_partial_order_wide(a: DataFrame, b: DataFrame) -> DataFrame:
    """Fill null columns of each row of ``a`` from the row of ``b`` with the same detail_id.

    ``b`` may lack any of the columns.  If it has several rows of one line, the
    smallest counts.  The split amounts come from ``a`` only, and rows without a
    partner stay as they are.
    """
    fill = [c for c in MERGE_FILL_COLUMNS if c in a.columns and c in b.columns]
    other = b.groupBy("detail_id").agg(F.min(F.struct(*fill)).alias("_b"))
    filled = {c: F.coalesce(F.col(c), F.col(f"_b.{c}")) for c in fill}
    return a.join(other, "detail_id", "left").withColumns(filled).select(*a.columns)
