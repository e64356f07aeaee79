"""Reports that follow shoppers and baskets across the traffic and trade layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.time import parse_text_time

MONEY = "decimal(16,2)"
FUNNEL = ("view", "cart", "order", "pay")
#: Table whose inserts are a step of the funnel, by step number.
FUNNEL_TABLES = {"cart_info": 2, "order_info": 3, "payment_info": 4}


def _whole_number(text):
    """The integer that a text spells, else null."""
    return F.when(text.rlike("^-?[0-9]+$"), text.try_cast("bigint"))


def funnel_actions(pages: DataFrame, changes: DataFrame) -> DataFrame:
    """Who did what when: ``user_id, dt, second, step``, each action of a second once.

    ``pages`` has ``uid, page_id, ts``; ``changes`` is the envelope of the shop's
    database.  A payment without a valid time counts at its capture time.
    """
    views = pages.where(F.col("page_id") == "good_detail").select(
        _whole_number(F.col("uid")).alias("user_id"), F.timestamp_millis("ts").alias("at"), F.lit(1).alias("step"))
    step = F.create_map(*[F.lit(x) for kv in FUNNEL_TABLES.items() for x in kv])
    image = F.from_json("after", "user_id string, create_time string")
    at = parse_text_time("_a.create_time")
    acts = (changes.where(F.col("table_name").isin(list(FUNNEL_TABLES)) & (F.col("type") == "insert"))
            .withColumn("_a", image)
            .select(_whole_number(F.col("_a.user_id")).alias("user_id"),
                    F.when(F.col("table_name") == "payment_info", F.coalesce(at, F.col("ts"))).otherwise(at).alias("at"),
                    step[F.col("table_name")].alias("step")))
    return (views.unionByName(acts).where("user_id IS NOT NULL AND at IS NOT NULL")
            .select("user_id", F.to_date("at").alias("dt"), F.unix_seconds("at").alias("second"), "step").distinct())


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Users per day who got to each step, having done all earlier ones before it that day.

    A user's day is read once in time order; each step counts only behind a counted
    earlier one.  It holds four actions a second at most, however busy the user.
    """
    so_far = Window.partitionBy("user_id", "dt").orderBy("second", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = actions.withColumn("r1", F.max(F.col("step") == 1).over(so_far))
    for n in range(2, len(FUNNEL) + 1):
        reached = reached.withColumn(f"r{n}", F.max((F.col("step") == n) & F.col(f"r{n - 1}")).over(so_far))
    steps = range(1, len(FUNNEL) + 1)
    users = reached.groupBy("user_id", "dt").agg(*[F.max(f"r{n}").cast("long").alias(f"r{n}") for n in steps]).where("r1 = 1")
    days = users.groupBy("dt").agg(*[F.sum(f"r{n}").alias(f"r{n}") for n in steps])
    rows = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(FUNNEL[n - 1]).alias("action"), F.col(f"r{n}").alias("users")) for n in steps])
    return days.select("dt", F.inline(rows))


def skus_bought_together(lines: DataFrame, limit: int = 10) -> DataFrame:
    """For each SKU the ``limit`` others that share most orders with it, ties by SKU.

    A pair of SKUs is counted once, from its smaller side, and turned round after
    the count, so the orders are joined for half of the pairs only.
    """
    held = lines.where("order_id IS NOT NULL AND sku_id IS NOT NULL").select("order_id", "sku_id").distinct()
    other = held.withColumnRenamed("sku_id", "partner_sku_id")
    pairs = held.join(other, "order_id").where("sku_id < partner_sku_id").groupBy("sku_id", "partner_sku_id").agg(F.count("*").alias("order_ct"))
    both = F.array(F.struct("sku_id", "partner_sku_id"), F.struct(F.col("partner_sku_id").alias("sku_id"), F.col("sku_id").alias("partner_sku_id")))
    place = F.row_number().over(Window.partitionBy("sku_id").orderBy(F.desc("order_ct"), "partner_sku_id"))
    return (pairs.select("order_ct", F.inline(both)).withColumn("rank", place).where(F.col("rank") <= limit)
            .select("sku_id", "rank", "partner_sku_id", "order_ct"))


def daily_business_report(pages: DataFrame, wide: DataFrame, paid: DataFrame, refunds: DataFrame, tz: str = "+00:00") -> DataFrame:
    """Traffic, orders, payments and refunds per calendar day of time zone ``tz``.

    ``refunds`` has ``create_time`` and ``refund_amount``.  Devices and orders are
    counted as groups, so that no set of them is held in memory.
    """
    def day(at):
        return F.to_date(F.from_utc_timestamp(at, tz)).alias("dt")

    def orders(facts, time, count, amount):
        each = facts.groupBy(day(parse_text_time(time)), "order_id").agg(F.sum("split_total_amount").alias("a"))
        return each.groupBy("dt").agg(F.count("*").alias(count), F.sum("a").alias(amount))

    devices = pages.groupBy(day(F.timestamp_millis("ts")), "mid").agg(F.count("*").alias("n"), F.max(F.col("is_entry").cast("int")).alias("came"))
    parts = [
        devices.groupBy("dt").agg(F.sum("came").alias("uv"), F.sum("n").alias("pv")),
        orders(wide, "create_time", "order_ct", "order_amount"),
        orders(paid, "payment_create_time", "paid_order_ct", "paid_amount"),
        refunds.groupBy(day(parse_text_time("create_time"))).agg(F.count("*").alias("refund_ct"), F.sum("refund_amount").alias("refund_amount")),
    ]
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part, allowMissingColumns=True)
    names = ["uv", "pv", "order_ct", "order_amount", "paid_order_ct", "paid_amount", "refund_ct", "refund_amount"]
    total = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY if c.endswith("amount") else "long").alias(c) for c in names]
    return facts.where("dt IS NOT NULL").groupBy("dt").agg(*total)
