"""Dashboard queries over the summary tables: one day's totals, rates, series and rankings.

Each filters one UTC day of ``stt``, aggregates (partial then final) and,
for rankings, takes the top rows; ties break on the group key so the
order is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
VISIT_SUMS = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
# Weight of a keyword count by upper-cased source.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def of_day(stats: DataFrame, day: str) -> DataFrame:
    """Summary rows whose window starts on ``day`` (UTC)."""
    if "dt" in stats.columns:
        return stats.where(F.col("dt") == F.to_date(F.lit(day)))
    return stats.where(F.to_date(F.col("stt")) == F.to_date(F.lit(day)))


def gmv(product_stats: DataFrame, day: str) -> DataFrame:
    """Total ordered amount of the day; 0.00 for an empty day."""
    return of_day(product_stats, day).agg(
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("gmv"))


def province_sales(province_stats: DataFrame, day: str) -> DataFrame:
    return (of_day(province_stats, day).groupBy("province_id", "province_name")
            .agg(F.sum("order_amount").cast(MONEY).alias("order_amount")))


def _half_up_ratio(num: str, den: str, scale: int) -> F.Column:
    """round(num / den, scale) half-up, in exact integer arithmetic (num, den >= 0)."""
    f = 10 ** scale
    return F.expr(f"cast(((2 * {f} * {num}) + {den}) div (2 * {den}) as decimal(30,0)) / {f}")


def _rates(df: DataFrame) -> DataFrame:
    """Bounce %, seconds per visit and pages per visit, exact and half-up.

    All three are 0 when uv_ct or sv_ct is 0.  Duration is rounded twice:
    to whole milliseconds per visit, then to tenths of a second.
    """
    ok = (F.col("uv_ct") != 0) & (F.col("sv_ct") != 0)
    den = "nullif(sv_ct, 0)"
    bounce = _half_up_ratio("(uj_ct * 100)", den, 2)
    dur = F.expr(f"cast(((2 * 10 * (((2 * dur_sum) + sv_ct) div (2 * {den}))) + 1000) div 2000 "
                 "as decimal(30,0)) / 10")
    pages = _half_up_ratio("pv_ct", den, 2)
    zero = F.lit(0)
    return (df.withColumn("bounce_rate", F.when(ok, bounce).otherwise(zero).cast("decimal(10,2)"))
            .withColumn("avg_duration_s", F.when(ok, dur).otherwise(zero).cast("decimal(10,1)"))
            .withColumn("avg_pages", F.when(ok, pages).otherwise(zero).cast("decimal(10,2)")))


def visitors_by_new_flag(visitor_stats: DataFrame, day: str) -> DataFrame:
    sums = (of_day(visitor_stats, day).groupBy("is_new")
            .agg(*[F.sum(c).cast("long").alias(c) for c in VISIT_SUMS]))
    return _rates(sums)


def visitor_comparison(visitor_stats: DataFrame, day: str) -> DataFrame:
    """Five metrics for new ('1') against returning (anything else) visitors; a missing side is 0."""
    spark = visitor_stats.sparkSession
    side = F.when(F.col("is_new") == "1", F.lit("new")).otherwise(F.lit("old"))
    sums = (of_day(visitor_stats, day).withColumn("side", side).groupBy("side")
            .agg(*[F.sum(c).cast("long").alias(c) for c in VISIT_SUMS]))
    sides = spark.createDataFrame([("new",), ("old",)], "side string")
    full = sides.join(sums, "side", "left").fillna(0, VISIT_SUMS)
    rated = _rates(full)
    d = "decimal(20,2)"
    metrics = (rated.select("side", F.explode(F.array(
        F.struct(F.lit(1).alias("i"), F.lit("uv").alias("metric"), F.col("uv_ct").cast(d).alias("v")),
        *[F.struct(F.lit(i).alias("i"), F.lit(m).alias("metric"), F.col(m).cast(d).alias("v"))
          for i, m in ((2, "pv_ct"), (3, "bounce_rate"), (4, "avg_duration_s"),
                       (5, "avg_pages"))])).alias("_m"))
        .select("side", "_m.i", "_m.metric", "_m.v"))
    metrics = metrics.withColumn("metric", F.when(F.col("metric") == "pv_ct", F.lit("pv"))
                                 .otherwise(F.col("metric")))
    return (metrics.groupBy("i", "metric").pivot("side", ["new", "old"]).agg(F.first("v"))
            .orderBy("i").select("metric", F.col("new").cast(d).alias("new_value"),
                                 F.col("old").cast(d).alias("old_value")))


def visitors_by_hour(visitor_stats: DataFrame, day: str) -> DataFrame:
    hr = F.hour(F.to_timestamp("stt", "yyyy-MM-dd HH:mm:ss")).alias("hr")
    return (of_day(visitor_stats, day).groupBy(hr)
            .agg(F.sum("uv_ct").cast("long").alias("uv_ct"), F.sum("pv_ct").cast("long").alias("pv_ct"),
                 F.sum("uj_ct").cast("long").alias("uj_ct"),
                 F.coalesce(F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct"))), F.lit(0))
                 .cast("long").alias("new_uv"))
            .orderBy("hr"))


def hourly_series(by_hour: DataFrame) -> DataFrame:
    """Always 24 rows '00'..'23'; hours without data are 0."""
    spark: SparkSession = by_hour.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hr"))
    return (hours.join(by_hour, "hr", "left")
            .select(F.lpad(F.col("hr").cast("string"), 2, "0").alias("hr"),
                    F.coalesce("uv_ct", F.lit(0)).cast("long").alias("uv"),
                    F.coalesce("pv_ct", F.lit(0)).cast("long").alias("pv"),
                    F.coalesce("new_uv", F.lit(0)).cast("long").alias("new_uv"))
            .orderBy("hr"))


def _ranked(df: DataFrame, order_cols, limit: int) -> DataFrame:
    """Top ``limit`` rows with a 1-based rank column (a top-k, planned as TakeOrderedAndProject)."""
    top = df.orderBy(*order_cols).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def _top_by(product_stats: DataFrame, day: str, keys: list[str], limit: int,
            positive_only: bool = True, extra=()) -> DataFrame:
    g = (of_day(product_stats, day).groupBy(*keys)
         .agg(F.sum("order_amount").cast(MONEY).alias("order_amount"), *extra))
    if positive_only:
        g = g.where(F.col("order_amount") > 0)
    return _ranked(g, [F.col("order_amount").desc(), *[F.col(k).asc() for k in keys]], limit)


def visitor_stats_by_channel(visitor_stats: DataFrame, day: str) -> DataFrame:
    """One day's visitor totals by channel and app version; null is a value of its own."""
    return of_day(visitor_stats, day).groupBy("ch", "vc").agg(*[F.sum(c).cast("long").alias(c) for c in VISIT_SUMS])


def top_by_amount(stats: DataFrame, day: str, keys: list[str], limit: int = 10,
                  positive_only: bool = True) -> DataFrame:
    """Generic ranking of one day's ``order_amount`` by ``keys`` (ties by key, ascending)."""
    return _top_by(stats, day, keys, limit, positive_only).select("rank", *keys, "order_amount")


def top_trademarks(product_stats: DataFrame, day: str, limit: int = 10) -> DataFrame:
    return _top_by(product_stats, day, ["tm_id", "tm_name"], limit).select(
        "rank", "tm_id", "tm_name", "order_amount")


def top_categories(product_stats: DataFrame, day: str, limit: int = 10) -> DataFrame:
    return _top_by(product_stats, day, ["category3_id", "category3_name"], limit).select(
        "rank", "category3_id", "category3_name", "order_amount")


def top_spus(product_stats: DataFrame, day: str, limit: int = 10) -> DataFrame:
    """By SPU, with summed order counts (an order with two SKUs of one SPU counts twice)."""
    return _top_by(product_stats, day, ["spu_id", "spu_name"], limit,
                   extra=[F.sum("order_ct").cast("long").alias("order_ct")]).select(
        "rank", "spu_id", "spu_name", "order_amount", "order_ct")


def top_trademark_names(product_stats: DataFrame, day: str, limit: int = 5) -> DataFrame:
    """By brand name alone, zero totals included."""
    return _top_by(product_stats, day, ["tm_name"], limit, positive_only=False).select(
        "rank", "tm_name", "order_amount")


def top_keywords(keyword_stats: DataFrame, day: str, limit: int = 20,
                 case_sensitive: bool = False) -> DataFrame:
    """Keywords ranked by unweighted count; the returned ``ct`` is weighted by source.

    ``case_sensitive=True`` compares the source as written, so a
    lower-case 'search' weighs 0.
    """
    src = F.col("source") if case_sensitive else F.upper("source")
    weight = F.lit(0)
    for name, wt in reversed(list(SOURCE_WEIGHTS.items())):
        weight = F.when(src == name, F.lit(wt)).otherwise(weight)
    g = (of_day(keyword_stats, day).groupBy("keyword")
         .agg(F.sum(F.col("ct") * weight).cast("long").alias("ct"),
              F.sum("ct").alias("_raw")))
    return _ranked(g, [F.col("_raw").desc(), F.col("keyword").asc()], limit).select(
        "rank", "keyword", "ct")
