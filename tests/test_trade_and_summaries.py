"""Interval joins, lookups, window summaries and dashboard reports (made-up rows)."""

import decimal
import random

from pyspark.sql import functions as F

from builders import T0, change, changes, text_time
from martflow.functions.joins import interval_join
from martflow.operators import serving, summaries, trade
from martflow.sources import changes as chg

D = decimal.Decimal


def _orders_lines(spark, line_offsets):
    rows = [change(1, "order_info", "c", after={"id": 1, "user_id": 5, "province_id": 2,
                                                 "total_amount": 10.0, "create_time": text_time(100)})]
    for i, off in enumerate(line_offsets, start=10):
        rows.append(change(i, "order_detail", "c", after={
            "id": i, "order_id": 1, "sku_id": 3, "sku_num": 1, "split_total_amount": 10.5,
            "create_time": text_time(100 + off)}))
    env = chg.normalize_changes(changes(spark, rows))
    return trade.order_info(env), trade.order_detail(env)


def test_order_line_range_is_inclusive(spark):
    orders, lines = _orders_lines(spark, [-6, -5, 0, 5, 6])
    got = sorted(r.offset_s for r in trade.join_order_details(orders, lines).collect())
    assert got == [-5, 0, 5]
    un = {r.detail_id: r.offset_s for r in trade.unmatched_order_lines(orders, lines).collect()}
    assert un == {10: -6, 14: 6}


def test_payment_range(spark):
    rows = [change(1, "order_info", "c", after={"id": 1, "create_time": text_time(1000)})]
    for i, off in enumerate([-6, -5, 900, 901], start=10):
        rows.append(change(i, "payment_info", "c", after={
            "id": i, "order_id": 1, "create_time": text_time(1000 + off)}))
    rows.append(change(20, "payment_info", "c", after={"id": 20, "order_id": 99,
                                                        "create_time": "2026/03/02 00:00:00"}))
    env = chg.normalize_changes(changes(spark, rows))
    orders, pays = trade.order_info(env), trade.payment_info(env)
    un = {r.payment_id: r.reason for r in trade.unmatched_payments(pays, orders).collect()}
    assert un == {10: "out_of_range", 13: "out_of_range", 20: "no_order"}
    # an unparseable create_time falls back to the change's own time
    p20 = [r for r in pays.collect() if r.id == 20][0]
    assert p20.pay_time is not None


def test_lookups_and_age(spark):
    orders, lines = _orders_lines(spark, [0])
    joined = trade.join_order_details(orders, lines)
    dims = {
        "user_info": spark.createDataFrame([(5, "2000-01-10", "F")], "id bigint, birthday string, gender string"),
        "base_province": spark.createDataFrame([(2, "P", "a", "i", "s")],
                                               "id bigint, name string, area_code string, iso_code string, iso_3166_2 string"),
        "sku_info": spark.createDataFrame([(3, 4, D("1.00"), "sku", 6, 7)],
                                          "id bigint, spu_id bigint, price decimal(10,2), sku_name string, tm_id bigint, category3_id bigint"),
        "spu_info": spark.createDataFrame([(4, "spu")], "id bigint, spu_name string"),
        "base_trademark": spark.createDataFrame([(6, "tm")], "id bigint, tm_name string"),
        "base_category3": spark.createDataFrame([(7, "c3")], "id bigint, name string"),
    }
    wide = trade.order_wide(joined, dims, "2020-01-05").collect()
    assert len(wide) == 1 and wide[0].user_age == 20 and wide[0].tm_name == "tm"
    assert wide[0].create_hour == "00" and wide[0].split_feight_fee is None
    dims["base_trademark"] = spark.createDataFrame([(8, "x")], "id bigint, tm_name string")
    assert trade.order_wide(joined, dims, "2020-01-05").count() == 0
    miss = trade.dimension_misses(joined, dims, "2020-01-05").collect()
    assert [(r.detail_id, r.missing) for r in miss] == [(10, "trademark")]


def test_bucketed_interval_join_equals_plain(spark):
    rnd = random.Random(11)
    left = spark.createDataFrame([(i, rnd.choice("aab"), rnd.randrange(0, 500)) for i in range(300)],
                                 "lid bigint, k string, lt bigint")
    right = spark.createDataFrame([(i, rnd.choice("aab"), rnd.randrange(0, 500)) for i in range(300)],
                                  "rid bigint, k string, rt bigint")
    plain = {tuple(r) for r in interval_join(left, right, ["k"], "lt", "rt", -7, 3)
             .select("lid", "rid").collect()}
    for b in (1, 5, 10, 64):
        got = interval_join(left, right, ["k"], "lt", "rt", -7, 3, bucket_ms=b).select("lid", "rid")
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == plain, b




def test_distinct_orders_per_window(spark):
    df = spark.createDataFrame([(T0 + 1, 3, "order", 1, D("10.50")), (T0 + 2, 3, "order", 1, D("10.50")),
                                (T0 + 3, 3, "order", 2, D("1.00")), (T0 + 4, 3, "paid", 1, D("2.00"))],
                               "ts bigint, sku bigint, kind string, oid bigint, amt decimal(16,2)")
    parts = []
    for kind in ("order", "paid"):
        sub = df.where(df.kind == kind)
        parts.append(summaries.product_measure_frame(
            sub, "ts", "sku", {"order_amount": "amt"} if kind == "order" else {"payment_amount": "amt"},
            kind, sub.oid))
    got = summaries.product_window_sums(parts[0].unionByName(parts[1])).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.order_ct, r.paid_order_ct, r.order_amount, r.payment_amount) == (2, 1, D("22.00"), D("2.00"))


def test_rows_without_an_order_are_shuffled_once(spark):
    clicks = spark.createDataFrame([(T0 + 1, 3), (T0 + 2, 3), (T0 + 10_000, 3)], "ts bigint, sku bigint")
    sums = summaries.product_window_sums(summaries.product_measure_frame(clicks, "ts", "sku", {"click_ct": F.lit(1)}))
    assert sums._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2  # one sum: in each task, then in all
    assert sorted((r.stt, r.click_ct, r.order_ct) for r in sums.collect()) == [(text_time(0), 2, 0), (text_time(10), 1, 0)]


def test_window_edges_and_province_rounding(spark):
    wide = spark.createDataFrame(
        [(1, 1, "P", "a", "i", "s", D("10.50"), text_time(9)), (2, 1, "P", "a", "i", "s", D("10.50"), text_time(9)),
         (3, 1, "P", "a", "i", "s", D("1.00"), text_time(10))],
        "order_id bigint, province_id bigint, province_name string, province_area_code string, "
        "province_iso_code string, province_3166_2_code string, split_total_amount decimal(16,2), "
        "create_time string")
    got = sorted((r.stt, r.order_amount, r.order_count) for r in summaries.province_stats(wide).collect())
    assert got == [(text_time(0), D("21.00"), 2), (text_time(10), D("1.00"), 1)]
    whole = sorted(r.order_amount for r in summaries.province_stats(wide, amount_scale=0).collect())
    assert whole == [D("1.00"), D("22.00")]


def _visitor_rows(spark, rows):
    return spark.createDataFrame(rows, "stt string, is_new string, uv_ct bigint, pv_ct bigint, "
                                       "sv_ct bigint, uj_ct bigint, dur_sum bigint")


def test_visit_rates_round_twice(spark):
    vs = _visitor_rows(spark, [("2026-03-04 10:00:00", "1", 1, 3, 2, 1, 2099),
                               ("2026-03-04 10:00:00", "0", 0, 3, 2, 1, 2099)])
    got = {r.is_new: r for r in serving.visitors_by_new_flag(vs, "2026-03-04").collect()}
    assert got["1"].avg_duration_s == D("1.1") and got["1"].bounce_rate == D("50.00")
    assert got["1"].avg_pages == D("1.50") and got["0"].avg_duration_s == D("0.0")
    cmp = {r.metric: (r.new_value, r.old_value) for r in
           serving.visitor_comparison(vs, "2026-03-04").collect()}
    assert list(cmp) == ["uv", "pv", "bounce_rate", "avg_duration_s", "avg_pages"]
    assert cmp["avg_duration_s"] == (D("1.10"), D("0.00"))


def test_empty_day_reports(spark):
    vs = _visitor_rows(spark, [("2026-03-05 10:00:00", "1", 1, 3, 2, 1, 2099)])
    series = serving.hourly_series(serving.visitors_by_hour(vs, "2026-03-04")).collect()
    assert len(series) == 24 and series[0].hr == "00" and all(r.uv == 0 for r in series)
    ps = spark.createDataFrame([("2026-03-05 10:00:00", D("5.00"))], "stt string, order_amount decimal(16,2)")
    assert serving.gmv(ps, "2026-03-04").collect()[0].gmv == D("0.00")
    cmp = serving.visitor_comparison(vs, "2026-03-04").collect()
    assert len(cmp) == 5 and all(r.new_value == 0 and r.old_value == 0 for r in cmp)


def test_keyword_rank_uses_raw_count(spark):
    ks = spark.createDataFrame([("a", 5, "CLICK", "2026-03-04 00:00:00"), ("b", 2, "search", "2026-03-04 00:00:00")],
                               "keyword string, ct bigint, source string, stt string")
    got = [(r.rank, r.keyword, r.ct) for r in serving.top_keywords(ks, "2026-03-04").collect()]
    assert got == [(1, "a", 5), (2, "b", 20)]
    exact = [(r.keyword, r.ct) for r in serving.top_keywords(ks, "2026-03-04", case_sensitive=True).collect()]
    assert exact == [("a", 5), ("b", 0)]


def test_top_k_ties_break_on_key(spark):
    ps = spark.createDataFrame([("2026-03-04 00:00:00", 2, "b", D("5.00")), ("2026-03-04 00:00:00", 1, "a", D("5.00")),
                                ("2026-03-04 00:00:00", 3, "c", D("0.00"))],
                               "stt string, tm_id bigint, tm_name string, order_amount decimal(16,2)")
    assert [r.tm_id for r in serving.top_trademarks(ps, "2026-03-04").collect()] == [1, 2]
    assert [r.tm_name for r in serving.top_trademark_names(ps, "2026-03-04").collect()] == ["a", "b", "c"]


def test_merge_partial_rows(spark):
    a = spark.createDataFrame([(1, None, D("1.00")), (2, "x", None)], "detail_id bigint, sku_name string, split_total_amount decimal(16,2)")
    b = spark.createDataFrame([(1, "filled", D("9.00"))], "detail_id bigint, sku_name string, split_total_amount decimal(16,2)")
    for c in trade.MERGE_FILL_COLUMNS:
        if c not in a.columns:
            a = a.withColumn(c, a["detail_id"].cast("string").substr(0, 0).cast("string"))
            b = b.withColumn(c, b["detail_id"].cast("string"))
    got = {r.detail_id: r for r in trade.merge_partial_order_wide(a, b).collect()}
    assert got[1].sku_name == "filled" and got[1].split_total_amount == D("1.00")
    assert got[2].sku_name == "x" and got[2].split_total_amount is None
