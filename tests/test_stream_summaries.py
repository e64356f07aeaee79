"""Summaries of streams against the same summaries in batch, and counts of late rows.  All rows are made up for the tests."""

import time
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from builders import text_time
from martflow.operators import summaries
from martflow.streaming import jobs
from martflow.streaming.late import LateRows
from martflow.streaming.sinks import tap

WIDE = ("order_id long, province_id long, province_name string, province_area_code string, province_iso_code string, "
        "province_3166_2_code string, split_total_amount decimal(16,2), create_time string")


@pytest.fixture
def run_in_steps(spark, tmp_path):
    """Feeds one list of (order, province, second) lines after another to the province job, which starts anew each time."""
    def run(parts):
        source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
        for part in parts:
            _wide(spark, part).coalesce(1).write.mode("append").parquet(source)
            jobs.province_stats_job(spark.readStream.schema(WIDE).parquet(source), out, checkpoint).awaitTermination()
        return spark.read.parquet(out)

    return run


@pytest.fixture
def late_rows(spark):
    listener = LateRows()
    spark.streams.addListener(listener)
    yield listener
    spark.streams.removeListener(listener)


def _wide(spark, lines):
    return spark.createDataFrame([(o, p, f"P{p}", None, "i", "s", D("1.50"), text_time(s)) for o, p, s in lines], WIDE)


def _key(rows):
    return sorted((r.stt, r.province_id, r.order_amount, r.order_count) for r in rows.collect())


def test_orders_of_a_stream_count_once(spark, run_in_steps):
    """Lines of an order arrive in different batches, and some lines have no order id."""
    lines = [(None if i % 11 == 0 else i // 3, i % 2, i // 4) for i in range(200)]
    found = run_in_steps([lines[:70], lines[70:71], lines[71:], [(1, 1, 10**6)], [(1, 1, 2 * 10**6)]])
    assert _key(found.where(F.col("stt") < text_time(1000))) == _key(summaries.province_stats(_wide(spark, lines)))


def test_product_stream_counts_orders_without_sets(spark, tmp_path):
    rows = spark.range(300).select((1_000 * (F.col("id") / 5).cast("long")).alias("ts"), (F.col("id") % 2).alias("sku"), (F.col("id") / 4).cast("long").alias("oid"))
    end = spark.createDataFrame([(10**9, 0, 0)], rows.schema)

    def measure(df, name, kind=None, order=None):
        return summaries.with_event_time(summaries.product_measure_frame(df, "ts", "sku", {name: F.lit(2)}, kind, order)).withWatermark("et", "2 seconds")

    def sums(read):
        return summaries.product_window_sums(measure(read(), "order_amount", "order", F.col("oid")).unionByName(measure(read(), "click_ct")))

    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (rows.where("id < 111"), rows.where("id >= 111"), end):
        part.coalesce(1).write.mode("append").parquet(source)
        query = (sums(lambda: spark.readStream.schema(rows.schema).parquet(source)).writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).start(out))
        query.awaitTermination()
    found, want = spark.read.parquet(out), sums(lambda: rows)
    assert want.count() == 12
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0


def test_late_rows_are_counted(run_in_steps, late_rows):
    """Two rows of different provinces come long after their window closed; none before."""
    run_in_steps([[(1, 1, 0), (2, 2, 5)], [(3, 1, 500)]])
    assert late_rows.dropped["province_stats"] == 0
    run_in_steps([[(4, 1, 1), (5, 2, 2), (6, 1, 501)]])
    waited = time.monotonic() + 20
    while not late_rows.dropped["province_stats"] and time.monotonic() < waited:
        time.sleep(0.1)  # events arrive a little after the batch
    assert late_rows.dropped["province_stats"] == 2


def test_tap_prints_all_rows(spark, tmp_path):
    _wide(spark, [(1, 1, 0), (2, 1, 1)]).coalesce(1).write.parquet(str(tmp_path / "in"))
    query = tap(spark.readStream.schema(WIDE).parquet(str(tmp_path / "in")), "orders", str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
        assert query.name == "orders" and sum(p.numInputRows for p in query.recentProgress) == 2
    finally:
        query.stop()
