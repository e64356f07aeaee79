"""Writing again replaces and never repeats.  All rows are made up for the tests."""

import threading

import pytest
from pyspark.sql import functions as F

from martflow.sources import sinks
from martflow.streaming.sinks import STATE_ON_DISK, latest_per_key, side_by_side, start, write_batch


def test_summaries_keep_other_days(spark, tmp_path):
    stats = spark.range(20).select("id", F.format_string("2026-03-%02d 10:00:00", F.col("id") % 2 + 2).alias("stt"))
    path = str(tmp_path / "stats")
    sinks.write_stats(stats, path)
    sinks.write_stats(stats.where("id % 2 = 0"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(20))


def test_topics_keep_each_part_once(spark, tmp_path):
    facts = spark.createDataFrame([("kafka", "dwd_a", "{}"), ("kafka", "dwd_b", "{}"), ("hbase", "dim_c", "{}")], "sink_type string, sink_table string, data string")
    for part in (0, 1, 1):
        sinks.write_topic(facts, str(tmp_path), "all", part)
    assert spark.read.text(str(tmp_path / "all")).count() == 6


def test_writes_of_a_batch_run_at_the_same_time_and_errors_surface():
    meet = threading.Barrier(2, timeout=20)  # a write alone would wait in vain for the other

    def fail():
        raise OSError("disk full")

    side_by_side(meet.wait, meet.wait)
    with pytest.raises(OSError, match="disk full"):
        side_by_side(fail, lambda: None)


def test_state_on_disk_saves_only_what_a_batch_changed(spark, tmp_path):
    spark.range(20).write.parquet(str(tmp_path / "in"))
    rows = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).dropDuplicates(["id"])
    start(rows, "ids", lambda df, i: write_batch(df, str(tmp_path / "out"), i), str(tmp_path / "ck"), conf=STATE_ON_DISK).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
    assert list((tmp_path / "ck" / "state").rglob("*.changelog"))


def test_latest_rows_are_sorted_only_after_they_are_dealt_out_by_key(spark):
    rows = spark.createDataFrame([(1, "old", 0), (1, "new", 1), (None, "x", 0), (None, "y", 2), (2, "one", 0)], "id int, v string, batch int")
    last = latest_per_key(rows, ["id"])
    assert sorted(r.v for r in last.collect()) == ["new", "one", "y"]
    before_shuffle = latest_per_key(rows, ["id"])._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Sort" not in before_shuffle
