"""Landing streams, stopped after each file and started again.  All rows are made up for the tests."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import EPOCH, change, changes, log, log_lines
from martflow.operators import routing, traffic
from martflow.sources import changes as chg
from martflow.streaming import jobs
from martflow.streaming.outputs import Outputs


@pytest.fixture
def run_in_steps(spark, tmp_path):
    """Feeds one frame after another to a job that starts anew each time."""
    def run(frames, job):
        source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
        for frame in frames:
            frame.coalesce(1).write.mode("append").parquet(source)
            job(spark.readStream.schema(frame.schema).parquet(source), out, checkpoint).awaitTermination()
        return out

    return run


def _rules(spark):
    row = (1, "c", EPOCH - dt.timedelta(days=1), "base_trademark", "update", "hbase", "dim_base_trademark", "id,tm_name", None, None)
    other = (2, "c", EPOCH - dt.timedelta(days=1), "spu_info", "insert", "hbase", "dim_spu_info", "id,spu_name", None, None)
    return spark.createDataFrame([row, other], "rule_seq long, op string, ts timestamp, source_table string, operate_type string, "
                                               "sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string")


def _starts(spark):
    return spark.createDataFrame([("dim_base_trademark", "1", "id", "1"), ("dim_base_trademark", "1", "tm_name", "old")],
                                 "sink_table string, id string, column_name string, value string")


def test_history_has_a_version_for_each_real_change(spark):
    rows = [change(5, "base_trademark", "u", {"id": 1, "tm_name": "old"}), change(6, "base_trademark", "u", {"id": 1, "tm_name": "new"}),
            change(7, "spu_info", "c", {"id": 9, "spu_name": None})]
    rules = _rules(spark)
    changed = routing.changed_cells(routing.routed_changes(chg.normalize_changes(changes(spark, rows)), rules), routing.dimension_ddl(rules))
    found = routing.dimension_history(routing.starting_cells(_starts(spark)).unionByName(changed)).orderBy("sink_table", "valid_from").collect()
    assert [(r.id, r.valid_from is None, r.valid_to is None, json.loads(r.data)) for r in found] == [
        ("1", True, False, {"id": "1", "tm_name": "old"}), ("1", False, True, {"id": "1", "tm_name": "new"}), ("9", False, True, {"id": "9"})]
    assert found[0].valid_to == found[1].valid_from


def test_declared_tables_keep_key_and_options(spark, tmp_path):
    ddl = spark.createDataFrame([("dim_x", ["id", "name"], "id", "SALT_BUCKETS = 3")], "sink_table string, columns array<string>, pk string, extend string")
    routing.ensure_dimension_tables(ddl, str(tmp_path))
    made = spark.read.parquet(str(tmp_path / "dim_x")).schema
    assert [f.metadata for f in made] == [{"key": True, "extend": "SALT_BUCKETS = 3"}, {"key": False, "extend": "SALT_BUCKETS = 3"}]


def test_late_and_unordered_visits_are_kept(spark, run_in_steps):
    """One page arrives a second out of order, one belongs to the day before."""
    t = int(EPOCH.timestamp() * 1000)
    frames = [log_lines(spark, [log("a", t + 86_400_000)]), log_lines(spark, [log("b", t + 1), log("a", t + 5)], [EPOCH - dt.timedelta(seconds=1)] * 2),
              log_lines(spark, [log("a", t + 9)])]
    out = run_in_steps(frames, jobs.unique_visits_job)
    assert sorted((r.mid, str(r.visit_date)) for r in spark.read.parquet(out).collect()) == [("a", "2026-03-02"), ("a", "2026-03-03"), ("b", "2026-03-02")]


def test_a_change_delivered_again_is_routed_once(spark, run_in_steps):
    rename = change(5, "base_trademark", "u", {"id": 1, "tm_name": "new"})
    frames = [changes(spark, [rename]), changes(spark, [rename, change(6, "base_trademark", "u", {"id": 1, "tm_name": "newest"})])]
    out = run_in_steps(frames, lambda raw, out, checkpoint: jobs.route_changes_job(raw, lambda: _rules(spark), lambda ddl: _starts(spark).join(ddl, "sink_table", "left_semi"), out, checkpoint))
    assert sorted(r.change_id for r in jobs.routed_rows(Outputs(spark, out)).collect()) == [5, 6]


def _shop_rules(spark):
    """Order facts go to their topic; every table that order lines are looked up in is a dimension."""
    columns = {"user_info": "id,birthday,gender", "base_province": "id,name,area_code,iso_code,iso_3166_2", "sku_info": "id,spu_id,price,sku_name,tm_id,category3_id",
               "spu_info": "id,spu_name", "base_trademark": "id,tm_name", "base_category3": "id,name"}
    rows = [(table, kind, "hbase", f"dim_{table}", names) for table, names in columns.items() for kind in ("insert", "update")]
    rows += [("order_info", "insert", "kafka", "dwd_order_info", "id,user_id"), ("cart_info", "insert", "kafka", "dwd_cart_info", "id")]
    start = EPOCH - dt.timedelta(days=1)
    return spark.createDataFrame([(i, "c", start, *r[:4], r[4], None, None) for i, r in enumerate(rows)], _rules(spark).schema)


def _no_starts(spark):
    return lambda ddl: spark.createDataFrame([], "sink_table string, id string, column_name string, value string")


SHOP = [change(1, "user_info", "c", {"id": 1, "gender": "F", "birthday": "2000-01-01"}), change(2, "base_province", "c", {"id": 1, "name": "North"}),
        change(3, "sku_info", "c", {"id": 1, "spu_id": 1, "tm_id": 1, "category3_id": 1, "price": 2.5}), change(4, "spu_info", "c", {"id": 1, "spu_name": "cup"}),
        change(5, "base_trademark", "c", {"id": 1, "tm_name": "old"}), change(6, "base_category3", "c", {"id": 1, "name": "cups"})]


@pytest.mark.parametrize("step", ["dimensions", "dimension_changes", "facts", "unrouted", "commit", "after the commit"])
def test_a_batch_is_visible_whole_or_not_at_all(spark, tmp_path, monkeypatch, step):
    """The job stops at some step of its second batch and is started again."""
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    frames = [changes(spark, SHOP), changes(spark, [change(7, "base_trademark", "u", {"id": 1, "tm_name": "new"}), change(8, "order_info", "c", {"id": 9, "user_id": 1}),
                                                    change(9, "cart_info", "c", {"id": 3}), change(10, "other", "c", {"id": 3}), SHOP[0]])]
    job = lambda: jobs.route_changes_job(spark.readStream.schema(frames[0].schema).parquet(source), lambda: _shop_rules(spark), _no_starts(spark), out, checkpoint)
    kept = Outputs(spark, out)

    def seen():
        return (sorted(r.change_id for r in jobs.routed_rows(kept).collect()), [r.tm_name for r in kept.dimension("dim_base_trademark").collect()],
                sorted(r.change_id for r in kept.read("unrouted", "change_id long").collect()))

    frames[0].coalesce(1).write.mode("append").parquet(source)
    job().awaitTermination()
    before = ([1, 2, 3, 4, 5, 6], ["old"], [])
    assert seen() == before
    frames[1].coalesce(1).write.mode("append").parquet(source)
    write, commit = Outputs.write, Outputs.commit

    def stop_at(name, do):
        if name == step:
            raise RuntimeError("stopped")
        do()
        if step == "after the commit" and name == "commit":
            raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(Outputs, "write", lambda self, rows, name, *rest: stop_at(name, lambda: write(self, rows, name, *rest)))
        stopped.setattr(Outputs, "commit", lambda self, *rest: stop_at("commit", lambda: commit(self, *rest)))
        with pytest.raises(Exception, match="stopped"):
            job().awaitTermination()
    after = ([1, 2, 3, 4, 5, 6, 7, 8, 9], ["new"], [10])
    assert seen() == (after if step == "after the commit" else before)
    job().awaitTermination()
    assert seen() == after
    assert {r.sink_table: r.change_id for r in kept.read("facts", jobs.FACTS).collect()} == {"dwd_order_info": 8, "dwd_cart_info": 9}


def test_a_batch_writes_one_file_for_each_bucket(spark, run_in_steps):
    """Unchanged rows of a bucket are copied beside the changed ones."""
    rows = [change(i + 1, "base_trademark", "c", {"id": i, "tm_name": f"t{i}"}) for i in range(300)]
    renamed = [change(500 + i, "base_trademark", "u", {"id": i, "tm_name": f"new{i}"}) for i in range(100)]
    job = lambda raw, out, checkpoint: jobs.route_changes_job(raw, lambda: _shop_rules(spark), _no_starts(spark), out, checkpoint)
    out = run_in_steps([changes(spark, rows), changes(spark, renamed)], job)
    files = [Path(f).parent for f in spark.read.parquet(f"{out}/dimensions").inputFiles()]
    assert len(files) == len(set(files)) > 32
    names = {int(r.id): r.tm_name for r in Outputs(spark, out).dimension("dim_base_trademark").collect()}
    assert names == {i: f"new{i}" if i < 100 else f"t{i}" for i in range(300)}


def test_expired_visits_count_again(spark, run_in_steps):
    t = int(EPOCH.timestamp() * 1000)
    job = lambda raw, out, checkpoint: jobs.unique_visits_job(raw, out, checkpoint, keep_ms=1)
    # State that has expired goes with the next rows of any device.
    out = run_in_steps([log_lines(spark, [log(mid, t + i)]) for i, mid in enumerate("aba")], job)
    assert sorted(r.mid for r in spark.read.parquet(out).collect()) == ["a", "a", "b"]


def test_bounces_of_a_busy_device_equal_the_batch_rule(spark, run_in_steps):
    """One device with pages every few seconds over many minutes, seen by several tasks."""
    t = int(EPOCH.timestamp() * 1000)
    pages = [log("kiosk", t + 4_700 * i, last=None if i % 3 else "home", ch=None if i % 5 else "web") for i in range(400)]
    end = [log("z", t + 10**9 + i) for i in range(2)]
    lines = [log_lines(spark, part) for part in (pages[:150], pages[150:], end[:1], end[1:])]
    lines = [f.withColumn("log_id", F.col("log_id") + 1000 * i) for i, f in enumerate(lines)]
    out = run_in_steps(lines, jobs.bounces_job)
    whole = jobs.page_records_of(lines[0].union(lines[1]))
    want = traffic.bounces(whole, extra=("vc", "ch", "ar", "is_new", "value"))
    found = spark.read.parquet(out).where("mid = 'kiosk'").drop("batch")
    assert want.count() > 50 and found.exceptAll(want.select(found.columns)).count() == want.select(found.columns).exceptAll(found).count() == 0


def _many_devices(spark, devices=600):
    """Two pages of each of many devices, then two far later ones that close all."""
    t = int(EPOCH.timestamp() * 1000)
    pages = [log(f"m{i}", t + 60_000 * (i % 7) + at, last=last) for i in range(devices) for at, last in ((0, None), (5_000 + 10_000 * (i % 2), "home"))]
    lines = [log_lines(spark, part) for part in (pages, [log("z", t + 10**9)], [log("z", t + 10**9 + 1)])]
    return [f.withColumn("log_id", F.col("log_id") + 10_000 * i) for i, f in enumerate(lines)]


def test_many_devices_share_few_bounce_buffers(spark, run_in_steps):
    """Python is called once for each buffer, so their number must not follow the number of devices."""
    queries = []

    def job(raw, out, checkpoint):
        queries.append(jobs.bounces_job(raw, out, checkpoint))
        return queries[-1]

    out = run_in_steps(_many_devices(spark), job)
    found = sorted(r.mid for r in spark.read.parquet(out).where("mid != 'z'").collect())
    assert found == sorted(f"m{i}" for i in range(600) if i % 2)
    assert 0 < max(s.numRowsTotal for q in queries for p in q.recentProgress for s in p.stateOperators) <= 256


def test_the_first_visit_of_a_batch_counts_once(spark, run_in_steps):
    """Pages of a device come out of order within a batch, and more of them in the next one."""
    t = int(EPOCH.timestamp() * 1000)
    frames = [log_lines(spark, [log("a", t + 9), log("a", t + 5), log("b", t + 7), log("a", t + 8)]), log_lines(spark, [log("a", t + 1), log("c", t + 2)])]
    out = run_in_steps(frames, jobs.unique_visits_job)
    assert sorted((r.mid, r.ts - t) for r in spark.read.parquet(out).collect()) == [("a", 5), ("b", 7), ("c", 2)]
