"""Stored summaries: loads change only the days they touch.  All rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from builders import T0, changes, log, log_lines
from martflow.plans import reports
from martflow.plans.stored import StoredSummaries

DAY = 86_400_000


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def _loaded(stored, spark, load, lines, captured=()):
    found = stored.refresh(load, log_lines(spark, lines) if isinstance(lines, list) else lines, changes(spark, list(captured)))
    return sorted((r.table_name, str(r.dt), r.row_count, r.changed_ct) for r in found.collect())


def test_a_load_rewrites_only_the_days_it_changes(spark, data_dir, tmp_path):
    stored = StoredSummaries(spark, str(data_dir / "sf0.001"), str(tmp_path / "stored"))
    pages = [log("a", T0 + 5), log("b", T0 + DAY + 5), log("a", T0 + 2 * DAY, is_new="1")]
    assert _loaded(stored, spark, "2026-03-04", pages) == [("visitor_stats", f"2026-03-0{i}", 1, 1) for i in (2, 3, 4)]
    before = _files(stored.path + "/visitor_stats")
    assert _loaded(stored, spark, "2026-03-04", pages) == [] and _files(stored.path + "/visitor_stats") == before

    # A late page of the second day claims to be new first, so the claim of the third day no longer counts.
    late = log_lines(spark, [log("a", T0 + DAY + 60_000, last="home", is_new="1")]).withColumn("log_id", F.lit(99).cast("long"))
    assert _loaded(stored, spark, "2026-03-05", late) == [("visitor_stats", "2026-03-03", 2, 1), ("visitor_stats", "2026-03-04", 1, 1)]
    after = _files(stored.path + "/visitor_stats")
    assert {f for f in before if "dt=2026-03-02" in f} == {f for f in after if "dt=2026-03-02" in f}
    flags = {(str(r.dt), r.is_new) for r in stored.read("visitor_stats").collect()}
    assert flags == {("2026-03-02", "0"), ("2026-03-03", "0"), ("2026-03-03", "1"), ("2026-03-04", "0")}


def test_a_page_after_midnight_saves_one_from_before(spark, data_dir, tmp_path):
    stored = StoredSummaries(spark, str(data_dir / "sf0.001"), str(tmp_path / "stored"))
    _loaded(stored, spark, "2026-03-02", [log("a", T0 + DAY - 3000)])
    assert [r.uj_ct for r in stored.read("visitor_stats").collect()] == [1]
    later = log_lines(spark, [log("a", T0 + DAY + 3000, last="home")]).withColumn("log_id", F.lit(7).cast("long"))
    assert [r[1:] for r in _loaded(stored, spark, "2026-03-03", later)] == [("2026-03-02", 1, 1), ("2026-03-03", 1, 1)]
    assert sorted((str(r.dt), r.uj_ct) for r in stored.read("visitor_stats").collect()) == [("2026-03-02", 0), ("2026-03-03", 0)]


def test_reports_read_one_stored_day(spark, data_dir):
    root = str(data_dir / "sf0.001")
    plan = reports.top_trademarks(spark, root)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "db_changes" not in plan and "log_lines" not in plan
