"""Log intake and per-device sequence rules on hand-built logs (all made up for the tests)."""

import random

from builders import T0, log, log_lines
from martflow.operators import traffic
from martflow.sources import logs


def _pages(spark, values):
    recs = traffic.correct_new_flag(logs.log_records(log_lines(spark, values)))
    return traffic.page_records(recs)


def test_quarantine_reasons(spark):
    raw = log_lines(spark, ["{oops", "[1]", log("m1", T0), "", '{"common":{},"ts":1}',
                            '{"common":{"mid":"m"},"ts":"x"}'])
    q = {r.log_id: r.reason for r in logs.quarantine_bad_logs(raw).collect()}
    assert q == {1: "unparseable", 2: "unparseable", 4: "unparseable", 5: "no_mid", 6: "no_ts"}
    assert logs.log_records(raw).count() == 1



def test_any_number_is_a_time(spark):
    """A time may be written with a fraction or an exponent, but not as text."""
    written = ["1772409600000", "1772409600000.0", "1772409600000.9", "1.7724096e12", "-5", '"1772409600000"', '"NaN"', "true", "null", "[1]"]
    raw = log_lines(spark, ['{"common": {"mid": "a"}, "ts": %s}' % t for t in written])
    assert [r.ts for r in logs.log_records(raw).orderBy("log_id").collect()] == [1772409600000] * 4 + [-5]
    assert {r.reason for r in logs.quarantine_bad_logs(raw).collect()} == {"no_ts"}


def test_truncated_line_is_unparseable(spark):
    # A line cut in the middle of a nested object: the fields read before the cut must not count.
    good = log("m1", T0, displays=[{"item": "1", "item_type": "sku_id"}])
    raw = log_lines(spark, [good[: len(good) - 30]])
    assert [r.reason for r in logs.quarantine_bad_logs(raw).collect()] == ["unparseable"]


def test_split_counts_displays_of_pages_only(spark):
    d2 = [{"item": "1", "item_type": "sku_id"}, {"item": "2", "item_type": "activity_id"}]
    vals = [log("m", T0, start=True, displays=d2), log("m", T0 + 1, last="home"),
            log("m", T0 + 2, page_id="good_list", last="home", displays=d2)]
    recs = traffic.correct_new_flag(logs.log_records(log_lines(spark, vals)))
    rows = traffic.split_logs(recs).collect()
    kinds = sorted((r.kind, r.pos) for r in rows)
    assert kinds == [("display", 1), ("display", 2), ("page", 0), ("page", 0), ("start", 0)]
    disp = [r for r in rows if r.kind == "display"]
    assert {r.page_id for r in disp} == {"good_list"} and {r.log_id for r in disp} == {3}


def test_new_flag_keeps_first_claim_only(spark):
    vals = [log("a", T0, is_new="0"), log("a", T0 + 1, is_new="1"), log("a", T0 + 2, is_new="1"),
            log("b", T0, is_new="1", start=True), log("b", T0 + 5, is_new="1")]
    recs = traffic.correct_new_flag(logs.log_records(log_lines(spark, vals)))
    got = {r.log_id: r.is_new for r in recs.collect()}
    assert got == {1: "0", 2: "1", 3: "0", 4: "1", 5: "0"}


def test_unique_visits_first_entry_per_day(spark):
    day = 86_400_000
    vals = [log("m", T0 + 1000), log("m", T0 + 2000), log("m", T0 + day + 1000, last="home"),
            log("m", T0 + day + 2000)]
    got = sorted(r.log_id for r in traffic.unique_visits(_pages(spark, vals)).collect())
    assert got == [1, 4]


def test_bounce_rules(spark):
    cases = [
        ([log("m", T0), log("m", T0 + 4000), log("m", T0 + 6000, last="home")], [1]),
        ([log("m", T0), log("m", T0 + 9999, last="home")], []),
        ([log("m", T0), log("m", T0 + 10000, last="home")], [1]),
        ([log("m", T0)], [1]),
        # a start record between two pages is not "the next page"
        ([log("m", T0), log("m", T0 + 1000, start=True), log("m", T0 + 2000, last="home")], []),
    ]
    for vals, want in cases:
        got = sorted(r.log_id for r in traffic.bounces(_pages(spark, vals)).collect())
        assert got == want, (vals, got)


def _brute_bounces(pages, within):
    out = []
    by = {}
    for p in pages:
        by.setdefault(p["mid"], []).append(p)
    for seq in by.values():
        seq.sort(key=lambda p: (p["ts"], p["log_id"]))
        for i, p in enumerate(seq):
            if not p["is_entry"]:
                continue
            n = seq[i + 1] if i + 1 < len(seq) else None
            if n is None or n["is_entry"] or n["ts"] - p["ts"] >= within:
                out.append(p["log_id"])
    return sorted(out)


def test_bounces_over_time_slices_equal_brute_force(spark):
    rnd = random.Random(7)
    vals = []
    for _ in range(400):
        mid = rnd.choice(["hot", "hot", "hot", "a", "b"])
        ts = T0 + rnd.randrange(0, 200_000)
        vals.append(log(mid, ts, last=None if rnd.random() < 0.5 else "home"))
    pages = _pages(spark, vals)
    rows = [r.asDict() for r in pages.select("log_id", "mid", "ts", "is_entry").collect()]
    for slice_ms in (7_000, 25_000, 3_600_000):
        got = sorted(r.log_id for r in traffic.bounces(pages, 10_000, slice_ms=slice_ms).collect())
        assert got == _brute_bounces(rows, 10_000), slice_ms


def test_late_arrivals_equal_brute_force(spark):
    import datetime as dt
    rnd = random.Random(3)
    n = 300
    ts = [T0 + rnd.randrange(0, 100_000) for _ in range(n)]
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    arrivals = [base + dt.timedelta(milliseconds=rnd.randrange(0, 60_000)) for _ in range(n)]
    raw = log_lines(spark, [log("m%d" % (i % 4), t) for i, t in enumerate(ts)], arrivals)
    recs = logs.log_records(raw)
    order = sorted(range(n), key=lambda i: (arrivals[i], i + 1))
    want, best = {}, None
    for i in order:
        if best is not None and ts[i] < best - 14_000:
            want[i + 1] = best - 14_000 - ts[i]
        best = ts[i] if best is None else max(best, ts[i])
    for chunk in (1_000, 7_000, 600_000):
        got = {r.log_id: r.lateness_ms for r in traffic.late_arrivals(recs, chunk_ms=chunk).collect()}
        assert got == want, chunk
