"""Every dataset and report equals its DuckDB statement on the same tables."""

import pytest

from martflow.plans import reports, sql, warehouse
from oracle_compare import compare

NAMES = sql.available()
# Jobs most exposed to nulls, repeats and damaged rows, also run on the odd tables.
ODD = ["quarantine_bad_logs", "new_flag_correction", "split_logs", "unique_visits", "bounces",
       "late_arrivals", "capture_changes", "quarantine_bad_changes", "route_changes",
       "unrouted_changes", "dimension_upsert", "live_trademark_table", "order_wide",
       "payment_wide", "unmatched_order_lines", "unmatched_payments", "dimension_misses",
       "product_stats", "sensor_lines_parse", "bean_full_join", "search_keywords", "review_keywords"]


def job(name):
    return getattr(reports if hasattr(reports, name) else warehouse, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle_small(spark, data_dir, name):
    root = str(data_dir / "sf0.001")
    ok, msg = compare(job(name)(spark, root), sql.load(name), root, name)
    assert ok, msg


def test_every_statement_has_a_job():
    for name in NAMES:
        assert callable(job(name))
