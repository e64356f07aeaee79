"""The dashboard's daily reports.  They read one day of the stored summary tables, never the raw ones.

The summaries of a folder of raw tables are built when a report first needs them, and
again when other input files lie there.  Each report takes ``(spark, root)``.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import keywords, serving
from martflow.plans.stored import StoredSummaries
from martflow.sources.tables import RAW_TABLES, SNAPSHOTS, find_table, read_table

REPORT_DAY = "2026-03-04"
_stores: dict[tuple[str, str], tuple[list[str], StoredSummaries]] = {}
_building = Lock()


def stored_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the four summary tables of the raw tables under ``root``, partitioned by ``dt``."""
    tables = [find_table(spark, root, t) for t in (*RAW_TABLES, *SNAPSHOTS)]
    files = sorted(f for t in tables if t is not None for f in t.inputFiles())
    place = (spark.sparkContext.applicationId, root)
    with _building:
        known, stored = _stores.get(place, (None, None))
        if known != files:
            stored = StoredSummaries(spark, root)
            _stores[place] = files, stored
        return stored.whole(name)


def daily_gmv(spark, root):
    return serving.gmv(stored_summary(spark, root, "product_stats"), REPORT_DAY)


def province_sales(spark, root):
    return serving.province_sales(stored_summary(spark, root, "province_stats"), REPORT_DAY)


def visitors_by_new_flag(spark, root):
    return serving.visitors_by_new_flag(stored_summary(spark, root, "visitor_stats"), REPORT_DAY)


def visitor_comparison(spark, root):
    return serving.visitor_comparison(stored_summary(spark, root, "visitor_stats"), REPORT_DAY)


def visitor_stats_by_channel(spark, root):
    return serving.visitor_stats_by_channel(stored_summary(spark, root, "visitor_stats"), REPORT_DAY)


def visitors_by_hour(spark, root):
    return serving.visitors_by_hour(stored_summary(spark, root, "visitor_stats"), REPORT_DAY)


def hourly_series(spark, root):
    return serving.hourly_series(visitors_by_hour(spark, root))


def top_trademarks(spark, root):
    return serving.top_trademarks(stored_summary(spark, root, "product_stats"), REPORT_DAY)


def top_categories(spark, root):
    return serving.top_categories(stored_summary(spark, root, "product_stats"), REPORT_DAY)


def top_spus(spark, root):
    return serving.top_spus(stored_summary(spark, root, "product_stats"), REPORT_DAY)


def top_trademark_names(spark, root):
    return serving.top_trademark_names(stored_summary(spark, root, "product_stats"), REPORT_DAY)


def top_keywords(spark, root):
    return serving.top_keywords(stored_summary(spark, root, "keyword_stats"), REPORT_DAY)


def product_keyword_stats(spark, root):
    """Keyword counts from clicked, carted and ordered products, beside those from searches."""
    return keywords.product_keyword_stats(stored_summary(spark, root, "product_stats").drop("dt"), read_table(spark, root, "segment_words"))
