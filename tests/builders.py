"""Small hand-built inputs.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
T0 = int(EPOCH.timestamp() * 1000)


def log(mid, ts, page_id=None, last=None, is_new="0", start=False, item=None, item_type=None,
        displays=None, during=None, vc="v1", ch="web", ar="10"):
    rec = {"common": {"mid": mid, "is_new": is_new, "vc": vc, "ch": ch, "ar": ar}, "ts": ts}
    if start:
        rec["start"] = {"entry": "icon"}
    else:
        page = {"page_id": page_id or "home"}
        if last is not None:
            page["last_page_id"] = last
        if item is not None:
            page["item"] = item
            page["item_type"] = item_type
        if during is not None:
            page["during_time"] = during
        rec["page"] = page
    if displays is not None:
        rec["displays"] = displays
    return json.dumps(rec)


def log_lines(spark, values, arrivals=None):
    rows = []
    for i, v in enumerate(values, start=1):
        at = arrivals[i - 1] if arrivals else EPOCH + dt.timedelta(seconds=i)
        rows.append((i, at, v))
    return spark.createDataFrame(rows, "log_id bigint, arrived_at timestamp, value string")


def change(cid, table, op, after=None, before=None, ts=None, db="shopdb"):
    v = json.dumps({"before": before, "after": after, "op": op, "ts_ms": 0})
    return (cid, f"mysql_binlog_source.{db}.{table}", ts or EPOCH + dt.timedelta(seconds=cid), v)


def changes(spark, rows):
    return spark.createDataFrame(rows, "change_id bigint, topic string, ts timestamp, value string")


def text_time(offset_s: float) -> str:
    return (EPOCH + dt.timedelta(seconds=offset_s)).strftime("%Y-%m-%d %H:%M:%S")
