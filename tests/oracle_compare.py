"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import math
from pathlib import Path

import duckdb

# Columns holding JSON object text, compared as parsed JSON.
JSON_COLUMNS = {"before", "after", "data"}
# Columns stamped with the write time, which no two runs share.
UNFIXED = {"keyword_stats": {"ts"}, "province_stats": {"ts"}}


def duck_frame(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _json_numbers(x):
    """Numbers as normalized text, so 6, 6.0 and 6.00 compare equal."""
    if isinstance(x, dict):
        return {k: _json_numbers(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_json_numbers(v) for v in x]
    if isinstance(x, decimal.Decimal):
        return "#" + (format(x.normalize(), "f") if x != 0 else "0")
    return x


def _norm(v, col):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), col)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime(), col)
    if isinstance(v, str) and col in JSON_COLUMNS:
        return json.dumps(_json_numbers(json.loads(v, parse_float=decimal.Decimal,
                                                   parse_int=decimal.Decimal)), sort_keys=True)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, col) for x in seq)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], c) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, sql: str, root: str, name: str = "", limit_report: int = 5):
    """Return (ok, message).  Columns must match by name and order; rows as multisets."""
    drop = UNFIXED.get(name, set())
    s_cols = [c for c in spark_df.columns if c not in drop]
    s_rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    d_all, d_rows = duck_frame(sql, root)
    d_cols = [c for c in d_all if c not in drop]
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = rows_of(s_rows, s_cols), rows_of(d_rows, d_cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = {}, {}
    for x in a:
        sa[x] = sa.get(x, 0) + 1
    for x in b:
        sb[x] = sb.get(x, 0) + 1
    only_s = [x for x in sa if sa[x] > sb.get(x, 0)]
    only_d = [x for x in sb if sb[x] > sa.get(x, 0)]
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_s[:limit_report]}; "
                   f"only duckdb: {only_d[:limit_report]}")
