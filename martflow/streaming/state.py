"""State for the three sequence rules that streams cannot express as aggregates.

Two rules keep the first row of a key.  Spark's deduplication tells which keys are
new, and the micro-batch then gives the first row of each.  Bounces need the
next page, so their buffers go through ``applyInPandasWithState``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark import cloudpickle

# The processors are shipped to the Python workers by value, so executors
# need only pandas and numpy, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


DAY_MS = 24 * 3600 * 1000


# ---------------------------------------------------------------- first of a key
def mark_new_keys(rows: DataFrame, keys: list[str], counts: Column | None = None, keep_ms: int | None = None) -> DataFrame:
    """``rows``, and one row more, with ``is_mark``, for each key that comes for the first time in the stream.

    Only rows where ``counts`` is true tell of a key.  The state holds keys alone, one entry for each; it
    goes ``keep_ms`` after it was written, by the clock, or never.
    """
    seen = (rows if counts is None else rows.where(counts)).select(*keys)
    if keep_ms is None:
        new = seen.dropDuplicates(keys)
    else:
        # An entry goes when the watermark, which trails by the delay, has passed its time and the delay.
        delay = f"{max(1, keep_ms // 2)} milliseconds"
        new = seen.withColumn("_seen", F.current_timestamp()).withWatermark("_seen", delay).dropDuplicatesWithinWatermark(keys).drop("_seen")
    return rows.withColumn("is_mark", F.lit(False)).unionByName(new.withColumn("is_mark", F.lit(True)), allowMissingColumns=True)


def first_of_new_keys(batch: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Of one micro-batch with marks: the first row, by (ts, log_id), of each marked key."""
    place = F.when(~F.col("is_mark"), F.struct("ts", "log_id"))
    firsts = batch.groupBy(*keys).agg(F.max("is_mark").alias("_new"), F.min_by(F.struct(*columns), place).alias("_row"))
    return firsts.where("_new").select("_row.*")


# ---------------------------------------------------------------- new-visitor flag
def mark_first_claims(records: DataFrame) -> DataFrame:
    """Records with a mark for each device that claims to be new for the first time; see ``first_claims``."""
    return mark_new_keys(records, ["mid"], F.col("raw_is_new") == "1")


def first_claims(batch: DataFrame) -> DataFrame:
    """``log_id`` of the records of a micro-batch that keep ``is_new = '1'``: per device, only the first claim ever.

    Claims are ordered by (ts, log_id) inside a micro-batch and by arrival
    across micro-batches.  The state is one entry per device that has claimed, kept without expiry.
    """
    return first_of_new_keys(batch.where(F.col("is_mark") | (F.col("raw_is_new") == "1")), ["mid"], ["log_id"])


# ---------------------------------------------------------------- unique visits
VISIT = ["mid", "visit_date"]


def mark_first_visits(pages: DataFrame, keep_ms: int = DAY_MS) -> DataFrame:
    """Entry pages with a mark for each device and UTC day that is new; ``first_visits`` takes the visits from a micro-batch.

    Pages may come in any order and however late: the watermark follows the clock, not
    the pages, and drops none.  The state of a device and day goes ``keep_ms`` after it was written.
    """
    entries = pages.where(F.col("is_entry")).withColumn("visit_date", F.to_date(F.timestamp_millis("ts")))
    return mark_new_keys(entries, VISIT, keep_ms=keep_ms)


def first_visits(batch: DataFrame) -> DataFrame:
    return first_of_new_keys(batch, VISIT, [c for c in batch.columns if c != "is_mark"])


# ---------------------------------------------------------------- bounces
BUNDLES = 256


def _bounce_processor(within_ms: int, cols: list[str], out_cols: list[str]):
    def run(key, batches, state):
        wm = state.getCurrentWatermarkMs()
        parts = [pd.DataFrame(dict(zip(cols, map(list, state.get))))] if state.exists else []
        if not state.hasTimedOut:
            parts += [b[cols] for b in batches if len(b)]
        if not parts:
            return
        p = pd.concat(parts, ignore_index=True).drop_duplicates(["slice", "log_id"])
        p = p.iloc[np.lexsort((p["log_id"], p["ts"], p["slice"], pd.factorize(p["mid"])[0]))].reset_index(drop=True)
        ts = p["ts"].to_numpy()
        ent = p["is_entry"].to_numpy(dtype=bool)
        own = ent & ~p["ahead"].to_numpy(dtype=bool)
        # Rows of one device and slice lie together; its last row has no next one.
        mid, place = p["mid"].to_numpy(), p["slice"].to_numpy()
        has_next = np.append((mid[1:] == mid[:-1]) & (place[1:] == place[:-1]), False)
        ripe = own & (ts + within_ms <= wm)
        bounce = ripe & (~has_next | np.append(ent[1:], False) | (np.append(ts[1:], 0) - ts >= within_ms))
        pending = own & ~ripe
        # Kept: undecided entries and everything after them, and any page that a
        # future (non-late, so ts >= watermark) entry could still have as successor.
        needed = pending | (ts >= wm)
        first = np.append(True, ~has_next[:-1])
        count = np.cumsum(needed)
        keep = p[count > (count - needed)[first][np.cumsum(first) - 1]]
        if len(keep):
            state.update(tuple(keep[c].astype(object).where(keep[c].notna(), None).tolist() for c in cols))
            due = int(ts[pending].min()) + within_ms - 1 if pending.any() else int(keep["ts"].max())
            state.setTimeoutTimestamp(max(due, wm + 1))
        elif state.exists:
            state.remove()
        if bounce.any():
            yield p.loc[bounce, out_cols]

    return run


def bounces_stream(pages: DataFrame, within_ms: int = 10_000, extra: tuple[str, ...] = (), slice_ms: int = 60_000) -> DataFrame:
    """Streaming bounce detection on buffers of pages, with event-time timers.

    ``pages`` must carry a watermark on ``et``.  An entry is decided once
    the watermark passes its ts + ``within_ms``: after that no page that
    is not late can still be its successor within the limit.  Decided
    rows leave the buffer.  Pages from the first ``within_ms`` of a slice also go to the slice
    before, where they only count as successors; so the minutes of a busy device are decided in different tasks.
    The minutes of all devices are dealt over ``BUNDLES`` buffers, since a call of Python for each would take far longer than its rule.
    ``extra`` text columns of the entry ride along to the output.
    """
    width = max(slice_ms, within_ms)
    place = F.floor(F.col("ts") / width)
    own, before = F.struct(place.alias("slice"), F.lit(False).alias("ahead")), F.struct((place - 1).alias("slice"), F.lit(True).alias("ahead"))
    slices = F.when(F.col("ts") - place * width < within_ms, F.array(own, before)).otherwise(F.array(own))
    rows = (pages.select("mid", "log_id", "ts", "is_entry", "et", *extra, F.inline(slices))
            .withColumn("bundle", F.pmod(F.xxhash64("mid", "slice"), F.lit(BUNDLES))))
    kinds = {"mid": "string", "slice": "bigint", "ts": "bigint", "log_id": "bigint", "is_entry": "boolean", "ahead": "boolean"} | dict.fromkeys(extra, "string")
    out = {"log_id": "bigint", "mid": "string", "ts": "bigint"} | dict.fromkeys(extra, "string")
    return rows.groupBy("bundle").applyInPandasWithState(
        _bounce_processor(within_ms, list(kinds), list(out)), ", ".join(f"{c} {t}" for c, t in out.items()),
        ", ".join(f"{c} array<{t}>" for c, t in kinds.items()), "append", GroupStateTimeout.EventTimeTimeout)
