"""Fixed-size document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once.  The top bits of the hash choose a bin,
and a bin keeps the smallest hash that falls into it.  Empty bins borrow from a
filled one, chosen by a hash of the bin and the attempt (optimal densification),
so that the share of equal bins still estimates the Jaccard similarity.  Only a
few low bits of each bin are stored; the estimate is corrected for the bins that
agree in those bits by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import whole_texts
from martflow.llm.kernels import code_points, mix, offsets, packed, window_hashes

SHINGLE = 9  # code points
BINS = 256
BITS = 4
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has a filled one."""
    out, width = bins.copy(), bins.shape[1]
    rows = np.flatnonzero((bins == _NONE).any(axis=1) & (bins != _NONE).any(axis=1))
    attempt = 0
    while len(rows):
        attempt += 1
        lender = (mix(np.arange(width, dtype=np.uint64) + np.uint64(attempt * width)) % np.uint64(width)).astype(np.int64)
        mine, lent = out[rows], bins[rows][:, lender]
        mine = np.where(mine == _NONE, lent, mine)
        out[rows] = mine
        rows = rows[(mine == _NONE).any(axis=1)]
    return out


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``BINS`` numbers of ``BITS`` bits for each text; 255 throughout for an empty text."""
    out = np.full((len(texts), BINS), 255, np.uint8)
    for a, b in packed(texts):
        # A text shorter than a shingle has one shingle, filled up with zeros.
        parts = [t.ljust(SHINGLE, "\0") if t else t for t in texts[a:b]]
        lengths = np.fromiter(map(len, parts), np.int64, b - a)
        hashes, limits = window_hashes(code_points("".join(parts)), SHINGLE), offsets(lengths)
        owner = np.repeat(np.arange(b - a), lengths)
        whole = np.arange(len(hashes)) <= (limits[1:] - SHINGLE)[owner]
        hashes, owner = hashes[whole], owner[whole]
        bins = np.full((b - a) * BINS, _NONE)
        np.minimum.at(bins, owner * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes)
        bins = densify(bins.reshape(-1, BINS))
        out[a:b] = np.where(bins == _NONE, 255, mix(bins) & np.uint64((1 << BITS) - 1))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of rows; two empty texts are alike, an empty and another one aren't."""
    chance = 0.5**BITS
    found = ((a == b).mean(axis=1) - chance) / (1 - chance)
    return np.where((a[:, 0] == 255) | (b[:, 0] == 255), (a[:, 0] == b[:, 0]).astype(float), np.clip(found, 0.0, 1.0))


def packed_hex(rows: np.ndarray) -> list[str]:
    """The stored form: two bins to a byte, in hexadecimal; an empty text has an empty fingerprint."""
    joined = (rows[:, 0::2] << BITS) | (rows[:, 1::2] & 15)
    return ["" if r[0] == 255 else j.tobytes().hex() for r, j in zip(rows, joined)]


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of each row.  Null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed_hex(fingerprints(batch["text"].to_pylist())), pa.string())], ["doc_id", "fingerprint"])

    return whole_texts(docs, doc_id, text).mapInArrow(run, "doc_id long, fingerprint string")


def _neighbours(docs: DataFrame) -> DataFrame:
    """Spread ``doc_id, text`` over ranges of ids, so that each row's follower in descending order lies in its range.

    Adds ``range`` and ``guest``: the first row of the next range is also sent, as
    a guest, to the range before it, and that of the first range to the last one.
    Only the ids' quantiles and the largest id of each range pass the driver.
    """
    lowest = -(1 << 63)
    keyed = docs.withColumn("order", F.coalesce("doc_id", F.lit(lowest)))
    parts = max(2 * docs.rdd.getNumPartitions(), docs.sparkSession.sparkContext.defaultParallelism)
    bounds = np.array(sorted(set(keyed.approxQuantile("order", [i / parts for i in range(1, parts)], 0.2 / parts))))

    @F.pandas_udf("int")
    def range_of(order):
        import pandas as pd

        return pd.Series((len(bounds) - np.searchsorted(bounds, order.to_numpy(np.float64))).astype(np.int32))

    firsts = sorted(keyed.select(range_of("order").alias("range"), "order").groupBy("range").agg(F.max("order")).collect())
    hosts = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}  # the first range's host is the last range

    @F.pandas_udf("int")
    def host_of(order):
        return order.map(hosts).astype("Int32")

    placed = keyed.select("*", range_of("order").alias("own"), host_of("order").alias("host"))
    sent = F.array_compact(F.array(F.struct(F.col("own").alias("range"), F.lit(0).alias("guest")),
                                   F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("range"), F.lit(1).alias("guest")))))
    spread = placed.select("doc_id", "text", "order", F.explode(sent).alias("to")).select("doc_id", "text", "order", "to.*")
    return spread.repartition(parts, "range").sortWithinPartitions("range", "guest", F.desc("order"))


def compare_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints follow an edit that replaces half of a text.

    In descending order of id (null ids last), the last half of each text gives
    way to as many first code points of the next text; the last document takes
    the first one's.  Gives ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null texts count as empty.
    Rows that share an id follow each other in any order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row so far, whose follower comes next
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part["text"].to_pylist()
                rows = held + list(zip(part["doc_id"].to_pylist(), texts, part["range"].to_pylist(), part["guest"].to_pylist(), fingerprints(texts)))
                pairs = [(x, y) for x, y in zip(rows, rows[1:]) if x[2] == y[2] and not x[3]]
                held = rows[-1:]
                if not pairs:
                    continue
                edited = [x[1][:len(x[1]) - len(x[1]) // 2] + y[1][:len(x[1]) // 2] for x, y in pairs]
                own, after, new = np.stack([x[4] for x, _ in pairs]), np.stack([y[4] for _, y in pairs]), fingerprints(edited)
                yield pa.RecordBatch.from_arrays([
                    pa.array([x[0] for x, _ in pairs], pa.int64()), pa.array([len(x[1]) for x, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
                    pa.array(packed_hex(own), pa.string()), pa.array(packed_hex(new), pa.string()),
                    pa.array(likeness(own, new)), pa.array(likeness(own, after)),
                ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _neighbours(whole_texts(docs, doc_id, text)).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
