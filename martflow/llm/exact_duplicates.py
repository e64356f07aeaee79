"""Exact duplicates by polynomial fingerprints that compose.

White space aside, a text is a row of bytes; its fingerprint is the polynomial
with those coefficients at two fixed points.  Pieces are hashed on their own, in
one matrix product, and combined by shifting each by the length before it, so a
huge text needs no more memory than its pieces and any cut gives the same value.
Texts with equal fingerprints and lengths are then compared piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import join_texts, keep_rows, tidy, whole_texts
from martflow.plans.staging import stage

BLANK = b" \t\n\v\f\r"
PIECE = 4096
_PRIME = (1 << 31) - 1
_POINTS = (1_103_515_245, 1_664_525_013)


def _powers() -> np.ndarray:
    """For each byte of a piece its factor at both points; sums over a piece stay exact in a double."""
    out = [[1, 1]]
    for _ in range(PIECE):
        out.append([x * p % _PRIME for x, p in zip(out[-1], _POINTS)])
    return np.array(out, np.float64)


_FACTORS = _powers()


def fingerprint(data: bytes) -> tuple[int, int]:
    """Value of the polynomial of ``data`` at the two points."""
    whole = np.zeros(-(-len(data) // PIECE) * PIECE)
    whole[:len(data)] = np.frombuffer(data, np.uint8)
    parts = (whole.reshape(-1, PIECE) @ _FACTORS[:PIECE]).astype(np.int64)
    total, shift = (0, 0), (1, 1)
    step = [int(x) for x in _FACTORS[PIECE]]
    for part in parts.tolist():
        total = tuple((t + s * p) % _PRIME for t, s, p in zip(total, shift, part))
        shift = tuple(s * x % _PRIME for s, x in zip(shift, step))
    return total


def combine(first: tuple[int, int], length: int, second: tuple[int, int]) -> tuple[int, int]:
    """Fingerprint of two pieces in a row; ``length`` is that of the first."""
    return tuple((a + pow(p, length, _PRIME) * b) % _PRIME for a, b, p in zip(first, second, _POINTS))


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        bare = [t.encode("utf-8", "surrogatepass").translate(None, BLANK) for t in texts]
        marks = [a << 31 | b for a, b in map(fingerprint, bare)]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["text_key"], pa.array(map(len, texts), pa.int64()), pa.array(marks, pa.int64()), pa.array(map(len, bare), pa.int64()),
            pa.array([hashlib.sha256(b).digest() for b in bare], pa.binary()),
        ], ["doc_id", "text_key", "n_chars", "mark", "length", "sha"])


def _pieces(batches: Iterator[pa.RecordBatch], size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mark, length, text in zip(*(batch[c].to_pylist() for c in ("mark", "length", "text"))):
            bare = text.encode("utf-8", "surrogatepass").translate(None, BLANK)
            parts = [bare[i:i + size] for i in range(0, len(bare), size)]
            yield pa.RecordBatch.from_arrays([pa.array([mark] * len(parts), pa.int64()), pa.array([length] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["mark", "length", "at", "part"])


def find_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the rows whose texts are equal without white space, and choose the one that stays.

    Gives a row for each row: ``doc_id, text_key, keep_id, group_size, kept,
    text_sha256`` (of the text without white space).  The longest original text
    stays, then the smallest id; null ids come last.  Null and empty texts equal
    each other and those of white space only.  Rows that repeat both the id and
    the text of the one that stays are marked as kept like it.
    """
    spark = docs.sparkSession
    texts = whole_texts(docs, doc_id, text).withColumn("text_key", F.xxhash64("text"))
    rows = stage(spark, texts.mapInArrow(tidy(_fingerprinted), "doc_id long, text_key long, n_chars long, mark long, length long, sha binary"), "text-fingerprints")
    rows = rows.withColumn("split", F.lit(None).cast("binary"))

    # Do texts with equal fingerprints agree in every piece?
    groups = stage(spark, rows.groupBy("mark", "length").count().where("count > 1 and length > 0").select("mark", "length"), "repeated-fingerprints")
    if not groups.isEmpty():
        members = stage(spark, rows.join(groups, ["mark", "length"]).select("doc_id", "text_key", "mark", "length").distinct(), "repeated-texts")
        repeated = join_texts(texts, members).select("mark", "length", "text")
        parts = repeated.mapInArrow(_pieces, "mark long, length long, at long, part binary")
        differ = parts.groupBy("mark", "length", "at").agg((F.min("part") != F.max("part")).alias("differ")).where("differ")
        differ = stage(spark, differ.select("mark", "length").distinct().withColumn("differ", F.lit(True)), "unequal-texts")
        if not differ.isEmpty():
            rows = rows.join(differ, ["mark", "length"], "left").withColumn("split", F.when(F.col("differ"), F.col("sha"))).drop("differ")

    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("keep_id"), F.col("text_key").alias("keep_key"))
    best = stage(spark, rows.groupBy("mark", "length", "split").agg(F.min(order).alias("best"), F.count("*").alias("group_size")), "kept-texts")
    best = best.select(F.col("mark").alias("m"), F.col("length").alias("l"), F.col("split").alias("s"), "best.keep_id", "best.keep_key", "group_size")
    found = rows.join(best, (rows["mark"] == best["m"]) & (rows["length"] == best["l"]) & rows["split"].eqNullSafe(best["s"]))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_key") == F.col("keep_key"))
    return found.select("doc_id", "text_key", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row, all columns, for each text that differs in more than white space."""
    kept = find_exact_duplicates(docs, doc_id, text).where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    return keep_rows(docs, kept, doc_id, text)
