"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.joins import sized_broadcast
from martflow.plans.staging import stage


def whole_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text is an empty one."""
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on the session hands texts to Python in batches of about ``size`` at most, not 64 MB.

    A batch lies in memory twice, in the executor and in its worker, and its
    buffers double as they grow, so large ones cost far more than they hold.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``; at its end the worker, which lives on, gives memory that it no longer needs back to the machine."""
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return wrapped


def text_key(text: Column) -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def join_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``doc_id, text, text_key`` with the rows of ``wanted`` that name a text by ``doc_id`` and ``text_key``.

    Up to a bounded number, the names go to the texts, which then aren't shuffled.
    """
    named = sized_broadcast(wanted.withColumnsRenamed({"doc_id": "wanted_id", "text_key": "wanted_key"}))
    return texts.join(named, (texts["text_key"] == named["wanted_key"]) & texts["doc_id"].eqNullSafe(named["wanted_id"])).drop("wanted_id", "wanted_key")


def keep_rows(docs: DataFrame, kept: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose ``(doc_id, text_key)`` is in ``kept``, each pair once.

    ``kept`` has a row for each pair, with ``copies``: how many rows of ``docs``
    have it.  Only repeated rows go through a grouping by their key.  Columns of
    ``docs`` may have any names, since they travel inside one struct.
    """
    kept = sized_broadcast(stage(docs.sparkSession, kept.select("doc_id", "text_key", "copies"), "kept-documents"))
    rows = docs.select(F.struct("*").alias("row"), docs[doc_id].cast("long").alias("id"), text_key(docs[text]).alias("key"))
    on = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["key"] == kept["text_key"])
    if kept.where("copies > 1").isEmpty():
        return rows.join(kept, on, "left_semi").select("row.*")
    once = rows.join(kept.where("copies = 1"), on, "left_semi").select("row")
    again = rows.join(kept.where("copies > 1"), on, "left_semi").groupBy("id", "key").agg(F.first("row").alias("row")).select("row")
    return once.unionByName(again).select("row.*")
