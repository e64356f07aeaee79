"""Ranked search for the documents that share the most telling words with each item.

One pass over the texts keeps, for each document, its length and how often it has each
word that some item uses.  A second pass ranks: within a slice of documents, a bitmap tells which
of an item's words a document has, and documents with the same bitmap form a group.
No document of a group can score more than the sum of the best that each of its
words reaches in the slice.  Groups are scored from the highest such sum down,
until it falls below the item's tenth best score so far; the rest can't change the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.frames import whole_texts
from martflow.llm.kernels import offsets, within
from martflow.plans.staging import stage

#: A word: digits, ASCII letters and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_GAP = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Code points of a text that are split into words at a time.
_PART = 1 << 20
#: Code points of the items that one pass over the documents serves.
ITEMS_AT_ONCE = 1 << 22
#: Documents in a slice.
SLICE = 4096
_LAST = np.iinfo(np.int64).max


def count_words(text: str) -> Counter:
    """How often a text has each word; only A to Z are lower-cased."""
    found, at = Counter(), 0
    while at < len(text):
        gap = _GAP.search(text, at + _PART) if len(text) - at > _PART else None
        end = gap.start() if gap else len(text)
        # Bytes know no letters but A to Z.
        found.update(WORD.findall(text[at:end].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
        at = end
    return found


def _postings(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """Length of each document that has words, and its counts of those in ``words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part, ids, lengths, held, counts = batch.slice(at, SLICE), [], [], [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    found = count_words(text.as_py())
                    if found:
                        shared = found.keys() & words.keys()
                        ids.append(doc_id)
                        lengths.append(found.total())
                        held.append([words[w] for w in shared])
                        counts.append([found[w] for w in shared])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                                                 ["doc_id", "n", "words", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, words array<int>, counts array<long>")


class Ranking:
    """The best documents for each of some items, among all slices it is shown."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, top: int):
        self.items, self.weights, self.n_docs, self.n_words, self.top = items, weights, n_docs, n_words, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)

    def add(self, ids: np.ndarray, lengths: np.ndarray, limits: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
        """Rank a slice: document i has ``words[limits[i]:limits[i + 1]]``, each as often as ``counts`` says."""
        damped = 10 + 90 * lengths * self.n_docs // self.n_words
        doc = np.repeat(np.arange(len(ids)), np.diff(limits))
        gains = self.weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * damped[doc]))
        order = np.argsort(words, kind="stable")
        words, doc, gains = words[order], doc[order], gains[order]
        starts = np.searchsorted(words, np.arange(len(self.weights) + 1))
        highest = np.zeros(len(self.weights), np.int64)
        np.maximum.at(highest, words, gains)
        for item, own in enumerate(self.items):
            counted = np.diff(starts)[own]
            if not counted.any():
                continue
            at = within(counted) + np.repeat(starts[own], counted)
            self._rank(item, ids, doc[at], np.repeat(np.arange(len(own)), counted), gains[at], highest[own])

    def _rank(self, item: int, ids: np.ndarray, doc: np.ndarray, word: np.ndarray, gains: np.ndarray, highest: np.ndarray) -> None:
        present = np.zeros((len(ids), -(-len(highest) // 64) * 64), bool)
        present[doc, word] = True
        masks = np.packbits(present, axis=1).view(np.uint64)
        group = np.zeros(len(ids), np.int64)
        for part in masks.T:  # documents agree if they do in every 64 words
            _, part = np.unique(part, return_inverse=True)
            _, first, group = np.unique(group * len(ids) + part, return_index=True, return_inverse=True)
        reach = present[first][:, :len(highest)] @ highest
        descending = np.argsort(-reach)
        members = np.cumsum(np.bincount(group, minlength=len(first))[descending])
        place = np.empty(len(first), np.int64)
        place[descending] = np.arange(len(first))
        turn, done = place[group[doc]], 0
        while done < len(first):
            scores, found = self.best[item]
            least = scores[-1] if len(scores) == self.top else 1
            open_groups = np.searchsorted(-reach[descending], -least, side="right")
            if open_groups <= done:
                return
            # Enough groups for a full list, then all that still can reach it.
            enough = np.searchsorted(members, (members[done - 1] if done else 0) + self.top) + 1
            upto = int(min(open_groups, max(enough, done + 1))) if len(scores) < self.top else int(open_groups)
            chosen = (turn >= done) & (turn < upto)
            total = np.bincount(doc[chosen], gains[chosen], len(ids)).astype(np.int64)  # sums stay far below 2**53
            new = np.flatnonzero(total >= least)
            scores, found = np.append(scores, total[new]), np.append(found, ids[new])
            order = np.lexsort((found, -scores))[:self.top]
            self.best[item] = scores[order], found[order]
            done = upto


def _ranked(postings: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, top: int) -> DataFrame:
    """The best documents of each task for each item, as ``item, doc_id, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items, weights, n_docs, n_words, top)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                held = part["words"]
                limits = offsets(held.value_lengths().to_numpy(zero_copy_only=False))
                ranking.add(part["doc_id"].fill_null(_LAST).to_numpy(), part["n"].to_numpy(), limits, held.flatten().to_numpy(), part["counts"].flatten().to_numpy())
        found = [(item, None if d == _LAST else d, s) for item, (scores, ids) in enumerate(ranking.best) for s, d in zip(scores.tolist(), ids.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], ["item", "doc_id", "score"])

    return postings.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each item: ``item_id, rank, doc_id, score``, with scores above 0.

    A document gains by each of the item's words, more by rare words and by repeated ones, less the
    longer it is.  Equal scores go by ascending id, null last.  Documents without words don't
    count; each repeated row does.  Rows of ``items`` that repeat both id and text are one item, and an item without
    words, or with none that a document has, gets no rows.  Items are served in blocks of bounded size, each with a
    pass over all documents, so their number may grow.
    """
    spark = docs.sparkSession
    texts = whole_texts(docs, doc_id, text)
    asked = items.select(items[item_id].cast("long").alias("item_id"), F.coalesce(items[item_text].cast("string"), F.lit("")).alias("text")).distinct()
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEMS_AT_ONCE)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = [sorted(count_words(r["text"])) for r in rows]
        words = {w: i for i, w in enumerate(sorted({w for own in held for w in own}))}
        postings = stage(spark, _postings(texts, words), "word-counts")
        n_docs, n_words = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            return found
        having = np.zeros(len(words), np.int64)
        for word, n in postings.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            having[word] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
        best = _ranked(postings, [np.array([words[w] for w in own], np.int64) for own in held], weights, n_docs, n_words, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "item long, item_id long")
        found = found.union(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found
