"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are cut into halves, and each half has a small codebook.  The two codes of
a vector name its cell.  The score of an anchor with any vector of a cell is at most the sum of
two half scores: that of the half's centre, and what the radius around it may add.
A heap visits cells in the order of this sum, without ever listing them all, and
stops when no cell left can change the result.  So the result is exact, and on vectors
that form clusters most cells are never opened.

Rows and anchors are dealt to blocks of bounded size; every block of anchors meets
every block of rows in a task of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.plans.staging import stage

#: Codes for each half.
CODES = 8
#: Rows that the codebooks are learnt from; all rows are searched.
SAMPLE = 20_000
#: Rows, and anchors, in a block.
ROWS, ANCHORS = 1 << 13, 1 << 15
#: Rows that are scored at a time, unless a single cell has more.
WINDOW = 1 << 10


def learn_codes(halves: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of ``codes`` clusters of some half vectors."""
    centres = halves[np.linspace(0, len(halves) - 1, codes).astype(int)].astype(np.float64)
    for _ in range(rounds):
        own = nearest(halves, centres)
        for c in np.unique(own):
            centres[c] = halves[own == c].mean(axis=0)
    return centres


def nearest(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * halves @ centres.T).argmin(axis=1)


class Cells:
    """A block of vectors, sorted into the cells of two codebooks."""

    def __init__(self, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.half = books[0].shape[1]
        halves = vectors[:, :self.half], vectors[:, self.half:]
        codes = [nearest(h, b) for h, b in zip(halves, books)]
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors, self.books = vectors[self.order], books
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        self.radii = []
        for h, b, c in zip(halves, books, codes):
            radius = np.full(len(b), -np.inf)  # a code without vectors comes last
            np.maximum.at(radius, c, np.sqrt(((h - b[c])**2).sum(axis=1)))
            self.radii.append(radius)

    def visit(self, anchor: np.ndarray, most: float = np.inf) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows of the cells with their scores, the most promising first, and a limit that no later row exceeds.

        Cells whose rows all score above ``most`` are left out.
        """
        highs, lows, codes = [], [], []
        for part, book, radius in zip((anchor[:self.half], anchor[self.half:]), self.books, self.radii):
            centre, spread = book @ part, np.sqrt(part.astype(np.float64) @ part) * radius
            high = np.where(radius >= 0, centre + spread, -np.inf)
            ranked = np.argsort(-high)[:np.count_nonzero(radius >= 0)]
            highs.append((high[ranked] + 0.25).tolist())  # scores are whole numbers, so this covers rounding
            lows.append((centre - spread)[ranked].tolist())
            codes.append(ranked.tolist())
        heap, rows, held = [(-highs[0][0] - highs[1][0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(codes[1]):
                heapq.heappush(heap, (-highs[0][i] - highs[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(codes[0]):
                heapq.heappush(heap, (-highs[0][i + 1] - highs[1][0], i + 1, 0))
            cell = codes[0][i] * len(self.books[1]) + codes[1][j]
            a, b = self.starts[cell], self.starts[cell + 1]
            if b > a and lows[0][i] + lows[1][j] - 0.5 <= most:
                rows.append((a, b))
                held += b - a
            if rows and (held >= WINDOW or not heap):
                scores = np.concatenate([self.vectors[a:b] @ anchor for a, b in rows])
                found = np.concatenate([self.order[a:b] for a, b in rows])
                yield found, scores.astype(np.int64), -heap[0][0] if heap else -np.inf
                rows, held = [], 0


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores, equal ones by ascending id."""
    if len(scores) > 4 * most:  # sort only those that can be among them
        kept = scores >= np.partition(scores, -most)[-most]
        scores, ids, rows = scores[kept], ids[kept], rows[kept]
    order = np.lexsort((rows, ids, -scores))[:most]
    return scores[order], ids[order], rows[order]


_NO_ROWS = (np.zeros(0, np.int64),) * 3


def find_positives(cells: Cells, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, anchor: np.ndarray, row: int, label: int, most: int):
    """Scores, ids and rows of the ``most`` best other rows of the anchor's label."""
    best = _NO_ROWS
    for at, scores, limit in cells.visit(anchor):
        fit = (labels[at] == label) & (rows[at] != row)
        if len(best[0]) == most:
            fit &= scores >= best[0][-1]
        at, scores = at[fit], scores[fit]
        if len(at):
            best = _best(*(np.append(a, b) for a, b in zip(best, (scores, ids[at], rows[at]))), most)
        if len(best[0]) == most and limit < best[0][-1]:
            break
    return best


def find_negatives(cells: Cells, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, anchor: np.ndarray, label: int, positives: list[int], most: int, share: tuple[int, int]):
    """For each positive score, the ``most`` best rows of other labels whose score is within ``share`` per cent of it."""
    best = [_NO_ROWS] * len(positives)
    least = [share[0] * p for p in positives]
    highest = [share[1] * p for p in positives]
    for at, scores, limit in cells.visit(anchor, max(highest) / 100):
        fit = (labels[at] != label) & (100 * scores >= min(least)) & (100 * scores <= max(highest))
        at, scores = at[fit], scores[fit]
        for i in range(len(positives)):
            floor = max(least[i], 100 * best[i][0][-1] if len(best[i][0]) == most else least[i])
            own = (100 * scores >= floor) & (100 * scores <= highest[i])
            if own.any():
                best[i] = _best(*(np.append(a, b) for a, b in zip(best[i], (scores[own], ids[at[own]], rows[at[own]]))), most)
        if all(100 * limit < (100 * b[0][-1] if len(b[0]) == most else low) for b, low in zip(best, least)):
            break
    return best


def _facing(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Each block of rows with each block of anchors."""
    x, y = -(-n_rows // ROWS), -(-n_anchors // ANCHORS)

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumns({own: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}).groupBy("x", "y")

    return dealt(rows, "x", x, "y", y).cogroup(dealt(anchors, "y", y, "x", x))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95),
                        vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for the rows where ``anchors`` holds: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are scaled by 256 and rounded down, and a score is the inner product.  An
    anchor's positives are its best other rows of the same label.  The negatives of a
    positive are the best rows of other labels whose score is within ``share`` per cent of the
    positive's.  Equal scores go by ascending id.

    Rows with a null label, null vector, or a null or non-finite component take no part.  A
    shorter vector counts as followed by zeros.  Rows that repeat an id are rows of their own.  An
    anchor without positives, and a positive without negatives, give no rows.  Scores are exact below 2**53.
    """
    spark = vectors.sparkSession
    number = F.transform(vectors[vector].cast("array<double>"), lambda v: F.floor(v * 256).cast("double"))
    usable = vectors[label].isNotNull() & F.forall(vectors[vector].cast("array<double>"), lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    table = vectors.where(usable).select(vectors[vec_id].cast("long").alias("id"), vectors[label].cast("long").alias("label"), number.alias("v"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    table = stage(spark, table.withColumn("row", F.monotonically_increasing_id()), "scaled-vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, v: total + v * v)
    n, n_anchors, width, longest = table.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("v")), F.max(square)).first()
    result = "anchor long, anchor_id long, positive long, positive_id long, positive_score long, score long, id long, row long"
    if not n_anchors:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    width += width % 2 or 2 * (width == 0)
    exact = np.dtype("<f4" if longest < 1 << 24 else "<f8")  # whole numbers up to 2**24 fit 32 bits

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), exact).reshape(-1, width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.pad(v.values.to_numpy(), (0, width - len(v.values))).astype(exact).tobytes() for v in batch["v"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "label", "is_anchor", "row")), pa.array(held, pa.binary())], ["id", "label", "is_anchor", "row", "v"])

    table = table.mapInArrow(pack, "id long, label long, is_anchor boolean, row long, v binary")
    some = matrix(table.where(F.pmod(F.xxhash64("row"), F.lit(-(-n // SAMPLE))) == 0).limit(2 * SAMPLE).select("v").toArrow()["v"])
    some = some if len(some) else np.zeros((1, width), exact)
    books = learn_codes(some[:, :width // 2]), learn_codes(some[:, width // 2:])
    rows, asked = table.drop("is_anchor"), table.where("is_anchor").drop("is_anchor")

    def opened(block: pa.Table):
        return Cells(matrix(block["v"]), books), *(block[c].to_numpy() for c in ("id", "row", "label"))

    def positives_of(block: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(own):
            inside = opened(block)
            for anchor, row, of, name in zip(matrix(own["v"]), own["row"].to_pylist(), own["label"].to_pylist(), own["id"].to_pylist()):
                found += [(row, name, *values) for values in zip(*(c.tolist() for c in find_positives(*inside, anchor, row, of, positives)))]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(5)], ["anchor", "anchor_id", "score", "id", "row"])

    def negatives_of(block: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(own):
            inside = opened(block)
            for anchor, row, of, name, near in zip(matrix(own["v"]), own["row"].to_pylist(), own["label"].to_pylist(), own["anchor_id"].to_pylist(), own["near"].to_pylist()):
                best = find_negatives(*inside, anchor, of, [p["score"] for p in near], negatives, share)
                found += [(row, name, p["row"], p["id"], p["score"], *values) for p, b in zip(near, best) for values in zip(*(c.tolist() for c in b))]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(8)], ["anchor", "anchor_id", "positive", "positive_id", "positive_score", "score", "id", "row"])

    def first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    close = _facing(rows, asked, n, n_anchors).applyInArrow(positives_of, "anchor long, anchor_id long, score long, id long, row long")
    near = first(close, ["anchor"], positives).where("score >= 0").groupBy("anchor", "anchor_id").agg(F.collect_list(F.struct("score", "id", "row")).alias("near"))
    asked = stage(spark, asked.drop("id").join(near, F.col("row") == F.col("anchor")).drop("anchor"), "anchors-with-positives")
    found = _facing(rows, asked, n, n_anchors).applyInArrow(negatives_of, result)
    return first(found, ["anchor", "positive"], negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
