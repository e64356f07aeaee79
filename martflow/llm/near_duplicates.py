"""Near duplicates by MinHash with darts, and banded joining.

A text is the set of its shingles of five words, which all weigh the same however
often they repeat, as in the exact similarity.  Picture every shingle as a strip whose width is its weight.  Hash
functions throw the same darts at the same strips in every text; each dart has a
place across the strip, a time and one of 256 coordinates.  A signature keeps, for
each coordinate, the earliest dart that hits the text's strips, so two texts agree
in a coordinate with a probability of their Jaccard similarity.  Only as
many darts are drawn as fill the coordinates, however long the text.

Signatures are cut into bands, and texts that share a band meet in a bucket.  In
a large bucket the texts are first compared with one of them, which takes out
those like it.  What is left is compared in blocks of bounded size, each pair in
some block, and a block yields no more than a few trees of its strongest links.
Then the texts taken out meet those that may be like them but that no links have
joined to their leader.  Links near the threshold are settled by the exact
similarity of the shingle sets.  Where that leaves texts of a block apart that have
further likely links, the shingle sets themselves are compared within the block.
So no bucket is cut off and none yields all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import sized_broadcast
from martflow.llm.frames import join_texts, keep_rows, small_batches, tidy, whole_texts
from martflow.llm.kernels import mix, offsets, packed, shingle_hashes, within, word_hashes
from martflow.plans.staging import stage

WORDS = 5
COORDINATES = 256
BANDS, ROWS = 36, 7
#: Estimates this far from the threshold, four standard deviations, need no exact check.
MARGIN = 0.1
#: Texts in a block; two blocks are compared at a time.
BLOCK = 128
#: How often a large bucket gives up those like one of its texts before it is cut into blocks.
LEADERS = 4
#: Shingles of a block that are compared at a time.
ELEMENTS = 1 << 20
#: Further spanning forests that a block yields where links need an exact check.
SPARE = 2
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_CELLS = 1 << 17


def _poisson_counts() -> np.ndarray:
    """For each 16-bit number, how many darts a cell of unit area gets (mean 1)."""
    shares = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(9)])
    return np.searchsorted(shares, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)


_COUNTS = _poisson_counts()


def _throw(strips: np.ndarray, widths: np.ndarray, owner: np.ndarray, times: np.ndarray, n: int) -> np.ndarray:
    """Earliest dart for each of ``n`` texts and each coordinate; darts of text i come before ``times[i]``."""
    units = np.ceil(times).astype(np.int64)[owner]
    unit = within(units)
    strip = np.repeat(np.arange(len(strips)), units)
    cells = mix(strips[strip] + (unit + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    counts = _COUNTS[(cells >> np.uint64(48)).astype(np.int64)]
    cell = np.repeat(np.arange(len(cells)), counts)
    darts = mix(cells[cell] + (within(counts) + 1).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    when = (darts >> np.uint64(16)) & np.uint64(0xFFFFFF)
    strip, unit = strip[cell], unit[cell]
    hit = ((darts & np.uint64(0xFFFF)).astype(np.float64) < widths[strip] * 65536) & (unit + when / float(1 << 24) < times[owner[strip]])
    darts, when, unit, text = darts[hit], when[hit], unit[hit].astype(np.uint64), owner[strip[hit]]
    earliest = np.full(n * COORDINATES, _NONE)
    np.minimum.at(earliest, text * COORDINATES + (darts >> np.uint64(56)).astype(np.int64), (unit << np.uint64(24) | when) << np.uint64(24) | mix(darts) & np.uint64(0xFFFFFF))
    return earliest.reshape(n, COORDINATES)


def signatures(elements: np.ndarray, weights: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Signatures of adjoining weighted sets; an empty set keeps the largest number throughout."""
    out = np.full((len(limits) - 1, COORDINATES), _NONE)
    levels = np.ceil(weights).astype(np.int64)  # a strip wider than 1 is hashed as several
    level = within(levels)
    strips = mix(np.repeat(elements, levels) + level.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    widths = np.minimum(1.0, np.repeat(weights, levels) - level)
    bounds = offsets(levels)[limits]
    size = np.concatenate([[0.0], np.cumsum(weights)])
    size = size[limits[1:]] - size[limits[:-1]]
    todo, darts = np.flatnonzero(size > 0), COORDINATES * (math.log(COORDINATES) + 3)
    while len(todo):
        times = darts / size[todo]
        cost = np.cumsum(np.diff(bounds)[todo] * np.ceil(times))
        for group in np.split(np.arange(len(todo)), np.flatnonzero(np.diff(cost // _CELLS)) + 1):
            texts = todo[group]
            counts = np.diff(bounds)[texts]
            at = within(counts) + np.repeat(bounds[:-1][texts], counts)
            out[texts] = _throw(strips[at], widths[at], np.repeat(np.arange(len(texts)), counts), times[group], len(texts))
        todo, darts = todo[(out[todo] == _NONE).any(axis=1)], darts * 2
    return out


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Distinct shingles of each text."""
    words, limits = word_hashes(texts)
    shingles, limits = shingle_hashes(words, limits, WORDS)
    for a, b in zip(limits, limits[1:]):
        yield np.unique(shingles[a:b])


def sketch(texts: list[str]) -> np.ndarray:
    """Signature of each text; two agree in a share of about the Jaccard similarity of their shingle sets."""
    out = [np.zeros((0, COORDINATES), np.uint64)]
    for a, b in packed(texts):
        sets = list(shingle_sets(texts[a:b]))
        shingles = np.concatenate(sets)
        out.append(signatures(shingles, np.ones(len(shingles)), offsets(np.array([len(s) for s in sets]))))
    return np.concatenate(out)


def _joined_hash(rows: np.ndarray) -> np.ndarray:
    """One hash for each last axis."""
    total = np.zeros(rows.shape[:-1], np.uint64)
    for i in range(rows.shape[-1]):
        total = mix(total + rows[..., i])
    return total.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            found = sketch(part["text"].to_pylist())
            bands = _joined_hash(found[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS) + np.arange(BANDS, dtype=np.uint64)[None, :, None])
            short = (mix(found) & np.uint64(0xFFFF)).astype("<u2")
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(_joined_hash(found)), pa.array(list(bands), pa.list_(pa.int64())), pa.array([s.tobytes() for s in short], pa.binary())],
                                             ["doc_id", "text_key", "node", "bands", "signature"])


def _signatures(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), "<u2").reshape(-1, COORDINATES)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        likeness = (_signatures(batch, "one") == _signatures(batch, "other")).mean(axis=1)
        yield pa.RecordBatch.from_arrays([batch["bucket"], batch["node"], batch["leader"], pa.array(likeness)], ["bucket", "node", "leader", "likeness"])


def _forest(like: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Maximum spanning forest of a likeness matrix, without links under ``least``."""
    best, source, links = like[0].copy(), np.zeros(len(like), np.int64), []
    best[0] = -2  # -2: already in the tree
    for _ in range(len(like) - 1):
        new = int(best.argmax())
        if best[new] >= least:
            links.append((new, int(source[new]), float(best[new])))
        best[new] = -2
        closer = (like[new] > best) & (best > -2)
        best[closer], source[closer] = like[new][closer], new
    return links


def _likenesses(found: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs of signatures."""
    return np.stack([(found == row).mean(axis=1) for row in found]) if len(found) else np.zeros((0, 0))


def strongest_links(found: np.ndarray, least: float, sure: float) -> list[tuple[int, int, float]]:
    """The strongest of the links of ``least`` or more.

    These are a maximum spanning forest and, while it has links under ``sure``,
    which an exact check may refute, up to ``SPARE`` more forests of the links
    not yet taken.  So the number of links grows with that of the texts.  If all
    links between two texts are refuted, ``unchecked`` names them if they have others.
    """
    like = _likenesses(found)
    links = []
    for _ in range(1 + SPARE if len(found) > 1 else 0):
        new = _forest(like, least)
        links += new
        if all(likeness >= sure for _, _, likeness in new):
            break
        for i, j, likeness in new:
            if likeness < sure:
                like[i, j] = like[j, i] = -1
    return list(dict.fromkeys(links))


def unchecked(found: np.ndarray, links: list[tuple[int, int, float]], least: float, sure: float) -> list[int]:
    """Texts with a link of ``least`` or more that is not among the strongest ``links`` and that links of ``sure`` don't make needless."""
    if all(likeness >= sure for _, _, likeness in links):
        return []
    linked = np.unique([link[:2] for link in links])
    like, group = _likenesses(found[linked]), np.arange(len(linked))
    for i, j, likeness in links:
        i, j = np.searchsorted(linked, (i, j))
        like[i, j] = like[j, i] = -1
        if likeness >= sure:
            group[group == group[i]] = group[j]
    return linked[((like >= least) & (group[:, None] != group)).any(axis=1)].tolist()


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of all pairs of sets without repeated elements.

    Elements are compared share by share, so long texts take no more memory than short ones.
    """
    sizes = np.array([len(s) for s in sets])
    shares = int(sizes.sum()) // ELEMENTS + 1
    shared = np.zeros((len(sets), len(sets)))
    for share in range(shares):
        part = [s[s % shares == share] for s in sets] if shares > 1 else sets
        bounds = offsets(np.array([len(s) for s in part]))
        elements, place = np.unique(np.concatenate(part), return_inverse=True)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = np.zeros(len(elements), bool)
            own[place[a:b]] = True
            shared[i] += np.diff(offsets(own[place])[bounds])
    return shared / np.maximum(1, sizes[:, None] + sizes - shared)


def _by_block(judge: Callable[[pa.Table], list[tuple]], kinds: dict[str, pa.DataType]):
    """What ``judge`` finds in each run of rows that agree in ``bucket``, ``x`` and ``y``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks() if held or batch else None
            if not rows:
                return
            keys = np.stack([rows[c].to_numpy() for c in ("bucket", "x", "y")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            bounds = starts.tolist() if batch else [*starts.tolist(), len(rows)]  # the last run may go on in the next batch
            held = rows.slice(bounds[-1]).combine_chunks().to_batches()[0] if batch else None
            found = [row for a, b in zip(bounds, bounds[1:]) if b - a > 1 for row in judge(rows.slice(a, b - a))]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate(kinds.values())], list(kinds))

    return run


def _likely_links(least: float, sure: float):
    """A block's strongest links; then, without ``leader``, its texts that have further ones."""
    def judge(rows: pa.Table) -> list[tuple]:
        nodes, found, block = rows["node"].to_pylist(), _signatures(rows, "one"), [rows[c][0].as_py() for c in ("bucket", "x", "y")]
        links = strongest_links(found, least, sure)
        return [(nodes[i], nodes[j], like, None, None, None) for i, j, like in links] + [(nodes[i], None, None, *block) for i in unchecked(found, links, least, sure)]

    return judge


def _exact_links(threshold: float):
    """Links that join those classes of a block that have similar texts in it."""
    def judge(rows: pa.Table) -> list[tuple]:
        nodes, own = rows["node"].to_pylist(), rows["class"].to_numpy()
        like = similarities([np.asarray(s.values) for s in rows["shingles"]])
        return [(nodes[i], nodes[j]) for i, j, _ in _forest(np.where(own[:, None] == own, -1, like), threshold)]

    return judge


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for a, b in packed(texts):
            part = batch.slice(a, b - a)
            sets = [s.view(np.int64) for s in shingle_sets(texts[a:b])]
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _shingles_of(needed: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Shingle set of a text of each ``node`` in ``needed``, as ``node, shingles``."""
    spark = needed.sparkSession
    where = stage(spark, sketches.join(needed.distinct(), "node").groupBy("node").agg(F.min(F.struct("text_key", "doc_id")).alias("at")).select("node", "at.*"), "close-texts")
    found = join_texts(texts, where).select("node", "text")
    return stage(spark, found.mapInArrow(tidy(_shingled), "node long, shingles array<long>").dropDuplicates(["node"]), "close-shingles")


def _settle(close: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Exact similarity of the pairs in ``close`` (``node, leader``), as ``node, leader, exact``."""
    close = stage(close.sparkSession, close.select("node", "leader").distinct(), "close-pairs")
    sets = _shingles_of(close.select("node").union(close.select("leader")), sketches, texts)
    pairs = close.join(sets.withColumnRenamed("shingles", "a"), "node").join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("b")), "leader")
    shared = F.size(F.array_intersect("a", "b"))
    return pairs.select("node", "leader", (shared / (F.size("a") + F.size("b") - shared) >= threshold).alias("exact"))


def _in_blocks(placed: DataFrame) -> DataFrame:
    """The rows of each block ``bucket, x, y`` one after another."""
    return placed.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")


def _compare_blocks(placed: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Likely links within each block, as ``node, leader, likeness``, and texts with further ones, as ``bucket, x, y, node``."""
    kinds = {"node": pa.int64(), "leader": pa.int64(), "likeness": pa.float64(), "bucket": pa.int64(), "x": pa.int32(), "y": pa.int32()}
    runs = _in_blocks(placed.select("bucket", "x", "y", "node", "one"))
    found = runs.mapInArrow(_by_block(_likely_links(threshold - MARGIN, threshold + MARGIN), kinds), "node long, leader long, likeness double, bucket long, x int, y int")
    found = stage(placed.sparkSession, found, "block-links")
    return found.where("leader is not null").select("node", "leader", "likeness"), found.where("leader is null").select("bucket", "x", "y", "node")


def _links_left(further: DataFrame, classes: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` that join classes by the exact similarity of all texts of a block that have further likely links."""
    spark = further.sparkSession
    further = further.join(classes, "node", "left").select("bucket", "x", "y", "node", F.coalesce("class", "node").alias("class"))
    several = further.groupBy("bucket", "x", "y").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").drop("low", "high")
    further = stage(spark, further.join(several, ["bucket", "x", "y"]), "texts-left")
    if further.isEmpty():
        return spark.createDataFrame([], "a long, b long")
    runs = _in_blocks(further.join(_shingles_of(further.select("node"), sketches, texts), "node"))
    return stage(spark, runs.mapInArrow(_by_block(_exact_links(threshold), {"a": pa.int64(), "b": pa.int64()}), "a long, b long"), "links-left")


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``pairs`` with a flag ``apart``: no links join ``node`` and ``leader`` yet."""
    own, other = classes.select("node", F.col("class").alias("own")), classes.select(F.col("node").alias("leader"), F.col("class").alias("other"))
    joined = F.coalesce(F.col("own") == F.col("other"), F.lit(False))
    return pairs.join(own, "node", "left").join(other, "leader", "left").withColumn("apart", ~joined).drop("own", "other")


def _facing(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Blocks ``bucket, x, y, node`` in which each text of a bucket with the flag ``one`` meets each with the flag ``other``."""
    rows = rows.where(f"{one}_blocks > 0 and {other}_blocks > 0").withColumn("bucket", F.xxhash64("bucket", F.lit(one)))
    own = {c: F.pmod(F.xxhash64("node"), f"{c}_blocks").cast("int") for c in (one, other)}
    every = {c: F.explode(F.sequence(F.lit(0), F.col(f"{c}_blocks") - 1)) for c in own}
    placed = rows.where(one).select("bucket", "node", own[one].alias("x"), every[other].alias("y"))
    return placed.union(rows.where(other).select("bucket", "node", every[one].alias("x"), own[other].alias("y")))


def _links_to_taken(judged: DataFrame, classes: DataFrame, known: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Likely links between texts that a leader took out of its bucket and those that are still apart from it, and texts with further ones.

    Jaccard distances obey the triangle inequality, so a text can only be like
    one taken out if it is at most twice the threshold's distance from the leader.
    A text taken out may prove to be apart from the leader itself; it meets all of these.
    """
    near = _apart(judged.where(F.col("likeness") >= 2 * (threshold - MARGIN) - 1), classes)
    near = near.select(F.xxhash64("bucket", "leader").alias("bucket"), "node", "apart", (F.col("likeness") >= threshold).alias("taken"))
    near = near.withColumns({"refuted": F.expr("apart and taken"), "joined": F.expr("not apart and not taken")})
    sizes = near.groupBy("bucket").agg(*(F.ceil(F.count_if(c) / BLOCK).cast("int").alias(f"{c}_blocks") for c in ("apart", "taken", "refuted", "joined")))
    rows = stage(judged.sparkSession, near.join(sizes.where("apart_blocks > 0 and taken_blocks > 0"), "bucket"), "texts-apart")
    placed = _facing(rows, "apart", "taken").union(_facing(rows, "refuted", "joined"))
    found, further = _compare_blocks(placed.distinct().join(known, "node"), threshold)
    return _apart(found.distinct(), classes).where("apart").select("node", "leader", "likeness"), further


def _confirmed(links: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of the likely links that are similar, by the exact similarity where the estimate is close."""
    close = links.where(F.abs(F.col("likeness") - threshold) <= MARGIN)
    sure = links.where(F.col("likeness") > threshold + MARGIN).select(F.col("node").alias("a"), F.col("leader").alias("b"))
    if not close.isEmpty():
        sure = sure.union(_settle(close, sketches, texts, threshold).where("exact").select("node", "leader"))
    return stage(links.sparkSession, sure, "near-links")


def _classes(sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame | None:
    """Class of each node with links, as ``node, class``; a node stands for all texts of one signature."""
    spark = sketches.sparkSession
    banded = sketches.select("node", F.explode("bands").alias("bucket"))
    several = stage(spark, banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("bucket"), "shared-buckets")
    members = stage(spark, banded.join(sized_broadcast(several), "bucket").select("bucket", "node").distinct(), "bucket-members")
    if members.isEmpty():
        return None
    # The same texts often meet in several bands; one of these buckets is enough.
    alike = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    once = stage(spark, alike.groupBy("n", "nodes").agg(F.min("bucket").alias("bucket")).select("bucket", "n"), "different-buckets")
    members = stage(spark, members.join(once, "bucket"), "bucket-members")
    nodes = stage(spark, members.select("node").distinct(), "bucket-nodes")
    known = stage(spark, sketches.join(sized_broadcast(nodes), "node").groupBy("node").agg(F.first("signature").alias("one")), "bucket-signatures")

    found, rounds, other = [], [], known.select(F.col("node").alias("leader"), F.col("one").alias("other"))
    # Similar texts share many buckets; if the smallest node leads, it is often the same, so they get few links.
    for _ in range(LEADERS):
        large = members.where(F.col("n") > BLOCK)
        if large.isEmpty():
            break
        leaders = stage(spark, large.groupBy("bucket").agg(F.min("node").alias("leader")), "bucket-leaders")
        pairs = large.join(leaders, "bucket").where("node != leader").join(known, "node").join(other, "leader").select("bucket", "node", "leader", "one", "other")
        judged = stage(spark, pairs.mapInArrow(_compared, "bucket long, node long, leader long, likeness double"), "judged-pairs")
        found.append(judged.where(F.col("likeness") >= threshold - MARGIN).select("node", "leader", "likeness"))
        rounds.append(judged)
        left = judged.where(F.col("likeness") < threshold).select("bucket", "node")
        sizes = stage(spark, left.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-sizes")
        members = stage(spark, members.where(F.col("n") <= BLOCK).unionByName(left.join(sizes, "bucket")), "bucket-members")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.select("bucket", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y"), "node").join(known, "node")
    likely, further = _compare_blocks(placed, threshold)
    found.append(likely)
    links = stage(spark, reduce(DataFrame.union, found).distinct(), "likely-links")

    links = _confirmed(links, sketches, texts, threshold)
    classes = _spread_least(links)
    if rounds:
        more, others = _links_to_taken(reduce(DataFrame.union, rounds), classes, known, threshold)
        more, further = _confirmed(stage(spark, more, "likely-links"), sketches, texts, threshold), further.union(others)
        if not more.isEmpty():
            links = links.union(more)
            classes = _spread_least(links)
    more = _links_left(further, classes, sketches, texts, threshold)
    return classes if more.isEmpty() else _spread_least(links.union(more))


def _spread_least(links: DataFrame) -> DataFrame:
    """For each linked node the least node of its connected component, as ``node, class``.

    Nodes of one class form a group.  In each round a node finds the least class next to it, and
    takes the least that any node of that class has found.  So whole groups join at a
    time, and rounds grow with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    # A text of a large group has links to several leaders.  One link is enough if its leaders are
    # linked to each other, which many texts have in common.
    near = links.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("near"))
    near = stage(spark, near.select("a", F.col("near")[0].alias("b"), F.expr("slice(near, 2, size(near))").alias("others")), "links-by-text")
    links = near.select("a", "b").union(near.select("b", F.explode("others")))
    both = stage(spark, links.union(links.select("b", "a")).distinct(), "links-both-ways")
    classes = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("class"))
    while True:
        classes = stage(spark, classes, "classes")
        heard = both.join(classes, both["b"] == classes["node"]).groupBy("a").agg(F.min("class").alias("heard"))
        near = stage(spark, classes.join(heard, classes["node"] == heard["a"]).select("node", "class", F.least("class", "heard").alias("near")), "classes-of-neighbours")
        if near.where("near < class").isEmpty():
            return classes
        told = near.groupBy(F.col("class").alias("near")).agg(F.min("near").alias("told"))
        classes = near.join(told, "near", "left").select("node", F.coalesce("told", "near").alias("class"))


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Class of similar texts for each row: ``doc_id, text_key, class_id, kept``.

    Texts belong together if a chain of texts joins them in which neighbours have
    a Jaccard similarity of ``threshold`` or more in their shingles of five
    words; a shorter text is one shingle.  ``class_id`` is the smallest id of the
    class, null only if all are null, and that row is ``kept``.  Null texts count
    as empty; all texts without words form a class.  Rows that repeat both id and
    text are judged alike.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = whole_texts(docs, doc_id, text).withColumn("text_key", F.xxhash64("text"))
    sketches = stage(spark, texts.mapInArrow(tidy(_sketched), "doc_id long, text_key long, node long, bands array<long>, signature binary"), "signatures")
    first = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("class_id"), F.col("text_key").alias("class_key"))
    firsts = stage(spark, sketches.groupBy("node").agg(F.min(first).alias("first")), "first-documents")
    classes = _classes(sketches, texts, threshold)
    if classes is not None:
        own = firsts.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        firsts = stage(spark, own.select("node", "class").join(own.groupBy("class").agg(F.min("first").alias("first")), "class").select("node", "first"), "first-of-classes")
    found = sketches.select("doc_id", "text_key", "node").join(firsts, "node").select("doc_id", "text_key", "first.*")
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))
    return found.select("doc_id", "text_key", "class_id", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row, all columns, of each class of similar texts."""
    kept = find_near_duplicates(docs, doc_id, text, threshold).where("kept").groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    return keep_rows(docs, kept, doc_id, text)
