"""Mixing the sources of a corpus to target weights, as shuffled output shards.

Every source is dealt into blocks by a hash, and the blocks are put in a random
order.  Its target says how many blocks the mix draws: whole passes over all of
them, then the first ones of one more pass, the last of them in part.  A tree
splits the numbers of draws between ever fewer shards, each time by a draw from
the multivariate hypergeometric distribution, so each shard gets a random share
of every source and the shares add up exactly.  A shard then takes the next
blocks in the order of each source and shuffles their rows.  Only counts of
blocks pass the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256
_ALL = (1 << 63) - 1


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight; what exceeds ``most`` times a source's size goes to the others."""
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
            left -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Numbers of draws of each source for each shard, as a row for each shard."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    draws = int(quotas.sum()) * left // shards
    mine = rng.multivariate_hypergeometric(quotas, draws, method="marginals")
    return np.concatenate([split_quotas(mine, left, rng), split_quotas(quotas - mine, shards - left, rng)])


def plan_mix(docs: DataFrame, weight: Callable[[int, str | None], float], share: float = 1.0, most: float = 2.0, shards: int = 64,
             seed: int = 0, source: str = "source", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """How often and into which shards each row goes: ``row, size, source_size, target, draws``.

    ``row`` holds the columns of ``docs``; ``size`` is its number of words.
    ``weight`` gets a source's place in order of code points, null last, and its
    name.  The mix is ``share`` times as large as the corpus, but repeats no
    source more than ``most`` times.  ``draws`` lists a ``pass`` and a ``shard``
    for each time that the row is taken.  Reruns give the same mix.  Empty texts
    have no words and may go anywhere; rows that repeat id and text go together.
    """
    spark = docs.sparkSession
    name = F.when(docs[source].isNull(), "").otherwise(F.concat(F.lit("="), docs[source].cast("string")))
    place = F.xxhash64(F.lit(seed), docs[doc_id], docs[text])
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"), n_words(docs[text]).alias("size"), place.alias("place"))
    rows = rows.withColumn("block", F.pmod("place", F.lit(BLOCKS)))
    blocks = rows.groupBy("name", "block").agg(F.sum("size").alias("words")).toPandas()
    names = sorted(set(blocks["name"]), key=lambda n: (n == "", n))
    words = np.zeros((len(names), BLOCKS), np.int64)
    words[blocks["name"].map({n: i for i, n in enumerate(names)}).to_numpy(np.int64), blocks["block"].to_numpy(np.int64)] = blocks["words"]
    sizes = words.sum(axis=1).tolist()
    goals = targets(sizes, [weight(i, n[1:] if n else None) for i, n in enumerate(names)], share, most)

    # Draws of each source in order: pass, block, and up to which place if the block is taken in part.
    rng, draws, parts = np.random.default_rng(seed), [], []
    for i, (size, goal) in enumerate(zip(sizes, goals)):
        passes = int(goal // size) if size else 1
        order = [rng.permutation(BLOCKS) for _ in range(passes + 1)]
        before = np.concatenate([[0], np.cumsum(words[i][order[-1]])])
        rest = goal - passes * size
        whole = int(np.searchsorted(before, rest, side="right")) - 1 if rest > 0 else 0
        draws.append([(k, int(b), _ALL) for k in range(passes) for b in order[k]] + [(passes, int(b), _ALL) for b in order[-1][:whole]])
        if whole < BLOCKS and rest > before[whole]:
            parts.append((i, passes, int(order[-1][whole]), float(rest - before[whole])))
    if parts:
        cut = _table(spark, "name string, block long, rest double", [(names[i], b, rest) for i, _, b, rest in parts])
        running = F.sum("size").over(Window.partitionBy("name").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
        upto = rows.select("name", "block", "size", "place").join(cut, ["name", "block"]).withColumn("sum", running)
        last = dict(upto.where("sum - size / 2 <= rest").groupBy("name").agg(F.max("place")).collect())
        for i, k, b, _ in parts:
            if names[i] in last:
                draws[i].append((k, b, last[names[i]]))

    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, rng) if names else np.zeros((shards, 0), np.int64)
    table = []
    for i, own in enumerate(draws):
        by_block: dict[int, list] = {b: [] for b in range(BLOCKS)}
        for (k, b, upto), shard in zip(own, np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            by_block[b].append({"pass": k, "shard": shard, "upto": upto})
        table += [(names[i], b, sizes[i], goals[i], d) for b, d in by_block.items()]
    plan = _table(spark, "name string, block long, source_size long, target double, draws array<struct<pass:int,shard:int,upto:long>>", table)
    taken = F.transform(F.filter("draws", lambda d: F.col("place") <= d["upto"]), lambda d: F.struct(d["pass"].alias("pass"), d["shard"].alias("shard")))
    return rows.join(plan, ["name", "block"]).select("row", "size", "source_size", "target", taken.alias("draws"))


def _table(spark, schema: str, rows: list[tuple]) -> DataFrame:
    """A small table from the driver."""
    names = [c.name for c in spark.createDataFrame([], schema).schema]
    text = json.dumps([dict(zip(names, r)) for r in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{_struct(schema)}>>")))


def _struct(schema: str) -> str:
    """``a int, b array<...>`` as the inside of a struct type."""
    return ",".join(part.strip().replace(" ", ":", 1) for part in schema.split(", "))


def mixed_rows(plan: DataFrame, shards: int = 64, slices: int = 1, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of the planned table as often as they are drawn, all columns, shard by shard in random order.

    ``slices`` cuts each shard into that many partitions, for shards larger than a task.
    """
    drawn = plan.select("row", F.explode("draws").alias("draw"))
    drawn = drawn.withColumn("order", F.xxhash64(F.lit(seed + 1), F.to_json("draw"), "row"))
    drawn = drawn.withColumn("slice", F.pmod("order", F.lit(slices))).withColumn("shard", F.col("draw.shard"))
    return drawn.repartition(shards * slices, "shard", "slice").sortWithinPartitions("shard", "slice", "order").select("row.*")
