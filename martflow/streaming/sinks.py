"""Idempotent micro-batch sinks and readers of their folders."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch=<id>``; a replayed batch replaces itself."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")


def side_by_side(*writes: Callable[[], None]) -> None:
    """Run the writes of one micro-batch at the same time, since each alone leaves most cores idle.

    What they share must be persisted and filled, or each of them computes it again.  All have ended on return; the first error is raised.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(write)) for write in writes]
    for write in running:
        write.result()


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The last written row per key: the table an upserting sink keeps.

    Rows are dealt out by key before they are sorted, or each task would sort all that it reads.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


#: For state that grows with the number of devices or changes: it lies on disk, not in the executors' memory.
#: A micro-batch saves what it changed; whole copies are saved now and then, while the next ones run.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """Two partitions a core, if the session has more: each costs every micro-batch a task and files for each state, however few rows come."""
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    return {name: str(min(int(spark.conf.get(name)), 2 * cores))}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the queries started meanwhile."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start(df: DataFrame, name: str, sink, checkpoint: str, trigger: dict | None = None,
          output_mode: str = "append", conf: dict[str, str] | None = None):
    """Start a query with a ``foreachBatch`` sink, its own checkpoint folder and its own settings."""
    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(sink))
    w = w.trigger(**(trigger or {"availableNow": True}))
    with settings(df.sparkSession, state_partitions(df.sparkSession) | (conf or {})):
        return w.start()


def tap(df: DataFrame, label: str, checkpoint: str):
    """Print a stream's rows to the console under ``label`` (for watching a job)."""
    return (df.writeStream.format("console").queryName(label).option("truncate", "false")
            .option("checkpointLocation", checkpoint).start())
