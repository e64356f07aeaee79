"""Materialised layers: write a shared intermediate once, read it back many times.

A layer such as the corrected log records feeds several branches of one
plan (page views, visits, bounces).  Spark would recompute it per branch,
so it is written as Parquet under the shared folder and read back: the
branches then scan a columnar table with pruning, and a lost executor
costs a re-read instead of a recomputation from the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.session import run_dir


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    A large input already has a split per block and is left alone; a small
    single-block file would otherwise parse on one core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return a scan of it."""
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Layers:
    """Per-run cache of materialised layers, built on first use."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._built: dict[str, DataFrame] = {}

    def get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = stage(self.spark, build(), name)
        return self._built[name]
