"""Batch and streaming readers of the warehouse's Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw inputs and the dimension snapshots the jobs read.
RAW_TABLES = ("log_lines", "db_changes", "table_process", "sensor_lines", "bean_lines")
SNAPSHOTS = ("user_info", "base_province", "sku_info", "spu_info", "base_trademark",
             "base_category3", "segment_words")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; timestamps come back as session-zone ``TIMESTAMP``."""
    df = spark.read.parquet(table_path(root, name))
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp_ntz":
            df = df.withColumn(f.name, F.col(f.name).cast("timestamp"))
    return df


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """``read_table``, or None where there is no such table."""
    return None if read_or_none(spark, table_path(root, name)) is None else read_table(spark, root, name)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None where there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def dims(self) -> dict[str, DataFrame]:
        return {n: read_table(self.spark, self.root, n) for n in
                ("user_info", "base_province", "sku_info", "spu_info", "base_trademark",
                 "base_category3")}


def read_dimension(spark: SparkSession, root: str, table: str, camel_case: bool = False) -> DataFrame:
    """Scan a dimension table, optionally renaming snake_case columns to camelCase."""
    df = read_table(spark, root, table)
    return camel_columns(df) if camel_case else df


def camel_name(name: str) -> str:
    """Remove every '_' and upper-case the letter after it."""
    out, upper = [], False
    for ch in name:
        if ch == "_":
            upper = True
            continue
        out.append(ch.upper() if upper else ch)
        upper = False
    return "".join(out)


def camel_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[camel_name(c) for c in df.columns])
