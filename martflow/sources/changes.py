"""Database change capture: the change envelope, damaged records and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import is_json_object
from martflow.functions.rows import where_here

ENVELOPE_SCHEMA = "before string, after string, op string, ts_ms bigint"
ENVELOPE_COLUMNS = ["change_id", "ts", "database", "table_name", "type", "before", "after"]
OP_TYPES = {"c": "insert", "r": "insert", "u": "update", "d": "delete"}


def distinct_changes(raw: DataFrame) -> DataFrame:
    """One row per change_id: a redelivered record repeats its row exactly.

    ``dropDuplicates`` is an aggregate, so copies collapse map-side before
    the shuffle even when one record is delivered many times.
    """
    return raw.dropDuplicates(["change_id"])


def records_of_table(raw: DataFrame, database: str, table: str) -> DataFrame:
    """Capture records of one table, told by their topic, so that no other table's payload is parsed."""
    parts = F.split(F.col("topic"), "\\.")
    return raw.where((F.try_element_at(parts, F.lit(2)) == database) & (F.try_element_at(parts, F.lit(3)) == table))


def normalize_changes(raw: DataFrame, dedupe: bool = True, read_as_insert: bool = True) -> DataFrame:
    """Build the change envelope from capture records.

    Database and table are parts 1 and 2 (0-based) of the dotted topic;
    ops c and r become 'insert' (r stays 'read' with ``read_as_insert=False``),
    u 'update', d 'delete'.  A missing image is ``{}``.  Tombstones (null
    value) and damaged payloads give no row.  ``op`` is kept for feeds.
    """
    df = distinct_changes(raw) if dedupe else raw
    parts = F.split(F.col("topic"), "\\.")
    j = F.from_json(F.col("value"), ENVELOPE_SCHEMA)
    op = F.col("_e.op")
    types = F.when(op == "r", F.lit("insert" if read_as_insert else "read"))
    for k, v in OP_TYPES.items():
        if k != "r":
            types = types.when(op == k, F.lit(v))
    return (where_here(df, is_json_object("value"))
            .withColumn("_e", j)
            .select("change_id", "ts",
                    F.try_element_at(parts, F.lit(2)).alias("database"),
                    F.try_element_at(parts, F.lit(3)).alias("table_name"),
                    types.alias("type"),
                    F.coalesce(F.col("_e.before"), F.lit("{}")).alias("before"),
                    F.coalesce(F.col("_e.after"), F.lit("{}")).alias("after"),
                    op.alias("op")))


def capture_changes(raw: DataFrame) -> DataFrame:
    return normalize_changes(raw).select(*ENVELOPE_COLUMNS)


def change_messages(changes: DataFrame) -> DataFrame:
    """Each envelope as one JSON text, ``message``; the row images go in as they are."""
    head = F.to_json(F.struct("database", F.col("table_name").alias("tableName"), "type"), {"ignoreNullFields": "false"})
    images = F.concat(F.lit(',"before":'), "before", F.lit(',"after":'), "after", F.lit("}"))
    return changes.select("change_id", F.concat(F.regexp_replace(head, "}$", ""), images).alias("message"))


def quarantine_bad_changes(raw: DataFrame) -> DataFrame:
    """Records whose payload is present but not a JSON object; tombstones are normal."""
    return (where_here(distinct_changes(raw), F.col("value").isNotNull() & ~is_json_object("value"))
            .select("change_id", "topic", "value"))


def change_feed(changes: DataFrame, databases: list[str], tables: list[str],
                startup: str = "initial") -> DataFrame:
    """Changes of the chosen databases and tables.

    ``startup='initial'`` includes snapshot reads (op 'r') ahead of the
    changes; ``'latest'`` starts at the current position: changes only.
    """
    df = changes.where(F.col("database").isin(databases) & F.col("table_name").isin(tables))
    if startup == "latest":
        df = df.where(~F.col("op").eqNullSafe("r"))
    elif startup != "initial":
        raise ValueError(f"unknown startup mode {startup!r}")
    return df.withColumn("is_snapshot", F.col("op").eqNullSafe("r"))


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Remove deletes; a change with an unknown type is kept."""
    return changes.where(~F.col("type").eqNullSafe("delete"))


def table_facts(changes: DataFrame, table: str, schema: str, database: str | None = None,
                types: tuple[str, ...] = ("insert",)) -> DataFrame:
    """Typed after images of one table's changes, with the change's id and ts."""
    df = changes.where((F.col("table_name") == table) & F.col("type").isin(list(types)))
    if database:
        df = df.where(F.col("database") == database)
    return df.select(F.col("change_id"), F.col("ts").alias("change_ts"),
                     F.from_json("after", schema).alias("_a")).select("change_id", "change_ts",
                                                                      "_a.*")
