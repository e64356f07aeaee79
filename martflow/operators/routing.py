"""Change routing: rules in force, routing facts and dimension rows, dimension upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martflow.functions.joins import sized_broadcast
from martflow.functions.json import as_variant_map, keep_keys, strip_fraction_zeros, variant_text
from martflow.sources.changes import drop_deletes

ROUTED_SINKS = ("kafka", "hbase")
RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
                "sink_pk", "sink_extend"]
FAR_FUTURE = "9999-12-31 00:00:00"


def current_rules(rules: DataFrame, honor_deletes: bool = True) -> DataFrame:
    """The rule in force per (source_table, operate_type) after all rule changes.

    The last row by (ts, rule_seq) wins; a deleting row removes the rule
    (``honor_deletes=False`` keeps the previous rule active instead).
    """
    src = rules if honor_deletes else rules.where(F.col("op") != "d")
    last = (src.groupBy("source_table", "operate_type")
            .agg(F.max_by(F.struct(*rules.columns), F.struct("ts", "rule_seq")).alias("_r"))
            .select("_r.*"))
    return (last.where(F.col("op") != "d")
            .withColumn("sink_pk", F.coalesce("sink_pk", F.lit("id")))
            .select(*RULE_COLUMNS))


def rule_versions(rules: DataFrame) -> DataFrame:
    """Each rule row with the span [valid_from, valid_to) in which it is the one in force.

    Spans of one (source_table, operate_type) never overlap, so a change
    finds at most one version.  A deleting row is a version with no sink.
    """
    w = Window.partitionBy("source_table", "operate_type").orderBy("ts", "rule_seq")
    return (rules.withColumn("valid_to", F.coalesce(F.lead("ts").over(w), F.lit(FAR_FUTURE).cast("timestamp")))
            .withColumn("valid_from", F.col("ts"))
            .withColumn("sink_pk", F.coalesce("sink_pk", F.lit("id")))
            .select("source_table", "operate_type", "op", "sink_type", "sink_table", "sink_columns",
                    "sink_pk", "valid_from", "valid_to", F.col("rule_seq")))


def with_rule(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach to each change the rule in force at its own ts (null columns when none).

    Rules are configuration, a few rows per source table; they are
    broadcast after a size check, so the change stream is never shuffled.
    """
    v = sized_broadcast(rule_versions(rules).withColumnRenamed("op", "rule_op"))
    cond = ((changes["table_name"] == v["source_table"]) & (changes["type"] == v["operate_type"]) &
            (changes["ts"] >= v["valid_from"]) & (changes["ts"] < v["valid_to"]))
    return changes.join(v, cond, "left")


def _routed_flag() -> F.Column:
    routed = F.col("rule_op").isNotNull() & (F.col("rule_op") != "d") & F.col("sink_type").isin(list(ROUTED_SINKS))
    return F.coalesce(routed, F.lit(False))  # a rule may lack its sink type


def routed_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Non-delete changes routed by a live kafka or hbase rule, with ``data`` cut to its columns.

    Keeps the envelope columns for downstream jobs; see ``route_changes``.
    """
    r = with_rule(drop_deletes(changes), rules).where(_routed_flag())
    return r.withColumn("data", keep_keys("after", "sink_columns"))


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    return routed_changes(changes, rules).select("change_id", "sink_type", "sink_table", "data")


def unrouted_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Non-delete changes no live rule routes: 'no_rule' or 'other_sink'."""
    r = with_rule(drop_deletes(changes), rules).where(~_routed_flag())
    reason = F.when(F.col("rule_op").isNull() | (F.col("rule_op") == "d"), F.lit("no_rule")) \
        .otherwise(F.lit("other_sink"))
    return r.select("change_id", "database", "table_name", "type", reason.alias("reason"))


def dimension_ddl(rules: DataFrame) -> DataFrame:
    """Each dimension table as first declared by an hbase rule; later rules never alter it.

    All columns are text; ``pk`` defaults to 'id' and ``extend`` (extra
    table options) to ''.
    """
    first = (rules.where((F.col("sink_type") == "hbase") & (F.col("op") != "d"))
             .groupBy("sink_table")
             .agg(F.min_by(F.struct("sink_columns", "sink_pk", "sink_extend"),
                           F.struct("ts", "rule_seq")).alias("_r")))
    return first.select("sink_table", F.split("_r.sink_columns", ",").alias("columns"),
                        F.coalesce("_r.sink_pk", F.lit("id")).alias("pk"),
                        F.coalesce("_r.sink_extend", F.lit("")).alias("extend"))


def dimension_schema(ddl_row) -> StructType:
    """Schema of an all-text dimension table for one ``dimension_ddl`` row.

    Each column's metadata says whether it is the key and holds the table's extra
    options; Parquet stores it with the schema.
    """
    return StructType([StructField(c, StringType(), metadata={"key": c == ddl_row["pk"], "extend": ddl_row["extend"]})
                       for c in ddl_row["columns"]])


def ensure_dimension_tables(ddl: DataFrame, root: str) -> list[str]:
    """Create each declared dimension table that does not exist yet; never alter one.

    Tables are empty all-text Parquet folders under ``root``, written with
    ``mode('ignore')`` so an existing table is left as it is.  The primary
    key and extra options are kept as column metadata.  The DDL rows are a
    handful of configuration rows, read on the driver.
    """
    spark = ddl.sparkSession
    made = []
    for row in ddl.collect():
        schema = dimension_schema(row)
        empty = spark.createDataFrame([], schema)
        empty.write.mode("ignore").parquet(f"{root.rstrip('/')}/{row['sink_table']}")
        made.append(row["sink_table"])
    return made


def snapshot_cells(sink_table: str, snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """A snapshot table as long-form text cells (sink_table, id, column_name, value)."""
    present = [c for c in columns if c in snapshot.columns]
    cells = []
    for c in present:
        dt = snapshot.schema[c].dataType.typeName()
        text = F.col(c).cast("string")
        if dt.startswith("decimal"):
            text = strip_fraction_zeros(text)
        cells.append(F.struct(F.lit(c).alias("column_name"), text.alias("value")))
    return (snapshot.select(F.col("id").cast("string").alias("id"), F.explode(F.array(*cells)).alias("_c"))
            .select(F.lit(sink_table).alias("sink_table"), "id", "_c.column_name", "_c.value")
            .where(F.col("value").isNotNull()))


def _order_key(layer: int, ts=None, change_id=None) -> F.Column:
    """Apply order: snapshot rows (layer 0) before changes (layer 1) by (ts, change_id)."""
    return F.struct(F.lit(layer).alias("layer"),
                    (ts if ts is not None else F.lit(None)).cast("timestamp").alias("ts"),
                    (change_id if change_id is not None else F.lit(None)).cast("long")
                    .alias("change_id")).alias("_o")


def changed_cells(routed: DataFrame, ddl: DataFrame) -> DataFrame:
    """Non-null cells of routed dimension rows, with their place ``_o`` in the apply order."""
    cols = ddl.select("sink_table", F.explode("columns").alias("column_name"))
    hb = (routed.where(F.col("sink_type") == "hbase")
          .select("sink_table", "ts", "change_id", as_variant_map("data").alias("_m")))
    return (hb.select("sink_table", "ts", "change_id",
                         variant_text(F.try_element_at("_m", F.lit("id"))).alias("id"),
                         F.explode("_m").alias("column_name", "_v"))
               .where(~F.is_variant_null("_v") & F.col("id").isNotNull())
               .join(sized_broadcast(cols, 100_000), ["sink_table", "column_name"], "left_semi")
               .select("sink_table", "id", "column_name", variant_text(F.col("_v")).alias("value"),
                       _order_key(1, F.col("ts"), F.col("change_id"))))


def starting_cells(cells: DataFrame) -> DataFrame:
    """Snapshot cells, placed before every change."""
    return cells.select("sink_table", "id", "column_name", "value", _order_key(0))


def latest_cells(cells: DataFrame) -> DataFrame:
    """The last value of each cell, with its place: applying a change again alters nothing."""
    return (cells.groupBy("sink_table", "id", "column_name")
            .agg(F.max_by("value", "_o").alias("value"), F.max("_o").alias("_o")))


def upsert_dimension(start_cells: DataFrame, routed: DataFrame, ddl: DataFrame) -> DataFrame:
    """Current dimension cells after applying routed hbase rows in (ts, change_id) order.

    Works column by column: a null or absent value keeps the old one, so
    the latest non-null value per (table, id, column) wins, and snapshot
    cells rank below every change.  Deletes never reach dimensions.
    """
    return latest_cells(starting_cells(start_cells).unionByName(changed_cells(routed, ddl))).drop("_o")


def dimension_history(cells: DataFrame) -> DataFrame:
    """Every version of each dimension row: ``sink_table, id, valid_from, valid_to, data``.

    ``cells`` are starting and changed cells.  All changes of one time make one
    version, and none if they leave the row as it was.  ``valid_from`` is null
    for the starting snapshot, ``valid_to`` for the current version.
    """
    moments = (cells.groupBy("sink_table", "id", F.col("_o.ts").alias("valid_from"), "column_name")
               .agg(F.max_by("value", "_o").alias("value"))
               .withColumn("before", F.lag("value").over(Window.partitionBy("sink_table", "id", "column_name").orderBy("valid_from"))))
    # A cell that stays as it was starts no version.
    changed = moments.where(~F.col("value").eqNullSafe(F.col("before")))
    rows = (changed.groupBy("sink_table", "id", "valid_from")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("new")))
    names = [r[0] for r in cells.select("column_name").distinct().collect()]  # columns the rules declare
    row = Window.partitionBy("sink_table", "id").orderBy("valid_from")
    held = [F.last(F.try_element_at("new", F.lit(c)), ignorenulls=True).over(row).alias(c) for c in names]
    return rows.select("sink_table", "id", "valid_from", F.lead("valid_from").over(row).alias("valid_to"),
                       F.to_json(F.struct(*held)).alias("data"))


def changelog_table(start: DataFrame, changes: DataFrame, key: str, columns: list[str],
                    after_schema: str) -> DataFrame:
    """A changelog read as a live table: latest image per key, deleted keys removed.

    Inserts and updates replace the whole row with the after image; a
    delete removes the key named by the before image.
    """
    img = changes.select(
        "ts", "change_id", "type",
        F.from_json("after", after_schema).alias("_a"),
        F.from_json("before", after_schema).alias("_b"))
    key_col = F.when(F.col("type") == "delete", F.col(f"_b.{key}")).otherwise(F.col(f"_a.{key}"))
    ch = img.select(key_col.alias("_k"),
                    _order_key(1, F.col("ts"), F.col("change_id")),
                    (F.col("type") == "delete").alias("_deleted"),
                    *[F.col(f"_a.{c}").alias(c) for c in columns])
    st = start.select(F.col(key).alias("_k"),
                      _order_key(0), F.lit(False).alias("_deleted"), *columns)
    latest = (st.unionByName(ch).where(F.col("_k").isNotNull())
              .groupBy("_k").agg(F.max_by(F.struct("_deleted", *columns), "_o").alias("_r")))
    return latest.where(~F.col("_r._deleted")).select(*[F.col(f"_r.{c}").alias(c) for c in columns])
