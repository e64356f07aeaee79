"""Outputs of a stream that appear together, one micro-batch at a time.

A job first writes all parts of a batch, where no reader looks yet, and then
commits the batch with one small file.  If it stops before that, the restarted job
writes the same parts again; if it stops after, it finds the batch committed and
goes on with the next.  So readers never see a batch in part, and none is lost or repeated.

Dimension tables are split into buckets by a hash of the row's id.  A batch rewrites only
the buckets that it changes, and its commit lists the current version of every bucket.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.joins import sized_broadcast
from martflow.operators import routing

BUCKETS = 32
_COMMIT = "batch long, sink_table string, bucket int, version long"
_PLACE = "struct<layer: int, ts: timestamp, change_id: bigint>"
_ROWS = f"id string, cells map<string, struct<value: string, _o: {_PLACE}>>, batch long, sink_table string, bucket int"
_CELLS = f"sink_table string, id string, column_name string, value string, _o {_PLACE}"


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")


class Outputs:
    """The outputs of one job under ``root``; a folder belongs to one checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT)

    def last_batch(self) -> int:
        """The last committed batch, -1 before the first."""
        last = self._commits().agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def versions(self) -> dict[tuple[str, int | None], int]:
        """The batch that last wrote each bucket of each dimension table; bucket None stands for the table's declaration."""
        rows = self._commits().where(F.col("batch") == self.last_batch()).where("sink_table is not null").collect()
        return {(r["sink_table"], r["bucket"]): r["version"] for r in rows}

    def write(self, rows: DataFrame, name: str, batch: int, by: tuple[str, ...] = ()) -> None:
        """Write the part of a batch; what an interrupted run left of it is replaced."""
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{self.root}/{name}/batch={batch}")

    def read(self, name: str, schema: str) -> DataFrame:
        """The rows of all committed batches, with the column ``batch``."""
        return self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.root}/{name}").where(F.col("batch") <= self.last_batch())

    def commit(self, batch: int, versions: dict[tuple[str, int | None], int] | None = None) -> None:
        """Make a batch visible, with the dimension ``versions`` that hold from now on."""
        listed = [(None, None, batch), *((*place, version) for place, version in (self.versions() if versions is None else versions).items())]
        self.spark.createDataFrame(listed, _COMMIT.split(", ", 1)[1]).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/batch={batch}")

    # ------------------------------------------------------------ dimension tables
    def _dimension_rows(self, versions: dict[tuple[str, int | None], int]) -> DataFrame:
        """One row for each id, with its cells, of the given buckets."""
        paths = [f"{self.root}/dimensions/batch={v}/sink_table={t}/bucket={b}" for (t, b), v in versions.items() if b is not None]
        if not paths:
            return self.spark.createDataFrame([], _ROWS)
        return self.spark.read.schema(_ROWS).option("basePath", f"{self.root}/dimensions").parquet(*paths)

    @staticmethod
    def _cells(rows: DataFrame) -> DataFrame:
        return rows.select("sink_table", "id", F.explode("cells").alias("column_name", "_c")).select("sink_table", "id", "column_name", "_c.value", "_c._o")

    def upsert(self, changed: DataFrame, ddl: DataFrame, read_starts, batch: int) -> dict[tuple[str, int | None], int]:
        """Write new versions of the buckets that ``changed`` cells touch, and the new ``versions``.

        Tables in ``ddl`` that don't exist yet are created, with the cells that
        ``read_starts`` gives for them.  Each cell keeps the place of its last change, so a
        change that is delivered again, even much later, alters nothing.  Few rows of a bucket
        change in a batch; the others are copied as they are.
        """
        changed = changed.withColumn("bucket", _bucket()).persist()
        known = self.versions()
        touched = {tuple(r) for r in changed.select("sink_table", "bucket").distinct().collect()}
        new = ddl.where(~F.col("sink_table").isin([t for t, b in known if b is None]))
        created = routing.ensure_dimension_tables(new, f"{self.root}/declared")
        if touched or created:
            stored = self._dimension_rows({k: v for k, v in known.items() if k in touched}).drop("batch")
            ids = sized_broadcast(changed.select("sink_table", "id").distinct())
            cells = changed.drop("bucket").unionByName(self._cells(stored.join(ids, ["sink_table", "id"], "left_semi")))
            if created:
                cells = cells.unionByName(routing.starting_cells(read_starts(new)))
            rows = (routing.latest_cells(cells).groupBy("sink_table", "id")
                    .agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("value", "_o")))).alias("cells")))
            rows = rows.withColumn("bucket", _bucket()).unionByName(stored.join(ids, ["sink_table", "id"], "left_anti"))
            # A bucket is written by one task, or it would get a file from each.
            self.write(rows.repartition("sink_table", "bucket"), "dimensions", batch, ("sink_table", "bucket"))
            known |= dict.fromkeys(touched, batch)
            if created:
                written = self.spark.read.schema(_ROWS).parquet(f"{self.root}/dimensions").where(F.col("batch") == batch)
                known |= {(r["sink_table"], r["bucket"]): batch for r in written.select("sink_table", "bucket").distinct().collect()}
                known |= {(name, None): batch for name in created}
        changed.unpersist()
        return known

    def dimension_cells(self) -> DataFrame:
        """Current cells of all dimension tables: ``sink_table, id, column_name, value``."""
        return self._cells(self._dimension_rows(self.versions())).drop("_o")

    def dimension(self, name: str, types: dict[str, str] | None = None) -> DataFrame:
        """A dimension table as it is now, with its declared columns; all are text unless ``types`` says otherwise."""
        declared = self.spark.read.parquet(f"{self.root}/declared/{name}").columns
        rows = self._dimension_rows({k: v for k, v in self.versions().items() if k[0] == name})
        return rows.select(*(F.try_element_at("cells", F.lit(c))["value"].try_cast((types or {}).get(c, "string")).alias(c) for c in declared))
