"""Summary tables stored by day: built once, kept current load by load, and read by the daily reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.time import parse_text_time
from martflow.plans.staging import spread, stage
from martflow.plans.warehouse import SUMMARIES, Run
from martflow.session import run_dir
from martflow.sources import changes as chg
from martflow.sources import logs
from martflow.sources.sinks import with_day, write_stats
from martflow.sources.tables import Tables, read_or_none

#: Summaries that a log record, and a change of the shop's database, can alter.
FROM_LOGS, FROM_CHANGES = ("visitor_stats", "product_stats", "keyword_stats"), ("product_stats", "province_stats")
#: Seconds before and after a change's own time at which it can alter a summary: a line meets
#: its order within 5 s, and the order a payment from 5 s before to 15 minutes after it.
REACH_S = (-10, 905)
#: Seconds by which a page can alter what an earlier one counts for: it may save it from being a bounce.
BOUNCE_S = 10


class DayRun(Run):
    """A build from given records and changes instead of the raw tables."""

    def __init__(self, spark: SparkSession, root: str, records: DataFrame, changes: DataFrame):
        super().__init__(spark, root)
        self._given = records, changes

    def records(self) -> DataFrame:
        return self._given[0]

    def changes(self) -> DataFrame:
        return self._given[1]


def _days(frame: DataFrame, *times: Column) -> set:
    """The UTC days of some times; few, however many rows."""
    return {r[0] for r in frame.select(F.explode(F.array(*(F.to_date(t) for t in times))).alias("day")).distinct().collect() if r[0]}


class StoredSummaries:
    """The four summary tables under ``path``, each partitioned by ``dt``.

    Beside them lie the parsed records and changes of all loads, partitioned by the day of
    the event, so that a load only reads again the days that it alters.
    """

    def __init__(self, spark: SparkSession, root: str, path: str | None = None):
        self.spark, self.root = spark, root
        self.path = path or run_dir(spark, "stored-summaries")
        self._built = {}

    def read(self, name: str) -> DataFrame | None:
        """A stored summary table, None before anything is stored."""
        return read_or_none(self.spark, f"{self.path}/{name}")

    def whole(self, name: str) -> DataFrame:
        """A summary table of all raw tables under ``root``, built when first asked for."""
        if name not in self._built or self.read(name) is None:
            if not hasattr(self, "_run"):
                self._run = Run(self.spark, self.root)
            stats = getattr(self._run, name)()
            write_stats(stats, f"{self.path}/{name}")
            self._built[name] = with_day(stats).schema
        return self.spark.read.schema(self._built[name]).parquet(f"{self.path}/{name}")

    def _keep(self, frame: DataFrame, name: str, load: str) -> None:
        """Keep a load's rows by day; the same load again replaces them."""
        frame.write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/{name}/load={load}")

    def _kept(self, name: str, like: DataFrame, days: set, before: int, after: int) -> DataFrame:
        """Rows of all loads on some days, and on that many days before and after each."""
        wanted = [F.date_add(F.lit(d), i) for d in days for i in range(-before, after + 1)]
        return self.spark.read.schema(like.schema).parquet(f"{self.path}/{name}").where(F.col("day").isin(wanted)).drop("day")

    def _new_flags(self, records: DataFrame, load: str) -> set:
        """Keep the load's first claims to be new; the days of claims that prove not to be the first."""
        first = records.where("raw_is_new = '1'").groupBy("mid").agg(F.min(F.struct("ts", "log_id")).alias("first"))
        first.write.mode("overwrite").parquet(f"{self.path}/claims/load={load}")
        claims = self.spark.read.parquet(f"{self.path}/claims").withColumn("new", F.col("load").cast("string") == load)
        both = claims.groupBy("mid").agg(F.min(F.when(F.col("new"), F.col("first"))).alias("new"), F.min(F.when(~F.col("new"), F.col("first"))).alias("old"))
        return _days(both.where("new < old"), F.timestamp_millis("old.ts"))

    def _flagged(self, records: DataFrame) -> DataFrame:
        """Records with the flag corrected by the first claims of all loads."""
        claims = self.spark.read.parquet(f"{self.path}/claims").groupBy("mid").agg(F.min("first").alias("first"))
        firsts = claims.select("first.log_id", F.lit(True).alias("is_first"))
        flag = F.when((F.col("raw_is_new") == "1") & F.col("is_first").isNull(), F.lit("0")).otherwise(F.col("raw_is_new"))
        return records.join(firsts, "log_id", "left").withColumn("is_new", flag).drop("is_first")

    def refresh(self, load: str, log_lines: DataFrame, db_changes: DataFrame) -> DataFrame:
        """Take in a load; returns the days that it changed: ``table_name, dt, row_count, changed_ct``.

        ``changed_ct`` counts rows that weren't stored exactly so before.  The write time ``ts`` of a row
        doesn't matter.  Other days stay as they are on disk.  The same load again changes nothing.
        """
        records = logs.log_records(spread(log_lines)).drop("value").withColumn("day", F.to_date(F.timestamp_millis("ts")))
        self._keep(records, "records", load)
        event = F.coalesce(parse_text_time(F.get_json_object("after", "$.create_time")), F.col("ts"))
        changes = chg.normalize_changes(spread(db_changes)).withColumn("day", F.to_date(event))
        self._keep(changes, "changes", load)

        new = self.spark.read.schema(records.schema).parquet(f"{self.path}/records/load={load}")
        happened = F.timestamp_millis("ts")
        from_logs = _days(new, happened, happened - F.expr(f"INTERVAL {BOUNCE_S} SECONDS")) | self._new_flags(new, load)
        new = self.spark.read.schema(changes.schema).parquet(f"{self.path}/changes/load={load}")
        from_changes = _days(new, *(event + F.expr(f"INTERVAL {s} SECONDS") for s in REACH_S))
        every = from_logs | from_changes
        if not every:
            return self.spark.createDataFrame([], "table_name string, dt date, row_count long, changed_ct long")
        run = DayRun(self.spark, self.root, stage(self.spark, self._flagged(self._kept("records", records, every, 0, 1)), "records"),
                     stage(self.spark, chg.distinct_changes(self._kept("changes", changes, every, 1, 1)), "changes"))
        run.order_wide()  # two summaries need it

        def replace(name: str) -> DataFrame:
            days = (from_logs if name in FROM_LOGS else set()) | (from_changes if name in FROM_CHANGES else set())
            return self._replace(name, getattr(run, name)(), days)

        with ThreadPoolExecutor(len(SUMMARIES)) as side_by_side:  # a day's load is small for a cluster
            return reduce(DataFrame.unionByName, side_by_side.map(replace, SUMMARIES))

    def _replace(self, name: str, stats: DataFrame, days: set) -> DataFrame:
        """Store the rows of those ``days`` that differ from what is stored, and report them."""
        stats = stage(self.spark, with_day(stats).where(F.col("dt").isin(list(days))), name)
        same = [c for c in stats.columns if c != "ts"]
        sides = stats.select(*same, F.lit(1).alias("now"), F.lit(0).alias("before"))
        stored = self.read(name)
        if stored is not None:
            sides = sides.unionByName(stored.where(F.col("dt").isin(list(days))).select(*same, F.lit(0).alias("now"), F.lit(1).alias("before")))
        rows = sides.groupBy(*same).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        report = rows.groupBy("dt").agg(F.sum("now").alias("row_count"), F.sum(F.greatest(F.col("now") - F.col("before"), F.lit(0))).alias("changed_ct"),
                                        F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("gone"))
        report = stage(self.spark, report.where("changed_ct > 0 or gone > 0"), f"{name}-changes")
        found = {r["dt"]: r["row_count"] for r in report.collect()}
        if any(found.values()):
            write_stats(stats.where(F.col("dt").isin([d for d, n in found.items() if n])).drop("dt"), f"{self.path}/{name}")
        for day in (d for d, n in found.items() if not n):
            stats.where("false").drop("dt").write.mode("overwrite").parquet(f"{self.path}/{name}/dt={day}")
        return report.select(F.lit(name).alias("table_name"), "dt", "row_count", "changed_ct")


def summary_refresh(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load the raw tables day by day, by arrival, and report which stored days each load changed."""
    tables, stored = Tables(spark, root), StoredSummaries(spark, root, path)
    arrived, captured = F.to_date("arrived_at"), F.to_date("ts")
    loads = sorted(_days(tables.log_lines, F.col("arrived_at")) | _days(tables.db_changes, F.col("ts")))
    report = spark.createDataFrame([], "load_date date, table_name string, dt date, row_count long, changed_ct long")
    for day in loads:
        changed = stored.refresh(str(day), tables.log_lines.where(arrived == F.lit(day)), tables.db_changes.where(captured == F.lit(day)))
        report = report.unionByName(changed.withColumn("load_date", F.lit(day)))
    return report
