"""Incremental daily tables maintained from the ledgers read as streams.

``funnel_daily`` keeps distinct users and events per (event date, stage) from the tag
feed. Each micro-batch is reduced to its first delivery per event_id, checked against
the events already accepted (only the partitions of the batch's event dates are read),
and turned into increments that are merged into a new version of the daily table.
Everything a batch writes carries its batch id and an attempt id and becomes visible
only through a commit marker, so a batch replayed after a failure is skipped if it
committed and redone cleanly if it did not: a stop and restart loses and repeats
nothing. Late events (up to 30 days after their event time, or later) simply update
their day.

``daily_variance`` keeps reported and invoiced revenue per day from both revenue
ledgers as one streaming aggregation whose state lives in the checkpoint; each
trigger writes the whole (small, one row per day) table as a committed version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions import event_time, normalise_type
from ledgerlens.model import LEDGER_SCHEMAS, MONEY, STANDARD_FUNNEL, FunnelSpec


def _schema(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in LEDGER_SCHEMAS[table])


def read_ledger_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A ledger landing as Parquet files or folders ``<table>*.parquet`` in ``data_dir``, read
    as a file stream with its declared schema; each new file is picked up once, however old."""
    reader = spark.readStream.schema(_schema(table)).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


class _Commits:
    """Commit log of a maintained table: one marker per (batch_id, attempt)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        log = self.log()
        return log is not None and log.where(F.col("batch") == batch_id).limit(1).count() > 0

    def latest(self) -> tuple[int, str] | None:
        log = self.log()
        if log is None:
            return None
        row = log.agg(F.max(F.struct("batch", "attempt_id")).alias("m")).first()["m"]
        return None if row is None else (row["batch"], row["attempt_id"])

    def commit(self, batch_id: int, attempt: str) -> None:
        marker = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt_id"))
        marker.write.mode("errorifexists").parquet(f"{self.root}/_commits/batch_id={batch_id}/attempt={attempt}")

    def committed(self, df: DataFrame) -> DataFrame:
        """Rows of a batch-partitioned table written by committed attempts only."""
        log = self.log()
        keys = log.select(F.col("batch").alias("batch_id"), F.col("attempt_id").alias("attempt"))
        return df.join(F.broadcast(keys), ["batch_id", "attempt"], "left_semi")


def _first_delivery(batch: DataFrame, funnel: FunnelSpec) -> DataFrame:
    parsed = batch.select(
        "event_id",
        "ingested_at",
        event_time("event_time").alias("ts"),
        normalise_type("event_type").alias("stage"),
        "user_id",
    ).where(F.col("ts").isNotNull() & F.col("stage").isin(list(funnel.stages)))
    first = parsed.groupBy("event_id").agg(F.min(F.struct("ingested_at", "ts", "stage", "user_id")).alias("r"))
    return first.select(
        "event_id", F.to_date("r.ts").alias("event_date"), F.col("r.stage").alias("stage"), F.col("r.user_id").alias("user_id")
    )


class FunnelDailyWriter:
    """foreachBatch sink that merges a micro-batch into the daily funnel table."""

    def __init__(self, spark: SparkSession, root: str, funnel: FunnelSpec = STANDARD_FUNNEL):
        self.spark, self.root, self.funnel = spark, root, funnel
        self.commits = _Commits(spark, root)

    def _read(self, name: str) -> DataFrame | None:
        if self.commits.log() is None:
            return None
        try:
            return self.commits.committed(self.spark.read.parquet(f"{self.root}/{name}"))
        except AnalysisException:
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.commits.is_committed(batch_id):
            return
        attempt = "a" + uuid.uuid4().hex[:12]
        new = _first_delivery(batch, self.funnel)
        dates = new.select("event_date").distinct()
        seen = self._read("events")
        if seen is not None:
            seen = seen.join(F.broadcast(dates), "event_date", "left_semi")
            new = new.join(seen.select("event_id"), "event_id", "left_anti")
        path = f"{self.root}/events/batch_id={batch_id}/attempt={attempt}"
        new.write.mode("errorifexists").partitionBy("event_date").parquet(path)
        new = self.spark.read.schema(new.schema).parquet(path)  # a batch of redeliveries leaves no file to infer from

        pairs = new.where(F.col("user_id").isNotNull()).select("event_date", "stage", "user_id").distinct()
        if seen is not None:
            pairs = pairs.join(seen.select("event_date", "stage", "user_id"), ["event_date", "stage", "user_id"], "left_anti")
        inc = (
            new.groupBy("event_date", "stage").agg(F.count(F.lit(1)).alias("d_events"))
            .join(pairs.groupBy("event_date", "stage").agg(F.count(F.lit(1)).alias("d_users")), ["event_date", "stage"], "left")
        )
        old = self._current()
        if old is None:
            daily = inc.select("event_date", "stage", F.coalesce("d_users", F.lit(0)).alias("users"), F.col("d_events").alias("events"))
        else:
            daily = old.join(inc, ["event_date", "stage"], "full").select(
                "event_date",
                "stage",
                (F.coalesce("users", F.lit(0)) + F.coalesce("d_users", F.lit(0))).alias("users"),
                (F.coalesce("events", F.lit(0)) + F.coalesce("d_events", F.lit(0))).alias("events"),
            )
        daily.select("event_date", "stage", F.col("users").cast("bigint"), F.col("events").cast("bigint")).write.mode(
            "errorifexists"
        ).parquet(f"{self.root}/daily/batch_id={batch_id}/attempt={attempt}")
        self.commits.commit(batch_id, attempt)

    def _current(self) -> DataFrame | None:
        latest = self.commits.latest()
        if latest is None:
            return None
        b, a = latest
        return self.spark.read.parquet(f"{self.root}/daily/batch_id={b}/attempt={a}")

    def result(self) -> DataFrame:
        cur = self._current()
        if cur is None:
            return self.spark.createDataFrame([], "event_date date, stage string, users bigint, events bigint")
        return cur.select("event_date", "stage", "users", "events")


def funnel_daily(
    spark: SparkSession, data_dir: str, root: str, funnel: FunnelSpec = STANDARD_FUNNEL, max_files: int | None = None
) -> DataFrame:
    """Run the daily funnel stream over everything available, then return its table.

    The query resumes from its checkpoint under ``root``; only files it has not seen
    are processed.
    """
    writer = FunnelDailyWriter(spark, root, funnel)
    events = read_ledger_stream(spark, data_dir, "funnel_events", max_files)
    q = (
        events.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return writer.result()


class _VersionWriter:
    """foreachBatch sink writing each complete-mode result as a committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.commits = _Commits(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.commits.is_committed(batch_id):
            return
        attempt = "a" + uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{self.root}/daily/batch_id={batch_id}/attempt={attempt}")
        self.commits.commit(batch_id, attempt)

    def current(self) -> DataFrame | None:
        latest = self.commits.latest()
        if latest is None:
            return None
        b, a = latest
        return self.spark.read.parquet(f"{self.root}/daily/batch_id={b}/attempt={a}")


def daily_variance(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the daily variance stream over everything available, then return its table."""
    r = read_ledger_stream(spark, data_dir, "reported_revenue", max_files).select(
        F.col("report_date").alias("date"), F.lit("R").alias("side"),
        F.coalesce("reported_revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("amount"),
    )
    f = read_ledger_stream(spark, data_dir, "finance_invoices", max_files).select(
        F.col("invoice_date").alias("date"), F.lit("F").alias("side"),
        F.coalesce("actual_revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("amount"),
    )
    both = r.unionByName(f).where(F.col("date").isNotNull())
    agg = both.groupBy("date").agg(
        F.sum(F.when(F.col("side") == "R", F.col("amount"))).alias("m"),
        F.count(F.when(F.col("side") == "R", F.lit(1))).alias("r_rows"),
        F.sum(F.when(F.col("side") == "F", F.col("amount"))).alias("f"),
        F.count(F.when(F.col("side") == "F", F.lit(1))).alias("f_rows"),
    )
    writer = _VersionWriter(spark, root)
    q = (
        agg.writeStream.outputMode("complete").foreachBatch(writer)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    cur = writer.current()
    if cur is None:
        return spark.createDataFrame(
            [], "date date, marketing_revenue decimal(38,2), finance_revenue decimal(38,2), "
                "variance_amount decimal(38,2), variance_category string"
        )
    m = F.coalesce("m", F.lit(0)).cast(MONEY)
    fin = F.coalesce("f", F.lit(0)).cast(MONEY)
    return cur.select(
        "date",
        m.alias("marketing_revenue"),
        fin.alias("finance_revenue"),
        (m - fin).cast(MONEY).alias("variance_amount"),
        F.when(F.col("r_rows") == 0, "FINANCE_ONLY")
        .when(F.col("f_rows") == 0, "MARKETING_ONLY")
        .when(m == fin, "MATCHED")
        .when(m > fin, "OVER_REPORTED")
        .otherwise("UNDER_REPORTED")
        .alias("variance_category"),
    )
