"""Valid events kept once per source and shared by every run that analyses them.

Parsing and de-duplicating the tag feed is the largest shuffle of any run, and its result
changes only with the feed. So it is written once, partitioned by event date, and found
again under a digest of the feed's files. A filter on ``event_date`` reads only those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import event_time, normalise_type
from ledgerlens.sources.canonical import CANONICAL_TIME, canonical_events
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.sources.versioned import commit, current_run, new_run_id, read_version, shared_root, version_path

EVENT_COLUMNS = ("event_id", CANONICAL_TIME, "user_id", "event_type", "channel", "campaign_id", "event_date")


def source_digest(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: their names, sizes and times, not their contents."""
    files = spark.read.format("binaryFile").load(path)
    mixed = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    row = files.agg(F.count("*").alias("files"), mixed.alias("mixed")).first()
    return f"{row['files']}-{row['mixed']}"


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid events of ``funnel_events``, read from the shared folder; the first call for a feed writes them."""
    root = shared_root(spark, f"events/{source_digest(spark, table_path(data_dir, 'funnel_events'))}")
    run_id = current_run(spark, root)
    if run_id is None:
        run_id = new_run_id()
        events = canonical_events(read_table(spark, data_dir, "funnel_events")).select(*EVENT_COLUMNS)
        # Rebalancing gathers each day into few files but splits a day that is too large for one task.
        events.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(version_path(root, "events", run_id))
        commit(spark, root, run_id, ["events"])
    stored = read_version(spark, root, "events", run_id)
    return stored.withColumn("event_date", F.col("event_date").cast("date")).select(*EVENT_COLUMNS)


def signup_steps(signups: DataFrame) -> DataFrame:
    """Sign-up steps in the form of valid events. They carry no event id, so every row with a real date counts."""
    parsed = signups.withColumn(CANONICAL_TIME, event_time("event_date")).where(F.col(CANONICAL_TIME).isNotNull())
    return parsed.select(
        F.lit(None).cast("bigint").alias("event_id"), CANONICAL_TIME, "user_id", normalise_type("event").alias("event_type"),
        "channel", "campaign_id", F.to_date(CANONICAL_TIME).alias("event_date"),
    )
