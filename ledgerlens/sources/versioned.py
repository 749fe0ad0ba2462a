"""Versioned result tables in a shared folder.

A run writes its tables into a new folder, ``<root>/run_id=<id>/<name>``, and, once every
table is written, a one-row commit marker under ``<root>/_runs/run_id=<id>``. Readers
take the newest committed run, so a rerun replaces what readers see, a failed run
(no marker) never becomes visible, and nothing is ever deleted or appended to: each
run id is written once. Expiring old versions is left to the operator.

The root lives in the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession, name: str) -> str:
    """``<spark.checkpoint.dir>/ledgerlens/<name>``, from the session's configuration."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; results need a shared folder")
    return f"{base.rstrip('/')}/ledgerlens/{name}"


def new_run_id() -> str:
    """A run id that sorts by start time: UTC milliseconds, then a random suffix."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{int(time.time() * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, name: str, run_id: str) -> str:
    return f"{root}/run_id={run_id}/{name}"


def write_version(df: DataFrame, root: str, name: str, run_id: str, fmt: str = "parquet") -> str:
    """Write ``df`` as version ``run_id`` of table ``name``; fails rather than overwrite."""
    path = version_path(root, name, run_id)
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.format(fmt).save(path)
    return path


def read_version(spark: SparkSession, root: str, name: str, run_id: str, fmt: str = "parquet") -> DataFrame:
    path = version_path(root, name, run_id)
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.format(fmt).load(path)


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    """Mark run ``run_id`` complete, listing the tables it wrote."""
    marker = spark.range(1).select(
        F.lit(run_id).alias("run"), F.lit(",".join(tables)).alias("tables"), F.current_timestamp().alias("committed_at")
    )
    marker.write.mode("errorifexists").parquet(f"{root}/_runs/run_id={run_id}")


def current_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run id under ``root``, or None."""
    try:
        runs = spark.read.parquet(f"{root}/_runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = runs.agg(F.max("run").alias("r")).first()
    return row["r"] if row else None


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Table ``name`` as written by the newest committed run."""
    run = current_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return read_version(spark, root, name, run, fmt)
