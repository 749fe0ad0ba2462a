"""Composite runs: end-to-end pipelines that produce several result sets and keep them.

Each run writes its result sets as one committed version under a shared root (see
``sources.versioned``) and returns one row per result set with its row count, counted
from what was written. Writing each result cuts its lineage, so later steps that reuse
a result read it back instead of recomputing it, and an executor lost late in a run
costs only the step it was in.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import ratio
from ledgerlens.model import DATE_COLUMN, LEDGER_TABLES, STANDARD_FUNNEL
from ledgerlens.operators import (
    anomalies,
    attribution,
    closing,
    funnel,
    profile,
    quality,
    reconcile,
    roas,
    scorecard,
)
from ledgerlens.sources import Ledgers, canonical_events, dates, read_table
from ledgerlens.sources.versioned import commit, current_run, new_run_id, read_version, write_version


def _counts(spark: SparkSession, root: str, run_id: str, names: list[str], label: str, fmt: str = "parquet") -> DataFrame:
    """One row per written table: its name and the rows read back from the written version."""
    frames = [
        read_version(spark, root, n, run_id, fmt).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias(label), "row_count"
        )
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _prepared(led: Ledgers) -> Ledgers:
    """The ledgers with valid events in place of the stored ones, for every analysis of the run.

    Checks of stored rows keep using ``led.events``.
    """
    return replace(led, events=led.valid if led.valid is not None else canonical_events(led.events))


def _write_all(results: dict[str, DataFrame], root: str, run_id: str, fmt: str = "parquet",
               parallel: int = 6) -> list[str]:
    """Write independent results as concurrent Spark jobs; any failure fails the run."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_version, df, root, name, run_id, fmt) for name, df in results.items()]
        for f in futures:
            f.result()
    return list(results)


def kept(spark: SparkSession, results: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """The results written as one committed version and read back."""
    run_id = new_run_id()
    commit(spark, out_root, run_id, _write_all(results, out_root, run_id))
    return {name: read_version(spark, out_root, name, run_id) for name in results}


def close_books(spark: SparkSession, reported: DataFrame, finance: DataFrame, out_root: str, anew: bool = False) -> DataFrame:
    """Close every day up to the last report date, and return all closes.

    Keeps ``closes`` and ``open_claims``, the whole reported rows still open with their age. A later
    run goes on from there and uses only what was reported since the last close, unless it starts ``anew``.
    """
    earlier = None if anew else current_run(spark, out_root)
    if earlier is None:
        return kept(spark, {"closes": closing.daily_close(reported, finance), "open_claims": closing.open_claims(reported, finance)}, out_root)["closes"]
    closed = read_version(spark, out_root, "closes", earlier)
    since = reported.where(F.col("report_date") > F.lit(closed.agg(F.max("close_date")).first()[0]))
    if since.isEmpty():
        return closed
    claims = read_version(spark, out_root, "open_claims", earlier).drop("age").unionByName(since)
    results = {"closes": closed.unionByName(closing.daily_close(claims, finance, closed)), "open_claims": closing.open_claims(claims, finance)}
    return kept(spark, results, out_root)["closes"]


# Ledger load --------------------------------------------------------------------------


def parse_temporal(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Split every ledger by its date column, keep both sides, and count each rejected value.

    Writes ``<ledger>`` (good rows with the parsed time and date) and ``rejected_<ledger>``
    (whole rows with the raw value and reason), which together hold every stored row. Dates
    are read as stored, so text in place of a date isn't lost.
    """
    run_id = new_run_id()
    tables = {}
    for name, column in DATE_COLUMN.items():
        split = dates.parse_temporal(read_table(spark, data_dir, name, raw_dates=True), column)
        tables |= {name: split.good, f"rejected_{name}": split.rejected}
    commit(spark, out_root, run_id, _write_all(tables, out_root, run_id))
    frames = [
        read_version(spark, out_root, f"rejected_{name}", run_id)
        .groupBy("raw_value", "reason").agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "reason", "row_count")
        for name, column in DATE_COLUMN.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def ledger_load(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Load the four raw ledgers, quarantine bad dates, drop redelivered events, write them.

    Each ledger is read with its declared schema (a missing column fails the run). The
    canonical ledgers and the quarantine table are written as one committed version;
    the result holds rows read, loaded, quarantined and dropped per ledger, and rows
    read always equal the sum of the other three.
    """
    run_id = new_run_id()
    raw = {t: read_table(spark, data_dir, t, strict=True) for t in LEDGER_TABLES}
    quarantine = []
    for t, df in raw.items():
        split = dates.parse_temporal(df, DATE_COLUMN[t])
        good = canonical_events(df) if t == "funnel_events" else split.good.select(*df.columns)
        write_version(good, out_root, t, run_id)
        quarantine.append(split.rejected.select(F.lit(t).alias("table_name"), "raw_value", "reason", F.to_json("row").alias("record")))
    write_version(reduce(lambda a, b: a.unionByName(b), quarantine), out_root, "quarantine", run_id)
    commit(spark, out_root, run_id, list(LEDGER_TABLES) + ["quarantine"])

    q = read_version(spark, out_root, "quarantine", run_id).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_quarantined")
    )
    frames = []
    for t, df in raw.items():
        read_n = df.agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = read_version(spark, out_root, t, run_id).agg(F.count(F.lit(1)).alias("rows_loaded"))
        frames.append(read_n.crossJoin(loaded).select(F.lit(t).alias("table_name"), "rows_read", "rows_loaded"))
    out = reduce(lambda a, b: a.unionByName(b), frames).join(q, "table_name", "left")
    quarantined = F.coalesce("rows_quarantined", F.lit(0)).cast("bigint")
    return out.select(
        "table_name",
        "rows_read",
        "rows_loaded",
        quarantined.alias("rows_quarantined"),
        (F.col("rows_read") - F.col("rows_loaded") - quarantined).cast("bigint").alias("rows_dropped"),
    )


# Reconciliation report ------------------------------------------------------------------


@dataclass(frozen=True)
class ReconciliationReport:
    """Summary row plus the three frames the report is built from."""

    summary: DataFrame
    roas: DataFrame
    cac: DataFrame
    anomalies: DataFrame


def reconciliation_report(led: Ledgers) -> ReconciliationReport:
    """ROAS by date match, CAC by date overlap, misreporting anomalies and a summary of totals.

    Errors propagate: a failing part fails the report instead of yielding an empty one.
    """
    r = roas.roas_date_matched(led.spend, led.reported, led.finance)
    c = attribution.cac_date_overlap(led.spend, led.events)
    a = anomalies.detect_misreporting(led.reported, led.finance, led.spend)
    s = led.spend.where(F.col("date").isNotNull()).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("total_spend")
    )
    f = led.finance.agg(F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_finance_revenue"))
    n = a.agg(F.count(F.lit(1)).alias("total_anomalies_detected"))
    summary = s.crossJoin(F.broadcast(f)).crossJoin(F.broadcast(n)).select(
        "total_spend",
        "total_finance_revenue",
        ratio("total_finance_revenue", "total_spend").alias("overall_finance_roas"),
        "total_anomalies_detected",
    )
    return ReconciliationReport(summary=summary, roas=r, cac=c, anomalies=a)


def reconciliation_run(spark: SparkSession, led: Ledgers, out_root: str) -> DataFrame:
    """Write the report's three frames and its summary, and return the summary as written.

    Nothing is committed unless all four were written, so a failing part fails the run.
    """
    report = reconciliation_report(_prepared(led))
    return kept(spark, vars(report), out_root)["summary"]


# Metrics export ---------------------------------------------------------------------------


def metric_tables(led: Ledgers, as_of: str = "2024-07-01") -> dict[str, DataFrame]:
    """The metrics notebook's six result tables."""
    return {
        "cac": attribution.cac_vs_target(led.spend, led.events),
        "roas": roas.roas_allocated(led.spend, led.reported, led.finance),
        "daily_variance": reconcile.daily_variance_filled(led.reported, led.finance),
        "funnel": funnel.funnel_losses(led.events),
        "scorecard": scorecard.efficiency_scorecard(led.spend, led.events, led.reported, led.finance),
        "summary": scorecard.summary_metrics(led.spend, led.events, led.reported, led.finance, as_of=as_of),
    }


def metrics_export(spark: SparkSession, led: Ledgers, out_root: str, fmt: str = "csv") -> DataFrame:
    """Write the six metric tables as headed files, then count each back from disk.

    Each run has a folder of its own that holds exactly the six tables, so none of them can mix
    with an older export. ``versioned.current_run`` names the newest complete one.
    """
    run_id = new_run_id()
    names = _write_all(metric_tables(_prepared(led)), out_root, run_id, fmt)
    commit(spark, out_root, run_id, names)
    return _counts(spark, out_root, run_id, names, "table_name", fmt)


# Script-style runs ------------------------------------------------------------------------


ANALYSIS_RESULTS = (
    "cac_spend_weighted", "roas_summary", "daily_variance", "variance_totals", "missing_invoices",
    "missing_invoice_summary", "repeat_conversions", "duplicate_revenue", "duplicate_summary",
    "funnel_dropoff", "funnel_bottleneck", "channel_scorecard", "executive_summary",
)


def reconciliation_analysis_run(spark: SparkSession, led: Ledgers, out_root: str) -> DataFrame:
    """Check the declared constraints, then produce and keep the thirteen analysis results.

    Violations are written beside the results and never stop the run. Results that
    build on an earlier one (totals on the daily variance, the missing-invoice rollup,
    the bottleneck on the drop-off) read the written earlier result back.
    """
    run_id = new_run_id()
    s, e, r, f = led.spend, _prepared(led).events, led.reported, led.finance
    _write_all({
        "constraint_violations": quality.constraint_violations(led.by_table()),
        "cac_spend_weighted": attribution.cac_spend_weighted(s, e),
        "roas_summary": roas.roas_summary(s, r, f),
        "daily_variance": reconcile.daily_variance(r, f),
        "variance_totals": reconcile.variance_totals(r, f),
        "missing_invoices": reconcile.missing_invoices(r, f),
        "repeat_conversions": anomalies.repeat_conversions(e),
        "duplicate_revenue": anomalies.duplicate_revenue(r),
        "duplicate_summary": anomalies.duplicate_summary(e, r),
        "funnel_dropoff": funnel.funnel_dropoff(e),
        "channel_scorecard": scorecard.channel_scorecard(s, e, r),
        "executive_summary": scorecard.executive_summary(s, e, r, f),
    }, out_root, run_id)
    _write_all({
        "missing_invoice_summary": reconcile.missing_invoice_rollup(read_version(spark, out_root, "missing_invoices", run_id)),
        "funnel_bottleneck": funnel.bottleneck_of(read_version(spark, out_root, "funnel_dropoff", run_id)),
    }, out_root, run_id)
    commit(spark, out_root, run_id, ["constraint_violations", *ANALYSIS_RESULTS])
    return _counts(spark, out_root, run_id, list(ANALYSIS_RESULTS), "result_name")


def within(led: Ledgers, date_start: str | None = None, date_end: str | None = None) -> Ledgers:
    """The ledgers' rows dated within an inclusive period; a bound of None leaves that side open.

    Rows without a usable date belong to no period. Of valid events kept by date, only those
    days are read.
    """
    if date_start is None and date_end is None:
        return led
    cut = lambda df, column: reconcile.slice_ledger(df, column, date_start, date_end)
    events = _prepared(led).events
    return replace(
        led, spend=cut(led.spend, "date"), reported=cut(led.reported, "report_date"), finance=cut(led.finance, "invoice_date"),
        events=cut(events, "event_date"), valid=cut(events, "event_date"),
    )


def dashboard_feeds(led: Ledgers, date_start: str | None = None, date_end: str | None = None,
                    channel: str | None = None) -> dict[str, DataFrame]:
    """The dashboard's seven feeds. Dates filter the ledgers before any window; the
    channel filters the feeds after allocation, so shares still use every channel."""
    led = within(led, date_start, date_end)
    s, e, r, f = led.spend, led.events, led.reported, led.finance
    feeds = {
        "spend_trend": attribution.spend_trend(s),
        "roas_allocated": roas.roas_allocated(s, r, f),
        "funnel_losses": funnel.funnel_losses(e),
        "variance_calendar": reconcile.variance_calendar(r, f),
        "cac_trend": attribution.cac_trend(s, e),
        "misreporting_flags": anomalies.misreporting_flags(s, e, r, f),
    }
    feeds["flag_summary"] = anomalies.flag_summary(feeds["misreporting_flags"])
    if channel is not None and channel != "ALL":
        for k in ("spend_trend", "roas_allocated", "cac_trend"):
            feeds[k] = feeds[k].where(F.col("channel") == channel)
    return feeds


DASHBOARD_VIEWS = ("date_spine", "channel_performance")


def dashboard_refresh(spark: SparkSession, led: Ledgers, out_root: str, date_start: str | None = None,
                      date_end: str | None = None, channel: str | None = None) -> DataFrame:
    """Write the seven feeds as a new version and publish two views over written data.

    The views point at the version just written, so a refresh replaces what they show.
    """
    run_id = new_run_id()
    names = _write_all(dashboard_feeds(_prepared(led), date_start, date_end, channel), out_root, run_id)
    write_version(attribution.date_spine(led.spend), out_root, "date_spine", run_id)
    write_version(roas.channel_performance(led.spend, led.reported), out_root, "channel_performance", run_id)
    commit(spark, out_root, run_id, names + list(DASHBOARD_VIEWS))
    for v in DASHBOARD_VIEWS:
        read_version(spark, out_root, v, run_id).createOrReplaceTempView(v)
    return _counts(spark, out_root, run_id, names + list(DASHBOARD_VIEWS), "result_name")


# The column of each result that a period review adds up as its control total.
CONTROL_COLUMNS = {
    "spend_trend": "cumulative_spend", "roas_allocated": "marketing_revenue", "funnel_losses": "unique_users",
    "variance_calendar": "variance_amount", "cac_trend": "attributed_conversions", "misreporting_flags": "priority_order",
    "flag_summary": "flag_count", "summary_metrics": "total_conversions",
}


def period_review(spark: SparkSession, led: Ledgers, out_root: str, date_start: str, date_end: str) -> DataFrame:
    """Write the seven dashboard feeds and the headline KPIs of one period.

    Everything that runs or adds up over days begins anew with the period. Returns the rows and
    a control total of each written result.
    """
    run_id = new_run_id()
    part = within(_prepared(led), date_start, date_end)
    results = dashboard_feeds(part) | {"summary_metrics": scorecard.summary_metrics(part.spend, part.events, part.reported, part.finance)}
    commit(spark, out_root, run_id, _write_all(results, out_root, run_id))
    frames = [
        read_version(spark, out_root, name, run_id).agg(
            F.count("*").alias("row_count"), F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias("control_total"))
        .select(F.lit(name).alias("result_name"), "row_count", "control_total")
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def eda_results(led: Ledgers, valid: Ledgers | None = None) -> dict[str, DataFrame]:
    """The nine profiling results; ``valid`` may carry pre-loaded canonical events."""
    t = led.by_table()
    v = valid or led
    return {
        "table_shapes": profile.table_shapes(t),
        "describe_numeric": profile.describe_numeric(t),
        "describe_categorical": profile.describe_categorical(led.events),
        "missing_values": profile.missing_values(t),
        "spend_share": profile.spend_share(led.spend),
        "event_timeline": funnel.event_timeline(v.events),
        "event_type_counts": funnel.event_type_counts(v.events),
        "daily_variance_filled": reconcile.daily_variance_filled(led.reported, led.finance),
        "dataset_stats": profile.dataset_stats(led.spend, v.events, led.reported, led.finance),
    }


def eda_profile_run(spark: SparkSession, led: Ledgers, out_root: str) -> DataFrame:
    """Produce and keep the nine profiling results; the input tables are only read."""
    run_id = new_run_id()
    names = _write_all(eda_results(led, _prepared(led)), out_root, run_id)
    commit(spark, out_root, run_id, names)
    return _counts(spark, out_root, run_id, names, "result_name")


def review_lists(led: Ledgers) -> dict[str, DataFrame]:
    return {
        "revenue_inflation": anomalies.revenue_inflation(led.reported, led.finance),
        "uninvoiced_days": anomalies.uninvoiced_days(led.reported, led.finance),
        "duplicate_attribution": anomalies.duplicate_attribution(led.events, led.reported),
        "attribution_leakage": anomalies.attribution_leakage(led.events, led.reported, STANDARD_FUNNEL),
        "spend_outliers": anomalies.spend_outliers(led.spend),
    }


def misreporting_review(spark: SparkSession, led: Ledgers, out_root: str) -> DataFrame:
    """Produce and keep the five anomaly lists, each with its own severity."""
    run_id = new_run_id()
    names = _write_all(review_lists(_prepared(led)), out_root, run_id)
    commit(spark, out_root, run_id, names)
    return _counts(spark, out_root, run_id, names, "result_name")


def quality_run(spark: SparkSession, led: Ledgers, out_root: str) -> DataFrame:
    """Run the validation suite, keep every check's detail rows beside it, return the verdicts.

    The verdicts are graded from the detail rows as written, so no check runs twice.
    """
    run_id = new_run_id()
    checks = quality.run_checks(led, valid_events=_prepared(led).events)
    names = _write_all(checks, out_root, run_id)
    written = {n: read_version(spark, out_root, n, run_id) for n in names}
    write_version(quality.grade(written), out_root, "quality_suite", run_id)
    commit(spark, out_root, run_id, names + ["quality_suite"])
    return read_version(spark, out_root, "quality_suite", run_id).orderBy("test_number")
