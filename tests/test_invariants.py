"""Invariants that tie analyses together, bounds of the approximate ones, and the runs."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reconcile
from ledgerlens.plans import jobs, runs
from ledgerlens.sources import load_ledgers

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, FOLDER)


def test_reconciliation_totals_agree(spark, folder):
    dv = jobs.daily_variance(spark, folder).collect()
    tot = jobs.variance_totals(spark, folder).first()
    assert dv[-1].cumulative_variance == tot.variance
    cats = jobs.variance_by_category(spark, folder).collect()
    assert sum(c.days for c in cats) == len(dv)
    assert sum(c.total_variance for c in cats) == tot.variance
    led = load_ledgers(spark, folder)
    uv = reconcile.user_variance(led.reported, led.finance).agg(F.sum("variance")).first()[0]
    with_user = led.finance.where(F.col("user_id").isNotNull()).agg(F.sum("actual_revenue")).first()[0]
    assert uv == tot.marketing_total - with_user


def test_results_do_not_depend_on_partitioning(spark, folder):
    led = load_ledgers(spark, folder)
    a = reconcile.daily_variance(led.reported, led.finance).collect()
    b = reconcile.daily_variance(led.reported.repartition(13), led.finance.repartition(3, "user_id")).collect()
    assert a == b
    c = sorted(jobs.repeat_conversions(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        d = sorted(jobs.repeat_conversions(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert c == d


def test_approximate_quartiles_within_rank_bound(spark, folder):
    approx = {r.dataset: r for r in jobs.describe_numeric_approx(spark, folder).collect()}
    exact = {r.dataset: r for r in jobs.describe_numeric(spark, folder).collect()}
    for table, col in (("ad_spend", "spend"), ("reported_revenue", "reported_revenue"), ("finance_invoices", "actual_revenue")):
        values = sorted(float(v) for (v,) in duckdb.sql(
            f"SELECT {col} FROM '{folder}/{table}.parquet' WHERE {col} IS NOT NULL").fetchall())
        n = len(values)
        a = approx[table]
        assert a["count"] == exact[table]["count"] == n
        assert a.min <= a.p25 <= a.p50 <= a.p75 <= a.max
        for q, got in ((0.25, a.p25), (0.5, a.p50), (0.75, a.p75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_funnel_within_five_percent(spark, folder):
    approx = {r.funnel_stage: r for r in jobs.funnel_users_approx(spark, folder).collect()}
    exact = {r.funnel_stage: r for r in jobs.funnel_dropoff(spark, folder).collect()}
    assert set(approx) == set(exact)
    for stage, e in exact.items():
        assert abs(approx[stage].approx_users - e.unique_users) <= 0.05 * e.unique_users
        assert approx[stage].total_events == e.total_events


def test_ledger_load_accounts_for_every_row_and_reruns_identically(spark, folder, scratch):
    first = sorted(runs.ledger_load(spark, folder, scratch).collect())
    for r in first:
        assert r.rows_read == r.rows_loaded + r.rows_quarantined + r.rows_dropped
    second = sorted(runs.ledger_load(spark, folder, scratch).collect())
    assert first == second
    loaded = spark.read.parquet(f"{scratch}/_runs").count()
    assert loaded == 2


def test_runs_count_what_the_queries_return(spark, folder, scratch):
    led = load_ledgers(spark, folder)
    counts = {r.table_name: r.row_count for r in runs.metrics_export(spark, led, scratch).collect()}
    assert counts["daily_variance"] == jobs.daily_variance_filled(spark, folder).count()
    assert counts["summary"] == 1
    review = {r.result_name: r.row_count for r in runs.misreporting_review(spark, led, scratch + "/review").collect()}
    assert review["attribution_leakage"] == jobs.attribution_leakage(spark, folder).count()
    report = runs.reconciliation_report(led)
    assert report.summary.first().total_anomalies_detected == report.anomalies.count()


def test_quality_suite_grades_from_the_checks(spark, folder):
    led = load_ledgers(spark, folder)
    from ledgerlens.operators import quality

    q = quality.quality_suite(led)
    verdicts = {r.test_number: r.status for r in q.summary.collect()}
    assert len(verdicts) == 10
    row_counts = {r.status for r in q.checks["check_row_counts"].collect()}
    assert verdicts[1] == ("FAIL" if "FAIL" in row_counts else "PASS")
    nulls = [r.status for r in q.checks["check_nulls"].collect()]
    rank = {"PASS": 0, "WARNING": 1, "REVIEW": 2, "FAIL": 3}
    assert verdicts[9] == max(nulls, key=rank.get)


@pytest.mark.parametrize("run", ["reconciliation_analysis_run", "dashboard_refresh", "eda_profile_run", "misreporting_review"])
def test_run_results_equal_the_standalone_queries(spark, data_root, run):
    folder = os.path.join(data_root, "odd")
    counts = {r.result_name: r.row_count for r in getattr(jobs, run)(spark, folder).collect()}
    for name, n in counts.items():
        assert getattr(jobs, name)(spark, folder).count() == n, name


def test_quality_suite_is_the_same_with_preloaded_events(spark, data_root):
    from ledgerlens.operators import quality

    folder = os.path.join(data_root, "odd")
    direct = sorted(quality.quality_suite(load_ledgers(spark, folder)).summary.collect())
    assert direct == sorted(jobs.quality_suite(spark, folder).collect())
