"""Physical plans: no Python evaluation, no unbounded cross products, scans pruned and filtered."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from builders import D, events, reported, spend
from ledgerlens.operators import anomalies, attribution, profile
from ledgerlens.plans import jobs
from ledgerlens.sources import first_delivery

NOT_PLANNED = {
    # These run Spark actions (writes, streams) when called, so they are checked elsewhere.
    "ledger_load", "metrics_export", "reconciliation_analysis_run", "dashboard_refresh", "eda_profile_run",
    "misreporting_review", "quality_suite", "stream_funnel_daily", "stream_daily_variance",
}
QUERIES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    and n not in NOT_PLANNED and n not in {"load_ledgers", "read_table", "shared_root"}
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.slice_ledger(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(report_date), IsNotNull(channel)" in plan
    assert "GreaterThanOrEqual(report_date,2024-03-01)" in plan and "EqualTo(channel,Social)" in plan
    dv = _plan(jobs.daily_variance(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<report_date:date,channel:string,reported_revenue:decimal(12,2)>" in dv
    assert "ReadSchema: struct<product_id:string,actual_revenue:decimal(12,2),invoice_date:date>" in dv


def test_first_deliveries_are_found_without_sorting_the_events(spark):
    at = lambda hour: dt.datetime(2024, 7, 1, hour)
    feed = events(spark, [
        (1, "2024-01-01", "u1", "click", "Search", at(2)), (1, "2024-01-01", "u1", "click", "Social", at(1)),
        (1, "2024-01-01", "u1", "click", "Email", None), (2, "2024-01-01", "u1", "click", "Search", None),
        (3, "2024-01-01", "u1", "click", "Search", at(3)), (3, "2024-01-01", "u1", "click", "Search", at(3)),
        (None, "2024-01-01", "u1", "click", "Search", at(1)),
    ])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = first_delivery(feed)
        assert "Sort" not in _plan(first)
        assert sorted((r.event_id, r.channel) for r in first.collect()) == [(1, "Social"), (2, "Search"), (3, "Search"), (3, "Search")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_attribution_pairs_are_built_after_the_last_shuffle(spark):
    feed = events(spark, [(1, "2024-01-01", "u1", "checkout"), (2, "2024-01-02", "u2", "checkout")])
    claims = reported(spark, [(D(2024, 1, 1), "Search", "u1", 5), (D(2024, 1, 1), "Social", "u1", 6), (D(2024, 1, 2), "Search", "u2", 7)])
    pairs = anomalies.duplicate_attribution(feed, claims)
    last = next(line for line in _plan(pairs).splitlines() if "Join" in line)
    assert "BroadcastHashJoin [date#" in last
    assert sorted((r.user_id, r.channel, r.match_count) for r in pairs.collect()) == [("u1", "Search", 2), ("u1", "Social", 2)]


def test_overlap_counts_users_without_a_row_per_user_and_channel(spark):
    day = lambda n: D(2024, 1, n)
    paid = spend(spark, [
        (day(1), "Search", 10), (day(1), "Search", None), (day(1), "Social", 30), (day(2), "Social", 30), (day(2), "Email", 5), (day(3), "Video", 7), (None, "Radio", 9),
    ])
    feed = events(spark, [
        (1, "2024-01-01", "u1", "checkout"), (2, "2024-01-01 10:00:00", "u1", "checkout"), (3, "2024-01-02", "u1", "checkout"), (4, "2024-01-02", "u2", "checkout"),
        (4, "2024-01-02", "u2", "checkout"), (5, "2024-01-01", None, "checkout"), (6, "2024-01-09", "u3", "checkout"), (7, "2024-01-03", "u3", "page_view"),
    ])
    found = attribution.cac_date_overlap(paid, feed)
    assert not re.search(r"keys=\[(channel#\d+, user_id|user_id#\d+, channel)#", _plan(found))
    assert {tuple(r) for r in found.collect()} == {("Search", 10.0, 1), ("Social", 30.0, 2), ("Email", 2.5, 2)}
    assert attribution.cac_date_overlap(paid, feed.limit(0)).collect() == []


def test_text_profile_sorts_no_values(spark):
    feed = events(spark, [(1, "2024-01-01", "u1", "click"), (2, "2024-01-02", "u2", "click")])
    assert "Sort [" not in _plan(profile.describe_categorical(feed))
