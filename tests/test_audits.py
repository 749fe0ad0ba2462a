"""Touch credits, causes of the revenue gap and audits on other terms, worked out by hand or
checked against the same analyses on tables changed by other means."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import builders as b
from ledgerlens.model import SIGNUP_FUNNEL
from ledgerlens.operators import anomalies, attribution, audits, orders, roas
from ledgerlens.plans import runs
from ledgerlens.sources import canonical_events, load_ledgers, signup_steps
from ledgerlens.sources.versioned import current_run, read_current

D = dt.date


def test_touch_credits_by_hand(spark):
    spend = b.spend(spark, [(D(2024, 1, 1), "Search", 100), (D(2024, 1, 1), "Social", 60), (D(2024, 1, 1), "Video", 10)])
    events = b.events(spark, [
        # u1: Search, Social, Search, converts under Video's day-old tag; a later touch doesn't count.
        (1, "2024-01-01 10:00:00", "u1", "page_view", " search "), (2, "2024-01-01 11:00:00", "u1", "other", "SOCIAL"),
        (3, "2024-01-02", "u1", "checkout", "Search"), (4, "2024-01-02 09:00:00", "u1", "page_view", "Video"), (5, "2024-01-03", "u1", "checkout", "Video"),
        # u2: two events at the time of the checkout; the one with the smaller id counts, the other came after.
        (10, "2024-01-05 08:00:00", "u2", "page_view", "Social"), (11, "2024-01-05 08:00:00", "u2", "checkout", None), (12, "2024-01-05 08:00:00", "u2", "page_view", "Video"),
        # u3 converts without a known channel; u4 never converts.
        (20, "2024-01-05", "u3", "checkout", "Radio"), (21, "2024-01-05", "u4", "page_view", "Video"), (22, "bad", "u4", "checkout", "Video"),
    ])
    got = {r[0]: tuple(r)[1:] for r in attribution.touch_attribution(spend, events).collect()}
    assert {k: tuple(map(float, v[1:4])) for k, v in got.items()} == {"Search": (1, 1, 0.5), "Social": (1, 1, 1.5), "Video": (0, 0, 0), None: (1, 1, 1)}
    assert got["Search"][4:] == (100.0, 100.0, 200.0) and got["Social"][4:] == (60.0, 60.0, 40.0)
    assert got["Video"][4:] == (None, None, None) and got[None][4:] == (0.0, 0.0, 0.0)


def test_touch_credits_with_repeated_spellings_and_few_reads(spark):
    # Two spellings of one channel both match its tag. u2 converts untagged after a touch, u3 without any; a null user counts nowhere.
    spend = b.spend(spark, [(D(2024, 1, 1), "Search", 10), (D(2024, 1, 1), "SEARCH", 10), (None, "Video", 10)])
    rows = [(1, "2024-01-01 10:00:00", "u1", "checkout", "search"), (2, "2024-01-01 10:00:00", "u2", "page_view", "Search"), (3, "2024-01-01 11:00:00", "u2", "checkout", None),
            (4, "2024-01-01 10:00:00", "u3", "checkout", "Video"), (5, "2024-01-01 10:00:00", None, "checkout", "Search")]
    read = spark.sparkContext.accumulator(0)

    def seen(user):
        read.add(1)
        return user

    stored = canonical_events(b.events(spark, rows)).localCheckpoint()
    events = stored.withColumn("user_id", F.udf(seen, "string").asNondeterministic()("user_id"))
    got = {r[0]: tuple(map(float, r[2:5])) for r in attribution.touch_attribution(spend, events).collect()}
    assert got == {"Search": (2, 2, 1), "SEARCH": (2, 2, 1), None: (1, 1, 1)}
    assert 0 < read.value <= 4 * len(rows)
    none = attribution.touch_attribution(spend, stored.limit(0)).collect()
    assert {r[0]: tuple(map(float, r[1:5])) for r in none} == {"Search": (10, 0, 0, 0), "SEARCH": (10, 0, 0, 0)}


def test_each_cause_by_hand(spark):
    day, close = D(2024, 3, 1), D(2024, 3, 10)
    reported = b.reported(spark, [
        (day, "Search", "u", 10, None), (day, "Search", "u", 20, "same"), (day, "Search", "u", 20, "same"), (day, "Search", "u", 5, "same"),
        (day, "Search", "u", 30, "refund"), (day, "Search", "u", 40, "open"), (D(2024, 3, 11), "Search", "u", 50, "late"), (close, "Search", "u", 1, "on the day"),
        (day, "Search", "u", 9, "over"), (day, "Search", "u", 3, "under"), (day, "Search", "u", None, "nothing"),
    ])
    finance = b.finance(spark, [
        (day, "u", 25, "paid", "P-001", "same"), (day, "u", 0, "refunded", "P-001", "refund"), (day, "u", 4, "paid", "P-001", "over"),
        (day, "u", 4, "paid", "P-001", "over"), (day, "u", 7, "paid", "P-001", "under"), (close, "u", 6, "paid", "P-001", "organic"), (day, "u", 2), (day, "u", 0, "paid", "P-001", "nothing"),
    ])
    got = {r[0]: (r[1], r[2], float(r[3]), float(r[4]), float(r[5])) for r in orders.gap_by_cause(reported, finance).collect()}
    assert got == {
        "NO_REFERENCE": (1, 1, 10, 2, 8), "DUPLICATE_CLAIM": (1, 0, 20, 0, 20), "MATCHED": (3, 2, 25, 25, 0), "ZERO_INVOICED": (1, 1, 30, 0, 30),
        "NOT_INVOICED": (2, 0, 41, 0, 41), "AFTER_CLOSE": (1, 0, 50, 0, 50), "OVERSTATED": (1, 2, 9, 8, 1), "UNDERSTATED": (1, 1, 3, 7, -4), "UNCLAIMED": (0, 1, 0, 6, -6),
    }


def test_no_cause_without_rows(spark):
    assert orders.gap_by_cause(b.reported(spark, []), b.finance(spark, [])).collect() == []


def test_signup_funnel_by_hand(spark):
    led = runs.Ledgers(b.spend(spark, [(D(2024, 1, 1), "Search", 90), (D(2024, 1, 1), "Social", 30)]), None, b.reported(spark, []), b.finance(spark, []))
    rows = [("u1", "Click "), ("u1", "click"), ("u2", "click"), ("u2", "signup"), ("u2", "PAID"), ("u3", "paid"), ("u3", "trial_start")]
    steps = spark.createDataFrame([(u, "Search", None, e, "2024-01-01") for u, e in rows] + [("u4", "Search", None, "paid", "24_01_01")],
                                  "user_id string, channel string, campaign_id string, event string, event_date string")
    got = {tuple(r)[:3]: r[3] for r in audits.audit_figures(audits.conversion_audit(signup_steps(steps), led, SIGNUP_FUNNEL)).collect()}
    assert got["funnel", "click", "unique_users"] == 2 and got["funnel", "click", "total_events"] == 3
    assert got["funnel", "signup", "drop_off_rate"] == 50 and got["funnel", "paid", "stage_conversion_rate"] == 200
    assert got["scorecard", "Search", "attributed_conversions"] == 1.5 and got["scorecard", "Search", "cost_per_acquisition"] == 60
    assert got["summary", "all", "total_conversions"] == 2 and got["summary", "all", "overall_cac"] == 60


def test_excluding_an_account_equals_tables_without_it(spark, data_root):
    led = load_ledgers(spark, os.path.join(data_root, "sf0.001"))
    busiest = led.events.where("event_type = 'checkout' AND user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()[0]
    without = replace(led, **{n: getattr(led, n).where(f"user_id IS NULL OR user_id <> '{busiest}'") for n in ("events", "reported", "finance")})
    got = {tuple(r)[:3]: (r[3], r[4]) for r in audits.test_account_exclusion(led, busiest).collect()}
    for side, tables in enumerate((led, without)):
        assert {k: v[side] for k, v in got.items() if v[side] is not None} == {
            tuple(r)[:3]: r[3] for r in audits.headline_figures(tables).collect() if r[3] is not None}
    assert got["kpi", "all", "total_conversions"][0] == got["kpi", "all", "total_conversions"][1] + 1


def test_a_period_review_never_sees_other_days(spark, data_root, scratch):
    led = load_ledgers(spark, os.path.join(data_root, "sf0.001"))
    start, end = "2024-03-01", "2024-03-31"
    inside = lambda df, column: df.where(f"substr({column}, 1, 10) BETWEEN '{start}' AND '{end}'")
    cut = replace(led, spend=inside(led.spend, "date"), events=inside(led.events, "event_time"), reported=inside(led.reported, "report_date"), finance=inside(led.finance, "invoice_date"))
    whole = sorted(runs.period_review(spark, led, f"{scratch}/a", start, end).collect())
    assert whole == sorted(runs.period_review(spark, cut, f"{scratch}/b", "2024-01-01", "2024-12-31").collect())
    assert read_current(spark, f"{scratch}/a", "spend_trend").where(f"spend_date NOT BETWEEN '{start}' AND '{end}'").count() == 0


def test_the_report_delivers_its_frames_or_fails(spark, data_root, scratch):
    led = load_ledgers(spark, os.path.join(data_root, "sf0.001"))
    runs.reconciliation_run(spark, led, scratch)
    frames = {"roas": roas.roas_date_matched(led.spend, led.reported, led.finance), "cac": attribution.cac_date_overlap(led.spend, led.events),
              "anomalies": anomalies.detect_misreporting(led.reported, led.finance, led.spend)}
    for name, frame in frames.items():
        assert sorted(map(str, read_current(spark, scratch, name).collect())) == sorted(map(str, frame.collect()))
    committed = current_run(spark, scratch)
    with pytest.raises(AnalysisException):
        runs.reconciliation_run(spark, replace(led, events=led.events.drop("user_id")), scratch)
    assert current_run(spark, scratch) == committed


def test_each_export_holds_exactly_its_six_tables(spark, data_root, scratch):
    led = load_ledgers(spark, os.path.join(data_root, "sf0.001"))
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in runs.metrics_export(spark, led, scratch).collect()}
        folder = f"{scratch}/run_id={current_run(spark, scratch)}"
        assert sorted(os.listdir(folder)) == sorted(counts) and len(counts) == 6
        for name, n in counts.items():
            assert spark.read.option("header", True).csv(f"{folder}/{name}").count() == n
