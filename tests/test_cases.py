"""Hand-worked cases at the boundaries of each rule. All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import D, events, finance, reported, spend
from ledgerlens.functions import event_time, round_ratio
from ledgerlens.operators import anomalies, attribution, funnel, profile, quality, reconcile, roas, scorecard


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [("1.005", "1"), ("-1.005", "1"), ("2", "3"), ("1", "8"), ("-1", "8"), ("5", "0")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in rows], "n decimal(12,3), d decimal(12,2)")
    # The numerator carries three places here, so state the ratio over cents explicitly.
    got = df.select(round_ratio(F.col("n") * 1000, F.col("d") * 1000, 2).alias("r")).collect()
    assert [r.r for r in got] == [1.01, -1.01, 0.67, 0.13, -0.13, None]
    pct = spark.createDataFrame([(Decimal("1"), Decimal("8"))], "n decimal(12,2), d decimal(12,2)")
    assert pct.select(round_ratio("n", "d", 1, factor=100).alias("p")).first().p == 12.5


def test_event_time_accepts_only_real_dates_in_two_shapes(spark):
    values = ["2024-01-15 06:49:00", "2024-01-15", "2024-02-30 10:00:00", "24_01_15", "2024/01/15 06:49",
              "", "n/a", None, "2024-1-5", "2024-01-15T06:49:00", "2024-01-15 24:00:00", "2024-02-29"]
    got = spark.createDataFrame([(v,) for v in values], "s string").select(event_time("s").alias("t")).collect()
    assert [r.t for r in got] == [
        dt.datetime(2024, 1, 15, 6, 49), dt.datetime(2024, 1, 15), None, None, None,
        None, None, None, None, None, None, dt.datetime(2024, 2, 29),
    ]


def test_refund_only_day_is_an_invoice_day_but_uninvoiced(spark):
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", 100), (D(2024, 1, 3), "Search", "u2", 50)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 0, "refunded")])
    dv = {x.date: x for x in reconcile.daily_variance(r, f).collect()}
    assert dv[D(2024, 1, 2)].variance_category == "OVER_REPORTED"
    assert dv[D(2024, 1, 2)].variance_pct is None
    assert dv[D(2024, 1, 3)].variance_category == "MARKETING_ONLY"
    filled = {x.date: x for x in reconcile.daily_variance_filled(r, f).collect()}
    assert filled[D(2024, 1, 2)].category == "Marketing Only"
    assert filled[D(2024, 1, 2)].variance_pct == 100.0
    missing = [x.date for x in reconcile.missing_invoices(r, f).collect()]
    assert missing == [D(2024, 1, 3)]
    assert sorted(x.date for x in anomalies.uninvoiced_days(r, f).collect()) == [D(2024, 1, 2), D(2024, 1, 3)]


@pytest.mark.parametrize("rep,fin,sev", [("120.00", "100.00", None), ("120.01", "100.00", "High"),
                                         ("150.00", "100.00", "High"), ("150.01", "100.00", "Critical")])
def test_inflation_boundaries(spark, rep, fin, sev):
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", rep)])
    f = finance(spark, [(D(2024, 1, 2), "u1", fin)])
    got = anomalies.revenue_inflation(r, f).collect()
    assert [x.severity for x in got] == ([] if sev is None else [sev])


def test_large_variance_aggregates_each_side_first(spark):
    # Three reported rows and two invoices with equal totals: no flag.
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", 100), (D(2024, 1, 2), "Social", "u2", 100),
                         (D(2024, 1, 2), "Search", "u3", 100)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 150), (D(2024, 1, 2), "u2", 150)])
    assert anomalies.large_variance_days(r, f).count() == 0


@pytest.mark.parametrize("amount,sev", [("1000.00", "LOW"), ("1000.01", "MEDIUM"), ("2000.00", "MEDIUM"), ("2000.01", "HIGH")])
def test_missing_invoice_severity_boundaries(spark, amount, sev):
    r = reported(spark, [(D(2024, 1, 5), "Search", "u1", amount)])
    f = finance(spark, [(D(2024, 1, 2), "u9", 10)])
    assert [x.severity for x in reconcile.missing_invoices(r, f).collect()] == [sev]


def test_variance_calendar_bands(spark):
    r = reported(spark, [(D(2024, 1, d), "Search", "u", m) for d, m in [(1, 120), (2, "120.01"), (3, 80), (4, "79.99"), (5, 100)]])
    f = finance(spark, [(D(2024, 1, d), "u", 100) for d in range(1, 6)])
    got = {x.day: x.variance_category for x in reconcile.variance_calendar(r, f).collect()}
    assert got == {1: "Over 0-20%", 2: "Over >20%", 3: "Under 0-20%", 4: "Under >20%", 5: "Matched"}


@pytest.mark.parametrize("rev,status", [("99.99", "Losing"), ("100.00", "Break-even"), ("199.99", "Break-even"), ("200.00", "Profitable")])
def test_roas_status_boundaries(spark, rev, status):
    s = spend(spark, [(D(2024, 1, 2), "Search", 100)])
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", rev)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 50)])
    rows = {x.channel: x for x in roas.roas_summary(s, r, f).collect()}
    assert rows["Search"].roas_status == status


def test_roas_tier_and_rounding(spark):
    s = spend(spark, [(D(2024, 1, 2), "Search", 1000), (D(2024, 1, 2), "Social", 1000), (D(2024, 1, 2), "Video", 0)])
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", "1996.00"), (D(2024, 1, 2), "Social", "u2", 2500)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 1000)])
    rows = {x.channel: x for x in roas.roas_allocated(s, r, f).collect()}
    assert rows["Search"].marketing_roas == 2.0 and rows["Search"].performance_tier == "Good"
    assert rows["Social"].performance_tier == "Excellent"
    assert rows["Video"].marketing_roas is None and rows["Video"].performance_tier == "Underperforming"
    assert rows["Search"].finance_roas == rows["Social"].finance_roas == 0.5
    total = sum(x.finance_revenue_allocated for x in rows.values())
    assert total == Decimal("1000.00")


def test_user_matched_roas_conserves_invoices(spark):
    s = spend(spark, [(D(2024, 1, 2), "Search", 100), (D(2024, 1, 2), "Social", 100)])
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", 30), (D(2024, 1, 2), "Social", "u1", 10),
                         (D(2024, 1, 2), "Social", "u2", 0), (D(2024, 1, 2), "Search", "u2", 0)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 80), (D(2024, 1, 2), "u2", 10), (D(2024, 1, 2), None, 5),
                        (D(2024, 1, 2), "u3", 7)])
    rows = {x.channel: x for x in roas.roas_user_matched(s, r, f).collect()}
    assert rows["Search"].actual_revenue == pytest.approx(60 + 5)
    assert rows["Social"].actual_revenue == pytest.approx(20 + 5)
    assert rows[None].actual_revenue == pytest.approx(12)
    assert sum(x.actual_revenue for x in rows.values()) == pytest.approx(102)


def test_user_variance_main_channel_and_null_users(spark):
    r = reported(spark, [(D(2024, 1, 2), "Social", "u1", 50), (D(2024, 1, 2), "Search", "u1", 50),
                         (D(2024, 1, 3), "Video", "u1", 10)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 60), (D(2024, 1, 2), None, 99), (D(2024, 1, 2), "u7", 5)])
    rows = {x.user_id: x for x in reconcile.user_variance(r, f).collect()}
    assert rows["u1"].channel == "Search"  # tie on 50 goes to the smaller name
    assert rows["u1"].variance == Decimal("50.00") and rows["u1"].reported_rows == 3
    assert rows["u7"].channel is None and rows["u7"].variance == Decimal("-5.00")
    assert None not in rows


def _cac_case(spark, spend_amount):
    s = spend(spark, [(D(2024, 1, 2), "Search", spend_amount), (D(2024, 1, 3), "Email", 10)])
    e = events(spark, [(1, "2024-01-02 10:00:00", "u1", "checkout"), (2, "2024-01-02 11:00:00", "u2", "CHECKOUT "),
                       (3, "2024-01-02 12:00:00", "u1", "checkout")])
    return s, e


@pytest.mark.parametrize("amount,weighted,target,trend", [
    (200, "GOOD", "Excellent", "Below Target"),
    (300, "ACCEPTABLE", "Acceptable", "Near Target"),
    (400, "ACCEPTABLE", "High", "Above Target"),
    ("400.02", "HIGH", "High", "Above Target"),
])
def test_cac_bands(spark, amount, weighted, target, trend):
    s, e = _cac_case(spark, amount)
    w = {x.channel: x for x in attribution.cac_spend_weighted(s, e).collect()}
    t = {x.channel: x for x in attribution.cac_vs_target(s, e).collect()}
    tr = {(x.date, x.channel): x for x in attribution.cac_trend(s, e).collect()}
    assert w["Search"].cac_status == weighted and w["Email"].cac_status == "NO_DATA"
    assert w["Email"].cac_per_user is None
    assert t["Search"].cac_status == target and t["Email"].cac_status == "High"
    assert tr[(D(2024, 1, 2), "Search")].cac_status == trend
    assert tr[(D(2024, 1, 3), "Email")].cac_status == "No Conversions"


def test_attribution_adds_up_and_overlap_counts_fully(spark):
    s = spend(spark, [(D(2024, 1, 2), "Search", 30), (D(2024, 1, 2), "Social", 10), (D(2024, 1, 3), "Social", 0)])
    e = events(spark, [(1, "2024-01-02 10:00:00", "u1", "checkout"), (2, "2024-01-02", "u2", "checkout"),
                       (3, "2024-01-04 10:00:00", "u3", "checkout"), (4, "2024-01-03 09:00:00", "u1", "checkout")])
    a = attribution.attribute_conversions(s, e).collect()
    day2 = [x for x in a if x.date == D(2024, 1, 2)]
    assert sum(x.attributed_conversions for x in day2) == pytest.approx(2)
    day3 = [x for x in a if x.date == D(2024, 1, 3)]
    assert day3[0].spend_share is None and day3[0].attributed_conversions == 0.0
    ov = {x.channel: x.customers for x in attribution.cac_date_overlap(s, e).collect()}
    assert ov == {"Search": 2, "Social": 2}


def test_cac_direct_matches_tags_ignoring_case_and_blanks(spark):
    s = spend(spark, [(D(2024, 1, 2), "Search", 100), (D(2024, 1, 2), "Video", 50)])
    e = events(spark, [(1, "2024-01-02 10:00:00", "u1", "checkout", " search"), (2, "2024-01-02 10:00:00", "u2", "checkout", "SEARCH"),
                       (3, "2024-01-02 10:00:00", "u3", "checkout", None), (4, "2024-01-02 10:00:00", "u4", "page_view", "Video")])
    rows = {x.channel: x for x in attribution.cac_direct(s, e).collect()}
    assert rows["Search"].customers == 2 and rows["Search"].cac == 50.0
    assert rows["Video"].customers == 0 and rows["Video"].cac is None


def test_funnel_missing_stage_inversion_and_ties(spark):
    e = events(spark, [
        (1, "2024-01-02 10:00:00", "u1", "page_view"), (2, "2024-01-02 10:00:00", "u2", "page_view"),
        (3, "2024-01-02 10:00:00", "u3", "page_view"), (4, "2024-01-02 10:00:00", "u4", "page_view"),
        (5, "2024-01-02 10:00:00", "u1", "checkout"), (6, "2024-01-02 10:00:00", "u2", "checkout"),
        (7, "2024-01-02 10:00:00", "u1", "purchase"), (8, "2024-01-02 10:00:00", "u9", "wishlist_add"),
        (9, "2024-01-02 10:00:00", None, "page_view"),
    ])
    d = {x.funnel_stage: x for x in funnel.funnel_dropoff(e).collect()}
    assert set(d) == {"page_view", "checkout", "purchase"}
    assert d["page_view"].stage_conversion_rate == 100.0 and d["page_view"].drop_off_rate == 0.0
    assert d["checkout"].drop_off_rate == 50.0 and d["purchase"].drop_off_rate == 50.0
    assert d["page_view"].total_events == 5 and d["page_view"].unique_users == 4
    assert sorted(x.problem_stage for x in funnel.funnel_bottleneck(e).collect()) == ["checkout", "purchase"]
    losses = {x.stage_code: x for x in funnel.funnel_losses(e).collect()}
    assert losses["checkout"].is_bottleneck == "Yes" and losses["checkout"].users_lost == 2
    inverted = events(spark, [(1, "2024-01-02", "u1", "page_view"), (2, "2024-01-02", "u1", "add_to_cart"),
                              (3, "2024-01-02", "u2", "add_to_cart")])
    shape = {x.funnel_stage: x.status for x in quality.check_funnel_shape(inverted).collect()}
    assert shape == {"page_view": "PASS", "add_to_cart": "FAIL"}


def test_repeat_conversions_numbering_and_redeliveries(spark):
    late = dt.datetime(2024, 7, 2)
    e = events(spark, [
        (10, "2024-01-02 10:00:00", "u1", "checkout"), (11, "2024-01-02 10:00:00", "u1", "checkout"),
        (9, "2024-01-02 12:30:00", "u1", "checkout"), (12, "2024-01-05", "u1", "checkout"),
        (12, "2024-01-05", "u1", "checkout", "Search", late),  # a redelivered copy
        (13, "2024-01-02 10:00:00", "u2", "checkout"), (14, "junk", "u2", "checkout"),
    ])
    rows = [(x.event_id, x.checkout_number, x.total_checkouts, x.attribution_status)
            for x in anomalies.repeat_conversions(e).collect()]
    assert rows == [(10, 1, 4, "FIRST_CONVERSION"), (11, 2, 4, "POTENTIAL_DUPLICATE"),
                    (9, 3, 4, "POTENTIAL_DUPLICATE"), (12, 4, 4, "POTENTIAL_DUPLICATE")]
    s = anomalies.duplicate_summary(e, reported(spark, [(D(2024, 1, 2), "Search", "u1", 1)])).first()
    assert s.users_with_multiple_checkouts == 1 and s.duplicate_marketing_entries == 0
    paid = {x.metric: (x["count"], x.status) for x in quality.check_paid_users(e).collect()}
    assert paid["Users with single checkout"] == (1, "PASS")
    assert paid["Users with multiple checkouts"] == (1, "REVIEW")


def test_spend_outliers_need_two_rows(spark):
    one = spend(spark, [(D(2024, 1, 2), "Search", 100)])
    assert anomalies.spend_outliers(one).count() == 0
    many = spend(spark, [(D(2024, 1, d), "Search", 100) for d in range(1, 10)] + [(D(2024, 1, 10), "Search", 1000)])
    assert [x.date for x in anomalies.spend_outliers(many).collect()] == [D(2024, 1, 10)]


def test_constraint_and_null_checks_on_dirty_rows(spark):
    s = spend(spark, [(D(2024, 1, 2), "Search", 10, "X" * 51), (D(2024, 1, 2), "Search", -5, "X" * 51),
                      (None, "", None, None)])
    e = events(spark, [(1, "2024-01-02", "u1", "page_view"), (1, "2024-01-02", "u1", "page_view")])
    r = reported(spark, [(D(2024, 1, 2), "Search", "u1", None)])
    f = finance(spark, [(D(2024, 1, 2), "u1", 1)])
    tables = {"ad_spend": s, "funnel_events": e, "reported_revenue": r, "finance_invoices": f}
    cv = {(x.table_name, x.rule, x.column_name): x.violations for x in quality.constraint_violations(tables).collect()}
    assert cv[("ad_spend", "unique_key", "date,campaign_id")] == 1
    assert cv[("ad_spend", "max_length_50", "campaign_id")] == 2
    assert cv[("ad_spend", "not_null", "date")] == 1
    assert cv[("funnel_events", "unique_key", "event_id")] == 1
    nulls = {(x.table_name, x.column_name): (x.null_count, x.status) for x in quality.check_nulls(tables).collect()}
    assert nulls[("ad_spend", "channel")] == (1, "FAIL")
    assert nulls[("reported_revenue", "reported_revenue")] == (1, "FAIL")
    spend_check = {x.channel: x.status for x in quality.check_channel_spend(s).collect()}
    assert spend_check == {"Search": "FAIL"}
    mv = {(x.dataset, x.column_name) for x in profile.missing_values(tables).collect()}
    assert ("ad_spend", "date") in mv and ("finance_invoices", "user_id") not in mv


def test_empty_inputs_keep_their_schema(spark):
    s = spend(spark, [])
    r = reported(spark, [])
    f = finance(spark, [])
    e = events(spark, [])
    for df in (reconcile.daily_variance(r, f), reconcile.variance_totals(r, f), anomalies.spend_outliers(s),
               funnel.funnel_dropoff(e), roas.roas_summary(s, r, f), attribution.date_spine(s)):
        df.collect()
    t = reconcile.variance_totals(r, f).first()
    assert t.direction == "Matched" and t.pct_of_finance is None


def test_executive_summary_leaves_ratios_without_a_divisor_null(spark):
    ledgers = spend(spark, []), events(spark, []), reported(spark, []), finance(spark, [])
    rows = {r["metric_name"]: r for r in scorecard.executive_summary(*ledgers).collect()}
    assert rows["Marketing ROAS"]["metric_value"] is None and rows["Revenue Discrepancy"]["metric_context"] is None


def test_describe_gives_columns_without_values_a_row(spark):
    feed = events(spark, [(1, None, None, "checkout"), (2, None, None, "checkout")])
    text = {r["column_name"]: (r["count"], r["unique"], r["top"]) for r in profile.describe_categorical(feed).collect()}
    assert text["user_id"] == (0, 0, None) and text["event_type"] == (2, 1, "checkout")
    tables = {"ad_spend": spend(spark, [(D(2024, 1, 1), "Search", v) for v in (1, 2, 3, 10)]),
              "reported_revenue": reported(spark, []), "finance_invoices": finance(spark, [])}
    rows = {r["dataset"]: r for r in profile.describe_numeric(tables).collect()}
    assert (rows["ad_spend"]["p25"], rows["ad_spend"]["p50"], rows["ad_spend"]["p75"]) == (1.75, 2.5, 4.75)
    assert rows["reported_revenue"]["count"] == 0 and rows["finance_invoices"]["mean"] is None


def test_ingestion_lag_counts_events_without_a_time_apart(spark):
    landed = dt.datetime(2024, 1, 5, 12)
    feed = events(spark, [(1, "2024-01-05", "u1", "checkout", "Search", landed), (2, "2024-01-05 09:00:00", "u1", "checkout", "Search", landed),
                          (3, "2024-01-05 11:30:00", "u1", "checkout", "Search", landed), (4, "2024-01-06", "u1", "checkout", "Search", landed)])
    rows = [(r["events"], r["date_only"], r["late_1h"], r["max_lag_hours"]) for r in profile.ingestion_lag(feed).collect()]
    assert rows == [(3, 1, 1, 3.0), (1, 1, 0, None)]
