"""End-to-end jobs: each reads the stored tables under ``data_dir`` and returns one result.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is collected.
The jobs only wire tables to operators, so the operators stay usable on any DataFrames
with the same columns (a slice of a period, a streaming micro-batch, a test fixture).
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import streaming
from ledgerlens.operators import anomalies, attribution, audits, closing, funnel, journeys, orders, profile, quality, reconcile, roas, scorecard
from ledgerlens.plans import runs
from ledgerlens.sources import Ledgers, load_ledgers, read_table, signup_steps, stored_events
from ledgerlens.sources.versioned import shared_root


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _with_stored_events(spark: SparkSession, data_dir: str) -> Ledgers:
    """The ledgers and, beside them, their valid events as kept in the shared folder."""
    return replace(load_ledgers(spark, data_dir), valid=stored_events(spark, data_dir))


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    """The shared folder for results of job ``name`` over ``data_dir``, so that sources never mix."""
    return shared_root(spark, f"{name}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


# Reconciliation ---------------------------------------------------------------------


def daily_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.daily_variance(r, f)


def daily_variance_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.daily_variance_filled(r, f)


def variance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.variance_by_category(r, f)


def variance_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.variance_calendar(r, f)


def variance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.variance_totals(r, f)


def revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return reconcile.revenue_gap(s, r, f)


def missing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.missing_invoices(r, f)


def missing_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.missing_invoice_summary(r, f)


def user_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.user_variance(r, f)


def top_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.top_discrepancies(r, f, n=10)


def match_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return reconcile.match_settled(r, f, key="txn_id", status="paid")


def daily_ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return reconcile.daily_ledger_rollup(s, r, f)


def slice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported revenue of March 2024 credited to Social, any campaign."""
    (r,) = _tables(spark, data_dir, "reported_revenue")
    return reconcile.slice_ledger(
        r, "report_date", "2024-03-01", "2024-03-31", channel="Social", campaign_id="ALL"
    )


# Spend, attribution and acquisition cost -------------------------------------------


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return attribution.spend_trend(s)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return attribution.date_spine(s)


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r = _tables(spark, data_dir, "ad_spend", "reported_revenue")
    return attribution.channel_activity(s, r)


def attribute_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _tables(spark, data_dir, "ad_spend", "funnel_events")
    return attribution.attribute_conversions(s, e)


def cac_spend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _tables(spark, data_dir, "ad_spend", "funnel_events")
    return attribution.cac_spend_weighted(s, e)


def cac_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _tables(spark, data_dir, "ad_spend", "funnel_events")
    return attribution.cac_vs_target(s, e, target=100)


def cac_date_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _tables(spark, data_dir, "ad_spend", "funnel_events")
    return attribution.cac_date_overlap(s, e)


def cac_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _tables(spark, data_dir, "ad_spend", "funnel_events")
    return attribution.cac_direct(s, e)


def cac_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e = _tables(spark, data_dir, "ad_spend", "funnel_events")
    return attribution.cac_trend(s, e)


# Anomalies ----------------------------------------------------------------------------


def revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return anomalies.revenue_inflation(r, f)


def uninvoiced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return anomalies.uninvoiced_days(r, f)


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return anomalies.spend_outliers(s, k=2)


def detect_misreporting(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f, s = _tables(spark, data_dir, "reported_revenue", "finance_invoices", "ad_spend")
    return anomalies.detect_misreporting(r, f, s)


def repeat_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return anomalies.repeat_conversions(e)


def duplicate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    (r,) = _tables(spark, data_dir, "reported_revenue")
    return anomalies.duplicate_revenue(r)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    e, r = _tables(spark, data_dir, "funnel_events", "reported_revenue")
    return anomalies.duplicate_summary(e, r)


def duplicate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    e, r = _tables(spark, data_dir, "funnel_events", "reported_revenue")
    return anomalies.duplicate_attribution(e, r)


def attribution_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    e, r = _tables(spark, data_dir, "funnel_events", "reported_revenue")
    return anomalies.attribution_leakage(e, r)


def large_variance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return anomalies.large_variance_days(r, f)


def duplicate_conversion_users(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return anomalies.duplicate_conversion_users(e)


def revenue_without_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    r, s = _tables(spark, data_dir, "reported_revenue", "ad_spend")
    return anomalies.revenue_without_spend(r, s)


def misreporting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledgers(spark, data_dir)
    return anomalies.misreporting_flags(led.spend, led.events, led.reported, led.finance)


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.flag_summary(misreporting_flags(spark, data_dir))


def user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return anomalies.user_anomalies(r, f)


# Return on ad spend -------------------------------------------------------------------


def roas_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return roas.roas_summary(s, r, f)


def roas_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return roas.roas_allocated(s, r, f)


def roas_date_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return roas.roas_date_matched(s, r, f)


def roas_user_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return roas.roas_user_matched(s, r, f)


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r = _tables(spark, data_dir, "ad_spend", "reported_revenue")
    return roas.channel_performance(s, r)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f, p = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices", "budget_plan")
    return roas.budget_reallocation(s, r, f, p)


# Funnel ---------------------------------------------------------------------------------


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return funnel.funnel_dropoff(e)


def funnel_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return funnel.funnel_losses(e)


def funnel_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return funnel.funnel_bottleneck(e)


def funnel_by_channel_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    e, s = _tables(spark, data_dir, "funnel_events", "ad_spend")
    return funnel.funnel_by_channel(e, s, mode="tagged")


def funnel_by_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    e, s = _tables(spark, data_dir, "funnel_events", "ad_spend")
    return funnel.funnel_by_channel(e, s, mode="date_overlap")


def funnel_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return funnel.funnel_users_approx(e)


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return funnel.event_timeline(e)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return funnel.event_type_counts(e)


# Profiling ------------------------------------------------------------------------------


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shapes(load_ledgers(spark, data_dir).by_table())


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(load_ledgers(spark, data_dir).by_table())


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(load_ledgers(spark, data_dir).by_table(), approximate=True)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return profile.describe_categorical(e)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_values(load_ledgers(spark, data_dir).by_table())


def spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return profile.spend_share(s)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledgers(spark, data_dir)
    return profile.dataset_stats(led.spend, led.events, led.reported, led.finance)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(load_ledgers(spark, data_dir).by_table())


# Scorecards and summaries ---------------------------------------------------------------


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    s, e, r = _tables(spark, data_dir, "ad_spend", "funnel_events", "reported_revenue")
    return scorecard.channel_scorecard(s, e, r)


def efficiency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledgers(spark, data_dir)
    return scorecard.efficiency_scorecard(led.spend, led.events, led.reported, led.finance)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.tier_distribution(efficiency_scorecard(spark, data_dir))


def scorecard_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    led = replace(load_ledgers(spark, data_dir), events=stored_events(spark, data_dir))
    card = scorecard.efficiency_scorecard(led.spend, led.events, led.reported, led.finance)
    return scorecard.scorecard_highlights(card, funnel.funnel_losses(led.events))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledgers(spark, data_dir)
    return scorecard.executive_summary(led.spend, led.events, led.reported, led.finance)


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledgers(spark, data_dir)
    return scorecard.summary_metrics(led.spend, led.events, led.reported, led.finance, as_of="2024-07-01")


# Data quality ---------------------------------------------------------------------------


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_row_counts(load_ledgers(spark, data_dir).by_table())


def check_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_date_ranges(load_ledgers(spark, data_dir).by_table())


def check_high_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return quality.check_high_activity(e)


def check_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return quality.check_duplicate_events(e)


def check_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return quality.check_channel_spend(s)


def check_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return quality.check_total_spend(s)


def check_paid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return quality.check_paid_users(e)


def check_variance_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return quality.check_variance_tolerance(r, f)


def check_invoice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return quality.check_invoice_coverage(r, f)


def check_funnel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return quality.check_funnel_shape(e)


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(load_ledgers(spark, data_dir).by_table())


def check_channel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r = _tables(spark, data_dir, "ad_spend", "reported_revenue")
    return quality.check_channel_consistency(s, r)


def check_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    s, r, f = _tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices")
    return quality.check_date_coverage(s, r, f)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten verdicts; every check's detail rows are kept beside them in the shared folder."""
    return runs.quality_run(spark, _with_stored_events(spark, data_dir), _root(spark, "quality_suite", data_dir))


# Composite runs: results are kept as a committed version in the shared checkpoint folder.


def ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.ledger_load(spark, data_dir, _root(spark, "ledgers", data_dir))


def parse_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.parse_temporal(spark, data_dir, _root(spark, "dated_ledgers", data_dir))


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.reconciliation_run(spark, _with_stored_events(spark, data_dir), _root(spark, "reconciliation_report", data_dir))


def metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.metrics_export(spark, _with_stored_events(spark, data_dir), _root(spark, "metrics_export", data_dir))


def reconciliation_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    led = _with_stored_events(spark, data_dir)
    return runs.reconciliation_analysis_run(spark, led, _root(spark, "reconciliation_analysis", data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.dashboard_refresh(spark, _with_stored_events(spark, data_dir), _root(spark, "dashboard", data_dir))


def quarterly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second quarter of 2024."""
    root = _root(spark, "period_review", data_dir)
    return runs.period_review(spark, _with_stored_events(spark, data_dir), root, "2024-04-01", "2024-06-30")


def eda_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.eda_profile_run(spark, _with_stored_events(spark, data_dir), _root(spark, "eda_profile", data_dir))


def misreporting_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.misreporting_review(spark, _with_stored_events(spark, data_dir), _root(spark, "misreporting_review", data_dir))


def signup_funnel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion figures of the subscription funnel; the full results are kept beside them."""
    (signups,) = _tables(spark, data_dir, "signup_events")
    results = audits.conversion_audit(signup_steps(signups), load_ledgers(spark, data_dir))
    return audits.audit_figures(runs.kept(spark, results, _root(spark, "signup_funnel", data_dir)))


# Audits that combine or repeat analyses ----------------------------------------------------


def test_account_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.test_account_exclusion(replace(load_ledgers(spark, data_dir), events=stored_events(spark, data_dir)))


def touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return attribution.touch_attribution(s, stored_events(spark, data_dir))


def gap_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return orders.gap_by_cause(r, f)


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    e, s = _tables(spark, data_dir, "funnel_events", "ad_spend")
    return journeys.site_visits(e, s)


def channel_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return journeys.channel_removal(s, stored_events(spark, data_dir))


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes every day anew, since stored ledgers may have changed; ``runs.close_books`` can also go on from the last close."""
    r, f = _tables(spark, data_dir, "reported_revenue", "finance_invoices")
    return runs.close_books(spark, r, f, _root(spark, "daily_close", data_dir), anew=True)


def campaign_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table as stored; a rerun replaces it."""
    ledger = closing.campaign_ledger(*_tables(spark, data_dir, "ad_spend", "reported_revenue", "finance_invoices"))
    return runs.kept(spark, {"campaign_ledger": ledger}, _root(spark, "campaign_ledger", data_dir))["campaign_ledger"]


def currency_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return quality.currency_consistency(s)


# Streams: state and results live under the shared checkpoint folder, one per source folder.


def stream_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.funnel_daily(spark, data_dir, _root(spark, "streams/funnel_daily", data_dir))


def stream_daily_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.daily_variance(spark, data_dir, _root(spark, "streams/daily_variance", data_dir))


# Added checks of the feeds --------------------------------------------------------------


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    (e,) = _tables(spark, data_dir, "funnel_events")
    return profile.ingestion_lag(e)


def restated_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = _tables(spark, data_dir, "ad_spend")
    return quality.restated_spend(s)


def funnel_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    e, s = _tables(spark, data_dir, "funnel_events", "ad_spend")
    return funnel.funnel_by_campaign(e, s)
