"""Headline figures recomputed on other terms, one row per figure."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.model import SIGNUP_FUNNEL, TEST_ACCOUNT, FunnelSpec
from ledgerlens.operators.attribution import cac_spend_weighted
from ledgerlens.operators.funnel import funnel_dropoff
from ledgerlens.operators.scorecard import channel_scorecard, summary_metrics
from ledgerlens.sources import Ledgers

STAGE_METRICS = ("unique_users", "total_events", "pct_from_start", "stage_conversion_rate", "drop_off_rate")


def listed(df: DataFrame, section: str, item: Column, metrics: Iterable[str]) -> DataFrame:
    """``section``, ``item``, ``metric`` and ``value`` for each row and each of its ``metrics``."""
    pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(pairs))


def conversion_audit(steps: DataFrame, led: Ledgers, funnel: FunnelSpec = SIGNUP_FUNNEL) -> dict[str, DataFrame]:
    """The conversion analyses on another feed: ``steps`` in the form of valid events, with their ``funnel``."""
    return {
        "funnel": funnel_dropoff(steps, funnel),
        "scorecard": channel_scorecard(led.spend, steps, led.reported, funnel=funnel),
        "summary": summary_metrics(led.spend, steps, led.reported, led.finance, funnel=funnel),
    }


def audit_figures(results: dict[str, DataFrame]) -> DataFrame:
    """The conversion figures among the results of ``conversion_audit``."""
    return (
        listed(results["funnel"], "funnel", F.col("funnel_stage"), STAGE_METRICS)
        .unionByName(listed(results["scorecard"], "scorecard", F.col("channel"), ("attributed_conversions", "cost_per_acquisition")))
        .unionByName(listed(results["summary"], "summary", F.lit("all"), ("total_conversions", "overall_cac", "conversion_rate")))
    )


def headline_figures(led: Ledgers) -> DataFrame:
    """KPIs, acquisition cost per channel and funnel stages."""
    kpi = summary_metrics(led.spend, led.events, led.reported, led.finance).drop("analysis_date")
    return (
        listed(kpi, "kpi", F.lit("all"), kpi.columns)
        .unionByName(listed(cac_spend_weighted(led.spend, led.events), "cac", F.col("channel"), ("attributed_paid_users", "cac_per_user")))
        .unionByName(listed(funnel_dropoff(led.events), "funnel", F.col("funnel_stage"), STAGE_METRICS))
    )


def test_account_exclusion(led: Ledgers, account: str = TEST_ACCOUNT) -> DataFrame:
    """Headline figures with and without one user's events, claims and invoices.

    Rows without a user stay, as does all spend. A figure that only one of the runs has, such as
    a stage that nobody else reached, is null in the other.
    """
    others = lambda df: df.where(~F.col("user_id").eqNullSafe(F.lit(account)))
    without = replace(led, **{f.name: others(getattr(led, f.name)) for f in fields(led) if f.name in ("events", "reported", "finance")})
    key = ["section", "item", "metric"]
    figures = headline_figures(led).select(*key, F.struct("value").alias("a")).join(
        headline_figures(without).select(*key, F.struct("value").alias("b")), key, "full")
    return figures.select(*key, F.col("a.value").alias("with_account"), F.col("b.value").alias("without_account"))
