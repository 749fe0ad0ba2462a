"""Return on ad spend (ROAS): reported revenue over spend, and finance-verified variants.

Finance invoices carry no channel, so a finance ROAS needs a rule that carries invoices
to channels. Three are offered, each with its known bias:

* ``roas_allocated`` spreads total invoiced revenue by share of spend, which gives every
  channel the same finance ROAS;
* ``roas_date_matched`` credits a channel with all invoices of each date on which it
  reported revenue, which counts a shared day's invoices once per channel;
* ``roas_user_matched`` carries each user's invoices to the channels that reported the
  user, in proportion to the reported amounts; it conserves total invoiced revenue and
  is the measure that tells channels apart.

All rollups are per channel after aggregating: channels are few, users are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    at_least,
    exact_double,
    ratio,
    round_fraction,
    round_ratio,
    unscaled,
)
from ledgerlens.functions.numeric import round_unscaled
from ledgerlens.model import MONEY
from ledgerlens.sources import daily_finance, daily_reported, daily_spend, one_row, spend_rows


def _zero():
    return F.lit(0).cast(MONEY)


def _spend_by(spend: DataFrame, by: str) -> DataFrame:
    return spend_rows(spend).groupBy(by).agg(
        F.sum(F.coalesce("spend", _zero())).cast(MONEY).alias("total_spend")
    )


def _reported_by(reported: DataFrame, by: str) -> DataFrame:
    return reported.groupBy(by).agg(
        F.sum(F.coalesce("reported_revenue", _zero())).cast(MONEY).alias("marketing_revenue")
    )


def _finance_total(finance: DataFrame) -> DataFrame:
    return finance.agg(
        F.coalesce(F.sum(F.coalesce("actual_revenue", _zero())), _zero()).cast(MONEY).alias("finance_total")
    )


def _band(num, den, bands: list[tuple[float, str]], otherwise: str) -> F.Column:
    expr = None
    for k, label in bands:
        cond = at_least(num, den, k)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def roas_summary(spend: DataFrame, reported: DataFrame, finance: DataFrame, by: str = "channel") -> DataFrame:
    """Reported ROAS per channel with a status, plus two aggregate rows.

    'ALL_CAMPAIGNS' sums the channels that have spend; 'FINANCE_ACTUAL' sets total
    invoiced revenue against total spend.
    """
    per = _spend_by(spend, by).join(_reported_by(reported, by), by, "left").select(
        F.col(by), "total_spend", F.coalesce("marketing_revenue", _zero()).alias("marketing_revenue")
    )
    rows = per.select(
        F.lit("BY_CAMPAIGN").alias("analysis_level"),
        F.col(by).alias("channel"),
        "total_spend",
        "marketing_revenue",
        round_ratio("marketing_revenue", "total_spend", 2).alias("marketing_roas"),
        _band("marketing_revenue", "total_spend", [(2, "Profitable"), (1, "Break-even")], "Losing").alias("roas_status"),
    )
    totals = per.agg(
        F.coalesce(F.sum("total_spend"), _zero()).cast(MONEY).alias("s"),
        F.coalesce(F.sum("marketing_revenue"), _zero()).cast(MONEY).alias("m"),
    ).crossJoin(one_row(_finance_total(finance)))
    agg_all = totals.select(
        F.lit("AGGREGATE").alias("analysis_level"),
        F.lit("ALL_CAMPAIGNS").alias("channel"),
        F.col("s").alias("total_spend"),
        F.col("m").alias("marketing_revenue"),
        round_ratio("m", "s", 2).alias("marketing_roas"),
        F.lit("Marketing Reported").alias("roas_status"),
    )
    agg_fin = totals.select(
        F.lit("AGGREGATE").alias("analysis_level"),
        F.lit("FINANCE_ACTUAL").alias("channel"),
        F.col("s").alias("total_spend"),
        F.col("finance_total").alias("marketing_revenue"),
        round_ratio("finance_total", "s", 2).alias("marketing_roas"),
        F.lit("Finance Verified").alias("roas_status"),
    )
    return rows.unionByName(agg_all).unionByName(agg_fin)


def allocated_measures(spend: DataFrame, reported: DataFrame, finance: DataFrame, by: str = "channel") -> DataFrame:
    """Allocated ROAS per channel: published columns plus unrounded ``_m``, ``_f`` and ``_alloc``.

    Total invoiced revenue is spread by share of spend.

    All roundings are exact: with S, T, F and M the channel spend, total spend, total
    finance and channel reported revenue in cents, the allocation is F*S/T, the finance
    ROAS F/T, the gap (M*T - F*S) / (S*T) and its percent 100 (M*T - F*S) / (F*S).
    """
    per = _spend_by(spend, by).join(_reported_by(reported, by), by, "left")
    totals = per.agg(F.coalesce(F.sum("total_spend"), _zero()).cast(MONEY).alias("T")).crossJoin(
        one_row(_finance_total(finance))
    )
    j = per.crossJoin(one_row(totals))
    S, T, Fc = unscaled("total_spend"), unscaled("T"), unscaled("finance_total")
    M = unscaled(F.coalesce("marketing_revenue", _zero()))
    alloc_cents = F.when(T != 0, round_unscaled(Fc * S, T))
    s_ok = S != 0
    m = ratio(F.coalesce("marketing_revenue", _zero()), "total_spend")
    f = F.when(s_ok, exact_double(Fc, T))
    gap_num = M * T - Fc * S
    return j.select(
        F.col(by),
        F.col("total_spend").alias("spend"),
        F.coalesce("marketing_revenue", _zero()).alias("marketing_revenue"),
        exact_double(S, T).alias("spend_share"),
        (alloc_cents / F.lit(100)).cast(MONEY).alias("finance_revenue_allocated"),
        round_fraction(M, S, 2).alias("marketing_roas"),
        F.when(s_ok, round_fraction(Fc, T, 2)).alias("finance_roas"),
        round_fraction(gap_num, S * T, 2).alias("roas_gap"),
        F.when(s_ok & (T != 0), round_fraction(gap_num * 100, Fc * S, 1)).alias("roas_gap_pct"),
        (F.coalesce("marketing_revenue", _zero()) - F.col("total_spend")).cast(MONEY).alias("marketing_profit"),
        (F.when(T != 0, round_unscaled(Fc * S - S * T, T)) / F.lit(100)).cast(MONEY).alias("finance_profit"),
        _band(
            F.coalesce("marketing_revenue", _zero()), "total_spend",
            [(2.5, "Excellent"), (1.5, "Good"), (1, "Break-even")], "Underperforming",
        ).alias("performance_tier"),
        m.alias("_m"),
        f.alias("_f"),
        F.when(T != 0, exact_double(Fc * S, T * 100)).alias("_alloc"),
    )


def roas_allocated(spend: DataFrame, reported: DataFrame, finance: DataFrame, by: str = "channel") -> DataFrame:
    """Reported against finance ROAS per channel, total invoiced revenue spread by share of spend."""
    return allocated_measures(spend, reported, finance, by).drop("_m", "_f", "_alloc")


def roas_date_matched(spend: DataFrame, reported: DataFrame, finance: DataFrame, by: str = "channel") -> DataFrame:
    """Reported and finance ROAS where a channel gets all invoices of each date it reported on.

    The join is between (channel, date) pairs and per-day invoice sums: both are bounded
    by days x channels, whatever the size of the ledgers.
    """
    s = _spend_by(spend, by)
    r = _reported_by(reported, by)
    days = reported.where(F.col("report_date").isNotNull()).select(by, F.col("report_date").alias("date")).distinct()
    fd = daily_finance(finance).select("date", F.col("revenue").alias("fin"))
    fin = days.join(fd, "date").groupBy(by).agg(F.sum("fin").cast(MONEY).alias("finance_revenue"))
    j = s.join(r, by, "full").join(fin, by, "left")
    return j.select(
        F.col(by),
        ratio("marketing_revenue", "total_spend").alias("marketing_roas"),
        ratio("finance_revenue", "total_spend").alias("finance_roas"),
    )


def user_matched_allocation(reported: DataFrame, finance: DataFrame, by: str = "channel") -> DataFrame:
    """Invoiced revenue carried to channels through the user, one row per channel.

    A user's invoices are split across the user's reported channels in proportion to
    the reported amounts, evenly when those add to zero; invoices of unknown users go to
    a NULL channel. The per-user window runs over the (user, channel) aggregate, so
    even the most active user is a handful of rows.
    """
    rc = (
        reported.where(F.col("user_id").isNotNull())
        .groupBy("user_id", by)
        .agg(F.sum(F.coalesce("reported_revenue", _zero())).cast(MONEY).alias("amt"))
    )
    wu = Window.partitionBy("user_id")
    rc = rc.select(
        "user_id", F.col(by), "amt",
        F.sum("amt").over(wu).alias("user_total"),
        F.count(F.lit(1)).over(wu).alias("user_channels"),
    )
    fu = (
        finance.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum(F.coalesce("actual_revenue", _zero())).cast(MONEY).alias("act"))
    )
    share = F.when(F.col("user_total") != 0, ratio("amt", "user_total")).otherwise(
        F.lit(1.0) / F.col("user_channels")
    )
    matched = rc.join(fu, "user_id").groupBy(by).agg(
        F.sum(F.col("act").cast("double") * share).alias("actual_revenue")
    )
    orphans_known = fu.join(rc.select("user_id").distinct(), "user_id", "left_anti").agg(
        F.sum("act").alias("a"), F.count(F.lit(1)).alias("n")
    )
    orphans_null = finance.where(F.col("user_id").isNull()).agg(
        F.sum(F.coalesce("actual_revenue", _zero())).alias("a"), F.count(F.lit(1)).alias("n")
    )
    orphans = orphans_known.unionByName(orphans_null).agg(
        F.sum("a").cast("double").alias("actual_revenue"), F.sum("n").alias("n")
    ).where(F.col("n") > 0).select(F.lit(None).cast("string").alias(by), "actual_revenue")
    return matched.unionByName(orphans)


def roas_user_matched(spend: DataFrame, reported: DataFrame, finance: DataFrame, by: str = "channel") -> DataFrame:
    """Reported and user-matched invoiced revenue per channel, and both ROAS."""
    s = _spend_by(spend, by)
    r = _reported_by(reported, by)
    a = user_matched_allocation(reported, finance, by).withColumnRenamed(by, "_alloc_key")
    chans = s.join(r, by, "full")
    j = chans.join(a, F.col(by).eqNullSafe(F.col("_alloc_key")), "full").select(
        F.coalesce(F.col(by), F.col("_alloc_key")).alias(by), "total_spend", "marketing_revenue", "actual_revenue"
    )
    spend_v = F.coalesce("total_spend", _zero())
    rep = F.coalesce("marketing_revenue", _zero())
    act = F.coalesce("actual_revenue", F.lit(0.0))
    return j.select(
        F.col(by),
        spend_v.alias("spend"),
        rep.alias("reported_revenue"),
        act.alias("actual_revenue"),
        (rep.cast("double") - act).alias("variance"),
        ratio(rep, spend_v).alias("marketing_roas"),
        F.when(spend_v != 0, act / spend_v.cast("double")).alias("finance_roas"),
    )


def channel_performance(spend: DataFrame, reported: DataFrame, by: str = "channel") -> DataFrame:
    """Reported ROAS counting revenue only on (date, channel) pairs that have spend."""
    sd = daily_spend(spend, by)
    rd = daily_reported(reported, by).select("date", by, "revenue")
    j = sd.join(rd, ["date", by], "left").groupBy(by).agg(
        F.sum("spend").cast(MONEY).alias("total_spend"),
        F.coalesce(F.sum("revenue"), _zero()).cast(MONEY).alias("marketing_revenue"),
    )
    return j.select(
        F.col(by),
        "total_spend",
        "marketing_revenue",
        round_ratio("marketing_revenue", "total_spend", 2).alias("roas"),
        _band("marketing_revenue", "total_spend", [(2, "Profitable"), (1, "Break-even")], "Underperforming").alias("status"),
    )


def budget_reallocation(
    spend: DataFrame, reported: DataFrame, finance: DataFrame, plan: DataFrame, by: str = "channel"
) -> DataFrame:
    """Projected finance revenue under a planned spend change, at user-matched finance ROAS.

    One row per channel of the user-matched rollup or of the plan, and a TOTAL row that
    keeps channels the plan cuts.
    """
    um = roas_user_matched(spend, reported, finance, by).where(F.col(by).isNotNull())
    p = plan.select(F.col("channel").alias(by), "spend_delta")
    j = um.join(p, by, "full")
    spend_v = F.coalesce("spend", _zero())
    new_spend = (spend_v + F.coalesce("spend_delta", _zero())).cast(MONEY)
    projected = new_spend.cast("double") * F.col("finance_roas")
    rows = j.select(
        F.col(by).alias("channel"),
        spend_v.alias("spend"),
        new_spend.alias("new_spend"),
        "finance_roas",
        projected.alias("projected_revenue"),
        (projected - F.coalesce("actual_revenue", F.lit(0.0))).alias("uplift"),
    )
    total = rows.agg(
        F.lit("TOTAL").alias("channel"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("new_spend").cast(MONEY).alias("new_spend"),
        F.lit(None).cast("double").alias("finance_roas"),
        F.sum("projected_revenue").alias("projected_revenue"),
        F.sum("uplift").alias("uplift"),
    )
    return rows.unionByName(total)
