"""Channel scorecards, tiers and headline summaries.

Every input here is already reduced to one row per channel, per stage or per table, so
the joins are between tiny frames; global maxima and totals are one-row aggregates
broadcast to the channel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import (
    at_least,
    exact_double,
    money_mean,
    money_text,
    ratio,
    round_double,
    round_ratio,
    unscaled,
)
from ledgerlens.model import CAC_TARGET, MONEY, STANDARD_FUNNEL, FunnelSpec
from ledgerlens.operators.attribution import _attribution, cac_vs_target
from ledgerlens.operators.roas import allocated_measures
from ledgerlens.sources import daily_reported, daily_spend, one_row, spend_rows, stages_by_user


def _zero():
    return F.lit(0).cast(MONEY)


def _band(num, den, bands, otherwise):
    expr = None
    for k, label in bands:
        cond = at_least(num, den, k)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def channel_scorecard(
    spend: DataFrame, events: DataFrame, reported: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    """Per channel spend, reported revenue, ROAS, attributed conversions, CPA, tier and advice.

    Tiers and advice are set on the unrounded reported ROAS.
    """
    a = _attribution(spend, events, by, funnel).groupBy(by).agg(
        F.sum("spend").cast(MONEY).alias("total_spend"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("attributed_conversions").alias("att"),
    )
    r = daily_reported(reported, by).groupBy(by).agg(
        F.sum("revenue").cast(MONEY).alias("rev"), F.count(F.lit(1)).alias("rev_days")
    )
    j = a.join(r, by, "left")
    rev = F.coalesce("rev", _zero())
    return j.select(
        F.col(by),
        "total_spend",
        "active_days",
        money_mean("total_spend", "active_days").alias("avg_daily_spend"),
        rev.alias("marketing_revenue"),
        F.coalesce(money_mean("rev", "rev_days"), _zero()).alias("avg_daily_revenue"),
        round_ratio(rev, "total_spend", 2).alias("roas"),
        round_double("att", 2).alias("attributed_conversions"),
        round_double(F.when(F.col("att") > 0, F.col("total_spend").cast("double") / F.col("att")), 2).alias("cost_per_acquisition"),
        (rev - F.col("total_spend")).cast(MONEY).alias("gross_profit"),
        _band(rev, "total_spend", [(2.5, "TIER_1_STAR"), (1.5, "TIER_2_GOOD"), (1, "TIER_3_BREAK_EVEN")], "TIER_4_UNDERPERFORMING").alias("performance_tier"),
        _band(rev, "total_spend", [(2, "INCREASE_BUDGET"), (1, "MAINTAIN_BUDGET")], "REDUCE_BUDGET").alias("budget_recommendation"),
    ).orderBy(F.desc_nulls_last("roas"), by)


def efficiency_scorecard(
    spend: DataFrame, events: DataFrame, reported: DataFrame, finance: DataFrame, by: str = "channel"
) -> DataFrame:
    """Composite efficiency score from acquisition cost and allocated finance ROAS.

    cac_score = 100 - 100 cac / max cac and roas_score = 100 f / max f; the score is
    their mean to one place. Because allocation by spend share gives every channel the
    same f, roas_score is 100 wherever it is defined.
    """
    cvt = cac_vs_target(spend, events, CAC_TARGET, by)
    alloc = allocated_measures(spend, reported, finance, by).select(
        F.col(by),
        "marketing_revenue",
        F.col("_alloc").alias("_alloc_fr"),
        F.col("_m").alias("marketing_roas"),
        F.col("_f").alias("finance_roas"),
    )
    days = daily_spend(spend, by).groupBy(by).agg(F.count(F.lit(1)).alias("active_days"))
    j = cvt.join(alloc, by, "left").join(days, by, "left")
    maxima = j.agg(F.max("cac").alias("_max_cac"), F.max("finance_roas").alias("_max_f"))
    j = j.crossJoin(one_row(maxima))
    cac_score = F.lit(100.0) - F.lit(100.0) * F.col("cac") / F.col("_max_cac")
    roas_score = F.lit(100.0) * F.col("finance_roas") / F.col("_max_f")
    s = j.select(
        "*",
        F.when(F.col("_max_cac") != 0, cac_score).alias("cac_score"),
        F.when(F.col("_max_f") != 0, roas_score).alias("roas_score"),
    )
    score = round_double((F.col("cac_score") + F.col("roas_score")) / 2, 1)
    s = s.withColumn("efficiency_score", score)
    f, cac, sc = F.col("finance_roas"), F.col("cac"), F.col("efficiency_score")
    return s.select(
        F.col(by),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "total_spend",
        "attributed_conversions",
        "cac",
        "cac_status",
        "marketing_revenue",
        F.col("_alloc_fr").alias("finance_revenue"),
        "marketing_roas",
        "finance_roas",
        (F.col("marketing_roas") - F.col("finance_roas")).alias("roas_gap"),
        "cac_score",
        "roas_score",
        "efficiency_score",
        F.when(sc >= 80, "Tier 1 - Star").when(sc >= 60, "Tier 2 - Good").when(sc >= 40, "Tier 3 - Average")
        .otherwise("Tier 4 - Underperform").alias("performance_tier"),
        F.when((f >= 1.5) & (cac <= 120), "INCREASE").when(f >= 1, "MAINTAIN").otherwise("REDUCE").alias("budget_recommendation"),
    )


def tier_distribution(scorecard: DataFrame) -> DataFrame:
    """Number of channels per efficiency tier."""
    return scorecard.groupBy(F.col("performance_tier").alias("tier")).agg(F.count(F.lit(1)).alias("count")).orderBy("tier")


def scorecard_highlights(scorecard: DataFrame, losses: DataFrame, by: str = "channel") -> DataFrame:
    """One row: best and worst channel by score, mean CAC, overall conversion, worst drop."""
    scored = scorecard.where(F.col("efficiency_score").isNotNull())
    best = scored.agg(
        F.min(F.struct((-F.col("efficiency_score")).alias("neg"), F.col(by))).alias("b"),
        F.min(F.struct(F.col("efficiency_score"), F.col(by))).alias("w"),
    )
    cac = scorecard.agg(F.avg("cac").alias("avg_cac"))
    fun = losses.agg(
        F.max_by("pct_of_top", "stage_order").alias("overall_conversion_pct"),
        F.min(
            F.when(F.col("drop_off_rate").isNotNull(), F.struct((-F.col("drop_off_rate")).alias("neg"), F.col("stage_order"), F.col("stage_label")))
        ).alias("bn"),
    )
    return best.crossJoin(one_row(cac)).crossJoin(one_row(fun)).select(
        F.col(f"b.{by}").alias("best_channel"),
        (-F.col("b.neg")).alias("best_score"),
        F.col(f"w.{by}").alias("worst_channel"),
        F.col("w.efficiency_score").alias("worst_score"),
        "avg_cac",
        "overall_conversion_pct",
        F.col("bn.stage_label").alias("bottleneck_stage"),
        (-F.col("bn.neg")).alias("bottleneck_drop"),
    )


def _headline_totals(
    spend: DataFrame, events: DataFrame, reported: DataFrame, finance: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    s = spend_rows(spend).agg(
        F.coalesce(F.sum(F.coalesce("spend", _zero())), _zero()).cast(MONEY).alias("spend"),
        F.count_distinct("channel").alias("channels"),
    )
    r = reported.agg(
        F.coalesce(F.sum(F.coalesce("reported_revenue", _zero())), _zero()).cast(MONEY).alias("rep"),
        F.count_distinct("report_date").alias("report_days"),
    )
    f = finance.agg(
        F.coalesce(F.sum(F.coalesce("actual_revenue", _zero())), _zero()).cast(MONEY).alias("fin"),
        F.count_distinct("product_id").alias("products"),
    )
    known = stages_by_user(events, converted=funnel.conversion, started=funnel.stages[0]).where(F.col("user_id").isNotNull())
    e = known.agg(F.count("*").alias("users"), F.count_if("converted").alias("converters"), F.count_if("started").alias("top_users"))
    return s.crossJoin(one_row(r)).crossJoin(one_row(f)).crossJoin(one_row(e))


def executive_summary(spend: DataFrame, events: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Eight formatted headline metrics: money, ROAS, converters and conversion rate."""
    t = _headline_totals(spend, events, reported, finance)
    gap = (F.col("rep") - F.col("fin")).cast(MONEY)

    def fmt(x, places):
        return F.when(x.isNotNull(), F.format_string(f"%.{places}f", x))

    def row(order, name, value, context):
        return F.struct(
            F.lit(order).cast("int").alias("sort_order"), F.lit(name).alias("metric_name"),
            value.alias("metric_value"), context.alias("metric_context"),
        )

    rows = F.array(
        row(1, "Total Marketing Spend", money_text("spend"), F.concat(F.col("channels").cast("string"), F.lit(" campaigns"))),
        row(2, "Marketing Reported Revenue", money_text("rep"), F.concat(F.col("report_days").cast("string"), F.lit(" days"))),
        row(3, "Finance Verified Revenue", money_text("fin"), F.concat(F.col("products").cast("string"), F.lit(" products"))),
        row(4, "Revenue Discrepancy", money_text(gap), F.concat(fmt(round_ratio(gap, "fin", 1, factor=100), 1), F.lit("% variance"))),
        row(5, "Marketing ROAS", F.concat(fmt(round_ratio("rep", "spend", 2), 2), F.lit("x")), F.lit("Marketing reported")),
        row(6, "Finance-Adjusted ROAS", F.concat(fmt(round_ratio("fin", "spend", 2), 2), F.lit("x")), F.lit("Actual verified")),
        row(7, "Total Conversions", F.col("converters").cast("string"), F.lit("Unique checkout users")),
        row(8, "Overall Conversion Rate", F.concat(fmt(round_ratio("converters", "top_users", 1, factor=100), 1), F.lit("%")),
            F.lit("Page view to checkout")),
    )
    return t.select(F.inline(rows)).orderBy("sort_order")


def summary_metrics(
    spend: DataFrame, events: DataFrame, reported: DataFrame, finance: DataFrame, as_of: str = "2024-07-01",
    funnel: FunnelSpec = STANDARD_FUNNEL,
) -> DataFrame:
    """One row of numeric KPIs; ``as_of`` stands in for the wall clock."""
    t = _headline_totals(spend, events, reported, finance, funnel)
    var = (F.col("rep") - F.col("fin")).cast(MONEY)
    return t.select(
        F.col("spend").alias("total_marketing_spend"),
        F.col("rep").alias("total_marketing_revenue"),
        F.col("fin").alias("total_finance_revenue"),
        var.alias("revenue_variance"),
        exact_double(unscaled(var) * 100, unscaled("fin")).alias("revenue_variance_pct"),
        ratio("rep", "spend").alias("overall_marketing_roas"),
        ratio("fin", "spend").alias("overall_finance_roas"),
        ratio(var, "spend").alias("roas_gap"),
        F.col("converters").cast("bigint").alias("total_conversions"),
        exact_double(unscaled("spend"), unscaled("converters")).alias("overall_cac"),
        exact_double(F.col("converters").cast("decimal(38,0)") * 100, F.col("users").cast("decimal(38,0)")).alias("conversion_rate"),
        F.lit(as_of).cast("date").alias("analysis_date"),
    )


__all__ = [
    "channel_scorecard",
    "efficiency_scorecard",
    "executive_summary",
    "scorecard_highlights",
    "summary_metrics",
    "tier_distribution",
]
