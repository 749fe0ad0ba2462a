"""Reconciliation of reported (marketing) revenue against invoiced (finance) revenue.

Day-level analyses aggregate each ledger to one row per date before the two sides are
joined, so the join and any whole-period window run over days, never over raw rows.
User-level analyses aggregate each side to one row per user first, so a user with many
rows on one side never multiplies the other side's amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    day_of_week,
    iso_week,
    month_name,
    name_list,
    round_ratio,
)
from ledgerlens.model import MONEY
from ledgerlens.sources import daily_reported, one_row

def _zero():
    return F.lit(0).cast(MONEY)


def daily_comparison(reported: DataFrame, finance: DataFrame, names: bool = True) -> DataFrame:
    """One row per date with a reported or an invoice row.

    Columns: date, marketing_revenue and finance_revenue (0 for a missing side),
    has_reported and has_invoice (row presence), and with ``names`` the day's sorted
    distinct reported channels and invoiced products. Reported rows count in full,
    repeats included, NULL as 0; invoices count whatever their payment status.
    """
    r_aggs = [F.sum(F.coalesce("reported_revenue", _zero())).cast(MONEY).alias("marketing_revenue")]
    f_aggs = [F.sum(F.coalesce("actual_revenue", _zero())).cast(MONEY).alias("finance_revenue")]
    if names:
        r_aggs.append(name_list("channel").alias("channels"))
        f_aggs.append(name_list("product_id").alias("products"))
    r = (
        reported.where(F.col("report_date").isNotNull())
        .groupBy(F.col("report_date").alias("date"))
        .agg(*r_aggs)
        .withColumn("has_reported", F.lit(True))
    )
    f = (
        finance.where(F.col("invoice_date").isNotNull())
        .groupBy(F.col("invoice_date").alias("date"))
        .agg(*f_aggs)
        .withColumn("has_invoice", F.lit(True))
    )
    j = r.join(f, "date", "full")
    cols = [
        "date",
        F.coalesce("marketing_revenue", _zero()).alias("marketing_revenue"),
        F.coalesce("finance_revenue", _zero()).alias("finance_revenue"),
        F.coalesce("has_reported", F.lit(False)).alias("has_reported"),
        F.coalesce("has_invoice", F.lit(False)).alias("has_invoice"),
    ]
    if names:
        cols += ["channels", "products"]
    return j.select(*cols)


def _running(col: str) -> F.Column:
    # Whole-period running total over day aggregates: one row per date, so a single
    # ordered partition holds at most a few thousand rows.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(w).cast(MONEY)


def daily_variance(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Reported minus invoiced revenue per day, its running total, percent and category.

    The category goes by row presence: FINANCE_ONLY, MARKETING_ONLY, then MATCHED,
    OVER_REPORTED or UNDER_REPORTED by value. The percent is over finance revenue,
    two places, NULL when finance is 0.
    """
    d = daily_comparison(reported, finance)
    var = (F.col("marketing_revenue") - F.col("finance_revenue")).cast(MONEY)
    return (
        d.withColumn("variance_amount", var)
        .select(
            "date",
            "marketing_revenue",
            "finance_revenue",
            "variance_amount",
            _running("variance_amount").alias("cumulative_variance"),
            round_ratio("variance_amount", "finance_revenue", 2, factor=100).alias("variance_pct"),
            F.when(~F.col("has_reported"), "FINANCE_ONLY")
            .when(~F.col("has_invoice"), "MARKETING_ONLY")
            .when(F.col("variance_amount") == 0, "MATCHED")
            .when(F.col("variance_amount") > 0, "OVER_REPORTED")
            .otherwise("UNDER_REPORTED")
            .alias("variance_category"),
            F.col("channels").alias("campaigns_active"),
            F.col("products").alias("products_sold"),
        )
        .orderBy("date")
    )


def daily_variance_filled(reported: DataFrame, finance: DataFrame, on_zero: float = 100.0) -> DataFrame:
    """Daily variance where a zero amount counts as an absent side.

    The percent is one place over finance when finance is positive, else ``on_zero``
    when marketing is positive, else 0. So a day whose only invoices are refunds is
    'Marketing Only'.
    """
    d = daily_comparison(reported, finance, names=False)
    m, f = F.col("marketing_revenue"), F.col("finance_revenue")
    return (
        d.withColumn("variance", (m - f).cast(MONEY))
        .select(
            "date",
            "marketing_revenue",
            "finance_revenue",
            "variance",
            F.when(f > 0, round_ratio("variance", "finance_revenue", 1, factor=100))
            .when(m > 0, F.lit(float(on_zero)))
            .otherwise(F.lit(0.0))
            .alias("variance_pct"),
            _running("variance").alias("cumulative_variance"),
            F.when((m == 0) & (f > 0), "Finance Only")
            .when((f == 0) & (m > 0), "Marketing Only")
            .when(F.col("variance") > 0, "Over-reported")
            .when(F.col("variance") < 0, "Under-reported")
            .otherwise("Matched")
            .alias("category"),
        )
        .orderBy("date")
    )


def variance_by_category(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Days and revenue totals per ``daily_variance_filled`` category."""
    d = daily_variance_filled(reported, finance)
    return (
        d.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("variance").cast(MONEY).alias("total_variance"),
            F.sum("marketing_revenue").cast(MONEY).alias("marketing_revenue"),
            F.sum("finance_revenue").cast(MONEY).alias("finance_revenue"),
        )
        .orderBy("category")
    )


def variance_calendar(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Daily variance on a calendar with banded categories, for a heat map.

    Bands after row presence: Matched, 'Over >20%' (marketing above 1.2 x finance),
    'Over 0-20%', 'Under >20%' (below 0.8 x finance), else 'Under 0-20%'.
    """
    d = daily_comparison(reported, finance)
    m, f = F.col("marketing_revenue"), F.col("finance_revenue")
    var = (m - f).cast(MONEY)
    return d.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        month_name("date").alias("month_name"),
        F.dayofmonth("date").alias("day"),
        day_of_week("date").alias("day_of_week"),
        iso_week("date").alias("week_number"),
        "marketing_revenue",
        "finance_revenue",
        var.alias("variance_amount"),
        F.when(f != 0, round_ratio(var, f, 1, factor=100))
        .when(m > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
        .alias("variance_pct"),
        F.when(~F.col("has_reported"), "Finance Only")
        .when(~F.col("has_invoice"), "Marketing Only")
        .when(m == f, "Matched")
        .when(m > F.lit(1.2).cast("decimal(2,1)") * f, "Over >20%")
        .when(m > f, "Over 0-20%")
        .when(m < F.lit(0.8).cast("decimal(2,1)") * f, "Under >20%")
        .otherwise("Under 0-20%")
        .alias("variance_category"),
        F.col("channels").alias("campaigns"),
        F.col("products").alias("products"),
    ).orderBy("date")


def _totals(reported: DataFrame, finance: DataFrame) -> DataFrame:
    r = reported.agg(F.sum(F.coalesce("reported_revenue", _zero())).cast(MONEY).alias("marketing_total"))
    f = finance.agg(F.sum(F.coalesce("actual_revenue", _zero())).cast(MONEY).alias("finance_total"))
    return r.crossJoin(one_row(f)).select(
        F.coalesce("marketing_total", _zero()).alias("marketing_total"),
        F.coalesce("finance_total", _zero()).alias("finance_total"),
    )


def variance_totals(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Whole-period totals, their gap as a percent of finance (2 places) and its direction."""
    t = _totals(reported, finance)
    var = (F.col("marketing_total") - F.col("finance_total")).cast(MONEY)
    return t.select(
        "marketing_total",
        "finance_total",
        var.alias("variance"),
        round_ratio(var, "finance_total", 2, factor=100).alias("pct_of_finance"),
        F.when(var > 0, "Over-reported").when(var < 0, "Under-reported").otherwise("Matched").alias("direction"),
    )


def revenue_gap(spend: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Control totals and the gap as a percent of reported revenue (1 place).

    Spend counts every stored row, undated ones included: this is a control total of
    the table, not of the analysable period.
    """
    s = spend.agg(F.sum(F.coalesce("spend", _zero())).cast(MONEY).alias("spend"))
    t = _totals(reported, finance)
    return one_row(s).crossJoin(t).select(
        F.coalesce("spend", _zero()).alias("spend"),
        F.col("marketing_total").alias("reported"),
        F.col("finance_total").alias("actual"),
        round_ratio(
            F.col("marketing_total") - F.col("finance_total"), "marketing_total", 1, factor=100
        ).alias("gap_pct"),
    )


def missing_invoices(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Reported daily channel revenue on dates that have no invoice at all.

    An invoice date is any date with an invoice row, whatever its status or amount, so
    a day of refunds is covered. Severity: above 2000 HIGH, above 1000 MEDIUM, else LOW.
    """
    rd = daily_reported(reported)
    inv_dates = finance.select(F.col("invoice_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    amt = F.col("revenue")
    return (
        rd.join(inv_dates, "date", "left_anti")
        .select(
            "date",
            "channel",
            amt.alias("unverified_revenue"),
            F.lit("MISSING_FINANCE_RECORD").alias("issue_type"),
            F.format_string("%s revenue reported on %s with no invoice that day", F.col("channel"), F.col("date").cast("string")).alias("description"),
            F.when(amt > 2000, "HIGH").when(amt > 1000, "MEDIUM").otherwise("LOW").alias("severity"),
        )
        .orderBy("date", F.desc("unverified_revenue"), "channel")
    )


def missing_invoice_summary(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """One-row rollup of ``missing_invoices``: count, amount and the channels affected."""
    return missing_invoice_rollup(missing_invoices(reported, finance))


def missing_invoice_rollup(missing: DataFrame) -> DataFrame:
    """Roll up a ``missing_invoices`` result: count, amount and sorted channel list."""
    return missing.agg(
        F.count(F.lit(1)).alias("missing_invoice_count"),
        F.coalesce(F.sum("unverified_revenue"), _zero()).cast(MONEY).alias("total_unverified_revenue"),
        name_list("channel").alias("affected_campaigns"),
    )


def user_variance(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Reported against invoiced revenue per user, with the user's main reported channel.

    Each side is reduced to one row per user before the full outer join on user_id, so
    the join is one-to-one and a hot user is one row on each side. The main channel is
    the one with the largest reported sum, ties to the smallest name.
    """
    per_channel = (
        reported.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "channel")
        .agg(
            F.sum(F.coalesce("reported_revenue", _zero())).cast(MONEY).alias("amt"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    r = per_channel.groupBy("user_id").agg(
        F.sum("amt").cast(MONEY).alias("reported_revenue"),
        F.sum("n").alias("reported_rows"),
        F.min(F.struct(-F.col("amt"), F.col("channel"))).getField("channel").alias("channel"),
    )
    f = (
        finance.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum(F.coalesce("actual_revenue", _zero())).cast(MONEY).alias("actual_revenue"),
            F.count(F.lit(1)).alias("invoice_rows"),
        )
    )
    j = r.join(f, "user_id", "full")
    rep = F.coalesce("reported_revenue", _zero())
    act = F.coalesce("actual_revenue", _zero())
    return j.select(
        "user_id",
        "channel",
        rep.alias("reported_revenue"),
        act.alias("actual_revenue"),
        (rep - act).cast(MONEY).alias("variance"),
        F.coalesce("reported_rows", F.lit(0)).cast("bigint").alias("reported_rows"),
        F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
    )


def top_discrepancies(reported: DataFrame, finance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users whose reported revenue most exceeds their invoiced revenue (a top-k report)."""
    return (
        user_variance(reported, finance)
        .where(F.col("variance") > 0)
        .orderBy(F.desc("variance"), "user_id")
        .limit(n)
        .select("user_id", "channel", "reported_revenue", "actual_revenue", "variance")
    )


def match_settled(
    reported: DataFrame,
    finance: DataFrame,
    key: str = "txn_id",
    status: str = "paid",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Attach settled invoice amounts to reported rows through a shared transaction key.

    Settled invoices are those whose payment_status equals ``status``. Every pair of a
    reported row and a settled invoice with the same non-NULL key is returned; with
    ``keep_unmatched`` reported rows without a match stay with a NULL amount.
    """
    settled = finance.where((F.col("payment_status") == status) & F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), "actual_revenue"
    )
    how = "left" if keep_unmatched else "inner"
    left = reported if keep_unmatched else reported.where(F.col(key).isNotNull())
    j = left.join(settled, left[key] == settled["_k"], how)
    return j.select(*[left[c] for c in reported.columns], "actual_revenue")


def daily_ledger_rollup(spend: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Each ledger summed per date and key: spend and reported by channel, invoices by product."""

    def roll(df, name, date_col, key_col, amt_col):
        return (
            df.where(F.col(date_col).isNotNull())
            .groupBy(F.col(date_col).alias("date"), F.col(key_col).alias("key"))
            .agg(
                F.sum(F.coalesce(amt_col, _zero())).cast(MONEY).alias("amount"),
                F.count(F.lit(1)).alias("row_count"),
            )
            .select(F.lit(name).alias("ledger"), "date", "key", "amount", "row_count")
        )

    return (
        roll(spend, "spend", "date", "channel", "spend")
        .unionByName(roll(reported, "reported", "report_date", "channel", "reported_revenue"))
        .unionByName(roll(finance, "finance", "invoice_date", "product_id", "actual_revenue"))
    )


def slice_ledger(
    df: DataFrame,
    date_col: str,
    start: str | None = None,
    end: str | None = None,
    **equals: str | None,
) -> DataFrame:
    """Filter a ledger by an inclusive date range and exact dimension values.

    A bound of None leaves that side open; a dimension value of 'ALL' or None turns
    its filter off. A NULL in a filtered column never passes. The predicates are plain
    comparisons, so they reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    for col, value in equals.items():
        if value is None or value == "ALL":
            continue
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(col).isin(list(value))
        else:
            cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)

