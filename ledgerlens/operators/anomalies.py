"""Misreporting detectors: inflated days, uninvoiced days, outlier spend, duplicates,
attribution leakage, and the combined flag feed.

Day-level detectors run over the daily comparison of ``reconcile``. User-level detectors
aggregate per user first. Where events must be numbered within a user, the numbering
is split by hour so that one very active account (a test account can produce a large
share of all events) never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import ratio
from ledgerlens.model import MONEY, SEVERITY_PRIORITY, STANDARD_FUNNEL, FunnelSpec
from ledgerlens.operators.reconcile import daily_comparison, missing_invoices, user_variance
from ledgerlens.sources import (
    daily_reported,
    daily_spend,
    one_row,
    sized_broadcast,
    spend_rows,
    valid_events,
)


def _dec(v) -> F.Column:
    return F.lit(str(v)).cast("decimal(20,4)")


def revenue_inflation(
    reported: DataFrame, finance: DataFrame, threshold: float = 0.2, critical: float = 0.5,
    include_zero_finance: bool = False,
) -> DataFrame:
    """Days on which reported revenue exceeds invoiced revenue by more than ``threshold``.

    Only days with positive finance qualify, unless ``include_zero_finance``, which
    also lists days with reported but no invoiced revenue (variance NULL, Critical).
    """
    d = daily_comparison(reported, finance, names=False)
    m, f = F.col("marketing_revenue"), F.col("finance_revenue")
    inflated = (f > 0) & ((m - f) > _dec(threshold) * f)
    if include_zero_finance:
        inflated = inflated | ((f == 0) & (m > 0))
    return d.where(inflated).select(
        "date",
        m.alias("mkt_revenue"),
        f.alias("fin_revenue"),
        ratio(m - f, f).alias("variance"),
        F.when((f <= 0) | ((m - f) > _dec(critical) * f), "Critical").otherwise("High").alias("severity"),
    ).orderBy("date")


def uninvoiced_days(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Days with reported revenue whose invoices are absent or sum to zero (all refunded)."""
    d = daily_comparison(reported, finance, names=False)
    return d.where((F.col("finance_revenue") == 0) & (F.col("marketing_revenue") > 0)).select(
        "date", F.col("marketing_revenue").alias("mkt_revenue"), F.lit("High").alias("severity")
    ).orderBy("date")


def spend_outliers(spend: DataFrame, k: float = 2.0, by: str = "channel") -> DataFrame:
    """Daily channel spend strictly above the pooled mean plus ``k`` sample deviations."""
    sd = daily_spend(spend, by)
    stats = sd.agg(F.avg("spend").alias("mu"), F.stddev_samp("spend").alias("sigma"))
    return (
        sd.crossJoin(one_row(stats))
        .where(F.col("spend").cast("double") > F.col("mu").cast("double") + k * F.col("sigma"))
        .select("date", F.col(by), "spend", F.lit("High").alias("severity"))
        .orderBy("date", by)
    )


def detect_misreporting(reported: DataFrame, finance: DataFrame, spend: DataFrame) -> DataFrame:
    """Inflated days, uninvoiced days and outlier spend as one anomaly list."""
    infl = revenue_inflation(reported, finance).select(
        "date",
        F.lit("Revenue Inflation").alias("anomaly_type"),
        F.format_string("Reported revenue %s%% above invoiced", F.format_number(F.round(F.col("variance") * 100, 2), 2)).alias("details"),
        "severity",
    )
    miss = uninvoiced_days(reported, finance).select(
        "date",
        F.lit("Missing Invoice").alias("anomaly_type"),
        F.concat(F.lit("Reported revenue $"), F.col("mkt_revenue").cast("string"), F.lit(" with no invoiced revenue")).alias("details"),
        "severity",
    )
    out = spend_outliers(spend).select(
        "date",
        F.lit("Outlier Spend").alias("anomaly_type"),
        F.concat(F.col("channel"), F.lit(" spend $"), F.col("spend").cast("string")).alias("details"),
        "severity",
    )
    return infl.unionByName(miss).unionByName(out)


def checkouts(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """Valid conversion events with a known user: event_id, user_id, ts, date."""
    c = valid_events(events, types=[funnel.conversion], keep=("ts", "user_id"))
    return c.where(F.col("user_id").isNotNull())


def repeat_conversions(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """Every checkout of users with more than one, numbered in time order (ties by event_id).

    Numbering runs in two levels so no user's history is sorted in one task: checkouts
    are counted per (user, hour), a running sum over those counts gives each hour its
    offset, and row_number only runs inside one (user, hour). The per-user window sees
    one row per active hour, however many checkouts the user has.
    """
    c = checkouts(events, funnel).withColumn("hour", F.date_trunc("hour", "ts"))
    per_hour = c.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    wu = Window.partitionBy("user_id").orderBy("hour")
    offsets = per_hour.select(
        "user_id",
        "hour",
        F.coalesce(F.sum("n").over(wu.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("user_id")).alias("total_checkouts"),
    ).where(F.col("total_checkouts") > 1)
    j = c.join(offsets, ["user_id", "hour"])
    within = Window.partitionBy("user_id", "hour").orderBy("ts", "event_id")
    number = (F.col("offset") + F.row_number().over(within)).cast("int")
    return j.select(
        "user_id",
        F.col("date").alias("checkout_date"),
        F.col("ts").alias("checkout_time"),
        "event_id",
        number.alias("checkout_number"),
        F.col("total_checkouts").cast("bigint").alias("total_checkouts"),
    ).select(
        "*",
        F.when(F.col("checkout_number") == 1, "FIRST_CONVERSION").otherwise("POTENTIAL_DUPLICATE").alias("attribution_status"),
        F.lit("REVIEW_REQUIRED").alias("review_flag"),
    ).orderBy("user_id", "checkout_number")


def duplicate_revenue(reported: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Reported rows repeated with the same date, channel and amount, and what they over-count.

    ``keys`` adds columns to the grouping (user_id, for a user-grain duplicate check).
    """
    g = (
        reported.where(F.col("reported_revenue").isNotNull())
        .groupBy(F.col("report_date").alias("date"), "channel", *keys, F.col("reported_revenue").alias("revenue"))
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )
    return g.select(
        "date",
        "channel",
        *keys,
        "revenue",
        "duplicate_count",
        (F.col("revenue") * (F.col("duplicate_count") - 1)).cast(MONEY).alias("over_counted_amount"),
        F.lit("DUPLICATE_ENTRY").alias("issue_type"),
    ).orderBy("date", "channel", *keys, "revenue")


def duplicate_summary(events: DataFrame, reported: DataFrame) -> DataFrame:
    """Users with repeated checkouts, and reported (date, channel) keys with several rows."""
    users = (
        checkouts(events)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("users_with_multiple_checkouts"))
    )
    keys = (
        reported.groupBy("report_date", "channel")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_marketing_entries"))
    )
    return users.crossJoin(one_row(keys)).select(
        F.coalesce("users_with_multiple_checkouts", F.lit(0)).cast("bigint").alias("users_with_multiple_checkouts"),
        F.coalesce("duplicate_marketing_entries", F.lit(0)).cast("bigint").alias("duplicate_marketing_entries"),
    )


def duplicate_attribution(events: DataFrame, reported: DataFrame) -> DataFrame:
    """Checkouts paired with same-day reported channel revenue, for users with several pairs.

    Pair counts per user are computed from per-day reported row counts, without first
    building the pairs, and joined to the checkouts, which adaptive execution can split if
    one user dominates. Pairs are built last, where the checkouts lie, so none is shuffled.
    """
    c = checkouts(events).select("user_id", "ts", "date")
    rd = sized_broadcast(daily_reported(reported).select("date", "channel", "revenue"))
    per_day = sized_broadcast(rd.groupBy("date").agg(F.count(F.lit(1)).alias("k")))
    counts = (
        c.join(per_day, "date")
        .groupBy("user_id")
        .agg(F.sum("k").alias("match_count"))
        .where(F.col("match_count") > 1)
    )
    return c.join(per_day, "date", "left_semi").join(counts, "user_id").join(rd, "date").select(
        "user_id",
        "ts",
        "date",
        "channel",
        "revenue",
        F.col("match_count").cast("bigint").alias("match_count"),
        F.lit("Medium").alias("severity"),
    )


def attribution_leakage(events: DataFrame, reported: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """Users with an intent event who never converted on a date with reported revenue.

    One row per user with the earliest intent time.
    """
    ev = valid_events(events, types=[funnel.intent, funnel.conversion], keep=("ts", "user_id", "event_type"))
    ev = ev.where(F.col("user_id").isNotNull())
    report_days = sized_broadcast(
        reported.select(F.col("report_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    )
    converted = (
        ev.where(F.col("event_type") == funnel.conversion)
        .join(report_days, "date", "left_semi")
        .select("user_id")
        .distinct()
    )
    intent = ev.where(F.col("event_type") == funnel.intent).groupBy("user_id").agg(F.min("ts").alias("ts"))
    return intent.join(converted, "user_id", "left_anti").select(
        "user_id", "ts", F.lit("Medium").alias("severity")
    )


def large_variance_days(reported: DataFrame, finance: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Days whose sides differ by more than ``threshold`` of finance, with the channels involved."""
    d = daily_comparison(reported, finance)
    m, f = F.col("marketing_revenue"), F.col("finance_revenue")
    gap = F.abs(m - f)
    return d.where((f > 0) & (gap > _dec(threshold) * f)).select(
        "date", F.col("channels").alias("entity"), gap.cast(MONEY).alias("amount")
    ).orderBy("date")


def duplicate_conversion_users(events: DataFrame) -> DataFrame:
    """Users with more than one checkout: first checkout date, user and extra checkouts."""
    per_user = checkouts(events).groupBy("user_id").agg(
        F.min("date").alias("date"), F.count(F.lit(1)).alias("n")
    )
    return per_user.where(F.col("n") > 1).select(
        "date", F.col("user_id").alias("entity"), (F.col("n") - 1).cast("bigint").alias("amount")
    )


def revenue_without_spend(reported: DataFrame, spend: DataFrame, by: str = "channel") -> DataFrame:
    """Reported daily channel revenue on a (date, channel) without any spend row."""
    rd = daily_reported(reported, by)
    has_spend = spend_rows(spend).select("date", by).distinct()
    return rd.join(has_spend, ["date", by], "left_anti").select(
        "date", F.col(by).alias("entity"), F.col("revenue").alias("amount")
    )


def _priority(sev: F.Column) -> F.Column:
    expr = None
    for name, rank in SEVERITY_PRIORITY.items():
        expr = (F.when(sev == name, rank) if expr is None else expr.when(sev == name, rank))
    return expr.cast("int")


def misreporting_flags(spend: DataFrame, events: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """One prioritised flag feed from four detectors."""
    mi = missing_invoices(reported, finance).select(
        "date", F.col("channel").alias("entity"), F.lit("Missing Finance Record").alias("flag_type"),
        F.col("unverified_revenue").alias("amount"),
        F.lit("Reported revenue with no invoice on that date").alias("description"), F.lit("HIGH").alias("severity"),
    )
    lv = large_variance_days(reported, finance).select(
        "date", "entity", F.lit("Large Variance").alias("flag_type"), "amount",
        F.lit("Reported and invoiced revenue differ by more than 30% of finance").alias("description"),
        F.lit("MEDIUM").alias("severity"),
    )
    dc = duplicate_conversion_users(events).select(
        "date", "entity", F.lit("Duplicate Conversion").alias("flag_type"), F.col("amount").cast(MONEY).alias("amount"),
        F.lit("Extra checkouts by one user").alias("description"), F.lit("LOW").alias("severity"),
    )
    rw = revenue_without_spend(reported, spend).select(
        "date", "entity", F.lit("Revenue Without Spend").alias("flag_type"), "amount",
        F.lit("Reported revenue on a day and channel without spend").alias("description"),
        F.lit("MEDIUM").alias("severity"),
    )
    feed = mi.unionByName(lv).unionByName(dc).unionByName(rw)
    return feed.withColumn("amount", F.col("amount").cast(MONEY)).withColumn(
        "priority_order", _priority(F.col("severity"))
    ).orderBy("priority_order", "date", "flag_type", "entity")


def flag_summary(flags: DataFrame) -> DataFrame:
    """Per flag type: count, summed amount (units differ by type) and the highest severity."""
    return (
        flags.groupBy("flag_type")
        .agg(
            F.count(F.lit(1)).alias("flag_count"),
            F.sum("amount").cast(MONEY).alias("total_amount_flagged"),
            F.min(F.struct("priority_order", "severity")).alias("top"),
        )
        .select("flag_type", "flag_count", "total_amount_flagged", F.col("top.severity").alias("max_severity"),
                F.col("top.priority_order").alias("_p"))
        .orderBy("_p", "flag_type")
        .drop("_p")
    )


def user_anomalies(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Per-user register: duplicate reported rows, no invoice, or both, with a severity."""
    u = user_variance(reported, finance).where(F.col("reported_rows") >= 1)
    dup = F.col("reported_rows") > 1
    missing = F.col("invoice_rows") == 0
    v = F.col("variance")
    return u.where(dup | missing).select(
        "user_id",
        "channel",
        F.when(dup & missing, "Duplicate + Missing Invoice").when(missing, "Missing Invoice").otherwise("Duplicate").alias("issue_type"),
        F.when(dup & missing, "CRITICAL").when(v >= 400, "HIGH").when(v >= 250, "MEDIUM").otherwise("LOW").alias("severity"),
        "variance",
    )


__all__ = [
    "attribution_leakage",
    "checkouts",
    "detect_misreporting",
    "duplicate_attribution",
    "duplicate_conversion_users",
    "duplicate_revenue",
    "duplicate_summary",
    "flag_summary",
    "large_variance_days",
    "misreporting_flags",
    "repeat_conversions",
    "revenue_inflation",
    "revenue_without_spend",
    "spend_outliers",
    "uninvoiced_days",
    "user_anomalies",
]
