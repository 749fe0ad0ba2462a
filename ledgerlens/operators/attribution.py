"""Spend trends, conversion attribution and customer acquisition cost (CAC).

Three CAC definitions are kept apart, because they answer different questions:

* spend-weighted (``attribute_conversions``): a day's distinct converters are split
  across channels by their share of that day's spend;
* date overlap (``cac_date_overlap``): a converter counts in full for every channel
  that had a spend row on the day of conversion;
* direct (``cac_direct``): a converter counts for the channel its own events carry.

Converters are reduced to distinct (date, user) pairs before they meet the spend side,
and the spend side is a (date, channel) aggregate: small, and broadcast after a size
check so the event side is never shuffled on the low-cardinality date key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    day_name,
    day_of_week,
    iso_week,
    money_mean,
    ratio,
    round_double,
    round_ratio,
    strip_blanks,
)
from ledgerlens.llm.storage import stored
from ledgerlens.model import CAC_TARGET, MONEY, STANDARD_FUNNEL, FunnelSpec
from ledgerlens.sources.joins import join_by_share
from ledgerlens.sources import (
    daily_reported,
    daily_spend,
    sized_broadcast,
    spend_rows,
    valid_events,
)


def converters(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """Distinct (date, user_id) pairs of valid conversion events with a known user."""
    c = valid_events(events, types=[funnel.conversion], keep=("ts", "user_id"))
    return c.where(F.col("user_id").isNotNull()).select("date", "user_id").distinct()


def spend_trend(spend: DataFrame, by: str = "channel") -> DataFrame:
    """Per channel daily spend with running total, 7-row moving average and daily change.

    The windows run over the (date, channel) aggregate, partitioned by channel: each
    partition holds one row per active day of one channel. The moving average counts
    rows, not days, so across a gap it reaches further back.
    """
    sd = daily_spend(spend, by)
    w = Window.partitionBy(by).orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last7 = w.rowsBetween(-6, Window.currentRow)
    prev = F.lag("spend").over(w)
    change = (F.col("spend") - prev).cast(MONEY)
    return sd.select(
        F.col("date").alias("spend_date"),
        F.col(by),
        F.col("spend").alias("daily_spend"),
        F.sum("spend").over(run).cast(MONEY).alias("cumulative_spend"),
        money_mean(F.sum("spend").over(last7), F.count(F.lit(1)).over(last7)).alias("spend_7day_ma"),
        change.alias("daily_change"),
        round_ratio(change, prev, 2, factor=100).alias("daily_change_pct"),
        day_of_week("date").alias("day_of_week"),
        day_name("date").alias("day_name"),
        iso_week("date").alias("week_number"),
    ).orderBy(by, "spend_date")


def date_spine(spend: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last dated spend row."""
    bounds = spend_rows(spend).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date")
    )


def channel_activity(spend: DataFrame, reported: DataFrame, by: str = "channel") -> DataFrame:
    """Lifetime rollup per channel of daily spend and of daily reported revenue."""

    def roll(daily: DataFrame, amount: str, ledger: str) -> DataFrame:
        return daily.groupBy(by).agg(
            F.lit(ledger).alias("ledger"),
            F.sum(amount).cast(MONEY).alias("total"),
            F.count(F.lit(1)).alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    out = roll(daily_spend(spend, by), "spend", "spend").unionByName(
        roll(daily_reported(reported, by), "revenue", "reported")
    )
    return out.select(
        "ledger",
        F.col(by),
        "total",
        "active_days",
        money_mean("total", "active_days").alias("avg_daily"),
        "first_date",
        "last_date",
    )


def _attribution(spend: DataFrame, events: DataFrame, by: str, funnel: FunnelSpec) -> DataFrame:
    sd = daily_spend(spend, by)
    conv = converters(events, funnel).groupBy("date").agg(F.count(F.lit(1)).alias("conversions"))
    day_total = F.sum("spend").over(Window.partitionBy("date"))
    j = sd.join(conv, "date", "left").select(
        "date",
        F.col(by),
        "spend",
        F.coalesce("conversions", F.lit(0)).cast("bigint").alias("conversions"),
        ratio("spend", day_total).alias("spend_share"),
        day_total.cast(MONEY).alias("day_spend"),
    )
    return j.withColumn(
        "attributed_conversions",
        F.when(
            (F.col("conversions") == 0) | F.col("spend_share").isNull(), F.lit(0.0)
        ).otherwise(F.col("conversions") * F.col("spend_share")),
    )


def attribute_conversions(
    spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    """Split each day's distinct converters across channels by their share of that day's spend.

    A user counts once per day. Converters on days without spend rows are lost; on a day
    with positive total spend the attributed values add up to the day's converters.
    The day's spend total is a window over the (date, channel) aggregate, partitioned
    by date: a handful of channel rows per partition.
    """
    return _attribution(spend, events, by, funnel).drop("day_spend")


def _attributed_rollup(spend: DataFrame, events: DataFrame, by: str, funnel: FunnelSpec) -> DataFrame:
    return attribute_conversions(spend, events, by, funnel).groupBy(by).agg(
        F.sum("spend").cast(MONEY).alias("total_spend"),
        F.sum("attributed_conversions").alias("a"),
    )


def cac_spend_weighted(
    spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    """CAC per channel over spend-share attributed conversions, GOOD to HIGH or NO_DATA."""
    r = _attributed_rollup(spend, events, by, funnel)
    cac = F.when(F.col("a") > 0, F.col("total_spend").cast("double") / F.col("a"))
    return r.select(
        F.col(by),
        "total_spend",
        round_double("a", 2).alias("attributed_paid_users"),
        round_double(cac, 2).alias("cac_per_user"),
        F.when(~(F.col("a") > 0) | F.col("a").isNull(), "NO_DATA")
        .when(cac <= 100, "GOOD")
        .when(cac <= 200, "ACCEPTABLE")
        .otherwise("HIGH")
        .alias("cac_status"),
    ).orderBy(F.asc_nulls_last("cac_per_user"), by)


def cac_vs_target(
    spend: DataFrame, events: DataFrame, target: float = CAC_TARGET, by: str = "channel",
    funnel: FunnelSpec = STANDARD_FUNNEL,
) -> DataFrame:
    """Spend-share attributed CAC per channel against a target: Excellent, Acceptable or High."""
    r = _attributed_rollup(spend, events, by, funnel)
    cac = F.when(F.col("a") != 0, F.col("total_spend").cast("double") / F.col("a"))
    return r.select(
        F.col(by),
        "total_spend",
        F.col("a").alias("attributed_conversions"),
        cac.alias("cac"),
    ).select(
        "*",
        F.when(F.col("cac") <= target, "Excellent")
        .when(F.col("cac") <= 1.5 * target, "Acceptable")
        .otherwise("High")
        .alias("cac_status"),
        round_double((F.col("cac") - target) * F.lit(100.0 / target), 1).alias("vs_target"),
    )


def cac_date_overlap(
    spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    """Full-credit CAC: a converter counts for every channel with a spend row that day.

    A user counts once per channel over the period. Channels with no customers have
    no row.

    Users are counted per set of channels, of which there are few, and only then per channel.
    So no row is made for each user and channel, however many channels are active on a day.
    """
    rows = spend_rows(spend)
    active = sized_broadcast(rows.groupBy("date").agg(F.array_sort(F.collect_set(by)).alias("channels")))
    totals = rows.groupBy(by).agg(F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("spend"))
    users = converters(events, funnel).join(active, "date").groupBy("user_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("channels")))).alias("channels"))
    cust = (
        users.groupBy("channels").agg(F.count("*").alias("users"))
        .select(F.explode("channels").alias(by), "users")
        .groupBy(by).agg(F.sum("users").alias("customers"))
    )
    return cust.join(totals, by).select(
        F.col(by),
        (F.col("spend").cast("double") / F.col("customers")).alias("cac"),
        "customers",
    )


def channel_lookup(spend: DataFrame, by: str = "channel") -> DataFrame:
    """Spend channels keyed by their case-folded name, for matching free-form event tags."""
    return spend.select(by).where(F.col(by).isNotNull()).distinct().withColumn("_tag", F.lower(F.col(by)))


def tag_key(col: str = "channel"):
    """An event's channel tag as a matching key: trimmed of white space and case-folded."""
    return F.lower(strip_blanks(col))


def moment() -> Column:
    """One number that orders valid events by time, then id. It is cheap to take the least and greatest of."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)").cast("decimal(18,0)")
    return (micros * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("event_id")).cast("decimal(38,0)")


def cac_direct(
    spend: DataFrame,
    events: DataFrame,
    stage: str | None = STANDARD_FUNNEL.conversion,
    by: str = "channel",
) -> DataFrame:
    """CAC per channel: spend over distinct users whose own event carries the channel tag.

    ``stage`` picks the event type that makes a customer (the conversion by default);
    ``None`` counts users with any valid event. A user under two channels counts for both.
    """
    totals = spend_rows(spend).groupBy(by).agg(
        F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("spend")
    )
    ev = valid_events(events, types=None if stage is None else [stage], keep=("ts", "user_id", "channel"))
    tagged = ev.where(F.col("user_id").isNotNull()).select("user_id", tag_key("channel").alias("_tag"))
    lookup = sized_broadcast(channel_lookup(spend, by))
    cust = (
        tagged.join(lookup, "_tag")
        .groupBy(by)
        .agg(F.count_distinct("user_id").alias("customers"))
    )
    j = totals.join(cust, by, "left")
    customers = F.coalesce("customers", F.lit(0)).cast("bigint")
    return j.select(
        F.col(by),
        "spend",
        customers.alias("customers"),
        F.when(customers > 0, F.col("spend").cast("double") / customers).alias("cac"),
    )


def touch_attribution(
    spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    """Converters and acquisition cost per channel under three credit rules.

    A converter's first conversion counts, and the touches up to it: valid events of any type
    whose tag is a spend channel, by time, then event id. The first touch, the last touch, or
    each touched channel in equal parts gets the credit. Converters without a touch fill a row
    with a null channel, so each credit column adds up to all converters.

    A user's touches fold into a first and a last one per channel, which Spark merges before and
    after the shuffle, so a user's history is never gathered or sorted. Conversions stay among the
    touches even without a channel, so converters without a touch are found in the same pass.
    First conversions are stored, so their size is known when the join to the touches is planned.
    ``events`` should be stored valid events, since they are read several times.
    """
    totals = spend_rows(spend).groupBy(by).agg(F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("spend"))
    ev = valid_events(events, keep=("ts", "user_id", "event_type", "channel")).where(F.col("user_id").isNotNull())
    timed = ev.select("user_id", "event_type", tag_key("channel").alias("_tag"), moment().alias("at"))
    is_conversion = F.col("event_type") == funnel.conversion
    converted = stored(timed.where(is_conversion).groupBy("user_id").agg(F.min("at").alias("converted_at")))
    lookup = sized_broadcast(channel_lookup(spend_rows(spend), by))
    tagged = timed.join(lookup, "_tag", "left").where(F.col(by).isNotNull() | is_conversion).select("user_id", by, "at")

    touched = (
        join_by_share(tagged, converted, "user_id").where("at <= converted_at")
        .groupBy("user_id", by).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    user = Window.partitionBy("user_id")  # one row per channel
    credited = touched.withColumn("channels", F.count(by).over(user)).where(F.col(by).isNotNull() | (F.col("channels") == 0))
    credit = credited.select(
        by, (F.col("first") == F.min("first").over(user)).alias("is_first"), (F.col("last") == F.max("last").over(user)).alias("is_last"),
        (F.lit(1.0) / F.count("*").over(user)).alias("part"),
    ).groupBy(by).agg(F.count_if("is_first").alias("first_touch"), F.count_if("is_last").alias("last_touch"), F.sum("part").alias("linear"))

    # Converters without a touch have a null channel, which matches no spend and so keeps a row of its own.
    credits = totals.where(F.col(by).isNotNull()).join(credit, by, "full").select(
        by, F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("first_touch", "last_touch")), F.coalesce("linear", F.lit(0.0)).alias("linear"))
    cost = lambda c: F.when(F.col(c) > 0, F.col("spend").cast("double") / F.col(c))
    return credits.select("*", cost("first_touch").alias("first_cac"), cost("last_touch").alias("last_cac"), cost("linear").alias("linear_cac"))


def cac_trend(
    spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL
) -> DataFrame:
    """Daily, 7-row rolling and cumulative CAC per channel with a status for each day.

    Rolling and cumulative values are ratios of sums over rows of one channel.
    """
    a = _attribution(spend, events, by, funnel)
    w = Window.partitionBy(by).orderBy("date")
    last7 = w.rowsBetween(-6, Window.currentRow)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    att = F.col("attributed_conversions")
    # spend / (conversions x spend / day total) is exactly day total / conversions.
    positive = att > 0

    def over(frame):
        s = F.sum("attributed_conversions").over(frame)
        return round_double(F.when(s != 0, F.sum("spend").over(frame).cast("double") / s), 2)

    return a.select(
        "date",
        F.col(by),
        "spend",
        round_double(att, 2).alias("attributed_conversions"),
        F.when(positive, round_ratio("day_spend", "conversions", 2)).alias("daily_cac"),
        over(last7).alias("cac_7day_rolling"),
        over(run).alias("cac_cumulative"),
        F.when(~positive, "No Conversions")
        .when(F.col("day_spend") <= 100 * F.col("conversions"), "Below Target")
        .when(F.col("day_spend") <= 150 * F.col("conversions"), "Near Target")
        .otherwise("Above Target")
        .alias("cac_status"),
    ).orderBy(by, "date")


__all__ = [
    "attribute_conversions",
    "cac_date_overlap",
    "cac_direct",
    "cac_spend_weighted",
    "cac_trend",
    "cac_vs_target",
    "channel_activity",
    "channel_lookup",
    "converters",
    "date_spine",
    "moment",
    "spend_trend",
    "tag_key",
    "touch_attribution",
]
