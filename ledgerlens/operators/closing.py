"""Closing the books: claims that finance hasn't paid yet, and the master table of campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import exact_double, unscaled
from ledgerlens.model import MONEY
from ledgerlens.sources import one_row

#: Days since a claim was made at which it moves to the next age column.
AGE_STEPS = {"age_0_30": 0, "age_31_60": 31, "age_61_90": 61, "age_over_90": 91}


def settled_claims(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Every reported row with ``settled_on``: the earliest paid invoice of its order, but never before the
    claim itself; null while it is open."""
    paid = finance.where("payment_status = 'paid' AND txn_id IS NOT NULL").groupBy("txn_id").agg(F.min("invoice_date").alias("paid_on"))
    # Claims without a reference match nothing, and would all land in one task of the join.
    joined = reported.where("txn_id IS NOT NULL").join(paid, "txn_id", "left")
    settled = joined.select(*reported.columns, F.when(F.col("paid_on").isNotNull(), F.greatest("paid_on", "report_date")).alias("settled_on"))
    return settled.unionByName(reported.where("txn_id IS NULL").withColumn("settled_on", F.lit(None).cast("date")))


def open_claims(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """The reported rows still open at the end of the last report date, with their ``age`` in days."""
    last = reported.agg(F.max("report_date").alias("last"))
    still = settled_claims(reported, finance).crossJoin(one_row(last)).where("settled_on IS NULL OR settled_on > last")
    return still.select(*reported.columns, F.datediff("last", "report_date").alias("age"))


def _changes(start: Column) -> Column:
    """What a group of claims changes on which day: when made, when growing older and when settled."""
    made, gone, amount, n = (F.col(c) for c in ("report_date", "settled_on", "amount", "n"))
    none, steps = F.lit(0).cast(MONEY), list(AGE_STEPS.items())
    stays = lambda days: gone.isNull() | (gone > F.date_add(made, days))

    def change(day: Column, **values: Column) -> Column:
        names = ("claimed", "settled", "closing", *AGE_STEPS)
        return F.struct(F.greatest(day, F.date_sub(start, 1)).alias("day"), values.get("claims", F.lit(0).cast("bigint")).alias("open_claims"),
                        *(values.get(name, none).cast(MONEY).alias(name) for name in names))

    made_on = change(made, claims=n, claimed=amount, closing=amount, age_0_30=amount)
    older = [F.when(stays(days), change(F.date_add(made, days), **{before: -amount, name: amount}))
             for (before, _), (name, days) in zip(steps, steps[1:])]
    held = {name: F.when(F.datediff(gone, made).between(days + (days > 0), after), -amount).otherwise(none)
            for (name, days), after in zip(steps, [days for _, days in steps[1:]] + [1 << 30])}
    paid_on = F.when(gone.isNotNull(), change(gone, claims=-n, settled=amount, closing=-amount, **held))
    return F.array_compact(F.array(made_on, *older, paid_on))


def daily_close(reported: DataFrame, finance: DataFrame, closed: DataFrame | None = None) -> DataFrame:
    """What each channel has claimed and finance not yet paid, for every day up to the last report date.

    ``closing`` is ``opening`` plus the day's claims less the day's settlements, and is split by the
    age of its claims. With ``closed``, the rows of earlier closes, only later days are returned;
    ``reported`` then needs only the claims open at the last close and those made since. An invoice
    that arrives after the close of its own day settles on the first day still open.
    """
    span = reported.agg(F.min("report_date").alias("start"), F.max("report_date").alias("last"))
    channels = reported.select("channel")
    if closed is not None:
        span = closed.agg(F.date_add(F.max("close_date"), 1).alias("start")).crossJoin(one_row(span.select("last")))
        channels = channels.unionByName(closed.select("channel"))
    span = one_row(span)
    claims = settled_claims(reported, finance).crossJoin(span).withColumn("settled_on", F.when(F.col("settled_on").isNotNull(), F.greatest("settled_on", "start")))
    grouped = claims.groupBy("channel", "report_date", "settled_on", "start").agg(
        F.sum(F.coalesce("reported_revenue", F.lit(0))).cast(MONEY).alias("amount"), F.count("*").alias("n"))
    daily = grouped.select("channel", F.inline(_changes(F.col("start"))))
    # The day before the first one gathers what was open before.
    days = channels.distinct().crossJoin(span).where("start <= last").select(
        "channel", F.explode(F.sequence(F.date_sub("start", 1), F.col("last"))).alias("day"), "start")
    names = ["claimed", "settled", "closing", "open_claims", *AGE_STEPS]
    summed = days.join(daily.groupBy("channel", "day").agg(*(F.sum(c).alias(c) for c in names)), ["channel", "day"], "left")
    so_far = Window.partitionBy("channel").orderBy("day")  # one row per day
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    closing = amount(F.sum("closing").over(so_far))
    return summed.select(
        F.col("day").alias("close_date"), "channel", "start", amount(F.col("claimed")).alias("claimed"), amount(F.col("settled")).alias("settled"),
        closing.alias("closing"), F.coalesce(F.sum("open_claims").over(so_far), F.lit(0)).cast("bigint").alias("open_claims"),
        *(amount(F.sum(c).over(so_far)).alias(c) for c in AGE_STEPS),
    ).where("close_date >= start").select(
        "close_date", "channel", (F.col("closing") - F.col("claimed") + F.col("settled")).cast(MONEY).alias("opening"),
        "claimed", "settled", "closing", "open_claims", *AGE_STEPS)


def campaign_ledger(spend: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Spend, claimed and paid revenue per date, channel and campaign, so that each adds up to its whole ledger.

    Paid invoices follow their order reference to the claims on it, in proportion to the amounts
    claimed (in equal parts if those add up to 0). The others keep their own date, without a channel.
    """
    keys, zero = ("date", "channel", "campaign_id"), F.lit(0).cast(MONEY)
    total = lambda c: F.coalesce(F.sum(c), zero).cast(MONEY)
    paid = finance.where("payment_status = 'paid'")
    claims = reported.groupBy("txn_id", F.col("report_date").alias("date"), "channel", "campaign_id").agg(
        total("reported_revenue").alias("amount"), F.count("*").alias("n"))
    orders = claims.where("txn_id IS NOT NULL").groupBy("txn_id").agg(F.sum("amount").cast(MONEY).alias("order_amount"), F.sum("n").alias("order_n"))
    billed = paid.where("txn_id IS NOT NULL").groupBy("txn_id", "invoice_date").agg(total("actual_revenue").alias("billed"))
    linked = billed.join(orders, "txn_id", "left")
    per_order = linked.where("order_n IS NOT NULL").groupBy("txn_id", "order_amount", "order_n").agg(F.sum("billed").cast(MONEY).alias("billed"))
    share = F.when(F.col("order_amount") != 0, exact_double(unscaled("amount"), unscaled("order_amount"))).otherwise(F.col("n") / F.col("order_n"))
    loose = linked.where("order_n IS NULL").select(F.col("invoice_date").alias("date"), "billed").unionByName(
        paid.where("txn_id IS NULL").groupBy(F.col("invoice_date").alias("date")).agg(total("actual_revenue").alias("billed")))

    def side(rows: DataFrame, **given: Column) -> DataFrame:
        values = {"spend": zero, "claimed": zero, "paid": F.lit(0.0)} | given
        return rows.select(*keys, *(v.alias(name) for name, v in values.items()))

    nowhere = F.lit(None).cast("string")
    sides = side(spend.groupBy(*keys).agg(total("spend").alias("amount")), spend=F.col("amount"))
    sides = sides.unionByName(side(claims, claimed=F.col("amount")))
    sides = sides.unionByName(side(claims.join(per_order, "txn_id"), paid=F.col("billed").cast("double") * share))
    sides = sides.unionByName(side(loose.withColumns({"channel": nowhere, "campaign_id": nowhere}), paid=F.col("billed").cast("double")))
    summed = sides.groupBy(*keys).agg(F.sum("spend").cast(MONEY).alias("spend"), F.sum("claimed").cast(MONEY).alias("claimed"), F.sum("paid").alias("paid"))
    cost = F.col("spend").cast("double")
    return summed.select("*", (F.col("paid") - cost).alias("profit"), F.when(F.col("spend") != 0, F.col("paid") / cost).alias("verified_roas"))
