"""Order-level reconciliation: why reported and invoiced revenue differ.

Every row of both ledgers falls under exactly one cause, so the causes add up to the whole gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import exact_double, unscaled
from ledgerlens.model import MONEY
from ledgerlens.sources import one_row


def _sum(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def classified_orders(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Rows and amounts of both sides with their ``cause``, one row per order and per loose end.

    * ``NO_REFERENCE``: rows without an order reference.
    * ``DUPLICATE_CLAIM``: reported rows equal in every column to another, all but one of them.
    * Orders are the other rows with one reference. Without a claim: ``UNCLAIMED``. Without an
      invoice: ``AFTER_CLOSE`` if first claimed after the last invoice of all, else ``NOT_INVOICED``.
      With both, by their sums: ``MATCHED``, ``ZERO_INVOICED``, ``OVERSTATED`` or ``UNDERSTATED``.
    """
    zero, none = F.lit(0).cast(MONEY), F.lit(0).cast("bigint")
    claims = reported.groupBy(*reported.columns).agg(F.count("*").alias("n"))
    amount = F.coalesce("reported_revenue", F.lit(0))
    known = F.col("txn_id").isNotNull()

    def loose(rows: DataFrame, cause: str, **sides: Column) -> DataFrame:
        given = {"reported_rows": none, "invoice_rows": none, "reported": zero, "invoiced": zero} | sides
        return rows.agg(*(value.alias(name) for name, value in given.items())).select(F.lit(cause).alias("cause"), *given)

    copies = loose(claims.where(known & (F.col("n") > 1)), "DUPLICATE_CLAIM",
                   reported_rows=F.coalesce(F.sum(F.col("n") - 1), none), reported=_sum((F.col("n") - 1) * amount))
    unlinked = [
        loose(reported.where(~known), "NO_REFERENCE", reported_rows=F.count("*"), reported=_sum(amount)),
        loose(finance.where(~known), "NO_REFERENCE", invoice_rows=F.count("*"), invoiced=_sum(F.col("actual_revenue"))),
    ]
    claimed = claims.where(known).groupBy("txn_id").agg(
        F.count("*").alias("reported_rows"), _sum(amount).alias("reported"), F.min("report_date").alias("claimed_on"))
    billed = finance.where(known).groupBy("txn_id").agg(F.count("*").alias("invoice_rows"), _sum(F.col("actual_revenue")).alias("invoiced"))
    close = finance.agg(F.max("invoice_date").alias("closed_on"))
    cause = (
        F.when(F.col("reported_rows").isNull(), "UNCLAIMED")
        .when(F.col("invoice_rows").isNull(), F.when(F.col("claimed_on") > F.col("closed_on"), "AFTER_CLOSE").otherwise("NOT_INVOICED"))
        .when(F.col("reported") == F.col("invoiced"), "MATCHED")
        .when(F.col("invoiced") == 0, "ZERO_INVOICED")
        .when(F.col("reported") > F.col("invoiced"), "OVERSTATED")
        .otherwise("UNDERSTATED")
    )
    orders = claimed.join(billed, "txn_id", "full").crossJoin(one_row(close)).select(cause.alias("cause"), *(
        F.coalesce(name, F.lit(0)).cast(kind).alias(name)
        for name, kind in (("reported_rows", "bigint"), ("invoice_rows", "bigint"), ("reported", MONEY), ("invoiced", MONEY))))
    return orders.unionByName(copies).unionByName(unlinked[0]).unionByName(unlinked[1])


def gap_by_cause(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Rows, amounts and gap per cause, each gap also as a percent of all reported revenue.

    See ``classified_orders`` for the causes. A cause without rows isn't listed.
    """
    total = reported.agg(_sum(F.col("reported_revenue")).alias("all_reported"))
    summed = classified_orders(reported, finance).groupBy("cause").agg(
        F.sum("reported_rows").alias("reported_rows"), F.sum("invoice_rows").alias("invoice_rows"),
        F.sum("reported").cast(MONEY).alias("reported"), F.sum("invoiced").cast(MONEY).alias("invoiced"),
    ).where("reported_rows + invoice_rows > 0")
    gap = (F.col("reported") - F.col("invoiced")).cast(MONEY)
    return summed.crossJoin(one_row(total)).select(
        "cause", "reported_rows", "invoice_rows", "reported", "invoiced", gap.alias("gap"),
        exact_double(unscaled(gap) * 100, unscaled("all_reported")).alias("gap_pct"),
    )
