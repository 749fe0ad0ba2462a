"""Canonical views every analysis starts from: valid events and daily ledger sums.

Events grow without bound; the daily sums are bounded by days x channels (or products)
and are tiny next to the raw ledgers. Every analysis reduces to those daily sums, or to
per-user aggregates, before it joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import event_time, normalise_type
from ledgerlens.model import BROADCAST_ROW_LIMIT, MONEY

_EVENT_FIELDS = ("ts", "user_id", "event_type", "channel", "campaign_id")


def first_delivery(df: DataFrame, key: str = "event_id", order: str = "ingested_at") -> DataFrame:
    """Keep, for each ``key``, the rows with the smallest ``order`` (the first delivery).

    Most keys come once, so only the repeated ones are looked up when the rows are joined to
    their first delivery. Those few fit a hash table in each task; the wide rows are shuffled
    once and never sorted, so they don't spill. Rows with a null key are left out.
    """
    repeated = df.groupBy(key).agg(F.min(order).alias("_first_at"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")
    found = df.where(F.col(key).isNotNull()).join(repeated.hint("shuffle_hash"), key, "left")
    return found.where(F.col("_first_at").isNull() | (F.col(order) == F.col("_first_at"))).drop("_first_at")


CANONICAL_TIME = "event_ts"


def canonical_events(events: DataFrame) -> DataFrame:
    """Stored events with a valid time, one per event_id (the first delivery), every
    stored column kept plus ``event_ts`` and ``event_date``."""
    parsed = events.withColumn(CANONICAL_TIME, event_time("event_time")).where(F.col(CANONICAL_TIME).isNotNull())
    return first_delivery(parsed).withColumn("event_date", F.to_date(CANONICAL_TIME))


def valid_events(
    events: DataFrame,
    types: Iterable[str] | None = None,
    keep: Sequence[str] = _EVENT_FIELDS,
) -> DataFrame:
    """Valid funnel events, one row per event_id.

    A row is valid when its event_time parses (see ``functions.temporal``); the type is
    trimmed and lower-cased. Of the valid rows of one event_id the first delivery, the
    one with the earliest ``ingested_at``, is kept and later redeliveries are dropped.

    ``types`` keeps only events of those normalised types and is applied before the
    de-duplication, which is where the shuffle is; redeliveries carry the same type,
    so the result is the same as filtering afterwards. ``keep`` names the fields to
    carry (from ts, user_id, event_type, channel, campaign_id); ``event_id`` and
    ``date`` are always returned.

    Events already loaded by ``canonical_events`` (they carry ``event_ts``) are used as
    they are, without a second parse or shuffle.
    """
    keep = [k for k in _EVENT_FIELDS if k in keep or k == "ts"]
    if CANONICAL_TIME in events.columns:
        # Already loaded: parsed, quarantined and de-duplicated once for the whole run.
        ready = events.select(
            "event_id",
            F.col(CANONICAL_TIME).alias("ts"),
            "user_id",
            normalise_type("event_type").alias("event_type"),
            "channel",
            "campaign_id",
            F.col("event_date").alias("date"),
        )
        if types is not None:
            ready = ready.where(F.col("event_type").isin(list(types)))
        return ready.select("event_id", *keep, "date")
    parsed = events.select(
        "event_id",
        "ingested_at",
        event_time("event_time").alias("ts"),
        "user_id",
        normalise_type("event_type").alias("event_type"),
        "channel",
        "campaign_id",
    ).where(F.col("ts").isNotNull())
    if types is not None:
        parsed = parsed.where(F.col("event_type").isin(list(types)))
    first = first_delivery(parsed.select("event_id", "ingested_at", *keep))
    return first.select("event_id", *keep, F.to_date("ts").alias("date"))


def stages_by_user(events: DataFrame, **stages: str) -> DataFrame:
    """One row per user, the anonymous included: their valid ``events`` and, for each of
    ``stages``, whether they have an event of that type.

    Users who did one thing or another are then plain counts. Counting several kinds of
    distinct users at once would instead send every event through the shuffle once per kind.
    """
    flags = (F.max(F.coalesce(F.col("event_type") == stage, F.lit(False))).alias(name) for name, stage in stages.items())
    return valid_events(events, keep=("ts", "user_id", "event_type")).groupBy("user_id").agg(F.count("*").alias("events"), *flags)


def spend_rows(spend: DataFrame) -> DataFrame:
    """Spend rows that carry a date."""
    return spend.where(F.col("date").isNotNull())


def _amount(c: str) -> Column:
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast(MONEY)


def daily_spend(spend: DataFrame, by: str = "channel") -> DataFrame:
    """Sd: spend per (date, by) over dated rows, every row counted, NULL spend as 0."""
    return (
        spend_rows(spend)
        .groupBy("date", by)
        .agg(_amount("spend").alias("spend"), F.count(F.lit(1)).alias("rows"))
    )


def daily_reported(reported: DataFrame, by: str = "channel") -> DataFrame:
    """Rd: reported revenue per (report date, by), every row counted, NULL as 0."""
    return (
        reported.groupBy(F.col("report_date").alias("date"), by)
        .agg(_amount("reported_revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    )


def daily_finance(finance: DataFrame, by: str | None = None) -> DataFrame:
    """Fd: invoiced revenue per invoice date (and ``by`` when given), any payment status."""
    keys = [F.col("invoice_date").alias("date")] + ([by] if by else [])
    return finance.groupBy(*keys).agg(
        _amount("actual_revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Used for dimension-sized sides (dates, channels) joined to event- or user-grain
    data on a low-cardinality key, where a shuffle join would pile each key into one
    task. Above the limit the join is left to the planner and adaptive execution.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate: it has exactly one row by construction."""
    return F.broadcast(df)
