"""Visits and channel journeys of single visitors.

Both follow a visitor's events in time order. One visitor (a test account, a shared login) may
hold much of the feed, so events are ordered within (user, hour) groups and only what remains of
each hour, a row or two, is ordered per user.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.model import STANDARD_FUNNEL, FunnelSpec
from ledgerlens.operators.attribution import channel_lookup, moment, tag_key
from ledgerlens.sources import sized_broadcast, spend_rows, valid_events
from ledgerlens.sources.joins import join_by_share

TIMED_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _tags(spend: DataFrame, by: str) -> DataFrame:
    """One spend channel for each tag, so that a join never repeats an event."""
    return sized_broadcast(channel_lookup(spend_rows(spend), by).groupBy("_tag").agg(F.min(by).alias(by)))


def _hour() -> Column:
    return F.date_trunc("hour", "ts")


def site_visits(events: DataFrame, spend: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL, idle_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events with no pause of more than ``idle_minutes`` between them.

    Takes events as stored. Those without a user or a time of day are left out, since they can't be
    placed in a visit. ``by`` is the first tag in the visit that names a spend channel, and
    ``furthest_stage`` the highest funnel stage reached; both are null if there is none.
    """
    timed = events.where(F.col("user_id").isNotNull() & (F.length("event_time") == TIMED_LENGTH))
    stage = F.array_position(F.array(*map(F.lit, funnel.stages)), F.col("event_type"))
    steps = valid_events(timed, keep=("ts", "user_id", "event_type", "channel")).select(
        "user_id", "ts", "event_id", stage.alias("stage"), (F.col("event_type") == funnel.conversion).alias("converted"),
        tag_key("channel").alias("_tag"), _hour().alias("hour"),
    ).join(_tags(spend, by), "_tag", "left")

    pause = F.make_dt_interval(mins=F.lit(idle_minutes))
    begins = lambda start, end, order: F.coalesce(F.col(start) > F.lag(end).over(order) + pause, F.lit(True)).cast("int")
    source = lambda value: F.min(value).alias("source")
    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts", "event_id")
    parts = (
        steps.withColumn("begins", begins("ts", "ts", in_hour)).withColumn("part", F.sum("begins").over(in_hour))
        .groupBy("user_id", "hour", "part").agg(
            F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("events"),
            source(F.when(F.col(by).isNotNull(), F.struct("ts", "event_id", by))), F.max("stage").alias("stage"), F.max("converted").alias("converted"))
    )
    by_user = Window.partitionBy("user_id").orderBy("started_at")
    visits = (
        parts.withColumn("begins", begins("started_at", "ended_at", by_user)).withColumn("visit_number", F.sum("begins").over(by_user).cast("int"))
        .groupBy("user_id", "visit_number").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
            source(F.col("source")), F.max("stage").alias("stage"), F.max("converted").alias("converted"))
    )
    return visits.select(
        "user_id", "visit_number", "started_at", "ended_at", "events", F.col("source")[by].alias(by),
        F.get(F.array(*map(F.lit, funnel.stages)), F.col("stage").cast("int") - 1).alias("furthest_stage"), "converted")


def channel_touches(spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """``user_id``, channel, ``at``, ``hour`` and ``converted`` of each event on a journey: a user's events with
    a spend channel's tag, up to and including the first conversion if there is one.

    ``before`` and ``after`` are the channels of the touches next to it in the same hour, null at the hour's ends.
    """
    known = valid_events(events, keep=("ts", "user_id", "event_type", "channel")).where(F.col("user_id").isNotNull())
    timed = known.select("user_id", "event_type", tag_key("channel").alias("_tag"), moment().alias("at"), _hour().alias("hour"))
    converters = timed.where(F.col("event_type") == funnel.conversion).groupBy("user_id").agg(F.min("at").alias("converted_at"))
    tagged = timed.join(_tags(spend, by), "_tag").select("user_id", by, "at", "hour")
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    return join_by_share(tagged, converters, "user_id", "left").where("converted_at IS NULL OR at <= converted_at").select(
        "user_id", by, "at", "hour", F.col("converted_at").isNotNull().alias("converted"),
        F.lag(by).over(in_hour).alias("before"), F.lead(by).over(in_hour).alias("after"))


def journey_steps(touches: DataFrame, by: str = "channel") -> DataFrame:
    """How often journeys step from one channel (null: the start) to another (null: the end, ``converted`` or not).

    Steps within one channel are left out. They don't change where a journey ends.
    """
    within = touches.where("before IS NOT NULL").select(F.col("before").alias("source"), F.col(by).alias("target"), F.lit(False).alias("converted"))
    hours = touches.where("before IS NULL OR after IS NULL").groupBy("user_id", "hour").agg(
        F.max(F.when(F.col("before").isNull(), F.col(by))).alias("first"), F.max(F.when(F.col("after").isNull(), F.col(by))).alias("last"),
        F.max("converted").alias("converted"))
    by_user = Window.partitionBy("user_id").orderBy("hour")
    linked = hours.select("first", "last", "converted", F.lag("last").over(by_user).alias("before"), F.lead("hour").over(by_user).alias("next_hour"))
    # Each hour is entered once. Only a journey's last hour also ends it; for the others the second row steps from null to null.
    ended = F.when(F.col("next_hour").isNull(), F.col("last"))
    between = linked.select(F.stack(
        F.lit(2), F.col("before"), F.col("first"), F.lit(False), ended, F.lit(None).cast("string"), F.col("converted"),
    ).alias("source", "target", "converted"))
    return within.unionByName(between).where("NOT source <=> target").groupBy("source", "target", "converted").agg(F.count("*").alias("n"))


def conversion_chance(steps: list[tuple], channels: list[str], removed: str | None = None) -> float:
    """The chance that a journey from the start converts, if each step depends only on the channel it leaves.

    ``steps`` are the rows of ``journey_steps``. Every step into ``removed`` ends the journey without a conversion.
    """
    place = {name: i for i, name in enumerate([None, *channels])}
    moves, wins = np.zeros((len(place), len(place))), np.zeros(len(place))
    left = np.zeros(len(place))
    for source, target, converted, n in steps:
        left[place[source]] += n
        if target is None:
            wins[place[source]] += n * converted
        elif target != removed:
            moves[place[source], place[target]] += n
    scale = np.maximum(left, 1)
    return float(np.linalg.solve(np.eye(len(place)) - moves / scale[:, None], wins / scale)[0])


def channel_removal(spend: DataFrame, events: DataFrame, by: str = "channel", funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """The share and number of conversions that would be lost if a channel were switched off, per spend channel.

    Only step counts between pairs of channels and journey counts of each channel reach the driver, which
    solves one small linear system per channel. Both counts need every touch, so touches are kept on the
    executors' disks until they are counted. ``events`` should be stored valid events, since they are read several times.
    """
    touches = channel_touches(spend, events, by, funnel).drop("at").persist(StorageLevel.DISK_ONLY)
    try:
        steps = [tuple(r) for r in journey_steps(touches, by).collect()]
        journeys = touches.groupBy("user_id", by).agg(F.max("converted").alias("converted")).groupBy(by).agg(
            F.count("*").alias("journeys"), F.count_if("converted").alias("conversions"))
        found = {r[0]: (r["journeys"], r["conversions"]) for r in journeys.collect()}
    finally:
        touches.unpersist()
    channels = sorted(r[0] for r in channel_lookup(spend_rows(spend), by).select(by).collect())
    whole = conversion_chance(steps, channels)
    all_converted = sum(n for _, target, converted, n in steps if target is None and converted)
    rows = []
    for channel in channels:
        effect = 1 - conversion_chance(steps, channels, channel) / whole if whole else None
        rows.append((channel, *found.get(channel, (0, 0)), effect, None if effect is None else effect * all_converted))
    return spend.sparkSession.createDataFrame(rows, f"`{by}` string, journeys bigint, conversions bigint, removal_effect double, lost_conversions double")
