"""Funnel analyses: distinct users per stage, drop-off, bottlenecks and per-channel funnels.

Stages are counted independently: a user need not pass an earlier stage to be counted
at a later one, so a rate can exceed 100. A stage without events has no row; "top" and
"previous" refer to the first and previous stage present.

Distinct users per stage is the one large aggregation here. Spark plans it as a partial
aggregation on (stage, user) followed by a count per stage, so a hot stage or a very
active user is folded map-side before anything is shuffled. The ordered windows that
follow run over at most one row per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import name_list, round_ratio, strip_blanks
from ledgerlens.model import STANDARD_FUNNEL, FunnelSpec
from ledgerlens.operators.attribution import channel_lookup, tag_key
from ledgerlens.sources import one_row, sized_broadcast, spend_rows, valid_events


def _stage_order(funnel: FunnelSpec) -> F.Column:
    return F.array_position(F.array(*[F.lit(s) for s in funnel.stages]), F.col("event_type")).cast("int")


def _stage_label(funnel: FunnelSpec) -> F.Column:
    labels = F.create_map(*[x for s, lab in zip(funnel.stages, funnel.labels) for x in (F.lit(s), F.lit(lab))])
    return labels[F.col("funnel_stage")]


def stage_counts(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL, approx_rsd: float | None = None) -> DataFrame:
    """Per present stage: stage_order, funnel_stage, unique_users (distinct non-NULL), total_events.

    With ``approx_rsd`` the distinct count is a HyperLogLog++ estimate with that
    relative standard deviation, which keeps a fixed-size sketch per stage.
    """
    ev = valid_events(events, types=funnel.stages, keep=("ts", "user_id", "event_type"))
    users = (
        F.count_distinct("user_id")
        if approx_rsd is None
        else F.approx_count_distinct("user_id", rsd=approx_rsd)
    )
    return ev.groupBy("event_type").agg(
        users.alias("unique_users"), F.count(F.lit(1)).alias("total_events")
    ).select(
        _stage_order(funnel).alias("stage_order"),
        F.col("event_type").alias("funnel_stage"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
        "total_events",
    )


def _with_neighbours(counts: DataFrame) -> DataFrame:
    # At most one row per stage: a single ordered partition is the whole funnel.
    w = Window.orderBy("stage_order")
    return counts.select(
        "*",
        F.first("unique_users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("top_users"),
        F.lag("unique_users").over(w).alias("prev_users"),
    )


def funnel_dropoff(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL, places: int = 2) -> DataFrame:
    """Distinct users per stage with percent of top, stage conversion and drop-off."""
    n = _with_neighbours(stage_counts(events, funnel))
    first = F.col("prev_users").isNull()
    return n.select(
        "stage_order",
        "funnel_stage",
        "unique_users",
        "total_events",
        round_ratio("unique_users", "top_users", places, factor=100).alias("pct_from_start"),
        F.when(first, F.lit(100.0)).otherwise(round_ratio("unique_users", "prev_users", places, factor=100)).alias("stage_conversion_rate"),
        F.when(first, F.lit(0.0)).otherwise(
            round_ratio(F.col("prev_users") - F.col("unique_users"), "prev_users", places, factor=100)
        ).alias("drop_off_rate"),
    ).orderBy("stage_order")


def funnel_losses(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL, threshold: float = 0.3) -> DataFrame:
    """Labelled stages with one-place rates, users lost and a bottleneck flag.

    A stage is a bottleneck when it lost more than ``threshold`` of the previous
    stage's users, by exact division.
    """
    n = _with_neighbours(stage_counts(events, funnel))
    first = F.col("prev_users").isNull()
    lost = F.col("prev_users") - F.col("unique_users")
    k = F.lit(str(threshold)).cast("decimal(10,4)")
    return n.select(
        "stage_order",
        _stage_label(funnel).alias("stage_label"),
        F.col("funnel_stage").alias("stage_code"),
        "unique_users",
        "total_events",
        round_ratio("unique_users", "top_users", 1, factor=100).alias("pct_of_top"),
        F.when(first, F.lit(100.0)).otherwise(round_ratio("unique_users", "prev_users", 1, factor=100)).alias("stage_conversion_rate"),
        F.when(first, F.lit(0.0)).otherwise(round_ratio(lost, "prev_users", 1, factor=100)).alias("drop_off_rate"),
        F.when(first, F.lit(0)).otherwise(lost).cast("bigint").alias("users_lost"),
        F.when(~first & (F.col("prev_users") > 0) & (lost > k * F.col("prev_users")), "Yes").otherwise("No").alias("is_bottleneck"),
    ).orderBy("stage_order")


def funnel_bottleneck(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """The stage or stages with the largest two-place drop-off, all ties kept."""
    return bottleneck_of(funnel_dropoff(events, funnel))


def bottleneck_of(dropoff: DataFrame) -> DataFrame:
    """The largest-drop stage or stages of a ``funnel_dropoff`` result, ties kept."""
    d = dropoff
    cand = d.withColumn("_first", F.min("stage_order").over(Window.partitionBy())).where(
        (F.col("stage_order") > F.col("_first")) & F.col("drop_off_rate").isNotNull()
    )
    top = cand.withColumn("_max", F.max("drop_off_rate").over(Window.partitionBy()))
    return top.where(F.col("drop_off_rate") == F.col("_max")).select(
        F.col("funnel_stage").alias("problem_stage"), F.col("drop_off_rate").alias("drop_off_pct")
    )


def _pivot_users(pairs: DataFrame, channels: DataFrame, funnel: FunnelSpec, by: str) -> DataFrame:
    # Distinct (key, stage, user) triples first, then a plain count per pivot cell: one
    # aggregation instead of a distinct aggregate per stage (which expands every row).
    triples = pairs.select(by, "event_type", "user_id").distinct()
    return _zero_filled(channels, triples, funnel, by)


def _zero_filled(channels: DataFrame, users: DataFrame, funnel: FunnelSpec, by: str) -> DataFrame:
    """Rows of ``users`` per key and stage, with 0 where there are none."""
    counts = users.groupBy(by).pivot("event_type", list(funnel.stages)).count()
    j = channels.join(counts, by, "left")
    return j.select(F.col(by), *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in funnel.stages])


# Days that fit into one word of a bitmap (the sign bit stays free).
WORD_DAYS = 63


def _users_on_active_days(events: DataFrame, spend: DataFrame, funnel: FunnelSpec, by: str) -> DataFrame:
    """(channel, stage) once for each user with an event of that stage on a day the channel had spend.

    A user's days in a stage fold into a bitmap while events are still where they lie, and so do
    a channel's days with spend. The two share a bit where they share a day, so events are
    never multiplied by channels.
    """
    dated = spend_rows(spend).where(F.col(by).isNotNull())
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    words = range((last - first).days // WORD_DAYS + 1 if first else 0)
    day = F.date_diff("date", F.lit(first))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day % WORD_DAYS)
    bitmap = [F.coalesce(F.bit_or(F.when(F.floor(day / WORD_DAYS) == w, bit)), F.lit(0)).cast("long").alias(f"w{w}") for w in words]
    names = [f"w{w}" for w in words]

    ev = valid_events(events, types=funnel.stages, keep=("ts", "user_id", "event_type"))
    ev = ev.where(F.col("user_id").isNotNull() & F.col("date").between(F.lit(first), F.lit(last)))
    users = ev.groupBy("event_type", "user_id").agg(F.count("*").alias("events"), *bitmap)
    active = dated.groupBy(by).agg(F.count("*").alias("rows"), *bitmap)
    all_channels = active.agg(F.collect_list(F.struct(by, *names)).alias("channels"))
    shared = lambda c: F.greatest(*(c[n].bitwiseAND(F.col(n)) for n in names), F.lit(0), F.lit(0)) > 0
    return users.crossJoin(one_row(all_channels)).select(F.explode(F.filter("channels", shared)).alias("c"), "event_type").select(f"c.{by}", "event_type")


def funnel_by_channel(
    events: DataFrame,
    spend: DataFrame,
    mode: str = "tagged",
    funnel: FunnelSpec = STANDARD_FUNNEL,
    by: str = "channel",
) -> DataFrame:
    """Distinct users per stage for each spend channel, zero-filled.

    ``mode="tagged"`` uses the channel tag each event carries (trimmed, case-folded);
    ``mode="date_overlap"`` credits an event to every channel with a spend row on its day.
    Events are reduced to distinct (key, stage, user) before the join, and the spend side
    is a small broadcast table after a size check.
    """
    channels = spend.select(by).where(F.col(by).isNotNull()).distinct()
    if mode == "tagged":
        ev = valid_events(events, types=funnel.stages, keep=("ts", "user_id", "event_type", "channel"))
        ev = ev.where(F.col("user_id").isNotNull()).select(tag_key("channel").alias("_tag"), "event_type", "user_id").distinct()
        pairs = ev.join(sized_broadcast(channel_lookup(spend, by)), "_tag").select(by, "event_type", "user_id")
    elif mode == "date_overlap":
        return _zero_filled(channels, _users_on_active_days(events, spend, funnel, by), funnel, by)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return _pivot_users(pairs, channels, funnel, by)


def funnel_users_approx(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL, rsd: float = 0.01) -> DataFrame:
    """Stage sizes with approximate distinct users (HyperLogLog++), for very large event volumes."""
    c = stage_counts(events, funnel, approx_rsd=rsd)
    w = Window.orderBy("stage_order")
    top = F.first("unique_users").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return c.select(
        "stage_order",
        "funnel_stage",
        "total_events",
        F.col("unique_users").alias("approx_users"),
        round_ratio("unique_users", top, 2, factor=100).alias("pct_from_start"),
    ).orderBy("stage_order")


def event_timeline(events: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """Daily counts of valid events per known stage, zero-filled; anonymous events count."""
    ev = valid_events(events, types=funnel.stages, keep=("ts", "event_type"))
    p = ev.groupBy("date").pivot("event_type", list(funnel.stages)).count()
    return p.select("date", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in funnel.stages]).orderBy("date")


def event_type_counts(events: DataFrame) -> DataFrame:
    """Frequency of every normalised event type among valid events, unknown types included."""
    ev = valid_events(events, keep=("ts", "event_type"))
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "event_type")


def campaign_key(col: str = "campaign_id"):
    """A campaign tag as sent by the tag feed, with a pasted query string and white space removed."""
    return strip_blanks(F.regexp_replace(F.col(col), r"\?.*$", ""))


def funnel_by_campaign(events: DataFrame, spend: DataFrame, funnel: FunnelSpec = STANDARD_FUNNEL) -> DataFrame:
    """Distinct users per stage for each spend campaign, zero-filled.

    An event belongs to a campaign when its tag, with any pasted query string cut off
    and trimmed, equals the campaign id exactly. The campaign list (small, broadcast
    after a size check) carries the campaign's spend channels. Events are reduced to
    distinct (campaign, stage, user) before counting, so one campaign carrying a large
    share of all events is spread over the shuffle by user.
    """
    campaigns = (
        spend.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(name_list("channel").alias("channels"))
    )
    ev = valid_events(events, types=funnel.stages, keep=("ts", "user_id", "event_type", "campaign_id"))
    tagged = ev.where(F.col("user_id").isNotNull()).select(
        campaign_key().alias("campaign_id"), "event_type", "user_id"
    ).distinct()
    pairs = tagged.join(sized_broadcast(campaigns.select("campaign_id")), "campaign_id")
    counts = pairs.groupBy("campaign_id").pivot("event_type", list(funnel.stages)).count()
    j = campaigns.join(counts, "campaign_id", "left")
    return j.select(
        "campaign_id", "channels",
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in funnel.stages],
    ).orderBy("campaign_id")
