"""Exploratory profile of the ledgers: shapes, numeric and text profiles, missing values,
spend shares and headline statistics.

Each table is scanned once per profile: all per-column measures of a table go into one
aggregation, and long-format results come from exploding the one-row aggregate, not
from one scan per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import count_text, event_time, exact_double, money_text, round_ratio, unscaled
from ledgerlens.functions.numeric import round_unscaled
from ledgerlens.model import MONEY, STANDARD_FUNNEL
from ledgerlens.sources import daily_spend, first_delivery, one_row, spend_rows, stages_by_user

# Money columns profiled by ``describe_numeric``: (table, column).
MONEY_COLUMNS = (
    ("ad_spend", "spend"),
    ("reported_revenue", "reported_revenue"),
    ("finance_invoices", "actual_revenue"),
)

# Text columns of the funnel feed profiled by ``describe_categorical``.
EVENT_TEXT_COLUMNS = ("event_time", "user_id", "event_type", "channel", "campaign_id", "page_url")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table as stored, plus a TOTAL row."""
    per = _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns")
        )
        for name, df in tables.items()
    ])
    total = per.agg(
        F.lit("TOTAL").alias("dataset"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("columns").cast("bigint").alias("columns"),
    )
    return per.unionByName(total)


def _money_values(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        tables[t].select(
            F.lit(t).alias("dataset"), F.lit(c).alias("column_name"), F.col(c).cast(MONEY).alias("v")
        )
        for t, c in MONEY_COLUMNS
    ])


# Value ranges into which ``exact_quartiles`` cuts a column.
RANGES = 64


def exact_quartiles(values: DataFrame) -> DataFrame:
    """``q``, the three interpolated quartiles of ``v``, per ``dataset`` and ``column_name``.

    Equal values are counted first. A quantile sketch then cuts each column into ranges of about
    equally many rows, whose running totals tell in which range a wanted rank lies. Only those
    ranges are sorted, so no task holds all distinct values of a column.
    """
    column = ["dataset", "column_name"]
    cuts = values.groupBy(*column).agg(
        F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], 1000).alias("cuts"), F.count("*").alias("rows"))
    ranged = (
        values.groupBy(*column, "v").agg(F.count("*").alias("n"))
        .join(F.broadcast(cuts), column)  # one row per column
        .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("v"))))
    )
    sizes = ranged.groupBy(*column, "rows", "range").agg(F.sum("n").alias("size"))
    before = (F.sum("size").over(Window.partitionBy(*column).orderBy("range")) - F.col("size"))
    # A quartile lies between two neighbouring ranks, so there are six of them, numbered 0 to 5.
    rank = lambda i: F.least(F.floor((F.col("rows") - 1) * (i // 2 + 1) / 4) + i % 2, F.col("rows") - 1)
    wanted = sizes.withColumn("before", before).select("*", F.inline(F.array(*(
        F.struct(F.lit(i).alias("nth"), rank(i).alias("rank")) for i in range(6))))).where("rank >= before AND rank < before + size")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*column, "nth").orderBy("v"))
    ranks = ranged.join(F.broadcast(wanted.drop("size", "rows")), [*column, "range"]).withColumn("upto", upto)
    found = ranks.where("rank < upto AND rank >= upto - n").groupBy(*column, "rows").agg(
        *(F.max(F.when(F.col("nth") == i, F.col("v"))).cast("double").alias(f"v{i}") for i in range(6)))
    part = lambda q: (F.col("rows") - 1) * q % 4 / 4
    return found.select(*column, F.array(*(F.col(f"v{2 * q - 2}") + part(q) * (F.col(f"v{2 * q - 1}") - F.col(f"v{2 * q - 2}")) for q in (1, 2, 3))).alias("q"))


def describe_numeric(tables: dict[str, DataFrame], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each money column, also one without values.

    Exact quartiles interpolate linearly between order statistics. ``approximate`` uses a
    quantile sketch instead, with rank error at most 1/``accuracy`` of the count.
    """
    v = _money_values(tables).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy) if approximate else F.lit(None).cast("array<double>")
    g = v.groupBy("dataset", "column_name").agg(
        F.count("v").alias("count"),
        exact_double(unscaled(F.sum("v")), unscaled(F.count("v"))).alias("mean"),
        F.stddev_samp(F.col("v").cast("double")).alias("std"),
        F.min("v").cast("double").alias("min"),
        q.alias("q"),
        F.max("v").cast("double").alias("max"),
    )
    if not approximate:
        g = g.drop("q").join(exact_quartiles(v), ["dataset", "column_name"])
    listed = g.sparkSession.createDataFrame(MONEY_COLUMNS, "dataset string, column_name string")
    return listed.join(g, ["dataset", "column_name"], "left").select(
        "dataset",
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
        "max",
    )


def describe_categorical(events: DataFrame, columns=EVENT_TEXT_COLUMNS) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and its frequency.

    Every column has a row; one without values has zero counts and no top value.
    Values are taken as stored. Frequencies come from one aggregation on
    (column, value), partially aggregated map-side, so a dominant value is folded
    before the shuffle.
    """
    long = events.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One group for each column would be sorted to find its smallest text, so each column has its own aggregates instead.
    found = []
    for c in columns:
        here = F.col("column_name") == c
        found.append(F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.sum(F.when(here, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
            F.count_if(here).alias("unique"),
            F.min(F.when(here, F.struct((-F.col("n")).alias("neg"), F.col("value")))).alias("top"),
        ))
    return freq.agg(F.array(*found).alias("found")).select(F.inline("found")).select(
        "column_name", "count", "unique", F.col("top.value").alias("top"), (-F.col("top.neg")).cast("bigint").alias("freq")
    )


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and percent (2 places) of every column that has a NULL; one scan per table."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        long = agg.select(
            F.col("_rows"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in df.columns])).alias("kv"),
        )
        frames.append(long.select(
            F.lit(name).alias("dataset"),
            F.col("kv.column_name").alias("column_name"),
            F.col("kv.n").alias("missing_count"),
            round_ratio("kv.n", "_rows", 2, factor=100).alias("missing_pct"),
        ))
    return _union(frames).where(F.col("missing_count") > 0)


def spend_share(spend: DataFrame, by: str = "channel") -> DataFrame:
    """Each channel's share of all dated spend (1 place), largest first."""
    per = spend_rows(spend).groupBy(by).agg(F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("total_spend"))
    tot = per.agg(F.sum("total_spend").cast(MONEY).alias("_all"))
    return per.crossJoin(one_row(tot)).select(
        F.col(by), "total_spend", round_ratio("total_spend", "_all", 1, factor=100).alias("pct")
    ).orderBy(F.desc("total_spend"), by)


def _whole_dollars_mean(total, n) -> F.Column:
    # total / n rounded half away from zero to whole currency units, exactly.
    return round_unscaled(unscaled(total), unscaled(n))


def dataset_stats(spend: DataFrame, events: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Nine formatted headline statistics across the four ledgers."""
    rows = spend_rows(spend)
    s = rows.agg(
        F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("spend_total"),
        F.count_distinct("channel").alias("channels"),
    )
    sd = daily_spend(spend).agg(
        F.sum("spend").cast(MONEY).alias("sd_total"), F.count(F.lit(1)).alias("sd_rows")
    )
    ev = stages_by_user(events, converted=STANDARD_FUNNEL.conversion).agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.count("user_id").alias("users"),
        F.count_if(F.col("user_id").isNotNull() & F.col("converted")).alias("converters"),
    )
    r = reported.agg(F.coalesce(F.sum("reported_revenue"), F.lit(0)).cast(MONEY).alias("rep"))
    f = finance.agg(F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast(MONEY).alias("fin"))
    one = s.crossJoin(one_row(sd)).crossJoin(one_row(ev)).crossJoin(one_row(r)).crossJoin(one_row(f))
    avg_daily = F.when(F.col("sd_rows") > 0, _whole_dollars_mean("sd_total", "sd_rows"))

    def row(ds, metric, value, details):
        return F.struct(F.lit(ds).alias("dataset"), F.lit(metric).alias("metric"), value.alias("value"), details.alias("details"))

    stats = F.array(
        row("Marketing Spend", "Total Spend", money_text("spend_total", 0), F.lit("Sum of dated spend rows")),
        row("Marketing Spend", "Avg Daily Spend", money_text(avg_daily, 0), F.lit("Mean spend per day and channel")),
        row("Marketing Spend", "Campaigns", count_text("channels"), F.lit("Distinct channels with spend")),
        row("Funnel Events", "Total Events", count_text("events", separators=True), F.lit("Valid events, redeliveries dropped")),
        row("Funnel Events", "Unique Users", count_text("users"), F.lit("Distinct known users")),
        row("Funnel Events", "Converted Users", count_text("converters"), F.lit("Distinct users with a checkout")),
        row("Revenue (Marketing)", "Total Revenue", money_text("rep", 0), F.lit("Reported by the attribution platform")),
        row("Revenue (Finance)", "Total Revenue", money_text("fin", 0), F.lit("Invoiced by the billing system")),
        row("VARIANCE", "Revenue Gap", money_text(F.col("rep") - F.col("fin"), 0), F.lit("Reported minus invoiced")),
    )
    return one.select(F.inline(stats))


# Lateness thresholds reported by ``ingestion_lag``: column name and interval.
LAG_THRESHOLDS = (("late_1h", "1 hour"), ("late_1d", "1 day"), ("late_7d", "7 days"), ("late_30d", "30 days"))


def ingestion_lag(events: DataFrame) -> DataFrame:
    """How late valid events land, per event date: events, those sent with a date only, events
    ingested more than 1 hour, 1 day, 7 days and 30 days after their event time, and the
    largest lag in hours. Events without a time of day have no lag to measure.

    Sizes the window a streaming consumer must keep open for late events. One
    aggregation per day after the first-delivery de-duplication; ``ingested_at`` of the
    first delivery is the landing time.
    """
    date_only = F.length("event_time") == len("yyyy-MM-dd")
    parsed = events.select("event_id", "ingested_at", event_time("event_time").alias("day_ts"), date_only.alias("date_only"))
    landed = first_delivery(parsed.where(F.col("day_ts").isNotNull())).withColumn("ts", F.when(~F.col("date_only"), F.col("day_ts")))
    lag_us = F.expr("timestampdiff(MICROSECOND, ts, ingested_at)")
    return (
        landed.groupBy(F.to_date("day_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("date_only").alias("date_only"),
            *[F.count_if(F.col("ingested_at") > F.col("ts") + F.expr(f"INTERVAL {iv}")).alias(name) for name, iv in LAG_THRESHOLDS],
            (F.max(lag_us) / F.lit(3.6e9)).alias("max_lag_hours"),
        )
        .orderBy("event_date")
    )
