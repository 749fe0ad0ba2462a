"""Data-quality checks over the four ledgers, each with a PASS, WARNING, REVIEW or FAIL
status, the validation suite that grades them, and the table-constraint check.

Every check is a small aggregate; the suite evaluates all of them and keeps the worst
status per test, so no verdict is a constant.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import at_most, event_time, money_mean, name_list, ratio, round_ratio
from ledgerlens.model import MONEY, PERIOD_END, PERIOD_START, ROW_COUNT_BOUNDS, STANDARD_FUNNEL, STATUS_RANK
from ledgerlens.operators.anomalies import checkouts
from ledgerlens.operators.funnel import _with_neighbours, stage_counts
from ledgerlens.sources import Ledgers, one_row, spend_rows, valid_events


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_row_counts(tables: dict[str, DataFrame], bounds: dict[str, tuple[int, int, int]] = ROW_COUNT_BOUNDS) -> DataFrame:
    """Stored row count of each table against inclusive bounds: PASS inside, else FAIL."""
    return _union([
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(exp).cast("bigint").alias("expected_count"),
            F.when(F.col("row_count").between(lo, hi), "PASS").otherwise("FAIL").alias("status"),
        )
        for name, (lo, hi, exp) in bounds.items()
    ])


def _dates(tables: dict[str, DataFrame]) -> dict[str, F.Column]:
    return {
        "ad_spend": F.col("date"),
        "funnel_events": F.to_date(event_time("event_time")),
        "reported_revenue": F.col("report_date"),
        "finance_invoices": F.col("invoice_date"),
    }


def check_date_ranges(tables: dict[str, DataFrame], start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Earliest and latest date per table, span in days, PASS when inside the period."""
    cols = _dates(tables)
    frames = []
    for name in ("ad_spend", "funnel_events", "reported_revenue", "finance_invoices"):
        d = tables[name].select(cols[name].alias("d"))
        frames.append(d.agg(F.min("d").alias("min_date"), F.max("d").alias("max_date")).select(
            F.lit(name).alias("source_table"),
            "min_date",
            "max_date",
            (F.datediff("max_date", "min_date") + 1).cast("int").alias("date_range_days"),
            F.when(
                (F.col("min_date") >= F.lit(start).cast("date")) & (F.col("max_date") <= F.lit(end).cast("date")), "PASS"
            ).otherwise("REVIEW").alias("status"),
        ))
    return _union(frames)


def check_high_activity(events: DataFrame, limit: int = 10, users_allowed: int = 5) -> DataFrame:
    """Users with more than ``limit`` valid events; PASS when fewer than ``users_allowed``."""
    per = valid_events(events, keep=("ts", "user_id")).where(F.col("user_id").isNotNull()).groupBy("user_id").count()
    return per.agg(F.count_if(F.col("count") > limit).alias("user_count")).select(
        "user_count", F.when(F.col("user_count") < users_allowed, "PASS").otherwise("REVIEW").alias("status")
    )


def check_duplicate_events(events: DataFrame) -> DataFrame:
    """Repeated (event_time, user_id, event_type) groups among stored rows; any is FAIL."""
    g = (
        events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
        .groupBy("event_time", "user_id", "event_type")
        .count()
    )
    return g.agg(F.count_if(F.col("count") > 1).alias("duplicate_count")).select(
        "duplicate_count", F.when(F.col("duplicate_count") == 0, "PASS").otherwise("FAIL").alias("status")
    )


def check_channel_spend(spend: DataFrame, by: str = "channel") -> DataFrame:
    """Per channel statistics over dated raw spend rows; any negative spend is FAIL."""
    g = spend_rows(spend).groupBy(by).agg(
        F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("total_spend"),
        F.count(F.lit(1)).alias("record_count"),
        F.sum("spend").cast(MONEY).alias("_nn_sum"),
        F.count("spend").alias("_nn"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
        F.count_if(F.col("spend") < 0).alias("_neg"),
    )
    return g.select(
        F.col(by).alias("channel"),
        "total_spend",
        "record_count",
        money_mean("_nn_sum", "_nn").alias("avg_daily_spend"),
        "min_spend",
        "max_spend",
        F.when(F.col("_neg") > 0, "FAIL").otherwise("PASS").alias("status"),
    )


def check_total_spend(spend: DataFrame, ceiling: int = 1_000_000) -> DataFrame:
    """Total dated spend; PASS strictly between 0 and ``ceiling``, else REVIEW."""
    t = spend_rows(spend).agg(F.coalesce(F.sum(F.coalesce("spend", F.lit(0))), F.lit(0)).cast(MONEY).alias("total_spend"))
    return t.select(
        "total_spend",
        F.when((F.col("total_spend") > 0) & (F.col("total_spend") < ceiling), "PASS").otherwise("REVIEW").alias("status"),
    )


def check_paid_users(events: DataFrame) -> DataFrame:
    """Converters, single converters and repeat converters, each with a verdict."""
    per = checkouts(events).groupBy("user_id").count()
    t = per.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("count") == 1).alias("single"),
        F.count_if(F.col("count") > 1).alias("multi"),
    )
    rows = F.array(
        F.struct(F.lit("Unique paid users (checkout)").alias("metric"), F.col("all").alias("count"),
                 F.when(F.col("all") > 0, "PASS").otherwise("FAIL").alias("status")),
        F.struct(F.lit("Users with single checkout").alias("metric"), F.col("single").alias("count"),
                 F.lit("PASS").alias("status")),
        F.struct(F.lit("Users with multiple checkouts").alias("metric"), F.col("multi").alias("count"),
                 F.when(F.col("multi") == 0, "PASS").otherwise("REVIEW").alias("status")),
    )
    return t.select(F.inline(rows))


def _revenue_totals(reported: DataFrame, finance: DataFrame) -> DataFrame:
    r = reported.agg(F.coalesce(F.sum("reported_revenue"), F.lit(0)).cast(MONEY).alias("rep"))
    f = finance.agg(F.coalesce(F.sum("actual_revenue"), F.lit(0)).cast(MONEY).alias("fin"))
    return r.crossJoin(one_row(f))


def check_variance_tolerance(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """abs(reported - finance) / finance: <= 0.05 PASS, <= 0.20 WARNING, else (or undefined) FAIL."""
    t = _revenue_totals(reported, finance)
    gap = F.abs(F.col("rep") - F.col("fin"))
    return t.select(
        ratio(gap, "fin").alias("ratio"),
        F.when(at_most(gap, "fin", 0.05), "PASS").when(at_most(gap, "fin", 0.20), "WARNING").otherwise("FAIL").alias("status"),
    )


def check_invoice_coverage(reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Reported dates without any invoice: 0 PASS, up to 5 percent WARNING, else FAIL."""
    mdates = reported.select(F.col("report_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    fdates = finance.select(F.col("invoice_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    j = mdates.join(fdates.withColumn("_f", F.lit(True)), "d", "left")
    t = j.agg(F.count(F.lit(1)).alias("total_marketing_dates"), F.count_if(F.col("_f").isNull()).alias("missing_count"))
    pct = round_ratio("missing_count", "total_marketing_dates", 1, factor=100)
    return t.select(
        "missing_count",
        "total_marketing_dates",
        pct.alias("missing_pct"),
        F.when(F.col("missing_count") == 0, "PASS").when(pct <= 5, "WARNING").otherwise("FAIL").alias("status"),
    )


def check_funnel_shape(events: DataFrame) -> DataFrame:
    """A stage with more users than the previous present stage is FAIL."""
    n = _with_neighbours(stage_counts(events, STANDARD_FUNNEL))
    first = F.col("prev_users").isNull()
    return n.select(
        "stage_order",
        "funnel_stage",
        "unique_users",
        round_ratio("unique_users", "top_users", 1, factor=100).alias("pct_of_top"),
        F.when(first, F.lit(100.0)).otherwise(round_ratio("unique_users", "prev_users", 1, factor=100)).alias("stage_conversion"),
        F.when(~first & (F.col("unique_users") > F.col("prev_users")), "FAIL").otherwise("PASS").alias("status"),
    ).orderBy("stage_order")


# Critical columns checked for missing values: (table, column).
CRITICAL_COLUMNS = (
    ("ad_spend", "date"),
    ("ad_spend", "channel"),
    ("ad_spend", "spend"),
    ("funnel_events", "user_id"),
    ("funnel_events", "event_type"),
    ("reported_revenue", "reported_revenue"),
    ("finance_invoices", "actual_revenue"),
)


def check_nulls(tables: dict[str, DataFrame], columns=CRITICAL_COLUMNS) -> DataFrame:
    """NULLs (and empty text) in critical columns: 0 PASS, up to 1 percent WARNING, else FAIL."""
    frames = []
    for name in dict.fromkeys(t for t, _ in columns):
        df = tables[name]
        cols = [c for t, c in columns if t == name]
        types = dict(df.dtypes)

        def missing(c):
            cond = F.col(c).isNull()
            if types[c] == "string":
                cond = cond | (F.col(c) == "")
            return F.count_if(cond).alias(c)

        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c) for c in cols])
        long = agg.select(
            "_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])).alias("kv"),
        )
        frames.append(long.select(
            F.lit(name).alias("table_name"),
            F.col("kv.column_name").alias("column_name"),
            F.col("kv.n").alias("null_count"),
            F.col("_rows").alias("total_rows"),
            round_ratio("kv.n", "_rows", 2, factor=100).alias("null_pct"),
            F.when(F.col("kv.n") == 0, "PASS").when(F.col("kv.n") * 100 <= F.col("_rows"), "WARNING").otherwise("FAIL").alias("status"),
        ))
    return _union(frames)


def check_channel_consistency(spend: DataFrame, reported: DataFrame, by: str = "channel") -> DataFrame:
    """Channels with spend but no reported row; any is WARNING (one direction only)."""
    s = spend.select(by).where(F.col(by).isNotNull()).distinct()
    r = reported.select(by).where(F.col(by).isNotNull()).distinct()
    t = s.join(r, by, "left_anti").agg(F.count(F.lit(1)).alias("missing_channels"))
    return t.select("missing_channels", F.when(F.col("missing_channels") == 0, "PASS").otherwise("WARNING").alias("status"))


def check_date_coverage(spend: DataFrame, reported: DataFrame, finance: DataFrame) -> DataFrame:
    """Date ranges of the three money ledgers; PASS when spend covers the reported period."""
    s = spend.agg(F.min("date").alias("s0"), F.max("date").alias("s1"))
    r = reported.agg(F.min("report_date").alias("r0"), F.max("report_date").alias("r1"))
    f = finance.agg(F.min("invoice_date").alias("f0"), F.max("invoice_date").alias("f1"))
    t = s.crossJoin(one_row(r)).crossJoin(one_row(f))

    def rng(label, a, b):
        return F.concat(F.lit(label), F.col(a).cast("string"), F.lit(" to "), F.col(b).cast("string"))

    return t.select(
        rng("Spend: ", "s0", "s1").alias("spend_range"),
        rng("Mkt Revenue: ", "r0", "r1").alias("mkt_range"),
        rng("Fin Revenue: ", "f0", "f1").alias("fin_range"),
        F.when((F.col("s0") <= F.col("r0")) & (F.col("s1") >= F.col("r1")), "PASS").otherwise("REVIEW").alias("status"),
    )


@dataclass(frozen=True)
class QualityRun:
    """The ten verdicts and every check's detail rows, all lazy."""

    summary: DataFrame
    checks: dict[str, DataFrame]


# The suite's tests in order: (number, name, checks it grades).
SUITE = (
    (1, "Row Counts", ("check_row_counts",)),
    (2, "Date Ranges", ("check_date_ranges",)),
    (3, "Duplicate Users", ("check_high_activity", "check_duplicate_events")),
    (4, "Spend Totals", ("check_channel_spend", "check_total_spend")),
    (5, "Paid User Counts", ("check_paid_users",)),
    (6, "Revenue Variance", ("check_variance_tolerance",)),
    (7, "Missing Invoices", ("check_invoice_coverage",)),
    (8, "Funnel Conversion", ("check_funnel_shape",)),
    (9, "Null Values", ("check_nulls",)),
    (10, "Cross-Table Integrity", ("check_channel_consistency", "check_date_coverage")),
)


def run_checks(led: Ledgers, valid_events: DataFrame | None = None) -> dict[str, DataFrame]:
    """All thirteen checks with their defaults.

    ``valid_events`` may be events already loaded once (see ``sources.canonical_events``);
    checks of stored rows always read ``led.events``.
    """
    t = led.by_table()
    ve = led.events if valid_events is None else valid_events
    return {
        "check_row_counts": check_row_counts(t),
        "check_date_ranges": check_date_ranges(t),
        "check_high_activity": check_high_activity(ve),
        "check_duplicate_events": check_duplicate_events(led.events),
        "check_channel_spend": check_channel_spend(led.spend),
        "check_total_spend": check_total_spend(led.spend),
        "check_paid_users": check_paid_users(ve),
        "check_variance_tolerance": check_variance_tolerance(led.reported, led.finance),
        "check_invoice_coverage": check_invoice_coverage(led.reported, led.finance),
        "check_funnel_shape": check_funnel_shape(ve),
        "check_nulls": check_nulls(t),
        "check_channel_consistency": check_channel_consistency(led.spend, led.reported),
        "check_date_coverage": check_date_coverage(led.spend, led.reported, led.finance),
    }


def grade(checks: dict[str, DataFrame]) -> DataFrame:
    """The ten verdicts from the checks' detail rows: the worst status per test."""
    rank = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    graded = _union([
        checks[c].select(F.lit(num).cast("int").alias("test_number"), F.lit(name).alias("test_name"), "status")
        for num, name, names in SUITE
        for c in names
    ])
    return graded.groupBy("test_number", "test_name").agg(
        F.max_by("status", rank[F.col("status")]).alias("status")
    ).orderBy("test_number")


def quality_suite(led: Ledgers, valid_events: DataFrame | None = None) -> QualityRun:
    """Ten verdicts, each the worst status over every detail row of its checks."""
    checks = run_checks(led, valid_events)
    return QualityRun(summary=grade(checks), checks=checks)


# Table constraints checked by ``constraint_violations``.
NOT_NULL = {
    "ad_spend": ("date", "channel", "campaign_id", "spend"),
    "funnel_events": ("event_id", "event_time", "user_id", "event_type"),
    "reported_revenue": ("report_date", "channel", "reported_revenue"),
    "finance_invoices": ("invoice_date", "product_id", "actual_revenue"),
}
UNIQUE_KEYS = {
    "ad_spend": ("date", "campaign_id"),
    "funnel_events": ("event_id",),
    "finance_invoices": ("invoice_id",),
}
MAX_LENGTH_50 = {
    "ad_spend": ("channel", "campaign_id"),
    "funnel_events": ("user_id", "event_type", "campaign_id"),
    "reported_revenue": ("channel", "campaign_id"),
    "finance_invoices": ("product_id",),
}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared table constraints per (table, rule, column), zeros included.

    NOT NULL and length rules share one aggregation per table; a unique key counts
    surplus rows, rows with a complete key minus distinct complete keys.
    """
    frames = []
    for name, df in tables.items():
        measures = []
        for c in NOT_NULL.get(name, ()):
            measures.append(("not_null", c, F.count_if(F.col(c).isNull())))
        for c in MAX_LENGTH_50.get(name, ()):
            measures.append(("max_length_50", c, F.count_if(F.char_length(c) > 50)))
        if measures:
            agg = df.agg(*[m.alias(f"m{i}") for i, (_, _, m) in enumerate(measures)])
            rows = F.array(*[
                F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"m{i}").alias("violations"))
                for i, (rule, col, _) in enumerate(measures)
            ])
            frames.append(agg.select(F.inline(rows)).select(F.lit(name).alias("table_name"), "rule", "column_name", "violations"))
        key = UNIQUE_KEYS.get(name)
        if key:
            complete = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])).select(*key)
            per_key = complete.groupBy(*key).count()
            frames.append(per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit("unique_key").alias("rule"), F.lit(",".join(key)).alias("column_name"), "violations"
            ))
    return _union(frames).withColumn("violations", F.col("violations").cast("bigint"))


__all__ = [
    "CRITICAL_COLUMNS",
    "QualityRun",
    "SUITE",
    "check_channel_consistency",
    "check_channel_spend",
    "check_date_coverage",
    "check_date_ranges",
    "check_duplicate_events",
    "check_funnel_shape",
    "check_high_activity",
    "check_invoice_coverage",
    "check_nulls",
    "check_paid_users",
    "check_row_counts",
    "check_total_spend",
    "check_variance_tolerance",
    "constraint_violations",
    "quality_suite",
    "restated_spend",
    "run_checks",
]


def currency_consistency(spend: DataFrame) -> DataFrame:
    """Days and channels with spend rows whose currency isn't spelled as three capital letters.

    A missing code offends no spelling. ``codes`` lists the offending ones exactly as stored.
    """
    offends = F.col("spend_currency").isNotNull() & ~F.coalesce(F.col("spend_currency").rlike(r"\A[A-Z]{3}\z"), F.lit(False))
    return spend.groupBy("date", "channel").agg(
        F.count("*").alias("spend_rows"),
        F.count_if(offends).alias("offending_rows"),
        F.coalesce(F.sum(F.when(offends, F.col("spend"))), F.lit(0)).cast(MONEY).alias("offending_spend"),
        name_list(F.when(offends, F.col("spend_currency"))).alias("codes"),
    ).where("offending_rows > 0").orderBy("date", "channel")


def restated_spend(spend: DataFrame) -> DataFrame:
    """(date, campaign) keys whose spend was exported as several rows with different amounts.

    Split ad sets and restatements both look like this; the spread between the smallest
    and largest amount shows how much a naive dedup could lose. Exact copies alone (one
    distinct amount) are not listed.
    """
    g = (
        spend.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy("date", "campaign_id")
        .agg(
            name_list("channel").alias("channels"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("spend").alias("distinct_amounts"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
            F.sum(F.coalesce("spend", F.lit(0))).cast(MONEY).alias("total_spend"),
        )
    )
    return g.where(F.col("distinct_amounts") > 1).select(
        "date", "campaign_id", "channels", "rows", "distinct_amounts", "min_spend", "max_spend",
        (F.col("max_spend") - F.col("min_spend")).cast(MONEY).alias("spread"), "total_spend",
    ).orderBy("date", "campaign_id")
