"""Reading the stored ledgers with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.model import COLUMN_ALIASES, DATE_COLUMN, LEDGER_SCHEMAS, REQUIRED_COLUMNS


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema requires."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, name: str, strict: bool = False, raw_dates: bool = False) -> DataFrame:
    """Select the declared columns of table ``name`` in declared order and types.

    Older exports spell some columns differently (``event`` for ``event_type``, ``date``
    for ``report_date``, ``campaign`` for ``channel``); those are renamed. A missing
    required column fails; a missing optional one loads as a typed NULL, except a
    missing ``event_id``, which is numbered so every stored event stays its own event.
    With ``strict`` every declared column is required. With ``raw_dates`` the column that
    dates a row keeps its stored type, so that a bad date's text isn't lost. Extra stored
    columns are dropped. A cast between equal types is removed by the
    optimizer, so a conforming Parquet scan keeps its pushed filters and pruning.
    """
    declared = LEDGER_SCHEMAS[name]
    have = {c.lower(): c for c in df.columns}
    for alt, canonical in COLUMN_ALIASES.get(name, {}).items():
        if canonical not in have and alt in have:
            have[canonical] = have[alt]
    required = [c for c, _ in declared] if strict else REQUIRED_COLUMNS.get(name, [c for c, _ in declared])
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumnError(f"{name}: missing required column(s) {', '.join(missing)}")
    types = dict(df.dtypes)
    cols = []
    for c, t in declared:
        if c.lower() not in have:
            if c == "event_id":
                cols.append(F.monotonically_increasing_id().alias(c))
            else:
                cols.append(F.lit(None).cast(t).alias(c))
            continue
        src = F.col(have[c.lower()])
        if types[have[c.lower()]] == t or (raw_dates and c == DATE_COLUMN.get(name)):
            cols.append(src.alias(c))
        else:
            cols.append(src.cast("string").try_cast(t).alias(c) if t.startswith("decimal") else src.try_cast(t).alias(c))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", strict: bool = False,
               raw_dates: bool = False) -> DataFrame:
    """Read one stored table (Parquet, or CSV with a header) and conform it to its schema."""
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, name, strict, raw_dates)


@dataclass(frozen=True)
class Ledgers:
    """The four raw ledgers, plus the optional budget plan, as stored.

    ``valid`` may hold the valid events of ``events``, so that they needn't be derived again.
    """

    spend: DataFrame
    events: DataFrame
    reported: DataFrame
    finance: DataFrame
    plan: DataFrame | None = None
    valid: DataFrame | None = None

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "ad_spend": self.spend,
            "funnel_events": self.events,
            "reported_revenue": self.reported,
            "finance_invoices": self.finance,
        }


def load_ledgers(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", with_plan: bool = False
) -> Ledgers:
    """Read the four ledgers (and the budget plan when asked) from ``data_dir``."""
    return Ledgers(
        spend=read_table(spark, data_dir, "ad_spend", fmt),
        events=read_table(spark, data_dir, "funnel_events", fmt),
        reported=read_table(spark, data_dir, "reported_revenue", fmt),
        finance=read_table(spark, data_dir, "finance_invoices", fmt),
        plan=read_table(spark, data_dir, "budget_plan", fmt) if with_plan else None,
    )
