"""Reading ledgers: declared schemas, older column spellings, missing columns, CSV."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerlens.plans import runs
from ledgerlens.sources import MissingColumnError, joins, parse_temporal, read_table, stored_events, valid_events


def _write(path: str, text: str) -> None:
    with open(path, "w") as fh:
        fh.write(text)


def test_older_layout_is_renamed_and_optional_columns_are_null(spark, scratch):
    # Made-up rows in an older export layout: 'event', 'event_date', no event_id or ingestion time.
    _write(os.path.join(scratch, "funnel_events.csv"),
           "user_id,channel,campaign_id,event,event_date\n"
           "U1,Google,G-1,click,2024-01-02\nU1,Google,G-1,click,2024-01-02\nU2,Meta,M-1,signup,20_01_15\n")
    _write(os.path.join(scratch, "reported_revenue.csv"),
           "user_id,channel,campaign_id,reported_revenue,report_date\nU1,Google,G-1,350,2024-01-02\n")
    e = read_table(spark, scratch, "funnel_events", fmt="csv")
    assert e.columns[:4] == ["event_id", "event_time", "user_id", "event_type"]
    rows = valid_events(e, keep=("ts", "user_id", "event_type")).collect()
    assert len(rows) == 2 and {r.event_type for r in rows} == {"click"}
    r = read_table(spark, scratch, "reported_revenue", fmt="csv").first()
    assert r.txn_id is None and str(r.reported_revenue) == "350.00"
    good, rejected = parse_temporal(e, "event_time")
    assert good.count() == 2 and [b.raw_value for b in rejected.collect()] == ["20_01_15"]


def test_missing_required_column_fails(spark, scratch):
    _write(os.path.join(scratch, "finance_invoices.csv"), "user_id,invoice_id\nU1,INV-1\n")
    with pytest.raises(MissingColumnError):
        read_table(spark, scratch, "finance_invoices", fmt="csv")


def test_ledger_load_requires_every_declared_column(spark, data_root, scratch):
    import duckdb

    src = os.path.join(data_root, "sf0.001")
    for t in ("ad_spend", "reported_revenue", "finance_invoices"):
        duckdb.execute(f"COPY (SELECT * FROM '{src}/{t}.parquet') TO '{scratch}/{t}.parquet' (FORMAT parquet)")
    duckdb.execute(f"COPY (SELECT * EXCLUDE (ingested_at) FROM '{src}/funnel_events.parquet') "
                   f"TO '{scratch}/funnel_events.parquet' (FORMAT parquet)")
    with pytest.raises(MissingColumnError):
        runs.ledger_load(spark, scratch, os.path.join(scratch, "out"))


def test_every_row_has_a_usable_date_or_is_rejected_whole(spark, scratch):
    texts = ["2024-01-02", "2024-01-02 03:04:05", "2024-02-30", " 2024-01-02", "2024-01-02 ", "2024-01-02\n", "24_01_15", "", None, "2024-01-02 25:00:00"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id int, day string, row_time string")
    good, rejected = parse_temporal(df.withColumnRenamed("row_time", "note"), "day")
    assert {(r["id"], str(r["row_time"]), str(r["row_date"])) for r in good.collect()} == {
        (0, "2024-01-02 00:00:00", "2024-01-02"), (1, "2024-01-02 03:04:05", "2024-01-02")}
    bad = {r["row"]["id"]: (r["raw_value"], r["reason"], r["row"]["note"]) for r in rejected.collect()}
    assert bad == {i: (t, "unparseable" if t else "missing", "kept") for i, t in enumerate(texts) if i > 1}


def test_text_in_place_of_a_date_is_not_lost(spark, scratch):
    _write(os.path.join(scratch, "ad_spend.csv"), "date,channel,campaign_id,spend,spend_currency\n2024-01-02,Search,S,1,USD\nsoon,Search,S,2,USD\n")
    stored = read_table(spark, scratch, "ad_spend", fmt="csv", raw_dates=True)
    assert [(r["raw_value"], str(r["row"]["spend"])) for r in parse_temporal(stored, "date").rejected.collect()] == [("soon", "2.00")]


def test_events_are_stored_once_until_the_feed_changes(spark, data_root, scratch):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "funnel_events.parquet"))
    source.write.parquet(f"{scratch}/funnel_events.parquet")
    first = stored_events(spark, scratch)
    assert sorted(map(str, first.select("event_id", "event_ts", "user_id").collect())) == sorted(
        f"Row(event_id={r.event_id!r}, event_ts={r.ts!r}, user_id={r.user_id!r})" for r in valid_events(source, keep=("ts", "user_id")).collect())
    assert stored_events(spark, scratch).inputFiles() == first.inputFiles()
    days = first.where("event_date = DATE'2024-02-03'")
    assert "PartitionFilters: [isnotnull(event_date" in days._jdf.queryExecution().toString()
    source.limit(5).write.mode("append").parquet(f"{scratch}/funnel_events.parquet")
    assert stored_events(spark, scratch).inputFiles() != first.inputFiles()


@pytest.mark.parametrize("share", [1, 3, 1 << 12])
def test_joining_by_share_gives_the_same_rows_however_many_keys_are_frequent(spark, monkeypatch, share):
    monkeypatch.setattr(joins, "FREQUENT_SHARE", share)
    rows = spark.createDataFrame([("hot", 1), ("hot", 2), ("hot", 2), ("cold", 3), ("alone", 4), (None, 5)], "k string, n int")
    values = spark.createDataFrame([("hot", "a"), ("cold", None), ("unused", "c"), (None, "d")], "k string, v string")
    found = lambda *how: Counter(tuple(r) for r in joins.join_by_share(rows, values, "k", *how).select("k", "n", "v").collect())
    both = Counter([("hot", 1, "a"), ("hot", 2, "a"), ("hot", 2, "a"), ("cold", 3, None)])
    assert found() == both
    assert found("left") == both + Counter([("alone", 4, None)])
    assert joins.join_by_share(rows.limit(0), values, "k", "left").collect() == []
