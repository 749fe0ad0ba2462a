"""Visits, journeys and closes, worked out by hand or compared with a plain version."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import builders as b
from ledgerlens.operators import closing, journeys
from ledgerlens.plans import runs
from ledgerlens.sources import canonical_events, load_ledgers
from ledgerlens.sources.versioned import read_current

D = dt.date


def test_visits_by_hand(spark):
    spend = b.spend(spark, [(D(2024, 1, 1), "Search", 1), (D(2024, 1, 1), "Social", 1)])
    events = b.events(spark, [
        # Exactly 30 minutes apart, over an hour's end and midnight: one visit. A second more begins the next.
        (1, "2024-01-01 23:20:00", "u1", "page_view", "radio"), (2, "2024-01-01 23:50:00", "u1", " Checkout", " social"),
        (3, "2024-01-02 00:20:00", "u1", "other", "Search"), (4, "2024-01-02 00:50:01", "u1", "other", None),
        (4, "2024-01-02 00:50:01", "u1", "other", None, dt.datetime(2024, 7, 2)),
        # No time of day, no real time, no user.
        (5, "2024-01-02", "u1", "purchase"), (6, "n/a", "u1", "purchase"), (7, "2024-01-02 00:51:00", None, "purchase"),
        # At the same time the smaller id comes first.
        (9, "2024-01-03 10:00:00", "u2", "page_view", "Search"), (8, "2024-01-03 10:00:00", "u2", "add_to_cart", "Social"),
    ])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in journeys.site_visits(events, spend).collect()}
    at = lambda *t: dt.datetime(2024, 1, *t)
    assert got == {
        ("u1", 1): (at(1, 23, 20), at(2, 0, 20), 3, "Social", "checkout", True),
        ("u1", 2): (at(2, 0, 50, 1), at(2, 0, 50, 1), 1, None, None, False),
        ("u2", 1): (at(3, 10), at(3, 10), 2, "Social", "add_to_cart", False),
    }


def test_removing_a_channel_by_hand(spark):
    spend = b.spend(spark, [(D(2024, 1, 1), c, 1) for c in ("Search", "Social", "Video")])
    events = b.events(spark, [
        # Search > Social > converted; Search > lost; Social > converted; a checkout without any channel.
        (1, "2024-01-01 10:00:00", "u1", "page_view", "Search"), (2, "2024-01-01 10:05:00", "u1", "page_view", "search"),
        (3, "2024-01-01 12:00:00", "u1", "checkout", "Social"), (4, "2024-01-01 13:00:00", "u1", "page_view", "Video"),
        (5, "2024-01-01 10:00:00", "u2", "page_view", "Search"), (6, "2024-01-02 10:00:00", "u3", "checkout", "Social"), (7, "2024-01-02", "u4", "checkout", None),
    ])
    got = {r[0]: tuple(r)[1:] for r in journeys.channel_removal(spend, events).collect()}
    # Two of three journeys convert. Without Search only u3's path is left: 1/3. Without Social none converts.
    assert got["Search"] == (2, 1, pytest.approx(0.5), pytest.approx(1.0))
    assert got["Social"] == (2, 2, pytest.approx(1.0), pytest.approx(2.0))
    assert got["Video"] == (0, 0, pytest.approx(0.0), pytest.approx(0.0))
    assert {r[3] for r in journeys.channel_removal(spend, events.limit(0)).collect()} == {None}


def test_steps_equal_those_of_whole_journeys(spark, data_root):
    led = load_ledgers(spark, os.path.join(data_root, "sf0.001"))
    touches = journeys.channel_touches(led.spend, led.events)
    paths, expected = defaultdict(list), Counter()
    for r in touches.collect():
        paths[r.user_id, r.converted].append((r["at"], r.channel))
    for (_, converted), path in paths.items():
        names = [None, *(c for _, c in sorted(path))]
        expected.update((a, c, False) for a, c in zip(names, names[1:]) if a != c)
        expected[names[-1], None, converted] += 1
    steps = [tuple(r) for r in journeys.journey_steps(touches).collect()]
    assert {s[:3]: s[3] for s in steps} == expected
    channels = sorted({s[1] for s in steps if s[1]})
    assert journeys.conversion_chance(steps, channels) == pytest.approx(sum(c for _, c in paths) / len(paths))


def test_removal_reads_the_events_a_few_times_and_keeps_nothing(spark):
    rows = [(1, "2024-01-01 10:00:00", "u1", "page_view", "Search"), (2, "2024-01-01 10:05:00", "u1", "checkout", "Social"),
            (3, "2024-01-01 10:00:00", "u2", "page_view", "Social"), (4, "2024-01-01 12:00:00", "u2", "page_view", "Search")]
    read = spark.sparkContext.accumulator(0)

    def seen(user):
        read.add(1)
        return user

    stored = canonical_events(b.events(spark, rows)).localCheckpoint()
    events = stored.withColumn("user_id", F.udf(seen, "string").asNondeterministic()("user_id"))
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    got = journeys.channel_removal(b.spend(spark, [(D(2024, 1, 1), "Search", 1), (D(2024, 1, 1), "Social", 1)]), events).collect()
    assert {r[0]: tuple(r)[1:3] for r in got} == {"Search": (2, 1), "Social": (2, 1)}
    assert 0 < read.value <= 5 * len(rows)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_a_close_on_top_of_earlier_ones_equals_a_full_close(spark, data_root, scratch):
    led = load_ledgers(spark, os.path.join(data_root, "odd"))
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    for day in ("2024-02-10", "2024-02-11", "2024-06-30", "2024-06-30"):
        known = led.reported.where(f"report_date <= '{day}'"), led.finance.where(f"invoice_date <= '{day}'")
        closes = runs.close_books(spark, *known, scratch)
        assert rows(closes) == rows(closing.daily_close(*known))
        assert rows(read_current(spark, scratch, "open_claims")) == rows(closing.open_claims(*known))
    later = closing.daily_close(led.reported, led.finance)
    assert rows(later.where("close_date <= '2024-06-30'")) == rows(closes)


def test_claims_age_and_settle_by_hand(spark):
    reported = b.reported(spark, [(D(2024, 1, 1), "Search", "u", 10, "a"), (D(2024, 1, 1), "Search", "u", 5, None), (D(2024, 4, 5), "Social", "u", None, "b")])
    finance = b.finance(spark, [(D(2024, 2, 1), "u", 9, "paid", "P-001", "a"), (D(2024, 1, 2), "u", 9, "failed", "P-001", "a"), (D(2024, 4, 1), "u", 9, "paid", "P-001", "b")])
    got = {tuple(r)[:2]: tuple(map(float, r[2:])) for r in closing.daily_close(reported, finance).collect()}
    assert len(got) == 2 * 96
    assert got[D(2024, 1, 1), "Search"] == (0, 15, 0, 15, 2, 15, 0, 0, 0)
    assert got[D(2024, 1, 31), "Search"] == (15, 0, 0, 15, 2, 15, 0, 0, 0)
    assert got[D(2024, 2, 1), "Search"] == (15, 0, 10, 5, 1, 0, 5, 0, 0)
    assert got[D(2024, 4, 5), "Search"] == (5, 0, 0, 5, 1, 0, 0, 0, 5)
    assert got[D(2024, 4, 5), "Social"] == (0, 0, 0, 0, 0, 0, 0, 0, 0)


def test_campaign_ledger_adds_up_to_every_ledger(spark, data_root):
    led = load_ledgers(spark, os.path.join(data_root, "odd"))
    got = closing.campaign_ledger(led.spend, led.reported, led.finance).selectExpr("sum(spend)", "sum(claimed)", "sum(paid)").first()
    assert got[0] == led.spend.selectExpr("sum(spend)").first()[0]
    assert got[1] == led.reported.selectExpr("sum(reported_revenue)").first()[0]
    assert got[2] == pytest.approx(float(led.finance.where("payment_status = 'paid'").selectExpr("sum(actual_revenue)").first()[0]))
