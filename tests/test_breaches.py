"""Breach reports against row-by-row versions over the record log."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from cardsentry.operators.rules import DEPLOYED_RULES
from cardsentry.plans.breaches import impossible_travel_records, missed_velocity_records, review_velocity_breaches
from cardsentry.plans.pipelines import screen_records
from cardsentry.sources.records import decode_transactions
from cardsentry.sources.tables import RECORD_SCHEMA, read_table

QUARTER = dt.timedelta(minutes=15)
START = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def _payload(card: str, item: int, country: str, bought: dt.datetime) -> str:
    return json.dumps({"creditCardId": card, "itemPurchased": str(item), "purchaseDate": int(bought.timestamp() * 1000),
                       "countryOfTransaction": country})


@pytest.fixture(scope="module")
def log(spark, odd):
    """The odd record log and made-up bursts: across a reset, redelivered, and late."""
    rows = []

    def add(card: str, at: dt.datetime, item: int, late: float = 0, country: str = "Peru") -> None:
        n = len(rows)
        rows.append((None, _payload(card, item, country, at - dt.timedelta(minutes=late)), "made-up", n % 3, n, at))

    for i in range(40):
        add("straddler", START + dt.timedelta(minutes=5, seconds=30 * i), i, country=("Peru", "peru ", "Chile")[i % 3])
    for i in range(24):
        add("again", START + dt.timedelta(seconds=i), i % 9, late=(i - i % 9) / 60)
        add("late", START + dt.timedelta(seconds=i), i, late=16 if i % 2 else 15)
    rows.append(rows[0])
    return read_table(spark, odd, "card_records").unionByName(spark.createDataFrame(rows, RECORD_SCHEMA))


@pytest.fixture(scope="module")
def counted(log):
    rows = screen_records(log).filter("route = 'processed' or reason = 'velocity'").collect()
    cards = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"])):
        cards[r["card_id"]].append(r)
    return cards


def _window(at: dt.datetime) -> dt.datetime:
    return at - (at - dt.datetime.min) % QUARTER


def test_bursts_across_a_reset(log, counted):
    want = set()
    for rows in counted.values():
        for i, r in enumerate(rows):
            recent = sum(r["arrival_ts"] - x["arrival_ts"] < QUARTER for x in rows[:i + 1])
            if r["route"] == "processed" and recent > 15:
                want.add((r["topic"], r["partition"], r["offset"], r["card_id"], r["arrival_ts"], r["txn_count"], recent))
    got = missed_velocity_records(screen_records(log), DEPLOYED_RULES).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and any(r[3] == "straddler" for r in want)


def test_breaches_split_by_delivery(log, counted):
    texts = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["value"]) for r in log.collect()}
    want = {}
    for card, rows in counted.items():
        seen, windows = set(), defaultdict(lambda: [0, 0, 0])
        for r in rows:
            text = texts[r["topic"], r["partition"], r["offset"]]
            kind = 0 if text in seen else 1 if r["arrival_ts"] - r["purchase_ts"] > QUARTER else 2
            seen.add(text)
            windows[_window(r["arrival_ts"])][kind] += 1
        want |= {(card, w): (sum(k), *k, k[2] > 15) for w, k in windows.items() if sum(k) > 15}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in review_velocity_breaches(log, DEPLOYED_RULES).collect()}
    assert got == want
    assert got["again", START.replace(tzinfo=None)] == (24, 15, 0, 9, False)
    assert got["late", START.replace(tzinfo=None)] == (24, 0, 12, 12, False)


def test_purchases_in_two_countries(log):
    valid, _ = decode_transactions(log)
    cards, want = defaultdict(list), set()
    for r in valid.collect():
        if r["card_id"] is not None and r["purchase_ts"] is not None and r["country"].strip(" "):
            cards[r["card_id"]].append(r)
    for rows in cards.values():
        rows.sort(key=lambda r: (r["purchase_ts"], r["topic"], r["partition"], r["offset"]))
        for a, b in zip(rows, rows[1:]):
            place = [r["country"].strip(" ").translate({c: c + 32 for c in range(65, 91)}) for r in (a, b)]
            if place[0] != place[1] and b["purchase_ts"] - a["purchase_ts"] < QUARTER:
                want.add((b["topic"], b["partition"], b["offset"], b["card_id"], b["purchase_ts"], b["country"],
                          a["partition"], a["offset"], a["purchase_ts"], a["country"]))
    got = impossible_travel_records(valid, 900_000).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and want


def test_busy_cards_are_spread(log):
    """No step of the sliding count sorts a card's whole period in one task."""
    plan = missed_velocity_records(screen_records(log), DEPLOYED_RULES)._jdf.queryExecution().executedPlan().toString()
    ranks = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert ranks and all("_slice" in line for line in ranks)
