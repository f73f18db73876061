"""Screening rules on small hand-built transactions (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.functions.cardhash import card_partition, java_string_hash
from cardsentry.operators import screening
from cardsentry.operators.rules import INTENDED_RULES, DEPLOYED_RULES, ScreenRules
from cardsentry.operators.screening import OUTCOMES, outcomes_by_record, screen
from cardsentry.operators.state import restore_counter_state
from cardsentry.plans.pipelines import (
    decoded_records, screen_records, screen_records_wall_clock, screen_stateful, screen_txns,
)
from cardsentry.plans.reports import outcome_counts
from cardsentry.sources.tables import TXN_SCHEMA, read_table
from tests.compare import diff, spark_rows

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)


def txn(seq, card="CC-1", country="Egypt", purchase=None, arrival=None, count=None, amount=1.0):
    purchase = purchase or DAY.replace(hour=12)
    arrival = arrival or DAY.replace(hour=12) + dt.timedelta(seconds=seq)
    return (seq, f"K{seq}", card, "item", amount, purchase, "00001", country, "S1", count, arrival)


def run(spark, rows, rules=DEPLOYED_RULES):
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    out = screen(df, rules, tiebreak=("seq",), record_id=None)
    return sorted((r["seq"], r["route"], r["reason"], r["txn_count"]) for r in out.collect())


def test_velocity_flags_from_the_sixteenth_row(spark):
    out = run(spark, [txn(i, purchase=DAY.replace(hour=23, minute=40)) for i in range(1, 18)])
    assert [o for o in out if o[2] == "velocity"] == [(16, "flagged", "velocity", 16), (17, "flagged", "velocity", 17)]
    assert [o[3] for o in out if o[1] == "processed"] == list(range(1, 16))


def test_hour_rule_boundaries(spark):
    times = [(0, 0, 0, 0), (22, 30, 0, 0), (23, 29, 59, 999000), (23, 30, 0, 0), (23, 59, 59, 999000)]
    rows = [txn(i + 1, card=f"C{i}", purchase=DAY.replace(hour=h, minute=m, second=s, microsecond=us))
            for i, (h, m, s, us) in enumerate(times)]
    coded = run(spark, rows)
    assert {o[0] for o in coded if o[2] == "hour"} == {1, 2, 3}
    assert len([o for o in coded if o[1] == "processed"]) == 5
    intended = run(spark, rows, INTENDED_RULES)
    assert {o[0] for o in intended if o[2] == "hour"} == {4, 5}
    assert {o[0] for o in intended if o[1] == "processed"} == {1, 2, 3}


def test_hour_rule_in_local_zone(spark):
    rows = [txn(1, purchase=DAY.replace(hour=22, minute=45))]
    assert run(spark, rows, INTENDED_RULES.with_(tz="Europe/Paris")) == [(1, "flagged", "hour", None)]
    assert run(spark, rows, INTENDED_RULES)[0][1] == "processed"


def test_period_boundary_restarts_count(spark):
    base = DAY.replace(hour=0)
    rows = [txn(i, arrival=base + dt.timedelta(minutes=14, seconds=59), purchase=DAY.replace(hour=23, minute=45))
            for i in range(1, 16)]
    rows.append(txn(16, arrival=base + dt.timedelta(minutes=15), purchase=DAY.replace(hour=23, minute=45)))
    out = run(spark, rows)
    assert out[-1] == (16, "processed", None, 1)


def test_banned_rows_are_not_counted_and_keep_incoming_count(spark):
    rows = [txn(i, country="Afghanistan", count=99) for i in range(1, 16)] + [txn(16, count=99)]
    out = run(spark, rows)
    assert all(o == (i, "flagged", "country", 99) for i, o in zip(range(1, 16), out))
    assert (16, "processed", None, 1) in out and (16, "flagged", "hour", 99) in out


def test_near_miss_country_names_are_allowed(spark):
    names = ["Iran", "afghanistan", "Afghanistan ", ""]
    out = run(spark, [txn(i + 1, card=f"C{i}", country=n) for i, n in enumerate(names)])
    assert not [o for o in out if o[2] == "country"]


def test_copies_count_once_and_redeliveries_count_again(spark):
    from cardsentry.plans.pipelines import screen_records
    from cardsentry.sources.tables import RECORD_SCHEMA
    payload = ('{"creditCardId":"CC-9","itemPurchased":"x","amount":1.0,"purchaseDate":1704110400000,'
               '"zipCode":"1","countryOfTransaction":"Egypt","storeId":"S","noOfTransactions":null}')
    t = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    rows = [("k", payload, "cc-trans", 0, 1, t), ("k", payload, "cc-trans", 0, 1, t),  # a copy
            ("k", payload, "cc-trans", 0, 2, t + dt.timedelta(seconds=5))]  # a redelivery
    out = screen_records(spark.createDataFrame(rows, RECORD_SCHEMA)).filter(F.col("route") == "processed")
    assert sorted((r["offset"], r["txn_count"]) for r in out.collect()) == [(1, 1), (2, 2)]


def test_restored_count_continues_in_its_period(spark):
    rows = [txn(i, purchase=DAY.replace(hour=23, minute=45)) for i in range(1, 4)]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    state = spark.createDataFrame([("CC-1", DAY.replace(hour=12), 14)], "card_id string, window_start timestamp, txn_count int")
    out = screen(df, DEPLOYED_RULES, tiebreak=("seq",), record_id=None, initial_counts=state)
    got = sorted((r["seq"], r["txn_count"], r["reason"]) for r in out.collect())
    assert got == [(1, 15, None), (2, 16, "velocity"), (3, 17, "velocity")]


def test_java_string_hash_vectors(spark):
    cards = ["CC-1", "CC-2", "Aa", "BB", "4111111111111111", "\U0001F600", "polygenelubricants"]
    df = spark.createDataFrame([(c,) for c in cards], "card string")
    got = {r["card"]: (r["h"], r["p"]) for r in df.select(
        "card", java_string_hash("card").alias("h"), card_partition("card", 3).alias("p")).collect()}
    assert got == {
        "CC-1": (2061828, 0), "CC-2": (2061829, 1), "Aa": (2112, 0), "BB": (2112, 0),
        "4111111111111111": (1537796765, 2), "\U0001F600": (1772899, 1), "polygenelubricants": (-2147483648, 2),
    }


@pytest.fixture
def whole_periods(monkeypatch):
    """Switches off the slices of counting periods: one task numbers a period."""
    def switch_off():
        monkeypatch.setattr(screening, "SLICES_PER_PERIOD", 1)
    return switch_off


def test_slices_number_landed_transactions_exactly(spark, sf01, whole_periods):
    txns = read_table(spark, sf01, "card_txns")
    sliced = [spark_rows(fn(txns)) for fn in (screen_stateful, screen_txns)]
    whole_periods()
    for got, fn in zip(sliced, (screen_stateful, screen_txns), strict=True):
        want = spark_rows(fn(txns))
        assert got == want, diff(got, want)


def test_slices_number_the_record_log_exactly(spark, odd, whole_periods):
    """Also with copies of records and restored counts."""
    records = read_table(spark, odd, "card_records")
    state = restore_counter_state(read_table(spark, odd, "counter_changelog"))
    sliced = [spark_rows(screen_records(records, initial_counts=start)) for start in (None, state)]
    whole_periods()
    for got, start in zip(sliced, (None, state), strict=True):
        want = spark_rows(screen_records(records, initial_counts=start))
        assert got == want, diff(got, want)


def test_log_slices_number_rows_that_share_one_time(spark, odd, monkeypatch):
    """On the wall clock all rows are of one time, so runs of offsets are slices."""
    monkeypatch.setattr(screening, "SLICE_OFFSETS", 7)
    columns = ["topic", "partition", "offset", "txn_count", "route", "reason"]
    records = read_table(spark, odd, "card_records")
    got = spark_rows(screen_records_wall_clock(records).select(*columns))
    same_time = decoded_records(records).withColumn("arrival_ts", F.lit(DAY))
    monkeypatch.setattr(screening, "SLICE_OFFSETS", 1 << 50)
    want = spark_rows(screen(same_time, DEPLOYED_RULES).select(*columns))
    assert got == want, diff(got, want)


def test_outcome_totals_equal_counted_screening_rows(spark, odd):
    txns = read_table(spark, odd, "card_txns")
    for rules in (DEPLOYED_RULES, INTENDED_RULES):
        got = spark_rows(screening.outcome_totals(txns, [rules]).drop("rule_set"))
        want = spark_rows(outcome_counts(screen_txns(txns, rules)))
        assert got == want, diff(got, want)


def test_outcomes_under_many_rule_sets_take_one_row_for_each_record(spark):
    """Sets with unlike periods, limits, modes and clocks, each against a screening of its own."""
    start = dt.datetime(2026, 3, 2, 23, 20)
    rows = [("t", 0, i, f"card-{i % 3}" if i % 11 else None, "Iraq" if i % 7 == 0 else "France",
             start + dt.timedelta(seconds=37 * i), start + dt.timedelta(milliseconds=911 * (i * i % 50)), 0, i % 13 > 0) for i in range(60)]
    records = spark.createDataFrame(rows + rows[:9], "topic string, partition int, offset long, card_id string, country string, "
                                                    "purchase_ts timestamp, arrival_ts timestamp, txn_count int, readable boolean")
    rule_sets = [ScreenRules(banned=("Iraq",), max_txns=limit, period_ms=period, mode=mode, clock=clock) for limit, period, mode, clock in (
        (2, 9_000, "as_coded", "arrival_ts"), (3, 15_001, "intended", "arrival_ts"), (4, 900_000, "intended", "purchase_ts"))]
    got = {r["offset"]: [OUTCOMES[int(c)] for c in r["outcomes"]] for r in outcomes_by_record(records, rule_sets).collect()}
    assert outcomes_by_record(records, rule_sets).count() == len(rows) == len(got)
    order = ["country", "hour", "velocity", "processed"]
    for place, rules in enumerate(rule_sets):
        found = {r[2]: [] for r in rows}
        judged = records.filter("readable and (country = 'Iraq' or card_id is not null)")
        for r in screen(judged, rules).collect():
            found[r["offset"]].append(r["reason"] or r["route"])
        want = {k: "+".join(sorted(v, key=order.index)) or "rejected" for k, v in found.items()}
        assert {k: v[place] for k, v in got.items()} == want and len(set(want.values())) > 3
