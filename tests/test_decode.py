"""Decoding and quarantine of hand-written records.

Every payload here is made up for the test: card numbers, items and amounts
are invented, and some payloads are deliberately broken."""

from __future__ import annotations

import datetime as dt

import pytest

from cardsentry.functions.money import exact_sum
from cardsentry.sources.records import classify_records, decode_transactions
from cardsentry.sources.tables import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 7, 5, tzinfo=dt.timezone.utc)

GOOD = ('{"creditCardId":"CC-1","itemPurchased":"book","amount":12.5,"purchaseDate":1704151800000,'
        '"zipCode":"00042","countryOfTransaction":"Egypt","storeId":"S2","noOfTransactions":null}')

CASES = [
    # (offset, value, expected cause)
    (1, GOOD, None),
    (2, None, "malformed"),
    (3, "", "malformed"),
    (4, "   \n", "malformed"),
    (5, 'garbage:{"creditCardId":"9', "malformed"),
    (6, '{"creditCardId":"CC-1","amount":', "malformed"),
    (7, '[{"creditCardId":"CC-1"}]', "malformed"),
    (8, "  " + GOOD + "\n", None),
    (9, GOOD.replace('12.5', '"12.50"'), None),
    (10, GOOD.replace('12.5', '"twelve"'), "malformed"),
    (11, GOOD.replace('1704151800000', '"2024-01-01T23:30:00.000+0000"'), None),
    (12, GOOD.replace('1704151800000', '"yesterday"'), "malformed"),
    (13, GOOD.replace('"noOfTransactions":null', '"noOfTransactions":"many"'), "malformed"),
    (14, GOOD.replace('"countryOfTransaction":"Egypt"', '"countryOfTransaction":null'), "null_country"),
    (15, GOOD.replace('"countryOfTransaction":"Egypt",', ''), "null_country"),
    (16, GOOD.replace('"creditCardId":"CC-1"', '"creditCardId":null'), "null_card"),
    (17, GOOD.replace('"creditCardId":"CC-1"', '"creditCardId":null').replace("Egypt", "Afghanistan"), None),
    (18, GOOD.replace('"purchaseDate":1704151800000', '"purchaseDate":null'), "null_date"),
    (19, GOOD.replace('"purchaseDate":1704151800000', '"purchaseDate":null').replace("Egypt", "Iran (Islamic Republic of)"), None),
    (20, GOOD.replace('"purchaseDate":1704151800000', '"purchaseDate":null').replace("Egypt", "afghanistan"), "null_date"),
    (21, GOOD.replace('"amount":12.5,', ''), None),
    (22, GOOD.replace('{', '{"channel":"web","device":{"id":"d-1"},"tags":["a"],', 1), None),
    (24, GOOD + GOOD, "malformed"),
    (25, GOOD + "," + GOOD, "malformed"),
    (26, GOOD + "}", "malformed"),
    (27, GOOD + " junk}", "malformed"),
    (28, GOOD.replace('"', "'"), "malformed"),
    (29, GOOD.replace('1704151800000', '"2024-01-01T23:30:00.123456+00:00"'), None),
    (30, GOOD.replace('1704151800000', '"2024-01-02T00:30+01"'), None),
    (31, GOOD.replace('1704151800000', '"2024-01-01T23:30:00"'), "malformed"),
    (32, GOOD.replace('12.5', '"NaN"'), "malformed"),
    (33, GOOD.replace('12.5', '"Infinity"'), "malformed"),
    (34, GOOD.replace('12.5', '"12.5d"'), "malformed"),
    (35, GOOD.replace('12.5', '1e40'), None),
    (36, GOOD.replace('12.5', '1e400'), "malformed"),
    (37, GOOD + "] junk", "malformed"),
    (38, GOOD + '],[{"a":1}', "malformed"),
    (39, GOOD + ',{"_end":"end"}]', "malformed"),
    (40, GOOD + ']', "malformed"),
    (41, '{}', "null_country"),
    (42, GOOD.replace('{', '{"_end":"end",', 1), None),
    (23, GOOD.replace('"countryOfTransaction":"Egypt"', '"countryOfTransaction":""'), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [("k", v, "cc-trans", 0, off, T0) for off, v, _ in CASES]
    rows.append(("k", GOOD, "cc-trans", 0, 1, T0))  # an identical copy of offset 1
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    return df, {r["offset"]: r for r in classify_records(df).collect()}


def test_causes(classified):
    _, by_offset = classified
    for off, _, cause in CASES:
        assert by_offset[off]["cause"] == cause, off


def test_decoded_fields(classified):
    _, r = classified
    assert r[1]["amount"] == 12.5 and r[1]["card_id"] == "CC-1" and r[1]["txn_count"] is None
    assert r[1]["purchase_ts"] == dt.datetime(2024, 1, 1, 23, 30)
    assert r[8]["item"] == "book"
    assert r[9]["amount"] == 12.5
    assert r[35]["amount"] == 1e40
    assert r[11]["purchase_ts"] == dt.datetime(2024, 1, 1, 23, 30)
    assert r[21]["amount"] == 0.0
    assert r[29]["purchase_ts"] == dt.datetime(2024, 1, 1, 23, 30, 0, 123456)
    assert r[30]["purchase_ts"] == dt.datetime(2024, 1, 1, 23, 30)
    assert r[23]["country"] == ""
    assert r[1]["arrival_ts"] == T0.replace(tzinfo=None)


def test_valid_and_rejected_partition_distinct_records(classified):
    df, _ = classified
    valid, rejected = decode_transactions(df)
    v = {r["offset"] for r in valid.collect()}
    q = {r["offset"] for r in rejected.collect()}
    assert valid.count() == len(v) and rejected.count() == len(q)
    assert not v & q and v | q == {off for off, _, _ in CASES}


def test_sums_hold_every_amount(spark):
    rows = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e300), ("b", 5.0), ("c", -1e19), ("d", None)],
                                 "card string, amount double")
    got = dict(map(tuple, rows.groupBy("card").agg(exact_sum("amount")).collect()))
    assert got == {"a": 0.3, "b": 1e300, "c": -1e19, "d": None}
