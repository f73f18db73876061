"""Queries without exact reference SQL, checked against brute-force
results: sketches within their stated error, wire exports by round trip,
the rule sweep against the single-rule jobs, and the reset variants on
hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardsentry.operators.rules import DEPLOYED_RULES, rules_from_table
from cardsentry.plans import jobs
from cardsentry.plans.pipelines import screen_records, screen_records_stream_time_reset, screen_records_wall_clock
from cardsentry.sources.tables import RECORD_SCHEMA, read_table
from tests.compare import spark_rows


def _decoded(spark, folder):
    return jobs.decode_card_records(spark, folder).collect()


def test_approx_distinct_cards_within_five_percent(spark, sf01):
    exact = defaultdict(set)
    for r in _decoded(spark, sf01):
        if r["card_id"] is not None:
            exact[r["arrival_ts"].date()].add(r["card_id"])
    got = {r["day"]: r["approx_cards"] for r in jobs.approx_distinct_cards_per_day(spark, sf01).collect()}
    assert set(got) == set(exact)
    for day, cards in exact.items():
        assert abs(got[day] - len(cards)) <= 0.05 * len(cards), day


def test_approx_quantiles_within_one_percent_of_rank(spark, sf01):
    amounts = defaultdict(list)
    for r in _decoded(spark, sf01):
        amounts[r["country"]].append(r["amount"])
    for row in jobs.approx_amount_quantiles_by_country(spark, sf01).collect():
        values = sorted(amounts[row["country"]])
        n = len(values)
        assert row["records"] == n
        slack = max(1, int(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (row["country"], name)


def test_approx_heavy_cards_bounds(spark, sf01):
    counts = Counter(r["card_id"] for r in _decoded(spark, sf01) if r["card_id"] is not None)
    n = sum(counts.values())
    got = {r["card_id"]: r["approx_records"] for r in jobs.approx_heavy_cards(spark, sf01).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(k - counts[c]) <= 0.001 * n for c, k in got.items())


def test_exports_round_trip(spark, sf01):
    screened = {(r["topic"], r["partition"], r["offset"], r["route"], r["reason"]): r
                for r in jobs.screen_transactions(spark, sf01).collect()}
    for route, fn in (("flagged", jobs.export_flagged_records), ("processed", jobs.export_processed_records)):
        out = fn(spark, sf01).collect()
        assert len(out) == sum(1 for k in screened if k[3] == route)
        for r in out:
            reason = r["reason"] if route == "flagged" else None
            src = screened[(r["topic"], r["partition"], r["offset"], route, reason)]
            v = json.loads(r["value"])
            assert r["key"] == src["key"]
            assert set(v) == {"creditCardId", "itemPurchased", "amount", "purchaseDate", "zipCode",
                              "countryOfTransaction", "storeId", "noOfTransactions"}
            assert v["creditCardId"] == src["card_id"] and v["itemPurchased"] == src["item"]
            assert v["amount"] == src["amount"] and v["noOfTransactions"] == src["txn_count"]
            assert v["countryOfTransaction"] == src["country"] and v["zipCode"] == src["zip_code"]
            want_ms = None if src["purchase_ts"] is None else int(
                src["purchase_ts"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
            assert v["purchaseDate"] == want_ms
    totals = {r["card_id"]: r for r in jobs.card_totals(spark, sf01).collect()}
    for r in jobs.export_card_summaries(spark, sf01).collect():
        v = json.loads(r["value"])
        t = totals[r["key"]]
        assert v["creditCardId"] == r["key"] and v["totalNumberOfTransactions"] == t["total_txns"]
        assert math.isclose(v["purchaseTotal"], t["purchase_total"], rel_tol=1e-9, abs_tol=1e-9)


def test_rule_sweep_agrees_with_single_rule_jobs(spark, sf01):
    sweep = Counter()
    for r in jobs.screen_rule_sweep(spark, sf01).collect():
        sweep[(r["rule_set"], r["route"], r["reason"])] = r["rows"]
    for rule_set, fn in (("reference", jobs.screen_typed_transactions), ("intended", jobs.screen_typed_transactions_intended)):
        want = Counter((rule_set, r["route"], r["reason"]) for r in fn(spark, sf01).collect())
        assert {k: v for k, v in sweep.items() if k[0] == rule_set} == dict(want)
    # With no banned country, no row is flagged for country.
    assert not [k for k in sweep if k[0] == "no_country" and k[2] == "country"]


def _payload(card, minute):
    ms = int(dt.datetime(2024, 1, 1, 23, 40 + minute % 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return json.dumps({"creditCardId": card, "itemPurchased": "x", "amount": 1.0, "purchaseDate": ms,
                       "zipCode": "1", "countryOfTransaction": "Egypt", "storeId": "S", "noOfTransactions": None})


def test_stream_time_reset_counts_the_crossing_row_in_the_old_epoch(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 10, tzinfo=dt.timezone.utc)
    arrivals = [t0, t0 + dt.timedelta(minutes=1), t0 + dt.timedelta(minutes=6), t0 + dt.timedelta(minutes=7)]
    rows = [("k", _payload("CC-1", i), "cc-trans", 0, i, a) for i, a in enumerate(arrivals)]
    out = screen_records_stream_time_reset(spark.createDataFrame(rows, RECORD_SCHEMA))
    counts = sorted((r["offset"], r["txn_count"]) for r in out.filter(F.col("route") == "processed").collect())
    # The partition's first row, and its first one after 00:15, are counted with
    # what was before; the reset applies from the next row on.
    assert counts == [(0, 1), (1, 1), (2, 2), (3, 1)]


def test_wall_clock_puts_a_replay_in_one_period(spark, sf01):
    out = jobs.screen_wall_clock_live(spark, sf01).filter(F.col("route") == "processed")
    stamps = {r["arrival_ts"] for r in out.select("arrival_ts").distinct().collect()}
    assert len(stamps) == 1
    per_card = spark_rows(out.groupBy("card_id").agg(F.max("txn_count").alias("m"), F.count(F.lit(1)).alias("n"))
                          .select((F.col("m") == F.least(F.col("n"), F.lit(15))).alias("ok")))
    assert set(k[0] for k in per_card) == {True}


def test_rule_sweep_matches_row_by_row_screening(spark, sf01):
    """Every stored rule set, screened row by row in Python (zone rules from
    zoneinfo), gives the sweep's counts."""
    from zoneinfo import ZoneInfo

    txns = sorted(jobs.read_table(spark, sf01, "card_txns").collect(), key=lambda r: (r["arrival_ts"], r["seq"]))
    want = Counter()
    for rs in jobs.read_table(spark, sf01, "screen_rules").collect():
        banned = {b for b in (rs["banned"] or []) if b is not None}
        zone = ZoneInfo(rs["tz"] or "UTC")
        period_us = rs["period_ms"] * 1000
        counters = Counter()
        for t in txns:
            country = t["country"]
            if country is None:
                continue
            if country in banned:
                want[(rs["rule_set"], "flagged", "country")] += 1
                continue
            if t["card_id"] is None or t["purchase_ts"] is None:
                continue
            local = t["purchase_ts"].replace(tzinfo=dt.timezone.utc).astimezone(zone)
            late = (local.hour, local.minute) >= (23, 30)
            hour_flag = (not late) if rs["mode"] == "as_coded" else late
            if hour_flag:
                want[(rs["rule_set"], "flagged", "hour")] += 1
                if rs["mode"] == "intended":
                    continue
            us = int(t["arrival_ts"].replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
            counters[(t["card_id"], us - us % period_us)] += 1
            over = counters[(t["card_id"], us - us % period_us)] > rs["max_txns"]
            want[(rs["rule_set"], "flagged" if over else "processed", "velocity" if over else None)] += 1
    got = Counter({(r["rule_set"], r["route"], r["reason"]): r["rows"] for r in jobs.screen_rule_sweep(spark, sf01).collect()})
    assert got == want


def test_rule_change_impact_matches_screening_under_each_rule_set(spark, odd):
    """Each set's outcomes, taken from a screening of the log under that set alone."""
    records = read_table(spark, odd, "card_records")
    ids = {(r["topic"], r["partition"], r["offset"]) for r in records.collect()}

    def outcomes(rules):
        found, cards = defaultdict(list), {}
        for r in screen_records(records, rules).collect():
            key = r["topic"], r["partition"], r["offset"]
            found[key].append(r["reason"] or r["route"])
            cards[key] = r["card_id"]
        order = ["country", "hour", "velocity", "processed"]
        return {k: "+".join(sorted(found[k], key=order.index)) or "rejected" for k in ids}, cards

    now, now_cards = outcomes(DEPLOYED_RULES)
    want = {}
    for rules in rules_from_table(read_table(spark, odd, "screen_rules")):
        then, cards = outcomes(rules)
        groups = defaultdict(list)
        for k in ids:
            groups[rules.name, now[k], then[k]].append(now_cards.get(k) or cards.get(k))
        want |= {g: (len(found), len({c for c in found if c is not None})) for g, found in groups.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.rule_change_impact(spark, odd).collect()}
    assert got == want and len(want) > len({rule_set for rule_set, *_ in want})
