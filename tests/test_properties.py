"""Property tests: screening of random small transaction sets equals a
brute-force version written row by row, obeys the row-count laws of both
hour-rule modes, and does not depend on the number of shuffle partitions.
All generated transactions are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsentry.operators.rules import BANNED_COUNTRIES, DEPLOYED_RULES, INTENDED_RULES
from cardsentry.operators.screening import screen
from cardsentry.sources.tables import TXN_SCHEMA

BASE = dt.datetime(2024, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
PERIOD = dt.timedelta(minutes=15)
LIMIT = 3

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),                                   # card
        st.sampled_from(["Egypt", "Afghanistan", "Iran (Islamic Republic of)", "Iran"]),
        st.integers(min_value=0, max_value=59),                             # purchase minute past 23:00
        st.integers(min_value=0, max_value=44 * 60),                        # arrival second past 23:00
    ),
    min_size=1, max_size=25,
)


def brute_force(rows, mode, limit):
    """Row-by-row screening: a dictionary of counters per (card, period)."""
    out = []
    counters = defaultdict(int)
    for seq, (card, country, pminute, asecond) in sorted(enumerate(rows), key=lambda r: (r[1][3], r[0])):
        banned = country in BANNED_COUNTRIES
        late = pminute >= 30
        if banned:
            out.append((seq, "flagged", "country", None))
            continue
        hour_flag = (not late) if mode == "as_coded" else late
        if hour_flag:
            out.append((seq, "flagged", "hour", None))
            if mode == "intended":
                continue
        period = asecond // (15 * 60)
        counters[(card, period)] += 1
        n = counters[(card, period)]
        out.append((seq, "flagged", "velocity", n) if n > limit else (seq, "processed", None, n))
    return Counter(out)


def spark_screen(spark, rows, rules):
    data = [
        (seq, f"K{seq}", card, "item", 1.0, BASE + dt.timedelta(minutes=pm), "0", country, "S", None,
         BASE + dt.timedelta(seconds=asec))
        for seq, (card, country, pm, asec) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, TXN_SCHEMA)
    out = screen(df, rules.with_(max_txns=LIMIT), tiebreak=("seq",), record_id=None)
    return Counter((r["seq"], r["route"], r["reason"], r["txn_count"]) for r in out.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_matches_brute_force_and_laws(spark, rows):
    for rules in (DEPLOYED_RULES, INTENDED_RULES):
        got = spark_screen(spark, rows, rules)
        assert got == brute_force(rows, rules.mode, LIMIT)
        allowed = [r for r in rows if r[1] not in BANNED_COUNTRIES]
        hour_flags = sum(1 for r in allowed if r[2] < 30)
        if rules.mode == "as_coded":
            assert sum(got.values()) == len(rows) + hour_flags
        else:
            assert sum(got.values()) == len(rows)
        per_group = Counter()
        for (seq, route, _, _), k in got.items():
            if route == "processed":
                card, _, _, asec = rows[seq]
                per_group[(card, asec // 900)] += k
        assert all(v <= LIMIT for v in per_group.values())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_independent_of_shuffle_partitions(spark, rows):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_screen(spark, rows, DEPLOYED_RULES)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_screen(spark, rows, DEPLOYED_RULES)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
