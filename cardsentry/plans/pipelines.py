"""Screening pipelines over the record log and the landed transactions.

Each pipeline is a single DataFrame plan: decoding is narrow, and whole rows are
shuffled once, to be counted by card and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.cardhash import card_partition
from cardsentry.functions.timecols import MICROS_PER_SECOND
from cardsentry.operators.rules import DEPLOYED_RULES, ScreenRules
from cardsentry.operators.screening import (
    COUNTRY, FLAGGED, FORWARDED, HOUR, hour_flag_condition, log_slice, screen, screen_by_card, screen_by_stream_time,
)
from cardsentry.sources.records import (
    DECODED_COLUMNS, RECORD_ID, banned_match, classify_records, valid_transactions,
)

ROUTED_RECORD_COLUMNS = DECODED_COLUMNS + ["route", "reason"]
TXN_COLUMNS = [
    "seq", "key", "card_id", "item", "amount", "purchase_ts", "zip_code", "country",
    "store_id", "txn_count", "arrival_ts",
]
ROUTED_TXN_COLUMNS = TXN_COLUMNS + ["route", "reason"]

# Number of partitions of the by-card topic.
BY_CARD_PARTITIONS = 12


def decoded_records(records: DataFrame, rules: ScreenRules = DEPLOYED_RULES) -> DataFrame:
    """Valid transactions of the record log, copies not yet removed (the
    screening shuffle removes them)."""
    return valid_transactions(classify_records(records, rules.banned))


# Columns that screening only passes on.
CARRIED = ("key", "item", "amount", "zip_code", "store_id")


def screen_records(records: DataFrame, rules: ScreenRules = DEPLOYED_RULES,
                   initial_counts: DataFrame | None = None, carry: Sequence[str] = CARRIED) -> DataFrame:
    """The screening application over raw records: decode, drop rejected
    records, flag by country and hour, count per card and period, route.

    Counting order within a card's period is (clock, partition, offset);
    copies of a record count once; redelivered records (new offsets) count
    separately.  ``initial_counts`` (card_id, window_start, txn_count)
    continues counts from restored counter state.  ``carry`` names the columns
    to pass on beside those that the rules read; fewer make a smaller shuffle."""
    columns = [c for c in DECODED_COLUMNS if c in carry or c not in CARRIED]
    return screen(decoded_records(records, rules).select(*columns), rules, tiebreak=("partition", "offset", "topic"),
                  record_id=RECORD_ID, initial_counts=initial_counts)


def screenable_txns(txns: DataFrame, rules: ScreenRules = DEPLOYED_RULES) -> DataFrame:
    """Landed transactions the rules can judge: a country is required, and an
    allowed purchase also needs a card and a purchase time."""
    banned = banned_match(F.col("country"), rules.banned)
    ok = F.col("country").isNotNull() & (
        banned | (F.col("card_id").isNotNull() & F.col("purchase_ts").isNotNull())
    )
    return txns.filter(ok)


def screen_txns(txns: DataFrame, rules: ScreenRules = DEPLOYED_RULES) -> DataFrame:
    """The screening application over landed typed transactions (unique by
    ``seq``; counting order (clock, seq))."""
    out = screen(screenable_txns(txns, rules), rules, tiebreak=("seq",), record_id=None)
    return out.select(*ROUTED_TXN_COLUMNS)


def screen_stateless(records: DataFrame, rules: ScreenRules = DEPLOYED_RULES,
                     n_partitions: int = BY_CARD_PARTITIONS) -> DataFrame:
    """Stage one: country and hour flags, and every allowed row forwarded to
    the by-card topic with its card partition.  Copies of a record count
    once."""
    txns = decoded_records(records, rules).dropDuplicates(RECORD_ID)
    banned = banned_match(F.col("country"), rules.banned)
    hour = ~banned & F.coalesce(hour_flag_condition(rules), F.lit(False))
    forward = ~banned if rules.mode == "as_coded" else ~banned & ~hour
    outcome = "struct<route:string,reason:string,card_partition:int>"
    outs = F.array(
        F.when(banned, F.struct(F.lit(FLAGGED), F.lit(COUNTRY), F.lit(None).cast("int"))),
        F.when(hour, F.struct(F.lit(FLAGGED), F.lit(HOUR), F.lit(None).cast("int"))),
        F.when(forward, F.struct(F.lit(FORWARDED), F.lit(None).cast("string"),
                                 card_partition(F.col("card_id"), n_partitions))),
    ).cast(f"array<{outcome}>")
    out = txns.select("*", F.explode(outs).alias("_o")).filter(F.col("_o").isNotNull())
    return out.select(
        *DECODED_COLUMNS,
        F.col("_o.route").alias("route"),
        F.col("_o.reason").alias("reason"),
        F.col("_o.card_partition").alias("card_partition"),
    )


def screen_stateful(txns: DataFrame, rules: ScreenRules = DEPLOYED_RULES) -> DataFrame:
    """Stage two over by-card transactions: count and route every row with a
    card; the count replaces any incoming one."""
    return screen_by_card(txns, rules, tiebreak=("seq",)).select(*ROUTED_TXN_COLUMNS)


def fixture_txns(events: DataFrame) -> DataFrame:
    """Stand-in transactions derived from a generic ``events`` table
    (event_id, ts, user_id, event_type, value, props with a numeric field
    ``k``): each user becomes a card, ``k`` picks the country, zip code and
    store, and the arrival clock runs 720 times faster than the purchase
    clock from 2024-01-01, so that 30 days of purchases fit in four
    15-minute counting periods and the velocity rule has work to do."""
    k = F.get_json_object(F.col("props"), "$.k").try_cast("int")
    k25 = F.pmod(k, F.lit(25))
    base_us = 1_704_067_200 * MICROS_PER_SECOND  # 2024-01-01 00:00:00 UTC
    # events.ts carries no zone; read it as a UTC wall clock.
    ts_us = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)") \
        if dict(events.dtypes).get("ts") == "timestamp_ntz" else F.unix_micros(F.col("ts"))
    elapsed = ts_us - F.lit(base_us)
    arrival_us = F.lit(base_us) + F.floor(elapsed / F.lit(720)).cast("long")
    return events.select(
        F.col("event_id").cast("long").alias("seq"),
        F.concat(F.lit("K"), F.col("event_id").cast("string")).alias("key"),
        F.concat(F.lit("CC-"), F.col("user_id").cast("string")).alias("card_id"),
        F.col("event_type").cast("string").alias("item"),
        F.col("value").cast("double").alias("amount"),
        F.timestamp_micros(ts_us).alias("purchase_ts"),
        F.lpad(k.cast("string"), 5, "0").alias("zip_code"),
        F.when(k25 == 0, F.lit("Afghanistan"))
        .when(k25 == 1, F.lit("Iran (Islamic Republic of)"))
        .otherwise(F.concat(F.lit("NATION_"), k25.cast("string"))).alias("country"),
        F.concat(F.lit("S"), F.pmod(k, F.lit(10)).cast("string")).alias("store_id"),
        F.lit(None).cast("int").alias("txn_count"),
        F.timestamp_micros(arrival_us).alias("arrival_ts"),
    )


def with_arrival_time(df: DataFrame, clock=None) -> DataFrame:
    """Stamp rows with the time they are read (``current_timestamp()``, one
    value per query or micro-batch), or with the column ``clock`` for
    repeatable replays."""
    return df.withColumn("arrival_ts", F.current_timestamp() if clock is None else F.col(clock))


def screen_records_wall_clock(records: DataFrame, rules: ScreenRules = DEPLOYED_RULES) -> DataFrame:
    """Screening as deployed live: the velocity clock is the wall-clock time
    each record is read, not its log time.  A backlog read at once lands in a
    single counting period and is over-flagged, exactly as deployed."""
    txns = with_arrival_time(decoded_records(records, rules))
    out = screen(txns, rules, tiebreak=("partition", "offset", "topic"), record_id=RECORD_ID, slices=log_slice())
    return out.select(*ROUTED_RECORD_COLUMNS)


def screen_records_stream_time_reset(records: DataFrame, rules: ScreenRules = DEPLOYED_RULES,
                                     n_partitions: int = BY_CARD_PARTITIONS) -> DataFrame:
    """Screening with the deployed reset timing: each by-card partition zeroes its
    counters just after a record that passes a period boundary."""
    return screen_by_stream_time(decoded_records(records, rules), rules, n_partitions).select(*ROUTED_RECORD_COLUMNS)
