"""Reports that look again at the velocity rule: what its resets hide, and what its
breaches are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.timecols import MICROS_PER_MILLI, window_start_micros
from cardsentry.operators.rules import ScreenRules
from cardsentry.operators.screening import PROCESSED, VELOCITY, number_in_slices, screen, time_slice
from cardsentry.plans.reports import counted_rows
from cardsentry.sources.records import RECORD_ID, classify_records


def missed_velocity_records(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Processed records that have more than the allowed purchases of their card in
    the full period before them, because the count was reset in between.

    Each purchase of the period before is placed a second time, one period later.
    There it marks the moment from which it no longer counts as recent.  A record's
    place among purchases and marks thus gives its recent purchases.  Places are
    found slice by slice, so a busy card is spread over many tasks, and only cards
    that could pass the limit across a reset take part."""
    length, clock = int(rules.period_ms) * MICROS_PER_MILLI, F.col(rules.clock)
    rows = counted_rows(screened).select(*RECORD_ID, "card_id", rules.clock, "txn_count", "route",
                                         window_start_micros(clock, rules.period_ms).alias("window"), F.lit(0).alias("past"))
    totals = rows.groupBy("card_id", "window").agg(F.max("txn_count").cast("long").alias("n"))
    both = F.array(F.struct("window", F.col("n").alias("own"), F.lit(0).cast("long").alias("before")),
                   F.struct((F.col("window") + length).alias("window"), F.lit(0).cast("long").alias("own"), F.col("n").alias("before")))
    busy = (totals.select("card_id", F.inline(both)).groupBy("card_id", "window")
            .agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
            .filter(f"own > 0 and before > 0 and own + before > {int(rules.max_txns)}").drop("own"))
    marks = rows.withColumns({rules.clock: F.timestamp_micros(F.unix_micros(clock) + length),
                              "window": F.col("window") + length, "past": F.lit(1)})
    placed = number_in_slices(
        rows.unionByName(marks).join(busy, ["card_id", "window"])
        .withColumns({"_slice": time_slice(rules), "_counted": F.lit(True)}),
        ["card_id", "window"], [clock, F.desc("past"), *map(F.col, ("partition", "offset", "topic"))])
    # Of the rows up to this one, txn_count are purchases and the others marks.
    recent = F.col("txn_count") + F.col("before") - (F.col("_n") - F.col("txn_count"))
    return (placed.filter((F.col("past") == 0) & (F.col("route") == PROCESSED)).withColumn("recent_count", recent)
            .filter(F.col("recent_count") > int(rules.max_txns))
            .select(*RECORD_ID, "card_id", rules.clock, "txn_count", "recent_count"))


def review_velocity_breaches(records: DataFrame, rules: ScreenRules) -> DataFrame:
    """Each velocity breach with its counted records in three groups: redelivered,
    late by more than a period, and prompt; and whether it stands on the prompt ones.

    Records of equal key and value belong to one card.  So the first delivery of a
    payload is looked up by a digest, and only among the records of cards that have a
    breach; payloads themselves are not shuffled."""
    payload = F.unhex(F.md5(F.to_json(F.struct("key", "value")))).alias("payload")
    valid = classify_records(records, rules.banned).filter(F.col("cause").isNull()).select(
        *RECORD_ID, "card_id", "country", "purchase_ts", "txn_count", "arrival_ts", payload)
    rows = counted_rows(screen(valid, rules, record_id=RECORD_ID)).select(
        *RECORD_ID, "card_id", "purchase_ts", "arrival_ts", "payload", "reason",
        F.timestamp_micros(window_start_micros(rules.clock, rules.period_ms)).alias("window_start"))
    breaches = rows.filter(F.col("reason") == VELOCITY).select("card_id", "window_start").distinct()
    first = Window.partitionBy("payload").orderBy("arrival_ts", "partition", "offset", "topic")
    suspects = rows.join(breaches.select("card_id").distinct(), "card_id", "left_semi").withColumn(
        "delivery", F.row_number().over(first))
    again = F.col("delivery") > 1
    delay = F.unix_micros("arrival_ts") - F.unix_micros("purchase_ts")
    late = ~again & (delay > int(rules.period_ms) * MICROS_PER_MILLI)
    return (suspects.join(breaches, ["card_id", "window_start"]).groupBy("card_id", "window_start").agg(
        F.count("*").alias("counted"), F.count_if(again).alias("redelivered"), F.count_if(late).alias("late"),
        F.count_if(~again & ~late).alias("prompt")).withColumn("stands", F.col("prompt") > int(rules.max_txns)))


def impossible_travel_records(valid: DataFrame, within_ms: int) -> DataFrame:
    """Purchases made less than ``within_ms`` after the same card's previous purchase,
    which was in another country.  ``valid`` has each record once.

    The previous purchase is looked for in the same stretch of time and the one
    before, so a card's purchases are spread over many tasks."""
    length = int(within_ms) * MICROS_PER_MILLI
    at = F.unix_micros("purchase_ts")
    rows = (valid.filter(F.col("card_id").isNotNull() & F.col("purchase_ts").isNotNull() & (F.trim("country") != ""))
            .select(*RECORD_ID, "card_id", "purchase_ts", "country", F.floor(at / length).cast("long").alias("stretch")))
    twice = rows.select("*", F.explode(F.array("stretch", F.col("stretch") + 1)).alias("seen_in"))
    order = Window.partitionBy("card_id", "seen_in").orderBy("purchase_ts", *RECORD_ID)
    before = F.lag(F.struct("partition", "offset", "purchase_ts", "country")).over(order)
    same = lambda country: F.translate(F.trim(country), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    near = at - F.unix_micros("before.purchase_ts") < length
    return (twice.withColumn("before", before).filter(F.col("seen_in") == F.col("stretch"))
            .filter(near & (same(F.col("country")) != same(F.col("before.country"))))
            .select(*RECORD_ID, "card_id", "purchase_ts", "country",
                    *(F.col(f"before.{c}").alias(f"previous_{c}") for c in ("partition", "offset", "purchase_ts", "country"))))
