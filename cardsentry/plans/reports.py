"""Reports over screening output and the record log.

Every report is a grouped aggregate with map-side partial aggregation, so
its shuffle carries at most one row per group per task, and a hot card or
day never funnels raw rows into one task.  Only fixed dimensions (24 hours,
the limits 1-50, the by-card partitions) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.money import exact_sum
from cardsentry.functions.timecols import MICROS_PER_SECOND, is_late_night, local_hour, utc_date, window_start
from cardsentry.operators.rules import BANNED_COUNTRIES, ScreenRules
from cardsentry.operators.screening import (
    COUNTRY, FLAGGED, HOUR, OUTCOMES, PROCESSED, REJECTED, VELOCITY, outcomes_by_record,
)
from cardsentry.sources.records import RECORD_ID, banned_match, classify_records, drop_record_copies


def _count() -> F.Column:
    return F.count(F.lit(1))


def _sum_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def counted_rows(screened: DataFrame) -> DataFrame:
    """Rows the velocity counter counted: processed or flagged for velocity."""
    return screened.filter((F.col("route") == PROCESSED) | (F.col("reason") == VELOCITY))


def counted_periods(transactions: DataFrame, rules: ScreenRules) -> DataFrame:
    """Per card and counting period, how many rows the velocity counter counts.

    A row's position within its period never matters to a report that only needs
    totals: a period with n counted rows has n less the limit velocity flags."""
    return transactions.filter(F.col("card_id").isNotNull()).groupBy(
        "card_id", window_start(rules.clock, rules.period_ms).alias("window_start")).agg(_count().alias("counted"))


def allowed_records(valid: DataFrame, rules: ScreenRules) -> DataFrame:
    """Distinct valid records outside the banned countries: as coded, the ones
    that are counted."""
    return drop_record_copies(valid.filter(~banned_match(F.col("country"), rules.banned)))


def card_window_counts(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Per card and counting period: counted rows and the first velocity flag."""
    counted = counted_rows(screened)
    limit = int(rules.max_txns)
    return counted.groupBy("card_id", window_start(rules.clock, rules.period_ms).alias("window_start")).agg(
        _count().alias("counted"),
        F.min(F.when(F.col("txn_count") == limit + 1, F.struct("partition", "offset"))).alias("_first"),
    )


def velocity_breaches(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Card periods in which the card passed the limit, by how much, and the
    record that first passed it."""
    limit = int(rules.max_txns)
    return card_window_counts(screened, rules).filter(F.col("counted") > limit).select(
        "card_id", "window_start", "counted",
        (F.col("counted") - F.lit(limit)).alias("flagged"),
        F.col("_first.partition").alias("first_flag_partition"),
        F.col("_first.offset").alias("first_flag_offset"),
    )


def card_peak_velocity(periods: DataFrame) -> DataFrame:
    """Each card's busiest counting period (earliest on ties), its number of
    periods with counted rows and all its counted rows."""
    return periods.groupBy("card_id").agg(
        F.max("counted").alias("peak"),
        F.min_by("window_start", F.struct(-F.col("counted"), F.col("window_start"))).alias("peak_window_start"),
        _count().alias("windows"),
        F.sum("counted").alias("counted"),
    )


def top_velocity_cards(periods: DataFrame, rules: ScreenRules, k: int = 100) -> DataFrame:
    """The ``k`` cards with the most velocity flags (ties by card id)."""
    limit = int(rules.max_txns)
    per = periods.filter(F.col("counted") > limit).groupBy("card_id").agg(
        F.sum(F.col("counted") - limit).alias("velocity_flags"))
    order = [F.col("velocity_flags").desc(), F.col("card_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "card_id", "velocity_flags")


def banned_country_cards(valid: DataFrame, rules: ScreenRules) -> DataFrame:
    """Cards with purchases in banned countries: how many, when, and how much."""
    banned = drop_record_copies(valid.filter(banned_match(F.col("country"), rules.banned) & F.col("card_id").isNotNull()))
    return banned.groupBy("card_id").agg(
        _count().alias("banned_records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        exact_sum("amount").alias("amount_total"),
    )


def active_cards_per_window(periods: DataFrame, rules: ScreenRules) -> DataFrame:
    """Per counting period: cards the counter tracks, counted rows, cards over
    the limit and velocity flags -- the size of the counter state."""
    over = F.greatest(F.col("counted") - int(rules.max_txns), F.lit(0))
    return periods.groupBy("window_start").agg(
        _count().alias("cards"),
        F.sum("counted").alias("counted"),
        _sum_if(over > 0).alias("over_limit_cards"),
        F.sum(over).cast("long").alias("velocity_flags"),
    )


def outcome_counts(screened: DataFrame, *keys) -> DataFrame:
    """Output rows per route and reason (and any extra keys)."""
    return screened.groupBy(*keys, "route", "reason").agg(_count().alias("rows"))


def daily_flag_summary(screened: DataFrame) -> DataFrame:
    """Per UTC arrival date, route and reason: rows, amount and cards."""
    return screened.groupBy(utc_date("arrival_ts").alias("day"), "route", "reason").agg(
        _count().alias("rows"),
        exact_sum("amount").alias("amount_total"),
        F.countDistinct("card_id").alias("cards"),
    )


def _record_outcome(screened: DataFrame, rules: ScreenRules):
    """A valid record's one terminal row: its country flag, or its counted
    row.  As coded every allowed record is counted, so these rows stand one
    to one for the valid records."""
    if rules.mode != "as_coded":
        raise ValueError("record counts from output rows need the as-coded rules")
    return (F.col("reason") == COUNTRY) | (F.col("route") == PROCESSED) | (F.col("reason") == VELOCITY)


def flag_rate_by_country(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Per country as sent: valid records and output rows by reason."""
    return screened.groupBy("country").agg(
        _sum_if(_record_outcome(screened, rules)).alias("records"),
        _sum_if(F.col("reason") == COUNTRY).alias("country_flags"),
        _sum_if(F.col("reason") == HOUR).alias("hour_flags"),
        _sum_if(F.col("reason") == VELOCITY).alias("velocity_flags"),
        _sum_if(F.col("route") == PROCESSED).alias("processed"),
    )


def flag_counts_by_store(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Per store: valid records, flagged and processed rows, processed
    amount."""
    processed = F.col("route") == PROCESSED
    out = screened.groupBy("store_id").agg(
        _sum_if(_record_outcome(screened, rules)).alias("records"),
        _sum_if(F.col("route") == FLAGGED).alias("flagged"),
        _sum_if(processed).alias("processed"),
        exact_sum(F.when(processed, F.col("amount"))).alias("amount_processed"),
    )
    return out.withColumn("amount_processed", F.coalesce("amount_processed", F.lit(0.0)))


def late_arrival_summary(decoded: DataFrame) -> DataFrame:
    """Per UTC arrival date: records with a purchase time, those arriving
    over 15 minutes after purchase, the largest delay in whole seconds and
    those stamped before their purchase."""
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("purchase_ts")
    rows = decoded.filter(F.col("purchase_ts").isNotNull()).select(
        utc_date("arrival_ts").alias("day"), lag_us.alias("lag_us")
    )
    return rows.groupBy("day").agg(
        _count().alias("records"),
        _sum_if(F.col("lag_us") > 15 * 60 * MICROS_PER_SECOND).alias("late_records"),
        F.floor(F.max("lag_us") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_lag_seconds"),
        _sum_if(F.col("lag_us") < 0).alias("early_records"),
    )


def hour_rule_profile(decoded: DataFrame, banned=BANNED_COUNTRIES, tz: str | None = None) -> DataFrame:
    """Per UTC purchase hour (all 24): allowed records, and how many the hour
    rule flags as coded (not late) and as intended (late)."""
    allowed = decoded.filter(~banned_match(F.col("country"), banned) & F.col("purchase_ts").isNotNull())
    late = is_late_night("purchase_ts", tz)
    per = allowed.groupBy(local_hour("purchase_ts").alias("hour")).agg(
        _count().alias("records"), _sum_if(~late).alias("flags_as_coded"), _sum_if(late).alias("flags_intended")
    )
    hours = decoded.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(F.broadcast(per), "hour", "left")
    return out.select(
        "hour", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "flags_as_coded", "flags_intended")]
    )


def card_key_mismatches(decoded: DataFrame) -> DataFrame:
    """Cards with records under a null key or a key other than the card."""
    other = F.col("key").isNotNull() & (F.col("key") != F.col("card_id"))
    per = decoded.filter(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        _count().alias("records"),
        _sum_if(F.col("key").isNull()).alias("null_key_records"),
        _sum_if(other).alias("other_key_records"),
        F.countDistinct(F.when(other, F.col("key"))).alias("other_keys"),
    )
    return per.filter((F.col("null_key_records") + F.col("other_key_records")) > 0)


def approx_distinct_cards_per_day(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival date: exact records and a HyperLogLog++ estimate of
    distinct cards (relative standard deviation ``rsd``)."""
    return decoded.filter(F.col("card_id").isNotNull()).groupBy(utc_date("arrival_ts").alias("day")).agg(
        _count().alias("records"), F.approx_count_distinct("card_id", rsd).alias("approx_cards")
    )


def approx_amount_quantiles_by_country(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: records and approximate 50th, 90th and 99th percentile
    amounts (Greenwald-Khanna summaries merged across tasks; rank error about
    1/accuracy of the group)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = decoded.groupBy("country").agg(_count().alias("records"), q.alias("_q"))
    return per.select("country", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_cards(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards holding at least ``share`` of all records with a card.  Counts
    are exact (a partial aggregate per card); the total is a scalar
    subquery."""
    cards = decoded.filter(F.col("card_id").isNotNull())
    total = cards.select(F.count(F.lit(1))).scalar()
    per = cards.groupBy("card_id").agg(_count().alias("approx_records"))
    return per.filter(F.col("approx_records") >= F.lit(share) * total)


def velocity_threshold_sweep(periods: DataFrame, max_limit: int = 50) -> DataFrame:
    """For every limit L in 1..``max_limit``: rows whose count exceeds L and
    cards with such a row.  All limits are sums of one pass over the periods."""
    limits = range(1, max_limit + 1)
    cards = periods.groupBy("card_id").agg(
        F.max("counted").alias("peak"),
        *(F.sum(F.greatest(F.col("counted") - n, F.lit(0))).alias(f"over_{n}") for n in limits))
    zero = F.lit(0).cast("long")
    total = cards.agg(F.array(*(F.struct(
        F.lit(n).alias("max_txns"), F.coalesce(F.sum(f"over_{n}"), zero).alias("flagged_rows"),
        F.coalesce(_sum_if(F.col("peak") > n), zero).alias("flagged_cards")) for n in limits)).alias("limits"))
    return total.select(F.inline("limits"))


def card_velocity_by_purchase_day(screened: DataFrame) -> DataFrame:
    """Per card and UTC purchase date: counted rows, velocity flags, and the flags
    of records that arrived over 15 minutes after the purchase."""
    flagged = F.coalesce(F.col("reason") == VELOCITY, F.lit(False))
    late = F.unix_micros("arrival_ts") - F.unix_micros("purchase_ts") > 15 * 60 * MICROS_PER_SECOND
    return counted_rows(screened).groupBy("card_id", utc_date("purchase_ts").alias("purchase_day")).agg(
        _count().alias("counted"), _sum_if(flagged).alias("velocity_flags"), _sum_if(flagged & late).alias("late_flags"))


def common_purchase_points(allowed: DataFrame, rules: ScreenRules) -> DataFrame:
    """Per store: its cards, and those used there before the period in which they
    first passed the velocity limit."""
    hits = counted_periods(allowed, rules).filter(F.col("counted") > int(rules.max_txns)).groupBy("card_id").agg(
        F.min("window_start").alias("hit"))
    visits = allowed.filter(F.col("store_id").isNotNull()).groupBy("store_id", "card_id").agg(
        F.min(rules.clock).alias("first_use"))
    stores = visits.join(hits, "card_id", "left").groupBy("store_id").agg(
        _count().alias("cards"), _sum_if(F.col("first_use") < F.col("hit")).alias("hit_cards"))
    return stores.withColumn("hit_share", F.col("hit_cards") / F.col("cards"))


def rule_change_impact(records: DataFrame, now: ScreenRules, rule_sets: Sequence[ScreenRules]) -> DataFrame:
    """What each of ``rule_sets`` would change against the rules in force: distinct
    records and their cards per outcome before and after.  Cards are those of records
    with an output row on either side."""
    classified = classify_records(records)
    readable = F.col("cause").isNull() | F.col("cause").isin("null_card", "null_date")
    records = outcomes_by_record(classified.withColumn("readable", readable), [now, *rule_sets])
    # Few rows for each card; they meet once, and are only then spread over the rule sets.
    patterns = records.groupBy("card_id", "outcomes").agg(F.count("*").alias("records")).repartition("card_id")
    name = lambda place: F.get(F.array(*map(F.lit, OUTCOMES)), F.substring("outcomes", place + 1, 1).cast("int"))
    changes = F.array(*(F.struct(F.lit(r.name).alias("rule_set"), name(0).alias("before"), name(i).alias("after"))
                        for i, r in enumerate(rule_sets, 1))).cast("array<struct<rule_set:string,before:string,after:string>>")
    per_card = patterns.select("card_id", "records", F.inline(changes)).groupBy("card_id", "rule_set", "before", "after").agg(
        F.sum("records").alias("records"))
    kept = (F.col("before") != REJECTED) | (F.col("after") != REJECTED)
    return per_card.groupBy("rule_set", "before", "after").agg(
        F.sum("records").alias("records"), F.count(F.when(kept, F.col("card_id"))).alias("cards"))
