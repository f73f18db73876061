"""Named jobs over a folder of tables.

Every job takes ``(spark, folder)`` -- the folder holding the input tables
as ``<table>.parquet`` -- and returns the DataFrame it computes, without
collecting it.  The job names are the public catalogue of what this library
computes; ``cardsentry.plans.catalog`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import cards as C
from cardsentry.operators import screening as O
from cardsentry.operators import state as S
from cardsentry.operators.rules import INTENDED_RULES, DEPLOYED_RULES, rules_from_table
from cardsentry.operators.screening import FLAGGED, PROCESSED, flagged_twice
from cardsentry.plans import breaches as B
from cardsentry.plans import pipelines as P
from cardsentry.plans import quality as Q
from cardsentry.plans import reports as R
from cardsentry.sources import wirejobs as E
from cardsentry.sources.records import (
    audit_log, classify_records, decode_transactions, drop_record_copies, readable_transactions,
)
from cardsentry.sources.tables import read_records, read_table, read_txns, table_path


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "card_records"))


def _txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_txns(spark, table_path(folder, "card_txns"))


# --- ingest -----------------------------------------------------------------

def decode_card_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of the valid records, one per distinct record."""
    valid, _ = decode_transactions(_records(spark, folder))
    return valid


def quarantine_card_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records, one per distinct record, with their cause."""
    _, rejected = decode_transactions(_records(spark, folder))
    return rejected


# --- screening --------------------------------------------------------------

def screen_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The screening application as deployed, over the record log."""
    return P.screen_records(_records(spark, folder), DEPLOYED_RULES)


def screen_transactions_intended(spark: SparkSession, folder: str) -> DataFrame:
    """The screening application with the documented hour rule."""
    return P.screen_records(_records(spark, folder), INTENDED_RULES)


def screen_transactions_local_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Documented hour rule evaluated in the merchants' zone (Europe/Paris)."""
    return P.screen_records(_records(spark, folder), INTENDED_RULES.with_(tz="Europe/Paris"))


def screen_by_purchase_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed rules with purchase time as the velocity clock (backfills)."""
    return P.screen_records(_records(spark, folder), DEPLOYED_RULES.with_(clock="purchase_ts"))


def screen_typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed rules over landed typed transactions."""
    return P.screen_txns(_txns(spark, folder), DEPLOYED_RULES)


def screen_typed_transactions_intended(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules over landed typed transactions."""
    return P.screen_txns(_txns(spark, folder), INTENDED_RULES)


def screen_stateless(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one: country and hour flags plus forwarded rows with their
    by-card partition."""
    return P.screen_stateless(_records(spark, folder), DEPLOYED_RULES)


def screen_stateful(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two: per-card counting and velocity routing of landed
    transactions."""
    return P.screen_stateful(_txns(spark, folder), DEPLOYED_RULES)


def screen_fixture_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed rules over stand-in transactions derived from ``events``."""
    return P.screen_txns(P.fixture_txns(read_table(spark, folder, "events")), DEPLOYED_RULES)


def screen_fixture_events_intended(spark: SparkSession, folder: str) -> DataFrame:
    """Documented rules over stand-in transactions derived from ``events``."""
    return P.screen_txns(P.fixture_txns(read_table(spark, folder, "events")), INTENDED_RULES)


def screen_wall_clock_live(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed screening on the wall clock: each record stamped with the
    time it is read."""
    return P.screen_records_wall_clock(_records(spark, folder), DEPLOYED_RULES)


def screen_stream_time_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed screening with counters reset per by-card partition when its
    stream time passes a period boundary."""
    return P.screen_records_stream_time_reset(_records(spark, folder), DEPLOYED_RULES)


def screen_rule_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts of screening landed transactions under every stored
    rule set."""
    rule_sets = rules_from_table(read_table(spark, folder, "screen_rules"))
    return O.outcome_totals(_txns(spark, folder), rule_sets)


def screen_rule_sweep_records(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts of screening the raw record log under every stored rule
    set.  Whether a record without a card or a date can be judged depends on the
    set, so all readable ones take part."""
    rule_sets = rules_from_table(read_table(spark, folder, "screen_rules"))
    return O.outcome_totals(drop_record_copies(readable_transactions(classify_records(_records(spark, folder)))), rule_sets)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Records and cards whose outcome each stored rule set would change, from what
    to what."""
    return R.rule_change_impact(_records(spark, folder), DEPLOYED_RULES, rules_from_table(read_table(spark, folder, "screen_rules")))


# --- counter state ---------------------------------------------------------

def restore_counter_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-card counter rebuilt from its changelog."""
    return S.restore_counter_state(read_table(spark, folder, "counter_changelog"))


def _resumed(spark: SparkSession, folder: str) -> DataFrame:
    state = S.restore_counter_state(read_table(spark, folder, "counter_changelog"))
    return P.screen_records(_records(spark, folder), DEPLOYED_RULES, initial_counts=state)


def resume_screening_from_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed screening with counts continuing from the restored state."""
    return _resumed(spark, folder)


def merge_counter_state(spark: SparkSession, folder: str) -> DataFrame:
    """Counter state upserted with the counts reached by resumed screening."""
    state = S.restore_counter_state(read_table(spark, folder, "counter_changelog"))
    resumed = P.screen_records(_records(spark, folder), DEPLOYED_RULES, initial_counts=state)
    return S.merge_counter_state(state, S.counter_state_after(R.counted_rows(resumed)))


# --- per-card ---------------------------------------------------------------

def partition_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """By-card partition (of 12) of every landed transaction with a card."""
    return C.partition_by_card(_txns(spark, folder), P.BY_CARD_PARTITIONS).select("seq", "card_id", "card_partition")


def card_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, cards and busiest card of every by-card partition."""
    return C.partition_load(C.partition_by_card(_txns(spark, folder), P.BY_CARD_PARTITIONS), P.BY_CARD_PARTITIONS)


def card_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and transaction count per card."""
    return C.card_totals(_txns(spark, folder))


def card_totals_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and transaction count per card and 15-minute arrival period."""
    return C.card_totals(_txns(spark, folder), DEPLOYED_RULES.period_ms).select(
        "card_id", "window_start", "purchase_total", "total_txns"
    )


def card_totals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, count and first/last arrival per card and UTC day."""
    return C.card_totals_daily(_txns(spark, folder))


def mark_repeat_card(spark: SparkSession, folder: str) -> DataFrame:
    """Per-transaction summary with the seen-before marker."""
    return C.mark_repeat_card(_txns(spark, folder))


def velocity_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows and cards for every velocity limit from 1 to 50."""
    return R.velocity_threshold_sweep(R.counted_periods(_txns(spark, folder), DEPLOYED_RULES))


# --- exports ----------------------------------------------------------------

def export_flagged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged screening rows as keyed wire records."""
    return E.encode_routed(P.screen_records(_records(spark, folder)), FLAGGED)


def export_processed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Processed screening rows, with their count, as keyed wire records."""
    return E.encode_routed(P.screen_records(_records(spark, folder)), PROCESSED)


def export_card_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per-card spend summaries as keyed wire records."""
    return E.encode_summaries(C.card_totals(_txns(spark, folder)))


# --- audit and quality ------------------------------------------------------

def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """One printable audit line per distinct record."""
    return audit_log(_records(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once."""
    return Q.redelivered_records(_records(spark, folder))


def card_record_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per known defect."""
    return Q.card_record_quality(_records(spark, folder))


def quarantine_summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per log day and cause, beside the day's volume."""
    return Q.quarantine_summary_by_day(_records(spark, folder))


def record_log_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per log partition, offsets that never arrived, and where to read again."""
    return Q.record_log_completeness(_records(spark, folder))


# --- screening reports -------------------------------------------------------

def _screened(spark: SparkSession, folder: str, *carry: str) -> DataFrame:
    return P.screen_records(_records(spark, folder), DEPLOYED_RULES, carry=carry)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return decode_transactions(_records(spark, folder), dedupe=False)[0]


def _counted_periods(spark: SparkSession, folder: str) -> DataFrame:
    return R.counted_periods(R.allowed_records(_valid(spark, folder), DEPLOYED_RULES), DEPLOYED_RULES)


def velocity_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Card periods over the velocity limit."""
    return R.velocity_breaches(_screened(spark, folder), DEPLOYED_RULES)


def missed_velocity_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that pass only because the card's count was just reset."""
    records = P.screen_records(_records(spark, folder), DEPLOYED_RULES, carry=())
    return B.missed_velocity_records(records, DEPLOYED_RULES)


def review_velocity_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """What each velocity breach is made of, and whether it stands."""
    return B.review_velocity_breaches(_records(spark, folder), DEPLOYED_RULES)


def impossible_travel_records(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases within 15 minutes of the card's previous one in another country."""
    return B.impossible_travel_records(decode_card_records(spark, folder), DEPLOYED_RULES.period_ms)


def card_peak_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's busiest counting period."""
    return R.card_peak_velocity(_counted_periods(spark, folder))


def top_velocity_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred cards with the most velocity flags."""
    return R.top_velocity_cards(_counted_periods(spark, folder), DEPLOYED_RULES, 100)


def banned_country_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with purchases in banned countries."""
    return R.banned_country_cards(_valid(spark, folder), DEPLOYED_RULES)


def active_cards_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Counter-state size per counting period."""
    return R.active_cards_per_window(_counted_periods(spark, folder), DEPLOYED_RULES)


def flag_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome totals per hour-rule mode, route and reason."""
    modes = [rules.with_(name=rules.mode) for rules in (DEPLOYED_RULES, INTENDED_RULES)]
    return O.outcome_totals(drop_record_copies(_valid(spark, folder)), modes).withColumnRenamed("rule_set", "mode")


def card_velocity_by_purchase_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and purchase day, counted records and velocity flags: do bursts
    follow purchases, or backlogs that arrive at once?"""
    return R.card_velocity_by_purchase_day(_screened(spark, folder))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stores where card data may have leaked: how many of a store's cards were
    later hit by a burst."""
    allowed = R.allowed_records(_valid(spark, folder), DEPLOYED_RULES)
    return R.common_purchase_points(allowed, DEPLOYED_RULES)


def daily_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, amounts and cards per UTC arrival day, route and reason."""
    return R.daily_flag_summary(_screened(spark, folder, "amount"))


def flag_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records and outcomes per country as sent."""
    return R.flag_rate_by_country(_screened(spark, folder), DEPLOYED_RULES)


def flag_counts_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records and outcomes per store."""
    return R.flag_counts_by_store(_screened(spark, folder, "store_id", "amount"), DEPLOYED_RULES)


def flagged_twice_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records flagged both for the hour and for velocity."""
    txns = P.decoded_records(_records(spark, folder)).drop(*P.CARRIED)
    return flagged_twice(txns, DEPLOYED_RULES)


# --- decoded-record reports ---------------------------------------------------

def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = decode_transactions(_records(spark, folder))
    return valid


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays per UTC arrival day."""
    return R.late_arrival_summary(_decoded(spark, folder))


def hour_rule_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hour flags as coded against as intended, per UTC purchase hour."""
    return R.hour_rule_profile(_decoded(spark, folder))


def card_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose records arrive under other keys."""
    return R.card_key_mismatches(_decoded(spark, folder))


def approx_distinct_cards_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active cards per UTC arrival day."""
    return R.approx_distinct_cards_per_day(_decoded(spark, folder))


def approx_amount_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per country."""
    return R.approx_amount_quantiles_by_country(_decoded(spark, folder))


def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards holding at least 1% of all valid records."""
    return R.approx_heavy_cards(_decoded(spark, folder))


# --- single operators over the record log -----------------------------------------

def screen_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country rule alone: distinct valid records in a banned country."""
    banned, _ = O.screen_country(_decoded(spark, folder), DEPLOYED_RULES.banned)
    return banned


def screen_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hour rule as coded over allowed records: the rows it flags."""
    _, allowed = O.screen_country(_decoded(spark, folder), DEPLOYED_RULES.banned)
    flagged, _ = O.screen_hour(allowed, DEPLOYED_RULES)
    return flagged


def screen_hour_intended(spark: SparkSession, folder: str) -> DataFrame:
    """The documented hour rule over allowed records: the rows it flags."""
    _, allowed = O.screen_country(_decoded(spark, folder), DEPLOYED_RULES.banned)
    flagged, _ = O.screen_hour(allowed, INTENDED_RULES)
    return flagged


def route_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one's ordered routing of valid records: country first, then
    the hour rule as coded; rows matching neither go on unlabelled and are
    dropped here."""
    from cardsentry.operators.screening import hour_flag_condition
    from cardsentry.sources.records import banned_match
    from pyspark.sql import functions as F

    rules = [("country", banned_match(F.col("country"), DEPLOYED_RULES.banned)),
             ("hour", F.coalesce(hour_flag_condition(DEPLOYED_RULES), F.lit(False)))]
    return O.route_first_match(_decoded(spark, folder), rules, label="rule")


def with_reset_window(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions with the start of their 15-minute counting
    period."""
    return O.with_reset_window(_txns(spark, folder), DEPLOYED_RULES.period_ms)


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed transaction with a card, numbered within its card's
    counting period."""
    from pyspark.sql import functions as F

    return O.running_count(_txns(spark, folder).filter(F.col("card_id").isNotNull()), DEPLOYED_RULES)


def screen_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """The velocity rule alone on numbered transactions: processed up to the
    limit, flagged past it."""
    return O.screen_velocity(running_count(spark, folder), DEPLOYED_RULES.max_txns)


def merge_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged topic's content: country, hour and velocity flags of the
    record log in one output, duplicates kept (a record flagged for the hour
    and for velocity appears twice).  The branches come from one screening
    pass, so the merge is a filter on the route rather than a union of
    three recomputed plans."""
    from pyspark.sql import functions as F

    return O.merge_flagged(_screened(spark, folder, *P.CARRIED).filter(F.col("route") == FLAGGED))


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transactions as keyed wire records."""
    return E.encode_records(_txns(spark, folder), "transaction")
