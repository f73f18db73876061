"""Streaming jobs.

Each ``start_*`` function starts one Structured Streaming query from a
stream of records or transactions and returns the ``StreamingQuery``; the
caller chooses the trigger (``available_now=True`` drains what has landed and
stops, otherwise a processing-time trigger keeps it running).  Every query
has its own checkpoint, so each can stop and resume independently, and its
file sinks are exactly-once.

The ``*_stream`` functions taking ``(spark, folder)`` run a job over the
table folder's record log or transactions as one stream, drain it, and
return the sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.timecols import window_start_micros
from cardsentry.operators.cards import mark_repeat_card
from cardsentry.operators.rules import DEPLOYED_RULES, ScreenRules
from cardsentry.operators.screening import screen_by_card
from cardsentry.plans.pipelines import ROUTED_RECORD_COLUMNS, ROUTED_TXN_COLUMNS
from cardsentry.sources.tables import read_records, read_table, read_txns, table_path
from cardsentry.streaming.batches import BatchTables, start
from cardsentry.streaming.paths import join, new_run_folder
from cardsentry.streaming.screening import (
    ALERT_TABLE, ALERTS, CARD_TOTALS, OUTCOME_TABLE, OUTCOMES, TOPICS, audit_lines, counts_before, counts_of, kept_table,
    published, screened_rows, start_audit, start_card_totals, start_ingest, start_resumed_screening, start_screening,
    start_stream_time_screening, typed_rows, written_changelog,
)

# --- per-card streams -----------------------------------------------------------

def start_stateful_screening(txns: DataFrame, sink: str, checkpoint: str, rules: ScreenRules = DEPLOYED_RULES,
                             available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Stage two on a stream of by-card transactions: every row with a card
    counted and routed.  How many rows each card has in each period is kept with
    the checkpoint."""
    rules = rules.with_(clock="arrival_ts")

    def write(tables: BatchTables, batch: DataFrame) -> tuple[int | None, int | None]:
        rows = batch.filter(F.col("card_id").isNotNull())
        period = window_start_micros(rules.clock, rules.period_ms)
        low, high = rows.agg(F.min(period), F.max(period)).first()
        before = counts_before(tables, low) if tables.commits else None
        routed = screen_by_card(rows, rules, initial_counts=before).select(*ROUTED_TXN_COLUMNS)
        tables.write("counters", counts_of(tables.publish(routed, sink, by="route"), rules))
        return low, high

    return start(txns, checkpoint, write, available_now, interval)


def start_repeat_card_marker(txns: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                             interval: str = "10 seconds") -> StreamingQuery:
    """The repeat-card marker; the cards seen are kept with the checkpoint."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[None, None]:
        seen = tables.rows("cards", "card_id string") if tables.commits else None
        marked = tables.publish(mark_repeat_card(batch, seen=seen), sink)
        tables.write("cards", marked.filter("total_txns = 0").select("card_id"))
        return None, None

    return start(txns, checkpoint, write, available_now, interval)


# --- table-folder runs -----------------------------------------------------------------

def _drain(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "card_records"), streaming=True)


def _txns_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_txns(spark, table_path(folder, "card_txns"), streaming=True)


def _screened(spark: SparkSession, folder: str, job: str, **tables) -> str:
    """Drains the record log through screening; the folder of its tables."""
    run = new_run_folder(spark, job)
    _drain(start_screening(_records_stream(spark, folder), run, available_now=True, **tables))
    return run


def screen_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming screening of the record log; both sinks' final rows."""
    run = _screened(spark, folder, "screen_transactions_stream")
    return screened_rows(spark, run).select(*ROUTED_RECORD_COLUMNS)


def screen_stream_time_reset_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming screening with the deployed reset timing; both sinks' final rows."""
    run = new_run_folder(spark, "screen_stream_time_reset_stream")
    _drain(start_stream_time_screening(_records_stream(spark, folder), run, available_now=True))
    return screened_rows(spark, run).select(*ROUTED_RECORD_COLUMNS)


def publish_topics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The application from wire to wire: the record log, screened, as keyed records
    in the flagged, by-card and processed topics."""
    return published(spark, _screened(spark, folder, "publish_topics_stream", sinks=TOPICS))


def screen_stateful_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming stage two over landed transactions; both sinks' rows."""
    run = new_run_folder(spark, "screen_stateful_stream")
    sink = join(run, "routed")
    _drain(start_stateful_screening(_txns_stream(spark, folder), sink, join(run, "ckpt"), available_now=True))
    return spark.read.parquet(sink).select(*ROUTED_TXN_COLUMNS)


def ingest_card_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of the record log; the typed sink's final rows."""
    run = new_run_folder(spark, "ingest_card_records_stream")
    _drain(start_ingest(_records_stream(spark, folder), run, available_now=True))
    return typed_rows(spark, run)


def audit_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The audit listener as a stream; its sink's final lines."""
    run = new_run_folder(spark, "audit_records_stream")
    _drain(start_audit(_records_stream(spark, folder), run, available_now=True))
    return audit_lines(spark, run)


def counter_changelog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Screening that goes on from the counter's changelog; the changes it wrote."""
    run = new_run_folder(spark, "counter_changelog_stream")
    _drain(start_resumed_screening(_records_stream(spark, folder), read_table(spark, folder, "counter_changelog"), run,
                                   available_now=True))
    return written_changelog(spark, run)


def card_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-card totals; the current version of their table."""
    run = new_run_folder(spark, "card_totals_stream")
    _drain(start_card_totals(_txns_stream(spark, folder), run, available_now=True))
    return kept_table(spark, run, "totals", CARD_TOTALS)


def mark_repeat_card_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming repeat-card marker; the sink's rows."""
    run = new_run_folder(spark, "mark_repeat_card_stream")
    sink = join(run, "marked")
    _drain(start_repeat_card_marker(_txns_stream(spark, folder), sink, join(run, "ckpt"), available_now=True))
    return spark.read.parquet(sink).drop("batch")


def flag_counts_by_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Screening outcomes per counting period, kept current with every batch."""
    run = _screened(spark, folder, "flag_counts_by_window_stream", kept=OUTCOME_TABLE)
    return kept_table(spark, run, "outcomes", OUTCOMES)


def velocity_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity alerts, raised in the batch that passes the limit."""
    run = _screened(spark, folder, "velocity_alerts_stream", kept=ALERT_TABLE)
    return kept_table(spark, run, "alerts", ALERTS)
