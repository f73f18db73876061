"""The screening application on a stream of raw records.

Every micro-batch is screened by the same plan as a whole table.  What it needs to
know of earlier batches lies in tables: how many purchases each card made in each
counting period, and which records were read.  A batch reads only the counts of its
own periods.  A record that comes late is counted in its own period.

Tables of a screening folder (``BatchTables``):

* ``screened`` -- flagged and processed rows, in a folder for each route;
* ``quarantine`` -- rejected records with their cause;
* ``counters`` -- purchases counted per card and period, by batch;
* ``seen`` -- the offsets read so far, whole in each batch;
* ``decoded`` -- the batch's records after their payloads were read, once; only rejected
  ones keep the payload;
* what the job adds: further sinks, and tables that are kept current.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions import wire
from cardsentry.functions.cardhash import card_partition
from cardsentry.functions.money import EXACT_TYPE, LARGEST, rounded_sum
from cardsentry.functions.timecols import MICROS_PER_MILLI, window_start, window_start_micros
from cardsentry.operators.offsets import RANGES, unseen, with_records
from cardsentry.operators.rules import DEPLOYED_RULES, ScreenRules
from cardsentry.operators.screening import (
    CLOCKS, FLAGGED, PROCESSED, VELOCITY, number_in_slices, screen, screen_by_stream_time, time_slice,
)
from cardsentry.operators.state import restore_counter_state
from cardsentry.plans.pipelines import BY_CARD_PARTITIONS
from cardsentry.sources.records import (
    QUARANTINE_COLUMNS, RECORD_ID, audit_log, classify_records, rejected_records, valid_transactions,
)
from cardsentry.streaming.batches import BatchTables, start

COUNTERS = "card_id string, window_start timestamp, txn_count long"
TYPED = ("topic string, partition int, offset long, key string, card_id string, item string, amount double, "
         "purchase_ts timestamp, zip_code string, country string, store_id string, txn_count int, arrival_ts timestamp")
SCREENED = TYPED + ", sent_count int, route string, reason string"
AUDIT = "topic string, partition int, offset long, line string"
QUARANTINE = "topic string, partition int, offset long, key string, value string, log_ts timestamp, cause string"
WIRE = "topic string, partition int, offset long, reason string, card_partition int, key string, value string"
EPOCH_COUNTS = "card_partition int, card_id string, epoch long, rows long"
CHANGELOG = "card_id string, window_start timestamp, txn_count int, log_ts timestamp, partition int, offset long"
CARD_SUMS = "card_id string, exact decimal(38,9), huge double, total_txns long"
CARD_TOTALS = "card_id string, purchase_total double, total_txns long"
ALERTS = ("card_id string, window_start timestamp, counted long, flagged long, first_flag_partition int, "
          "first_flag_offset long")
OUTCOMES = "window_start timestamp, route string, reason string, rows long"

#: Makes a further sink's rows from a batch's screened rows.
Sink = Callable[[DataFrame, ScreenRules], DataFrame]
#: Makes a table's next version from the current one and a batch's screened rows.
Update = Callable[[DataFrame, DataFrame, ScreenRules], DataFrame]


def counted() -> Column:
    """Whether a screened row took part in the count of its card."""
    return (F.col("route") == PROCESSED) | F.coalesce(F.col("reason") == VELOCITY, F.lit(False))


def _encoded(rows: DataFrame, txn_count: str = "txn_count") -> DataFrame:
    return rows.withColumn("value", wire.transaction_payload(F.col(txn_count)))


def flagged_topic(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Every flag as a keyed wire record."""
    rows = screened.filter(F.col("route") == FLAGGED).withColumn("card_partition", F.lit(None).cast("int"))
    return _encoded(rows).select(*_names(WIRE))


def by_card_topic(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Every counted purchase as it came, with the partition of its card."""
    rows = screened.filter(counted()).withColumn("reason", F.lit(None).cast("string"))
    return _encoded(rows.withColumn("card_partition", card_partition("card_id", BY_CARD_PARTITIONS)),
                    "sent_count").select(*_names(WIRE))


def processed_topic(screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Every purchase that passed, with its count."""
    rows = screened.filter(F.col("route") == PROCESSED).withColumn("card_partition", F.lit(None).cast("int"))
    return _encoded(rows).select(*_names(WIRE))


TOPICS: dict[str, Sink] = {"flagged": flagged_topic, "by_card": by_card_topic, "processed": processed_topic}


def velocity_alerts(alerts: DataFrame, screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Cards and periods past the limit, from the batch that passes it on.  Counts are
    positions, so the highest one tells how many purchases were counted."""
    limit, first = int(rules.max_txns), F.struct("first_flag_partition", "first_flag_offset")
    over = screened.filter(F.col("reason") == VELOCITY).select(
        "card_id", window_start(rules.clock, rules.period_ms).alias("window_start"),
        F.col("txn_count").cast("long").alias("counted"), F.lit(0).cast("long").alias("flagged"),
        *(F.when(F.col("txn_count") == limit + 1, F.col(c)).alias(f"first_flag_{c}") for c in ("partition", "offset")))
    tally = alerts.unionByName(over).groupBy("card_id", "window_start").agg(
        F.max("counted").alias("counted"), F.min(F.when(F.col("first_flag_offset").isNotNull(), first)).alias("first"))
    return tally.select("card_id", "window_start", "counted", (F.col("counted") - limit).alias("flagged"), "first.*")


def outcome_counts(counts: DataFrame, screened: DataFrame, rules: ScreenRules) -> DataFrame:
    """Screened rows per counting period, route and reason."""
    new = screened.groupBy(window_start(rules.clock, rules.period_ms).alias("window_start"), "route", "reason").agg(
        F.count("*").alias("rows"))
    return counts.unionByName(new).groupBy("window_start", "route", "reason").agg(F.sum("rows").alias("rows"))


#: Tables that a job can keep current, with their columns.
ALERT_TABLE = {"alerts": (ALERTS, velocity_alerts)}
OUTCOME_TABLE = {"outcomes": (OUTCOMES, outcome_counts)}


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def counts_before(tables: BatchTables, low: int | None) -> DataFrame:
    """What earlier batches counted per card and period, from period ``low`` on."""
    before = tables.rows("counters", COUNTERS, since=low).filter(F.unix_micros("window_start") >= F.lit(low))
    return before.groupBy("card_id", "window_start").agg(F.sum("txn_count").alias("txn_count"))


def counts_of(rows: DataFrame, rules: ScreenRules) -> DataFrame:
    """How many of the counted ``rows`` each card has in each period."""
    return rows.groupBy("card_id", window_start(rules.clock, rules.period_ms).alias("window_start")).agg(
        F.count("*").alias("txn_count"))


def start_screening(records: DataFrame, folder: str, rules: ScreenRules = DEPLOYED_RULES,
                    sinks: Mapping[str, Sink] | None = None, kept: Mapping[str, tuple[str, Update]] | None = None,
                    available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Screens a stream of raw records into the tables of ``folder``, from where the
    last run stopped.  ``sinks`` get further rows from each batch; tables in ``kept``
    get a new version."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[int | None, int | None]:
        valid, low, high = _decoded(tables, batch, rules)
        counts = counts_before(tables, low)
        screened = tables.write("screened", screen(valid, rules, record_id=RECORD_ID, initial_counts=counts), by="route")
        tables.write("counters", counts_of(screened.filter(counted()), rules))
        for name, sink in (sinks or {}).items():
            tables.write(name, sink(screened, rules))
        for name, (schema, update) in (kept or {}).items():
            tables.write(name, update(tables.current(name, schema), screened, rules))
        return low, high

    return start(records, folder, write, available_now, interval)


def _decoded(tables: BatchTables, batch: DataFrame, rules: ScreenRules) -> tuple[DataFrame, int | None, int | None]:
    """Writes what a batch holds that was not read before; its valid transactions and
    its first and last counting period."""
    seen = tables.current("seen", RANGES)
    new = classify_records(unseen(batch, seen) if tables.commits else batch, rules.banned)
    # Only rejected records are passed on as they came.
    decoded = tables.write("decoded", new.withColumn("value", F.when(F.col("cause").isNotNull(), F.col("value"))))
    tables.write("seen", with_records(seen, decoded))
    tables.write("quarantine", rejected_records(decoded).dropDuplicates(RECORD_ID))
    period = window_start_micros(rules.clock, rules.period_ms)
    low, high = decoded.agg(F.min(period), F.max(period)).first()
    return valid_transactions(decoded).withColumn("sent_count", F.col("txn_count")), low, high


def start_ingest(records: DataFrame, folder: str, available_now: bool = False,
                 interval: str = "10 seconds") -> StreamingQuery:
    """Decodes a stream of raw records into the tables ``typed`` and ``quarantine``,
    each record once, however late a copy comes."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[int | None, int | None]:
        valid, low, high = _decoded(tables, batch, DEPLOYED_RULES)
        tables.write("typed", valid.drop("sent_count").dropDuplicates(RECORD_ID))
        return low, high

    return start(records, folder, write, available_now, interval)


def start_audit(records: DataFrame, folder: str, available_now: bool = False,
                interval: str = "10 seconds") -> StreamingQuery:
    """The audit listener as its own query: the table ``audit`` gets one line for each
    record.  Nothing is decoded, so no payload can stop it."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[None, None]:
        seen = tables.current("seen", RANGES)
        lines = tables.write("audit", audit_log(unseen(batch, seen)))
        tables.write("seen", with_records(seen, lines))
        return None, None

    return start(records, folder, write, available_now, interval)


def start_stream_time_screening(records: DataFrame, folder: str, rules: ScreenRules = DEPLOYED_RULES,
                                available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Screening with the deployed reset timing (``screen_by_stream_time``).  The clock
    of each by-card partition and the counts of its current epoch carry over."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[int | None, int | None]:
        valid, low, high = _decoded(tables, batch, rules)
        clocks, counts = tables.current("clocks", CLOCKS), tables.current("counts", EPOCH_COUNTS)
        screened = tables.write("screened", screen_by_stream_time(
            valid, rules, BY_CARD_PARTITIONS, clocks, counts), by="route")
        rows = screened.filter(counted())
        reached = clocks.unionByName(rows.select("card_partition", window_start_micros(rules.clock, rules.period_ms).alias("period")))
        now = tables.write("clocks", reached.groupBy("card_partition").agg(F.max("period").alias("period")))
        # Only the epoch that a by-card partition is in can go on.
        current = F.broadcast(now.withColumnRenamed("period", "epoch"))
        tally = rows.groupBy("card_partition", "card_id", "epoch").agg(F.count("*").alias("rows"))
        tables.write("counts", counts.unionByName(tally).join(current, ["card_partition", "epoch"], "left_semi")
                     .groupBy("card_partition", "card_id", "epoch").agg(F.sum("rows").alias("rows")))
        return low, high

    return start(records, folder, write, available_now, interval)


def start_resumed_screening(records: DataFrame, changelog: DataFrame, folder: str, rules: ScreenRules = DEPLOYED_RULES,
                            available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Screening that goes on from a changelog of the counter and writes one itself.

    The table ``changelog`` gets each new value of a card's counter, and a zero for
    each card of a period once a purchase is counted in a later one.  Offsets rise
    with the batch and, in it, with time.  Records should come in the order of the log."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[int | None, int | None]:
        valid, low, high = _decoded(tables, batch, rules)
        window = F.unix_micros("window_start")
        newest = tables.current("newest", "period long")
        past = newest.agg(F.max("period")).first()[0]
        # The first batch takes the restored counts over.
        if tables.commits:
            since = None if past is None or low is None else min(low, past)
            counts = tables.rows("counters", COUNTERS, since)
        else:
            counts = restore_counter_state(changelog, rules.period_ms).filter("txn_count > 0").select(
                "card_id", "window_start", F.col("txn_count").cast("long").alias("txn_count"))
        before = counts.groupBy("card_id", "window_start").agg(F.sum("txn_count").alias("txn_count"))
        screened = tables.write("screened", screen(valid, rules, record_id=RECORD_ID, initial_counts=before), by="route")
        rows = screened.filter(counted()).withColumn("window_start", window_start(rules.clock, rules.period_ms))
        new = rows.groupBy("card_id", "window_start").agg(F.count("*").alias("txn_count"))
        written = tables.write("counters", new if tables.commits else counts.unionByName(new))

        reached = newest.unionByName(rows.select(window.alias("period"))).agg(F.max("period").alias("period"))
        now = tables.write("newest", reached).first()[0]
        end = F.timestamp_micros(window + rules.period_ms * MICROS_PER_MILLI)
        known = counts.unionByName(written) if tables.commits else written
        closed = (known.select("card_id", "window_start").distinct()
                  .filter((window < F.lit(now)) & (F.lit(past is None) | (window >= F.lit(past)))))
        changes = rows.select("card_id", "window_start", "txn_count", F.col(rules.clock).alias("log_ts")).unionByName(
            closed.select("card_id", "window_start", F.lit(0).alias("txn_count"), end.alias("log_ts")))
        # A period's zeros come after its counts and before those of the next one.
        at = time_slice(rules.with_(clock="log_ts")) * 2 - F.when(F.col("txn_count") == 0, 1).otherwise(0)
        # No two changes are equal; ``distinct`` lets both parts of the numbering read one shuffle.
        placed = number_in_slices(
            changes.withColumns({"partition": card_partition("card_id", BY_CARD_PARTITIONS), "_slice": at, "_counted": F.lit(True)})
            .repartition("partition", "_slice").distinct(), ["partition"], [F.col("log_ts"), F.col("card_id"), F.col("txn_count")])
        offset = F.lit(len(tables.commits) << 40) + F.col("_n")
        tables.write("changelog", placed.select("card_id", "window_start", "txn_count", "log_ts", "partition", offset.alias("offset")))
        return low, high

    return start(records, folder, write, available_now, interval)


def start_card_totals(txns: DataFrame, folder: str, available_now: bool = False,
                      interval: str = "10 seconds") -> StreamingQuery:
    """Running spend and count per card: the table ``totals`` has one row for each card
    and gets a new version with every batch, at once."""

    def write(tables: BatchTables, batch: DataFrame) -> tuple[None, None]:
        amount, fits = F.col("amount"), F.abs("amount") <= LARGEST
        new = batch.filter(F.col("card_id").isNotNull()).select(
            "card_id", F.when(fits, amount).cast(EXACT_TYPE).alias("exact"), F.when(~fits, amount).alias("huge"),
            F.lit(1).cast("long").alias("total_txns"))
        sums = tables.write("sums", tables.current("sums", CARD_SUMS).unionByName(new).groupBy("card_id").agg(
            *(F.sum(c).cast(kind).alias(c) for c, kind in (("exact", EXACT_TYPE), ("huge", "double"), ("total_txns", "long")))))
        total = rounded_sum(F.col("exact"), F.col("huge"))
        tables.write("totals", sums.select("card_id", total.alias("purchase_total"), "total_txns"))
        return None, None

    return start(txns, folder, write, available_now, interval)


def screened_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged and processed rows in the tables of ``folder``."""
    return BatchTables(spark, folder).rows("screened", SCREENED).drop("sent_count")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records in the tables of ``folder``."""
    return BatchTables(spark, folder).rows("quarantine", QUARANTINE).select(*QUARANTINE_COLUMNS)


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transactions in the tables of ``folder``."""
    return BatchTables(spark, folder).rows("typed", TYPED)


def audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Audit lines in the tables of ``folder``."""
    return BatchTables(spark, folder).rows("audit", AUDIT)


def written_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The counter's changelog in the tables of ``folder``."""
    return BatchTables(spark, folder).rows("changelog", CHANGELOG)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """Wire records in all topics, with the topic as ``sink``."""
    tables = BatchTables(spark, folder)
    out = [tables.rows(name, WIRE).select(F.lit(name).alias("sink"), "*") for name in TOPICS]
    return out[0].unionByName(out[1]).unionByName(out[2])


def kept_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """The current rows of a table that a job keeps."""
    return BatchTables(spark, folder).current(name, schema)
