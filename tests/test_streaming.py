"""Streams equal their batch jobs when the input lands in several files and
the query stops and resumes from its checkpoint in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsentry.functions.timecols import window_start
from cardsentry.functions.wire import transaction_payload
from cardsentry.operators.offsets import RANGES, SLICE, unseen, with_records
from cardsentry.operators.rules import DEPLOYED_RULES
from cardsentry.operators.state import restore_counter_state
from cardsentry.plans import jobs
from cardsentry.plans.pipelines import ROUTED_RECORD_COLUMNS, ROUTED_TXN_COLUMNS, screen_stateful
from cardsentry.plans.reports import velocity_breaches
from cardsentry.sources.records import DECODED_COLUMNS
from cardsentry.sources.tables import read_records, read_table, read_txns
from cardsentry.streaming import jobs as sj
from cardsentry.streaming import screening as S
from cardsentry.streaming.batches import BatchTables
from tests.compare import diff, spark_rows


def _land_in_parts(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order: the files a
    stream would see arriving one after another."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "_tie")))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.filter(F.col("_part") == i).drop("_part", "_tie").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _move_in(src: str, dest: str):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dest, os.path.basename(src) + "-" + name))


@pytest.fixture(scope="module")
def staged(spark, odd):
    work = tempfile.mkdtemp(prefix="cardsentry-stream-")
    recs = read_table(spark, odd, "card_records").withColumn("_tie", F.monotonically_increasing_id())
    txns = read_table(spark, odd, "card_txns").withColumn("_tie", F.col("seq"))
    return work, _land_in_parts(recs, "log_ts", os.path.join(work, "recs-parts"), 4), \
        _land_in_parts(txns, "arrival_ts", os.path.join(work, "txn-parts"), 4)


def _run_in_two_goes(parts, inbox, start):
    os.makedirs(inbox)
    for p in parts[:2]:
        _move_in(p, inbox)
    start().awaitTermination()
    for p in parts[2:]:
        _move_in(p, inbox)
    start().awaitTermination()


def test_screening_resumes_and_publishes_once(spark, odd, staged, monkeypatch):
    """The first run stops between two sinks of its second batch."""
    work, rec_parts, _ = staged
    inbox, folder = os.path.join(work, "rec-inbox"), os.path.join(work, "screening")
    start = lambda: S.start_screening(read_records(spark, inbox, streaming=True, max_files_per_trigger=1), folder,
                                      sinks=S.TOPICS, kept=S.ALERT_TABLE | S.OUTCOME_TABLE, available_now=True)
    write, calls = BatchTables.write, []

    def interrupted(tables, name, *rest, **more):
        calls.append(name)
        if calls.count("processed") == 2:
            raise RuntimeError("stopped")
        return write(tables, name, *rest, **more)

    os.makedirs(inbox)
    for p in rec_parts[:3]:
        _move_in(p, inbox)
    monkeypatch.setattr(BatchTables, "write", interrupted)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    monkeypatch.setattr(BatchTables, "write", write)
    alerts = S.kept_table(spark, folder, "alerts", S.ALERTS).count()
    _move_in(rec_parts[3], inbox)
    again = os.path.join(work, "again")
    os.symlink(rec_parts[0], again)
    _move_in(again, inbox)
    start().awaitTermination()

    batch = jobs.screen_transactions(spark, odd)
    got, want = spark_rows(S.screened_rows(spark, folder).select(*ROUTED_RECORD_COLUMNS)), spark_rows(batch)
    assert got == want, diff(got, want)
    assert spark_rows(S.rejected_rows(spark, folder)) == spark_rows(jobs.quarantine_card_records(spark, odd))
    breaches = velocity_breaches(batch, DEPLOYED_RULES)
    found = spark_rows(S.kept_table(spark, folder, "alerts", S.ALERTS).select(*breaches.columns))
    assert found == spark_rows(breaches) and sum(found.values()) >= alerts
    want = batch.groupBy(window_start("arrival_ts", 900_000).alias("window_start"), "route", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    assert spark_rows(S.kept_table(spark, folder, "outcomes", S.OUTCOMES).select(*want.columns)) == spark_rows(want)

    topics = S.published(spark, folder)
    for name, job in (("flagged", jobs.export_flagged_records), ("processed", jobs.export_processed_records)):
        want = job(spark, odd)
        assert spark_rows(topics.filter(F.col("sink") == name).select(*want.columns)) == spark_rows(want), name
    forwarded = jobs.screen_stateless(spark, odd).filter("route = 'forwarded'")
    want = forwarded.select("topic", "partition", "offset", "card_partition", "key", transaction_payload().alias("value"))
    assert spark_rows(topics.filter("sink = 'by_card'").select(*want.columns)) == spark_rows(want)


def test_reset_by_stream_time_goes_on_across_batches(spark, odd, staged):
    """Against a version that reads the counted rows one by one."""
    work, rec_parts, _ = staged
    inbox, folder = os.path.join(work, "reset-inbox"), os.path.join(work, "reset")
    _run_in_two_goes(rec_parts, inbox, lambda: S.start_stream_time_screening(
        read_records(spark, inbox, streaming=True, max_files_per_trigger=1), folder, available_now=True))
    forwarded = jobs.screen_stateless(spark, odd).filter("route = 'forwarded'").collect()
    want, counts, clock = {}, {}, {}
    for r in sorted(forwarded, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"])):
        part, period = r["card_partition"], int(r["arrival_ts"].timestamp()) // 900
        card = counts.setdefault(part, {})
        card[r["card_id"]] = want[r["partition"], r["offset"]] = card.get(r["card_id"], 0) + 1
        if clock.get(part, -1) < period:
            counts[part], clock[part] = {}, period
    batch = jobs.screen_stream_time_reset(spark, odd)
    got = {(r["partition"], r["offset"]): r["txn_count"] for r in
           batch.filter("route = 'processed' or reason = 'velocity'").collect()}
    assert got == want and batch.count() == jobs.screen_transactions(spark, odd).count()
    stream = S.screened_rows(spark, folder).select(*ROUTED_RECORD_COLUMNS)
    assert spark_rows(stream) == spark_rows(batch), diff(spark_rows(stream), spark_rows(batch))


def test_stateful_stream_resumes_and_equals_batch(spark, odd, staged):
    work, _, txn_parts = staged
    inbox, sink, ckpt = (os.path.join(work, n) for n in ("txn-inbox", "routed", "ckpt-txn"))
    _run_in_two_goes(txn_parts, inbox, lambda: sj.start_stateful_screening(
        read_txns(spark, inbox, streaming=True, max_files_per_trigger=1), sink, ckpt, available_now=True))
    got = spark_rows(spark.read.parquet(sink).select(*ROUTED_TXN_COLUMNS))
    want = spark_rows(screen_stateful(read_table(spark, odd, "card_txns")))
    assert got == want, diff(got, want)


def test_ingest_and_totals_streams_equal_batch(spark, odd, staged):
    work, rec_parts, txn_parts = staged
    inbox, folder = os.path.join(work, "ing-inbox"), os.path.join(work, "ingest")
    _run_in_two_goes(rec_parts, inbox, lambda: S.start_ingest(
        read_records(spark, inbox, streaming=True, max_files_per_trigger=1), folder, available_now=True))
    assert spark_rows(S.typed_rows(spark, folder).select(*DECODED_COLUMNS)) == spark_rows(jobs.decode_card_records(spark, odd))
    assert spark_rows(S.rejected_rows(spark, folder)) == spark_rows(jobs.quarantine_card_records(spark, odd))

    inbox, folder = os.path.join(work, "tot-inbox"), os.path.join(work, "totals")
    _run_in_two_goes(txn_parts, inbox, lambda: S.start_card_totals(
        read_txns(spark, inbox, streaming=True, max_files_per_trigger=1), folder, available_now=True))
    assert spark_rows(S.kept_table(spark, folder, "totals", S.CARD_TOTALS)) == spark_rows(jobs.card_totals(spark, odd))


def test_changelog_goes_on_where_it_was(spark, odd, staged):
    """Every counted record, and a zero for each period that a later one follows."""
    work, rec_parts, _ = staged
    inbox, folder = os.path.join(work, "log-inbox"), os.path.join(work, "changelog")
    given = read_table(spark, odd, "counter_changelog")
    _run_in_two_goes(rec_parts, inbox, lambda: S.start_resumed_screening(
        read_records(spark, inbox, streaming=True, max_files_per_trigger=1), given, folder, available_now=True))
    window = window_start("arrival_ts", 900_000).alias("window_start")
    counted = jobs.resume_screening_from_changelog(spark, odd).filter("route = 'processed' or reason = 'velocity'").select(
        "card_id", window, "txn_count", "arrival_ts").collect()
    want = {tuple(r) for r in counted}
    newest = max(r["window_start"] for r in counted)
    restored = restore_counter_state(given).filter("txn_count > 0").select("card_id", "window_start").collect()
    want |= {(card, w, 0, w + dt.timedelta(minutes=15)) for card, w in {(r["card_id"], r["window_start"]) for r in
             [*counted, *restored]} if w < newest}
    rows = S.written_changelog(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r)[:4] for r in rows} == want
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
    cards = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        cards.setdefault(r["card_id"], []).append((r["window_start"], r["txn_count"] or 1 << 30))
    assert all(changes == sorted(changes) for changes in cards.values())


def test_offset_ranges(spark):
    """Ranges join where they touch, and tell seen records from others."""
    log = lambda *offsets: spark.createDataFrame([("t", p, o) for p, o in offsets], "topic string, partition int, offset long")
    edge = SLICE - 1
    first = with_records(spark.createDataFrame([], RANGES), log((0, 1), (0, 2), (0, 2), (0, 4), (1, edge), (1, edge + 1)))
    assert {tuple(r)[1:] for r in first.collect()} == {(0, 0, 1, 2), (0, 0, 4, 4), (1, 0, edge, edge), (1, 1, edge + 1, edge + 1)}
    second = with_records(first, log((0, 3), (0, 9)))
    assert {tuple(r)[1:] for r in second.filter("partition = 0").collect()} == {(0, 0, 1, 4), (0, 0, 9, 9)}
    assert {tuple(r)[1:] for r in unseen(log((0, 3), (0, 5), (1, 1), (1, edge)), second).collect()} == {(0, 5), (1, 1)}


def test_ingest_and_audit_lose_nothing_when_partitions_lag(spark, odd, tmp_path):
    """One file for each log partition, so that every later file is days behind
    the newest log time; the last file is a copy of the first.  The queries stop
    halfway and go on from their checkpoints."""
    log = read_table(spark, odd, "card_records")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = [r["partition"] for r in log.select("partition").distinct().orderBy("partition").collect()]

    def land(name: str, partition: int) -> None:
        log.filter(F.col("partition") == partition).coalesce(1).write.parquet(str(tmp_path / name))
        _move_in(str(tmp_path / name), str(inbox))

    def drain() -> None:
        records = lambda: read_records(spark, str(inbox), streaming=True, max_files_per_trigger=1)
        for q in (S.start_ingest(records(), str(tmp_path / "ingest"), available_now=True),
                  S.start_audit(records(), str(tmp_path / "audit"), available_now=True)):
            q.awaitTermination()

    half = len(parts) // 2
    for p in parts[:half]:
        land(f"first-{p}", p)
    drain()
    for p in parts[half:]:
        land(f"second-{p}", p)
    land("again", parts[0])
    drain()
    for got, job in ((S.typed_rows(spark, str(tmp_path / "ingest")), jobs.decode_card_records),
                     (S.rejected_rows(spark, str(tmp_path / "ingest")), jobs.quarantine_card_records),
                     (S.audit_lines(spark, str(tmp_path / "audit")), jobs.audit_records)):
        want = job(spark, odd)
        assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    # What is kept of seen records grows with the gaps in the log, not with the log.
    assert S.kept_table(spark, str(tmp_path / "audit"), "seen", RANGES).count() < log.count() / 2


def test_repeat_card_stream_resumes_and_equals_batch(spark, odd, staged):
    work, _, txn_parts = staged
    inbox, sink, ckpt = (os.path.join(work, n) for n in ("mark-inbox", "marked", "ckpt-mark"))
    _run_in_two_goes(txn_parts, inbox, lambda: sj.start_repeat_card_marker(
        read_txns(spark, inbox, streaming=True, max_files_per_trigger=1), sink, ckpt, available_now=True))
    want = jobs.mark_repeat_card(spark, odd)
    got = spark_rows(spark.read.parquet(sink).select(*want.columns))
    assert got == spark_rows(want), diff(got, spark_rows(want))


def test_card_streams_take_late_rows_and_an_interrupted_batch(spark, tmp_path, monkeypatch):
    """The second batch brings a row of an earlier period, and stops once its rows are
    in the sink but not yet in the state."""
    at = lambda minute: dt.datetime(2026, 3, 2, 10, minute)
    parts = [[(1, "a", at(20)), (2, "b", at(21)), (3, None, at(22))], [(4, "a", at(5)), (5, "a", at(23)), (6, "c", at(24))]]
    inbox, write, calls = tmp_path / "inbox", BatchTables.write, []
    inbox.mkdir()
    for i, rows in enumerate(parts):
        txns = spark.createDataFrame(rows, "seq long, card_id string, arrival_ts timestamp").withColumn("amount", F.lit(1.5))
        txns.coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))

    def interrupted(tables, name, *rest, **more):
        calls.append(name)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(tables, name, *rest, **more)

    def run(start, name):
        txns = read_txns(spark, str(inbox), streaming=True, max_files_per_trigger=1)
        start(txns, str(tmp_path / name), str(tmp_path / f"{name}-state"), available_now=True).awaitTermination()

    starts = {"routed": sj.start_stateful_screening, "marked": sj.start_repeat_card_marker}
    _move_in(str(tmp_path / "part-0"), str(inbox))
    for name, start in starts.items():
        run(start, name)
    _move_in(str(tmp_path / "part-1"), str(inbox))
    for name, start in starts.items():
        calls[:] = ["first"]
        monkeypatch.setattr(BatchTables, "write", interrupted)
        with pytest.raises(StreamingQueryException):
            run(start, name)
        monkeypatch.setattr(BatchTables, "write", write)
        run(start, name)
    routed = spark.read.parquet(str(tmp_path / "routed")).select("seq", "txn_count", "route").collect()
    assert sorted(map(tuple, routed)) == [(n, c, "processed") for n, c in ((1, 1), (2, 1), (4, 1), (5, 2), (6, 1))]
    marked = spark.read.parquet(str(tmp_path / "marked")).select("seq", "total_txns").collect()
    assert sorted(map(tuple, marked)) == [(1, 0), (2, 0), (4, 1), (5, 1), (6, 0)]


def test_tables_are_written_densely(spark, tmp_path):
    rows = spark.range(9).withColumn("text", F.lit("the same words"))

    def write(tables):
        assert spark_rows(tables.write("words", rows)) == spark_rows(rows)
        return None, None

    BatchTables(spark, str(tmp_path)).run(0, write)
    files = [f.name for f in (tmp_path / "words").rglob("*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
