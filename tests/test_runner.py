"""The batch runner writes every sink, and the sinks read back to the job
results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cardsentry.functions.wire import transaction_payload
from cardsentry.plans import catalog, jobs
from cardsentry.plans.pipelines import ROUTED_RECORD_COLUMNS
from cardsentry.plans.runner import run_screening
from cardsentry.sources.records import DECODED_COLUMNS, QUARANTINE_COLUMNS
from tests.compare import spark_rows


def test_run_screening_writes_all_sinks(spark, odd):
    out = tempfile.mkdtemp(prefix="cardsentry-run-")
    paths = run_screening(spark, os.path.join(odd, "card_records.parquet"), out)
    screened = spark.read.parquet(paths["screened"])
    assert set(r["route"] for r in screened.select("route").distinct().collect()) == {"flagged", "processed"}
    assert spark_rows(screened.select(*ROUTED_RECORD_COLUMNS)) == spark_rows(jobs.screen_transactions(spark, odd))
    assert spark_rows(spark.read.parquet(paths["typed"]).select(*DECODED_COLUMNS)) == spark_rows(
        jobs.decode_card_records(spark, odd))
    assert spark_rows(spark.read.parquet(paths["quarantine"]).select(*QUARANTINE_COLUMNS)) == spark_rows(
        jobs.quarantine_card_records(spark, odd))
    flagged = spark.read.parquet(os.path.join(paths["screened"], "route=flagged"))
    assert flagged.filter(F.col("reason").isNull()).count() == 0
    for topic, job in (("flagged", jobs.export_flagged_records), ("processed", jobs.export_processed_records)):
        want = job(spark, odd)
        assert spark_rows(spark.read.parquet(paths[topic]).select(*want.columns)) == spark_rows(want)
    forwarded = jobs.screen_stateless(spark, odd).filter("route = 'forwarded'")
    want = forwarded.select("topic", "partition", "offset", "card_partition", "key", transaction_payload().alias("value"))
    assert spark_rows(spark.read.parquet(paths["by_card"]).select(*want.columns)) == spark_rows(want)


def test_run_screening_goes_on_from_a_changelog(spark, odd):
    table = lambda name: os.path.join(odd, f"{name}.parquet")
    paths = run_screening(spark, table("card_records"), tempfile.mkdtemp(prefix="cardsentry-run-"),
                          changelog_path=table("counter_changelog"))
    screened = spark.read.parquet(paths["screened"]).select(*ROUTED_RECORD_COLUMNS)
    assert spark_rows(screened) == spark_rows(jobs.resume_screening_from_changelog(spark, odd))
    want = jobs.merge_counter_state(spark, odd)
    assert spark_rows(spark.read.parquet(paths["counters"]).select(*want.columns)) == spark_rows(want)


def test_catalogue_lists_jobs():
    names = catalog.names()
    assert "screen_transactions" in names and "screen_transactions_stream" in names
    assert catalog.job("card_totals") is jobs.card_totals
