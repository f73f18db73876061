"""Batch runs that write their sinks.

``run_screening`` is the deployed application as one batch job over a record log.
It writes, each as a table of its own:

* ``quarantine`` -- rejected records with their cause;
* ``typed`` -- decoded transactions;
* ``screened`` -- one dataset with a folder for each route;
* ``flagged``, ``by_card``, ``processed`` -- the topics' keyed wire records;
* ``counters`` -- where each card's count stands, to go on from later.

``run_counter_restore`` writes the counter state restored from a changelog.  Runs
never write over a table that exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import state as S
from cardsentry.operators.rules import DEPLOYED_RULES, ScreenRules
from cardsentry.operators.screening import screen
from cardsentry.plans.reports import counted_rows
from cardsentry.sources.records import RECORD_ID, classify_records, drop_record_copies, rejected_records, valid_transactions
from cardsentry.sources.tables import read_records
from cardsentry.sources.wirejobs import write_routed
from cardsentry.streaming.paths import join
from cardsentry.streaming.screening import TOPICS


def run_screening(spark: SparkSession, records_path: str, out_dir: str, rules: ScreenRules = DEPLOYED_RULES,
                  changelog_path: str | None = None) -> dict[str, str]:
    """Decode, quarantine, screen and publish the record log at ``records_path``;
    returns the paths written.  With a changelog of the counter, counts go on from
    the state that it holds.

    Each payload is parsed once and each row counted once: every step reads what the
    one before it wrote, so a lost executor costs a re-read."""
    paths = {name: join(out_dir, name) for name in ("decoded", "quarantine", "typed", "screened", *TOPICS, "counters")}

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("error").parquet(paths[name])
        return spark.read.schema(rows.schema).parquet(paths[name])

    decoded = written("decoded", drop_record_copies(classify_records(read_records(spark, records_path), rules.banned)))
    written("quarantine", rejected_records(decoded))
    typed = written("typed", valid_transactions(decoded))
    state = None if changelog_path is None else S.restore_counter_state(spark.read.parquet(changelog_path), rules.period_ms)
    rows = screen(typed.withColumn("sent_count", F.col("txn_count")), rules, record_id=None, initial_counts=state)
    write_routed(rows, paths["screened"])
    screened = spark.read.schema(rows.schema).parquet(paths["screened"])
    for name, topic in TOPICS.items():
        written(name, topic(screened, rules))
    reached = S.counter_state_after(counted_rows(screened), rules.period_ms)
    written("counters", reached if state is None else S.merge_counter_state(state, reached))
    return paths


def run_counter_restore(spark: SparkSession, changelog_path: str, out_path: str) -> str:
    """Write the per-card counter state rebuilt from its changelog, keyed by
    card."""
    S.restore_counter_state(spark.read.parquet(changelog_path)).write.mode("error").parquet(out_path)
    return out_path
