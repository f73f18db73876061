"""The per-card counter state and its changelog.

The counter of the velocity rule is keyed by card.  Its changelog records
every value written (1, 2, ... after each counted purchase, 0 at each reset).
A restart rebuilds the state from the latest entry per card; after a run, the
state is upserted with the counts the run reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.timecols import window_start
from cardsentry.operators.rules import DEFAULT_PERIOD_MS


def restore_counter_state(changelog: DataFrame, period_ms: int = DEFAULT_PERIOD_MS) -> DataFrame:
    """Latest counter value per card: the highest offset within a changelog
    partition; across partitions the latest write time, then the higher
    partition.  Adds the period that holds the write."""
    entry = F.struct("txn_count", "log_ts", "partition")
    per_partition = changelog.groupBy("card_id", "partition").agg(
        F.max_by(entry, F.col("offset")).alias("_e")
    )
    latest = per_partition.groupBy("card_id").agg(
        F.max_by(F.col("_e"), F.struct(F.col("_e.log_ts"), F.col("_e.partition"))).alias("_e")
    )
    return latest.select(
        "card_id",
        F.col("_e.txn_count").alias("txn_count"),
        F.col("_e.log_ts").alias("log_ts"),
        window_start(F.col("_e.log_ts"), period_ms).alias("window_start"),
    )


def counter_state_after(counted: DataFrame, period_ms: int = DEFAULT_PERIOD_MS,
                        order: tuple[str, ...] = ("arrival_ts", "partition", "offset")) -> DataFrame:
    """Per card, the period and count of its last counted row."""
    last = counted.groupBy("card_id").agg(
        F.max_by(F.struct(window_start("arrival_ts", period_ms).alias("window_start"), "txn_count"),
                 F.struct(*order)).alias("_l")
    )
    return last.select("card_id", F.col("_l.window_start").alias("window_start"), F.col("_l.txn_count").alias("txn_count"))


def merge_counter_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``state`` by card: a card in ``updates`` takes
    its new row, every other card keeps its row."""
    s = state.select("card_id", "window_start", "txn_count")
    u = updates.select(
        "card_id", F.col("window_start").alias("_ws"), F.col("txn_count").alias("_n"), F.lit(True).alias("_new")
    )
    merged = s.join(u, "card_id", "full_outer")
    new = F.coalesce(F.col("_new"), F.lit(False))
    return merged.select(
        "card_id",
        F.when(new, F.col("_ws")).otherwise(F.col("window_start")).alias("window_start"),
        F.when(new, F.col("_n")).otherwise(F.col("txn_count")).cast("int").alias("txn_count"),
    )
