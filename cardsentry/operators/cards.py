"""Per-card operators: spend totals, the repeat-card marker and the by-card
partitioner.

All of them aggregate with map-side partial aggregation or join on keys that
include the row's own identity, so a card holding a large share of all rows
never ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.cardhash import card_partition
from cardsentry.functions.money import exact_sum
from cardsentry.functions.timecols import utc_date, window_start


def card_totals(df: DataFrame, period_ms: int | None = None) -> DataFrame:
    """Spend (exact decimal sum, rounded to cents) and row count per card,
    and per period of ``period_ms`` of arrival time when given.  Rows without
    a card are left out."""
    keys: list[Column] = [F.col("card_id")]
    if period_ms is not None:
        keys.append(window_start("arrival_ts", period_ms).alias("window_start"))
    return (
        df.filter(F.col("card_id").isNotNull())
        .groupBy(*keys)
        .agg(exact_sum("amount").alias("purchase_total"), F.count(F.lit(1)).alias("total_txns"))
    )


def card_totals_daily(df: DataFrame) -> DataFrame:
    """Per card and UTC arrival date: spend, rows, first and last arrival."""
    return (
        df.filter(F.col("card_id").isNotNull())
        .groupBy("card_id", utc_date("arrival_ts").alias("day"))
        .agg(
            exact_sum("amount").alias("purchase_total"),
            F.count(F.lit(1)).alias("total_txns"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )


def mark_repeat_card(df: DataFrame, order: tuple[str, ...] = ("arrival_ts", "seq"),
                     seen: DataFrame | None = None) -> DataFrame:
    """Per-row card summary: ``purchase_total`` is the row's own amount and
    ``total_txns`` is 0 on the card's first row (by ``order``) and 1 on every
    later row.  Nothing resets.  Rows of the cards in ``seen`` all count as later ones.

    The first row of each card is found with a partial aggregate (one row per
    card) and matched back on (card, order keys): the join key includes the
    row's own position, so rows of a hot card spread over all tasks."""
    cards = df.filter(F.col("card_id").isNotNull())
    first = cards.groupBy("card_id").agg(F.min(F.struct(*order)).alias("_first"))
    if seen is not None:
        first = first.join(seen, "card_id", "left_anti")
    first = first.select("card_id", *[F.col(f"_first.{c}").alias(c) for c in order], F.lit(0).alias("_mark"))
    marked = cards.join(first, on=["card_id", *order], how="left")
    return marked.select(
        "seq", "card_id",
        F.col("amount").alias("purchase_total"),
        F.coalesce(F.col("_mark"), F.lit(1)).cast("int").alias("total_txns"),
    )


def partition_by_card(df: DataFrame, n_partitions: int = 12) -> DataFrame:
    """Each row with a card, and the by-card partition its card hashes to."""
    return df.filter(F.col("card_id").isNotNull()).withColumn(
        "card_partition", card_partition(F.col("card_id"), n_partitions)
    )


def partition_load(partitioned: DataFrame, n_partitions: int = 12) -> DataFrame:
    """Rows, distinct cards and the busiest card (ties to the smallest id) of
    every by-card partition, empty partitions included."""
    spark = partitioned.sparkSession
    per_card = partitioned.groupBy("card_partition", "card_id").agg(F.count(F.lit(1)).alias("n"))
    load = per_card.groupBy("card_partition").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("cards"),
        F.min_by(F.struct("card_id", "n"), F.struct(-F.col("n"), F.col("card_id"))).alias("_top"),
    )
    all_parts = spark.range(n_partitions).select(F.col("id").cast("int").alias("card_partition"))
    out = all_parts.join(F.broadcast(load), "card_partition", "left")
    return out.select(
        "card_partition",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        F.col("_top.card_id").alias("top_card"),
        F.coalesce(F.col("_top.n"), F.lit(0)).cast("long").alias("top_card_rows"),
    )
