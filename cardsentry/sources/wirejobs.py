"""Export jobs: screening rows and card summaries as keyed wire records, and
the sinks they are written to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import wire


def encode_routed(screened: DataFrame, route: str) -> DataFrame:
    """Rows of one route as ``(topic, partition, offset[, reason], key,
    value)``; value is the transaction in the wire format with the row's
    count as noOfTransactions.  Flagged rows keep their reason, since one
    record may be flagged twice."""
    rows = screened.filter(F.col("route") == route)
    ids = ["topic", "partition", "offset"] + (["reason"] if route == "flagged" else [])
    return rows.select(*ids, "key", wire.transaction_payload().alias("value"))


def encode_summaries(totals: DataFrame) -> DataFrame:
    """Card totals as ``(key, value)`` summary records keyed by card."""
    return totals.select(F.col("card_id").alias("key"), wire.summary_payload().alias("value"))


def encode_records(df: DataFrame, kind: str = "transaction") -> DataFrame:
    """Wire records ``(key, value)``: transactions keep their record key,
    card summaries are keyed by card."""
    if kind == "summary":
        return encode_summaries(df)
    if kind != "transaction":
        raise ValueError("kind is 'transaction' or 'summary'")
    return df.select("key", wire.transaction_payload().alias("value"))


def write_routed(screened: DataFrame, path: str, mode: str = "error") -> None:
    """Write screening rows to the flagged and processed sinks: one parquet
    dataset partitioned by ``route``, so each route is its own folder."""
    screened.write.mode(mode).partitionBy("route").parquet(path)


def kafka_sink(encoded: DataFrame, topic: str) -> DataFrame:
    """Encoded rows shaped for the Kafka sink: string key and value and the
    target topic (``df.write.format("kafka")``)."""
    return encoded.select(F.col("key"), F.col("value"), F.lit(topic).alias("topic"))
