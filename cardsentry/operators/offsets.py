"""Which records of a log were seen, as ranges of offsets.

A log partition is mostly read without gaps, so a few ranges stand for any number
of records.  Ranges end where a slice of ``SLICE`` offsets ends; slices are what
tasks share out among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = 1 << 20
RANGES = "topic string, partition int, slice long, first long, last long"
_LOG = ["topic", "partition", "slice"]


def _slice():
    return F.floor(F.col("offset") / F.lit(SLICE)).cast("long")


def with_records(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """``ranges`` and the offsets of ``records``, joined where they touch."""
    single = records.select("topic", "partition", _slice().alias("slice"), F.col("offset").alias("first"),
                            F.col("offset").alias("last")).distinct()
    order = Window.partitionBy(*_LOG).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= before + 1, 0).otherwise(1)
    return (ranges.unionByName(single).withColumn("apart", apart)
            .withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_LOG, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def unseen(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records in none of the ranges, as they came."""
    seen = ranges.select(*(F.col(c).alias(f"_seen_{c}") for c in ranges.columns))
    same = [records[c] == F.col(f"_seen_{c}") for c in ("topic", "partition")]
    inside = (_slice() == F.col("_seen_slice")) & records["offset"].between(F.col("_seen_first"), F.col("_seen_last"))
    return records.join(seen, [*same, inside], "left_anti")
