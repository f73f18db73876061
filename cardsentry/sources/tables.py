"""Reading the input tables.

A *table folder* holds one parquet dataset per table, named
``<table>.parquet``.  Batch jobs read them with ``spark.read``; streaming
jobs read the same paths with ``spark.readStream`` and the table's schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_ts", T.TimestampType()),
    ]
)

TXN_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("purchase_ts", T.TimestampType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("txn_count", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("txn_count", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("log_ts", T.TimestampType()),
    ]
)

SCHEMAS = {
    "card_records": RECORD_SCHEMA,
    "card_txns": TXN_SCHEMA,
    "counter_changelog": CHANGELOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_records(spark: SparkSession, source: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw record log (key, value, topic, partition, offset, log_ts) from
    a parquet dataset, as a table or, with ``streaming``, as a stream that
    picks up files as they land in ``source``."""
    return _read(spark, source, RECORD_SCHEMA, streaming, max_files_per_trigger)


def read_txns(spark: SparkSession, source: str, streaming: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed typed transactions, as a table or a stream."""
    return _read(spark, source, TXN_SCHEMA, streaming, max_files_per_trigger)


def _read(spark, source, schema, streaming, max_files_per_trigger):
    if not streaming:
        return spark.read.schema(schema).parquet(source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isFile():
        # A stream source watches a folder; a table stored as one file is
        # read as the only matching file of its folder.
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for reading the record log straight from its topic with the
    Kafka source (``spark.readStream.format("kafka").options(**opts)``),
    from the earliest offset.  A run fails if offsets have expired unread.  The source's columns map onto the record
    schema with ``records_from_kafka``."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def records_from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows -> record schema; the broker timestamp is the log
    time."""
    return raw.selectExpr(
        "CAST(key AS STRING) AS key",
        "CAST(value AS STRING) AS value",
        "topic",
        "partition",
        "offset",
        "timestamp AS log_ts",
    )
