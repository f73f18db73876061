"""Data-quality views of the raw record log: known defects and redelivered
payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import wire
from cardsentry.functions.timecols import utc_date
from cardsentry.sources.records import RECORD_ID, classify_records, drop_record_copies

REJECT_CAUSES = ("malformed", "null_country", "null_card", "null_date")
ISSUES = REJECT_CAUSES + (
    "amount_text", "amount_missing", "date_text", "unknown_field", "redelivered", "duplicate_copy",
)
# Offsets of a log partition that one task checks for gaps.
CHECKED_OFFSETS = 1 << 20
WIRE_NAMES = [w for w, _ in wire.TRANSACTION_FIELDS]


def redelivered_records(records: DataFrame) -> DataFrame:
    """Payloads delivered more than once: distinct records grouped by exact
    (key, value), null keys equal; null or empty values are left out."""
    distinct = records.select("key", "value", *RECORD_ID, "log_ts").dropDuplicates(RECORD_ID)
    groups = distinct.filter(F.col("value").isNotNull() & (F.col("value") != "")).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("log_ts").alias("first_log_ts"),
        F.max("log_ts").alias("last_log_ts"),
    )
    return groups.filter(F.col("copies") >= 2)


def record_issues(records: DataFrame) -> DataFrame:
    """One row per distinct record with its rejection cause and the payload
    shape flags.  Field types and the key list come from one schema-free
    parse into ``map<string, variant>`` that only this report needs."""
    distinct = records.dropDuplicates(RECORD_ID)
    text = wire.strip_blanks(F.col("value"))
    # Parsed in its own projection, so each use below reads the same map.
    classified = classify_records(distinct).withColumn("_fields", F.from_json(text, "map<string,variant>"))
    fields = F.col("_fields")
    keys = F.map_keys(fields)
    # A readable object: outer braces and a key list (null for invalid JSON
    # and for arrays, numbers or strings).
    as_object = F.coalesce(fields.isNotNull() & wire.only_object(wire.parse_payload(text), text).isNotNull(), F.lit(False))

    def kind(field: str):
        return F.schema_of_variant(fields[field])

    unknown = F.exists(keys, lambda k: ~k.isin(WIRE_NAMES))
    amount_present = F.array_contains(keys, "amount")
    return classified.select(
        "key", "value", *RECORD_ID, "log_ts", "cause",
        as_object.alias("_obj"),
        (kind("amount") == "STRING").alias("_amount_text"),
        (~amount_present | (kind("amount") == "VOID")).alias("_amount_missing"),
        (kind("purchaseDate") == "STRING").alias("_date_text"),
        unknown.alias("_unknown"),
    )


def card_record_quality(records: DataFrame) -> DataFrame:
    """How many distinct records show each known defect (all ten issues
    listed, a record may show several).  ``redelivered`` counts every record
    whose exact (key, value) already appeared in an earlier record;
    ``duplicate_copy`` counts rows beyond the first per record id."""
    issues = record_issues(records)
    obj = F.col("_obj")
    per_record = issues.select(
        "key", "value",
        *[(F.col("cause") == c).alias(c) for c in REJECT_CAUSES],
        (obj & F.coalesce(F.col("_amount_text"), F.lit(False))).alias("amount_text"),
        (obj & F.coalesce(F.col("_amount_missing"), F.lit(False))).alias("amount_missing"),
        (obj & F.coalesce(F.col("_date_text"), F.lit(False))).alias("date_text"),
        (obj & F.coalesce(F.col("_unknown"), F.lit(False))).alias("unknown_field"),
    )
    flag_names = list(REJECT_CAUSES) + ["amount_text", "amount_missing", "date_text", "unknown_field"]
    sums = per_record.agg(*[F.sum(F.coalesce(F.col(n), F.lit(False)).cast("long")).alias(n) for n in flag_names])
    # Every record of a (key, value) group after its earliest is a redelivery;
    # null keys and values compare equal here.
    groups = issues.groupBy(F.col("key"), F.col("value")).agg(F.count(F.lit(1)).alias("n"))
    redelivered = groups.agg(F.sum(F.col("n") - 1).cast("long").alias("redelivered"))
    dup = records.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*RECORD_ID))).cast("long").alias("duplicate_copy")
    )
    stack = ", ".join(f"'{n}', {n}" for n in flag_names)
    per_issue = sums.selectExpr(f"stack({len(flag_names)}, {stack}) AS (issue, records)")
    out = per_issue.unionByName(redelivered.select(F.lit("redelivered").alias("issue"), F.col("redelivered").alias("records")))
    out = out.unionByName(dup.select(F.lit("duplicate_copy").alias("issue"), F.col("duplicate_copy").alias("records")))
    return out.select("issue", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))


def quarantine_summary_by_day(records: DataFrame) -> DataFrame:
    """Per UTC log day and cause: rejected records, and all distinct records of
    that day."""
    distinct = drop_record_copies(classify_records(records).select(*RECORD_ID, "log_ts", "cause"))
    per_cause = distinct.groupBy(utc_date("log_ts").alias("day"), "cause").agg(F.count(F.lit(1)).alias("rejected"))
    day_records = F.sum("rejected").over(Window.partitionBy("day"))
    return per_cause.withColumn("day_records", day_records).filter(F.col("cause").isNotNull())


def record_log_completeness(records: DataFrame) -> DataFrame:
    """Per log partition: its range of offsets, how many are missing in it and the
    first of them, and how many records are valid.

    Offsets are checked in runs of ``CHECKED_OFFSETS``, and then the runs' ends, so
    that a log partition is spread over many tasks."""
    distinct = drop_record_copies(classify_records(records).select(*RECORD_ID, "cause"))
    log, run = ["topic", "partition"], F.floor(F.col("offset") / F.lit(CHECKED_OFFSETS))
    before = F.lag("offset").over(Window.partitionBy(*log, "run").orderBy("offset"))
    runs = (distinct.withColumn("run", run).withColumn("before", before).groupBy(*log, "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count(F.lit(1)).alias("records"),
        F.min(F.when(F.col("offset") > F.col("before") + 1, F.col("before") + 1)).alias("gap"),
        F.count(F.when(F.col("cause").isNull(), 1)).alias("valid")))
    before = F.lag("last").over(Window.partitionBy(*log).orderBy("run"))
    ends = runs.withColumn("before", before).withColumn(
        "gap", F.least("gap", F.when(F.col("first") > F.col("before") + 1, F.col("before") + 1)))
    total = ends.groupBy(*log).agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("records").alias("records"),
        F.min("gap").alias("first_missing"), F.sum("valid").alias("valid"))
    return total.select(
        *log, "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "first_missing", "valid", (F.col("records") - F.col("valid")).alias("rejected"))
