"""Decoding the raw record log.

A record is one row of the log: ``(key, value, topic, partition, offset,
log_ts)``, named by ``(topic, partition, offset)``.  Its value should be a
JSON transaction payload.  ``classify_records`` reads every payload with the
fixed wire schema and decides, per record, either a typed transaction or the
single cause that rejects it:

* ``malformed`` -- the value is null or blank, is not one JSON object once
  outer white space is removed, or carries an amount, purchaseDate or
  noOfTransactions that cannot be read;
* ``null_country`` -- no country (an empty string is a country);
* ``null_card`` / ``null_date`` -- no card or no purchase date, unless the
  country is banned: a banned purchase is flagged without being counted, so
  it needs neither.

Strings are kept verbatim: no trimming, case folding or normalisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import wire
from cardsentry.operators.rules import BANNED_COUNTRIES

RECORD_ID = ["topic", "partition", "offset"]

DECODED_COLUMNS = [
    "topic", "partition", "offset", "key", "card_id", "item", "amount", "purchase_ts",
    "zip_code", "country", "store_id", "txn_count", "arrival_ts",
]

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value", "log_ts", "cause"]


def banned_match(country: Column, banned: Sequence[str]) -> Column:
    """Exact, case-sensitive membership of ``country`` in ``banned`` (null
    names in the list are ignored); false for an empty list."""
    names = [b for b in banned if b is not None]
    if not names:
        return F.lit(False)
    return country.isin(names)


def classify_records(records: DataFrame, banned: Sequence[str] = BANNED_COUNTRIES) -> DataFrame:
    """Every record with its decoded fields and ``cause`` (null when valid).

    Narrow: one JSON parse per record, no shuffle.  Keeps the raw columns
    (key, value, log_ts) so that one pass can feed both the typed and the
    quarantine output.
    """
    text = wire.strip_blanks(F.col("value"))
    parsed = (records.select("*", text.alias("_text")).withColumn("_parsed", wire.parse_payload(F.col("_text")))
              .withColumn("_p", wire.only_object(F.col("_parsed"), F.col("_text"))))
    payload = F.col("_p")
    amount_txt = payload["amount"]
    date_txt = payload["purchaseDate"]
    count_txt = payload["noOfTransactions"]
    amount = wire.read_amount(amount_txt)
    purchase_ts = wire.read_epoch_or_iso(date_txt)
    txn_count = wire.read_count(count_txt)
    fields = F.struct(
        payload["creditCardId"].alias("card_id"),
        payload["itemPurchased"].alias("item"),
        amount.alias("_amount"),
        purchase_ts.alias("purchase_ts"),
        payload["zipCode"].alias("zip_code"),
        payload["countryOfTransaction"].alias("country"),
        payload["storeId"].alias("store_id"),
        txn_count.alias("txn_count"),
        amount_txt.isNotNull().alias("_has_amount"),
        date_txt.isNotNull().alias("_has_date"),
        count_txt.isNotNull().alias("_has_count"),
        payload.isNotNull().alias("_object"),
    )
    # The decoded fields come out of a one-element ``inline``: filters on
    # them (such as "valid records only") cannot be pushed below a generator,
    # so the payload is parsed once per record instead of once per use.
    typed = parsed.select(
        "key", "value", "topic", "partition", "offset", "log_ts", F.inline(F.array(fields))
    )
    malformed = (
        ~F.col("_object")
        | (F.col("_has_amount") & F.col("_amount").isNull())
        | (F.col("_has_date") & F.col("purchase_ts").isNull())
        | (F.col("_has_count") & F.col("txn_count").isNull())
    )
    is_banned = banned_match(F.col("country"), banned)
    cause = (
        F.when(malformed, "malformed")
        .when(F.col("country").isNull(), "null_country")
        .when(F.col("card_id").isNull() & ~is_banned, "null_card")
        .when(F.col("purchase_ts").isNull() & ~is_banned, "null_date")
    )
    return typed.select(
        "*",
        F.coalesce(F.col("_amount"), F.lit(0.0)).alias("amount"),
        F.col("log_ts").alias("arrival_ts"),
        cause.alias("cause"),
    ).drop("_amount", "_has_amount", "_has_date", "_has_count", "_object")


def valid_transactions(classified: DataFrame) -> DataFrame:
    """Decoded transactions of the records that pass validation."""
    return classified.filter(F.col("cause").isNull()).select(*DECODED_COLUMNS)


def readable_transactions(classified: DataFrame) -> DataFrame:
    """Decoded transactions that have a country; a card or purchase date may be
    missing."""
    return classified.filter(F.col("cause").isNull() | F.col("cause").isin("null_card", "null_date")).select(*DECODED_COLUMNS)


def rejected_records(classified: DataFrame) -> DataFrame:
    """Raw rejected records with their cause."""
    return classified.filter(F.col("cause").isNotNull()).select(*QUARANTINE_COLUMNS)


def drop_record_copies(df: DataFrame) -> DataFrame:
    """One row per record id: copies of a record (a re-read segment of the
    log) are identical rows, so any one of them stands for all."""
    return df.dropDuplicates(RECORD_ID)


def decode_transactions(records: DataFrame, banned: Sequence[str] = BANNED_COUNTRIES,
                        dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Ingest job: ``(valid, rejected)`` for a table or stream of records.

    With ``dedupe`` each distinct record gives one row; on a stream, leave
    de-duplication to the stateful job that consumes the rows.
    """
    classified = classify_records(records, banned)
    valid, rejected = valid_transactions(classified), rejected_records(classified)
    if dedupe:
        valid, rejected = drop_record_copies(valid), drop_record_copies(rejected)
    return valid, rejected


def audit_line() -> Column:
    """``topic-partition[offset] "value"`` -- one printable line per record,
    the value inserted verbatim and the text null standing for no value."""
    return F.concat(
        F.col("topic"), F.lit("-"), F.col("partition").cast("string"),
        F.lit("["), F.col("offset").cast("string"), F.lit('] "'),
        F.coalesce(F.col("value"), F.lit("null")), F.lit('"'),
    )


def audit_log(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Audit listener: ``(topic, partition, offset, line)`` per record, valid
    or not; nothing is decoded."""
    out = records.select("topic", "partition", "offset", audit_line().alias("line"))
    return out.dropDuplicates(RECORD_ID) if dedupe else out
