"""The JSON wire format of transactions and card summaries.

A transaction payload is a flat JSON object with eight camelCase fields; a
card summary has three.  Our column names are snake_case; the two lists
below pair them up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.timecols import MICROS_PER_MILLI

# Wire field of a transaction payload -> our column, in payload order.
TRANSACTION_FIELDS = [
    ("creditCardId", "card_id"),
    ("itemPurchased", "item"),
    ("amount", "amount"),
    ("purchaseDate", "purchase_ts"),
    ("zipCode", "zip_code"),
    ("countryOfTransaction", "country"),
    ("storeId", "store_id"),
    ("noOfTransactions", "txn_count"),
]

# Wire field of a card summary -> our column.
SUMMARY_FIELDS = [
    ("creditCardId", "card_id"),
    ("purchaseTotal", "purchase_total"),
    ("totalNumberOfTransactions", "total_txns"),
]

# The fixed payload schema used to read the log.  Every field is read as text
# so that a number and a numeric string are both accepted and then converted
# (and rejected) under our own rules rather than the JSON reader's.
PAYLOAD_SCHEMA = T.StructType([T.StructField(w, T.StringType(), True) for w, _ in TRANSACTION_FIELDS])

# ISO-8601 date and time with an offset; seconds, their fraction and the
# offset's minutes may be left out.
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"

NUMBER = r"^\s*[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?\s*$"

# Epoch milliseconds a TIMESTAMP can hold: years 0001 to 9999.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999

JSON_BLANKS = " \t\n\r"

# Field of the mark that follows a payload while it is read.
END = "_end"


def strip_blanks(value: Column) -> Column:
    """``value`` without leading and trailing JSON white space."""
    return F.btrim(value, F.lit(JSON_BLANKS))


def parse_payload(text: Column) -> Column:
    """The payload fields as text, for ``only_object``.

    The JSON reader stops at the end of the first value and overlooks the rest.  So
    the text is read as the first of two elements of an array; the second holds the
    text's own hash, and is only found there if nothing else follows the object."""
    schema = T.ArrayType(T.StructType([*PAYLOAD_SCHEMA.fields, T.StructField(END, T.StringType())]))
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), F.xxhash64(text).cast("string"), F.lit('"}]'))
    return F.from_json(marked, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def only_object(parsed: Column, text: Column) -> Column:
    """The payload in the result of ``parse_payload``; null if ``text`` is not one
    JSON object."""
    marked = F.get(parsed, F.lit(1))[END] == F.xxhash64(text).cast("string")
    return F.when(text.startswith("{") & (F.size(parsed) == 2) & marked, F.get(parsed, F.lit(0)))


def read_amount(text: Column) -> Column:
    """A JSON number or numeric text as a double; null when unreadable or not finite."""
    amount = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(amount) < float("inf"), amount)


def read_epoch_or_iso(text: Column) -> Column:
    """purchaseDate as a TIMESTAMP: integer epoch milliseconds, or ISO-8601
    text with an offset.  Null when unreadable."""
    millis = text.try_cast("long")
    full = F.regexp_replace(text, r"T(\d\d:\d\d)(?=[Z+-])", "T$1:00")
    full = F.regexp_replace(full, r"([.]\d{6})\d+", "$1")
    full = F.regexp_replace(full, r"(T.*[+-]\d\d)$", "$1:00")
    full = F.regexp_replace(full, r"(T.*[+-]\d\d)(\d\d)$", "$1:$2")
    iso = F.when(text.rlike(ISO_TIME), full.try_cast("timestamp"))
    in_range = millis.between(F.lit(_MIN_MILLIS), F.lit(_MAX_MILLIS))
    return F.when(millis.isNull(), iso).when(in_range, F.timestamp_millis(millis))


def read_count(text: Column) -> Column:
    """noOfTransactions as an int; null when unreadable."""
    return text.try_cast("int")


def epoch_millis(ts: Column) -> Column:
    """Integer epoch milliseconds of a TIMESTAMP (sub-millisecond part
    dropped towards minus infinity)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MILLI)).cast("long")


def transaction_payload(txn_count: Column | None = None) -> Column:
    """JSON text of a transaction row in the wire format, nulls written out.

    ``txn_count`` overrides the count written as noOfTransactions."""
    fields = []
    for wire, ours in TRANSACTION_FIELDS:
        if ours == "purchase_ts":
            c = epoch_millis(F.col("purchase_ts"))
        elif ours == "txn_count" and txn_count is not None:
            c = txn_count
        else:
            c = F.col(ours)
        fields.append(c.alias(wire))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def summary_payload() -> Column:
    """JSON text of a card summary row in the wire format."""
    return F.to_json(
        F.struct(*[F.col(ours).alias(wire) for wire, ours in SUMMARY_FIELDS]),
        {"ignoreNullFields": "false"},
    )
