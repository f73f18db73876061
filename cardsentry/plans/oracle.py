"""Reference SQL for the queries whose result plain SQL can state exactly.

Each constant is DuckDB SQL over the input tables registered as views under
their table names (``card_records``, ``card_txns``, ``counter_changelog``,
``events``).  The tests run it next to the Spark job and compare results; it
is a second, independent statement of each query, not part of the jobs.
"""

from __future__ import annotations

# Valid and rejected records: one row per distinct record, the payload read
# with DuckDB's JSON functions, the first rejection cause that applies.
_CLASSIFIED = r"""
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM card_records),
trimmed AS (SELECT *, trim(value, E' \t\n\r') AS t FROM rec),
obj AS (
  SELECT *, CASE WHEN value IS NOT NULL AND t <> '' AND t LIKE '{%' AND t LIKE '%}'
                      AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o
  FROM trimmed
),
fields AS (
  SELECT *,
    json_type(o, '$.amount') AS a_type, json_extract_string(o, '$.amount') AS a_txt,
    json_type(o, '$.purchaseDate') AS d_type, json_extract_string(o, '$.purchaseDate') AS d_txt,
    json_type(o, '$.noOfTransactions') AS c_type, json_extract_string(o, '$.noOfTransactions') AS c_txt
  FROM obj
),
typed AS (
  SELECT *,
    json_extract_string(o, '$.creditCardId') AS card_id,
    json_extract_string(o, '$.itemPurchased') AS item,
    TRY_CAST(a_txt AS DOUBLE) AS amount_v,
    CASE WHEN regexp_full_match(d_txt, '-?[0-9]+') THEN make_timestamptz(TRY_CAST(d_txt AS BIGINT) * 1000)
         ELSE try_strptime(d_txt, '%Y-%m-%dT%H:%M:%S.%g%z') END AS purchase_ts,
    json_extract_string(o, '$.zipCode') AS zip_code,
    json_extract_string(o, '$.countryOfTransaction') AS country,
    json_extract_string(o, '$.storeId') AS store_id,
    TRY_CAST(c_txt AS INTEGER) AS txn_count
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN o IS NULL
           OR (a_type IS NOT NULL AND a_type <> 'NULL' AND amount_v IS NULL)
           OR (d_type IS NOT NULL AND d_type <> 'NULL' AND purchase_ts IS NULL)
           OR (c_type IS NOT NULL AND c_type <> 'NULL' AND txn_count IS NULL) THEN 'malformed'
         WHEN country IS NULL THEN 'null_country'
         WHEN card_id IS NULL AND country NOT IN ('Afghanistan', 'Iran (Islamic Republic of)') THEN 'null_card'
         WHEN purchase_ts IS NULL AND country NOT IN ('Afghanistan', 'Iran (Islamic Republic of)') THEN 'null_date'
    END AS cause
  FROM typed
),
valid AS (
  SELECT topic, "partition", "offset", key, card_id, item, coalesce(amount_v, 0.0) AS amount, purchase_ts,
         zip_code, country, store_id, txn_count, log_ts AS arrival_ts
  FROM classified WHERE cause IS NULL
)"""

_COLS = ("topic, \"partition\", \"offset\", key, card_id, item, amount, purchase_ts, zip_code, country, "
         "store_id, txn_count, arrival_ts")
_TXN_COLS = "seq, key, card_id, item, amount, purchase_ts, zip_code, country, store_id, txn_count, arrival_ts"
_BANNED = "country IN ('Afghanistan', 'Iran (Islamic Republic of)')"


def _time_of_day_us(ts: str, tz: str | None) -> str:
    if tz is None:
        return f"((epoch_us({ts}) % 86400000000) + 86400000000) % 86400000000"
    local = f"timezone('{tz}', {ts})"
    return (f"(hour({local}) * 3600000000 + minute({local}) * 60000000 "
            f"+ CAST(floor(epoch_us({local}) % 60000000) AS BIGINT))")


def _screened(source: str, cols: str, order: str, mode: str, tz: str | None = None,
              clock: str = "arrival_ts", base: str | None = None, suffix: str = "") -> str:
    """CTEs ``counted``, ``numbered`` and ``screened`` (each with ``suffix``)
    over CTE ``source``."""
    late = f"({_time_of_day_us('purchase_ts', tz)} >= 84600000000)"
    counted = f"NOT {_BANNED}" if mode == "as_coded" else f"NOT {_BANNED} AND NOT {late}"
    hour = f"NOT {_BANNED} AND NOT {late}" if mode == "as_coded" else f"NOT {_BANNED} AND {late}"
    start = "0"
    join = ""
    if base is not None:
        join = f" LEFT JOIN {base} b ON b.card_id = c.card_id AND epoch_us(b.window_start) = c.ws_us"
        start = "coalesce(b.txn_count, 0)"
    out_cols = ", ".join("c." + c.strip() if c.strip() != "txn_count" else "n AS txn_count" for c in cols.split(","))
    return f"""
counted{suffix} AS (
  SELECT *, epoch_us({clock}) - (((epoch_us({clock}) % 900000000) + 900000000) % 900000000) AS ws_us
  FROM {source} WHERE {counted}
),
numbered{suffix} AS (
  SELECT c.*, {start} + row_number() OVER (PARTITION BY c.card_id, c.ws_us ORDER BY {order}) AS n
  FROM counted{suffix} c{join}
),
screened{suffix} AS (
  SELECT {cols}, 'flagged' AS route, 'country' AS reason FROM {source} WHERE {_BANNED}
  UNION ALL
  SELECT {cols}, 'flagged', 'hour' FROM {source} WHERE {hour}
  UNION ALL
  SELECT {out_cols.replace('n AS txn_count', 'CAST(n AS INTEGER) AS txn_count')},
         CASE WHEN n > 15 THEN 'flagged' ELSE 'processed' END,
         CASE WHEN n > 15 THEN 'velocity' END
  FROM numbered{suffix} c
)"""


def _records_screened(mode: str, tz: str | None = None, clock: str = "arrival_ts", base: str | None = None,
                      extra: str = "") -> str:
    order = f"c.{clock}, c.\"partition\", c.\"offset\""
    return "WITH " + _CLASSIFIED + "," + extra + _screened("valid", _COLS, order, mode, tz, clock, base)


_TXN_SOURCE = f"""
src AS (
  SELECT * FROM card_txns
  WHERE country IS NOT NULL AND ({_BANNED} OR (card_id IS NOT NULL AND purchase_ts IS NOT NULL))
)"""

_FIXTURE_SOURCE = f"""
ev AS (SELECT *, CAST(json_extract_string(props, '$.k') AS INTEGER) AS k FROM events),
fx AS (
  SELECT event_id AS seq, 'K' || CAST(event_id AS VARCHAR) AS key, 'CC-' || CAST(user_id AS VARCHAR) AS card_id,
         event_type AS item, value AS amount, CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC' AS purchase_ts,
         lpad(CAST(k AS VARCHAR), 5, '0') AS zip_code,
         CASE k % 25 WHEN 0 THEN 'Afghanistan' WHEN 1 THEN 'Iran (Islamic Republic of)'
              ELSE 'NATION_' || CAST(k % 25 AS VARCHAR) END AS country,
         'S' || CAST(k % 10 AS VARCHAR) AS store_id, CAST(NULL AS INTEGER) AS txn_count,
         make_timestamptz(1704067200000000 + (epoch_us(CAST(ts AS TIMESTAMP)) - 1704067200000000) // 720) AS arrival_ts
  FROM ev
),
src AS (
  SELECT * FROM fx
  WHERE country IS NOT NULL AND ({_BANNED} OR (card_id IS NOT NULL AND purchase_ts IS NOT NULL))
)"""

DECODE_CARD_RECORDS_SQL = "WITH " + _CLASSIFIED + "\nSELECT * FROM valid"

QUARANTINE_CARD_RECORDS_SQL = ("WITH " + _CLASSIFIED + "\nSELECT topic, \"partition\", \"offset\", key, value, "
                               "log_ts, cause FROM classified WHERE cause IS NOT NULL")

SCREEN_TRANSACTIONS_SQL = _records_screened("as_coded") + "\nSELECT * FROM screened"
SCREEN_TRANSACTIONS_INTENDED_SQL = _records_screened("intended") + "\nSELECT * FROM screened"
SCREEN_TRANSACTIONS_LOCAL_ZONE_SQL = _records_screened("intended", tz="Europe/Paris") + "\nSELECT * FROM screened"
SCREEN_BY_PURCHASE_CLOCK_SQL = _records_screened("as_coded", clock="purchase_ts") + "\nSELECT * FROM screened"

SCREEN_TYPED_TRANSACTIONS_SQL = ("WITH " + _TXN_SOURCE + "," + _screened("src", _TXN_COLS, "c.arrival_ts, c.seq", "as_coded")
                                 + "\nSELECT * FROM screened")
SCREEN_TYPED_TRANSACTIONS_INTENDED_SQL = ("WITH " + _TXN_SOURCE + ","
                                          + _screened("src", _TXN_COLS, "c.arrival_ts, c.seq", "intended")
                                          + "\nSELECT * FROM screened")
SCREEN_FIXTURE_EVENTS_SQL = ("WITH " + _FIXTURE_SOURCE + "," + _screened("src", _TXN_COLS, "c.arrival_ts, c.seq", "as_coded")
                             + "\nSELECT * FROM screened")
SCREEN_FIXTURE_EVENTS_INTENDED_SQL = ("WITH " + _FIXTURE_SOURCE + ","
                                      + _screened("src", _TXN_COLS, "c.arrival_ts, c.seq", "intended")
                                      + "\nSELECT * FROM screened")

SCREEN_STATEFUL_SQL = f"""
SELECT {_TXN_COLS.replace('txn_count', 'CAST(n AS INTEGER) AS txn_count')},
       CASE WHEN n > 15 THEN 'flagged' ELSE 'processed' END AS route,
       CASE WHEN n > 15 THEN 'velocity' END AS reason
FROM (SELECT *, row_number() OVER (
        PARTITION BY card_id, epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)
        ORDER BY arrival_ts, seq) AS n
      FROM card_txns WHERE card_id IS NOT NULL)
"""

_RESTORED = """
per_part AS (
  SELECT card_id, "partition", arg_max(struct_pack(txn_count := txn_count, log_ts := log_ts), "offset") AS e
  FROM counter_changelog GROUP BY card_id, "partition"
),
restored AS (
  SELECT card_id, arg_max(e, struct_pack(ts := e.log_ts, p := "partition")) AS e FROM per_part GROUP BY card_id
),
state AS (
  SELECT card_id, e.txn_count AS txn_count, e.log_ts AS log_ts,
         make_timestamptz(epoch_us(e.log_ts) - (((epoch_us(e.log_ts) % 900000000) + 900000000) % 900000000)) AS window_start
  FROM restored
),"""

RESTORE_COUNTER_STATE_SQL = "WITH " + _RESTORED.rstrip(",") + "\nSELECT * FROM state"

RESUME_SCREENING_FROM_CHANGELOG_SQL = (_records_screened("as_coded", base="state", extra=_RESTORED)
                                       + "\nSELECT * FROM screened")

MERGE_COUNTER_STATE_SQL = (_records_screened("as_coded", base="state", extra=_RESTORED) + """,
cnt AS (SELECT * FROM screened WHERE route = 'processed' OR reason = 'velocity'),
upd AS (
  SELECT card_id, arg_max(struct_pack(
           ws := make_timestamptz(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)),
           n := txn_count), struct_pack(a := arrival_ts, p := "partition", o := "offset")) AS l
  FROM cnt GROUP BY card_id
)
SELECT coalesce(u.card_id, s.card_id) AS card_id,
       CASE WHEN u.card_id IS NOT NULL THEN u.l.ws ELSE s.window_start END AS window_start,
       CAST(CASE WHEN u.card_id IS NOT NULL THEN u.l.n ELSE s.txn_count END AS INTEGER) AS txn_count
FROM state s FULL OUTER JOIN upd u ON s.card_id = u.card_id""")

_AS_CODED = _records_screened("as_coded")

VELOCITY_BREACHES_SQL = _AS_CODED + """,
cw AS (
  SELECT card_id, make_timestamptz(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)) AS window_start,
         count(*) AS counted,
         max(CASE WHEN txn_count = 16 THEN "partition" END) AS first_flag_partition,
         max(CASE WHEN txn_count = 16 THEN "offset" END) AS first_flag_offset
  FROM screened WHERE route = 'processed' OR reason = 'velocity' GROUP BY 1, 2
)
SELECT card_id, window_start, counted, counted - 15 AS flagged, first_flag_partition, first_flag_offset
FROM cw WHERE counted > 15"""

CARD_PEAK_VELOCITY_SQL = _AS_CODED + """,
cw AS (
  SELECT card_id, make_timestamptz(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)) AS window_start,
         count(*) AS counted
  FROM screened WHERE route = 'processed' OR reason = 'velocity' GROUP BY 1, 2
)
SELECT card_id, max(counted) AS peak, arg_min(window_start, struct_pack(c := -counted, w := window_start)) AS peak_window_start,
       count(*) AS windows, sum(counted) AS counted
FROM cw GROUP BY card_id"""

TOP_VELOCITY_CARDS_SQL = _AS_CODED + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, card_id) AS INTEGER) AS rank, card_id, count(*) AS velocity_flags
FROM screened WHERE reason = 'velocity' GROUP BY card_id
ORDER BY velocity_flags DESC, card_id LIMIT 100"""

BANNED_COUNTRY_CARDS_SQL = _AS_CODED + """
SELECT card_id, count(*) AS banned_records, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 9))), 2) AS DOUBLE) AS amount_total
FROM screened WHERE reason = 'country' AND card_id IS NOT NULL GROUP BY card_id"""

ACTIVE_CARDS_PER_WINDOW_SQL = _AS_CODED + """
SELECT make_timestamptz(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)) AS window_start,
       count(DISTINCT card_id) AS cards, count(*) AS counted,
       count(DISTINCT CASE WHEN txn_count > 15 THEN card_id END) AS over_limit_cards,
       count(*) FILTER (WHERE txn_count > 15) AS velocity_flags
FROM screened WHERE route = 'processed' OR reason = 'velocity' GROUP BY 1"""

DAILY_FLAG_SUMMARY_SQL = _AS_CODED + """
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, route, reason, count(*) AS rows,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 9))), 2) AS DOUBLE) AS amount_total, count(DISTINCT card_id) AS cards
FROM screened GROUP BY 1, 2, 3"""

FLAG_RATE_BY_COUNTRY_SQL = _AS_CODED + """
SELECT v.country, v.records, coalesce(o.country_flags, 0) AS country_flags, coalesce(o.hour_flags, 0) AS hour_flags,
       coalesce(o.velocity_flags, 0) AS velocity_flags, coalesce(o.processed, 0) AS processed
FROM (SELECT country, count(*) AS records FROM valid GROUP BY country) v
LEFT JOIN (SELECT country, count(*) FILTER (WHERE reason = 'country') AS country_flags,
                  count(*) FILTER (WHERE reason = 'hour') AS hour_flags,
                  count(*) FILTER (WHERE reason = 'velocity') AS velocity_flags,
                  count(*) FILTER (WHERE route = 'processed') AS processed
           FROM screened GROUP BY country) o ON o.country = v.country"""

FLAG_COUNTS_BY_STORE_SQL = _AS_CODED + """
SELECT v.store_id, v.records, coalesce(o.flagged, 0) AS flagged, coalesce(o.processed, 0) AS processed,
       coalesce(o.amount_processed, 0.0) AS amount_processed
FROM (SELECT store_id, count(*) AS records FROM valid GROUP BY store_id) v
LEFT JOIN (SELECT store_id, count(*) FILTER (WHERE route = 'flagged') AS flagged,
                  count(*) FILTER (WHERE route = 'processed') AS processed,
                  CAST(round(sum(CASE WHEN route = 'processed' THEN CAST(amount AS DECIMAL(38, 9)) END), 2) AS DOUBLE)
                    AS amount_processed
           FROM screened GROUP BY store_id) o ON o.store_id IS NOT DISTINCT FROM v.store_id"""

FLAGGED_TWICE_RECORDS_SQL = _AS_CODED + """
SELECT h.topic, h."partition", h."offset", h.card_id, h.arrival_ts, h.txn_count AS hour_txn_count,
       v.txn_count AS velocity_txn_count
FROM screened h JOIN screened v
  ON h.topic = v.topic AND h."partition" = v."partition" AND h."offset" = v."offset"
WHERE h.reason = 'hour' AND v.reason = 'velocity'"""

LATE_ARRIVAL_SUMMARY_SQL = "WITH " + _CLASSIFIED + """
SELECT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(purchase_ts) > 900000000) AS late_records,
       CAST(floor(max(epoch_us(arrival_ts) - epoch_us(purchase_ts)) / 1000000) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(purchase_ts) < 0) AS early_records
FROM valid WHERE purchase_ts IS NOT NULL GROUP BY 1"""

HOUR_RULE_PROFILE_SQL = "WITH " + _CLASSIFIED + f""",
a AS (
  SELECT CAST(({_time_of_day_us('purchase_ts', None)}) // 3600000000 AS INTEGER) AS hour,
         ({_time_of_day_us('purchase_ts', None)}) >= 84600000000 AS late
  FROM valid WHERE NOT {_BANNED} AND purchase_ts IS NOT NULL
)
SELECT CAST(h.hour AS INTEGER) AS hour, count(a.hour) AS records,
       count(a.hour) FILTER (WHERE NOT a.late) AS flags_as_coded, count(a.hour) FILTER (WHERE a.late) AS flags_intended
FROM range(24) h(hour) LEFT JOIN a ON a.hour = h.hour GROUP BY h.hour"""

CARD_KEY_MISMATCHES_SQL = "WITH " + _CLASSIFIED + """
SELECT card_id, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_key_records,
       count(*) FILTER (WHERE key IS NOT NULL AND key <> card_id) AS other_key_records,
       count(DISTINCT CASE WHEN key <> card_id THEN key END) AS other_keys
FROM valid WHERE card_id IS NOT NULL GROUP BY card_id
HAVING count(*) FILTER (WHERE key IS NULL OR key <> card_id) > 0"""

CARD_TOTALS_SQL = """
SELECT card_id, CAST(round(sum(CAST(amount AS DECIMAL(38, 9))), 2) AS DOUBLE) AS purchase_total, count(*) AS total_txns
FROM card_txns WHERE card_id IS NOT NULL GROUP BY card_id"""

CARD_TOTALS_PER_PERIOD_SQL = """
SELECT card_id, make_timestamptz(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)) AS window_start,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 9))), 2) AS DOUBLE) AS purchase_total, count(*) AS total_txns
FROM card_txns WHERE card_id IS NOT NULL GROUP BY 1, 2"""

CARD_TOTALS_DAILY_SQL = """
SELECT card_id, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 9))), 2) AS DOUBLE) AS purchase_total, count(*) AS total_txns,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM card_txns WHERE card_id IS NOT NULL GROUP BY 1, 2"""

MARK_REPEAT_CARD_SQL = """
SELECT seq, card_id, amount AS purchase_total,
       CAST(CASE WHEN row_number() OVER (PARTITION BY card_id ORDER BY arrival_ts, seq) = 1 THEN 0 ELSE 1 END AS INTEGER)
         AS total_txns
FROM card_txns WHERE card_id IS NOT NULL"""

VELOCITY_THRESHOLD_SWEEP_SQL = """
WITH n AS (
  SELECT card_id, row_number() OVER (
           PARTITION BY card_id, epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000)
           ORDER BY arrival_ts, seq) AS n
  FROM card_txns WHERE card_id IS NOT NULL
)
SELECT CAST(l.l AS INTEGER) AS max_txns, count(n.n) AS flagged_rows, count(DISTINCT n.card_id) AS flagged_cards
FROM range(1, 51) l(l) LEFT JOIN n ON n.n > l.l GROUP BY l.l"""

AUDIT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       topic || '-' || CAST("partition" AS VARCHAR) || '[' || CAST("offset" AS VARCHAR) || '] "' || coalesce(value, 'null') || '"'
         AS line
FROM card_records"""

REDELIVERED_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM card_records)
SELECT key, value, count(*) AS copies, min(log_ts) AS first_log_ts, max(log_ts) AS last_log_ts
FROM rec WHERE value IS NOT NULL AND value <> '' GROUP BY key, value HAVING count(*) >= 2"""

# Java String.hashCode of card_id over its UTF-16 code units, as a signed
# 32-bit value, and its by-card partition of 12.
_UNITS = """flatten(list_transform(list_filter(str_split(card_id, ''), lambda c: c <> ''), lambda c:
  CASE WHEN unicode(c) > 65535 THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
       ELSE [unicode(c)] END))"""
_UNSIGNED = f"list_reduce({_UNITS}, lambda h, u: (h * 31 + u) % 4294967296, CAST(0 AS BIGINT))"
_CARD_PARTITION = f"CAST(abs(CASE WHEN {_UNSIGNED} >= 2147483648 THEN {_UNSIGNED} - 4294967296 ELSE {_UNSIGNED} END) % 12 AS INTEGER)"

PARTITION_BY_CARD_SQL = f"""
SELECT seq, card_id, {_CARD_PARTITION} AS card_partition FROM card_txns WHERE card_id IS NOT NULL"""

CARD_PARTITION_LOAD_SQL = f"""
WITH p AS (SELECT card_id, {_CARD_PARTITION} AS card_partition FROM card_txns WHERE card_id IS NOT NULL),
per_card AS (SELECT card_partition, card_id, count(*) AS n FROM p GROUP BY 1, 2),
load AS (
  SELECT card_partition, sum(n) AS rows, count(*) AS cards,
         arg_min(card_id, struct_pack(a := -n, b := card_id)) AS top_card, max(n) AS top_card_rows
  FROM per_card GROUP BY 1
)
SELECT CAST(r.card_partition AS INTEGER) AS card_partition, CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       coalesce(cards, 0) AS cards, top_card, coalesce(top_card_rows, 0) AS top_card_rows
FROM range(12) r(card_partition) LEFT JOIN load l ON l.card_partition = r.card_partition"""

SCREEN_STATELESS_SQL = "WITH " + _CLASSIFIED + f""",
late AS (SELECT *, ({_time_of_day_us('purchase_ts', None)}) >= 84600000000 AS is_late FROM valid)
SELECT {_COLS}, 'flagged' AS route, 'country' AS reason, CAST(NULL AS INTEGER) AS card_partition
FROM late WHERE {_BANNED}
UNION ALL
SELECT {_COLS}, 'flagged', 'hour', CAST(NULL AS INTEGER) FROM late WHERE NOT {_BANNED} AND NOT is_late
UNION ALL
SELECT {_COLS}, 'forwarded', NULL, {_CARD_PARTITION} FROM late WHERE NOT {_BANNED}"""

FLAG_COUNTS_BY_REASON_SQL = ("WITH " + _CLASSIFIED + ","
                             + _screened("valid", _COLS, 'c.arrival_ts, c."partition", c."offset"', "as_coded", suffix="_a")
                             + ","
                             + _screened("valid", _COLS, 'c.arrival_ts, c."partition", c."offset"', "intended", suffix="_i")
                             + """
SELECT 'as_coded' AS mode, route, reason, count(*) AS rows FROM screened_a GROUP BY 1, 2, 3
UNION ALL
SELECT 'intended', route, reason, count(*) FROM screened_i GROUP BY 1, 2, 3""")

CARD_RECORD_QUALITY_SQL = "WITH " + _CLASSIFIED + """,
flags AS (
  SELECT key, value, cause,
         o IS NOT NULL AND a_type = 'VARCHAR' AS amount_text,
         o IS NOT NULL AND (a_type IS NULL OR a_type = 'NULL') AS amount_missing,
         o IS NOT NULL AND d_type = 'VARCHAR' AS date_text,
         o IS NOT NULL AND len(list_filter(json_keys(o), lambda k: k NOT IN (
           'creditCardId', 'itemPurchased', 'amount', 'purchaseDate', 'zipCode', 'countryOfTransaction',
           'storeId', 'noOfTransactions'))) > 0 AS unknown_field
  FROM classified
),
counts AS (
  SELECT count(*) FILTER (WHERE cause = 'malformed') AS malformed,
         count(*) FILTER (WHERE cause = 'null_country') AS null_country,
         count(*) FILTER (WHERE cause = 'null_card') AS null_card,
         count(*) FILTER (WHERE cause = 'null_date') AS null_date,
         count(*) FILTER (WHERE amount_text) AS amount_text,
         count(*) FILTER (WHERE amount_missing) AS amount_missing,
         count(*) FILTER (WHERE date_text) AS date_text,
         count(*) FILTER (WHERE unknown_field) AS unknown_field
  FROM flags
),
redelivered AS (SELECT sum(n - 1) AS n FROM (SELECT count(*) AS n FROM classified GROUP BY key, value)),
copies AS (
  SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM card_records)) AS n
  FROM card_records
)
SELECT issue, CAST(records AS BIGINT) AS records FROM (
  SELECT 'malformed' AS issue, malformed AS records FROM counts UNION ALL
  SELECT 'null_country', null_country FROM counts UNION ALL
  SELECT 'null_card', null_card FROM counts UNION ALL
  SELECT 'null_date', null_date FROM counts UNION ALL
  SELECT 'amount_text', amount_text FROM counts UNION ALL
  SELECT 'amount_missing', amount_missing FROM counts UNION ALL
  SELECT 'date_text', date_text FROM counts UNION ALL
  SELECT 'unknown_field', unknown_field FROM counts UNION ALL
  SELECT 'redelivered', n FROM redelivered UNION ALL
  SELECT 'duplicate_copy', n FROM copies)"""

SCREEN_COUNTRY_SQL = "WITH " + _CLASSIFIED + f"\nSELECT * FROM valid WHERE {_BANNED}"

SCREEN_HOUR_SQL = "WITH " + _CLASSIFIED + f"""
SELECT * FROM valid WHERE NOT {_BANNED} AND ({_time_of_day_us('purchase_ts', None)}) < 84600000000"""

SCREEN_HOUR_INTENDED_SQL = "WITH " + _CLASSIFIED + f"""
SELECT * FROM valid WHERE NOT {_BANNED} AND ({_time_of_day_us('purchase_ts', None)}) >= 84600000000"""

ROUTE_FIRST_MATCH_SQL = "WITH " + _CLASSIFIED + f"""
SELECT *, CASE WHEN {_BANNED} THEN 'country' ELSE 'hour' END AS rule FROM valid
WHERE {_BANNED} OR ({_time_of_day_us('purchase_ts', None)}) < 84600000000"""

_WS = "make_timestamptz(epoch_us(arrival_ts) - (((epoch_us(arrival_ts) % 900000000) + 900000000) % 900000000))"

WITH_RESET_WINDOW_SQL = f"SELECT *, {_WS} AS window_start FROM card_txns"

RUNNING_COUNT_SQL = f"""
SELECT {_TXN_COLS.replace('txn_count', 'CAST(row_number() OVER (PARTITION BY card_id, ' + _WS + ' ORDER BY arrival_ts, seq) AS INTEGER) AS txn_count')},
       {_WS} AS window_start
FROM card_txns WHERE card_id IS NOT NULL"""

SCREEN_VELOCITY_SQL = f"""
SELECT *, CASE WHEN txn_count > 15 THEN 'flagged' ELSE 'processed' END AS route,
       CASE WHEN txn_count > 15 THEN 'velocity' END AS reason
FROM ({RUNNING_COUNT_SQL})"""

MERGE_FLAGGED_SQL = _AS_CODED + "\nSELECT * FROM screened WHERE route = 'flagged'"

_COUNTED = "(route = 'processed' OR reason = 'velocity')"

CARD_VELOCITY_BY_PURCHASE_DAY_SQL = _AS_CODED + f"""
SELECT card_id, CAST(make_timestamp(epoch_us(purchase_ts)) AS DATE) AS purchase_day, count(*) AS counted,
       count(*) FILTER (reason = 'velocity') AS velocity_flags,
       count(*) FILTER (reason = 'velocity' AND epoch_us(arrival_ts) - epoch_us(purchase_ts) > 900000000) AS late_flags
FROM screened WHERE {_COUNTED} GROUP BY 1, 2"""

COMMON_PURCHASE_POINTS_SQL = _AS_CODED + f""",
hits AS (SELECT card_id, min(epoch_us(arrival_ts) // 900000000 * 900000000) AS hit
         FROM screened WHERE reason = 'velocity' GROUP BY 1)
SELECT store_id, count(DISTINCT card_id) AS cards,
       count(DISTINCT CASE WHEN epoch_us(arrival_ts) < hit THEN card_id END) AS hit_cards, hit_cards / cards AS hit_share
FROM screened LEFT JOIN hits USING (card_id) WHERE {_COUNTED} AND store_id IS NOT NULL GROUP BY 1"""

QUARANTINE_SUMMARY_BY_DAY_SQL = "WITH " + _CLASSIFIED + """,
dated AS (SELECT CAST(make_timestamp(epoch_us(log_ts)) AS DATE) AS day, cause FROM classified),
days AS (SELECT day, count(*) AS day_records FROM dated GROUP BY 1)
SELECT day, cause, count(*) AS rejected, any_value(day_records) AS day_records
FROM dated JOIN days USING (day) WHERE cause IS NOT NULL GROUP BY 1, 2"""

RECORD_LOG_COMPLETENESS_SQL = "WITH " + _CLASSIFIED + """,
next AS (SELECT topic, "partition" AS p, "offset" AS o, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS n
         FROM rec),
ok AS (SELECT topic, "partition" AS p, count(*) AS n FROM valid GROUP BY 1, 2)
SELECT next.topic, next.p AS "partition", min(o) AS first_offset, max(o) AS last_offset, count(*) AS records,
       max(o) - min(o) + 1 - count(*) AS missing, min(CASE WHEN next.n > o + 1 THEN o + 1 END) AS first_missing,
       coalesce(any_value(ok.n), 0) AS valid, count(*) - coalesce(any_value(ok.n), 0) AS rejected
FROM next LEFT JOIN ok ON ok.topic = next.topic AND ok.p = next.p GROUP BY 1, 2"""

_BY_NAME = {
    "card_velocity_by_purchase_day": CARD_VELOCITY_BY_PURCHASE_DAY_SQL,
    "common_purchase_points": COMMON_PURCHASE_POINTS_SQL,
    "quarantine_summary_by_day": QUARANTINE_SUMMARY_BY_DAY_SQL,
    "record_log_completeness": RECORD_LOG_COMPLETENESS_SQL,
    "decode_card_records": DECODE_CARD_RECORDS_SQL,
    "quarantine_card_records": QUARANTINE_CARD_RECORDS_SQL,
    "screen_transactions": SCREEN_TRANSACTIONS_SQL,
    "screen_transactions_intended": SCREEN_TRANSACTIONS_INTENDED_SQL,
    "screen_transactions_local_zone": SCREEN_TRANSACTIONS_LOCAL_ZONE_SQL,
    "screen_by_purchase_clock": SCREEN_BY_PURCHASE_CLOCK_SQL,
    "screen_typed_transactions": SCREEN_TYPED_TRANSACTIONS_SQL,
    "screen_typed_transactions_intended": SCREEN_TYPED_TRANSACTIONS_INTENDED_SQL,
    "screen_fixture_events": SCREEN_FIXTURE_EVENTS_SQL,
    "screen_fixture_events_intended": SCREEN_FIXTURE_EVENTS_INTENDED_SQL,
    "screen_stateful": SCREEN_STATEFUL_SQL,
    "restore_counter_state": RESTORE_COUNTER_STATE_SQL,
    "resume_screening_from_changelog": RESUME_SCREENING_FROM_CHANGELOG_SQL,
    "merge_counter_state": MERGE_COUNTER_STATE_SQL,
    "velocity_breaches": VELOCITY_BREACHES_SQL,
    "card_peak_velocity": CARD_PEAK_VELOCITY_SQL,
    "top_velocity_cards": TOP_VELOCITY_CARDS_SQL,
    "banned_country_cards": BANNED_COUNTRY_CARDS_SQL,
    "active_cards_per_window": ACTIVE_CARDS_PER_WINDOW_SQL,
    "daily_flag_summary": DAILY_FLAG_SUMMARY_SQL,
    "flag_rate_by_country": FLAG_RATE_BY_COUNTRY_SQL,
    "flag_counts_by_store": FLAG_COUNTS_BY_STORE_SQL,
    "flagged_twice_records": FLAGGED_TWICE_RECORDS_SQL,
    "late_arrival_summary": LATE_ARRIVAL_SUMMARY_SQL,
    "hour_rule_profile": HOUR_RULE_PROFILE_SQL,
    "card_key_mismatches": CARD_KEY_MISMATCHES_SQL,
    "card_totals": CARD_TOTALS_SQL,
    "card_totals_per_period": CARD_TOTALS_PER_PERIOD_SQL,
    "card_totals_daily": CARD_TOTALS_DAILY_SQL,
    "mark_repeat_card": MARK_REPEAT_CARD_SQL,
    "velocity_threshold_sweep": VELOCITY_THRESHOLD_SWEEP_SQL,
    "audit_records": AUDIT_RECORDS_SQL,
    "redelivered_records": REDELIVERED_RECORDS_SQL,
    "partition_by_card": PARTITION_BY_CARD_SQL,
    "card_partition_load": CARD_PARTITION_LOAD_SQL,
    "screen_stateless": SCREEN_STATELESS_SQL,
    "flag_counts_by_reason": FLAG_COUNTS_BY_REASON_SQL,
    "card_record_quality": CARD_RECORD_QUALITY_SQL,
    "screen_country": SCREEN_COUNTRY_SQL,
    "screen_hour": SCREEN_HOUR_SQL,
    "screen_hour_intended": SCREEN_HOUR_INTENDED_SQL,
    "route_first_match": ROUTE_FIRST_MATCH_SQL,
    "with_reset_window": WITH_RESET_WINDOW_SQL,
    "running_count": RUNNING_COUNT_SQL,
    "screen_velocity": SCREEN_VELOCITY_SQL,
    "merge_flagged": MERGE_FLAGGED_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return dict(_BY_NAME)
