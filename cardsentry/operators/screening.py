"""The screening rules as DataFrame operators.

Three rules decide each transaction's fate:

* **country** -- a purchase in a banned country is flagged (reason
  ``country``) and goes no further;
* **hour** -- the time of day of the purchase.  As coded, every purchase
  *outside* 23:30-23:59 is flagged (reason ``hour``) and still counted; as
  intended, a purchase *inside* that band is flagged and not counted;
* **velocity** -- every counted purchase gets ``txn_count``, its 1-based
  position among its card's counted purchases in the current period.  Past
  ``max_txns`` it is flagged (reason ``velocity``), otherwise it is routed to
  ``processed``.

``screen`` applies all three in one plan, the same for every input size: rows
are clustered by card and by a short slice of the counting period and numbered
there, and then move up by the number of the card's rows in earlier slices.  A
card that holds much of the data is thus spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.cardhash import card_partition
from cardsentry.functions.timecols import MICROS_PER_MILLI, is_late_night, window_start_micros
from cardsentry.operators.rules import AS_CODED, ScreenRules
from cardsentry.sources.records import banned_match

FLAGGED = "flagged"
PROCESSED = "processed"
FORWARDED = "forwarded"
COUNTRY = "country"
HOUR = "hour"
VELOCITY = "velocity"
REJECTED = "rejected"

# Slices of a counting period that separate tasks number.
SLICES_PER_PERIOD = 60
# Slices of the longest time that divides all periods of several rule sets; divides a millisecond.
COMMON_SLICES = 50
# Log offsets in a slice where all rows share one clock time.
SLICE_OFFSETS = 1 << 20


def screen_country(df: DataFrame, banned: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(banned, allowed)`` by exact country match."""
    hit = banned_match(F.col("country"), banned)
    return df.filter(hit), df.filter(~hit)


def hour_flag_condition(rules: ScreenRules) -> Column:
    """True for rows the hour rule flags under ``rules.mode``."""
    late = is_late_night(F.col("purchase_ts"), rules.tz)
    return ~late if rules.mode == AS_CODED else late


def screen_hour(df: DataFrame, rules: ScreenRules) -> tuple[DataFrame, DataFrame]:
    """Split allowed rows into ``(hour_flagged, forwarded)``.  As coded the
    hour rule removes nothing, so every row is forwarded."""
    flag = hour_flag_condition(rules)
    forwarded = df if rules.mode == AS_CODED else df.filter(~flag)
    return df.filter(flag), forwarded


def route_first_match(df: DataFrame, rules: Sequence[tuple[str, Column]], label: str = "route") -> DataFrame:
    """Label each row with the first of ``rules`` -- ``(label, condition)``
    pairs -- that it satisfies; rows matching none are dropped."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is None:
        return df.limit(0).withColumn(label, F.lit(None).cast("string"))
    return df.withColumn(label, expr).filter(F.col(label).isNotNull())


def with_reset_window(df: DataFrame, period_ms: int = 900_000, clock: str = "arrival_ts") -> DataFrame:
    """Add ``window_start``: the start of the counting period holding the
    row's clock.  Periods are tumbling and aligned to the epoch, so every
    card's counter resets at the same instants."""
    return df.withColumn("window_start", F.timestamp_micros(window_start_micros(F.col(clock), period_ms)))


def screen_velocity(counted: DataFrame, max_txns: int) -> DataFrame:
    """Route counted rows: flagged for velocity past ``max_txns``, else
    processed."""
    over = F.col("txn_count") > F.lit(int(max_txns))
    return counted.withColumn("route", F.when(over, FLAGGED).otherwise(PROCESSED)).withColumn(
        "reason", F.when(over, VELOCITY)
    )


def merge_flagged(*branches: DataFrame) -> DataFrame:
    """Union of flagged branches, duplicates kept: one transaction may be
    flagged for two reasons."""
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def time_slice(rules: ScreenRules) -> Column:
    """The slice of time that holds a row's clock."""
    width = max(1, int(rules.period_ms) * MICROS_PER_MILLI // SLICES_PER_PERIOD)
    return F.floor(F.unix_micros(F.col(rules.clock)) / F.lit(width)).cast("long")


def log_slice() -> Column:
    """The run of log offsets that holds a row, rising by partition and offset."""
    return F.shiftleft(F.col("partition").cast("long"), 40) + F.floor(F.col("offset") / F.lit(SLICE_OFFSETS)).cast("long")


def number_in_slices(rows: DataFrame, group: Sequence[str], order: Sequence[Column],
                     start: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``_n``, a row's position among the rows of its group.

    ``rows`` has ``_slice``, which must rise with ``order``, and ``_counted``;
    rows that are not counted get no meaningful position.  ``start`` (group
    columns, ``_rows``) lets groups begin after earlier rows.  Group columns
    must not be null."""
    keys = [*group, "_slice"]
    sizes = rows.groupBy(*keys).agg(F.sum(F.when(F.col("_counted"), 1).otherwise(0)).alias("_rows")).filter("_rows > 0")
    if start is not None:
        sizes = sizes.unionByName(start.withColumn("_slice", F.lit(-(1 << 62))))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*keys, F.sum("_rows").over(earlier).alias("_before")).filter("_before > 0")
    here = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (rows.withColumn("_here", here).join(before, keys, "left")
            .withColumn("_n", (F.col("_here") + F.coalesce("_before", F.lit(0))).cast("int")).drop("_here", "_before"))


def _judged(df: DataFrame, rules: ScreenRules, count_all: bool = False) -> DataFrame:
    """``df`` with what the country and hour rules say: ``_banned``, ``_hour_flag``,
    and whether the row is ``_counted``."""
    if count_all:
        banned, counted, hour_flag = F.lit(False), F.lit(True), F.lit(False)
    else:
        banned = banned_match(F.col("country"), rules.banned)
        hour_flag = ~banned & hour_flag_condition(rules)
        counted = ~banned if rules.mode == AS_CODED else ~banned & ~hour_flag
    return df.select("*", banned.alias("_banned"), F.coalesce(hour_flag, F.lit(False)).alias("_hour_flag"),
                     F.coalesce(counted, F.lit(False)).alias("_counted"))


def _screen_plan(df: DataFrame, rules: ScreenRules, tiebreak: Sequence[str],
                 record_id: Sequence[str] | None, count_all: bool,
                 initial_counts: DataFrame | None = None, slices: Column | None = None) -> DataFrame:
    """Shared core of ``screen`` and ``running_count``.

    Adds ``_counted``, ``_window_us`` and ``_n`` (position in the card period,
    set on counted rows) and drops copies of a record when ``record_id`` is
    given.  ``count_all`` counts every row (the by-card stage, no country or
    hour rule).

    ``initial_counts`` -- rows of (card_id, window_start, txn_count) -- lets a
    card's count in that one period continue from a restored value.  ``slices``
    replaces the slices of time where the clock does not tell rows apart."""
    clock, counts = F.col(rules.clock), F.col("_counted")
    # Rows that are not counted are spread by their own id.
    staged = _judged(df, rules, count_all).select(
        "*",
        F.coalesce(F.when(counts, F.col("card_id")), F.lit("")).alias("_card"),
        F.coalesce(F.when(counts, window_start_micros(clock, rules.period_ms)), F.lit(-1)).alias("_window_us"),
        F.coalesce(F.when(counts, time_slice(rules) if slices is None else slices),
                   F.xxhash64(*(record_id or tiebreak))).alias("_slice"),
    )
    if record_id is not None:
        # Copies of a record are identical rows.  Dropping them right after this
        # shuffle lets the count per slice read the same shuffle, so that
        # the log is decoded once.
        staged = staged.repartition("_card", "_window_us", "_slice").distinct()
    start = None
    if initial_counts is not None:
        start = initial_counts.select(F.col("card_id").alias("_card"), F.unix_micros("window_start").alias("_window_us"),
                                      F.col("txn_count").cast("long").alias("_rows"))
    order = [clock.asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return number_in_slices(staged, ["_card", "_window_us"], order, start)


def screen(df: DataFrame, rules: ScreenRules, tiebreak: Sequence[str] = ("partition", "offset", "topic"),
           record_id: Sequence[str] | None = ("topic", "partition", "offset"),
           initial_counts: DataFrame | None = None, slices: Column | None = None) -> DataFrame:
    """The whole screening application: one output row per flag or pass.

    ``df`` holds decoded transactions.  ``tiebreak`` orders rows of one card
    and period that share a clock time; ``record_id`` names the columns that
    identify a record, whose copies are counted once (None when rows are
    already unique).  Returns ``df``'s columns with ``txn_count`` set as the
    rules decide, plus ``route`` and ``reason``.
    """
    staged = _screen_plan(df, rules, tiebreak, record_id, count_all=False, initial_counts=initial_counts,
                          slices=slices)
    return _routed(staged, df.columns, rules)


def _routed(staged: DataFrame, cols: Sequence[str], rules: ScreenRules) -> DataFrame:
    """One row for each outcome of judged and numbered rows."""
    over = F.col("_n") > F.lit(int(rules.max_txns))
    incoming = F.col("txn_count")
    outcome = "struct<route:string,reason:string,n:int>"
    outcomes = F.array(
        F.when(F.col("_banned"), F.struct(F.lit(FLAGGED).alias("route"), F.lit(COUNTRY).alias("reason"), incoming.alias("n"))),
        F.when(F.col("_hour_flag"), F.struct(F.lit(FLAGGED).alias("route"), F.lit(HOUR).alias("reason"), incoming.alias("n"))),
        F.when(
            F.col("_counted"),
            F.struct(
                F.when(over, F.lit(FLAGGED)).otherwise(F.lit(PROCESSED)).alias("route"),
                F.when(over, F.lit(VELOCITY)).alias("reason"),
                F.col("_n").alias("n"),
            ),
        ),
    ).cast(f"array<{outcome}>")
    out = staged.select(*[c for c in cols if c != "txn_count"], "txn_count", F.explode(outcomes).alias("_o"))
    out = out.filter(F.col("_o").isNotNull())
    select = [F.col("_o.n").alias("txn_count") if c == "txn_count" else F.col(c) for c in cols]
    return out.select(*select, F.col("_o.route").alias("route"), F.col("_o.reason").alias("reason"))


#: State of the by-card partitions: the period that each one's clock has reached.
CLOCKS = "card_partition int, period long"


def screen_by_stream_time(df: DataFrame, rules: ScreenRules, n_partitions: int, clocks: DataFrame | None = None,
                          initial_counts: DataFrame | None = None) -> DataFrame:
    """``screen`` with the deployed reset timing; copies of a record count once.

    Each by-card partition has its own clock and zeroes all its counters when a
    record carries that clock into another period -- *after* counting the record.
    So a counted row belongs to an *epoch*: its period, or for the first row of its
    by-card partition in a period, the epoch before.  Counts run per card and epoch.

    ``clocks`` and ``initial_counts`` (card_id, epoch, rows) tell where earlier
    batches stopped; ``epoch`` and ``card_partition`` are added to the result, for the
    next one.  First rows come from a partial aggregate and positions from slices,
    so no by-card partition meets in one task."""
    order = F.struct(F.col(rules.clock), F.col("partition"), F.col("offset"), F.col("topic"))
    judged = _judged(df, rules)
    rows = judged.withColumn("card_partition", F.when(F.col("_counted"), card_partition("card_id", n_partitions)))
    if clocks is None:
        rows = rows.withColumn("_reached", F.lit(None).cast("long"))
    else:  # One row for each by-card partition.
        rows = rows.join(F.broadcast(clocks.select("card_partition", F.col("period").alias("_reached"))), "card_partition", "left")
    rows = rows.withColumn("_period", F.greatest(window_start_micros(F.col(rules.clock), rules.period_ms), "_reached"))
    firsts = rows.filter("_counted").groupBy("card_partition", "_period").agg(
        F.min(order).alias("_first"), F.max("_reached").alias("_from"))
    earlier = F.lag("_period").over(Window.partitionBy("card_partition").orderBy("_period"))
    firsts = firsts.select("card_partition", "_period", F.coalesce(earlier, "_from", F.lit(-1)).alias("_earlier"),
                           F.when(F.col("_period") > F.coalesce("_from", F.lit(-1)), F.col("_first")).alias("_first"))
    epoch = F.when(order == F.col("_first"), F.col("_earlier")).otherwise(F.col("_period"))
    # One row for each by-card partition and period, however many records there are.
    staged = (rows.join(F.broadcast(firsts), ["card_partition", "_period"], "left")
              .withColumns({"epoch": F.when(F.col("_counted"), epoch), "_slice": F.when(F.col("_counted"), time_slice(rules))})
              .withColumns({"_card": F.coalesce(F.when(F.col("_counted"), F.col("card_id")), F.lit("")),
                            "_epoch": F.coalesce("epoch", F.lit(-2)),
                            "_slice": F.coalesce("_slice", F.xxhash64("topic", "partition", "offset"))})
              .drop("_first", "_earlier", "_period", "_reached"))
    # The count per slice reads the same shuffle as the rows, as in ``screen``.
    staged = staged.repartition("_card", "_epoch", "_slice").distinct()
    start = None if initial_counts is None else initial_counts.select(
        F.col("card_id").alias("_card"), F.col("epoch").alias("_epoch"), F.col("rows").alias("_rows"))
    numbered = number_in_slices(staged, ["_card", "_epoch"], [F.col(rules.clock), *map(F.col, ("partition", "offset", "topic"))],
                                start)
    return _routed(numbered, [*df.columns, "card_partition", "epoch"], rules)


def running_count(df: DataFrame, rules: ScreenRules, tiebreak: Sequence[str] = ("seq",),
                  record_id: Sequence[str] | None = None, initial_counts: DataFrame | None = None) -> DataFrame:
    """Every row that has a card, with ``txn_count`` replaced by its 1-based position among its
    card's rows in the same period (ordered by the clock, then ``tiebreak``),
    and ``window_start``.  One row out per distinct row in.  ``initial_counts``
    (card_id, window_start, txn_count) tells how far earlier rows came."""
    staged = _screen_plan(df.filter(F.col("card_id").isNotNull()), rules, tiebreak, record_id, count_all=True,
                          initial_counts=initial_counts)
    cols = [F.col("_n").alias("txn_count") if c == "txn_count" else F.col(c) for c in df.columns]
    return staged.select(*cols, F.timestamp_micros(F.col("_window_us")).alias("window_start"))


def screen_by_card(df: DataFrame, rules: ScreenRules, tiebreak: Sequence[str] = ("seq",),
                   initial_counts: DataFrame | None = None) -> DataFrame:
    """Stage two on its own: count every row of a card (rows without a card
    give nothing) and route it to processed or flagged for velocity."""
    counted = running_count(df, rules, tiebreak, initial_counts=initial_counts).drop("window_start")
    return screen_velocity(counted, rules.max_txns)


def flagged_twice(df: DataFrame, rules: ScreenRules, tiebreak: Sequence[str] = ("partition", "offset", "topic"),
                  record_id: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Rows the as-coded rules flag twice -- for the hour and for velocity --
    with both counts: the incoming one carried by the hour flag and the
    running one carried by the velocity flag."""
    staged = _screen_plan(df, rules, tiebreak, record_id, count_all=False)
    twice = F.col("_hour_flag") & F.col("_counted") & (F.col("_n") > F.lit(int(rules.max_txns)))
    return staged.filter(twice).select(
        *record_id, "card_id", "arrival_ts",
        F.col("txn_count").alias("hour_txn_count"),
        F.col("_n").alias("velocity_txn_count"),
    )


def _verdicts(rules: ScreenRules) -> tuple[Column, Column, Column]:
    """Whether a readable transaction is banned, flagged for the hour, and counted.
    One that the rules cannot judge is none of them."""
    banned = F.col("country").isNotNull() & banned_match(F.col("country"), rules.banned)
    allowed = F.col("country").isNotNull() & ~banned & F.col("card_id").isNotNull() & F.col("purchase_ts").isNotNull()
    hour_flag = allowed & hour_flag_condition(rules)
    return banned, hour_flag, allowed if rules.mode == AS_CODED else allowed & ~hour_flag


#: What a record's output rows can be under one rule set; the places are used as codes.
OUTCOMES = (REJECTED, COUNTRY, HOUR, PROCESSED, f"{HOUR}+{PROCESSED}", VELOCITY, f"{HOUR}+{VELOCITY}")


def outcomes_by_record(df: DataFrame, rule_sets: Sequence[ScreenRules], record_id: Sequence[str] = ("topic", "partition", "offset"),
                       tiebreak: Sequence[str] = ("partition", "offset", "topic")) -> DataFrame:
    """``record_id``, ``card_id`` and ``outcomes`` of every record: one digit for each
    rule set, its outcome's place in ``OUTCOMES``.

    ``df`` has decoded records, copies included, with ``readable``.  Each record is one
    slim row, whatever the number of rule sets; all sets on one clock are counted together."""
    def judged(rules: ScreenRules) -> Column:
        hour = F.when(hour_flag_condition(rules), "4" if rules.mode == AS_CODED else "2").otherwise("3")
        return (F.when(~F.col("readable") | F.col("country").isNull(), "0").when(banned_match(F.col("country"), rules.banned), "1")
                .when(F.col("card_id").isNull() | F.col("purchase_ts").isNull(), "0").otherwise(hour))

    clocks = sorted({r.clock for r in rule_sets})
    # ``inline`` keeps the verdicts from being worked out again wherever they are used.
    verdicts = F.inline(F.array(F.struct(F.concat(*map(judged, rule_sets)).alias("outcomes"))))
    rows = df.select(*record_id, "card_id", *(F.col(c).alias(f"_at_{c}") for c in clocks), verdicts)
    for clock in clocks:
        rows = _with_velocity(rows, clock, rule_sets, record_id, tiebreak)
    return rows.select(*record_id, "card_id", "outcomes")


def _with_velocity(rows: DataFrame, clock: str, rule_sets: Sequence[ScreenRules], record_id: Sequence[str],
                   tiebreak: Sequence[str]) -> DataFrame:
    """Marks in ``outcomes`` what passes the limit of the rule sets on ``clock``.

    Slices are so short that each lies within one period of every set."""
    places = [i for i, r in enumerate(rule_sets) if r.clock == clock]
    common = math.gcd(*(int(rule_sets[i].period_ms) for i in places)) * MICROS_PER_MILLI
    width = common // COMMON_SLICES
    digit = {i: F.substring("outcomes", i + 1, 1) for i in range(len(rule_sets))}
    one = {i: F.when(digit[i].isin("3", "4"), 1).otherwise(0) for i in places}
    counted = F.col("outcomes").contains("3") | F.col("outcomes").contains("4")
    staged = rows.select(
        "*", F.coalesce(F.when(counted, F.col("card_id")), F.lit("")).alias("_card"),
        F.when(counted, F.floor(F.unix_micros(f"_at_{clock}") / F.lit(width)).cast("long"))
        .otherwise(F.xxhash64(*record_id)).alias("_slice"))
    # Copies go right after the shuffle, which the sizes of slices read as well.
    staged = staged.repartition("_card", "_slice").distinct()
    sizes = staged.filter(counted).groupBy("_card", "_slice").agg(*(F.sum(one[i]).alias(f"_rows_{i}") for i in places))

    def earlier(i: int) -> Column:
        period = F.floor(F.col("_slice") / F.lit(int(rule_sets[i].period_ms) * MICROS_PER_MILLI // width))
        slices = Window.partitionBy("_card", period).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(f"_rows_{i}").over(slices), F.lit(0)).alias(f"_before_{i}")

    before = sizes.repartition("_card").select("_card", "_slice", *map(earlier, places)).filter(
        F.greatest(F.lit(0), F.lit(0), *(F.col(f"_before_{i}") for i in places)) > 0)
    order = [F.col(c).asc_nulls_first() for c in (f"_at_{clock}", *tiebreak)]
    here = Window.partitionBy("_card", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = staged.select("*", *(F.sum(one[i]).over(here).alias(f"_here_{i}") for i in places)).join(
        before, ["_card", "_slice"], "left")

    def final(i: int) -> Column:
        if i not in places:
            return digit[i]
        over = F.col(f"_here_{i}") + F.coalesce(f"_before_{i}", F.lit(0)) > int(rule_sets[i].max_txns)
        return F.when(over & (digit[i] == "3"), "5").when(over & (digit[i] == "4"), "6").otherwise(digit[i])

    return numbered.select(*(c for c in rows.columns if c != "outcomes"), F.concat(*map(final, digit)).alias("outcomes"))


def outcome_totals(df: DataFrame, rule_sets: Sequence[ScreenRules]) -> DataFrame:
    """Output rows per ``rule_set``, route and reason when ``df`` (distinct
    transactions) is screened under each rule set; outcomes without rows are left
    out.  A row that a set cannot judge gives nothing under that set.

    Totals need no row's position: of a card's n counted rows in a period, those
    past the limit are flagged.  So one scan and one shuffle serve all sets."""
    def judged(rules: ScreenRules) -> Column:
        banned, hour_flag, counted = _verdicts(rules)
        return F.struct(
            F.lit(rules.name).alias("rule_set"), F.lit(int(rules.max_txns)).alias("max_txns"),
            F.when(counted, F.col("card_id")).alias("card_id"),
            F.when(counted, window_start_micros(F.col(rules.clock), rules.period_ms)).alias("period"),
            *(F.when(c, 1).otherwise(0).alias(n) for n, c in ((COUNTRY, banned), (HOUR, hour_flag), ("counted", counted))))

    periods = df.select(F.inline(F.array(*map(judged, rule_sets)))).groupBy("rule_set", "max_txns", "card_id", "period").agg(
        *(F.sum(c).alias(c) for c in (COUNTRY, HOUR, "counted")))
    over = F.greatest(F.col("counted") - F.col("max_txns"), F.lit(0))
    totals = periods.groupBy("rule_set").agg(
        F.sum(COUNTRY).alias(COUNTRY), F.sum(HOUR).alias(HOUR), F.sum(over).alias(VELOCITY),
        F.sum(F.col("counted") - over).alias(PROCESSED))
    outcomes = [F.struct(F.lit(FLAGGED).alias("route"), F.lit(r).alias("reason"), F.col(r).alias("rows"))
                for r in (COUNTRY, HOUR, VELOCITY)]
    outcomes.append(F.struct(F.lit(PROCESSED).alias("route"), F.lit(None).cast("string").alias("reason"),
                             F.col(PROCESSED).alias("rows")))
    return totals.select("rule_set", F.inline(F.array(*outcomes))).filter("rows > 0")
