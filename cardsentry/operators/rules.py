"""Screening rule settings.

The deployed application hard-codes its rules; here they are a value object
so that the same pipeline can run the deployed rules, the documented rules, or
any stored rule set.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Countries whose purchases are flagged outright, matched exactly (case,
# accents and spaces count).
BANNED_COUNTRIES = ("Afghanistan", "Iran (Islamic Republic of)")

# Hour-rule directions.  AS_CODED is the deployed behaviour: every purchase
# that is *not* late at night is flagged, and flagged rows are still counted
# and routed on.  INTENDED is the documented rule: late-night purchases are
# flagged and go no further.
AS_CODED = "as_coded"
INTENDED = "intended"
MODES = (AS_CODED, INTENDED)

# Velocity rule: more than 15 purchases per card within one 15-minute period.
DEFAULT_MAX_TXNS = 15
DEFAULT_PERIOD_MS = 900_000


@dataclass(frozen=True)
class ScreenRules:
    """One rule set.

    * ``banned`` -- country names flagged outright, matched exactly.
    * ``max_txns`` -- a card's purchase is flagged once its count in the
      current period exceeds this.
    * ``period_ms`` -- length of the counting period; periods are aligned to
      the epoch and every card's count restarts at each boundary.
    * ``tz`` -- zone of the hour rule (None means UTC).
    * ``mode`` -- ``as_coded`` or ``intended`` hour rule.
    * ``clock`` -- column that drives the counting periods and the counting
      order: ``arrival_ts`` (the default) or ``purchase_ts`` for backfills.
    """

    banned: tuple[str, ...] = BANNED_COUNTRIES
    max_txns: int = DEFAULT_MAX_TXNS
    period_ms: int = DEFAULT_PERIOD_MS
    tz: str | None = None
    mode: str = AS_CODED
    clock: str = "arrival_ts"
    name: str = field(default="deployed", compare=False)

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        if self.period_ms <= 0:
            raise ValueError("period_ms must be positive")

    def with_(self, **changes) -> ScreenRules:
        return replace(self, **changes)


DEPLOYED_RULES = ScreenRules()
INTENDED_RULES = ScreenRules(mode=INTENDED, name="intended")


def rules_from_table(rule_table: DataFrame) -> list[ScreenRules]:
    """Rule sets stored as rows of (rule_set, banned, max_txns, period_ms, tz,
    mode), ordered by name.  The table is configuration that people write, so
    the driver reads it whole."""
    rows = rule_table.orderBy("rule_set").collect()
    return [
        ScreenRules(
            banned=tuple(b for b in (r["banned"] or []) if b is not None),
            max_txns=int(r["max_txns"]),
            period_ms=int(r["period_ms"]),
            tz=r["tz"],
            mode=r["mode"],
            name=r["rule_set"],
        )
        for r in rows
    ]
