"""Physical plans: what is scanned, how often, and what is not ranked."""

from __future__ import annotations

from cardsentry.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screening_decodes_the_log_once(spark, sf01):
    """The count per slice reads the same shuffle as the rows it is for."""
    routed = jobs.screen_transactions(spark, sf01)
    routed.toArrow()
    plan = _plan(routed).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(jobs.card_totals(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "card_id" in scan and "amount" in scan and "item" not in scan, scan


def test_outcome_totals_scan_once_for_all_rule_sets(spark, sf01):
    for job in (jobs.screen_rule_sweep, jobs.screen_rule_sweep_records, jobs.flag_counts_by_reason):
        plan = _plan(job(spark, sf01))
        assert plan.count("FileScan parquet") == 1 and "Window" not in plan, plan


def test_count_reports_do_not_rank_rows(spark, sf01):
    for job in (jobs.card_peak_velocity, jobs.active_cards_per_window, jobs.velocity_threshold_sweep,
                jobs.banned_country_cards):
        assert "Window" not in _plan(job(spark, sf01)), job.__name__
    # The report's own rank is over its hundred rows.
    assert _plan(jobs.top_velocity_cards(spark, sf01)).count("Window [") == 1


def test_reset_by_stream_time_numbers_from_one_shuffle(spark, sf01):
    """One scan finds where periods start, one feeds the rows and their count per slice."""
    routed = jobs.screen_stream_time_reset(spark, sf01)
    routed.toArrow()
    plan = _plan(routed).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 2 and "ReusedExchange" in plan, plan
