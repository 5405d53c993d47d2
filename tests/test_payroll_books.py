"""Tests for procedures, payouts and reports on the payroll warehouse."""

from datetime import date, datetime

import pytest

from tallyloom.plans.payroll import book_queries, procedures, queries
from tests.support import InputFolder, collect_sorted_rows
from tests.test_payroll import TODAY, deliver, make_work_log

DECEMBER = date(2024, 12, 1), date(2024, 12, 31)
NOVEMBER = date(2024, 11, 1), date(2024, 11, 30)
PROJECT = {"id": "p", "estimated_time": 40, "is_active": True}


@pytest.fixture
def start(spark, inputs, output_dir):
    """Return a function that seeds the warehouse with one delivery of input data."""
    return lambda rates, logs: queries.take_delivery(
        spark, deliver(inputs, rates, [PROJECT], logs), output_dir
    )


def test_reports_show_posted_entries_bonuses_and_current_rates(
    spark, start, warehouse, output_dir
):
    start(
        {"a": 1000, "b": 600},
        [
            make_work_log("a", "p", 8, is_paid=None),
            make_work_log("b", "p", 20, is_paid=None),
        ],
    )
    assert collect_sorted_rows(book_queries.monthly_salaries(spark, output_dir)) == [
        ("a", DECEMBER[0], "a", 8, 8000)
    ]
    assert collect_sorted_rows(
        book_queries.close_project(spark, output_dir, "p", TODAY)
    ) == [("closed",)]
    assert collect_sorted_rows(
        book_queries.index_rates(spark, output_dir, 10, date(2025, 1, 1))
    ) == [("applied",)]

    assert collect_sorted_rows(
        book_queries.salaries(spark, output_dir, TODAY, TODAY), "worked_hours", "salary"
    ) == [
        (4, 4 * 672),
        (12, 12 * 1100),
    ]
    assert collect_sorted_rows(book_queries.review_notices(spark, output_dir)) == [
        (DECEMBER[0], "b")
    ]
    assert book_queries.notices_for_period(spark, output_dir, *NOVEMBER).isEmpty()
    assert collect_sorted_rows(
        book_queries.best_workers(spark, output_dir, "p"), "place", "work_hours"
    ) == [(1, 24), (2, 12)]
    assert collect_sorted_rows(book_queries.project_costs(spark, output_dir)) == [
        ("p", 36, 12 * 1000 + 24 * 600)
    ]
    assert warehouse.current().number == 3


def test_procedures_read_changes_committed_by_previous_calls(
    spark, start, warehouse, output_dir
):
    start({"a": 1000}, [])
    assert (
        procedures.log_work(warehouse, "a", "p", date(2024, 12, 1), 8, TODAY)
        == "accepted"
    )
    for _ in range(2):
        assert (
            procedures.change_rates(
                warehouse, [("A", -90), ("a", 0), ("a", 10), ("nobody", 5)], TODAY
            )
            == "applied"
        )
    assert procedures.close_project(warehouse, "p", TODAY) == "closed"
    assert collect_sorted_rows(
        warehouse.read("logs"), "work_hours", "required_review", "logged_at"
    ) == [
        (8, True, datetime(2024, 12, 20)),
        (16, False, datetime(2024, 12, 20)),
    ]
    new_history_df = warehouse.read("rate_history").filter(f"from_date = '{TODAY}'")
    assert collect_sorted_rows(new_history_df, "step", "rate") == [
        (1, 500),
        (2, 550),
        (3, 500),
        (4, 550),
    ]
    assert collect_sorted_rows(book_queries.totals(spark, output_dir)) == [
        (2, 1, 5, 1, 24, 550)
    ]


def test_rejected_calls_leave_logs_projects_and_rates_unchanged(
    spark, start, warehouse, output_dir
):
    def collect_table_rows():
        return [
            collect_sorted_rows(warehouse.read(name))
            for name in ("logs", "projects", "employees", "rate_history")
        ]

    start({"a": 1000}, [make_work_log("a", "p", 1)])
    rows_before = collect_table_rows()
    # Synthetic rate review whose second change is intentionally invalid.
    invalid_payload = '[{"employee_id": "a", "rate_change": 5}, {"employee_id": "a", "rate_change": 0.5}]'
    outcome_dfs = [
        book_queries.log_work(spark, output_dir, "a", "p", TODAY, 25, TODAY),
        book_queries.log_work(spark, output_dir, "nobody", "p", TODAY, 8, TODAY),
        book_queries.change_rates(spark, output_dir, invalid_payload, TODAY),
        book_queries.close_project(spark, output_dir, "other", TODAY),
    ]
    assert [df.first().outcome for df in outcome_dfs] == [
        "bad_hours",
        "unknown_employee",
        "bad_rate_change",
        "unknown",
    ]
    assert collect_table_rows() == rows_before
    assert (
        warehouse.read("refused_entries").count() == 2
        and warehouse.read("rejected_calls").count() == 1
    )


def test_payout_marks_only_eligible_logs_as_paid_and_is_idempotent(
    spark, start, warehouse, output_dir, stop_before_publishing
):
    ineligible_logs = [
        make_work_log("a", "p", 1, required_review=None),
        make_work_log("a", "p", 2, work_date=NOVEMBER[1]),
    ]
    ineligible_logs += [
        make_work_log("unrated", "p", 3),
        make_work_log("nobody", "p", 4),
    ]
    start(
        {"a": 1000, "unrated": None},
        [
            *ineligible_logs,
            make_work_log("a", "p", 5, is_paid=True),
            *[make_work_log("a", "p", 85)] * 2,
        ],
    )
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        book_queries.pay_out(spark, output_dir, *DECEMBER)
    assert collect_sorted_rows(book_queries.pay_out(spark, output_dir, *DECEMBER)) == [
        (1, *DECEMBER, "a", 2, 170, 1000, 172_500)
    ]
    assert book_queries.pay_out(spark, output_dir, *DECEMBER).isEmpty()
    paid_flags = collect_sorted_rows(warehouse.read("logs"), "work_hours", "is_paid")
    assert paid_flags == [(hours, hours > 4) for hours in (1, 2, 3, 4, 5, 85, 85)]
    with pytest.raises(ValueError, match="before it starts"):
        book_queries.pay_out(spark, output_dir, *reversed(DECEMBER))


def test_paid_logs_are_not_rewritten_by_later_payout_or_reset_by_replay(
    spark, inputs, tmp_path, warehouse
):
    def run_december_payout(data_dir):
        payouts_df = queries.pay_period(spark, data_dir, warehouse.root.path, *DECEMBER)
        return collect_sorted_rows(payouts_df, "payout", "worked_hours", "salary")

    assert run_december_payout(
        deliver(inputs, {"a": 1000}, [], [make_work_log("a", "p", 160)])
    ) == [(1, 160, 160_000)]
    paid_parts = warehouse.current().tables["logs"].parts
    assert run_december_payout(
        deliver(InputFolder(tmp_path / "late"), {}, [], [make_work_log("a", "p", 4)])
    ) == [(2, 4, 4000)]
    assert run_december_payout(inputs.path) == []
    assert set(paid_parts) < set(warehouse.current().tables["logs"].parts)
    assert (
        warehouse.read("payouts").count()
        == warehouse.read("logs").filter("is_paid").count()
        == 2
    )
