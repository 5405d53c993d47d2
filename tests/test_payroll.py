"""Tests for payroll rates, work log entries, bonuses and salaries against hand-computed results."""

import json
import re
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from tallyloom.operators.checks import IntegrityError
from tallyloom.plans.payroll import closing, history, queries, reports, run
from tallyloom.plans.payroll.books import load_payroll_inputs
from tallyloom.plans.payroll.tables import POSTED, RATE_HISTORY
from tallyloom.sources.inputs import read_inputs
from tallyloom.sources.loading import enforce_constraints
from tests.support import (
    InputFolder,
    recorded_plans,
    recorded_shuffles,
    collect_sorted_rows,
    table,
)

NOW = datetime(2024, 12, 20, 18)
TODAY = NOW.date()


def make_rate_review(project_id, *changes, reviewed_at=NOW):
    rate_changes = [
        {"employee_id": employee_id, "rate_change": percent}
        for employee_id, percent in changes
    ]
    return {
        "id": project_id,
        "reviewed_at": reviewed_at,
        "rate_changes": json.dumps(rate_changes),
    }


def make_work_log(employee_id, project_id, hours, **overrides):
    defaults = {
        "work_date": TODAY,
        "required_review": False,
        "is_paid": False,
        "logged_at": NOW,
    }
    return {
        "employee_id": employee_id,
        "project_id": project_id,
        "work_hours": hours,
        **defaults,
        **overrides,
    }


def deliver(folder, rates, projects=(), logs=()):
    folder.add(
        "employees",
        [
            {"id": employee_id, "employee_name": employee_id, "rate": rate}
            for employee_id, rate in rates.items()
        ],
    )
    folder.add("projects", list(projects))
    folder.add("work_logs", list(logs))
    return folder.path


@pytest.fixture
def books(inputs):
    return partial(deliver, inputs)


@pytest.fixture
def later(tmp_path):
    return partial(deliver, InputFolder(tmp_path / "later"))


def test_minimum_rate_and_rounding_apply_to_each_change(spark, books):
    rates = {"a": 510, "b": 1010, "c": 510, "d": 400, "e": 400, "f": None}
    reviews = [
        make_rate_review("2", ("c", 10)),
        make_rate_review(
            "1", ("a", -10), ("B", "5"), ("c", -10), ("d", 0), ("f", 5), ("nobody", 5)
        ),
    ]
    updated_rows = collect_sorted_rows(
        queries.update_rates(spark, books(rates, reviews)),
        "employee_id",
        "new_rate",
        "changes",
    )
    assert updated_rows == [
        ("a", 500, 1),
        ("b", 1061, 1),
        ("c", 550, 2),
        ("d", 500, 1),
        ("e", 400, 0),
        ("f", None, 1),
    ]


def test_rate_review_is_rejected_if_any_element_is_invalid(
    spark, books, warehouse, output_dir
):
    valid_change = '{"employee_id": "a", "rate_change": 10}'
    # Synthetic payloads, each intentionally malformed after a valid first element.
    suffixes_by_reason = {
        "bad_rate_change": [
            ', {"employee_id": "a", "rate_change": 2.5}]',
            ', {"employee_id": "a"}]',
            ', {"employee_id": "a", "rate_change": "s5"}]',
        ],
        "bad_employee_id": [
            ', {"employee_id": 7, "rate_change": 1}]',
            ", null]",
            ', {"employee_id": {"a": 1}, "rate_change": 1}]',
        ],
        "not_a_list_of_changes": [
            "",
            "] x",
            ", 5]",
            f", [{valid_change}]]",
            ', "text"]',
            f"], [{valid_change}]",
        ],
    }
    reason_by_payload = {
        f"[{valid_change}{suffix}": reason
        for reason, suffixes in suffixes_by_reason.items()
        for suffix in suffixes
    } | {valid_change: "not_a_list_of_changes"}
    reviews = [
        {"id": payload, "reviewed_at": NOW, "rate_changes": payload}
        for payload in reason_by_payload
    ]
    data_dir = books({"a": 1000}, [*reviews, make_rate_review("empty")])
    assert collect_sorted_rows(queries.update_rates(spark, data_dir, output_dir)) == [
        ("a", 1000, 1000, 0)
    ]
    assert (
        dict(
            collect_sorted_rows(
                warehouse.read("rejected_calls"), "rate_changes", "reason"
            )
        )
        == reason_by_payload
    )


def test_rate_history_records_each_change_once_and_skips_no_ops(
    spark, books, warehouse, output_dir
):
    data_dir = books(
        {"a": 1000, "b": 3000, "c": None},
        [make_rate_review("1", ("a", 0), ("a", 10), ("a", 10))],
    )
    expected = [("a", 0, 1000), ("a", 1, 1100), ("a", 2, 1210), ("b", 0, 3000)]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                queries.rate_history(spark, data_dir, output_dir).drop("from_date")
            )
            == expected
        )
    rows_before = set(collect_sorted_rows(warehouse.read("rate_history")))
    queries.index_rates(spark, data_dir, output_dir)
    rows_after = set(collect_sorted_rows(warehouse.read("rate_history")))
    assert rows_before < rows_after and {
        row[1:4] for row in rows_after - rows_before
    } == {("a", 3, 1295), ("b", 1, 3150)}
    with warehouse.change() as transaction:
        enforce_constraints(transaction, [RATE_HISTORY])


def test_indexation_gives_extra_increase_only_to_rates_strictly_below_mean(
    spark, books
):
    indexed_df = queries.index_rates(
        spark, books({"a": 1000, "b": 2000, "c": 3000, "d": None})
    )
    assert collect_sorted_rows(indexed_df, "new_rate", "below_mean") == [
        (None, None),
        (1070, True),
        (2100, False),
        (3150, False),
    ]


def test_entries_are_flagged_only_when_thresholds_are_exceeded(
    spark, books, warehouse, output_dir
):
    flag_by_hours = {0: None, 1: False, 16: False, 17: True, 24: True, 25: None}
    flag_by_age = {7: False, 8: True, -1: True}
    expected = {(hours, TODAY): flag for hours, flag in flag_by_hours.items()}
    expected |= {
        (8, TODAY - timedelta(days)): flag for days, flag in flag_by_age.items()
    }
    entries = [
        make_work_log("a", "p", hours, work_date=day, is_paid=None)
        for hours, day in expected
    ]
    validated_df = queries.log_work(
        spark,
        books(
            {"a": 1},
            [{"id": "p"}],
            [*entries, make_work_log("a", "p", 5, is_paid=True)],
        ),
        output_dir,
    )
    assert {
        (row.work_hours, row.work_date): row.required_review
        for row in validated_df.collect()
    } == expected
    assert collect_sorted_rows(warehouse.read("logs").groupBy("is_paid").count()) == [
        (False, 7),
        (True, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read("refused_entries"), "work_hours", "outcome"
    ) == [(0, "bad_hours"), (25, "bad_hours")]


def test_bonuses_are_floored_capped_and_granted_once(
    spark, books, warehouse, output_dir
):
    hours_by_project = {"some": 80, "capped": 10, "tiny": 99, "none": 100}
    projects = [
        {"id": name, "estimated_time": 100, "is_active": True}
        for name in [*hours_by_project, "idle"]
    ]
    logs = [
        make_work_log(employee_id, name, hours)
        for name, total in hours_by_project.items()
        for employee_id, hours in [("a", total - 1), ("b", 1)]
    ]
    data_dir = books({}, projects, logs)
    bonuses = collect_sorted_rows(
        queries.close_projects(spark, data_dir, output_dir), "project_id", "bonus_hours"
    )
    assert bonuses == [("capped", 16)] * 2 + [("idle", None), ("none", None)] + [
        ("some", 7)
    ] * 2 + [("tiny", None)]
    assert (
        collect_sorted_rows(
            queries.close_projects(spark, data_dir, output_dir), "outcome"
        )
        == [("not_active",)] * 5
    )
    assert warehouse.read("logs").filter(reports.PAYABLE).count() == len(logs) + 4


def test_only_requested_projects_are_closed(spark, books, warehouse):
    projects = [
        {"id": name, "estimated_time": 5, "is_active": True}
        for name in ("asked", "spared")
    ]
    with warehouse.change() as transaction:
        load_payroll_inputs(
            transaction,
            books(
                {},
                projects,
                [make_work_log("a", "asked", 1), make_work_log("a", "spared", 1)],
            ),
        )
        outcomes_df = closing.close_projects(
            transaction,
            table(spark, "project_id string", [("asked",), ("asked",), ("other",)]),
        )
    assert collect_sorted_rows(outcomes_df) == [
        ("asked", "a", "closed", 3, TODAY),
        ("other", None, "unknown", None, None),
    ]
    assert collect_sorted_rows(warehouse.read("projects"), "id", "is_active") == [
        ("asked", False),
        ("spared", True),
    ]


def test_large_project_logs_are_aggregated_before_shuffle(spark, as_if_large):
    projects_df = table(
        spark,
        "id string, estimated_time int, is_active boolean",
        [("p0", 10**6, True), ("p1", 9, True)],
    )
    logs_df = spark.range(200_000).selectExpr(
        "concat('p', id % 2) AS project_id",
        "string(id % 3) AS employee_id",
        "1 AS work_hours",
        f"date_sub(DATE '{TODAY}', int(id % 9973)) AS work_date",
    )
    with recorded_shuffles(spark) as shuffle_writes:
        outcomes_df = closing.evaluate_closures(
            projects_df, logs_df, table(spark, "project_id string", [("p0",), (None,)])
        )
        outcome_rows = collect_sorted_rows(
            outcomes_df,
            "project_id",
            "employee_id",
            "outcome",
            "bonus_hours",
            "work_date",
        )
    assert outcome_rows == [
        (None, None, "unknown", None, None),
        *(("p0", employee_id, "closed", 16, TODAY) for employee_id in "012"),
    ]
    assert 0 < max(shuffle_writes) < 50_000


def test_ingest_delivery_closes_projects_without_joining_logs(spark, books, warehouse):
    projects = [
        {"id": name, "estimated_time": 5, "is_active": True}
        for name in ("asked", "spared")
    ]
    data_dir = books(
        {}, projects, [make_work_log("a", "asked", 1), make_work_log("a", "spared", 1)]
    )
    with recorded_plans(spark) as plans:
        run.ingest_delivery(
            warehouse, data_dir, table(spark, "project_id string", [("asked",)])
        )
    (aggregation_plan,) = [
        plan for plan in plans if re.search(r"Arguments: \S*/contributions-", plan)
    ]
    assert "Join" not in aggregation_plan
    summary_df = run.summarize_projects(warehouse.current())
    assert collect_sorted_rows(
        summary_df, "project_id", "closed_in", "stored_hours"
    ) == [("asked", 1, 4), ("spared", None, 1)]


def test_sql_table_functions_compute_overtime_and_rankings(spark, books):
    logs = [
        make_work_log("a", "p", 160),
        make_work_log("b", "p", 170),
        make_work_log("a", "q", 9, required_review=True),
        make_work_log("a", "q", 9, work_date=date(2025, 1, 1)),
    ]
    work_logs_df, employees_df = read_inputs(
        spark, books({"a": 1000, "b": 1000}, logs=logs), "work_logs", "employees"
    )
    reports.register_table_functions(work_logs_df.filter(POSTED), employees_df)
    salaries_df = spark.sql(
        "SELECT * FROM salaries(DATE '2024-12-01', DATE '2024-12-20')"
    )
    assert collect_sorted_rows(salaries_df, "employee_id", "salary") == [
        ("a", 160_000),
        ("b", 172_500),
    ]
    assert collect_sorted_rows(salaries_df) == collect_sorted_rows(
        reports.compute_salaries(work_logs_df, employees_df, date(2024, 12, 1), TODAY)
    )
    assert collect_sorted_rows(spark.sql("SELECT * FROM best_workers('q')")) == [
        ("q", 1, "a", 18, 2)
    ]


def test_close_month_is_idempotent(
    spark, books, warehouse, output_dir, stop_before_publishing
):
    project = {
        **make_rate_review("p", ("a", 10)),
        "estimated_time": 40,
        "is_active": True,
    }
    data_dir = books(
        {"a": 1000},
        [project],
        [
            make_work_log("a", "p", 4),
            make_work_log("a", "p", 8, is_paid=None),
            make_work_log("a", "p", 20, is_paid=None),
        ],
    )
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        queries.close_month(spark, data_dir, output_dir)
    assert not warehouse.current().tables
    for _ in range(2):
        assert collect_sorted_rows(
            queries.close_month(spark, data_dir, output_dir)
        ) == [("a", 18, 6, 1100, 19_800)]
    assert queries.close_month(spark, data_dir, output_dir, date(2025, 1, 1)).isEmpty()
    assert collect_sorted_rows(warehouse.read("logs"), "work_hours") == [
        (4,),
        (6,),
        (8,),
        (20,),
    ]
    assert collect_sorted_rows(warehouse.read("rate_history"), "step", "rate") == [
        (0, 1000),
        (1, 1100),
    ]
    assert collect_sorted_rows(warehouse.read("reports.review_notices_2024_12")) == [
        (date(2024, 12, 1), "a")
    ]


def test_entries_in_new_files_are_ingested_exactly_once(
    spark, books, warehouse, output_dir
):
    data_dir = books(
        {"a": 1000}, [{"id": "p"}], [make_work_log("a", "p", 1, is_paid=None)]
    )
    queries.log_work(spark, data_dir, output_dir)
    books(
        {"b": 900},
        [],
        [make_work_log("b", "p", 2, is_paid=None), make_work_log("b", "p", 3)],
    )
    assert collect_sorted_rows(
        queries.log_work(spark, data_dir, output_dir), "work_hours", "outcome"
    ) == [(2, "accepted")]
    assert queries.log_work(spark, data_dir, output_dir).isEmpty()
    assert collect_sorted_rows(warehouse.read("logs"), "work_hours") == [
        (1,),
        (2,),
        (3,),
    ]

    next(Path(data_dir).glob("work_logs.parquet/part-*")).touch()
    with pytest.raises(IntegrityError, match="changed after"):
        queries.log_work(spark, data_dir, output_dir)


def test_closing_next_month_preserves_previous_month_results(
    spark, books, later, warehouse, output_dir
):
    old_project = {**make_rate_review("old", ("a", 10)), "is_active": True}
    queries.close_month(
        spark,
        books({"a": 1000}, [old_project], [make_work_log("a", "old", 8, is_paid=None)]),
        output_dir,
    )
    january_dates = {"work_date": date(2025, 1, 9), "logged_at": datetime(2025, 1, 9)}
    logs = [
        make_work_log(*assignment, 5, is_paid=None, **january_dates)
        for assignment in [("a", "old"), ("a", "new"), ("b", "new")]
    ]
    data_dir = later(
        {"a": 1000, "b": 700},
        [old_project, {"id": "new"}],
        [*logs, make_work_log("b", "new", 2, **january_dates)],
    )
    for _ in range(2):
        salaries_df = queries.close_month(spark, data_dir, output_dir, date(2025, 1, 1))
        assert collect_sorted_rows(salaries_df) == [
            ("a", 5, 0, 1100, 5500),
            ("b", 7, 0, 700, 4900),
        ]
    assert collect_sorted_rows(
        warehouse.read("refused_entries"), "project_id", "outcome"
    ) == [("old", "project_closed")]
    assert collect_sorted_rows(
        warehouse.read("rate_history"), "employee_id", "rate"
    ) == [("a", 1000), ("a", 1100), ("b", 700)]
    assert collect_sorted_rows(
        warehouse.read("reports.salaries_2024_12"), "salary"
    ) == [(8800,)]


def test_replayed_delivery_does_not_duplicate_logs_or_bonuses(
    spark, books, warehouse, output_dir
):
    projects = [
        {"id": name, "estimated_time": 9, "is_active": True}
        for name in ("asked", "spared")
    ]
    data_dir = books(
        {"a": 1000},
        projects,
        [
            make_work_log("a", "asked", 1, is_paid=None),
            make_work_log("a", "spared", 0, is_paid=None),
        ],
    )
    for _ in range(2):
        summary_df = queries.take_delivery(spark, data_dir, output_dir, close=["asked"])
        assert collect_sorted_rows(summary_df) == [
            ("asked", 1, 1, 1, 0, 6, 7),
            ("spared", 1, None, 0, 1, 0, 0),
        ]
    assert collect_sorted_rows(
        queries.close_projects(spark, data_dir, output_dir, ["spared"]), "outcome"
    ) == [("closed",)]


def test_replayed_delivery_does_not_increment_delivery_number(
    spark, books, later, output_dir
):
    data_dir = books({"a": 1000}, [{"id": "first"}])
    for _ in range(2):
        queries.take_delivery(spark, data_dir, output_dir)
    summary_df = queries.take_delivery(spark, later({}, [{"id": "second"}]), output_dir)
    assert collect_sorted_rows(summary_df, "project_id", "added_in") == [
        ("first", 1),
        ("second", 2),
    ]


def test_running_indexation_first_preserves_opening_rates_in_history(
    spark, books, output_dir
):
    data_dir = books({"a": 1000, "b": 1})
    queries.index_rates(spark, data_dir, output_dir)
    opening_rates_df = queries.rate_history(spark, data_dir, output_dir).filter(
        "step = 0"
    )
    assert collect_sorted_rows(opening_rates_df) == [
        ("a", 0, 1000, date(2020, 12, 26)),
        ("b", 0, 1, date(2020, 12, 26)),
    ]


def test_employee_upsert_records_only_new_rates_and_rejects_updates_to_null(
    spark, books, tmp_path, warehouse, output_dir
):
    def upsert_employees(batch_name, employees):
        batch = InputFolder(tmp_path / batch_name)
        batch.add(
            "employees",
            [
                dict(zip(("id", "employee_name", "rate"), employee))
                for employee in employees
            ],
        )
        return dict(
            collect_sorted_rows(
                queries.change_staff(spark, batch.path, output_dir, TODAY),
                "employee_id",
                "action",
            )
        )

    queries.opening_rates(spark, books({"a": 1, "b": 2, "c": 3}), output_dir)
    employees = [("a", "renamed", 1), ("b", "b", 20), ("d", "d", 4), ("e", "e", None)]
    assert upsert_employees("first", employees) == {
        "a": "changed",
        "b": "changed",
        "c": "kept",
        "d": "hired",
        "e": "hired",
    }
    assert set(upsert_employees("again", employees).values()) == {"unchanged", "kept"}
    with pytest.raises(IntegrityError, match="blanked"):
        upsert_employees("blank", [("a", "a", None), ("f", "f", 6)])
    new_history_df = warehouse.read("rate_history").filter(f"from_date = '{TODAY}'")
    assert collect_sorted_rows(new_history_df, "employee_id", "step", "rate") == [
        ("b", 1, 20),
        ("d", 0, 4),
    ]


def test_snapshot_changes_are_appended_to_rate_history(
    spark, books, warehouse, output_dir
):
    queries.opening_rates(spark, books({"a": 1, "b": 2}), output_dir)
    after_df = table(spark, "id string, rate bigint", [("a", 1), ("b", 5), ("c", 7)])
    with warehouse.change() as transaction:
        history.capture_rate_changes(
            transaction, transaction.read("employees"), after_df, TODAY
        )
    history_rows = collect_sorted_rows(
        warehouse.read("rate_history"), "employee_id", "step", "rate"
    )
    assert history_rows == [("a", 0, 1), ("b", 0, 2), ("b", 1, 5), ("c", 0, 7)]
