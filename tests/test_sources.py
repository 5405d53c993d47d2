"""Tests for warehouse commits, keyed loads, partitioning, lookup copies, CSV I/O and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyloom.operators.checks import IntegrityError
from tallyloom.schema import Table
from tallyloom.session import run_concurrently
from tallyloom.sources import loading, scratch
from tallyloom.sources.csv_files import read_csv, write_csv
from tallyloom.sources.entries import View
from tallyloom.sources.literals import from_rows
from tallyloom.sources.lookup_copy import LookupCopy
from tallyloom.sources.partitioned import PartitionedLog, quarters
from tallyloom.sources.warehouse import Warehouse
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows, table

NUMBERS = Table("numbers", {"id": "bigint"}, primary_key=("id",))
PEOPLE = Table(
    "people",
    {"person_id": "bigint", "name": "string", "city": "string"},
    primary_key=("person_id",),
    natural_key=("name",),
    serial="person_id",
    defaults={"city": "'unknown'"},
)
TOTAL = View("SELECT sum(id) AS `Сумма чисел` FROM {numbers}", ["numbers"])


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    assert collect_sorted_rows(
        PEOPLE.conform(table(spark, "name string, person_id int", [("a", 1)]))
    ) == [(1, "a", "unknown")]
    null_city_df = table(
        spark, "city string, name string, person_id int", [(None, "a", 1)]
    )
    assert collect_sorted_rows(PEOPLE.conform(null_city_df)) == [(1, "a", None)]
    with pytest.raises(ValueError, match="no default: person_id, name"):
        PEOPLE.conform(spark.range(1))


def test_literal_rows_are_cast_to_declared_types(spark):
    columns = {"code": "string", "size": "smallint"}
    df = from_rows(
        spark, [(12, 1), ("it's", None), *((n, n) for n in range(20, 26))], columns
    )
    assert df.dtypes == from_rows(spark, [], columns).dtypes == list(columns.items())
    assert collect_sorted_rows(df) == [
        ("12", 1),
        *((str(n), n) for n in range(20, 26)),
        ("it's", None),
    ]


def test_transaction_is_atomic(spark, warehouse):
    with warehouse.change() as transaction:
        transaction.append(NUMBERS, spark.range(2))
        assert not warehouse.current().tables
    with pytest.raises(IntegrityError), warehouse.change() as transaction:
        transaction.replace("other", spark.range(1))
        transaction.append(NUMBERS, spark.range(1, 3))
        transaction.marks["done"] = 1
        loading.enforce_constraints(transaction, [NUMBERS])
    version = warehouse.current()
    assert (
        list(version.tables),
        version.marks,
        collect_sorted_rows(version.read("numbers")),
    ) == (["numbers"], {}, [(0,), (1,)])


def test_readers_keep_snapshot_when_table_is_overwritten_from_itself(spark, warehouse):
    with warehouse.change() as transaction:
        transaction.replace("numbers", spark.range(3))
    original_df = warehouse.read("numbers")
    with warehouse.change() as transaction:
        transaction.replace("numbers", original_df.filter("id > 1"))
    assert (original_df.count(), warehouse.read("numbers").count()) == (3, 1)


def test_concurrent_write_conflict_fails_later_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_transaction:
        slow_transaction.marks["writer"] = 1
        with warehouse.change() as fast_transaction:
            fast_transaction.marks["writer"] = 2
    assert warehouse.current().marks == {"writer": 2}


def test_current_returns_latest_version(warehouse):
    for version_number in range(1, 12):
        with warehouse.change():
            pass
        assert warehouse.current().number == version_number


def test_compaction_merges_small_parts_and_leaves_their_folders_unused(
    spark, warehouse
):
    with warehouse.change() as transaction:
        for start, end in [(3, 20_000), (0, 1), (1, 2), (2, 3)]:
            transaction.append(NUMBERS, spark.range(start, end, numPartitions=1))
    large_part, *small_parts = transaction.tables["numbers"].parts
    with warehouse.change() as transaction:
        transaction.compact("numbers")
    assert transaction.tables["numbers"].parts[:-1] == [large_part]
    assert collect_sorted_rows(warehouse.read("numbers")) == collect_sorted_rows(
        spark.range(20_000)
    )
    assert warehouse.unused_folders() == sorted(
        f"{warehouse.root.path}/{part}" for part in small_parts
    )
    assert warehouse.unused_folders(kept_versions=2) == []


def test_external_files_are_not_copied_or_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(4).write.parquet(str(source_dir))
    files = sorted(source_dir.iterdir())
    with warehouse.change() as transaction:
        transaction.adopt(NUMBERS, str(source_dir), where="id < 2")
        transaction.append(NUMBERS, spark.range(9, 10))
    warehouse.expose("adopting")
    assert (
        collect_sorted_rows(warehouse.read("numbers"))
        == collect_sorted_rows(spark.table("adopting.numbers"))
        == [(0,), (1,), (9,)]
    )
    assert sorted(source_dir.iterdir()) == files


def test_withdraw_removes_only_parts_with_matching_rows(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "adopted"))
    with warehouse.change() as transaction:
        transaction.adopt(NUMBERS, str(tmp_path / "adopted"))
        for start in (10, 20):
            transaction.append(NUMBERS, spark.range(start, start + 2))
        assert collect_sorted_rows(transaction.withdraw("numbers", "id = 10")) == [
            (10,),
            (11,),
        ]
        assert collect_sorted_rows(transaction.withdraw("numbers", "id = 1")) == [
            (0,),
            (1,),
        ]
        assert transaction.withdraw("numbers", "id = 5").isEmpty()
    assert collect_sorted_rows(warehouse.read("numbers")) == [(20,), (21,)]


def test_sql_views_reflect_appends_and_are_dropped_with_base_table(spark, output_dir):
    warehouse = Warehouse(spark, output_dir, database="counting")
    with warehouse.change() as transaction:
        transaction.append(NUMBERS, spark.range(3))
        transaction.define_view("total", TOTAL)
        transaction.replace(
            "reports.total", transaction.read("total"), built_from=["total"]
        )
    with warehouse.change() as transaction:
        transaction.append(NUMBERS, spark.range(10, 11))
    assert (
        spark.sql("SELECT `Сумма чисел` FROM counting.total").first()[0]
        == warehouse.read("total").first()[0]
        == 13
    )
    assert spark.table("counting_reports.total").first()[0] == 3
    with warehouse.change() as transaction:
        transaction.drop("numbers", "never there")
    assert not warehouse.current().tables and not warehouse.current().views
    assert not spark.catalog.tableExists(
        "counting.total"
    ) and not spark.catalog.tableExists("counting_reports.total")


def test_routing_sends_each_row_to_one_table(spark, warehouse):
    tables = [Table(name, {"id": "bigint"}) for name in ("even", "odd", "neither")]
    with warehouse.change() as transaction:
        transaction.route(spark.range(3), F.col("id") % 2, tables)
    assert [collect_sorted_rows(warehouse.read(table.name)) for table in tables] == [
        [(0,), (2,)],
        [(1,)],
        [],
    ]


def test_existing_surrogate_keys_are_preserved_and_new_keys_increase(spark, warehouse):
    def load(write_fn, rows):
        with warehouse.change() as transaction:
            write_fn(
                transaction, PEOPLE, table(spark, "name string, city string", rows)
            )
        return {row.name: row for row in warehouse.read("people").collect()}

    first_load = load(loading.insert, [("a", "x"), ("b", "x")])
    second_load = load(loading.upsert_into, [("b", None), ("c", "y")])
    third_load = load(loading.insert_unseen, [("c", "z"), ("d", "z")])
    assert {name: row.city for name, row in third_load.items()} == {
        "a": "x",
        "b": None,
        "c": "y",
        "d": "z",
    }
    assert all(
        third_load[name].person_id == row.person_id
        for name, row in [*first_load.items(), *second_load.items()]
    )
    assert (
        max(row.person_id for row in first_load.values())
        < third_load["c"].person_id
        < third_load["d"].person_id
    )


def test_upsert_with_duplicate_keys_is_rejected(spark, warehouse):
    with pytest.raises(
        IntegrityError, match=r"people\(name\)"
    ), warehouse.change() as transaction:
        loading.upsert_into(
            transaction,
            PEOPLE,
            table(spark, "name string, city string", [("a", "x"), ("a", "y")]),
        )
        loading.enforce_constraints(transaction, [PEOPLE])


def test_keyed_load_tolerates_task_retries(spark, warehouse):
    @F.udf("string")
    def flaky_name_udf(row_id):
        if row_id % 2000 == 1500 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up executor loss")
        return f"person {row_id}"

    with warehouse.change() as transaction:
        loading.insert(
            transaction,
            PEOPLE,
            spark.range(4000, numPartitions=4).select(
                flaky_name_udf("id").alias("name")
            ),
        )
        loading.enforce_constraints(transaction, [PEOPLE])
    assert warehouse.read("people").count() == 4000


def test_quarters_are_half_open_and_range_reads_prune_partitions(spark, warehouse):
    log = PartitionedLog(
        Table("log", {"log_id": "bigint", "day": "date"}, serial="log_id"),
        "day",
        quarters(2024),
    )
    expected_partitions = {
        date(2023, 12, 31): "rejected",
        date(2024, 3, 31): "2024_q1",
        date(2024, 4, 1): "2024_q2",
        date(2024, 12, 31): "2024_q4",
        date(2025, 1, 1): "rejected",
        None: "rejected",
    }
    for write_fn in (log.append, log.rebuild, log.append):
        with warehouse.change() as transaction:
            write_fn(
                transaction,
                table(spark, "day date", [(day,) for day in expected_partitions]),
            )
    stored_rows = log.read_all(warehouse.current()).collect()
    assert sort_rows((row.day, row.partition_name) for row in stored_rows) == sort_rows(
        [*expected_partitions.items()] * 2
    )
    assert len({row.log_id for row in stored_rows}) == len(stored_rows)
    q2_df = log.read_between(warehouse.current(), date(2024, 4, 1), date(2024, 7, 1))
    assert q2_df.count() == 2
    assert {Path(file).parent.name for file in q2_df.inputFiles()} == {"destination=1"}
    assert log.read_between(
        warehouse.current(), date(2025, 1, 1), date(2026, 1, 1)
    ).isEmpty()


def test_lookup_copy_reads_single_bucket(spark, tmp_path):
    log_df = spark.range(500).selectExpr(
        "nullif(id % 40, 0) AS visitor", "id % 3 AS page", "id AS unused"
    )
    lookup = LookupCopy(
        str(tmp_path / "copy"), {"visitor": "bigint", "page": "bigint"}, buckets=4
    )
    lookup.write(log_df)
    assert collect_sorted_rows(
        spark.read.parquet(lookup.path), "visitor", "page"
    ) == collect_sorted_rows(log_df, "visitor", "page")
    for visitor in (1, 22, 999):
        assert collect_sorted_rows(lookup.find(spark, visitor)) == collect_sorted_rows(
            log_df.filter(F.col("visitor") == visitor), "visitor", "page"
        )
    plan = get_physical_plan(lookup.find(spark, 1))
    assert (
        "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(visitor,1)" in plan
    )


CSV_TEXT = st.none() | st.text(
    st.sampled_from("a ,\"'\\\r\n\t#я😀\ufeff\0"), max_size=6
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT), min_size=30, max_size=60))
@example(
    [
        ("", None),
        (None, None),
        (" null", "NULL"),
        ('"', '""'),
        ("a\r\nb", "c\r"),
        ("\n", " "),
        ("\\", '\\"'),
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    path = scratch.new_scratch_path(spark, "export")
    columns = {"id": "int", "a": "string", "b": "string"}
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    write_csv(table(spark, "id int, a string, b string", indexed_rows), path)
    assert collect_sorted_rows(read_csv(spark, path, columns)) == indexed_rows


def test_read_csv_parses_only_null_token_as_null(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'id,text\r\n1,\r\n2,""\r\n3,null\r\n')
    df = read_csv(
        spark,
        str(tmp_path / "export.csv"),
        {"id": "int", "text": "string"},
        line_end="\r\n",
    )
    assert collect_sorted_rows(df) == [(1, ""), (2, ""), (3, None)]


def test_snapshots_are_written_to_configured_checkpoint_dir(spark):
    files = scratch.snapshot(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_snapshot_result_removes_only_intermediate_snapshots(spark):
    existing_df = scratch.snapshot(spark.range(3), "earlier")
    intermediate_files = []

    def build_result():
        intermediate_df = scratch.snapshot(existing_df.union(existing_df), "working")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.distinct()

    assert collect_sorted_rows(
        scratch.snapshot_result(build_result, "result")
    ) == collect_sorted_rows(existing_df)
    assert intermediate_files and not any(
        Path(file.removeprefix("file://")).exists() for file in intermediate_files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("amount", ["7.25", "725e-2", "0.04"])
def test_read_csv_rejects_decimals_that_require_rounding(spark, tmp_path, amount):
    (tmp_path / "fits.csv").write_text("amount\n7.2000\n-0\n1e1\n.5\n")
    valid_df = read_csv(spark, str(tmp_path / "fits.csv"), {"amount": "decimal(3,1)"})
    assert [str(row.amount) for row in valid_df.collect()] == [
        "7.2",
        "0.0",
        "10.0",
        "0.5",
    ]
    (tmp_path / "long.csv").write_text(f"amount\n{amount}\n")
    with pytest.raises(Exception, match="no decimal"):
        read_csv(
            spark, str(tmp_path / "long.csv"), {"amount": "decimal(3,1)"}
        ).collect()
