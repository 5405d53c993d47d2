"""Tests that bucketed tables keep their bucketing across all write operations and are committed like other tables."""

import pytest
from pyspark.sql import functions as F

from tallyloom.schema import Table
from tallyloom.sources import buckets
from tallyloom.sources.buckets import Buckets
from tallyloom.sources.warehouse import Warehouse
from tests.support import get_physical_plan, collect_sorted_rows

NUMBERS = Table("numbers", {"id": "bigint"})
OTHERS = Table("others", NUMBERS.columns)


def counts(version):
    """Return the row count per ID and whether the aggregation required a shuffle."""
    counts_df = version.read("numbers").groupBy("id").count()
    return dict(counts_df.collect()), "Exchange" in get_physical_plan(counts_df)


def test_adopt_append_route_and_compact_preserve_bucketing(spark, tmp_path):
    spark.range(20).write.parquet(str(tmp_path / "files"))
    warehouse = Warehouse(spark, str(tmp_path / "Kim's books"))
    with warehouse.change() as txn:
        txn.adopt(NUMBERS, str(tmp_path / "files"))
        txn.arrange(NUMBERS, Buckets("id", 3))
    with warehouse.change() as txn:
        txn.adopt(NUMBERS, str(tmp_path / "files"))
        txn.append(NUMBERS, spark.range(20).selectExpr("int(id)"))
        txn.route(spark.range(40), F.col("id") >= 20, [NUMBERS, OTHERS])
        txn.compact("numbers")
    assert len(txn.tables["numbers"].parts) == 1
    assert counts(warehouse.current()) == (dict.fromkeys(range(20), 4), False)
    assert counts(warehouse.version(1)) == (dict.fromkeys(range(20), 1), False)


def test_interrupted_append_and_catalog_drop_leave_data_unchanged(
    spark, warehouse, stop_before_publishing
):
    with warehouse.change() as txn:
        txn.arrange(NUMBERS, Buckets("id", 2))
        txn.append(NUMBERS, spark.range(2))
    stop_before_publishing()
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.append(NUMBERS, spark.range(5))
        assert txn.read("numbers").count() == 7
    for entry in spark.sql("SHOW TABLES LIKE 'tallyloom_buckets_*'").collect():
        spark.sql(f"DROP TABLE {entry.tableName}")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_skewed_bucket_key_falls_back_to_shuffle(spark, warehouse, monkeypatch):
    monkeypatch.setattr(buckets, "OVERFULL_ROWS", 50)
    with warehouse.change() as txn:
        txn.arrange(NUMBERS, Buckets("id", 16))
        txn.append(NUMBERS, spark.range(900).selectExpr("IF(id < 300, NULL, id) AS id"))
    assert counts(warehouse.current()) == (
        {None: 300, **dict.fromkeys(range(300, 900), 1)},
        True,
    )
