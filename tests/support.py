"""Helpers for building test input and comparing results."""

import math
import random
from contextlib import contextmanager
from itertools import count, takewhile
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.schema import to_ddl
from tallyloom.sources.inputs import INPUT_COLUMNS

UNIQUE_KEYS = {"id", "object_id", "c_custkey", "o_orderkey"}
NON_NULL_COLUMNS = UNIQUE_KEYS | {
    "feed_id",
    "discount_id",
    "waybill_id",
    "sent_at",
    "logged_at",
    "event_id",
    "l_orderkey",
}


def table(spark, ddl, rows):
    """Create a small DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows):
    """Sort row tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the physical plans of all actions in the block, including writes."""

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


@contextmanager
def recorded_shuffles(spark):
    """Yield a list that is filled on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    shuffle_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    shuffle_bytes += [
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def run_sql(sql, data_dir):
    """Run ``sql`` on the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        *(sort_rows(zip(*result.to_pydict().values())) for result in (actual, expected))
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _values_match(a, b):
    return (
        math.isclose(a, b, rel_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )


class InputFolder:
    """A directory of input tables that tests can append Parquet files to."""

    def __init__(self, path):
        self.path = str(path)
        self._numbers = count()

    def add(self, table_name, rows):
        """Append one Parquet file from an Arrow table or a list of dicts. Columns missing from a dict are null."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                rows,
                to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_COLUMNS[table_name]))),
            )
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so writing one and renaming it keeps a running stream from reading a partial file.
        pq.write_table(rows, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{next(self._numbers)}.parquet"
        )


def write_dirty_copy(data_dir, output_dir, fraction=0.04):
    """Copy the input tables, injecting nulls at every nesting level and duplicate rows where keys allow it."""
    rng = random.Random(7)

    def inject_nulls(value):
        if rng.random() < fraction:
            return None
        if isinstance(value, list):
            return [inject_nulls(element) for element in value]
        return (
            {name: inject_nulls(field) for name, field in value.items()}
            if isinstance(value, dict)
            else value
        )

    for name, columns in INPUT_COLUMNS.items():
        source = pq.read_table(f"{data_dir}/{name}.parquet")
        first_column = next(iter(columns))
        unique_keys = (
            {first_column}
            if name in ("food_orders", "rail_clients")
            else UNIQUE_KEYS & set(columns)
        )
        rows = source.to_pylist()
        for row in rows:
            for column in (
                column
                for column in columns
                if column not in NON_NULL_COLUMNS | unique_keys
            ):
                # Skip most polygons, since nearly all of them would otherwise lose a vertex.
                if column != "district_geom" or rng.random() < fraction:
                    row[column] = inject_nulls(row[column])
        if name in ("rail_feed", "rail_discounts", "rail_waybills"):
            # Rows that share an ID must remain exact duplicates.
            rows_by_id = {row[first_column]: row for row in rows}
            rows = [rows_by_id[row[first_column]] for row in rows]
        if not unique_keys:
            rows += rng.sample(rows, int(fraction * len(rows)))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
