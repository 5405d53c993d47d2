"""Registering warehouse tables and views in Spark's catalog so that they can be queried with SQL."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schema import quoted
from tallyloom.session import run_concurrently
from tallyloom.sources.entries import StoredTable, View
from tallyloom.sources.literals import empty_table_sql


def read_live_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a file-backed temporary view, refreshing its file listing to pick up new files."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def sync_catalog(
    spark: SparkSession,
    database: str,
    root: str,
    tables: Mapping[str, StoredTable],
    views: Mapping[str, View],
    dropped: Sequence[str],
) -> None:
    """Sync the catalog with one version of the warehouse at ``root``.

    The table ``sales`` becomes ``<database>.sales``, and ``staging.sales`` becomes ``<database>_staging.sales``.
    Every entry is a catalog view, so dropping it, or its namespace, cannot delete the data.
    """

    def get_namespace(name: str) -> str:
        return quoted("_".join([database, *name.split(".")[:-1]]))

    def qualify_name(name: str) -> str:
        return f"{get_namespace(name)}.{quoted(name.split('.')[-1])}"

    def create_view(name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {qualify_name(name)} AS {query}")

    location = f"{root}/catalog".replace("'", r"\'")
    for name in sorted({get_namespace(name) for name in [*tables, *views, *dropped]}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    for name in dropped:
        spark.sql(f"DROP VIEW IF EXISTS {qualify_name(name)}")
    run_concurrently(
        spark,
        *(
            partial(create_view, name, _table_sql(root, table))
            for name, table in tables.items()
        ),
    )
    for name, view in views.items():
        create_view(
            name,
            view.sql.format_map(
                {source: qualify_name(source) for source in view.built_from}
            ),
        )


def _table_sql(root: str, table: StoredTable) -> str:
    casts = ", ".join(
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in table.columns.items()
    )
    selects = [
        f"SELECT {casts} FROM parquet.{quoted(f'{root}/{part}')}"
        for part in table.parts
    ]
    for path in table.adopted_paths:
        selects.append(
            f"SELECT {casts} FROM parquet.{quoted(path)} WHERE {table.adopted_rows}"
        )
    return " UNION ALL ".join(selects) or empty_table_sql(table.columns)
