"""Station deletes that either cascade to route stops or are restricted by them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.mutations import delete, evaluate_delete_requests
from tallyloom.plans.rail.tables import (
    ROUTES,
    STATION_TABLES,
    STATIONS,
    STOP_STATION_FK,
)
from tallyloom.sources.loading import enforce_constraints
from tallyloom.sources.warehouse import Warehouse


def close_railway(
    warehouse: Warehouse, stations: DataFrame, stops: DataFrame, railway: int
) -> None:
    """Delete one railway's stations, cascading to their stops, and commit both tables atomically."""
    table_dfs = {STATIONS.name: stations, ROUTES.name: stops}
    with warehouse.change() as txn:
        txn.replace_all(
            delete(
                table_dfs, STATION_TABLES, STATIONS.name, F.col("railway") == railway
            )
        )
        enforce_constraints(txn, STATION_TABLES)


def close_unused_railways(
    warehouse: Warehouse, stations: DataFrame, stops: DataFrame
) -> DataFrame:
    """Delete each railway's stations, refusing the delete for the whole railway if a stop references any of them.

    Commits the remaining stations and returns the ``outcome`` for each station. Routes are not modified.
    """
    evaluated = evaluate_delete_requests(stations, "railway", stops, STOP_STATION_FK)
    with warehouse.change() as txn:
        outcomes = txn.replace(
            "station_closures", evaluated.withColumnRenamed("child_rows", "stops")
        )
        txn.replace(
            STATIONS.name, STATIONS.conform(outcomes.filter("outcome = 'refused'"))
        )
    return outcomes
