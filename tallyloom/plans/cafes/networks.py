"""Cafe networks: connected components of cafes linked by shared managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import join_aggregate
from tallyloom.plans.cafes.entities import MANAGER_KEY
from tallyloom.sources.scratch import snapshot


def find_manager_networks(reports_df: DataFrame) -> DataFrame:
    """Return each cafe with its ``network`` (the minimum cafe name in its component) and ``network_size``.

    Linking each manager's cafes to a single hub yields the same components without generating all pairwise edges.
    """
    links_df = snapshot(
        reports_df.filter("cafe_name IS NOT NULL")
        .select("cafe_name", *MANAGER_KEY)
        .distinct(),
        "served",
    )
    valid_links_df = links_df.dropna()
    hubs_df = valid_links_df.groupBy(*MANAGER_KEY).agg(F.expr("min(cafe_name) AS hub"))
    edges_df = join_aggregate(valid_links_df, hubs_df, MANAGER_KEY).selectExpr(
        "cafe_name AS a", "hub AS b"
    )
    components_df = snapshot(
        connected_components(
            links_df.selectExpr("cafe_name AS node").distinct(), edges_df
        ),
        "members",
    )
    networks_df = components_df.groupBy("component").agg(
        F.expr("min(node) AS network"), F.expr("count(*) AS network_size")
    )
    return join_aggregate(components_df, networks_df, ["component"]).selectExpr(
        "node AS cafe_name", "network", "network_size"
    )
