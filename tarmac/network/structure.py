"""Flight network structure: airport centrality and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.model.flights import ROUTE_COLUMNS
from tarmac.model.views import read_archive_flights
from tarmac.network.legs import filter_operated_legs
from tarmac.operators.components import connected_components
from tarmac.operators.pagerank import pagerank
from tarmac.workspace import checkpoint


def airport_importance(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each airport's departures and PageRank ``score``, weighting routes by flight count."""
    routes = checkpoint(
        filter_operated_legs(flights)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("node", "target", "count")
    )
    edge_weight = F.col("count") / F.sum("count").over(Window.partitionBy("node"))
    departures = routes.groupBy("node").agg(F.sum("count").alias("departures"))
    return (
        pagerank(routes.withColumn("share", edge_weight), damping)
        .join(departures, "node", "left")
        .select("node", F.zeroifnull("departures"), "score")
        .toDF("airport", "departures", "score")
    )


def airport_pagerank(spark: SparkSession, archive: str) -> DataFrame:
    """Score airports by PageRank to estimate how widely a disruption at each would spread.

    Runs `airport_importance` on an archive.
    """
    return airport_importance(read_archive_flights(spark, archive))


def airline_networks(flights: DataFrame) -> DataFrame:
    """Return each airport's connected component within each airline's network.

    A component is identified by its smallest airport code. Routes are treated as undirected.
    """
    edges = (
        filter_operated_legs(flights)
        .select("airline_iata_code", *ROUTE_COLUMNS)
        .toDF("graph", "node", "target")
    )
    component_size = (
        F.count("*").over(Window.partitionBy("graph", "component")).cast("int")
    )
    return (
        connected_components(edges.dropna())
        .select("graph", "node", "component", component_size)
        .toDF("airline_iata_code", "airport", "component", "component_size")
    )


def airline_network_components(spark: SparkSession, archive: str) -> DataFrame:
    """Find the groups of airports that are connected by a single airline.

    Runs `airline_networks` on an archive.
    """
    return airline_networks(read_archive_flights(spark, archive))
