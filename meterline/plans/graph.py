"""Zone importance in the graph of trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.graph import pagerank
from meterline.session import work_root
from meterline.sources import files


def zone_flow_pagerank(spark: SparkSession, trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the graph of trips (damping ``damping``).

    Nodes are every zone seen as a pickup or dropoff. Each pair of zones is an
    edge weighted by its trips, self loops included. The trips are read once,
    for the counts per pair; the rest works on those.
    """
    work_root(spark)  # makes sure a checkpoint folder is set
    pairs = (
        trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .checkpoint()
    )
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).where("node IS NOT NULL")
    edges = pairs.where("src IS NOT NULL AND dst IS NOT NULL")
    return pagerank(spark, edges, nodes=nodes, damping=damping).select(F.col("node").alias("zone_id"), "rank")


def run_zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trips from ``tables_dir`` and compute
    :func:`zone_flow_pagerank`."""
    return zone_flow_pagerank(spark, files.trip_records(spark, tables_dir))
