"""Graph and model jobs over cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import graph, models
from farebox.plans.inputs import cleaned_trips


def zone_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over the pickup -> drop-off trip flow."""
    trips = cleaned_trips(spark, tables_dir).select("pickup_location_id", "dropoff_location_id")
    ranks = graph.pagerank(*graph.flow_graph(trips))
    return ranks.select(F.col("node").cast("smallint").alias("location_id"), "rank")


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare regression trained on 2017-2021, scored on 2022."""
    return models.train_and_score(cleaned_trips(spark, tables_dir), models.FARE_MODEL)


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration regression trained on 2017-2021, scored on 2022."""
    return models.train_and_score(cleaned_trips(spark, tables_dir), models.DURATION_MODEL)
