"""The taxi zone lookup: LocationID, Borough, Zone, service_zone.

Missing values in the lookup are the literal text 'N/A' and stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import TAXI_ZONES


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet, or from a headed, quoted CSV file."""
    if path.lower().endswith(".csv"):
        # Headed, quoted CSV; 'N/A' is ordinary text to the CSV reader.
        df = spark.read.option("header", True).option("quote", '"').schema(TAXI_ZONES).csv(path)
    else:
        df = spark.read.parquet(path)
    return df.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )
