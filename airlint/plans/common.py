"""Reading the tables of one data folder for the registered jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.sources.tables import read_table

ROUTE_KEYS = ["Airline_ID", "Source_airport_ID", "Destination_airport_ID"]


@dataclass
class Network:
    routes: DataFrame
    airports: DataFrame
    airlines: DataFrame


def network(spark: SparkSession, data_dir: str) -> Network:
    return Network(
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "airlines"),
    )


def rounded(df: DataFrame, columns: list[str], places: int = 6) -> DataFrame:
    """Round double statistics for reporting, so results compare stably."""
    return df.withColumns({c: F.round(F.col(c), places) for c in columns})
