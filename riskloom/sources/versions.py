"""Stored tables that a job replaces as a whole.

Each run writes a new version below the table's location, and readers take the newest one
whose write was completed. A run that stops midway therefore leaves the table as it was.
Earlier versions stay until whoever keeps the folder removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import newest_version


def new_version(location: str) -> str:
    return f"{location}/v{time.time_ns():020d}"


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as the table at ``location`` and read it back."""
    path = new_version(location)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_table(spark: SparkSession, location: str) -> DataFrame:
    """The table stored at ``location``; it is an error if there is none."""
    found = newest_version(spark, f"{location}/v*")
    if found is None:
        raise FileNotFoundError(f"no table is stored at {location}")
    return spark.read.parquet(found)
