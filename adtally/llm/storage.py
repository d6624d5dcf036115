"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import adtally
from adtally.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared checkpoint folder and read it back.

    Unlike a checkpoint this runs the plan a single time, and later steps read only the columns they use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver found it, also if it isn't installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(adtally.__file__))))
