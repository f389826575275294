"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; errors on a missing input propagate."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def track_points(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw observations, one row per line of a recording file."""
    return read_table(spark, folder, "track_points")


def trajectory_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text recording files, one row per physical line."""
    return read_table(spark, folder, "trajectory_lines")
