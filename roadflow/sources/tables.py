"""Readers for the Parquet tables, each with its declared schema.

A data folder holds one ``<name>.parquet`` per table. Declaring the schema
keeps the column types stable whatever the writer inferred, and lets the
scan prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from roadflow.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def partitioned(df: DataFrame, column: str) -> DataFrameWriter:
    """An overwriting writer of ``df`` with one folder for each value of ``column``.

    Rows of a value are brought together first, and large values split over
    several tasks, so that the table has few files of a good size.
    """
    return df.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column)


def read_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lanes")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_events")


def read_box_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_history")


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trials")


def read_map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_nodes")


def read_map_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_ways")
