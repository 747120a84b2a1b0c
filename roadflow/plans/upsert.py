"""Keep the labeled readings table current as new readings arrive.

The labeled table is Parquet partitioned by ``reading_date``. A merge:

1. parses the new readings and keeps those whose reading_id is not yet in
   the table (an anti-join on date and id, so a repeated merge adds nothing;
   copies of a reading share its date, so only the dates that arrive are read);
2. finds the reading dates those new rows touch;
3. relabels those dates from the table's rows plus the new rows (labels
   depend only on each zone minute's own rows, so untouched minutes keep
   their labels) and stages the result in a fresh folder;
4. replaces exactly the touched date partitions from the staged copy
   (dynamic partition overwrite), never reading and writing the same files
   in one job.

Re-running a merge with the same rows finds nothing new and writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import quality
from roadflow.session import materialize, run_folder
from roadflow.sources import tables

TABLE_COLUMNS = [*quality.LABEL_COLUMNS, "lane_number"]


def _label(rows: DataFrame) -> DataFrame:
    """Zone-check labels of parsed, usable rows with a flow."""
    deduped = quality.dedupe_within_groups(rows, quality.ZONE_MINUTE)
    return quality.flag_zone_outliers(deduped).select(*TABLE_COLUMNS)


def _usable(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    return quality.parse_readings(readings, lanes).filter(
        F.col("problem").isNull() & F.col("flow").isNotNull())


def write_initial(readings: DataFrame, lanes: DataFrame, table_path: str) -> None:
    """Label a first set of readings and write the table."""
    tables.partitioned(_label(_usable(readings, lanes)), "reading_date").parquet(table_path)


def new_readings(current: DataFrame, arrived: DataFrame) -> DataFrame:
    """Rows of ``arrived`` that the table doesn't hold yet."""
    dates = [r["reading_date"] for r in arrived.select("reading_date").distinct().collect()]
    known = current.filter(F.col("reading_date").isin(dates)).select("reading_date", "reading_id")
    return arrived.join(known, ["reading_date", "reading_id"], "left_anti")


def merge_readings(spark: SparkSession, table_path: str, readings: DataFrame,
                   lanes: DataFrame) -> int:
    """Merge new readings into the table; returns the number of dates rewritten."""
    current = spark.read.parquet(table_path)
    columns = [c for c in current.columns if c not in ("is_valid", "reason")]
    fresh = materialize(new_readings(current, _usable(readings, lanes).select(*columns)))
    dates = [r["reading_date"] for r in fresh.select("reading_date").distinct().collect()]
    if not dates:
        return 0
    touched = current.filter(F.col("reading_date").isin(dates)).drop("is_valid", "reason")
    relabeled = _label(touched.unionByName(fresh))
    staging = run_folder(spark, "labeled-merge")
    relabeled.write.parquet(staging)
    (tables.partitioned(spark.read.parquet(staging).select(*TABLE_COLUMNS), "reading_date")
     .option("partitionOverwriteMode", "dynamic").parquet(table_path))
    return len(dates)


# Deliveries before this instant form the first load of the upsert job.
FIRST_LOAD_BEFORE = dt.datetime(2015, 11, 8, tzinfo=dt.timezone.utc)


def upsert_labeled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings delivered before the cut-off, merge the rest, merge
    the rest once more (a no-op), and return the table."""
    readings, lanes = tables.read_readings(spark, data_dir), tables.read_lanes(spark, data_dir)
    table = run_folder(spark, "labeled-table")
    cutoff = F.lit(FIRST_LOAD_BEFORE).cast("timestamp")
    write_initial(readings.filter(F.col("received_at") < cutoff), lanes, table)
    later = readings.filter(F.col("received_at") >= cutoff)
    merge_readings(spark, table, later, lanes)
    merge_readings(spark, table, later, lanes)
    return spark.read.parquet(table).select(*quality.LABEL_COLUMNS)
