"""Merging new readings into the labeled table."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from roadflow.plans import cleaning, upsert
from roadflow.session import run_folder
from roadflow.sources import tables
from tests.helpers import assert_same_rows


def test_merge_equals_full_labeling_and_is_idempotent(spark, odd):
    readings, lanes = tables.read_readings(spark, odd), tables.read_lanes(spark, odd)
    table = run_folder(spark, "test-labeled-table")
    cutoff = F.lit(upsert.FIRST_LOAD_BEFORE).cast("timestamp")
    upsert.write_initial(readings.filter(F.col("received_at") < cutoff), lanes, table)
    later = readings.filter(F.col("received_at") >= cutoff)
    assert upsert.merge_readings(spark, table, later, lanes) > 0
    assert upsert.merge_readings(spark, table, later, lanes) == 0
    got = spark.read.parquet(table).select(*cleaning.LABELS).toPandas()
    assert_same_rows(got, cleaning.clean_zone_readings(spark, odd).toPandas())


def test_merge_reads_only_the_dates_that_arrive(spark, sf001):
    readings, lanes = tables.read_readings(spark, sf001), tables.read_lanes(spark, sf001)
    table = run_folder(spark, "test-labeled-dates")
    upsert.write_initial(readings, lanes, table)
    current = spark.read.parquet(table)
    first = current.agg(F.min("reading_date")).first()[0]
    arrived = spark.createDataFrame(current.where(F.col("reading_date") == first).collect(), current.schema)
    fresh = upsert.new_readings(current, arrived)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*reading_date#\d+ (=|IN)", plan), plan
    assert fresh.count() == 0
