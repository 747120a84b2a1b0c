"""Zone check and neighbor recheck: hand-worked cases and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadflow.operators import quality
from roadflow.plans import zones
from roadflow.session import materialize, spread_out
from roadflow.sources import tables

UTC = dt.timezone.utc
RECEIVED = dt.datetime(2024, 1, 2, tzinfo=UTC)


def readings(spark, rows):
    """Readings (reading_id, lane_id, measurement_start, speed, flow, occupancy),
    made up for the test."""
    from roadflow.sources.schemas import READINGS
    full = [(rid, lane, text, sp, fl, oc, 0, RECEIVED) for rid, lane, text, sp, fl, oc in rows]
    return spark.createDataFrame(full, READINGS)


def lanes(spark, lane_ids, zone_of=lambda lane: lane // 100, number_of=lambda lane: lane % 100):
    from roadflow.sources.schemas import LANES
    rows = [(lid, zone_of(lid), number_of(lid), None, None, "R1", "East", None, None, None, None,
             39.0, -77.0, None, None, None) for lid in lane_ids]
    return spark.createDataFrame(rows, LANES)


def labels(df):
    return {r["reading_id"]: (r["is_valid"], r["reason"]) for r in df.collect()}


def test_zone_outlier_and_negative(spark):
    t = "2024-01-01 07:05:08-05"
    df = readings(spark, [(1, 101, t, 50.0, 10, 1.0), (2, 102, t, 50.0, 12, 1.0),
                          (3, 103, t, 50.0, 50, 1.0), (4, 104, t, 50.0, -1, 1.0)])
    got = labels(quality.labeled_zone_readings(df, lanes(spark, [101, 102, 103, 104])))
    assert got == {1: (True, None), 2: (True, None), 3: (False, "zone_outlier"),
                   4: (False, "negative_flow")}


def test_sum_squares_spread_rejects_only_negatives(spark):
    t = "2024-01-01 07:05:08-05"
    df = readings(spark, [(1, 101, t, 50.0, 10, 1.0), (2, 102, t, 50.0, 12, 1.0),
                          (3, 103, t, 50.0, 50, 1.0), (4, 104, t, 50.0, -1, 1.0)])
    got = labels(quality.labeled_zone_readings(df, lanes(spark, [101, 102, 103, 104]),
                                               spread="sum_squares"))
    assert got[3] == (True, None) and got[4] == (False, "negative_flow")


def test_two_distinct_flows_sit_on_the_threshold(spark):
    t = "2024-01-01 07:05:08-05"
    df = readings(spark, [(1, 101, t, 50.0, 10, 1.0), (2, 102, t, 50.0, 20, 1.0)])
    assert labels(quality.labeled_zone_readings(df, lanes(spark, [101, 102]))) == {
        1: (True, None), 2: (True, None)}


def test_group_of_negative_flows(spark):
    t = "2024-01-01 07:05:08-05"
    df = readings(spark, [(1, 101, t, 50.0, -1, 1.0), (2, 102, t, 50.0, -2, 1.0)])
    got = labels(quality.labeled_zone_readings(df, lanes(spark, [101, 102])))
    assert got == {1: (False, "negative_flow"), 2: (False, "negative_flow")}


def test_wall_clock_parsing(spark):
    rows = [(1, 101, "2024-01-01 00:05:08-05", 1.0, 1, 1.0),
            (2, 101, "2024-01-01 12:05:08-05", 1.0, 1, 1.0),
            (3, 101, "2024-01-01 23:05:08-05", 1.0, 1, 1.0),
            (4, 101, "2024-02-30 10:00:00-05", 1.0, 1, 1.0),
            (5, 101, "10:00:00", 1.0, 1, 1.0),
            (6, 101, "2024/01/01 10:00:00-05", 1.0, 1, 1.0),
            (7, 101, "NULL", 1.0, 1, 1.0),
            (8, 101, "2024-01-01 24:00:00-05", 1.0, 1, 1.0),
            (9, 999, "2024-01-01 10:00:00-04", 1.0, 1, 1.0),
            (10, 101, "2024-01-01 23:05:08+02", 1.0, 1, 1.0)]
    parsed = {r["reading_id"]: r for r in
              quality.parse_readings(readings(spark, rows), lanes(spark, [101])).collect()}
    assert parsed[1]["minute_of_day"] == 5 and parsed[2]["minute_of_day"] == 725
    assert parsed[3]["reading_date"] == dt.date(2024, 1, 1)
    assert parsed[3]["minute_of_day"] == 1385 and parsed[3]["utc_offset_hours"] == -5
    for bad in (4, 5, 6, 7, 8):
        assert parsed[bad]["problem"] == "bad_time", bad
    assert parsed[9]["problem"] == "unknown_lane"
    # The same wall clock with another offset lands in the same date and minute.
    assert (parsed[10]["reading_date"], parsed[10]["minute_of_day"]) == (dt.date(2024, 1, 1), 1385)
    assert parsed[10]["utc_offset_hours"] == 2


def test_parsing_ignores_session_time_zone(spark):
    rows = [(1, 101, "2024-01-01 23:05:08-05", 1.0, 1, 1.0)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for tz in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = quality.parse_readings(readings(spark, rows), lanes(spark, [101])).first()
            out.append((r["reading_date"], r["minute_of_day"], r["local_epoch_seconds"]))
        assert len(set(out)) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_negative_measure_reasons(spark):
    t = "2024-01-01 07:05:08-05"
    df = readings(spark, [(1, 101, t, -1.0, 5, -1.0), (2, 101, t, 0.0, 0, 0.0),
                          (3, 101, t, None, -3, None)])
    usable = quality.usable_readings(quality.parse_readings(df, lanes(spark, [101])))
    got = {r["reading_id"]: (r["reasons"], r["is_valid"])
           for r in quality.negative_measure_reasons(usable).collect()}
    assert got == {1: (["negative_speed", "negative_occupancy"], False), 2: ([], True),
                   3: (["negative_flow"], False)}


def _pool_case(spark, own_flow, received, center="truncated"):
    """Zone 1 has one own reading; zone 2 sends lane-1 flows to it."""
    t = "2024-01-01 07:05:08-05"
    rows = [(1, 101, t, 1.0, own_flow, 1.0)]
    rows += [(10 + i, 201, t, 1.0, f, 1.0) for i, f in enumerate(received)]
    df = readings(spark, rows)
    parsed = quality.parse_readings(df, lanes(spark, [101, 201])).filter("problem IS NULL")
    labeled = quality.flag_negative_flow(parsed)
    edges = spark.createDataFrame([(2, 1, 1.0), (1, 2, 1.0)], "zone_id long, neighbor_id long, miles double")
    return labels(quality.flag_neighbor_outliers(labeled, edges, center=center))


def test_neighbor_pool_rejects_and_keeps_on_threshold(spark):
    # Own flow 100 with ten received flows of 10: mean 18, deviation 25.87 -> rejected.
    assert _pool_case(spark, 100, [10] * 10)[1] == (False, "neighbor_outlier")
    # Own flow 100 with nine received flows of 10: mean 19, deviation 27, on the threshold.
    assert _pool_case(spark, 100, [10] * 9)[1] == (True, None)


def test_truncated_and_exact_centers_differ(spark):
    assert _pool_case(spark, 19, [10] * 9)[1] == (False, "neighbor_outlier")
    assert _pool_case(spark, 19, [10] * 9, center="exact")[1] == (True, None)


def test_zone_without_edges_and_receiving_only_zone(spark):
    t = "2024-01-01 07:05:08-05"
    df = readings(spark, [(1, 101, t, 1.0, 5, 1.0), (2, 201, t, 1.0, 7, 1.0)])
    parsed = quality.parse_readings(df, lanes(spark, [101, 201])).filter("problem IS NULL")
    labeled = quality.flag_negative_flow(parsed)
    # Zone 3 only receives flows from zone 2; zone 1 has no edges.
    edges = spark.createDataFrame([(2, 3, 1.0)], "zone_id long, neighbor_id long, miles double")
    out = quality.flag_neighbor_outliers(labeled, edges)
    assert out.count() == 2
    stats = {r["zone_id"]: r for r in quality.neighborhood_flow_stats(labeled, edges).collect()}
    assert stats[3]["own_count"] == 0 and stats[3]["received_count"] == 1
    assert stats[1]["pool_size"] == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recheck_laws_on_tables(spark, folder, request):
    from roadflow.plans import cleaning
    data_dir = request.getfixturevalue(folder)
    zone = cleaning.clean_zone_readings(spark, data_dir).select(
        "reading_id", F.col("is_valid").alias("v0"))
    rechecked = cleaning.clean_neighbor_readings(spark, data_dir)
    joined = rechecked.join(zone, "reading_id")
    assert joined.count() == zone.count() == rechecked.count()
    assert joined.filter(F.col("is_valid") & ~F.col("v0")).count() == 0
    assert rechecked.select("reading_id").distinct().count() == rechecked.count()


def test_sum_squares_law_on_tables(spark, sf001):
    from roadflow.plans import cleaning
    df = cleaning.zone_outliers_sum_squares(spark, sf001)
    assert df.filter(F.col("reason") == "zone_outlier").count() == 0
    assert df.filter(~F.col("is_valid") != (F.col("flow") < 0)).count() == 0


def test_sums_of_very_large_flows(spark):
    rows = [(i, 1, "2015-10-19", 5, 2_147_483_647) for i in range(4)] + [(9, 1, "2015-10-19", 5, 0)]
    readings = spark.createDataFrame(rows, "reading_id long, zone_id long, reading_date string, minute_of_day int, flow int")
    got = {r.reading_id: r.is_valid for r in quality.flag_zone_outliers(readings).collect()}
    assert got == {0: True, 1: True, 2: True, 3: True, 9: False}


def test_a_trailing_line_break_is_not_a_time(spark):
    from roadflow.functions.wallclock import with_wall_clock
    rows = spark.createDataFrame([("2015-10-19 07:05:08-04",), ("2015-10-19 07:05:08-04\n",)], "measurement_start string")
    assert [r.measured_local is None for r in with_wall_clock(rows).collect()] == [False, True]


def test_copies_are_dropped_in_the_order_that_the_check_uses(spark, capsys):
    rows = [(1, 10, 5), (1, 10, 5), (None, 10, 7), (None, 10, 7), (1, 11, 5), (2, 10, 6), (1, 10, 5)]
    readings = spark.createDataFrame(rows, "reading_id long, zone_id long, flow int")
    kept = quality.dedupe_within_groups(readings, ["zone_id"])
    assert sorted(kept.collect(), key=str) == sorted(readings.distinct().collect(), key=str)
    quality.flag_zone_outliers(kept, group_cols=["zone_id"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_large_tables_spread_over_more_tasks(spark):
    rows = spark.range(1000).withColumn("zone_id", F.col("id") % 100)
    assert spread_out(rows, 40, "zone_id", task_rows=10) is rows
    dealt = spread_out(rows, 1000, "zone_id", task_rows=10)
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.groupBy("zone_id").count().where("count = 10").count() == 100


def test_task_count_of_the_checks_follows_the_readings(spark, sf001, monkeypatch):
    monkeypatch.setattr(spread_out, "__kwdefaults__", {"task_rows": 100})
    data = tables.read_readings(spark, sf001), tables.read_lanes(spark, sf001)
    tasks = -(-data[0].count() // 100)
    labeled = materialize(quality.labeled_zone_readings(*data))
    assert labeled.rdd.getNumPartitions() == tasks
    edges = zones.zone_neighbor_edges(spark, sf001)
    many = quality.flag_neighbor_outliers(labeled, edges)
    assert many.rdd.getNumPartitions() >= labeled.count() // 100
    monkeypatch.undo()
    few = quality.flag_neighbor_outliers(materialize(quality.labeled_zone_readings(*data)), edges)
    assert many.exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()
