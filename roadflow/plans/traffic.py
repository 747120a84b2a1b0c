"""Jobs that bring detector readings together with events and roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import events as E
from roadflow.operators import quality, roads, traffic
from roadflow.operators.zones import zone_table
from roadflow.sources import tables


def _valid(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    readings, lanes = tables.read_readings(spark, data_dir), tables.read_lanes(spark, data_dir)
    return quality.labeled_zone_readings(readings, lanes, carry=carry).where("is_valid")


def _measured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events from the time that the readings cover."""
    parsed = quality.parse_readings(tables.read_readings(spark, data_dir), tables.read_lanes(spark, data_dir))
    return traffic.events_while_measured(E.valid_events(tables.read_traffic_events(spark, data_dir)),
                                         parsed.where("problem IS NULL"))


def frozen_detector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane's longest run of readings that repeat one flow, to find stuck detectors."""
    parsed = quality.parse_readings(tables.read_readings(spark, data_dir), tables.read_lanes(spark, data_dir))
    return traffic.frozen_runs(parsed.where("problem IS NULL"))


def event_flow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow and speed within a mile of each event, in the hour before and the hour after it."""
    return traffic.event_flow_impact(
        _measured_events(spark, data_dir),
        _valid(spark, data_dir, "measured_local", "speed"), zone_table(tables.read_lanes(spark, data_dir)))


def event_lane_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic as an event begins: the last valid reading of every lane within a mile."""
    return traffic.event_lane_state(
        _measured_events(spark, data_dir),
        _valid(spark, data_dir, "measured_local", "speed"), tables.read_lanes(spark, data_dir))


def lane_flow_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each lane's level changed most, to find detectors that drifted or were reset."""
    return traffic.lane_flow_shifts(
        quality.ingest_readings(tables.read_readings(spark, data_dir), tables.read_lanes(spark, data_dir)))


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly travel time along each road and direction, from the speeds that its detectors measure."""
    return traffic.road_travel_times(zone_table(tables.read_lanes(spark, data_dir)), _valid(spark, data_dir, "speed"),
                                     tables.read_readings(spark, data_dir).count())


def segment_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic that lane detectors measured on each major-road segment."""
    ways = tables.read_map_ways(spark, data_dir)
    positions = roads.way_positions(ways, tables.read_map_nodes(spark, data_dir))
    segments = ways.where(roads.is_major()).select("way_id")
    return traffic.segment_traffic_profile(segments, positions, tables.read_lanes(spark, data_dir),
                                           _valid(spark, data_dir, "speed"))


# Over the usable readings as the view ``usable``.
FROZEN_DETECTOR_RUNS_SQL = """
WITH o AS (
  SELECT lane_id, flow, measured_local, reading_id, measured_local - to_hours(utc_offset_hours) AS instant
  FROM usable
), n AS (
  SELECT *, row_number() OVER (PARTITION BY lane_id ORDER BY instant, reading_id) AS place,
         row_number() OVER (PARTITION BY lane_id, flow ORDER BY instant, reading_id) AS among_equal
  FROM o
), runs AS (
  SELECT lane_id, flow, count(*) AS n_readings, min(place) AS first_place,
         arg_min(measured_local, place) AS run_start, arg_max(measured_local, place) AS run_end
  FROM n WHERE flow > 0 GROUP BY lane_id, flow, place - among_equal
)
SELECT lane_id, flow, n_readings, run_start, run_end FROM runs
QUALIFY row_number() OVER (PARTITION BY lane_id ORDER BY n_readings DESC, first_place) = 1
"""

# Over the valid events, the zones' centroids with their distances to events as
# the view ``near``, and the valid readings as the view ``valid``.
EVENT_FLOW_IMPACT_SQL = """
SELECT e.event_id, e.zone_id, any_value(e.event_type) AS event_type, any_value(e.miles) AS miles,
       count(*) FILTER (WHERE v.measured_local < e.created_tstamp) AS n_before,
       count(*) FILTER (WHERE v.measured_local >= e.created_tstamp) AS n_after,
       avg(v.flow) FILTER (WHERE v.measured_local < e.created_tstamp) AS flow_before,
       avg(v.flow) FILTER (WHERE v.measured_local >= e.created_tstamp) AS flow_after,
       avg(v.speed) FILTER (WHERE v.speed >= 0 AND v.measured_local < e.created_tstamp) AS speed_before,
       avg(v.speed) FILTER (WHERE v.speed >= 0 AND v.measured_local >= e.created_tstamp) AS speed_after
FROM near e JOIN valid v ON v.zone_id = e.zone_id
 AND v.measured_local >= e.created_tstamp - INTERVAL 1 HOUR AND v.measured_local < e.created_tstamp + INTERVAL 1 HOUR
GROUP BY e.event_id, e.zone_id
"""

# Over the lanes near events with their distances as the view ``near``, and the
# valid readings as the view ``valid``.
EVENT_LANE_STATE_SQL = """
SELECT e.event_id, e.lane_id, e.event_type, e.miles, v.reading_id, v.measured_local, v.flow, v.speed
FROM near e JOIN valid v ON v.lane_id = e.lane_id
 AND v.measured_local BETWEEN e.created_tstamp - INTERVAL 1 HOUR AND e.created_tstamp
QUALIFY row_number() OVER (PARTITION BY e.event_id, e.lane_id ORDER BY v.measured_local DESC, v.reading_id DESC) = 1
"""

# Over the links between consecutive zones with their lengths as the view ``links``,
# and the valid readings as the view ``valid``.
ROAD_TRAVEL_TIMES_SQL = """
WITH s AS (
  SELECT zone_id, reading_date, CAST(minute_of_day // 60 AS INT) AS hour, avg(speed) AS speed
  FROM valid WHERE speed > 0 GROUP BY ALL
)
SELECT road, direction, a.reading_date, a.hour, any_value(n_links) AS n_links, count(*) AS n_timed,
       sum(length) AS miles, sum(60 * length / ((a.speed + b.speed) / 2)) AS minutes
FROM links JOIN s a ON a.zone_id = links.zone_id
JOIN s b ON b.zone_id = links.next_zone_id AND b.reading_date = a.reading_date AND b.hour = a.hour
GROUP BY road, direction, a.reading_date, a.hour
"""
