"""Declared schemas of the input tables and of the legacy text formats."""

from __future__ import annotations

from pyspark.sql import types as T

LANES = T.StructType([
    T.StructField("lane_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("lane_number", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("road", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("lane_type", T.StringType()),
    T.StructField("organization", T.StringType()),
    T.StructField("detector_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("bearing", T.StringType()),
    T.StructField("default_speed", T.DoubleType()),
    T.StructField("interval", T.IntegerType()),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("lane_id", T.LongType()),
    T.StructField("measurement_start", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("flow", T.IntegerType()),
    T.StructField("occupancy", T.DoubleType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

TRAFFIC_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_subtype", T.StringType()),
    T.StructField("created_tstamp", T.TimestampNTZType()),
    T.StructField("closed_tstamp", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BOX_HISTORY = T.StructType([
    T.StructField("lat1", T.DoubleType()),
    T.StructField("long1", T.DoubleType()),
    T.StructField("lat2", T.DoubleType()),
    T.StructField("long2", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("accidents", T.LongType()),
    T.StructField("roadwork", T.LongType()),
    T.StructField("precipitation", T.LongType()),
    T.StructField("device_status", T.LongType()),
    T.StructField("obstruction", T.LongType()),
    T.StructField("traffic_condition", T.LongType()),
])

TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("lat1", T.DoubleType()),
    T.StructField("long1", T.DoubleType()),
    T.StructField("lat2", T.DoubleType()),
    T.StructField("long2", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

MAP_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("version", T.IntegerType()),
])

MAP_WAYS = T.StructType([
    T.StructField("way_id", T.LongType()),
    T.StructField("node_ids", T.ArrayType(T.LongType())),
    T.StructField("highway", T.StringType()),
    T.StructField("lanes", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("maxspeed", T.StringType()),
    T.StructField("oneway", T.StringType()),
])

TABLES = {
    "lanes": LANES,
    "readings": READINGS,
    "traffic_events": TRAFFIC_EVENTS,
    "box_history": BOX_HISTORY,
    "trials": TRIALS,
    "map_nodes": MAP_NODES,
    "map_ways": MAP_WAYS,
}

# Column order of a reading in the legacy comma-separated line: the six
# measurement fields, then the fifteen lane inventory fields.
LEGACY_READING_FIELDS = (
    "lane_id", "measurement_start", "speed", "flow", "occupancy", "quality",
    "zone_id", "lane_number", "name", "state", "road", "direction",
    "location_description", "lane_type", "organization", "detector_type",
    "latitude", "longitude", "bearing", "default_speed", "interval",
)

# Neighbor file: zone id, a tab, then the neighbor ids like "[11, 12]".
NEIGHBOR_FILE = T.StructType([
    T.StructField("zone_id", T.StringType()),
    T.StructField("neighbor_list", T.StringType()),
])

FLOW_MODEL = T.StructType([
    T.StructField("max_flow", T.LongType()),
    T.StructField("w_time", T.DoubleType()),
    T.StructField("w_longitude", T.DoubleType()),
    T.StructField("w_latitude", T.DoubleType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("train_mse", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
])
