"""roadflow: road-traffic analytics as composable Spark DataFrame jobs.

The package validates lane-detector readings against their own zone and
nearby zones, predicts replacement flows for rejected readings, builds zone
neighbor graphs and road features with spatial joins, forecasts monthly
traffic-event counts for bounding boxes and road segments, and compares
regression models on those counts.

Layout:

* ``sources``   declared schemas, table readers and the legacy text formats
* ``functions`` column-level helpers: wall-clock parsing, geodesics, boxes
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     end-to-end jobs, one per published query, plus a CLI
* ``streaming`` Structured Streaming variants of the cleaning and counting jobs
"""

EVENT_TYPES = (
    "accidents",
    "roadwork",
    "precipitation",
    "device_status",
    "obstruction",
    "traffic_condition",
)

BOX_COLS = ("lat1", "long1", "lat2", "long2")

__all__ = ["EVENT_TYPES", "BOX_COLS"]
