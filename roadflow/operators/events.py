"""Traffic events: normalization, monthly totals and counts per requested box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import BOX_COLS, EVENT_TYPES
from roadflow.operators.spatial import points_in_boxes
from roadflow.operators.zones import normalize_text

# Corners of the study area: latitude and longitude bounds, inclusive.
STUDY_AREA = {"min_lat": 38.79226, "max_lat": 39.42083,
              "min_lon": -77.57, "max_lon": -76.411881}

EVENT_COLUMNS = ("event_id", "event_type", "created_tstamp", "event_month", "latitude",
                 "longitude", "severity", "received_at")


def classify_events(events: DataFrame) -> DataFrame:
    """Normalize ``event_type`` and add ``problem`` (null for a valid event).

    A valid event has one of the six known types after trimming and
    lower-casing, and both coordinates present and not both zero.
    """
    etype = normalize_text(F.col("event_type"))
    lat, lon = F.col("latitude"), F.col("longitude")
    problem = (F.when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("unknown_type"))
               .when(lat.isNull() | lon.isNull(), F.lit("no_location"))
               .when((lat == 0) & (lon == 0), F.lit("zero_location")))
    return (events.withColumn("event_type", etype)
            .withColumn("event_month", F.trunc(F.to_date("created_tstamp"), "month"))
            .withColumn("problem", problem))


def valid_events(events: DataFrame) -> DataFrame:
    """One row per valid event_id; re-sent copies are identical and kept once."""
    return (classify_events(events).filter(F.col("problem").isNull())
            .dropDuplicates(["event_id"]).select(*EVENT_COLUMNS))


def quarantined_events(events: DataFrame) -> DataFrame:
    return classify_events(events).filter(F.col("problem").isNotNull())


def event_monthly_totals(valid: DataFrame) -> DataFrame:
    """Events per month and type, and how many fell inside the study area."""
    a = STUDY_AREA
    inside = (F.col("latitude").between(a["min_lat"], a["max_lat"])
              & F.col("longitude").between(a["min_lon"], a["max_lon"]))
    return valid.groupBy("event_month", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(inside, 1)).alias("n_in_area"))


def distinct_boxes(requests: DataFrame) -> DataFrame:
    """The distinct boxes of a request table, corners exactly as given."""
    return requests.select(*BOX_COLS).dropDuplicates()


def events_in_boxes(events: DataFrame, boxes: DataFrame) -> DataFrame:
    """(box, event) pairs for every box containing the event."""
    return points_in_boxes(events, boxes)


def month_range(valid: DataFrame):
    """Earliest and latest event month (two scalars read on the driver)."""
    row = valid.agg(F.min("event_month").alias("lo"), F.max("event_month").alias("hi")).first()
    return row["lo"], row["hi"]


def fill_zero_months(counts: DataFrame, lo, hi) -> DataFrame:
    """Every month from ``lo`` to ``hi`` and every type for each box that has
    a count, with 0 where the box had no event of that type that month.

    The dense frame is generated per box by ``explode`` over a month sequence
    and the type list, then the counts are left-joined onto it.
    """
    if lo is None:
        return counts.select(*BOX_COLS, "month", "event_type", "event_count")
    active = counts.select(*BOX_COLS).dropDuplicates()
    months = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))
    dense = (active.withColumn("month", F.explode(months))
             .withColumn("event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES]))))
    keys = [*BOX_COLS, "month", "event_type"]
    return (dense.join(counts, keys, "left")
            .select(*keys, F.coalesce("event_count", F.lit(0).cast("long")).alias("event_count")))


def box_event_counts(valid: DataFrame, boxes: DataFrame) -> DataFrame:
    """Monthly counts per box and type with zero months filled.

    Counting happens on the (box, month, type) key after the grid join, with
    partial aggregation before the shuffle; the month range spans all valid
    events, inside a box or not.
    """
    lo, hi = month_range(valid)
    pairs = events_in_boxes(valid.select("event_id", "event_type", "event_month",
                                         "latitude", "longitude"), boxes)
    counts = (pairs.groupBy(*BOX_COLS, F.col("event_month").alias("month"), "event_type")
              .agg(F.count(F.lit(1)).alias("event_count")))
    return fill_zero_months(counts, lo, hi)
