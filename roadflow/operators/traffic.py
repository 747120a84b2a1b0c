"""Traffic around events and along roads, and detectors that are stuck or drift."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.geodesic import METERS_PER_MILE, geodesic_miles
from roadflow.functions.wallclock import measurement_instant_seconds
from roadflow.operators.quality import dedupe_within_groups
from roadflow.operators.roads import nearest_road
from roadflow.operators.spatial import pairs_within
from roadflow.session import spread_out


def frozen_runs(parsed: DataFrame) -> DataFrame:
    """Each lane's longest run of consecutive readings with the same positive flow.

    ``parsed`` holds parsed readings that are usable, re-sent copies included.
    A lane's readings are first cut by day, so that a chattering detector
    spreads over many tasks. A day passes on its first, last and longest run
    only; runs that meet at midnight are then joined. Of equally long runs the
    earliest counts. Lanes without a positive flow have no row.
    """
    instant = measurement_instant_seconds(F.col("local_epoch_seconds"), F.col("utc_offset_hours"))
    day = ("lane_id", "day")
    readings = dedupe_within_groups(parsed.select(
        "lane_id", "reading_id", instant.alias("instant"), F.floor(instant / 86400).alias("day"), "measured_local",
        F.when(F.col("flow") > 0, F.col("flow")).alias("flow")), day)
    in_day = Window.partitionBy(*day)
    by_time = in_day.orderBy("instant", "reading_id")
    place = F.struct("instant", "reading_id", "measured_local")
    # Only the first reading of each run goes on; the next run's start tells where its run ends.
    starts = readings.select(
        "*", F.lag(F.struct("flow", place.alias("place"))).over(by_time).alias("before"),
        F.row_number().over(by_time).alias("at"), F.count("*").over(in_day).alias("total"),
        F.max(place).over(in_day).alias("last")).where("before IS NULL OR NOT flow <=> before.flow")
    runs = starts.select(
        *day, "flow", place.alias("start"), (F.col("at") == 1).alias("opens"), F.lead("at").over(by_time).isNull().alias("closes"),
        (F.coalesce(F.lead("at").over(by_time), F.col("total") + 1) - F.col("at")).alias("n"),
        F.coalesce(F.lead("before.place").over(by_time), "last").alias("end"))
    rank = F.struct(F.col("flow").isNull(), -F.col("n"), "start")
    ends = runs.select("*", rank.eqNullSafe(F.min(rank).over(in_day)).alias("longest")).where("opens OR closes OR longest")
    in_lane = Window.partitionBy("lane_id").orderBy("start")
    goes_on = (F.col("opens") & F.coalesce(F.lag("closes").over(in_lane), F.lit(False))
               & F.col("flow").eqNullSafe(F.lag("flow").over(in_lane)))
    joined = (ends.withColumn("breaks", (~goes_on).cast("int"))
              .withColumn("run", F.sum("breaks").over(in_lane))
              .groupBy("lane_id", "run").agg(F.max("flow").alias("flow"), F.sum("n").alias("n"),
                                             F.min("start").alias("start"), F.max("end").alias("end"))
              .where("flow IS NOT NULL"))
    best = joined.groupBy("lane_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "start", "end", "flow")).alias("b"))
    return best.select("lane_id", "b.flow", (-F.col("b.n")).alias("n_readings"),
                       F.col("b.start.measured_local").alias("run_start"),
                       F.col("b.end.measured_local").alias("run_end"))


def _usable_speed() -> Column:
    return F.when(F.col("speed") >= 0, F.col("speed"))


def _hour_number(local: Column) -> Column:
    return F.unix_date(F.to_date(local)) * 24 + F.hour(local)


def events_while_measured(events: DataFrame, readings: DataFrame) -> DataFrame:
    """The events that have any reading in their clock hour, the one before it or the one after it.

    No other event has traffic around it, so only these need to look for detectors nearby.
    """
    hours = readings.select(_hour_number(F.col("measured_local")).alias("_hour")).distinct()
    around = hours.select(F.explode(F.sequence(F.col("_hour") - 1, F.col("_hour") + 1)).alias("_hour")).distinct()
    return events.withColumn("_hour", _hour_number(F.col("created_tstamp"))).join(around, "_hour", "left_semi").drop("_hour")


def event_flow_impact(events: DataFrame, valid: DataFrame, zones: DataFrame, max_miles: float = 1.0) -> DataFrame:
    """Flow and speed at the zones near each event, in the hour before and the hour after it.

    ``valid`` holds valid readings with ``measured_local`` and ``speed``. Zones
    count strictly within ``max_miles``, the event's own second belongs to the
    hour after, and pairs without a reading in either hour have no row. A zone's
    readings are summed by second first and meet the events by zone and clock
    hour, so an event is compared with three hours of a zone at most.
    """
    near = pairs_within(
        zones.select("zone_id", F.col("latitude").alias("z_latitude"), F.col("longitude").alias("z_longitude")),
        events.select("event_id", "event_type", "created_tstamp", "latitude", "longitude"),
        max_miles * METERS_PER_MILE, "z_latitude", "z_longitude", "latitude", "longitude", inclusive=False)
    hour = _hour_number(F.col("created_tstamp"))
    asked = near.select("event_id", "zone_id", "event_type", (F.col("meters") / METERS_PER_MILE).alias("miles"),
                        "created_tstamp", F.explode(F.sequence(hour - 1, hour + 1)).alias("hour"))
    seconds = valid.groupBy("zone_id", "measured_local").agg(
        F.count("*").alias("n"), F.sum(F.col("flow").cast("long")).alias("flow"),
        F.count(_usable_speed()).alias("n_speed"), F.sum(_usable_speed()).alias("speed")
    ).withColumn("hour", _hour_number(F.col("measured_local")))
    at, created, one_hour = F.col("measured_local"), F.col("created_tstamp"), F.expr("INTERVAL 1 HOUR")
    sides = {"before": (at >= created - one_hour) & (at < created),
             "after": (at >= created) & (at < created + one_hour)}
    met = asked.join(seconds, ["zone_id", "hour"]).where(sides["before"] | sides["after"])
    sums = met.groupBy("event_id", "zone_id").agg(
        F.first("event_type").alias("event_type"), F.first("miles").alias("miles"),
        *(F.sum(F.when(inside, F.col(c))).alias(f"{c}_{side}")
          for side, inside in sides.items() for c in ("n", "flow", "n_speed", "speed")))

    def mean(total: str, count: str, side: str) -> Column:
        n = F.col(f"{count}_{side}")
        return F.when(n > 0, F.col(f"{total}_{side}") / n).alias(f"{total}_{side}")

    return sums.select(
        "event_id", "zone_id", "event_type", "miles",
        *(F.coalesce(f"n_{side}", F.lit(0).cast("long")).alias(f"n_{side}") for side in sides),
        *(mean("flow", "n", side) for side in sides), *(mean("speed", "n_speed", side) for side in sides))


def event_lane_state(events: DataFrame, valid: DataFrame, lanes: DataFrame, max_miles: float = 1.0) -> DataFrame:
    """The last valid reading of every lane near an event in the hour up to its beginning.

    Lanes count strictly within ``max_miles``. Of readings at the same time the larger
    ``reading_id`` counts. Events are put between a lane's readings in order of time,
    hour by hour, and take over the last one before them, so an event never meets
    more than one reading of each of the two hours that it reaches into.
    """
    near = pairs_within(
        lanes.select("lane_id", F.col("latitude").alias("l_latitude"), F.col("longitude").alias("l_longitude")),
        events.select("event_id", "event_type", "created_tstamp", "latitude", "longitude"),
        max_miles * METERS_PER_MILE, "l_latitude", "l_longitude", "latitude", "longitude", inclusive=False)
    asked = near.select(
        "lane_id", F.col("created_tstamp").alias("at"), F.explode(F.array(F.lit(0), F.lit(1))).alias("ago"),
        F.struct("event_id", "event_type", (F.col("meters") / METERS_PER_MILE).alias("miles"), "created_tstamp").alias("event"),
    ).select("lane_id", "at", (_hour_number(F.col("at")) - F.col("ago")).alias("hour"), "event")
    seen = valid.select("lane_id", F.col("measured_local").alias("at"), _hour_number(F.col("measured_local")).alias("hour"),
                        F.struct("measured_local", "reading_id", "flow", "speed").alias("reading"))
    in_hour = Window.partitionBy("lane_id", "hour").orderBy("at", F.col("event").isNotNull(), "reading.reading_id")
    last = seen.unionByName(asked, allowMissingColumns=True).withColumn(
        "reading", F.last("reading", ignorenulls=True).over(in_hour)).where(
        "event IS NOT NULL AND reading.measured_local >= event.created_tstamp - INTERVAL 1 HOUR")
    return last.groupBy("event.event_id", "lane_id").agg(
        F.first("event").alias("event"), F.max("reading").alias("reading")).select(
        "event_id", "lane_id", "event.event_type", "event.miles", "reading.reading_id", "reading.measured_local",
        "reading.flow", "reading.speed")


def best_split(levels: list[int], side: int) -> tuple[int, float, float, float]:
    """Where two means describe ``levels`` best, those means, and the share of the variance they explain.

    Each side has at least ``side`` levels; the earliest of equally good splits counts. Whole
    numbers decide, so no tie is broken by rounding.
    """
    n, total = len(levels), sum(levels)
    best, left = (0, 1, 0, 0), sum(levels[:side - 1])
    for at in range(side, n - side + 1):
        left += levels[at - 1]
        # Between-side variance times n: the square of this number over both sides' sizes.
        apart, sizes = (left * (n - at) - (total - left) * at) ** 2, at * (n - at)
        if apart * best[1] > best[0] * sizes or at == side:
            best = apart, sizes, at, left
    apart, sizes, at, left = best
    return at, left / at, (total - left) / (n - at), apart / (sizes * (n * sum(x * x for x in levels) - total ** 2))


def lane_flow_shifts(usable: DataFrame, side_days: int = 7) -> DataFrame:
    """The date that best splits each lane's daily median flows into two levels.

    Lanes with fewer than twice ``side_days`` days, or with the same median on all
    of them, have no row. Only a lane's daily medians are brought together.
    """
    median = F.median("flow")
    days = usable.where("flow >= 0").groupBy("lane_id", "reading_date").agg((median * 2).cast("long").alias("twice"))
    lanes = days.groupBy("lane_id").agg(F.sort_array(F.collect_list(F.struct("reading_date", "twice"))).alias("days")).where(
        (F.size("days") >= 2 * side_days) & (F.array_min("days.twice") < F.array_max("days.twice")))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lane, days in zip(batch["lane_id"], batch["days"]):
                at, before, after, explained = best_split([int(d["twice"]) for d in days], side_days)
                rows.append((lane, len(days), days[at]["reading_date"], before / 2, after / 2, explained))
            yield pd.DataFrame(rows, columns=["lane_id", "n_days", "shift_date", "level_before", "level_after", "explained"])

    return lanes.mapInPandas(
        split, "lane_id long, n_days long, shift_date date, level_before double, level_after double, explained double")


def road_travel_times(zones: DataFrame, valid: DataFrame, n_readings: int = 0) -> DataFrame:
    """Hourly travel time along each road and direction, from the speeds at its zones.

    Zones follow each other in the direction of travel. A link between two of them is
    timed in the hours in which both have a speed; sums cover the timed links only.
    Hourly speeds spread over as many tasks as ``n_readings`` need.
    """
    ahead = (F.when(F.col("direction") == "north", F.col("latitude")).when(F.col("direction") == "south", -F.col("latitude"))
             .when(F.col("direction") == "east", F.col("longitude")).when(F.col("direction") == "west", -F.col("longitude")))
    road = Window.partitionBy("road", "direction")
    in_order = road.orderBy("ahead", "zone_id")
    links = (zones.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("ahead", ahead).where("ahead IS NOT NULL")
             .select("*", *(F.lead(c).over(in_order).alias(f"next_{c}") for c in ("zone_id", "latitude", "longitude")))
             .where("next_zone_id IS NOT NULL").withColumn("n_links", F.count("*").over(road))
             .withColumn("length", geodesic_miles("latitude", "longitude", "next_latitude", "next_longitude"))
             .select("road", "direction", "n_links", "length", "zone_id", "next_zone_id"))
    measured = valid.where("speed > 0").select(
        "zone_id", "reading_date", F.floor(F.col("minute_of_day") / 60).cast("int").alias("hour"), "speed")
    speeds = spread_out(measured, n_readings, "zone_id", "reading_date", "hour").groupBy(
        "zone_id", "reading_date", "hour").agg(F.avg("speed").alias("speed"))
    following = speeds.select(F.col("zone_id").alias("next_zone_id"), "reading_date", "hour", F.col("speed").alias("next_speed"))
    meeting = ("next_zone_id", "reading_date", "hour")
    timed = spread_out(links.join(speeds, "zone_id"), n_readings, *meeting).join(following, list(meeting))
    return timed.groupBy("road", "direction", "reading_date", "hour").agg(
        F.first("n_links").alias("n_links"), F.count("*").alias("n_timed"), F.sum("length").alias("miles"),
        F.sum(60 * F.col("length") / ((F.col("speed") + F.col("next_speed")) / 2)).alias("minutes"))


def segment_traffic_profile(segments: DataFrame, positions: DataFrame, lanes: DataFrame, valid: DataFrame,
                            max_miles: float = 0.25) -> DataFrame:
    """Detector lanes, valid readings, mean flow and mean speed of each road segment.

    A lane belongs to the segment of its nearest node among those of
    ``segments``, if one lies within ``max_miles``. Readings are summed per lane
    before the join. Segments without lanes have a row with zero counts.
    """
    on_segments = positions.join(segments.select("way_id"), "way_id", "left_semi")
    lane_ways = nearest_road(lanes, on_segments, max_miles, key="lane_id").where("way_id IS NOT NULL")
    per_lane = valid.groupBy("lane_id").agg(
        F.count("*").alias("n"), F.sum(F.col("flow").cast("long")).alias("flow"),
        F.count(_usable_speed()).alias("n_speed"), F.sum(_usable_speed()).alias("speed"))
    per_way = lane_ways.join(per_lane, "lane_id", "left").groupBy("way_id").agg(
        F.count("*").alias("n_lanes"), *(F.sum(c).alias(c) for c in ("n", "flow", "n_speed", "speed")))
    none = F.lit(0).cast("long")
    return segments.select("way_id").join(per_way, "way_id", "left").select(
        "way_id", F.coalesce("n_lanes", none).alias("n_lanes"), F.coalesce("n", none).alias("n_valid"),
        F.when(F.col("n") > 0, F.col("flow") / F.col("n")).alias("mean_flow"),
        F.when(F.col("n_speed") > 0, F.col("speed") / F.col("n_speed")).alias("mean_speed"))
