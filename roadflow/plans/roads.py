"""Map, box-geometry and road-segment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import BOX_COLS, EVENT_TYPES
from roadflow.functions.geodesic import METERS_PER_MILE, destination
from roadflow.operators import events as E
from roadflow.operators import forecast as FC
from roadflow.operators import gaussian_process as GP
from roadflow.operators import roads as RD
from roadflow.operators.regression import linear_expression
from roadflow.session import materialize
from roadflow.sources import tables


def _map(spark: SparkSession, data_dir: str):
    ways = tables.read_map_ways(spark, data_dir)
    nodes = tables.read_map_nodes(spark, data_dir)
    return ways, RD.way_positions(ways, nodes)


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_boxes(tables.read_trials(spark, data_dir))


def ingest_map_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per way position with the node's location; absent nodes marked."""
    _, positions = _map(spark, data_dir)
    return positions


def way_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null tag of every way as key and value rows."""
    return RD.way_tags(tables.read_map_ways(spark, data_dir))


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes' bounding rectangle and its diagonal in miles."""
    return RD.map_extent(tables.read_map_nodes(spark, data_dir))


def box_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagonal and width of every distinct requested box, in miles."""
    return RD.box_sizes(_boxes(spark, data_dir))


def max_box_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest box diagonal and the number of distinct boxes."""
    return box_sizes(spark, data_dir).agg(F.max("diagonal_miles").alias("max_diagonal_miles"),
                                          F.count(F.lit(1)).alias("n_boxes"))


def boxes_from_anchors(spark: SparkSession, data_dir: str, miles: float = 2.5,
                       azimuth: float = 45.0) -> DataFrame:
    """Far corner of a box grown from each request's first corner along a
    north-east geodesic of the given length."""
    trials = tables.read_trials(spark, data_dir)
    far = destination(F.col("lat1"), F.col("long1"), F.lit(azimuth),
                      F.lit(miles * METERS_PER_MILE))
    return (trials.select("trial_id", "lat1", "long1", far.alias("_far"))
            .select("trial_id", "lat1", "long1", F.col("_far.lat").alias("far_lat"),
                    F.col("_far.lon").alias("far_long")))


def ways_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ways with at least one node inside each requested box."""
    _, positions = _map(spark, data_dir)
    return RD.ways_in_boxes(positions, _boxes(spark, data_dir))


def ways_contained_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ways whose present nodes all lie inside each requested box."""
    _, positions = _map(spark, data_dir)
    return RD.ways_contained_in_boxes(positions, _boxes(spark, data_dir))


def box_road_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested box: size, number of touching ways, whether it has roads."""
    _, positions = _map(spark, data_dir)
    boxes = _boxes(spark, data_dir)
    return RD.box_road_counts(boxes, RD.ways_in_boxes(positions, boxes))


def _located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tables.read_traffic_events(spark, data_dir)
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .dropDuplicates(["event_id"]))


def event_nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located event's nearest referenced map node within a quarter mile."""
    _, positions = _map(spark, data_dir)
    return RD.nearest_road(_located_events(spark, data_dir), positions)


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and lane count of every major-road way."""
    ways, positions = _map(spark, data_dir)
    return RD.segment_features(ways, positions)


def _segment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    ways, positions = _map(spark, data_dir)
    segments = RD.segment_features(ways, positions)
    events = E.classify_events(tables.read_traffic_events(spark, data_dir)).where(F.col("event_type").isin(*EVENT_TYPES))
    event_ways = RD.roads_in_reach(events.withColumn("month", F.col("event_month")), positions,
                                   carry=("event_type", "month"), few_pairs=True)
    return RD.segment_monthly_event_counts(segments, event_ways)


def segment_monthly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per major-road segment, type and month (2012-2016), zeros included."""
    return _segment_training(spark, data_dir)


def _trial_segments(spark: SparkSession, data_dir: str, training: DataFrame) -> DataFrame:
    """(trial, segment features) for segments with a lane count in the trial's box."""
    _, positions = _map(spark, data_dir)
    trials = tables.read_trials(spark, data_dir)
    box_ways = RD.ways_in_boxes(positions, E.distinct_boxes(trials))
    seg = training.select("way_id", "length_miles", "lanes").dropDuplicates(["way_id"])
    return (trials.select("trial_id", *BOX_COLS, F.month("start_date").alias("month_of_year"))
            .join(box_ways, list(BOX_COLS))
            .join(seg, "way_id")
            .withColumn("event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES]))))


def _sum_per_trial(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    trials = tables.read_trials(spark, data_dir).select("trial_id")
    sums = scored.groupBy("trial_id").agg(*[
        F.sum(F.when(F.col("event_type") == t, F.col("prediction"))).alias(t) for t in EVENT_TYPES])
    return (trials.join(sums, "trial_id", "left")
            .select("trial_id", *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in EVENT_TYPES]))


def segment_models(spark: SparkSession, data_dir: str):
    training = materialize(_segment_training(spark, data_dir).filter(F.col("lanes").isNotNull()))
    terms = RD.quadratic_terms()
    return training, terms, RD.fit_per_type(training, terms)


def forecast_segment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, a degree-2 polynomial on segment features, summed over each
    request box's segments at the request's month of year."""
    training, terms, models = segment_models(spark, data_dir)
    scored = _trial_segments(spark, data_dir, training).withColumn(
        "prediction", RD.per_type_prediction(models, terms))
    return _sum_per_trial(spark, data_dir, scored)


def segment_forecast_backtest(spark: SparkSession, data_dir: str, holdout_start: str = "2016-01-01") -> DataFrame:
    """Error of the segment model on the last history year, by event type.

    The model learns from the months before. It is scored on the segments'
    monthly event counts, and on the box history with the sum over the segments
    that touch a box, as the per-box methods are.
    """
    training = materialize(_segment_training(spark, data_dir).filter(F.col("lanes").isNotNull()))
    terms = RD.quadratic_terms()
    start = F.lit(holdout_start).cast("date")
    models = RD.fit_per_type(training.filter(F.col("month") < start), terms)
    later = training.filter(F.col("month") >= start).withColumn("prediction", RD.per_type_prediction(models, terms))
    by_segment = later.groupBy("event_type").agg(
        F.count("*").alias("n_segment_months"),
        F.avg(F.abs(F.col("event_count") - F.col("prediction"))).alias("segment_mae"))

    _, scored = FC.backtest_split(tables.read_box_history(spark, data_dir), holdout_start)
    _, positions = _map(spark, data_dir)
    segments = training.select("way_id", "length_miles", "lanes").dropDuplicates(["way_id"])
    box_months = scored.select(*BOX_COLS, F.col("month").alias("month_of_year")).dropDuplicates()
    sums = (RD.ways_in_boxes(positions, E.distinct_boxes(scored)).join(segments, "way_id")
            .join(box_months, list(BOX_COLS))
            .groupBy(*BOX_COLS, "month_of_year")
            .agg(*(F.sum(linear_expression(w, terms)).alias(t) for t, w in models.items())))
    # A model's type names the column that holds its sum.
    predicted = F.coalesce(*(F.when(F.col("event_type") == t, F.col(t)) for t in models), F.lit(0.0))
    by_box = (scored.withColumnRenamed("month", "month_of_year")
              .join(sums, [*BOX_COLS, "month_of_year"], "left")
              .groupBy("event_type").agg(F.count("*").alias("n_scored"),
                                         F.avg(F.abs(F.col("event_count") - predicted)).alias("mae")))
    types = spark.createDataFrame([(t,) for t in EVENT_TYPES], "event_type string")
    none = F.lit(0).cast("long")
    return types.join(by_segment, "event_type", "left").join(by_box, "event_type", "left").select(
        "event_type", F.coalesce("n_segment_months", none).alias("n_segment_months"), "segment_mae",
        F.coalesce("n_scored", none).alias("n_scored"), "mae")


def forecast_segment_events_gp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per-box sums by a Gaussian process per type, with their standard deviations.

    The kernel's length scale, its height and the noise are those that make the
    training counts most likely. ``<type>_sd`` is that of the number of events
    to be counted in the box, so it covers the noise as well.
    """
    training = materialize(_segment_training(spark, data_dir).filter(F.col("lanes").isNotNull()))
    process = GP.fit_process(training, list(RD.SEGMENT_FEATURES), "event_count", "event_type",
                             RD.typical_segments(training))
    segments = _trial_segments(spark, data_dir, training).filter(F.col("event_type") == EVENT_TYPES[0])
    sums = GP.predict_sums(segments, process, "trial_id", EVENT_TYPES)
    columns = [*EVENT_TYPES, *(f"{t}_sd" for t in EVENT_TYPES)]
    return tables.read_trials(spark, data_dir).select("trial_id").join(sums, "trial_id", "left").select(
        "trial_id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in columns))


def run_ingest_map_extract(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the way-node table with node locations, and the nodes and ways tables."""
    ways, positions = _map(spark, input_dir)
    positions.write.mode("overwrite").parquet(f"{output_dir}/way_nodes")
    tables.read_map_nodes(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/nodes")
    ways.write.mode("overwrite").parquet(f"{output_dir}/ways")


def run_box_road_counts(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    box_road_counts(spark, input_dir).write.mode("overwrite").parquet(output_dir)


def run_forecast_segment_events(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Entry point: save one model per event type and one forecast row per request."""
    training, terms, models = segment_models(spark, input_dir)
    rows = [(t, [float(x) for x in w]) for t, w in models.items()]
    (spark.createDataFrame(rows, "event_type string, coefficients array<double>")
     .write.mode("overwrite").parquet(f"{output_dir}/models"))
    scored = _trial_segments(spark, input_dir, training).withColumn(
        "prediction", RD.per_type_prediction(models, terms))
    _sum_per_trial(spark, input_dir, scored).write.mode("overwrite").parquet(
        f"{output_dir}/forecasts")


# DuckDB statements over the views named after the input tables.
WAY_TAGS_SQL = """
SELECT way_id, tag_key, tag_value
FROM (UNPIVOT map_ways ON highway, lanes, name, maxspeed, oneway INTO NAME tag_key VALUE tag_value)
WHERE tag_value IS NOT NULL
"""

WAYS_IN_BOXES_SQL = """
WITH b AS (SELECT DISTINCT lat1, long1, lat2, long2 FROM trials),
p AS (SELECT w.way_id, n.latitude, n.longitude
      FROM (SELECT way_id, unnest(node_ids) AS node_id FROM map_ways) w
      JOIN map_nodes n USING (node_id))
SELECT DISTINCT b.lat1, b.long1, b.lat2, b.long2, p.way_id
FROM b JOIN p
  ON p.latitude BETWEEN least(b.lat1, b.lat2) AND greatest(b.lat1, b.lat2)
 AND p.longitude BETWEEN least(b.long1, b.long2) AND greatest(b.long1, b.long2)
"""

INGEST_MAP_EXTRACT_SQL = """
SELECT w.way_id, CAST(w.pos - 1 AS INT) AS seq, w.node_id, n.latitude, n.longitude,
       n.node_id IS NULL AS is_missing
FROM (SELECT way_id, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) AS pos
      FROM map_ways) w
LEFT JOIN map_nodes n USING (node_id)
"""
