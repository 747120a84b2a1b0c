"""Detector-cleaning jobs: ingest, zone check, neighbor recheck, flow model.

Each public function taking ``(spark, data_dir)`` reads the input tables from
``data_dir`` and returns one result DataFrame; the ``run_*`` functions are the
batch entry points that write their outputs to a folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import impute, quality
from roadflow.operators import zones as Z
from roadflow.session import materialize, run_folder, spread_out
from roadflow.sources import tables, textfiles

LABELS = list(quality.LABEL_COLUMNS)

# The as-of time of the flow model's optional time feature.
FLOW_MODEL_AS_OF = dt.datetime(2016, 1, 1)


def _inputs(spark: SparkSession, data_dir: str):
    return tables.read_readings(spark, data_dir), tables.read_lanes(spark, data_dir)


def zone_checked(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Zone-checked readings with helper columns (lane_number, wall clock)."""
    readings, lanes = _inputs(spark, data_dir)
    return quality.labeled_zone_readings(readings, lanes, **kw)


def zone_checked_once(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The zone-checked readings materialized for jobs that read them twice."""
    return materialize(zone_checked(spark, data_dir, **kw))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    lanes = tables.read_lanes(spark, data_dir)
    return Z.zone_neighbor_edges(Z.zone_table(lanes))


# ----------------------------------------------------------------- queries


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: one row per usable reading_id with its zone and wall clock."""
    readings, lanes = _inputs(spark, data_dir)
    return quality.ingest_readings(readings, lanes)


def clean_zone_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading labeled valid, negative flow or zone outlier (one deviation)."""
    return zone_checked(spark, data_dir).select(*LABELS)


def zone_outliers_sum_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone check with the sum of squared deviations as the spread."""
    return zone_checked(spark, data_dir, spread="sum_squares").select(*LABELS)


def clean_zone_readings_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone check over five-minute buckets of the wall clock."""
    labeled = zone_checked(spark, data_dir, bucket_minutes=5)
    return labeled.select("reading_id", "lane_id", "zone_id", "reading_date", "bucket", "flow",
                          "is_valid", "reason")


def zone_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, squared deviations and deviation of flows per zone-minute."""
    return quality.zone_minute_stats(zone_checked(spark, data_dir))


def negative_measure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """All negative-measure reasons of every usable reading."""
    readings, lanes = _inputs(spark, data_dir)
    usable = quality.usable_readings(quality.parse_readings(readings, lanes))
    return quality.negative_measure_reasons(usable)


def clean_neighbor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone check, then the neighbor recheck with the truncated pool mean."""
    labeled = zone_checked_once(spark, data_dir)
    return quality.flag_neighbor_outliers(labeled, _edges(spark, data_dir)).select(*LABELS)


def neighbor_outliers_after_negative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbor recheck fed by the negative-flow rule alone."""
    readings, lanes = _inputs(spark, data_dir)
    parsed = quality.parse_readings(readings, lanes).filter(
        F.col("problem").isNull() & F.col("flow").isNotNull())
    parsed = spread_out(parsed.select(*quality.CHECK_COLUMNS), readings.count(), *quality.ZONE_MINUTE)
    labeled = materialize(quality.flag_negative_flow(quality.dedupe_within_groups(parsed, quality.ZONE_MINUTE)))
    return quality.flag_neighbor_outliers(labeled, _edges(spark, data_dir)).select(*LABELS)


def neighbor_outliers_exact_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbor recheck centered on the exact pool mean."""
    labeled = zone_checked_once(spark, data_dir)
    return quality.flag_neighbor_outliers(
        labeled, _edges(spark, data_dir), center="exact").select(*LABELS)


def neighborhood_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, sum, truncated mean and deviation of each zone-minute pool."""
    return quality.neighborhood_flow_stats(zone_checked_once(spark, data_dir), _edges(spark, data_dir))


def export_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone-checked readings as legacy text lines and read them back."""
    readings, lanes = _inputs(spark, data_dir)
    path = run_folder(spark, "labeled-lines")
    textfiles.write_labeled_lines(_legacy_frame(readings, lanes), path)
    return textfiles.read_labeled_lines(spark, path)


def _legacy_frame(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """Zone-checked readings with their raw measurement text and the lane inventory."""
    labeled = quality.labeled_zone_readings(readings, lanes, carry=("measurement_start", "speed", "occupancy", "quality"))
    return labeled.join(lanes.drop("zone_id", "lane_number"), "lane_id", "left")


def train_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global flow model fitted on readings valid after the zone check."""
    _, lanes = _inputs(spark, data_dir)
    model = impute.fit_flow_model(spark, zone_checked_once(spark, data_dir), lanes)
    return model.select("max_flow", "w_longitude", "w_latitude", "train_mse", "n_train")


def train_flow_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow model with the wall-clock time feature relative to 2016-01-01."""
    _, lanes = _inputs(spark, data_dir)
    model = impute.fit_flow_model(spark, zone_checked_once(spark, data_dir), lanes,
                                  as_of=FLOW_MODEL_AS_OF)
    return model.select("max_flow", "w_time", "w_longitude", "w_latitude", "train_mse", "n_train")


def impute_rejected_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacement flows for the readings the zone check rejected."""
    _, lanes = _inputs(spark, data_dir)
    labeled = zone_checked_once(spark, data_dir)
    model = impute.fit_flow_model(spark, labeled, lanes)
    rejected = labeled.filter(~F.col("is_valid")).select(
        "reading_id", "lane_id", "zone_id", "flow", "reason")
    return impute.predict_flow(rejected, model, lanes)


def cleaned_and_imputed(spark: SparkSession, labeled: DataFrame, lanes: DataFrame) -> DataFrame:
    """Fit on the rechecked valid rows and fill every rejected flow."""
    model = impute.fit_flow_model(spark, labeled, lanes)
    scored = impute.predict_flow(labeled.select(*LABELS), model, lanes)
    predicted = F.when(~F.col("is_valid"), F.col("predicted_flow"))
    return (scored.withColumn("predicted_flow", predicted)
            .withColumn("flow_used", F.when(F.col("is_valid"), F.col("flow").cast("double"))
                        .otherwise(F.col("predicted_flow")))
            .select(*LABELS, "predicted_flow", "flow_used"))


def clean_and_impute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone check, neighbor recheck, model fit on survivors, replacement flows."""
    _, lanes = _inputs(spark, data_dir)
    labeled = materialize(quality.flag_neighbor_outliers(zone_checked_once(spark, data_dir),
                                                         _edges(spark, data_dir)))
    return cleaned_and_imputed(spark, labeled, lanes)


# ------------------------------------------------------------ entry points


def run_clean_zone_readings(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Label readings by the zone check; write labels and quarantined rows."""
    readings, lanes = _inputs(spark, input_dir)
    parsed = quality.parse_readings(readings, lanes)
    bad = parsed.filter(F.col("problem").isNotNull() | F.col("flow").isNull()).withColumn(
        "problem", F.coalesce(F.col("problem"), F.lit("null_flow")))
    bad.select(*readings.columns, "problem").write.mode("overwrite").parquet(
        f"{output_dir}/quarantine")
    labeled = quality.labeled_zone_readings(readings, lanes)
    tables.partitioned(labeled.select(*LABELS, "lane_number", "local_epoch_seconds"), "reading_date").parquet(
        f"{output_dir}/labeled")


def run_clean_neighbor_readings(spark: SparkSession, labeled_dir: str, neighbor_file: str,
                                output_dir: str) -> None:
    """Recheck a labeled table against a neighbor file; write the new labels."""
    labeled = spark.read.parquet(labeled_dir)
    edges = textfiles.read_neighbor_file(spark, neighbor_file)
    rechecked = quality.flag_neighbor_outliers(labeled, edges).select(*labeled.columns)
    tables.partitioned(rechecked, "reading_date").parquet(output_dir)


def run_train_flow_model(spark: SparkSession, labeled_dir: str, lanes_dir: str,
                         model_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fit on a labeled table and save the model (weights, scale and as-of
    time together); returns the one-row model."""
    labeled = spark.read.parquet(labeled_dir)
    lanes = tables.read_lanes(spark, lanes_dir)
    model = impute.fit_flow_model(spark, labeled, lanes, as_of=as_of)
    impute.save_flow_model(model, model_dir)
    return model


def run_impute_rejected_flows(spark: SparkSession, labeled_dir: str, lanes_dir: str,
                              model_dir: str, output_dir: str) -> None:
    """Score the rejected rows of a labeled table with a saved model."""
    labeled = spark.read.parquet(labeled_dir)
    lanes = tables.read_lanes(spark, lanes_dir)
    model = impute.load_flow_model(spark, model_dir)
    rejected = labeled.filter(~F.col("is_valid")).select(
        "reading_id", "lane_id", "zone_id", "flow", "reason",
        *(c for c in labeled.columns if c == "local_epoch_seconds"))
    impute.predict_flow(rejected, model, lanes).drop("local_epoch_seconds").write.mode("overwrite").parquet(output_dir)


def run_clean_and_impute(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """The whole cleaning chain with every intermediate table written."""
    readings, lanes = _inputs(spark, input_dir)
    zone_labeled = quality.labeled_zone_readings(readings, lanes)
    tables.partitioned(zone_labeled, "reading_date").parquet(f"{output_dir}/zone_labeled")
    zone_labeled = spark.read.parquet(f"{output_dir}/zone_labeled")
    edges = Z.zone_neighbor_edges(Z.zone_table(lanes))
    rechecked = quality.flag_neighbor_outliers(zone_labeled, edges)
    tables.partitioned(rechecked, "reading_date").parquet(f"{output_dir}/neighbor_labeled")
    rechecked = spark.read.parquet(f"{output_dir}/neighbor_labeled")
    model = impute.fit_flow_model(spark, rechecked, lanes)
    impute.save_flow_model(model, f"{output_dir}/flow_model")
    cleaned = cleaned_and_imputed(spark, rechecked, lanes)
    tables.partitioned(cleaned, "reading_date").parquet(f"{output_dir}/cleaned")


# DuckDB statement of the zone check over the views ``readings`` and
# ``lanes``, used by the tests as an independent oracle.
CLEAN_ZONE_READINGS_SQL = r"""
WITH dedup AS (SELECT DISTINCT * FROM readings),
parsed AS (
  SELECT d.reading_id, d.lane_id, d.flow, l.zone_id,
         try_strptime(substr(d.measurement_start, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts
  FROM dedup d JOIN lanes l ON d.lane_id = l.lane_id
  WHERE regexp_full_match(d.measurement_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}')
    AND CAST(substr(d.measurement_start, 18, 2) AS INT) <= 59
),
usable AS (
  SELECT reading_id, lane_id, zone_id, CAST(ts AS DATE) AS reading_date,
         CAST(hour(ts) * 60 + minute(ts) AS INT) AS minute_of_day, flow
  FROM parsed WHERE ts IS NOT NULL AND flow IS NOT NULL
),
stats AS (
  SELECT zone_id, reading_date, minute_of_day,
         CAST(count(*) FILTER (WHERE flow >= 0) AS HUGEINT) AS n,
         CAST(coalesce(sum(flow) FILTER (WHERE flow >= 0), 0) AS HUGEINT) AS s,
         CAST(coalesce(sum(CAST(flow AS BIGINT) * flow) FILTER (WHERE flow >= 0), 0) AS HUGEINT) AS q
  FROM usable GROUP BY zone_id, reading_date, minute_of_day
)
SELECT u.reading_id, u.lane_id, u.zone_id, u.reading_date, u.minute_of_day, u.flow,
       CASE WHEN u.flow < 0 THEN false
            WHEN (n * u.flow - s) * (n * u.flow - s) > n * q - s * s THEN false
            ELSE true END AS is_valid,
       CASE WHEN u.flow < 0 THEN 'negative_flow'
            WHEN (n * u.flow - s) * (n * u.flow - s) > n * q - s * s THEN 'zone_outlier'
       END AS reason
FROM usable u JOIN stats USING (zone_id, reading_date, minute_of_day)
"""

# DuckDB statement of the usable readings over the views ``readings`` and ``lanes``.
INGEST_READINGS_SQL = r"""
WITH dedup AS (SELECT DISTINCT * FROM readings),
parsed AS (
  SELECT d.*, l.zone_id,
         try_strptime(substr(d.measurement_start, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts
  FROM dedup d JOIN lanes l ON d.lane_id = l.lane_id
  WHERE regexp_full_match(d.measurement_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}')
    AND CAST(substr(d.measurement_start, 18, 2) AS INT) <= 59
)
SELECT reading_id, lane_id, zone_id, ts AS measured_local,
       CAST(substr(measurement_start, 20, 3) AS INT) AS utc_offset_hours,
       CAST(ts AS DATE) AS reading_date, CAST(hour(ts) * 60 + minute(ts) AS INT) AS minute_of_day,
       speed, flow, occupancy, quality, received_at
FROM parsed WHERE ts IS NOT NULL
"""

# Zone-minute statistics over the view ``labeled`` (the zone check's rows).
ZONE_MINUTE_STATS_SQL = """
SELECT zone_id, reading_date, minute_of_day, count(*) AS n_readings,
       count(*) FILTER (WHERE flow >= 0) AS n_flows,
       avg(flow) FILTER (WHERE flow >= 0) AS mean_flow,
       var_pop(flow) FILTER (WHERE flow >= 0) * count(*) FILTER (WHERE flow >= 0) AS sum_sq_dev,
       stddev_pop(flow) FILTER (WHERE flow >= 0) AS stddev_flow
FROM labeled GROUP BY zone_id, reading_date, minute_of_day
"""


def run_ingest_readings(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the typed readings table and the quarantined rows with their reason."""
    readings, lanes = _inputs(spark, input_dir)
    parsed = quality.parse_readings(readings, lanes)
    (quality.quarantined_readings(parsed).select(*readings.columns, "problem")
     .write.mode("overwrite").parquet(f"{output_dir}/quarantine"))
    tables.partitioned(quality.usable_readings(parsed).select(*quality.INGEST_COLUMNS), "reading_date").parquet(
        f"{output_dir}/readings")
