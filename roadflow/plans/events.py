"""Traffic-event and per-box forecast jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import BOX_COLS, EVENT_TYPES
from roadflow.functions.boxes import box_key
from roadflow.operators import events as E
from roadflow.operators import forecast as FC
from roadflow.operators import hotspots
from roadflow.session import materialize, run_folder
from roadflow.sources import tables, textfiles

# Column order of the legacy forecast lines (the order the types were first
# produced in, with precipitation before roadwork).
FORECAST_LINE_ORDER = ["accidents", "precipitation", "roadwork", "device_status",
                       "obstruction", "traffic_condition"]


def ingest_traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated events with a normalized type and their month."""
    return E.valid_events(tables.read_traffic_events(spark, data_dir))


def event_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month and type, and how many fell inside the study area."""
    return E.event_monthly_totals(ingest_traffic_events(spark, data_dir))


def event_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where events of one type pile up over the years, with their size and location."""
    return hotspots.event_hot_spots(ingest_traffic_events(spark, data_dir))


def events_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located event matched to every requested box that contains it."""
    ev = (tables.read_traffic_events(spark, data_dir)
          .select("event_id", "event_type", "latitude", "longitude")
          .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
          .dropDuplicates(["event_id"]))
    boxes = E.distinct_boxes(tables.read_trials(spark, data_dir))
    return E.events_in_boxes(ev, boxes).select(*BOX_COLS, "event_id", "event_type")


def box_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts per requested box and type, zero months filled."""
    valid = ingest_traffic_events(spark, data_dir)
    boxes = E.distinct_boxes(tables.read_trials(spark, data_dir))
    return E.box_event_counts(valid, boxes)


def export_box_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The box history split into (date, count) series per box and type,
    written by type and read back."""
    series = FC.box_series(tables.read_box_history(spark, data_dir))
    path = run_folder(spark, "box-series")
    write_box_series(series.select("event_type", *BOX_COLS, "date", "event_count"), path)
    return spark.read.parquet(path).select("event_type", *BOX_COLS, "date", "event_count")


def write_box_series(series: DataFrame, path: str) -> None:
    """Stored partitioned by event type and ordered by box within each file.

    Ranges of boxes spread each type over many tasks. The order begins with the
    type, as the partitioned write wants it, so that the write keeps it.
    """
    (series.repartitionByRange("event_type", *BOX_COLS)
     .sortWithinPartitions("event_type", *BOX_COLS, "date")
     .write.mode("overwrite").partitionBy("event_type").parquet(path))


def _forecast_inputs(spark: SparkSession, data_dir: str):
    return tables.read_box_history(spark, data_dir), tables.read_trials(spark, data_dir)


def _one_method(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    history, trials = _forecast_inputs(spark, data_dir)
    series = FC.box_series(history)
    points = FC.request_points(trials)
    preds = FC.METHODS[method](series, points)
    return (points.select("trial_id", *FC.POINT_KEYS).join(preds, FC.POINT_KEYS)
            .select("trial_id", "event_type", "n_history", "prediction"))


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend on (year, month) per box and type, at each request's month."""
    return _one_method(spark, data_dir, "linear")


def forecast_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the three nearest history months per box and type."""
    return _one_method(spark, data_dir, "knn")


def forecast_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-vector regression on (year, month) per box and type."""
    return _one_method(spark, data_dir, "svr")


def forecast_box_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six forecasts per request, each type by its assigned method, 0.0 fallback."""
    history, trials = _forecast_inputs(spark, data_dir)
    return FC.forecast_requests(history, trials)


def missing_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested boxes without any history, with their text key."""
    history, trials = _forecast_inputs(spark, data_dir)
    known = history.select(*BOX_COLS).dropDuplicates()
    return (E.distinct_boxes(trials).join(known, list(BOX_COLS), "left_anti")
            .withColumn("box_key", box_key()))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of each type's assigned method on the last history year."""
    train, scored = FC.backtest_split(tables.read_box_history(spark, data_dir))
    methods: dict[str, list[str]] = {}
    for t, m in FC.METHOD_BY_TYPE.items():
        methods.setdefault(m, []).append(t)
    rows = FC.score_methods(train, scored, methods)
    return rows.groupBy("event_type", "method").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.abs(F.col("event_count") - F.col("prediction"))).alias("mae"))


def forecast_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three methods on every type over the last history year; best per type."""
    train, scored = FC.backtest_split(tables.read_box_history(spark, data_dir))
    methods = {m: list(EVENT_TYPES) for m in ("linear", "knn", "svr")}
    rows = FC.score_methods(train, scored, methods)
    summary = rows.groupBy("event_type", "method").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("fallback"), 1)).alias("n_fallback"),
        F.avg(F.abs(F.col("event_count") - F.col("prediction"))).alias("mae"))
    order = F.when(F.col("method") == "linear", 0).when(F.col("method") == "knn", 1).otherwise(2)
    best = summary.groupBy("event_type").agg(
        F.min(F.struct(F.col("mae"), order.alias("_o"), F.col("method"))).alias("_b"))
    return (summary.join(best, "event_type")
            .withColumn("best", F.col("method") == F.col("_b.method")).drop("_b"))


def own_model_backtest(spark: SparkSession, data_dir: str, model: FC.SeriesModel | None = None,
                       failures_path: str | None = None) -> DataFrame:
    """Hold-out error of an own forecast model per event type, beside the built-in methods.

    ``model`` has ``fit(x, y)`` and ``predict(x)`` on (year, month) rows; without one, the
    mean of each month over the years is tried. Points that it could not answer
    count as 0.0 and are written to ``failures_path`` with the reason.
    """
    train, scored = FC.backtest_split(tables.read_box_history(spark, data_dir))
    answers = materialize(FC.forecast_own(train, scored, model or FC.SeasonalMean()))
    (answers.where("error IS NOT NULL").select(*FC.POINT_KEYS, "n_history", "error")
     .write.parquet(failures_path or run_folder(spark, "own-model-failures")))
    methods = {m: list(EVENT_TYPES) for m in ("own", "linear", "knn", "svr")}
    rows = FC.score_methods(train, scored, methods, {"own": answers})
    error = F.abs(F.col("event_count") - F.col("prediction"))

    def of(method: str, value: Column) -> Column:
        return F.when(F.col("method") == method, value)

    return rows.groupBy("event_type").agg(
        F.count(of("own", F.lit(1))).alias("n_scored"),
        F.count(F.when(F.col("fallback"), of("own", F.lit(1)))).alias("n_failed"),
        *(F.avg(of(m, error)).alias(f"{m}_mae") for m in methods))


def trial_slice(spark: SparkSession, data_dir: str, offset: int = 10, n: int = 10) -> DataFrame:
    """Requests at positions offset+1 .. offset+n in trial order."""
    return tables.read_trials(spark, data_dir).orderBy("trial_id").offset(offset).limit(n)


def run_forecast_box_events(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Entry point: forecasts as TSV lines in request order, plus missing box keys."""
    history, trials = _forecast_inputs(spark, input_dir)
    forecasts = FC.forecast_requests(history, trials)
    forecasts.write.mode("overwrite").parquet(f"{output_dir}/forecasts")
    forecasts = spark.read.parquet(f"{output_dir}/forecasts")
    textfiles.write_forecast_lines(forecasts, f"{output_dir}/forecast_lines", FORECAST_LINE_ORDER)
    missing = missing_boxes(spark, input_dir)
    textfiles.write_key_lines(missing, "box_key", f"{output_dir}/missing_boxes")


def run_box_event_counts(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    box_event_counts(spark, input_dir).write.mode("overwrite").parquet(output_dir)


def run_ingest_traffic_events(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the typed events table and the quarantined events with their reason."""
    raw = tables.read_traffic_events(spark, input_dir)
    E.quarantined_events(raw).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    tables.partitioned(E.valid_events(raw), "event_month").parquet(f"{output_dir}/events")


def run_export_box_series(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    series = FC.box_series(tables.read_box_history(spark, input_dir))
    write_box_series(series.select("event_type", *BOX_COLS, "date", "event_count"), output_dir)


# DuckDB statements over the views named after the input tables.
EVENT_MONTHLY_TOTALS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, lower(trim(event_type, E' \\t\\n\\r')) AS event_type,
         created_tstamp, latitude, longitude
  FROM traffic_events
), valid AS (
  SELECT * FROM ev
  WHERE event_type IN ('accidents','roadwork','precipitation','device_status','obstruction',
                       'traffic_condition')
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
)
SELECT CAST(date_trunc('month', created_tstamp) AS DATE) AS event_month, event_type,
       count(*) AS n_events,
       count(*) FILTER (WHERE latitude BETWEEN 38.79226 AND 39.42083
                          AND longitude BETWEEN -77.57 AND -76.411881) AS n_in_area
FROM valid GROUP BY 1, 2
"""

TRIAL_SLICE_SQL = """
SELECT * FROM trials ORDER BY trial_id LIMIT 10 OFFSET 10
"""

EVENTS_IN_BOXES_SQL = """
WITH b AS (SELECT DISTINCT lat1, long1, lat2, long2 FROM trials),
e AS (SELECT DISTINCT event_id, event_type, latitude, longitude FROM traffic_events
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT b.lat1, b.long1, b.lat2, b.long2, e.event_id, e.event_type
FROM b JOIN e
  ON e.latitude BETWEEN least(b.lat1, b.lat2) AND greatest(b.lat1, b.lat2)
 AND e.longitude BETWEEN least(b.long1, b.long2) AND greatest(b.long1, b.long2)
"""

EXPORT_BOX_SERIES_SQL = """
SELECT event_type, lat1, long1, lat2, long2, date, event_count
FROM (UNPIVOT box_history ON accidents, roadwork, precipitation, device_status, obstruction,
      traffic_condition INTO NAME event_type VALUE event_count)
WHERE event_count IS NOT NULL
"""

FORECAST_KNN_SQL = """
WITH s AS (
  SELECT lat1, long1, lat2, long2, event_type, year(date) AS y, month(date) AS m, event_count
  FROM (UNPIVOT box_history ON accidents, roadwork, precipitation, device_status, obstruction,
        traffic_condition INTO NAME event_type VALUE event_count)
  WHERE event_count IS NOT NULL
), sz AS (
  SELECT lat1, long1, lat2, long2, event_type, count(*) AS n FROM s GROUP BY ALL
), t AS (
  SELECT trial_id, lat1, long1, lat2, long2, year(start_date) AS ty, month(start_date) AS tm, ty2.event_type
  FROM trials, (SELECT unnest(['accidents','roadwork','precipitation','device_status',
                               'obstruction','traffic_condition']) AS event_type) ty2
), ranked AS (
  SELECT t.trial_id, t.event_type, sz.n, s.event_count,
         row_number() OVER (PARTITION BY t.trial_id, t.event_type
                            ORDER BY (s.y - t.ty) * (s.y - t.ty) + (s.m - t.tm) * (s.m - t.tm),
                                     s.y DESC, s.m DESC, s.event_count DESC) AS rk
  FROM t JOIN s USING (lat1, long1, lat2, long2, event_type)
         JOIN sz USING (lat1, long1, lat2, long2, event_type)
  WHERE sz.n >= 3
)
SELECT trial_id, event_type, n AS n_history, avg(event_count) AS prediction
FROM ranked WHERE rk <= 3 GROUP BY trial_id, event_type, n
"""

INGEST_TRAFFIC_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, lower(trim(event_type, E' \\t\\n\\r')) AS event_type, created_tstamp,
         CAST(date_trunc('month', created_tstamp) AS DATE) AS event_month, latitude, longitude,
         severity, received_at
  FROM traffic_events
)
SELECT * FROM ev
WHERE event_type IN ('accidents','roadwork','precipitation','device_status','obstruction',
                     'traffic_condition')
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
"""

BOX_EVENT_COUNTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, lower(trim(event_type, E' \\t\\n\\r')) AS event_type,
         CAST(date_trunc('month', created_tstamp) AS DATE) AS month, latitude, longitude
  FROM traffic_events
), valid AS (
  SELECT * FROM ev
  WHERE event_type IN ('accidents','roadwork','precipitation','device_status','obstruction',
                       'traffic_condition')
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), b AS (SELECT DISTINCT lat1, long1, lat2, long2 FROM trials),
hits AS (
  SELECT b.lat1, b.long1, b.lat2, b.long2, v.month, v.event_type, count(*) AS n
  FROM b JOIN valid v
    ON v.latitude BETWEEN least(b.lat1, b.lat2) AND greatest(b.lat1, b.lat2)
   AND v.longitude BETWEEN least(b.long1, b.long2) AND greatest(b.long1, b.long2)
  GROUP BY ALL
), months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM valid) r,
       generate_series(r.lo, r.hi, INTERVAL 1 MONTH) g(m)
), types AS (
  SELECT unnest(['accidents','roadwork','precipitation','device_status','obstruction',
                 'traffic_condition']) AS event_type
), active AS (SELECT DISTINCT lat1, long1, lat2, long2 FROM hits)
SELECT a.lat1, a.long1, a.lat2, a.long2, m.month, t.event_type, coalesce(h.n, 0) AS event_count
FROM active a CROSS JOIN months m CROSS JOIN types t
LEFT JOIN hits h ON h.lat1 = a.lat1 AND h.long1 = a.long1 AND h.lat2 = a.lat2
  AND h.long2 = a.long2 AND h.month = m.month AND h.event_type = t.event_type
"""
