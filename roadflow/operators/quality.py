"""Validation of lane-detector readings.

Two checks label every reading. The zone check compares each flow with the
flows of the other lanes of its zone in the same minute; the neighbor recheck
compares the readings that survived with a pool of flows that adds lane-1
flows received from nearby zones. Rows are never dropped: each reading gets
``is_valid`` and a ``reason``.

Threshold decisions are made on exact integers built from a group's count
``n``, sum ``S`` and sum of squares ``Q`` (flows are integers), so a flow
lying exactly on the threshold is never decided by floating-point rounding.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.wallclock import with_wall_clock
from roadflow.session import spread_out

ZONE_MINUTE = ("zone_id", "reading_date", "minute_of_day")

INGEST_COLUMNS = (
    "reading_id", "lane_id", "zone_id", "measured_local", "utc_offset_hours",
    "reading_date", "minute_of_day", "speed", "flow", "occupancy", "quality", "received_at",
)

# Columns the checks carry through their shuffles: narrow and fixed-width.
CHECK_COLUMNS = (
    "reading_id", "lane_id", "zone_id", "lane_number", "reading_date", "minute_of_day",
    "flow", "local_epoch_seconds",
)

LABEL_COLUMNS = (
    "reading_id", "lane_id", "zone_id", "reading_date", "minute_of_day", "flow",
    "is_valid", "reason",
)


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _square(c: Column) -> Column:
    return c * c


def _flow_square(flow: Column) -> Column:
    """A flow's square; as a decimal, since the sum of a few very large ones doesn't fit a long."""
    return (flow.cast("long") * flow.cast("long")).cast("decimal(19,0)")


def _scaled_greater(lhs: Column, rhs: Column, k: float) -> Column:
    """``lhs > k**2 * rhs`` on exact decimals, with k taken as a fraction."""
    k2 = Fraction(k).limit_denominator(10**6) ** 2
    return lhs * F.lit(k2.denominator).cast("decimal(38,0)") > rhs * F.lit(
        k2.numerator).cast("decimal(38,0)")


# ---------------------------------------------------------------- ingest


def parse_readings(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """Parse wall-clock times, attach each lane's zone and mark unusable rows.

    Adds ``problem``: 'bad_time' for a time that is not a real
    'YYYY-MM-DD HH:MM:SS+HH' wall clock, 'unknown_lane' for a lane missing
    from the inventory, null for usable rows. The inventory is a dimension
    table; Catalyst broadcasts it when its size statistics allow.
    """
    lane_dim = lanes.select("lane_id", "zone_id", "lane_number")
    parsed = with_wall_clock(readings).join(lane_dim, "lane_id", "left")
    problem = (F.when(F.col("measured_local").isNull(), F.lit("bad_time"))
               .when(F.col("zone_id").isNull(), F.lit("unknown_lane")))
    return parsed.withColumn("problem", problem)


def usable_readings(parsed: DataFrame) -> DataFrame:
    """One row per usable reading_id; re-sent copies are identical and kept once."""
    return parsed.filter(F.col("problem").isNull()).dropDuplicates(["reading_id"])


def quarantined_readings(parsed: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the reason in ``problem``."""
    return parsed.filter(F.col("problem").isNotNull())


def ingest_readings(readings: DataFrame, lanes: DataFrame) -> DataFrame:
    """Typed, de-duplicated readings with their zone and wall-clock fields."""
    return usable_readings(parse_readings(readings, lanes)).select(*INGEST_COLUMNS)


# ------------------------------------------------------------ zone check


def dedupe_within_groups(parsed_usable: DataFrame, group_cols) -> DataFrame:
    """Bring the check's groups together and drop re-sent copies there.

    Copies are identical rows, so they share the group and stand next to each
    other once it is in order of ``reading_id``. A window over the group then
    needs neither a further shuffle nor a further sort, and a task keeps its
    rows in memory once instead of in hash tables as well.
    """
    in_order = Window.partitionBy(*group_cols).orderBy("reading_id")
    this = F.struct("reading_id")
    return (parsed_usable.withColumn("_before", F.lag(this).over(in_order))
            .where(~this.eqNullSafe(F.col("_before"))).drop("_before"))


def flag_zone_outliers(readings: DataFrame, k: float = 1.0, spread: str = "stddev",
                       group_cols=ZONE_MINUTE) -> DataFrame:
    """Label readings against their zone and minute.

    A negative flow is 'negative_flow'. Otherwise, with n, S and Q the count,
    sum and sum of squares of the group's non-negative flows:

    * ``spread='stddev'``: 'zone_outlier' when ``|x - S/n| > k * sd`` with the
      population deviation, i.e. ``(n*x - S)^2 > k^2 * (n*Q - S^2)``;
    * ``spread='sum_squares'``: 'zone_outlier' when ``|x - S/n|`` exceeds the
      sum of squared deviations, i.e. ``|n*x - S| > n*Q - S^2``.

    A flow on the threshold stays valid. Every input row comes out once.
    """
    w = Window.partitionBy(*group_cols)
    flow = F.col("flow")
    nonneg = flow >= 0
    n = F.count(F.when(nonneg, 1)).over(w)
    s = F.sum(F.when(nonneg, flow.cast("long"))).over(w)
    q = F.sum(F.when(nonneg, _flow_square(flow))).over(w)
    # One select, so the three aggregates share a single Window operator.
    out = readings.select("*", n.alias("_n"), s.alias("_s"), q.alias("_q"))
    en, ex, es, eq = _exact(F.col("_n")), _exact(flow), _exact(F.col("_s")), _exact(F.col("_q"))
    if spread == "stddev":
        outlier = _scaled_greater(_square(en * ex - es), en * eq - _square(es), k)
    elif spread == "sum_squares":
        outlier = F.abs(en * ex - es) > en * eq - _square(es)
    else:
        raise ValueError(f"unknown spread {spread!r}")
    reason = (F.when(flow < 0, F.lit("negative_flow"))
              .when(outlier, F.lit("zone_outlier")))
    return (out.withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .drop("_n", "_s", "_q"))


def flag_negative_flow(readings: DataFrame) -> DataFrame:
    """The negative-flow rule alone: every non-negative flow starts valid."""
    reason = F.when(F.col("flow") < 0, F.lit("negative_flow"))
    return readings.withColumn("reason", reason).withColumn("is_valid", reason.isNull())


def labeled_zone_readings(readings: DataFrame, lanes: DataFrame, k: float = 1.0,
                          spread: str = "stddev", bucket_minutes: int = 1,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """From raw readings to zone-checked labels, one row per usable reading_id.

    ``bucket_minutes`` widens the comparison group from one minute to a
    bucket of that many minutes (column ``bucket``); the label columns keep
    ``lane_number`` for the neighbor recheck. ``carry`` names further columns of
    the parsed readings to keep. ``readings`` are counted first, so that large
    tables spread over more tasks.
    """
    parsed = parse_readings(readings, lanes).filter(
        F.col("problem").isNull() & F.col("flow").isNotNull()).select(*CHECK_COLUMNS, *carry)
    if bucket_minutes == 1:
        groups = ZONE_MINUTE
    else:
        parsed = parsed.withColumn(
            "bucket", F.floor(F.col("minute_of_day") / F.lit(bucket_minutes)).cast("int"))
        groups = ("zone_id", "reading_date", "bucket")
    deduped = dedupe_within_groups(spread_out(parsed, readings.count(), *groups), groups)
    return flag_zone_outliers(deduped, k=k, spread=spread, group_cols=groups)


def zone_minute_stats(labeled: DataFrame) -> DataFrame:
    """Count, mean, sum of squared deviations and population deviation of the
    non-negative flows of each zone and minute."""
    flow = F.col("flow")
    nonneg = flow >= 0
    agg = labeled.groupBy(*ZONE_MINUTE).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(nonneg, 1)).alias("n_flows"),
        F.sum(F.when(nonneg, flow.cast("long"))).alias("_s"),
        F.sum(F.when(nonneg, _flow_square(flow))).alias("_q"),
    )
    n, s, q = F.col("n_flows"), F.col("_s"), F.col("_q")
    numerator = _exact(n) * _exact(q) - _square(_exact(s))  # n * sum_sq_dev, exact
    has = n > 0
    sum_sq_dev = F.when(has, numerator.cast("double") / n.cast("double"))
    return agg.select(
        *ZONE_MINUTE, "n_readings", "n_flows",
        F.when(has, s.cast("double") / n.cast("double")).alias("mean_flow"),
        sum_sq_dev.alias("sum_sq_dev"),
        F.when(has, F.sqrt(numerator.cast("double") / (n.cast("double") * n.cast("double"))))
        .alias("stddev_flow"),
    )


def negative_measure_reasons(usable: DataFrame) -> DataFrame:
    """Every reason a reading's measures are negative, in a fixed order."""
    reasons = F.array_compact(F.array(
        F.when(F.col("speed") < 0, F.lit("negative_speed")),
        F.when(F.col("flow") < 0, F.lit("negative_flow")),
        F.when(F.col("occupancy") < 0, F.lit("negative_occupancy")),
    ))
    return usable.select(
        "reading_id", "speed", "flow", "occupancy",
        reasons.alias("reasons"),
    ).withColumn("is_valid", F.size("reasons") == 0)


# ------------------------------------------------------ neighbor recheck


def neighbor_pool_stats(labeled: DataFrame, edges: DataFrame, donor_lane: int = 1) -> DataFrame:
    """Count, sum and sum of squares of each zone-minute flow pool.

    A zone's pool holds its own valid flows plus, for every edge y -> z, the
    valid flows of y's lane ``donor_lane`` in the same minute; repeats count.
    Flows are summed per zone and minute first and travel with the list of
    their receivers. They fan out only where all zones of a minute are together,
    so neither readings nor fanned-out sums are shuffled.
    """
    flow = F.col("flow").cast("long")
    donor = F.col("lane_number") == donor_lane
    n_rows = labeled.count()
    valid = labeled.filter(F.col("is_valid")).select(*ZONE_MINUTE, "lane_number", "flow")
    per_zone = (spread_out(valid, n_rows, *ZONE_MINUTE)
                .groupBy(*ZONE_MINUTE).agg(
                    F.count(F.lit(1)).alias("own_n"),
                    F.sum(flow).alias("own_s"),
                    F.sum(_flow_square(flow)).alias("own_q"),
                    F.count(F.when(donor, 1)).alias("d_n"),
                    F.sum(F.when(donor, flow)).alias("d_s"),
                    F.sum(F.when(donor, _flow_square(flow))).alias("d_q"),
                ))
    receivers = edges.groupBy("zone_id").agg(
        F.collect_list(F.struct(F.col("neighbor_id").alias("zone_id"), F.lit(False).alias("own"))).alias("_to"))
    minute = ZONE_MINUTE[1:]
    sent = spread_out(per_zone.join(receivers, "zone_id", "left"), n_rows, *minute)
    itself = F.array(F.struct("zone_id", F.lit(True).alias("own")))
    to = F.when((F.col("d_n") > 0) & F.col("_to").isNotNull(), F.concat(itself, "_to")).otherwise(itself)
    stats = sent.select(*minute, "own_n", "own_s", "own_q", "d_n", "d_s", "d_q", F.inline(to))
    own, z = F.col("own"), F.lit(0).cast("long")
    return stats.groupBy(*ZONE_MINUTE).agg(
        F.coalesce(F.sum(F.when(own, F.col("own_n"))), z).alias("own_count"),
        F.coalesce(F.sum(F.when(~own, F.col("d_n"))), z).alias("received_count"),
        F.sum(F.when(own, F.col("own_n")).otherwise(F.col("d_n"))).alias("pool_size"),
        F.coalesce(F.sum(F.when(own, F.col("own_s")).otherwise(F.col("d_s"))), z).alias("pool_sum"),
        F.coalesce(F.sum(F.when(own, F.col("own_q")).otherwise(F.col("d_q"))), z).alias("pool_sq"),
    )


def _truncated_deviation_sum(n: Column, s: Column, q: Column, m: Column) -> Column:
    """Exact sum of (x - m)^2 over a pool from its n, S and Q."""
    en, es, eq, em = _exact(n), _exact(s), _exact(q), _exact(m)
    return eq - F.lit(2).cast("decimal(38,0)") * em * es + en * em * em


def neighborhood_flow_stats(labeled: DataFrame, edges: DataFrame) -> DataFrame:
    """Pool size, sum, truncated mean and deviation around it per zone-minute."""
    pool = neighbor_pool_stats(labeled, edges)
    n, s, q = F.col("pool_size"), F.col("pool_sum"), F.col("pool_sq")
    m = F.expr("pool_sum div pool_size")
    dev = _truncated_deviation_sum(n, s, q, F.col("truncated_mean"))
    return (pool.filter(n > 0)
            .withColumn("truncated_mean", m)
            .withColumn("stddev", F.sqrt(dev.cast("double") / n.cast("double")))
            .select(*ZONE_MINUTE, "own_count", "received_count", "pool_size", "pool_sum",
                    "truncated_mean", "stddev"))


def flag_neighbor_outliers(labeled: DataFrame, edges: DataFrame, k: float = 3.0,
                           center: str = "truncated") -> DataFrame:
    """Recheck the readings still valid against their zone-minute pool.

    With the pool's n, S and Q, ``center='truncated'`` uses m = floor(S / n)
    and rejects when ``n * (x - m)^2 > k^2 * sum((x_i - m)^2)``;
    ``center='exact'`` uses m = S / n and rejects when
    ``(n*x - S)^2 > k^2 * (n*Q - S^2)``. Rejected readings keep their label
    and never enter a pool, so no reading becomes valid.
    """
    pool = neighbor_pool_stats(labeled, edges).select(
        *ZONE_MINUTE, F.col("pool_size").alias("_n"), F.col("pool_sum").alias("_s"),
        F.col("pool_sq").alias("_q"))
    joined = spread_out(labeled, labeled.count(), *ZONE_MINUTE).join(pool, list(ZONE_MINUTE), "left")
    n, s, q, x = F.col("_n"), F.col("_s"), F.col("_q"), F.col("flow")
    if center == "truncated":
        m = F.expr("_s div _n")
        lhs = _exact(n) * _square(_exact(x) - _exact(m))
        rhs = _truncated_deviation_sum(n, s, q, m)
    elif center == "exact":
        lhs = _square(_exact(n) * _exact(x) - _exact(s))
        rhs = _exact(n) * _exact(q) - _square(_exact(s))
    else:
        raise ValueError(f"unknown center {center!r}")
    reject = F.col("is_valid") & F.coalesce(_scaled_greater(lhs, rhs, k), F.lit(False))
    return (joined
            .withColumn("reason", F.when(reject, F.lit("neighbor_outlier")).otherwise(F.col("reason")))
            .withColumn("is_valid", F.col("is_valid") & ~reject)
            .drop("_n", "_s", "_q"))
