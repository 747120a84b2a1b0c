"""Box monthly event counts kept current from a stream of event files.

Events are read with a declared schema. Each micro-batch leaves out events that
an earlier one counted (re-sent copies are identical rows, so only the months
that arrive are looked up) and is written as additive count deltas per (box,
month, type) plus its quarantined rows and month range, in a folder named after
the batch id.
A replayed batch overwrites its own folder, so a restart after a stop neither
loses nor repeats counts. Late events simply add to the months they belong to.
The current table is the sum of all deltas, zero-filled like the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow import BOX_COLS
from roadflow.operators import events as E
from roadflow.sources.schemas import TRAFFIC_EVENTS
from roadflow.streaming.batches import not_written_before, write_rows

COUNTED = T.StructType([T.StructField("event_id", TRAFFIC_EVENTS["event_id"].dataType),
                        T.StructField("event_month", T.DateType())])


def start_box_count_stream(spark: SparkSession, source_dir: str, boxes: DataFrame,
                           output_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming job; returns the running ``StreamingQuery``."""
    raw = (spark.readStream.schema(TRAFFIC_EVENTS).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    box_table = boxes.select(*BOX_COLS).dropDuplicates()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = E.classify_events(batch.filter(F.col("event_id").isNotNull())).dropDuplicates(["event_id"])
        counted = f"{output_dir}/counted"
        valid = not_written_before(classified.filter(F.col("problem").isNull()), {counted: COUNTED}, "event_id",
                                   "event_month", batch_id).persist()
        write_rows(valid.select("event_id", "event_month"), counted, "event_month", batch_id)
        folder = f"{output_dir}/batches/batch_id={batch_id}"
        deltas = (E.events_in_boxes(valid.select("event_id", "event_type", "event_month",
                                                 "latitude", "longitude"), box_table)
                  .groupBy(*BOX_COLS, F.col("event_month").alias("month"), "event_type")
                  .agg(F.count(F.lit(1)).alias("event_count")))
        deltas.write.mode("overwrite").parquet(f"{folder}/deltas")
        (valid.agg(F.min("event_month").alias("lo"), F.max("event_month").alias("hi"))
         .write.mode("overwrite").parquet(f"{folder}/months"))
        (classified.filter(F.col("problem").isNotNull())
         .write.mode("overwrite").parquet(f"{folder}/quarantine"))
        valid.unpersist()

    writer = (raw.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_box_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts table as of the last completed batch, with zero months."""
    deltas = spark.read.parquet(f"{output_dir}/batches/*/deltas")
    counts = (deltas.groupBy(*BOX_COLS, "month", "event_type")
              .agg(F.sum("event_count").alias("event_count")))
    rng = spark.read.parquet(f"{output_dir}/batches/*/months").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return E.fill_zero_months(counts, rng["lo"], rng["hi"])
