"""Live risk queue: each shipment's latest prediction, maintained as predictions stream in.

The latest row per batch id is a streaming aggregate (``max_by`` ordered by
prediction time, then id) whose state holds one row per shipment; it does not
depend on arrival order, so late rows are simply folded in.  No watermark is
set, because one would drop late predictions.  Each micro-batch's changed
shipments are written to that batch's folder (overwritten on a retry); the
serving view takes the best row per shipment over all change folders, which
is again order-independent, so replays and restarts give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.sources.tables import SCHEMAS, ensure_utc

SERVING_COLUMNS = ("batch_id", "prediction_id", "customer_id", "predicted_at", "spoilage_probability", "risk_level",
                   "estimated_hours_left")


def predictions_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["spoilage_predictions"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def latest_rows(predictions: DataFrame) -> DataFrame:
    keep = [c for c in SERVING_COLUMNS if c != "batch_id"]
    best = F.max_by(F.struct(*keep), F.struct("predicted_at", "prediction_id"))
    return predictions.groupBy("batch_id").agg(best.alias("_b")).select(
        "batch_id", *[F.col(f"_b.{c}").alias(c) for c in keep])


def start_batch_risk(spark: SparkSession, source: str, serving_dir: str, checkpoint: str,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    stream = predictions_stream(spark, source, file_glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{serving_dir}/batch={batch_id}")

    writer = (latest_rows(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def serving_table(spark: SparkSession, serving_dir: str) -> DataFrame:
    """The current latest prediction per shipment from all written changes."""
    return latest_rows(spark.read.parquet(serving_dir).drop("batch")).select(*SERVING_COLUMNS)
