"""Alert cooldown over a stream of alert candidates that may arrive in any order.

The stored decisions are the state.  A micro-batch decides its own candidates,
and decides again those of the same shipment that are not older than its first
new one.  All it needs from before is the last pass that is still within the
cooldown.  A late candidate therefore gets a decision too, and corrects later
ones.  Every pass restarts the clock, as delivery receipts are not known while
an alert is still queued.

Each micro-batch writes its new and changed decisions to a folder of its own,
split by day so that the next ones read only the days they need.  A retried
micro-batch ignores and replaces its earlier attempt.  Readers take the newest
decision of each candidate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.alerts import alert_candidates, apply_cooldown
from frostline.streaming.risk import predictions_stream

DECISION_SCHEMA = ("prediction_id long, customer_id string, batch_id string, predicted_at timestamp, "
                   "cooldown_minutes double, decision string, batch long, day date")
#: First day to read back for a micro-batch without candidates.
NOTHING_NEEDED = dt.date(9999, 12, 31)
CANDIDATE = ("prediction_id", "customer_id", "batch_id", "predicted_at", "cooldown_minutes")


def _newest(decisions: DataFrame) -> DataFrame:
    """The newest stored decision of each candidate."""
    kept = [c for c in decisions.columns if c not in ("prediction_id", "batch", "day")]
    return (decisions.groupBy("prediction_id").agg(F.max_by(F.struct(*kept), "batch").alias("_d"))
            .select("prediction_id", "_d.*"))


def _earlier_decisions(spark: SparkSession, decisions_dir: str, batch_id: int, since: dt.date) -> DataFrame:
    """Decisions of earlier micro-batches on candidates from day ``since`` on."""
    if batch_id == 0:
        return spark.createDataFrame([], DECISION_SCHEMA).drop("batch", "day")
    stored = spark.read.schema(DECISION_SCHEMA).parquet(decisions_dir)
    return _newest(stored.where((F.col("batch") < batch_id) & (F.col("day") >= F.lit(since))))


def decide_batch(candidates: DataFrame, batch_id: int, decisions_dir: str) -> None:
    """Decide a micro-batch's candidates and correct the decisions that they change."""
    fresh = (candidates.select(*CANDIDATE[:-1], F.col("cooldown_minutes").cast("double"))
             .dropDuplicates(["prediction_id"]).persist())
    try:
        cooldown = F.make_dt_interval(mins=F.lit(1)) * F.col("longest")
        touched = (fresh.groupBy("customer_id", "batch_id")
                   .agg(F.min("predicted_at").alias("first_new"), F.max("cooldown_minutes").alias("longest"))
                   .select(F.col("customer_id").alias("_customer"), F.col("batch_id").alias("_shipment"), "first_new",
                           (F.col("first_new") - cooldown).alias("reach")))
        since = touched.agg(F.to_date(F.min("reach"))).first()[0] or NOTHING_NEEDED
        known = (_earlier_decisions(fresh.sparkSession, decisions_dir, batch_id, since)
                 .join(fresh.select("prediction_id"), "prediction_id", "left_anti")
                 .join(touched, F.col("customer_id").eqNullSafe(F.col("_customer"))
                       & F.col("batch_id").eqNullSafe(F.col("_shipment"))))
        later = known.where("predicted_at >= first_new").select(*CANDIDATE, "decision")
        last_pass = (known.where("predicted_at < first_new and predicted_at >= reach and decision = 'pass'")
                     .groupBy("customer_id", "batch_id")
                     .agg(F.max_by(F.struct(*CANDIDATE, "decision"), F.struct("predicted_at", "prediction_id"))
                          .alias("_p")).select("_p.*"))
        together = (fresh.withColumn("decision", F.lit(None).cast("string")).unionByName(later).unionByName(last_pass)
                    .withColumnRenamed("decision", "decided_before").withColumn("would_deliver", F.lit(True)))
        changed = apply_cooldown(together).where(~F.col("decision").eqNullSafe(F.col("decided_before")))
        (changed.select(*CANDIDATE, "decision", F.to_date("predicted_at").alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{decisions_dir}/batch={batch_id}"))
    finally:
        fresh.unpersist()


def start_cooldown(spark: SparkSession, source: str, settings: DataFrame, decisions_dir: str, checkpoint: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start deciding the predictions that arrive in ``source``."""
    stream = predictions_stream(spark, source, file_glob, max_files_per_trigger)
    writer = (alert_candidates(stream, settings).writeStream
              .foreachBatch(lambda batch, batch_id: decide_batch(batch, batch_id, decisions_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def decisions_table(spark: SparkSession, decisions_dir: str) -> DataFrame:
    """The current decision of every candidate."""
    return _newest(spark.read.schema(DECISION_SCHEMA).parquet(decisions_dir)).drop("cooldown_minutes")
