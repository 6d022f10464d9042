"""Alert dispatch and report publishing jobs.

Dispatch turns stored predictions into alert candidates, applies the
cooldown against the channels' delivery receipts, appends the per-channel log
rows (with attempt times and texts), queues one outbox message per passed
alert and configured channel for delivery after the commit, and updates the
predictions' alert fields.  All of it is committed at once, and a re-run adds
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.columns import utc_ts
from frostline.operators import alerts, anomalies, reports
from frostline.plans.growing import GrowingTables
from frostline.plans.store import Warehouse
from frostline.sources.tables import cast_to_schema, read_table

# Channel -> (provider, target) recorded in the log; webhook targets keep only scheme and host.
CHANNEL_TARGETS = {"agent": ("agent-gateway", "https://agents.invalid/..."),
                   "slack": ("webhook", "https://hooks.invalid/..."),
                   "email": ("smtp", "operations mailbox"),
                   "cooldown": ("system", None)}


def _provider(channel):
    expr = None
    for c, (provider, _) in CHANNEL_TARGETS.items():
        expr = F.when(channel == c, F.lit(provider)) if expr is None else expr.when(channel == c, F.lit(provider))
    return expr


def _target(channel):
    expr = F.when(channel == "cooldown", F.col("batch_id"))
    for c, (_, target) in CHANNEL_TARGETS.items():
        if target is not None:
            expr = expr.when(channel == c, F.lit(target))
    return expr


def dispatch_alerts(spark: SparkSession, tables: str | GrowingTables, receipts: DataFrame) -> DataFrame:
    """Route, cool down, log and queue alerts for the stored predictions; return the new log rows.

    Log rows, queued messages and the predictions' alert fields are added to
    ``GrowingTables`` together, for all later jobs; predictions dispatched before are
    left out, but still start cooldowns. A plain folder is dispatched as a whole,
    into tables of the run's own.
    """
    if isinstance(tables, str):
        tables = GrowingTables(spark, tables, Warehouse.for_source(spark, tables).run_folder("dispatch"))
    predictions = read_table(spark, tables, "spoilage_predictions")
    settings = read_table(spark, tables, "customer_settings")
    readings = read_table(spark, tables, "sensor_readings")
    candidates = alerts.alert_candidates(predictions, settings)
    decided = alerts.apply_cooldown(alerts.with_receipts(candidates, receipts))
    dispatched = tables.added("alert_dispatch_log")
    if dispatched is not None:
        decided = decided.join(dispatched.select("prediction_id"), "prediction_id", "left_anti")
    # The log, the texts and the messages all look at both.
    decided = decided.persist()
    events = anomalies.detect_anomalies(readings, settings).join(
        alerts.scored_readings(candidates, readings), "reading_id").persist()
    texts = alerts.alert_text(alerts.alert_context(decided, events)).select("prediction_id", "alert_text")
    messages = alerts.alert_messages(alerts.alert_text(alerts.alert_context(decided.filter(
        F.col("decision") == "pass"), events)))
    rows = alerts.dispatch_rows(decided).join(texts, "prediction_id", "left")
    channel = F.col("channel")
    status = F.col("delivery_status")
    error = (F.when(status == "suppressed", F.lit("This shipment's last delivered alert is too recent"))
             .when(status == "skipped", F.lit("Channel disabled in tenant settings"))
             .when(status == "failed", F.lit("Delivery reported as failed")))
    last_log = tables.last_id("alert_dispatch_log")
    log = rows.select(
        (F.col("prediction_id") * F.lit(4) + F.col("position") - F.lit(1)
         + F.when(channel == "cooldown", F.lit(3)).otherwise(F.lit(0)) + F.lit(last_log)).alias("log_id"),
        "prediction_id", "batch_id", "customer_id", "channel", "delivery_status",
        _provider(channel).alias("provider"), _target(channel).alias("target"),
        F.when(channel != "cooldown", F.col("alert_text")).alias("alert_text"), error.alias("error_message"),
        "task_count", F.col("predicted_at").alias("attempted_at"))
    outbox = (messages.join(decided.select("prediction_id", "slack_status", "email_status"), "prediction_id")
              .select("prediction_id", "customer_id", "batch_id",
                      F.inline(F.array(
                          F.struct(F.lit("slack").alias("channel"), F.col("slack_status").alias("_s"),
                                   F.lit(None).cast("string").alias("subject"), F.col("chat_message").alias("body")),
                          F.struct(F.lit("email").alias("channel"), F.col("email_status").alias("_s"),
                                   F.col("email_subject").alias("subject"), F.col("email_body").alias("body")))))
              .filter(F.col("_s") != "skipped").drop("_s"))
    change = tables.begin()
    written = change.add("alert_dispatch_log", log)
    change.add("alert_outbox", outbox)
    change.change("spoilage_predictions", alerts.delivery_outcomes(written).where("alert_sent = 1").select(
        "prediction_id", "alert_sent", F.col("first_sent_at").alias("alert_sent_at"), "alert_channel"))
    change.commit()
    events.unpersist()
    decided.unpersist()
    return written


def mark_and_publish(spark: SparkSession, tables: str, log: DataFrame, wh: Warehouse | None = None) -> DataFrame:
    """Update predictions' alert fields from the log and publish them as a new snapshot."""
    predictions = read_table(spark, tables, "spoilage_predictions")
    updated = alerts.mark_alerts_sent(predictions, log)
    full = predictions.drop("alert_sent", "alert_sent_at", "alert_channel").join(updated, "prediction_id")
    wh = wh or Warehouse.for_source(spark, tables)
    version = wh.publish({"spoilage_predictions": cast_to_schema(full, "spoilage_predictions")})
    return spark.read.parquet(wh.path("spoilage_predictions", f"version={version}"))


def mark_alerts_sent(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stored delivery log to the predictions; publish a new snapshot; return the alert fields."""
    snapshot = mark_and_publish(spark, tables, read_table(spark, tables, "alert_dispatch_log"))
    return snapshot.select("prediction_id", "alert_sent", "alert_sent_at", "alert_channel")


def weekly_reports(spark: SparkSession, tables: str, as_of: dt.datetime = reports.DEFAULT_AS_OF) -> DataFrame:
    """Build the five weekly reports for ``as_of`` and append them to the analytics reports table.

    A scheduler runs this every Monday with that day's midnight as ``as_of``;
    it can also run on demand for any week.
    """
    week = reports.report_input(read_table(spark, tables, "spoilage_labels"),
                                read_table(spark, tables, "spoilage_predictions"), as_of).cache()
    rows = reports.weekly_reports(week, as_of)
    generated = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    stamp = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
    stored = rows.select(
        (F.lit(stamp).cast("long") * F.lit(8) + F.expr("array_position(array('route','carrier','packaging','seasonal','vendor'),"
                                          " report_type)")).alias("report_id"),
        "*", utc_ts(generated).alias("generated_at"))
    wh = Warehouse.for_source(spark, tables)
    wh.append("analytics_reports", stored)
    week.unpersist()
    return rows


MARK_ALERTS_SENT_SQL = alerts.MARK_ALERTS_SENT_SQL
