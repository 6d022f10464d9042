"""Table-level jobs.  Each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls; they read the
tables with their declared schemas and hand DataFrames to the operators.
Jobs that change stored state write through ``frostline.plans.store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions import settings
from frostline.operators import (
    alerts,
    anomalies,
    calibration,
    features,
    feeds,
    outcomes,
    predictions,
    reports,
    telemetry_quality,
)
from frostline.sources import telemetry
from frostline.sources.tables import read_table, stream_source


def cold_chain_breach_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Shipments ranked by cold-chain breaks, then mean temperature above safe."""
    return features.breach_ranking(read_table(spark, tables, "sensor_readings"))


def cold_chain_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Reading and break counts per shipment."""
    return features.cold_chain_breaks(read_table(spark, tables, "sensor_readings"))


def batch_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 24 model features per shipment."""
    return features.batch_features(read_table(spark, tables, "sensor_readings"))


def running_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 24 model features per reading over its shipment's history so far."""
    return features.running_features(read_table(spark, tables, "sensor_readings"))


def training_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Labels joined with their readings' features and both training targets.

    Raises a ValueError when no label has readings, since nothing can be trained then.
    """
    labels, readings = read_table(spark, tables, "spoilage_labels"), read_table(spark, tables, "sensor_readings")
    if labels.join(readings, "batch_id", "left_semi").isEmpty():
        raise ValueError(f"no labelled shipment in {tables} has readings")
    return features.training_matrix(labels, readings)


def with_product_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's product limits."""
    return features.with_product_limits(read_table(spark, tables, "sensor_readings"))


def _readings_and_settings(spark, tables):
    return (read_table(spark, tables, "sensor_readings"),
            read_table(spark, tables, "customer_settings"))


def temperature_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings above their product's safe temperature."""
    return anomalies.temperature_anomalies(*_readings_and_settings(spark, tables))


def humidity_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings at or above the tenant's humidity warning level."""
    return anomalies.humidity_anomalies(*_readings_and_settings(spark, tables))


def gas_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings at or above a gas limit."""
    return anomalies.gas_anomalies(*_readings_and_settings(spark, tables))


def shock_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with a mechanical shock of at least 2.5 g."""
    return anomalies.shock_anomalies(read_table(spark, tables, "sensor_readings"))


def light_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with light exposure of at least 200 lux."""
    return anomalies.light_anomalies(read_table(spark, tables, "sensor_readings"))


def statistical_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Sensor values far from the shipment's trailing 24-hour baseline."""
    return anomalies.statistical_anomalies(read_table(spark, tables, "sensor_readings"))


def rate_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature rises faster than the tenant's rate limit."""
    return anomalies.rate_anomalies(*_readings_and_settings(spark, tables))


def detect_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """All anomaly rules over every reading, as anomaly events."""
    return anomalies.detect_anomalies(*_readings_and_settings(spark, tables))


def rank_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Stored events detected together, by severity, one per sensor and rule type."""
    return anomalies.rank_anomalies(read_table(spark, tables, "anomaly_events"))


def temperature_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's last-hour mean and maximum and last-day variance of temperature."""
    return anomalies.temperature_snapshot(read_table(spark, tables, "sensor_readings"))


def _labels_predictions(spark, tables):
    return (read_table(spark, tables, "spoilage_labels"),
            read_table(spark, tables, "spoilage_predictions"))


def latest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Each shipment's newest prediction."""
    return predictions.latest_predictions(read_table(spark, tables, "spoilage_predictions"))


def batch_risk_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled shipment with its latest prediction and alert state."""
    return predictions.batch_risk_summary(*_labels_predictions(spark, tables))


def prediction_truth(spark: SparkSession, tables: str) -> DataFrame:
    """Latest prediction against the inspected outcome for each label."""
    return predictions.prediction_truth(*_labels_predictions(spark, tables))


def classify_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed and tenant risk bands and confidence for every prediction."""
    return predictions.classify_risk(read_table(spark, tables, "spoilage_predictions"),
                                     read_table(spark, tables, "customer_settings"))


def route_risk_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Risk per tenant and route with coordinates for the route map."""
    return predictions.route_risk_summary(*_labels_predictions(spark, tables),
                                          read_table(spark, tables, "route_locations"))


def model_performance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction quality per tenant and product."""
    return predictions.model_performance_summary(*_labels_predictions(spark, tables))


def model_performance_overview(spark: SparkSession, tables: str) -> DataFrame:
    """One line of prediction quality per customer."""
    return predictions.model_performance_overview(read_table(spark, tables, "customers"),
                                                  *_labels_predictions(spark, tables))


def effective_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's effective risk, anomaly and alert settings."""
    return settings.effective_settings(read_table(spark, tables, "customers"),
                                       read_table(spark, tables, "customer_settings"))


def report_input(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """The week's shipments with their latest risk figures."""
    return reports.report_input(*_labels_predictions(spark, tables), as_of)


def group_metrics(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """The week's tenants ranked by spoilage with the shared report measures."""
    return reports.group_metrics(report_input(spark, tables, as_of), ("customer_id",))


def _report(name):
    def job(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
        return reports.report_rows(report_input(spark, tables, as_of), name)
    return job


def route_report(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Weekly route report: top 20 origin-destination routes by spoilage rate."""
    return _report("route")(spark, tables, as_of)


def carrier_report(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Weekly carrier report with the carrier score."""
    return _report("carrier")(spark, tables, as_of)


def packaging_report(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Weekly packaging report."""
    return _report("packaging")(spark, tables, as_of)


def seasonal_report(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Weekly report per month and weekday of packing."""
    return _report("seasonal")(spark, tables, as_of)


def vendor_report(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Weekly supplier report with the vendor score."""
    return _report("vendor")(spark, tables, as_of)


def report_headlines(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """The worst group of each weekly report."""
    week = report_input(spark, tables, as_of)
    return reports.report_headlines(week)


def weekly_report_rows(spark: SparkSession, tables: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """The five weekly report rows (not stored)."""
    week = report_input(spark, tables, as_of)
    return reports.weekly_reports(week, as_of)


def risk_queue(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each tenant's riskiest scored shipments."""
    return feeds.risk_queue(*_labels_predictions(spark, tables), cap)


def anomaly_feed(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each tenant's newest anomaly events."""
    return feeds.anomaly_feed(read_table(spark, tables, "anomaly_events"), cap)


def telemetry_feed(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each tenant's newest sensor readings."""
    return feeds.telemetry_feed(read_table(spark, tables, "sensor_readings"), cap)


def performance_ranking(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each tenant's products by evaluated shipments."""
    return feeds.performance_ranking(*_labels_predictions(spark, tables), cap)


def sensor_history(spark: SparkSession, tables: str, cap: int = 120) -> DataFrame:
    """Each shipment's last readings, oldest first."""
    return feeds.sensor_history(read_table(spark, tables, "sensor_readings"), cap)


def prediction_history(spark: SparkSession, tables: str, cap: int = 120) -> DataFrame:
    """Each shipment's first predictions in time order."""
    return feeds.prediction_history(read_table(spark, tables, "spoilage_predictions"), cap)


def batch_anomalies(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each shipment's newest anomaly events."""
    return feeds.batch_anomalies(read_table(spark, tables, "anomaly_events"), cap)


def batch_alert_log(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each shipment's newest alert delivery attempts."""
    return feeds.batch_alert_log(read_table(spark, tables, "alert_dispatch_log"), cap)


def recent_alerts(spark: SparkSession, tables: str, cap: int = 20) -> DataFrame:
    """Each tenant's newest alert delivery attempts."""
    return feeds.recent_alerts(read_table(spark, tables, "alert_dispatch_log"), cap)


def recent_outcomes(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each tenant's most recently scored shipments, predicted against actual."""
    return feeds.recent_outcomes(*_labels_predictions(spark, tables), cap)


def route_overview(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Each tenant's riskiest routes."""
    return feeds.route_overview(*_labels_predictions(spark, tables), cap)


def route_nodes(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Location nodes of each tenant's mapped routes."""
    return feeds.route_nodes(*_labels_predictions(spark, tables),
                             read_table(spark, tables, "route_locations"), cap)


def training_run_history(spark: SparkSession, tables: str, cap: int = 20) -> DataFrame:
    """Each tenant's newest training runs, its own plus global ones."""
    return feeds.training_run_history(read_table(spark, tables, "customers"),
                                      read_table(spark, tables, "training_runs"), cap)


def tenant_kpis(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Headline numbers per tenant."""
    return feeds.tenant_kpis(*_labels_predictions(spark, tables),
                             read_table(spark, tables, "anomaly_events"), cap)


def attention_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Up to six items per tenant needing attention."""
    return feeds.attention_feed(*_labels_predictions(spark, tables),
                                read_table(spark, tables, "anomaly_events"))


def search_feeds(spark: SparkSession, tables: str, level: str = "ALL", text: str = " frost ") -> DataFrame:
    """The risk feed filtered by level and text."""
    return feeds.search_feeds(*_labels_predictions(spark, tables), level, text)


def feed_digests(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """A one-sentence digest per tenant and feed."""
    return feeds.feed_digests(read_table(spark, tables, "customers"), *_labels_predictions(spark, tables),
                              read_table(spark, tables, "anomaly_events"),
                              read_table(spark, tables, "sensor_readings"), cap)


def trend_series(spark: SparkSession, tables: str) -> DataFrame:
    """Chart points of each shipment's recent readings and early predictions."""
    return feeds.trend_series(read_table(spark, tables, "sensor_readings"),
                              read_table(spark, tables, "spoilage_predictions"))


def route_alert_tasks(spark: SparkSession, tables: str) -> DataFrame:
    """The alert tasks each prediction raises."""
    return alerts.route_alert_tasks(read_table(spark, tables, "spoilage_predictions"),
                                    read_table(spark, tables, "customer_settings"))


def delivery_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Each logged prediction's delivery summary."""
    return alerts.delivery_outcomes(read_table(spark, tables, "alert_dispatch_log"))


def alert_activity_overview(spark: SparkSession, tables: str, as_of=alerts.DEFAULT_AS_OF) -> DataFrame:
    """Each tenant's alert attempts over the last seven days."""
    return alerts.alert_activity_overview(read_table(spark, tables, "customers"),
                                          read_table(spark, tables, "alert_dispatch_log"), as_of)


def alert_channel_breakdown(spark: SparkSession, tables: str, as_of=alerts.DEFAULT_AS_OF) -> DataFrame:
    """Last week's attempts per tenant and channel."""
    return alerts.alert_channel_breakdown(read_table(spark, tables, "alert_dispatch_log"), as_of)


def _alert_contexts(spark: SparkSession, tables: str) -> DataFrame:
    predictions = read_table(spark, tables, "spoilage_predictions")
    settings_df = read_table(spark, tables, "customer_settings")
    readings = read_table(spark, tables, "sensor_readings")
    candidates = alerts.alert_candidates(predictions, settings_df)
    # Detection needs each reading's shipment history, so it runs over all readings
    # and the result is narrowed to the alerting readings afterwards.
    scored = alerts.scored_readings(candidates, readings)
    events = anomalies.detect_anomalies(readings, settings_df).join(scored, "reading_id")
    return alerts.alert_context(candidates, events)


def alert_context(spark: SparkSession, tables: str) -> DataFrame:
    """The nested alert record of every alerting prediction, also as JSON."""
    ctx = _alert_contexts(spark, tables)
    return ctx.withColumn("context_json", F.to_json("context", {"ignoreNullFields": "false"}))


def alert_text(spark: SparkSession, tables: str) -> DataFrame:
    """The short text of every alert."""
    return alerts.alert_text(_alert_contexts(spark, tables)).select(
        "prediction_id", "customer_id", "batch_id", "alert_text")


def alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Email subject and body and chat message of every alert."""
    return alerts.alert_messages(alerts.alert_text(_alert_contexts(spark, tables)))


def normalize_readings(spark: SparkSession, tables: str) -> DataFrame:
    """The normalized reading fields of every accepted telemetry message."""
    return telemetry.normalize_readings(read_table(spark, tables, "telemetry_payloads"))


def rejected_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Telemetry messages that cannot become readings, with the first failing reason."""
    return telemetry.rejected_readings(read_table(spark, tables, "telemetry_payloads"))


def ingest_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted or rejected, once per distinct telemetry message."""
    return telemetry.ingest_outcomes(read_table(spark, tables, "telemetry_payloads"))


def batch_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading of the shipments with a critical anomaly, numbered in time order.

    The position of a reading is the count of its shipment's readings on
    earlier days (a small per-day table rolled forward) plus its row number
    within its own day, so no task has to order a whole shipment.
    """
    from pyspark.sql import Window
    from frostline.operators.features import DAY_US

    shipment = ["customer_id", "batch_id"]
    keys = (read_table(spark, tables, "anomaly_events").filter(F.col("severity") == "CRITICAL")
            .select(*shipment).distinct())
    readings = (read_table(spark, tables, "sensor_readings").join(keys, shipment, "left_semi")
                .withColumn("_day", F.floor(F.unix_micros("reading_at") / F.lit(DAY_US)).cast("long")))
    days = readings.groupBy(*shipment, "_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*shipment).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*shipment, "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*shipment, "_day").orderBy("reading_at", "reading_id")
    return (readings.join(offsets, [*shipment, "_day"])
            .withColumn("seq", (F.col("_before") + F.row_number().over(within)).cast("int"))
            .select("reading_id", "batch_id", "customer_id", "device_id", "product_type", "reading_at",
                    "temperature", "humidity", "ethylene", "co2", "nh3", "voc", "shock_g", "light_lux",
                    "ingested_at", "seq"))


BATCH_HISTORY_SQL = """
with k as (select distinct customer_id, batch_id from anomaly_events where severity = 'CRITICAL')
select r.*, (row_number() over (partition by r.customer_id, r.batch_id order by reading_at, reading_id))::int as seq
from sensor_readings r semi join k on r.customer_id = k.customer_id and r.batch_id = k.batch_id
"""


def ingest_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the raw telemetry table as a stream into a fresh run folder and return the outcomes.

    Accepted messages land in the run's readings table and rejected ones in its
    quarantine table; the result is one row per distinct message read back from
    what was written.
    """
    from frostline.plans.store import Warehouse
    from frostline.streaming.ingest import ingested_outcomes, start_ingest

    run = Warehouse(spark).run_folder("telemetry_ingest")
    source, name = stream_source(spark, tables, "telemetry_payloads")
    query = start_ingest(spark, source, f"{run}/sensor_readings", f"{run}/quarantine", f"{run}/_checkpoint",
                         file_glob=name)
    query.awaitTermination()
    return ingested_outcomes(spark, f"{run}/sensor_readings", f"{run}/quarantine")


def tenant_views(spark: SparkSession, tables: str) -> DataFrame:
    """Ad-hoc SQL over the tenants' scoped tables: the riskiest shipments of all active tenants, capped at 50 rows."""
    from frostline.plans import scoped

    scoped.register_tenant_functions(spark, tables)
    read_table(spark, tables, "customers").where("is_active = 1").createOrReplaceTempView("active_tenants")
    return scoped.answer(spark, """
        SELECT t.customer_id, s.batch_id, s.product_type, s.origin, s.destination, s.spoilage_probability, s.risk_level
        FROM active_tenants t, LATERAL batch_risk_summary(t.customer_id) s
        ORDER BY s.spoilage_probability DESC NULLS LAST, s.batch_id""")


def effective_access(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visible active tenants and start tenant."""
    from frostline.operators import tenants
    return tenants.effective_access(read_table(spark, tables, "app_users"), read_table(spark, tables, "user_grants"),
                                    read_table(spark, tables, "customers"))


def reading_anomaly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's anomaly and critical counts and its stored running break figure."""
    from frostline.plans import modeling
    return modeling.reading_anomaly_counts(read_table(spark, tables, "sensor_readings"),
                                           read_table(spark, tables, "customer_settings"))


def explain_batches(spark: SparkSession, tables: str) -> DataFrame:
    """A rule-based risk explanation for every labelled shipment."""
    from frostline.operators import explain
    return explain.explain_batches(*_labels_predictions(spark, tables), read_table(spark, tables, "anomaly_events"),
                                   read_table(spark, tables, "customer_settings")).select(
        "batch_id", "customer_id", "risk_level", "action", "factor_count", "driver", "top_anomalies", "summary")


def batch_detail(spark: SparkSession, tables: str) -> DataFrame:
    """The nested drill-down record of every labelled shipment."""
    from frostline.operators import explain
    return explain.batch_detail(*_labels_predictions(spark, tables), read_table(spark, tables, "sensor_readings"),
                                read_table(spark, tables, "anomaly_events"),
                                read_table(spark, tables, "alert_dispatch_log"),
                                read_table(spark, tables, "customer_settings"))


EXPLAIN_BATCHES_SQL = """
with latest as (
  select * from (select *, row_number() over (partition by batch_id order by predicted_at desc, prediction_id desc) as rn
  from spoilage_predictions) where rn = 1
),
trig as (
  select customer_id, coalesce(try_cast(json_extract_string(case when ltrim(alert_config) like '{%' then alert_config end,
    '$.logisticsHoursLeftTrigger') as double), 12) as trig from customer_settings
),
ev as (
  select customer_id, batch_id, list(severity || ' ' || sensor_type || ' ' || anomaly_type order by rk) as top_anomalies
  from (select *, row_number() over (partition by customer_id, batch_id order by detected_at desc, event_id desc) as rk
        from anomaly_events) where rk <= 3 group by customer_id, batch_id
),
b as (
  select l.batch_id, l.customer_id, coalesce(p.risk_level, 'LOW') as risk_level,
    coalesce(p.estimated_hours_left, 0) as hours, coalesce(p.cold_chain_breaks, 0) as breaks,
    coalesce(t.trig, 12) as trig, coalesce(e.top_anomalies, []) as top_anomalies
  from spoilage_labels l left join latest p on l.batch_id = p.batch_id
  left join trig t on l.customer_id = t.customer_id
  left join ev e on l.customer_id = e.customer_id and l.batch_id = e.batch_id
)
select batch_id, customer_id, risk_level,
  case when risk_level = 'CRITICAL' and hours < trig then 'escalate' when risk_level in ('HIGH', 'CRITICAL') then 'review'
    when risk_level = 'MEDIUM' then 'monitor' else 'continue' end as action,
  (2 + case when breaks > 0 then 1 else 0 end + case when len(top_anomalies) > 0 then 1 else 0 end)::int as factor_count,
  case when len(top_anomalies) > 0 then 'anomalies' when breaks > 0 then 'breaks' else 'history' end as driver,
  top_anomalies
from b
"""


def stream_batch_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the stored predictions into a live latest-per-shipment table and return that table."""
    from frostline.plans.store import Warehouse
    from frostline.streaming import risk

    run = Warehouse.for_source(spark, tables).run_folder("live_risk")
    source, name = stream_source(spark, tables, "spoilage_predictions")
    query = risk.start_batch_risk(spark, source, f"{run}/serving", f"{run}/_checkpoint",
                                  file_glob=name)
    query.awaitTermination()
    return risk.serving_table(spark, f"{run}/serving")


def stream_alert_cooldown(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the stored predictions through the stateful cooldown and return every decision."""
    from frostline.plans.store import Warehouse
    from frostline.streaming import cooldown

    run = Warehouse.for_source(spark, tables).run_folder("live_cooldown")
    source, name = stream_source(spark, tables, "spoilage_predictions")
    query = cooldown.start_cooldown(spark, source, read_table(spark, tables, "customer_settings"),
                                    f"{run}/decisions", f"{run}/_checkpoint",
                                    file_glob=name)
    query.awaitTermination()
    return cooldown.decisions_table(spark, f"{run}/decisions")


def monitor_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the continuous monitor over the raw telemetry and return the predictions it stored."""
    from frostline.operators.models import bundle_scorer
    from frostline.plans.modeling import ensure_models
    from frostline.plans.store import Warehouse
    from frostline.streaming.monitor import start_monitor

    run = Warehouse.for_source(spark, tables).run_folder("monitor")
    source, name = stream_source(spark, tables, "telemetry_payloads")
    query = start_monitor(spark, source, f"{run}/store", f"{run}/_checkpoint",
                          settings=lambda: read_table(spark, tables, "customer_settings"),
                          scorer=lambda: bundle_scorer(ensure_models(spark, tables)),
                          file_glob=name)
    query.awaitTermination()
    return spark.read.parquet(f"{run}/store/spoilage_predictions").drop("batch")


def temperature_exposure_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Hours each shipment spent above its product's safe temperature."""
    return telemetry_quality.temperature_exposure_hours(telemetry_quality.all_temperatures(
        read_table(spark, tables, "sensor_readings"), read_table(spark, tables, "passive_readings")))


def logger_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps of more than 30 minutes in each shipment's readings."""
    return telemetry_quality.logger_gaps(telemetry_quality.all_temperatures(
        read_table(spark, tables, "sensor_readings"), read_table(spark, tables, "passive_readings")))


def duplicate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings stored more than once under new ids."""
    return telemetry_quality.duplicate_readings(read_table(spark, tables, "sensor_readings"))


def ingest_latency(spark: SparkSession, tables: str) -> DataFrame:
    """How long readings take to arrive, per tenant and day."""
    return telemetry_quality.ingest_latency(read_table(spark, tables, "sensor_readings"))


def search_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Critical anomaly events that have to do with temperature."""
    return feeds.search_anomalies(read_table(spark, tables, "anomaly_events"))


def search_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Routes of any risk level with "ar" in an end or the tenant."""
    return feeds.search_routes(read_table(spark, tables, "spoilage_labels"),
                               read_table(spark, tables, "spoilage_predictions"))


def threshold_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """What every possible alert threshold would catch, miss and raise for nothing."""
    return predictions.threshold_tradeoff(read_table(spark, tables, "spoilage_labels"),
                                          read_table(spark, tables, "spoilage_predictions"))


def anomaly_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Anomaly events of a shipment joined into incidents, with pauses of up to 30 minutes."""
    return outcomes.anomaly_incidents(read_table(spark, tables, "anomaly_events"))


def alert_lead_time(spark: SparkSession, tables: str) -> DataFrame:
    """How long before spoiling each spoiled shipment was flagged and an alert arrived."""
    return outcomes.alert_lead_time(read_table(spark, tables, "spoilage_labels"),
                                    read_table(spark, tables, "spoilage_predictions"),
                                    read_table(spark, tables, "alert_dispatch_log"))


def model_version_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every deployed model version on inspected shipments."""
    return outcomes.model_version_scorecard(read_table(spark, tables, "spoilage_labels"),
                                            read_table(spark, tables, "spoilage_predictions"))


def calibrate_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Every prediction's probability, corrected by what became of shipments with such scores."""
    return calibration.calibrate_predictions(*_labels_predictions(spark, tables))


def preview_settings(spark: SparkSession, tables: str, patch: dict[str, float] | None = None) -> DataFrame:
    """Anomaly events that each tenant's settings raise now and would raise with changed ones."""
    return anomalies.preview_settings(*_readings_and_settings(spark, tables), patch)
