"""Views that judge how well alerts and models served: incidents, lead times and model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.constants import DELIVERY_CHANNELS
from frostline.operators.anomalies import severity_rank
from frostline.operators.models import AUC_TARGET, MAE_TARGET_HOURS

SHIPMENT = ["customer_id", "batch_id"]
#: Lowest spoilage probability that raises an alert.
FLAGGED = 0.35


def _hours(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3.6e9)


def anomaly_incidents(events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Join a shipment's events into incidents; a pause of over ``gap_minutes`` starts a new one.

    Only one day of a shipment is ever sorted together. Each day takes over the last
    event time and the number of incidents of the days before it.
    """
    day = [*SHIPMENT, "_day"]
    days_before = Window.partitionBy(*SHIPMENT).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*day).orderBy("detected_at")
    dated = events.select(*SHIPMENT, "detected_at", "acknowledged", "severity", "sensor_type",
                          F.to_date("detected_at").alias("_day"))
    last = dated.groupBy(*day).agg(F.max("detected_at").alias("_last")).select(
        *day, F.max("_last").over(days_before).alias("_carried"))
    pause = F.unix_micros("detected_at") - F.unix_micros(F.coalesce("_previous", "_carried"))
    started = (dated.withColumn("_previous", F.lag("detected_at").over(in_day)).join(last, day)
               .withColumn("_starts", F.coalesce(pause > round(gap_minutes * 60_000_000), F.lit(True)).cast("int")))
    earlier = started.groupBy(*day).agg(F.sum("_starts").alias("_n")).select(
        *day, F.coalesce(F.sum("_n").over(days_before), F.lit(0)).alias("_earlier"))
    # The running sum takes events of one time together, so they get the same number.
    numbered = (started.withColumn("_so_far", F.sum("_starts").over(in_day)).join(earlier, day)
                .withColumn("incident_no", (F.col("_earlier") + F.col("_so_far")).cast("int")))
    known = F.when(F.col("severity").isin("CRITICAL", "WARNING", "INFO"),
                   F.struct(severity_rank(F.col("severity")), "severity"))
    return numbered.groupBy(*SHIPMENT, "incident_no").agg(
        F.min("detected_at").alias("started_at"), F.max("detected_at").alias("ended_at"),
        F.count(F.lit(1)).alias("event_count"), F.count_if(F.col("acknowledged") == 0).alias("open_count"),
        F.min(known)["severity"].alias("worst_severity"),
        F.sort_array(F.collect_set("sensor_type")).alias("sensor_types"))


def alert_lead_time(labels: DataFrame, predictions: DataFrame, log: DataFrame) -> DataFrame:
    """For every spoiled shipment, when it was flagged, when an alert arrived and how long before spoiling."""
    spoiled = labels.where("was_spoiled = 1 and actual_spoilage_at is not null").select(
        "batch_id", "customer_id", "actual_spoilage_at")
    flagged = (predictions.where(F.col("spoilage_probability") >= FLAGGED).groupBy(*SHIPMENT)
               .agg(F.min("predicted_at").alias("first_flagged_at")))
    alerted = (log.where(F.col("channel").isin(*DELIVERY_CHANNELS) & (F.col("delivery_status") == "sent"))
               .groupBy(*SHIPMENT).agg(F.min("attempted_at").alias("first_alert_at")))
    spoiled_at, alert_at = F.col("actual_spoilage_at"), F.col("first_alert_at")
    outcome = (F.when(alert_at < spoiled_at, "in_time").when(alert_at.isNotNull(), "late")
               .when(F.col("first_flagged_at").isNotNull(), "undelivered").otherwise("unflagged"))
    return (spoiled.join(flagged, SHIPMENT, "left").join(alerted, SHIPMENT, "left")
            .select("batch_id", "customer_id", "actual_spoilage_at", "first_flagged_at", "first_alert_at",
                    _hours(alert_at, spoiled_at).alias("lead_hours"), outcome.alias("outcome")))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Per model version, the share of spoiled-fresh pairs that the probability puts in the right order.

    Shipments are first counted per distinct probability, and these are cut into
    narrow ranges, so that no task sorts all shipments of a version.
    """
    counts = (scored.groupBy("model_version", "p")
              .agg(F.count_if(F.col("was_spoiled") == 1).alias("spoiled"), F.count_if(F.col("was_spoiled") == 0).alias("fresh"))
              .withColumn("_range", F.floor(F.col("p") * 1000)))
    below = lambda *keys: Window.partitionBy("model_version", *keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = counts.groupBy("model_version", "_range").agg(F.sum("fresh").alias("_fresh")).select(
        "model_version", "_range", F.coalesce(F.sum("_fresh").over(below("_range")), F.lit(0)).alias("_lower"))
    inside = F.coalesce(F.sum("fresh").over(below("_range", "p")), F.lit(0))
    right = F.col("spoiled") * (F.col("_lower") + F.col("_inside") + F.col("fresh") / 2)
    pairs = F.sum("spoiled").cast("double") * F.sum("fresh")
    return (counts.withColumn("_inside", inside).join(ranges, ["model_version", "_range"])
            .groupBy("model_version").agg(F.when(pairs > 0, F.sum(right) / pairs).alias("roc_auc")))


def model_version_scorecard(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Quality of each model version on inspected shipments, by its latest prediction for each."""
    latest = predictions.groupBy("model_version", "batch_id").agg(F.max_by(
        F.struct(F.col("spoilage_probability").alias("p"), "estimated_hours_left"),
        F.struct("predicted_at", "prediction_id")).alias("_latest"))
    life = _hours(F.col("packaged_at"), F.coalesce("actual_spoilage_at", "expires_at"))
    scored = (latest.join(labels.select("batch_id", "was_spoiled", life.alias("life")), "batch_id")
              .select("model_version", "was_spoiled", "life", "_latest.*"))
    totals = scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("evaluated_count"), F.count_if(F.col("was_spoiled") == 1).alias("spoiled_count"),
        F.avg(F.abs(F.col("estimated_hours_left") - F.col("life"))).alias("hours_mae"))
    return totals.join(ranking_quality(scored), "model_version").select(
        "model_version", "evaluated_count", "spoiled_count", "roc_auc", "hours_mae",
        (F.col("roc_auc") > AUC_TARGET).alias("auc_ok"), (F.col("hours_mae") < MAE_TARGET_HOURS).alias("mae_ok"))


# Reference SQL (DuckDB).
ANOMALY_INCIDENTS_SQL = """
with e as (
  select *, lag(detected_at) over (partition by customer_id, batch_id order by detected_at) as previous
  from anomaly_events
),
n as (
  select *, sum(case when detected_at - previous <= interval 30 minute then 0 else 1 end)
    over (partition by customer_id, batch_id order by detected_at) as incident_no from e
)
select customer_id, batch_id, incident_no::int as incident_no, min(detected_at) as started_at,
  max(detected_at) as ended_at, count(*) as event_count, count(*) filter (where acknowledged = 0) as open_count,
  case when bool_or(severity = 'CRITICAL') then 'CRITICAL' when bool_or(severity = 'WARNING') then 'WARNING'
    when bool_or(severity = 'INFO') then 'INFO' end as worst_severity,
  list_sort(list(distinct sensor_type)) as sensor_types
from n group by customer_id, batch_id, incident_no
"""

ALERT_LEAD_TIME_SQL = """
with t as (
  select batch_id, customer_id, actual_spoilage_at,
    (select min(predicted_at) from spoilage_predictions p where p.customer_id = l.customer_id
       and p.batch_id = l.batch_id and p.spoilage_probability >= 0.35) as first_flagged_at,
    (select min(attempted_at) from alert_dispatch_log a where a.customer_id = l.customer_id
       and a.batch_id = l.batch_id and a.channel in ('slack', 'email') and a.delivery_status = 'sent') as first_alert_at
  from spoilage_labels l where was_spoiled = 1 and actual_spoilage_at is not null
)
select *, (epoch_us(actual_spoilage_at) - epoch_us(first_alert_at)) / 3.6e9 as lead_hours,
  case when first_alert_at < actual_spoilage_at then 'in_time' when first_alert_at is not null then 'late'
    when first_flagged_at is not null then 'undelivered' else 'unflagged' end as outcome
from t
"""

MODEL_VERSION_SCORECARD_SQL = """
with p as (
  select *, row_number() over (partition by model_version, batch_id order by predicted_at desc, prediction_id desc) as rn
  from spoilage_predictions
),
s as (
  select model_version, was_spoiled, spoilage_probability as p, abs(estimated_hours_left
    - (epoch_us(coalesce(actual_spoilage_at, expires_at)) - epoch_us(packaged_at)) / 3.6e9) as error
  from p join spoilage_labels using (batch_id) where rn = 1
),
auc as (
  select a.model_version, avg(case when a.p > b.p then 1.0 when a.p = b.p then 0.5 else 0.0 end) as roc_auc
  from s a join s b on a.model_version = b.model_version and a.was_spoiled = 1 and b.was_spoiled = 0
  group by a.model_version
),
t as (
  select model_version, count(*) as evaluated_count, count(*) filter (where was_spoiled = 1) as spoiled_count,
    avg(error) as hours_mae from s group by model_version
)
select t.model_version, evaluated_count, spoiled_count, roc_auc::double as roc_auc, hours_mae,
  roc_auc > 0.8 as auc_ok, hours_mae < 12 as mae_ok
from t left join auc on t.model_version = auc.model_version
"""
