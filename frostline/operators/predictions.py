"""Views over stored predictions: latest score per shipment, risk bands, truth, routes, quality.

A shipment's latest prediction is chosen by batch id alone (across tenants):
the greatest ``predicted_at``, ties to the greatest ``prediction_id``.  It is
computed as a pre-aggregating ``max_by``, so a shipment with a great many
predictions costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import (
    banded_risk_level,
    confidence_score,
    fixed_risk_level,
)
from frostline.functions.settings import RISK_FIELDS, with_settings
from frostline.operators.common import latest_per_key

LATEST_COLUMNS = ("prediction_id", "customer_id", "predicted_at", "spoilage_probability",
                  "risk_level", "estimated_hours_left", "confidence_score", "cold_chain_breaks",
                  "alert_sent", "alert_sent_at", "alert_channel")
LABEL_COLUMNS = ("batch_id", "customer_id", "product_type", "origin", "destination", "carrier",
                 "packaging_type", "supplier_id", "packaged_at", "expires_at", "actual_spoilage_at",
                 "was_spoiled", "spoilage_type", "quality_score")


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Each batch's newest prediction, all its columns copied."""
    return latest_per_key(predictions, ["batch_id"], ["predicted_at", "prediction_id"],
                          columns=["batch_id", *LATEST_COLUMNS]).select("batch_id", *LATEST_COLUMNS)


def labels_with_latest(labels: DataFrame, predictions: DataFrame, how: str = "left") -> DataFrame:
    """Labels joined by batch id to their latest prediction (prefixed ``lp_``)."""
    latest = latest_predictions(predictions)
    latest = latest.select("batch_id", *[F.col(c).alias(f"lp_{c}") for c in LATEST_COLUMNS])
    return labels.join(latest, "batch_id", how)


def batch_risk_summary(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every label with its latest prediction's risk and alert state."""
    j = labels_with_latest(labels, predictions)
    return j.select(
        *LABEL_COLUMNS, F.col("lp_predicted_at").alias("last_predicted_at"),
        *[F.col(f"lp_{c}").alias(c) for c in
          ("spoilage_probability", "risk_level", "estimated_hours_left", "confidence_score",
           "cold_chain_breaks", "alert_sent", "alert_sent_at", "alert_channel")])


def _outcome(pred_spoiled, was_spoiled, unpredicted=None):
    expr = F.when(unpredicted, F.lit("UNPREDICTED")) if unpredicted is not None else None
    pairs = [((1, 1), "TRUE_POSITIVE"), ((1, 0), "FALSE_POSITIVE"), ((0, 0), "TRUE_NEGATIVE"),
             ((0, 1), "FALSE_NEGATIVE")]
    for (p, w), name in pairs:
        cond = (pred_spoiled == p) & (was_spoiled == w)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def prediction_truth(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Latest prediction against the inspected outcome, per label."""
    j = labels_with_latest(labels, predictions)
    p = F.col("lp_spoilage_probability")
    predicted = F.when(p.isNotNull(), (p >= 0.5).cast("int"))
    return j.select(
        "batch_id", "customer_id", "product_type", "was_spoiled",
        F.col("lp_predicted_at").alias("last_predicted_at"), p.alias("spoilage_probability"),
        predicted.alias("predicted_spoiled"),
        _outcome(predicted, F.col("was_spoiled"), F.col("lp_prediction_id").isNull()).alias("outcome_label"),
        F.abs(p - F.col("was_spoiled")).alias("absolute_error"))


def classify_risk(predictions: DataFrame, settings: DataFrame) -> DataFrame:
    """Fixed-band and tenant-band risk level and confidence for every prediction."""
    df = with_settings(predictions.select("prediction_id", "customer_id", "spoilage_probability"),
                       settings, RISK_FIELDS)
    p = F.col("spoilage_probability")
    return df.select("prediction_id", "customer_id", "spoilage_probability",
                     fixed_risk_level(p).alias("risk_level"),
                     banded_risk_level(p, "critical", "high", "medium").alias("tenant_risk_level"),
                     confidence_score(p).alias("confidence_score"))


def route_rows(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per (tenant, origin, destination): counts and means over labels, unscored as 0."""
    j = labels_with_latest(labels, predictions)
    level = F.col("lp_risk_level")
    return j.groupBy("customer_id", "origin", "destination").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.avg(F.coalesce("lp_spoilage_probability", F.lit(0.0))).alias("average_spoilage_probability"),
        F.avg(F.coalesce("lp_estimated_hours_left", F.lit(0.0))).alias("average_estimated_hours_left"),
        F.count_if(level == "CRITICAL").alias("critical_batch_count"),
        F.count_if(level.isin("HIGH", "CRITICAL")).alias("high_risk_batch_count"),
        F.count_if(F.col("was_spoiled") == 1).alias("spoiled_batch_count"),
        F.max("lp_predicted_at").alias("last_predicted_at"))


def route_risk_summary(labels: DataFrame, predictions: DataFrame, locations: DataFrame) -> DataFrame:
    """Route risk per tenant with both ends' coordinates (null when the name is unknown)."""
    routes = route_rows(labels, predictions)
    o = locations.select(F.col("location_name").alias("origin"),
                         F.col("latitude").alias("origin_latitude"),
                         F.col("longitude").alias("origin_longitude"))
    d = locations.select(F.col("location_name").alias("destination"),
                         F.col("latitude").alias("destination_latitude"),
                         F.col("longitude").alias("destination_longitude"))
    return (routes.join(o, "origin", "left").join(d, "destination", "left")
            .select("customer_id", "origin", "destination", "origin_latitude", "origin_longitude",
                    "destination_latitude", "destination_longitude", "batch_count",
                    "average_spoilage_probability", "average_estimated_hours_left",
                    "critical_batch_count", "high_risk_batch_count", "spoiled_batch_count",
                    "last_predicted_at"))


def evaluated(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Labels that have a prediction, with p, the predicted class and the absolute error."""
    j = labels_with_latest(labels, predictions, how="inner")
    p = F.col("lp_spoilage_probability")
    return j.select("batch_id", "customer_id", "product_type", "was_spoiled",
                    F.col("lp_predicted_at").alias("last_predicted_at"),
                    p.alias("p"), (p >= 0.5).cast("int").alias("predicted_spoiled"),
                    F.abs(p - F.col("was_spoiled")).alias("absolute_error"))


def threshold_tradeoff(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Spoiled shipments that each alert threshold from 5 to 95 percent would catch or miss, per tenant.

    A shipment is alerted when any of its predictions reached the threshold.
    """
    peaks = predictions.groupBy("batch_id").agg(F.max("spoilage_probability").alias("peak"))
    scored = (labels.select("batch_id", "customer_id", "was_spoiled").join(peaks, "batch_id")
              .withColumn("threshold_pct", F.explode(F.sequence(F.lit(5), F.lit(95), F.lit(5)))))
    alerted, spoiled = F.col("peak") >= F.col("threshold_pct") / 100, F.col("was_spoiled") == 1
    counted = scored.groupBy("customer_id", "threshold_pct").agg(
        F.count_if(alerted).alias("alerted_count"), F.count_if(alerted & spoiled).alias("caught_count"),
        F.count_if(alerted & ~spoiled).alias("false_alarm_count"), F.count_if(~alerted & spoiled).alias("missed_count"))
    share = lambda of: F.try_divide(F.col("caught_count"), of)
    return (counted.withColumn("precision", share(F.col("alerted_count")))
            .withColumn("recall", share(F.col("caught_count") + F.col("missed_count"))))


def _confusion():
    ps, ws = F.col("predicted_spoiled"), F.col("was_spoiled")
    return [F.count_if((ps == 1) & (ws == 1)).alias("true_positive"),
            F.count_if((ps == 1) & (ws == 0)).alias("false_positive"),
            F.count_if((ps == 0) & (ws == 0)).alias("true_negative"),
            F.count_if((ps == 0) & (ws == 1)).alias("false_negative")]


def model_performance_summary(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Prediction quality per tenant and product over predicted labels."""
    ev = evaluated(labels, predictions)
    spoiled = F.col("was_spoiled") == 1
    agg = ev.groupBy("customer_id", "product_type").agg(
        F.count(F.lit(1)).alias("evaluated_batch_count"),
        F.count_if(spoiled).alias("spoiled_batch_count"),
        F.avg("p").alias("mean_probability"),
        F.avg(F.when(spoiled, F.col("p"))).alias("mean_probability_spoiled"),
        F.avg(F.when(F.col("was_spoiled") == 0, F.col("p"))).alias("mean_probability_fresh"),
        F.avg("absolute_error").alias("mean_absolute_error"), *_confusion())
    return agg.withColumn(
        "accuracy", (F.col("true_positive") + F.col("true_negative")) / F.col("evaluated_batch_count"))


def model_performance_overview(customers: DataFrame, labels: DataFrame,
                               predictions: DataFrame) -> DataFrame:
    """One line of prediction quality per customer; no predictions gives count 0 and nulls."""
    ev = evaluated(labels, predictions)
    agg = ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("evaluated_batch_count"), F.avg("p").alias("mean_probability"),
        F.avg("absolute_error").alias("mean_absolute_error"), *_confusion())
    agg = agg.withColumn(
        "accuracy", (F.col("true_positive") + F.col("true_negative")) / F.col("evaluated_batch_count"))
    out = customers.select("customer_id").join(agg, "customer_id", "left")
    return out.select("customer_id",
                      F.coalesce("evaluated_batch_count", F.lit(0)).cast("long").alias("evaluated_batch_count"),
                      "mean_probability", "mean_absolute_error", "accuracy", "true_positive",
                      "false_positive", "true_negative", "false_negative")


# Reference SQL (DuckDB).
LATEST_SQL = """
latest as (
  select * from (
    select *, row_number() over (partition by batch_id order by predicted_at desc, prediction_id desc) as _rn
    from spoilage_predictions) where _rn = 1
)
"""

LATEST_PREDICTIONS_SQL = "with " + LATEST_SQL + """
select batch_id, prediction_id, customer_id, predicted_at, spoilage_probability, risk_level,
  estimated_hours_left, confidence_score, cold_chain_breaks, alert_sent, alert_sent_at, alert_channel
from latest
"""

BATCH_RISK_SUMMARY_SQL = "with " + LATEST_SQL + """
select l.batch_id, l.customer_id, l.product_type, l.origin, l.destination, l.carrier, l.packaging_type,
  l.supplier_id, l.packaged_at, l.expires_at, l.actual_spoilage_at, l.was_spoiled, l.spoilage_type,
  l.quality_score, p.predicted_at as last_predicted_at, p.spoilage_probability, p.risk_level,
  p.estimated_hours_left, p.confidence_score, p.cold_chain_breaks, p.alert_sent, p.alert_sent_at,
  p.alert_channel
from spoilage_labels l left join latest p on l.batch_id = p.batch_id
"""

PREDICTION_TRUTH_SQL = "with " + LATEST_SQL + """
select l.batch_id, l.customer_id, l.product_type, l.was_spoiled, p.predicted_at as last_predicted_at,
  p.spoilage_probability,
  case when p.batch_id is null then null when p.spoilage_probability >= 0.5 then 1 else 0 end as predicted_spoiled,
  case when p.batch_id is null then 'UNPREDICTED'
    when p.spoilage_probability >= 0.5 and l.was_spoiled = 1 then 'TRUE_POSITIVE'
    when p.spoilage_probability >= 0.5 and l.was_spoiled = 0 then 'FALSE_POSITIVE'
    when p.spoilage_probability < 0.5 and l.was_spoiled = 0 then 'TRUE_NEGATIVE'
    when p.spoilage_probability < 0.5 and l.was_spoiled = 1 then 'FALSE_NEGATIVE' end as outcome_label,
  abs(p.spoilage_probability - l.was_spoiled) as absolute_error
from spoilage_labels l left join latest p on l.batch_id = p.batch_id
"""

ROUTE_RISK_SUMMARY_SQL = "with " + LATEST_SQL + """,
r as (
  select l.customer_id, l.origin, l.destination, count(*) as batch_count,
    avg(coalesce(p.spoilage_probability, 0)) as average_spoilage_probability,
    avg(coalesce(p.estimated_hours_left, 0)) as average_estimated_hours_left,
    count(*) filter (where p.risk_level = 'CRITICAL') as critical_batch_count,
    count(*) filter (where p.risk_level in ('HIGH', 'CRITICAL')) as high_risk_batch_count,
    count(*) filter (where l.was_spoiled = 1) as spoiled_batch_count,
    max(p.predicted_at) as last_predicted_at
  from spoilage_labels l left join latest p on l.batch_id = p.batch_id
  group by l.customer_id, l.origin, l.destination
)
select r.customer_id, r.origin, r.destination, o.latitude as origin_latitude, o.longitude as origin_longitude,
  d.latitude as destination_latitude, d.longitude as destination_longitude, batch_count,
  average_spoilage_probability, average_estimated_hours_left, critical_batch_count,
  high_risk_batch_count, spoiled_batch_count, last_predicted_at
from r left join route_locations o on r.origin = o.location_name
  left join route_locations d on r.destination = d.location_name
"""

_EVALUATED_SQL = LATEST_SQL + """,
ev as (
  select l.*, p.predicted_at as last_predicted_at, p.spoilage_probability as p,
    case when p.spoilage_probability >= 0.5 then 1 else 0 end as ps,
    abs(p.spoilage_probability - l.was_spoiled) as err
  from spoilage_labels l join latest p on l.batch_id = p.batch_id
)
"""

MODEL_PERFORMANCE_SUMMARY_SQL = "with " + _EVALUATED_SQL + """
select customer_id, product_type, count(*) as evaluated_batch_count,
  count(*) filter (where was_spoiled = 1) as spoiled_batch_count, avg(p) as mean_probability,
  avg(p) filter (where was_spoiled = 1) as mean_probability_spoiled,
  avg(p) filter (where was_spoiled = 0) as mean_probability_fresh,
  avg(err) as mean_absolute_error,
  count(*) filter (where ps = 1 and was_spoiled = 1) as true_positive,
  count(*) filter (where ps = 1 and was_spoiled = 0) as false_positive,
  count(*) filter (where ps = 0 and was_spoiled = 0) as true_negative,
  count(*) filter (where ps = 0 and was_spoiled = 1) as false_negative,
  (count(*) filter (where ps = was_spoiled))::double / count(*) as accuracy
from ev group by customer_id, product_type
"""

MODEL_PERFORMANCE_OVERVIEW_SQL = "with " + _EVALUATED_SQL + """,
a as (
  select customer_id, count(*) as n, avg(p) as mean_probability, avg(err) as mean_absolute_error,
    (count(*) filter (where ps = was_spoiled))::double / count(*) as accuracy,
    count(*) filter (where ps = 1 and was_spoiled = 1) as true_positive,
    count(*) filter (where ps = 1 and was_spoiled = 0) as false_positive,
    count(*) filter (where ps = 0 and was_spoiled = 0) as true_negative,
    count(*) filter (where ps = 0 and was_spoiled = 1) as false_negative
  from ev group by customer_id
)
select c.customer_id, coalesce(a.n, 0) as evaluated_batch_count, mean_probability, mean_absolute_error,
  accuracy, true_positive, false_positive, true_negative, false_negative
from customers c left join a on c.customer_id = a.customer_id
"""


def _classify_sql() -> str:
    from frostline.functions.settings import RESOLVED_SETTINGS_SQL
    return "with " + RESOLVED_SETTINGS_SQL + """
select p.prediction_id, p.customer_id, p.spoilage_probability,
  case when p.spoilage_probability >= 0.80 then 'CRITICAL' when p.spoilage_probability >= 0.60 then 'HIGH'
    when p.spoilage_probability >= 0.35 then 'MEDIUM' else 'LOW' end as risk_level,
  case when p.spoilage_probability >= coalesce(s.critical, 0.80) then 'CRITICAL'
    when p.spoilage_probability >= coalesce(s.high, 0.60) then 'HIGH'
    when p.spoilage_probability >= coalesce(s.medium, 0.35) then 'MEDIUM' else 'LOW' end as tenant_risk_level,
  floor(2 * abs(p.spoilage_probability - 0.5) * 10000 + 0.5) / 10000 as confidence_score
from spoilage_predictions p left join resolved_settings s on p.customer_id = s.customer_id
"""


CLASSIFY_RISK_SQL = _classify_sql()
