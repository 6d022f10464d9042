"""Per-tenant and per-shipment feeds: ranked, capped lists for dashboards and drill-down.

Every feed answers all tenants (or all shipments) at once with a ranking
window filtered to the cap; Spark runs the cap as a group limit on the map
side too, so a tenant or shipment with a huge history ships at most ``cap``
rows per map task.  The last sort key is always a unique id, so ranks are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import round_half_up
from frostline.operators.common import top_k_per_group
from frostline.operators.predictions import evaluated, labels_with_latest, route_rows

TENANT = ("customer_id",)
SHIPMENT = ("customer_id", "batch_id")
EVENT_COLUMNS = ("event_id", "customer_id", "batch_id", "device_id", "sensor_type", "reading_value",
                 "baseline_mean", "baseline_std", "deviation_score", "anomaly_type", "severity",
                 "detected_at", "acknowledged")
LOG_COLUMNS = ("log_id", "prediction_id", "customer_id", "batch_id", "channel", "delivery_status",
               "provider", "target", "error_message", "task_count", "attempted_at")
SENSOR_COLUMNS = ("temperature", "humidity", "ethylene", "co2", "nh3", "voc", "shock_g", "light_lux")


def scored_shipments(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Labels that have a prediction, with the latest prediction's figures."""
    j = labels_with_latest(labels, predictions, how="inner")
    return j.select("batch_id", "customer_id", "product_type", "origin", "destination", "carrier",
                    F.col("lp_spoilage_probability").alias("spoilage_probability"),
                    F.col("lp_risk_level").alias("risk_level"),
                    F.col("lp_estimated_hours_left").alias("estimated_hours_left"),
                    F.col("lp_predicted_at").alias("last_predicted_at"))


def risk_queue(labels: DataFrame, predictions: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each tenant's riskiest scored shipments, highest probability first."""
    rows = scored_shipments(labels, predictions)
    return top_k_per_group(rows, TENANT, [F.col("spoilage_probability").desc(), F.col("batch_id").asc()],
                           cap).withColumn("rank", F.col("rank").cast("int"))


def anomaly_feed(events: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each tenant's newest anomaly events, acknowledged ones included."""
    return top_k_per_group(events.select(*EVENT_COLUMNS), TENANT,
                           [F.col("detected_at").desc(), F.col("event_id").desc()], cap)


def telemetry_feed(readings: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each tenant's newest readings."""
    rows = readings.select("reading_id", "customer_id", "reading_at", "batch_id", "device_id",
                           "product_type", "temperature", "humidity")
    return top_k_per_group(rows, TENANT, [F.col("reading_at").desc(), F.col("reading_id").desc()], cap)


def performance_ranking(labels: DataFrame, predictions: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each tenant's products by evaluated scored shipments, with accuracy and error."""
    ev = evaluated(labels, predictions)
    agg = ev.groupBy("customer_id", "product_type").agg(
        F.count(F.lit(1)).alias("evaluated_batch_count"),
        F.avg((F.col("predicted_spoiled") == F.col("was_spoiled")).cast("double")).alias("accuracy"),
        F.avg("absolute_error").alias("mean_absolute_error"))
    return top_k_per_group(agg, TENANT, [F.col("evaluated_batch_count").desc(),
                                         F.col("product_type").asc()], cap)


def sensor_history(readings: DataFrame, cap: int | None = 120) -> DataFrame:
    """Each shipment's last ``cap`` readings, numbered from the oldest kept."""
    rows = readings.select("reading_id", *SHIPMENT, "reading_at", *SENSOR_COLUMNS)
    newest = top_k_per_group(rows, SHIPMENT, [F.col("reading_at").desc(), F.col("reading_id").desc()],
                             cap, rank_col="_newest")
    n = F.count(F.lit(1)).over(_shipment_window())
    return newest.withColumn("seq", (n - F.col("_newest") + 1).cast("int")).drop("_newest")


def _shipment_window():
    from pyspark.sql import Window
    return Window.partitionBy(*SHIPMENT)


def prediction_history(predictions: DataFrame, cap: int | None = 120) -> DataFrame:
    """Each shipment's first ``cap`` predictions in time order."""
    rows = predictions.select("prediction_id", *SHIPMENT, "predicted_at", "spoilage_probability",
                              "risk_level", "estimated_hours_left", "cold_chain_breaks")
    return top_k_per_group(rows, SHIPMENT, [F.col("predicted_at").asc(), F.col("prediction_id").asc()],
                           cap, rank_col="seq")


def batch_anomalies(events: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each shipment's newest anomaly events with baseline details."""
    return top_k_per_group(events.select(*EVENT_COLUMNS), SHIPMENT,
                           [F.col("detected_at").desc(), F.col("event_id").desc()], cap)


def batch_alert_log(log: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each shipment's newest alert delivery attempts (text left out)."""
    return top_k_per_group(log.select(*LOG_COLUMNS), SHIPMENT,
                           [F.col("attempted_at").desc(), F.col("log_id").desc()], cap)


def recent_alerts(log: DataFrame, cap: int | None = 20) -> DataFrame:
    """Each tenant's newest alert delivery attempts, whatever their age."""
    return top_k_per_group(log.select(*LOG_COLUMNS), TENANT,
                           [F.col("attempted_at").desc(), F.col("log_id").desc()], cap)


def recent_outcomes(labels: DataFrame, predictions: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each tenant's most recently scored shipments, predicted against actual."""
    from frostline.operators.predictions import _outcome
    ev = evaluated(labels, predictions)
    rows = ev.select("customer_id", "batch_id", "product_type", "last_predicted_at",
                     F.col("p").alias("spoilage_probability"), "was_spoiled", "predicted_spoiled",
                     _outcome(F.col("predicted_spoiled"), F.col("was_spoiled")).alias("outcome_label"),
                     "absolute_error")
    return top_k_per_group(rows, TENANT, [F.col("last_predicted_at").desc(), F.col("batch_id").asc()], cap)


def route_overview(labels: DataFrame, predictions: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each tenant's riskiest routes by mean probability, critical count and volume."""
    routes = route_rows(labels, predictions).select(
        "customer_id", "origin", "destination", "batch_count", "average_spoilage_probability",
        "critical_batch_count")
    return top_k_per_group(routes, TENANT, [
        F.col("average_spoilage_probability").desc(), F.col("critical_batch_count").desc(),
        F.col("batch_count").desc(), F.col("origin").asc(), F.col("destination").asc()], cap)


def route_nodes(labels: DataFrame, predictions: DataFrame, locations: DataFrame,
                cap: int | None = 50) -> DataFrame:
    """Location nodes of each tenant's mapped top routes, origin and destination roles apart."""
    routes = route_overview(labels, predictions, cap)
    loc = locations.select("location_name", "latitude", "longitude")
    mapped = (routes
              .join(loc.select(F.col("location_name").alias("origin")), "origin", "left_semi")
              .join(loc.select(F.col("location_name").alias("destination")), "destination", "left_semi"))
    ends = mapped.select("customer_id", "average_spoilage_probability",
                         F.inline(F.array(
                             F.struct(F.lit("origin").alias("role"), F.col("origin").alias("location_name")),
                             F.struct(F.lit("destination").alias("role"),
                                      F.col("destination").alias("location_name")))))
    nodes = ends.groupBy("customer_id", "role", "location_name").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.max("average_spoilage_probability").alias("peak_probability"))
    return nodes.join(loc, "location_name").select(
        "customer_id", "role", "location_name", "latitude", "longitude", "route_count", "peak_probability")


def training_run_history(customers: DataFrame, runs: DataFrame, cap: int = 20) -> DataFrame:
    """Each customer's newest training runs: its own plus the global ones.

    Global runs appear under every tenant, but only the newest ``cap`` of them
    can ever be shown, so they are reduced to one bounded array (a scalar
    subquery evaluated once) and attached to each customer.
    """
    cols = ["run_id", "status", "started_at", "completed_at", "model_version"]
    order = [F.col("started_at").desc(), F.col("run_id").desc()]
    glob = runs.filter(F.col("customer_id").isNull()).orderBy(*order).limit(cap)
    global_list = glob.select(F.collect_list(F.struct(*cols)).alias("g")).scalar()
    own = (customers.select("customer_id")
           .join(runs.filter(F.col("customer_id").isNotNull()).select("customer_id", *cols), "customer_id")
           .withColumn("scope", F.lit("customer")))
    shared = (customers.select("customer_id", F.explode(global_list).alias("r"))
              .select("customer_id", *[F.col(f"r.{c}").alias(c) for c in cols])
              .withColumn("scope", F.lit("global")))
    both = own.unionByName(shared)
    return top_k_per_group(both, TENANT, order, cap).select(
        "customer_id", "run_id", "scope", "status", "started_at", "completed_at", "model_version", "rank")


def tenant_kpis(labels: DataFrame, predictions: DataFrame, events: DataFrame, cap: int = 50) -> DataFrame:
    """Headline numbers per tenant from its capped risk and anomaly feeds."""
    risk = risk_queue(labels, predictions, cap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tracked_batches"),
        F.count_if(F.col("risk_level") == "CRITICAL").alias("critical_batches"),
        round_half_up(F.avg(F.coalesce("estimated_hours_left", F.lit(0.0))), 1).alias("mean_hours_left"))
    anomalies = anomaly_feed(events, cap).groupBy("customer_id").agg(
        F.count_if((F.col("acknowledged") == 0) & (F.col("severity") != "INFO")).alias("open_anomalies"))
    both = risk.join(anomalies, "customer_id", "full_outer")
    return both.select("customer_id",
                       F.coalesce("tracked_batches", F.lit(0)).cast("long").alias("tracked_batches"),
                       F.coalesce("critical_batches", F.lit(0)).cast("long").alias("critical_batches"),
                       "mean_hours_left",
                       F.coalesce("open_anomalies", F.lit(0)).cast("long").alias("open_anomalies"))


def attention_feed(labels: DataFrame, predictions: DataFrame, events: DataFrame,
                   per_kind: int = 4, total: int = 6) -> DataFrame:
    """Up to six items per tenant: newest anomalies first, then the riskiest shipments."""
    anomalies = anomaly_feed(events, per_kind).select(
        "customer_id", F.lit(0).alias("_kind"), "rank", F.lit("Anomaly").alias("category"),
        F.col("event_id").cast("string").alias("item_id"),
        F.format_string("%s spike on %s", F.col("sensor_type"), F.col("batch_id")).alias("title"),
        F.coalesce("severity", F.lit("INFO")).alias("badge"))
    risks = risk_queue(labels, predictions, per_kind).select(
        "customer_id", F.lit(1).alias("_kind"), "rank", F.lit("Risk").alias("category"),
        F.col("batch_id").alias("item_id"),
        F.concat_ws(" · ", F.col("batch_id"), F.col("product_type")).alias("title"),
        F.coalesce("risk_level", F.lit("LOW")).alias("badge"))
    items = anomalies.unionByName(risks)
    ranked = top_k_per_group(items, TENANT, [F.col("_kind").asc(), F.col("rank").asc()], total,
                             rank_col="position")
    return ranked.select("customer_id", F.col("position").cast("int").alias("position"), "category",
                         "item_id", "title", "badge")


def search_feeds(labels: DataFrame, predictions: DataFrame, level: str = "ALL",
                 text: str = " frost ") -> DataFrame:
    """Scored shipments filtered by risk level and a case-insensitive substring."""
    rows = scored_shipments(labels, predictions)
    needle = text.strip().lower()
    cond = F.lit(True)
    if level != "ALL":
        cond = cond & (F.col("risk_level") == F.lit(level))
    if needle:
        fields = F.array(*[F.lower(F.col(c)) for c in
                           ("batch_id", "product_type", "origin", "destination", "carrier")])
        cond = cond & F.exists(fields, lambda c: c.contains(F.lit(needle)))
    return rows.filter(cond).select("batch_id", "customer_id", "risk_level", "spoilage_probability",
                                    "product_type", "origin", "destination", "carrier")


def _matches(text: str, fields: tuple[str, ...]) -> Column:
    """Whether any field contains the text, whatever its case; an empty text always matches."""
    needle = text.strip().lower()
    found = F.array(*[F.coalesce(F.lower(F.col(c)).contains(F.lit(needle)), F.lit(False)) for c in fields])
    return F.array_contains(found, True) if needle else F.lit(True)


def search_anomalies(events: DataFrame, level: str = "CRITICAL", text: str = " Temp ") -> DataFrame:
    """Anomaly events of a severity whose shipment, sensor or rule contains the text."""
    of_level = F.lit(True) if level == "ALL" else F.upper("severity") == level
    return (events.filter(of_level & _matches(text, ("batch_id", "sensor_type", "anomaly_type")))
            .select("event_id", "customer_id", "batch_id", "sensor_type", "anomaly_type", "severity",
                    "reading_value", "detected_at", "acknowledged"))


def search_routes(labels: DataFrame, predictions: DataFrame, level: str = "ALL", text: str = " AR ") -> DataFrame:
    """Routes of a risk level whose ends or tenant contain the text.

    A route's level comes from its mean spoilage probability, shipments without a prediction counting as 0.
    """
    p = F.col("average_spoilage_probability")
    routes = (labels_with_latest(labels, predictions, how="left").groupBy("customer_id", "origin", "destination")
              .agg(F.count(F.lit(1)).alias("batch_count"),
                   F.avg(F.coalesce("lp_spoilage_probability", F.lit(0.0))).alias("average_spoilage_probability"))
              .withColumn("risk_level", F.when(p >= 0.80, "CRITICAL").when(p >= 0.60, "HIGH")
                          .when(p >= 0.35, "MEDIUM").otherwise("LOW")))
    of_level = F.lit(True) if level == "ALL" else F.col("risk_level") == level
    return routes.filter(of_level & _matches(text, ("origin", "destination", "customer_id")))


FEEDS = ("risk", "anomalies", "telemetry", "performance")


def feed_digests(customers: DataFrame, labels: DataFrame, predictions: DataFrame, events: DataFrame,
                 readings: DataFrame, cap: int = 50) -> DataFrame:
    """A one-sentence digest per customer and feed, from the capped feeds."""
    def summarise(feed: DataFrame, name: str, key: str, with_severity: bool = False) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("row_count"),
                F.min_by(F.col(key), F.col("rank")).alias("first_key")]
        out = feed.groupBy("customer_id").agg(*aggs).withColumn("feed", F.lit(name))
        if with_severity:
            sev = (feed.groupBy("customer_id", "severity")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("rank").alias("_first"))
                   .groupBy("customer_id")
                   .agg(F.min_by("severity", F.struct(-F.col("_n"), F.col("_first"))).alias("top_severity")))
            out = out.join(sev, "customer_id", "left")
        else:
            out = out.withColumn("top_severity", F.lit(None).cast("string"))
        return out.select("customer_id", "feed", "row_count", "first_key", "top_severity")

    parts = (summarise(risk_queue(labels, predictions, cap), "risk", "batch_id")
             .unionByName(summarise(anomaly_feed(events, cap), "anomalies", "batch_id", True))
             .unionByName(summarise(telemetry_feed(readings, cap), "telemetry", "batch_id"))
             .unionByName(summarise(performance_ranking(labels, predictions, cap), "performance",
                                    "product_type")))
    grid = customers.select("customer_id", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    out = grid.join(parts, ["customer_id", "feed"], "left")
    n = F.coalesce("row_count", F.lit(0)).cast("long")
    sentence = (F.when(n == 0, F.format_string("No %s rows are available for this customer yet.",
                                               F.col("feed")))
                .when(F.col("feed") == "anomalies",
                      F.format_string("%d anomaly events; newest on %s; most frequent severity %s.",
                                      n, F.col("first_key"), F.col("top_severity")))
                .when(F.col("feed") == "risk",
                      F.format_string("%d scored shipments; riskiest is %s.", n, F.col("first_key")))
                .when(F.col("feed") == "telemetry",
                      F.format_string("%d recent readings; newest from %s.", n, F.col("first_key")))
                .otherwise(F.format_string("%d products evaluated; most evaluated is %s.", n,
                                           F.col("first_key"))))
    return out.select("customer_id", "feed", n.alias("row_count"), "first_key", "top_severity",
                      sentence.alias("sentence"))


def trend_series(readings: DataFrame, predictions: DataFrame, sensor_cap: int = 120,
                 prediction_cap: int = 120) -> DataFrame:
    """Chart points per shipment: recent readings and early predictions, oldest first."""
    sensors = sensor_history(readings, sensor_cap).select(
        *SHIPMENT, F.lit("sensor").alias("series"), "seq",
        F.date_format("reading_at", "HH:mm").alias("label"),
        F.coalesce("temperature", F.lit(0.0)).alias("temperature"),
        F.coalesce("humidity", F.lit(0.0)).alias("humidity"),
        F.lit(None).cast("int").alias("probability_pct"))
    preds = prediction_history(predictions, prediction_cap).select(
        *SHIPMENT, F.lit("prediction").alias("series"), "seq",
        F.date_format("predicted_at", "HH:mm").alias("label"),
        F.lit(None).cast("double").alias("temperature"), F.lit(None).cast("double").alias("humidity"),
        round_half_up(F.col("spoilage_probability") * F.lit(100.0), 0).cast("int").alias("probability_pct"))
    return sensors.unionByName(preds).withColumn("seq", F.col("seq").cast("int"))


# Reference SQL (DuckDB).
def _latest():
    from frostline.operators.predictions import LATEST_SQL
    return LATEST_SQL


_SCORED = """,
scored as (
  select l.batch_id, l.customer_id, l.product_type, l.origin, l.destination, l.carrier, l.was_spoiled,
    p.spoilage_probability, p.risk_level, p.estimated_hours_left, p.predicted_at as last_predicted_at
  from spoilage_labels l join latest p on l.batch_id = p.batch_id
)
"""

RISK_QUEUE_SQL = "with " + _latest() + _SCORED + """
select * from (
  select customer_id, batch_id, product_type, origin, destination, carrier, spoilage_probability, risk_level,
    estimated_hours_left, last_predicted_at,
    (row_number() over (partition by customer_id order by spoilage_probability desc, batch_id))::int as rank
  from scored) where rank <= 50
"""

_EV = ("event_id, customer_id, batch_id, device_id, sensor_type, reading_value, baseline_mean, baseline_std, "
       "deviation_score, anomaly_type, severity, detected_at, acknowledged")
_LOG = ("log_id, prediction_id, customer_id, batch_id, channel, delivery_status, provider, target, "
        "error_message, task_count, attempted_at")

ANOMALY_FEED_SQL = f"""
select * from (select {_EV},
  (row_number() over (partition by customer_id order by detected_at desc, event_id desc))::int as rank
  from anomaly_events) where rank <= 50
"""

TELEMETRY_FEED_SQL = """
select * from (select reading_id, customer_id, reading_at, batch_id, device_id, product_type, temperature, humidity,
  (row_number() over (partition by customer_id order by reading_at desc, reading_id desc))::int as rank
  from sensor_readings) where rank <= 50
"""

PERFORMANCE_RANKING_SQL = "with " + _latest() + _SCORED + """,
a as (
  select customer_id, product_type, count(*) as evaluated_batch_count,
    avg(case when (case when spoilage_probability >= 0.5 then 1 else 0 end) = was_spoiled then 1.0 else 0.0 end) as accuracy,
    avg(abs(spoilage_probability - was_spoiled)) as mean_absolute_error
  from scored group by customer_id, product_type
)
select * from (select *, (row_number() over (partition by customer_id
  order by evaluated_batch_count desc, product_type))::int as rank from a) where rank <= 50
"""

SENSOR_HISTORY_SQL = """
with k as (
  select reading_id, customer_id, batch_id, reading_at, temperature, humidity, ethylene, co2, nh3, voc,
    shock_g, light_lux,
    row_number() over (partition by customer_id, batch_id order by reading_at desc, reading_id desc) as nr
  from sensor_readings)
select * exclude (nr), (row_number() over (partition by customer_id, batch_id order by reading_at, reading_id))::int as seq
from k where nr <= 120
"""

PREDICTION_HISTORY_SQL = """
select * from (select prediction_id, customer_id, batch_id, predicted_at, spoilage_probability, risk_level,
  estimated_hours_left, cold_chain_breaks,
  (row_number() over (partition by customer_id, batch_id order by predicted_at, prediction_id))::int as seq
  from spoilage_predictions) where seq <= 120
"""

BATCH_ANOMALIES_SQL = f"""
select * from (select {_EV},
  (row_number() over (partition by customer_id, batch_id order by detected_at desc, event_id desc))::int as rank
  from anomaly_events) where rank <= 50
"""

BATCH_ALERT_LOG_SQL = f"""
select * from (select {_LOG},
  (row_number() over (partition by customer_id, batch_id order by attempted_at desc, log_id desc))::int as rank
  from alert_dispatch_log) where rank <= 50
"""

RECENT_ALERTS_SQL = f"""
select * from (select {_LOG},
  (row_number() over (partition by customer_id order by attempted_at desc, log_id desc))::int as rank
  from alert_dispatch_log) where rank <= 20
"""

RECENT_OUTCOMES_SQL = "with " + _latest() + _SCORED + """
select * from (
  select customer_id, batch_id, product_type, last_predicted_at, spoilage_probability, was_spoiled,
    case when spoilage_probability >= 0.5 then 1 else 0 end as predicted_spoiled,
    case when spoilage_probability >= 0.5 and was_spoiled = 1 then 'TRUE_POSITIVE'
      when spoilage_probability >= 0.5 and was_spoiled = 0 then 'FALSE_POSITIVE'
      when spoilage_probability < 0.5 and was_spoiled = 0 then 'TRUE_NEGATIVE'
      else 'FALSE_NEGATIVE' end as outcome_label,
    abs(spoilage_probability - was_spoiled) as absolute_error,
    (row_number() over (partition by customer_id order by last_predicted_at desc, batch_id))::int as rank
  from scored) where rank <= 50
"""

_ROUTES = """,
routes as (
  select l.customer_id, l.origin, l.destination, count(*) as batch_count,
    avg(coalesce(p.spoilage_probability, 0)) as average_spoilage_probability,
    count(*) filter (where p.risk_level = 'CRITICAL') as critical_batch_count
  from spoilage_labels l left join latest p on l.batch_id = p.batch_id
  group by l.customer_id, l.origin, l.destination
),
top_routes as (
  select * from (select *, (row_number() over (partition by customer_id order by average_spoilage_probability desc,
    critical_batch_count desc, batch_count desc, origin, destination))::int as rank from routes) where rank <= 50
)
"""

ROUTE_OVERVIEW_SQL = "with " + _latest() + _ROUTES + "select * from top_routes"

ROUTE_NODES_SQL = "with " + _latest() + _ROUTES + """,
mapped as (
  select t.* from top_routes t
  where t.origin in (select location_name from route_locations)
    and t.destination in (select location_name from route_locations)
),
ends as (
  select customer_id, 'origin' as role, origin as location_name, average_spoilage_probability from mapped
  union all
  select customer_id, 'destination', destination, average_spoilage_probability from mapped
)
select e.customer_id, e.role, e.location_name, any_value(r.latitude) as latitude,
  any_value(r.longitude) as longitude, count(*) as route_count,
  max(average_spoilage_probability) as peak_probability
from ends e join route_locations r on e.location_name = r.location_name
group by e.customer_id, e.role, e.location_name
"""

TRAINING_RUN_HISTORY_SQL = """
with runs as (
  select c.customer_id, r.run_id, case when r.customer_id is null then 'global' else 'customer' end as scope,
    r.status, r.started_at, r.completed_at, r.model_version
  from customers c join training_runs r on r.customer_id = c.customer_id or r.customer_id is null
)
select * from (select *, (row_number() over (partition by customer_id order by started_at desc, run_id desc))::int
  as rank from runs) where rank <= 20
"""

TENANT_KPIS_SQL = "with " + _latest() + _SCORED + """,
risk as (
  select * from (select *, row_number() over (partition by customer_id order by spoilage_probability desc, batch_id) as rk
  from scored) where rk <= 50
),
ra as (
  select customer_id, count(*) as tracked_batches, count(*) filter (where risk_level = 'CRITICAL') as critical_batches,
    floor(avg(coalesce(estimated_hours_left, 0)) * 10 + 0.5) / 10 as mean_hours_left
  from risk group by customer_id
),
an as (
  select * from (select *, row_number() over (partition by customer_id order by detected_at desc, event_id desc) as rk
  from anomaly_events) where rk <= 50
),
aa as (
  select customer_id, count(*) filter (where acknowledged = 0 and severity <> 'INFO') as open_anomalies
  from an group by customer_id
)
select coalesce(ra.customer_id, aa.customer_id) as customer_id, coalesce(tracked_batches, 0) as tracked_batches,
  coalesce(critical_batches, 0) as critical_batches, mean_hours_left, coalesce(open_anomalies, 0) as open_anomalies
from ra full outer join aa on ra.customer_id = aa.customer_id
"""

ATTENTION_FEED_SQL = "with " + _latest() + _SCORED + """,
a as (
  select customer_id, 0 as kind, row_number() over (partition by customer_id order by detected_at desc, event_id desc) as rk,
    'Anomaly' as category, event_id::varchar as item_id, sensor_type || ' spike on ' || batch_id as title,
    coalesce(severity, 'INFO') as badge
  from anomaly_events
),
r as (
  select customer_id, 1 as kind, row_number() over (partition by customer_id order by spoilage_probability desc, batch_id) as rk,
    'Risk' as category, batch_id as item_id, batch_id || ' · ' || product_type as title,
    coalesce(risk_level, 'LOW') as badge
  from scored
),
items as (select * from a where rk <= 4 union all select * from r where rk <= 4)
select * from (select customer_id, (row_number() over (partition by customer_id order by kind, rk))::int as position,
  category, item_id, title, badge from items) where position <= 6
"""

SEARCH_FEEDS_SQL = "with " + _latest() + _SCORED + """
select batch_id, customer_id, risk_level, spoilage_probability, product_type, origin, destination, carrier
from scored
where contains(lower(batch_id), 'frost') or contains(lower(product_type), 'frost') or contains(lower(origin), 'frost')
  or contains(lower(destination), 'frost') or contains(lower(carrier), 'frost')
"""

TREND_SERIES_SQL = """
with s as (
  select customer_id, batch_id, reading_at, temperature, humidity,
    row_number() over (partition by customer_id, batch_id order by reading_at desc, reading_id desc) as nr,
    reading_id
  from sensor_readings
),
sk as (
  select customer_id, batch_id, 'sensor' as series,
    (row_number() over (partition by customer_id, batch_id order by reading_at, reading_id))::int as seq,
    strftime(reading_at, '%H:%M') as label, coalesce(temperature, 0) as temperature,
    coalesce(humidity, 0) as humidity, null::int as probability_pct
  from s where nr <= 120
),
p as (
  select customer_id, batch_id, 'prediction' as series,
    (row_number() over (partition by customer_id, batch_id order by predicted_at, prediction_id))::int as seq,
    strftime(predicted_at, '%H:%M') as label, null::double as temperature, null::double as humidity,
    floor(spoilage_probability * 100 + 0.5)::int as probability_pct
  from spoilage_predictions
)
select * from sk union all select * from p where seq <= 120
"""

FEED_DIGEST_COUNTS_SQL = "with " + _latest() + _SCORED + """,
risk as (select customer_id, batch_id as k, row_number() over (partition by customer_id order by spoilage_probability desc, batch_id) as rk from scored),
an as (select customer_id, batch_id as k, severity, row_number() over (partition by customer_id order by detected_at desc, event_id desc) as rk from anomaly_events),
tel as (select customer_id, batch_id as k, row_number() over (partition by customer_id order by reading_at desc, reading_id desc) as rk from sensor_readings),
perf_a as (select customer_id, product_type as k, count(*) as n from scored group by customer_id, product_type),
perf as (select customer_id, k, row_number() over (partition by customer_id order by n desc, k) as rk from perf_a),
sev as (
  select customer_id, severity, count(*) as n, min(rk) as first_rk from an where rk <= 50 group by customer_id, severity
),
top_sev as (select customer_id, arg_min(severity, (-n, first_rk)) as top_severity from sev group by customer_id),
parts as (
  select customer_id, 'risk' as feed, count(*) as row_count, arg_min(k, rk) as first_key, null as top_severity from risk where rk <= 50 group by customer_id
  union all select a.customer_id, 'anomalies', count(*), arg_min(k, rk), any_value(t.top_severity) from an a join top_sev t on a.customer_id = t.customer_id where rk <= 50 group by a.customer_id
  union all select customer_id, 'telemetry', count(*), arg_min(k, rk), null from tel where rk <= 50 group by customer_id
  union all select customer_id, 'performance', count(*), arg_min(k, rk), null from perf where rk <= 50 group by customer_id
),
grid as (select c.customer_id, f.feed from customers c, (values ('risk'), ('anomalies'), ('telemetry'), ('performance')) f(feed))
select g.customer_id, g.feed, coalesce(p.row_count, 0) as row_count, p.first_key, p.top_severity
from grid g left join parts p on g.customer_id = p.customer_id and g.feed = p.feed
"""
