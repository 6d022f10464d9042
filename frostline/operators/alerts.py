"""Alert routing: tasks, cooldown, per-channel dispatch log, delivery outcomes and texts.

A prediction becomes an alert candidate when its tenant-band risk is MEDIUM
or above.  Each candidate raises one to three tasks.  The cooldown is a
recurrence per shipment: a candidate is suppressed while the shipment's last
*delivered* passing alert is less than ``cooldownMinutes`` earlier.  Only
delivered passes restart the clock, so each decision depends on the earlier
ones and cannot be written as a fixed window; ``apply_cooldown`` cuts a
shipment's time into spans, so that even one with most of the alerts is
decided by many tasks.
Delivery receipts are an input table, because the log records what the
channels reported.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import banded_risk_level, risk_rank, utc_ts
from frostline.functions.constants import (
    CHANNELS,
    DELIVERY_CHANNELS,
    TASK_LOGISTICS,
    TASK_NOTIFY,
    TASK_QUALITY,
)
from frostline.functions.settings import ALERT_FIELDS, RISK_FIELDS, with_settings

SHIPMENT = ("customer_id", "batch_id")
#: A stretch of a shipment's time, named by its first microsecond.
SPAN = (*SHIPMENT, "span")
DEFAULT_AS_OF = dt.datetime(2026, 5, 4, 0, 0, 0)
#: The cooldown clock of a shipment without any delivered alert, in microseconds.
NEVER = -2**62
RECEIPT_SCHEMA = "prediction_id long, channel string, delivery_status string"


def with_tenant_risk(predictions: DataFrame, settings: DataFrame) -> DataFrame:
    """Predictions with the tenant's risk band, alert settings and task flags."""
    df = with_settings(predictions, settings, RISK_FIELDS + ALERT_FIELDS)
    p = F.col("spoilage_probability")
    level = banded_risk_level(p, "critical", "high", "medium")
    hours = F.coalesce(F.col("estimated_hours_left"), F.lit(0.0))
    return (df.withColumn("tenant_risk_level", level)
            .withColumn("_logistics", (level == "CRITICAL") & (hours < F.col("logistics_hours_left_trigger")))
            .withColumn("_quality", level.isin("HIGH", "CRITICAL"))
            .withColumn("_notify", level.isin("MEDIUM", "HIGH", "CRITICAL")))


def task_list() -> Column:
    return F.array_compact(F.array(
        F.when(F.col("_logistics"), F.lit(TASK_LOGISTICS)),
        F.when(F.col("_quality"), F.lit(TASK_QUALITY)),
        F.when(F.col("_notify"), F.lit(TASK_NOTIFY))))


def route_alert_tasks(predictions: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per prediction and raised task, in routing order."""
    df = with_tenant_risk(predictions, settings)
    return df.select("prediction_id", "customer_id", "batch_id",
                     F.posexplode(task_list()).alias("_pos", "task")).select(
        "prediction_id", "customer_id", "batch_id", "task", (F.col("_pos") + 1).cast("int").alias("task_rank"))


def alert_candidates(predictions: DataFrame, settings: DataFrame) -> DataFrame:
    """Predictions whose tenant risk is MEDIUM or above, with their tasks."""
    df = with_tenant_risk(predictions, settings)
    return (df.filter(risk_rank("tenant_risk_level") >= 1)
            .withColumn("tasks", task_list())
            .withColumn("task_count", F.size("tasks").cast("int")))


def with_receipts(candidates: DataFrame, receipts: DataFrame) -> DataFrame:
    """Attach each channel's reported status; a disabled channel is ``skipped``.

    A channel with no receipt counts as failed.  ``would_deliver`` is true when
    slack or email would succeed, which is what restarts the cooldown clock.
    """
    pivot = (receipts.filter(F.col("channel").isin(*CHANNELS))
             .groupBy("prediction_id")
             .agg(*[F.max(F.when(F.col("channel") == c, F.col("delivery_status"))).alias(f"_r_{c}")
                    for c in CHANNELS]))
    df = candidates.join(pivot, "prediction_id", "left")
    agent = F.coalesce(F.col("_r_agent"), F.lit("failed"))
    slack = F.when(~F.col("slack_enabled"), F.lit("skipped")).otherwise(
        F.coalesce(F.col("_r_slack"), F.lit("failed")))
    email = F.when(~F.col("email_enabled"), F.lit("skipped")).otherwise(
        F.coalesce(F.col("_r_email"), F.lit("failed")))
    return (df.withColumn("agent_status", agent).withColumn("slack_status", slack)
            .withColumn("email_status", email)
            .withColumn("would_deliver", (slack == "sent") | (email == "sent"))
            .drop(*[f"_r_{c}" for c in CHANNELS]))


def _span_outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each span leaves its shipment's cooldown clock, for every state it may begin in.

    The clock is the time of the last delivered alert. If it is at most ``until`` when
    the span begins, it is ``clock`` when the span ends. Of a span's rows, the one with
    the smallest sufficient ``until`` holds; without one the clock stays as it was.
    """
    columns = [*SPAN, "until", "clock"]
    key, reach, runs = None, NEVER, deque()

    def outcomes():
        ends = [(*key, until, clock) for states, clock in runs for until in states]
        return ends or [(*key, NEVER, NEVER)]

    for pdf in batches:
        done = []
        for *at, t, deliver, cooldown in zip(*[pdf[c] for c in (*SPAN, "t", "would_deliver", "cooldown_us")]):
            if at != key:
                done += outcomes() if key else []
                key, reach, runs = at, NEVER, deque()
            if not deliver:
                continue
            # Clocks up to here let the alert pass, and agree from then on. Those that enter
            # the span are older than it; ``runs`` holds the others, oldest clock first.
            latest, states = t - cooldown, []
            if latest > reach and reach < key[-1]:
                states.append(latest)
                reach = latest
            while runs and runs[0][1] <= latest:
                states += runs.popleft()[0]
            if states:
                runs.append((states, t))
        yield pd.DataFrame(done, columns=columns)
    if key:
        yield pd.DataFrame(outcomes(), columns=columns)


def _clock_before_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow each shipment's clock through its spans: the clock as each span begins."""
    key, clock, after = None, NEVER, None
    for pdf in batches:
        begins = []
        for *at, until, ends in zip(*[pdf[c] for c in (*SPAN, "until", "clock")]):
            if at != key:
                same_shipment = key is not None and at[:-1] == key[:-1]
                clock = NEVER if not same_shipment else clock if after is None else after
                key, after = at, None
                begins.append((*at, clock))
            if after is None and clock <= until:
                after = ends
        yield pd.DataFrame(begins, columns=[*SPAN, "clock"])


def _decide_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide each span's candidates in order of time, from the clock as the span begins."""
    key, clock = None, NEVER
    for pdf in batches:
        decided = []
        for *at, begins, number, t, deliver, cooldown in zip(
                *[pdf[c] for c in (*SPAN, "clock", "prediction_id", "t", "would_deliver", "cooldown_us")]):
            if at != key:
                key, clock = at, begins
            passes = t - clock >= cooldown
            if passes and deliver:
                clock = t
            decided.append((number, "pass" if passes else "suppress", passes and deliver))
        yield pd.DataFrame(decided, columns=["prediction_id", "decision", "delivered"])


def apply_cooldown(candidates: DataFrame, span: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Decide pass or suppress for every candidate (needs ``would_deliver``).

    Each decision depends on the shipment's earlier ones, yet no task decides a whole
    shipment. Time is cut into spans that are handled side by side: each span works
    out where it would leave the cooldown clock for every state it may begin in; these
    few rows are followed from span to span; then each span decides its candidates
    from the clock that it really begins with. All three steps stream through sorted
    partitions. The length of a span changes no decision.
    """
    span_us = span // dt.timedelta(microseconds=1)
    t = F.unix_micros("predicted_at")
    narrow = candidates.select(
        "prediction_id", *SHIPMENT, t.alias("t"), F.coalesce("would_deliver", F.lit(False)).alias("would_deliver"),
        F.ceil(F.greatest(F.col("cooldown_minutes"), F.lit(0)) * F.lit(60_000_000.0)).cast("long").alias("cooldown_us"),
        (t - F.pmod(t, F.lit(span_us))).alias("span"))
    keys = "customer_id string, batch_id string, span long"
    outcomes = (narrow.repartition(*SPAN).sortWithinPartitions(*SPAN, "t", "prediction_id")
                .mapInPandas(_span_outcomes, f"{keys}, until long, clock long"))
    begins = (outcomes.repartition(*SHIPMENT).sortWithinPartitions(*SPAN, "until")
              .mapInPandas(_clock_before_spans, f"{keys}, clock long"))
    same_span = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SPAN]
    decided = (narrow.alias("n").join(begins.alias("b"), same_span).select("n.*", "b.clock")
               .repartition(*SPAN).sortWithinPartitions(*SPAN, "t", "prediction_id")
               .mapInPandas(_decide_spans, "prediction_id long, decision string, delivered boolean"))
    return candidates.join(decided, "prediction_id")


def alert_cooldown(predictions: DataFrame, settings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Cooldown decision and delivery flag for every alert candidate."""
    decided = apply_cooldown(with_receipts(alert_candidates(predictions, settings), receipts))
    return decided.select("prediction_id", "customer_id", "batch_id", "predicted_at", "decision", "delivered")


def dispatch_rows(decided: DataFrame) -> DataFrame:
    """Per-channel log rows: one cooldown row when suppressed, else agent, slack, email."""
    passed = F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(i + 1).alias("position"),
                                F.col(f"{c}_status").alias("delivery_status"),
                                F.col("task_count").alias("task_count"))
                       for i, c in enumerate(CHANNELS)])
    suppressed = F.array(F.struct(F.lit("cooldown").alias("channel"), F.lit(1).alias("position"),
                                  F.lit("suppressed").alias("delivery_status"),
                                  F.lit(0).alias("task_count")))
    rows = F.when(F.col("decision") == "suppress", suppressed).otherwise(passed)
    return decided.select("*", F.inline(rows).alias("channel", "position", "delivery_status", "_tc")).drop(
        "task_count").withColumnRenamed("_tc", "task_count").withColumn(
        "position", F.col("position").cast("int")).withColumn("task_count", F.col("task_count").cast("int"))


def dispatch_outbox(predictions: DataFrame, settings: DataFrame, receipts: DataFrame) -> DataFrame:
    """The per-channel log rows of every candidate after the cooldown."""
    decided = apply_cooldown(with_receipts(alert_candidates(predictions, settings), receipts))
    return dispatch_rows(decided).select("prediction_id", "customer_id", "batch_id", "channel", "position",
                                         "delivery_status", "task_count")


def delivery_outcomes(log: DataFrame) -> DataFrame:
    """Per logged prediction: delivered or not, through which channels, failures and attempts."""
    counted = (F.col("channel").isin(*DELIVERY_CHANNELS)) & (F.col("delivery_status") == "sent")
    rows = log.filter(F.col("prediction_id").isNotNull())
    per_channel = (rows.filter(counted).groupBy("prediction_id", "channel")
                   .agg(F.min(F.struct("attempted_at", "log_id")).alias("_first")))
    channels = (per_channel.groupBy("prediction_id")
                .agg(F.sort_array(F.collect_list(F.struct(F.col("_first"), F.col("channel")))).alias("_c"))
                .select("prediction_id",
                        F.array_join(F.transform("_c", lambda x: x["channel"]), ",").alias("alert_channel"),
                        F.col("_c")[0]["_first"]["attempted_at"].alias("first_sent_at")))
    totals = rows.groupBy("prediction_id").agg(
        F.max(counted.cast("int")).alias("alert_sent"),
        F.count_if(F.col("delivery_status") == "failed").alias("failed_count"),
        F.count(F.lit(1)).alias("attempt_count"))
    return totals.join(channels, "prediction_id", "left").select(
        "prediction_id", F.col("alert_sent").cast("int").alias("alert_sent"), "alert_channel",
        "failed_count", "attempt_count", "first_sent_at")


def mark_alerts_sent(predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Predictions' alert fields updated from successful deliveries; others keep theirs."""
    outcomes = delivery_outcomes(log).filter(F.col("alert_sent") == 1).select(
        "prediction_id", F.col("first_sent_at").alias("_at"), F.col("alert_channel").alias("_ch"))
    j = predictions.join(outcomes, "prediction_id", "left")
    hit = F.col("_at").isNotNull()
    return j.select(
        "prediction_id", F.when(hit, F.lit(1)).otherwise(F.col("alert_sent")).cast("int").alias("alert_sent"),
        F.when(hit, F.col("_at")).otherwise(F.col("alert_sent_at")).alias("alert_sent_at"),
        F.when(hit, F.col("_ch")).otherwise(F.col("alert_channel")).alias("alert_channel"))


def _window_rows(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    start = as_of - dt.timedelta(days=7)
    return log.filter(F.col("attempted_at") >= utc_ts(start))


def _activity_measures() -> list[Column]:
    status = F.col("delivery_status")
    return [F.count(F.lit(1)).alias("total_attempts"), F.count_if(status == "sent").alias("sent_count"),
            F.count_if(status == "failed").alias("failed_count"),
            F.count_if(status == "skipped").alias("skipped_count"),
            F.count_if(status == "suppressed").alias("suppressed_count"),
            F.max("attempted_at").alias("last_attempt_at")]


def alert_activity_overview(customers: DataFrame, log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's alert attempts since ``as_of - 7 days`` (no upper bound)."""
    agg = _window_rows(log, as_of).groupBy("customer_id").agg(*_activity_measures())
    out = customers.select("customer_id").join(agg, "customer_id", "left")
    counts = ("total_attempts", "sent_count", "failed_count", "skipped_count", "suppressed_count")
    return out.select("customer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                      "last_attempt_at")


def alert_channel_breakdown(log: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last week's attempts per tenant and channel, channels ranked by volume."""
    agg = _window_rows(log, as_of).groupBy("customer_id", "channel").agg(*_activity_measures())
    w = Window.partitionBy("customer_id").orderBy(F.col("total_attempts").desc(), F.col("channel").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def scored_readings(candidates: DataFrame, readings: DataFrame) -> DataFrame:
    """The reading that each prediction was made on: prediction_id, reading_id.

    That is the shipment's newest reading at or before the prediction, of equal
    times the one with the greatest id. Predictions without one are left out. A
    shipment is handled day by day; earlier days hand on only their newest reading.
    """
    day = F.to_date("at").alias("day")
    known = readings.select(*SHIPMENT, F.col("reading_at").alias("at"), F.lit(0).alias("kind"), "reading_id",
                            F.lit(None).cast("long").alias("prediction_id"))
    asked = candidates.select(*SHIPMENT, F.col("predicted_at").alias("at"), F.lit(1).alias("kind"),
                              F.lit(None).cast("long").alias("reading_id"), "prediction_id")
    rows = known.unionByName(asked).select("*", day)
    so_far = Window.partitionBy(*SHIPMENT, "day").orderBy("at", "kind", F.col("reading_id").asc_nulls_last())
    newest = rows.groupBy(*SHIPMENT, "day").agg(
        F.max_by("reading_id", F.when(F.col("kind") == 0, F.struct("at", "reading_id"))).alias("_newest"))
    before = Window.partitionBy(*SHIPMENT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select(*SHIPMENT, "day", F.last("_newest", ignorenulls=True).over(before).alias("_earlier"))
    last = F.last("reading_id", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_last", last).where("kind = 1").join(carried, [*SHIPMENT, "day"])
            .select("prediction_id", F.coalesce("_last", "_earlier").alias("reading_id")).where("reading_id is not null"))


#: What each task asks of the person who reads the alert.
INSTRUCTIONS = {
    TASK_LOGISTICS: "find a faster route or a cold store on the way",
    TASK_QUALITY: "have the goods inspected and file the result",
    TASK_NOTIFY: "let the customer and the control room know",
}
TEXT_ANOMALIES = 5


def _words(anomaly: Column) -> Column:
    """An anomaly as a reader wants it: ``temperature 9.4 (threshold breach, critical)``."""
    return F.format_string("%s %s (%s, %s)", anomaly["sensor_type"],
                           F.round(anomaly["reading_value"], 1).cast("string"),
                           F.translate(anomaly["anomaly_type"], "_", " "), F.lower(anomaly["severity"]))


def alert_context(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """The alert record of each candidate: everything its texts say, worked out once.

    ``headline`` names the shipment and its risk, ``todo`` holds one instruction per
    task, ``evidence`` the anomalies by severity, each in words and with its distance
    from normal, and ``origin`` says which logger and model the alert rests on.

    ``events`` are the anomaly events detected on the reading that was scored, with
    the prediction's id (see ``scored_readings``) and their severity order in
    ``position``; at most fifteen per reading, so the array is bounded.
    """
    event = F.struct("sensor_type", "reading_value", "anomaly_type", "severity")
    finding = F.struct("position", "severity", _words(event).alias("words"),
                       F.round("deviation_score", 1).alias("from_normal"))
    evidence = events.groupBy("prediction_id").agg(F.sort_array(F.collect_list(finding)).alias("_evidence"))
    steps = F.create_map(*[F.lit(x) for pair in INSTRUCTIONS.items() for x in pair])
    none = F.array().cast("array<struct<position:int,severity:string,words:string,from_normal:double>>")
    record = F.struct(
        F.struct("batch_id", "product_type", F.col("tenant_risk_level").alias("risk"),
                 F.round(F.col("spoilage_probability") * F.lit(100.0)).cast("int").alias("percent_likely"),
                 F.round("estimated_hours_left", 1).alias("hours_left")).alias("headline"),
        F.transform("tasks", lambda task: steps[task]).alias("todo"),
        F.coalesce("_evidence", none).alias("evidence"),
        F.struct("device_id", "customer_id", "predicted_at", "model_version", "cold_chain_breaks").alias("origin"))
    return candidates.join(evidence, "prediction_id", "left").select(
        "prediction_id", "customer_id", "batch_id", "tasks", record.alias("context"))


def _likely() -> Column:
    return F.format_string("%d %% likely to spoil", "context.headline.percent_likely")


def alert_text(contexts: DataFrame) -> DataFrame:
    """Short alert text for a phone screen: what to do comes first, then how bad it is and what was measured."""
    headline = F.col("context.headline")
    hours = F.coalesce(F.concat(headline["hours_left"].cast("string"), F.lit(" h")), F.lit("unknown"))
    measured = F.array_join(F.slice("context.evidence.words", 1, TEXT_ANOMALIES), ", ")
    lines = F.array_compact(F.array(
        F.concat(headline["batch_id"], F.lit(" - please "), F.array_join("context.todo", "; ")),
        F.concat_ws(", ", F.concat(headline["risk"], F.lit(" risk")), _likely(), F.concat(F.lit("shelf life "), hours)),
        F.when(F.size("context.evidence") > 0, F.concat(F.lit("Out of range: "), measured))))
    return contexts.withColumn("alert_text", F.array_join(lines, "\n"))


def alert_messages(texts: DataFrame) -> DataFrame:
    """Email subject and body and the chat message for each alert.

    The chat message is the short text. The email adds what someone needs who looks
    into the case: every anomaly with its distance from normal, and the record's origin.
    """
    headline, origin = F.col("context.headline"), F.col("context.origin")
    subject = F.concat_ws(" ", headline["product_type"], F.lit("shipment"),
                          F.concat(headline["batch_id"], F.lit(":")), _likely())
    evidence = F.array_join(F.transform("context.evidence", lambda found: F.concat(
        F.lit("* "), found["words"],
        F.when(found["from_normal"].isNull(), "").otherwise(
            F.format_string(", %.1f from normal", found["from_normal"])))), "\n")
    source = F.format_string("Logger %s of tenant %s, scored %s by model %s after %d cold-chain breaks.",
                             origin["device_id"], origin["customer_id"],
                             F.date_format(origin["predicted_at"], "yyyy-MM-dd HH:mm:ss XXX"), origin["model_version"],
                             origin["cold_chain_breaks"])
    body = F.array_join(F.array_compact(F.array(
        F.col("alert_text"), F.when(F.size("context.evidence") > 0, evidence), source)), "\n\n")
    return texts.select("prediction_id", "customer_id", "batch_id", subject.alias("email_subject"),
                        body.alias("email_body"), F.col("alert_text").alias("chat_message"))


# Reference SQL (DuckDB).
def _settings_cte() -> str:
    from frostline.functions.settings import RESOLVED_SETTINGS_SQL
    return RESOLVED_SETTINGS_SQL


ROUTE_ALERT_TASKS_SQL = "with " + _settings_cte() + """,
p as (
  select p.prediction_id, p.customer_id, p.batch_id, coalesce(p.estimated_hours_left, 0) as h,
    coalesce(s.logistics_hours_left_trigger, 12) as trig,
    case when p.spoilage_probability >= coalesce(s.critical, 0.80) then 3
      when p.spoilage_probability >= coalesce(s.high, 0.60) then 2
      when p.spoilage_probability >= coalesce(s.medium, 0.35) then 1 else 0 end as lvl
  from spoilage_predictions p left join resolved_settings s on p.customer_id = s.customer_id
),
t as (
  select prediction_id, customer_id, batch_id, 'reroute_or_expedite' as task, 1 as o from p where lvl = 3 and h < trig
  union all select prediction_id, customer_id, batch_id, 'inspection_and_compliance_log', 2 from p where lvl >= 2
  union all select prediction_id, customer_id, batch_id, 'customer_and_ops_notification', 3 from p where lvl >= 1
)
select prediction_id, customer_id, batch_id, task,
  (row_number() over (partition by prediction_id order by o))::int as task_rank from t
"""

DELIVERY_OUTCOMES_SQL = """
with r as (select * from alert_dispatch_log where prediction_id is not null),
s as (
  select prediction_id, channel, min((attempted_at, log_id)) as f from r
  where channel in ('slack', 'email') and delivery_status = 'sent' group by prediction_id, channel
),
c as (
  select prediction_id, string_agg(channel, ',' order by f) as alert_channel, min(f)[1] as first_sent_at
  from s group by prediction_id
),
t as (
  select prediction_id,
    max(case when channel in ('slack', 'email') and delivery_status = 'sent' then 1 else 0 end)::int as alert_sent,
    count(*) filter (where delivery_status = 'failed') as failed_count, count(*) as attempt_count
  from r group by prediction_id
)
select t.prediction_id, alert_sent, alert_channel, failed_count, attempt_count, first_sent_at
from t left join c on t.prediction_id = c.prediction_id
"""

MARK_ALERTS_SENT_SQL = "with o as (" + DELIVERY_OUTCOMES_SQL + """)
select p.prediction_id,
  (case when o.alert_sent = 1 then 1 else p.alert_sent end)::int as alert_sent,
  case when o.alert_sent = 1 then o.first_sent_at else p.alert_sent_at end as alert_sent_at,
  case when o.alert_sent = 1 then o.alert_channel else p.alert_channel end as alert_channel
from spoilage_predictions p left join o on p.prediction_id = o.prediction_id
"""

_ACT = """count(*) as total_attempts, count(*) filter (where delivery_status = 'sent') as sent_count,
    count(*) filter (where delivery_status = 'failed') as failed_count,
    count(*) filter (where delivery_status = 'skipped') as skipped_count,
    count(*) filter (where delivery_status = 'suppressed') as suppressed_count,
    max(attempted_at) as last_attempt_at"""

ALERT_ACTIVITY_OVERVIEW_SQL = f"""
with a as (
  select customer_id, {_ACT} from alert_dispatch_log
  where attempted_at >= timestamptz '2026-04-27 00:00:00+00' group by customer_id
)
select c.customer_id, coalesce(total_attempts, 0) as total_attempts, coalesce(sent_count, 0) as sent_count,
  coalesce(failed_count, 0) as failed_count, coalesce(skipped_count, 0) as skipped_count,
  coalesce(suppressed_count, 0) as suppressed_count, last_attempt_at
from customers c left join a on c.customer_id = a.customer_id
"""

ALERT_CHANNEL_BREAKDOWN_SQL = f"""
with a as (
  select customer_id, channel, {_ACT} from alert_dispatch_log
  where attempted_at >= timestamptz '2026-04-27 00:00:00+00' group by customer_id, channel
)
select *, (row_number() over (partition by customer_id order by total_attempts desc, channel))::int as rank from a
"""


def queued_cooldown(predictions: DataFrame, settings: DataFrame) -> DataFrame:
    """Cooldown decisions when every pass restarts the clock (receipts not yet known)."""
    candidates = alert_candidates(predictions, settings).withColumn("would_deliver", F.lit(True))
    return apply_cooldown(candidates).select("prediction_id", "customer_id", "batch_id", "predicted_at", "decision")
