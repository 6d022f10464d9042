"""Anomaly rules over sensor readings.

Every rule is a column expression that yields a nullable event struct for a
reading, so the single-rule queries and the combined detector share code: the
detector builds one array of up to fifteen candidate events per reading,
drops the nulls and explodes it, which equals a union of the rules but scans
the readings once.

Threshold, shock and light rules look at the reading alone.  The statistical
and rate rules look back over the same shipment by event time in microseconds,
so readings in the same second are outside each other's baselines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import safe_temperature
from frostline.functions.constants import (
    GAS_LIMITS,
    LIGHT_LEVELS,
    SHOCK_LEVELS,
    STAT_CRITICAL_Z,
    STAT_MIN_BASELINE,
    STAT_SENSORS,
    STAT_WARNING_Z,
)
from frostline.functions.settings import ANOMALY_FIELDS, SETTING_FIELDS, default_setting, with_settings
from frostline.functions.settings import RESOLVED_SETTINGS_SQL as _RS
from frostline.operators.lookback import DAY, HOUR, Trailing, with_look_back

SHIPMENT = ("customer_id", "batch_id")
READING_COLS = ("reading_id", "customer_id", "batch_id", "device_id")
EVENT_FIELDS = ("sensor_type", "reading_value", "baseline_mean", "baseline_std",
                "deviation_score", "anomaly_type", "severity")
EVENT_COLUMNS = (*READING_COLS, *EVENT_FIELDS)


class Rule(NamedTuple):
    """When a reading breaks a rule, and the event that it then raises."""

    fires: Column
    event: Column


def _event(fires: Column, sensor: str, value: Column, severity: Column, anomaly_type: str,
           mean: Column | None = None, std: Column | None = None,
           score: Column | None = None) -> Rule:
    null = F.lit(None).cast("double")
    body = F.struct(
        F.lit(sensor).alias("sensor_type"), value.cast("double").alias("reading_value"),
        (mean if mean is not None else null).cast("double").alias("baseline_mean"),
        (std if std is not None else null).cast("double").alias("baseline_std"),
        (score if score is not None else null).cast("double").alias("deviation_score"),
        F.lit(anomaly_type).alias("anomaly_type"), severity.alias("severity"))
    return Rule(F.coalesce(fires, F.lit(False)), body)


def _events(rules: Sequence[Rule]) -> Column:
    """The events that a reading raises, in the order of the rules."""
    return F.array_compact(F.array(*[F.when(r.fires, r.event) for r in rules]))


def _any_fires(rules: Sequence[Rule]) -> Column:
    """Whether a reading raises events at all, which is much cheaper to find out than to build them."""
    return reduce(or_, [r.fires for r in rules])


def _grade(critical: Column) -> Column:
    return F.when(critical, F.lit("CRITICAL")).otherwise(F.lit("WARNING"))


def temperature_rule() -> Rule:
    temp = F.col("temperature")
    excess = temp - safe_temperature("product_type")
    return _event(excess > 0, "temperature", temp,
                  _grade(excess >= F.col("temperature_critical_delta")), "threshold")


def humidity_rule() -> Rule:
    h = F.col("humidity")
    return _event(h >= F.col("humidity_warning"), "humidity", h,
                  _grade(h >= F.col("humidity_critical")), "threshold")


def gas_rules() -> list[Rule]:
    out = []
    for gas, limit in GAS_LIMITS.items():
        v = F.col(gas)
        out.append(_event(v >= F.lit(limit), gas, v,
                          _grade(v >= F.lit(limit) * F.col("gas_critical_multiplier")), "threshold"))
    return out


def shock_rule() -> Rule:
    v = F.coalesce(F.col("shock_g"), F.lit(0.0))
    return _event(v >= F.lit(SHOCK_LEVELS[0]), "shock", v, _grade(v >= F.lit(SHOCK_LEVELS[1])), "shock")


def light_rule() -> Rule:
    v = F.coalesce(F.col("light_lux"), F.lit(0.0))
    return _event(v >= F.lit(LIGHT_LEVELS[0]), "light", v, _grade(v >= F.lit(LIGHT_LEVELS[1])), "light")


def with_time_key(readings: DataFrame) -> DataFrame:
    return readings.withColumn("_t", F.unix_micros("reading_at"))


#: The last day of each sensor, without the reading itself.
BASELINES = tuple(Trailing(x, DAY, False, f"_{x}", "nmv") for x in STAT_SENSORS)


def statistical_rules() -> list[Rule]:
    out = []
    for s in STAT_SENSORS:
        x, n, m, sd = F.col(s), F.col(f"_n_{s}"), F.col(f"_m_{s}"), F.sqrt(F.col(f"_v_{s}"))
        usable = x.isNotNull() & (n >= F.lit(STAT_MIN_BASELINE)) & (sd > F.lit(0.0))
        z = F.when(usable, F.abs(x - m) / sd)
        out.append(_event(z >= F.lit(STAT_WARNING_Z), s, x, _grade(z >= F.lit(STAT_CRITICAL_Z)),
                          "statistical", mean=m, std=sd, score=z))
    return out


def rate_rule() -> Rule:
    x, ref, delta = F.col("temperature"), F.col("_rate_ref"), F.col("temperature_rate_delta")
    rise = x - ref
    return _event(rise > delta, "temperature", x, _grade(rise >= F.lit(2.0) * delta),
                  "rate_of_change", mean=ref, score=rise)


def _explode(df: DataFrame, rules: list[Rule]) -> DataFrame:
    return (df.where(_any_fires(rules))
            .select(*READING_COLS, "reading_at", F.posexplode(_events(rules)).alias("rule_position", "ev"))
            .select(*READING_COLS, "reading_at", "rule_position",
                    *[F.col(f"ev.{f}").alias(f) for f in EVENT_FIELDS]))


def _prepare(readings: DataFrame, settings: DataFrame | None) -> DataFrame:
    if settings is None:
        return readings
    return with_settings(readings, settings, ANOMALY_FIELDS)


def temperature_anomalies(readings: DataFrame, settings: DataFrame) -> DataFrame:
    return _explode(_prepare(readings, settings), [temperature_rule()]).select(*EVENT_COLUMNS)


def humidity_anomalies(readings: DataFrame, settings: DataFrame) -> DataFrame:
    return _explode(_prepare(readings, settings), [humidity_rule()]).select(*EVENT_COLUMNS)


def gas_anomalies(readings: DataFrame, settings: DataFrame) -> DataFrame:
    return _explode(_prepare(readings, settings), gas_rules()).select(*EVENT_COLUMNS)


def shock_anomalies(readings: DataFrame) -> DataFrame:
    return _explode(readings, [shock_rule()]).select(*EVENT_COLUMNS)


def light_anomalies(readings: DataFrame) -> DataFrame:
    return _explode(readings, [light_rule()]).select(*EVENT_COLUMNS)


def _lookback_frame(df: DataFrame, stats: bool, rate: bool, earlier_last: DataFrame | None = None) -> DataFrame:
    """Readings with what the statistical and rate rules compare them with."""
    timed = with_time_key(df)
    return with_look_back(timed, timed, BASELINES if stats else (), rate, earlier_last)


def statistical_anomalies(readings: DataFrame) -> DataFrame:
    df = _lookback_frame(readings.select(*READING_COLS, "reading_at", *STAT_SENSORS), stats=True, rate=False)
    return _explode(df, statistical_rules()).select(*EVENT_COLUMNS)


def rate_anomalies(readings: DataFrame, settings: DataFrame) -> DataFrame:
    df = _lookback_frame(readings.select(*READING_COLS, "reading_at", "temperature"), stats=False, rate=True)
    return _explode(_prepare(df, settings), [rate_rule()]).select(*EVENT_COLUMNS)


#: Stricter anomaly settings for a first look at what they would raise.
STRICTER_SETTINGS = {"humidityWarning": 80, "gasCriticalMultiplier": 1.2, "temperatureCriticalDelta": 3,
                     "temperatureRateDelta": 3}


def preview_settings(readings: DataFrame, settings: DataFrame, patch: dict[str, float] | None = None) -> DataFrame:
    """How many events, and in how many shipments, each tenant's settings raise now and would raise with ``patch``.

    ``patch`` holds anomaly settings by their stored names and is laid over each
    tenant's own. Both versions of the rules judge a reading in the same pass;
    the rules without settings are left out, as nothing can change there.
    """
    patch = STRICTER_SETTINGS if patch is None else patch
    rules = [temperature_rule(), humidity_rule(), *gas_rules(), rate_rule()]
    proposed = {name: F.coalesce(F.lit(patch[SETTING_FIELDS[name][1]]).try_cast("double"), default_setting(name))
                for name in ANOMALY_FIELDS if SETTING_FIELDS[name][1] in patch}
    judged = _prepare(_lookback_frame(readings, stats=False, rate=True), settings)
    judged = judged.withColumn("_now", _events(rules))
    judged = judged.withColumns(proposed).withColumn("_then", _events(rules))

    def counted(events: str, now: int) -> Column:
        return F.transform(events, lambda e: F.struct(
            e["sensor_type"].alias("sensor_type"), e["anomaly_type"].alias("anomaly_type"),
            e["severity"].alias("severity"), F.lit(now).alias("now"), F.lit(1 - now).alias("then")))

    kind = ["customer_id", "sensor_type", "anomaly_type", "severity"]
    return (judged.select("customer_id", "batch_id", F.inline(F.concat(counted("_now", 1), counted("_then", 0))))
            .groupBy(*kind, "batch_id").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
            .groupBy(*kind).agg(F.sum("now").alias("current_count"), F.sum("then").alias("proposed_count"),
                                F.count_if(F.col("now") > 0).alias("current_batch_count"),
                                F.count_if(F.col("then") > 0).alias("proposed_batch_count")))


def severity_rank(severity: Column) -> Column:
    """CRITICAL first, then WARNING, INFO and anything else."""
    return (F.when(severity == "CRITICAL", 0).when(severity == "WARNING", 1)
            .when(severity == "INFO", 2).otherwise(3))


def detect_anomalies(readings: DataFrame, settings: DataFrame, earlier_last: DataFrame | None = None) -> DataFrame:
    """All rules for every reading, as anomaly events.

    Rules run in a fixed order (temperature, humidity and gas thresholds,
    statistical, rate, shock, light).  Within a reading the events are then
    ordered by severity, keeping the rule order among equals; ``position`` is
    that order.  The event id is derived from the reading id and the rule
    position, so re-running the detector gives the same ids.  Detection time
    is the reading's event time, which makes a replay repeatable.
    """
    df = _prepare(_lookback_frame(readings.drop("ingested_at"), stats=True, rate=True, earlier_last=earlier_last), settings)
    rules = ([temperature_rule(), humidity_rule()] + gas_rules() + statistical_rules()
             + [rate_rule(), shock_rule(), light_rule()])
    # Each event carries its severity rank and rule index, so sorting the array
    # orders a reading's events without any shuffle.
    keyed = [F.when(r.fires, F.struct(severity_rank(r.event["severity"]).alias("_sev"), F.lit(i).alias("_rule"),
                                      r.event.alias("ev")))
             for i, r in enumerate(rules)]
    ordered = F.sort_array(F.array_compact(F.array(*keyed)))
    events = df.where(_any_fires(rules)).select(*READING_COLS, "reading_at", F.posexplode(ordered).alias("_pos", "_e"))
    return events.select(
        (F.col("reading_id") * F.lit(16) + F.col("_e._rule")).alias("event_id"), "reading_id", "batch_id",
        "customer_id", "device_id", *[F.col(f"_e.ev.{f}").alias(f) for f in EVENT_FIELDS],
        F.col("reading_at").alias("detected_at"), F.lit(0).cast("int").alias("acknowledged"),
        (F.col("_pos") + 1).cast("int").alias("position"))


def rank_anomalies(events: DataFrame) -> DataFrame:
    """Events detected together, ordered by severity, one per (sensor, rule type).

    Events belong together when tenant, batch and detection time agree.  The
    best event per (group, sensor, type) is chosen with a pre-aggregating
    ``min_by``; only the kept events are then numbered within their group.
    """
    group = ("customer_id", "batch_id", "detected_at")
    sev = severity_rank(F.col("severity"))
    keyed = events.withColumn("_sev", sev)
    best = (keyed.groupBy(*group, "sensor_type", "anomaly_type")
            .agg(F.min_by(F.struct("event_id", "severity"), F.struct("_sev", "event_id")).alias("_b"),
                 F.min(F.struct("_sev", "event_id")).alias("_k")))
    w = Window.partitionBy(*group).orderBy(F.col("_k._sev"), F.col("_k.event_id"))
    return best.select(F.col("_b.event_id").alias("event_id"), *group, "sensor_type", "anomaly_type",
                       F.col("_b.severity").alias("severity"),
                       F.row_number().over(w).alias("position")).select(
        "event_id", "customer_id", "batch_id", "detected_at", "sensor_type", "anomaly_type",
        "severity", "position")


def with_temperature_snapshot(timed: DataFrame, history: DataFrame) -> DataFrame:
    """Add last-hour mean and maximum and last-day variance of temperature (needs ``_t``).

    Both windows include their ends and every reading in the same second.
    ``history`` holds the same readings, without what is costly to work out twice.
    """
    windows = Trailing("temperature", HOUR, True, "_hour", "mx"), Trailing("temperature", DAY, True, "_day", "v")
    return with_look_back(timed, history, windows).select(
        *timed.columns, F.col("_m_hour").alias("avg_temp_last_1h"), F.col("_x_hour").alias("max_temp_last_1h"),
        F.col("_v_day").alias("temp_variance_24h"))


def temperature_snapshot(readings: DataFrame) -> DataFrame:
    """Mean and maximum temperature over the last hour and variance over the last day."""
    timed = with_time_key(readings)
    return with_temperature_snapshot(timed, timed).select("reading_id", *SHIPMENT, "avg_temp_last_1h", "max_temp_last_1h",
                                                          "temp_variance_24h")


# Reference SQL (DuckDB) for the single-rule detectors.

_WITH_SETTINGS = "with " + _RS + """,
r as (
  select sr.*,
    coalesce(s.humidity_warning, 85.0) as hw, coalesce(s.humidity_critical, 90.0) as hc,
    coalesce(s.gas_critical_multiplier, 1.5) as gm, coalesce(s.temperature_rate_delta, 2.0) as rd,
    coalesce(s.temperature_critical_delta, 4.0) as tcd,
    case product_type when 'dairy' then 4.0 when 'meat' then 2.0 when 'seafood' then 0.0
      when 'produce' then 7.0 when 'bakery' then 21.0 end as safe
  from sensor_readings sr left join resolved_settings s on sr.customer_id = s.customer_id
)
"""
_NULLS = "null::double as baseline_mean, null::double as baseline_std, null::double as deviation_score"

TEMPERATURE_ANOMALIES_SQL = _WITH_SETTINGS + f"""
select reading_id, customer_id, batch_id, device_id, 'temperature' as sensor_type,
  temperature as reading_value, {_NULLS}, 'threshold' as anomaly_type,
  case when temperature - safe >= tcd then 'CRITICAL' else 'WARNING' end as severity
from r where temperature > safe
"""

HUMIDITY_ANOMALIES_SQL = _WITH_SETTINGS + f"""
select reading_id, customer_id, batch_id, device_id, 'humidity' as sensor_type,
  humidity as reading_value, {_NULLS}, 'threshold' as anomaly_type,
  case when humidity >= hc then 'CRITICAL' else 'WARNING' end as severity
from r where humidity >= hw
"""

GAS_ANOMALIES_SQL = _WITH_SETTINGS + f""",
g as (
  select reading_id, customer_id, batch_id, device_id, gm, 'ethylene' as sensor_type, ethylene as v, 5.0 as lim from r
  union all select reading_id, customer_id, batch_id, device_id, gm, 'co2', co2, 5000.0 from r
  union all select reading_id, customer_id, batch_id, device_id, gm, 'nh3', nh3, 25.0 from r
  union all select reading_id, customer_id, batch_id, device_id, gm, 'voc', voc, 1000.0 from r
)
select reading_id, customer_id, batch_id, device_id, sensor_type, v as reading_value, {_NULLS},
  'threshold' as anomaly_type, case when v >= lim * gm then 'CRITICAL' else 'WARNING' end as severity
from g where v >= lim
"""

SHOCK_ANOMALIES_SQL = f"""
select reading_id, customer_id, batch_id, device_id, 'shock' as sensor_type,
  coalesce(shock_g, 0) as reading_value, {_NULLS}, 'shock' as anomaly_type,
  case when coalesce(shock_g, 0) >= 5 then 'CRITICAL' else 'WARNING' end as severity
from sensor_readings where coalesce(shock_g, 0) >= 2.5
"""

LIGHT_ANOMALIES_SQL = f"""
select reading_id, customer_id, batch_id, device_id, 'light' as sensor_type,
  coalesce(light_lux, 0) as reading_value, {_NULLS}, 'light' as anomaly_type,
  case when coalesce(light_lux, 0) >= 1000 then 'CRITICAL' else 'WARNING' end as severity
from sensor_readings where coalesce(light_lux, 0) >= 200
"""

STATISTICAL_ANOMALIES_SQL = """
with long as (
  select reading_id, customer_id, batch_id, device_id, epoch_us(reading_at) as t, 'temperature' as sensor_type, temperature as x from sensor_readings
  union all select reading_id, customer_id, batch_id, device_id, epoch_us(reading_at), 'humidity', humidity from sensor_readings
  union all select reading_id, customer_id, batch_id, device_id, epoch_us(reading_at), 'ethylene', ethylene from sensor_readings
  union all select reading_id, customer_id, batch_id, device_id, epoch_us(reading_at), 'co2', co2 from sensor_readings
  union all select reading_id, customer_id, batch_id, device_id, epoch_us(reading_at), 'nh3', nh3 from sensor_readings
  union all select reading_id, customer_id, batch_id, device_id, epoch_us(reading_at), 'voc', voc from sensor_readings
),
b as (
  select *, count(x) over w as n, avg(x) over w as m, stddev_pop(x) over w as s
  from long
  window w as (partition by customer_id, batch_id, sensor_type order by t
               range between 86400000000 preceding and 1 preceding)
),
z as (select *, abs(x - m) / s as z from b where x is not null and n >= 12 and s > 0)
select reading_id, customer_id, batch_id, device_id, sensor_type, x as reading_value,
  m as baseline_mean, s as baseline_std, z as deviation_score, 'statistical' as anomaly_type,
  case when z >= 4.5 then 'CRITICAL' else 'WARNING' end as severity
from z where z >= 3
"""

RATE_ANOMALIES_SQL = _WITH_SETTINGS + """,
w as (
  select *, epoch_us(reading_at) as t from r
),
ref as (
  select a.*,
    (select b.temperature from w b where b.customer_id = a.customer_id and b.batch_id = a.batch_id
       and b.temperature is not null and b.t >= a.t - 1800000000 and b.t < a.t
     order by b.t, b.reading_id limit 1) as recent_temp,
    (select b.temperature from w b where b.customer_id = a.customer_id and b.batch_id = a.batch_id
       and b.temperature is not null and b.t < a.t order by b.t desc, b.reading_id desc limit 1) as before_temp
  from w a where a.temperature is not null
),
e as (
  select *, coalesce(recent_temp, before_temp) as ref_temp from ref
)
select reading_id, customer_id, batch_id, device_id, 'temperature' as sensor_type,
  temperature as reading_value, ref_temp as baseline_mean, null::double as baseline_std,
  temperature - ref_temp as deviation_score, 'rate_of_change' as anomaly_type,
  case when temperature - ref_temp >= 2 * rd then 'CRITICAL' else 'WARNING' end as severity
from e where temperature - ref_temp > rd
"""

RANK_ANOMALIES_SQL = """
with s as (
  select *, case severity when 'CRITICAL' then 0 when 'WARNING' then 1 when 'INFO' then 2 else 3 end as sev
  from anomaly_events
),
k as (
  select *, row_number() over (partition by customer_id, batch_id, detected_at, sensor_type, anomaly_type
    order by sev, event_id) as rn from s
)
select event_id, customer_id, batch_id, detected_at, sensor_type, anomaly_type, severity,
  (row_number() over (partition by customer_id, batch_id, detected_at order by sev, event_id))::int as position
from k where rn = 1
"""

TEMPERATURE_SNAPSHOT_SQL = """
with w as (select *, epoch_us(reading_at) as t from sensor_readings)
select reading_id, customer_id, batch_id,
  avg(temperature) over (partition by customer_id, batch_id order by t range between 3600000000 preceding and current row) as avg_temp_last_1h,
  max(temperature) over (partition by customer_id, batch_id order by t range between 3600000000 preceding and current row) as max_temp_last_1h,
  var_pop(temperature) over (partition by customer_id, batch_id order by t range between 86400000000 preceding and current row) as temp_variance_24h
from w
"""
