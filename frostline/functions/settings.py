"""Tenant settings: stored JSON overrides laid key by key over the defaults.

Each of the three sections (risk thresholds, anomaly rules, alert routing) is
applied only when it is a JSON object; any other JSON value, and a tenant with
no settings row, reads as the defaults.  The settings table has one row per
tenant, so joins against it are planned as broadcasts from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.constants import (
    DEFAULT_ALERT_CONFIG,
    DEFAULT_ANOMALY_CONFIG,
    DEFAULT_RISK_THRESHOLDS,
)

# Output column -> (section column, JSON key, default, type).
SETTING_FIELDS: dict[str, tuple[str, str, object, str]] = {
    "critical": ("risk_thresholds", "CRITICAL", DEFAULT_RISK_THRESHOLDS["CRITICAL"], "double"),
    "high": ("risk_thresholds", "HIGH", DEFAULT_RISK_THRESHOLDS["HIGH"], "double"),
    "medium": ("risk_thresholds", "MEDIUM", DEFAULT_RISK_THRESHOLDS["MEDIUM"], "double"),
    "humidity_warning": ("anomaly_config", "humidityWarning",
                         DEFAULT_ANOMALY_CONFIG["humidityWarning"], "double"),
    "humidity_critical": ("anomaly_config", "humidityCritical",
                          DEFAULT_ANOMALY_CONFIG["humidityCritical"], "double"),
    "gas_critical_multiplier": ("anomaly_config", "gasCriticalMultiplier",
                                DEFAULT_ANOMALY_CONFIG["gasCriticalMultiplier"], "double"),
    "temperature_rate_delta": ("anomaly_config", "temperatureRateDelta",
                               DEFAULT_ANOMALY_CONFIG["temperatureRateDelta"], "double"),
    "temperature_critical_delta": ("anomaly_config", "temperatureCriticalDelta",
                                   DEFAULT_ANOMALY_CONFIG["temperatureCriticalDelta"], "double"),
    "cooldown_minutes": ("alert_config", "cooldownMinutes",
                         DEFAULT_ALERT_CONFIG["cooldownMinutes"], "double"),
    "logistics_hours_left_trigger": ("alert_config", "logisticsHoursLeftTrigger",
                                     DEFAULT_ALERT_CONFIG["logisticsHoursLeftTrigger"], "double"),
    "email_enabled": ("alert_config", "emailEnabled", DEFAULT_ALERT_CONFIG["emailEnabled"], "boolean"),
    "slack_enabled": ("alert_config", "slackEnabled", DEFAULT_ALERT_CONFIG["slackEnabled"], "boolean"),
}

RISK_FIELDS = ("critical", "high", "medium")
ANOMALY_FIELDS = ("humidity_warning", "humidity_critical", "gas_critical_multiplier",
                  "temperature_rate_delta", "temperature_critical_delta")
ALERT_FIELDS = ("cooldown_minutes", "logistics_hours_left_trigger", "email_enabled",
                "slack_enabled")


def section_map(section: Column | str) -> Column:
    """A JSON section as a string map, or null when it is not a JSON object."""
    c = F.col(section) if isinstance(section, str) else section
    is_object = c.rlike(r"^[ \t\r\n]*\{")
    return F.when(is_object, F.from_json(c, "map<string,string>"))


def _override(section: Column, key: str, dtype: str) -> Column:
    raw = section.getItem(key)
    if dtype == "boolean":
        return F.when(F.lower(raw) == "true", F.lit(True)).when(F.lower(raw) == "false", F.lit(False))
    return raw.try_cast(dtype)


def resolve_settings(settings: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per stored settings row: customer_id plus the effective values.

    Missing keys and non-object sections fall back to the defaults.
    """
    names = fields or tuple(SETTING_FIELDS)
    sections = sorted({SETTING_FIELDS[n][0] for n in names})
    parsed = settings.select("customer_id", *[section_map(s).alias(s) for s in sections])
    cols = [F.col("customer_id")]
    for name in names:
        section, key, default, dtype = SETTING_FIELDS[name]
        cols.append(F.coalesce(_override(F.col(section), key, dtype),
                               F.lit(default).cast(dtype)).alias(name))
    return parsed.select(*cols)


def default_setting(name: str) -> Column:
    _, _, default, dtype = SETTING_FIELDS[name]
    return F.lit(default).cast(dtype)


def with_settings(df: DataFrame, settings: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Attach the tenant's effective settings to each row of ``df`` by customer_id.

    Rows of tenants without a settings row get the defaults.
    """
    resolved = resolve_settings(settings, fields).withColumnRenamed("customer_id", "_settings_customer")
    joined = df.join(resolved, df["customer_id"].eqNullSafe(resolved["_settings_customer"]), "left")
    out = joined.drop("_settings_customer")
    for name in fields:
        out = out.withColumn(name, F.coalesce(F.col(name), default_setting(name)))
    return out


def effective_settings(customers: DataFrame, settings: DataFrame) -> DataFrame:
    """Every customer's effective risk, anomaly and alert settings."""
    base = customers.select("customer_id")
    return with_settings(base, settings, tuple(SETTING_FIELDS)).select(
        "customer_id", *SETTING_FIELDS)


EFFECTIVE_SETTINGS_SQL = """
with parsed as (
  select customer_id,
    case when ltrim(risk_thresholds, e' \\t\\r\\n') like '{%' then risk_thresholds::json end as r,
    case when ltrim(anomaly_config, e' \\t\\r\\n') like '{%' then anomaly_config::json end as a,
    case when ltrim(alert_config, e' \\t\\r\\n') like '{%' then alert_config::json end as l
  from customer_settings
)
select c.customer_id,
  coalesce(try_cast(json_extract_string(p.r, '$.CRITICAL') as double), 0.80) as critical,
  coalesce(try_cast(json_extract_string(p.r, '$.HIGH') as double), 0.60) as high,
  coalesce(try_cast(json_extract_string(p.r, '$.MEDIUM') as double), 0.35) as medium,
  coalesce(try_cast(json_extract_string(p.a, '$.humidityWarning') as double), 85) as humidity_warning,
  coalesce(try_cast(json_extract_string(p.a, '$.humidityCritical') as double), 90) as humidity_critical,
  coalesce(try_cast(json_extract_string(p.a, '$.gasCriticalMultiplier') as double), 1.5) as gas_critical_multiplier,
  coalesce(try_cast(json_extract_string(p.a, '$.temperatureRateDelta') as double), 2) as temperature_rate_delta,
  coalesce(try_cast(json_extract_string(p.a, '$.temperatureCriticalDelta') as double), 4) as temperature_critical_delta,
  coalesce(try_cast(json_extract_string(p.l, '$.cooldownMinutes') as double), 30) as cooldown_minutes,
  coalesce(try_cast(json_extract_string(p.l, '$.logisticsHoursLeftTrigger') as double), 12) as logistics_hours_left_trigger,
  coalesce(try_cast(json_extract_string(p.l, '$.emailEnabled') as boolean), true) as email_enabled,
  coalesce(try_cast(json_extract_string(p.l, '$.slackEnabled') as boolean), true) as slack_enabled
from customers c left join parsed p on c.customer_id = p.customer_id
"""


# Reference SQL (DuckDB): effective settings per stored settings row.
RESOLVED_SETTINGS_SQL = """
resolved_settings as (
  select customer_id,
    coalesce(try_cast(json_extract_string(r, '$.CRITICAL') as double), 0.80) as critical,
    coalesce(try_cast(json_extract_string(r, '$.HIGH') as double), 0.60) as high,
    coalesce(try_cast(json_extract_string(r, '$.MEDIUM') as double), 0.35) as medium,
    coalesce(try_cast(json_extract_string(a, '$.humidityWarning') as double), 85) as humidity_warning,
    coalesce(try_cast(json_extract_string(a, '$.humidityCritical') as double), 90) as humidity_critical,
    coalesce(try_cast(json_extract_string(a, '$.gasCriticalMultiplier') as double), 1.5) as gas_critical_multiplier,
    coalesce(try_cast(json_extract_string(a, '$.temperatureRateDelta') as double), 2) as temperature_rate_delta,
    coalesce(try_cast(json_extract_string(a, '$.temperatureCriticalDelta') as double), 4) as temperature_critical_delta,
    coalesce(try_cast(json_extract_string(l, '$.cooldownMinutes') as double), 30) as cooldown_minutes,
    coalesce(try_cast(json_extract_string(l, '$.logisticsHoursLeftTrigger') as double), 12) as logistics_hours_left_trigger,
    coalesce(try_cast(json_extract_string(l, '$.emailEnabled') as boolean), true) as email_enabled,
    coalesce(try_cast(json_extract_string(l, '$.slackEnabled') as boolean), true) as slack_enabled
  from (select customer_id,
      case when ltrim(risk_thresholds, e' \\t\\r\\n') like '{%' then risk_thresholds::json end as r,
      case when ltrim(anomaly_config, e' \\t\\r\\n') like '{%' then anomaly_config::json end as a,
      case when ltrim(alert_config, e' \\t\\r\\n') like '{%' then alert_config::json end as l
    from customer_settings)
)
"""


def settings_join_sql(alias: str, field: str) -> str:
    """``coalesce(<alias>.<field>, default)`` for reference SQL joined to resolved_settings."""
    _, _, default, dtype = SETTING_FIELDS[field]
    literal = ("true" if default else "false") if dtype == "boolean" else repr(float(default))
    return f"coalesce({alias}.{field}, {literal})"
