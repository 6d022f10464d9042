"""Domain constants shared by the detectors, features, risk bands and alerts."""

from __future__ import annotations

# Product type -> (safe temperature in C, expected shelf life in hours, model code).
PRODUCT_LIMITS: dict[str, tuple[float, float, int]] = {
    "dairy": (4.0, 168.0, 0),
    "meat": (2.0, 120.0, 1),
    "seafood": (0.0, 72.0, 2),
    "produce": (7.0, 240.0, 3),
    "bakery": (21.0, 168.0, 4),
}

# Gas -> threshold at which a reading is flagged (ppm; VOC in ppb), in detection order.
GAS_LIMITS: dict[str, float] = {"ethylene": 5.0, "co2": 5000.0, "nh3": 25.0, "voc": 1000.0}

# Sensors the statistical rule looks at, in detection order.
STAT_SENSORS = ("temperature", "humidity", "ethylene", "co2", "nh3", "voc")

# Shock (g) and light (lux) thresholds: (warning, critical).
SHOCK_LEVELS = (2.5, 5.0)
LIGHT_LEVELS = (200.0, 1000.0)

# Statistical rule: trailing window, minimum baseline size, warning and critical z.
STAT_WINDOW_SECONDS = 24 * 3600
STAT_MIN_BASELINE = 12
STAT_WARNING_Z = 3.0
STAT_CRITICAL_Z = 4.5

# Rate-of-change rule: window in which the earliest earlier reading is the reference.
RATE_WINDOW_SECONDS = 30 * 60

# Temperature snapshot stored with each prediction: short and long window.
SNAPSHOT_SHORT_SECONDS = 3600
SNAPSHOT_LONG_SECONDS = 86400

# A cold-chain break is a run of at least this many consecutive readings above safe.
BREAK_RUN_LENGTH = 3

# Fixed risk bands used for stored predictions and views, tested in this order.
RISK_BANDS: tuple[tuple[str, float], ...] = (("CRITICAL", 0.80), ("HIGH", 0.60), ("MEDIUM", 0.35))

# Default tenant settings, by section; stored overrides replace keys one by one.
DEFAULT_RISK_THRESHOLDS = {"CRITICAL": 0.80, "HIGH": 0.60, "MEDIUM": 0.35}
DEFAULT_ANOMALY_CONFIG = {
    "humidityWarning": 85.0,
    "humidityCritical": 90.0,
    "gasCriticalMultiplier": 1.5,
    "temperatureRateDelta": 2.0,
    "temperatureCriticalDelta": 4.0,
}
DEFAULT_ALERT_CONFIG = {
    "cooldownMinutes": 30.0,
    "logisticsHoursLeftTrigger": 12.0,
    "emailEnabled": True,
    "slackEnabled": True,
}

# The 24 model features, in the order the models expect them.
FEATURE_COLUMNS: tuple[str, ...] = (
    "avg_temp", "max_temp", "min_temp", "std_temp", "range_temp",
    "avg_humidity", "max_humidity",
    "avg_ethylene", "max_ethylene", "avg_co2", "max_co2",
    "avg_nh3", "max_nh3", "avg_voc", "max_voc",
    "reading_count", "observation_hours", "cold_chain_break_count",
    "temp_exceedance", "humidity_temp_interact", "gas_severity_index",
    "reading_density", "product_code", "expected_shelf_life_h",
)

# Alert tasks in routing order.
TASK_LOGISTICS = "reroute_or_expedite"
TASK_QUALITY = "inspection_and_compliance_log"
TASK_NOTIFY = "customer_and_ops_notification"

# Delivery channels in dispatch order; only slack and email count as a delivered alert.
CHANNELS = ("agent", "slack", "email")
DELIVERY_CHANNELS = ("slack", "email")
