"""Reusable column expressions: rounding, product lookups, risk bands, time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.constants import PRODUCT_LIMITS, RISK_BANDS


def round_half_up(col: Column | str, places: int) -> Column:
    """Round a double half up (``floor(x * 10^d + 0.5) / 10^d``), the same in every engine."""
    scale = float(10 ** places)
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def _product_case(col: Column, index: int) -> Column:
    expr = None
    for name, values in PRODUCT_LIMITS.items():
        expr = (F.when(col == F.lit(name), F.lit(values[index])) if expr is None
                else expr.when(col == F.lit(name), F.lit(values[index])))
    return expr


def safe_temperature(product: Column | str) -> Column:
    """Safe temperature of a product; null for any other spelling."""
    c = F.col(product) if isinstance(product, str) else product
    return _product_case(c, 0).cast("double")


def shelf_hours(product: Column | str) -> Column:
    c = F.col(product) if isinstance(product, str) else product
    return _product_case(c, 1).cast("double")


def product_code(product: Column | str) -> Column:
    c = F.col(product) if isinstance(product, str) else product
    return _product_case(c, 2).cast("int")


def fixed_risk_level(p: Column | str) -> Column:
    """First fixed band the probability reaches, else LOW."""
    c = F.col(p) if isinstance(p, str) else p
    expr = None
    for level, threshold in RISK_BANDS:
        expr = (F.when(c >= F.lit(threshold), F.lit(level)) if expr is None
                else expr.when(c >= F.lit(threshold), F.lit(level)))
    return expr.otherwise(F.lit("LOW"))


def banded_risk_level(p: Column | str, critical: Column | str, high: Column | str,
                      medium: Column | str) -> Column:
    """Risk level against per-row thresholds, tested CRITICAL, HIGH, MEDIUM in that order."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    pc = c(p)
    return (F.when(pc >= c(critical), F.lit("CRITICAL"))
            .when(pc >= c(high), F.lit("HIGH"))
            .when(pc >= c(medium), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def risk_rank(level: Column | str) -> Column:
    """0 for LOW up to 3 for CRITICAL, so levels compare as numbers."""
    c = F.col(level) if isinstance(level, str) else level
    return (F.when(c == "CRITICAL", 3).when(c == "HIGH", 2).when(c == "MEDIUM", 1)
            .otherwise(0))


def confidence_score(p: Column | str) -> Column:
    c = F.col(p) if isinstance(p, str) else p
    return round_half_up(F.lit(2.0) * F.abs(c - F.lit(0.5)), 4)


def utc_ts(value) -> Column:
    """A timestamp literal for a wall-clock time in UTC, whatever the local zone of this process."""
    import datetime as dt

    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
