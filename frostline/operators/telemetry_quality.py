"""Views that judge the telemetry itself: exposure time, silent loggers, copies and late arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.constants import PRODUCT_LIMITS

SHIPMENT = ["customer_id", "batch_id"]


def all_temperatures(sensor_readings: DataFrame, passive_readings: DataFrame) -> DataFrame:
    """Live and passive readings together: shipment, product, time and temperature."""
    columns = [*SHIPMENT, "product_type", "reading_at", "temperature"]
    return sensor_readings.select(columns).unionByName(passive_readings.select(columns))


def with_next_time(times: DataFrame) -> DataFrame:
    """Add each time's successor within its shipment as ``next_at``; null for the last.

    ``times`` has one row per shipment and reading_at. Only one day of a shipment
    is ever sorted together; its last time takes the first of the next day with any.
    """
    dated = times.withColumn("_day", F.to_date("reading_at"))
    days = dated.groupBy(*SHIPMENT, "_day").agg(F.min("reading_at").alias("_first"))
    following = days.select(*SHIPMENT, "_day", F.lead("_first").over(
        Window.partitionBy(*SHIPMENT).orderBy("_day")).alias("_next_day"))
    inside = F.lead("reading_at").over(Window.partitionBy(*SHIPMENT, "_day").orderBy("reading_at"))
    return (dated.withColumn("next_at", inside).join(following, [*SHIPMENT, "_day"])
            .withColumn("next_at", F.coalesce("next_at", "_next_day")).drop("_day", "_next_day"))


def _minutes(start: str, end: str) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60e6)


def temperature_exposure_hours(readings: DataFrame) -> DataFrame:
    """Hours each shipment spent above its product's safe temperature, and hours observed.

    The span up to the next reading time belongs to the earlier one. A time is hot
    if any reading then is. Readings without a temperature count only in that their
    shipment has a row.
    """
    limit = F.create_map(*[F.lit(x) for product, limits in PRODUCT_LIMITS.items() for x in (product, float(limits[0]))])
    hot = F.coalesce(F.col("temperature") > limit[F.col("product_type")], F.lit(False))
    times = (readings.where("temperature is not null").groupBy(*SHIPMENT, "reading_at")
             .agg(F.max(hot).alias("hot")))
    hours = _minutes("reading_at", "next_at") / 60
    spans = with_next_time(times).groupBy(*SHIPMENT).agg(
        F.sum(F.when(F.col("hot"), hours)).alias("exposure_hours"), F.sum(hours).alias("observed_hours"))
    return (readings.select(SHIPMENT).distinct().join(spans, SHIPMENT, "left")
            .select(*SHIPMENT, F.coalesce("exposure_hours", F.lit(0.0)).alias("exposure_hours"),
                    F.coalesce("observed_hours", F.lit(0.0)).alias("observed_hours")))


def logger_gaps(readings: DataFrame, threshold_minutes: float = 30) -> DataFrame:
    """Spans between neighbouring reading times of a shipment longer than the threshold."""
    gaps = with_next_time(readings.select(*SHIPMENT, "reading_at").distinct())
    return (gaps.select(*SHIPMENT, F.col("reading_at").alias("gap_start"), F.col("next_at").alias("gap_end"),
                        _minutes("reading_at", "next_at").alias("gap_minutes"))
            .where(F.col("gap_minutes") > threshold_minutes))


def _copies(readings: DataFrame) -> list[str]:
    return [c for c in readings.columns if c not in ("reading_id", "ingested_at")]


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once: equal in all but their id and time of ingest."""
    return (readings.groupBy(_copies(readings))
            .agg(F.sort_array(F.collect_list("reading_id")).alias("reading_ids"), F.count("reading_id").alias("copy_count"))
            .where("copy_count > 1")
            .select(F.element_at("reading_ids", 1).alias("first_reading_id"), *SHIPMENT, "device_id", "reading_at",
                    "copy_count", "reading_ids"))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """The readings without later copies: of each set of copies, the one with the smallest id."""
    return (readings.groupBy(_copies(readings))
            .agg(F.min(F.struct("reading_id", "ingested_at")).alias("_kept"))
            .select("*", "_kept.*").select(readings.columns))


def ingest_latency(readings: DataFrame) -> DataFrame:
    """Seconds from reading to ingest per tenant and day of reading, as exact percentiles."""
    seconds = (F.unix_micros("ingested_at") - F.unix_micros("reading_at")) / F.lit(1e6)
    percentile = lambda p: F.expr(f"percentile_disc({p / 100}) within group (order by seconds)").alias(f"p{p}_seconds")
    return (readings.select("customer_id", F.to_date("reading_at").alias("day"), seconds.alias("seconds"))
            .groupBy("customer_id", "day")
            .agg(F.count("seconds").alias("reading_count"), F.min("seconds").alias("min_seconds"),
                 *map(percentile, (50, 90, 95, 99)), F.max("seconds").alias("max_seconds")))
