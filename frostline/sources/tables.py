"""Declared schemas of the stored tables and a reader that enforces them.

Tables are Parquet folders named after the table under one root folder.  The
reader never infers a schema: it applies the declared one, so a job sees the
same column types whatever file produced them, and Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": _schema(
        ("reading_id", L), ("batch_id", S), ("customer_id", S), ("device_id", S),
        ("product_type", S), ("reading_at", TS), ("temperature", D), ("humidity", D),
        ("ethylene", D), ("co2", D), ("nh3", D), ("voc", D), ("shock_g", D),
        ("light_lux", D), ("ingested_at", TS)),
    "passive_readings": _schema(
        ("reading_id", L), ("batch_id", S), ("customer_id", S), ("device_id", S),
        ("product_type", S), ("reading_at", TS), ("temperature", D)),
    "telemetry_payloads": _schema(
        ("partition_id", I), ("sequence_number", L), ("enqueued_at", TS), ("body", S)),
    "spoilage_labels": _schema(
        ("batch_id", S), ("customer_id", S), ("product_type", S), ("origin", S),
        ("destination", S), ("carrier", S), ("packaging_type", S), ("supplier_id", S),
        ("packaged_at", TS), ("expires_at", TS), ("actual_spoilage_at", TS),
        ("was_spoiled", I), ("spoilage_type", S), ("quality_score", I), ("created_at", TS)),
    "spoilage_predictions": _schema(
        ("prediction_id", L), ("batch_id", S), ("customer_id", S), ("device_id", S),
        ("product_type", S), ("model_version", S), ("predicted_at", TS),
        ("spoilage_probability", D), ("risk_level", S), ("estimated_hours_left", D),
        ("confidence_score", D), ("avg_temp_last_1h", D), ("max_temp_last_1h", D),
        ("temp_variance_24h", D), ("cold_chain_breaks", I), ("alert_sent", I),
        ("alert_sent_at", TS), ("alert_channel", S)),
    "anomaly_events": _schema(
        ("event_id", L), ("batch_id", S), ("customer_id", S), ("device_id", S),
        ("sensor_type", S), ("reading_value", D), ("baseline_mean", D), ("baseline_std", D),
        ("deviation_score", D), ("anomaly_type", S), ("severity", S), ("detected_at", TS),
        ("acknowledged", I)),
    "alert_dispatch_log": _schema(
        ("log_id", L), ("prediction_id", L), ("batch_id", S), ("customer_id", S),
        ("channel", S), ("delivery_status", S), ("provider", S), ("target", S),
        ("alert_text", S), ("error_message", S), ("task_count", I), ("attempted_at", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_name", S), ("is_active", I), ("created_at", TS)),
    "customer_settings": _schema(
        ("customer_id", S), ("risk_thresholds", S), ("anomaly_config", S),
        ("alert_config", S), ("route_config", S), ("updated_at", TS)),
    "route_locations": _schema(
        ("location_name", S), ("latitude", D), ("longitude", D), ("region", S),
        ("country_code", S)),
    "app_users": _schema(
        ("user_id", S), ("email", S), ("display_name", S), ("is_admin", I),
        ("default_customer_id", S), ("created_at", TS), ("updated_at", TS)),
    "user_grants": _schema(("user_id", S), ("customer_id", S), ("created_at", TS)),
    "training_runs": _schema(
        ("run_id", L), ("requested_by_user_id", S), ("customer_id", S), ("status", S),
        ("started_at", TS), ("completed_at", TS), ("model_version", S),
        ("training_metrics", S), ("output_dir", S), ("error_message", S)),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Run the session in UTC.

    Stored times are UTC and several results depend on the session zone:
    telemetry times without an offset, report weeks and weekdays, and chart
    labels.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root, name: str) -> DataFrame:
    """Read one stored table with its declared schema (in a UTC session).

    ``root`` is a folder of tables, or an object whose ``read`` gives a table by name.
    """
    ensure_utc(spark)
    if not isinstance(root, str):
        return root.read(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in folder ``path``, or None when no file is there yet. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df``, cast to their types."""
    from pyspark.sql import functions as F

    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file name to look for in it.

    A table stored as one file lies among others, so its name is needed; one
    stored as a folder of part files is a stream source by itself.
    """
    path = table_path(root, name)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = stored.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(stored).isDirectory():
        return path, None
    return tuple(path.rsplit("/", 1))
