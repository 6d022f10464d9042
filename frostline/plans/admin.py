"""Administrative jobs that change stored tables: tenants, grants, locations, settings, acknowledgements.

Each job reads the tables in the given folder, computes the new rows with the
operators in ``frostline.operators.tenants``, and publishes the changed tables
as new snapshots in the warehouse area for that folder (never over the files
being read).  The job's result is returned as a DataFrame over what was
written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.columns import utc_ts
from frostline.operators import tenants
from frostline.plans.growing import GrowingTables
from frostline.plans.store import Warehouse
from frostline.sources.tables import SCHEMAS, cast_to_schema, read_table


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def sync_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Register every labelled tenant missing from customers; give new customers empty settings."""
    run_time = _now()
    customers = read_table(spark, tables, "customers")
    new_customers = tenants.sync_customers(read_table(spark, tables, "spoilage_labels"), customers, run_time)
    new_settings = tenants.settings_for_new_customers(new_customers, read_table(spark, tables, "customer_settings"),
                                                      run_time)
    wh = Warehouse.for_source(spark, tables)
    version = wh.publish({"customers": new_customers, "customer_settings": new_settings})
    return spark.read.parquet(wh.path("customers", f"version={version}"))


def provision_grants(spark: SparkSession, tables: str) -> DataFrame:
    """Add operator users and grants, and the admin's grant to every tenant."""
    run_time = _now()
    customers = read_table(spark, tables, "customers")
    users = read_table(spark, tables, "app_users")
    grants = tenants.provision_grants(customers, users, read_table(spark, tables, "user_grants"))
    new_users = tenants.operator_users(customers, users, run_time)
    stored_grants = grants.select("user_id", "customer_id",
                                  utc_ts(run_time).alias("created_at"), "is_new")
    wh = Warehouse.for_source(spark, tables)
    version = wh.publish({"user_grants": stored_grants,
                          "app_users": cast_to_schema(users.unionByName(new_users), "app_users")})
    return spark.read.parquet(wh.path("user_grants", f"version={version}")).select("user_id", "customer_id", "is_new")


def upsert_locations(spark: SparkSession, tables: str, updates: DataFrame) -> DataFrame:
    """Insert or overwrite route locations by name."""
    result = tenants.upsert_locations(read_table(spark, tables, "route_locations"), updates)
    wh = Warehouse.for_source(spark, tables)
    version = wh.publish({"route_locations": result})
    return spark.read.parquet(wh.path("route_locations", f"version={version}"))


def upsert_settings(spark: SparkSession, tables: str, patches: DataFrame) -> DataFrame:
    """Merge settings patches; store merged settings and rejected patches; return outcomes."""
    run_time = _now()
    outcomes, new_settings, rejected = tenants.upsert_settings(
        read_table(spark, tables, "customers"), read_table(spark, tables, "customer_settings"), patches, run_time)
    wh = Warehouse.for_source(spark, tables)
    wh.publish({"customer_settings": new_settings})
    wh.append("rejected_settings_patches", rejected)
    return outcomes


def acknowledge_anomalies(spark: SparkSession, tables: str | GrowingTables, requests: DataFrame) -> DataFrame:
    """Apply acknowledgement requests and report each one's outcome.

    Acknowledged events stay so in the stored tables: later jobs see them, and
    repeating a request reports it as already acknowledged.
    """
    tables = GrowingTables.of(spark, tables)
    change = tables.begin()
    # The outcomes are stored before the events change, as they would read differently afterwards.
    outcomes = change.add("acknowledgement_requests", tenants.acknowledge_anomalies(
        read_table(spark, tables, "anomaly_events"), requests, _now()))
    change.change("anomaly_events", outcomes.where("outcome = 'acknowledged'").select(
        "event_id", F.lit(1).alias("acknowledged")))
    change.commit()
    return outcomes.select("event_id", "customer_id", "outcome")


def bulk_reload(spark: SparkSession, tables: str, export: str | None = None) -> DataFrame:
    """Replace labels and readings from an export (cast to schema) and register unseen tenants.

    All four changed tables are committed together, so readers see either the
    old set or the new one.
    """
    source = export or tables
    labels = cast_to_schema(spark.read.parquet(f"{source}/spoilage_labels.parquet"), "spoilage_labels")
    readings = cast_to_schema(spark.read.parquet(f"{source}/sensor_readings.parquet"), "sensor_readings")
    customers = read_table(spark, tables, "customers")
    run_time = _now()
    seen = labels.select("customer_id").unionByName(readings.select("customer_id"))
    new = tenants.unseen_tenants(seen, customers).select(
        "customer_id", F.concat(F.lit("Customer "), F.col("customer_id")).alias("customer_name"),
        F.lit(1).cast("int").alias("is_active"), utc_ts(run_time).alias("created_at"))
    all_customers = customers.unionByName(new)
    settings = tenants.settings_for_new_customers(all_customers, read_table(spark, tables, "customer_settings"),
                                                  run_time)
    wh = Warehouse.for_source(spark, tables)
    version = wh.publish({"spoilage_labels": labels, "sensor_readings": readings, "customers": all_customers,
                          "customer_settings": settings})
    counts = [(name, spark.read.parquet(wh.path(name, f"version={version}")).count())
              for name in ("spoilage_labels", "sensor_readings", "customers")]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def effective_access(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visible active tenants and start tenant."""
    return tenants.effective_access(read_table(spark, tables, "app_users"), read_table(spark, tables, "user_grants"),
                                    read_table(spark, tables, "customers"))


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
