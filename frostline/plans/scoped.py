"""One tenant's rows for ad-hoc SQL.

Every shipment table and derived view is offered in two forms that only show one
tenant's rows: as a table function with the tenant as its argument, so that a
query can serve any tenant or several at once (``FROM sensor_readings('C001')``),
and as temporary views fixed to a tenant.  Every answer is capped at 50 rows.
Training runs and weekly reports that belong to no tenant cover all of them, and
every tenant sees these.  This is a convenience, not a security boundary: only
trusted SQL should run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import predictions
from frostline.plans.store import Warehouse
from frostline.sources.tables import read_table

RESULT_CAP = 50
TABLES = ("sensor_readings", "spoilage_labels", "spoilage_predictions", "anomaly_events", "alert_dispatch_log",
          "training_runs")
#: Tables with rows for all tenants, whose customer_id is null.
COMMON = ("training_runs", "analytics_reports")
REPORT_SCHEMA = ("report_id long, report_type string, customer_id string, period_start timestamp, period_end timestamp, "
                 "group_count int, report_data string, summary string, generated_at timestamp")


def _stored(spark: SparkSession, tables) -> dict[str, DataFrame]:
    reports = Warehouse.for_source(spark, tables).read_log("analytics_reports")
    return {**{name: read_table(spark, tables, name) for name in TABLES},
            "analytics_reports": spark.createDataFrame([], REPORT_SCHEMA) if reports is None else reports}


def _derived(labels: DataFrame, scores: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    return {"batch_risk_summary": predictions.batch_risk_summary(labels, scores),
            "prediction_truth": predictions.prediction_truth(labels, scores),
            "model_performance_summary": predictions.model_performance_summary(labels, scores),
            "route_risk_summary": predictions.route_risk_summary(labels, scores, locations)}


def register_tenant_functions(spark: SparkSession, tables) -> list[str]:
    """Make each table and view a table function of the tenant; returns their names."""
    stored = _stored(spark, tables)
    labels = stored["spoilage_labels"]
    # Another tenant's predictions for a batch of the same name must not show.
    own = stored["spoilage_predictions"].join(labels, ["customer_id", "batch_id"], "left_semi")
    views = {**stored, **_derived(labels, own, read_table(spark, tables, "route_locations"))}
    for name, rows in views.items():
        rows.createOrReplaceTempView(f"every_tenants_{name}")
        common = " OR customer_id IS NULL" if name in COMMON else ""
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(tenant STRING) RETURNS TABLE "
                  f"RETURN SELECT * FROM every_tenants_{name} WHERE customer_id = tenant{common}")
    return list(views)


def answer(spark: SparkSession, query: str) -> DataFrame:
    """At most 50 rows of a query's result."""
    return spark.sql(query).limit(RESULT_CAP)


class TenantScope:
    """Temporary views that only show one tenant's rows; ``prefix`` tells those of several tenants apart."""

    def __init__(self, spark: SparkSession, tables: str, customer_id: str, prefix: str = ""):
        self.spark, self.tables, self.customer_id, self.prefix = spark, tables, customer_id, prefix

    def views(self) -> dict[str, DataFrame]:
        mine = F.col("customer_id") == F.lit(self.customer_id)
        stored = {name: rows.where(mine | F.col("customer_id").isNull() if name in COMMON else mine)
                  for name, rows in _stored(self.spark, self.tables).items()}
        return {**stored, **_derived(stored["spoilage_labels"], stored["spoilage_predictions"],
                                     read_table(self.spark, self.tables, "route_locations"))}

    def register(self) -> list[str]:
        names = []
        for name, df in self.views().items():
            df.createOrReplaceTempView(self.prefix + name)
            names.append(self.prefix + name)
        return names

    def sql(self, query: str) -> DataFrame:
        return answer(self.spark, query)
