"""Tenants, users and their settings: sync, grants, access, upserts and acknowledgements.

Updates are written as "old rows minus the keys being replaced, plus the new
rows" (an anti-join and a union), so applying the same update twice gives the
same table.  Inserts of missing keys are anti-joins against the current rows,
so existing rows always win where the update says they should.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import utc_ts
from frostline.functions.constants import DEFAULT_RISK_THRESHOLDS
from frostline.functions.settings import section_map

EMPTY_SECTION = "{}"
SECTIONS = ("risk_thresholds", "anomaly_config", "alert_config", "route_config")


def unseen_tenants(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct tenant ids of ``ids`` that ``customers`` lacks (exact comparison)."""
    return ids.select("customer_id").distinct().join(customers.select("customer_id"), "customer_id", "left_anti")


def sync_customers(labels: DataFrame, customers: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Customers after adding every labelled tenant they lack, named ``Customer <id>``."""
    new = unseen_tenants(labels, customers).select(
        "customer_id", F.concat(F.lit("Customer "), F.col("customer_id")).alias("customer_name"),
        F.lit(1).cast("int").alias("is_active"), utc_ts(run_time).alias("created_at"))
    return customers.select("customer_id", "customer_name", "is_active", "created_at").unionByName(new)


def settings_for_new_customers(customers: DataFrame, settings: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Settings after giving every customer without a row one with four empty sections."""
    missing = customers.select("customer_id").join(settings.select("customer_id"), "customer_id", "left_anti")
    new = missing.select("customer_id", *[F.lit(EMPTY_SECTION).alias(s) for s in SECTIONS],
                         utc_ts(run_time).alias("updated_at"))
    return settings.select("customer_id", *SECTIONS, "updated_at").unionByName(new)


def operator_user_id(customer_id: Column) -> Column:
    return F.concat(F.lit("ops-"), F.lower(customer_id))


def provision_grants(customers: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Grants after adding one operator user per tenant and the admin's grant to every tenant.

    The admin's grants come from an equi-join of the customers with the
    (at most one) ``admin`` user row, so nothing is added when that user
    does not exist.
    """
    existing = grants.select("user_id", "customer_id").distinct()
    ops = customers.select(operator_user_id(F.col("customer_id")).alias("user_id"), "customer_id")
    admin = (customers.select(F.lit("admin").alias("user_id"), "customer_id")
             .join(users.filter(F.col("user_id") == "admin").select("user_id").distinct(), "user_id", "left_semi"))
    wanted = ops.unionByName(admin).distinct()
    new = wanted.join(existing, ["user_id", "customer_id"], "left_anti")
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(new.withColumn("is_new", F.lit(True))))


def operator_users(customers: DataFrame, users: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Operator users that ``users`` lacks, one per tenant, without credentials."""
    ops = customers.select(operator_user_id(F.col("customer_id")).alias("user_id"),
                           F.col("customer_id").alias("default_customer_id"))
    missing = ops.join(users.select("user_id"), "user_id", "left_anti")
    return missing.select(
        "user_id", F.concat(F.col("user_id"), F.lit("@operators.local")).alias("email"),
        F.concat(F.lit("Operator "), F.col("default_customer_id")).alias("display_name"),
        F.lit(0).cast("int").alias("is_admin"), "default_customer_id",
        utc_ts(run_time).alias("created_at"), utc_ts(run_time).alias("updated_at"))


def upsert_locations(locations: DataFrame, updates: DataFrame) -> DataFrame:
    """Locations after the updates: an updated name takes all columns of its update."""
    cols = ["location_name", "latitude", "longitude", "region", "country_code"]
    upd = updates.select(*cols).dropDuplicates(["location_name"])
    return locations.select(*cols).join(upd.select("location_name"), "location_name", "left_anti").unionByName(upd)


def effective_access(users: DataFrame, grants: DataFrame, customers: DataFrame) -> DataFrame:
    """Each user's visible active tenants and the one the user starts in.

    Granted active tenants first; a user with none sees every active tenant
    when admin, else the default tenant when it is active.  The start tenant is
    the default when visible, else the smallest id.
    """
    active = customers.filter(F.col("is_active") == 1).select("customer_id", "customer_name")
    granted = (grants.select("user_id", "customer_id").distinct()
               .join(users.select("user_id"), "user_id", "left_semi").join(active, "customer_id"))
    without = users.join(granted.select("user_id").distinct(), "user_id", "left_anti")
    admins = (without.filter(F.col("is_admin") == 1).select("user_id", F.lit(1).alias("_admin"))
              .join(active.withColumn("_admin", F.lit(1)), "_admin").drop("_admin"))
    defaults = (without.filter(F.coalesce(F.col("is_admin"), F.lit(0)) != 1)
                .select("user_id", F.col("default_customer_id").alias("customer_id"))
                .join(active, "customer_id"))
    rows = granted.select("user_id", "customer_id", "customer_name").unionByName(
        admins.select("user_id", "customer_id", "customer_name")).unionByName(
        defaults.select("user_id", "customer_id", "customer_name"))
    with_default = rows.join(users.select("user_id", "default_customer_id"), "user_id")
    is_default = F.coalesce(F.col("customer_id") == F.col("default_customer_id"), F.lit(False))
    w = Window.partitionBy("user_id").orderBy(F.when(is_default, 0).otherwise(1), F.col("customer_id"))
    return with_default.select("user_id", "customer_id", "customer_name",
                               (F.row_number().over(w) == 1).alias("is_start"))


def _typed_section(section: Column) -> Column:
    """A JSON section as a map that keeps the type of every value; empty when it is not an object."""
    value = F.when(section_map(section).isNotNull(), F.try_parse_json(section))
    return F.coalesce(value.try_cast("map<string,variant>"), F.create_map().cast("map<string,variant>"))


def merge_section(current: Column, patch: Column) -> Column:
    """Lay the patch's keys over the current section (non-objects read as empty)."""
    cur, pat = _typed_section(current), _typed_section(patch)
    return F.map_concat(F.map_filter(cur, lambda k, _: ~F.array_contains(F.map_keys(pat), k)), pat)


def upsert_settings(customers: DataFrame, settings: DataFrame, patches: DataFrame,
                    run_time: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge settings patches; returns (outcomes per customer, new settings, rejected patches).

    ``patches`` has ``customer_id`` and any of the four section columns holding
    a JSON object of keys to set.  The merged risk thresholds must be numbers
    with CRITICAL > HIGH > MEDIUM > 0, or the whole patch is rejected and the
    tenant's settings stay as they were.  Sections without a patch are copied.
    """
    pat = patches.select("customer_id", *[F.col(s).alias(f"_p_{s}") if s in patches.columns
                                          else F.lit(None).cast("string").alias(f"_p_{s}") for s in SECTIONS])
    cur = settings.select("customer_id", *SECTIONS, "updated_at")
    j = (customers.select("customer_id").join(cur, "customer_id", "left").join(pat, "customer_id", "left"))
    merged = {s: merge_section(F.col(s), F.col(f"_p_{s}")) for s in SECTIONS}
    risk = merged["risk_thresholds"]
    # A key that is present but no number makes the thresholds invalid, so it must not read as the default.
    values = {k: F.when(F.map_contains_key(risk, k), risk.getItem(k).try_cast("double")).otherwise(F.lit(v))
              for k, v in DEFAULT_RISK_THRESHOLDS.items()}
    valid = (values["CRITICAL"].isNotNull() & values["HIGH"].isNotNull() & values["MEDIUM"].isNotNull()
             & (values["CRITICAL"] > values["HIGH"]) & (values["HIGH"] > values["MEDIUM"])
             & (values["MEDIUM"] > 0))
    has_patch = F.col("_p_risk_thresholds").isNotNull() | F.col("_p_anomaly_config").isNotNull() \
        | F.col("_p_alert_config").isNotNull() | F.col("_p_route_config").isNotNull()
    current_risk = F.coalesce(section_map(F.col("risk_thresholds")), F.create_map().cast("map<string,string>"))
    current_values = {k: F.coalesce(current_risk.getItem(k), F.lit(str(v))).try_cast("double")
                      for k, v in DEFAULT_RISK_THRESHOLDS.items()}
    evaluated = j.select(
        "customer_id", has_patch.alias("_has_patch"), F.coalesce(valid, F.lit(False)).alias("_valid"),
        *[F.when(F.col(f"_p_{s}").isNotNull(), F.to_json(merged[s])).otherwise(F.coalesce(s, F.lit("{}")))
          .alias(f"_m_{s}") for s in SECTIONS], *SECTIONS, "updated_at",
        *[values[k].alias(f"_new_{k}") for k in values], *[current_values[k].alias(f"_cur_{k}") for k in values])
    accepted = F.col("_has_patch") & F.col("_valid")
    outcomes = evaluated.select(
        "customer_id", accepted.alias("accepted"),
        *[F.when(accepted, F.col(f"_new_{k}")).otherwise(F.col(f"_cur_{k}")).alias(k.lower())
          for k in ("CRITICAL", "HIGH", "MEDIUM")])
    changed = evaluated.filter(accepted).select(
        "customer_id", *[F.col(f"_m_{s}").alias(s) for s in SECTIONS],
        utc_ts(run_time).alias("updated_at"))
    new_settings = cur.join(changed.select("customer_id"), "customer_id", "left_anti").unionByName(changed)
    rejected = evaluated.filter(F.col("_has_patch") & ~F.col("_valid")).select(
        "customer_id", F.lit("risk thresholds must be numbers with CRITICAL > HIGH > MEDIUM > 0").alias("reason"),
        utc_ts(run_time).alias("rejected_at"))
    return outcomes, new_settings, rejected


def acknowledge_anomalies(events: DataFrame, requests: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The outcome of every acknowledgement request, scoped by tenant.

    A request matches only an event with the same id *and* tenant, so another
    tenant's event reads as not found.
    """
    req = requests.select("event_id", "customer_id").distinct()
    ev = events.select("event_id", "customer_id", "acknowledged")
    j = req.join(ev, ["event_id", "customer_id"], "left")
    outcome = (F.when(F.col("acknowledged").isNull(), F.lit("not_found"))
               .when(F.col("acknowledged") == 1, F.lit("already_acknowledged"))
               .otherwise(F.lit("acknowledged")))
    return j.select("event_id", "customer_id", outcome.alias("outcome"), utc_ts(run_time).alias("requested_at"))


# Reference SQL (DuckDB).
PROVISION_GRANTS_SQL = """
with existing as (select distinct user_id, customer_id from user_grants),
wanted as (
  select 'ops-' || lower(customer_id) as user_id, customer_id from customers
  union select 'admin', customer_id from customers where exists (select 1 from app_users where user_id = 'admin')
)
select user_id, customer_id, false as is_new from existing
union all
select w.user_id, w.customer_id, true from wanted w
where not exists (select 1 from existing e where e.user_id = w.user_id and e.customer_id = w.customer_id)
"""

EFFECTIVE_ACCESS_SQL = """
with active as (select customer_id, customer_name from customers where is_active = 1),
granted as (
  select distinct g.user_id, a.customer_id, a.customer_name
  from user_grants g join active a on g.customer_id = a.customer_id
  where g.user_id in (select user_id from app_users)
),
fallback as (
  select u.user_id, a.customer_id, a.customer_name from app_users u join active a on u.is_admin = 1
  where u.user_id not in (select user_id from granted)
  union all
  select u.user_id, a.customer_id, a.customer_name from app_users u join active a on u.default_customer_id = a.customer_id
  where coalesce(u.is_admin, 0) <> 1 and u.user_id not in (select user_id from granted)
),
rows as (select * from granted union all select * from fallback)
select r.user_id, r.customer_id, r.customer_name,
  row_number() over (partition by r.user_id order by case when r.customer_id = u.default_customer_id then 0 else 1 end,
    r.customer_id) = 1 as is_start
from rows r join app_users u on r.user_id = u.user_id
"""

SYNC_CUSTOMER_IDS_SQL = """
select customer_id, customer_name, is_active from customers
union all
select distinct customer_id, 'Customer ' || customer_id, 1 from spoilage_labels
where customer_id not in (select customer_id from customers)
"""

BULK_RELOAD_SQL = """
select 'spoilage_labels' as table_name, count(*) as row_count from spoilage_labels
union all select 'sensor_readings', count(*) from sensor_readings
union all select 'customers', (select count(*) from customers) + (select count(*) from (
  select customer_id from spoilage_labels union select customer_id from sensor_readings) t
  where customer_id not in (select customer_id from customers))
"""
