import datetime as dt
import json

import pytest

from frostline.operators import tenants as Tn
from frostline.plans import admin, jobs
from frostline.sources.tables import SCHEMAS
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")
RUN = dt.datetime(2026, 6, 1)


def _read(spark, root, name):
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_provision_grants_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(admin.provision_grants(spark, root), Tn.PROVISION_GRANTS_SQL, root, key=["user_id", "customer_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_provision_grants_twice_adds_nothing(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    customers, users = _read(spark, root, "customers"), _read(spark, root, "app_users")
    once = Tn.provision_grants(customers, users, _read(spark, root, "user_grants"))
    twice = Tn.provision_grants(customers, users, once.select("user_id", "customer_id"))
    assert twice.filter("is_new").count() == 0 and twice.count() == once.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_effective_access_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(jobs.effective_access(spark, root), Tn.EFFECTIVE_ACCESS_SQL, root, key=["user_id", "customer_id"])


def test_effective_access_fallbacks(spark):
    users = spark.createDataFrame([
        ("admin", "a@x", "A", 1, None, RUN, RUN), ("u1", "u@x", "U", 0, "C010", RUN, RUN),
        ("u2", "v@x", "V", 0, "C099", RUN, RUN)], SCHEMAS["app_users"])
    customers = spark.createDataFrame([("C010", "Ten", 1, RUN), ("C011", "Eleven", 1, RUN), ("C012", "Off", 0, RUN)],
                                      SCHEMAS["customers"])
    grants = spark.createDataFrame([], SCHEMAS["user_grants"])
    rows = {(r.user_id, r.customer_id): r.is_start for r in Tn.effective_access(users, grants, customers).collect()}
    assert rows == {("admin", "C010"): True, ("admin", "C011"): False, ("u1", "C010"): True}


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_customers(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    out = admin.sync_customers(spark, root)
    compare(out.select("customer_id", "customer_name", "is_active"), Tn.SYNC_CUSTOMER_IDS_SQL, root,
            key=["customer_id"])
    again = Tn.sync_customers(_read(spark, root, "spoilage_labels"), out, RUN)
    assert again.count() == out.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_bulk_reload_counts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(admin.bulk_reload(spark, root), Tn.BULK_RELOAD_SQL, root, key=["table_name"])
    compare(admin.bulk_reload(spark, root), Tn.BULK_RELOAD_SQL, root, key=["table_name"])


def test_upsert_settings_rules(spark):
    customers = spark.createDataFrame([("C001", "a", 1, RUN), ("C002", "b", 1, RUN)], SCHEMAS["customers"])
    settings = spark.createDataFrame([("C001", "{}", "{}", "{}", "{}", RUN)], SCHEMAS["customer_settings"])
    patches = spark.createDataFrame([("C001", '{"HIGH": 0.8}'), ("C002", '{"CRITICAL": 1.5}')],
                                    "customer_id string, risk_thresholds string")
    outcomes, new_settings, rejected = Tn.upsert_settings(customers, settings, patches, RUN)
    got = {r.customer_id: r for r in outcomes.collect()}
    assert not got["C001"].accepted and got["C001"].high == 0.6
    assert got["C002"].accepted and got["C002"].critical == 1.5
    assert {r.customer_id for r in new_settings.collect()} == {"C001", "C002"}
    assert [r.customer_id for r in rejected.collect()] == ["C001"]


def test_settings_keep_what_is_not_patched(spark):
    routes = ' {"stops": ["a", {"b": null}], "code": "15", "none": [], "km": 1.50}'
    customers = spark.createDataFrame([("C1", "a", 1, RUN)], SCHEMAS["customers"])
    risk = '\n\t{"MEDIUM": 0.2, "notes": ["x"], "code": "15"}'
    settings = spark.createDataFrame([("C1", risk, "{}", "[]", routes, RUN)], SCHEMAS["customer_settings"])
    patches = spark.createDataFrame([("C1", '{"HIGH": 0.7}')], "customer_id string, risk_thresholds string")
    outcomes, changed, _ = Tn.upsert_settings(customers, settings, patches, RUN)
    assert tuple(outcomes.first()) == ("C1", True, 0.8, 0.7, 0.2)
    row = changed.first()
    assert (row.anomaly_config, row.alert_config, row.route_config) == ("{}", "[]", routes)
    assert json.loads(row.risk_thresholds) == {"MEDIUM": 0.2, "notes": ["x"], "code": "15", "HIGH": 0.7}
    text = spark.createDataFrame([("C1", '{"HIGH": "much"}')], "customer_id string, risk_thresholds string")
    assert not Tn.upsert_settings(customers, settings, text, RUN)[0].first().accepted


def test_tenant_views_are_scoped(spark, data_root):
    from frostline.plans.scoped import TenantScope
    root = f"{data_root}/sf0.01"
    scope = TenantScope(spark, root, "C001", prefix="t_")
    scope.register()
    got = scope.sql("select distinct customer_id from t_sensor_readings").collect()
    assert [r.customer_id for r in got] == ["C001"]
    assert jobs.tenant_views(spark, root).count() <= 50


def test_one_query_serves_any_tenant(spark, data_root):
    from frostline.plans import alerting, scoped
    root = f"{data_root}/sf0.01"
    alerting.weekly_reports(spark, root)
    names = scoped.register_tenant_functions(spark, root)
    for tenant in ("C001", "C002"):
        own = scoped.TenantScope(spark, root, tenant).views()
        assert sorted(own) == sorted(names)
        for name in names:
            found = spark.sql(f"SELECT * FROM {name}('{tenant}')")
            assert found.count() == own[name].count()
            assert {r.customer_id for r in found.select("customer_id").distinct().collect()} <= {tenant, None}
    assert spark.sql("SELECT * FROM analytics_reports('C001')").count() >= 5
    both = scoped.answer(spark, "SELECT 'a' AS side, * FROM model_performance_summary('C001') "
                                "UNION ALL SELECT 'b', * FROM model_performance_summary('C002')").collect()
    assert {(r.side, r.customer_id) for r in both} == {("a", "C001"), ("b", "C002")}
