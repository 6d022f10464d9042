import json

import pytest
from pyspark.sql import functions as F

from frostline.functions.constants import DEFAULT_ANOMALY_CONFIG
from frostline.operators import anomalies as A
from frostline.plans import jobs
from frostline.sources.tables import read_table

KIND = ["customer_id", "sensor_type", "anomaly_type", "severity"]


def raised(readings, settings):
    """Events and shipments per kind, from the rules run one by one."""
    found = None
    for rule in (A.temperature_anomalies, A.humidity_anomalies, A.gas_anomalies, A.rate_anomalies):
        events = rule(readings, settings).select(*KIND, "batch_id")
        found = events if found is None else found.unionByName(events)
    rows = found.groupBy(*KIND).agg(F.count(F.lit(1)), F.countDistinct("batch_id")).collect()
    return {tuple(r)[:4]: tuple(r)[4:] for r in rows}


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_preview_equals_the_rules_under_saved_settings(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    readings, settings = read_table(spark, root, "sensor_readings"), read_table(spark, root, "customer_settings")
    stored = {r.customer_id: r.anomaly_config for r in settings.collect()}
    saved = []
    for (tenant,) in readings.select("customer_id").distinct().collect():
        config = json.loads(stored.get(tenant) or "{}")
        own = config if isinstance(config, dict) else {}
        saved.append((tenant, json.dumps({**DEFAULT_ANOMALY_CONFIG, **own, **A.STRICTER_SETTINGS})))
    changed = spark.createDataFrame(saved, "customer_id string, anomaly_config string")
    now, then = raised(readings, settings), raised(readings, changed)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.preview_settings(spark, root).collect()}
    none = (0, 0)
    assert found == {k: (now.get(k, none)[0], then.get(k, none)[0], now.get(k, none)[1], then.get(k, none)[1])
                     for k in now.keys() | then.keys()}


def test_empty_patch_changes_nothing(spark, data_root):
    rows = jobs.preview_settings(spark, f"{data_root}/sf0.001", {}).collect()
    assert rows and all(r.current_count == r.proposed_count and r.current_batch_count == r.proposed_batch_count
                        for r in rows)
