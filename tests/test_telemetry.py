import datetime as dt

import pytest

from frostline.plans import jobs
from frostline.sources.tables import SCHEMAS
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")
ALL = ["partition_id", "sequence_number", "batch_id", "customer_id", "device_id", "product_type", "reading_at",
       "temperature", "humidity", "ethylene", "co2", "nh3", "voc", "shock_g", "light_lux"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_accepted_plus_rejected_is_input(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    n = spark.read.parquet(f"{root}/telemetry_payloads.parquet").count()
    assert jobs.normalize_readings(spark, root).count() + jobs.rejected_readings(spark, root).count() == n


def test_batch_history_matches_sql(spark, data_root):
    root = f"{data_root}/sf0.01"
    compare(jobs.batch_history(spark, root), jobs.BATCH_HISTORY_SQL, root, key=["reading_id"])


def _payloads(spark, bodies):
    at = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(0, i, at, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["telemetry_payloads"])


BASE = '"BatchId": "B1", "CustomerId": "C1", "DeviceId": "D1", "ProductType": "dairy", "Humidity": 70'
