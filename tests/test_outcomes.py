import datetime as dt

import pytest

from frostline.operators import anomalies, outcomes
from frostline.plans import jobs
from frostline.sources.tables import SCHEMAS
from tests.oracle import compare

CASES = [
    ("anomaly_incidents", outcomes.ANOMALY_INCIDENTS_SQL, ["customer_id", "batch_id", "incident_no"]),
    ("alert_lead_time", outcomes.ALERT_LEAD_TIME_SQL, ["batch_id"]),
    ("model_version_scorecard", outcomes.MODEL_VERSION_SCORECARD_SQL, ["model_version"]),
    ("rate_anomalies", anomalies.RATE_ANOMALIES_SQL, ["reading_id"]),
]


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_view_matches_sql(spark, data_root, folder, name, sql, key):
    root = f"{data_root}/{folder}"
    compare(getattr(jobs, name)(spark, root), sql, root, key=key, tol=1e-9)


def test_incidents_span_days_and_split_at_longer_pauses(spark):
    start = dt.datetime(2026, 3, 1, 23, 20)
    rows = [("C1", "B1", start + dt.timedelta(minutes=m), a, s, kind) for m, a, s, kind in
            ((0, 0, "INFO", "light"), (30, 1, "WARNING", "temperature"), (60, 0, "OTHER", "light"), (91, 0, "OTHER", "co2"))]
    events = spark.createDataFrame(rows, "customer_id string, batch_id string, detected_at timestamp,"
                                         "acknowledged int, severity string, sensor_type string")
    found = outcomes.anomaly_incidents(events).orderBy("incident_no").collect()
    assert [tuple(r)[5:] for r in found] == [(3, 2, "WARNING", ["light", "temperature"]), (1, 1, None, ["co2"])]
    assert outcomes.anomaly_incidents(events.limit(0)).count() == 0
    assert outcomes.anomaly_incidents(events, 31).count() == 1


def test_rate_reference_needs_a_temperature(spark):
    columns = [f.name for f in spark.createDataFrame([], SCHEMAS["sensor_readings"]).schema]
    for days in (0, 1, 4):
        times = [dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 5), dt.datetime(2026, 3, 1 + days, 10, 10)]
        rows = []
        for k, (at, temperature) in enumerate(zip(times, (1.0, None, 9.0))):
            known = {"reading_id": k, "customer_id": "C1", "batch_id": "B1", "device_id": "D1", "product_type": "dairy",
                     "reading_at": at, "ingested_at": at, "temperature": temperature}
            rows.append(tuple(known.get(c) for c in columns))
        readings = spark.createDataFrame(rows, SCHEMAS["sensor_readings"])
        found = anomalies.rate_anomalies(readings, spark.createDataFrame([], SCHEMAS["customer_settings"])).collect()
        assert [(r.reading_id, r.baseline_mean, r.severity) for r in found] == [(2, 1.0, "CRITICAL")]


def test_training_needs_labelled_readings(spark, data_root, tmp_path):
    for name in ("spoilage_labels", "sensor_readings"):
        spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError):
        jobs.training_matrix(spark, str(tmp_path))
