import datetime as dt

import pytest

from frostline.operators import anomalies as A
from frostline.plans import jobs
from frostline.sources.tables import SCHEMAS
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")
RULE_KEY = ["reading_id", "sensor_type"]

CASES = [
    ("temperature_anomalies", A.TEMPERATURE_ANOMALIES_SQL, ["reading_id"]),
    ("humidity_anomalies", A.HUMIDITY_ANOMALIES_SQL, ["reading_id"]),
    ("gas_anomalies", A.GAS_ANOMALIES_SQL, RULE_KEY),
    ("shock_anomalies", A.SHOCK_ANOMALIES_SQL, ["reading_id"]),
    ("light_anomalies", A.LIGHT_ANOMALIES_SQL, ["reading_id"]),
    ("statistical_anomalies", A.STATISTICAL_ANOMALIES_SQL, RULE_KEY),
    ("rate_anomalies", A.RATE_ANOMALIES_SQL, ["reading_id"]),
    ("rank_anomalies", A.RANK_ANOMALIES_SQL, ["event_id"]),
    ("temperature_snapshot", A.TEMPERATURE_SNAPSHOT_SQL, ["reading_id"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_rule_matches_sql(spark, data_root, folder, name, sql, key):
    root = f"{data_root}/{folder}"
    compare(getattr(jobs, name)(spark, root), sql, root, key=key, tol=1e-9)


def _rows(spark, temps, minutes, product="dairy", humidity=70.0):
    start = dt.datetime(2026, 3, 2)
    rows = [(i + 1, "B1", "C001", "D1", product, start + dt.timedelta(minutes=m),
             None if t is None else float(t), humidity, 0.0, 400.0, 0.1, 100.0, 0.0, 0.0, start)
            for i, (t, m) in enumerate(zip(temps, minutes))]
    return spark.createDataFrame(rows, SCHEMAS["sensor_readings"])


def _no_settings(spark):
    return spark.createDataFrame([], SCHEMAS["customer_settings"])


def test_temperature_threshold_boundaries(spark):
    df = _rows(spark, [4.0, 4.5, 8.0], [0, 10, 20])
    got = {r.reading_id: r.severity for r in A.temperature_anomalies(df, _no_settings(spark)).collect()}
    assert got == {2: "WARNING", 3: "CRITICAL"}


def test_statistical_boundaries(spark):
    base = [1.0, 3.0] * 6
    for value, expected in [(4.9, None), (5.0, "WARNING"), (-1.0, "WARNING"), (6.5, "CRITICAL")]:
        df = _rows(spark, base + [value], list(range(0, 130, 10)))
        got = [r.severity for r in A.statistical_anomalies(df).collect() if r.sensor_type == "temperature"]
        assert got == ([expected] if expected else []), value


def test_constant_baseline_never_fires(spark):
    df = _rows(spark, [2.0] * 12 + [9.0], list(range(0, 130, 10)))
    assert [r for r in A.statistical_anomalies(df).collect() if r.sensor_type == "temperature"] == []


@pytest.mark.parametrize("error_code", [32767.0, 65535.0, -32768.0])
def test_error_code_before_the_window_leaves_no_trace(spark, error_code):
    # Made-up series: one error code, then more than a day of equal values, then a slightly higher one.
    minutes = [0] + [10 + 5 * i for i in range(400)]
    constant = _rows(spark, [error_code] + [5.1] * 399 + [5.2], minutes)
    last = 400
    assert [r for r in A.statistical_anomalies(constant).collect()
            if r.sensor_type == "temperature" and r.reading_id > last] == []
    # A real spread of a hundredth of a degree still counts.
    varied = _rows(spark, [error_code] + [5.1, 5.12] * 199 + [5.1, 5.2], minutes)
    found = [r for r in A.statistical_anomalies(varied).collect()
             if r.sensor_type == "temperature" and r.reading_id > last]
    assert [r.severity for r in found] == ["CRITICAL"]
    assert found[0].baseline_std == pytest.approx(0.01, rel=1e-6)


def test_rate_uses_earliest_in_window(spark):
    df = _rows(spark, [1.0, 3.0, 3.5], [-30, -10, 0])
    got = A.rate_anomalies(df, _no_settings(spark)).collect()
    assert len(got) == 1 and got[0].severity == "WARNING"
    assert got[0].baseline_mean == 1.0 and got[0].deviation_score == 2.5


def test_rate_falls_back_to_any_age(spark):
    assert A.rate_anomalies(_rows(spark, [1.0, 3.0], [-300, 0]), _no_settings(spark)).collect() == []
    got = A.rate_anomalies(_rows(spark, [1.0, 5.0], [-300, 0]), _no_settings(spark)).collect()
    assert [r.severity for r in got] == ["CRITICAL"]


def test_detect_orders_by_severity(spark):
    df = _rows(spark, [9.0], [0], humidity=86.0)
    got = A.detect_anomalies(df, _no_settings(spark)).orderBy("position").collect()
    assert [(r.sensor_type, r.severity) for r in got] == [("temperature", "CRITICAL"), ("humidity", "WARNING")]
    assert len({r.event_id for r in got}) == 2


def test_rate_fallback_reaches_back_across_days(spark):
    # The only earlier reading is three days back, outside the day partition and its look-back copy.
    df = _rows(spark, [1.0, 5.0], [0, 3 * 24 * 60 + 5])
    got = A.rate_anomalies(df, _no_settings(spark)).collect()
    assert [(r.severity, r.baseline_mean) for r in got] == [("CRITICAL", 1.0)]


def test_statistical_baseline_spans_midnight(spark):
    # Twelve readings before midnight form the baseline of a reading just after it.
    base = [1.0, 3.0] * 6
    minutes = [23 * 60 + i for i in range(12)] + [24 * 60 + 30]
    got = [r for r in A.statistical_anomalies(_rows(spark, base + [6.5], minutes)).collect()
           if r.sensor_type == "temperature"]
    assert [r.severity for r in got] == ["CRITICAL"] and got[0].baseline_mean == 2.0
