import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostline.operators import features
from frostline.plans import jobs
from frostline.sources.tables import SCHEMAS
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_cold_chain_breaks_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(jobs.cold_chain_breaks(spark, root), features.COLD_CHAIN_BREAKS_SQL, root,
            key=["customer_id", "batch_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_breach_ranking_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(jobs.cold_chain_breach_ranking(spark, root), features.BREACH_RANKING_SQL, root,
            key=["customer_id", "batch_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_features_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(jobs.batch_features(spark, root), features.BATCH_FEATURES_SQL, root,
            key=["customer_id", "batch_id"], tol=1e-9)


def test_with_product_limits_matches_sql(spark, data_root):
    root = f"{data_root}/odd"
    compare(jobs.with_product_limits(spark, root), features.WITH_PRODUCT_LIMITS_SQL, root,
            key=["reading_id"])


def _readings(spark, temps, product="dairy", step_minutes=10, batch="B1"):
    start = dt.datetime(2026, 3, 2)
    rows = [(i + 1, batch, "C001", "D1", product, start + dt.timedelta(minutes=step_minutes * i), None if t is None else float(t),
             70.0, None, None, None, None, 0.0, 0.0, start) for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, SCHEMAS["sensor_readings"])


def test_break_example(spark):
    df = _readings(spark, [5, 5, 5, 3, 5, 5, 3, 5, 5, 5, 5])
    row = features.cold_chain_breaks(df).collect()[0]
    assert row.breaks == 2 and row.reading_count == 11


def test_null_temperature_ends_a_run(spark):
    df = _readings(spark, [5, 5, None, 5, 5, 5])
    assert features.cold_chain_breaks(df).collect()[0].breaks == 1


def test_single_reading_features(spark):
    df = _readings(spark, [3.0])
    row = features.batch_features(df).collect()[0]
    assert row.observation_hours == pytest.approx(1e-6)
    assert row.reading_density == pytest.approx(1e6)
    assert row.std_temp == 0.0


def test_last_running_row_equals_batch_features(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet")
    run = features.running_features(readings)
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id", "batch_id")
    last_ids = (readings.withColumn("_m", F.max_by("reading_id", F.struct("reading_at", "reading_id")).over(w))
                .filter(F.col("_m") == F.col("reading_id")).select("reading_id"))
    last = run.join(last_ids, "reading_id").drop("reading_id")
    batch = features.batch_features(readings)
    cols = [c for c in batch.columns]
    a = {tuple(r[:2]): r for r in last.select(*cols).collect()}
    b = {tuple(r[:2]): r for r in batch.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) and y is not None:
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9)
            else:
                assert x == y


def _spaced(spark, temps_and_hours, product="dairy"):
    start = dt.datetime(2026, 3, 2)
    rows = [(i + 1, "B1", "C001", "D1", product, start + dt.timedelta(hours=h), None if t is None else float(t),
             70.0, 1.0, 400.0, 0.1, 100.0, 0.0, 0.0, start) for i, (t, h) in enumerate(temps_and_hours)]
    return spark.createDataFrame(rows, SCHEMAS["sensor_readings"])


def test_break_run_spans_multi_day_gaps(spark):
    # Two hot readings, a three-day silence, then hot again: one run of three, however far apart.
    df = _spaced(spark, [(5, 0), (5, 1), (5, 80), (3, 81), (5, 130), (5, 200), (5, 300), (5, 301)])
    assert features.cold_chain_breaks(df).collect()[0].breaks == 2


def test_running_features_across_days_match_batch(spark):
    temps = [(5, 0), (6, 2), (None, 30), (7, 55), (3, 56), (5, 120), (5, 121), (6, 122), (2, 200)]
    df = _spaced(spark, temps)
    run = {r.reading_id: r for r in features.running_features(df).collect()}
    last = run[len(temps)]
    batch = features.batch_features(df).collect()[0]
    for c in batch.asDict():
        if c in ("customer_id", "batch_id"):
            continue
        assert last[c] == pytest.approx(batch[c], rel=1e-9, abs=1e-12), c
    assert run[4].reading_count == 4.0 and run[4].max_temp == 7.0 and run[4].avg_temp == pytest.approx(6.0)
    assert run[8].cold_chain_break_count == 1.0
