"""Work on one shipment grows no faster than its readings, and no task orders more than a part of them."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from frostline.operators import features
from frostline.plans import jobs
from frostline.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", ["normalize_readings", "rejected_readings"])
def test_message_body_is_parsed_once(spark, empty_tables, job):
    # Once for its fields and once to see that it is a single JSON value.
    assert optimized(getattr(jobs, job)(spark, empty_tables)).count("from_json(") == 2


def test_busy_day_is_cut_into_parts(spark, monkeypatch):
    start = dt.datetime(2026, 3, 1, 20, tzinfo=dt.timezone.utc)
    # Three minutes apart, over two days, with a run above 4 degrees in every seven readings.
    rows = [(i, "C1", "B1", "dairy", start + dt.timedelta(minutes=3 * i), 9.0 if i % 7 < 4 else 1.0) for i in range(200)]
    readings = spark.createDataFrame(rows, "reading_id long, customer_id string, batch_id string, product_type string, "
                                           "reading_at timestamp, temperature double")
    for column in ("humidity", *features.GASES):
        readings = readings.withColumn(column, F.lit(1.0))

    def results():
        return sorted(features.running_features(readings).select("reading_id", "avg_temp", "cold_chain_break_count").collect())

    whole = results()
    assert whole[-1].cold_chain_break_count == 29
    monkeypatch.setattr(features, "PART_ROWS", 20)
    parts = features.with_break_flags(readings).groupBy("_bucket", "_part").count().collect()
    assert len(parts) == 10 and max(p["count"] for p in parts) <= 21
    assert [(r[0], round(r[1], 9), r[2]) for r in results()] == [(r[0], round(r[1], 9), r[2]) for r in whole]


@pytest.mark.parametrize("job", ["temperature_snapshot", "rate_anomalies", "detect_anomalies",
    "reading_anomaly_counts", "alert_context", "alert_text", "alert_messages"])
def test_trailing_windows_are_not_read_through_for_every_reading(spark, empty_tables, job):
    # A frame with a moving start is read again for each row, which takes the square of a busy shipment's readings.
    assert "RangeFrame, -" not in optimized(getattr(jobs, job)(spark, empty_tables))


def test_readings_are_sorted_once_for_all_rules(spark, empty_tables):
    plan = optimized(jobs.detect_anomalies(spark, empty_tables))
    assert plan.count("MapInArrow") == 1 and plan.count("Sort [") == 1
    # The only window runs over a busy shipment's days.
    assert plan.count("Window [") == 1
