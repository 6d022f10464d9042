"""Hand-worked values of the views that judge the telemetry, and of the searches."""

from datetime import date, datetime

from frostline.operators import alerts, feeds, predictions, telemetry_quality
from frostline.plans import jobs
from frostline.sources.tables import read_table

READING = "customer_id string, batch_id string, product_type string, reading_at timestamp, temperature double"


def at(day, hour, minute=0):
    return datetime(2026, 3, day, hour, minute)


def test_exposure_and_gaps(spark):
    rows = [("C1", "B1", "dairy", at(1, 0), 5.0), ("C1", "B1", "dairy", at(1, 2), 3.0), ("C1", "B1", "dairy", at(1, 2), 3.0),
            ("C1", "B1", "dairy", at(1, 2, 30), 6.0), ("C1", "B2", "dairy", at(1, 23), 9.0), ("C1", "B2", "dairy", at(4, 1), 1.0),
            ("C1", "B3", "Dairy", at(1, 0), 9.0), ("C1", "B3", "Dairy", at(1, 1), None)]
    readings = spark.createDataFrame(rows, READING)
    hours = {r.batch_id: (r.exposure_hours, r.observed_hours)
             for r in telemetry_quality.temperature_exposure_hours(readings).collect()}
    assert hours == {"B1": (2.0, 2.5), "B2": (50.0, 50.0), "B3": (0.0, 0.0)}
    gaps = sorted((r.batch_id, r.gap_start, r.gap_minutes) for r in telemetry_quality.logger_gaps(readings).collect())
    assert gaps == [("B1", at(1, 0), 120.0), ("B2", at(1, 23), 3000.0), ("B3", at(1, 0), 60.0)]


def test_telemetry_jobs_read_both_kinds_of_loggers(spark, data_root):
    root = f"{data_root}/sf0.01"
    shipments = {r.batch_id for name in ("sensor_readings", "passive_readings")
                 for r in read_table(spark, root, name).select("batch_id").distinct().collect()}
    assert {r.batch_id for r in jobs.temperature_exposure_hours(spark, root).collect()} == shipments
    gaps = jobs.logger_gaps(spark, root)
    assert gaps.where("gap_minutes <= 30").isEmpty() and not gaps.isEmpty()


def test_copies_and_latency(spark):
    rows = [(k, "C1", "B1", t, at(1, 0), at(1, 0, m)) for k, t, m in ((4, 1.0, 1), (2, 1.0, 2), (3, 2.0, 3), (5, None, 30), (6, None, 9))]
    readings = spark.createDataFrame(rows, "reading_id long, customer_id string, batch_id string, temperature double,"
                                           "reading_at timestamp, ingested_at timestamp").selectExpr("*", "'D' device_id")
    copies = sorted((r.first_reading_id, r.copy_count, r.reading_ids) for r in telemetry_quality.duplicate_readings(readings).collect())
    assert copies == [(2, 2, [2, 4]), (5, 2, [5, 6])]
    assert sorted(r.reading_id for r in telemetry_quality.distinct_readings(readings).collect()) == [2, 3, 5]
    day = telemetry_quality.ingest_latency(readings).first()
    assert tuple(day) == ("C1", date(2026, 3, 1), 5, 60.0, 180.0, 1800.0, 1800.0, 1800.0, 1800.0)


def test_alerts_list_anomalies_of_the_scored_reading(spark):
    readings = spark.createDataFrame([(7, "C1", "B1", at(1, 1)), (5, "C1", "B1", at(1, 3)), (6, "C1", "B1", at(1, 3)),
                                      (1, "C2", "B1", at(1, 4)), (2, "C1", "B2", at(9, 1))],
                                     "reading_id long, customer_id string, batch_id string, reading_at timestamp")
    asked = spark.createDataFrame([(1, "C1", "B1", at(1, 2)), (2, "C1", "B1", at(1, 3)), (3, "C1", "B1", at(6, 0)),
                                   (4, "C1", "B2", at(8, 0))],
                                  "prediction_id long, customer_id string, batch_id string, predicted_at timestamp")
    found = {r.prediction_id: r.reading_id for r in alerts.scored_readings(asked, readings).collect()}
    assert found == {1: 7, 2: 6, 3: 6}


def test_searches_and_thresholds(spark, data_root):
    root = f"{data_root}/odd"
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    events = feeds.search_anomalies(table("anomaly_events"), "ALL", "%").count()
    assert events == 0
    assert feeds.search_anomalies(table("anomaly_events"), "ALL", " ").count() == table("anomaly_events").count()
    routes = feeds.search_routes(table("spoilage_labels"), table("spoilage_predictions"), "ALL", "")
    assert routes.count() == table("spoilage_labels").select("customer_id", "origin", "destination").distinct().count()
    labels = spark.createDataFrame([("B1", "C1", 1), ("B2", "C1", 0), ("B3", "C1", 1)],
                                   "batch_id string, customer_id string, was_spoiled int")
    scores = spark.createDataFrame([("B1", 0.9), ("B1", 0.2), ("B2", 0.5), ("B3", 0.04)],
                                   "batch_id string, spoilage_probability double")
    found = {r.threshold_pct: tuple(r)[2:] for r in predictions.threshold_tradeoff(labels, scores).collect()}
    assert len(found) == 19
    assert found[50] == (2, 1, 1, 1, 0.5, 0.5) and found[95] == (0, 0, 0, 2, None, 0.0)
