import pytest

from frostline.operators import feeds as Fd
from frostline.plans import jobs
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")

CASES = [
    ("risk_queue", Fd.RISK_QUEUE_SQL, ["customer_id", "batch_id"]),
    ("anomaly_feed", Fd.ANOMALY_FEED_SQL, ["event_id"]),
    ("telemetry_feed", Fd.TELEMETRY_FEED_SQL, ["reading_id"]),
    ("performance_ranking", Fd.PERFORMANCE_RANKING_SQL, ["customer_id", "product_type"]),
    ("sensor_history", Fd.SENSOR_HISTORY_SQL, ["reading_id"]),
    ("prediction_history", Fd.PREDICTION_HISTORY_SQL, ["prediction_id"]),
    ("batch_anomalies", Fd.BATCH_ANOMALIES_SQL, ["event_id"]),
    ("batch_alert_log", Fd.BATCH_ALERT_LOG_SQL, ["log_id"]),
    ("recent_alerts", Fd.RECENT_ALERTS_SQL, ["log_id"]),
    ("recent_outcomes", Fd.RECENT_OUTCOMES_SQL, ["customer_id", "batch_id"]),
    ("route_overview", Fd.ROUTE_OVERVIEW_SQL, ["customer_id", "origin", "destination"]),
    ("route_nodes", Fd.ROUTE_NODES_SQL, ["customer_id", "role", "location_name"]),
    ("training_run_history", Fd.TRAINING_RUN_HISTORY_SQL, ["customer_id", "run_id"]),
    ("tenant_kpis", Fd.TENANT_KPIS_SQL, ["customer_id"]),
    ("attention_feed", Fd.ATTENTION_FEED_SQL, ["customer_id", "position"]),
    ("search_feeds", Fd.SEARCH_FEEDS_SQL, ["batch_id"]),
    ("trend_series", Fd.TREND_SERIES_SQL, ["customer_id", "batch_id", "series", "seq"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_feed_matches_sql(spark, data_root, folder, name, sql, key):
    root = f"{data_root}/{folder}"
    compare(getattr(jobs, name)(spark, root), sql, root, key=key, tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_digest_counts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    df = jobs.feed_digests(spark, root)
    cols = ["customer_id", "feed", "row_count", "first_key", "top_severity"]
    compare(df.select(*cols), Fd.FEED_DIGEST_COUNTS_SQL, root, key=["customer_id", "feed"])
    for r in df.collect():
        assert r.sentence and (r.row_count == 0 or (str(r.row_count) in r.sentence and r.first_key in r.sentence))


def test_sensor_history_small_cap(spark, data_root):
    df = jobs.sensor_history(spark, f"{data_root}/sf0.01", cap=3).collect()
    by_key = {}
    for r in df:
        by_key.setdefault((r.customer_id, r.batch_id), []).append(r)
    for rows in by_key.values():
        assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1)) and len(rows) <= 3
