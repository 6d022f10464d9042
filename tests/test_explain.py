import pytest

from frostline.plans import jobs
from tests.oracle import compare


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_explain_batches_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    df = jobs.explain_batches(spark, root)
    cols = ["batch_id", "customer_id", "risk_level", "action", "factor_count", "driver", "top_anomalies"]
    compare(df.select(*cols), jobs.EXPLAIN_BATCHES_SQL, root, key=["batch_id"])
    assert all(r.summary for r in df.collect())


def test_batch_detail_caps_and_keys(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = jobs.batch_detail(spark, root).collect()
    labels = spark.read.parquet(f"{root}/spoilage_labels.parquet").count()
    assert len(rows) == labels
    for r in rows:
        assert len(r.sensor_history or []) <= 120 and len(r.anomalies or []) <= 50
        times = [h.reading_at for h in (r.sensor_history or [])]
        assert times == sorted(times)
        preds = [h.predicted_at for h in (r.prediction_history or [])]
        assert preds == sorted(preds)
