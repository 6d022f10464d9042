import pytest
from frostline.plans import jobs
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")


def test_weekly_reports_shape(spark, data_root):
    import json
    rows = jobs.weekly_report_rows(spark, f"{data_root}/sf0.01").collect()
    assert [r.report_type for r in rows] == ["route", "carrier", "packaging", "seasonal", "vendor"]
    for r in rows:
        data = json.loads(r.report_data)
        assert len(data) == r.group_count <= 20
        assert r.customer_id is None and r.summary
        one = getattr(jobs, f"{r.report_type}_report")(spark, f"{data_root}/sf0.01").drop("route").orderBy("rank").collect()
        assert data == [{k: v for k, v in row.asDict().items() if v is not None} for row in one]


def test_empty_week_gives_five_empty_reports(spark, data_root):
    import datetime as dt
    rows = jobs.weekly_report_rows(spark, f"{data_root}/sf0.01", dt.datetime(1990, 1, 1)).collect()
    assert len(rows) == 5
    assert all(r.report_data == "[]" and r.group_count == 0 for r in rows)
    heads = jobs.report_headlines(spark, f"{data_root}/sf0.01", dt.datetime(1990, 1, 1)).collect()
    assert len(heads) == 5 and all(h.label is None and h.metric is None for h in heads)


def test_weekly_reports_job_appends(spark, data_root):
    from frostline.plans import alerting
    from frostline.plans.store import Warehouse
    root = f"{data_root}/sf0.01"
    rows = alerting.weekly_reports(spark, root).collect()
    assert len(rows) == 5
    stored = Warehouse.for_source(spark, root).read_log("analytics_reports")
    assert stored.count() >= 5 and "generated_at" in stored.columns


def test_mark_alerts_sent_job(spark, data_root):
    from frostline.plans import alerting
    root = f"{data_root}/sf0.01"
    compare(alerting.mark_alerts_sent(spark, root), alerting.MARK_ALERTS_SENT_SQL, root, key=["prediction_id"])
