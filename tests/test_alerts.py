import datetime as dt
import random

import pytest

from frostline.operators import alerts as A
from frostline.plans import jobs
from frostline.sources.tables import SCHEMAS
from tests.oracle import compare

FOLDERS = ("sf0.01", "odd")

CASES = [
    ("route_alert_tasks", A.ROUTE_ALERT_TASKS_SQL, ["prediction_id", "task"]),
    ("delivery_outcomes", A.DELIVERY_OUTCOMES_SQL, ["prediction_id"]),
    ("alert_activity_overview", A.ALERT_ACTIVITY_OVERVIEW_SQL, ["customer_id"]),
    ("alert_channel_breakdown", A.ALERT_CHANNEL_BREAKDOWN_SQL, ["customer_id", "channel"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_alert_view_matches_sql(spark, data_root, folder, name, sql, key):
    root = f"{data_root}/{folder}"
    compare(getattr(jobs, name)(spark, root), sql, root, key=key, tol=1e-9)


def _predictions(spark, minutes, probability=0.9, hours=20.0):
    start = dt.datetime(2026, 3, 2)
    rows = [(i + 1, "B1", "C001", "D1", "dairy", "v1", start + dt.timedelta(minutes=m), probability, "CRITICAL",
             hours, 0.8, None, None, None, 0, 0, None, None) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, SCHEMAS["spoilage_predictions"])


def _receipts(spark, ids, status):
    rows = [(i, c, status) for i in ids for c in ("agent", "slack", "email")]
    return spark.createDataFrame(rows, A.RECEIPT_SCHEMA)


def _no_settings(spark):
    return spark.createDataFrame([], SCHEMAS["customer_settings"])


def test_cooldown_delivered_example(spark):
    preds = _predictions(spark, [0, 20, 30, 50, 60])
    got = A.alert_cooldown(preds, _no_settings(spark), _receipts(spark, range(1, 6), "sent")).orderBy(
        "predicted_at").collect()
    assert [r.decision for r in got] == ["pass", "suppress", "pass", "suppress", "pass"]


def test_cooldown_failed_deliveries_never_suppress(spark):
    preds = _predictions(spark, [0, 20, 30, 50, 60])
    got = A.alert_cooldown(preds, _no_settings(spark), _receipts(spark, range(1, 6), "failed")).collect()
    assert all(r.decision == "pass" and not r.delivered for r in got)


@pytest.mark.parametrize("probability,hours,expected", [
    (0.9, 11.9, 3), (0.9, 12.0, 2), (0.4, 5.0, 1), (0.2, 5.0, 0)])
def test_task_counts(spark, probability, hours, expected):
    preds = _predictions(spark, [0], probability=probability, hours=hours)
    assert A.route_alert_tasks(preds, _no_settings(spark)).count() == expected


def test_mark_alerts_sent_is_idempotent(spark, data_root):
    root = f"{data_root}/odd"
    preds = spark.read.parquet(f"{root}/spoilage_predictions.parquet")
    log = spark.read.parquet(f"{root}/alert_dispatch_log.parquet")
    once = A.mark_alerts_sent(preds, log)
    updated = preds.drop("alert_sent", "alert_sent_at", "alert_channel").join(once, "prediction_id")
    twice = A.mark_alerts_sent(updated, log)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_mark_alerts_sent_matches_sql(spark, data_root):
    root = f"{data_root}/sf0.01"
    compare(A.mark_alerts_sent(spark.read.parquet(f"{root}/spoilage_predictions.parquet"),
                               spark.read.parquet(f"{root}/alert_dispatch_log.parquet")),
            A.MARK_ALERTS_SENT_SQL, root, key=["prediction_id"])


def test_alert_text_and_messages(spark, data_root):
    root = f"{data_root}/sf0.001"
    texts = jobs.alert_text(spark, root).collect()
    assert texts
    msgs = jobs.alert_messages(spark, root).collect()
    assert len(msgs) == len(texts)
    assert all(m.batch_id in m.email_subject and m.chat_message in m.email_body for m in msgs)
    contexts = {c.prediction_id: c for c in jobs.alert_context(spark, root).collect()}
    bodies = {m.prediction_id: m.email_body for m in msgs}
    assert contexts.keys() == bodies.keys()
    for t in texts:
        c = contexts[t.prediction_id]
        headline, found = c.context.headline, c.context.evidence
        said = [t.batch_id, f"{headline.risk} risk", f"{headline.percent_likely} % likely to spoil",
                "unknown" if headline.hours_left is None else f"{headline.hours_left} h",
                *(A.INSTRUCTIONS[task] for task in c.tasks), *(a.words for a in found[:5])]
        assert all(s in t.alert_text for s in said)
        assert all(f"* {a.words}" in bodies[t.prediction_id] for a in found)


@pytest.mark.parametrize("seed", range(3))
def test_cooldown_in_spans_equals_one_pass_over_the_shipment(spark, seed):
    """Ties, undelivered alerts, changing and zero cooldowns, long pauses, and spans shorter than a cooldown."""
    rng = random.Random(seed)
    start = dt.datetime(1969, 12, 31, 22)
    rows, at = [], 0
    for i in range(400):
        at += rng.choice([0, 0, 1, 5, 7, 20, 31]) + (600 if rng.random() < 0.01 else 0)
        rows.append((i, None if i % 3 == 0 else "C1", "B1", start + dt.timedelta(minutes=at),
                     rng.random() < 0.6, float(rng.choice([30, 30, 30, 0, 12.5, 90]) if seed else 30)))
    want, clocks = {}, {}
    for i, tenant, _, at, deliver, cooldown in rows:
        last = clocks.get(tenant)
        passes = last is None or at - last >= dt.timedelta(minutes=cooldown)
        want[i] = ("pass" if passes else "suppress", passes and deliver)
        if passes and deliver:
            clocks[tenant] = at
    candidates = spark.createDataFrame(rows, "prediction_id long, customer_id string, batch_id string, "
                                             "predicted_at timestamp, would_deliver boolean, cooldown_minutes double")
    for span in (dt.timedelta(minutes=17), dt.timedelta(hours=3), dt.timedelta(days=7)):
        got = A.apply_cooldown(candidates, span).collect()
        assert {r.prediction_id: (r.decision, r.delivered) for r in got} == want and len(got) == len(rows)
