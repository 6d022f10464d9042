from pyspark.sql import functions as F

from frostline.operators import alerts, predictions
from frostline.sources.tables import read_table
from frostline.streaming import cooldown, risk


def _split_by_time(spark, root, tmp_path, parts=4):
    """Write the predictions as several files in event-time order, plus a shuffled copy."""
    preds = read_table(spark, root, "spoilage_predictions")
    bounds = preds.select(F.unix_seconds("predicted_at").alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = preds
        t = F.unix_seconds("predicted_at")
        if edges[i] is not None:
            part = part.filter(t >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(t < edges[i + 1])
        part.coalesce(1).write.parquet(str(tmp_path / "src" / f"part{i}"))
    return preds


def _as_flat_dir(tmp_path, parts):
    import glob
    import os
    import shutil
    import time
    flat = tmp_path / "flat"
    flat.mkdir()
    # The file source takes files in modification-time order, so the parts get
    # strictly increasing times to arrive in event-time order.
    base = time.time() - 1000
    for i in range(parts):
        for j, f in enumerate(sorted(glob.glob(str(tmp_path / "src" / f"part{i}" / "*.parquet")))):
            target = flat / f"{i:03d}-{os.path.basename(f)}"
            shutil.copy(f, target)
            stamp = base + 10 * i + j
            os.utime(target, (stamp, stamp))
    return str(flat)


def test_stream_batch_risk_equals_batch(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    preds = _split_by_time(spark, root, tmp_path)
    src = _as_flat_dir(tmp_path, 4)
    q = risk.start_batch_risk(spark, src, str(tmp_path / "serving"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    got = risk.serving_table(spark, str(tmp_path / "serving"))
    want = predictions.latest_predictions(preds).select(*risk.SERVING_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = risk.start_batch_risk(spark, src, str(tmp_path / "serving"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    again = risk.serving_table(spark, str(tmp_path / "serving"))
    assert again.exceptAll(want).count() == 0


def test_stream_cooldown_equals_batch_across_restart(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    preds = _split_by_time(spark, root, tmp_path)
    src = _as_flat_dir(tmp_path, 4)
    settings = read_table(spark, root, "customer_settings")
    out, ckpt = str(tmp_path / "decisions"), str(tmp_path / "ckpt")
    # First run takes two files, then a restart from the checkpoint takes the rest.
    import os
    import shutil
    files = sorted(os.listdir(src))
    staging = tmp_path / "staging"
    staging.mkdir()
    for f in files[len(files) // 2:]:
        shutil.move(os.path.join(src, f), staging / f)
    q = cooldown.start_cooldown(spark, src, settings, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    for f in os.listdir(staging):
        shutil.move(str(staging / f), os.path.join(src, f))
    q = cooldown.start_cooldown(spark, src, settings, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = cooldown.decisions_table(spark, out)
    want = alerts.queued_cooldown(preds, settings)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_candidates_correct_later_decisions(spark, tmp_path):
    """Arrival in any order, redelivery and a retried micro-batch give the batch answer."""
    import datetime as dt

    start = dt.datetime(2026, 3, 2, 23, 40)
    minutes = [0, 20, 30, 50, 60, 3 * 1440, 3 * 1440 + 10, 85]
    rows = [(i + 1, "C1", "B1", start + dt.timedelta(minutes=m), 30) for i, m in enumerate(minutes)]
    rows += [(101, None, "B1", start, 30), (102, None, "B1", start + dt.timedelta(minutes=5), 30)]

    def candidates(ids):
        return spark.createDataFrame([r for r in rows if r[0] in ids],
                                     "prediction_id long, customer_id string, batch_id string, "
                                     "predicted_at timestamp, cooldown_minutes int")

    want = alerts.apply_cooldown(candidates([r[0] for r in rows]).withColumn("would_deliver", F.lit(True)))
    want = {r.prediction_id: r.decision for r in want.collect()}
    assert [want[i] for i in range(1, 6)] == ["pass", "suppress", "pass", "suppress", "pass"]
    for n, arrivals in enumerate(([[7, 6], [2, 4, 102], [], [5, 3], [3, 8, 101], [1]], [[8, 5, 4, 3], [2, 1, 6], [101, 102, 7]])):
        out = str(tmp_path / f"decisions{n}")
        for batch_id, ids in enumerate(arrivals):
            cooldown.decide_batch(candidates(ids), batch_id, out)
        cooldown.decide_batch(candidates(arrivals[-1]), len(arrivals) - 1, out)
        got = cooldown.decisions_table(spark, out).collect()
        assert len(got) == len(rows) and {r.prediction_id: r.decision for r in got} == want
