import datetime as dt
import random

from frostline.operators.calibration import calibrate_predictions
from frostline.plans import jobs
from frostline.sources.tables import read_table


def best_rising(outcomes):
    """The isotonic fit by its definition: at each place the greatest, over all starts, of the least mean to any end."""
    n = len(outcomes)
    return [max(min(sum(outcomes[a:b + 1]) / (b + 1 - a) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_curve_is_the_closest_rising_one(spark):
    rng = random.Random(4)
    at = dt.datetime(2026, 3, 1)
    rows, labels, want = [], {}, {}
    for version, shipments in (("v1", 70), ("v2", 25), ("v3", 0)):
        scores = {f"B{i}": rng.random() for i in range(shipments)}
        for shipment, score in scores.items():
            labels.setdefault(shipment, int(rng.random() < score))
            rows.append((shipment, version, at, rng.random()))
            rows.append((shipment, version, at + dt.timedelta(hours=1), score))
        rows += [("unknown", version, at, s) for s in (0.0, 0.4, 1.0)]
        ordered = sorted(scores, key=scores.get)
        want[version] = list(zip((scores[s] for s in ordered), best_rising([labels[s] for s in ordered])))
    predictions = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                        "prediction_id long, batch_id string, model_version string, "
                                        "predicted_at timestamp, spoilage_probability double")
    inspected = spark.createDataFrame(list(labels.items()), "batch_id string, was_spoiled int")
    found = calibrate_predictions(inspected, predictions).collect()
    assert len(found) == len(rows)
    for r in found:
        curve = want[r.model_version]
        below = [share for score, share in curve if score <= r.spoilage_probability]
        expected = below[-1] if below else curve[0][1] if curve else None
        assert r.calibrated_probability == expected or abs(r.calibrated_probability - expected) < 1e-12


def test_equal_scores_count_together(spark):
    at = dt.datetime(2026, 3, 1)
    scores = [("A", 0.2, 1), ("B", 0.4, 0), ("C", 0.6, 1), ("D", 0.6, 0), ("E", 0.5, None)]
    predictions = spark.createDataFrame([(i, b, "v1", at, s) for i, (b, s, _) in enumerate(scores)],
                                        "prediction_id long, batch_id string, model_version string, "
                                        "predicted_at timestamp, spoilage_probability double")
    labels = spark.createDataFrame([(b, y) for b, _, y in scores if y is not None], "batch_id string, was_spoiled int")
    found = {r.prediction_id: r.calibrated_probability for r in calibrate_predictions(labels, predictions).collect()}
    assert found == {0: 0.5, 1: 0.5, 2: 0.5, 3: 0.5, 4: 0.5}
    assert calibrate_predictions(labels.limit(0), predictions.limit(0)).count() == 0


def test_higher_scores_never_get_lower_probabilities(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        rows = jobs.calibrate_predictions(spark, root).orderBy("model_version", "spoilage_probability").collect()
        assert len(rows) == read_table(spark, root, "spoilage_predictions").count()
        for a, b in zip(rows, rows[1:]):
            if a.model_version == b.model_version:
                assert a.calibrated_probability is None or a.calibrated_probability <= b.calibrated_probability
