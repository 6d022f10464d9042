"""Probabilities that match inspected outcomes, learned from each model version's own scores.

Models trained on weighted classes order shipments well but misstate how often
they spoil.  The curve that corrects this is isotonic: of all functions that
never fall, the one closest to the outcomes.  It is found by pooling neighbours
that are in the wrong order.  Pools of a narrow range of scores stay together in
the whole curve, so ranges are pooled side by side first, and only their pools
meet in one task per version.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000
POOL_SCHEMA = "model_version string, score_range long, score double, shipments long, spoiled long"


def _pool(keys: Sequence[str]):
    """Join neighbours, by rising score, until no pool's spoiled share is above the next one's."""
    columns = [field.split()[0] for field in POOL_SCHEMA.split(", ")]

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, pools = None, []
        for pdf in batches:
            done = []
            for at, row in zip(zip(*[pdf[k] for k in keys]), pdf[columns].itertuples(index=False, name=None)):
                if at != key:
                    done += pools
                    key, pools = at, []
                version, score_range, score, shipments, spoiled = row
                while pools and pools[-1][4] * shipments >= spoiled * pools[-1][3]:
                    _, score_range, score, more, more_spoiled = pools.pop()
                    shipments, spoiled = shipments + more, spoiled + more_spoiled
                pools.append((version, score_range, score, shipments, spoiled))
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame(pools, columns=columns)
    return pool


def calibration_curve(inspected: DataFrame) -> DataFrame:
    """Each version's curve as steps: from ``score`` on, ``share`` of the shipments spoil.

    ``inspected`` has a row per version and inspected shipment: model_version, score, was_spoiled.
    """
    pools = (inspected.groupBy("model_version", "score")
             .agg(F.count(F.lit(1)).alias("shipments"), F.sum("was_spoiled").cast("long").alias("spoiled"))
             .withColumn("score_range", F.floor(F.col("score") * RANGES)))
    for keys in (["model_version", "score_range"], ["model_version"]):
        pools = (pools.select("model_version", "score_range", "score", "shipments", "spoiled")
                 .repartition(*keys).sortWithinPartitions(*keys, "score").mapInPandas(_pool(keys), POOL_SCHEMA))
    return pools.select("model_version", "score", (F.col("spoiled") / F.col("shipments")).alias("share"))


def calibrate_predictions(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every prediction with the spoiled share that its version's scores of this height turned out to have.

    A version learns from its latest score for each inspected shipment. Scores below
    all of these take the lowest step; a version without any gives null.
    """
    latest = predictions.groupBy("model_version", "batch_id").agg(
        F.max_by("spoilage_probability", F.struct("predicted_at", "prediction_id")).alias("score"))
    curve = calibration_curve(latest.join(labels.select("batch_id", "was_spoiled"), "batch_id"))
    none = F.lit(None)
    rows = (curve.select("model_version", "score", "share", none.cast("long").alias("prediction_id"))
            .unionByName(predictions.select("model_version", F.col("spoilage_probability").alias("score"),
                                            none.cast("double").alias("share"), "prediction_id"))
            .withColumn("score_range", F.floor(F.col("score") * RANGES)))
    # The curve never falls, so the step that holds is the highest one begun so far.
    version = Window.partitionBy("model_version")
    earlier = version.orderBy("score_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("model_version", "score_range").agg(F.max("share").alias("top"), F.min("share").alias("low"))
              .select("model_version", "score_range", F.max("top").over(earlier).alias("begun_before"),
                      F.min("low").over(version).alias("lowest")))
    here = Window.partitionBy("model_version", "score_range").orderBy("score")
    return (rows.withColumn("begun_here", F.max("share").over(here)).where("prediction_id is not null")
            .join(ranges, ["model_version", "score_range"])
            .select("prediction_id", "model_version", F.col("score").alias("spoilage_probability"),
                    F.coalesce(F.greatest("begun_here", "begun_before"), "lowest").alias("calibrated_probability")))
