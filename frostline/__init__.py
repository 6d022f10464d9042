"""frostline: cold-chain shipment analytics on Apache Spark.

The package turns logger telemetry, inspection labels and stored model scores
into anomaly events, per-shipment features, spoilage scores, alert decisions,
tenant views and weekly reports.  Every operator is a DataFrame -> DataFrame
function; I/O happens only in ``frostline.sources``, ``frostline.plans`` and
``frostline.streaming``.
"""

__version__ = "0.1.0"
