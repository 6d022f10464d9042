"""Telemetry that arrives days late, twice, or as a folder of part files."""

import os

from frostline.plans import jobs
from frostline.sources.tables import read_table


def test_table_stored_as_a_folder(spark, data_root, tmp_path):
    payloads = read_table(spark, f"{data_root}/odd", "telemetry_payloads")
    payloads.repartition(3).write.parquet(str(tmp_path / "telemetry_payloads.parquet"))
    expected = payloads.select("partition_id", "sequence_number").distinct().count()
    assert jobs.ingest_telemetry(spark, str(tmp_path)).count() == expected
