import pytest

from frostline.operators import features
from frostline.plans import jobs
from frostline.sources.tables import read_table
from tests.oracle import compare


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_running_features_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    compare(jobs.running_features(spark, root), features.RUNNING_FEATURES_SQL, root, key=["reading_id"], tol=1e-8)
TRAINING_TABLES = ("spoilage_labels", "sensor_readings", "training_runs")


def _copy_tables(spark, data_root, folder, runs_filter="status <> 'running'"):
    """A folder of its own for a test that changes tables or trains on them."""
    for name in TRAINING_TABLES:
        table = read_table(spark, f"{data_root}/sf0.01", name)
        table = table.where(runs_filter) if name == "training_runs" else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
