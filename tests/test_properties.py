"""Property tests: day-split features against brute force, and invariance to input order."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.functions.constants import PRODUCT_LIMITS
from frostline.operators import features
from frostline.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2)
PRODUCTS = list(PRODUCT_LIMITS)

# A reading: temperature (or None) and the step in minutes since the previous one (0 = same second).
reading = st.tuples(st.one_of(st.none(), st.integers(-2, 25).map(float)),
                    st.sampled_from([0, 1, 10, 60, 600, 1500, 3000, 5000]))
shipment = st.tuples(st.sampled_from(PRODUCTS), st.lists(reading, min_size=1, max_size=25))


def _rows(ships):
    rows, rid = [], 0
    for b, (product, readings) in enumerate(ships):
        at = START
        for temp, step in readings:
            at = at + dt.timedelta(minutes=step)
            rid += 1
            rows.append((rid, f"B{b}", "C001", "D1", product, at, temp, 70.0, None, None, None, None, 0.0, 0.0, START))
    return rows


def _brute_breaks(product, readings):
    safe = PRODUCT_LIMITS[product][0]
    breaks, run = 0, 0
    for temp, _ in readings:
        if temp is not None and temp > safe:
            run += 1
            if run == 3:
                breaks += 1
        else:
            run = 0
    return breaks


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ships=st.lists(shipment, min_size=1, max_size=6))
def test_day_split_breaks_and_running_values_match_brute_force(spark, ships):
    df = spark.createDataFrame(_rows(ships), SCHEMAS["sensor_readings"])
    got = {r.batch_id: r.breaks for r in features.cold_chain_breaks(df).collect()}
    assert got == {f"B{b}": _brute_breaks(p, rs) for b, (p, rs) in enumerate(ships)}
    running = {r.reading_id: r for r in features.running_features(df).collect()}
    rid = 0
    for product, readings in ships:
        temps = []
        for i, (temp, _) in enumerate(readings):
            rid += 1
            if temp is not None:
                temps.append(temp)
            row = running[rid]
            assert row.reading_count == i + 1
            assert row.max_temp == (max(temps) if temps else None)
            assert row.cold_chain_break_count == _brute_breaks(product, readings[: i + 1])


def test_features_ignore_input_order_and_partitioning(spark, data_root):
    readings = spark.read.parquet(f"{data_root}/odd/sensor_readings.parquet")
    shuffled = readings.orderBy(F.rand(7)).repartition(13)
    a = features.batch_features(readings)
    b = features.batch_features(shuffled)
    cols = [c for c in a.columns if c != "std_temp"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    ra = features.running_features(readings).select("reading_id", "cold_chain_break_count", "reading_count")
    rb = features.running_features(shuffled).select("reading_id", "cold_chain_break_count", "reading_count")
    assert ra.exceptAll(rb).count() == 0


def test_confusion_counts_sum_to_evaluated(spark, data_root):
    from frostline.plans import jobs
    rows = jobs.model_performance_summary(spark, f"{data_root}/odd").collect()
    for r in rows:
        assert r.true_positive + r.false_positive + r.true_negative + r.false_negative == r.evaluated_batch_count


def test_location_upsert_is_idempotent(spark, data_root):
    from frostline.operators import tenants
    root = f"{data_root}/odd"
    locations = spark.read.parquet(f"{root}/route_locations.parquet")
    updates = spark.createDataFrame([("Nowhere", 0.0, 0.0, None, None)], locations.schema)
    once = tenants.upsert_locations(locations, updates)
    twice = tenants.upsert_locations(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
