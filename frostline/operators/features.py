"""Shipment features: cold-chain breaks and the 24 model inputs.

A shipment is identified by ``(customer_id, batch_id)``.  Its readings are
ordered by ``(reading_at, reading_id)``; repeated readings count each time.

Cold-chain breaks are maximal runs of at least three consecutive readings
above the product's safe temperature.  A run is counted at the row that makes
it three long: that row and the two before it are hot and the row three back
is not (or does not exist).  The product that sets the threshold can come from
the shipment's first reading, the label, or the current reading, so the flag
is computed once for every product's threshold (five columns) and the right
one is picked afterwards.

Ordered work never needs a whole shipment in one task: flags and running
values are computed per shipment and day, or part of a busy day, with small
tables carrying what came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import product_code, safe_temperature, shelf_hours
from frostline.functions.constants import (
    BREAK_RUN_LENGTH,
    FEATURE_COLUMNS,
    GAS_LIMITS,
    PRODUCT_LIMITS,
)

SHIPMENT = ("customer_id", "batch_id")
GASES = tuple(GAS_LIMITS)


DAY_US = 86400 * 1_000_000


def _hot(temp: Column, safe: float) -> Column:
    return F.coalesce(temp > F.lit(safe), F.lit(False))


def _with_day(readings: DataFrame) -> DataFrame:
    out = readings if "_t" in readings.columns else readings.withColumn("_t", F.unix_micros("reading_at"))
    return out.withColumn("_day", F.floor(F.col("_t") / F.lit(DAY_US)).cast("long"))


#: A day in which a shipment has more readings than this is cut into parts of about so many.
PART_ROWS = 20_000


def with_day_parts(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_t``, ``_bucket`` (the day) and ``_part``, which cuts a busy day's readings into equal stretches of time.

    Most days have one part. A busy one has as many as its readings call for, so
    however much of the data one shipment has, ordered work holds little of it at a
    time. Only the busy days are counted out to all tasks, and there is less than one
    per ``PART_ROWS`` readings.
    """
    timed = _with_day(readings).withColumnRenamed("_day", "_bucket")
    busy = (timed.groupBy(*keys, "_bucket")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_from"), F.max("_t").alias("_to"))
            .where(F.col("_n") > PART_ROWS)
            .select(*keys, "_bucket", "_from", (F.ceil(F.col("_n") / F.lit(PART_ROWS)) / (F.col("_to") - F.col("_from") + 1))
                    .alias("_parts_per_us")))
    part = F.coalesce(F.floor((F.col("_t") - F.col("_from")) * F.col("_parts_per_us")).cast("long"), F.lit(0).cast("long"))
    return (timed.join(F.broadcast(busy), [*keys, "_bucket"], "left")
            .select(*timed.columns, part.alias("_part")))


def _readings_before(timed: DataFrame, keys: Sequence[str], k: int, earlier_tails: DataFrame | None) -> DataFrame:
    """For each part of a day with readings: the shipment's last ``k`` readings before it, one row each.

    Each part keeps only its own last ``k`` readings (a group limit), and as every
    part has at least one, the last ``k`` parts before it hold all that is wanted.
    """
    from frostline.operators.common import top_k_per_group

    part = [*keys, "_bucket", "_part"]
    tail = top_k_per_group(timed.select(*part, "_t", "reading_id", "temperature"), part,
                           [F.col("_t").desc(), F.col("reading_id").desc()], k, rank_col="_r")
    tails = tail.groupBy(*part).agg(
        F.sort_array(F.collect_list(F.struct("_t", "reading_id", "temperature"))).alias("_tail"))
    if earlier_tails is not None:
        tails = tails.unionByName(earlier_tails.select(*keys, F.col("_day").alias("_bucket"),
                                                       F.lit(0).cast("long").alias("_part"), "_tail"))
    latest = Window.partitionBy(*keys).orderBy("_bucket", "_part").rowsBetween(-k, -1)
    before = tails.select(*part, F.flatten(F.collect_list("_tail").over(latest)).alias("_all"))
    return before.select(*part, F.inline(F.slice("_all", F.greatest(F.size("_all") - F.lit(k - 1), F.lit(1)), k)))


def with_break_flags(readings: DataFrame, keys: Sequence[str] = SHIPMENT,
                     run_length: int = BREAK_RUN_LENGTH, earlier_tails: DataFrame | None = None) -> DataFrame:
    """Add ``_brk_<product>``: 1 where this reading completes a run for that product's limit.

    A flag needs the previous ``run_length`` readings.  Readings are grouped by
    shipment and part of a day (see ``with_day_parts``), and each group also gets
    copies of the few readings before it.  Adds ``_t``, ``_bucket`` (the reading's
    day) and ``_part``.  ``earlier_tails`` (keys, ``_day``, ``_tail``) supplies the
    last readings of days before those in ``readings``, for callers that keep them
    instead of re-reading.
    """
    timed = with_day_parts(readings, keys)
    before = _readings_before(timed, keys, run_length, earlier_tails).withColumn("_home", F.lit(False))
    w = Window.partitionBy(*keys, "_bucket", "_part").orderBy("_t", "reading_id")
    staged = timed.withColumn("_home", F.lit(True)).unionByName(before, allowMissingColumns=True).select(
        "*", *[F.lag("temperature", j).over(w).alias(f"_l{j}") for j in range(1, run_length + 1)])
    temps = [F.col("temperature")] + [F.col(f"_l{j}") for j in range(1, run_length + 1)]
    flags = []
    for product, (safe, _, _) in PRODUCT_LIMITS.items():
        flag = _hot(temps[0], safe)
        for k in range(1, run_length):
            flag = flag & _hot(temps[k], safe)
        flag = flag & ~_hot(temps[run_length], safe)
        flags.append(flag.cast("long").alias(f"_brk_{product}"))
    return staged.filter(F.col("_home")).select(*timed.columns, *flags)


def pick_breaks(product: Column, prefix: str = "_brks_") -> Column:
    """The break count for ``product``'s threshold, from the per-product columns."""
    expr = None
    for name in PRODUCT_LIMITS:
        expr = (F.when(product == F.lit(name), F.col(f"{prefix}{name}")) if expr is None
                else expr.when(product == F.lit(name), F.col(f"{prefix}{name}")))
    return expr


def _aggregates() -> list[tuple[str, Column]]:
    """Aggregate expressions over a shipment's readings (or a window frame of them)."""
    aggs = [
        ("avg_temp", F.avg("temperature")), ("max_temp", F.max("temperature")),
        ("min_temp", F.min("temperature")), ("std_temp", F.stddev_pop("temperature")),
        ("avg_humidity", F.avg("humidity")), ("max_humidity", F.max("humidity")),
    ]
    for gas in GASES:
        aggs += [(f"avg_{gas}", F.avg(gas)), (f"max_{gas}", F.max(gas))]
    aggs += [
        ("reading_count", F.count(F.lit(1))),
        ("_first_at", F.min("reading_at")), ("_last_at", F.max("reading_at")),
    ]
    aggs += [(f"_brks_{p}", F.sum(f"_brk_{p}")) for p in PRODUCT_LIMITS]
    return aggs


def finish_features(df: DataFrame, product: Column) -> DataFrame:
    """Turn aggregated columns into the 24 model features for the given product."""
    safe = safe_temperature(product)
    obs = F.greatest((F.unix_seconds("_last_at") - F.unix_seconds("_first_at")) / F.lit(3600.0),
                     F.lit(1e-6))
    gas_index = None
    for gas, limit in GAS_LIMITS.items():
        term = F.coalesce(F.col(f"max_{gas}"), F.lit(0.0)) / F.lit(limit)
        gas_index = term if gas_index is None else gas_index + term
    out = (df
           .withColumn("reading_count", F.col("reading_count").cast("double"))
           .withColumn("range_temp", F.col("max_temp") - F.col("min_temp"))
           .withColumn("observation_hours", obs)
           .withColumn("cold_chain_break_count", pick_breaks(product).cast("double"))
           .withColumn("temp_exceedance", F.col("avg_temp") - safe)
           .withColumn("humidity_temp_interact", F.col("avg_humidity") * F.col("avg_temp"))
           .withColumn("gas_severity_index", gas_index)
           .withColumn("reading_density", F.col("reading_count") / F.col("observation_hours"))
           .withColumn("product_code", product_code(product).cast("double"))
           .withColumn("expected_shelf_life_h", shelf_hours(product)))
    return out


def shipment_aggregates(readings: DataFrame, keys: Sequence[str] = SHIPMENT) -> DataFrame:
    """One row per key with the raw aggregates, per-product break counts and first product."""
    flagged = with_break_flags(readings, keys)
    aggs = _aggregates() + [
        ("_first_product", F.min_by("product_type", F.struct("reading_at", "reading_id"))),
    ]
    return flagged.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs])


def batch_features(readings: DataFrame) -> DataFrame:
    """The 24 model features of every shipment, product from its first reading."""
    agg = shipment_aggregates(readings)
    return finish_features(agg, F.col("_first_product")).select(
        *SHIPMENT, *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])


def cold_chain_breaks(readings: DataFrame) -> DataFrame:
    """Reading count and break count per shipment (unknown product: no hot readings)."""
    agg = shipment_aggregates(readings)
    return agg.select(*SHIPMENT, F.col("reading_count").alias("reading_count"),
                      F.coalesce(pick_breaks(F.col("_first_product")), F.lit(0))
                      .cast("long").alias("breaks"))


def breach_ranking(readings: DataFrame) -> DataFrame:
    """Shipments ranked by break count, then mean temperature above safe.

    Nulls (no temperature, unknown product) sort last; ties fall to the ids.
    """
    from frostline.operators.common import global_rank

    agg = shipment_aggregates(readings)
    product = F.col("_first_product")
    scored = agg.select(
        *SHIPMENT, product.alias("product_type"),
        F.coalesce(pick_breaks(product), F.lit(0)).cast("long").alias("breaks"),
        (F.col("avg_temp") - safe_temperature(product)).alias("temp_exceedance"))
    ranked = global_rank(scored, [F.col("breaks").desc(), F.col("temp_exceedance").desc_nulls_last(),
                                  F.col("customer_id").asc(), F.col("batch_id").asc()])
    return ranked.select("customer_id", "batch_id", "product_type", "breaks",
                         "temp_exceedance", F.col("rank").cast("int").alias("rank"))


SENSORS = ("temperature", "humidity", *GASES)


def _partial_aggregates() -> list[tuple[str, Column, str]]:
    """Mergeable running aggregates: (name, expression, how two parts combine)."""
    parts: list[tuple[str, Column, str]] = []
    for x in SENSORS:
        parts += [(f"_cnt_{x}", F.count(x), "sum"), (f"_sum_{x}", F.sum(x), "sum"), (f"_max_{x}", F.max(x), "max")]
    parts += [("_min_temperature", F.min("temperature"), "min"),
              ("_sq_temperature", F.sum(F.col("temperature") * F.col("temperature")), "sum"),
              ("_rows", F.count(F.lit(1)), "sum"), ("_first_at", F.min("reading_at"), "min"),
              ("_last_at", F.max("reading_at"), "max")]
    parts += [(f"_brks_{p}", F.sum(f"_brk_{p}"), "sum") for p in PRODUCT_LIMITS]
    return parts


def _merge(how: str, a: Column, b: Column) -> Column:
    if how == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if how == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def day_totals(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable totals of each (shipment, day) of flagged readings."""
    return flagged.groupBy(*keys, "_bucket").agg(*[e.alias(n) for n, e, _ in _partial_aggregates()])


def day_tails(timed: DataFrame, keys: Sequence[str], k: int = BREAK_RUN_LENGTH) -> DataFrame:
    """The last ``k`` readings (time, id, temperature) and the last measured temperature of each (shipment, day)."""
    from frostline.operators.common import top_k_per_group

    timed = _with_day(timed)
    tail = top_k_per_group(timed.select(*keys, "_day", "_t", "reading_id", "temperature"), [*keys, "_day"],
                           [F.col("_t").desc(), F.col("reading_id").desc()], k, rank_col="_r")
    measured = F.when(F.col("temperature").isNotNull(), F.struct("_t", "reading_id"))
    last = timed.groupBy(*keys, "_day").agg(
        F.max_by("temperature", measured).alias("_last_temp"), F.max(measured).alias("_last_key"))
    return tail.groupBy(*keys, "_day").agg(
        F.sort_array(F.collect_list(F.struct("_t", "reading_id", "temperature"))).alias("_tail")
    ).join(last, [*keys, "_day"])


def running_aggregates(flagged: DataFrame, keys: Sequence[str], keep: Sequence[str],
                       earlier_totals: DataFrame | None = None) -> DataFrame:
    """Per reading, the aggregates of its shipment's history up to and including it.

    ``flagged`` comes from ``with_break_flags`` (one row per reading, with its
    day in ``_bucket`` and the part of it in ``_part``).  Each part's rows get a
    running aggregate within the part, and the totals of all earlier parts come
    from a small table rolled forward with a growing window, so no task holds more
    than one part of a shipment's day.  The mean and population deviation are formed from the merged
    sums; a deviation within rounding of zero is exactly zero.  ``earlier_totals``
    (keys, ``_bucket`` and the partial columns) supplies kept totals of whole
    days; they replace any day computed from ``flagged``.
    """
    parts = _partial_aggregates()
    part = [*keys, "_bucket", "_part"]
    totals = flagged.groupBy(*part).agg(*[e.alias(n) for n, e, _ in parts])
    if earlier_totals is not None:
        kept = earlier_totals.select(*keys, "_bucket", F.lit(0).cast("long").alias("_part"), *[n for n, _, _ in parts])
        totals = totals.join(kept.select(*keys, "_bucket"), [*keys, "_bucket"], "left_anti").unionByName(kept)
    earlier = Window.partitionBy(*keys).orderBy("_bucket", "_part").rowsBetween(Window.unboundedPreceding, -1)
    roll = {"sum": F.sum, "max": F.max, "min": F.min}
    prior = totals.select(*part, *[roll[how](n).over(earlier).alias(f"_p{n}") for n, _, how in parts])
    within = Window.partitionBy(*part).orderBy("_t", "reading_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # The totals join after the window, which then has narrower rows to hold.
    current = flagged.select(*dict.fromkeys([*keep, *part]), *[e.over(within).alias(f"_c{n}") for n, e, _ in parts]).join(
        prior, part, "left")
    merged = current.select(*keep, *[_merge(how, F.col(f"_p{n}"), F.col(f"_c{n}")).alias(n) for n, _, how in parts])
    cols = []
    for x in SENSORS:
        short = "temp" if x == "temperature" else x
        cnt, total = F.col(f"_cnt_{x}"), F.col(f"_sum_{x}")
        cols += [F.when(cnt > 0, total / cnt).alias(f"avg_{short}"), F.col(f"_max_{x}").alias(f"max_{short}")]
    n = F.col("_cnt_temperature")
    mean = F.col("_sum_temperature") / n
    raw = F.col("_sq_temperature") / n - mean * mean
    var = F.when(raw <= F.lit(1e-12) * (mean * mean + F.lit(1.0)), F.lit(0.0)).otherwise(raw)
    cols += [F.col("_min_temperature").alias("min_temp"), F.when(n > 0, F.sqrt(var)).alias("std_temp"),
             F.col("_rows").alias("reading_count"), "_first_at", "_last_at",
             *[F.col(f"_brks_{p}") for p in PRODUCT_LIMITS]]
    return merged.select(*keep, *cols)


def running_features(readings: DataFrame) -> DataFrame:
    """The 24 features of each reading over its shipment's history so far.

    Product, safe temperature, code and shelf life come from the reading's own
    product.  Work is split by shipment and part of a day; see ``running_aggregates``.
    """
    flagged = with_break_flags(readings, SHIPMENT)
    running = running_aggregates(flagged, SHIPMENT, ["reading_id", *SHIPMENT, "product_type"])
    return finish_features(running, F.col("product_type")).select(
        "reading_id", *SHIPMENT, *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS])


def training_matrix(labels: DataFrame, readings: DataFrame, keys: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per label whose batch has readings: features, was_spoiled, shelf life in hours.

    Readings are matched by ``keys``, normally the batch id alone, and the label's
    product sets the limits.  The aggregate runs before the join, so the join
    sees one row per batch on each side.
    """
    agg = shipment_aggregates(readings.drop(*{"customer_id"}.difference(keys)), keys=keys)
    lab = labels.select(
        *keys, F.col("product_type").alias("_label_product"), "was_spoiled",
        ((F.unix_seconds(F.coalesce("actual_spoilage_at", "expires_at"))
          - F.unix_seconds("packaged_at")) / F.lit(3600.0)).alias("actual_shelf_life_h"))
    joined = lab.join(agg, list(keys), "inner")
    return finish_features(joined, F.col("_label_product")).select(
        *keys, *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        F.col("was_spoiled").cast("int").alias("was_spoiled"),
        F.col("actual_shelf_life_h").cast("double").alias("actual_shelf_life_h"))


def with_product_limits(readings: DataFrame) -> DataFrame:
    """Each reading with its product's safe temperature, shelf hours and code."""
    p = F.col("product_type")
    return readings.select("reading_id", "product_type",
                           safe_temperature(p).alias("safe_temperature"),
                           shelf_hours(p).alias("shelf_hours"),
                           product_code(p).alias("product_code"))


# Reference SQL (DuckDB) for the shipment-level feature queries.
_SQL_ORDERED = """
ordered as (
  select r.*,
    first_value(product_type) over (partition by customer_id, batch_id order by reading_at, reading_id) as first_product,
    lag(temperature, 1) over w as t1, lag(temperature, 2) over w as t2, lag(temperature, 3) over w as t3
  from sensor_readings r
  window w as (partition by customer_id, batch_id order by reading_at, reading_id)
),
limits as (
  select *, case first_product when 'dairy' then 4.0 when 'meat' then 2.0 when 'seafood' then 0.0
    when 'produce' then 7.0 when 'bakery' then 21.0 end as safe
  from ordered
),
flags as (
  select *, case when coalesce(temperature > safe, false) and coalesce(t1 > safe, false)
      and coalesce(t2 > safe, false) and not coalesce(t3 > safe, false) then 1 else 0 end as brk
  from limits
)
"""

COLD_CHAIN_BREAKS_SQL = "with " + _SQL_ORDERED + """
select customer_id, batch_id, count(*)::bigint as reading_count, sum(brk)::bigint as breaks
from flags group by customer_id, batch_id
"""

BREACH_RANKING_SQL = "with " + _SQL_ORDERED + """,
per_shipment as (
  select customer_id, batch_id, any_value(first_product) as product_type,
    sum(brk)::bigint as breaks, avg(temperature) - any_value(safe) as temp_exceedance
  from flags group by customer_id, batch_id
)
select *, (row_number() over (order by breaks desc, temp_exceedance desc nulls last,
  customer_id, batch_id))::int as rank
from per_shipment
"""

BATCH_FEATURES_SQL = "with " + _SQL_ORDERED + """,
agg as (
  select customer_id, batch_id, any_value(first_product) as p, any_value(safe) as safe,
    avg(temperature) as avg_temp, max(temperature) as max_temp, min(temperature) as min_temp,
    stddev_pop(temperature) as std_temp, avg(humidity) as avg_humidity, max(humidity) as max_humidity,
    avg(ethylene) as avg_ethylene, max(ethylene) as max_ethylene, avg(co2) as avg_co2, max(co2) as max_co2,
    avg(nh3) as avg_nh3, max(nh3) as max_nh3, avg(voc) as avg_voc, max(voc) as max_voc,
    count(*)::double as reading_count,
    greatest((epoch(max(reading_at)) - epoch(min(reading_at))) / 3600.0, 1e-6) as observation_hours,
    sum(brk)::double as brks
  from flags group by customer_id, batch_id
)
select customer_id, batch_id, avg_temp, max_temp, min_temp, std_temp, max_temp - min_temp as range_temp,
  avg_humidity, max_humidity, avg_ethylene, max_ethylene, avg_co2, max_co2, avg_nh3, max_nh3, avg_voc, max_voc,
  reading_count, observation_hours,
  case when safe is null then null else brks end as cold_chain_break_count,
  avg_temp - safe as temp_exceedance, avg_humidity * avg_temp as humidity_temp_interact,
  coalesce(max_ethylene, 0) / 5 + coalesce(max_co2, 0) / 5000 + coalesce(max_nh3, 0) / 25
    + coalesce(max_voc, 0) / 1000 as gas_severity_index,
  reading_count / observation_hours as reading_density,
  (case p when 'dairy' then 0 when 'meat' then 1 when 'seafood' then 2 when 'produce' then 3
    when 'bakery' then 4 end)::double as product_code,
  (case p when 'dairy' then 168 when 'meat' then 120 when 'seafood' then 72 when 'produce' then 240
    when 'bakery' then 168 end)::double as expected_shelf_life_h
from agg
"""

WITH_PRODUCT_LIMITS_SQL = """
select reading_id, product_type,
  (case product_type when 'dairy' then 4 when 'meat' then 2 when 'seafood' then 0 when 'produce' then 7
    when 'bakery' then 21 end)::double as safe_temperature,
  (case product_type when 'dairy' then 168 when 'meat' then 120 when 'seafood' then 72 when 'produce' then 240
    when 'bakery' then 168 end)::double as shelf_hours,
  (case product_type when 'dairy' then 0 when 'meat' then 1 when 'seafood' then 2 when 'produce' then 3
    when 'bakery' then 4 end)::int as product_code
from sensor_readings
"""


def _running_sql() -> str:
    flags = ",\n    ".join(
        f"case when coalesce(temperature > {v[0]}, false) and coalesce(t1 > {v[0]}, false) and "
        f"coalesce(t2 > {v[0]}, false) and not coalesce(t3 > {v[0]}, false) then 1 else 0 end as brk_{p}"
        for p, v in PRODUCT_LIMITS.items())
    sums = ",\n    ".join(f"sum(brk_{p}) over c as brks_{p}" for p in PRODUCT_LIMITS)
    pick = " ".join(f"when '{p}' then brks_{p}" for p in PRODUCT_LIMITS)
    return f"""
with lagged as (
  select *, lag(temperature, 1) over w as t1, lag(temperature, 2) over w as t2, lag(temperature, 3) over w as t3
  from sensor_readings window w as (partition by customer_id, batch_id order by reading_at, reading_id)
),
flags as (select *, {flags} from lagged),
run as (
  select reading_id, customer_id, batch_id, product_type,
    avg(temperature) over c as avg_temp, max(temperature) over c as max_temp, min(temperature) over c as min_temp,
    stddev_pop(temperature) over c as std_temp, avg(humidity) over c as avg_humidity,
    max(humidity) over c as max_humidity, avg(ethylene) over c as avg_ethylene, max(ethylene) over c as max_ethylene,
    avg(co2) over c as avg_co2, max(co2) over c as max_co2, avg(nh3) over c as avg_nh3, max(nh3) over c as max_nh3,
    avg(voc) over c as avg_voc, max(voc) over c as max_voc, count(*) over c as n,
    min(reading_at) over c as first_at, max(reading_at) over c as last_at,
    {sums}
  from flags
  window c as (partition by customer_id, batch_id order by reading_at, reading_id
               rows between unbounded preceding and current row)
),
lim as (
  select *, case product_type when 'dairy' then 4.0 when 'meat' then 2.0 when 'seafood' then 0.0
      when 'produce' then 7.0 when 'bakery' then 21.0 end as safe,
    greatest((epoch(last_at) - epoch(first_at)) / 3600.0, 1e-6) as obs
  from run
)
select reading_id, customer_id, batch_id, avg_temp, max_temp, min_temp, std_temp, max_temp - min_temp as range_temp,
  avg_humidity, max_humidity, avg_ethylene, max_ethylene, avg_co2, max_co2, avg_nh3, max_nh3, avg_voc, max_voc,
  n::double as reading_count, obs as observation_hours,
  (case product_type {pick} end)::double as cold_chain_break_count,
  avg_temp - safe as temp_exceedance, avg_humidity * avg_temp as humidity_temp_interact,
  coalesce(max_ethylene, 0) / 5 + coalesce(max_co2, 0) / 5000 + coalesce(max_nh3, 0) / 25
    + coalesce(max_voc, 0) / 1000 as gas_severity_index,
  n / obs as reading_density,
  (case product_type when 'dairy' then 0 when 'meat' then 1 when 'seafood' then 2 when 'produce' then 3
    when 'bakery' then 4 end)::double as product_code,
  (case product_type when 'dairy' then 168 when 'meat' then 120 when 'seafood' then 72 when 'produce' then 240
    when 'bakery' then 168 end)::double as expected_shelf_life_h
from lim
"""


RUNNING_FEATURES_SQL = _running_sql()
