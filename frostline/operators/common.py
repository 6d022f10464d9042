"""Shared relational patterns: latest row per key, top-k per group, global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key.

    Written as a ``max_by`` aggregate rather than a ranking window, so each
    map task keeps only its own best row per key before the shuffle; a key
    holding a large share of the rows costs no more than any other.
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep]))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    Spark plans the ``row_number() <= k`` filter as a group limit that runs
    before the shuffle too, so no task receives more than ``k`` rows per group
    from any map task.  ``order`` must end with a unique column so ranks are
    deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(k))
    return ranked


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n under a total ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, tagged with their partition and
    position inside it, and checkpointed (a reliable lineage cut), so the
    tags are fixed.  Each row's rank is its partition's offset (a running sum
    over per-partition counts: one row per partition, a provably small
    broadcast) plus its position.
    """
    from frostline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    indexed = (sorted_df
               .withColumn("_part", F.shiftright(F.col("_mid"), 33))
               .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (indexed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_idx") + F.lit(1))
            .drop("_mid", "_part", "_idx", "_offset"))
