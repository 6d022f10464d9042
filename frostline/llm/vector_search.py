"""Exact top-k inner-product search with a vector-approximation file.

Every vector is kept twice: as quantised cells, one byte per component, and
exactly.  The cells of all vectors are scanned first; they bound each score from
both sides.  Exact vectors are then read in order of their bounds, in two steps:
the most promising few per query, whose scores set a threshold, and then all
others whose upper bound reaches it.  What is left out can't be among the k best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored

#: Rows whose cells, or queries, lie in one block; bounds what a task holds.
BLOCK_ROWS = 2048
#: Width of a cell in units of the integer components; a power of two.
CELL = 4


def integer_vectors(vectors: DataFrame, scale: int = 256, *others: str) -> DataFrame:
    """vec_id, other columns named, and floor(scale * x) of every component x as ``v``.

    Null or empty vectors and those with a null or non-finite component are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
            .select("vec_id", *others,
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("v")))


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Vectors of equal length in blocks of about BLOCK_ROWS: dim, block number, ids, components."""
    counts = vectors.groupBy(F.size("v").alias("dim")).agg(
        F.ceil(F.count("v") / BLOCK_ROWS).cast("long").alias("blocks"))
    return (vectors.withColumn("dim", F.size("v")).join(counts, "dim")
            .withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
            .groupBy("dim", name, "blocks")
            .agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
            .select("dim", name, "blocks", F.col("rows.vec_id").alias(f"{name}_ids"),
                    F.flatten("rows.v").alias(f"{name}_values")))


def _bounds(k: int) -> Callable:
    """Bound the scores of a block of queries against a block of cells.

    Per query, a vector stays a candidate if its upper bound reaches the block's kth lower bound.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, queries = (batch.column(c)[row].values.to_numpy() for c in ("cells_ids", "queries_ids"))
                dim = batch.column("dim")[row].as_py()
                low = batch.column("cells_values")[row].values.to_numpy().reshape(-1, dim) * float(CELL)
                q = batch.column("queries_values")[row].values.to_numpy().reshape(-1, dim).astype(float)
                # A component lies in low .. low + CELL - 1; a negative factor turns the ends around.
                lower = q @ low.T + np.minimum(q, 0).sum(1, keepdims=True) * (CELL - 1)
                upper = lower + np.abs(q).sum(1, keepdims=True) * (CELL - 1)
                own = queries[:, None] == ids[None, :]
                lower[own] = upper[own] = -np.inf
                if len(ids) > k:
                    enough = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k, None]
                else:
                    enough = -np.inf
                at, found = np.nonzero((upper >= enough) & ~own)
                yield pa.RecordBatch.from_pydict({
                    "query_id": queries[at], "vec_id": ids[found],
                    "lower": lower[at, found].astype(np.int64), "upper": upper[at, found].astype(np.int64)})

    return scan


def _scored(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Read the exact vectors of candidate pairs and add their score."""
    queries = vectors.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
    return (candidates.join(vectors, "vec_id").join(queries, "query_id")
            .select("query_id", "vec_id", product.alias("score")))


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of every query vector with all other vectors.

    ``vectors`` has vec_id (unique, not null) and ``v``, an array of longs; queries
    are the rows where ``is_query`` holds. Only vectors of equal length are
    compared. Returns query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id; a query with fewer than k others gets all of them.
    """
    vectors = stored(vectors.where(F.col("vec_id").isNotNull()))
    cells = vectors.withColumn("v", F.transform("v", lambda x: F.shiftright(x, CELL.bit_length() - 1)))
    queries = _blocks(vectors.where(is_query), "queries").withColumnRenamed("blocks", "query_blocks")
    counts = queries.select("dim", "query_blocks").distinct()
    # Each block of cells meets each block of queries once, in a task of its own.
    scans = (_blocks(cells, "cells").drop("blocks").join(counts, "dim")
             .withColumn("queries", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)))
             .drop("query_blocks").join(queries.drop("query_blocks"), ["dim", "queries"])
             .repartition("dim", "queries", "cells"))
    bounded = stored(scans.mapInArrow(_bounds(k), "query_id long, vec_id long, lower long, upper long"))
    promising = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    first = bounded.withColumn("n", F.row_number().over(promising)).where(F.col("n") <= 2 * k)
    certain = (_ranked(_scored(first, vectors), k).groupBy("query_id")
               .agg(F.when(F.count("score") == k, F.min("score")).alias("threshold")))
    reached = F.col("threshold").isNull() | (F.col("upper") >= F.col("threshold"))
    left = bounded.join(certain, "query_id").where(reached)
    return (_ranked(_scored(left, vectors), k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = integer_vectors(read(spark, tables, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
