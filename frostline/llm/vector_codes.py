"""Compression of vectors into short codes, with whole-number arithmetic throughout.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Distances come from matrix products.  To
have them exact and yet fast, whole numbers are split into limbs so small that
floating-point products stay below 2**53, and the limbs' products are put together
again as 64-bit integers.  The codes thus never depend on rounding or on the order
in which tasks finish.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored
from frostline.llm.vector_search import integer_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors whose distances to all entries are held in memory at a time.
CHUNK = 4096


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Signed limbs of whole numbers, lowest first, as floats; numbers near zero need only one."""
    out, half = [], 1 << (bits - 1)
    while not out or x.any():
        low = ((x + half) & ((1 << bits) - 1)) - half
        out.append(low.astype(np.float64))
        x = (x - low) >> bits
    return out


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All inner products of the rows of ``x`` and ``y`` as int64, exact if they fit into it."""
    # A limb is at most 2**(bits - 1) in size, and a product sums one pair per component.
    bits = (53 - max(x.shape[1], 1).bit_length()) // 2 + 1
    total = np.zeros((len(x), len(y)), np.int64)
    right = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(right):
            if bits * (i + j) < 64:
                total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row of ``x`` to every entry, as int64."""
    return (x * x).sum(1)[:, None] - 2 * exact_products(x, entries) + (entries * entries).sum(1)


def components(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The column ``v`` of a batch as a matrix with one row per vector."""
    return batch.column("v").flatten().to_numpy().reshape(-1, dimensions)


def add_groups(totals: np.ndarray, groups: np.ndarray, x: np.ndarray) -> None:
    """Add each row of ``x`` to its group's row of ``totals``, whose last column counts rows."""
    if len(x):
        order = np.argsort(groups, kind="stable")
        found, starts, counts = np.unique(groups[order], return_index=True, return_counts=True)
        totals[found, :-1] += np.add.reduceat(x[order], starts, axis=0)
        totals[found, -1] += counts


def partial_sums(totals: np.ndarray) -> pa.RecordBatch:
    """One task's ``totals`` as rows of cell number and value."""
    cells = np.flatnonzero(totals)
    return pa.RecordBatch.from_pydict({"cell": cells, "total": totals.ravel()[cells]})


def moved(partial: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Entries replaced by their groups' means, rounded down; those without a group stay.

    Only one number per component of an entry reaches the driver, however many vectors there are.
    """
    totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
    for cell, total in partial.groupBy("cell").agg(F.sum("total")).collect():
        totals.flat[cell] = total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), entries)


def _nearest(x: np.ndarray, books: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray]]:
    """Per chunk of vectors and part: the nearest entry, the first if several are, and its distance."""
    parts, _, width = books.shape
    for first in range(0, len(x), CHUNK):
        rows = slice(first, first + CHUNK)
        for part in range(parts):
            distances = squared_distances(x[rows, part * width:(part + 1) * width], books[part])
            best = distances.argmin(1)
            yield rows, part, best, distances[np.arange(len(best)), best]


def _sum_parts(books: np.ndarray) -> Callable:
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            x = components(batch, parts * width)
            for rows, part, best, _ in _nearest(x, books):
                add_groups(totals, part * entries + best, x[rows, part * width:(part + 1) * width])
        yield partial_sums(totals)

    return run


def learn_codebooks(vectors: DataFrame, dimensions: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array (part, entry, component), refined over all vectors in each round.

    They start as the parts of the vectors with the smallest ids; fewer vectors
    than ``entries`` give shorter codebooks.
    """
    first = vectors.where(F.col("vec_id").isNotNull()).orderBy("vec_id", "v").limit(entries).select("v").collect()
    books = np.array([row.v for row in first], np.int64).reshape(len(first), parts, dimensions // parts)
    books = books.transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        partial = vectors.select("v").mapInArrow(_sum_parts(books), "cell long, total long")
        books = moved(partial, books.reshape(-1, dimensions // parts)).reshape(books.shape)
    return books


def _encode(books: np.ndarray, schema: pa.Schema) -> Callable:
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, parts), np.int64)
            errors = np.zeros(batch.num_rows, np.int64)
            for rows, part, best, distance in _nearest(components(batch, parts * width), books):
                codes[rows, part] = best
                errors[rows] += distance
            codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), parts).cast(pa.list_(pa.int64()))
            kept = [batch.column(name) for name in schema.names]
            yield pa.RecordBatch.from_arrays([*kept, codes, pa.array(errors)], [*schema.names, "codes", "error"])

    return run


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Replace every vector ``v`` by ``codes``, one entry number per part, and ``error``.

    The error is the squared distance between the vector and its entries. Other columns stay.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    others = vectors.drop("v")
    schema = others.selectExpr("*", "array(0L) AS codes", "0L AS error").schema
    return vectors.mapInArrow(_encode(books, to_arrow_schema(others.schema)), schema)


def compress(vectors: DataFrame, dimensions: int, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    ``vectors`` has vec_id and ``v``, an array of longs. Vectors of another length
    than ``dimensions``, a multiple of ``parts``, are left out; repeated ones are
    kept. Without any vector the result is empty. Distances must fit into 64 bits.
    """
    if dimensions % parts:
        raise ValueError(f"{dimensions} components do not make {parts} equal parts")
    vectors = stored(vectors.where(F.size("v") == dimensions))
    books = learn_codebooks(vectors, dimensions, parts, entries, rounds)
    if not books.size:
        return vectors.select("*", F.array().cast("array<long>").alias("codes"), F.lit(0).cast("long").alias("error")) \
            .drop("v"), books
    return encode(vectors, books), books


def embedding_codes(spark: SparkSession, tables: str, dimensions: int = 64) -> DataFrame:
    """A four-byte code for every embedding, with its error and the errors summed by label."""
    vectors = integer_vectors(read(spark, tables, "embeddings"), 1024, "label")
    codes, books = compress(vectors, dimensions)
    codes = stored(codes)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "label", F.concat_ws("", digits).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
