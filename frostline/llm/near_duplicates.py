"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every bit of the fingerprint gets a vector of radius + 1 binary digits.  Each
nonzero vector v makes a table that compares only the bits whose vector has an
odd inner product with v.  Up to ``radius`` differing bits span too few
dimensions to fill the space, so some v is orthogonal to all of them: in that
table the two fingerprints have equal keys.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.components import components
from frostline.llm.simhash import fingerprint_word, hex_word, vote_sums, words
from frostline.llm.tables import read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Buckets up to this size report every link; larger ones report links that connect the same members.
SMALL_BUCKET = 8
#: Fingerprints beyond this number in a bucket aren't compared with each other but linked by shared centres.
LARGE_BUCKET = 4096


def shingle_fingerprint(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """64-bit SimHash over word shingles: doc_id, fingerprint (signed long).

    A to Z are lower-cased. A text with fewer words than a shingle has one shingle
    of them all; one without words has fingerprint 0, as has a null text. Rows
    equal in id and text give one row.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                        words(F.translate(text, UPPER, LOWER)).alias("w"))
    n = F.greatest(F.size("w") - (shingle - 1), F.lit(1))
    names = [f"w{k}" for k in range(shingle)]
    parts = F.arrays_zip(*[F.slice("w", k + 1, n).alias(name) for k, name in enumerate(names)])
    joined = F.concat_ws(" ", *names)
    votes = (split.select("doc_id", "text_hash", F.inline(parts))
             .select("doc_id", "text_hash", F.when(joined != "", F.xxhash64(joined)).alias("h"))
             .groupBy("doc_id", "text_hash").agg(F.count("h").alias("total"), *vote_sums(F.col("h"), None, "h")))
    return votes.select("doc_id", F.coalesce(fingerprint_word("h", F.col("total")), F.lit(0)).alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask for each nonzero vector of radius + 1 binary digits."""
    vectors = [1 + k % ((2 << radius) - 1) for k in range(64)]
    return [sum(1 << k for k, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 << radius)]


def _signed(word: int) -> Column:
    return F.lit(word - (1 << 64) if word >> 63 else word).cast("long")


def _connect(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same members as all links within the radius would."""
    left, reached = np.arange(len(values)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = np.bitwise_count(values[left] ^ values[at]) <= radius
        found, left = left[near], left[~near]
        if len(found):
            yield np.repeat(values[at], len(found)), values[found]
            reached += found.tolist()


def _link_buckets(radius: int, small: int, large: int) -> Callable:
    """Compare fingerprints with equal (table, key), which arrive in order.

    Gives links as (a, b), and members of too large buckets as (a, null).
    """
    def links(table: np.ndarray, key: np.ndarray, value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        new = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
        starts = np.concatenate([[0], new])
        value = value.view(np.uint64)  # bits of signed numbers would be counted without their sign
        sizes = np.diff(np.append(starts, len(value)))
        for k in np.flatnonzero(sizes > small):
            members = value[starts[k]:starts[k] + sizes[k]]
            if sizes[k] > large:
                yield members, None
            else:
                yield from _connect(members, radius)
        for step in range(1, small):
            for first in range(small - step):
                at = starts[(sizes <= small) & (sizes > first + step)] + first
                at = at[np.bitwise_count(value[at] ^ value[at + step]) <= radius]
                yield value[at], value[at + step]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        crowded = None  # the bucket whose first members were already given as too many
        for batch in _and_end(batches):
            if batch is not None:
                columns = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
                if not len(columns[0]):
                    continue
                last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
                cut = int(np.argmax(last))
            else:
                columns, cut = held, len(held[0])
            if crowded is not None and len(columns[0]):
                same = (columns[0] == crowded[0]) & (columns[1] == crowded[1])
                if same.any():
                    yield _pairs(columns[2][same], None)
                    cut -= int(same[:cut].sum())
                    columns = [c[~same] for c in columns]
            if len(columns[0]) - cut > large:
                crowded = (columns[0][-1], columns[1][-1])
                yield _pairs(columns[2][cut:], None)
                columns = [c[:cut] for c in columns]
            held = [c[cut:] for c in columns]
            if cut:
                for a, b in links(*(c[:cut] for c in columns)):
                    if len(a):
                        yield _pairs(a, b)

    return run


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _pairs(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], ["a", "b"])


def _centre_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Exact links among very many near fingerprints, without comparing pairs.

    Two fingerprints within an even radius share a centre at most half of it from
    each, and all around one centre are within the radius of each other. Linking
    everything around a centre to the least there therefore loses no connection
    and adds none. The rows grow in proportion to the fingerprints.
    """
    flips = [sum(1 << k for k in bits) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    flips = crowded.sparkSession.createDataFrame([(f - (1 << 64) if f >> 63 else f,) for f in flips], "flip long")
    flips = flips.agg(F.collect_list("flip").alias("flips"))
    points = (crowded.crossJoin(F.broadcast(flips))
              .select("a", F.explode(F.transform("flips", lambda f: F.col("a").bitwiseXOR(f))).alias("centre")))
    least = points.groupBy("centre").agg(F.min("a").alias("b"), F.count("a").alias("n")).where("n > 1")
    return points.join(least, "centre").where("a <> b").select("a", "b").distinct()


def fingerprint_links(fingerprints: DataFrame, radius: int = 4, large: int = LARGE_BUCKET) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``radius`` would.

    ``fingerprints`` has one distinct, non-null ``fingerprint`` per row. The radius must be even.
    """
    tables = F.array(*[F.struct(F.lit(t).cast("long").alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key"))
                       for t, m in enumerate(covering_masks(radius))])
    keyed = (fingerprints.select(F.inline(tables), "fingerprint").repartition("table", "key")
             .sortWithinPartitions("table", "key"))
    found = stored(keyed.mapInArrow(_link_buckets(radius, SMALL_BUCKET, large), "a long, b long").distinct())
    links, crowded = found.where("b is not null"), found.where("b is null").select("a")
    return links if crowded.isEmpty() else links.unionByName(_centre_links(crowded, radius))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates.

    Returns doc_id, fingerprint, component_id: the smallest doc_id that can be
    reached over fingerprints at most ``radius`` bits apart. Equal fingerprints are
    handled as one throughout, so large groups of copies cost no more than single
    documents. A document alone is its own group.
    """
    prints = stored(shingle_fingerprint(docs, shingle))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    groups = near_duplicate_groups(read(spark, tables, "documents"))
    return groups.withColumn("fingerprint", hex_word(F.col("fingerprint")))
