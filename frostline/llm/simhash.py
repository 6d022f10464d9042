"""SimHash fingerprints of documents, and search for near fingerprints.

The hashes of a text's terms vote, by their weight, on every bit of the
fingerprint; a bit is 1 if more than half of the weight voted for it.  All of it
runs as plain SQL aggregation: two 32-bit vote counters share one long, so a word
of 64 bits needs 32 sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import read

#: Two counters of 32 bits in a long.
PAIR = (1 << 32) + 1


def words(text: Column) -> Column:
    """The words of a text, unchanged; a text without any gives one empty word."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")


def vote_sums(hashed: Column, weight: Column | None, name: str) -> list[Column]:
    """32 aggregates that together hold the votes for each bit of a 64-bit hash."""
    bits = [F.shiftrightunsigned(hashed, k).bitwiseAND(F.lit(PAIR)) for k in range(32)]
    return [F.sum(b if weight is None else b * weight).alias(f"{name}_{k}") for k, b in enumerate(bits)]


def fingerprint_word(name: str, total: Column) -> Column:
    """The 64-bit word whose bits got more than half of ``total``."""
    def bit(k: int) -> Column:
        votes = F.col(f"{name}_{k % 32}")
        count = F.shiftrightunsigned(votes, 32) if k >= 32 else votes.bitwiseAND(F.lit((1 << 32) - 1))
        one = (1 << k) - (1 << 64 if k == 63 else 0)
        return F.when(count * 2 > total, F.lit(one).cast("long")).otherwise(F.lit(0).cast("long"))

    return reduce(Column.bitwiseOR, map(bit, range(64)))


def hex_word(word: Column) -> Column:
    """A 64-bit word as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(word), 16, "0"))


def fingerprint(docs: DataFrame) -> DataFrame:
    """A 128-bit SimHash of every document: doc_id, high, low (signed 64-bit words).

    Terms are a text's distinct words; each weighs its length, up to 16, as short
    words are mostly those that all texts share. Null, empty and blank texts have
    fingerprint 0. Rows equal in id and text give one row. Weights add up to
    2**32 at most, which allows 268 million distinct words in a text.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                        F.explode(F.array_distinct(words(text))).alias("term"))
    weight = F.least(F.length("term"), F.lit(16)).cast("long")
    votes = keyed.groupBy("doc_id", "text_hash").agg(
        F.sum(weight).alias("total"),
        *vote_sums(F.xxhash64("term"), weight, "a"), *vote_sums(F.xxhash64("term", F.lit(1)), weight, "b"))
    return votes.select("doc_id", fingerprint_word("a", F.col("total")).alias("high"),
                        fingerprint_word("b", F.col("total")).alias("low"))


def likeness(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Share of equal bits of two fingerprints given as lists of 64-bit words."""
    differing = reduce(Column.__add__, (F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)))
    return 1.0 - differing / F.lit(64.0 * len(a))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query: query_id, doc_id, distance.

    Both tables have doc_id, high and low. The 128 bits are cut into radius + 2
    blocks. Two fingerprints within the radius agree on at least two of them, so
    for each pair of blocks there is a table that starts with that pair, and a query
    reads only the rows that share its start. A document doesn't find itself.
    """
    n = radius + 2
    cuts = [128 * k // n for k in range(n + 1)]

    def block(a: int, b: int) -> list[Column]:
        parts = []
        for name, first in (("low", 0), ("high", 64)):
            mask = sum(1 << (k - first) for k in range(max(a, first), min(b, first + 64)))
            if mask:
                parts.append(F.col(name).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")))
        return parts

    tables = F.array(*[
        F.struct(F.lit(t).alias("table"), F.xxhash64(*block(cuts[i], cuts[i + 1]), *block(cuts[j], cuts[j + 1])).alias("start"))
        for t, (i, j) in enumerate(combinations(range(n), 2))])
    keyed = lambda df: df.select("doc_id", "high", "low", F.inline(tables))
    q = keyed(queries).select(F.col("doc_id").alias("query_id"), F.col("high").alias("q_high"),
                              F.col("low").alias("q_low"), "table", "start")
    distance = F.bit_count(F.col("high").bitwiseXOR(F.col("q_high"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("q_low")))
    return (q.join(keyed(fingerprints), ["table", "start"]).where(F.col("query_id") != F.col("doc_id"))
            .withColumn("distance", distance).where(F.col("distance") <= radius)
            .select("query_id", "doc_id", "distance").distinct())


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents as 32 hexadecimal digits."""
    found = fingerprint(read(spark, tables, "documents"))
    return found.select("doc_id", F.concat(hex_word(F.col("high")), hex_word(F.col("low"))).alias("fingerprint"))
