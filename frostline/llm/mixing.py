"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots.  Multiples of the golden ratio, modulo 1, are mapped
through the sources' cumulative shares and give each slot its source, so every
stretch of the mix is close to the target.  The slots of a source are ranked and
joined to equal blocks of words from its documents, laid end to end in shuffled
order and repeated where the target exceeds the source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored
from frostline.operators.common import global_rank

#: Words in a slot, about.
SLOT_WORDS = 4096
#: How often a source, and so each of its documents, may be repeated.
MOST_REPEATS = 3
GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on. A
    target stops at MOST_REPEATS times its source's size, and the excess is shared
    out again by weight until no target is above that. Returns source, number
    (from 1), source_size, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(global_rank(totals, [F.asc_nulls_last("source")], "number")
                     .withColumn("weight", (F.col("number") - 1) % 3 + 1))
    most = F.col("source_size") * MOST_REPEATS
    share, capped = 0.0, -1
    while True:
        full = most <= F.lit(share) * F.col("weight")
        found = sources.agg(F.sum("source_size").alias("all"), F.count(F.when(full, 1)).alias("capped"),
                            F.coalesce(F.sum(F.when(full, most)), F.lit(0)).alias("given"),
                            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("weight")).first()
        if found["capped"] == capped or not found["weight"]:
            break
        capped, share = found["capped"], (found["all"] - found["given"]) / found["weight"]
    target = F.least(most.cast("double"), F.lit(share) * F.col("weight"))
    return sources.select("source", "number", "source_size", target.alias("target"))


def running_total(df: DataFrame, key: str, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the same key, ordered by group and then ``order``.

    Only the rows of one group are ever sorted together; whole groups are added
    up first. A key may therefore hold any share of the rows.
    """
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    groups = df.groupBy(key, group).agg(F.sum(value).alias("_sum"))
    bases = groups.select(key, group, F.coalesce(
        F.sum("_sum").over(before(Window.partitionBy(key).orderBy(group))), F.lit(0)).alias("_base"))
    inside = F.coalesce(F.sum(value).over(before(Window.partitionBy(key, group).orderBy(*order))), F.lit(0))
    return df.withColumn(name, inside).join(bases, [key, group]).withColumn(name, F.col(name) + F.col("_base")).drop("_base")


def schedule(spark: SparkSession, targets: DataFrame) -> DataFrame:
    """The source of every slot of the mix: slot, number, rank (of the slot in its source, from 0).

    The mix opens with one slot of each source, so that even the smallest is in it.
    """
    found = targets.agg(F.sum("target").alias("all"), F.count("number").alias("sources")).first()
    slots = math.ceil((found["all"] or 0) / SLOT_WORDS)
    # Points meet only the sources that share their cell of the unit interval.
    cells = max(1, found["sources"])
    up_to = F.sum("target").over(Window.orderBy("number")) / F.lit(found["all"] or 1.0)
    spans = (targets.where("target >= 1").withColumn("high", up_to)
             .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
             .select("number", "low", "high", F.explode(F.sequence(
                 F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))).alias("cell")))
    point = (F.col("id") + 1) * GOLDEN
    points = (spark.range(slots).select((F.col("id") + found["sources"]).alias("slot"), (point - F.floor(point)).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    drawn = (points.join(spans, "cell").where("point >= low and point < high").select("slot", "number"))
    opening = targets.where("target >= 1").select((F.col("number") - 1).cast("long").alias("slot"), "number")
    grouped = opening.unionByName(drawn).withColumn(
        "stretch", F.floor(F.col("slot") / F.lit(math.isqrt(slots) + 1)))
    return running_total(grouped, "number", "stretch", ["slot"], F.lit(1), "rank").select("slot", "number", "rank")


def mix_sources(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """The words that each slot of the mix takes: slot, doc_id, item, copy, first_word, n_words.

    ``documents`` has item (a unique long), doc_id, source and size; ``targets`` comes
    from ``source_targets``. The slots of a source take exactly its target, rounded
    down. A document without words takes no part.
    """
    slots = stored(schedule(documents.sparkSession, targets))
    per_source = slots.groupBy("number").agg(F.count("slot").alias("n_slots"))
    plan = (targets.join(per_source, "number")
            .select("source", "number", "source_size", F.floor("target").alias("words"),
                    F.ceil(F.floor("target") / F.col("n_slots")).alias("block")))
    groups = math.isqrt(documents.count()) + 1
    order = F.xxhash64("doc_id", F.lit("mix"))
    laid = running_total(
        documents.where("size > 0").join(plan, documents["source"].eqNullSafe(plan["source"])).drop(plan["source"])
        .withColumn("order", order).withColumn("part", F.pmod("order", F.lit(groups))),
        "number", "part", ["order", "doc_id", "size"], F.col("size"), "at")
    copies = (laid.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
              .withColumn("at", F.col("at") + F.col("copy") * F.col("source_size"))
              .withColumn("end", F.least(F.col("at") + F.col("size"), F.col("words"))).where("at < end"))
    spans = (copies.withColumn("rank", F.explode(F.sequence(F.expr("at div block"), F.expr("(end - 1) div block"))))
             .withColumn("from", F.greatest("at", F.col("rank") * F.col("block")))
             .withColumn("to", F.least("end", (F.col("rank") + 1) * F.col("block"))))
    return (spans.join(slots, ["number", "rank"])
            .select("slot", "doc_id", "item", "copy", (F.col("from") - F.col("at")).alias("first_word"),
                    (F.col("to") - F.col("from")).alias("n_words")))


def sized(docs: DataFrame) -> DataFrame:
    """item, doc_id, source and size in words of every row."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                  .withColumn("item", F.monotonically_increasing_id()))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a balanced mix takes, repeats counted."""
    documents = sized(read(spark, tables, "documents"))
    targets = stored(source_targets(documents))
    taken = mix_sources(documents, targets).groupBy("item").agg(F.sum("n_words").alias("taken"))
    return (documents.join(taken, "item", "left").join(targets, documents["source"].eqNullSafe(targets["source"]))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
