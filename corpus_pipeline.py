"""From raw documents to packed training sequences: a corpus pipeline in five stages.

Each stage takes the documents that the one before it kept.  ``run`` applies them
in turn; a scheduler can as well run them one by one and keep each result as
Parquet. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.language import UNKNOWN, document_records, identify, learn_letters
from frostline.llm.mixing import mix_sources, sized, source_targets
from frostline.llm.near_duplicates import near_duplicate_groups
from frostline.llm.packing import pack_documents
from frostline.llm.repeated_passages import kept_text, repeated_passages
from frostline.llm.tables import read, stored


#: Documents that a stage hands to Python at a time. Texts can be long, and workers keep
#: what earlier stages remembered, so Spark's default of 10,000 takes too much memory.
BATCH_ROWS = 1000


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not in the one column of ``ids``."""
    return docs.join(ids.toDF("left_out"), F.col("doc_id") == F.col("left_out"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str,
                         labelled: DataFrame | None = None) -> DataFrame:
    """Leave out documents without text in a known language.

    ``labelled`` has texts to learn the languages from, by default the documents themselves.
    """
    _in_small_batches(spark)
    found = identify(document_records(docs), learn_letters(docs if labelled is None else labelled))
    # Stored first, as a filter on the language would have its scores worked out again and again.
    found = stored(found.select("id", "language"))
    return _without(docs, found.where(F.col("language") == UNKNOWN).select("id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out passages that earlier documents have, and documents of which nothing is left."""
    _in_small_batches(spark)
    found = repeated_passages(docs)
    cleaned = found.withColumn("text", kept_text(F.col("text"), F.col("repeats")))
    return (cleaned.where("repeats.n_removed = 0 or repeats.n_removed < repeats.n_words")
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out whole documents so that every source comes near its target.

    A document appears once for each time that the mix takes at least half of it.
    """
    documents = sized(docs)
    taken = (mix_sources(documents, stored(source_targets(documents))).groupBy("item", "doc_id", "copy")
             .agg(F.sum("n_words").alias("taken")).join(documents.select("item", "size"), "item")
             .where("2 * taken >= size").groupBy("item", "doc_id").agg(F.count("copy").cast("int").alias("copies"))
             .groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies")))
    return (docs.join(taken, F.col("doc_id") == F.col("taken_id"))
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["copies"])).alias("_copy"))
            .drop("_copy"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2,048 tokens."""
    _in_small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str, labelled: DataFrame | None = None) -> DataFrame:
    """Take the documents table through all stages; ``labelled`` is for documents without language labels."""
    docs = stored(keep_known_languages(spark, read(spark, tables, "documents"), tables, labelled))
    for _, stage in STAGES[1:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
