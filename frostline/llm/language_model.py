"""Stupid-backoff language-model scores, computed as joins.

Word sequences of up to ORDER words are counted over the whole corpus; the count
tables are partitioned by sequence, joined to the sequences of every document, and
summed per document.  A word's score is the relative frequency of the longest
sequence ending with it that any other document has, times BACKOFF for each word that
had to be dropped from the context.  What a document itself holds of a sequence is
taken off the counts, so that no text vouches for itself.  Single words, on which all
else falls back, count as they are, however rare.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored
from frostline.llm.words import Words, hash_words, mix, text_slices

ORDER = 3
BACKOFF = 0.4
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _stored(df: DataFrame) -> DataFrame:
    """Store ``df`` and free at once what was shuffled for it, which can be larger than the corpus."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, True)
    try:
        return stored(df)
    finally:
        conf.set(FREE_SHUFFLES, before)


def _keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of every ``size`` words in a row, and whether they are of one text.

    A key combines the hashes of all words, each rotated by its distance from the
    last. So the key of a sequence without its first word follows from both.
    """
    n = max(0, len(words.hashes) - size + 1)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    key = np.zeros(n, np.uint64)
    for k in range(size):
        key = (key << np.uint64(1) | key >> np.uint64(63)) ^ words.hashes[k:k + n]
    return key, row[:n] == row[size - 1:]


def _sequences(words: Words, size: int, share: int, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and first word of every sequence of ``size`` words whose key falls into the share."""
    key, chosen = _keys(words, size)
    if shares > 1:
        chosen &= key % np.uint64(shares) == share
    return key[chosen], words.hashes[:len(key)][chosen]


def _own_counts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word, how often its text has the sequence that starts there, and whether it is the first such."""
    key, inside = _keys(words, size)
    row = np.repeat(np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds))[:len(key)]
    own, first = np.zeros(len(words.hashes) + 1, np.int64), np.zeros(len(words.hashes) + 1, bool)
    at = np.flatnonzero(inside)
    _, starts, inverse, n = np.unique(mix(key[at] ^ mix(row[at])), return_index=True, return_inverse=True, return_counts=True)
    own[at], first[at[starts]] = n[inverse], True
    return own, first


def _count_sequences(*which: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, firsts = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for _, data, bounds in text_slices(batch.column(0)):
                key, first = _sequences(hash_words(data, bounds), *which)
                keys.append(key)
                firsts.append(first)
            keys, at, n = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            firsts = np.concatenate(firsts)[at]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(firsts.view(np.int64)),
                                              pa.array(n)], ["sequence", "first", "n"])

    return run


OWN = "own", "own_context", "own_suffix", "own_middle"


def _explode_sequences(size: int, share: int, shares: int) -> Callable:
    """The sequences of every document, each once, with how often the document has them and their parts.

    The parts are the sequence without its last word, without its first, and
    without both; single words as such count nothing, nor does an empty middle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch.column(0).to_numpy()
            for at, data, bounds in text_slices(batch.column(1)):
                words = hash_words(data, bounds)
                key, _ = _keys(words, size)
                own, first = _own_counts(words, size)
                chosen = np.flatnonzero(first[:len(key)] & (key % np.uint64(shares) == share))
                row = np.searchsorted(words.bounds, chosen, "right") - 1
                nothing = np.zeros(len(own) + 1, np.int64)
                context = _own_counts(words, size - 1)[0] if size > 1 else nothing
                suffix, middle = (context, _own_counts(words, size - 2)[0]) if size > 2 else (nothing, nothing)
                counts = own[chosen], context[chosen], suffix[chosen + 1], middle[chosen + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents[at + row]), pa.array(key[chosen].view(np.int64)), *map(pa.array, counts)],
                    ["document", "sequence", *OWN])

    return run


def _rotated(word: Column, by: int) -> Column:
    return F.shiftleft(word, by).bitwiseOR(F.shiftrightunsigned(word, 64 - by)) if by else word


def word_counts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Repeated words, as ``repeated_sequences`` has longer sequences, and the number of all words."""
    counts = _stored(docs.select("text").mapInArrow(_count_sequences(1, 0, 1), "sequence long, first long, n long")
                     .groupBy("sequence").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counts.where("n > 1").select("sequence", F.lit(0).cast("long").alias("context"), "n",
                                        F.lit(total).cast("long").alias("of")), total


def repeated_sequences(docs: DataFrame, shorter: DataFrame, size: int, share: int, shares: int) -> DataFrame:
    """Sequences of ``size`` words that the corpus has more than once, with the counts that their scores need.

    One that occurs once is in one document only, where it adds nothing. ``shorter``
    has the sequences with a word less. Returns sequence, context, n, of (how often
    the context occurs), and the same two counts of the sequence without its first word.
    """
    counted = (docs.select("text").mapInArrow(_count_sequences(size, share, shares), "sequence long, first long, n long")
               .groupBy("sequence").agg(F.sum("n").alias("n"), F.first("first").alias("first")).where("n > 1"))
    suffixes = shorter.select(F.col("sequence").alias("suffix"), F.col("context").alias("middle"),
                              F.col("n").alias("suffix_n"), F.col("of").alias("suffix_of"))
    contexts = shorter.select(F.col("sequence").alias("context"), F.col("n").alias("of"))
    return _stored(
        counted.withColumn("suffix", F.col("sequence").bitwiseXOR(_rotated(F.col("first"), size - 1)))
        .join(suffixes, "suffix")
        .withColumn("context", F.col("middle").bitwiseXOR(_rotated(F.col("first"), size - 2))).join(contexts, "context")
        .select("sequence", "context", "n", "of", "suffix_n", "suffix_of"))


def word_gain() -> Column:
    # Words that occur once all have the same share, so the gain is relative to that.
    return F.log("n")


def sequence_gain() -> Column:
    """What a sequence adds to a word's score by the next shorter one, both counted in all other documents.

    The gains of all sequences that end at a word thus add up to its score.
    """
    share = (F.col("n") - F.col("own")) / (F.col("of") - F.col("own_context"))
    without = (F.col("suffix_n") - F.col("own_suffix")) / (F.col("suffix_of") - F.col("own_middle"))
    return F.when(F.col("n") > F.col("own"), F.log(share) - F.log(without) - math.log(BACKOFF))


def _gained(keyed: DataFrame, sequences: DataFrame, gain: Column, *which: int) -> DataFrame:
    """What sequences add to the score of each document: document, gained, and how many it has."""
    columns = ", ".join(f"{name} long" for name in ("document", "sequence", *OWN))
    return _stored(keyed.select("document", "text").mapInArrow(_explode_sequences(*which), columns)
                   .join(sequences.drop("context"), "sequence", "left").groupBy("document")
                   .agg(F.coalesce(F.sum(F.col("own") * gain), F.lit(0.0)).alias("gained"), F.sum("own").alias("n")))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Language-model score of every document: doc_id, n_words, log_score, mean_log_score.

    The model is counted over ``docs`` itself. ``mean_log_score`` is per word, and
    null for a text without words. Null texts count as empty; rows equal in id and
    text give one row.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("document"), "doc_id", "text")
    sequences, total = word_counts(docs)
    parts = [_gained(keyed, sequences, word_gain(), 1, 0, 1).withColumnRenamed("n", "words")]
    for size in range(2, order + 1):
        # Longer sequences are handled in shares, one after the other, to need less disk at a time.
        found = []
        for share in range(size):
            which = size, share, size
            found.append(repeated_sequences(docs, sequences, *which))
            parts.append(_gained(keyed, found[-1], sequence_gain(), *which).select("document", "gained", F.lit(0).alias("words")))
        sequences = reduce(DataFrame.unionByName, found).drop("suffix_n", "suffix_of")
    gained = (reduce(DataFrame.unionByName, parts).groupBy("document")
              .agg(F.sum("gained").alias("gained"), F.sum("words").alias("words")))
    rows = keyed.groupBy("document", "doc_id").agg(F.count("document").alias("rows"))
    n_words = F.coalesce((F.col("words") / F.col("rows")).cast("long"), F.lit(0).cast("long"))
    unseen = (order - 1) * math.log(BACKOFF) - math.log(max(1, total))
    score = F.coalesce(F.col("gained") / F.col("rows"), F.lit(0.0)) + F.col("n_words") * unseen
    return (rows.join(gained, "document", "left").withColumn("n_words", n_words)
            .select("doc_id", "n_words", score.alias("log_score"),
                    F.when(F.col("n_words") > 0, score / F.col("n_words")).alias("mean_log_score")))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How predictable each document is to a trigram model of all documents."""
    return score_documents(read(spark, tables, "documents"))
