"""Removal of passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Documents are cut into reference blocks at points chosen by their content, so that
equal passages are cut alike wherever they stand.  The index holds every distinct
block with the first document that has it.  A document is then factored against
the whole index: blocks found in earlier documents join to long factors, which
are duplicate.  At the boundaries of a factor a block is only partly shared; there
the single windows of words are looked up.  The result is exact: a word goes if
and only if some window of words over it starts earlier in the corpus too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from frostline.llm.tables import read, stored
from frostline.llm.words import Words, hash_words, mix, range_hashes, text_slices, window_hashes

#: Words in a window; shorter repetitions stay.
WINDOW = 20
#: Words in the short sequences whose least hash within a window chooses the window's block.
ANCHOR = 5
SPANS = "struct<n_words: long, n_removed: long, spans: array<struct<first: long, end: long>>>"


class Blocks(NamedTuple):
    """The windows of some texts and the blocks they form, in order."""

    windows: np.ndarray        #: hash of each window
    starts: np.ndarray         #: first word of each window
    rows: np.ndarray           #: text of each window
    block: np.ndarray          #: block of each window
    first: np.ndarray          #: first window of each block
    anchors: np.ndarray        #: hash that chose each block
    contents: np.ndarray       #: hash of all words of each block


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def cut_blocks(words: Words, window: int) -> Blocks:
    """Group consecutive windows of a text that share their least hash of ANCHOR words."""
    n = len(words.hashes) - window + 1
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(row[:n] == row[window - 1:]) if n > 0 else np.empty(0, np.int64)
    if not len(starts):
        none = np.empty(0, np.int64)
        return Blocks(np.empty(0, np.uint64), none, none, none, none, np.empty(0, np.uint64), np.empty(0, np.uint64))
    least = sliding_minimum(window_hashes(words.hashes, ANCHOR), window - ANCHOR + 1)[starts]
    rows = row[starts]
    new = np.append(True, (least[1:] != least[:-1]) | (rows[1:] != rows[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    contents = range_hashes(words.hashes, starts[first], starts[last] + window)
    return Blocks(window_hashes(words.hashes, window)[starts], starts, rows, np.cumsum(new) - 1, first,
                  least[first], contents)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _index_blocks(window: int) -> Callable:
    """Blocks of a batch of documents: anchor, content, doc_id, known.

    A block that several documents of a batch share is reported once for the index.
    The later documents' copies are known to be copies; they get scattered anchors,
    so that very common passages don't gather in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, data, bounds in text_slices(batch.column(1)):
                blocks = cut_blocks(hash_words(data, bounds), window)
                doc_ids = ids[at + blocks.rows[blocks.first]]
                order = np.lexsort((doc_ids, blocks.contents, blocks.anchors))
                anchors, contents, doc_ids = blocks.anchors[order], blocks.contents[order], doc_ids[order]
                same = (anchors[1:] == anchors[:-1]) & (contents[1:] == contents[:-1])
                known = np.append(False, same)[:len(order)]
                again = np.append(False, same & (doc_ids[1:] == doc_ids[:-1]))[:len(order)]
                anchors = np.where(known, mix(contents ^ mix(doc_ids.astype(np.uint64))), anchors)
                yield pa.RecordBatch.from_arrays(
                    [_signed(anchors[~again]), _signed(contents[~again]), pa.array(doc_ids[~again]),
                     pa.array(known[~again])], ["anchor", "content", "doc_id", "known"])

    return run


def _marked(rows: np.ndarray, values: np.ndarray, marks: pa.Array) -> np.ndarray:
    """Whether each value is in the list of marks of its row."""
    marks = marks.cast(pa.large_list(pa.int64()))
    row = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy())
    wanted = marks.flatten().to_numpy().view(np.uint64)
    salt = lambda r: mix(r.astype(np.uint64) + np.uint64(1))
    return np.isin(values ^ salt(rows), wanted ^ salt(row))


def _boundary_windows(window: int, id_at: int, text_at: int, blocks_at: int) -> Callable:
    """Distinct windows of the listed blocks of each document: anchor, window, doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(blocks_at).is_valid())
            ids = batch.column(id_at).to_numpy(zero_copy_only=False)
            for at, data, bounds in text_slices(batch.column(text_at)):
                blocks = cut_blocks(hash_words(data, bounds), window)
                listed = _marked(blocks.rows[blocks.first], blocks.contents,
                                 batch.column(blocks_at).slice(at, len(bounds) - 1))
                taken = np.flatnonzero(listed[blocks.block])
                salted = blocks.windows[taken] ^ mix(blocks.rows[taken].astype(np.uint64))
                taken = taken[np.unique(salted, return_index=True)[1]]
                yield pa.RecordBatch.from_arrays(
                    [_signed(blocks.anchors[blocks.block[taken]]), _signed(blocks.windows[taken]),
                     pa.array(ids[at + blocks.rows[taken]])], ["anchor", "window", "doc_id"])

    return run


def _covered(words: Words, blocks: Blocks, window: int, copied: pa.Array, shared: pa.Array) -> np.ndarray:
    """Words covered by a window that starts earlier, in another document or the same one."""
    repeated = _marked(blocks.rows[blocks.first], blocks.contents, copied)[blocks.block]
    repeated |= _marked(blocks.rows, blocks.windows, shared)
    own = np.ones(len(blocks.windows), bool)
    own[np.unique(blocks.windows ^ mix(blocks.rows.astype(np.uint64)), return_index=True)[1]] = False
    starts = blocks.starts[repeated | own]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change)[:-1] > 0


def _spans_function(window: int) -> Callable:
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array, copied: pa.Array, shared: pa.Array) -> pa.Array:
        out = []
        for at, data, bounds in text_slices(texts):
            words = hash_words(data, bounds)
            n = len(bounds) - 1
            covered = _covered(words, cut_blocks(words, window), window, copied.slice(at, n), shared.slice(at, n))
            for a, b in zip(words.bounds, words.bounds[1:]):
                edges = np.flatnonzero(np.diff(covered[a:b].astype(np.int8), prepend=0, append=0))
                out.append({"n_words": int(b - a), "n_removed": int(covered[a:b].sum()),
                            "spans": [{"first": f, "end": e} for f, e in edges.reshape(-1, 2).tolist()]})
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(span))]))

    return spans


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words outside the spans, joined by single spaces."""
    out = []
    for text, removed in zip(texts, spans.to_pylist(), strict=True):
        words = (text.as_py() or "").encode().split()
        for span in reversed(removed):
            del words[span["first"]:span["end"]]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``repeats`` to every document: n_words, n_removed and the spans of repeated words.

    A span (first word, end) holds words covered by a window of ``window`` words
    that also starts in a document with a smaller doc_id, or earlier in the same one.
    Null texts count as empty. Rows that share a doc_id, and those without any, are
    each compared with smaller ids and with themselves, but not with each other;
    texts without an id are no reference for others.
    """
    blocks = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(_index_blocks(window), "anchor long, content long, doc_id long, known boolean"))
    by_anchor = Window.partitionBy("anchor")
    found = (blocks.repartition("anchor")
             .withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "content")))
             .withColumn("varied", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
             .withColumn("copied", F.col("known") | (F.col("doc_id") > F.col("first")))
             .where("copied or varied"))
    marks = stored(found.groupBy(F.col("doc_id").alias("copied_id")).agg(
        F.collect_list(F.when(F.col("copied"), F.col("content"))).alias("_copied"),
        F.collect_list(F.when(~F.col("copied"), F.col("content"))).alias("_checked")))
    marked = docs.join(marks, docs["doc_id"] == marks["copied_id"], "left").drop("copied_id")
    at = marked.columns.index
    windows = marked.mapInArrow(_boundary_windows(window, at("doc_id"), at("text"), at("_checked")),
                                "anchor long, window long, doc_id long")
    shared = (windows.withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "window")))
              .where("doc_id > first").groupBy(F.col("doc_id").alias("shared_id"))
              .agg(F.collect_list("window").alias("_shared")))
    spans = _spans_function(window)("text", "_copied", "_shared")
    return (marked.join(shared, marked["doc_id"] == shared["shared_id"], "left")
            .withColumn("repeats", spans).drop("_copied", "_checked", "_shared", "shared_id"))


def kept_text(text: Column, repeats: Column) -> Column:
    """The text without its repeated words; a text that has none stays as it is."""
    return F.when(repeats["n_removed"] > 0, without_spans(text, repeats["spans"])).otherwise(text)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that repeat earlier passages, and a checksum of the rest."""
    found = repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed",
                        F.sha2(without_spans("text", "repeats.spans"), 256).alias("kept_sha256"))
