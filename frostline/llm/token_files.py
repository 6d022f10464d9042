"""Token ids as flat binary files that training jobs can memory-map.

A set of files has one shard per task.  A shard is ``<name>.ids`` (flat unsigned
16- or 32-bit ids), ``<name>.offsets`` (unsigned 64-bit start of each document
in the shard, and the end of the last) and ``<name>.documents`` (signed 64-bit
document ids).  All numbers are little-endian.  The ``shards`` table beside them
names the shards in document order with the number of ids before each, a prefix
sum over the shards; a document's global start is that base plus its offset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.tables import read, shared_folder
from frostline.llm.tokenizing import load_definition, load_tokenizer, piece_encoder

#: Stands for a null document id in the files.
NO_ID = -(1 << 63)
#: Bytes of ids that a reading task hands over at a time.
BATCH_BYTES = 8_000_000


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode every document, append ``end_id``, and write shards in ascending doc_id order.

    A null text is empty and gives the end id alone; documents with a null id
    come first; rows that repeat an id stay next to each other. Each attempt of a
    task writes files of its own, and the ``shards`` table names those of the
    attempt that succeeded, so lost executors and repeated tasks do no harm.
    """
    definition = load_definition(tokenizer_path)
    size = load_tokenizer(definition).get_vocab_size(with_added_tokens=True)
    width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    shards = ordered.mapInArrow(_shard_writer(definition, folder, end_id, width),
                                "part int, name string, width int, n_documents long, n_ids long")
    shards.write.parquet(f"{folder}/shards")


def _shard_writer(definition: str, folder: str, end_id: int, width: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition, width)
        end = end_id.to_bytes(width, "little")
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        total = n_documents = 0
        with (store.open_output_stream(f"{path}/{name}.ids") as ids,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.documents") as documents):
            for batch in batches:
                starts = []
                for text in batch.column(1):
                    encoded = encoder.encode(text.as_py()) + end
                    ids.write(encoded)
                    starts.append(total)
                    total += len(encoded) // width
                offsets.write(np.array(starts, "<u8").tobytes())
                documents.write(np.asarray(batch.column(0).fill_null(NO_ID), "<i8").tobytes())
                n_documents += len(starts)
            offsets.write(np.array([total], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()),
            "n_documents": pa.array([n_documents], pa.int64()), "n_ids": pa.array([total], pa.int64())})

    return write


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a set of token files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, with
    little-endian unsigned 32-bit ids whatever the width in the files. Files in a
    local or mounted folder are memory-mapped; those in other stores are read in ranges.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = (spark.read.parquet(f"{folder}/shards")
              .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))))
    # The prefix sum brought the few shard rows into one task; spread them out for reading.
    spread = shards.repartition(max(1, shards.count()))
    return (spread.select("name", "width", "base")
            .mapInArrow(_shard_reader(folder), "doc_id long, start long, n_tokens long, ids binary"))


def _shard_reader(folder: str) -> Callable:
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def opened(name: str) -> pa.NativeFile:
            if isinstance(store, fs.LocalFileSystem) and store.get_file_info(name).size:
                return pa.memory_map(name)
            return store.open_input_file(name)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            width, name = shard["width"], f"{path}/{shard['name']}"
            with opened(f"{name}.offsets") as file:
                offsets = np.frombuffer(file.read(), "<u8").astype(np.int64)
            with opened(f"{name}.documents") as file:
                documents = np.frombuffer(file.read(), "<i8")
            with opened(f"{name}.ids") as file:
                first = 0
                while first < len(documents):
                    last = int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES // 4, "right")) - 1
                    last = min(max(last, first + 1), len(documents))
                    start, end = int(offsets[first]), int(offsets[last])
                    ids = np.frombuffer(file.read_at((end - start) * width, start * width), f"<u{width}")
                    bounds = ((offsets[first:last + 1] - start) * 4).astype(np.int32)
                    packed = pa.BinaryArray.from_buffers(
                        pa.binary(), last - first, [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
                    doc_ids = documents[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NO_ID),
                         pa.array(offsets[first:last] + shard["base"]),
                         pa.array(np.diff(offsets[first:last + 1])), packed],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    return load


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' ids as token files, then report each document as read from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = shared_folder(spark)
    write_token_files(read(spark, tables, "documents"), path, folder, end_id=1)
    return (read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
