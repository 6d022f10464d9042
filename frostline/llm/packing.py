"""Best-fit packing of tokenized documents into fixed-length training sequences.

The packer is a grouping genetic algorithm.  Documents are dealt at random into
blocks of bounded size, and several islands evolve packings of each block.  A
crossover injects whole well-filled sequences of one parent into the other,
removes the documents that are then there twice, and best-fits those that lost
their place.  Between epochs the best packing of every island also migrates to
the next island of its block.  At the end the emptiest sequences of all blocks
are emptied and their documents packed again together, until one block is left.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored
from frostline.llm.tokenizing import load_definition, piece_encoder

#: Documents that one island packs at a time.
BLOCK_ITEMS = 8000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
#: Emptiest sequences of each block whose documents are packed again with those of other blocks.
#: They are fewer if they hold more than half of the block's documents, so that every round settles the rest.
REOPENED = 64

Packing = list[list[int]]


def best_fit(lengths: Sequence[int], capacity: int, items: Iterable[int], bins: Packing) -> Packing:
    """Put each item, longest first, into the fullest bin that still has room for it."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            bins.append([item])
            insort(room, (capacity - lengths[item], len(bins) - 1))
        else:
            free, k = room.pop(at)
            bins[k].append(item)
            insort(room, (free - lengths[item], k))
    return bins


def crossover(lengths: Sequence[int], capacity: int, giver: Packing, taker: Packing,
              rng: np.random.Generator) -> Packing:
    """Inject a random share of the giver's fuller half of bins into the taker."""
    fill = np.array([sum(lengths[i] for i in b) for b in giver])
    fuller = np.argsort(-fill, kind="stable")[:(len(giver) + 1) // 2]
    injected = [giver[k] for k in fuller[rng.random(len(fuller)) < 0.7]]
    placed = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in taker:
        if placed.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in placed]
    # Free the emptiest kept bin too, so that a child can have fewer bins than its parents.
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda k: sum(lengths[i] for i in kept[k])))
    return best_fit(lengths, capacity, displaced, kept + injected)


def cost(lengths: Sequence[int], capacity: int, bins: Packing) -> tuple[int, float]:
    """Fewer bins are better; with as many, uneven filling is, as it leaves one bin nearly free."""
    return len(bins), -sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(lengths: Sequence[int], capacity: int, elites: Iterable[Packing], seed: int) -> Packing:
    """The best packing found from the elites (or from scratch) within ``GENERATIONS``."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    # Each packing with its cost, which takes long to work out.
    scored = lambda bins: (cost(lengths, capacity, bins), bins)
    population = [scored(p) for p in [*elites] or [best_fit(lengths, capacity, range(len(lengths)), [])]]
    for _ in range(GENERATIONS):
        if min(len(bins) for _, bins in population) <= least:
            break
        if len(population) < POPULATION:
            # Newcomers: a random half of the items is placed first, so that other bins form.
            half = np.flatnonzero(rng.random(len(lengths)) < 0.5).tolist()
            rest = sorted(set(range(len(lengths))).difference(half))
            population.append(scored(best_fit(lengths, capacity, rest, best_fit(lengths, capacity, half, []))))
            continue
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(scored(crossover(lengths, capacity, population[a][1], population[b][1], rng)))
        population.remove(max(population, key=itemgetter(0)))
    return min(population, key=itemgetter(0))[1]


def _bins(labels: np.ndarray) -> Packing:
    order = np.argsort(labels, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)]


def _island(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item", ignore_index=True)
        elites = [_bins(items[c].to_numpy()) for c in ("own", "guest") if items[c].notna().all()]
        seed = int(items["block"][0]) * ISLANDS + int(items["island"][0])
        packing = evolve(items["length"].tolist(), capacity, elites, seed)
        labels = np.empty(len(items), np.int64)
        for k, members in enumerate(packing):
            labels[members] = k
        return items[["block", "island", "item", "length"]].assign(own=labels)

    return run


def _pack_blocks(items: DataFrame, capacity: int, blocks: int, level: int) -> DataFrame:
    """Pack the items of each block apart: block, item, length, bin."""
    island_columns = "block long, island int, item long, length long, own long"
    state = (items.select(F.pmod(F.xxhash64("item", F.lit(level)), F.lit(blocks)).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "item", "length")
             .withColumn("own", F.lit(None).cast("long")).withColumn("guest", F.lit(None).cast("long")))
    for epoch in range(EPOCHS):
        evolved = stored(state.groupBy("block", "island").applyInPandas(_island(capacity), island_columns))
        if epoch < EPOCHS - 1:
            migrants = evolved.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), "item",
                                      F.col("own").alias("guest"))
            state = evolved.join(migrants, ["block", "island", "item"])
    fill = evolved.groupBy("block", "island", "own").agg(F.sum("length").alias("fill"))
    best = (fill.groupBy("block", "island")
            .agg(F.struct(F.count("own"), -F.sum(F.col("fill") * F.col("fill")), "island").alias("cost"))
            .groupBy("block").agg(F.min("cost")["island"].alias("island")))
    return evolved.join(best, ["block", "island"]).select("block", "item", "length", F.col("own").alias("bin"))


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Assign every item to a sequence of at most ``capacity`` tokens, using few sequences.

    ``items`` has item (a unique long) and length (1 .. capacity). Returns item,
    sequence_id (unique numbers, not dense) and offset, the item's place in its
    sequence without gaps. An empty table gives an empty result.
    """
    full = items.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), "length")
    done = [full]
    left = items.where(F.col("length") < capacity).select("item", "length")
    n = left.count()
    level = 0
    while n:
        # Even items of one token fill two sequences of a block.
        blocks = -(-n // max(BLOCK_ITEMS, 2 * capacity))
        packed = stored(_pack_blocks(left, capacity, blocks, level))
        number = F.lit(level << 58) + F.col("block") * (1 << 20) + F.col("bin")
        if blocks > 1:
            fill = packed.groupBy("block", "bin").agg(F.sum("length").alias("fill"), F.count("item").alias("items"))
            emptiest = Window.partitionBy("block").orderBy("fill", "bin")
            reopened = (fill.withColumn("rank", F.row_number().over(emptiest))
                        .withColumn("so_far", F.sum("items").over(emptiest))
                        .withColumn("all", F.sum("items").over(Window.partitionBy("block")))
                        .where((F.col("rank") <= REOPENED) & (2 * F.col("so_far") <= F.col("all")))
                        .select("block", "bin"))
            done.append(packed.join(reopened, ["block", "bin"], "left_anti")
                        .select("item", number.alias("sequence_id"), "length"))
            left = stored(packed.join(reopened, ["block", "bin"]).select("item", "length"))
            n = left.count()
        else:
            done.append(packed.select("item", number.alias("sequence_id"), "length"))
            n = 0
        level += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return result.select("item", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def token_pieces_function(tokenizer_path: str, end_id: int, capacity: int) -> Callable:
    """A column function cutting each text's ids into pieces of at most ``capacity``.

    Only texts with more ids are cut, into full pieces after a first one that takes the remainder.
    """
    definition = load_definition(tokenizer_path)
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(definition, 4)
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                   ("ids_crc32", pa.int64())]))
        out = []
        for text in texts:
            ids = encoder.encode(text.as_py()) + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            out.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                        for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return pa.array(out, kind)

    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenize documents, cut the long ones and pack all pieces into sequences.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. A null text is empty and still has its end id; repeated
    rows and null ids are packed like any other row.
    """
    pieces = stored(
        docs.select("doc_id", F.explode(token_pieces_function(tokenizer_path, end_id, capacity)("text")).alias("p"))
        .select("doc_id", "p.*").withColumn("item", F.monotonically_increasing_id()))
    return pieces.join(pack(pieces, capacity), "item").drop("item")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, tables, "documents"), path)
