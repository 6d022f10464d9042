"""Token counts, token files and packing against the tokenizer library itself."""

import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from frostline.llm.packing import BLOCK_ITEMS, best_fit, cost, crossover, evolve, pack, pack_documents
from frostline.llm.tables import shared_folder
from frostline.llm.token_counts import UNSETTLED, TokenCounter, count_tokens
from frostline.llm.token_files import read_token_files, write_token_files
from frostline.llm.tokenizing import PieceEncoder, load_definition

SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2003\u2028\u202f\u3000\x1c\x1f"
#: Made-up texts with the cases that tokenizers treat specially.
TEXTS = [None, "", " ", "The cat's  mat,\n\n and it'll 42x\t\tend  ", "stop<|endoftext|> <|endoftext|>go",
         "Été naïve Straße İzmir é", "你好，世界 \U0001f600!!", "a" * 3000,
         "".join(f"x{a}{b}y" for a in SPACES for b in SPACES), "word " * 5000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(spark, docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=100).collect()
    expected = []
    for row in docs.collect():
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 100))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_settled_characters_are_split_as_by_the_library():
    counter = TokenCounter(load_definition(tokenizer_file("byte_bpe_50k.json")))
    for char in map(chr, range(0x2060)):
        if not UNSETTLED.search(char):
            text = f"a{char}1 {char}{char} b"
            assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), hex(ord(char))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, name):
    library = Tokenizer.from_file(tokenizer_file(name))
    folder = shared_folder(spark)
    write_token_files(docs, tokenizer_file(name), folder, end_id=1)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert [r.doc_id for r in found] == sorted([*texts, 3], key=lambda k: -1 if k is None else k)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_is_encoded_once_whatever_punctuation_follows(name):
    encoder, library = PieceEncoder(load_definition(tokenizer_file(name)), 4), Tokenizer.from_file(tokenizer_file(name))
    # Made-up word, so that the encoder can't know it yet.
    marks = ["", ".", ",", "!?", ";", "'s", "***", "\u0301", "<|endoftext|>", "\n", "\n\n", "2"]
    text = "".join(f" zorvex{mark} \nzorvex{mark}Zorvex" for mark in marks)
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    encoder.known.clear()
    encoder.encode(" zorvex. zorvex, zorvex; zorvex!? zorvex")
    assert [piece for piece in encoder.known if "zorvex" in piece] == [" zorvex"]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = tokenizer_file("byte_bpe_50k.json")
    folder = shared_folder(spark)
    write_token_files(none, path, folder, end_id=1)
    assert read_token_files(spark, folder).count() == 0
    assert count_tokens(none, path).count() == 0
    assert pack_documents(none, path).count() == 0


def test_packing_keeps_every_token_and_fits(spark, docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=64).collect()
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    for doc_id, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id})
        assert sum(p[2] for p in pieces) == len(ids)
        assert all(length == 64 for _, _, length, _ in pieces[1:])
        for _, start, length, crc in pieces:
            assert crc == zlib.crc32(struct.pack(f"<{length}I", *ids[start:start + length]))
    for sequence in {r.sequence_id for r in rows}:
        members = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [m[0] for m in members] == [sum(m[1] for m in members[:k]) for k in range(len(members))]
        assert sum(m[1] for m in members) <= 64


def test_packing_many_short_items_ends(spark):
    n = 2 * BLOCK_ITEMS + 4000
    rows = pack(spark.range(n).selectExpr("id item", "1L length"), 2048).collect()
    assert sorted(r.item for r in rows) == list(range(n))
    assert len({(r.sequence_id, r.offset) for r in rows}) == n and max(r.offset for r in rows) < 2048
    assert len({r.sequence_id for r in rows}) <= n // 2048 + 2


def test_evolution_beats_its_start():
    import numpy as np

    # Best fit, longest first, needs a bin more than the best packing here.
    lengths = [6, 5, 5, 4, 4, 4, 3, 3, 3, 3] * 3
    start = best_fit(lengths, 10, sorted(range(len(lengths)), key=lambda i: i % 7), [])
    child = crossover(lengths, 10, start, best_fit(lengths, 10, range(len(lengths)), []), np.random.default_rng(1))
    assert sorted(i for b in child for i in b) == list(range(len(lengths)))
    best = evolve(lengths, 10, [start], seed=1)
    assert sorted(i for b in best for i in b) == list(range(len(lengths)))
    assert cost(lengths, 10, best) <= cost(lengths, 10, start)


def test_evolution_works_out_the_cost_of_each_packing_once(monkeypatch):
    from frostline.llm import packing

    seen = []
    monkeypatch.setattr(packing, "cost", lambda lengths, capacity, bins: seen.append(bins) or cost(lengths, capacity, bins))
    # No two fit together, so the bound on the number of bins is never reached.
    lengths = [6 + k % 3 for k in range(40)]
    assert len(evolve(lengths, 10, [], seed=1)) == 40
    assert len(seen) == len({id(bins) for bins in seen}) == 1 + packing.GENERATIONS
