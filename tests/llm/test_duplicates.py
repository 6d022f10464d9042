"""Near duplicates, repeated passages and fingerprints against brute force."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from frostline.llm import near_duplicates
from frostline.llm.components import components
from frostline.llm.near_duplicates import covering_masks, fingerprint_links, near_duplicate_groups
from frostline.llm.repeated_passages import kept_text, repeated_passages
from frostline.llm.simhash import fingerprint, within_radius

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, fingerprint string, repeats string"


def made_up_texts(seed=3):
    """Invented word salad: copies, near copies, shared passages, blank and periodic texts."""
    rng = random.Random(seed)
    vocabulary = [f"W{k}" for k in range(60)]
    shared = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(3)]
    texts = [None, "", " \n ", "one", "One", "one two three", "tick " * 90, "tick tock " * 40]
    for k in range(60):
        words = rng.choices(vocabulary, k=rng.randint(5, 150))
        if k % 3 == 0:
            words[3:3] = rng.choice(shared).split()
        texts.append(" ".join(words))
        if k % 4 == 0:
            words[rng.randrange(len(words))] = "changed"
            texts += ["\t".join(words), " ".join(words)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k, text, "clash", None) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def brute_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_near_duplicate_groups_equal_brute_force(docs):
    prints = {row.doc_id: brute_fingerprint(row.text) for row in docs.collect()}
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {k: r.fingerprint % (1 << 64) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == brute_groups(prints, 4)


@pytest.mark.parametrize("large", [4096, 9, 2])
def test_crowded_buckets_lose_no_link(spark, large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", min(8, large))
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for _ in range(80)}
    prints |= {rng.getrandbits(64) for _ in range(20)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, large)
    roots = {r.node: r.root for r in components(links).collect()}
    expected = brute_groups(signed, 4)
    assert {p: roots.get(p, p) for p in signed} == expected


def test_some_mask_ignores_any_differing_bits():
    rng = random.Random(1)
    masks = covering_masks(4)
    assert len(masks) == 31
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not differing & mask for mask in masks)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(101, 100), (100, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def brute_repeats(rows, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        removed = set()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            removed |= set(range(k, k + window)) if key in seen else set()
            seen.add(key)
        out[doc_id] = (len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed))
    return out


def test_repeated_passages_equal_brute_force(docs):
    found = repeated_passages(docs.drop("repeats")).withColumn("kept", kept_text(F.col("text"), F.col("repeats")))
    expected = brute_repeats([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(n for _, n, _ in expected.values()) > 500
    for row in found.collect():
        n_words, n_removed, kept = expected[row.doc_id]
        assert (row.repeats.n_words, row.repeats.n_removed) == (n_words, n_removed)
        assert row.kept == (kept if n_removed else row.text)


def test_documents_without_id_are_compared_with_others_only(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.repeats.n_removed) for r in repeated_passages(docs).collect())
    assert found == [(0, 0), (5, 0), (5, 0), (7, 25)]


def test_fingerprints_follow_the_text(spark, docs):
    found = {r.doc_id: (r.high, r.low) for r in fingerprint(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(found) == len(texts)
    for a in texts:
        if not WORD.findall(texts[a] or ""):
            assert found[a] == (0, 0)
        for b in texts:
            if texts[a] == texts[b]:
                assert found[a] == found[b]


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(128)
    values = [centre ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 5))) for _ in range(60)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(k, signed(v >> 64), signed(v % (1 << 64))) for k, v in enumerate(values)],
                                  "doc_id long, high long, low long")
    found = {(r.query_id, r.doc_id, r.distance) for r in within_radius(table.where("doc_id < 9"), table, 3).collect()}
    assert found == {(a, b, d) for a in range(9) for b in range(60)
                     if a != b and (d := (values[a] ^ values[b]).bit_count()) <= 3}


def test_empty_tables(docs):
    none = docs.where("false").drop("repeats")
    assert near_duplicate_groups(none).count() == repeated_passages(none).count() == fingerprint(none).count() == 0
