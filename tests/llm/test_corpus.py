"""Vector search, mixing, language and language-model operators, and the whole pipeline."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm import language
from frostline.llm.language import UNKNOWN, document_records, identify, learn_letters, page_records
from frostline.llm.language_model import BACKOFF, score_documents
from frostline.llm.mixing import mix_sources, sized, source_targets
from frostline.llm.tables import stored
from frostline.llm.vector_search import integer_vectors, top_k


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(0, 0.2, 8).tolist()) for k in range(300)]
    rows += [(300 + k, rows[k][1]) for k in range(40)]  # equal vectors, so scores tie
    rows += [(400, None), (401, []), (402, [math.nan] * 8), (403, [None] + [0.1] * 7), (404, [math.inf] * 8),
             (500, [0.5, 0.5]), (510, [0.5, -0.5])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = sorted(map(tuple, top_k(vectors, F.col("vec_id") % 10 == 0, 5).collect()))
    exact = {r.vec_id: r.v for r in vectors.collect()}
    assert set(exact) == {*range(340), 500, 510}
    expected = []
    for query in (k for k in exact if k % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[query], v)), k) for k, v in exact.items()
                        if k != query and len(v) == len(exact[query]))
        expected += [(query, n + 1, k, -s) for n, (s, k) in enumerate(scores[:5])]
    assert found == sorted(expected)


def test_mix_meets_targets(spark):
    # Invented documents: one source holds most words, one is tiny, one has no name and one no words.
    rows = [(k, "w " * (k % 50), "big" if k % 3 else "small") for k in range(600)]
    rows += [(1000, "a b c", None), (1001, None, "blank"), (1002, "x " * 40, "tiny"), (1002, "x " * 40, "tiny")]
    documents = sized(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = source_targets(documents)
    wanted = {r.source: r for r in targets.collect()}
    assert [s for s in sorted(wanted, key=lambda s: wanted[s].number)] == ["big", "blank", "small", "tiny", None]
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in wanted.values())
    assert sum(r.target for r in wanted.values()) == pytest.approx(sum(r.source_size for r in wanted.values()))
    spans = mix_sources(documents, targets).collect()
    assert sorted(map(tuple, spans)) == sorted(map(tuple, mix_sources(documents, targets).collect()))
    source = {r.item: r for r in documents.collect()}
    taken, by_item = Counter(), Counter()
    for span in spans:
        taken[source[span.item].source] += span.n_words
        by_item[span.item] += span.n_words
        assert 0 <= span.first_word < span.first_word + span.n_words <= source[span.item].size
    assert all(taken[s] == math.floor(r.target + 1e-9) for s, r in wanted.items())
    assert all(n <= 3 * source[item].size for item, n in by_item.items())


# The second corpus is made up: words that occur twice or once among 250,000 others.
@pytest.mark.parametrize("texts", [
    ["a b c", "a b d", "b c", "a b c", None, "", "a"],
    ["rare pair here", "a rare pair here", "once", *["w " * 1000] * 250],
    ["x y z x y z x y", "x y q", "y z", "p p p p", "p p p"],
])
def test_stupid_backoff_scores(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_documents(docs).collect()}
    def counted(text):
        words = (text or "").split()
        return Counter(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))

    each = [counted(t) for t in texts]
    counts = sum(each, Counter())
    total = sum(n for key, n in counts.items() if len(key) == 1)

    def score(words, own):
        if len(words) == 1:
            return counts[words] / total
        if counts[words] > own[words]:
            return (counts[words] - own[words]) / (counts[words[:-1]] - own[words[:-1]])
        return BACKOFF * score(words[1:], own)

    for doc_id, text in enumerate(texts):
        words = tuple((text or "").split())
        # At the start of a text there is no context, which costs as much as one never seen.
        expected = sum(math.log(score(words[max(0, i - 2):i + 1], each[doc_id]) * BACKOFF ** max(0, 2 - i)) for i in range(len(words)))
        assert found[doc_id].n_words == len(words)
        assert found[doc_id].log_score == pytest.approx(expected)
        assert (found[doc_id].mean_log_score is None) == (not words)


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    letters = learn_letters(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1")
    unlabelled = held_out.withColumn("lang", F.lit(None).cast("string"))
    found = identify(document_records(unlabelled), letters).join(held_out, F.col("id") == F.col("doc_id"))
    right, total = found.agg(F.count(F.when(F.col("language") == F.col("lang"), 1)), F.count("id")).first()
    assert total == held_out.count() and right / total > 0.97


def test_language_evidence_and_blank_texts(spark, data_root):
    letters = learn_letters(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    # Made-up pages: the text is too short to tell, but the markup isn't.
    page = '<html lang="{}"><script>the and</script><p>{}</p></html>'
    rows = [(k, f"http://h{k % 4}.example.{'fr' if k % 2 else 'com'}/x", page.format(*(("fr", "de la pour dans les") if k % 2 else ("en", "the and of that with"))))
            for k in range(40)] + [(90, None, None), (91, "not an address", ""), (92, "http://h1.example.fr", page.format("fr", "on"))]
    found = {r.id: r.language for r in identify(page_records(spark.createDataFrame(rows, "page_id long, url string, html string")), letters).collect()}
    assert len(found) == 43 and found[90] == found[91] == UNKNOWN and found[92] == "fr"
    assert all(found[k] == ("fr" if k % 2 else "en") for k in range(40))


def test_pipeline_on_odd_rows(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, f"{data_root}/odd"))
        assert docs.columns == columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/odd")
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


def test_empty_corpus(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/odd").count() == 0
    assert score_documents(docs).count() == 0


def test_unlabelled_corpus_needs_labelled_texts(spark, data_root):
    import corpus_pipeline

    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    docs = labelled.where("doc_id % 20 = 1").withColumn("lang", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="de, en, es, fr"):
        corpus_pipeline.keep_known_languages(spark, docs, data_root)
    kept = corpus_pipeline.keep_known_languages(spark, docs, data_root, labelled)
    assert kept.count() > 0.9 * docs.count() > 0


def test_letters_are_learned_from_the_smallest_hashed_ids(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 5)
    docs = spark.range(300).selectExpr("id doc_id", "'en' lang", "repeat(md5(string(id)), 3) text")
    chosen = docs.orderBy(F.xxhash64("doc_id")).limit(5)
    assert (learn_letters(docs) == learn_letters(chosen)).all()
