"""Language identification by fusing several kinds of evidence with Bayes' rule.

The text gives a likelihood for each language from its letter sequences.  What the
markup declares and the suffix of the address are witnesses whose reliability is
estimated from all records.  The host gives a prior, smoothed by its domain and
that by all records together; these priors come from grouped aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored
from frostline.llm.words import text_slices

LANGUAGES = ("de", "en", "es", "fr")
#: Stands for text in no known language. Its letter sequences are all equally likely.
UNKNOWN = "und"
#: Labelled texts per language that the letter statistics are learned from, at most.
TRAINING_TEXTS = 1000
#: So many times more are sorted to find them, chosen by a bound on the hashed id.
CANDIDATES = 4
#: Letter sequences of three bytes are counted in so many buckets.
BUCKETS = 1 << 16
#: A text counts as at most this many independent letter sequences.
EVIDENCE = 60
#: Records that a domain's languages count for in a host's prior, and all records' in a domain's.
SMOOTHING = 5.0

LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of every three consecutive bytes, A-Z taken as lower case."""
    x = LOWER[data]
    mixed = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def _count_letters(languages: Sequence[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, language in enumerate(languages):
                texts = batch.column(1).filter(pa.array([x == language for x in batch.column(0).to_pylist()], pa.bool_()))
                counts = np.zeros(BUCKETS, np.int64)
                for _, data, bounds in text_slices(texts):
                    if len(data) > 2:
                        # Without the sequences that reach from one text into the next.
                        ends = bounds[1:-1]
                        inside = np.ones(len(data), bool)
                        inside[ends[ends >= 1] - 1] = inside[ends[ends >= 2] - 2] = False
                        counts += np.bincount(_buckets(data)[inside[:-2]], minlength=BUCKETS)
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), k)), pa.array(found), pa.array(counts[found])],
                    ["language", "bucket", "n"])

    return run


def learn_letters(labelled: DataFrame, languages: Sequence[str] = LANGUAGES) -> np.ndarray:
    """Log-probability of every bucket in the unknown language and each of ``languages``.

    ``labelled`` has doc_id, lang and text. TRAINING_TEXTS of each language are
    taken, those whose hashed ids are smallest, so the choice is the same each time.
    """
    known = labelled.where(F.col("lang").isin(*languages) & F.col("text").isNotNull())
    order = F.xxhash64("doc_id")
    # Hashes are spread evenly, so a share of their range holds about that share of a language's texts.
    candidate = F.lit(False)
    for language, n in known.groupBy("lang").agg(F.count("lang")).collect():
        bound = min((1 << 64) * CANDIDATES * TRAINING_TEXTS // n, (1 << 64) - 1) - (1 << 63)
        candidate |= (F.col("lang") == language) & (order <= bound)
    chosen = Window.partitionBy("lang").orderBy("order", "text_hash")
    sample = (known.where(candidate)
              .select("lang", order.alias("order"), F.xxhash64("text").alias("text_hash"), "doc_id")
              .withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= TRAINING_TEXTS)
              .select("doc_id", "text_hash").distinct())
    texts = (labelled.withColumn("text_hash", F.xxhash64("text")).join(F.broadcast(sample), ["doc_id", "text_hash"])
             .select("lang", "text"))
    counts = np.zeros((len(languages) + 1, BUCKETS))
    table = (texts.mapInArrow(_count_letters(languages), "language long, bucket long, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[table["language"].to_numpy(np.int64) + 1, table["bucket"].to_numpy(np.int64)] = table["n"]
    counts += 0.5
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _text_likelihoods(letters: np.ndarray) -> Callable:
    """Log-likelihood of a text in each language, over EVIDENCE letter sequences at most."""
    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        parts = [np.empty((0, len(letters)))]
        for _, data, bounds in text_slices(texts):
            n = np.maximum(np.diff(bounds) - 2, 0)
            sums = np.zeros((len(n), len(letters)))
            if n.any():
                bucket = _buckets(data)
                # reduceat sums from one start to the next, so sequences across two texts get a start of their own.
                full = n > 0
                edges = np.stack([bounds[:-1][full], (bounds[:-1] + n)[full]], axis=1).ravel()
                edges = edges[:-1] if edges[-1] >= len(bucket) else edges
                for k, table in enumerate(letters):
                    sums[full, k] = np.add.reduceat(table[bucket], edges, dtype=np.float64)[::2]
            parts.append(sums * (np.minimum(n, EVIDENCE) / np.maximum(n, 1))[:, None])
        values = np.concatenate(parts)
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(letters)).cast(pa.list_(pa.float64()))

    return likelihoods


def _with_posterior(df: DataFrame, scores: Column, name: str) -> DataFrame:
    """Add an array of probabilities from an array of log scores, each of which is computed once."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    return (df.withColumn("_scores", scores).withColumn("_most", F.array_max("_scores"))
            .withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.col("_most"))))
            .withColumn("_total", total(F.col("_odds")))
            .withColumn(name, F.transform("_odds", lambda x: x / F.col("_total")))
            .drop("_scores", "_most", "_odds", "_total"))


def _totals(records: DataFrame, key: str, n: int, name: str) -> DataFrame:
    """Sum of the text posteriors of all records with the same key."""
    return (records.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.array(*[F.sum(F.col("text_only")[k]) for k in range(n)]).alias(name)))


def identify(records: DataFrame, letters: np.ndarray, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """The most probable language of every record: id, language, probability.

    ``records`` has id, text, declared, suffix, host and domain; any of them may be
    null and then gives no evidence. A text without letters of a known language
    gets UNKNOWN, as does an empty one. Repeated rows are kept. A language without
    letter statistics could not be told from UNKNOWN, so it is an error if there is any text.
    """
    names, n = [UNKNOWN, *languages], len(languages) + 1
    length = F.length(F.trim(F.coalesce("text", F.lit(""))))
    scored = records.select("id", "declared", "suffix", "host", "domain", length.alias("length"),
                            _text_likelihoods(letters)("text").alias("text"))
    scored = stored(_with_posterior(scored, F.col("text"), "text_only"))
    *everything, longest = scored.agg(*[F.coalesce(F.sum(F.col("text_only")[k]), F.lit(0.0)) for k in range(n)],
                                      F.max("length")).first()
    unlearned = [language for language, table in zip(languages, letters[1:]) if np.ptp(table) == 0]
    if longest and unlearned:
        raise ValueError(f"no labelled text to learn these languages from: {', '.join(unlearned)}")
    overall = [(x + 1.0) / (sum(everything) + n) for x in everything]
    joined = scored
    for key in ("declared", "suffix", "host", "domain"):
        joined = joined.join(_totals(scored, key, n, f"by_{key}"), key, "left")

    def prior(k: int) -> Column:
        # Without the record itself, whose text is counted already.
        def smoothed(key: str, wider: Column) -> Column:
            total = F.col(f"by_{key}")
            size = sum(total[j] for j in range(n)) - 1
            return F.coalesce((F.greatest(total[k] - F.col("text_only")[k], F.lit(0.0)) + SMOOTHING * wider)
                              / (size + SMOOTHING), wider)

        return smoothed("host", smoothed("domain", F.lit(overall[k])))

    def witness(key: str, k: int) -> Column:
        # How often records in language k carry this value.
        seen = F.greatest(F.col(f"by_{key}")[k] - F.col("text_only")[k], F.lit(0.0))
        return F.coalesce(F.log((seen + 0.5) / (everything[k] + 1.0)), F.lit(0.0))

    scores = [F.col("text")[k] + F.log(prior(k)) + witness("declared", k) + witness("suffix", k) for k in range(n)]
    final = _with_posterior(joined, F.array(*scores), "p")
    best = F.array_position("p", F.array_max("p"))
    empty = F.col("length") == 0
    return final.select("id", F.when(empty, F.lit(UNKNOWN)).otherwise(
        F.element_at(F.array(*map(F.lit, names)), best.cast("int"))).alias("language"),
        F.when(empty, F.lit(1.0)).otherwise(F.array_max("p")).alias("probability"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: their source is the host, their stated language the declared one."""
    nothing = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), nothing.alias("suffix"),
                       F.col("source").alias("host"), nothing.alias("domain"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records: visible text, the markup's language, and the parts of the address."""
    markup = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    given = lambda x: F.when(x != "", x)
    return pages.select(F.col("page_id").alias("id"), markup.alias("text"), F.lower(given(declared)).alias("declared"),
                        given(F.element_at(F.split(host, r"\."), -1)).alias("suffix"), given(host).alias("host"),
                        given(F.substring_index(host, ".", -2)).alias("domain"))


def document_languages(spark: SparkSession, tables: str, labelled: DataFrame | None = None) -> DataFrame:
    """Language of every document, and whether it is one that the corpus keeps.

    Letter statistics come from ``labelled``, or else from the documents' own labels.
    """
    docs = read(spark, tables, "documents")
    found = identify(document_records(docs), learn_letters(docs if labelled is None else labelled))
    return found.select(F.col("id").alias("doc_id"), "language", "probability",
                        (F.col("language") != UNKNOWN).alias("accepted"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every web page, from its visible text, markup, address and host."""
    letters = learn_letters(read(spark, tables, "documents"))
    found = identify(page_records(read(spark, tables, "pages")), letters)
    return found.select(F.col("id").alias("page_id"), "language", "probability")
