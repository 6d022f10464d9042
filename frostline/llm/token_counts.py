"""Token counts of whole texts by the whole-token shortcut.

Most pre-tokens of a text are themselves vocabulary entries that encode to one
token.  Which entries do is proved once with the tokenizer itself; matching
pre-tokens count as one without running any merges, and only the rest are merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import read
from frostline.llm.tokenizing import Remembered, load_definition, load_tokenizer

#: How byte-level tokenizers with their standard split cut a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode versions differ in how they class newer characters. Outside these long-settled
#: blocks, the tokenizer's own splitter cuts the text.
UNSETTLED = regex.compile(r"[^\x00-\u024f\u2010-\u2027\u2030-\u205e]")


class TokenCounter:
    """Counts a text's tokens as the tokenizer library would give them."""

    def __init__(self, definition: str) -> None:
        kind = json.loads(definition).get("pre_tokenizer") or {}
        if kind.get("type") != "ByteLevel" or not kind.get("use_regex") or kind.get("add_prefix_space"):
            raise ValueError("needs a byte-level tokenizer with the standard split and no prefix space")
        self.tokenizer = load_tokenizer(definition)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len)
        self.special = regex.compile("|".join(map(regex.escape, reversed(special)))) if special else None
        self.whole = self.whole_tokens()
        self.merged = Remembered(self._merge)

    def whole_tokens(self) -> frozenset[str]:
        """Vocabulary strings that the tokenizer encodes, alone, as exactly their own token."""
        ids = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        strings = self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        encoded = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return frozenset(s for i, s, e in zip(ids, strings, encoded, strict=True) if e.ids == [i])

    def pre_tokens(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PRE_TOKEN.findall(text)

    def count(self, text: str | None) -> int:
        """Number of tokens; 0 for a null or empty text. A special string in the text is one token."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        total = len(parts) - 1
        for part in parts:
            pieces = self.pre_tokens(part)
            rest = [piece for piece in pieces if piece not in self.whole]
            total += len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest))
        return total

    def _merge(self, piece: str) -> int:
        """Tokens of a pre-token that is no single token, by running the merges."""
        return len(self.tokenizer.encode(piece, add_special_tokens=False))


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """The counter that a worker process shares among its tasks."""
    return TokenCounter(definition)


def token_count_function(tokenizer_path: str) -> Callable:
    """A column function giving each text's number of tokens."""
    definition = load_definition(tokenizer_path)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = token_counter(definition)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return n_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Returns one row per input row: doc_id, n_bytes, n_tokens, over_limit. A null
    text counts as empty; repeated rows and null ids are kept as they are.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count_function(tokenizer_path)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, flagging those that exceed a 1,024-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read(spark, tables, "documents"), path)
