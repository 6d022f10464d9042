"""Encoding whole texts with a public tokenizer, one distinct piece at a time.

The tokenizers used here never merge across the start of white space, nor from a
letter to a punctuation mark, so a text can be cut there, and its ids are those of
its pieces put together.  Pieces repeat a lot, words without their punctuation most
of all; each worker encodes a piece once and remembers the result.
"""

from __future__ import annotations

import codecs
import os
import re
import string
import sys
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import product
from typing import TypeVar

from tokenizers import Tokenizer

Value = TypeVar("Value")

#: Characters with Unicode's White_Space property.
SPACES = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
#: Pieces in each of the two generations that a worker remembers; bounds its memory to about 100 MB.
REMEMBERED = 250_000
PROBE = ("Two  words,\n\tthen \u2003\u3000 \xe9t\xe9's 42nd\r\n\r\n \xa0 end-- x\u2028y\nThey're (so-called) "
         "a.b.,\n\nOne_two: l'\xe9t\xe9!?\" e\u0301. $x=y;*  ")

#: A plain word, with the space before it.
PLAIN = re.compile(f" ?[{LETTERS}]+")
PLAIN_PROBES = (" \xc9t\xe9s", "The", " rereading", " Stra\xdfe", "Ko\u010di")
#: The character that byte-level tokenizers write for each byte: those that don't print are the ones from 256 on, in order.
UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SIGNS = "".join(chr(256 + UNPRINTABLE.index(b) if b in UNPRINTABLE else b) for b in range(256))


def load_definition(path: str) -> str:
    """Read a tokenizer file on the driver; tasks get its content, not its path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation or padding, on the calling thread only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_pattern(tokenizer: Tokenizer) -> re.Pattern[str]:
    """Matches a text's pieces: a word or a run of other characters, each with the white space before it.

    Words end at punctuation, except at marks that the tokenizer's special strings
    hold, as those must stay whole. A single line break before a word stands alone.
    """
    special = {c for token in tokenizer.get_added_tokens_decoder().values() for c in token.content}
    marks = re.escape("".join(c for c in string.punctuation if c not in special))
    return re.compile(f"\n(?=[{LETTERS}])|[{SPACES}]*+[{LETTERS}]++(?![^{marks}{SPACES}])"
                      f"|[{SPACES}]*+[^{SPACES}]++|[{SPACES}]++")


class Remembered(dict[str, Value]):
    """Results by piece, computed when first asked for.

    When full, all are set aside; those that are asked for again come back, and
    the next time the rest is forgotten. So frequent pieces stay.
    """

    def __init__(self, compute: Callable[[str], Value]) -> None:
        self.compute = compute
        self.aside: dict[str, Value] = {}

    def __missing__(self, piece: str) -> Value:
        value = self.aside.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(self) >= REMEMBERED:
            self.aside = dict(self)
            self.clear()
        self[piece] = value
        return value


class PieceEncoder:
    """Encode texts to packed little-endian ids of ``width`` bytes (2 or 4) each."""

    def __init__(self, definition: str, width: int) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.code = {2: "H", 4: "I"}[width]
        self.pieces = piece_pattern(self.tokenizer)
        self.known = Remembered(self._encode_piece)
        # How plain words reach the merges: with their space or not, in lower case or not.
        self.style: tuple[bool, bool] | None = None
        for style in product((True, False), repeat=2):
            if all(self._merge(p, *style) == self._library(p) for p in PLAIN_PROBES):
                self.style = style
        if self.encode(PROBE) != self._pack(self._library(PROBE)):
            raise ValueError("this tokenizer merges across white space or punctuation, so texts can't be cut there")

    def _pack(self, ids: Sequence[int]) -> bytes:
        packed = array(self.code, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _library(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _merge(self, word: str, spaced: bool, lower: bool) -> list[int]:
        """Ids of a plain word by the merges alone, without the library's costly splitting."""
        if not spaced:
            word = word.lstrip(" ")
        if lower:
            word = word.lower()
        signs, _ = codecs.charmap_decode(word.encode(), "strict", BYTE_SIGNS)
        return [token.id for token in self.model.tokenize(signs)]

    def _encode_piece(self, piece: str) -> bytes:
        plain = self.style and PLAIN.fullmatch(piece)
        return self._pack(self._merge(piece, *self.style) if plain else self._library(piece))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null one."""
        return b"".join(map(self.known.__getitem__, self.pieces.findall(text or "")))


@lru_cache(maxsize=2)
def piece_encoder(definition: str, width: int) -> PieceEncoder:
    """The encoder that a worker process shares among its tasks."""
    return PieceEncoder(definition, width)
