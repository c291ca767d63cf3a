"""Byte-level BPE: texts to token ids and back, exactly.

The tokenizer works on characters, so each of the 256 bytes gets a printable character of its
own; the vocabulary, a file of byte strings and their ranks, is spelled in these characters.
Texts are cut by ``SPLIT`` first, and each match is merged by itself, lowest rank first.

A token can end inside a character.  ``decoded`` therefore returns bytes, which are those of
the text for its whole list of ids; for a part of the list, ``make_valid_utf8`` of the bytes
shows what is left of a cut character as U+FFFD.  ``character_spans`` gives a cut character to
every token that holds a part of it.

A NULL text is encoded as an empty one, without tokens.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from branchwise.llm.stretches import Remembered, no_collector, stretches

# How texts are cut before merging: contractions, words, numbers, marks and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARKS = ".,;:!?"
# A byte that no text holds.
BETWEEN = b"\xff"
# Bytes that stand for themselves when a token is spelled.
PRINTABLE = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
# A printable character for every byte: itself, or the next one from U+0100 on.
_others = iter(range(256, 512))
CHARACTERS = "".join(chr(b if b in PRINTABLE else next(_others)) for b in range(256))


def shown(token: bytes) -> str:
    """A byte string spelled in printable characters."""
    return token.decode("latin-1").translate(CHARACTERS)


def from_ranks(ranks_file: str):
    """A tokenizer from lines of base64 byte strings and their ranks, which are their ids."""
    from tokenizers import Tokenizer, models

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    spelled = {token: shown(token) for token in ranks}
    # Any two neighbours merge if together they are a token, whatever two parts it was first made of.
    merges = [(spelled[token[:i]], spelled[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    return Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))


class ByteTokenizer:
    """A vocabulary file opened for encoding and decoding: ranks, or a tokenizer's own JSON."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(file) if file.endswith(".json") else from_ranks(file)
        self._merged = tokenizer.model.tokenize
        joined = Tokenizer(tokenizer.model)
        joined.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(shown(BETWEEN))
        self._merged_joined = joined.encode_batch_fast
        self._split = regex.compile(SPLIT).findall
        self._matches = Remembered(self._match_ids)
        self.after_space = Remembered(self._stretch_ids)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        byte_of = {c: b for b, c in enumerate(CHARACTERS)}
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
        self.lengths = np.array(list(map(len, self.tokens)))

    def _match_ids(self, matches: list[str]) -> list[bytes]:
        return [array("I", [t.id for t in self._merged(shown(m.encode()))]).tobytes() for m in matches]

    def _cut(self, text: str) -> list[str]:
        """The matches of ``SPLIT``; a word with marks behind it needs no search."""
        word = text.rstrip(MARKS)
        if word[1:].isalpha() and word[0] == " ":
            return [word, text[len(word):]] if len(word) < len(text) else [word]
        return self._split(text)

    def _stretch_ids(self, some: list[str]) -> list[bytes]:
        cut = [self._cut(" " + s) for s in some]
        ids = iter(self._matches([m for matches in cut for m in matches]))
        return [b"".join(islice(ids, len(matches))) for matches in cut]

    def ids_after_space(self, text: str) -> list[int]:
        """The ids of a space and a text, all merged in one call and none remembered."""
        matches = BETWEEN.decode("utf-8", "surrogateescape").join(self._split(" " + text))
        return self._merged_joined([shown(matches.encode("utf-8", "surrogateescape"))], add_special_tokens=False)[0].ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        out = []
        for some in stretches(text):
            if not out:
                out = self._matches(self._split(some.pop(0)))
            out += self.after_space(some)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def spans(self, text: bytes, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character and the one after the last of every token."""
        ends = np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])
        begun = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
        starts = np.append(0, ends[:-1])[:len(ends)]
        return begun[np.minimum(starts + 1, len(text))] - 1, begun[ends]


@lru_cache(maxsize=2)
def opened(file: str) -> ByteTokenizer:
    """The tokenizer of a file, opened once in each Python process."""
    return ByteTokenizer(file)


def token_ids(text: Column, ranks_file: str) -> Column:
    """Ids of a text, as little-endian 32-bit numbers."""

    @F.arrow_udf(BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        encode = opened(ranks_file).encode
        with no_collector():
            return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    return ids(text)


def decoded(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for."""

    @F.arrow_udf(BinaryType())
    def text(lists: pa.Array) -> pa.Array:
        decode = opened(ranks_file).decode
        return pa.array([decode(x.as_py() or b"") for x in lists], pa.binary())

    return text(ids)


def character_spans(text: Column, ids: Column, ranks_file: str) -> Column:
    """For every id of a text, its first character and the one after its last, counted from 0."""

    @F.arrow_udf(ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])))
    def spans(texts: pa.Array, lists: pa.Array) -> pa.Array:
        find, out = opened(ranks_file).spans, []
        for t, x in zip(texts, lists):
            starts, ends = find((t.as_py() or "").encode(), x.as_py() or b"")
            out.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return spans(text, ids)
