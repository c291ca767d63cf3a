"""Power-of-two packing: training sequences that never cross a document.

Each document becomes token ids, closed by an end id, and is cut into the powers of two
that add up to its length, the longest first and none longer than ``max_length``.  Every
piece is a sequence of its own, so nothing is padded, and sequence ids order the pieces by
length, so a training batch can take sequences of one length.

A NULL or empty text is only its end id.  Repeated documents are packed each time.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from branchwise.llm.stretches import no_collector

END_ID = 2
MAX_LENGTH = 4096
CACHED_WORDS = 250_000
ID_BYTES = 4


class WordIds:
    """Token ids of texts, remembering the ids of words seen lately.

    The tokenizer must treat white space as a boundary that leaves no tokens, so that a
    text's ids are those of its words in order.  Words of plain Latin letters, with or without
    marks behind them, go straight to the tokenizer's model, if a trial shows that this
    tokenizer only lowers them and splits the marks off.
    """

    MARKS = ".,;:!?"
    TRIAL = ["Plain", "words.", "ÉTÉ", "straße,", "Señor!?", "x...", "naïveté;"]

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._direct = all(self._plain(w) == self._full([w])[0] for w in self.TRIAL)

    def _full(self, words: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self._tokenizer.encode_batch(words, add_special_tokens=False)]

    def _plain(self, word: str) -> bytes | None:
        """Ids of a word of Latin letters and marks; None for any other."""
        letters = word.rstrip(self.MARKS)
        if not letters.isalpha() or max(letters) > "\u024f" or "\u0130" in letters:
            return None
        marks = word[len(letters):]
        if marks and marks not in self._marks:
            self._marks[marks] = self._full([marks])[0]
        lower = letters.lower()
        if not lower.isascii():
            lower = self._letters.pre_tokenize_str(lower)[0][0]
        ids = _packed([t.id for t in self._tokenizer.model.tokenize(lower)])
        return ids + self._marks[marks] if marks else ids

    def _learn(self, words: set[bytes]) -> None:
        rest = []
        for w in words:
            ids = self._older.get(w) or (self._plain(w.decode()) if self._direct else None)
            if ids is None:
                rest.append(w)
            else:
                self._known[w] = ids
        self._known.update(zip(rest, self._full([w.decode() for w in rest])))

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        words = text.split()
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        if new := {w for w in words if w not in self._known}:
            self._learn(new)
        return b"".join([self._known[w] for w in words])


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(ID_BYTES, "little") for i in ids])


_open: dict[str, WordIds] = {}


def token_ids(text: Column, tokenizer_file: str, end_id: int = END_ID) -> Column:
    """Ids of a text and the end id, as little-endian 32-bit numbers."""
    end = end_id.to_bytes(ID_BYTES, "little")

    @F.arrow_udf(BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        if tokenizer_file not in _open:
            _open[tokenizer_file] = WordIds(tokenizer_file)
        encode = _open[tokenizer_file].encode
        with no_collector():
            return pa.array([encode(t.as_buffer().to_pybytes() if t.is_valid else b"") + end
                             for t in texts.cast(pa.large_binary())], pa.binary())

    return ids(text)


def pack_documents(docs: DataFrame, tokenizer_file: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``max_length`` is a power of two.
    """
    top = max_length.bit_length() - 1
    if max_length != 1 << top:
        raise ValueError("max_length must be a power of two")
    n = F.expr(f"octet_length(ids) div {ID_BYTES}")
    whole = F.expr(f"transform(sequence(0, doc_tokens div {max_length}), i -> struct(i * {max_length} as start, {top} as power))")
    rest = F.expr(f"transform(sequence({top}, 0, -1), p -> struct(shiftleft(shiftright(doc_tokens, p + 1), p + 1) as start, p as power))")
    pieces = F.concat(F.slice(whole, 1, F.expr(f"int(doc_tokens div {max_length})")),
                      F.filter(rest, lambda x: (x.power < top) & (F.expr("doc_tokens").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), x.power)) != 0)))
    cut = (docs.select("doc_id", token_ids(F.col("text"), tokenizer_file).alias("ids"))
           .select("doc_id", "ids", n.cast("bigint").alias("doc_tokens"))
           .select("doc_id", "ids", "doc_tokens", F.inline(pieces)))
    length = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("power"))
    return cut.select(
        "doc_id", F.col("start").cast("bigint").alias("start"), length.alias("length"),
        F.col("ids").substr((F.col("start") * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")).alias("ids"),
        "doc_tokens",
        # The power leads the id; below it, ids rise within each task.
        (F.call_function("shiftleft", F.col("power").cast("bigint"), F.lit(59)) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))
