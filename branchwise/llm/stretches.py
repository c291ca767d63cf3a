"""Texts cut at spaces, so that a tokenizer sees each recurring stretch only once.

A stretch ends before a single space that follows a character other than white space.  A
tokenizer that never joins characters across such a place gives a text the ids of its
stretches, one after another, each taken together with the space before it.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

SLICE = 1 << 20
KEPT = 150_000
LONGEST = 64
_CUT = re.compile(r"(?<=\S) ")
_NO_CUT = re.compile(r" (?<!\S )")


@contextmanager
def no_collector() -> Iterator[None]:
    """Pauses Python's cycle collector, which would scan millions of small lists that form no cycles."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


def _cut(text: str) -> list[str]:
    """``text`` without its cuts, which in most texts are all spaces."""
    return _CUT.split(text) if _NO_CUT.search(text) else text.split(" ")


def stretches(text: str) -> Iterator[list[str]]:
    """The stretches of ``text`` without the space before each, some at a time."""
    start = 0
    while start + SLICE < len(text) and (cut := _CUT.search(text, start + SLICE)):
        yield _cut(text[start:cut.start()])
        start = cut.end()
    yield _cut(text[start:])


class Remembered:
    """``encode`` for lists of texts, with the results of recent short texts kept.

    At most two generations of ``kept`` texts stay, and what the last call added.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kept: int = KEPT):
        self._encode, self._kept = encode, kept
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self._new) > self._kept:
            self._new, self._old = {}, self._new
        new = self._new
        out = list(map(new.get, texts))
        missing = [i for i, ids in enumerate(out) if ids is None]
        if not missing:
            return out
        unseen = []
        for text in {texts[i] for i in missing}:
            if text in self._old:
                new[text] = self._old[text]
            else:
                unseen.append(text)
        new.update(zip(unseen, self._encode(unseen)))
        for i in missing:
            out[i] = new[texts[i]]
        for text in unseen:
            if len(text) > LONGEST:
                del new[text]
        return out
