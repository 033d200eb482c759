"""Hashes of any runs of words of a text, computed from running sums over its bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPREAD = np.uint64(0xD6E8FEB86659FD93)

_VALUES = np.random.default_rng(0).integers(0, 1 << 64, 256, dtype=np.uint64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(hashes: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Spread hashes over all 64 bits, differently for each salt, as signed integers."""
    x = hashes ^ (np.asarray(salt).astype(np.uint64) * SPREAD)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * SPREAD
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def portions(texts: Sequence[str | None], size: int = 1 << 19) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as bytes, a few at a time, with the number of the first; null is empty."""
    first, held, total = 0, [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        total += len(held[-1])
        if total >= size:
            yield first, held
            first, held, total = first + len(held), [], 0
    if held:
        yield first, held


class RunHasher:
    """Holds a few texts at a time; words are split at ASCII blanks, whose number is ignored.

    After ``read``, words and lines are numbered through all texts. ``lines`` has
    the bounds of the lines as word numbers, ``texts`` those of the texts as line
    numbers.
    """

    def __init__(self) -> None:
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        steps = np.full(size, BASE, dtype=np.uint64), np.full(size, INVERSE, dtype=np.uint64)
        for step in steps:
            step[0] = 1
        self._up, self._down = (np.multiply.accumulate(step) for step in steps)

    def read(self, texts: list[bytes]) -> None:
        self.texts = np.cumsum([0, *(text.count(b"\n") + 1 for text in texts)])
        raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        blank = _BLANK[raw]
        after_blank = np.concatenate([[True], blank[:-1]])
        word_end = blank & ~after_blank
        kept = ~(blank & after_blank)
        letters = np.where(blank, np.uint8(32), raw)[kept]
        if len(letters) >= len(self._up):
            self._grow(2 * len(letters))
        self._sums = np.zeros(len(letters) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[letters] * self._up[: len(letters)], out=self._sums[1:])
        self._at = np.concatenate([[0], np.flatnonzero(word_end[kept]) + 1])
        self.lines = np.concatenate([[0], np.cumsum(word_end)[raw == 10]])

    @property
    def n_words(self) -> int:
        return len(self._at) - 1

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the word runs ``[first, last)``, whatever stands around them."""
        a, b = self._at[first], self._at[last]
        return (self._sums[b] - self._sums[a]) * self._down[a]

    def words(self) -> np.ndarray:
        """The hash of each word."""
        at = np.arange(self.n_words)
        return self.runs(at, at + 1)

    def without_one(self, first: int, last: int) -> np.ndarray:
        """Hashes of one run with each of its words left out in turn."""
        start, end = self._at[first], self._at[last]
        word, after = self._at[first:last], self._at[first + 1 : last + 1]
        before = self._sums[word] - self._sums[start]
        rest = (self._sums[end] - self._sums[after]) * self._down[after - word]
        return (before + rest) * self._down[start]
