"""Encoding texts through the units they repeat.

A tokenizer never joins symbols across certain places in a text, such as the space before a
word. What lies between two such places is a unit, and the ids of a text are those of its units in
order. Words repeat, so each worker remembers the short units it has seen, up to a number of bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

REMEMBERED_BYTES = 60_000_000
LONGEST_REMEMBERED = 32  # characters; longer units, such as whole texts without spaces, hardly repeat
CHARS_AT_ONCE = 1_000_000


class UnitEncoder:
    """Turns texts into little-endian 32-bit ids.

    ``split`` cuts a text into units and ``encode`` gives the ids, in that form, of each of a list of
    new units. Once those known take more than about ``remembered`` bytes, all are forgotten, which costs time
    but changes no result.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[bytes]],
                 remembered: int = REMEMBERED_BYTES) -> None:
        self.split, self.encode, self.remembered = split, encode, remembered
        self.known: dict[str, bytes] = {}
        self.size = 0

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order. Texts are taken in parts of about ``CHARS_AT_ONCE`` characters."""
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from self._ids(part)
                part, size = [], 0
        yield from self._ids(part)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        units = [self.split(text) for text in texts]
        if self.size > self.remembered:
            self.known, self.size = {}, 0
        new = list(set().union(*units).difference(self.known))
        self.known.update(zip(new, self.encode(new), strict=True))
        long = [unit for unit in new if len(unit) > LONGEST_REMEMBERED]
        for parts in units:
            yield b"".join(map(self.known.__getitem__, parts))
        for unit in long:
            del self.known[unit]
        kept = [unit for unit in new if len(unit) <= LONGEST_REMEMBERED]
        entry = 100  # bytes of the dictionary itself
        self.size += sum(map(sys.getsizeof, kept)) + sum(sys.getsizeof(self.known[unit]) + entry for unit in kept)
