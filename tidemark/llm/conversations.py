"""Repairing the structure of conversations at the least cost.

Turns should alternate between user and assistant, start with the user and end with the assistant; a system turn may
come first. The turns of a conversation are aligned to this pattern of every length that is within reach, as
Wagner and Fischer align strings. All lengths share one table, as each pattern is the end of the longest.
Only a band of the table is filled: an alignment in a narrow band gives a cost that can be had, and what costs more
than that needs no cell (Ukkonen). Among alignments of equal cost the first in alphabetical order of its edits is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # what edits cost, and every truncated turn that stays
NARROW = 3  # turns to either side of the diagonal that the first alignment may stray
WHITE_SPACE = " \t\n\v\f\r"
NEVER = 1 << 60

RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


class _Alignment:
    """The least costs of turning the last turns into the last letters of ``uaua...ua``, in a band.

    ``codes`` has a letter per turn: the initial of its role, a capital if it is truncated, or ``-`` if it
    must be deleted. ``more`` and ``fewer`` say by how many letters a pattern may be longer or
    shorter than the turns that can stay.
    """

    def __init__(self, codes: str, more: int, fewer: int) -> None:
        self.codes, n = codes, len(codes)
        stay = 0
        self.first = [0] * (n + 1)  # the shortest pattern in the band, for the turns from each place on
        self.rows: list[list[int]] = [[]] * (n + 1)
        self.rows[n] = [INSERT * length for length in range(more + 1)]
        for i in range(n - 1, -1, -1):
            code = codes[i]
            stay += code != "-"
            first, last = max(0, stay - fewer), stay + more
            below, offset = self.rows[i + 1], self.first[i + 1]
            here = TRUNCATED if code.isupper() else 0
            role = code.lower()
            row: list[int] = []
            for length in range(first, last + 1):
                at = length - offset
                best = below[at] + DELETE if 0 <= at < len(below) else NEVER
                if row and row[-1] + INSERT < best:
                    best = row[-1] + INSERT
                if code != "-" and 0 <= at - 1 < len(below):
                    change = 0 if role == ("a" if length % 2 else "u") else REROLE
                    if below[at - 1] + here + change < best:
                        best = below[at - 1] + here + change
                row.append(best)
            self.first[i], self.rows[i] = first, row
        # With a system turn in front: turns before it are deleted, and it is kept.
        self.opening = [i for i, code in enumerate(codes) if code in "sS"]

    def cost(self, i: int, length: int) -> int:
        at = length - self.first[i]
        return self.rows[i][at] if 0 <= at < len(self.rows[i]) else NEVER

    def best(self) -> tuple[int, list[tuple[int, int]]]:
        """The least cost, and the (system turn or -1, length) of all patterns that have it."""
        found: dict[tuple[int, int], int] = {}
        for length in range(self.first[0] + self.first[0] % 2, self.first[0] + len(self.rows[0]), 2):
            found[-1, length] = self.cost(0, length)
        for i in self.opening:
            before = DELETE * i + (TRUNCATED if self.codes[i] == "S" else 0)
            low = max(2, self.first[i + 1] + self.first[i + 1] % 2)
            for length in range(low, self.first[i + 1] + len(self.rows[i + 1]), 2):
                found[i, length] = before + self.cost(i + 1, length)
        least = min(found.values())
        return least, [pattern for pattern, cost in found.items() if cost == least]

    def audit(self, system: int, length: int) -> str:
        """The edits of a pattern's cheapest alignment, that first in alphabetical order."""
        edits = ["D"] * system + ["K"] if system >= 0 else []
        i = system + 1
        while i < len(self.codes) or length:
            cost = self.cost(i, length)
            if i < len(self.codes) and self.cost(i + 1, length) + DELETE == cost:
                edits.append("D")
                i += 1
            elif length and self.cost(i, length - 1) + INSERT == cost:
                edits.append("I")
                length -= 1
            else:
                edits.append("K" if self.codes[i].lower() == ("a" if length % 2 else "u") else "R")
                i, length = i + 1, length - 1
        return "".join(edits)


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits: ``K``eep, ``R``erole, ``D``elete and ``I``nsert."""
    reachable, _ = _Alignment(codes, NARROW, NARROW).best()
    # Every repair pays for these; the rest of the cost bounds how far a pattern's length can be from the turns'.
    truncated = sum(map(str.isupper, codes))
    rest = reachable - DELETE * codes.count("-") - TRUNCATED * truncated
    cheap = min(truncated, rest // (DELETE - TRUNCATED))  # to delete a truncated turn costs little more than to keep it
    alignment = _Alignment(codes, rest // INSERT, cheap + (rest - cheap * (DELETE - TRUNCATED)) // DELETE)
    cost, patterns = alignment.best()
    return cost, min(alignment.audit(*pattern) for pattern in patterns)


def repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """What ``RESULT`` names, for the turns of one conversation in their order."""
    seen: set[tuple[str, str]] = set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    codes = []
    for role, text in zip(roles, texts):
        content = text.strip(WHITE_SPACE)
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = ("blank" if not content else "duplicate" if (role, text) in seen else
                 "truncated" if content[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        codes.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [role[:1] for role in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {turn for turn in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = cheapest_edits("".join(codes))
    repaired: list[dict[str, str]] = []
    i = 0
    for edit in audit:
        following = "assistant" if repaired and repaired[-1]["role"][:1] == "u" else "user"
        if edit in "KR":
            repaired.append({"role": roles[i] if edit == "K" else following, "text": texts[i]})
        elif edit == "I":
            repaired.append({"role": following, "text": ""})
        i += edit != "I"
    return gaps, *counts.values(), illegal, cost, audit, repaired


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``(key, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired)`` for every conversation of ``rows``.

    - ``gaps`` counts the missing numbers between the first and the last turn.
    - ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: no text; role and text as in an
      earlier turn; or an end without ``.``, ``!`` or ``?``. The first two are always deleted.
    - ``illegal`` counts neighbours whose roles cannot follow one another.
    - ``cost`` and ``audit`` are the least cost and the edits that have it, a letter each, and ``repaired`` is the result.

    Turns are taken in the order of their numbers, null ones first, and equal ones by role and text. Null roles
    and texts count as empty ones. Rows with a null key are one conversation. An empty table has no conversations. A
    conversation is repaired by one task, which holds its texts.
    """
    whole = F.sort_array(F.collect_list(F.struct(
        F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))))
    grouped = rows.groupBy(F.col(key).alias("key")).agg(whole.alias("turns"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        names = [part.split()[0] for part in RESULT.split(", ")]
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                found = [repair(*zip(*((t["turn"], t["role"], t["text"]) for t in turns))) for turns in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(values, kind) for values, kind in zip(zip(*found), kinds))], ["key", *names[:8]])

    kind = rows.schema[key].dataType.simpleString()
    return grouped.mapInArrow(repaired, f"key {kind}, {RESULT}").withColumnRenamed("key", key)
