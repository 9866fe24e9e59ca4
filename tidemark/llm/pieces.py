"""Encoding and decoding with the merge-type vocabulary of a SentencePiece model.

Encoding keeps an agenda of adjacent symbol pairs that form a piece of the vocabulary. The pair
with the best score is joined first, the leftmost one among equals, and its new neighbours enter
the agenda, until no pair forms a piece. As no piece has a space mark after another character, a
text falls into units that start with space marks, or shorter ones where the vocabulary allows. Every unit that a worker meets for the first
time is encoded by the agenda and compared with the sentencepiece library's own ids.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.units import UnitEncoder
from tidemark.llm.workers import keep

SPACE = "▁"  # the mark that stands for a space inside pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# For vocabularies whose pieces never go on from a letter to a sign, nor over a line break.
_SHORT_UNITS = re.compile(f"{SPACE}*[{LETTERS}]+(?!\\w)|\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
LONG_UNIT = 64  # longer units have an agenda of their own
NO_PAIR = np.iinfo(np.int64).max


class PieceEncoder:
    """Exactly the ids of ``SentencePieceProcessor.encode`` for a merge-type model, without sampling."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.vocab_size()
        pieces = self.library.id_to_piece(list(range(size)))
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                                or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach over a space")
        self.prefix = self.library.normalize("a")[:-1]  # what the model puts before every text
        self._number_symbols()
        joins_signs = any(re.search(f"[{LETTERS}]\\W|\n.|.\n", piece, re.S) for piece in self.ids)
        self.units = UnitEncoder((_UNITS if joins_signs else _SHORT_UNITS).findall, self._checked)

    def _number_symbols(self) -> None:
        """Number pieces and single characters, and list every pair of them that forms a piece, best first."""
        self.symbols = dict(self.ids)
        for character in sorted(set("".join(self.ids)) - self.ids.keys()):
            self.symbols[character] = self.size + len(self.symbols)
        self.by_code = -np.arange(sys.maxunicode + 1) - 1
        for character, i in self.symbols.items():
            if len(character) == 1:
                self.by_code[ord(character)] = i
        scores = sorted({self.library.get_score(i) for i in self.ids.values()}, reverse=True)
        place = {score: i for i, score in enumerate(scores)}
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (place[self.library.get_score(i)], i)
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_places, self.pair_pieces = np.array([pairs[key] for key in sorted(pairs)], np.int64).reshape(-1, 2).T

    def _start(self, text: str) -> np.ndarray:
        """The numbers of a text's characters; those that no piece has are numbered below zero."""
        return self.by_code[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]

    def _finish(self, symbol: int) -> list[int]:
        """The ids of a symbol that no pair could extend: its own, its bytes', or that of the unknown piece."""
        if 0 <= symbol < self.size:
            return [symbol]
        if not self.bytes:
            return [self.library.unk_id()]
        character = chr(-symbol - 1) if symbol < 0 else next(c for c, i in self.symbols.items() if i == symbol)
        return [self.bytes[byte] for byte in character.encode("utf-8", "replace")]

    def merge_long(self, unit: str) -> list[int]:
        """Join the symbols of one unit from a heap of pairs, best score first and then leftmost."""
        symbols: list[int | None] = self._start(unit).tolist()
        left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda: list[tuple[int, int, int, int]] = []

        def consider(a: int, b: int) -> None:
            if a >= 0 and b < len(symbols) and min(symbols[a], symbols[b]) >= 0:
                key = symbols[a] << 32 | symbols[b]
                if key in self.pairs:
                    heappush(agenda, (self.pairs[key][0], a, b, key))

        for i in range(len(symbols) - 1):
            consider(i, i + 1)
        while agenda:
            _, a, b, key = heappop(agenda)
            # Entries whose symbols have been joined to others since are out of date.
            if symbols[a] is None or symbols[b] is None or right[a] != b or symbols[a] << 32 | symbols[b] != key:
                continue
            symbols[a], symbols[b] = self.pairs[key][1], None
            right[a] = right[b]
            if right[b] < len(symbols):
                left[right[b]] = a
            consider(left[a], a)
            consider(a, right[a])
        return [symbol for symbol in symbols if symbol is not None]

    def merge_short(self, units: list[str]) -> list[list[int]]:
        """The same for many units side by side: each round joins the best pair of every unit."""
        merged: list[list[int]] = [[]] * len(units)
        symbols = self._start("".join(units))
        owner = np.repeat(np.arange(len(units)), np.fromiter(map(len, units), np.int64, len(units)))

        def places(at: np.ndarray) -> np.ndarray:
            """The agenda's order of the pairs that start at these symbols."""
            after = np.minimum(at + 1, len(symbols) - 1)
            key = symbols[at] << 32 | symbols[after]
            found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joins = ((self.pair_keys[found] == key) & (owner[at] == owner[after]) & (after > at)
                     & (symbols[at] >= 0) & (symbols[after] >= 0))
            return np.where(joins, self.pair_places[found] * LONG_UNIT, NO_PAIR)

        place = places(np.arange(len(symbols))) if len(self.pair_keys) else np.full(len(symbols), NO_PAIR)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            length = np.diff(np.append(first, len(symbols)))
            within = np.arange(len(symbols)) - np.repeat(first, length)
            order = np.where(place == NO_PAIR, NO_PAIR, place + within)
            best = np.minimum.reduceat(order, first)
            done = best == NO_PAIR
            if done.any():  # units without a pair are finished and leave the arrays
                ends = first + length
                values = symbols.tolist()
                for unit, begin, end in zip(owner[first[done]].tolist(), first[done].tolist(), ends[done].tolist()):
                    merged[unit] = values[begin:end]
                stay = np.repeat(~done, length)
                symbols, owner, place = symbols[stay], owner[stay], place[stay]
                first = (np.cumsum(length * ~done) - length)[~done]
                best = best[~done]
                if not len(symbols):
                    break
            at = first + best % LONG_UNIT
            key = symbols[at] << 32 | symbols[at + 1]
            symbols[at] = self.pair_pieces[np.searchsorted(self.pair_keys, key)]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # one symbol has gone from each unit before
            symbols, owner, place = symbols[stay], owner[stay], place[stay]
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            place[changed] = places(changed)
        return merged

    def merge(self, units: list[str]) -> list[list[int]]:
        """The ids of units of normalised text, from the agenda of symbol pairs."""
        units_at_once = 4096  # so that the arrays stay in a core's cache
        short = [ids for i in range(0, len(units), units_at_once) for ids in
                 self.merge_short([unit if len(unit) <= LONG_UNIT else "" for unit in units[i:i + units_at_once]])]
        merged = [ids if len(unit) <= LONG_UNIT else self.merge_long(unit) for unit, ids in zip(units, short)]
        return [ids if min(ids) >= 0 and max(ids) < self.size else [i for symbol in ids for i in self._finish(symbol)]
                for ids in merged]

    def _checked(self, units: list[str]) -> list[bytes]:
        """The agenda's ids of new units, compared with the library's in one batch."""
        # The library puts its own prefix before a text. A unit that is not more than this prefix, or has none, is
        # encoded behind a line break, whose ids are then taken off.
        behind = [not unit.startswith(self.prefix) or unit == self.prefix for unit in units]
        framed = [f"\n{unit}" if late else unit[len(self.prefix):] for unit, late in zip(units, behind)]
        frame = len(self.library.encode("\n"))
        merged = self.merge(units)
        for unit, ids, late, expected in zip(units, merged, behind, self.library.encode(framed, num_threads=1)):
            if ids != (expected[frame:] if late else expected):
                raise ValueError(f"the agenda and the library encode {unit!r} differently")
        flat = np.array([i for ids in merged for i in ids], "<u4").tobytes()
        ends = np.cumsum([4 * len(ids) for ids in merged]).tolist()
        return [flat[begin:end] for begin, end in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each whole text as little-endian 32-bit integers, between the begin and end ids."""
        begin, end = (i.to_bytes(4, "little") for i in (self.library.bos_id(), self.library.eos_id()))
        for ids in self.units.ids(self.library.normalize(text) if text else "" for text in texts):
            yield begin + ids + end

    def decode(self, ids: bytes) -> str:
        return self.library.decode(memoryview(ids).cast("I").tolist())


def _encoder(file_name: str) -> PieceEncoder:
    with open(SparkFiles.get(file_name), "rb") as model:
        return PieceEncoder(model.read())


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", column: str = "ids",
                  digest_only: bool = False) -> DataFrame:
    """Add a struct with the ids of each whole text and the text decoded from them.

    The struct holds ``n_tokens`` and ``ids`` and ``decoded``; with ``digest_only`` the
    SHA-256 of both in their place, ``ids_sha256`` and ``decoded_sha256``, which spares moving
    them. Ids are little-endian 32-bit integers, with the begin and end ids. Null and empty texts
    have only these two. A column already called ``column`` is replaced. The model file is sent to
    every executor once, so its path need only exist where the job starts.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    file_name = model_path.rstrip("/").rsplit("/", 1)[-1]
    kept = "ids_sha256 string, decoded_sha256 string" if digest_only else "ids binary, decoded string"

    @F.pandas_udf(f"n_tokens long, {kept}")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = keep(("pieces", file_name), lambda: _encoder(file_name))
        for batch in batches:
            rows = []
            for ids in encoder.encode(batch.tolist()):
                decoded = encoder.decode(ids)
                if digest_only:
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(decoded.encode("utf-8", "replace")).hexdigest()))
                else:
                    rows.append((len(ids) // 4, ids, decoded))
            yield pd.DataFrame(rows, columns=["n_tokens", *(part.split()[0] for part in kept.split(", "))])

    return docs.withColumn(column, encode(F.col(text)))


def default_model() -> str:
    """The 32,000-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document; ids and decoded text are returned as digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model_path or default_model(), digest_only=True).select("doc_id", "ids.*")
