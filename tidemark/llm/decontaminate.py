"""Finding benchmark items in documents, also with other numbers, names and units in them.

Both sides are rewritten to templates: numbers, names and units become typed placeholders. Windows of
five template words are hashed and joined. Matches on one diagonal (position in the document minus
position in the item) must fill the item's slots consistently: where the item repeats a value, the
document repeats one too. What the consistent diagonals cover decides whether the item leaked.

A name is known by its capital, which a copy in other case lacks. So windows with names are also
written with these kept as lower-cased words, on both sides. Items that are shorter than a window are looked for as
they are, word by word. In scripts without spaces, every character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.workers import release
from tidemark.operators.stage import materialize

WINDOW = 5
SHORTEST_ITEM = 3  # words; shorter items cannot be told from ordinary text
LEAST_COVERED = 0.8  # share of an item's words that matching windows must cover
LEAST_WORDS = 2  # plain words a window needs, so that rows of placeholders match nothing
FILTER_BITS = 24  # the filter over the items' windows has 2 ** 24 bits, however many items there are
REMEMBERED_WORDS = 500_000

UNITS = frozenset((
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonnes "
    "ounce ounces pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros percent degrees watt watts volt "
    "volts metre metres meter meters"
).split())
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff])")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_NUMBER = re.compile(r"[\d][\d.,:/]*(?:st|nd|rd|th)?")
_SENTENCE_END = re.compile(r"[.!?:][\W_]*$")

WORD, NUMBER, NAME, UNIT = range(4)
PLACEHOLDERS = np.array([0, 0x9B1A5C0F3D2E7741, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class _Words:
    """What is known of each distinct word: its number, whether it may be a name, and whether it ends a sentence."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.facts = np.zeros((0, 4), np.uint64)

    def __call__(self, words: list[str]) -> np.ndarray:
        """Rows of (hash, kind, capitalised, ends a sentence); hash 0 for what has no letter or digit."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers, self.facts = {}, np.zeros((0, 4), np.uint64)
        known = len(self.numbers)
        places = [self.numbers.setdefault(word, len(self.numbers)) for word in words]
        if len(self.numbers) > known:
            new = list(self.numbers)[known:]
            self.facts = np.concatenate([self.facts, np.array([self._fact(word) for word in new], np.uint64)])
        return self.facts[places]

    @staticmethod
    def _fact(word: str) -> tuple[int, int, int, int]:
        core = _EDGES.sub("", word)
        lower = core.lower()
        kind = NUMBER if _NUMBER.fullmatch(lower) else UNIT if lower in UNITS else WORD
        capitalised = len(core) > 1 and core[0].isupper() and core[1:].islower()
        return (xxh64_intdigest(lower.encode("utf-8", "replace")) | 1 if core else 0, kind, capitalised,
                bool(_SENTENCE_END.search(word)))


def _hashes(value: np.ndarray, kind: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``places`` where a window with enough plain words starts, and the hashes of these windows."""
    template = np.where(kind == WORD, value, PLACEHOLDERS[kind])
    hashes = np.zeros(len(places), np.uint64)
    n_plain = np.zeros(len(places), np.int64)
    for i in range(WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + template[places + i]
        hashes ^= hashes >> np.uint64(29)
        n_plain += kind[places + i] == WORD
    enough = n_plain >= LEAST_WORDS
    return places[enough], hashes[enough].view(np.int64)


def _split(text: str | None) -> list[str]:
    if not text:
        return []
    return (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).split()


def _windows(texts: list[str | None], words: _Words, short: tuple[int, ...], whole_items: bool) -> tuple[np.ndarray, ...]:
    """All template windows: text number, position, hash, where their words start, and whether names are words in them.

    Then the value and kind of every word, and the number of words of every text. For each length in ``short``
    there are windows of so many plain words as well, with ``whole_items`` only where they are the whole text.
    """
    parts = [_split(text) for text in texts]
    owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    facts = words([word for part in parts for word in part])
    value, kind = facts[:, 0], facts[:, 1].astype(np.int64)
    starts = np.ones(len(owner), bool)
    starts[1:] = (owner[1:] != owner[:-1]) | (facts[:-1, 3] > 0)
    kind = np.where((kind == WORD) & (facts[:, 2] > 0) & ~starts, NAME, kind)
    # A unit is one only behind a number.
    kind[1:] = np.where((kind[1:] == UNIT) & (kind[:-1] != NUMBER), WORD, kind[1:])
    kind[:1] = np.where(kind[:1] == UNIT, WORD, kind[:1])
    plain = value > 0  # lone signs are not words
    owner, value, kind = owner[plain], value[plain], kind[plain]
    first = np.searchsorted(owner, np.arange(len(parts)))
    n = max(len(owner) - WINDOW + 1, 0)
    whole = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
    named = np.convolve(kind == NAME, np.ones(WINDOW, np.int64), "valid")[whole] > 0 if n else np.zeros(0, bool)
    place, window = _hashes(value, kind, whole)
    worded_place, worded_window = _hashes(value, np.where(kind == NAME, WORD, kind), whole[named])
    worded = np.repeat([False, True], [len(place), len(worded_place)])
    place, window = np.concatenate([place, worded_place]), np.concatenate([window, worded_window])
    lengths = np.bincount(owner, minlength=len(parts))
    for size in short:
        at = np.arange(max(len(owner) - size + 1, 0))
        at = at[owner[at] == owner[at + size - 1]]
        if whole_items:
            at = at[lengths[owner[at]] == size]
        literal = np.full(len(at), size, np.uint64)
        for i in range(size):
            literal = (literal ^ value[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            literal ^= literal >> np.uint64(29)
        place, window = np.concatenate([place, at]), np.concatenate([window, literal.view(np.int64)])
        worded = np.concatenate([worded, np.ones(len(at), bool)])
    return owner[place], place - first[owner[place]], window, place, worded, value.view(np.int64), kind, lengths


def _window_rows(bits: np.ndarray | None, short: tuple[int, ...]):
    """A map from (key, text) to (key, at, window, slots, n_words); with ``bits``, only windows in the filter."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        words = _Words()
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):  # long texts make many words
                part = batch.slice(begin, 1000)
                owner, at, window, place, worded, value, kind, lengths = _windows(
                    part.column("text").to_pylist(), words, short, whole_items=bits is None)
                if bits is not None:
                    spot = window & ((1 << FILTER_BITS) - 1)
                    kept = (bits[spot >> 3] >> (spot & 7) & 1).astype(bool)
                    owner, at, window, place, worded = owner[kept], at[kept], window[kept], place[kept], worded[kept]
                if not len(owner):
                    continue
                slots = [[int(value[i]) for i in range(p, min(p + WINDOW, len(kind))) if kind[i] != WORD and not (as_words and kind[i] == NAME)]
                         for p, as_words in zip(place.tolist(), worded.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)), pa.array(at), pa.array(window),
                     pa.array(slots, pa.list_(pa.int64())), pa.array(lengths[owner])],
                    ["key", "at", "window", "slots", "n_words"])

    return rows


def _filter_bits(items: DataFrame) -> np.ndarray:
    """The bitmap of the items' windows, put together in parts of 4 KB; its size does not depend on them."""
    spot = F.col("window").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1  # buckets and their bits count from 1
    parts = (items.select(F.bitmap_bucket_number(spot).alias("part"), F.bitmap_bit_position(spot).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts:
        bits[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item_key, covered, n_slots, n_changed) for every document that holds a benchmark item.

    ``covered`` is the share of the item's words in matching windows, at least ``LEAST_COVERED``.
    ``n_slots`` counts the distinct slot values of the item that were compared, and ``n_changed``
    those that the document fills with another value. Where words were added or left out, the parts
    must fill the slots alike. Items of fewer than ``SHORTEST_ITEM`` words, and longer ones than a window without
    enough plain words, are never found. Null keys or texts match
    nothing. Rows that share a key count as one document or item.
    """
    schema = lambda df, name: f"key {df.schema[name].dataType.simpleString()}, at long, window long, slots array<long>, n_words long"
    usable = lambda df, name, column: df.select(F.col(name).alias("key"), F.col(column).alias("text")).dropna()
    items = materialize(usable(benchmark, item_key, item_text).mapInArrow(
        _window_rows(None, tuple(range(SHORTEST_ITEM, WINDOW))), schema(benchmark, item_key)), "benchmark")
    short = tuple(row["n_words"] for row in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect())
    found = usable(docs, key, text).mapInArrow(_window_rows(_filter_bits(items), short), schema(docs, key))
    items = items.select(F.col("key").alias("item"), F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"),
                         F.col("n_words").alias("item_words"))
    filled = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    diagonals = (found.join(items, "window")
                 .groupBy("key", "item", (F.col("at") - F.col("item_at")).alias("diagonal"))
                 .agg(F.collect_set("item_at").alias("places"), F.max("item_words").alias("item_words"),
                      F.array_distinct(F.flatten(F.collect_set(filled))).alias("filled"))
                 .where(F.size("filled") == F.size(F.array_distinct("filled.item"))))
    # Diagonals closer than the item is long belong to one occurrence.
    in_pair = Window.partitionBy("key", "item").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_pair) >= F.col("item_words"), F.lit(False))
    numbered = diagonals.withColumn("apart", apart).withColumn("occurrence", F.count_if("apart").over(in_pair))
    part = F.struct((-F.size("places")).alias("order"), "diagonal", "places", "filled")
    none = F.struct(F.array().cast("array<bigint>").alias("places"), F.array().cast("array<struct<item: bigint, doc: bigint>>").alias("filled"))

    def add(sure: Column, part: Column) -> Column:
        """Take a part in if it covers more of the item and fills no slot in another way than the longer parts did."""
        filled = F.array_union(sure["filled"], part["filled"])
        fits = (F.size(filled) == F.size(F.array_distinct(filled["item"]))) & (F.size(F.array_except(part["places"], sure["places"])) > 0)
        joined = F.struct(F.array_union(sure["places"], part["places"]).alias("places"), filled.alias("filled"))
        return F.when(fits, joined).otherwise(sure)

    words = F.array_distinct(F.flatten(F.transform("sure.places", lambda place: F.sequence(place, place + (WINDOW - 1)))))
    return (numbered.groupBy("key", "item", "occurrence")
            .agg(F.aggregate(F.array_sort(F.collect_list(part)), none, add).alias("sure"), F.max("item_words").alias("item_words"))
            .select("key", "item", F.least(F.lit(1.0), F.size(words) / F.col("item_words")).alias("covered"), "sure.filled")
            .where(F.col("covered") >= LEAST_COVERED)
            .groupBy("key", "item").agg(F.max(F.struct("covered", "filled")).alias("best"))
            .select(F.col("key").alias(key), F.col("item").alias(item_key), "best.covered",
                    F.size(F.array_distinct("best.filled.item")).alias("n_slots"),
                    F.size(F.filter("best.filled", lambda slot: slot["item"] != slot["doc"])).alias("n_changed")))


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Find the documents that hold a benchmark item."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
