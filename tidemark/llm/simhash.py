"""Near-duplicate texts by SimHash fingerprints, with candidates filtered around a ring of segments.

A fingerprint is cut into segments that form a ring. If two fingerprints differ in at most d of
their bits, some segment starts a chain in which the first l segments, for every l, hold at most
l * d / m of the differences (m: number of segments). While that budget is below one, the
chain's first segments must be equal, which makes them a join key; the longer chains then prune
the pairs, and only what is left is compared over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.workers import release
from tidemark.operators.components import connected_components
from tidemark.operators.stage import materialize

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. Every run of ``shingle_words``
    words counts as often as it occurs; a shorter text is one run.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array(list(map(xxh64_intdigest, runs, repeat(SEED))), dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 65_536):  # 64 bytes a shingle, so long texts go in parts
        ones += np.unpackbits(hashes[part:part + 65_536].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", column: str = "fingerprint",
                     shingle_words: int = 3) -> DataFrame:
    """Add the SimHash of each whole text as a long; a column already called ``column`` is replaced."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release()
        for batch in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.withColumn(column, simhash(F.col(text)))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_chains(max_distance: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each start on the ring: (mask, most differing bits) of its chains, the join key's first."""
    cuts = [round(BITS * i / segments) for i in range(segments + 1)]
    masks = [((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in range(segments)]
    chains = []
    for start in range(segments):
        chain, mask = [], 0
        for length in range(1, segments + 1):
            mask |= masks[(start + length - 1) % segments]
            budget = length * max_distance // segments
            if budget == 0 and chain:
                chain[0] = (_signed(mask), 0)  # the longest chain without a difference
            else:
                chain.append((_signed(mask), budget))
        chains.append(chain)
    return chains


def _within_budgets(start: Column, differing: Column, chains: list[list[tuple[int, int]]]) -> Column:
    fits = F.lit(False)
    for i, chain in enumerate(chains):
        ring = start == i
        for mask, budget in chain[1:]:
            ring = ring & (F.bit_count(differing.bitwiseAND(F.lit(mask))) <= budget)
        fits = fits | ring
    return fits


def near_links(prints: DataFrame, max_distance: int = 2, segments: int = 5, crowded: int = 1500) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds distinct (node, fingerprint). Fingerprints that share a chain key are
    compared in pairs. Where more than ``crowded`` share one, pairs would grow with the
    square, so there each fingerprint is written once for every choice of ``max_distance`` bits
    outside the key, with these bits blanked: equal results are exactly the fingerprints
    within the distance, and all of them are linked to the smallest node. Either way no
    connection is lost, and rows grow in proportion to the fingerprints.
    """
    if not 0 <= max_distance < segments or max_distance > 2:
        raise ValueError("max_distance must be 0, 1 or 2 and below the number of segments")
    chains = ring_chains(max_distance, segments)
    keys = F.array(*(F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(chain[0][0])).alias("key"))
                     for i, chain in enumerate(chains)))
    keyed = prints.select("node", "fingerprint", F.inline(keys))
    hot = keyed.groupBy("start", "key").count().where(F.col("count") > crowded).select("start", "key")
    cold = keyed.join(hot, ["start", "key"], "left_anti")
    other = cold.select("start", "key", F.col("node").alias("node_b"), F.col("fingerprint").alias("print_b"))
    differing = F.col("fingerprint").bitwiseXOR(F.col("print_b"))
    pairs = (cold.join(other, ["start", "key"]).where(F.col("node") < F.col("node_b"))
             .where(_within_budgets(F.col("start"), differing, chains))
             .where(F.bit_count(differing) <= max_distance)
             .select(F.col("node").alias("a"), F.col("node_b").alias("b")))

    free = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: F.expr("0") == _key_bit(bit, chains))
    one = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    blanks = F.array(F.lit(0).cast("long"))
    for _ in range(max_distance):
        blanks = F.array_distinct(F.flatten(F.transform(
            blanks, lambda blank: F.transform(F.col("free"), lambda bit: blank.bitwiseOR(one(bit))))))
    crowd = (keyed.join(hot, ["start", "key"]).withColumn("free", free)
             .select("node", "fingerprint", F.explode(blanks).alias("blank"))
             .select("node", "blank", F.col("fingerprint").bitwiseAND(F.bitwise_not("blank")).alias("rest")))
    smallest = crowd.groupBy("blank", "rest").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = crowd.join(smallest, ["blank", "rest"]).where("a != node").select("a", F.col("node").alias("b"))
    return pairs.union(stars)


def _key_bit(bit: Column, chains: list[list[tuple[int, int]]]) -> Column:
    """1 where ``bit`` belongs to the key of the row's ``start``."""
    key_masks = F.array(*(F.lit(chain[0][0]) for chain in chains))
    return F.call_function("shiftrightunsigned", F.get(key_masks, F.col("start")), bit).bitwiseAND(F.lit(1))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                   max_distance: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked, and a component
    is named by the smallest key that links can reach. Equal fingerprints are brought together
    first, so thousands of copies of a text cost one row in the search. Texts without a word
    have fingerprint 0 and are linked like any other. A null key keeps its row and takes the
    component of its fingerprint; if a fingerprint has only null keys, so is its component.
    """
    marked = materialize(add_fingerprints(docs.select(F.col(key).alias("key"), text), text, "fingerprint",
                                          shingle_words).select("key", "fingerprint"), "simhash")
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("key").alias("node")), "simhash")
    found = connected_components(near_links(nodes.where("node is not null"), max_distance), "a", "b", "simhash")
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents: 3-word shingles, fingerprints at most 2 bits apart."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs, shingle_words=3, max_distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")
