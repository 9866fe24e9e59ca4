"""Quality rules evaluated once into a ledger, and policies applied to the ledger afterwards.

The ledger holds, per document, what was measured and one bit for every rule the document
fails. A policy is a versioned set of rules, kept as a bit mask, so a new policy, or the question
what one rule alone removes, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workers import release

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words")

# Each rule is true for a document that fails it. A rule keeps its bit for good: new ones go to the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "10 * n_capital_words > 3 * n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "duplicate_lines", "word_length", "capitals"),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; all 0 for null.

    Words end at ASCII white space. A repeated line has a word and equals an earlier line. A
    repeated word lies in a window of three words that occurs at least twice in the text, the
    first occurrence included. A capital word has two or more cased letters, all upper-case.
    """
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "replace").split()
    n_symbols = sum(map(text.count, SYMBOLS))
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    capitals = sum(word.isupper() for word in text.split() if len(word) > 1)
    return (len(words), word_chars, n_symbols, len(lines) - len(set(lines)), _repeated_words(words), len(lines), capitals)


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    if len(numbers) == len(words):
        return 0
    # Two steps keep the window's number exact for any length: pairs are numbered before triples.
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)[1:]
    repeated = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(repeated)] |= repeated
    return int(covered.sum())


def rule_ledger(docs: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add the measurements of each whole text and ``failed``, the bits of the rules it fails.

    Columns that are already called like a measurement or ``failed`` are replaced.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)

    @F.pandas_udf(schema)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            yield pd.DataFrame([measure_text(text) for text in batch], columns=list(MEASURES), dtype="int64")

    measured = docs.withColumn("_measured", measure(F.col(text)))
    measured = measured.withColumns({name: F.col("_measured")[name] for name in MEASURES}).drop("_measured")
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(rules.values()):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", failed)


def policy_mask(policy: str | Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of a named policy, or of the rules given by name."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    bits = {name: 1 << bit for bit, name in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def passes(policy: str | Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablation(ledger: DataFrame, policy: str | Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that would be kept without it.

    Rows are combined by their bits first, so at most one row per combination of rules is shuffled.
    """
    mask = policy_mask(policy, rules)
    combined = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rows = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                     for bit, name in enumerate(rules) if mask >> bit & 1))
    return combined.select("bits", "n", F.inline(rows)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"))


def document_rules(spark, tables_dir: str) -> DataFrame:
    """Measure every document and apply the current policy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed")
