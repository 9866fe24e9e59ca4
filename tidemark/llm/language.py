"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams, of 1 to 4 characters, that both
contain (the blended-spectrum kernel on presence, scaled to 1 for equal texts). A few labelled
texts per language are landmarks. Kernel ridge regression in the Nyström space of the landmarks
is fitted once per language against the rest. As the kernel is a scaled sum over n-grams, the
fitted landmarks fold into one matrix of n-grams by languages, and a batch of texts is scored
by one sparse product with it. A long text is scored in pieces, as its n-grams would fill all slots.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import held_out, sample_texts
from tidemark.llm.workers import release

LONGEST_GRAM = 4
SLOT_BITS = 18  # n-grams are hashed to 2 ** 18 slots
GRAM_SLOTS = 1 << SLOT_BITS
PIECE_LETTERS = 10_000  # the n-grams of a piece take at most a sixth of the slots
UNDETERMINED = "und"
SHARPNESS = 6.0  # of the scale that turns regression outputs into scores from 0 to 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    lower = [chr(i).lower()[0] if chr(i).isalpha() else " " for i in range(sys.maxunicode + 1)]
    return np.fromiter(map(ord, lower), np.uint32, len(lower))


def _letter_codes(text: str | None) -> np.ndarray:
    """A text's letters with one space between words and at the ends; empty for a text without letters."""
    code = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")].astype(np.uint64)
    code = np.concatenate([[np.uint64(32)], code, [np.uint64(32)]])
    code = code[np.concatenate([[True], (code[1:] != 32) | (code[:-1] != 32)])]  # runs of spaces become one
    return code if len(code) > 2 else code[:0]


def _gram_slots(code: np.ndarray) -> np.ndarray:
    """The slots of all n-grams, each once."""
    if not len(code):
        return np.empty(0, np.int64)
    grams, gram = [], np.zeros_like(code)
    for n in range(1, min(LONGEST_GRAM, len(code)) + 1):
        gram = gram[:len(code) - n + 1] * np.uint64(1_000_003) + code[n - 1:] + np.uint64(n)
        grams.append((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS))
    slots = np.sort(np.concatenate(grams).astype(np.int64))
    return slots[np.concatenate([[True], slots[1:] != slots[:-1]])]


def gram_slots(text: str | None) -> np.ndarray:
    """The slots of all n-grams of a text's letters, each once; none for a text without letters."""
    return _gram_slots(_letter_codes(text))


def piece_slots(text: str | None) -> list[np.ndarray]:
    """The slots of each of the equal pieces, of at most ``PIECE_LETTERS`` letters, that a text is cut into."""
    code = _letter_codes(text)
    return [_gram_slots(piece) for piece in np.array_split(code, -(-len(code) // PIECE_LETTERS))] if len(code) else []


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and the matrix of n-gram slots by languages."""

    languages: tuple[str, ...]
    gram_weights: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """The best language and its score; ``und`` and 0 for texts without letters."""
        if not self.languages:
            return pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": 0.0})
        outputs = np.zeros((len(texts), len(self.languages)))
        sizes = np.zeros(len(texts))
        for row, text in enumerate(texts):
            pieces = piece_slots(text)
            sizes[row] = len(pieces)
            for slots in pieces:
                outputs[row] += self.gram_weights[slots].sum(0, dtype=np.float64) / np.sqrt(len(slots)) / len(pieces)
        best = outputs.argmax(1)
        scale = np.exp(SHARPNESS * (outputs - outputs.max(1, keepdims=True)))
        score = np.where(sizes > 0, 1 / scale.sum(1), 0.0)
        names = np.array(self.languages, object)[best]
        return pd.DataFrame({"language": np.where(sizes > 0, names, UNDETERMINED), "score": score})


def fit_language(examples: pd.DataFrame, landmarks_per_language: int = 40, ridge: float = 1e-3,
                 max_landmarks: int = 2_560) -> LanguageModel:
    """Fit on (label, text); without an example every text is undetermined.

    Where languages are many, ``max_landmarks`` are shared out between them, with at least one for each.
    """
    grams = [gram_slots(text) for text in examples["text"]]
    examples = examples.assign(grams=grams)[np.array([len(g) > 0 for g in grams], bool)]
    languages = tuple(sorted(examples["label"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((GRAM_SLOTS, 0), np.float32))
    landmarks_per_language = max(1, min(landmarks_per_language, max_landmarks // len(languages)))
    landmarks = examples[examples.groupby("label").cumcount() < landmarks_per_language]["grams"]
    presence = np.zeros((GRAM_SLOTS, -(-len(landmarks) // 8)), np.uint8)  # a bit per landmark
    for column, slots in enumerate(landmarks):
        presence[slots, column // 8] |= 128 >> column % 8
    size = np.sqrt([len(slots) for slots in landmarks])
    shared = lambda slots: sum(np.unpackbits(presence[slots[i:i + 8192]], axis=1, count=len(landmarks)).sum(0, dtype=np.int64)
                               for i in range(0, len(slots), 8192))
    similar = lambda texts: np.array([shared(slots) / size / np.sqrt(len(slots)) for slots in texts])
    kernel, between = similar(examples["grams"]), similar(landmarks)
    values, vectors = np.linalg.eigh(between)
    kept = values > 1e-6 * values.max()
    to_nystroem = vectors[:, kept] / np.sqrt(values[kept])
    x = kernel @ to_nystroem
    targets = np.where(examples["label"].to_numpy()[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    case = 1 / examples.groupby("label")["label"].transform("size").to_numpy()  # languages count alike
    solved = np.linalg.solve((x * case[:, None]).T @ x + ridge * np.eye(x.shape[1]), (x * case[:, None]).T @ targets)
    gram_weights = np.zeros((GRAM_SLOTS, len(languages)), np.float32)
    for slots, weights in zip(landmarks, (to_nystroem @ solved) / size[:, None]):
        gram_weights[slots] += weights.astype(np.float32)
    # Every worker holds the matrix; in half precision, 200 languages take 100 MB.
    return LanguageModel(languages, gram_weights.astype(np.float16))


def train_language(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                   per_language: int = 300) -> LanguageModel:
    """Fit on a sample of at most ``per_language`` documents of every language (see ``sample_texts``)."""
    return fit_language(sample_texts(docs, docs, key, language, text, per_language))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      columns: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language of each whole text and a score from 0 to 1.

    Texts that are null or have no letter get ``und`` with score 0. Columns that are already
    called like the new ones are replaced.
    """
    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            yield model.predict(batch.tolist())

    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumns({columns[0]: F.col("_language.language"), columns[1]: F.col("_language.score")}).drop("_language")


def document_language(spark, tables_dir: str) -> DataFrame:
    """Predict the language of every document; the quarter that ``held_out`` marks is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_language(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
