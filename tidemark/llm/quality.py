"""Text quality from compression: which labelled texts does a document compress like?

One Zstandard dictionary is built from texts labelled good and one from texts labelled bad.
A document is cut into pieces of a fixed size, so that long and short documents behave alike,
and every piece is compressed with either dictionary and with none. The difference of the two
dictionary sizes, divided by the size without one, says which side the text resembles. A small
logistic curve, fitted on labelled texts that neither dictionary has seen, turns that
difference and the plain compression ratio into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import held_out, sample_texts
from tidemark.llm.workers import release

PIECE_BYTES = 1024
LEVEL = 3
DICTIONARY_BYTES = 112_640


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def build_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary of the texts; their plain bytes where they are too few to train on."""
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, the log compression ratio and their products."""
    with_good, with_bad, plain = _compressor(good), _compressor(bad), _compressor(None)
    sizes = np.zeros((len(texts), 4))
    for row, text in enumerate(texts):
        for piece in _pieces(text):
            sizes[row] += (len(with_good.compress(piece)), len(with_bad.compress(piece)),
                           len(plain.compress(piece)), len(piece))
    difference = (sizes[:, 1] - sizes[:, 0]) / np.maximum(sizes[:, 2], 1)
    ratio = np.log((sizes[:, 2] + 1) / (sizes[:, 3] + 20))
    return np.column_stack([difference, ratio, difference ** 2, difference * ratio, ratio ** 2])


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over their sizes; without dictionaries, one fixed score."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()
    fixed: float | None = None

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.fixed is not None:
            return np.full(len(texts), self.fixed)
        x = (_features(texts, self.good, self.bad) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ np.array(self.weights[1:]), -30, 30)))


def fit_quality(examples: pd.DataFrame) -> QualityModel:
    """Fit on (label 0 or 1, text, weight). With fewer than ten texts of a label the score is fixed at the
    weighted share of label 1, or 0.5 where there is no label at all."""
    good, bad = examples[examples["label"] == 1], examples[examples["label"] == 0]
    if min(len(good), len(bad)) < 10:
        total = good["weight"].sum() + bad["weight"].sum()
        return QualityModel(b"", b"", fixed=float(good["weight"].sum() / total) if total else 0.5)
    # Every second example of a label builds its dictionary, the others fit the curve.
    good_dictionary, bad_dictionary = (build_dictionary(list(side["text"][::2])) for side in (good, bad))
    unseen = pd.concat([good[1::2], bad[1::2]])
    x = _features(list(unseen["text"]), good_dictionary, bad_dictionary)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - centre) / scale])
    y = unseen["label"].to_numpy(float)
    case = unseen["weight"].to_numpy(float)
    case = case * len(case) / case.sum()
    ridge = np.diag([1e-6] + [0.3] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's steps for weighted logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (case * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge
        w = w - np.linalg.solve(curve, x.T @ (case * (p - y)) + ridge @ w)
    return QualityModel(good_dictionary, bad_dictionary, tuple(centre), tuple(scale), tuple(w))


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", per_label: int = 2500) -> QualityModel:
    """Fit on a sample of at most ``per_label`` labelled documents of each label (see ``sample_texts``)."""
    return fit_quality(sample_texts(docs, labels.where(F.col(label).isin(0, 1)), key, label, text, per_label))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that a document is good.

    Whole texts are scored, each on its own, so equal texts get equal scores. Null and empty
    texts get the score of an empty text. A column that is already called ``column`` is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release()
        for batch in batches:
            yield pd.Series(model.score(batch.tolist()))

    return docs.withColumn(column, score(F.col(text)))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Score every document; the quarter that ``held_out`` marks is never learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = train_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
