"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the shares of its 3-, 4- and 5-character n-grams, hashed
to a fixed number of slots. Each is multiplied by how much more often toxic than
other texts have it, as a log ratio, and a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDERS = (3, 4, 5)
SLOT_BITS = 18
#: The model is fitted on at most so many labelled texts, taken in the order of a hash of their ids.
SAMPLE_ROWS = 4_000
PART_CHARS = 1 << 20


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """The slots of all n-grams of a text, a part of the text at a time."""
    text = f" {text.lower()} "
    for low in range(0, len(text), PART_CHARS):
        part = text[low:low + PART_CHARS + max(ORDERS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        total = np.zeros(len(codes), np.uint32)
        for k in range(max(ORDERS)):
            rest = codes[k:]
            total = total[:len(rest)] * np.uint32(0x01000193) + rest
            if k + 1 in ORDERS:
                yield ((total[:PART_CHARS] ^ (total[:PART_CHARS] >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


@dataclass
class Model:
    """Weight of each slot, with the log-count ratio multiplied in, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        for slots in ngram_slots(text or ""):
            total += float(self.weights[slots].sum(dtype=np.float64))
            n += len(slots)
        return 1.0 / (1.0 + float(np.exp(-np.clip(total / max(n, 1) + self.bias, -500, 500))))


def fit(texts: list[str | None], labels: np.ndarray, least_ratio: float = 0.7, steps: int = 300, penalty: float = 1e-3) -> Model:
    """Fit the classifier; without both labels it gives every text their share.

    Slots whose log-count ratio is near zero tell nothing and are left out.
    """
    n_slots, n = 1 << SLOT_BITS, len(texts)
    labels = labels.astype(np.float64)
    share = float(np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3))
    prior = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < n:
        return Model(np.zeros(n_slots, np.float32), prior)
    having = np.ones((2, n_slots))
    for text, label in zip(texts, labels):
        having[int(label), np.unique(np.concatenate(list(ngram_slots(text or ""))))] += 1
    ratio = np.log(having[1] / (labels.sum() + 2)) - np.log(having[0] / (n - labels.sum() + 2))
    ratio[np.abs(ratio) < least_ratio] = 0
    found, shares = [], []
    for text in texts:
        slots, count = np.unique(np.concatenate(list(ngram_slots(text or ""))), return_counts=True)
        used = ratio[slots] != 0
        found.append(slots[used].astype(np.int32))
        shares.append((count[used] / max(1, count.sum())).astype(np.float32))
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(s) for s in found])
    slots = np.concatenate(found)
    values = np.concatenate(shares) * ratio[slots]
    scale = 1 / max(1e-12, float(np.sqrt(np.bincount(rows, values ** 2, n).mean())))
    values *= scale
    weights, bias = np.full(n_slots, 1.0), prior
    mean_w, mean_b, square_w, square_b = np.zeros(n_slots), 0.0, np.zeros(n_slots), 0.0
    for step in range(1, steps + 1):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(rows, values * weights[slots], n) + bias, -30, 30)))
        off = (guess - labels) / n
        slope_w = np.bincount(slots, values * off[rows], n_slots) + penalty / n * weights
        slope_b = off.sum()
        mean_w, mean_b = 0.9 * mean_w + 0.1 * slope_w, 0.9 * mean_b + 0.1 * slope_b
        square_w, square_b = 0.99 * square_w + 0.01 * slope_w ** 2, 0.99 * square_b + 0.01 * slope_b ** 2
        rate = 0.05 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        weights -= rate * mean_w / (np.sqrt(square_w) + 1e-9)
        bias -= rate * mean_b / (np.sqrt(square_b) + 1e-9)
    return Model((weights * ratio * scale).astype(np.float32), float(bias))


def fit_labelled(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their ids.

    Labels that are null, or whose document is missing, are passed over.
    """
    key = F.col(id_column)
    chosen = (labels.where(F.col(label_column).isNotNull() & key.isNotNull()).select(key, F.col(label_column).alias("label"))
              .orderBy(F.xxhash64(key), key, "label").limit(rows))
    found = (docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column)
             .select(id_column, "text", "label").toArrow().sort_by([(id_column, "ascending"), ("label", "ascending")]))
    return fit(found["text"].to_pylist(), found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Append the score, 0 to 1, of every row's whole text.

    Null and empty texts get the score of a text without n-grams of note. All
    columns are kept; one that is already named ``score_column`` is replaced.
    """
    docs = docs.drop(score_column)
    at = docs.columns.index(text_column)
    schema = T.StructType([*docs.schema, T.StructField(score_column, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)
