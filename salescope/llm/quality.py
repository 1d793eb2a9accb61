"""Quality classifier without hand-made labels.

Simple heuristics each call a text bad or abstain, and one calls ordinary ones good. Expectation-maximisation over the
counts of their vote patterns estimates how reliable each heuristic is, and from that how
likely a text is good given its votes. These posteriors then train a linear scorer on hashed
features, which judges every text, also where the heuristics abstain or disagree.

Vote patterns of all documents are counted; there are at most 2^7 of them, however many
documents. The scorer is trained on up to ``TRAINING_DOCUMENTS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables

TRAINING_DOCUMENTS = 20_000
TRAINERS = 8
KEEP = 0.5
_PAIR_BITS = 12
_STEPS = 16
_SYMBOLS = bytes(b for b in range(33, 127) if chr(b) in "#$%&*+<=>@[\\]^_`{|}~")
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))

#: What is measured, each with the most a good text has and the least a bad one has.
HEURISTICS = {
    "symbols per character": (0.005, 0.03),
    "capitals per letter": (0.15, 0.4),
    "exclamation marks per word": (0.02, 0.15),
    "words like the one before": (0.05, 0.3),
    "short words of symbols only": (0.02, 0.15),
    "lines repeated more than once": (0.2, 0.5),
}
N_FEATURES = (1 << _PAIR_BITS) + len(HEURISTICS) * _STEPS + 1


def measures(text: bytes) -> list[float]:
    """The values of ``HEURISTICS``."""
    size, found, lines = max(len(text), 1), text.split(), text.split(b"\n")

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    capitals, n_words = count(_CAPITALS), max(len(found), 1)
    same = sum(map(bytes.__eq__, found, found[1:]))
    bare = sum(not word.strip(_SYMBOLS) for word in found if len(word) <= 3)
    return [count(_SYMBOLS) / size, capitals / max(capitals + count(_SMALL), 1), text.count(b"!") / n_words,
            same / n_words, bare / n_words,
            max(len(lines) - len(set(lines)) - 1, 0) / len(lines)]


def votes(values: list[float]) -> list[int]:
    """1 for good, 2 for bad, 0 where a heuristic abstains. Each measure can only speak against
    a text; the last vote speaks for those that all measures find ordinary."""
    limits = list(zip(values, HEURISTICS.values()))
    ordinary = all(value <= good for value, (good, _) in limits)
    return [2 * (value >= bad) for value, (_, bad) in limits] + [int(ordinary)]


class LabelModel(NamedTuple):
    """How likely each vote is for bad and good texts, and how many texts are good."""

    likelihood: np.ndarray  # class, heuristic, vote
    good: float

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are good."""
        each = np.arange(patterns.shape[1])
        bad, good = (np.log(table[each, patterns]).sum(axis=1) for table in self.likelihood)
        return 1 / (1 + np.exp(np.clip(bad + np.log(1 - self.good) - good - np.log(self.good), -50, 50)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation from the start that any bad vote makes a text bad."""
    posterior = np.where((patterns == 2).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        likelihood = np.ones((2, patterns.shape[1], 3))
        for k, weight in enumerate(((1 - posterior) * counts, posterior * counts)):
            for h in range(patterns.shape[1]):
                likelihood[k, h] += np.bincount(patterns[:, h], weight, minlength=3)
        likelihood /= likelihood.sum(axis=2, keepdims=True)
        model = LabelModel(likelihood, float(np.clip((posterior * counts).sum() / counts.sum(), 0.01, 0.99)))
        before, posterior = posterior, model.posterior(patterns)
        if np.abs(before - posterior).max() < 1e-6:
            break
    return model


def features(text: bytes, values: list[float]) -> np.ndarray:
    """Hashed features: how frequent each pair of adjacent bytes is, and each measured value's step."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = (codes[:-1] * 256 + codes[1:]) * np.uint32(2654435769) >> np.uint32(32 - _PAIR_BITS)
    found = np.sqrt(np.bincount(pairs, minlength=1 << _PAIR_BITS) / max(len(pairs), 1))
    steps = np.zeros((len(values), _STEPS))
    steps[np.arange(len(values)), [min(int(value ** 0.5 * _STEPS), _STEPS - 1) for value in values]] = 1
    return np.concatenate([found, steps.ravel(), [1.0]])


def fit_scorer(rows: np.ndarray, targets: np.ndarray, epochs: int = 20, rate: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels by gradient descent in small batches."""
    weights, squares = np.zeros(rows.shape[1]), np.full(rows.shape[1], 1e-6)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 50)):
            wrong = 1 / (1 + np.exp(-rows[part] @ weights)) - targets[part]
            gradient = wrong @ rows[part] / len(part) + 1e-5 * weights
            squares += gradient ** 2
            weights -= rate * gradient / np.sqrt(squares)
    return weights


def _bytes(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def training_rows(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The features and votes of all texts. The features grow in place: they are most of what a
    trainer holds, and a second copy of them would double its memory."""
    rows, patterns = np.empty((0, N_FEATURES), np.float32), []
    for batch in tables.slices(batches):
        done = len(rows)
        rows.resize((done + batch.num_rows, N_FEATURES), refcheck=False)
        for row, text in enumerate(_bytes(batch), done):
            values = measures(text)
            rows[row] = features(text, values)
            patterns.append(votes(values))
    return rows, np.array(patterns)


def train(docs: DataFrame) -> np.ndarray:
    """The weights of the linear scorer for a corpus; zeros for one without texts."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([bytes(votes(measures(text))) for text in _bytes(batch)], pa.binary())], ["votes"])

    # Copies of a text have different ids, which spreads them over the trainers.
    texts = docs.where("length(trim(text)) > 0").select("text", F.xxhash64("doc_id", "text").alias("hash"))
    counted = texts.select("text").mapInArrow(vote, "votes binary").groupBy("votes").count().collect()
    if not counted:
        return np.zeros(N_FEATURES)
    counts = np.array([row["count"] for row in counted], float)
    model = fit_label_model(np.array([list(row.votes) for row in counted]), counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, patterns = training_rows(batches)
        if len(rows):
            weights = fit_scorer(rows, model.posterior(patterns))
            yield pa.RecordBatch.from_arrays([pa.array([len(rows)], pa.int64()), pa.array([weights.tolist()])], ["n", "weights"])

    share = min(1.0, TRAINING_DOCUMENTS / counts.sum())
    chosen = texts.where(F.pmod("hash", F.lit(1 << 30)) < int(share * (1 << 30)))
    learned = chosen.repartition(TRAINERS, "hash").select("text").mapInArrow(learn, "n long, weights array<double>").collect()
    return np.average([row.weights for row in learned], axis=0, weights=[row.n for row in learned]) if learned else np.zeros(N_FEATURES)


def _score(text: bytes, weights: np.ndarray) -> float:
    if not text.strip():
        return 0.0
    return float(1 / (1 + np.exp(-np.clip(features(text, measures(text)) @ weights, -50, 50))))


def score_quality(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Per document its quality: doc_id, score (0 to 1) and keep (``KEEP`` or more).

    A null text, or one of white space only, scores 0."""
    weights = train(docs) if weights is None else weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            scores = [_score(text, weights) for text in _bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("keep", F.col("score") >= KEEP)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents to keep, with all their columns."""
    weights, at = train(docs), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([_score(text or b"", weights) >= KEEP for text in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict for every document."""
    return score_quality(tables.read(spark, root, "documents"))
