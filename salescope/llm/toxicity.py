"""Toxicity: significant toxic passages, found as maximum-scoring segments of a text.

Labelled documents give every word its log-odds of coming from a toxic one. Counts are
smoothed with Dirichlet priors in two steps: a word leans on all words that begin alike, and
these lean on the share of toxic documents, so that a new ending of a known insult counts.
Words without notable log-odds cost ``NEUTRAL`` each.

A linear scan finds all maximal segments of positive total. How high the best segment of a
clean text of n words gets by chance follows an extreme-value law, P = 1 - exp(-K n e^(-L S)),
whose K and L are fitted to the clean training documents. Segments that are rare under this
law are toxic passages, and their surprise adds up to the document's score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.decontamination import words

#: The model is fitted on so many labelled documents at most, spread evenly by their ids. That
#: also bounds the words it holds: all notable ones of these documents.
TRAINING_DOCUMENTS = 200_000
STEM = 5
#: Longer words are told apart by so many bytes, in training and in scoring.
WORD_BYTES = 64
PRIOR = 3
#: Least log-odds that make a word count, and the score of any other word.
NOTABLE = 2.0
NEUTRAL = -0.25
#: A passage is reported when a clean text of this length has one as good this often at most.
SIGNIFICANT = 0.01
THRESHOLD = 0.7
REMEMBERED = 500_000


class Model(NamedTuple):
    words: dict[bytes, float]
    stems: dict[bytes, float]
    toxic_share: float
    k: float = 1e-3
    decay: float = 1.0


class Scores(dict):
    """Each word's score, 0 for neutral ones."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: bytes) -> float:
        score = self.model.words.get(word[:WORD_BYTES])
        if score is None:
            score = self.model.stems.get(word[:STEM], 0.0)
        self[word] = score = score if score >= NOTABLE else 0.0
        return score

    def of(self, found: list[bytes]) -> list[float]:
        if len(self) > REMEMBERED:
            self.clear()
        return list(map(self.__getitem__, found))


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments in order: (start, end exclusive, score).

    0 stands for ``NEUTRAL``. Each segment remembers the last one before it that began at a
    lower running total, which makes the scan linear."""
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, lower one
    total, last = 0.0, 0
    for at, score in enumerate(scores):
        if not score:
            continue
        before = total + NEUTRAL * (at - last)
        total, last = before + score, at + 1
        start, top = at, len(found) - 1
        while True:
            lower = top
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            start, before, top = found[lower][0], found[lower][2], found[lower][4]
            del found[lower:]
        found.append((start, at + 1, before, total, lower))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def chance(model: Model, n_words: int, score: float) -> float:
    """How likely the best segment of a clean text scores so high."""
    return -math.expm1(-model.k * n_words * math.exp(-model.decay * score)) if score > 0 else 1.0


def judge(model: Model, scores: list[float]) -> tuple[float, list[tuple[int, int, float]]]:
    """The probability that a text is toxic, and its significant passages with their chance."""
    found = [(start, end, max(chance(model, len(scores), score), 1e-30))
             for start, end, score in (segments(scores) if any(scores) else [])]
    passages = [passage for passage in found if passage[2] <= SIGNIFICANT]
    surprise = -sum(math.log(p) for _, _, p in passages) or max((-math.log(p) for _, _, p in found), default=0.0)
    # A chance p is evidence of at most 1 / (e p -ln p) to one, whatever toxic texts look like.
    evidence = surprise - 1 - math.log(surprise) if surprise > 1 else 0.0
    odds = evidence + math.log(model.toxic_share / (1 - model.toxic_share))
    return 1 / (1 + math.exp(-min(odds, 50.0))), passages


def _training(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their label. The labels are broadcast: their number is bounded."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of this partition each word occurs."""
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def flushed() -> pa.RecordBatch:
        found = list(counts[0].keys() | counts[1].keys())
        made = pa.RecordBatch.from_arrays(
            [pa.array(found, pa.binary())] + [pa.array([c[word] for word in found], pa.int64()) for c in counts],
            ["word", "clean", "toxic"])
        for c in counts:
            c.clear()
        return made

    for batch in tables.slices(batches):
        for text, toxic in zip(tables.strings(batch), batch.column("toxic").to_pylist()):
            counts[toxic].update({word[:WORD_BYTES] for word in words(text.encode())})
        if len(counts[0]) > REMEMBERED:
            yield flushed()
    yield flushed()


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the model on labelled documents (doc_id, toxic 0 or 1; other labels are ignored).

    Without toxic or without clean documents no word is notable."""
    training = _training(docs, labels)
    of_class = {row.toxic: row.n for row in training.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = (of_class.get(1, 0) + 1) / (sum(of_class.values()) + 10)
    if len(of_class) < 2:
        return Model({}, {}, min(share, 0.5))
    counted = training.mapInArrow(_count_words, "word binary, clean long, toxic long")
    counted = tables.stored(counted.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "words")

    def log_odds(prior):
        toxic = (F.col("toxic") + PRIOR * prior) / (F.col("toxic") + F.col("clean") + PRIOR)
        return F.log(toxic / (1 - toxic)) - math.log(share / (1 - share))

    stems = counted.groupBy(F.substring("word", 1, STEM).alias("stem")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = stems.select("stem", log_odds(F.lit(share)).alias("stem_score"),
                         ((F.col("toxic") + PRIOR * share) / (F.col("toxic") + F.col("clean") + PRIOR)).alias("stem_share"))
    by_word = counted.withColumn("stem", F.substring("word", 1, STEM)).join(stems, "stem").withColumn(
        "score", log_odds(F.col("stem_share")))
    # A word that isn't notable itself matters when its stem is.
    by_word = by_word.where((F.col("score") >= NOTABLE) | (F.col("stem_score") >= NOTABLE))
    kept = by_word.select("word", "score").collect()
    stems = stems.where(F.col("stem_score") >= NOTABLE).collect()
    model = Model({bytes(row.word): row.score for row in kept}, {bytes(row.stem): row.stem_score for row in stems}, share)
    return _fit_chance(training.where("toxic = 0"), model)


def _fit_chance(clean: DataFrame, model: Model) -> Model:
    """Fit the extreme-value law to the best segments of clean documents: above 0 they fall off
    exponentially, in proportion to the words that could start one."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, n_words, tops = Scores(model), 0, []
        for batch in tables.slices(batches):
            for text in tables.strings(batch):
                found = scores.of(words(text.encode()))
                n_words += len(found)
                if any(found):
                    tops.append(max(score for _, _, score in segments(found)))
        yield pa.RecordBatch.from_pydict({"n_words": [n_words], "hits": [len(tops)], "total": [float(sum(tops))]})

    row = clean.mapInArrow(best, "n_words long, hits long, total double").agg(
        F.sum("n_words").alias("n_words"), F.sum("hits").alias("hits"), F.sum("total").alias("total")).first()
    decay = min(1.0, (row.hits + 1) / (row.total + 1))
    return model._replace(k=(row.hits + 1) / ((row.n_words or 0) + 1), decay=decay)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Per document its toxicity: doc_id, score (0 to 1) and passages (start and end exclusive
    in words, chance). A null or empty text has no passage and scores below any that has."""
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(model)
        for batch in tables.slices(batches):
            judged = [judge(model, scores.of(words(text.encode()))) for text in tables.strings(batch)]
            passages = [[{"start": a, "end": b, "chance": p} for a, b, p in found] for _, found in judged]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([score for score, _ in judged], pa.float64()),
                 pa.array(passages, pa.list_(passage))], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, passages array<struct<start: int, end: int, chance: double>>")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a third of the labels, by a checksum of the id, is held out."""
    docs, labels = tables.read(spark, root, "documents"), tables.read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                           (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
