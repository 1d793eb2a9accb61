"""Periodic runs: stretches of a text where the same words come round at least four times.

The text is compared with itself shifted by each lag at once: one diagonal per lag. For each word,
the places where it occurred before lengthen the matches on their diagonals, and a diagonal that
the next word doesn't continue emits its run there and then if it is long enough.

Frequent words occurred before at countless lags that lead nowhere. So a word counts together with
the words after it: for periods above half of ``w`` and up to ``w``, the ``w`` words that start
there. In a run these occurred last exactly one period ago, since a nearer place would give the run
a smaller period. One earlier occurrence for each ``w`` (1, 2, 4, 8, ...) therefore finds every run,
and a text of n words takes n log n steps however often its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.word_ids import joined_ids, word_ids

#: A run has so many words at least, and so many times its period.
LEAST_WORDS = 6
LEAST_ROUNDS = 4

Run = tuple[int, int, int]


def earlier_occurrences(ids: np.ndarray) -> np.ndarray:
    """Rows (word, lag, words that match from there on), by word: each word's last earlier
    occurrences that can belong to a run."""
    found, width, total = [np.empty((0, 3), np.int64)], 1, len(ids)
    while LEAST_ROUNDS * (width // 2 + 1) <= total:
        order = np.argsort(ids, kind="stable")
        again = ids[order[1:]] == ids[order[:-1]]
        if not again.any():
            break
        word, lag = order[1:][again], (order[1:] - order[:-1])[again]
        near = (lag <= width) & (2 * lag > width)
        found.append(np.column_stack([word[near], lag[near], np.full(near.sum(), width)]))
        ids, width = joined_ids(ids[:-width], ids[width:]), 2 * width
    found = np.concatenate(found)
    return found[np.argsort(found[:, 0], kind="stable")]


def find_in(words: list[bytes]) -> Iterator[Run]:
    """The runs of a text as (first word, length, period), in the order in which they end."""
    active: dict[int, tuple[int, int, int]] = {}  # lag: first and last word that matches, words matched from there

    def ended(word: int) -> Iterator[Run]:
        for lag in [lag for lag, (_, last, _) in active.items() if last < word - 1]:
            first, last, width = active.pop(lag)
            length = last + width - first + lag
            if length >= max(LEAST_WORDS, LEAST_ROUNDS * lag):
                yield first - lag, length, lag

    for word, lag, width in earlier_occurrences(word_ids(words)).tolist():
        yield from ended(word)
        active[lag] = active.get(lag, (word,))[0], word, width
    yield from ended(len(words) + 1)


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run repeats after its first round."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return list(compress(words, kept.tolist()))


def find_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs and the text without their repetitions: doc_id, runs (an array of
    start, length and period in words, by start, then period) and collapsed (the words kept, with
    one space between them). Words are separated by ASCII white space and compared as they are.
    A null or empty text has no runs and an empty collapsed text."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            found, collapsed = [], []
            for text in batch.column("text").to_pylist():
                words = (text or b"").split()
                runs = sorted(find_in(words), key=lambda run: (run[0], run[2]))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                collapsed.append(b" ".join(collapse(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, its longest one (the first of equally long ones; nulls
    without any), and checksums of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("negative"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = find_runs(docs).withColumn("longest", longest)
    length = -F.col("longest.negative")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.expr("-1000 * longest.negative div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
