"""Substring dedup: passages that repeat across documents, whole paragraphs first.

A paragraph is a line with at least one word. Equal ones share a fingerprint. Similar ones
(five-word shingles, Jaccard similarity of 0.8 or more) are found by MinHash: ``BANDS`` bands
of ``ROWS`` minima each let a pair at the threshold collide with a probability of 0.999.
Colliding paragraphs are compared exactly and clustered by connected components; the first
occurrence of a cluster stays, the others are to be removed.

Short lines recur by nature. Repeated paragraphs count only where those that follow each
other in a document make up a passage of ``PASSAGE`` words or more.

What stays is then searched for runs of ``PASSAGE`` or more equal words, whatever surrounds them
and wherever lines break. Each window of ``PASSAGE`` words has an anchor, the smallest hash of
the ``ANCHOR`` words in a row within it, so equal windows have equal anchors. Only windows
with an anchor that several documents share are compared, by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.links import linked
from salescope.llm.shingles import LOWER, WIDTH, mixed, shingle_set, shingles, sketch, word_hashes

PASSAGE = 50
ANCHOR = 10
BANDS, ROWS = 10, 3
#: Paragraphs of fewer words have so few shingles that similar ones are equal.
LEAST_WORDS = WIDTH + 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

_FOUND = "doc_id long, number int, start int, end int, n_words int, item long, buckets array<long>, anchors array<long>"


def _paragraphs(text: str) -> tuple[list[tuple[int, int]], list[int], np.ndarray]:
    """Start and end, and number of words, of each paragraph, and the hashes of all words."""
    lines = text.split("\n")
    words = [line.encode().translate(LOWER).split() for line in lines]
    ends = accumulate(len(line) + 1 for line in lines)
    spans = [(end - len(line) - 1, end - 1) for end, line, own in zip(ends, lines, words) if own]
    counts = [len(own) for own in words if own]
    return spans, counts, np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sum(counts))


def _fingerprints(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each paragraph's words in their order."""
    starts = np.cumsum(counts) - counts
    places = np.arange(len(hashes)) - np.repeat(starts, counts)
    return mixed(np.add.reduceat(mixed(hashes + places.astype(np.uint64) * _FACTOR), starts))


def _buckets(counts: np.ndarray, hashes: np.ndarray) -> dict[int, np.ndarray]:
    """The MinHash bands of the paragraphs that are long enough, by their number."""
    numbers = np.flatnonzero(counts >= LEAST_WORDS)
    if not len(numbers):
        return {}
    found = shingles(hashes)
    sizes, starts = (counts - WIDTH + 1)[numbers], (np.cumsum(counts) - counts)[numbers]
    firsts = np.cumsum(sizes) - sizes
    found = found[np.arange(sizes.sum()) + np.repeat(starts - firsts, sizes)]  # none crosses a line's end
    minima = np.stack([np.minimum.reduceat(found * seed, firsts) for seed in _SEEDS], axis=1)
    bands = mixed(minima).reshape(-1, BANDS, ROWS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)
    return dict(zip(numbers.tolist(), mixed(bands).view(np.int64)))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _window_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all ``ANCHOR`` words in a row, and the anchor of each window."""
    found = shingles(hashes, ANCHOR)
    return found, _least(found, PASSAGE - ANCHOR + 1)


def _anchors(counts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text's windows in order, and how many start in each paragraph."""
    if len(hashes) < PASSAGE:
        return hashes[:0], np.zeros(len(counts), np.int64)
    found, anchors = _window_anchors(hashes)
    # One that is the smallest of some window equals the largest anchor of all windows around it.
    around = ~_least(np.pad(~anchors, PASSAGE - ANCHOR, constant_values=~np.uint64(0)), PASSAGE - ANCHOR + 1)
    places = np.flatnonzero(found == around)
    places = places[np.diff(found[places], prepend=~found[places[:1]]) != 0]
    numbers = np.searchsorted(np.cumsum(counts), places, side="right")
    return found[places], np.bincount(numbers, minlength=len(counts))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        columns: list[list] = [[] for _ in range(7)]
        anchors, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), tables.strings(batch)):
            spans, counts, hashes = _paragraphs(text)
            if not spans:
                continue
            buckets = _buckets(np.array(counts), hashes)
            for column, values in zip((anchors, sizes), _anchors(np.array(counts), hashes)):
                column.append(values)
            new = ([doc_id] * len(spans), range(len(spans)), [a for a, _ in spans], [b for _, b in spans], counts,
                   _fingerprints(np.array(counts), hashes).view(np.int64).tolist(),
                   [buckets.get(number) for number in range(len(spans))])
            for column, values in zip(columns, new):
                column.extend(values)
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(column, kind) for column, kind in zip(columns, kinds)),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(anchors).view(np.int64)))],
            ["doc_id", "number", "start", "end", "n_words", "item", "buckets", "anchors"])


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in code points."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.pad((codes != 32) & ((codes < 9) | (codes > 13)), 1).astype(np.int8)
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows with one of the given anchors that lie outside the paragraphs to be removed."""
    for batch in tables.slices(batches):
        found = [[np.zeros(0, np.int64)] for _ in range(5)]
        for doc_id, text, anchors, gone in zip(batch.column("doc_id").to_pylist(), tables.strings(batch),
                                               batch.column("anchors"), batch.column("gone").to_pylist()):
            hashes, (starts, ends) = word_hashes(text.encode()), _word_places(text)
            if len(hashes) < PASSAGE:
                continue
            wanted = np.isin(_window_anchors(hashes)[1], anchors.values.to_numpy().view(np.uint64))
            for span in gone or []:
                first, after = np.searchsorted(starts, [span["start"], span["end"]])
                wanted[max(0, first - PASSAGE + 1):after] = False
            places = np.flatnonzero(wanted)
            new = (np.full(len(places), doc_id), places, starts[places], ends[places + PASSAGE - 1],
                   shingles(hashes, PASSAGE)[places].view(np.int64))
            for column, values in zip(found, new):
                column.append(values)
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), kind) for column, kind in zip(found, kinds)],
                                         ["doc_id", "place", "start", "end", "window"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        sets = [shingle_set(text.encode()) for text in tables.strings(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), pa.array([len(found) for found in sets], pa.int32()), pa.array(map(sketch, sets), pa.binary()),
             pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64()))],
            ["item", "size", "sketch", "shingles"])


def _repeated_runs(texts: DataFrame, found: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """The runs of equal words that repeat across documents outside removed paragraphs."""
    gone = paragraphs.where("removed")
    anchors = found.where("size(anchors) > 0").join(gone, ["doc_id", "start"], "left_anti").select(
        "doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    anchors = anchors.join(shared.where("first != last").select("anchor"), "anchor")
    anchors = anchors.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    gone = gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    windows = texts.join(anchors, "doc_id").join(gone, "doc_id", "left").mapInArrow(
        _windows, "doc_id long, place int, start int, end int, window long")
    windows = tables.stored(windows, "windows")

    shared = windows.groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    shared = shared.where("first.doc_id != last").select("window", "first.*")
    # Windows that follow each other where they first occur are one passage.
    passage = F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    shared = shared.select("window", F.col("doc_id").alias("first"), F.xxhash64("doc_id", passage).alias("cluster"))
    rows = windows.join(shared, "window").drop("window").repartition("doc_id").distinct()
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc_id", "cluster").orderBy("place"))
    return rows.withColumn("run", run).groupBy("doc_id", "cluster", "first", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.count("*") + PASSAGE - 1).cast("int").alias("n_words")).select(
        "doc_id", "start", "end", "n_words", "cluster", (F.col("doc_id") != F.col("first")).alias("removed"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages that repeat across documents: paragraphs, and runs of words within others.

    Returns doc_id, start, end (code points, end exclusive), n_words, cluster (equal for similar
    paragraphs, and for runs from one passage) and removed: false for the cluster's first
    occurrence by doc_id and place. A run can lie in a paragraph that stays, and runs from
    different passages can overlap; what any row removes stays in an earlier place. Documents without
    repeated passages, and null or empty texts, have no rows. Repetition within one document alone
    doesn't count, and neither do repeated rows: those with the same doc_id and text are one document."""
    texts = docs.select("doc_id", "text")
    found = tables.stored(texts.mapInArrow(_find, _FOUND), "paragraphs")
    buckets = found.where("buckets IS NOT NULL").select("item", F.explode("buckets").alias("bucket")).distinct()
    buckets = buckets.withColumn("members", F.count("*").over(Window.partitionBy("bucket"))).where("members > 1")
    buckets = tables.stored(buckets, "buckets")

    # One occurrence of each paragraph that has candidates gives its text.
    place = F.min(F.struct("doc_id", "start", "end")).alias("place")
    places = found.join(buckets.select("item").distinct(), "item", "left_semi").groupBy("item").agg(place)
    places = places.select("item", "place.*").join(texts, "doc_id")
    own = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    sets = places.select("item", own.alias("text")).mapInArrow(
        _sets, "item long, size int, sketch binary, shingles array<long>")
    sets = tables.stored(sets.dropDuplicates(["item"]), "sets")
    clusters = linked(buckets, sets.select("item", "size", "sketch"), lambda _: sets.select("item", "shingles"))

    items = found.groupBy("item").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.max("doc_id").alias("last"))
    items = items.join(clusters, "item", "left").withColumn("cluster", F.coalesce("component", "item"))
    repeated = items.groupBy("cluster").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    repeated = repeated.where("first.doc_id != last").select("cluster", "first")
    items = items.select("item", "cluster").join(repeated, "cluster")

    # One shuffle by document serves what follows; repeated rows of a document count once.
    rows = found.drop("buckets", "anchors").join(items, "item").repartition("doc_id").distinct()
    run = F.col("number") - F.row_number().over(Window.partitionBy("doc_id").orderBy("number"))
    rows = rows.withColumn("run", run)
    rows = rows.withColumn("passage", F.sum("n_words").over(Window.partitionBy("doc_id", "run")))
    removed = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("number") != F.col("first.number"))
    rows = tables.stored(rows.where(F.col("passage") >= PASSAGE).select(
        "doc_id", "start", "end", "n_words", "cluster", removed.alias("removed")), "repeated")
    return rows.unionByName(_repeated_runs(texts, found, rows))


def repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """The repeated passages of all documents."""
    return repeated_passages(tables.read(spark, root, "documents"))
