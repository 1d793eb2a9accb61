"""N-gram Jaccard join: all documents whose shingle sets have a similarity of 0.8 or more.

Two similar sets of s and t shingles differ in (s + t) / 9 members at most. Hashing splits the
universe of shingles into segments. If a set has members in more segments than it can differ
in, a similar set is equal to it in at least one of them, so segments are indexed and only
sets that share one are compared. Sizes fall into bands, each twice as wide as the one
before, with segments to suit; a set that can have partners in the next band is indexed there
too. Sets of up to eight members can differ in one at most: they are indexed whole and with
each member left out.

What an index entry costs depends on how many sets share it. A set has more entries than the
pigeonhole argument needs, and leaves out as many of its most shared ones. Both sets of a
pair rank entries alike, so they keep at least one in common.

Segments follow hashes: that a set falls into too few of them has a probability below one in
a billion, like a clash of hashes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.links import linked
from salescope.llm.shingles import mixed, shingle_set, sketch

#: The largest set of the first band, and of the bands where each shingle has its own segment.
TINY, SMALL = 8, 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _band(size: int) -> int:
    return max(0, (size - 1).bit_length() - 3)


@functools.cache
def _segments(band: int) -> int:
    """Into how many segments a band splits the universe: as few as its sets can do with."""
    top = TINY << band
    if top <= SMALL:
        return 8 * top
    count = top // 4
    while max(_needed(top, count), _needed(top // 2 + 1, count)) > count:
        count += max(1, count // 16)
    return count


@functools.cache
def _needed(size: int, segments: int) -> int:
    """How many leading segments hold members of a set in more places than it can differ in
    from any partner, six standard deviations to spare."""
    if segments >= 8 * size:
        return segments
    filled = -math.expm1(size * math.log1p(-1 / segments))
    spread, least = 6 * math.sqrt(filled * (1 - filled)), size // 4 + 1
    return math.ceil(((spread + math.sqrt(spread ** 2 + 4 * filled * least)) / (2 * filled)) ** 2)


def signatures(found: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """A set's index entries: band, how many it can leave out, and their hashes."""
    size, entries = len(found), []
    if not size:
        return entries
    for band in range(_band(size), _band(size + size // 4) + 1):
        if band == 0:
            members = mixed(found)
            entries.append((0, 0, mixed(np.append(members.sum() - members, members.sum()))))
            continue
        count, top = _segments(band), TINY << band
        reach = count if top <= SMALL else min(count, _needed(min(size + size // 4, top), count))
        # Segments are ranges of hashes, and the set is sorted.
        segment = (found >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        segment = segment[:np.searchsorted(segment, reach)]
        starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(count)))
        if not len(starts):
            continue
        contents = np.add.reduceat(mixed(found[:len(segment)]), starts)
        certain = int(np.searchsorted(segment[starts], min(reach, _needed(size, count))))
        entries.append((band, max(0, certain - size // 4 - 1),
                        mixed(contents + segment[starts] * _FACTOR + np.uint64(band))))
    return entries


_ENTRY = pa.struct([("band", pa.int32()), ("spare", pa.int32()), ("hashes", pa.list_(pa.int64()))])
_INDEXED = "item long, size int, content binary, sketch binary, entries array<struct<band: int, spare: int, hashes: array<long>>>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        sets = [shingle_set(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
        entries = [[{"band": band, "spare": spare, "hashes": hashes.view(np.int64)}
                    for band, spare, hashes in signatures(found)] for found in sets]
        # Two sums over scrambled members tell sets apart.
        content = [(mixed(found).sum().tobytes() + mixed(found ^ _FACTOR).sum().tobytes()) for found in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), pa.array([len(found) for found in sets], pa.int32()), pa.array(content, pa.binary()),
             pa.array(map(sketch, sets), pa.binary()), pa.array(entries, pa.list_(_ENTRY))],
            ["item", "size", "content", "sketch", "entries"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        sets = [shingle_set(text or b"").view(np.int64) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(sets, pa.list_(pa.int64()))], ["item", "shingles"])


def _shared_entries(originals: DataFrame) -> DataFrame:
    """Index entries that several sets share, less those that a set can leave out."""
    rows = originals.select("item", F.inline("entries")).select("item", "band", "spare", F.explode("hashes").alias("bucket"))
    rows = rows.withColumn("members", F.count("*").over(Window.partitionBy("bucket"))).where("members > 1")
    rows = tables.stored(rows, "entries")
    most_shared = Window.partitionBy("item", "band").orderBy(F.desc("members"), "bucket")
    rows = rows.withColumn("place", F.row_number().over(most_shared)).where("place > spare")
    return rows.select("bucket", "item", "members")


def join_similar(docs: DataFrame) -> DataFrame:
    """The class of every document among those linked by similarity, directly or by others.

    Returns doc_id, n_shingles (distinct runs of five words; fewer words are one run) and
    component_id, the smallest doc_id of its class. A null text, or one without words, has no
    shingles and is a class of its own. Rows with the same doc_id count as one document."""
    texts = docs.select(F.col("doc_id").alias("item"), "text")
    indexed = tables.stored(texts.mapInArrow(_index, _INDEXED), "indexed")
    # Equal sets are linked: their smallest document stands for them all.
    classes = indexed.where("size > 0").groupBy("content").agg(F.min("item").alias("original"))
    originals = indexed.join(classes.select(F.col("original").alias("item")).distinct(), "item", "left_semi")
    buckets = tables.stored(_shared_entries(originals), "buckets")

    def sets_of(items: DataFrame) -> DataFrame:
        return texts.join(items, "item", "left_semi").mapInArrow(_sets, "item long, shingles array<long>")

    found = linked(buckets, indexed.select("item", "size", "sketch"), sets_of)
    classes = classes.join(found.withColumnRenamed("item", "original"), "original", "left")
    classes = classes.select("content", F.coalesce("component", "original").alias("component"))
    return indexed.select("item", "size", "content").join(classes, "content", "left").select(
        F.col("item").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "item").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their class, with all their columns; of rows with the same
    doc_id one stays."""
    first = join_similar(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of every document, and the size of its shingle set."""
    return join_similar(tables.read(spark, root, "documents"))
