"""From buckets of candidates to groups of linked items, without listing all pairs.

Items that share a bucket may be similar. Large buckets mostly hold copies of one text, so
each bucket first compares its members with one of them only, the one that shares most with
others, and then with a few more. Members that are then in the same component need no comparison.
What is left are buckets that join several components; their members are compared in blocks by sketches, which
rule out nearly all pairs, and exactly where a sketch can't. No pair is skipped unless its
items are linked already, so components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.shingles import most_differences

#: Members of a bucket that one task compares with as many others at once.
BLOCK = 512
#: How often each bucket compares its members with one of them before it compares them all.
TURNS = 4


def are_similar(a: str | Column, b: str | Column) -> Column:
    """Whether two arrays of distinct shingles have a Jaccard similarity of 0.8 or more."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= 80 * (F.size(a) + F.size(b) - common)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): item and component, its smallest item.

    Alternates between hanging larger neighbours and smaller ones on the smallest, until every
    item hangs on the smallest item of its component. The rounds grow with the logarithm of
    the longest chain. Items without links are absent."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = tables.stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a")
        edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").unionByName(
            least.select("a", F.col("least").alias("b"))).distinct()
        edges = tables.stored(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())
        before = now


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)


def _may_be_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        apart = np.abs(_sketches(batch.column("sketch_a")) - _sketches(batch.column("sketch_b"))).sum(axis=1)
        sizes = [batch.column(name).to_numpy() for name in ("size_a", "size_b")]
        yield batch.filter(pa.array(apart <= most_differences(*sizes))).select(["a", "b"])


def _with_sketches(pairs: DataFrame, items: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(items.select(F.col("item").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets (item, shingles) are similar."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("item").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.where(are_similar("set_a", "set_b")).select("a", "b")


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket and pair of blocks; each such run is compared within itself."""
    kept: list[pa.RecordBatch] = []

    def compared(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        item, size, component, first = (run.column(name).to_numpy(zero_copy_only=False)
                                        for name in ("item", "size", "component", "first"))
        sketches, pairs = _sketches(run.column("sketch")), []
        for k in np.flatnonzero(first).tolist():
            near = np.abs(sketches - sketches[k]).sum(axis=1) <= most_differences(size, size[k])
            others = item[near & (component != component[k])]
            pairs.append((np.full(len(others), item[k]), others))
        return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (item[:0], item[:0])

    def flushed(table: pa.RecordBatch, last: bool) -> Iterator[pa.RecordBatch]:
        keys = [table.column(name).to_numpy() for name in ("bucket", "block_a", "block_b")]
        starts = np.flatnonzero(np.any([np.diff(key) != 0 for key in keys], axis=0)) + 1
        bounds = [0, *starts.tolist(), table.num_rows]
        for a, b in zip(bounds[:-1] if last else bounds[:-2], bounds[1:] if last else bounds[1:-1]):
            pairs = compared(table.slice(a, b - a))
            if len(pairs[0]):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*pairs)), pa.array(np.maximum(*pairs))], ["a", "b"])
        kept[:] = [] if last else [table.slice(bounds[-2])]

    for batch in batches:
        if batch.num_rows:
            yield from flushed(pa.concat_batches([*kept, batch]), False)
    if kept:
        yield from flushed(kept[0], True)


def _between_components(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Candidate pairs of members of one bucket in different components."""
    rows = rows.select("bucket", "item", "component")
    # Buckets with the same members need one comparison: the first of them stands for all.
    hashed = F.sum(F.xxhash64("item").cast("decimal(38,0)"))
    mixed = rows.groupBy("bucket").agg(hashed.alias("members"), F.count("*").alias("n"))
    mixed = mixed.groupBy("members", "n").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = rows.join(mixed.select("bucket", blocks.alias("blocks")), "bucket")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    # Each block meets every block from its own on; ``first`` marks the side that compares.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.select("*", others.alias("other")).select(
        "bucket", "item", "component", F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b"), (F.col("block") <= F.col("other")).alias("first"))
    rows = rows.join(items, "item")
    keys = ["bucket", "block_a", "block_b"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare_blocks, "a long, b long").distinct()


def linked(buckets: DataFrame, items: DataFrame, sets_of) -> DataFrame:
    """Components of similar items that share a bucket.

    buckets: bucket, item, members (items in the bucket), each row once. items: item, size and
    sketch of its shingle set. sets_of: gives (item, shingles) for a table of items. Returns
    item and component; items without a link are absent."""
    weights = buckets.groupBy("item").agg(F.sum("members").alias("weight"))
    rows = tables.stored(buckets.join(weights, "item").withColumn("component", F.col("item")), "buckets")
    links = found = None
    for turn in range(TURNS):
        rank = F.struct("weight", "item", "component") if not turn else F.struct(
            F.xxhash64("item", "bucket", F.lit(turn)), "item", "component")
        centres = rows.groupBy("bucket").agg(F.max(rank).alias("centre")).select(
            "bucket", F.col("centre.item").alias("centre"), F.col("centre.component").alias("centre_component"))
        pairs = rows.join(centres, "bucket").where("component != centre_component").select(
            F.least("item", "centre").alias("a"), F.greatest("item", "centre").alias("b")).distinct()
        near = tables.stored(_with_sketches(pairs, items).mapInArrow(_may_be_similar, "a long, b long"), "pairs")
        more = verified(near, sets_of(_members(near)))
        links = tables.stored(links.unionByName(more) if turn else more, "verified")
        found = components(links)
        rows = _in_components(rows.drop("component"), found)
        mixed = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        rows = tables.stored(rows.join(mixed.where("low != high").select("bucket"), "bucket"), "buckets")
    rest = tables.stored(_between_components(rows, items), "pairs")
    more = tables.stored(verified(rest, sets_of(_members(rest))), "verified")
    return found if more.isEmpty() else components(links.unionByName(more))


def _in_components(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
