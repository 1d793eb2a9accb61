"""Benchmark decontamination: find documents that contain passages of test sets.

Texts become words: A-Z lower-cased, every other ASCII character except digits and letters
a separator, all non-ASCII characters part of a word. Every run of ``WINDOW`` words of a
benchmark item is a window; a shorter item is one window by itself. A hash table of the
windows goes to every task, which rolls a hash over each document's words, looks every
position up and compares the words themselves where the hash is known.

The table's size is checked: a benchmark whose table would take more than ``BLOCK_BYTES`` is split
into blocks of items, and the documents are scanned once for each, with their hits kept in between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.shingles import shingles

WINDOW = 13
#: Words and windows of the benchmark held by a task at once.
BLOCK_BYTES = 64 * 2**20
#: A document is contaminated when at least one word in so many is part of a test passage.
WORDS_PER_HIT = 20

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                 for b in range(256))
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What a window takes in the table beside the words: hash, place and item.
_WINDOW_BYTES = 16
_FILTER_BITS = 20
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)


def words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Windows:
    """The windows of some benchmark items, by length: their hashes in ascending order, with the
    item that each is from and its place in the items' words."""

    def __init__(self, items: Iterable[tuple[str, bytes]]):
        self.names: list[str] = []
        parts, end, by_size = [], 0, defaultdict(list)
        for item, text in items:
            found = words(text)
            size = min(WINDOW, len(found))
            if not size:
                continue
            hashes, lengths = _runs(found, size), np.fromiter(map(len, found), np.int64, len(found)) + 1
            starts = end + np.cumsum(lengths) - lengths
            by_size[size].append((hashes, starts[:len(hashes)], np.full(len(hashes), len(self.names), np.int32)))
            self.names.append(item)
            parts += [*found, b""]
            end += int(lengths.sum()) + 1
        self.text = b" ".join(parts) + b" "
        self.tables = {}
        for size, found in by_size.items():
            hashes, starts, owners = map(np.concatenate, zip(*found))
            order = np.argsort(hashes)
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes >> _FILTER_SHIFT] = True
            self.tables[size] = known, hashes[order], starts[order].astype(np.int32), owners[order]

    def search(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The hit runs of words (start, end exclusive; they may overlap) and their items."""
        runs, items = [], set()
        for size, (known, hashes, starts, owners) in self.tables.items():
            if len(found) < size:
                continue
            own = _runs(found, size)
            likely = np.flatnonzero(known[own >> _FILTER_SHIFT])
            first, last = (np.searchsorted(hashes, own[likely], side) for side in ("left", "right"))
            for k in np.flatnonzero(first < last).tolist():
                start = int(likely[k])
                window = b" ".join(found[start:start + size]) + b" "
                hit = [owner for place, owner in zip(starts[first[k]:last[k]].tolist(), owners[first[k]:last[k]].tolist())
                       if self.text.startswith(window, place)]
                if hit:
                    runs.append((start, start + size))
                    items.update(self.names[owner] for owner in hit)
        return runs, items


def _runs(found: list[bytes], size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    return shingles(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)), size)


def covered(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as disjoint runs in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Windows]:
    """The benchmark's windows in blocks of items that take about ``block_bytes``, at least one.

    Items without an id or text hold no passage."""
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD))
    size = rows.agg(F.sum(F.length("text") + _WINDOW_BYTES * n_words)).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        part = rows if blocks == 1 else rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield Windows((row.item, bytes(row.text)) for row in part.collect())


def _hits(docs: DataFrame, benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Each row as a struct ``row``, with its count of words and its hits in the benchmark."""
    hits = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<struct<start: int, end: int>>").alias("runs"),
                       F.array().cast("array<string>").alias("items"))
    for k, windows in enumerate(benchmark_blocks(benchmark, block_bytes)):
        hits = (tables.stored(hits, "passages") if k else hits).mapInArrow(_scan(windows), hits.schema)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {WORDS_PER_HIT} * n_hit >= n_words"))


def _scan(windows: Windows):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            row = batch.column("row")
            counts, all_runs, all_items = [], batch.column("runs").to_pylist(), batch.column("items").to_pylist()
            for k, text in enumerate(pc.struct_field(row, "text").cast(pa.binary()).to_pylist()):
                found = words(text or b"")
                counts.append(len(found))
                runs, items = windows.search(found)
                if runs:
                    before = [(run["start"], run["end"]) for run in all_runs[k]]
                    all_runs[k] = [{"start": a, "end": b} for a, b in covered(before + runs)]
                    all_items[k] = sorted(items.union(all_items[k]))
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(counts, pa.int64()),
                 pa.array(all_runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(all_items, pa.list_(pa.string()))], ["row", "n_words", "runs", "items"])

    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document the runs of words that occur in the benchmark, and the items they are from.

    Returns doc_id, n_words, n_hit (words in test passages), runs (disjoint, in order, end
    exclusive), items (distinct ids as strings, sorted) and contaminated: at least one word
    in ``WORDS_PER_HIT`` is hit. A null or empty text has no words and is clean; an empty
    benchmark leaves all documents clean; benchmark rows without an id or text are skipped.
    """
    return _hits(docs.select("doc_id", "text"), benchmark, block_bytes).select(
        "row.doc_id", "n_words", "n_hit", "runs", "items", "contaminated")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return _hits(docs, benchmark, block_bytes).where("NOT contaminated").select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document by the benchmark table, with a digest of the items."""
    found = find_passages(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
