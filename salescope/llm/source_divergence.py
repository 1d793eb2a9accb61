"""Source divergence audit: how far the word use of each source is from that of its neighbours.

Every source gives each common term of its language a smoothed share. How far apart two sources
are is the sum over all terms of the difference of their shares. A share depends only on how often
the source uses the term (its count level), so it is enough to know, for two sources, how many terms
have level x in one and y in the other: their joint table.

All joint tables come from one product. Terms are rows, each (source, level) is a column that
holds 1 where the source uses the term so often, and the matrix times its transpose counts the
terms for each pair of columns. The product is taken in blocks of terms, and within them of sources,
so that a task holds one small block; each block's joint tables are priced at once and only
sums leave the task. Counts and prices are integers throughout.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables

#: A term is common when so many texts of its language hold it.
LEAST_TEXTS = 30
#: Every share counts as if the source had used each term so many times more.
SMOOTHING = 5
UNIT = 1_000_000_000
#: Of the terms that a source overuses, so many are listed.
TOP_TERMS = 50
#: Terms and sources in a block of the product.
TERMS, SOURCES = 256, 32
#: Distinct words counted at once; bounds a worker's memory.
REMEMBERED = 500_000

#: ASCII letters in lower case, other ASCII characters as spaces.
_LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each source uses each term, and in how many texts: lang, source, term, n, texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Both counters of a source meet terms in the same order.
        uses: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flushed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, texts) in uses.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()),
                     pa.array(list(n.values()), pa.int64()), pa.array(list(texts.values()), pa.int64())],
                    ["lang", "source", "term", "n", "texts"])
            uses.clear()

        for batch in tables.slices(batches):
            for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
                terms = text.translate(_LETTERS).split()
                n, texts = uses[lang, source]
                n.update(terms)
                texts.update(list(dict.fromkeys(terms)))
            if sum(len(n) for n, _ in uses.values()) > REMEMBERED:
                yield from flushed()
        yield from flushed()

    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term binary, n long, texts long")
    # Tasks have added up their own texts, so the rows go straight to where a term is put together.
    return counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def common_terms(docs: DataFrame) -> DataFrame:
    """The terms that enough texts of a language hold: lang, term, n and uses, an array of (source, n)."""
    terms = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("texts") >= LEAST_TEXTS).select("lang", F.col("term").cast("string").alias("term"), "n", "uses")


def source_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per language: lang, v (common terms), n (their uses) and sources, an array of (source, n) for
    all its sources, also those without terms."""
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("n"))
    return sources.join(sizes, "lang", "left").na.fill(0, ["v", "n"])


def share(count: Column, total: Column, v: Column) -> Column:
    """The smoothed share of a term, in whole parts of ``UNIT``; decimals hold the counts of any corpus."""
    count, total, v = (value.cast("decimal(19, 0)") for value in (count, total, v))
    return 1 + F.call_function("div", UNIT * (count + SMOOTHING), total + SMOOTHING * v)


class Levels:
    """The columns of some sources in a block of terms: one for each count that a source has there."""

    def __init__(self, counts: np.ndarray, totals: list[int]):
        """``counts`` has a row per term and a column per source; ``totals`` are what shares are taken of."""
        found = [np.unique(column, return_inverse=True) for column in counts.T]
        sizes = [len(levels) for levels, _ in found]
        self.first = np.cumsum([0] + sizes)[:-1]
        self.holds = np.zeros((len(counts), sum(sizes)), np.float32)
        for first, (_, level) in zip(self.first, found):
            self.holds[np.arange(len(counts)), first + level] = 1
        self.price = np.array([1 + UNIT * (level + SMOOTHING) // total  # in Python's integers, of any size
                               for (levels, _), total in zip(found, totals) for level in levels.tolist()], np.int64)

    def distances(self, other: Levels) -> np.ndarray:
        """The summed difference of shares for each source here and each there."""
        joint = (self.holds.T @ other.holds).astype(np.int64)  # whole numbers, far below 2 ** 24
        priced = joint * np.abs(self.price[:, None] - other.price)
        return np.add.reduceat(np.add.reduceat(priced, self.first, axis=0), other.first, axis=1)


def _block_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of terms its part of the distance between every two sources, both ways."""
    for batch in batches:
        for lang, v, sources, terms in zip(*(batch.column(name) for name in ("lang", "v", "sources", "terms"))):
            names = sources.values.field("source")
            totals = [n + SMOOTHING * v.as_py() for n in sources.values.field("n").to_pylist()]
            uses = terms.values.flatten()
            counts = np.zeros((len(terms.values), len(names)), np.int64)
            term = np.repeat(np.arange(len(counts)), terms.values.value_lengths().to_numpy(zero_copy_only=False))
            counts[term, pc.index_in(uses.field("source"), names).to_numpy()] = uses.field("n").to_numpy()
            starts = range(0, len(names), SOURCES)
            levels = [Levels(counts[:, k:k + SOURCES], totals[k:k + SOURCES]) for k in starts] if len(counts) else []
            for a in range(len(starts)):
                for b in range(a, len(starts)):
                    shape = tuple(min(SOURCES, len(names) - starts[k]) for k in (a, b))
                    found = levels[a].distances(levels[b]) if levels else np.zeros(shape, np.int64)
                    one, other = (index.ravel() + starts[k] for index, k in zip(np.indices(shape), (a, b)))
                    one, other, found = one[one != other], other[one != other], found.ravel()[one != other]
                    for x, y in ((one, other), (other, one))[:1 if a == b else 2]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang.as_py()] * len(found), pa.string()), names.take(pa.array(x)), names.take(pa.array(y)), pa.array(found)],
                            ["lang", "source", "item", "value"])


def distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """How far each source is from each other one of its language: lang, source, item (the other
    one) and value. ``terms`` and ``totals`` are those of ``common_terms`` and ``source_totals``."""
    blocks = F.greatest(F.ceil(F.col("v") / TERMS), F.lit(1))
    placed = terms.join(totals.select("lang", blocks.alias("blocks")), "lang").groupBy(
        "lang", F.pmod(F.xxhash64("term"), "blocks").alias("block")).agg(F.collect_list("uses").alias("terms"))
    numbered = totals.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    # A language without terms has one empty block, which still lists its sources.
    rows = numbered.join(placed, ["lang", "block"], "left").join(totals.select("lang", "v", "sources"), "lang").select(
        "lang", "v", "sources", F.coalesce("terms", F.array().cast(placed.schema["terms"].dataType)).alias("terms"))
    return rows.mapInArrow(_block_distances, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def overused_terms(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does: lang, source, item (the term) and
    value, the difference of the two shares."""
    sources = totals.select("lang", "v", F.col("n").alias("lang_total"), F.explode("sources").alias("of")).select(
        "lang", "of.source", "v", "lang_total", F.col("of.n").alias("total"))
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("use")).select(
        "lang", "use.source", "term", "lang_n", "use.n")
    more = share(F.col("n"), F.col("total"), F.col("v")) - share(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    return uses.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")


def audit(docs: DataFrame) -> DataFrame:
    """Per source (within a language) its distances to the others and its most overused terms:
    lang, source, part (``pair`` or ``term``), item, value and rank, the highest value first.

    A null text, lang or source counts as empty. A source without common terms has distances too,
    and one that is alone in its language has none."""
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = tables.stored(common_terms(docs), "terms")
    # One small row per language, written so that Spark knows the size and broadcasts it only if small.
    totals = tables.stored(source_totals(docs, terms), "source-totals")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = distances(terms, totals).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    top = overused_terms(terms, totals).select("lang", "source", F.lit("term").alias("part"), "item", "value", rank)
    return pairs.unionByName(top.where(F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Audit the sources of all documents."""
    return audit(tables.read(spark, root, "documents"))
