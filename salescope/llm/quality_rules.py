"""Quality rules whose limits adapt to each language and source.

Two rules hold everywhere: a text has ten words at least, and at most a fifth of them lie in
five-word passages that the text repeats. The other measures (``MEASURES``) have no limit that
suits code, tables and prose alike. Their quantiles per language and source say what is usual
there, and a text is dropped when it lies far outside.

The quantiles come from sketches: counts of texts per bucket, where buckets grow by a constant
factor, so that a quantile is off by ``ERROR`` of its value at most. Sketches merge by adding
counts: a language's is the sum of its sources'. A source's own one is merged with ``LEANING`` texts
dealt as in its language, and that one likewise with texts dealt as everywhere, so that a source
with few texts is judged by its language's standards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables
from salescope.llm.shingles import mixed, shingles
from salescope.llm.word_ids import word_ids

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))  # later bytes of a character in UTF-8

#: Relative error of a quantile; smaller values count as 0.
ERROR = 0.01
LEAST_VALUE = 1e-4
_GROWTH = math.log((1 + ERROR) / (1 - ERROR))
#: A value is usual up to so many times the distance from the lower quartile to the median above
#: that median, and down to as many below it.
WIDTH = 8
#: The measures, each with the least distance that counts: groups in which nearly all texts are
#: equal in it still vary by chance.
MEASURES = {"word_length": 0.25, "symbols": 0.01, "repeated_lines": 0.05, "repeated_words": 0.03}
#: Texts dealt as in the wider group that a source's or language's sketch is merged with.
LEANING = 100


def count_text(text: bytes) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, lines with a word, those equal to an earlier one, and
    words in five-word passages that occur twice or more."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 5:
        found = shingles(mixed(word_ids(words).astype(np.uint64)))
        distinct, count = np.unique(found, return_counts=True)
        if len(distinct) < len(found):
            again = np.isin(found, distinct[count > 1])
            repeated = int(np.count_nonzero(np.convolve(again, np.ones(5, np.int64))))
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """Per document its lang and source (null: empty), ``COUNTS`` and whether it breaks a rule that
    holds everywhere (base_failed). A null text has no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            found = [count_text(text or b"") for text in batch.column("text").to_pylist()]
            counts = np.array(found, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in ("doc_id", "lang", "source")] + list(map(pa.array, counts)),
                                             ["doc_id", "lang", "source", *COUNTS])

    group = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]
    counted = docs.select("doc_id", *group, F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in COUNTS))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def measures() -> dict[str, Column]:
    """``MEASURES`` as columns over ``COUNTS``."""
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_words": F.col("n_repeat_words") / words}


def sketch(measured: DataFrame) -> DataFrame:
    """The sketch of each source in each measure: lang, source, measure, bucket (null: about 0) and
    n, the texts in it."""
    values = F.explode(F.create_map(*(part for name, value in measures().items() for part in (F.lit(name), value))))
    bucket = F.when(F.col("value") >= LEAST_VALUE, F.ceil(F.log("value") / _GROWTH))
    return measured.select("lang", "source", values.alias("measure", "value")).groupBy(
        "lang", "source", "measure", bucket.alias("bucket")).agg(F.count("*").cast("double").alias("n"))


def merged(sketches: DataFrame, *group: str) -> DataFrame:
    """One sketch for each group of sources."""
    return sketches.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n"))


def leaning(sketches: DataFrame, group: list[str], on: DataFrame, by: list[str]) -> DataFrame:
    """The sketches of groups, each merged with ``LEANING`` texts dealt as in the wider sketch ``on``."""
    portion = LEANING * F.col("n") / F.sum("n").over(Window.partitionBy(*by, "measure"))
    wider = on.select(*by, "measure", "bucket", portion.alias("n"))
    added = sketches.select(*group, "measure").distinct().join(wider, [*by, "measure"])
    columns = [*group, "measure", "bucket", "n"]
    return merged(sketches.select(columns).union(added.select(columns)), *group)


def quartiles(sketches: DataFrame, *group: str) -> DataFrame:
    """The lower quartile (low) and the median (mid) of each group's sketch in each measure."""
    of = Window.partitionBy(*group, "measure")
    value = F.when(F.col("bucket").isNull(), 0.0).otherwise(F.exp(F.col("bucket") * _GROWTH) * (1 - ERROR))
    running = sketches.select(*group, "measure", value.alias("value"), F.sum("n").over(of).alias("texts"),
                              F.sum("n").over(of.orderBy(F.asc_nulls_first("bucket"))).alias("up_to"))

    def at(share: float) -> Column:
        return F.min(F.when(F.col("up_to") >= share * F.col("texts") - 1e-6, F.col("value")))  # the sums are rounded

    return running.groupBy(*group, "measure").agg(at(0.25).alias("low"), at(0.5).alias("mid"))


def limits(measured: DataFrame) -> DataFrame:
    """What is usual in each source: lang, source and per measure its lowest and highest value."""
    sources = tables.stored(sketch(measured), "sketches")
    languages = leaning(merged(sources, "lang"), ["lang"], merged(sources), [])
    found = quartiles(leaning(sources, ["lang", "source"], languages, ["lang"]), "lang", "source")
    least = F.element_at(F.create_map(*(F.lit(part) for item in MEASURES.items() for part in item)), F.col("measure"))
    far = WIDTH * F.greatest(F.col("mid") - F.col("low"), least)
    usual = found.select("lang", "source", "measure", (F.col("mid") - far).alias("lowest"), (F.col("mid") + far).alias("highest"))
    return usual.groupBy("lang", "source").agg(*(
        F.max(F.when(F.col("measure") == name, F.col(side))).alias(f"{side}_{name}")
        for name in MEASURES for side in ("lowest", "highest")))


def judge(docs: DataFrame) -> DataFrame:
    """``measure`` with ``kept``: whether a text breaks no rule and is usual for its source in every
    measure. Only texts that break no fixed rule shape what is usual.

    The limits are one small row per source, written before they are joined, so that Spark knows
    their size and broadcasts them only where that is small."""
    measured = tables.stored(measure(docs), "measures")
    usual = tables.stored(limits(measured.where("NOT base_failed")), "limits")
    kept = ~F.col("base_failed")
    for name, value in measures().items():
        kept = kept & value.between(F.col(f"lowest_{name}"), F.col(f"highest_{name}"))
    return measured.join(usual, ["lang", "source"], "left").select(*measured.columns, F.coalesce(kept, F.lit(False)).alias("kept"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(tables.read(spark, root, "documents")).drop("lang", "source")
