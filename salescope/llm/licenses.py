"""License scans: which documents carry a known license text, header or notice, also one slightly changed.

Notices and texts are compared as sets of five-word shingles. A document is cut into short blocks
of shingles that overlap by half, and the smallest hash of each, its MinHash, is the band that
retrieves the notices with this shingle. The blocks grow with the notices sought: a notice has at
least four times as many shingles as a block, so that at least six blocks lie whole within it. They all
collide with an unchanged notice, and a changed word spoils few of them. Notices of less than 16
shingles are sought with blocks of one. A retrieved notice counts when at least ``CONTAINMENT`` of its
shingles are around the place of the collision.

Of notices found at one place, the one with most shingles there is reported: the license of a
BSD text with three clauses isn't that with two, and version 2 of a license isn't version 3.

All of this is Spark SQL: texts never leave the JVM, and only places that collide with a
notice become rows.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm import tables

#: Notices as projects print them above or below a text.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "proprietary": "All rights reserved.",
}
#: Passages that tell the texts of common licenses.
PASSAGES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
]
#: Other usual wordings of the notices, which are too short to be found when a word has changed.
WORDINGS = [
    *((name, f"{verb} under the {name} License") for name in ("MIT", "ISC")
      for verb in ("Available", "Distributed", "Licensed", "Provided", "Published", "Released")),
    *(("Apache-2.0", f"under the {name}")
      for name in ("Apache License, Version 2.0", "Apache License v2.0", "Apache License 2.0", "Apache 2.0 License")),
    *(("MPL-2.0", f"under the Mozilla Public License{version} 2.0") for version in ("", " Version", " v.")),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0"),
]
#: SPDX lines name a license by one of these.
SPDX = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-4.0", "ISC", "MIT", "MPL-2.0", "Zlib"]
#: The GNU licenses by what stands before "Public License", with their versions.
GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
WIDTH = 5
CONTAINMENT = 0.8
#: A notice within three words after one of these is refused, not given.
REFUSALS = ["not", "never", "longer", "isn", "wasn", "aren"]
#: "All rights reserved" so many words before a license is part of its copyright line.
COPYRIGHT_LINE = 40
#: Anything but digits and letters separates words; all of non-ASCII text counts as letters.
_SEPARATORS = r"[\x00-/:-`{-\x7f]+"


def known_notices() -> list[tuple[str, str]]:
    """All notices and texts above, and those in the folder ``license_texts``, with their licenses."""
    texts = [(path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    gnu = []
    for short, (kind, versions) in GNU.items():
        for version in versions:
            name, label = f"GNU {kind} Public License", f"{short}-{version if '.' in version else version + '.0'}"
            gnu += [(label, text) for text in (
                f"This work is licensed under the {name}, version {version}",
                f"under the {name} version {version}", f"under the {name} v{version}",
                f"the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
                f"SPDX-License-Identifier: {label}")]
    # Without "SPDX" the shortest of these lines have as many words as the shortest notice.
    return [*NOTICES.items(), *PASSAGES, *WORDINGS, *gnu, *texts, *((name, f"License-Identifier: {name}") for name in SPDX)]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _SEPARATORS), "")


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, not wherever the body uses it."""
    return F.transform(F.array(value), body)[0]


def _shingles(words: Column, width: int) -> Column:
    """The hashes of all runs of ``width`` words in order; none for fewer words or null."""
    places = F.sequence(F.lit(0), F.size(words) - width)
    hashes = F.transform(places, lambda k: F.xxhash64(*(words[k + j] for j in range(width))))
    return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<bigint>"))


def _block(n_shingles: int) -> int:
    """How many shingles the blocks have that retrieve a notice: a power of four."""
    block = 1
    while 16 * block <= n_shingles:
        block *= 4
    return block


def _collisions(words: Column, found: Column, width: int, block: int, notices: list[list[int]]) -> Column:
    """The places in a text (from 1) where a block's MinHash is a shingle of a notice, with what is around."""
    longest, values = max(map(len, notices)), sorted({value for notice in notices for value in notice})

    def smallest(start: Column) -> Column:
        return F.array_min(F.slice(found, start, block)) if block > 1 else found[start - 1]

    starts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(max(1, block // 2)))
    hits = F.filter(starts, lambda start: smallest(start).isin(values))
    if block > 1:
        hits = F.array_distinct(F.transform(hits, lambda start: (
            start - 1 + F.array_position(F.slice(found, start, block), smallest(start))).cast("int")))
    return F.transform(F.when(F.size(found) > 0, hits).otherwise(F.array().cast("array<int>")), lambda at: F.struct(
        F.lit(width).alias("width"), F.lit(block).alias("block"), at.alias("at"), found[at - 1].alias("band"),
        F.greatest(at - 2 * longest, F.lit(1)).alias("first"),
        F.slice(found, F.greatest(at - 2 * longest, F.lit(1)), 4 * longest).alias("around"),
        F.filter(F.sequence(F.greatest(at - longest - 3, F.lit(1)), at),
                 lambda k: words[k - 1].isin(REFUSALS)).alias("refusals")))


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """The license notices (by default all of ``known_notices``) in each document.

    Returns doc_id, license, containment (the largest share of a notice's shingles found
    together) and word (roughly where, in words from the start), one row for each license in
    a document. Null and empty texts have none. A notice of fewer than five words is one
    shingle; one without words is never found. A notice that the words before it refuse ("not released
    under ...") doesn't count, nor does "All rights reserved" in the copyright line above a license.
    Rows with the same doc_id count as one document."""
    spark = docs.sparkSession
    texts = known_notices() if notices is None else list(notices.items())
    words = spark.createDataFrame(texts or [("", "")], "license string, text string").select("license", _words(F.col("text")).alias("words"))
    by_size, rows = {}, []
    for width in range(1, WIDTH + 1):
        longer = "=" if width < WIDTH else ">="
        own = words.where(f"size(words) {longer} {width}").select("license", F.array_distinct(_shingles(F.col("words"), width)).alias("notice"))
        for row in own.collect():
            block = _block(len(row.notice))
            by_size.setdefault(width, {}).setdefault(block, []).append(row.notice)
            rows += [(width, block, value, k, row.license, row.notice) for k, value in enumerate(row.notice)]
    if not rows:
        return spark.createDataFrame([], "doc_id long, license string, containment double, word int")

    def scan(words: Column) -> Column:
        def of_width(width: int) -> Column:
            return _bound(_shingles(words, width), lambda found: F.concat(*(
                _collisions(words, found, width, block, own) for block, own in by_size[width].items())))

        return F.concat(*map(of_width, by_size))

    places = docs.select("doc_id", F.inline(_bound(_words(F.col("text")), scan)))
    table = F.broadcast(spark.createDataFrame(
        rows, "width int, block int, band long, offset int, license string, notice array<long>"))
    size, start = F.size("notice"), F.greatest(F.col("at") - F.col("offset"), F.lit(1))
    slack = F.floor(size / 4).cast("int")
    first = F.greatest(start - slack, F.col("first"))
    there = F.slice("around", first - F.col("first") + 1, start + size + slack - first)
    matches = places.join(table, ["width", "block", "band"]).select(
        "doc_id", "license", "refusals", F.size(F.array_intersect("notice", there)).alias("n_found"),
        size.alias("n_shingles"), start.alias("start"), "width")
    matches = matches.withColumn("containment", F.col("n_found") / F.col("n_shingles")).where(
        F.col("containment") >= CONTAINMENT)
    matches = matches.where(~F.exists("refusals", lambda k: (k < F.col("start")) & (k >= F.col("start") - 3)))
    return _best(matches).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("word").alias("word"))


def _best(matches: DataFrame) -> DataFrame:
    """The best match of each place."""
    # What is left of a changed notice may be a fifth shorter, and another may follow it.
    length = F.floor((F.col("n_shingles") + F.col("width") - 1) * CONTAINMENT)
    matches = matches.select("doc_id", "license", "n_found", "containment", (F.col("start") - 1).alias("word"),
                             (F.col("start") - 1 + length).alias("end")).distinct()
    in_order = Window.partitionBy("doc_id").orderBy("word", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    matches = matches.withColumn("new", F.when(F.col("word") < before, 0).otherwise(1))
    matches = matches.withColumn("place", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    best = Window.partitionBy("doc_id", "place").orderBy(F.desc("n_found"), F.desc("containment"), "license", "word")
    matches = matches.withColumn("rank", F.row_number().over(best)).where("rank = 1")
    given = F.when(F.col("license") != "proprietary", F.col("word"))
    follows = F.first(given, ignorenulls=True).over(
        Window.partitionBy("doc_id").orderBy("word").rowsBetween(1, Window.unboundedFollowing))
    matches = matches.withColumn("follows", follows)
    return matches.where((F.col("license") != "proprietary") | F.col("follows").isNull()
                         | (F.col("follows") - F.col("word") > COPYRIGHT_LINE))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in all documents."""
    return find_notices(tables.read(spark, root, "documents"))
