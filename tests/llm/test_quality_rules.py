"""Quality rules: counts against plain ones, limits that adapt, verdicts against labels."""

import random
import re

import numpy as np

from salescope.llm import quality_rules, tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_counts_equal_plain_ones():
    rng = random.Random(13)
    parts = ["a", "b", "é x", "\U0001f600", " ", " ", "\n", "\n", "\t", "\r", "#", "<b>", "a b a b a", "\x1c", "\x85", "\n a\n"]
    for _ in range(800):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        assert quality_rules.count_text(text.encode()) == plain_counts(text)


def test_limits_adapt_to_the_source(spark):
    rng = random.Random(3)

    def text(sign):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 8))) + sign for _ in range(40))

    rows = [(k, text("%"), "en", "code") for k in range(300)] + [(k, text(""), "en", "prose") for k in range(300, 600)]
    rows += [(600, text("%"), "en", "prose"), (601, text("%%%%%%%%%"), "en", "code"), (602, text(""), "en", "rare"),
             (603, None, None, None), (604, "", "en", None), (605, "a b c d e " * 9, "en", "prose"), (602, text(""), "en", "rare"),
             (606, text(""), None, None)]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "doc_id long, text string, lang string, source string, n_words int, measure string")
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == len(rows)
    assert {row.doc_id for row in judged if not row.kept} == {600, 601, 603, 604, 605}
    assert {row.doc_id for row in judged if row.base_failed} == {603, 604, 605}
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_quantiles_are_near_exact_ones(spark, sf001):
    measured = tables.stored(quality_rules.measure(tables.read(spark, sf001, "documents")), "measures")
    sources = quality_rules.sketch(measured)
    for group in (("lang", "source"), ("lang",), ()):
        lengths = {}
        for row in measured.collect():
            lengths.setdefault(tuple(row[name] for name in group), []).append(row.word_chars / max(row.n_words, 1))
        found = quality_rules.quartiles(quality_rules.merged(sources, *group), *group).where("measure = 'word_length'").collect()
        assert len(found) == len(lengths)
        for row in found:
            exact = np.quantile(lengths[tuple(row[name] for name in group)], [0.25, 0.5], method="inverted_cdf")
            assert np.allclose([row.low, row.mid], exact, rtol=1.01 * quality_rules.ERROR)


def test_verdicts_against_labels(spark, sf001):
    labels = tables.read(spark, sf001, "labels").where("quality IS NOT NULL")
    judged = quality_rules.judged_documents(spark, sf001).where("NOT base_failed").join(labels, "doc_id").collect()
    good, bad = ([row.kept for row in judged if row.quality == label] for label in (1, 0))
    assert np.mean(good) >= 0.99 and np.mean(bad) <= 0.1
