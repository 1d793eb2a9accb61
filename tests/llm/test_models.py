"""Trained operators: their parts against plain versions, their verdicts against labels."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from salescope.llm import licenses, quality, tables, toxicity


def best_segments(scores):
    """Maximal scoring segments by their definition: the best of all, then both sides again."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    right = [(x + b, y + b, s) for x, y, s in best_segments(scores[b:])]
    return best_segments(scores[:a]) + [(a, b, total)] + right


def test_segments_equal_trying_all():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([0, 0, 0, 0, 0.3125, 1.0625, 2.5]) for _ in range(rng.randrange(18))]
        totals = [score or toxicity.NEUTRAL for score in scores]
        assert sum(s for _, _, s in toxicity.segments(scores)) == sum(s for _, _, s in best_segments(totals))
        assert max((s for _, _, s in toxicity.segments(scores)), default=0) == max(
            (s for _, _, s in best_segments(totals)), default=0)


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = tables.read(spark, sf001, "labels").where("toxic IS NOT NULL")
    scored = toxicity.toxic_documents(spark, sf001)
    assert scored.count() == tables.read(spark, sf001, "documents").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([row.predicted for row in rows if row.toxic == label] for label in (1, 0))
    assert np.mean(toxic) >= 0.75 and np.mean(clean) <= 0.03


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "some words", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (3, 7)], "doc_id long, toxic int")
    rows = toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == 3 and all(0 <= row.score < toxicity.THRESHOLD and not row.passages for row in rows)


def test_long_words_are_scored_as_they_were_learnt(spark):
    """A made-up insult of 100 letters, in a small corpus with repeated rows."""
    insult = "z" * 100
    rows = [(k, f"some plain words {k} and more " + (f"{insult} {insult} {insult}" if k % 4 == 0 else "of them")) for k in range(80)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)], "doc_id long, toxic int")
    scored = toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == 89
    assert all(bool(row.passages) == (row.doc_id % 4 == 0) for row in scored)


def test_quality_against_labels(spark, sf001):
    labels = tables.read(spark, sf001, "labels").where("quality IS NOT NULL")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").collect()
    good, bad = ([row.keep for row in rows if row.quality == label] for label in (1, 0))
    assert np.mean(good) >= 0.99 and np.mean(bad) <= 0.2


def test_label_model_recovers_accuracies():
    rng = np.random.default_rng(2)
    truth, accuracy = rng.random(20000) < 0.7, np.array([0.9, 0.8, 0.7, 0.85])
    right = rng.random((20000, 4)) < accuracy
    votes = np.where(right == truth[:, None], 1, 2) * (rng.random((20000, 4)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_label_model(patterns, counts.astype(float))
    assert abs(model.good - 0.7) < 0.05
    given = model.likelihood[1, :, 1] / model.likelihood[1, :, 1:].sum(axis=1)
    assert np.abs(given - accuracy).max() < 0.05


def test_training_rows_are_held_once():
    texts = [None, "", *(f"Text {i} says: {i * i}!" for i in range(1500))]
    tracemalloc.start()
    rows, patterns = quality.training_rows(iter([pa.record_batch({"text": texts[:700]}), pa.record_batch({"text": texts[700:]})]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.3 * rows.nbytes
    assert len(rows) == len(patterns) == len(texts)
    for row, text in zip(rows[::100], texts[::100], strict=True):
        encoded = (text or "").encode()
        assert np.array_equal(row, quality.features(encoded, quality.measures(encoded)).astype(np.float32))


def test_quality_of_odd_documents(spark):
    rows = [(1, None, 1), (2, "", 1), (3, " \n ", 1), (4, "a", 1), (4, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep int")
    assert [row.keep for row in quality.score_quality(docs).where("doc_id < 4").collect()] == [False] * 3
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_license_notices(spark, sf001):
    filler = " ".join(f"w{k}" for k in range(200))
    texts = [None, "", "MIT", "released, under the MIT license", f"{filler} ALL RIGHTS RESERVED {filler}",
             f"{filler} Licensed under the Apache License, version 2.0 {filler} released under the mit license!",
             f"{filler} licensed under another license", "licensed under the apache license"]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, license string")
    found = {(row.doc_id, row.license) for row in licenses.find_notices(docs).collect()}
    assert found == {(3, "MIT"), (4, "proprietary"), (5, "Apache-2.0"), (5, "MIT")}
    assert licenses.find_notices(docs, {}).count() == 0
    assert licenses.find_notices(docs.limit(0)).count() == 0
    documents = tables.read(spark, sf001, "documents").where("text IS NOT NULL").collect()
    expected = {(row.doc_id, name) for row in documents for name, text in licenses.NOTICES.items()
                if text.lower().rstrip(".") in row.text.lower()}
    assert {(row.doc_id, row.license) for row in licenses.licensed_documents(spark, sf001).collect()} == expected


def test_changed_notice_is_found(spark):
    notice = " ".join(f"t{k}" for k in range(60))
    changed = " ".join("changed" if k == 30 else f"t{k}" for k in range(60))
    filler = " ".join(f"w{k}" for k in range(501))
    docs = spark.createDataFrame([(1, f"{filler} {changed} {filler}"), (2, filler)], "doc_id long, text string")
    row, = licenses.find_notices(docs, {"own": notice}).collect()
    assert (row.doc_id, row.license) == (1, "own") and 0.9 < row.containment < 1
