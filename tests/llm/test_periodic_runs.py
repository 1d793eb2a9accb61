"""Periodic runs against trying every stretch and every period."""

import hashlib
import random

from salescope.llm.periodic_runs import collapse, find_in, find_runs, longest_runs


def all_runs(words):
    """Maximal stretches by the definition: each period's equal neighbours, smallest period only."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            smaller = any(all(words[k] == words[k - q] for k in range(start + q, end)) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    words = []
    while len(words) < rng.randrange(90):
        part = [rng.choice(b"abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 13))]
        words += part * rng.choice([1, 1, 3, 4, 5, 7]) + part[:rng.randrange(len(part) + 1)]
    return [bytes([word]) for word in words]


def test_runs_equal_trying_all():
    rng = random.Random(11)
    seen = 0
    for _ in range(1500):
        words = some_words(rng)
        expected = all_runs(words)
        assert sorted(find_in(words), key=lambda run: (run[0], run[2])) == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert collapse(words, expected) == [word for k, word in enumerate(words) if k not in dropped]
        seen += len(expected)
    assert seen > 1000


def test_long_monotonous_text_is_quick():
    assert list(find_in([b"word"] * 300_000)) == [(0, 300_000, 1)]
    words = [b"%d" % (k % 5000) for k in range(40_000)]
    assert list(find_in(words)) == [(0, 40_000, 5000)]


def test_odd_documents(spark):
    texts = [None, "", " \n ", "one two", "a b " * 4, "x\x85y " * 6, "é\tè\r\n" * 5 + "end", "A a " * 3]
    rows = [(k, text, 1, "clash") for k, text in enumerate(texts)] + [(4, texts[4], 1, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    found = find_runs(docs).collect()
    assert len(found) == len(rows)
    runs = {row.doc_id: [tuple(run) for run in row.runs] for row in found}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 8, 2)], 5: [(0, 6, 1)], 6: [(0, 10, 2)], 7: []}
    assert {row.doc_id: row.collapsed for row in found} == {
        0: "", 1: "", 2: "", 3: "one two", 4: "a b", 5: "x\x85y", 6: "é è end", 7: "A a A a A a"}
    assert find_runs(docs.limit(0)).count() == 0


def test_longest_run_and_checksums(spark):
    text = "a " * 7 + "b c " * 4 + "d " * 8
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = longest_runs(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 3, 7, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,7,1\n7,8,2\n15,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, nothing, nothing)
