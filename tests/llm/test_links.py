"""Similarity joins against comparing all pairs, on small tables made for the tests."""

import random
import re

import numpy as np
import pytest

from salescope.llm import jaccard_join, links, neighbours, paragraphs, tables


def shingle_sets(texts):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return out


def classes(sets, ids):
    """The smallest id reachable over pairs with a similarity of 0.8 or more."""
    found = dict(zip(ids, ids))
    changed = True
    near = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            if found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Invented texts of all lengths with copies, chains of near copies, and shared passages."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(60)]
    out = [None, "", " \n", "a", "A", "a b", "b a", "a b c d e", "A b C d e", "é à", "x " * 500, "x " * 40]
    for size in (5, 6, 8, 9, 10, 12, 13, 16, 20, 24, 40, 68, 70, 120, 300, 900):
        base = [word() for _ in range(size)]
        out.append(" ".join(base))
        out += [" ".join(base[:-1]), " ".join(base + [word()]), " ".join(base).upper()]
        for _ in range(4):
            base = edited(rng, base, max(1, size // 50))
            out.append("\t".join(base))
    out += [" ".join(passage + [word() for _ in range(rng.randrange(1, 80))]) for _ in range(40)]
    rng.shuffle(out)
    return out


def test_join_finds_the_classes_of_all_pairs(spark, texts):
    rows = [(7 * k + 1, text, 1, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item int, size string")
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.join_similar(docs).collect()}
    sets = dict(zip([row[0] for row in rows], shingle_sets(texts)))
    expected = classes(sets, list(sets))
    assert found == {doc_id: (len(sets[doc_id]), expected[doc_id]) for doc_id in sets}
    kept = jaccard_join.one_of_each(docs.unionByName(docs.limit(90)))  # some rows are there twice
    assert kept.count() == len(set(expected.values()))
    assert {row.doc_id for row in kept.collect()} == set(expected.values()) and kept.columns == docs.columns


def test_join_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.join_similar(docs).columns == ["doc_id", "n_shingles", "component_id"]
    assert jaccard_join.join_similar(docs).count() == 0


def test_every_set_keeps_enough_segments():
    """The pigeonhole argument holds for random sets of every size."""
    rng = np.random.default_rng(1)
    for size in [*range(1, 200), 255, 256, 257, 1000, 5000, 20000]:
        found = np.unique(rng.integers(0, 2**64, size, np.uint64))
        own = next(entry for entry in jaccard_join.signatures(found) if entry[0] == jaccard_join._band(size))
        assert size <= jaccard_join.TINY or len(own[2]) - own[1] > 2 * size // 9


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(5, k) for k in range(6, 40)] + [(6, 5), (5, 5)]
    pairs = spark.createDataFrame(chain + star, "a long, b long")
    found = {row.item: row.component for row in links.components(pairs).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 5 for k in range(5, 40)}


def test_repeated_passages(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    long, short = line(60), line(12)
    words = long.split()
    near = " ".join(words[:20] + ["other"] + words[21:])
    two = f"{line(30)}\n{line(30)}"
    texts = {1: None, 2: "", 3: f"{line(70)}\n{long}", 4: f"é {line(5)}\n\n{near}\n{line(9)}", 5: long.upper(),
             6: f"{line(60)}\n{short}", 7: f"{short}\n{line(60)}", 8: f"{line(5)}\n{two}", 9: f"{two}\n{line(8)}",
             10: "\n".join([inner := line(55)] * 3), 11: line(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = paragraphs.repeated_passages(docs).collect()
    assert {row.doc_id for row in rows} == {3, 4, 5, 8, 9}
    assert {row.doc_id for row in rows if row.removed} == {4, 5, 9}
    for row in rows:
        part = texts[row.doc_id][row.start:row.end]
        assert part in (long, near, long.upper(), *two.split("\n")) and len(part.split()) == row.n_words
    assert len({row.cluster for row in rows if row.doc_id in (3, 4, 5)}) == 1
    assert paragraphs.repeated_passages(docs.limit(0)).count() == 0


def test_repeated_runs_within_lines_that_differ(spark):
    rng = random.Random(4)
    line = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    run, short, broken, inner, same = line(51), line(49), line(60), line(60), "word " * 200
    texts = {1: f"é {line(90)} {run} {line(70)}", 2: f"{line(30)}\n{line(200)}  {run.upper()} {line(5)}",
             3: f"{line(60)} {short} {line(60)}", 4: f"{line(80)} {short} {line(90)}", 5: f"{line(9)} {broken} {line(99)}",
             6: f"{line(90)} {broken.replace(' ', chr(10), 30)} {line(9)}", 7: f"{line(300)} {same}{line(9)}",
             8: f"{line(9)} {same}{line(300)}", 9: f"{line(80)} {inner} {line(7)} {inner}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {row.doc_id: row for row in paragraphs.repeated_passages(docs).collect()}
    assert {doc_id: row.removed for doc_id, row in rows.items()} == {1: False, 2: True, 5: False, 6: True, 7: False, 8: True}
    for doc_id, row in rows.items():
        expected = {1: run, 2: run, 5: broken, 6: broken, 7: same, 8: same}[doc_id].split()
        assert texts[doc_id][row.start:row.end].lower().split() == expected and row.n_words == len(expected)
        assert row.cluster == rows[doc_id - (doc_id in (2, 6, 8))].cluster


def test_no_window_repeats_after_removal(spark):
    """Every window of 50 words against all others; each row of the table is there twice."""
    rng = random.Random(6)
    word = lambda: f"v{rng.randrange(10**6)}"
    shared = [[word() for _ in range(size)] for size in (30, 49, 50, 51, 75, 120, 200)]
    texts = {}
    for doc_id in range(1, 80):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(shared)
            cut = rng.randrange(0, 9)
            words += [word() for _ in range(rng.randrange(40))] + part[cut:len(part) - rng.randrange(0, 9)]
        texts[doc_id] = "".join(word + rng.choice("    \n") for word in words)
    docs = spark.createDataFrame(list(texts.items()) * 2, "doc_id long, text string")
    rows = paragraphs.repeated_passages(docs).collect()
    once = paragraphs.repeated_passages(docs.distinct()).collect()
    assert sorted(row[:4] + row[5:] for row in rows) == sorted(row[:4] + row[5:] for row in once)

    def windows(left):
        holders = {}
        for doc_id, parts in left.items():
            for words in parts:
                for k in range(len(words) - 49):
                    holders.setdefault(tuple(words[k:k + 50]), set()).add(doc_id)
        return {window for window, ids in holders.items() if len(ids) > 1}

    repeated = windows({doc_id: [text.split()] for doc_id, text in texts.items()})
    left = {}
    for doc_id, text in texts.items():
        kept = list(text)
        for row in rows:
            if row.doc_id == doc_id and row.removed:
                kept[row.start:row.end] = "\0" * (row.end - row.start)
        left[doc_id] = [part.split() for part in "".join(kept).split("\0")]
    assert repeated and not windows(left)
    words_left = {word for parts in left.values() for words in parts for word in words}
    assert {word for window in repeated for word in window} <= words_left


def exact_neighbours(vectors, query, count=10):
    near = sorted((float(np.sqrt(((np.array(other) - np.array(vectors[query])) ** 2).sum())), k)
                  for k, other in vectors.items() if k != query)
    return [k for _, k in near[:count]]


def test_nearest_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = {k: [float(k % 7), float(k // 7), 1.0] for k in range(100, 160)} | {200: [0.0, 0.0, 1.0], 300: [9.0, 9.0, 9.0]}
    odd = {1: None, 2: [0.0, 0.0, 0.0], 3: [1.0, None, 1.0], 4: [nan, 1.0, 1.0], 5: [inf, 1.0, 1.0]}
    same = {k: [3.0, 3.0, 1.0] for k in range(400, 430)}
    table = spark.createDataFrame([(k, v, 1) for k, v in (good | odd | same).items()], "vec_id long, embedding array<float>, rank int")
    usable = neighbours.usable(table)
    found = {}
    for row in neighbours.nearest(usable, usable.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found == {k: exact_neighbours(good | same, k) for k in (100, 200, 300, 400)}

    # Repeated rows and a vector of another length change nothing.
    again = neighbours.usable(table.unionByName(table).unionByName(spark.createDataFrame([(500, [1.0], 1)], table.schema)))
    rows = neighbours.nearest(again, again.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.vec_id) for row in rows] == [(k, near) for k in sorted(found) for near in found[k]]
    assert neighbours.nearest(usable.limit(0), usable.limit(0)).count() == 0


def test_recall_of_neighbours(spark, sf001):
    vectors = {row.vec_id: row.embedding for row in neighbours.usable(tables.read(spark, sf001, "embeddings")).collect()}
    rows = neighbours.embedding_neighbours(spark, sf001).collect()
    exact = {(k, near) for k in vectors if k % 100 == 0 for near in exact_neighbours(vectors, k)}
    assert len(rows) == len(exact)
    assert len(exact & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * len(exact)
