"""The source divergence audit against its SQL."""

from pathlib import Path

import duckdb
import pytest

from salescope.llm import source_divergence, tables

SQL = Path(source_divergence.__file__).with_suffix(".sql").read_text()


def expected(path=None, rows=None):
    with duckdb.connect() as db:
        if rows is None:
            db.sql(f"CREATE VIEW documents AS FROM '{path}/documents.parquet'")
        else:
            db.sql("CREATE TABLE documents (lang TEXT, source TEXT, text TEXT)")
            db.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
        return sorted(db.sql(SQL).fetchall())


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_documents(spark, request, name):
    root = request.getfixturevalue(name)
    assert sorted(map(tuple, source_divergence.source_divergence(spark, root).collect())) == expected(root)


def test_odd_rows_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "REMEMBERED", 3)
    texts = ["The cat, the DOG; a1b", "é É cat\x00dog", "the the the", "dog_dog [cat]"]
    rows = [("en", f"s{k % 37}", texts[k % 4]) for k in range(300)] + [("en", "s1", None), ("en", "silent", ""), (None, None, "rare words")]
    rows += [("fr", "a", "peu"), ("fr", "b", None), ("fr", None, "the the")] + [(None, "x", "word")] * 30
    docs = spark.createDataFrame([(*row, 5, "clash") for row in rows], "lang string, source string, text string, n int, term string")
    found = source_divergence.audit(docs).collect()
    assert sorted(map(tuple, found)) == expected(rows=rows)
    assert {row.value for row in found if row.lang == "fr"} == {0}
    assert source_divergence.audit(docs.limit(0)).count() == 0
