"""Versioned tables: publishing, reading the current version, NULL-safe upserts."""

import json
import os
import tempfile

import pytest

from salescope.plans import tables


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="table-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_nothing_published_reads_as_none(spark, root):
    assert tables.read_current(spark, root) is None
    assert tables.current_commit(spark, root) is None


def test_each_publish_is_a_new_current_version(spark, root):
    first = tables.publish(spark.createDataFrame([(1, "a")], "k int, v string"), root, {"n": 1})
    second = tables.publish(spark.createDataFrame([(2, "b")], "k int, v string"), root, {"n": 2})
    assert (first.seq, second.seq) == (1, 2) and first.version != second.version
    assert _rows(tables.read_current(spark, root)) == [(2, "b")]
    assert tables.current_commit(spark, root).meta == {"n": 2}


def test_upsert_replaces_keys_null_safely(spark, root):
    schema = "k string, d int, v int"
    tables.publish(spark.createDataFrame([("a", 1, 10), (None, 1, 20), ("b", 2, 30)], schema), root)
    changed = spark.createDataFrame([(None, 1, 21), ("c", 3, 40)], schema)
    tables.upsert(changed, root, ["k", "d"])
    assert _rows(tables.read_current(spark, root)) == sorted(
        [("a", 1, 10), (None, 1, 21), ("b", 2, 30), ("c", 3, 40)], key=repr)


def test_a_commit_number_is_never_reused(spark, root):
    tables.publish(spark.createDataFrame([(1,)], "k int"), root)
    with pytest.raises(Exception):
        tables.commit(spark, root, 1, "other", {})


def test_only_the_newest_record_is_read(spark, root):
    """Broken older records don't matter, nor does a newer one that is still being written."""
    for seq in range(1, 301):
        os.makedirs(tables.record_path(root, seq))
        with open(f"{tables.record_path(root, seq)}/part-0.txt", "w") as record:
            record.write(json.dumps({"seq": seq, "version": f"v{seq}", "meta": {}}) if seq == 300 else "not a record")
    assert tables.current_commit(spark, root).version == "v300"
    os.makedirs(f"{tables.record_path(root, 301)}/_temporary")
    assert tables.current_commit(spark, root).version == "v300"
