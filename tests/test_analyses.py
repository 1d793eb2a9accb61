"""Estimates stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import insights
from salescope.sources.tables import read_sources


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_items_estimate_within_bounds(spark, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    src = read_sources(spark, root)
    est = insights.approx_distinct_items_per_customer(src)
    exact = (src.table("fact_sales").join(src.table("dim_customer"), "customer_key")
             .groupBy("ship_to_id").agg(F.countDistinct("item_id").alias("exact")))
    both = exact.join(est, "ship_to_id", "full").collect()
    assert all(r["exact"] is not None and r["items_est"] is not None for r in both)
    err = [abs(r["items_est"] - r["exact"]) for r in both]
    tight = sum(e <= 2 + 0.05 * r["exact"] for e, r in zip(err, both))
    assert tight >= 0.99 * len(both)
    assert all(e <= 2 + 0.10 * r["exact"] for e, r in zip(err, both))
