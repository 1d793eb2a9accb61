"""Invariants across sections: trends reconcile with spend, grids are complete."""

import pytest
from pyspark.sql import functions as F

from salescope.operators import trends
from salescope.plans import report
from salescope.sources.tables import read_sources


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return report.prepare(read_sources(spark, sf001), "persist")


@pytest.fixture(scope="module")
def trend(inputs):
    return trends.sales_trend(inputs.src, inputs.base, inputs.periods, inputs.customers,
                              inputs.src.config).persist()


def test_every_customer_gets_the_complete_grid(inputs, trend):
    spine = trends.trend_grid(inputs.src, inputs.periods, inputs.src.config).first().grid
    assert len({(cell.tf, cell.cat, cell.dt) for cell in spine}) == len(spine) > 100
    per_customer = trend.groupBy("cust").agg(
        F.count(F.lit(1)).alias("cells"), F.countDistinct("tf", "cat", "dt").alias("distinct"))
    assert per_customer.count() == inputs.customers.count()
    assert per_customer.where((F.col("cells") != len(spine)) | (F.col("distinct") != len(spine))).count() == 0
