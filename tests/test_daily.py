"""The daily run: its log adds up to the facts, reruns agree, and a failed run changes nothing."""

import pytest
from pyspark.sql import functions as F

from salescope.operators.fiscal import CalendarError
from salescope.plans import daily, jobs, reconciliation, tables
from salescope.sources.tables import read_sources, table_path


def test_log_and_failed_runs(spark, sf0001, tmp_path):
    root = str(tmp_path / "daily")
    external = spark.read.parquet(table_path(sf0001, "external_report"))

    def run(src):
        return {row.table_name: (row.row_count, row.total) for row in daily.run(src, external, jobs.EXTERNAL_NAMES, root).collect()}

    src = read_sources(spark, sf0001)
    log = run(src)
    for name, table, amount in (("sales", "fact_sales", "extended_price"), ("orders", "fact_orders", "qty_ordered")):
        rows, total = src.table(table).agg(F.count("*"), F.sum(amount)).first()
        assert log[f"clean_{name}"][0] + log[f"rejected_{name}"][0] == rows and log[f"rejected_{name}"][0] > 0
        assert log[f"clean_{name}"][1] + log[f"rejected_{name}"][1] == total
    assert log["consolidated"][0] == log["report"][0] + external.count()
    assert run(read_sources(spark, sf0001)) == log

    before = tables.current_commit(spark, root)
    dates = src.table("dim_fiscaldates")
    with pytest.raises(CalendarError):
        run(read_sources(spark, sf0001).with_table("dim_fiscaldates", dates.withColumn("daily_flag", F.lit(0))))
    with pytest.MonkeyPatch.context() as patched, pytest.raises(reconciliation.ReconciliationError):
        invoiced = reconciliation.invoiced_sales  # as if a cent were missing from every figure
        patched.setattr(reconciliation, "invoiced_sales", lambda src: invoiced(src).withColumn("invoiced", F.col("invoiced") + 1))
        run(read_sources(spark, sf0001))
    assert tables.current_commit(spark, root) == before
