"""Physical plans: no cartesian products or Python in the report, top-k ahead of the
ranking shuffle, the period range pushed into the invoice scan, few scans of large tables."""

import re

import pytest

from salescope.operators import rankings
from salescope.plans import jobs, report
from salescope.plans.runtime import Intermediates, file_system
from salescope.sources.tables import read_sources
from tests.compare import rows_of_spark


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return report.prepare(read_sources(spark, sf001), "none")


def test_report_plan_has_no_cartesian_join_or_python(inputs, capsys):
    rows = report.nest_report(inputs, report.flat_sections(inputs), report.array_sections(inputs),
                              report.account_sections(inputs))
    plan = _plan(rows, capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan
    assert len(re.findall(r"^\(\d+\) Window\b", plan, re.MULTILINE)) == 1


def test_long_sections_are_not_shuffled_once_nested(inputs, capsys):
    rows = report.nest_report(inputs, report.flat_sections(inputs), report.array_sections(inputs),
                              report.account_sections(inputs))
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", _plan(rows, capsys), re.MULTILINE)
    assert shuffles and not [s for s in shuffles if re.search(r"\b(trend|vendors|item_sls)#", s)]


def test_rankings_keep_top_k_before_the_shuffle(inputs, capsys):
    ranked = rankings.ranked_sections(inputs.src, inputs.base)["vendors"]
    assert "WindowGroupLimit" in _plan(ranked, capsys)


def test_invoice_scan_gets_the_period_range(inputs, capsys):
    plan = _plan(inputs.base, capsys)
    assert "GreaterThanOrEqual(invoice_date_key," in plan
    assert "LessThanOrEqual(invoice_date_key," in plan


def _scans_of(plan, folder: str) -> int:
    kind = plan.getClass().getSimpleName()
    if kind == "FileSourceScanExec":
        return int(folder in plan.relation().location().rootPaths().mkString(" "))
    if kind.startswith("Reused"):
        return 0
    if kind == "AdaptiveSparkPlanExec":
        return _scans_of(plan.executedPlan(), folder)
    if kind.endswith("QueryStageExec"):
        return _scans_of(plan.plan(), folder)
    return sum(_scans_of(found.apply(k), folder) for found in (plan.children(), plan.subqueries()) for k in range(found.size()))


def _scans(df, folder: str) -> int:
    """How often the plan that ran read the files of one folder."""
    df.collect()
    return _scans_of(df._jdf.queryExecution().executedPlan(), folder)


def test_trends_scan_the_invoices_twice_at_most(spark, sf001):
    assert 1 <= _scans(jobs.sales_trend(spark, sf001), "fact_sales.parquet") <= 2


def test_report_scans_its_base_five_times_at_most(spark, sf001):
    src = read_sources(spark, sf001)
    with src.intermediates:
        inp = report.prepare(src)
        base = inp.base.inputFiles()[0].rsplit("/", 1)[0].rsplit("/", 1)[1]
        rows = report.nest_report(inp, report.flat_sections(inp), report.array_sections(inp), report.account_sections(inp))
        # The row set and the totals each read it once more, before the report's own plan.
        assert 1 <= _scans(rows, base) <= 3


@pytest.fixture
def lines(spark):
    return spark.sql("""SELECT concat('S', id % 7) ship_to_id, 'CY' fy, 'CYFM' fm, nullif(concat('A', id % 2), 'A1') cat, 'NS' order_type_code,
        'g' rcat, 'v' vendor_id, concat('i', id % 3) item_id, concat('o', id % 5) order_nbr, CAST(20260901 + id % 4 AS INT) date_id,
        1L qty, CAST(2.5 AS DECIMAL(18,4)) sls FROM range(50)""")


def test_lines_dealt_by_ship_to_are_ranked_without_a_shuffle(spark, lines, capsys):
    specs = list(rankings.list_specs().values())
    with Intermediates() as kept:
        dealt = kept.store_dealt(lines, "ship_to_id", 8)
        folder = dealt.inputFiles()[0].rsplit("/", 1)[0]
        ranked = rankings.ranked_lists(dealt, specs, dealt=True)
        assert "Exchange" not in _plan(ranked, capsys)
        assert rows_of_spark(ranked) == rows_of_spark(rankings.ranked_lists(lines, specs))
    files, path = file_system(spark, folder)
    assert not files.exists(path)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("intermediate_")]
