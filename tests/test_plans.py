"""Physical plan checks: no Python in the hot path, no pair-producing joins, pushed filters, pruned columns."""

import contextlib
import inspect
import io

import pytest

from wardstat.operators import alerts
from wardstat.plans import alerts as A
from wardstat.sources.tables import Tables
from wardstat.plans import reports as R

PYTHON_OPS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_OPS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _report_plans():
    for module in (R, A):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


@pytest.mark.parametrize("name, fn", list(_report_plans()))
def test_no_python_and_no_pair_joins(spark, sf001, name, fn):
    text = plan_text(fn(spark, sf001))
    for op in PYTHON_OPS + PAIR_OPS:
        assert op not in text, f"{name} plans {op}"


def test_day_filter_reaches_the_scan(spark, sf001):
    text = plan_text(R.daily_mortality(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(icu_discharge_date" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(R.monthly_mortality(spark, sf001))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "icu_discharge_date" in schema_line and "patient_id" not in schema_line and "loaded_at" not in schema_line


def test_models_share_one_pass_over_the_monthly_table(spark, sf001):
    t = Tables(spark, sf001)
    frame = alerts.month_frame(t.monthly(), t.stays(), None, alerts.MODELS)
    tree = plan_text(alerts.model_rows(frame, alerts.MODELS)).split("\n\n")[0]
    # One scan of the monthly table and one of the stays (expected fractions); one shuffle by hospital
    # feeds both baseline windows and the per-hospital aggregate.
    assert tree.count("Scan parquet") == 2
    assert tree.count("Exchange") - tree.count("BroadcastExchange") <= 2


def test_patients_are_not_copied_for_each_level(spark, sf001):
    nodes = plan_text(R.mortality_totals(spark, sf001)).split("\n\n")
    copying = [node for node in nodes if ") Expand" in node.splitlines()[0] and node.startswith("(")]
    assert copying and not any("patient_id" in node for node in copying)


def test_only_small_tables_are_broadcast(spark):
    from wardstat.functions.ordering import bounded_broadcast

    rows = spark.createDataFrame([("x" * 100, i) for i in range(10)], "name string, n int")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(bounded_broadcast(rows, max_bytes=2000)) and not hinted(bounded_broadcast(rows, max_bytes=1000))
