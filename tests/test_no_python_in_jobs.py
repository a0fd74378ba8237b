"""The jobs stay on the JVM: no Python UDFs, pandas functions or RDD mapping."""

import pathlib
import re

import clickweave

PATTERNS = [r"\budf\(", r"pandas_udf", r"mapInPandas", r"applyInPandas", r"\.rdd\.map", r"mapPartitions", r"@F\.udf"]


def test_library_has_no_python_row_code():
    root = pathlib.Path(clickweave.__file__).parent
    hits = []
    for path in root.rglob("*.py"):
        text = path.read_text(encoding="utf-8")
        for pat in PATTERNS:
            if re.search(pat, text):
                hits.append((path.name, pat))
    assert hits == []


def test_flagship_plan_has_no_python_evaluation(spark, sf0001):
    from clickweave.layout import MONTH_GLOB
    from clickweave.operators.enrich import KEEP_MISSING
    from clickweave.plans.jobs import enrich_month
    from clickweave.plans.tables import LineTables

    t = LineTables(sf0001)
    df = enrich_month(t.clicks(spark, MONTH_GLOB), t.exports(spark), KEEP_MISSING)
    text = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
