"""Quality rules: counting keeps rows; failing rules keep the previous table."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from rivulet.operators.quality import fail_on_violation, quality_report
from rivulet.plans.names import refresh_names_tables
from rivulet.session import scratch_dir

SCHEMA = "year INT, first_name STRING, county STRING, sex STRING, count INT"


def test_report_counts_null_as_failure(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (None, 3)], "a INT, b INT")
    rep = {r["rule"]: (r["passed"], r["failed"]) for r in
           quality_report(df, {"a set": "a IS NOT NULL", "a small": "a < 2"}).collect()}
    assert rep == {"a set": (2, 1), "a small": (1, 2)}


def test_fail_on_violation_raises(spark):
    df = spark.createDataFrame([(1,), (0,)], "count INT")
    with pytest.raises((CapturedException, PySparkException)):
        fail_on_violation(df, {"valid_count": "count > 0"}).collect()


def test_failed_refresh_keeps_previous_tables(spark):
    good = spark.createDataFrame([(2021, "Ana", "C1", "F", 10), (2021, None, "C1", "M", 7),
                                  (2020, "Ana", None, "F", 3)], SCHEMA)
    root = scratch_dir(spark, "names-test")
    names = refresh_names_tables(spark, good, root, prefix="t_names")
    assert names["metrics"]["valid_first_name"] == (2, 1)
    before = sorted((tuple(r) for r in spark.table("t_names_top").collect()), key=str)
    assert before == sorted([("Ana", 10), (None, 7)], key=str)
    bad = good.union(spark.createDataFrame([(2019, "Bo", "C2", "M", 0)], SCHEMA))
    with pytest.raises((CapturedException, PySparkException)):
        refresh_names_tables(spark, bad, root, prefix="t_names")
    assert sorted((tuple(r) for r in spark.table("t_names_top").collect()), key=str) == before
