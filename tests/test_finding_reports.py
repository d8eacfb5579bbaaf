import os

import pytest
from oracle import assert_same_rows, tables_dir
from pyspark.sql import functions as F

from xrayflow.operators.ordering import earlier_rows
from xrayflow.plans import chest
from xrayflow.plans import finding_reports as FR

REPORTS = {"accuracy": (FR.finding_accuracy, FR.FINDING_ACCURACY_SQL), "thresholds": (FR.finding_thresholds, FR.FINDING_THRESHOLDS_SQL),
           "progression": (FR.finding_progression, FR.FINDING_PROGRESSION_SQL)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_its_statement(spark, name, scale):
    job, sql = REPORTS[name]
    assert assert_same_rows(job(spark, tables_dir(scale)), sql, tables_dir(scale)) >= 15


def test_mean_accuracy_is_the_pooled_one(spark, sf001):
    means = {r.run_id: r.a for r in FR.finding_accuracy(spark, sf001).groupBy("run_id").agg(F.avg("accuracy").alias("a")).collect()}
    pooled = {r.run_id: r.accuracy for r in chest.multilabel_metrics(spark, sf001).collect()}
    assert means == pytest.approx(pooled)


def test_best_f1_is_not_below_the_default(spark, sf001):
    rows = [r for r in FR.finding_thresholds(spark, sf001).collect() if r.n_pos]
    assert rows and all(r.f1 >= r.default_f1 for r in rows)


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_earlier_rows_do_not_depend_on_ranges(spark, partitions):
    """One made-up group holds most rows, so it spans many ranges."""
    rows = [("a" if i % 5 else f"g{i % 3}", (i * 37) % 400, i) for i in range(400)] + [(None, 1, 5), (None, 2, 6)]
    df = spark.createDataFrame(rows, "g string, at int, v int")
    got = {(r.g, r["at"]): (r.total, r.n, r._previous and r._previous.v)
           for r in earlier_rows(df, ["g"], ["at"], totals={"total": F.col("v"), "n": F.lit(1)}, last=["v"], partitions=partitions).collect()}
    want, seen = {}, {}
    for g, at, v in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        before = seen.setdefault(g, [])
        want[g, at] = (sum(before), len(before), before[-1] if before else None)
        before.append(v)
    assert got == want
