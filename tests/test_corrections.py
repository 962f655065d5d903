"""Worked examples of defaults, renames, accents, joint folds and results that outlive later jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cropledger.functions.text import fold_accents
from cropledger.operators.regions import remap_names
from cropledger.plans import staging
from cropledger.plans.equivalents import default_fold, default_oil_fold
from cropledger.sources.tables import read_table


def test_accents_of_any_form_are_folded(spark):
    rows = spark.createDataFrame([("Vi\u1ec7t",), ("Vie\u0323\u0302t",), ("Côte d'Or",)], "name string")
    assert [r[0] for r in rows.select(fold_accents("name")).collect()] == ["Viet", "Viet", "Cote dOr"]


def test_renames_are_not_chained(spark):
    names = spark.createDataFrame([("A",), ("B",), ("D",)], "partner string")
    known = spark.createDataFrame([("C ",)], "country_name string")
    got = remap_names(names, known, drops=["D"], renames={"A": "B", "B": " C"})
    assert sorted(map(tuple, got.collect())) == [("A", "B", False), ("B", "C", True)]


def test_defaults_come_from_the_recipes(spark, sf001):
    steps = [r.asDict() for r in read_table(spark, sf001, "process_steps").collect()]
    assert default_fold(steps)[1]
    source, sinks, oil, share = default_oil_fold(steps)
    assert oil in sinks and source not in sinks and 0 < share <= 1


def test_results_outlive_later_jobs(spark, sf001, odd):
    first = staging.stage_trade_reports(spark, sf001)
    rows = first.count()
    staging.stage_trade_reports(spark, odd)
    assert first.agg(F.count("value")).first()[0] <= first.count() == rows
